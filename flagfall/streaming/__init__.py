"""Structured Streaming jobs that update tables as trip files arrive.

Trips can arrive months late and must still be counted, so no stream uses a watermark. Instead,
state is keyed by hour, day or route, so it grows with the time span rather than the trip volume.
"""
