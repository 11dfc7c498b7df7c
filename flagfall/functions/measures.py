"""Per-trip duration and ratio expressions."""

from flagfall.functions.calendar import epoch_seconds

# Truncate both timestamps to whole seconds, since only some meters report fractional seconds.
DURATIONS = {
    "duration_seconds": f"{epoch_seconds('dropoff_datetime')} - unix_timestamp(pickup_datetime)",
    "duration_minutes": "duration_seconds / 60",
    "duration_hours": "duration_seconds / 3600",
}

# Revenue per hour uses the total amount; fare per mile and tip ratio use the metered fare.
RATIOS = {
    "revenue_per_hour": "try_divide(total_amount, duration_hours)",
    "speed_mph": "try_divide(trip_distance, duration_hours)",
    "fare_per_mile": "try_divide(fare_amount, trip_distance)",
    "tip_ratio": "try_divide(tip_amount, fare_amount)",
}
