"""Reports on cleaned trips: revenue, earning rates, prices, speed and migration between fleets.

Reports that compute medians accept ``method="approx"``, which needs only a single scan.
"""
