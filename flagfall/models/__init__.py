"""Trip models, each fitted on aggregates whose size does not grow with the number of trips."""
