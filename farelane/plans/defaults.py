"""Default dates for the named queries. Each can be overridden through a query parameter."""

from datetime import date, datetime

# Arrival time that splits initial and incremental loads; also the as-of time for point-in-time views.
CUTOFF = datetime(2024, 12, 30, 12)

# Train/test split dates: models are trained on earlier data and evaluated from these dates onwards.
RIDES_SCORED_FROM = date(2025, 1, 13)
MOVEMENT_SCORED_FROM = date(2025, 1, 6)
