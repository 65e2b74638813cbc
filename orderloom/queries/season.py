"""Default query dates and cutoffs for the reporting period."""

from datetime import UTC, date, datetime

from orderloom.functions.times import midnight

FIRST_DAY = date(2023, 12, 4)
LAST_DAY = date(2024, 3, 24)
LAST_FULL_DAY = date(2024, 3, 23)

# The first day with a full four-week baseline within the reporting period.
FIRST_COMPARABLE_DAY = date(2024, 1, 1)

# The as-of timestamp for monitoring queries.
AS_OF = datetime(2024, 3, 24, 18, tzinfo=UTC)

# The processing timestamp that jobs write to their output.
JOB_CLOCK = midnight(date(2024, 4, 1))

# Train/test cutoffs: models are trained on earlier data and evaluated on later data.
PREDICTION_DAY = date(2024, 2, 25)
PREDICTION_CUTOFF = midnight(PREDICTION_DAY)
LAST_DEMAND_TRAINING_DAY = date(2024, 3, 9)

# Batch boundaries for loading historical data incrementally.
INGEST_STOP = midnight(date(2024, 3, 28))
DATABASE_SECOND_BATCH = midnight(date(2024, 2, 1))
FIRST_PUBLICATION_END = midnight(date(2024, 2, 1))
REVENUE_LOAD_ENDS = (midnight(date(2024, 3, 18)), midnight(date(2024, 3, 22)))

# The two-week time range of the raw table slice.
SLICE_START = datetime(2024, 2, 26, 6, tzinfo=UTC)
SLICE_END = datetime(2024, 3, 11, 6, tzinfo=UTC)
