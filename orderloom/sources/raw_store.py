"""The raw table: every order event as ingested, partitioned by event date and batch."""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from orderloom.functions.times import as_utc, timestamp_literal
from orderloom.schema import RAW_COLUMNS, RAW_SCHEMA
from orderloom.session import configure
from orderloom.sources.database import DatabaseTable
from orderloom.sources.dataset import with_utc_times
from orderloom.sources.tables import AppendTable, empty_dataframe

RAW_SORT_ORDER = ("status", "city", "event_ts")

# Above this size, a DataFrame of cities is semi-joined instead of inlined in an IN filter.
MAX_LISTED_CITIES = 1000


class RawStore(AppendTable):
    """Raw rows in Parquet, laid out for filtering by time, status and city.

    Partitioning by ``event_date`` enables partition pruning. Each file is sorted by status, city and time,
    so Parquet statistics allow data skipping on those columns. The ``batch_id`` subpartition makes
    replays idempotent and prevents a batch with late rows from overwriting other batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{RAW_SCHEMA.toDDL()}, event_date date"
        super().__init__(spark, path, schema, ["event_date"], RAW_SORT_ORDER)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append one batch of raw rows."""
        super().write_batch(with_event_date(rows.select(*RAW_COLUMNS)), batch_id)

    def files(self) -> set[str]:
        """Return the data file paths. Files are immutable: overwriting a batch creates new ones."""
        return set(map(unquote, self.read().inputFiles()))

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given data files, without the partition columns."""
        return (
            self.spark.read.schema(RAW_SCHEMA).parquet(*files)
            if files
            else empty_dataframe(self.spark, RAW_SCHEMA)
        )

    def rows(self) -> DataFrame:
        """Return all stored rows, without the partition columns."""
        return self.read().select(*RAW_COLUMNS)


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date`` if it is missing. An existing partition column is kept so filters on it still prune."""
    return (
        df
        if "event_date" in df.columns
        else df.withColumn("event_date", to_date("event_ts"))
    )


def scan_raw(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw table from a ``jdbc:`` URL, a path (anything containing a slash) or a catalog table."""
    if source.startswith("jdbc:"):
        return DatabaseTable.from_settings(spark, source).read()
    if "/" in source:
        return configure(spark).read.schema(RAW_SCHEMA).parquet(source)
    return with_utc_times(spark.table(source))


def slice_raw(
    raw_df: DataFrame,
    start: datetime,
    end: datetime,
    statuses: Sequence[str],
    cities: Sequence[str] | DataFrame,
) -> DataFrame:
    """Return rows with ``event_ts`` in ``[start, end)`` that match the given statuses and cities.

    Strings are compared without normalization. ``cities`` is a list or a DataFrame with a ``city`` column.
    """
    last_date = (as_utc(end) - timedelta(microseconds=1)).date()
    filtered_df = with_event_date(raw_df).where(
        col("event_date").between(as_utc(start).date(), last_date)
        & (col("event_ts") >= timestamp_literal(start))
        & (col("event_ts") < timestamp_literal(end))
        & col("status").isin(list(statuses))
    )
    return _filter_by_cities(filtered_df, cities).select(*RAW_COLUMNS)


def _filter_by_cities(rows: DataFrame, cities: Sequence[str] | DataFrame) -> DataFrame:
    """Filter by city, preferring an IN filter for short lists since only literals push down to file statistics."""
    if isinstance(cities, DataFrame):
        city_names = [
            row.city for row in cities.select("city").take(MAX_LISTED_CITIES + 1)
        ]
        if len(city_names) > MAX_LISTED_CITIES:
            return rows.join(cities, "city", "left_semi")
        cities = city_names
    return rows.where(col("city").isin(list(cities)))
