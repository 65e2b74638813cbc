"""Seed a job's table from historical data when the job first starts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.session import get_shuffle_partitions
from orderloom.sources.files import Location
from orderloom.sources.tables import PartitionedTable


def seed_if_needed(
    table: PartitionedTable,
    build_rows: Callable[[int], DataFrame],
    buckets: int | None = None,
) -> int:
    """Seed a table with ``build_rows(buckets)``, defaulting to one bucket per shuffle partition.

    An already seeded table is left unchanged. Return the number of buckets the table was seeded with.
    """
    marker_dir = Location(table.spark, f"{table.path}/_buckets")
    if not marker_dir.names():
        buckets = buckets or get_shuffle_partitions(table.spark)
        table.replace_partitions(build_rows(buckets))
        (marker_dir / str(buckets)).touch()
    return int(marker_dir.names()[0])
