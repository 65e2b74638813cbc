"""Incremental updates to the revenue mart."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from orderloom.functions.times import Period, from_micros, timestamp_literal, to_micros
from orderloom.operators.joins import join_null_safe
from orderloom.plans.marts import DAILY_REVENUE_KEYS, daily_revenue
from orderloom.plans.staging import flag_successful, stage_orders
from orderloom.sources.files import Location
from orderloom.sources.raw_store import RawStore, with_event_date
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import MergeTable, get_partition_values

_MART_SCHEMA = """
    order_date date, city string, category string, total_orders bigint, unique_customers bigint,
    gross_revenue decimal(20,2), avg_order_value decimal(14,6), total_units_sold bigint,
    high_value_orders bigint, last_load int
"""


@dataclass(frozen=True, order=True)
class CompletedLoad:
    """A completed load, with its 1-based sequence number and exclusive high-water mark on ingestion time."""

    number: int
    until: datetime


class IncrementalRevenue:
    """A daily revenue mart stored in a directory, with a high-water mark tracking progress through the raw table.

    Distinct counts are not additive across loads, so each group affected by new rows is recomputed
    from the raw rows for its date. If the raw table is partitioned by date, only those partitions are read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, _MART_SCHEMA, "order_date")
        self._loads = Location(spark, f"{path}/_loads")

    def last_load(self) -> CompletedLoad | None:
        """Return the latest completed load, if any."""
        load_markers = (map(int, name.split("_")) for name in self._loads.names())
        return max(
            (
                CompletedLoad(load_number, from_micros(until))
                for load_number, until in load_markers
            ),
            default=None,
        )

    def apply(
        self, raw_source: DataFrame | RawStore, until: datetime | None = None
    ) -> None:
        """Idempotently upsert the groups affected by rows ingested since the last load and before ``until``.

        By default, all available rows are loaded. While ingestion is running, pass a time before the start
        of the in-flight batch, since rows that arrive late behind the high-water mark are not picked up. For a
        raw store, only files not fully processed by an earlier load and the affected date partitions are read.
        """
        previous_load = self.last_load()
        source_files = raw_source.files() if isinstance(raw_source, RawStore) else set()
        new_df = (
            raw_source.read_files(source_files - self._finished_files(previous_load))
            if isinstance(raw_source, RawStore)
            else raw_source
        )
        if previous_load:
            new_df = new_df.where(
                col("ingested_at") >= timestamp_literal(previous_load.until)
            )
        (max_ingested_micros,) = new_df.select(
            unix_micros(F.max("ingested_at"))
        ).first()
        if until is None and max_ingested_micros is None:
            return
        cutoff_micros = max_ingested_micros + 1 if until is None else to_micros(until)
        if previous_load and cutoff_micros <= to_micros(previous_load.until):
            return

        is_before_cutoff = col("ingested_at") < timestamp_literal(
            from_micros(cutoff_micros)
        )
        orders_df = _stage_successful_orders(new_df.where(is_before_cutoff))
        if previous_load:
            affected_keys_df = materialize(
                orders_df.select(*DAILY_REVENUE_KEYS).distinct()
            )
            candidates_df = _stage_successful_orders(
                filter_by_event_dates(
                    raw_source, get_partition_values(affected_keys_df, "order_date")
                ).where(is_before_cutoff)
            )
            orders_df = join_null_safe(
                candidates_df, affected_keys_df, DAILY_REVENUE_KEYS, "left_semi"
            )
        load_number = previous_load.number + 1 if previous_load else 1
        self.table.upsert(
            daily_revenue(orders_df).withColumn("last_load", lit(load_number)),
            cutoff_micros,
            DAILY_REVENUE_KEYS,
        )
        processed_files = (
            source_files
            if max_ingested_micros is None or max_ingested_micros < cutoff_micros
            else self._finished_files(previous_load)
        )
        self._file_list(load_number).write_text("\n".join(sorted(processed_files)))
        (self._loads / f"{load_number}_{cutoff_micros}").touch()

    def _finished_files(self, load: CompletedLoad | None) -> set[str]:
        return (
            set(self._file_list(load.number).read_text().splitlines())
            if load
            else set()
        )

    def _file_list(self, load_number: int) -> Location:
        """Return a load's manifest location. Two manifests alternate so a failed load leaves the previous one intact."""
        return Location(
            self.table.spark, f"{self.table.path}/_finished_files_{load_number % 2}"
        )


def _stage_successful_orders(raw_df: DataFrame) -> DataFrame:
    return flag_successful(stage_orders(raw_df)).where("is_successful")


def filter_by_event_dates(
    raw_source: DataFrame | RawStore, dates: Sequence[str]
) -> DataFrame:
    """Return rows for the given sorted event dates, using partition pruning for a store or else predicate pushdown."""
    if isinstance(raw_source, RawStore):
        return raw_source.read(only=dates)
    event_dates = list(map(date.fromisoformat, dates))
    date_ranges = [
        list(date_range)
        for _, date_range in groupby(
            enumerate(event_dates),
            lambda indexed_date: indexed_date[1].toordinal() - indexed_date[0],
        )
    ]
    in_any_range = reduce(
        operator.or_,
        (
            Period(date_range[0][1], date_range[-1][1]).covers("event_ts")
            for date_range in date_ranges
        ),
        lit(False),
    )
    return with_event_date(raw_source).where(
        col("event_date").isin(event_dates) & in_any_range
    )
