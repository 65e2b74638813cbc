"""Jobs that route events to tables, either deduplicated or split into accepted and quarantined."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_date, when

from orderloom.functions.numbers import percent_of_group
from orderloom.functions.text import has_overlong_text
from orderloom.operators.joins import join_null_safe
from orderloom.operators.ordered import first_per_group
from orderloom.plans.events import decode_messages
from orderloom.plans.staging import validity_rules
from orderloom.schema import EVENT_FIELDS, EVENT_KEY, EVENT_SCHEMA, MESSAGE_SCHEMA
from orderloom.sources.scratch import cached
from orderloom.sources.tables import AppendTable
from orderloom.streaming.events import dedup_by_aggregation
from orderloom.streaming.job import StreamJob


class DistinctEvents(StreamJob):
    """Write each status event exactly once, however often and however late it is resent.

    A duplicate may arrive at any time, so every event key stays in the state store. The other fields
    are not kept in state: they come from the batch in which the key is first seen.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = AppendTable(spark, f"{folder}/events", EVENT_SCHEMA)

    def plan(self, messages: DataFrame) -> DataFrame:
        events = decode_messages(messages).dropna(subset=["order_id", "event_ts"])
        new_keys = dedup_by_aggregation(events, EVENT_KEY).withColumn(
            "is_new_key", lit(True)
        )
        return new_keys.unionByName(
            events.select(*EVENT_FIELDS), allowMissingColumns=True
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        is_new_key = col("is_new_key").isNotNull()
        with cached(rows):
            new_keys = rows.where(is_new_key).select(*EVENT_KEY)
            if new_keys.count():
                deduplicated = first_per_group(
                    rows.where(~is_new_key), EVENT_KEY, EVENT_FIELDS
                )
                self.events.write_batch(
                    join_null_safe(deduplicated, new_keys, EVENT_KEY, "left_semi"),
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.events.read().drop("batch_id")


def with_validation_outcome(decoded: DataFrame) -> DataFrame:
    """Add the first ``stage`` that would reject a message and the reason as ``outcome``, or 'accepted' for both."""
    is_unreadable = sum(col(name).isNotNull().cast("int") for name in EVENT_FIELDS) == 0
    outcome = when(is_unreadable, "unreadable").when(has_overlong_text(), "too_long")
    for reason, rule in validity_rules().items():
        outcome = outcome.when(~rule.eqNullSafe(True), reason)
    stage = (
        when(col("outcome") == "unreadable", "decode")
        .when(col("outcome") == "too_long", "store")
        .when(col("outcome") == "accepted", "accepted")
        .otherwise("staging")
    )
    return decoded.withColumn("outcome", outcome.otherwise("accepted")).withColumn(
        "stage", stage
    )


class ValidateAndQuarantine(StreamJob):
    """Append valid events to one table, and quarantine all other messages with their raw bytes and the reason."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        metadata_ddl = "msg_partition bigint, msg_offset bigint, broker_ts timestamp"
        self.accepted = AppendTable(
            spark, f"{folder}/accepted", f"{metadata_ddl}, {EVENT_SCHEMA.toDDL()}"
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            f"{MESSAGE_SCHEMA.toDDL()}, stage string, outcome string",
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        # Only the quarantine table stores raw bytes, so null them for accepted messages to keep the cache small.
        quarantine_bytes = {
            name: when(~_is_accepted(), col(name)) for name in ("msg_key", "msg_value")
        }
        return with_validation_outcome(decode_messages(messages)).withColumns(
            quarantine_bytes
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            self.accepted.write_batch(rows.where(_is_accepted()), batch_id)
            self.quarantine.write_batch(rows.where(~_is_accepted()), batch_id)

    def result(self) -> DataFrame:
        """Count the messages in both tables by broker date, stage and outcome."""
        accepted = self.accepted.read().select(
            "broker_ts", lit("accepted"), lit("accepted")
        )
        return (
            self.quarantine.read()
            .select("broker_ts", "stage", "outcome")
            .union(accepted)
            .groupBy(to_date("broker_ts").alias("broker_date"), "stage", "outcome")
            .agg(count("*").alias("message_count"))
            .withColumn("share_pct", percent_of_group("message_count", "broker_date"))
        )


def _is_accepted() -> Column:
    return col("outcome") == "accepted"
