"""Message-level lineage, for tracing mart metrics back to the source topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, isnull, struct, when

from orderloom.operators.joins import join_lookup
from orderloom.plans import staging
from orderloom.plans.events import decode_messages, dedup_order, sending_interval
from orderloom.plans.marts import MART_KEYS
from orderloom.schema import MESSAGE_POSITION, MONEY
from orderloom.sources.scratch import materialize


def message_lineage(messages_df: DataFrame) -> DataFrame:
    """Map each message to the message retained by deduplication and to the ``last_layer`` it reaches.

    ``last_layer`` is ``topic`` if ingestion keeps another message for the same order and sending interval,
    ``raw`` if staging drops the message, and ``marts`` otherwise. Only ``marts`` rows have mart keys and
    a ``revenue``, which sums per key to the revenue of the corresponding mart row.

    Most messages have no duplicates, so only duplicated keys are joined back. The join is broadcast
    if their measured size is small enough; otherwise hot keys are salted.
    """
    contributions_df = materialize(
        _with_mart_contribution(decode_messages(messages_df))
    )
    first_message = F.min(struct(*dedup_order())).alias("first")
    dedup_groups_df = contributions_df.groupBy("contest").agg(
        first_message, count("*").alias("rivals")
    )
    retained_df = dedup_groups_df.where(col("rivals") > 1).select(
        "contest", struct("first.msg_partition", "first.msg_offset").alias("winner")
    )
    position = struct(*MESSAGE_POSITION)
    retained_position = coalesce("winner", position)
    last_layer = (
        when(retained_position != position, "topic")
        .when(isnull("in_marts"), "raw")
        .otherwise("marts")
    )
    return join_lookup(contributions_df, materialize(retained_df), "contest").select(
        *MESSAGE_POSITION,
        "order_id",
        retained_position["msg_partition"].alias("kept_partition"),
        retained_position["msg_offset"].alias("kept_offset"),
        last_layer.alias("last_layer"),
        *(
            when(retained_position == position, col("in_marts")[name]).alias(name)
            for name in (*MART_KEYS, "revenue")
        ),
    )


def _with_mart_contribution(decoded_df: DataFrame) -> DataFrame:
    """Return each message with its deduplication key (``contest``) and potential mart contribution (``in_marts``)."""
    enriched_df = (
        staging.normalize_text(decoded_df, keep=["status"])
        .transform(staging.add_date_parts)
        .transform(staging.bucket_value)
        .transform(staging.classify_payment)
    )
    revenue = (
        when(staging.is_successful(), col("amount"))
        .otherwise(0)
        .cast(MONEY)
        .alias("revenue")
    )
    return enriched_df.select(
        *MESSAGE_POSITION,
        "order_id",
        "event_ts",
        # concat_ws omits the separator for a null id, so null and empty ids get different keys.
        concat_ws(":", sending_interval(), "order_id").alias("contest"),
        when(staging.is_valid(), struct(*MART_KEYS, revenue)).alias("in_marts"),
    )
