"""Order lifecycle analytics: status histories, transitions, funnels, delivery times and the open backlog.

All models read staged rows, which may be skewed towards one order id (e.g. if a producer leaves the id
blank). In that case duplicates are removed before any shuffle, and long histories are processed in slices.
"""

from collections.abc import Sequence
from itertools import pairwise, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
)

from orderloom.functions.numbers import (
    count_or_zero,
    money_or_zero,
    percent,
    percent_of_group,
    ratio,
)
from orderloom.functions.statuses import (
    order_state_struct,
    status_step,
    status_timestamp,
)
from orderloom.functions.times import Period, hours_between, micros_between
from orderloom.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    nulls_last,
    ordered_groups,
    lag_value,
    row_number,
    running_max,
    running_sum,
)
from orderloom.schema import FINAL_STATUSES, OPEN_STATUSES, STATUSES
from orderloom.sources.scratch import materialize

FUNNEL_STEPS = (*OPEN_STATUSES, "delivered")
VALID_TRANSITIONS = (
    *pairwise(FUNNEL_STEPS),
    *((status, "cancelled") for status in OPEN_STATUSES),
)
END_STATES = (*FINAL_STATUSES, "stalled")


def order_facts(staged_df: DataFrame) -> DataFrame:
    """Return one row per order with its customer, product, city, first timestamp per status and latest state.

    Customer, product and city each take the earliest non-null value, so a null in one event does not mask them.
    """

    def get_first_non_null(name: str) -> Column:
        return F.min(when(col(name).isNotNull(), struct("event_ts", name)))[name].alias(
            name
        )

    latest_state = F.max(order_state_struct())
    return staged_df.groupBy("order_id").agg(
        *map(get_first_non_null, ("user_id", "product_id", "city")),
        *(F.min(status_timestamp(status)).alias(f"{status}_at") for status in STATUSES),
        latest_state["status"].alias("status"),
        latest_state["amount"].alias("amount"),
        count("*").alias("row_count"),
    )


def status_history(staged_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's status, with version numbers and validity intervals."""
    versions = _find_status_changes(staged_df).measure(
        version_no=row_number(), valid_to=lead_value("event_ts")
    )
    return versions.rows.select(
        "order_id",
        "version_no",
        "status",
        col("event_ts").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def status_transitions(staged_df: DataFrame) -> DataFrame:
    """Compute the frequency and average duration of each status transition, and flag whether it is valid."""
    transitions_df = (
        _find_status_changes(staged_df)
        .measure(since=lag_value("event_ts"))
        .rows.dropna(subset="since")
    )
    duration_micros = micros_between("since", "event_ts").cast("decimal(20,0)")
    totals_df = transitions_df.groupBy(
        "from_status", col("status").alias("to_status")
    ).agg(count("*").alias("move_count"), F.sum(duration_micros).alias("micros"))
    return totals_df.select(
        "from_status",
        "to_status",
        "move_count",
        percent_of_group("move_count", "from_status").alias("share_pct"),
        (ratio("micros", "move_count") / 1e6).alias("avg_seconds"),
        array("from_status", "to_status")
        .isin(*(lit(list(transition)) for transition in VALID_TRANSITIONS))
        .alias("is_regular"),
    )


def ordered_funnel(staged_df: DataFrame) -> DataFrame:
    """Count the orders that reached each funnel step in sequence, and those cancelled, per placement date."""
    status = col("status")
    # Timestamp ties are sorted by funnel step, so the running max means "at or before this time".
    progress = (
        _build_order_timelines(staged_df)
        .measure(was_placed=running_max(status == "placed"))
        .where(col("was_placed"))
        .measure(was_confirmed=running_max(status == "confirmed"))
    )
    orders_df = progress.rows.groupBy("order_id").agg(
        to_date(F.min("event_ts")).alias("placed_date"),
        bool_or("was_confirmed").alias("was_confirmed"),
        F.min(when(col("was_confirmed"), status_timestamp("shipped"))).alias(
            "shipped_at"
        ),
        F.max(status_timestamp("delivered")).alias("last_delivered_at"),
        bool_or(status == "cancelled").alias("was_cancelled"),
    )
    return (
        orders_df.groupBy("placed_date")
        .agg(
            count("*").alias("placed"),
            count_if("was_confirmed").alias("confirmed"),
            count("shipped_at").alias("shipped"),
            count_if(col("last_delivered_at") >= col("shipped_at")).alias("delivered"),
            count_if("was_cancelled").alias("cancelled"),
        )
        .withColumn("completion_pct", percent("delivered", "placed"))
    )


def placed_orders(staged_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per placed order with its earliest ``placed_at``, ``delivered_at`` and ``cancelled_at``.

    The city and ``extra_cols`` come from the earliest placed event, with ties broken by city in ascending order.
    """
    placement = when(
        col("status") == "placed", struct("event_ts", *nulls_last("city"), *extra_cols)
    )
    orders_df = (
        staged_df.where(col("status").isin("placed", *FINAL_STATUSES))
        .groupBy("order_id")
        .agg(
            F.min(placement).alias("placement"),
            F.min(status_timestamp("delivered")).alias("delivered_at"),
            F.min(status_timestamp("cancelled")).alias("cancelled_at"),
        )
    )
    return orders_df.dropna(subset="placement").select(
        "order_id",
        col("placement.event_ts").alias("placed_at"),
        "delivered_at",
        "cancelled_at",
        *(f"placement.{name}" for name in ("city", *extra_cols)),
    )


def delivery_hours() -> Column:
    """Return hours from placement to delivery for :func:`placed_orders`, or null if undelivered or negative."""
    return when(
        col("delivered_at") >= col("placed_at"),
        hours_between("placed_at", "delivered_at"),
    )


def delivery_percentiles(
    staged_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles and the maximum of placement-to-delivery hours per city."""
    durations_df = (
        placed_orders(staged_df)
        .select("city", delivery_hours().alias("hours"))
        .dropna(subset="hours")
    )
    histogram_df = materialize(
        durations_df.groupBy("city", "hours").agg(count("*").alias("orders"))
    )
    cumulative_counts = ordered_groups(histogram_df, ["city"], ["hours"]).measure(
        so_far=running_sum("orders"), in_all=group_sum("orders")
    )

    def compute_percentile(percentile: int) -> Column:
        meets_percentile = col("so_far") * 100 >= col("in_all") * percentile
        return F.min(when(meets_percentile, col("hours"))).alias(f"p{percentile}_hours")

    return cumulative_counts.rows.groupBy("city").agg(
        F.sum("orders").alias("order_count"),
        *map(compute_percentile, percentiles),
        F.max("hours").alias("max_hours"),
    )


def open_backlog(
    staged_df: DataFrame, period: Period, stalled_after_days: int = 3
) -> DataFrame:
    """Compute end-of-day snapshots of the open order count, open amount and stalled order count per status.

    This avoids exploding each order into one row per open day. Each state emits a delta when it enters
    the backlog and when it leaves, and a running sum over the calendar gives the daily totals.
    """
    # Clamp earlier events to the first day of the period. Each order then has at most one row per day.
    effective_date = greatest("order_date", lit(period.first))
    open_states_df = (
        staged_df.where(col("order_date") <= period.last)
        .groupBy("order_id", effective_date.alias("since"))
        .agg(F.max(order_state_struct()).alias("state"))
        .withColumn(
            "until", lead("since").over(Window.partitionBy("order_id").orderBy("since"))
        )
        .select("since", "until", "state.*")
        .where(col("status").isin(*OPEN_STATUSES))
    )
    stall_date = least(
        greatest(date_add(to_date("event_ts"), stalled_after_days), "since"), "until"
    )
    deltas = array(
        _backlog_change(col("since"), opened=1, stalled=0),
        _backlog_change(stall_date, opened=0, stalled=1),
        _backlog_change(col("until"), opened=-1, stalled=-1),
    )
    daily_deltas_df = (
        open_states_df.select("status", "amount", inline(deltas))
        .groupBy("snapshot_date", "status")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum(col("opened") * col("amount")).alias("amount"),
            F.sum("stalled").alias("stalled"),
        )
    )
    calendar_df = period.calendar(staged_df.sparkSession, "snapshot_date")
    spine_df = calendar_df.withColumn("status", explode(lit(list(OPEN_STATUSES))))
    running_window = Window.partitionBy("status").orderBy("snapshot_date")
    return spine_df.join(daily_deltas_df, ["snapshot_date", "status"], "left").select(
        "snapshot_date",
        "status",
        count_or_zero(F.sum("opened").over(running_window)).alias("open_orders"),
        money_or_zero(F.sum("amount").over(running_window)).alias("open_amount"),
        count_or_zero(F.sum("stalled").over(running_window)).alias("stalled_orders"),
    )


def outcome_probabilities(staged_df: DataFrame) -> DataFrame:
    """Compute the probability of ending delivered, cancelled or stalled, per payment method and open status.

    The observed transitions define an absorbing Markov chain. An order's transitions stop at its first
    final status, and an order that never reaches one is treated as stalled.
    """
    timelines = _build_order_timelines(staged_df, "payment_method").measure(
        has_ended=running_max(col("status").isin(*FINAL_STATUSES)),
        next_status=lead_value("status"),
    )
    is_transition = ~col("has_ended") & ~col("next_status").eqNullSafe(col("status"))
    # Keep non-transition events (null target) until the order's payment method is derived from all its events.
    transitions_df = (
        timelines.rows.withColumn(
            "target", when(is_transition, coalesce("next_status", lit("stalled")))
        )
        .groupBy("order_id", "status", "target")
        .agg(count("*").alias("moves"), F.min("payment_method").alias("payment_method"))
        .withColumn(
            "payment_method",
            F.min("payment_method").over(Window.partitionBy("order_id")),
        )
        .dropna(subset="target")
    )

    def compute_probability(source: str, target: str) -> Column:
        outgoing_count = when(col("status") == source, col("moves"))
        probability = ratio(
            F.sum(when(col("target") == target, outgoing_count)), F.sum(outgoing_count)
        )
        return coalesce(probability, lit(0.0)).alias(f"{source}_{target}")

    state_pairs = (
        pair
        for pair in permutations((*OPEN_STATUSES, *END_STATES), 2)
        if pair[0] in OPEN_STATUSES
    )
    probabilities_df = transitions_df.groupBy("payment_method").agg(
        *(compute_probability(*pair) for pair in state_pairs)
    )
    weights_df = probabilities_df.select(
        "payment_method", inline(array(*map(_absorption_weights, OPEN_STATUSES)))
    )
    total_weight = sum(col(end_state) for end_state in END_STATES)
    return weights_df.where(total_weight > 0).select(
        "payment_method",
        "status",
        *(
            ratio(end_state, total_weight).alias(f"p_{end_state}")
            for end_state in END_STATES
        ),
    )


def _absorption_weights(start: str) -> Column:
    """Compute unnormalized absorption probabilities for each end state, from one of the three open statuses.

    If Q is the transition matrix among open statuses, the expected visit counts are a row of the inverse of
    I - Q. The adjugate gives that row up to a common factor, and is exactly 0 for unreachable statuses.
    """
    status_a, status_b = (status for status in OPEN_STATUSES if status != start)

    def get_prob(source: str, target: str) -> Column:
        return col(f"{source}_{target}")

    visit_weights = {
        start: 1 - get_prob(status_a, status_b) * get_prob(status_b, status_a),
        status_a: get_prob(start, status_a)
        + get_prob(start, status_b) * get_prob(status_b, status_a),
        status_b: get_prob(start, status_b)
        + get_prob(start, status_a) * get_prob(status_a, status_b),
    }
    weight_cols = (
        sum(
            weight * get_prob(status, end_state)
            for status, weight in visit_weights.items()
        ).alias(end_state)
        for end_state in END_STATES
    )
    return struct(lit(start).alias("status"), *weight_cols)


def _build_order_timelines(staged_df: DataFrame, *extra_cols: str) -> OrderedGroups:
    """Return each order's distinct events, including ``extra_cols``, sorted by time and then by status step."""
    events_df = staged_df.select("order_id", "event_ts", "status", *extra_cols)
    return ordered_groups(
        events_df,
        ["order_id"],
        ["event_ts", status_step(), *extra_cols],
        merge_copies=True,
    )


def _find_status_changes(staged_df: DataFrame) -> OrderedGroups:
    """Return the events that change an order's status, with the previous status as ``from_status``."""
    timelines = _build_order_timelines(staged_df).measure(
        from_status=lag_value("status")
    )
    return timelines.where(~col("from_status").eqNullSafe(col("status")))


def _backlog_change(snapshot_date: Column, opened: int, stalled: int) -> Column:
    return struct(
        snapshot_date.alias("snapshot_date"),
        lit(opened).alias("opened"),
        lit(stalled).alias("stalled"),
    )
