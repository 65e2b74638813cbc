"""Order statuses as numbered steps that sort in lifecycle order."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, struct, when

from orderloom.functions.numbers import as_column
from orderloom.schema import STATUSES


def status_step(status: Column | str = "status") -> Column:
    """Return the 1-based position of a valid status in the order lifecycle."""
    return array_position(lit(list(STATUSES)), as_column(status)).cast("int")


def order_state_struct(event_ts_col: str = "event_ts") -> Column:
    """Build a struct of event time, status and amount whose maximum is an order's latest state.

    Ties on event time are broken by the later lifecycle step, then by the higher amount.
    """
    return struct(
        col(event_ts_col).alias("event_ts"),
        status_step().alias("step"),
        "amount",
        "status",
    )


def status_timestamp(status: str) -> Column:
    """Return the event time if the row has the given status, otherwise null."""
    return when(col("status") == status, col("event_ts"))
