"""Money and percentage expressions. Rounded results use decimal arithmetic for exact half-up rounding."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DecimalType

from orderloom.schema import MONEY, MONEY_MEAN, MONEY_TOTAL

_COUNT_TYPE = DecimalType(20, 0)


def as_column(value: Column | str) -> Column:
    """Return a Column, treating a string as a column name as built-in Spark functions do."""
    return col(value) if isinstance(value, str) else value


def round_to_cents(number: Column | str) -> Column:
    """Round a number's shortest decimal representation to cents. Return null if it is non-finite or overflows."""
    return as_column(number).try_cast(MONEY)


def money_or_zero(total: Column | str) -> Column:
    """Coalesce a null monetary total to 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)


def count_or_zero(count: Column | str) -> Column:
    """Coalesce a null count to 0."""
    return coalesce(count, lit(0)).cast("bigint")


def mean_money(amount: Column | str) -> Column:
    """Aggregate to a mean with six decimal places, avoiding the intermediate double in Spark's ``avg``."""
    return try_divide(F.sum(amount), F.count(amount)).cast(MONEY_MEAN)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return ratio(numerator, denominator) * 100


def rounded_percent(
    numerator: Column | str,
    denominator: Column | str,
    result_type: str = "decimal(20,2)",
) -> Column:
    """Return one count as a percentage of another, rounded half up: 23 of 160 is 14.38 (14.37 with doubles)."""
    return try_divide(
        (as_column(numerator) * 100).cast(_COUNT_TYPE),
        as_column(denominator).cast(_COUNT_TYPE),
    ).cast(result_type)


def percent_of_group(measure: str, *keys: str) -> Column:
    """Return each row's measure as a percentage of its group's total. Intended for pre-aggregated rows."""
    return percent(measure, F.sum(measure).over(Window.partitionBy(*keys)))
