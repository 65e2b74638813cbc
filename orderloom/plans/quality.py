"""Data quality tests: declarations per model and column, checks that return failures, and a summary report."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from orderloom.functions.numbers import count_or_zero
from orderloom.schema import STATUSES

# A declaration maps model -> column -> checks: "not_null", "unique" or {"accepted_values": [...]}.
# For "unique", comma-separated column names define a composite key.
Check = str | Mapping[str, Sequence[Any]]
Declaration = Mapping[str, Mapping[str, Sequence[Check]]]

MODEL_TESTS: Declaration = {
    "stg_orders": {
        "order_id": ["not_null", "unique"],
        "user_id": ["not_null"],
        "amount": ["not_null"],
        "status": ["not_null", {"accepted_values": STATUSES}],
        "city": ["not_null"],
    },
    "mart_daily_revenue": {
        "order_date": ["not_null"],
        "city": ["not_null"],
        "gross_revenue": ["not_null"],
    },
    "mart_top_products": {
        "product_id": ["not_null", "unique"],
        "revenue_rank": ["not_null"],
    },
    "mart_order_funnel": {
        "order_date": ["not_null"],
        "city": ["not_null"],
        "delivery_rate_pct": ["not_null"],
    },
}

_REPORTED_STATUSES = tuple(status.upper() for status in STATUSES)

REPORT_TESTS: Declaration = {
    "stage_by_ingest_date": {
        "order_id": ["unique"],
        "amount_usd": ["not_null"],
    },
    "segment_orders": {
        "order_id": ["unique"],
        "amount_usd": ["not_null"],
        "status_clean": [{"accepted_values": _REPORTED_STATUSES}],
    },
    "city_daily_revenue": {
        "revenue_date,city": ["unique"],
        "total_revenue": ["not_null"],
    },
    "status_share_by_city": {
        "city": ["not_null"],
        "status_clean": [{"accepted_values": _REPORTED_STATUSES}],
    },
    "top_n_products": {
        "product_id": ["not_null"],
        "total_revenue": ["not_null"],
    },
}


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per listed column that is null, with that column's name in ``column_name``."""
    null_columns = array(*(when(col(name).isNull(), name) for name in columns))
    has_null = reduce(operator.or_, (col(name).isNull() for name in columns))
    exploded_df = rows.where(has_null).select(
        explode(null_columns).alias("column_name"), "*"
    )
    return exploded_df.dropna(subset="column_name")


def check_unique(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``. Keys containing nulls are ignored."""
    counts_df = (
        rows.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )
    return counts_df.where(col("row_count") > 1)


def check_accepted_values(
    rows: DataFrame, column: str, values: Sequence[Any]
) -> DataFrame:
    """Return each value not in the accepted list, with its ``row_count``. Nulls are ignored."""
    return (
        rows.where(~col(column).isin(list(values)))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def check_relationship(rows: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return each non-null value missing from the parent's column of the same name, with its ``row_count``."""
    # Pre-aggregate to one row per value so that a hot key does not skew the join.
    counts_df = (
        rows.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return counts_df.join(parent_df, column, "left_anti")


def quality_report(
    models: Mapping[str, DataFrame], declaration: Declaration = MODEL_TESTS
) -> DataFrame:
    """Return one row per declared test with its number of ``failures`` and whether it ``passed``.

    ``failures`` counts null rows for not_null, and distinct failing values for unique and accepted_values.
    """
    result_dfs = [
        result_df.select(lit(model).alias("model"), "*")
        for model, column_checks in declaration.items()
        for result_df in _run_model_tests(models[model], column_checks)
    ]
    if not result_dfs:
        raise ValueError("the declaration has no tests")
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "passed", col("failures") == 0
    )


def _run_model_tests(
    rows: DataFrame, column_checks: Mapping[str, Sequence[Check]]
) -> list[DataFrame]:
    """Return one model's test results. Each uniqueness test needs its own shuffle; the others share a scan."""
    not_null_columns = []
    accepted_values = {}
    result_dfs = []
    for column, checks in column_checks.items():
        for check in checks:
            match check:
                case "not_null":
                    not_null_columns.append(column)
                case {"accepted_values": values}:
                    accepted_values[column] = values
                case "unique":
                    unique_result = _test_result_struct(column, "unique", count("*"))
                    key_columns = [name.strip() for name in column.split(",")]
                    result_dfs.append(
                        check_unique(rows, key_columns).select(
                            inline(array(unique_result))
                        )
                    )
                case _:
                    raise ValueError(f"unknown check {check!r} on column {column}")
    return (
        [_run_value_tests(rows, not_null_columns, accepted_values), *result_dfs]
        if not_null_columns or accepted_values
        else result_dfs
    )


def _run_value_tests(
    rows: DataFrame,
    not_null_columns: Sequence[str],
    accepted_values: Mapping[str, Sequence[Any]],
) -> DataFrame:
    """Count nulls and distinct invalid values in one scan, grouping by invalid values (rows with none share a group)."""
    invalid_values = {
        f"offending_{name}": when(
            ~col(name).isin(list(accepted_values[name])), col(name)
        )
        for name in accepted_values
    }
    null_counts = (
        count_if(col(name).isNull()).alias(f"null_{name}") for name in not_null_columns
    )
    grouped_df = (
        rows.withColumns(invalid_values)
        .groupBy(*invalid_values)
        .agg(count("*"), *null_counts)
    )
    results = [
        _test_result_struct(name, "not_null", count_or_zero(F.sum(f"null_{name}")))
        for name in not_null_columns
    ]
    results += [
        _test_result_struct(
            name, "accepted_values", count_distinct(f"offending_{name}")
        )
        for name in accepted_values
    ]
    return grouped_df.select(inline(array(*results)))


def _test_result_struct(column: str, check: str, failures: Column) -> Column:
    return struct(
        lit(column).alias("column_name"),
        lit(check).alias("check_name"),
        failures.alias("failures"),
    )
