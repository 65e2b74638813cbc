"""Read the shop's tables from a data directory of ``<name>.parquet`` files or subdirectories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.session import configure


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return with_utc_times(spark.read.parquet(table_path(data_dir, name)))


def with_utc_times(rows: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns to ``timestamp``, interpreting their values as UTC."""
    configure(rows.sparkSession)
    ntz_columns = [
        name for name, data_type in rows.dtypes if data_type == "timestamp_ntz"
    ]
    return rows.withColumns({name: col(name).cast("timestamp") for name in ntz_columns})
