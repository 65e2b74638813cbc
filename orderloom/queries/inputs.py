"""Shared query inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.refresh import CORE_MARTS, refresh_marts
from orderloom.plans.staging import stage_orders
from orderloom.sources.dataset import table_path
from orderloom.sources.raw_store import scan_raw
from orderloom.sources.topic import FolderTopic
from orderloom.sources.warehouse import Namespace


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders table from the data directory."""
    return scan_raw(spark, table_path(data_dir, "raw_orders"))


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw rows with normalized string columns."""
    return stage_orders(raw_orders(spark, data_dir))


def order_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return a topic backed by the archived messages in the data directory."""
    return FolderTopic(spark, table_path(data_dir, "order_messages"))


def build_temp_marts(
    raw: DataFrame, mart_names: Sequence[str] = CORE_MARTS
) -> Namespace:
    """Build the given marts from raw rows in a new scratch namespace and return the namespace."""
    namespace = Namespace.scratch(raw.sparkSession, "analytics")
    refresh_marts(raw, namespace, mart_names)
    return namespace
