"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from orderloom.session import is_local_mode
from orderloom.sources.files import Location

_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a session in a single process may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under this application's scratch directory."""
    root = _roots.setdefault(
        spark.sparkContext, f"{get_checkpoint_dir(spark)}/orderloom-{uuid.uuid4().hex}"
    )
    return f"{root}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. It also gives Spark accurate size statistics, which it
    checks against the broadcast threshold when choosing a join strategy.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "step"))


class IterationCheckpoint:
    """A checkpoint for iterative computations that keeps at most two iterations in scratch storage."""

    def __init__(self) -> None:
        self._current: Location | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint."""
        path = new_scratch_path(rows.sparkSession, "step")
        materialized_df = _write_and_read_back(rows, path)
        if self._current is not None:
            self._current.remove()
        self._current = Location(rows.sparkSession, path)
        return materialized_df


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. This leaves no files behind, which suits long-running jobs."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory. DataFrames backed by it can no longer be read."""
    root = _roots.pop(spark.sparkContext, None)
    if root is not None:
        Location(spark, root).remove()


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Use an isolated scratch directory within a ``with`` block, and delete it on exit."""
    outer_root = _roots.pop(spark.sparkContext, None)
    try:
        yield
    finally:
        clear_scratch(spark)
        if outer_root is not None:
            _roots[spark.sparkContext] = outer_root
