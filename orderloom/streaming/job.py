"""Shared streaming job lifecycle: startup, draining, micro-batch dispatch and graceful shutdown."""

import logging
import math
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from orderloom.session import configure, get_shuffle_partitions
from orderloom.sources.files import Location
from orderloom.sources.topic import Topic

TRIGGER_INTERVAL = timedelta(seconds=30)

# State store defaults, applied unless the session overrides them.
_STATE_SETTINGS = {
    # RocksDB keeps state on disk and checkpoints only the changelog, so state can exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a job temporarily changes the session config, so jobs start one at a time.
_start_lock = threading.Lock()

logger = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming plan over messages, with an idempotent write for each output micro-batch.

    The checkpoint and the job's tables share one folder on shared storage and must stay consistent
    with each other. To start from scratch, use a new folder.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def plan(self, messages: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write`."""

    @abstractmethod
    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch, which may be empty. Must be idempotent, as a batch id is replayed after a failure.

        Evaluating the rows is what commits a stateful plan's state, so evaluate all of them, and cache
        anything that is used more than once.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def flush(self) -> None:
        """Write any rows buffered while waiting for more messages. Called when the job ends or becomes idle."""

    def start(
        self,
        topic: Topic,
        limit: int | None = None,
        every: timedelta | None = TRIGGER_INTERVAL,
    ) -> "RunningJob":
        """Start the query with trigger interval ``every``. If it is None, process the available data and stop.

        ``limit`` caps each batch, in messages for a Kafka topic or in files for a folder.
        """
        return RunningJob(self, topic.stream(limit), every)

    def drain(self, topic: Topic, limit: int | None = None) -> None:
        """Process all messages that the checkpoint has not seen, then return."""
        self.start(topic, limit, every=None).wait()

    def last_committed_batch(self) -> int | None:
        """Return the id of the latest batch committed to the checkpoint, or None if there is none."""
        commit_files = Location(self.spark, f"{self.checkpoint}/commits").names()
        return max((int(name) for name in commit_files if name.isdigit()), default=None)


class RunningJob:
    """A handle to a started job. ``query`` is its ``StreamingQuery``."""

    def __init__(
        self, job: StreamJob, messages: DataFrame, every: timedelta | None
    ) -> None:
        self._job = job
        self._writing = threading.Lock()
        self._stopping = threading.Event()
        self._declined_batch = False
        self._last_written = time.monotonic()
        self._idle_after = 2 * every.total_seconds() if every else math.inf
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = (
            job.plan(messages)
            .writeStream.outputMode(job.output_mode)
            .foreachBatch(self._on_batch)
        )
        with _start_lock, _stream_settings(job):
            self.query = (
                writer.option("checkpointLocation", job.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def wait(self, timeout: float | None = None) -> bool:
        """Wait for the job to terminate, raising its error if it failed. Return False on timeout.

        The job is flushed if it has terminated or has had no batch for two trigger intervals.
        """
        try:
            has_terminated = self.query.awaitTermination(timeout) is not False
        except StreamingQueryException:
            if not self._declined_batch:
                raise
            has_terminated = True
        if has_terminated or time.monotonic() - self._last_written > self._idle_after:
            with self._writing:
                self._job.flush()
        return has_terminated

    def stop(self) -> None:
        """Let the in-flight write finish, then stop. A batch that starts meanwhile is deferred to the next run."""
        self._stopping.set()
        with self._writing:
            logger.info("stopping %s", type(self._job).__name__)
        self.query.stop()

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        with self._writing:
            if self._stopping.is_set():
                self._declined_batch = True
                raise InterruptedError(f"batch {batch_id} is left for the next run")
            self._job.write(_rebind_to_session(self._job.spark, rows), batch_id)
            self._last_written = time.monotonic()


def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a batch to the main session, because a stateful stream's session disables adaptive query execution."""
    view_name = f"batch_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(f"global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _stream_settings(job: StreamJob) -> Iterator[None]:
    """Apply the streaming defaults while a query starts, then restore the session config. The query keeps a copy."""
    spark = job.spark
    defaults = _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
