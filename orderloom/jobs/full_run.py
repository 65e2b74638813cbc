"""End-to-end pipeline from topic ingestion to tested marts."""

from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.jobs.refresh import QualityOutcome, refresh_marts, run_data_tests
from orderloom.sources.files import Location
from orderloom.sources.raw_store import RawStore
from orderloom.sources.topic import Topic
from orderloom.sources.warehouse import Namespace
from orderloom.streaming.ingest import OrderIngest


def run_full_pipeline(
    topic: Topic,
    base_dir: str,
    target: Namespace,
    seed_df: DataFrame | None = None,
    clock: datetime | None = None,
    limit: int | None = None,
) -> QualityOutcome:
    """Ingest the topic's new messages, rebuild the core marts from the full raw table and test them.

    ``base_dir`` contains the raw table and the checkpoint, so reruns without new messages are idempotent.
    ``seed_df`` seeds the raw table on the first run. The marts are written even if tests fail.
    """
    spark = target.spark
    store = RawStore(spark, f"{base_dir}/raw")
    seed_marker = Location(spark, base_dir) / "_seeded"
    if seed_df is not None and not seed_marker.exists():
        store.write_batch(seed_df, batch_id=0)
        seed_marker.touch()

    OrderIngest(spark, f"{base_dir}/ingest", store, clock).drain(topic, limit)
    raw_df = store.rows()
    refresh_marts(raw_df, target)
    return run_data_tests(raw_df, target)
