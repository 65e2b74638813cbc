"""Partitioned Parquet tables with idempotent writes that are safe to retry after a failure."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from orderloom.functions.numbers import as_column
from orderloom.operators.joins import join_null_safe
from orderloom.session import configure
from orderloom.sources.files import Location
from orderloom.sources.scratch import cached


class PartitionedTable:
    """A partitioned Parquet table with an explicit schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = configure(spark)
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        Location(self.spark, self.path).make_folder()

    def is_empty(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self.partitions()

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame before the first write.

        ``only`` restricts the read to the given values of the first partition column. Unlike a filter,
        this also avoids listing the files of other partitions.
        """
        values = [value for value in self.partitions() if only is None or value in only]
        if not values:
            return empty_dataframe(self.spark, self.schema)
        paths = (
            [self.path]
            if only is None
            else [f"{self.path}/{self.partition_by[0]}={value}" for value in values]
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
        sorted_df = self._spread(self._conform(rows)).sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.partition_by))

    def partitions(self) -> list[str]:
        """Return the existing values of the first partition column as strings."""
        prefix = f"{self.partition_by[0]}="
        names = Location(self.spark, self.path).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file each and large ones are split across tasks."""
        return rows.hint("rebalance", *self.partition_by)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )


class AppendTable(PartitionedTable):
    """An append-only table partitioned by batch ID. A replayed batch overwrites only its own partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        super().__init__(
            spark,
            path,
            f"{schema_ddl}, batch_id bigint",
            [*partition_by, "batch_id"],
            sort_by,
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append one batch."""
        self.replace_partitions(rows.withColumn("batch_id", lit(batch_id)))

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Skip the rebalance shuffle when the whole batch goes to a single partition directory."""
        return rows if self.partition_by == ("batch_id",) else super()._spread(rows)


class MergeTable(PartitionedTable):
    """A table that merges each batch by rewriting only the affected partitions.

    The merged partitions are written to a staging directory and then copied into the table. If the
    application crashes during the copy, the next merge completes it, and the latest batch is never
    applied twice. Only a single writer per table is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, [partition_column], sort_by)
        self.divided_by = partition_column
        self._side_path = f"{path}/_merge/rows"

    def upsert(self, changes_df: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Upsert the changes, replacing all existing rows with the same keys. Key matching is null-safe."""

        def merge_fn(existing_df: DataFrame) -> DataFrame:
            return join_null_safe(
                existing_df, changes_df.select(*keys), keys, "left_anti"
            ).unionByName(changes_df)

        self._merge(changes_df, batch_id, merge_fn)

    def add(
        self,
        increments_df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        running: Sequence[str] = (),
    ) -> None:
        """Add the increments to the measures of existing rows with the same keys, inserting rows for new keys.

        Columns in ``running`` are non-decreasing running totals, so they are merged with max instead of sum.
        """
        group_keys = [self.divided_by, *keys]
        measures = [name for name in self.schema.names if name not in group_keys]
        agg_exprs = [
            (F.max(name) if name in running else F.sum(name)).alias(name)
            for name in measures
        ]

        def merge_fn(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(increments_df)
                .groupBy(*group_keys)
                .agg(*agg_exprs)
            )

        self._merge(increments_df, batch_id, merge_fn)

    def recover(self) -> None:
        """Apply any merge that is fully staged but not yet marked as applied."""
        staging_dir = Location(self.spark, self._side_path)
        for name in staging_dir.names():
            if name.startswith("_staged_"):
                self.replace_partitions(self._staged_rows())
                for value in (staging_dir / "_emptied").read_text().split():
                    empty_df = empty_dataframe(self.spark, self.schema).drop(
                        self.divided_by
                    )
                    empty_df.write.parquet(
                        f"{self.path}/{self.divided_by}={value}", mode="overwrite"
                    )
                (staging_dir / name).rename(
                    staging_dir / name.replace("_staged_", "_applied_")
                )

    def _merge(
        self,
        changes_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        removes: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``changes_df`` with ``merge_fn`` applied to their existing rows.

        The changes are fully evaluated exactly once, even for a replayed batch, as stateful streaming requires.
        Set ``removes`` if the merge deletes rows and may leave a partition empty.
        """
        self.recover()
        staging_dir = Location(self.spark, self._side_path)
        first_batch_marker = staging_dir / f"_first_{batch_id}"
        if self.is_empty() or first_batch_marker.exists():
            # With no existing data to protect, the first batch skips staging and overwrites itself on replay.
            first_batch_marker.touch()
            self.replace_partitions(changes_df)
            return
        with cached(changes_df):
            affected = get_partition_values(changes_df, self.divided_by)
            if not affected or (staging_dir / f"_applied_{batch_id}").exists():
                return
            self._conform(merge_fn(self.read(only=affected))).write.parquet(
                self._side_path, mode="overwrite"
            )
        non_empty = (
            get_partition_values(self._staged_rows(), self.divided_by)
            if removes
            else affected
        )
        (staging_dir / "_emptied").write_text(" ".join(set(affected) - set(non_empty)))
        (staging_dir / f"_staged_{batch_id}").touch()
        self.recover()

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._side_path)


class RevisableTable(MergeTable):
    """A table partitioned by batch ID, where a batch may occasionally retract rows from earlier batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, batch_id bigint", "batch_id")

    def read_before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before ``batch_id``."""
        self.recover()
        return self.read().where(col("batch_id") < batch_id)

    def write_batch(
        self, rows: DataFrame, batch_id: int, retracted_df: DataFrame | None = None
    ) -> None:
        """Idempotently append one batch and delete ``retracted_df``, whose rows come from :meth:`read_before`."""
        inserts_df = self._conform(rows.withColumn("batch_id", lit(batch_id)))
        if retracted_df is None:
            self.replace_partitions(inserts_df)
            return
        changes_df = inserts_df.unionByName(retracted_df)
        is_insert = col("batch_id") == batch_id

        def merge_fn(existing_df: DataFrame) -> DataFrame:
            return existing_df.exceptAll(changes_df.where(~is_insert)).union(
                changes_df.where(is_insert)
            )

        self._merge(changes_df, batch_id, merge_fn, removes=True)

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Skip the rebalance shuffle, since each batch goes to a single partition directory."""
        return rows


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{schema_ddl}>) AS blank) LIMIT 0"
    )


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the hash bucket of a key column. Partitioning by it lets a lookup of a few keys read few partitions."""
    return pmod(xxhash64(key), lit(num_buckets))


def get_partition_values(rows: DataFrame, column: Column | str) -> list[str]:
    """Collect a partition column's distinct non-null values as strings. The partition count bounds the result size."""
    values_df = rows.select(as_column(column).cast("string")).dropna().distinct()
    return sorted(value for (value,) in values_df.collect())
