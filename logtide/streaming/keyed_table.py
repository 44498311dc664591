"""A table of the latest value per key that a stream keeps up to date and others can read at any time.

Keys are dealt into buckets by hash.  A batch rewrites only the buckets it
changes, under its own version, and then adds a manifest that says which
version of each bucket is current.  The manifest is one file that appears
whole, so readers see all of a batch or nothing of it, and a batch that runs
again replaces its own version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logtide.sources.logs import ARRIVAL, USER_LOG
from logtide.streaming.topics import BatchTables, start_unread


class KeyedTable:
    """The table in ``folder``; ``buckets`` must stay the same for all of its life.

    A bucket is rewritten by one task, so choose as many as keep it in a
    task's reach: about one for every million keys.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64, schema: StructType = USER_LOG) -> None:
        self.spark, self.folder, self.buckets, self.schema = spark, folder.rstrip("/"), buckets, schema

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _manifest(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/manifests/at={version}")

    def _stored(self, manifest: DataFrame) -> DataFrame:
        """Records in the buckets of ``manifest``; those of deleted keys have no value."""
        paths = [f"{self.folder}/data/version={r['version']}/bucket={r['bucket']}" for r in manifest.collect()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def apply(self, changes: DataFrame, version: int) -> None:
        """Write version ``version`` (from 0 on), its predecessor with ``changes``: log records, of which a null value deletes its key.

        The last record to arrive decides, also against records of earlier
        versions, so deleted keys are remembered.
        """
        keyed = changes.filter("key is not null").withColumn("bucket", self._bucket(F.col("key"))).persist()
        changed = [r["bucket"] for r in keyed.select("bucket").distinct().collect()]
        manifest = self._manifest(version - 1) if version else self.spark.createDataFrame([], "bucket int, version int")
        before = self._stored(manifest.filter(F.col("bucket").isin(changed)))
        keyed = keyed.unionByName(before.withColumn("bucket", self._bucket(F.col("key"))))
        record = F.struct(*(c for c in changes.columns if c != "key"))
        latest = keyed.groupBy("bucket", "key").agg(F.max_by(record, F.struct(*ARRIVAL)).alias("last")).select("bucket", "key", "last.*")
        latest.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/data/version={version}")
        kept = manifest.filter(~F.col("bucket").isin(changed))
        now = self.spark.createDataFrame([(b, version) for b in changed], "bucket int, version int")
        kept.unionByName(now).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/manifests/at={version}")
        keyed.unpersist()

    def _current(self) -> DataFrame:
        """The newest manifest."""
        manifests = self.spark.read.parquet(f"{self.folder}/manifests")
        newest = manifests.agg(F.max("at")).first()[0]
        return manifests.filter(F.col("at") == newest)

    def read(self) -> DataFrame:
        """The latest record of every key that isn't deleted."""
        return self._stored(self._current()).filter("value is not null")

    def lookup(self, key: str) -> DataFrame:
        """The latest record of ``key``, or no row; only its bucket is read."""
        bucket = self.spark.range(1).select(self._bucket(F.lit(key))).first()[0]
        return self._stored(self._current().filter(F.col("bucket") == bucket)).filter((F.col("key") == key) & F.col("value").isNotNull())


def run_keyed_table(
    spark: SparkSession, input_path: str, table: KeyedTable, checkpoint: str | None = None, once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Keep ``table`` at the latest user record of every key; each micro-batch is one version."""

    def handle(fresh: DataFrame, batch_id: int, _: BatchTables) -> None:
        table.apply(fresh, batch_id)

    return start_unread(spark, input_path, USER_LOG, checkpoint, "keyed-table", once, max_files, handle)
