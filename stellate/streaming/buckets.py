"""A keyed table that micro-batches change in place, one bucket at a time.

Rows are dealt to buckets by the hash of some columns.  A batch writes only the buckets that it touches, all of them under
its own id (``v=<batch>/bucket=<n>``), and leaves the files of the others alone; a bucket's rows are those of its newest
committed version.  Batch ``b`` builds on versions older than ``b``, so a replay writes the same again.

Once a later batch runs, a bucket's replaced versions are never read again.  Those that the running job wrote itself are
removed then; what an earlier run left behind is kept, one version of each bucket a run at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.streaming.versions import child_folders, committed_versions, remove_folder, version_path

#: Part of the layout: a table keeps the count it was started with.
BUCKETS = 32


class BucketTable:
    """The table at ``path`` with rows of ``schema``, dealt out by ``columns``, as one run of a job sees it."""

    def __init__(self, spark: SparkSession, path: str, schema, columns: list[str]):
        self.spark, self.path, self.schema, self.columns = spark, path, schema, columns
        self._written: set[int] = set()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.columns), F.lit(BUCKETS)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into, at most all of them."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def _newest(self, before: int | None) -> dict[int, int]:
        """The newest version of every bucket, of those older than ``before`` if given."""
        found = {}
        for version in committed_versions(self.spark, self.path):
            if before is None or version < before:
                found |= {int(b): version for b in child_folders(self.spark, version_path(self.path, version), "bucket=")}
        return found

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of all buckets, or of ``buckets``, as they are now or were before batch ``before``."""
        paths = [f"{version_path(self.path, v)}/bucket={b}" for b, v in self._newest(before).items() if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the buckets that ``rows`` fall into, and remove what the versions before had replaced already."""
        newest = self._newest(batch_id)
        for version in [v for v in self._written if v < batch_id and v not in newest.values()]:
            remove_folder(self.spark, version_path(self.path, version))
            self._written.discard(version)
        dealt = rows.withColumn("bucket", self.bucket()).hint("rebalance", F.col("bucket"))
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(version_path(self.path, batch_id))
        self._written.add(batch_id)
