"""Where jobs write, and how.

Jobs never overwrite a path they read: every run writes under a fresh folder
below the shared root.  The shared root is the cluster's checkpoint folder
(``spark.checkpoint.dir`` or the one set on the SparkContext), so written
tables survive the loss of any executor, and lineage is cut by reading the
written table back instead of recomputing it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    A local-mode session without one (a single machine, as in tests) gets a
    fresh folder of its own; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stellate-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared output folder: set spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir(...) before running a job that writes"
        )
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """A folder no earlier run used: ``out`` if given, else a new one under the shared root."""
    if out:
        return out.rstrip("/")
    return f"{shared_root(spark)}/stellate/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    ``mode("overwrite")`` only ever replaces a path that the caller owns for
    this run; reading it back cuts the lineage so later stages reuse the
    written rows instead of recomputing the plan.
    """
    if partition_by:
        # Rows of a folder come together, and Spark splits large folders over tasks and merges small ones by size.
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Make ``df`` the whole content of the catalog table ``name``, which readers know under this name for good.

    The rows are written to a new place below ``folder`` first, and only then is the table pointed there: a load that
    fails leaves the previous content in use, and no reader sees a part of the new one.  Previous files are kept, for
    readers that still use them; remove them when your retention allows.
    """
    spark, path = df.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    write_table(df, path)
    place = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
        spark.catalog.refreshTable(name)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{place}'")
    return spark.table(name)
