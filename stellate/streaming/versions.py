"""Versioned tables for micro-batch state kept outside the state store.

A table is a folder of versions ``v=<batch id>``; a version counts once its
write has committed (Spark leaves ``_SUCCESS``).  Batch ``b`` always builds on
the newest committed version older than ``b``, so replaying ``b`` after a
crash recomputes and rewrites exactly the same version, and no job ever
overwrites the version it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(path: str, batch_id: int) -> str:
    return f"{path}/v={batch_id}"


def latest_before(spark: SparkSession, path: str, batch_id: int | None = None) -> str | None:
    """Path of the newest committed version older than ``batch_id`` (any version if None)."""
    versions = [v for v in committed_versions(spark, path) if batch_id is None or v < batch_id]
    return version_path(path, versions[-1]) if versions else None


def read_latest(spark: SparkSession, path: str, schema, batch_id: int | None = None) -> DataFrame | None:
    found = latest_before(spark, path, batch_id)
    return spark.read.schema(schema).parquet(found) if found else None


def write_version(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    target = version_path(path, batch_id)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def batch_folders(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """Committed ``batch=<id>`` folders of an append-only, per-batch table."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            bid = int(name[len("batch="):])
            if before is None or bid < before:
                out.append(status.getPath().toString())
    return out


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The rest of the names of the folders in ``path`` that begin with ``prefix``."""
    fs, p, _ = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)
