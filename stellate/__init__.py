"""stellate: relational consistency and star-schema loading on Spark.

Jobs are plain functions from a SparkSession and a folder of Parquet tables to
DataFrames.  Generic operators live in ``stellate.operators``, column helpers
in ``stellate.functions``, readers and writers in ``stellate.sources``, the bank,
forum and warehouse jobs in ``stellate.plans`` and the streaming jobs in
``stellate.streaming``.
"""

__version__ = "0.1.0"
