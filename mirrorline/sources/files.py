"""File-based sources: one Parquet dataset per table, and key=value folder trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Write ``df`` as Parquet with one folder per value of the ``by`` columns.

    Rows are clustered by the partition columns, so each task writes few folders.  Spark
    splits what is large for one task, so a folder that holds most of the rows is
    written by as many tasks as its size needs.
    """
    clustered = df.hint("rebalance", *[F.col(c) for c in by])
    clustered.write.mode(mode).partitionBy(*by).parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, data_schema: T.StructType, partition_columns: Sequence[str]
) -> DataFrame:
    """Read a key=value folder tree keeping folder values as text.

    The partition columns are declared as strings in the read schema, so ``007``
    is read back as ``'007'`` instead of being inferred as the integer 7.  This
    avoids flipping the session-wide ``partitionColumnTypeInference`` setting.
    Null and empty-string values both come back as null (they share Hive's
    default-partition folder).
    """
    fields = [f for f in data_schema.fields if f.name not in set(partition_columns)]
    fields += [T.StructField(c, T.StringType(), True) for c in partition_columns]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def query_views(spark: SparkSession, views: Sequence[tuple[str, DataFrame]], sql: str) -> DataFrame:
    """Register lazily read DataFrames as session views, in order, and run ``sql`` over them.

    A name registered twice ends up bound to the later DataFrame, as
    ``createOrReplaceTempView`` replaces the earlier view.  The DataFrames must
    belong to ``spark``.
    """
    for name, df in views:
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
