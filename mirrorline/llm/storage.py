"""What jobs of this package share: written tables, Arrow functions on executors, and quoted names."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorline.workspace import new_run_dir

_LIBRARY = Path(__file__).resolve().parent.parent
_sent_to: set[str] = set()
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return a DataFrame over it.

    Later steps then neither recompute ``df`` nor depend on the executor that
    made it.  Parquet keeps the columns compressed and lets a step read only
    those it needs.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files that ``materialize`` wrote for this table, once nothing that is still to run reads them."""
    folder = _folders.pop(table, None)
    if folder is not None:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def map_batches(
    df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str
) -> DataFrame:
    """``df.mapInArrow``, on executors that may not have this library installed."""
    send_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def send_library(spark: SparkSession) -> None:
    """Send this library's source files to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId in _sent_to or not _LIBRARY.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="library-")) / f"{_LIBRARY.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as files:
        for source in sorted(_LIBRARY.rglob("*.py")):
            files.write(source, source.relative_to(_LIBRARY.parent))
    context.addPyFile(str(archive))
    _sent_to.add(context.applicationId)


def quoted(name: str) -> str:
    """A column name as it is written in an expression, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def packed(names: list[str]) -> Column:
    """The named columns as one column ``row``, so that they can't clash with a job's own columns."""
    return F.struct(*[F.col(quoted(c)).alias(c) for c in names] or [F.lit(0).alias("_")]).alias("row")


def unpacked(names: list[str]) -> list[Column]:
    """The columns that ``packed`` put into ``row``."""
    return [F.col("row").getField(c).alias(c) for c in names]
