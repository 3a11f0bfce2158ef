"""Target tables: replace, append, delete-all, namespace reset and listing.

Plain Parquet tables in a session or Hive catalog cannot be replaced
atomically: ``CREATE OR REPLACE ... AS`` is refused, and a failed
``mode("overwrite")`` loses the old rows.  So every rewrite writes a new
*version* folder, and only after that write has succeeded is the public name
pointed at it with ``CREATE OR REPLACE VIEW``.  Readers always see a complete
version; a failed write leaves the previous one in place.  Appends add files to
the current version.  Old versions are kept on disk; removing them is left to
the table owner.

Keyed replicas can be stored bucketed by their key: the version is then a
catalog table (named ``<name>__version_<id>``, hidden from listings) written
with ``bucketBy``, and merges into it shuffle only the incoming rows.

The scheme assumes one writer per table at a time.  It is not a transaction log.
The public name is a view, so SQL that writes to it (``INSERT INTO``, ``TRUNCATE``) is
refused, unless the table was published with ``sql_writes``: its name is then a
table of its own, which is switched to each new version by ``SET LOCATION``.
Such statements change the current version in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PROPERTY = "mirrorline.version_path"
VERSION_TABLE_PROPERTY = "mirrorline.version_table"
VERSION_MARK = "__version_"
SQL_WRITES_PROPERTY = "mirrorline.sql_writes"


def ident(namespace: str, name: str) -> str:
    """Backtick-quoted ``namespace.name`` usable in Spark SQL, whatever characters the name holds."""
    return f"{_q(namespace)}.{_q(name)}"


def namespace_location(spark: SparkSession, namespace: str) -> str:
    """Storage folder of a namespace, as the catalog records it."""
    rows = spark.sql(f"DESCRIBE NAMESPACE {_q(namespace)}").collect()
    info = {r[0]: r[1] for r in rows}
    return info["Location"].rstrip("/")


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    """Whether ``namespace.name`` exists (checked on the qualified name, never the current database)."""
    return spark.catalog.tableExists(ident(namespace, name))


def current_version_path(spark: SparkSession, namespace: str, name: str) -> str | None:
    """Folder of the version the public name points at, or None for tables not written here."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {ident(namespace, name)}").collect()
    props = {r[0]: r[1] for r in rows}
    return props.get(VERSION_PROPERTY)


def replace_table(
    df: DataFrame,
    namespace: str,
    name: str,
    bucket_by: Sequence[str] | None = None,
    buckets: int | None = None,
    in_place: bool = False,
    sql_writes: bool = False,
) -> str:
    """Create ``namespace.name`` from ``df``, or replace its schema and rows.

    ``df`` may read the table it replaces: the new version is written in full
    before the name is switched.  Returns the new version's folder.

    With ``bucket_by`` the version is stored as a table bucketed by those
    columns (``buckets`` buckets, default ``spark.sql.shuffle.partitions``), so
    later joins and merges on those keys read it without shuffling it.  Pass
    ``in_place`` for rows that lie by these buckets already, as after a merge into a
    bucketed table; they are then written without another shuffle.

    With ``sql_writes`` users may change the rows by SQL on the public name.  A name
    published so stays so when later calls replace it without buckets.
    """
    spark = df.sparkSession
    if sql_writes and bucket_by:
        raise ValueError("a bucketed table takes no SQL writes")
    if not bucket_by:
        path = write_version(df, namespace, name)
        if sql_writes and not takes_sql_writes(spark, namespace, name):
            _create_for_sql(spark, namespace, name, path)
        else:
            publish_versions(spark, namespace, {name: path})
        return path
    version = uuid.uuid4().hex
    path = f"{namespace_location(spark, namespace)}/_versions/{_folder(name)}/{version}"
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}{VERSION_MARK}{version}"
    keys = list(bucket_by)
    # Hash-partitioning on the bucket keys first gives one file per bucket.
    clustered = df if in_place else df.repartition(n, *[F.col(_q(k)) for k in keys])
    (
        clustered.write.format("parquet")
        .bucketBy(n, *keys)
        .option("path", path)
        .saveAsTable(ident(namespace, table))
    )
    previous = current_version_table(spark, namespace, name)
    _publish(spark, namespace, name, path, table)
    if previous:
        # Only the catalog entry of the superseded version goes; its files stay.
        spark.sql(f"DROP TABLE IF EXISTS {ident(namespace, previous)}")
    return path


def write_version(df: DataFrame, namespace: str, name: str) -> str:
    """Write ``df`` as a new version of ``namespace.name`` without publishing it; return its folder."""
    path = f"{namespace_location(df.sparkSession, namespace)}/_versions/{_folder(name)}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_versions(spark: SparkSession, namespace: str, paths: Mapping[str, str]) -> None:
    """Point each table name at its written version folder: all names, or none if one fails.

    Only catalog entries change, one right after the other.  If one cannot be
    changed, those changed before it are put back.
    """
    before = {}
    try:
        for name, path in paths.items():
            known = table_exists(spark, namespace, name)
            before[name] = (
                (current_version_path(spark, namespace, name), current_version_table(spark, namespace, name))
                if known else None
            )
            _publish(spark, namespace, name, path)
    except Exception:
        for name, old in before.items():
            if old is None:
                spark.sql(f"DROP VIEW IF EXISTS {ident(namespace, name)}")
            elif old[0] is not None:
                _publish(spark, namespace, name, *old)
        raise
    for old in before.values():
        if old is not None and old[1]:
            # Only the catalog entry of the superseded bucketed version goes; its files stay.
            spark.sql(f"DROP TABLE IF EXISTS {ident(namespace, old[1])}")


def current_version_table(spark: SparkSession, namespace: str, name: str) -> str | None:
    """Catalog table holding the current (bucketed) version, if the table was written bucketed."""
    if not table_exists(spark, namespace, name):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {ident(namespace, name)}").collect()
    return {r[0]: r[1] for r in rows}.get(VERSION_TABLE_PROPERTY)


def bucket_columns(spark: SparkSession, namespace: str, name: str) -> list[str] | None:
    """Bucketing columns of the table's current version, or None when it is not bucketed."""
    table = current_version_table(spark, namespace, name)
    if table is None:
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ident(namespace, table)}").collect()
    info = {r[0]: r[1] for r in rows}
    text = info.get("Bucket Columns")
    return [c.strip().strip("`") for c in text.strip("[]").split(",")] if text else None


def bucket_count(spark: SparkSession, namespace: str, name: str, keys: Sequence[str]) -> int | None:
    """Number of buckets if the table's current version is bucketed by ``keys``, else None."""
    if bucket_columns(spark, namespace, name) != list(keys):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ident(namespace, current_version_table(spark, namespace, name))}").collect()
    return int({r[0]: r[1] for r in rows}["Num Buckets"])


def stage(df: DataFrame, namespace: str, label: str) -> DataFrame:
    """Write ``df`` once to a staging folder of the namespace and return a DataFrame over the files.

    Later steps that must agree on the same rows (a key check and the merge that
    follows it) read the staged copy instead of re-reading a changing source.
    """
    spark = df.sparkSession
    path = f"{namespace_location(spark, namespace)}/_staging/{_folder(label)}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(namespace)}{where}")


def append_rows(df: DataFrame, namespace: str, name: str) -> None:
    """Add rows to an existing table by column position, keeping repeats.

    Columns are matched by position, as ``INSERT INTO`` does, and cast to the
    target's types.
    """
    spark = df.sparkSession
    aligned = align_rows(df, namespace, name)
    table = current_version_table(spark, namespace, name)
    if table is not None:
        aligned.write.insertInto(ident(namespace, table))
        return
    path = current_version_path(spark, namespace, name)
    if path is None:
        aligned.write.insertInto(ident(namespace, name))
        return
    aligned.write.mode("append").parquet(path)
    spark.catalog.refreshByPath(path)


def align_rows(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """``df`` with the column names and types of ``namespace.name``, matched by position."""
    fields = df.sparkSession.table(ident(namespace, name)).schema.fields
    if len(df.columns) != len(fields):
        raise ValueError(f"append to {namespace}.{name}: {len(df.columns)} columns given, {len(fields)} expected")
    numbered = df.toDF(*[f"c{i}" for i in range(len(fields))])
    return numbered.select([F.col(f"c{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])


def delete_all_rows(spark: SparkSession, namespace: str, name: str) -> None:
    """Remove every row of ``namespace.name`` and keep the table with its schema."""
    current = spark.table(ident(namespace, name))
    replace_table(current.limit(0), namespace, name, bucket_by=bucket_columns(spark, namespace, name))


def row_count(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """One-row DataFrame ``row_count`` of a table."""
    return spark.table(ident(namespace, name)).groupBy().count().withColumnRenamed("count", "row_count")


def drop_table(spark: SparkSession, namespace: str, name: str) -> None:
    """Remove the public name (and the catalog entry of a bucketed version); version folders stay on disk."""
    version_table = current_version_table(spark, namespace, name)
    _drop_name(spark, namespace, name)
    spark.sql(f"DROP TABLE IF EXISTS {ident(namespace, name)}")
    if version_table:
        spark.sql(f"DROP TABLE IF EXISTS {ident(namespace, version_table)}")


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Public table names in a namespace (temporary views excluded)."""
    return sorted(
        t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary and VERSION_MARK not in t.name
    )


def reset_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Drop ``namespace`` with every table in it, then recreate it empty.

    The caller asks for this explicitly; incremental replication never does it.
    """
    if location is None and spark.catalog.databaseExists(namespace):
        location = namespace_location(spark, namespace)
    spark.sql(f"DROP DATABASE IF EXISTS {_q(namespace)} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(namespace)}{where}")


def publish_table(spark: SparkSession, namespace: str, name: str, table: str, path: str, columns: Sequence[str]) -> None:
    """Point the public name at the named columns of ``table``, a version that stays in the catalog when it is superseded."""
    _publish(spark, namespace, name, path, table, columns)


def replace_with_view(spark: SparkSession, namespace: str, name: str, properties: Mapping[str, str], query: str) -> None:
    """Make the public name a view of ``query``, whatever it was before."""
    if takes_sql_writes(spark, namespace, name):
        _drop_name(spark, namespace, name)
    listed = ", ".join(f"'{escaped(k)}' = '{escaped(v)}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {ident(namespace, name)} TBLPROPERTIES ({listed}) AS {query}")


def escaped(text: str) -> str:
    """Text as it is written between single quotes in Spark SQL."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def quoted(part: str) -> str:
    """A name in backticks, whatever characters it holds."""
    return _q(part)


def _publish(
    spark: SparkSession, namespace: str, name: str, path: str, table: str | None = None, columns: Sequence[str] | None = None
) -> None:
    if takes_sql_writes(spark, namespace, name):
        if table is None and _same_columns(spark.table(ident(namespace, name)), spark.read.parquet(path)):
            spark.sql(f"ALTER TABLE {ident(namespace, name)} SET LOCATION '{escaped(path)}'")
            spark.catalog.refreshTable(ident(namespace, name))
            return
        if table is None:
            _create_for_sql(spark, namespace, name, path)
            return
        _drop_name(spark, namespace, name)
    props = f"'{VERSION_PROPERTY}' = '{escaped(path)}'"
    source = f"parquet.`{path}`"
    if table is not None:
        props += f", '{VERSION_TABLE_PROPERTY}' = '{table}'"
        source = ident(namespace, table)
    spark.sql(f"CREATE OR REPLACE VIEW {ident(namespace, name)} TBLPROPERTIES ({props}) AS SELECT {', '.join(map(_q, columns or ())) or '*'} FROM {source}")


def takes_sql_writes(spark: SparkSession, namespace: str, name: str) -> bool:
    """Whether ``namespace.name`` was published for SQL statements that write to it."""
    if not table_exists(spark, namespace, name):
        return False
    return any(r[0] == SQL_WRITES_PROPERTY for r in spark.sql(f"SHOW TBLPROPERTIES {ident(namespace, name)}").collect())


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema.fields] == [(f.name, f.dataType) for f in b.schema.fields]


def _create_for_sql(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Make the public name a table over the version in ``path``.

    The name is missing for a moment if it was another kind of table, or had other columns.
    """
    _drop_name(spark, namespace, name)
    spark.catalog.createTable(ident(namespace, name), source="parquet", schema=spark.read.parquet(path).schema)
    spark.sql(f"ALTER TABLE {ident(namespace, name)} SET TBLPROPERTIES ('{SQL_WRITES_PROPERTY}' = 'true')")
    spark.sql(f"ALTER TABLE {ident(namespace, name)} SET LOCATION '{escaped(path)}'")
    spark.catalog.refreshTable(ident(namespace, name))


def _drop_name(spark: SparkSession, namespace: str, name: str) -> None:
    """Remove the public name and leave the files of its version."""
    if takes_sql_writes(spark, namespace, name):
        # Dropping a table deletes the folder it points at, so it is pointed at a new one first.
        nowhere = f"{namespace_location(spark, namespace)}/_versions/{_folder(name)}/{uuid.uuid4().hex}"
        spark.sql(f"ALTER TABLE {ident(namespace, name)} SET LOCATION '{escaped(nowhere)}'")
        spark.sql(f"DROP TABLE {ident(namespace, name)}")
    else:
        spark.sql(f"DROP VIEW IF EXISTS {ident(namespace, name)}")


def _folder(name: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in name) or "t"


def _q(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"
