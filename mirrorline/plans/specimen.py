"""Jobs over the specimen table and its site lookup.

``site`` is a small lookup (tens of rows) and is broadcast after a size check;
site ids are skewed (one site holds most specimens), so nothing here shuffles
specimen rows by site id.  Aggregations by site use partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions.json import is_json_object, json_field
from mirrorline.functions.names import qualify_name
from mirrorline.functions.time import seconds_between, utc_month
from mirrorline.operators import lookup
from mirrorline.operators import tables as tb
from mirrorline.operators.ranges import balanced_ranges, read_by_ranges
from mirrorline.operators.references import Reference, copy_with_references
from mirrorline.sources.files import query_views, read_table
from mirrorline.workspace import new_namespace

SITE_FIELDS = ["site_code", "region", "zone"]


def _specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimen")


def _site(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only ``id`` and ``accession``, copied exactly."""
    return _specimen(spark, data_dir).select("id", "accession")


PROJECT_COLUMNS_SQL = "SELECT id, accession FROM specimen"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens whose assay code equals ``MKR-PANEL`` exactly (pushed into the Parquet scan)."""
    return _specimen(spark, data_dir).where(F.col("assay_code") == "MKR-PANEL").select("id")


FILTER_EQUALS_SQL = "SELECT id FROM specimen WHERE assay_code = 'MKR-PANEL'"


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(status, assay_code)`` pairs, text compared exactly."""
    return _specimen(spark, data_dir).select("status", "assay_code").distinct()


DISTINCT_PAIRS_SQL = "SELECT DISTINCT status, assay_code FROM specimen"


def dangling_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliquots whose parent id names no specimen."""
    s = _specimen(spark, data_dir)
    children = s.where(F.col("parent_id").isNotNull()).select("id", "parent_id")
    ids = s.select(F.col("id").alias("parent_id"))
    return children.join(ids, "parent_id", "left_anti").select("id", "parent_id")


DANGLING_PARENTS_SQL = """
SELECT id, parent_id FROM specimen
WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM specimen)
"""


def enrich_specimen_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site code, region and zone from the site lookup; null when the site is unknown."""
    s = _specimen(spark, data_dir).select("id", "site_id")
    return lookup.lookup_enrich(s, _site(spark, data_dir), "site_id", SITE_FIELDS, on_missing="null").select(
        "id", "site_id", *SITE_FIELDS
    )


ENRICH_SPECIMEN_SITE_SQL = """
SELECT s.id, s.site_id, t.site_code, t.region, t.zone
FROM specimen s LEFT JOIN site t ON s.site_id = t.site_id
"""


def enrich_specimen_site_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`enrich_specimen_site`, but an unknown non-null site id fails the job, naming it."""
    s = _specimen(spark, data_dir).select("id", "site_id")
    return lookup.lookup_enrich(s, _site(spark, data_dir), "site_id", SITE_FIELDS, on_missing="error").select(
        "id", "site_id", *SITE_FIELDS
    )


def site_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site ids used by specimens but missing from the lookup, with their specimen counts."""
    s = _specimen(spark, data_dir).select("site_id")
    misses = lookup.lookup_misses(s, _site(spark, data_dir), ["site_id"])
    return misses.groupBy("site_id").agg(F.count(F.lit(1)).alias("specimens"))


SITE_LOOKUP_MISSES_SQL = """
SELECT site_id, count(*) AS specimens FROM specimen
WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM site WHERE site_id IS NOT NULL)
GROUP BY site_id
"""


def specimen_turnaround_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from collection to receipt per site (null site its own group)."""
    s = _specimen(spark, data_dir).where(F.col("received_at").isNotNull())
    hours = seconds_between("collected_at", "received_at") / F.lit(3600.0)
    return s.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("specimens"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


SPECIMEN_TURNAROUND_BY_SITE_SQL = """
SELECT site_id, count(*) AS specimens,
  avg((epoch_us(received_at) - epoch_us(collected_at)) / 3600e6) AS avg_hours,
  max((epoch_us(received_at) - epoch_us(collected_at)) / 3600e6) AS max_hours
FROM specimen WHERE received_at IS NOT NULL GROUP BY site_id
"""


def specimens_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimen counts per site region and UTC month of collection."""
    s = _specimen(spark, data_dir).select("site_id", "collected_at")
    enriched = lookup.lookup_enrich(s, _site(spark, data_dir), "site_id", ["region"])
    return enriched.groupBy("region", utc_month("collected_at").alias("month")).agg(
        F.count(F.lit(1)).alias("specimens")
    )


SPECIMENS_BY_REGION_MONTH_SQL = """
SELECT t.region, CAST(date_trunc('month', s.collected_at) AS DATE) AS month, count(*) AS specimens
FROM specimen s LEFT JOIN site t ON s.site_id = t.site_id GROUP BY 1, 2
"""


def specimen_attr_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tube, temperature and nested rack number from each specimen's JSON attributes."""
    s = _specimen(spark, data_dir)
    return s.select(
        "id",
        json_field("attrs", "$.tube").alias("tube"),
        json_field("attrs", "$.temp_c", "int").alias("temp_c"),
        json_field("attrs", "$.box.rack", "int").alias("rack"),
    )


SPECIMEN_ATTR_FIELDS_SQL = """
SELECT id,
  CASE WHEN json_valid(attrs) THEN json_extract_string(attrs, '$.tube') END AS tube,
  CASE WHEN json_valid(attrs) THEN TRY_CAST(json_extract_string(attrs, '$.temp_c') AS INTEGER) END AS temp_c,
  CASE WHEN json_valid(attrs) THEN TRY_CAST(json_extract_string(attrs, '$.box.rack') AS INTEGER) END AS rack
FROM specimen
"""


def qualify_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """``region.zone`` per site; null when either part is null."""
    return _site(spark, data_dir).select("site_id", qualify_name("region", "zone").alias("qualified"))


QUALIFY_TABLE_NAME_SQL = "SELECT site_id, region || '.' || zone AS qualified FROM site"


def sql_over_named_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind ``src`` to site, rebind it to specimen, and count rows per site id in SQL.

    The second registration replaces the first, so the count is over specimen.
    """
    session = spark.newSession()
    views = [("src", _site(session, data_dir)), ("src", _specimen(session, data_dir))]
    return query_views(session, views, "SELECT site_id, count(*) AS n FROM src GROUP BY site_id")


SQL_OVER_NAMED_VIEWS_SQL = "SELECT site_id, count(*) AS n FROM specimen GROUP BY site_id"


def parallel_read_bounds(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Eight equal-width id ranges for a parallel read, with the rows in each.

    stride = ceil((hi - lo + 1) / 8); range i covers ``[lo + i*stride, lo + (i+1)*stride)``.
    Empty ranges are listed too.
    """
    s = _specimen(spark, data_dir).select("id")
    bounds = s.agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    lo = bounds.select("lo").scalar()
    # Whole-number division: 64-bit ids are not exact as doubles.
    stride = F.call_function("div", bounds.select("hi").scalar() - lo + F.lit(parts), F.lit(parts).cast("bigint"))
    ranges = spark.range(parts).select(F.col("id").cast("int").alias("range_no"))
    ranges = ranges.select(
        "range_no",
        (lo + F.col("range_no") * stride).alias("lower"),
        (lo + (F.col("range_no") + 1) * stride).alias("upper"),
    )
    counts = s.groupBy(F.call_function("div", F.col("id") - lo, stride).cast("int").alias("range_no")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    joined = ranges.join(counts, "range_no", "left")
    return joined.select("range_no", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


PARALLEL_READ_BOUNDS_SQL = """
WITH b AS (SELECT min(id) AS lo, max(id) AS hi, CAST(ceil((max(id) - min(id) + 1) / 8.0) AS BIGINT) AS stride
           FROM specimen),
r AS (SELECT CAST(i AS INTEGER) AS range_no, lo + i * stride AS lower, lo + (i + 1) * stride AS upper
      FROM b, range(8) t(i))
SELECT r.range_no, r.lower, r.upper,
       (SELECT count(*) FROM specimen s WHERE s.id >= r.lower AND s.id < r.upper) AS rows
FROM r
"""


def validate_specimen_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (id, rule broken) of the specimen snapshot, also written to a quarantine table."""
    s = _specimen(spark, data_dir).select("id", "site_id", "parent_id", "attrs")
    sites = lookup.bounded_broadcast(_site(spark, data_dir).select(F.col("site_id").alias("_known_site")).distinct())
    parents = s.select(F.col("id").alias("_known_parent"))
    with_site = s.join(sites, F.col("site_id") == F.col("_known_site"), "left")
    # Most specimens have no parent; those rows skip the parent join instead of
    # all hashing to the task that owns the null key.
    checked = lookup.skew_aware_join(with_site, parents, "parent_id", "_known_parent", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("site_id").isNull(), F.lit("missing_site")),
            F.when(F.col("site_id").isNotNull() & F.col("_known_site").isNull(), F.lit("unknown_site")),
            F.when(~is_json_object("attrs"), F.lit("bad_attrs")),
            F.when(F.col("parent_id").isNotNull() & F.col("_known_parent").isNull(), F.lit("dangling_parent")),
        )
    )
    failures = checked.select("id", F.explode(reasons).alias("reason"))
    ns = new_namespace(spark, "snapshot_checks")
    tb.replace_table(failures, ns, "quarantine")
    return spark.table(tb.ident(ns, "quarantine"))


VALIDATE_SPECIMEN_SNAPSHOT_SQL = """
SELECT id, 'missing_site' AS reason FROM specimen WHERE site_id IS NULL
UNION ALL
SELECT id, 'unknown_site' FROM specimen WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM site)
UNION ALL
SELECT id, 'bad_attrs' FROM specimen
WHERE attrs IS NULL OR NOT coalesce(json_valid(attrs), false) OR json_type(attrs) <> 'OBJECT'
UNION ALL
SELECT id, 'dangling_parent' FROM specimen WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM specimen)
"""


def stratified_specimen_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the specimens of every site (null site its own group).

    Each row gets a pseudo-random rank u in [0, 1) from a hash of its id; per
    group the ``fraction`` quantile of u is found with a mergeable sketch, and
    rows with u at or below it are kept.  The group sizes therefore track
    ``fraction`` closely even for the largest site, without sorting any group
    and without moving a hot site's rows into one task.
    """
    s = _specimen(spark, data_dir)
    u = (F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))
    ranked = s.withColumn("_u", u)
    cut = ranked.groupBy(F.col("site_id").alias("_site")).agg(
        F.percentile_approx("_u", fraction, 10_000).alias("_cut")
    )
    cut = lookup.bounded_broadcast(cut)
    kept = ranked.join(cut, F.col("site_id").eqNullSafe(F.col("_site")), "inner").where(F.col("_u") <= F.col("_cut"))
    return kept.select(*s.columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null, null and exact distinct counts for every specimen column."""
    from mirrorline.operators.profile import profile_columns

    return profile_columns(_specimen(spark, data_dir))


COLUMN_PROFILE_SQL = """
SELECT 'id' AS column_name, count(id) AS non_null, count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values FROM specimen
UNION ALL SELECT 'accession' AS column_name, count(accession) AS non_null, count(*) - count(accession) AS nulls, count(DISTINCT accession) AS distinct_values FROM specimen
UNION ALL SELECT 'site_id' AS column_name, count(site_id) AS non_null, count(*) - count(site_id) AS nulls, count(DISTINCT site_id) AS distinct_values FROM specimen
UNION ALL SELECT 'site_code' AS column_name, count(site_code) AS non_null, count(*) - count(site_code) AS nulls, count(DISTINCT site_code) AS distinct_values FROM specimen
UNION ALL SELECT 'parent_id' AS column_name, count(parent_id) AS non_null, count(*) - count(parent_id) AS nulls, count(DISTINCT parent_id) AS distinct_values FROM specimen
UNION ALL SELECT 'patient_ref' AS column_name, count(patient_ref) AS non_null, count(*) - count(patient_ref) AS nulls, count(DISTINCT patient_ref) AS distinct_values FROM specimen
UNION ALL SELECT 'assay_code' AS column_name, count(assay_code) AS non_null, count(*) - count(assay_code) AS nulls, count(DISTINCT assay_code) AS distinct_values FROM specimen
UNION ALL SELECT 'status' AS column_name, count(status) AS non_null, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values FROM specimen
UNION ALL SELECT 'collected_at' AS column_name, count(collected_at) AS non_null, count(*) - count(collected_at) AS nulls, count(DISTINCT collected_at) AS distinct_values FROM specimen
UNION ALL SELECT 'received_at' AS column_name, count(received_at) AS non_null, count(*) - count(received_at) AS nulls, count(DISTINCT received_at) AS distinct_values FROM specimen
UNION ALL SELECT 'volume_ml' AS column_name, count(volume_ml) AS non_null, count(*) - count(volume_ml) AS nulls, count(DISTINCT volume_ml) AS distinct_values FROM specimen
UNION ALL SELECT 'notes' AS column_name, count(notes) AS non_null, count(*) - count(notes) AS nulls, count(DISTINCT notes) AS distinct_values FROM specimen
UNION ALL SELECT 'attrs' AS column_name, count(attrs) AS non_null, count(*) - count(attrs) AS nulls, count(DISTINCT attrs) AS distinct_values FROM specimen
UNION ALL SELECT 'confirmed_positive' AS column_name, count(confirmed_positive) AS non_null, count(*) - count(confirmed_positive) AS nulls, count(DISTINCT confirmed_positive) AS distinct_values FROM specimen
UNION ALL SELECT 'updated_at' AS column_name, count(updated_at) AS non_null, count(*) - count(updated_at) AS nulls, count(DISTINCT updated_at) AS distinct_values FROM specimen
"""


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single columns of specimen, specimen_changes, assay_result and site that are never null nor repeated."""
    from mirrorline.operators.profile import unique_non_null_columns

    parts = [
        unique_non_null_columns(read_table(spark, data_dir, t), t)
        for t in ("specimen", "specimen_changes", "assay_result", "site")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each id column's distinct values are contained in each other id column."""
    from mirrorline.operators.profile import containment

    cols = {
        "specimen.id": read_table(spark, data_dir, "specimen").select(F.col("id").cast("bigint").alias("v")),
        "specimen.parent_id": read_table(spark, data_dir, "specimen").select(F.col("parent_id").cast("bigint").alias("v")),
        "specimen.site_id": read_table(spark, data_dir, "specimen").select(F.col("site_id").cast("bigint").alias("v")),
        "specimen_changes.id": read_table(spark, data_dir, "specimen_changes").select(F.col("id").cast("bigint").alias("v")),
        "specimen_changes.site_id": read_table(spark, data_dir, "specimen_changes").select(
            F.col("site_id").cast("bigint").alias("v")
        ),
        "assay_result.specimen_id": read_table(spark, data_dir, "assay_result").select(
            F.col("specimen_id").cast("bigint").alias("v")
        ),
        "site.site_id": read_table(spark, data_dir, "site").select(F.col("site_id").cast("bigint").alias("v")),
    }
    return containment(cols)


READ_RANGES = 8
RANGE_KEYS = {"specimen": "accession", "specimen_changes": "id", "assay_result": "specimen_id"}


def balanced_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read three tables in ranges of about equal row counts by a text key, a skewed key and one with a very frequent value.

    Per table and range: the least and greatest key in it, and the rows that its read returned.
    """
    parts = []
    for table, key in RANGE_KEYS.items():
        rows = read_table(spark, data_dir, table).select(key)
        read = read_by_ranges(rows, key, balanced_ranges(rows, key, READ_RANGES))
        found = read.groupBy("range_no").agg(F.min(key).cast("string").alias("lower"), F.max(key).cast("string").alias("upper"), F.count(F.lit(1)).alias("row_count"))
        parts.append(found.select(F.lit(table).alias("table_name"), "range_no", "lower", "upper", "row_count"))
    return reduce(DataFrame.unionByName, parts)


TEST_COPY_SHARE = 100
COPY_REFERENCES = [
    Reference("assay_result", "specimen_id", "specimen", "id"),
    Reference("specimen", "parent_id", "specimen", "id"),
    Reference("specimen", "site_id", "site", "site_id"),
]


def small_replica_with_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a test copy that starts from a hundredth of the results and holds all specimens, parents and sites they need; rows per key."""
    names = {"assay_result": "result_id", "specimen": "id", "site": "site_id"}
    source = {name: read_table(spark, data_dir, name) for name in names}
    chosen = {"assay_result": source["assay_result"].where(F.col("result_id") % TEST_COPY_SHARE == 0)}
    ns = new_namespace(spark, "small_replica")
    parts = []
    for name, rows in copy_with_references(source, chosen, COPY_REFERENCES).items():
        tb.replace_table(rows, ns, name)
        copied = spark.table(tb.ident(ns, name)).groupBy(F.col(names[name]).cast("long").alias("row_key")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(copied.select(F.lit(name).alias("table_name"), "row_key", "row_count"))
    return reduce(DataFrame.unionByName, parts)


SMALL_REPLICA_WITH_REFERENCES_SQL = """
WITH RECURSIVE r AS (SELECT * FROM assay_result WHERE result_id % 100 = 0),
needed(id) AS (
  SELECT id FROM specimen WHERE id IN (SELECT specimen_id FROM r)
  UNION SELECT p.id FROM needed n JOIN specimen s ON s.id = n.id JOIN specimen p ON p.id = s.parent_id),
s AS (SELECT * FROM specimen WHERE id IN (SELECT id FROM needed))
SELECT 'assay_result' AS table_name, result_id AS row_key, count(*) AS row_count FROM r GROUP BY ALL
UNION ALL SELECT 'specimen', id, count(*) FROM s GROUP BY ALL
UNION ALL SELECT 'site', CAST(site_id AS BIGINT), count(*) FROM site WHERE site_id IN (SELECT site_id FROM s) GROUP BY ALL
"""
