import pytest

from mirrorline.plans import catalog as jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.read_table_catalog, jobs.READ_TABLE_CATALOG_SQL),
    (jobs.read_column_catalog, jobs.READ_COLUMN_CATALOG_SQL),
    (jobs.discover_base_tables, jobs.DISCOVER_BASE_TABLES_SQL),
    (jobs.extract_name_list, jobs.EXTRACT_NAME_LIST_SQL),
    (jobs.tables_with_key_column, jobs.TABLES_WITH_KEY_COLUMN_SQL),
    (jobs.mergeable_tables, jobs.MERGEABLE_TABLES_SQL),
    (jobs.catalog_summary, jobs.CATALOG_SUMMARY_SQL),
    (jobs.schema_drift_report, jobs.SCHEMA_DRIFT_REPORT_SQL),
    (jobs.target_name_collisions, jobs.TARGET_NAME_COLLISIONS_SQL),
    (jobs.derive_labelled_column, jobs.DERIVE_LABELLED_COLUMN_SQL),
    (jobs.replica_schema_check, jobs.REPLICA_SCHEMA_CHECK_SQL),
    (jobs.filter_like_patterns, jobs.FILTER_LIKE_PATTERNS_SQL),
    (jobs.strip_schema_qualifier, jobs.STRIP_SCHEMA_QUALIFIER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_jobs_match_sql(spark, table_dir, job, sql):
    assert_matches_sql(job(spark, table_dir), sql, table_dir)
