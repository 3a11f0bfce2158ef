"""Jobs with an exact result are compared with a plain SQL statement of it."""

import pytest

from mirrorline.plans import family, tables
from tests.conftest import assert_matches_sql

TABLE_CASES = [
    (tables.append_rows, tables.APPEND_ROWS_SQL),
    (tables.delete_all_rows, tables.DELETE_ALL_ROWS_SQL),
    (tables.replace_table, tables.REPLACE_TABLE_SQL),
    (tables.reset_namespace, tables.RESET_NAMESPACE_SQL),
    (tables.partitioned_folder_roundtrip, tables.PARTITIONED_FOLDER_ROUNDTRIP_SQL),
    (tables.saved_table_roundtrip, tables.SAVED_TABLE_ROUNDTRIP_SQL),
    (family.specimen_family_roots, family.SPECIMEN_FAMILY_ROOTS_SQL),
    (family.specimen_family_sizes, family.SPECIMEN_FAMILY_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", TABLE_CASES, ids=[c[0].__name__ for c in TABLE_CASES])
def test_table_job_matches_sql(spark, table_dir, job, sql):
    assert_matches_sql(job(spark, table_dir), sql, table_dir)
