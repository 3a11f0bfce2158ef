"""mirrorline: catalog-driven replication of relational databases into Spark tables.

The library discovers a source database's tables from its catalog over JDBC,
copies them with parallel key-range reads, and keeps the copies current by
replace, upsert, update-only merge or full reload.  Around that core it offers
the table work a replication team needs: compacting change feeds, applying them
in batch or as a stream, enriching rows from lookups, extracting JSON fields,
profiling columns and checking snapshots before they are published.

Sub-packages:

* ``sources``   - readers: JDBC tables and catalogs, Parquet folders, saved tables
* ``operators`` - DataFrame-to-DataFrame building blocks (merge, changes, lookup, ...)
* ``functions`` - Column expressions (name qualification, JSON fields, type mapping)
* ``plans``     - complete jobs over a folder of tables, one function per job
* ``streaming`` - Structured Streaming versions of the change-feed jobs
"""

from mirrorline.workspace import work_dir, new_run_dir, new_namespace

__all__ = ["work_dir", "new_run_dir", "new_namespace"]
