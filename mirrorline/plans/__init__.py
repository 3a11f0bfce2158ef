"""Complete jobs over a folder of tables, one function ``(spark, data_dir) -> DataFrame`` per job.

* ``replicate`` - replication runner over JDBC (snapshot, incremental, resume) and reconciliation
* ``catalog``   - jobs over stored catalog captures
* ``changes``   - change-feed jobs: replays, quarantine, apply, as-of, history, lag and volume reports
* ``specimen``  - specimen and site jobs: lookups, checks, profiles, samples, JSON fields
* ``analyst_data`` - specimens without identifiers, typed JSON columns, a clustered replica
* ``results``   - result jobs: current versions, panels, QC statistics, facts, quantiles
* ``family``    - aliquot families from parent links
* ``settings``  - layered cluster settings
* ``instances`` - cluster instance listings
* ``tables``    - target-table operations run on the given tables
* ``learning``  - outcome scoring, change-volume anomalies, column semantic types

Jobs with an exact answer carry a plain-SQL statement of it as a ``*_SQL`` constant.
"""
