"""DataFrame-to-DataFrame building blocks.

* ``tables``  - versioned replace, append, delete-all, namespace reset and listing
* ``merge``   - upsert, update-only and create-or-merge by key
* ``changes`` - change feeds: replays, quarantine, latest per key, apply, history
* ``lookup``  - size-checked broadcast lookups and skew-aware joins
* ``catalog`` - table discovery, key columns, schema drift, name collisions
* ``profile`` - null and distinct counts, key candidates, value containment
* ``graph``   - roots and depths of parent links
* ``snapshots``  - row versions kept from full snapshots
* ``overlap``    - distinct keys per day as sketches that can be compared over any spans
* ``release``    - rows about people, released only where enough people share their description
* ``shred``      - typed columns for frequent JSON fields, from which the text can be rebuilt
* ``searches``   - many stored LIKE patterns matched at once
* ``clustering`` - files laid out for filters on two columns
* ``sync``    - high-water-mark sync and full reload
"""
