"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_COMMON = 1000


def join_counted(rows: DataFrame, keys: DataFrame, key: str, count: str) -> DataFrame:
    """Join ``rows`` with ``keys``, which has one row for each key and says in ``count`` how many rows hold it.

    At most a thousand keys can each hold over a thousandth of the counted rows.  These few are
    sent to all tasks, so their rows stay where they are; all others are joined by a shuffle that no key can make uneven.
    """
    total = keys.agg(F.sum(count)).first()[0] or 0
    is_common = F.col(count) * _MOST_COMMON > total
    common = F.broadcast(keys.where(is_common))
    rest = rows.join(common.select(key), key, "left_anti").join(keys.where(~is_common), key)
    return rows.join(common, key).unionByName(rest)


def sent_if_few(keys: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``keys``, marked to be sent to all tasks if there are at most ``most``, and joined by a shuffle otherwise.

    For narrow rows only: a million of 16 bytes are 16 MB.
    """
    return F.broadcast(keys) if keys.count() <= most else keys
