"""Cut a small copy out of a set of tables in which every reference still leads somewhere."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.operators.tables import quoted
from mirrorline.workspace import cut_lineage


class Reference(NamedTuple):
    """``table.column`` names a row of ``target`` by its ``key``."""

    table: str
    column: str
    target: str
    key: str


def copy_with_references(
    tables: Mapping[str, DataFrame], chosen: Mapping[str, DataFrame], references: Sequence[Reference]
) -> dict[str, DataFrame]:
    """The ``chosen`` rows of some tables, and all rows that they refer to, directly or through others.

    References are followed until nothing is added, so chains and cycles within a table are copied whole.  A null reference, or one
    that leads nowhere, adds nothing.  Rows that share a key are copied together, and repeated rows stay repeated.  Only distinct
    keys travel between tables, so a row that very many others name costs no more than any other.

    A table may be referred to by one of its columns only.
    """
    key_of: dict[str, str] = {}
    for ref in references:
        if key_of.setdefault(ref.target, ref.key) != ref.key:
            raise ValueError(f"{ref.target} is referred to by both {key_of[ref.target]} and {ref.key}")

    def with_keys(name: str, keys: DataFrame) -> DataFrame:
        return tables[name].join(keys.toDF("_key"), F.col(quoted(key_of[name])) == F.col("_key"), "left_semi")

    def keys_in(rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.col(quoted(column)).alias("_key")).dropna().distinct()

    copied = {name: cut_lineage(keys_in(rows, key_of[name])) for name, rows in chosen.items() if name in key_of}
    fresh = {name: with_keys(name, copied[name]) if name in copied else rows for name, rows in chosen.items()}
    while fresh:
        named: dict[str, list[DataFrame]] = {}
        for ref in references:
            if ref.table in fresh:
                named.setdefault(ref.target, []).append(keys_in(fresh[ref.table], ref.column))
        fresh = {}
        for name, parts in named.items():
            added = reduce(DataFrame.unionByName, parts).distinct().join(keys_in(tables[name], key_of[name]), "_key", "left_semi")
            added = cut_lineage(added.join(copied[name], "_key", "left_anti") if name in copied else added)
            if not added.isEmpty():
                copied[name] = cut_lineage(copied[name].unionByName(added)) if name in copied else added
                fresh[name] = with_keys(name, added)
    return {
        name: with_keys(name, copied[name]) if name in copied else chosen.get(name, table.limit(0)) for name, table in tables.items()
    }
