"""Typed columns for the frequent fields of JSON text, without losing anything of the text.

A value is readable if it is valid JSON, an object, and no object in it repeats a key.  A
field is any value inside nested objects, named by its JSON Pointer; an array is one
field.  Whatever has no column of its own stays in one further text column.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REST = "other_fields"
COLUMN_TYPES = {"string": T.StringType(), "number": T.DoubleType(), "boolean": T.BooleanType()}
_READ, _UNREADABLE = "read", "unreadable"


class _Number(str):
    """A JSON number as it is written, so that no digit is lost."""


def _object(pairs: list) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("an object repeats a key")
    return found


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(
    object_pairs_hook=_object, parse_int=_Number, parse_float=_Number, parse_constant=_no_number
)


def read_object(text: str) -> dict | None:
    """The object that ``text`` holds, or None if it is not readable.

    Text that nests deeper than Python can follow counts as unreadable.
    """
    try:
        value = _DECODER.decode(text)
        if not isinstance(value, dict):
            return None
        if text.count("[") + text.count("{") > 100:
            write_json(value)
        return value
    except (ValueError, RecursionError):
        return None


def write_json(value) -> str:
    """JSON text of a value from :func:`read_object`, numbers as they were written."""
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k)}: {write_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(write_json, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value)


def _kind(value) -> str:
    if isinstance(value, _Number):
        return "number"
    return {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(value), "null")


def _fields(value: dict) -> Iterator[tuple[str, str]]:
    """Pointer and type of every field."""
    open_objects = [("", value)]
    while open_objects:
        above, held = open_objects.pop()
        for key, inner in held.items():
            pointer = f"{above}/{key.replace('~', '~0').replace('/', '~1')}"
            yield pointer, _kind(inner)
            if isinstance(inner, dict):
                open_objects.append((pointer, inner))


def _storable(text: str) -> bool:
    """Whether text can be stored as UTF-8; JSON escapes can spell halves of characters, which can't."""
    return not any("\ud800" <= c <= "\udfff" for c in text)


def count_fields(df: DataFrame, column: str) -> DataFrame:
    """``(path, type, rows)`` over the values of ``column``; null values are not counted.

    Two further kinds of rows have a null path: type ``read`` counts readable values, type
    ``unreadable`` the others.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"]:
                value = read_object(text)
                found[None, _UNREADABLE if value is None else _READ] += 1
                found.update(_fields(value or {}))
            rows = [(p if p is None or _storable(p) else json.dumps(p)[1:-1], t, n) for (p, t), n in found.items()]
            yield pd.DataFrame(rows, columns=["path", "type", "rows"])

    texts = df.select(F.col(column).alias("text")).where(F.col("text").isNotNull())
    counts = texts.mapInPandas(count, "path string, type string, rows long")
    return counts.groupBy("path", "type").agg(F.sum("rows").alias("rows"))


def choose_columns(counts: DataFrame, least_share: float = 0.5) -> DataFrame:
    """``(path, type, rows, own_column)``: a path gets a column if it is frequent and its values have one scalar type.

    Frequent means held by at least ``least_share`` of the readable values; null values do not count as a type.
    The number of such paths is at most the average number of fields of a value, divided by that share.
    """
    readable = counts.where(F.col("path").isNull() & (F.col("type") == _READ)).agg(F.sum("rows")).first()[0] or 0
    path = Window.partitionBy("path")
    types = F.array_remove(F.collect_set("type").over(path), "null")
    frequent = F.sum("rows").over(path) >= F.lit(readable * least_share)
    own = frequent & (F.size(types) == 1) & F.element_at(types, 1).isin(list(COLUMN_TYPES))
    fields = counts.where(F.col("path").isNotNull()).withColumn("own_column", F.coalesce(own, F.lit(False)))
    unreadable = counts.where(F.col("path").isNull() & (F.col("type") == _UNREADABLE))
    return fields.unionByName(unreadable.withColumn("own_column", F.lit(False)))


def _column_names(paths: list[str], taken: set[str]) -> list[str]:
    """A readable name for each pointer, such as ``box_rack``; equal names get a number."""
    names = []
    for path in paths:
        base = name = re.sub(r"\W+", "_", "_".join(_keys(path)).lower()).strip("_") or "field"
        number = 2
        while name in taken:
            name, number = f"{base}_{number}", number + 1
        taken.add(name)
        names.append(name)
    return names


def _take(value: dict, keys: list[str], kind: str):
    """Remove a field from ``value`` and return it, or leave it where a column can't hold it exactly."""
    for key in keys[:-1]:
        value = value.get(key)
        if not isinstance(value, dict):
            return None
    found = value.get(keys[-1])
    if found is None or _kind(found) != kind or (kind == "string" and not _storable(found)):
        return None
    if kind == "number":
        number = float(found)
        try:
            if not math.isfinite(number) or Decimal(found) != Decimal(repr(number)):
                return None
        except ArithmeticError:
            return None
        value.pop(keys[-1])
        return number
    return value.pop(keys[-1])


def _keys(pointer: str) -> list[str]:
    return [k.replace("~1", "/").replace("~0", "~") for k in pointer.split("/")[1:]]


def shred(df: DataFrame, column: str, chosen: DataFrame) -> DataFrame:
    """``df`` with typed columns in place of ``column``, and what they don't hold in ``other_fields``.

    ``chosen`` comes from :func:`choose_columns`.  Each typed column names its JSON Pointer in
    its metadata, from which :func:`rebuild` puts the text together again.
    """
    own = chosen.where(F.col("own_column") & (F.col("type") != "null")).select("path", "type").orderBy("path").collect()
    others = [f for f in df.schema.fields if f.name != column]
    names = _column_names([r.path for r in own], {f.name.lower() for f in others} | {REST})
    fields = [(n, _keys(r.path), r.type) for n, r in zip(names, own)]
    types = [T.StructField(n, COLUMN_TYPES[kind]) for n, _, kind in fields]

    def split(texts: pd.Series) -> pd.DataFrame:
        out: dict[str, list] = {n: [] for n in [*names, REST]}
        for text in texts:
            value = None if text is None else read_object(text)
            for name, keys, kind in fields:
                out[name].append(None if value is None else _take(value, keys, kind))
            out[REST].append(text if value is None else write_json(value))
        return pd.DataFrame({n: pd.Series(v, dtype=object) for n, v in out.items()})

    parts = F.pandas_udf(split, T.StructType([*types, T.StructField(REST, T.StringType())]))
    split_up = df.withColumn("_parts", parts(F.col(column)))
    return split_up.select(
        *[F.col(f"`{f.name}`") for f in others],
        *[F.col(f"_parts.{n}").alias(n, metadata={"path": r.path}) for n, r in zip(names, own)],
        F.col(f"_parts.{REST}").alias(REST),
    )


def rebuild(shredded: DataFrame, column: str) -> DataFrame:
    """The table before :func:`shred`: readable values as equal JSON, others character by character."""
    own = [(f.name, _keys(f.metadata["path"])) for f in shredded.schema.fields if "path" in f.metadata]

    def join(parts: pd.DataFrame) -> pd.Series:
        texts = []
        for row in parts.to_dict("records"):
            rest = row[REST]
            value = None if rest is None else read_object(rest)
            if value is None:
                texts.append(rest)
                continue
            for name, keys in own:
                if not pd.isna(row[name]):
                    holder = value
                    for key in keys[:-1]:
                        holder = holder[key]
                    holder[keys[-1]] = row[name]
            texts.append(write_json(value))
        return pd.Series(texts, dtype=object)

    text = F.pandas_udf(join, "string")(F.struct(*[F.col(n) for n, _ in own], F.col(REST)))
    return shredded.withColumn(column, text).drop(*[n for n, _ in own], REST)
