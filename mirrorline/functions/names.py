"""Expressions over qualified relation names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def qualify_name(schema: Column | str, table: Column | str, sep: str = ".") -> Column:
    """``schema.table``; null when either part is null.

    ``concat`` propagates nulls, unlike ``concat_ws`` which would silently skip
    a missing part and produce a name that points somewhere else.
    """
    return F.concat(_col(schema), F.lit(sep), _col(table))


def strip_qualifier(name: Column | str) -> Column:
    """Text after the *first* dot, or the whole name when there is no dot.

    ``public.v2.results`` gives ``v2.results``: table names may hold dots, so the
    cut is at the first separator, never the last.
    """
    c = _col(name)
    return F.substr(c, F.instr(c, ".") + F.lit(1))


def like_all(tests: dict[str, str]) -> Column:
    """AND of SQL ``LIKE`` tests, one pattern per column; case-sensitive, null never matches."""
    conds = [F.col(col).like(pattern) for col, pattern in tests.items()]
    return reduce(lambda a, b: a & b, conds)


def quote_ident(name: str, quote: str = "`") -> str:
    """Quote one identifier part, doubling any embedded quote character."""
    return quote + name.replace(quote, quote * 2) + quote


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
