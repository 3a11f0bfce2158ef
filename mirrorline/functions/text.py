"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(text: Column | str) -> Column:
    """Text without surrounding white space: tabs and line breaks as well as spaces."""
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(c, F.lit(WHITE_SPACE))
