"""Column expressions used across jobs: names, time, JSON and type mapping."""

from mirrorline.functions.names import qualify_name, strip_qualifier, like_all, quote_ident
from mirrorline.functions.time import utc_instant, utc_date, seconds_between, utc_month
from mirrorline.functions.types import postgres_to_spark_type, POSTGRES_TO_SPARK

__all__ = [
    "qualify_name",
    "strip_qualifier",
    "like_all",
    "quote_ident",
    "utc_instant",
    "utc_date",
    "utc_month",
    "seconds_between",
    "postgres_to_spark_type",
    "POSTGRES_TO_SPARK",
]
