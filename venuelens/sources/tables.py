"""Declared schemas of the input tables and a pruning-friendly reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "businesses": _schema(
        ("business_id", S), ("name", S), ("city", S), ("state", S), ("full_address", S),
        ("latitude", D), ("longitude", D), ("stars", D), ("review_count", I),
        ("categories", T.ArrayType(S))),
    "reviews": _schema(
        ("review_id", S), ("business_id", S), ("user_id", S), ("stars", D),
        ("text", S), ("date", S)),
    "checkins": _schema(("business_id", S), ("checkin_info", T.MapType(S, L))),
    "tips": _schema(("business_id", S), ("user_id", S), ("text", S), ("likes", I), ("date", S)),
    "reviewers": _schema(
        ("user_id", S), ("name", S), ("review_count", I), ("average_stars", D),
        ("member_since", S), ("fans", I)),
    "posts": _schema(("post_id", L), ("user_id", S), ("posted_at", T.TimestampType()), ("line", S)),
    "requests": _schema(
        ("request_id", L), ("user_id", S), ("city", S), ("day", I),
        ("requested_at", T.TimestampType())),
    "raw_feed": _schema(("feed_id", L), ("batch", I), ("line", S)),
    "openings": _schema(
        ("opening_id", L), ("name", S), ("city", S), ("categories", T.ArrayType(S)),
        ("listed_at", T.TimestampType())),
    "visits": _schema(("visit_id", L), ("business_id", S), ("checked_in_at", T.TimestampType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Selecting ``columns`` here keeps the Parquet ``ReadSchema`` narrow; later
    filters are pushed into the scan by the optimizer.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
