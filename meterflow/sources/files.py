"""CSV, JSON and Parquet round trips with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.sources.store import write_counted

# Text formats that keep every timestamp to the microsecond and in UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> int:
    """CSV folder with a header row; doubles are written in full precision."""
    return write_counted(df, path, fmt="csv", header="true", timestampFormat=TIMESTAMP_FORMAT,
                         nullValue="", emptyValue='""')


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a declared schema; no inference."""
    return (spark.read.schema(schema).option("header", "true").option("timestampFormat", TIMESTAMP_FORMAT)
            .option("nullValue", "").option("mode", "FAILFAST").csv(path))


def write_json(df: DataFrame, path: str) -> int:
    return write_counted(df, path, fmt="json", timestampFormat=TIMESTAMP_FORMAT, ignoreNullFields="false")


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST").json(path))


def write_parquet(df: DataFrame, path: str) -> int:
    return write_counted(df, path, fmt="parquet")


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV feed with a header that may hold damaged lines, and lose none of them.

    Every data line gives a row. A sound one has the declared columns; ``reason``
    and ``line`` are NULL. A damaged one has only these two: ``line`` is its text,
    ``reason`` the first fault: too few fields, too many fields, bad number or bad
    time, or else unreadable.
    """
    names, kinds = schema.names, [f.dataType for f in schema.fields]
    # Without pruning, a line is judged by all its fields, whichever columns a job needs.
    rows = (spark.read.schema(T.StructType([*schema.fields, T.StructField("line", T.StringType())]))
            .option("header", "true").option("timestampFormat", TIMESTAMP_FORMAT).option("nullValue", "")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "line").option("columnPruning", "false").csv(path))
    fields = F.size(F.split(F.regexp_replace("line", '"[^"]*"', ""), ","))
    texts = F.from_csv("line", ", ".join(f"`{n}` string" for n in names))

    def bad(name: str, kind: T.DataType):
        text = texts[name]
        if isinstance(kind, T.TimestampType):
            return text.isNotNull() & F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).isNull(), "bad time"
        return text.isNotNull() & text.try_cast(kind).isNull(), "bad number"

    reason = F.when(fields < len(names), "too few fields").when(fields > len(names), "too many fields")
    for name, kind in zip(names, kinds):
        if not isinstance(kind, T.StringType):
            reason = reason.when(*bad(name, kind))
    sound = F.col("line").isNull()
    return rows.select(*[F.when(sound, F.col(n)).alias(n) for n in names],
                       F.when(~sound, reason.otherwise("unreadable")).alias("reason"), "line")
