"""Reading the raw input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.schemas import RAW_TABLES


#: File bytes that one micro-batch takes on at most.
BATCH_BYTES = 1 << 30


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def file_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and last change of a table; it differs once files are added or replaced."""
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(sc._jsc.hadoopConfiguration())
    held = files.getContentSummary(where)
    return held.getLength(), held.getFileCount(), files.getFileStatus(where).getModificationTime()


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference).

    Columns are matched by name, so their order in the files does not matter,
    and only the columns a query uses reach the scan.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(tables_dir, name))


def stream_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table as a stream of its files, in the order in which they arrived.

    A micro-batch takes many files at once: each one costs a pass over the
    state or the stored months that it touches, however few rows it brings.
    """
    # Written as a pattern, as a stream reads a folder or a pattern but no single file.
    pattern = table_path(tables_dir, name)[:-1] + "[t]"
    return spark.readStream.schema(RAW_TABLES[name]).option("maxBytesPerTrigger", BATCH_BYTES).parquet(pattern)
