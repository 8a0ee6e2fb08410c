"""Session settings every job relies on, and where jobs keep their tables."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the operators assume: UTC calendar arithmetic and adaptive
# execution (runtime broadcast of small per-series statistics, skew splits).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Rows grow up to ten times once they are read and sorted; tasks of 64 MB, the default, spill them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # The same holds for files: rows are often sorted before they are first shuffled. Months in small files share tasks.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a busy series in joins to its own statistics, also where that costs one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stored series and overlapping windows of them repeat over long stretches, which faster codecs do not see.
    "spark.sql.parquet.compression.codec": "zstd",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume; returns the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


#: Input bytes that count for one shuffle partition. Read and widened, they grow to several times that size.
PARTITION_BYTES = 1 << 20
#: Up to this number Spark keeps the size of each partition, by which it merges small and splits skewed ones.
MAX_PARTITIONS = 2000


def fit_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Let shuffles start with more partitions where a job reads large tables.

    Adaptive execution merges partitions but hardly splits them, so a fixed
    number would make tasks grow with the tables until they spill. The number is
    never lowered: jobs of one session may read tables of several sizes.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = min(table_bytes // PARTITION_BYTES, MAX_PARTITIONS)
    if wanted > now:
        spark.conf.set(name, str(wanted))


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and streaming checkpoints.

    The folder that ``spark.checkpoint.dir`` names, or else the one set on the
    context. Only a local session without either gets a folder of its own:
    on a cluster each executor would write to a disk that no other one sees.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="meterflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def reused(df: DataFrame) -> DataFrame:
    """Materialise a frame that a job reads several times.

    Written once as Parquet into a fresh folder under the cluster's checkpoint
    folder and read back: later stages read columnar files instead of
    replanning the lineage, and the files survive lost executors.
    """
    path = f"{work_root(df.sparkSession)}/meterflow-reuse/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder holding the tables derived from one input folder.

    ``spark.meterflow.store`` overrides it; by default it sits under the work
    root, keyed by a digest of the input folder so that inputs never mix.
    """
    explicit = spark.conf.get("spark.meterflow.store", None)
    if explicit:
        return explicit.rstrip("/")
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/meterflow-store/{digest}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``meterflow`` importable on executors for Python-side operators.

    Equivalent of ``spark-submit --py-files``: once per application the package
    is zipped on the driver and handed to Spark, which serves it to executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="meterflow-ship-"), "meterflow"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
