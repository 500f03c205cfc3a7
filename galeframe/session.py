"""Session settings and the shared folders jobs write to.

Jobs that must leave tables behind (quarantine, store tables, fitted state)
write under one output root.  The root is the ``galeframe.output.dir``
setting when present, else a folder inside the shared ``spark.checkpoint.dir``
the cluster names.  A machine-local folder is only chosen by tests, which set
``spark.checkpoint.dir`` themselves when it is unset.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "galeframe.output.dir"


def build_session(master: str = "local[*]", app: str = "galeframe", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: UTC, ANSI on, AQE with skew handling, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.parquet.enableNestedColumnVectorizedReader", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All calendar fields (hour, month, date) are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster configuration."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    spark.sparkContext.setCheckpointDir(path)
    return path


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark would use for it, so that other readers find the same files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "galeframe-output")


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for table ``name`` derived from the tables in ``data_dir``.

    Outputs of different input folders never collide: the folder carries a
    short digest of the input location.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return os.path.join(output_root(spark), f"{base}-{tag}", name)


def saved_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table saved at ``path``, or None when there is none; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
