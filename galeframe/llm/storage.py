"""Intermediate tables in the folder that all executors and the driver share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below ``spark.checkpoint.dir``; no two calls return the same one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; intermediate tables need a shared folder")
    return f"{root.rstrip('/')}/galeframe-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    Later steps read files instead of recomputing, so a lost executor costs
    only its own tasks, and the planner knows the measured size: it broadcasts
    the table in a join only when that size is below its threshold.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, used: list[str]) -> DataFrame:
    """Columns ``used`` of ``df``, and ``rest`` with all others, so that no name can clash with columns added later."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, (F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))).alias("rest"))


def unpacked(df: DataFrame, columns: list[str], used: list[str], added: list[str] | None = None) -> DataFrame:
    """The original ``columns`` of a table that was ``packed`` with ``used``, then the columns ``added`` since."""
    return df.select(*(F.col(c) if c in used else F.col("rest")[c].alias(c) for c in columns), *(added or []))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``dropped``; rows with a null id stay.

    The ids are written first, so that a short list is known to be short and
    the texts need no shuffle.
    """
    ids = stored(dropped.select("doc_id").distinct(), "dropped-ids")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
