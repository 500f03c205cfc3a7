"""Hourly observations as CSV files that load back exactly as they were written.

Files have a header line, quotes doubled inside quoted fields, and times in
UTC with their offset.  A missing value is written as ``\\N``; a text that
begins with a backslash gets a second one, so no text reads as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = ("station_id BIGINT, site STRING, ts TIMESTAMP, wind_speed DOUBLE, wind_direction DOUBLE, pressure DOUBLE, "
          "temperature DOUBLE, humidity DOUBLE")
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]
FORMAT = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": "", "timeZone": "UTC",
          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false"}
# A quoted text may hold line breaks, so one task reads a whole file; this bounds the files.
ROWS_PER_FILE = 1_000_000


def _marked(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unmarked(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def write_observations(rows: DataFrame, path: str) -> None:
    """Write station_id, site, ts and the five measures of ``rows`` to CSV files at ``path``."""
    (rows.select(*COLUMNS).withColumn("site", _marked(F.col("site")))
     .write.mode("overwrite").options(**FORMAT).option("quoteAll", "true").option("maxRecordsPerFile", ROWS_PER_FILE)
     .csv(path))


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Load files of ``write_observations``; a malformed line fails the job."""
    rows = spark.read.schema(SCHEMA).options(**FORMAT).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    return rows.withColumn("site", _unmarked(F.col("site")))
