"""Hourly observations requested from a weather provider.

Requests are planned as a table, one row per station and span of days, so any number of them
is spread over the cluster and only needed ones are sent.  How they are answered is up to the
caller: over HTTP from the executors, or from responses that are already stored.  Both give rows
like those of stored responses, which ``payloads`` turns into observations.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.sources.payloads import HOURLY_ARRAYS
from galeframe.sources.tables import SCHEMAS

CHUNK_DAYS = 7
FIRST_CHUNK = date(2024, 1, 1)
BUSY = {429, 500, 502, 503, 504}
Send = Callable[[dict], tuple[int, str]]


def planned_requests(stations: DataFrame, start_date: date, end_date: date, station_ids: Sequence[int] | None = None,
                     chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Requests that cover all days from ``start_date`` to ``end_date`` for the chosen stations.

    Returns station_id, lat, lon, start_date and end_date (both included).  Spans begin on fixed
    days, whatever the first day asked for, so overlapping fetches repeat the same requests.
    """
    chosen = stations if station_ids is None else stations.filter(F.col("station_id").isin([int(s) for s in station_ids]))
    first, last = ((day - FIRST_CHUNK).days // chunk_days for day in (start_date, end_date))
    chunk = F.explode(F.sequence(F.lit(first), F.lit(last)))
    begin = F.date_add(F.lit(FIRST_CHUNK), F.col("chunk") * chunk_days)
    return chosen.select("station_id", "lat", "lon", chunk.alias("chunk")).select(
        "station_id", "lat", "lon", F.greatest(begin, F.lit(start_date)).alias("start_date"),
        F.least(F.date_add(begin, chunk_days - 1), F.lit(end_date)).alias("end_date")).filter("start_date <= end_date")


def http_get(url: str, zone: str, timeout: float = 60) -> Send:
    """Send requests to an archive service at ``url`` that answers with hourly arrays in local time of ``zone``."""
    def send(request: dict) -> tuple[int, str]:
        query = urllib.parse.urlencode({
            "latitude": request["lat"], "longitude": request["lon"], "start_date": request["start_date"],
            "end_date": request["end_date"], "hourly": ",".join(HOURLY_ARRAYS[1:]), "timezone": zone})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as answer:
                return answer.status, answer.read().decode()
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except OSError as error:
            return 503, str(error)
    return send


def sent(requests: DataFrame, send: Send, at_once: int = 8, attempts: int = 4, wait: float = 2.0) -> DataFrame:
    """Send every request from the executors, ``at_once`` in parallel, and return the responses as rows.

    A busy or failing provider is asked again after a growing pause; its last status is kept.  The
    result should be stored before it is used twice, or the requests are sent again.
    """
    columns = [field.split()[0] for field in SCHEMAS["weather_payloads"].split(", ")]

    def run(batches: Iterable[pd.DataFrame]):
        for batch in batches:
            for request in batch.to_dict("records"):
                for attempt in range(attempts):
                    status, body = send(request)
                    if status not in BUSY or attempt + 1 == attempts:
                        break
                    time.sleep(wait * 2 ** attempt)
                yield pd.DataFrame([request | {"requested_at": datetime.now(timezone.utc), "http_status": status, "body": body}])[columns]

    numbered = requests.withColumn("request_id", F.xxhash64("station_id", "start_date", "end_date"))
    return numbered.repartition(at_once, "request_id").mapInPandas(run, SCHEMAS["weather_payloads"])


def answered_from(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer requests from stored responses (the columns of ``weather_payloads``), each at most once.

    Days are local to each response, so those that end a day before a request or begin a day after it count too.
    """
    wanted = requests.groupBy("station_id").agg(F.collect_list(F.struct("start_date", "end_date")).alias("wanted"))
    overlaps = F.exists("wanted", lambda w: (F.col("start_date") <= F.date_add(w["end_date"], 1))
                        & (F.col("end_date") >= F.date_sub(w["start_date"], 1)))
    return stored.join(wanted, "station_id").filter(overlaps).select(*stored.columns)


def hours_of_days(stations: DataFrame, start_date: date, end_date: date, zone: str) -> DataFrame:
    """Every hour of the given local days for each row of ``stations``, as ``ts`` in UTC; days may have 23 or 25 hours."""
    midnight = lambda day: F.to_utc_timestamp(day.cast("timestamp"), zone)
    first, end = midnight(F.lit(start_date)), midnight(F.date_add(F.lit(end_date), 1))
    hour = F.expr("INTERVAL 1 HOUR")
    if end_date < start_date:
        return stations.limit(0).withColumn("ts", first)
    return stations.withColumn("ts", F.explode(F.sequence(first, end - hour, hour)))
