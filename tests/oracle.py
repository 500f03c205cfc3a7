"""Run a DuckDB statement over a table folder and compare its rows with a Spark result."""

import datetime
import math

import duckdb

TABLES = ["stations", "weather_obs", "weather_payloads", "issued_forecasts", "model_predictions",
          "stored_forecasts", "stored_predictions", "stored_alerts"]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "asDict") or isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(round(x, 3) if isinstance(x, float) else x)) for x in row)


def duck_rows(sql, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, sql, data_dir):
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    expected = sorted(expected, key=_key)
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, bad[:3]
