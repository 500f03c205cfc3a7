"""Native column expressions used across the jobs.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KMH_PER_MS = 3.6

# Wind category of an issued forecast speed (m/s): upper bounds, exclusive.
WIND_CATEGORIES = [(1.0, "Calm"), (5.0, "Light breeze"), (10.0, "Moderate"), (15.0, "Fresh"), (20.0, "Strong")]
WIND_CATEGORY_TOP = "Gale"

# Turbine operating band of a forecast speed (m/s): upper bounds, exclusive.
OPERATING_BANDS = [(4.0, "Low"), (8.0, "Moderate"), (12.0, "Good"), (17.0, "High")]
OPERATING_BAND_TOP = "Gale"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int = 2) -> Column:
    """Round half away from minus infinity, the same in Spark and DuckDB."""
    scale = 10.0 ** digits
    return F.floor(_col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def _banded(v: Column, bands, top: str) -> Column:
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for bound, label in bands:
        expr = expr.when(v < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(top))


def wind_category(c) -> Column:
    """Calm < 1, Light breeze < 5, Moderate < 10, Fresh < 15, Strong < 20, else Gale; NULL stays NULL."""
    return _banded(_col(c), WIND_CATEGORIES, WIND_CATEGORY_TOP)


def operating_band(c) -> Column:
    """Low < 4, Moderate < 8, Good < 12, High < 17, else Gale; NULL stays NULL."""
    return _banded(_col(c), OPERATING_BANDS, OPERATING_BAND_TOP)


def power_curve(v, cut_in, rated, cut_out, rated_power) -> Column:
    """Turbine power for speed ``v``: cubic from cut-in to rated, flat to cut-out, else 0.

    NULL speed gives NULL.  Arguments are columns or numbers.
    """
    v, ci, r, co, p = (_col(x) if not isinstance(x, (int, float)) else F.lit(float(x))
                       for x in (v, cut_in, rated, cut_out, rated_power))
    ramp = p * F.pow((v - ci) / (r - ci), F.lit(3.0))
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when((v >= ci) & (v < r), ramp)
        .when((v >= r) & (v < co), p)
        .otherwise(F.lit(0.0))
    )


def cyclical_time(ts) -> dict[str, Column]:
    """sin/cos of the hour of day (period 24) and of the month (period 12), UTC session."""
    t = _col(ts)
    hour = F.hour(t).cast("double")
    month = F.month(t).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "hour_sin": F.sin(F.lit(two_pi) * hour / F.lit(24.0)),
        "hour_cos": F.cos(F.lit(two_pi) * hour / F.lit(24.0)),
        "month_sin": F.sin(F.lit(two_pi) * month / F.lit(12.0)),
        "month_cos": F.cos(F.lit(two_pi) * month / F.lit(12.0)),
    }


def wind_components(speed, direction_deg) -> dict[str, Column]:
    """u = v·sin(dir), v = v·cos(dir); direction in degrees, no sign flip."""
    s, d = _col(speed), F.radians(_col(direction_deg))
    return {"wind_u": s * F.sin(d), "wind_v": s * F.cos(d)}


FOURIER_PERIODS = (24, 168, 8760)
FOURIER_TERMS = 3


def fourier_columns(ts, periods=FOURIER_PERIODS, n_terms: int = FOURIER_TERMS) -> dict[str, Column]:
    """Seasonal terms of t = dayofyear·24 + hour for each period and harmonic."""
    t = (F.dayofyear(_col(ts)) * 24 + F.hour(_col(ts))).cast("double")
    out = {}
    for p in periods:
        for k in range(1, n_terms + 1):
            arg = F.lit(2.0 * math.pi * k) * t / F.lit(float(p))
            out[f"fourier_sin_{p}h_term{k}"] = F.sin(arg)
            out[f"fourier_cos_{p}h_term{k}"] = F.cos(arg)
    return out
