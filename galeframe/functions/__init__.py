"""Column expressions: rounding, wind classes, power curve, calendar terms."""

from galeframe.functions.scalar import (
    cyclical_time,
    fourier_columns,
    operating_band,
    power_curve,
    round_half_up,
    wind_category,
    wind_components,
)
