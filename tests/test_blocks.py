"""Per-station windows split into time blocks give the same rows whatever the block size.

A block of 100 hours puts many block edges (and halo copies) inside every
station of the test tables, so frames, carried gap fills and row numbers are
all exercised across edges.
"""

import os

import pytest
from pyspark.sql import functions as F

from galeframe.operators import blocks as B
from galeframe.plans.common import blocked_series, series

SMALL_BLOCK = 100
ONE_BLOCK = 10 ** 7


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(B, "BLOCK_HOURS", SMALL_BLOCK)


def _by_key(rows, width):
    return {tuple(r[:width]): r for r in rows}


def _assert_close_rows(one, other, width):
    a, b = _by_key(one, width), _by_key(other, width)
    assert a.keys() == b.keys() and len(a) == len(one)
    for k, row in a.items():
        for name, x in row.asDict().items():
            y = b[k][name]
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9), (k, name)
            else:
                assert x == y, (k, name)


def test_blocks_with_halo_hold_the_interpolated_series(spark, data_root, small_blocks):
    data_dir = os.path.join(data_root, "odd")
    plain, blocked = series(spark, data_dir), blocked_series(spark, data_dir).cache()
    halo = blocked.filter(~F.col(B.OWN)).select(plain.columns).collect()
    want = plain.collect()
    _assert_close_rows(want, B.own_rows(blocked).select(plain.columns).collect(), 2)
    assert halo
    copied = _by_key(halo, 2)
    _assert_close_rows(halo, [r for r in want if (r.station_id, r.ts) in copied], 2)
