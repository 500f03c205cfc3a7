"""Blend weights with the least mean absolute error, found by cutting planes with a proof.

The error is convex in the weights.  Wherever it is measured, its slope gives a plane that lies below it
everywhere.  The lowest point of all planes together is a lower bound of the least error; it is
the value of a small matrix game, solved exactly.  Each pass over the cells measures many points
between the best one and that bound, for all leads at once, until the best error is within a
tolerance of the bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINTS = 64
ALL = -1


def game_value(payoff: np.ndarray) -> tuple[float, np.ndarray]:
    """min over weights w (non-negative, sum 1) of the largest entry of ``payoff @ w``, and such weights.

    Solved by the simplex method: with payoffs shifted to be positive, maximise sum(x) with payoff @ x <= 1.
    """
    shift = 1.0 - payoff.min()
    scale = np.abs(payoff + shift).max()
    rows, m = payoff.shape
    table = np.zeros((rows + 1, m + 1))
    table[:-1, :m], table[:-1, m], table[-1, :m] = (payoff + shift) / scale, 1.0, -1.0
    basis, free = [m + k for k in range(rows)], list(range(m))
    for step in range(50 * (rows + m)):
        gains = np.flatnonzero(table[-1, :m] < -1e-12)
        if not len(gains):
            break
        # The steepest column first; the lowest index after many steps, which cannot cycle.
        col = gains[np.argmin(table[-1, gains])] if step < 200 else min(gains, key=lambda k: free[k])
        up = table[:-1, col] > 1e-12
        ratio = np.full(rows, np.inf)
        ratio[up] = table[:-1, m][up] / table[:-1, col][up]
        row = min(np.flatnonzero(ratio <= ratio.min() + 1e-15), key=lambda k: basis[k])
        pivot, old = table[row, col], table[:, col].copy()
        table[row] /= pivot
        others = np.arange(rows + 1) != row
        table[others] -= np.outer(old[others], table[row])
        table[others, col] = -old[others] / pivot
        table[row, col] = 1 / pivot
        basis[row], free[col] = free[col], basis[row]
    x = np.zeros(m)
    for k, name in enumerate(basis):
        if name < m:
            x[name] = max(table[k, m], 0.0)
    w = x / x.sum()
    return float((payoff @ w).max()), w


def _points(planes: np.ndarray, best: np.ndarray, error: float, lowest: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Random weights where no plane rules out an error below ``error``: a walk from between ``best`` and ``lowest``."""
    at, out = (best + lowest) / 2, [lowest, (best + lowest) / 2]
    while len(out) < POINTS:
        way = rng.normal(size=len(at))
        way -= way.mean()
        slope, room = np.r_[planes @ way, -way], np.r_[np.maximum(error - planes @ at, 0.0), at]
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = room / slope
        high, low = np.min(reach[slope > 1e-15], initial=1.0), np.max(reach[slope < -1e-15], initial=-1.0)
        at = np.maximum(at + rng.uniform(low, high) * way, 0.0)
        at /= at.sum()
        out.append(at)
    return np.array(out)


def _measured(cells: DataFrame, names: list[str], points: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Mean absolute error of every point and the plane that touches it there, per lead, in one pass."""
    shared = cells.sparkSession.sparkContext.broadcast(points)
    width = len(names) + 2

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lead = batch["lead"].to_numpy()
            # A blend's error is the blend of the members' errors, since the weights add up to one.
            errors = np.column_stack([batch[n].to_numpy() for n in names]) - batch["y_true"].to_numpy()[:, None]
            for group in np.unique(lead):
                if int(group) not in shared.value:
                    continue
                own = errors[lead == group]
                blended = own @ shared.value[int(group)].T
                part = np.column_stack([np.abs(blended).sum(axis=0), np.sign(blended).T @ own, np.full(blended.shape[1], len(own))])
                sums[int(group)] = sums.get(int(group), 0.0) + part
        for group, part in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(part.size, group, np.int32)), pa.array(np.arange(part.size, dtype=np.int32)), pa.array(part.ravel())],
                ["lead", "at", "value"])

    rows = cells.mapInArrow(run, "lead INT, at INT, value DOUBLE").groupBy("lead", "at").agg(F.sum("value").alias("value")).collect()
    out = {lead: np.zeros(len(p) * width) for lead, p in points.items()}
    for r in rows:
        out[r.lead][r.at] = r.value
    shared.unpersist()
    tables = {lead: v.reshape(-1, width) for lead, v in out.items()}
    return {lead: (t[:, 0] / t[:, -1], t[:, 1:-1] / t[:, -1:]) for lead, t in tables.items()}


def least_absolute_weights(wide: DataFrame, names: list[str], by_lead: bool, tolerance: float = 2e-5,
                           most_passes: int = 60) -> dict[int, tuple[np.ndarray, float, float]]:
    """Non-negative weights summing to one with the least mean absolute error: {lead: (weights, error, lower bound)}.

    Without ``by_lead`` all cells are fitted together, under the key ``ALL``.  The error exceeds the
    bound by ``tolerance`` of itself at most, unless ``most_passes`` are used up.
    """
    lead = F.col("hour_ahead") if by_lead else F.lit(ALL)
    cells = wide.select(lead.cast("int").alias("lead"), *(F.col(c).cast("double").alias(c) for c in [*names, "y_true"]))
    leads = [r.lead for r in cells.select("lead").distinct().collect()]
    m, rng = len(names), np.random.default_rng(7)
    start = np.vstack([np.full(m, 1 / m), np.eye(m), rng.dirichlet(np.ones(m), POINTS)])
    points, planes, best = {h: start for h in leads}, {}, {}
    for _ in range(most_passes):
        if not points:
            break
        measured = _measured(cells, names, points)
        for h in list(points):
            errors, touching = measured[h]
            planes[h] = np.vstack([planes[h], touching]) if h in planes else touching
            k = int(errors.argmin())
            if h not in best or errors[k] < best[h][1]:
                best[h] = (points[h][k], float(errors[k]), 0.0)
            bound, lowest = game_value(planes[h])
            best[h] = (*best[h][:2], bound)
            if best[h][1] - bound <= tolerance * best[h][1] + 1e-9:
                del points[h]
                continue
            # Planes far below the best error cannot matter near it.
            near = planes[h] @ best[h][0] > best[h][1] - 50 * (best[h][1] - bound) - 1e-6
            points[h] = _points(planes[h][near], best[h][0], best[h][1], lowest, rng)
    return best
