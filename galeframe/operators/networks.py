"""Scoring windows with a user's own network, in batches on the executors.

Any model that maps a batch of windows (rows × hours × features) to a batch of forecasts
(rows × leads) can be used: ``score_windows`` takes a function that loads it, which runs
once per Python worker.  Plain dense networks can be kept as a table, one row per unit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

UNITS = "layer INT, unit INT, bias DOUBLE, weights ARRAY<DOUBLE>"
Layers = list[tuple[np.ndarray, np.ndarray]]
Predict = Callable[[np.ndarray], np.ndarray]


def save_network(spark: SparkSession, layers: Layers, path: str) -> None:
    """Save dense layers, each (weights: inputs × units, biases), as one row per unit."""
    rows = [(k, u, float(bias[u]), weights[:, u].tolist()) for k, (weights, bias) in enumerate(layers) for u in range(len(bias))]
    spark.createDataFrame(rows, UNITS).write.mode("overwrite").parquet(path)


def load_network(spark: SparkSession, path: str) -> Layers:
    units = spark.read.schema(UNITS).parquet(path).orderBy("layer", "unit").collect()
    by_layer = [[u for u in units if u.layer == k] for k in range(units[-1].layer + 1)]
    return [(np.array([u.weights for u in own]).T, np.array([u.bias for u in own])) for own in by_layer]


def dense_network(layers: Layers) -> Predict:
    """Forward pass over flattened windows: rectified hidden layers and a linear last one."""
    def predict(windows: np.ndarray) -> np.ndarray:
        x = windows.reshape(len(windows), -1)
        for k, (weights, bias) in enumerate(layers):
            x = x @ weights + bias
            x = np.maximum(x, 0.0) if k + 1 < len(layers) else x
        return x
    return predict


def score_windows(windows: DataFrame, load: Callable[[], Predict], shape: tuple[int, int], batch_rows: int = 512) -> DataFrame:
    """One row per window and lead: station_id, origin, hour_ahead, y_pred.

    ``windows`` has station_id, origin and ``features``, the scaled hours in order; a missing value is scored as 0, the mean.
    """
    values = F.transform(F.flatten("features"), lambda v: F.coalesce(v, F.lit(0.0)))
    predicted = predict_batch_udf(load, return_type=ArrayType(DoubleType()), batch_size=batch_rows, input_tensor_shapes=[list(shape)])
    scored = windows.select("station_id", "origin", predicted(values).alias("leads"))
    return scored.select("station_id", "origin", F.posexplode("leads").alias("at", "y_pred")).select(
        "station_id", "origin", (F.col("at") + 1).alias("hour_ahead"), "y_pred")
