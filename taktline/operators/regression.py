"""How strongly each kind of lost time lowers efficiency."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.operators.summary import LOSS_COLUMNS, workdays

# A share that the others determine leaves a direction in which the scaled
# products vanish, up to rounding.
_VANISHES = 1e-10
_SCHEMA = ("plant string, dept string, category string, coefficient double, mean_share double, effect double, "
           "n_days long, r2 double")


def loss_efficiency_effects(daily: DataFrame) -> DataFrame:
    """Least-squares effect of the six loss shares on each department's daily
    efficiency: coefficient, mean share of planned time and their product.

    Only sums of products leave the days, so a department's row has the same
    size however many days it has. Where the fit has no single solution, the
    coefficients, effects and r2 are null.
    """
    names = [category for category, _ in LOSS_COLUMNS]
    shares = {c: F.col(minutes) / 60 / F.col("planned_hours") for c, minutes in LOSS_COLUMNS}
    days = (workdays(daily).filter("planned_hours > 0")
            .select("plant", "dept", F.col("efficiency").alias("y"), *(s.alias(c) for c, s in shares.items())).dropna())
    columns = [*names, "y"]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = days.groupBy("plant", "dept").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.avg(c) for c in names)).alias("means"),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in pairs)).alias("products"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                products = np.empty((len(columns), len(columns)))
                for (i, j), value in zip(pairs, row["products"], strict=True):
                    products[i, j] = products[j, i] = value
                slopes, r2 = _solve(products[:-1, :-1], products[:-1, -1], products[-1, -1], row["n"])
                for name, slope, mean in zip(names, slopes, row["means"], strict=True):
                    found.append((row["plant"], row["dept"], name, slope, mean, None if slope is None else slope * mean, row["n"], r2))
            kinds = (*[pa.string()] * 3, *[pa.float64()] * 3, pa.int64(), pa.float64())
            fields = [f.split()[0] for f in _SCHEMA.split(", ")]
            values = list(zip(*found, strict=True)) or [()] * len(kinds)
            yield pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=fields)

    return sums.mapInArrow(fit, _SCHEMA)


def _solve(products: np.ndarray, with_y: np.ndarray, total: float, n: int) -> tuple[list[float | None], float | None]:
    """Slopes and explained share from centred mean products."""
    scale = np.sqrt(np.diag(products))
    if n <= len(scale) or not scale.all():
        return [None] * len(scale), None
    scaled = products / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < _VANISHES:
        return [None] * len(scale), None
    slopes = np.linalg.solve(scaled, with_y / scale) / scale
    return slopes.tolist(), float(slopes @ with_y / total) if total else None
