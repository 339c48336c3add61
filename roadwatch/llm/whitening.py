"""Whitening of embeddings: principal components scaled to unit variance.

Entries become integers first, so every sum is exact.  The covariance comes
from variances alone: for two dimensions, Var(a + b) - Var(a) - Var(b) is twice
their covariance.  Tasks therefore add up squares of centred values, for every
dimension and for the sum of every pair of dimensions, and only these totals
reach the driver: half the square of the number of dimensions, however many
vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from roadwatch.llm.common import stored

STEPS = 1024  # integer steps to one unit of an entry
SHIFT = 100_000
LARGEST = 2.0 ** 50  # entries from here on have no exact number of steps
COMPONENTS = 8
ROWS_AT_ONCE = 8192
# Squares of sums of two smaller values over ROWS_AT_ONCE rows fit 64 bits.
SMALL = 1 << 22
# Variances below this share of the largest are rounding noise.
NOISE = 1e-10


def integer_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and the vector in integer steps (``x``), without rows whose
    vector is null or empty or holds a null or non-finite entry."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform(vector, lambda c: F.when(
        F.abs(c) < LARGEST, F.floor(c.cast("double") * STEPS).cast("bigint") + SHIFT))
    return table.filter(finite & (F.size(vector) > 0)).select(F.col(key).alias("key"), steps.alias("x"))


@dataclass(frozen=True)
class Whitener:
    """What turns integer vectors into whitened ones."""
    rows: int
    centre: np.ndarray      # whole part of each dimension's mean
    rest: np.ndarray        # rows * mean - rows * centre, at least 0 and below rows
    variances: np.ndarray   # of the components, falling
    components: np.ndarray  # one column per component
    total: float            # variance of all dimensions together

    def centred(self, vectors: pd.Series) -> Iterator[np.ndarray]:
        """Vectors minus ``centre``, in blocks; as Python integers where 64
        bits might not hold their squares."""
        for at in range(0, len(vectors), ROWS_AT_ONCE):
            z = np.stack(vectors.iloc[at:at + ROWS_AT_ONCE].to_numpy()) - self.centre
            yield z if abs(z).max() < SMALL else z.astype(object)


def _squares(fit: Whitener):
    """Sums of squares of z[i] (where i = j) and of z[i] + z[j], per task."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = len(fit.centre)
        first, second = np.triu_indices(width)
        sums = np.zeros((width, width), object)
        for batch in batches:
            for z in fit.centred(batch["x"]):
                for i in range(width):
                    pair = z[:, i:] + z[:, [i]]
                    pair[:, 0] = z[:, i]
                    sums[i, i:] += (pair * pair).sum(axis=0)
        yield pd.DataFrame({"i": first, "j": second, "squares": [Decimal(int(s)) for s in sums[first, second]]})
    return each


def fit_whitener(vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """The whitener of all ``vectors`` (from :func:`integer_vectors`), or None
    without any.  Vectors of unequal length, or with entries of ``LARGEST`` or
    more, raise an error.

    Directions in which the vectors do not vary cannot be scaled to unit
    variance and are left out.
    """
    sums = (vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i")
            .agg(F.count("*").alias("n"), F.count("x").alias("exact"), F.sum("x").alias("s")).orderBy("i").collect())
    if not sums:
        return None
    rows = sums[0]["n"]
    if any(r["n"] != rows for r in sums):
        raise ValueError("the vectors differ in length")
    if any(r["exact"] != rows for r in sums):
        raise ValueError(f"a vector has an entry of {LARGEST:g} or more")
    centre, rest = np.array([divmod(r["s"], rows) for r in sums], np.int64).T
    fit = Whitener(rows, centre, rest, np.empty(0), np.empty((len(sums), 0)), 0.0)
    squares = {(r["i"], r["j"]): int(r["squares"]) for r in vectors.select("x").mapInPandas(
        _squares(fit), "i int, j int, squares decimal(38,0)").groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect()}
    # rows^2 times each variance, exact: the centre misses the mean by rest / rows.
    rest_of = rest.tolist()
    single = [rows * squares[i, i] - rest_of[i] ** 2 for i in range(len(rest_of))]
    covariance = np.empty((len(single), len(single)))
    for (i, j), total in squares.items():
        both = 2 * single[i] if i == j else rows * total - (rest_of[i] + rest_of[j]) ** 2 - single[i] - single[j]
        covariance[i, j] = covariance[j, i] = both / (2 * rows * rows)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > NOISE * max(variances.max(), 0)]
    directions = directions[:, order]
    # Eigenvectors have no sign of their own: the largest entry becomes positive.
    signs = np.sign(directions[abs(directions).argmax(axis=0), range(len(order))])
    return Whitener(rows, centre, rest, variances[order], directions * signs, float(np.trace(covariance)))


def whiten(vectors: DataFrame, fit: Whitener) -> DataFrame:
    """Per vector its ``key``, its whitened components (``whitened``) and its
    ``deviation``: the exact sum over dimensions of (rows * x - sum)^2."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scaled = fit.components / np.sqrt(fit.variances)
        rest, n = fit.rest.astype(object), fit.rows
        rest_squares = int((rest * rest).sum())
        for batch in batches:
            whitened, deviation = [], []
            for z in fit.centred(batch["x"]):
                whitened += list((z.astype(float) - fit.rest / n) @ scaled)
                lengths, crossed = (z * z).sum(axis=1), z.astype(object) @ rest
                deviation += [Decimal(n * n * int(a) - 2 * n * int(b) + rest_squares) for a, b in zip(lengths, crossed)]
            yield pd.DataFrame({"key": batch["key"], "whitened": whitened, "deviation": deviation})

    key = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInPandas(each, f"key {key}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, width: int) -> float:
    """How far the covariance of the whitened vectors is from the identity: the
    largest absolute difference of an entry."""
    value = [F.col("whitened")[i] for i in range(width)]
    entries = [F.abs(F.covar_pop(value[i], value[j]) - float(i == j)) for i in range(width) for j in range(i + 1)]
    return max(whitened.agg(*entries).first()) if entries else 0.0


def whitening_report(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling
    variance.

    Rows are independent of each other beside the fit: repeated rows count and
    come back as often as they occur, and a null key stays null.  A table
    without usable vectors gives an empty result.
    """
    vectors = integer_vectors(table, key, vector)
    fit = fit_whitener(vectors, components)
    width = 0 if fit is None else len(fit.variances)
    if not width:
        return table.limit(0).select(
            F.col(key), F.lit(0).alias("component"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("deviation"),
            *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")])
    rows = stored(whiten(vectors, fit), "whitened")
    explained = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances])
    return rows.select(
        F.col("key").alias(key), F.col("deviation").cast("bigint").alias("deviation"),
        F.posexplode("whitened").alias("at", "value"), F.lit(identity_error(rows, width)).alias("identity_error")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("bigint").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(explained, F.col("at")).alias("explained"), "identity_error")
