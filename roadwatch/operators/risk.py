"""What raises the odds of a severe accident, other things being equal.

A logistic regression with one weight per factor and value.  Accidents are
first counted per combination of values, and every step of the fit is one
aggregation over those counts; only sums per pair of values reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, functions as F

from roadwatch.session import kept

FACTORS = ("day_of_week", "road_type", "speed_limit", "weather_conditions", "urban_or_rural_area")
PRECISION = 1e-10  # of a weight, where the fit ends


def _sums(patterns: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The loss, its gradient and its second derivatives at ``weights``."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    odds = F.aggregate("places", F.lit(0.0), lambda total, i: total + F.get(w, i))
    # ln(1 + exp(x)) without overflow
    softplus = F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))
    share = 1 / (1 + F.exp(-odds))
    rows = patterns.select("places", (F.col("accidents") * softplus - F.col("severe") * odds).alias("loss"),
                           (F.col("accidents") * share - F.col("severe")).alias("slope"),
                           (F.col("accidents") * share * (1 - share)).alias("bend"))
    pairs = rows.select("*", F.explode("places").alias("i")).select("*", F.explode("places").alias("j"))
    loss, gradient, bends = 0.0, np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
    for r in pairs.groupBy("i", "j").agg(F.sum("loss"), F.sum("slope"), F.sum("bend")).collect():
        bends[r.i, r.j] = r[4]
        if r.i == r.j:
            gradient[r.i] = r[3]
            loss = r[2] if r.i == 0 else loss
    # Half the squares of all weights but the constant.
    penalised = weights.copy()
    penalised[0] = 0
    return loss + penalised @ penalised / 2, gradient + penalised, bends + np.diag([0.0] + [1.0] * (len(weights) - 1))


def severity_odds(accidents: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Accidents, severe accidents (severity 1 or 2) and ``odds_ratio`` per
    ``factor`` and ``value``.

    ``accidents`` has one row per accident.  The weights minimise the negative
    log likelihood plus half their squares, so a rare value stays near 1.  A
    missing value counts as a value of its own.  Where all accidents or none
    are severe, there is nothing to compare and the job fails.
    """
    severe = F.coalesce(F.col("accident_severity").isin(1, 2), F.lit(False))
    patterns = kept(accidents.groupBy(*factors).agg(F.count("*").alias("accidents"), F.count_if(severe).alias("severe")), "accident-patterns")
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("int").alias("value")) for f in factors]))
    levels = patterns.select("accidents", "severe", each).groupBy("factor", "value").agg(
        F.sum("accidents").alias("accidents"), F.sum("severe").alias("severe")).orderBy("factor", "value").collect()
    total, bad = (sum(r[c] for r in levels if r.factor == factors[0]) for c in ("accidents", "severe"))
    if bad in (0, total):
        raise ValueError(f"{bad} of {total} accidents are severe; odds need both kinds")

    def place(factor: str):
        """The position of the factor's value among the weights."""
        known = [(r.value, i) for i, r in enumerate(levels, 1) if r.factor == factor]
        found = F.create_map(*[F.lit(v) for pair in known if pair[0] is not None for v in pair] or [F.lit(0), F.lit(0)])
        missing = next((i for value, i in known if value is None), None)
        return F.when(F.col(factor).isNull(), F.lit(missing)).otherwise(F.element_at(found, F.col(factor).cast("int")))
    patterns = kept(patterns.select("accidents", "severe", F.array(F.lit(0), *map(place, factors)).alias("places")), "accident-patterns")

    weights = np.zeros(len(levels) + 1)
    weights[0] = math.log(bad / (total - bad))
    loss, gradient, bends = _sums(patterns, weights)
    step = np.linalg.solve(bends, -gradient)
    while np.abs(step).max() > PRECISION:
        tried = _sums(patterns, weights + step)
        if tried[0] > loss + 1e-12 * abs(loss):
            step = step / 2  # too far: the loss rose
            continue
        weights, (loss, gradient, bends) = weights + step, tried
        step = np.linalg.solve(bends, -gradient)
    rows = [(r.factor, r.value, r.accidents, r.severe, math.exp(w)) for r, w in zip(levels, weights[1:].tolist())]
    return accidents.sparkSession.createDataFrame(rows, "factor string, value int, accidents bigint, severe bigint, odds_ratio double")
