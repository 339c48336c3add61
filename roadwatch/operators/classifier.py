"""Gaussian naive Bayes over 0/1 keyword features.

Fitting is one distributed aggregation: per label, the row count and the
per-position sums of the feature array (map-side combined, so the only rows
reaching the driver are one per label).  The fitted model is a handful of
numbers, and scoring is a column expression of the feature array, so
prediction stays inside the JVM with no Python in the row path.

With ``p`` the mean of a feature among the rows of a label::

    eps      = 1e-9 * (largest population variance of any feature, all rows)
    variance = p * (1 - p) + eps
    score    = ln(prior) - 0.5 * sum_j (ln(variance_j) + (x_j - p_j)^2 / variance_j)

The label with the higher score wins, label 0 on ties.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadwatch.sources.commit import latest_committed, new_run_path

VAR_SMOOTHING = 1e-9


class OneClassError(ValueError):
    """Raised when the training rows hold a single label."""


@dataclass(frozen=True)
class NaiveBayesModel:
    labels: tuple[int, ...]
    priors: tuple[float, ...]
    means: tuple[tuple[float, ...], ...]
    variances: tuple[tuple[float, ...], ...]
    words: tuple[str | None, ...] = ()  # per feature; null for one that never occurs

    @property
    def width(self) -> int:
        return len(self.means[0])

    def linear_terms(self, label_index: int) -> tuple[float, list[float]]:
        """The score of one label for 0/1 features as ``bias + sum_j x_j w_j``.

        With x in {0, 1}, ``(x - m)^2`` is ``m^2`` or ``(1 - m)^2``, so the
        Gaussian log-likelihood is exactly linear in x: the bias is the
        score of the all-zero vector and ``w_j = -(1 - 2 m_j) / (2 v_j)``.
        """
        means, variances = self.means[label_index], self.variances[label_index]
        bias = math.log(self.priors[label_index]) - 0.5 * sum(
            math.log(v) + m * m / v for m, v in zip(means, variances))
        weights = [-(1.0 - 2.0 * m) / (2.0 * v) for m, v in zip(means, variances)]
        return bias, weights

    def score(self, features: Column | str, label_index: int) -> Column:
        """The log-likelihood score of one label for a 0/1 feature array."""
        x = F.col(features) if isinstance(features, str) else features
        bias, weights = self.linear_terms(label_index)
        w = F.array(*[F.lit(v) for v in weights])
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a.cast("double") * b), F.lit(0.0),
                          lambda acc, v: acc + v)
        return F.lit(bias) + dot

    def margin(self, features: Column | str) -> Column:
        """For two labels, the second label's score minus the first's."""
        (b0, w0), (b1, w1) = self.linear_terms(0), self.linear_terms(1)
        x = F.col(features) if isinstance(features, str) else features
        w = F.array(*[F.lit(a - b) for a, b in zip(w1, w0)])
        return F.aggregate(F.zip_with(x, w, lambda a, b: a.cast("double") * b), F.lit(b1 - b0), lambda acc, v: acc + v)

    def predict(self, features: Column | str) -> Column:
        """The label with the highest score; the first label wins ties.

        For two labels this is the sign of one dot product with the weight
        differences; the whole model is a handful of literals in the plan.
        """
        if len(self.labels) == 2:
            return F.when(self.margin(features) > 0, F.lit(self.labels[1])).otherwise(F.lit(self.labels[0])).cast("int")
        best_label = F.lit(self.labels[0])
        best_score = self.score(features, 0)
        for i in range(1, len(self.labels)):
            s = self.score(features, i)
            best_label = F.when(s > best_score, F.lit(self.labels[i])).otherwise(best_label)
            best_score = F.greatest(best_score, s)
        return best_label.cast("int")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per (label, position) with prior, mean and variance."""
        rows = [(self.labels[i], j, self.priors[i], self.means[i][j], self.variances[i][j])
                for i in range(len(self.labels)) for j in range(self.width)]
        return spark.createDataFrame(
            rows, "label int, position int, prior double, mean double, variance double")

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the parameters as a new committed run under ``path``."""
        run = new_run_path(path)
        payload = json.dumps({"labels": self.labels, "priors": self.priors,
                              "means": self.means, "variances": self.variances, "words": self.words})
        spark.createDataFrame([(payload,)], "model string").coalesce(1).write.text(run)
        return run

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        """Read the latest committed parameters under ``path``."""
        run = latest_committed(spark, path)
        if run is None:
            raise FileNotFoundError(f"no committed model under {path}")
        data = json.loads(spark.read.text(run).first()[0])
        return NaiveBayesModel(tuple(data["labels"]), tuple(data["priors"]),
                               tuple(tuple(r) for r in data["means"]),
                               tuple(tuple(r) for r in data["variances"]), tuple(data["words"]))


def fit_naive_bayes(train: DataFrame, width: int, features: str = "features",
                    label: str = "label") -> NaiveBayesModel:
    """Fit Gaussian naive Bayes on 0/1 feature arrays of length ``width``."""
    sums = [F.sum(F.col(features)[j]).cast("double").alias(f"s{j}") for j in range(width)]
    rows = (train.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *sums)
            .orderBy(label).collect())
    if len(rows) < 2:
        raise OneClassError(
            f"training rows hold {len(rows)} label(s); naive Bayes needs at least two classes")
    total = sum(r["n"] for r in rows)
    overall = [sum(r[f"s{j}"] for r in rows) / total for j in range(width)]
    eps = VAR_SMOOTHING * max(q * (1 - q) for q in overall)
    labels, priors, means, variances = [], [], [], []
    for r in rows:
        p = [r[f"s{j}"] / r["n"] for j in range(width)]
        labels.append(int(r[label]))
        priors.append(r["n"] / total)
        means.append(tuple(p))
        variances.append(tuple(q * (1 - q) + eps for q in p))
    return NaiveBayesModel(tuple(labels), tuple(priors), tuple(means), tuple(variances))


def evaluate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Train/test sizes are added by the caller; this gives test rows,
    correct predictions and the accuracy in percent."""
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.count_if(F.col(label) == F.col(prediction)).alias("correct")) \
        .withColumn("accuracy", F.when(F.col("test_rows") > 0,
                                       100.0 * F.col("correct") / F.col("test_rows")))
