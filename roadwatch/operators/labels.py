"""Keyword labels, hand labels and the reproducible train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def keyword_label(scored: DataFrame, threshold: int = 2, score: str = "score",
                  name: str = "label") -> DataFrame:
    """Label 1 when the keyword score is above ``threshold``, else 0."""
    return scored.withColumn(name, (F.col(score) > threshold).cast("int"))


def resolve_labels(labels: DataFrame, key: str = "doc_id", value: str = "b") -> DataFrame:
    """One label per document from a label file with repeats.

    Null labels are ignored.  A document whose non-null labels all agree gets
    that label, with ``copies`` the number of non-null rows; documents with
    both 0 and 1 are flagged ``conflict`` (see :func:`agreed_labels`).
    """
    return (labels.where(F.col(value).isNotNull())
            .groupBy(key)
            .agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                 F.count(F.lit(1)).alias("copies"))
            .select(key, F.col("_lo").cast("int").alias("label"), "copies",
                    (F.col("_lo") != F.col("_hi")).alias("conflict")))


def conflicting_labels(labels: DataFrame, key: str = "doc_id", value: str = "b") -> DataFrame:
    """Documents whose non-null labels disagree, with how many rows each has."""
    return resolve_labels(labels, key, value).where(F.col("conflict")).select(key, "copies")


def agreed_labels(labels: DataFrame, key: str = "doc_id", value: str = "b") -> DataFrame:
    """Resolved labels without the conflicting documents."""
    return resolve_labels(labels, key, value).where(~F.col("conflict")).drop("conflict")


def split_bucket(key: str = "doc_id", seed: int = 40) -> Column:
    """0-99 bucket of a key: the first eight hex digits of
    ``md5('<seed>:<key>')`` read as an unsigned integer, modulo 100.  It
    depends only on the key, never on partitioning or row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def split_train_test(df: DataFrame, key: str = "doc_id", test: float = 0.33,
                     seed: int = 40) -> DataFrame:
    """Add ``is_test``: true for about ``test`` of the keys."""
    return df.withColumn("is_test", split_bucket(key, seed) < int(round(test * 100)))


def pair_shares(df: DataFrame, left: str, right: str, name: str = "documents") -> DataFrame:
    """Rows per (left, right) pair and their share of all rows, for
    low-cardinality pairs such as (label, prediction).  The share is taken
    over the grouped table, which has one row per pair."""
    counts = df.groupBy(left, right).agg(F.count(F.lit(1)).alias(name))
    everything = Window.partitionBy()
    return counts.withColumn("share", (F.col(name) / F.sum(name).over(everything)).cast("double"))


def attach_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Pair each document with its label by key (for keyless files the key
    is the line position in file order)."""
    return docs.join(labels, key)


def telling_words(docs: DataFrame, count: int, tokens: str = "tokens", label: str = "label") -> DataFrame:
    """The ``count`` words that best tell label 1 from the rest: ``position``,
    ``word``, ``documents`` that hold it, ``positives`` among them and ``score``.

    The score is the chi-square statistic of word and label over documents;
    only words commoner under label 1 qualify, and equal scores go by word.
    Documents of a single label tell nothing, so the job fails on them.
    """
    n, p = docs.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
    if p in (0, n):
        raise ValueError(f"{p} of {n} documents have label 1; choosing words needs both labels")
    # A document gives each word once, so counting rows counts documents.
    words = docs.select((F.col(label) == 1).alias("positive"), F.explode(F.array_distinct(tokens)).alias("word"))
    counted = words.groupBy("word").agg(F.count("*").alias("documents"), F.count_if("positive").alias("positives"))
    k, a = F.col("documents").cast("decimal(18,0)"), F.col("positives").cast("decimal(18,0)")
    lead = (a * F.lit(n).cast("decimal(18,0)") - k * F.lit(p).cast("decimal(18,0)")).cast("double")
    score = F.lit(float(n)) * lead * lead / (k.cast("double") * (F.lit(float(n)) - k.cast("double")) * float(p) * float(n - p))
    best = counted.filter(lead > 0).withColumn("score", score).orderBy(F.desc("score"), "word").limit(count)
    return best.select((F.row_number().over(Window.orderBy(F.desc("score"), "word")) - 1).alias("position"),
                       "word", "documents", "positives", "score")
