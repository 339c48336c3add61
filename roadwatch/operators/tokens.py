"""Document tokens, word-list filters and keyword features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from roadwatch.functions.text import feature_sum, lowercase, multi_hot, remove_words, word_tokens
from roadwatch.operators.sizing import WORD_LIST_LIMIT, small_rows, spread_rows, with_fields_once, word_list


@dataclass(frozen=True)
class Vocabulary:
    """Feature words in feature order, and whether each survives the
    dictionary filter (a word missing from the dictionary never fires)."""
    words: tuple[str, ...]
    active: tuple[bool, ...]


def listed_words(keyword_lists: DataFrame, name: str) -> list[str]:
    """Words of one keyword list in position order."""
    rows = keyword_lists.where(F.col("list") == name).select("position", "word").distinct()
    return word_list(rows, "word", order="position")


def feature_vocabulary(keyword_lists: DataFrame, dictionary: DataFrame | None) -> Vocabulary:
    """The feature vocabulary with its dictionary flags.

    The dictionary is intersected with the (small) vocabulary once, in the
    same job that collects the vocabulary, instead of filtering every
    document's tokens by it.
    """
    feats = keyword_lists.where(F.col("list") == "features").select("position", "word").distinct()
    if dictionary is None:
        flagged = feats.withColumn("in_dictionary", F.lit(True))
    else:
        known = dictionary.select("word").distinct().withColumn("in_dictionary", F.lit(True))
        flagged = feats.join(known, "word", "left")
    rows = small_rows(flagged.select("position", "word", "in_dictionary"), WORD_LIST_LIMIT, "position")
    if rows is None:
        raise ValueError(f"feature vocabulary has more than {WORD_LIST_LIMIT} words")
    return Vocabulary(tuple(r["word"] for r in rows), tuple(bool(r["in_dictionary"]) for r in rows))


def _with_tokens(docs: DataFrame, tokens, name: str) -> DataFrame:
    # The token array is produced once per row and read as a column by
    # every later expression (features, filters), never re-derived.
    return with_fields_once(spread_rows(docs.drop(name) if name in docs.columns else docs),
                            F.struct(tokens.alias(name)))


def with_post_tokens(docs: DataFrame, text: str = "text", name: str = "tokens") -> DataFrame:
    """Alphabetic word tokens of each document."""
    return _with_tokens(docs, word_tokens(text), name)


def with_clean_tokens(docs: DataFrame, stop_words: Sequence[str], text: str = "text",
                      name: str = "tokens") -> DataFrame:
    """Alphabetic tokens without stop words (matched case-sensitively,
    before lower-casing), then lower-cased."""
    return _with_tokens(docs, lowercase(remove_words(word_tokens(text), stop_words)), name)


def keep_dictionary_words(docs: DataFrame, dictionary: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Keep only tokens that equal a dictionary word exactly, preserving
    order and repeats; documents left with no token keep an empty list.

    Tokens are listed with their positions, joined to the dictionary (Spark
    picks a broadcast or a shuffle by its size) and regrouped by row, so rows
    that share a key stay apart and every dictionary takes the same path.
    """
    words = dictionary.select("word").distinct().withColumn("_known", F.lit(True))
    others = [c for c in docs.columns if c != tokens]
    listed = docs.withColumn("_row", F.monotonically_increasing_id()).select(
        "_row", *others, F.posexplode_outer(tokens).alias("_pos", "word"))
    kept = F.when(F.col("_known"), F.struct(F.col("_pos"), F.col("word")))
    regrouped = (listed.join(words, "word", "left").groupBy("_row")
                 .agg(*[F.any_value(c).alias(c) for c in others], F.array_sort(F.collect_list(kept)).alias("_kept")))
    return regrouped.withColumn(tokens, F.transform("_kept", lambda s: s["word"])).select(*docs.columns)


def with_features(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens",
                  name: str = "features") -> DataFrame:
    """The 0/1 keyword vector of each document, in vocabulary order."""
    return docs.withColumn(name, multi_hot(tokens, vocabulary.words, vocabulary.active))


def with_score(docs: DataFrame, features: str = "features", name: str = "score") -> DataFrame:
    """Number of distinct keywords in the document."""
    return docs.withColumn(name, feature_sum(features))
