"""Benchmark decontamination: which documents contain passages of evaluation
items, and which words of them.

An item is matched through its windows of consecutive words; a shorter item
is one window.  Every window is found through its rarest word alone: a
document can only contain the window where it contains that word.  The steps
are

1. count the items' words over all documents (the rarity order),
2. join document words with the rarest word of each window and derive where
   the window would have to start,
3. compare the words at that place with the window, exactly.

Only words of items leave step 1, and only places that hold a rare word leave
step 2, so no document is paired with every item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.llm.common import ascii_lower, fresh_name, let, stored

# Words are digits, letters and everything outside ASCII.
WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of the items: its words in order and the ids (as
    text) of the items that hold it.  Items without words give no window."""
    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (window - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.slice(words, at, window))

    items = (benchmark.select(F.col("item_id").cast("string").alias("item"),
                              _words(ascii_lower(F.col("text"))).alias("words"))
             .filter(F.size("words") > 0))
    return (items.select("item", F.explode(windows(F.col("words"))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with their rarest word over all documents (``rare``, ties by
    the word itself) and its place in the window (``offset``)."""
    own = windows.select("window", F.posexplode("window").alias("offset", "rare"))
    # Stored, so that its real size decides how document words are matched.
    item_words = stored(own.select("rare").distinct(), "item-words")
    used = (docs.select(F.explode(_words(ascii_lower(F.col("text")))).alias("rare"))
            .join(item_words, "rare").groupBy("rare").agg(F.count("*").alias("uses")))
    # A word that no document uses rules the whole window out.
    best = (own.join(used, "rare", "left").groupBy("window")
            .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "rare", "offset")).alias("best"))
            .filter("best.uses > 0"))
    return best.join(windows, "window").select("window", "items", "best.rare", "best.offset")


def match_items(docs: DataFrame, benchmark: DataFrame, name: str = "matches", key: str = "doc_id",
                window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with a struct ``name``: ``n_words``, ``n_hit`` (words inside an
    occurrence of a window) and ``items`` (sorted ids of the items found).

    A null text has no words.  Rows that share a key are still judged by their
    own texts.  An empty document or item table gives no matches.
    """
    plain = docs.select(F.col(key).alias("key"), F.col("text").alias("text"))
    windows = stored(rarest_words(plain, stored(item_windows(benchmark, window), "item-windows")), "rarest-words")
    places = plain.select("key", F.posexplode(_words(ascii_lower(F.col("text")))).alias("at", "rare"))
    found = (places.join(windows, "rare").filter(F.col("at") >= F.col("offset"))
             .groupBy("key").agg(F.collect_list(F.struct(
                 (F.col("at") - F.col("offset")).alias("start"), "window", "items")).alias("candidates")))
    found = stored(found, "window-candidates")

    def hits(words: Column, candidates: Column) -> Column:
        same = F.filter(candidates, lambda c: F.slice(words, c["start"] + 1, F.size(c["window"])) == c["window"])
        return F.sort_array(same)

    def covered(found_hits: Column) -> Column:
        # Hits come in order of their start; each adds what lies past the
        # furthest end so far.
        def add(acc: Column, hit: Column) -> Column:
            end = F.greatest(acc["end"], hit["start"] + F.size(hit["window"]))
            return F.struct(end.alias("end"), (acc["words"] + end - F.greatest(
                acc["end"], F.least(hit["start"], end))).alias("words"))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(found_hits, start, add, lambda acc: acc["words"])

    def result(words: Column) -> Column:
        return F.when(F.col(cands).isNull(), F.struct(
            F.size(words).alias("n_words"), F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"))
        ).otherwise(let(hits(words, F.col(cands)), lambda h: F.struct(
            F.size(words).alias("n_words"), covered(h).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(h, lambda x: x["items"])))).alias("items"))))

    cands, match_key = fresh_name(docs, "_candidates"), fresh_name(docs, "_key")
    found = found.select(F.col("key").alias(match_key), F.col("candidates").alias(cands))
    joined = docs.join(found, docs[key].eqNullSafe(found[match_key]), "left")
    # Only documents with candidates pay for exact lower-casing.
    lowered = F.when(F.col(cands).isNull(), F.col("text")).otherwise(ascii_lower(F.col("text")))
    return joined.withColumn(name, let(_words(lowered), result)).drop(cands, match_key)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item."""
    name = fresh_name(docs, "_matches")
    return match_items(docs, benchmark, name).filter(F.col(name)["n_hit"] == 0).drop(name)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words hit and items found per document."""
    matched = match_items(docs.select("doc_id", "text"), benchmark).select("doc_id", "matches.*")
    return matched.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.col("n_hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
