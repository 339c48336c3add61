"""Phrases whose words occur together far more often than alone, per language.

A phrase scores by the weakest place to cut it: the square of its count over
the product of the counts of both parts.  Only the best phrases of a language
are wanted, so longer phrases are grown best-first by branch and bound:

1. Words are counted, then pairs of words that are frequent enough.
2. A phrase is never more frequent than its first words.  The count of a pair
   over that of its first word therefore bounds the score of every phrase that
   continues the pair.  Pairs at or above a score level are the frontier.
3. The continuations of the frontier are counted in one pass over the texts.
   If a language has enough surviving phrases at or above the level, nothing
   below can matter any more; otherwise its level falls and the next part of
   the frontier follows.

A long phrase can also rule out its parts.  Pairs that may start such a phrase
join the frontier whatever their own bound.

Tasks count phrases as numbers, one chunk of text at a time, and send one row
per distinct phrase.  What they should count is told to them as a bit table of
fixed size: it may let too much through, which a join drops, but nothing less.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from roadwatch.llm.common import stored

LEAST_USES = 10
KEPT = 2000
COVERED_PERCENT = 50  # of a phrase's uses inside one longer phrase, to drop it
NO_LANGUAGE = "und"
FRONTIER_FACTOR = 2   # pairs looked at first, and growth of that number, per phrase wanted
CHUNK_WORDS = 3_000_000  # that a task holds
TABLE_BITS = 25
HASH_SEED = 42  # of Spark's own xxhash64
SCORE_UNIT = 1_000_000

# Punctuation and line ends divide a text, tabs and spaces its words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_PLAIN = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
WORDS = ("first", "second", "third")
COUNTED = "lang string, first string, second string, third string, uses bigint"


# -- bit tables ---------------------------------------------------------------

def _slot(words: list) -> object:
    """Where a phrase stands in a bit table, from the hashes of its words; for
    Spark columns and for arrays alike."""
    mask = (1 << TABLE_BITS) - 1
    if isinstance(words[0], Column):
        parts = [F.shiftrightunsigned(w, 7 + 15 * i).bitwiseAND(F.lit(mask)) for i, w in enumerate(words)]
        return parts[0] if len(parts) == 1 else parts[0].bitwiseXOR(parts[1])
    parts = [(w >> np.uint64(7 + 15 * i)) & np.uint64(mask) for i, w in enumerate(words)]
    return parts[0] if len(parts) == 1 else parts[0] ^ parts[1]


def bit_table(phrases: DataFrame, words: int) -> np.ndarray:
    """A bit table in which every phrase (one or two words) has its bit set.
    At most one row for every 64 bits of the table reaches the driver."""
    slot = _slot([F.xxhash64(w) for w in WORDS[:words]])
    rows = (phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")).toPandas())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _listed(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


# -- counting -----------------------------------------------------------------

class _Codes(defaultdict):
    """Numbers words in the order in which they appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


class _Stream:
    """Texts of one language as word numbers, with breaks (0) after each piece."""

    def __init__(self) -> None:
        self.codes = _Codes()
        self.codes.update({b"\n": 0, b"": 1})  # an empty word stands between two spaces
        self.parts: list[np.ndarray] = []
        self.words = 0

    def add(self, text: bytes) -> None:
        plain = text.translate(TO_PLAIN).lower().replace(b"\n", b" \n ") + b" \n"
        numbers = np.fromiter(map(self.codes.__getitem__, plain.split(b" ")), np.int32)
        self.parts.append(numbers[numbers != 1])
        self.words += len(self.parts[-1])

    def count(self, lang: str, length: int, tables: list[np.ndarray]) -> pa.RecordBatch:
        """Distinct phrases of ``length`` words with their counts."""
        stream, words = np.concatenate(self.parts), list(self.codes)
        size = len(words)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in words), np.uint64, size)
        known = _listed(tables[0], _slot([hashes])) if tables else np.ones(size, bool)
        known[0] = False
        starts = np.flatnonzero(known[stream])
        for step in range(1, length):
            starts = starts[starts + step < len(stream)]
            starts = starts[known[stream[starts + step]]]
        for step, table in enumerate(tables[1:]):
            starts = starts[_listed(table, _slot([hashes[stream[starts + step + i]] for i in range(2)]))]
        # Two words make one number; for a third, the pairs are numbered anew.
        keys, pairs = stream[starts].astype(np.int64), None
        for step in range(1, length):
            if step == 2:
                pairs, keys = np.unique(keys, return_inverse=True)
            keys = keys * size + stream[starts + step]
        keys, uses = np.unique(keys, return_counts=True)
        columns = [keys]
        if length > 1:
            columns = list(np.divmod(keys, size))
        if length > 2:
            columns = [*np.divmod(pairs[columns[0]], size), columns[1]]
        spelled = pa.array(words, pa.binary()).cast(pa.string())
        arrays = [spelled.take(pa.array(c)) for c in columns] + [pa.nulls(len(uses), pa.string())] * (3 - length)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(uses), pa.string()), *arrays, pa.array(uses.astype(np.int64))],
            names=["lang", *WORDS, "uses"])


def count_phrases(texts: DataFrame, length: int, tables: list[np.ndarray] = ()) -> DataFrame:
    """How often each phrase of ``length`` words occurs per ``lang``.

    ``tables`` limits what is counted: a bit table of words, then one of pairs
    for each place in the phrase.
    """
    shared = texts.sparkSession.sparkContext.broadcast(list(tables))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _Stream] = defaultdict(_Stream)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                held[lang].add(text.as_py())
                if sum(stream.words for stream in held.values()) >= CHUNK_WORDS:
                    most = max(held, key=lambda name: held[name].words)
                    yield held.pop(most).count(most, length, shared.value)
        for lang, stream in held.items():
            yield stream.count(lang, length, shared.value)

    return (texts.mapInArrow(each, COUNTED).groupBy("lang", *WORDS[:length]).agg(F.sum("uses").alias("uses")))


# -- scores -------------------------------------------------------------------

def cut_score(uses: str, left: str, right: str) -> Column:
    """floor(SCORE_UNIT * uses^2 / (left * right)) in exact arithmetic, for
    counts below 10^15."""
    return F.expr(f"(CAST({uses} AS DECIMAL(15)) * CAST({uses} AS DECIMAL(15)) * {SCORE_UNIT}) "
                  f"div (CAST({left} AS DECIMAL(15)) * CAST({right} AS DECIMAL(15)))")


def _with_uses(phrases: DataFrame, counts: DataFrame, on: dict[str, str], name: str) -> DataFrame:
    """``phrases`` with the count of one of their parts; ``on`` maps the
    columns of ``counts`` to those of the phrase."""
    part = counts.select("lang", *[F.col(c).alias(f"_{c}") for c in on], F.col("uses").alias(name))
    renamed = part.withColumnsRenamed({f"_{c}": p for c, p in on.items()})
    return phrases.join(renamed, ["lang", *on.values()])


def scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with the counts of their words, their score, and the bound of
    all phrases that continue them."""
    both = _with_uses(_with_uses(pairs, words, {"first": "first"}, "l"), words, {"first": "second"}, "r")
    return both.select("lang", "first", "second", "uses", "l", "r", cut_score("uses", "l", "r").alias("score"),
                       cut_score("uses", "uses", "l").alias("bound"))


def scored_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases of three words with the cut that scores lowest (the first of
    equal ones)."""
    parts = _with_uses(triples, words, {"first": "first"}, "l1")
    parts = _with_uses(parts, pairs, {"first": "second", "second": "third"}, "r1")
    parts = _with_uses(parts, pairs, {"first": "first", "second": "second"}, "l2")
    parts = _with_uses(parts, words, {"first": "third"}, "r2")
    cuts = [F.struct(cut_score("uses", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"),
                     F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    return parts.select("lang", *WORDS, "uses", F.least(*cuts).alias("cut")).select(
        "lang", *WORDS, "uses", "cut.l", "cut.r", "cut.score")


def surviving_phrases(pairs: DataFrame, triples: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """All triples, and the pairs of which no triple holds so large a part."""
    longest = triples.select("lang", F.explode(F.array(F.struct("first", "second"), F.struct(
        F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), "uses")
    longest = longest.groupBy("lang", "pair.first", "pair.second").agg(F.max("uses").alias("inside"))
    free = (pairs.join(longest, ["lang", "first", "second"], "left")
            .filter(F.col("inside").isNull() | (100 * F.col("inside") < covered_percent * F.col("uses"))))
    found = free.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "uses", "l", "r", "score")
    return found.union(triples.select("lang", F.concat_ws(" ", *WORDS).alias("phrase"), "uses", "l", "r", "score"))


# -- growth -------------------------------------------------------------------

def _levels(pairs: DataFrame, rank: int) -> dict[str, int]:
    """Per language the score of its pair of that rank, 0 if it has fewer."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    at = pairs.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= rank)
    return {r["lang"]: r["score"] if r["n"] == rank else 0
            for r in at.groupBy("lang").agg(F.count("*").alias("n"), F.min("score").alias("score")).collect()}


def _frontier(pairs: DataFrame, levels: dict[str, int], covered_percent: int) -> DataFrame:
    """Pairs whose continuations can reach their language's level, or rule out
    a pair that does."""
    level = F.create_map(*[F.lit(x) for item in levels.items() for x in item])[F.col("lang")]
    leveled = pairs.withColumn("level", level).filter(F.col("level").isNotNull())
    least = leveled.filter("score >= level").groupBy("lang", "first").agg(F.min("uses").alias("least"))
    least = least.withColumnRenamed("first", "second")
    return (leveled.join(least, ["lang", "second"], "left")
            .filter((F.col("bound") >= F.col("level")) | (100 * F.col("uses") >= covered_percent * F.col("least")))
            .select("lang", "first", "second"))


def mine_phrases(docs: DataFrame, least_uses: int = LEAST_USES, kept: int = KEPT,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The best ``kept`` phrases of two or three words per language: ``lang``,
    ``rank`` (from 1), ``phrase``, its count ``a``, the counts ``l`` and ``r`` of
    the parts at its weakest cut, the number of words ``n`` of the language and
    the ``score``.

    Phrases of equal score come by count, then by their bytes.  Null and empty
    texts have no words, a null language counts as one of its own (``und``), and
    repeated rows count as often as they occur.  An empty table, or one without
    frequent phrases, gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").filter("text != ''")
    all_words = stored(count_phrases(texts, 1), "phrase-words")
    totals = all_words.groupBy("lang").agg(F.sum("uses").alias("n"))
    words = all_words.filter(F.col("uses") >= least_uses)
    word_table = bit_table(words, 1)
    counted = stored(count_phrases(texts, 2, [word_table]).filter(F.col("uses") >= least_uses), "phrase-pairs")
    pairs = stored(scored_pairs(counted, words), "scored-pairs")
    pair_table = bit_table(pairs, 2)

    rank = FRONTIER_FACTOR * kept
    found = texts.sparkSession.createDataFrame([], "lang string, phrase string, uses bigint, l bigint, r bigint, score bigint")
    open_levels = _levels(pairs, rank)
    while open_levels:
        frontier = stored(_frontier(pairs, open_levels, covered_percent), "phrase-frontier")
        grown = count_phrases(texts.filter(F.col("lang").isin(*open_levels)), 3,
                              [word_table, bit_table(frontier, 2), pair_table])
        triples = stored(grown.filter(F.col("uses") >= least_uses).join(
            frontier, ["lang", "first", "second"], "left_semi"), "phrase-triples")
        level = F.create_map(*[F.lit(x) for item in open_levels.items() for x in item])[F.col("lang")]
        survivors = surviving_phrases(pairs.filter(F.col("lang").isin(*open_levels)),
                                      scored_triples(triples, counted, words), covered_percent)
        settled = stored(survivors.filter(F.col("score") >= level), "settled-phrases")
        enough = {r["lang"] for r in settled.groupBy("lang").count().filter(F.col("count") >= kept).collect()}
        done = [lang for lang, at in open_levels.items() if at == 0 or lang in enough]
        if done:
            found = found.union(settled.filter(F.col("lang").isin(*done)))
        rank *= FRONTIER_FACTOR
        open_levels = {lang: at for lang, at in _levels(pairs, rank).items() if lang not in done and lang in open_levels}
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("uses"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= kept)
    return best.join(totals, "lang").select("lang", "rank", "phrase", F.col("uses").alias("a"), "l", "r", "n", "score")
