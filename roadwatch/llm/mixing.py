"""Mixing sources to target weights.

Each source's words are packed into blocks of fixed length.  The mix takes a
number of blocks from every source that matches its target; a pseudo-random
permutation of the source's block numbers decides which blocks come first, so
a source is used up once before any block repeats.  Every slot falls into an
output shard at random, which makes the sources' counts per shard multinomial
draws around the target weights.

All steps are joins and aggregations on (source, block); the number of rows
is the number of documents plus blocks, whatever share a source has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.llm.common import let, running_start, stored, words_of
from roadwatch.operators.ranking import with_row_index

BLOCK_WORDS = 256
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5  # words of the mix per word of the input
MAX_REPEATS = 2  # no source gives more than this many times its words
SHARD_BLOCKS = 4096
SLOTS_PER_ROW = 4096
# Larger than any number of blocks, so multiplying by it permutes them.
PERMUTATION_PRIME = 2_147_483_647


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The words to take from every source.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, have the weights in turn.  A target stops at ``max_repeats`` times
    the source's size; what it leaves goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_row_index(totals, [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * float(max_repeats)).alias("limit")), "source-weights")
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * total_share
    # Words per unit of weight: raised until the sources below their limit
    # take all that the limited ones leave.
    level, limited = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * level
        row = ranked.agg(F.count_if(full), F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
                         F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        if row[0] == limited or not row[2]:
            break
        limited, level = row[0], (total - row[1]) / row[2]
    return ranked.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def block_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """One row per block the mix takes: ``source``, ``block``, the output
    ``shard`` and the ``slot`` number within the source."""
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("bigint")
    planned = targets.filter("source_size > 0").select("source", blocks.alias("blocks"), slots.alias("slots")) \
        .filter("slots > 0")
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots") / SHARD_BLOCKS))
    shard_count = planned.agg(shards).first()[0] or 1
    # A large source spreads over many rows before its slots are listed.
    steps = planned.select("*", F.explode(F.sequence(F.lit(0), F.floor(
        (F.col("slots") - 1) / SLOTS_PER_ROW))).alias("step")).repartition("source", "step")
    first = F.col("step") * SLOTS_PER_ROW
    each = steps.select("source", "blocks", F.explode(F.sequence(
        first, F.least(first + SLOTS_PER_ROW, F.col("slots")) - 1)).alias("slot"))
    shift = F.pmod(F.xxhash64(F.lit(seed), "source"), F.col("blocks"))
    place = F.col("slot") % F.col("blocks")
    block = (place * (F.lit(PERMUTATION_PRIME) % F.col("blocks")) + shift) % F.col("blocks")
    return each.select("source", "slot", block.alias("block"),
                       F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.lit(shard_count)).alias("shard"))


def document_pieces(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The stretch of every block that each document fills: ``source``,
    ``block``, the document's ``key`` and its first and last word there.

    ``docs`` has ``key``, ``source`` and ``size``.
    """
    rows = docs.count()
    placed = running_start(docs.filter("size > 0"), ["source"], ["key"], "size", "start", rows)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.select("*", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)).alias("block"))
    return pieces.select("source", "block", "key", "size",
                         F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("first"),
                         F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")).alias("end"))


def take_pieces(docs: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How often the mix takes each piece of a document (``copies``)."""
    copies = block_slots(targets, block_words).groupBy("source", "block").agg(F.count("*").alias("copies")) \
        .withColumnsRenamed({"source": "slot_source", "block": "slot_block"})
    pieces = document_pieces(docs, block_words)
    return pieces.join(copies, pieces["source"].eqNullSafe(copies["slot_source"])
                       & (pieces["block"] == copies["slot_block"])).drop("slot_source", "slot_block")


def sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("bigint").alias("size"))


def plan_mix(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The source targets and, per ``key`` (document id) and source, the
    stretches of words to take with their number of copies."""
    targets = stored(source_targets(sizes), "mix-targets")
    keyed = sizes.groupBy(F.col("doc_id").alias("key"), "source").agg(F.max("size").alias("size"))
    taken = take_pieces(keyed, targets).groupBy("key", F.col("source").alias("taken_source")).agg(
        F.max("size").alias("taken_size"), F.sort_array(F.collect_list(F.struct("first", "end", "copies"))).alias("pieces"))
    return targets, taken


def mix_report(docs: DataFrame) -> DataFrame:
    """Size, source target and words taken for every document.

    Documents without words (null texts included) are never taken.  Rows that
    share an id and a source take the same stretch of words, each from its own
    text.  An empty table gives an empty result.
    """
    sizes = stored(sized(docs), "mix-sizes")
    targets, taken = plan_mix(sizes)
    t = targets.withColumnRenamed("source", "target_source")
    with_target = sizes.join(t, sizes["source"].eqNullSafe(t["target_source"]))
    words = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda total, p: total + p["copies"] * F.greatest(
        F.least(p["end"], F.col("size")) - p["first"], F.lit(0)))
    return (with_target.join(taken, with_target["doc_id"].eqNullSafe(taken["key"])
                             & with_target["source"].eqNullSafe(taken["taken_source"]), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce(words, F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: the columns of ``docs``, one row per document and
    copy with the words that the copy takes.

    A copy that takes the whole document keeps its text as it is; a part is
    its words joined by single spaces.  Documents of which nothing is taken
    are absent.
    """
    _, taken = plan_mix(stored(sized(docs), "mix-sizes"))
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken["key"]) & docs["source"].eqNullSafe(taken["taken_source"]))
    copies = F.sequence(F.lit(1).cast("bigint"), F.array_max(F.transform(taken["pieces"], lambda p: p["copies"])))

    def text_of(copy: Column) -> Column:
        def part(words: Column, pieces: Column) -> Column:
            return F.array_join(F.flatten(F.transform(pieces, lambda p: F.slice(
                words, p["first"].cast("int") + 1, (p["end"] - p["first"]).cast("int")))), " ")
        def chosen(pieces: Column) -> Column:
            words = F.aggregate(pieces, F.lit(0).cast("bigint"), lambda total, p: total + p["end"] - p["first"])
            return F.when(words == taken["taken_size"], docs["text"]).otherwise(
                let(words_of(docs["text"]), lambda w: part(w, pieces)))
        return let(F.filter(taken["pieces"], lambda p: p["copies"] >= copy), chosen)

    listed = joined.select(*[docs[c] for c in docs.columns if c != "text"],
                           F.explode(F.transform(copies, text_of)).alias("text"))
    return listed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns) \
        if "n_chars" in docs.columns else listed.select(docs.columns)
