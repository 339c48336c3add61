"""Near-duplicates by SimHash: documents whose fingerprints differ in few bits.

A fingerprint has 64 bits; bit ``b`` is set when more than half of the hashes
of the document's word shingles have it set.  Two fingerprints link when they
differ in at most ``max_bits`` bits, and linked documents form groups.

Candidates come from splitting the 64 bits into ``max_bits + 2`` blocks: two
linked fingerprints agree on at least two blocks, so it is enough to compare
fingerprints that agree on some pair of blocks.  The comparison is bit-sliced:
bit planes of a block of fingerprints are stored as machine words, the
distances of 64 fingerprints at a time are counted with bitwise adders, and
comparisons stop as soon as every distance exceeds the radius.

Equal fingerprints are compared once, whatever number of documents share
them.  A key that more than ``TILE`` fingerprints share is cut into tiles that
are compared pair by pair in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from roadwatch.llm.common import stored
from roadwatch.llm.components import component_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TILE = 8192
BLOCK = 512
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest, k = xxhash.xxh64_intdigest, min(shingle, len(words))
    hashes = np.array([digest(joined[s:e - 1], HASH_SEED) for s, e in zip(starts, ends[k - 1:])], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # bounds the memory of very long texts
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and a hash of the text (``text_hash``) of
    every document."""
    def each(text: pd.Series) -> pd.Series:
        return text.map(lambda t: simhash(t, shingle)).astype("int64")
    return docs.select("doc_id", F.pandas_udf(each, "bigint")("text").alias("fingerprint"),
                       F.xxhash64("text").alias("text_hash"))


def close_pairs(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every value with later values within ``max_bits`` bits: its
    position and theirs."""
    n = len(values)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = values
    shifts = np.arange(64, dtype=np.uint64)
    # planes[b] holds bit b of all values, 64 values to a word.
    bits = ((padded[None, :] >> shifts[:, None]) & np.uint64(1)).astype(np.uint8)
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    width = planes.shape[1]
    digits = (max_bits + 1).bit_length()
    preset = (1 << digits) - 1 - max_bits  # so that the counter overflows beyond max_bits
    rows_at_once = max(1, 65536 // width)
    for first in range(0, n, rows_at_once):
        rows = np.arange(first, min(n, first + rows_at_once))
        counters = [np.full((len(rows), width), FULL if preset >> d & 1 else 0, np.uint64) for d in range(digits)]
        # Earlier values, the value itself and the padding count as too far.
        later = np.arange(len(padded))[None, :] > rows[:, None]
        later[:, n:] = False
        over = ~np.packbits(later, axis=1, bitorder="little").view("<u8")
        for b in range(64):
            if b % 8 == 0 and b:
                alive = (over != FULL).any(axis=1)
                if not alive.any():
                    break
                if not alive.all():
                    rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
            mask = np.where(bits[b, rows] == 1, FULL, np.uint64(0))
            carry = planes[b][None, :] ^ mask[:, None]
            for counter in counters:
                nxt = counter & carry
                counter ^= carry
                carry = nxt
            over |= carry
        else:
            near = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")
            for row, flags in zip(rows, near):
                if (others := np.flatnonzero(flags)).size:
                    yield int(row), others


def group_values(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly the values connected by close pairs: one per
    value at most, to the first value of its group."""
    label = np.arange(len(values))
    for row, others in close_pairs(values, max_bits):
        touched = np.unique(np.append(label[others], label[row]))
        if touched.size > 1:
            label[np.isin(label, touched)] = touched[0]
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every pair of the ``max_bits + 2`` blocks of bits."""
    count = max_bits + 2
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints whose connected components are those
    of all pairs within ``max_bits`` bits."""
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(_block_masks(max_bits))])
    keyed = distinct.select("fingerprint", F.inline(keys))
    large = (keyed.groupBy("part", "bits").agg(F.count("*").alias("n")).filter(F.col("n") > TILE)
             .withColumn("tiles", F.ceil(2 * F.col("n") / TILE).cast("int")).drop("n"))
    # Every pair of tiles meets in one group; small keys have a single one.
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)
    pair = F.transform(others, lambda o: F.struct(F.least(o, F.coalesce(tile, F.lit(0))).alias("a"),
                                                  F.greatest(o, F.coalesce(tile, F.lit(0))).alias("b")))
    spread = keyed.join(large, ["part", "bits"], "left").select("part", "bits", "fingerprint", F.inline(pair))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(values: np.ndarray) -> pd.DataFrame:
            a, b = group_values(np.unique(values).view(np.uint64), max_bits)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # Keep rows of one key together: cut where the key changes, after
            # at least BLOCK rows.
            key = rows[["part", "bits", "a", "b"]].to_numpy()
            changes = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            values, start = rows["fingerprint"].to_numpy(), 0
            while (i := np.searchsorted(changes, start + BLOCK)) < len(changes):
                yield linked(values[start:changes[i]])
                start = changes[i]
            rest = rows.iloc[start:]
        if rest is not None and len(rest):
            yield linked(rest["fingerprint"].to_numpy())

    grouped = spread.repartition("part", "bits", "a", "b").sortWithinPartitions("part", "bits", "a", "b")
    return grouped.mapInPandas(compare, "a bigint, b bigint")


def fingerprint_groups(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of every distinct ``fingerprint``: its ``root``, and the
    smallest document id in it (``component_id``)."""
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = stored(component_roots(fingerprint_links(distinct.select("fingerprint"), max_bits)), "fingerprint-roots")
    members = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = members.groupBy("root").agg(F.min("least").alias("component_id"))
    return members.join(groups, "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document: the
    smallest id among all documents reachable over links, itself included.

    Texts without words (null texts too) have fingerprint 0 and link like any
    other.  Repeated rows stay and share a group.
    """
    marked = stored(fingerprints(docs, shingle).drop("text_hash"), "fingerprints")
    return marked.join(fingerprint_groups(marked, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of the smallest id from each group.

    A null id comes after all others.  Documents are told apart by id and
    text, so different texts may share an id or have none.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint", "text_hash")
    least = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    first = stored(least.join(fingerprint_groups(marked, max_bits), "fingerprint").groupBy("root").agg(
        F.min("first").alias("first")).select(F.col("first.doc_id").alias("first_id"), "first.text_hash"), "group-firsts")
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"])
                     & (F.xxhash64(docs["text"]) == first["text_hash"]), "left_semi")
    repeated = not marked.groupBy("doc_id", "text_hash").count().filter("count > 1").isEmpty()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
