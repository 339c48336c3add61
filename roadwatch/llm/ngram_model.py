"""Word-bigram language model with Katz backoff, trained on the corpus it
scores.

The probability of a word after its history is the discounted share of its
count there.  Where the two never met, the model backs off to the word alone,
weighted so that all words after the history sum to one; a word never seen
takes the mass that discounting left over.  Counts up to five are discounted
after Good and Turing.  One count per history is always reserved for unseen
words.

The model never leaves Spark's tables, and no task holds all of it:

1. Documents are packed into chunks of numbered words.
2. Every chunk sends its distinct n-grams, as sorted hashes with counts, to
   the partition of the table that owns them, and gets the corpus counts back.
3. Chunks score their documents; sums per history go to the partition that
   owns the history, which turns them into backoff weights and adds the terms
   that need one.

A frequent n-gram reaches its partition once per chunk, not once per use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.llm.common import stored

CHUNK_WORDS = 2_000_000
DISCOUNTED = 5  # counts up to this one are discounted
SMOOTHING = 0.1  # of the plain unigram score
FOLDS = 10
# Stand for the start and the end of a document; no word hashes to them on purpose.
START, END = np.uint64(1), np.uint64(2)

CHUNK = "chunk string, tokens bigint, train_tokens bigint, doc_ids binary, sizes binary, train binary, words binary, codes binary"
REQUEST = "kind int, part int, chunk string, grams binary, counts binary"
REPLY = "kind int, part int, chunk string, counts binary, owned binary, stats array<bigint>"
SCORED = "part int, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, sums binary, needs binary"


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, equal bytes of neighbours side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(1).compress(values.dtype.str.encode() + planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().decompress(data)
    dtype = np.dtype(raw[:3].decode())
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8, offset=3).reshape(dtype.itemsize, -1).T).view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def held_out(doc_id: Column) -> Column:
    """Documents that the model does not learn from, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as word numbers, about CHUNK_WORDS words to a row."""
    digest, number = xxhash.xxh64_intdigest, 0
    docs: list[tuple[int, bool, np.ndarray]] = []
    held = 0

    def flush() -> pd.DataFrame:
        nonlocal number
        number += 1
        sizes = np.array([len(h) for _, _, h in docs], np.int64)
        train = np.array([t for _, t, _ in docs], np.uint8)
        words, codes = np.unique(np.concatenate([[START], *[h for _, _, h in docs]]), return_inverse=True)
        return pd.DataFrame({
            "chunk": [f"{TaskContext.get().partitionId()}-{number}"], "tokens": [int(sizes.sum())],
            "train_tokens": [int(sizes[train == 1].sum())], "doc_ids": [pack(np.array([d for d, _, _ in docs], np.int64))],
            "sizes": [pack(sizes)], "train": [pack(train)], "words": [pack_sorted(words)],
            "codes": [pack(codes[1:].astype(np.uint32))]})

    for batch in batches:
        for doc_id, out, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
            words = (text or "").encode().lower().split()
            hashes = np.array([digest(w) for w in words] + [int(END)], np.uint64)
            docs.append((doc_id, not out, hashes))
            held += len(hashes)
            if held >= CHUNK_WORDS:
                yield flush()
                docs, held = [], 0
    if docs:
        yield flush()


class Chunk:
    """The n-grams of a chunk: words (``grams[1]``) and pairs (``grams[2]``)
    with their counts in training documents, all in the order of their hash."""

    def __init__(self, row: pd.Series):
        self.doc_ids, self.sizes, train = unpack(row["doc_ids"]), unpack(row["sizes"]), unpack(row["train"])
        self.words, self.codes = unpack_sorted(row["words"]), unpack(row["codes"]).astype(np.int64)
        ends = np.cumsum(self.sizes)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.train = train.astype(bool)[self.doc]
        self.start_code = int(np.searchsorted(self.words, START))
        self.previous = np.concatenate([[0], self.codes[:-1]])
        self.previous[np.concatenate([[0], ends[:-1]])] = self.start_code
        pairs, self.pair = np.unique(self.previous * len(self.words) + self.codes, return_inverse=True)
        self.history, self.word = np.divmod(pairs, len(self.words))
        mixed = self.words[self.history] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        self.order = np.argsort(mixed)  # place in the table -> pair
        word_counts = np.bincount(self.codes[self.train], minlength=len(self.words))
        word_counts[self.start_code] = train.sum()
        self.grams = {1: self.words, 2: mixed[self.order]}
        self.counts = {1: word_counts, 2: np.bincount(self.pair[self.train], minlength=len(pairs))[self.order]}


def _bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each partition's stretch of sorted hashes begins and ends."""
    starts = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def _requests(parts: int):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                chunk, rows = Chunk(row), []
                for kind in (1, 2):
                    cuts = _bounds(chunk.grams[kind], parts)
                    rows += [(kind, p, row["chunk"], pack_sorted(chunk.grams[kind][a:b]),
                              pack(chunk.counts[kind][a:b].astype(np.uint32)))
                             for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pd.DataFrame(rows, columns=["kind", "part", "chunk", "grams", "counts"])
    return each


def _count_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts for every chunk's n-grams in one partition of the table.
    ``owned`` marks one use of every n-gram; ``stats`` holds the number of
    n-grams and how many were counted once, twice and so on."""
    rows = rows.sort_values("chunk")
    grams = [unpack_sorted(g) for g in rows["grams"]]
    distinct, first, back = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
    totals = np.bincount(back, np.concatenate([unpack(c) for c in rows["counts"]])).astype(np.uint32)
    owned = np.zeros(len(back), np.uint8)
    owned[first] = 1
    known = totals[(distinct != START) & (totals > 0)]
    stats = [len(known), *np.bincount(known[known <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].tolist()]
    cuts = np.cumsum([len(g) for g in grams])[:-1]
    return pd.DataFrame({
        "kind": rows["kind"], "part": rows["part"], "chunk": rows["chunk"],
        "counts": [pack(c) for c in np.split(totals[back], cuts)], "owned": [pack(o) for o in np.split(owned, cuts)],
        "stats": [stats] + [None] * (len(rows) - 1)})


def good_turing(stats: list[int]) -> np.ndarray:
    """Discount factors by count; index 0 is unused, the last is for all
    larger counts.  Where the counts of counts are too few or uneven for the
    estimate, half a count is taken off instead."""
    n = np.array([0, *stats[1:]], float)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    usable = np.isfinite(factors) & (factors > 0) & (factors < 1)
    return np.concatenate([[0.0], np.where(usable, factors, (r - 0.5) / r), [1.0]])


def _score_chunks(parts: int, total: int, stats: dict[int, list[int]]):
    discount = {kind: good_turing(s) for kind, s in stats.items()}
    top = DISCOUNTED + 1
    vocabulary = stats[1][0]
    # What discounting and the reserved count leave for words never seen.
    small = np.array(stats[1][1:top], float)
    unseen = (1 + (small * np.arange(1, top) * (1 - discount[1][1:top])).sum()) / (total + 1)

    def each(key: tuple, chunk_rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(chunk_rows.iloc[0])
        replies = replies.sort_values("part")
        count, owned = ({kind: np.concatenate([unpack(b) for b in replies.loc[replies["kind"] == kind, column]])
                         for kind in (1, 2)} for column in ("counts", "owned"))
        word_count = count[1].astype(np.int64)
        pair_count, pair_owned = np.empty(len(chunk.order), np.int64), np.empty(len(chunk.order), bool)
        pair_count[chunk.order], pair_owned[chunk.order] = count[2], owned[2]

        share = np.where(word_count > 0, discount[1][np.minimum(word_count, top)] * word_count / (total + 1), unseen)
        after = word_count[chunk.history]
        seen = pair_count > 0
        kept = discount[2][np.minimum(pair_count, top)] * pair_count
        with np.errstate(divide="ignore"):
            term = np.where(seen, np.log10(kept / (after + 1)), np.log10(share[chunk.word]))
        n = len(chunk.sizes)
        base = np.log10((word_count + SMOOTHING) / (total + SMOOTHING * (vocabulary + 1)))
        documents = pd.DataFrame({
            "part": -1, "doc_id": chunk.doc_ids, "n_tokens": chunk.sizes,
            "n_known": np.bincount(chunk.doc, word_count[chunk.codes] > 0, n).astype(np.int64),
            "base_score": np.bincount(chunk.doc, base[chunk.codes], n),
            "score": np.bincount(chunk.doc, term[chunk.pair], n), "sums": None, "needs": None})

        # Sums over the distinct words after each history, once per pair.
        mine = pair_owned & seen
        width = len(chunk.words)
        used = np.bincount(chunk.history[mine], kept[mine], width)
        lower = np.bincount(chunk.history[mine], share[chunk.word[mine]], width)
        needing = ~seen[chunk.pair] & (word_count[chunk.previous] > 0)
        history, doc = chunk.previous[needing], chunk.doc[needing]
        need, times = np.unique(history * n + doc, return_counts=True)
        history, doc = np.divmod(need, n)
        has_sum = np.flatnonzero(used > 0)
        sum_cuts, need_cuts = _bounds(chunk.words[has_sum], parts), _bounds(chunk.words[history], parts)
        rows = []
        for p in range(parts):
            s, h = has_sum[sum_cuts[p]:sum_cuts[p + 1]], slice(need_cuts[p], need_cuts[p + 1])
            sums = (pack_sorted(chunk.words[s]), pack(used[s]), pack(lower[s]), pack(word_count[s]))
            needs = (pack_sorted(chunk.words[history[h]]), pack(chunk.doc_ids[doc[h]]), pack(times[h]))
            if len(s) or h.stop > h.start:
                rows.append((p, _join(sums), _join(needs)))
        return pd.concat([documents, pd.DataFrame(rows, columns=["part", "sums", "needs"])], ignore_index=True).astype(
            {"doc_id": "Int64", "n_tokens": "Int64", "n_known": "Int64"})
    return each


def _join(blobs: tuple[bytes, ...]) -> bytes:
    return np.array([len(b) for b in blobs], "<i8").tobytes() + b"".join(blobs)


def _split(data: bytes, count: int) -> list[bytes]:
    ends = np.cumsum(np.frombuffer(data, "<i8", count)) + 8 * count
    return [data[a:b] for a, b in zip([8 * count, *ends], ends)]


def _add_backoff(rows: pd.DataFrame) -> pd.DataFrame:
    """Per document, the log backoff weights it needs from one partition."""
    sums = [[unpack_sorted(b[0]), *map(unpack, b[1:])] for b in (_split(s, 4) for s in rows["sums"])]
    needs = [[unpack_sorted(b[0]), *map(unpack, b[1:])] for b in (_split(s, 3) for s in rows["needs"])]
    words, used, lower, count = (np.concatenate(c) for c in zip(*sums))
    wanted, doc_ids, times = (np.concatenate(c) for c in zip(*needs))
    histories, first, back = np.unique(words, return_index=True, return_inverse=True)
    left = 1 - np.bincount(back, used, len(histories)) / (count[first] + 1)
    weight = np.log10(left / np.maximum(1 - np.bincount(back, lower, len(histories)), 1e-12))
    docs, doc = np.unique(doc_ids, return_inverse=True)
    return pd.DataFrame({"doc_id": docs, "extra": np.bincount(
        doc, weight[np.searchsorted(histories, wanted)] * times, len(docs))})


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of every document under the model of those not held out.

    ``n_tokens`` counts words and one end per document, ``n_known`` those seen
    in training.  ``base_score`` is a smoothed unigram score, ``score`` the log10
    probability of the model.  A null text has only its end.  Rows that share an
    id share the sum of their backoff terms.
    """
    marked = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    chunks = stored(marked.mapInPandas(_chunks, CHUNK), "model-chunks")
    tokens, total = chunks.agg(F.sum("tokens"), F.sum("train_tokens")).first()
    total = total or 0
    parts = max(1, -(-(tokens or 0) // (2 * CHUNK_WORDS)))
    replies = stored(chunks.mapInPandas(_requests(parts), REQUEST).groupBy("kind", "part").applyInPandas(
        _count_part, REPLY), "model-counts")
    sums = [F.sum(F.get("stats", F.lit(i))) for i in range(DISCOUNTED + 2)]
    stats = {1: [0] * (DISCOUNTED + 2), 2: [0] * (DISCOUNTED + 2)} | {
        row[0]: list(row[1:]) for row in replies.filter("stats IS NOT NULL").groupBy("kind").agg(*sums).collect()}
    scored = stored(chunks.groupBy("chunk").cogroup(replies.drop("stats").groupBy("chunk")).applyInPandas(
        _score_chunks(parts, total, stats), SCORED), "model-scores")
    extra = (scored.filter("part >= 0").select("part", "sums", "needs").groupBy("part")
             .applyInPandas(_add_backoff, "doc_id bigint, extra double").groupBy("doc_id").agg(F.sum("extra").alias("extra")))
    return (scored.filter("part < 0").join(extra, "doc_id", "left")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                    F.lit(total).cast("bigint").alias("train_tokens"), "base_score",
                    (F.col("score") + F.coalesce("extra", F.lit(0.0))).alias("score")))


def language_report(docs: DataFrame) -> DataFrame:
    """Scores per document; an empty table gives an empty result."""
    return score_texts(docs)
