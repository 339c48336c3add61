"""Exact removal of passages that repeat across a corpus.

A byte is removed when a string of ``LENGTH`` bytes around it also starts
earlier: in a document with a smaller id, or before it in the same document.

A full suffix array has one entry per byte and would be many times larger than
the texts.  This one is sparse: only suffixes at anchors are kept.  Every
string of ``LENGTH`` bytes has one anchor, the ``TOKEN`` bytes inside it with
the smallest hash, so equal strings have equal anchors.  The strings that share
an anchor occurrence are neighbours and form a run.

1. Suffixes are range-partitioned by sampled splitters over (leading token,
   run, place) and sorted inside each partition.
2. A suffix with the same run as the one before it repeats an earlier passage
   as a whole.
3. Where a token stands in different runs, passages begin or end.  A string
   around the token holds all of the ``SIDE`` bytes to its left or to its right,
   so only runs that agree on one side can share one.  The first suffix of such
   runs is opened up into its strings, which are compared one by one.  Runs at
   the edge of a partition are opened as well, which settles matches across
   partition boundaries.

A passage shared by many documents spreads over several partitions, since the
place is part of the sort key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from roadwatch.llm.common import stored
from roadwatch.operators.ranking import with_row_index

LENGTH = 100
TOKEN = 36
WINDOWS = LENGTH - TOKEN + 1  # tokens inside a string
SIDE = (LENGTH - TOKEN) // 2
MAX_HELD = 100_000  # runs of one token that wait in memory for the token's end
POSITION_BITS = np.uint64(31)
# ``place`` packs the first string of a run (31 bits), its number of strings (7)
# and a 12-bit hash of either side of the token, 0 where the text ends first.
SUFFIX = "token bigint, run bigint, doc_id bigint, place bigint"
STRING = "string bigint, doc_id bigint, start int"
FOUND = "doc_id bigint, first int, strings int, open boolean"

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 to the 64th."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, 1 << 17)
        _powers = tuple(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]).cumprod(dtype=np.uint64)
                        for b in (np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))))
    return _powers


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F) ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a text from running sums."""

    def __init__(self, text: bytes):
        codes = BYTE_VALUES[np.frombuffer(text, np.uint8)]
        powers, self.inverse = _power_tables(len(codes) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers[:len(codes)], dtype=np.uint64)])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[:len(self.sums)][start])


def _side_hash(hashes: Hashes, start: np.ndarray, size: int) -> np.ndarray:
    inside = (start >= 0) & (start + SIDE <= size)
    start = np.where(inside, start, 0)
    return np.where(inside, (hashes.of(start, start + SIDE) % np.uint64(4095)).astype(np.int64) + 1, 0)


def suffixes(text: bytes) -> tuple[np.ndarray, ...]:
    """Token, run and place for every anchor of a text of LENGTH bytes or more."""
    n = len(text) - LENGTH + 1  # strings
    hashes = Hashes(text)
    tokens = hashes.of(slice(0, n + WINDOWS - 1), slice(TOKEN, None))
    mask = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    # The place breaks ties, so the minimum also tells where it stands.
    least, width = (tokens & ~mask) | np.arange(len(tokens), dtype=np.uint64), 1
    while width * 2 <= WINDOWS:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < WINDOWS:
        least = np.minimum(least[:len(least) - (WINDOWS - width)], least[WINDOWS - width:])
    anchor = (least & mask).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    strings = np.diff(first, append=n)
    run = hashes.of(first, first + strings - 1 + LENGTH)
    at = anchor[first]
    sides = _side_hash(hashes, at - SIDE, len(text)) << 12 | _side_hash(hashes, at + TOKEN, len(text))
    return tokens[at].view(np.int64), run.view(np.int64), first << 31 | strings << 24 | sides


def _frame(names: str, columns: list[list]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate(c) if c else np.zeros(0, np.int64) for name, c in zip(names.split(), columns)})


def _list_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):  # bounds the rows that leave at once
            columns: list[list] = [[] for _ in range(4)]
            for doc_id, text in zip(batch["doc_id"][at:at + 500], batch["text"][at:at + 500]):
                if text and len(data := text.encode()) >= LENGTH:
                    token, run, place = suffixes(data)
                    for column, values in zip(columns, (token, run, np.full(len(token), doc_id), place)):
                        column.append(values)
            yield _frame("token run doc_id place", columns)


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole repeats (``open`` false) and runs to open up, from sorted suffixes.

    The rows of the last token stay behind until the next token begins; only
    the first suffix of each of its runs is kept.  A token with more than
    ``MAX_HELD`` runs has all of them opened, as has the first token, which may
    continue the partition before.
    """
    held, repeats_seen, open_all = None, None, True

    def result(rows: pd.DataFrame, to_open: bool) -> pd.DataFrame:
        place = rows["place"].to_numpy()
        return pd.DataFrame({"doc_id": rows["doc_id"], "first": place >> 31, "strings": place >> 24 & 127, "open": to_open})

    def opened(rows: pd.DataFrame, at_edge: bool) -> pd.DataFrame:
        chosen, place = np.full(len(rows), at_edge), rows["place"].to_numpy()
        for side in () if at_edge else (place >> 12 & 4095, place & 4095):
            key = pd.DataFrame({"token": rows["token"].to_numpy(), "side": side})
            chosen |= (side > 0) & key.duplicated(keep=False).to_numpy()
        return result(rows[chosen], True)

    for batch in batches:
        if not len(batch):
            continue
        key = batch[["token", "run"]]
        same = (key == key.shift()).all(axis=1)
        if repeats_seen is not None:
            same.iloc[0] = tuple(key.iloc[0]) == repeats_seen
        repeats_seen = tuple(key.iloc[-1])
        yield result(batch[same], False)
        heads = batch[~same]
        heads = heads if held is None else pd.concat([held, heads])
        if not len(heads):
            continue
        last = heads["token"] == heads["token"].iloc[-1]
        done, held = heads[~last], heads[last]
        if open_all and len(done):
            edge = done["token"] == done["token"].iloc[0]
            yield opened(done[edge], True)
            done, open_all = done[~edge], False
        yield opened(done, False)
        if len(held) > MAX_HELD:
            yield opened(held.iloc[:-1], True)
            held, open_all = held.iloc[-1:], True  # the last run stands for its token
    if held is not None:
        yield opened(held, True)


def _open_runs(first: pd.Series, strings: pd.Series, text: pd.Series) -> Iterator[tuple]:
    for starts, counts, t in zip(first, strings, text):
        at = np.concatenate([np.arange(f, f + n) for f, n in zip(starts, counts)])
        yield at, Hashes(t.encode()).of(at, at + LENGTH).view(np.int64)


def _list_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch[batch["first"].notna()]
        for at in range(0, len(batch), 100):
            part = batch[at:at + 100]
            columns: list[list] = [[], [], []]
            for doc_id, (starts, hashes) in zip(part["doc_id"], _open_runs(part["first"], part["strings"], part["text"])):
                for column, values in zip(columns, (hashes, np.full(len(starts), doc_id), starts)):
                    column.append(values)
            yield _frame("string doc_id start", columns)


def _repeated_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places of strings that equal the one before them in sorted order."""
    before = None
    for batch in batches:
        if len(batch):
            string = batch["string"].to_numpy()
            same = np.append(string[0] == before, string[1:] == string[:-1])
            before = string[-1]
            yield batch.loc[same, ["doc_id", "start"]]


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id`` and arrays ``starts`` and ``ends`` of byte ranges that repeat
    an earlier passage; ranges may overlap.  ``docs`` has ``doc_id`` and
    ``text``, and ids are unique."""
    order = ["token", "run", "doc_id", "place"]
    sorted_suffixes = docs.mapInPandas(_list_suffixes, SUFFIX).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(sorted_suffixes.mapInPandas(_compare_neighbours, FOUND), "repeated-suffixes")
    runs = found.filter("open").groupBy("doc_id").agg(F.collect_list("first").alias("first"),
                                                      F.collect_list("strings").alias("strings"))
    # A left join like the one that cuts the texts, so that both read one
    # shuffle of the texts.
    strings = docs.join(runs, "doc_id", "left").mapInPandas(_list_strings, STRING)
    later = strings.repartition("string").sortWithinPartitions("string", "doc_id", "start").mapInPandas(
        _repeated_strings, "doc_id bigint, start int")
    pieces = found.filter("NOT open").select("doc_id", F.col("first").alias("start"), "strings").union(
        later.withColumn("strings", F.lit(1)))
    return pieces.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list(
        F.col("start") + F.col("strings") - 1 + LENGTH).alias("ends"))


def _kept(text: str | None, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple[bytes, int]:
    """The bytes that stay, and the number of maximal removed runs."""
    data = (text or "").encode()
    if starts is None:
        return data, 0
    depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
    removed = np.cumsum(depth)[:len(data)] > 0
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), int(np.count_nonzero(np.diff(removed, prepend=False) & removed))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes`` and ``n_spans``
    (maximal removed runs) of every document.

    A null text counts as empty; texts shorter than ``LENGTH`` bytes stay
    whole.  Cuts may fall inside a character, so ``kept`` is binary.  Rows that
    share an id stand one after the other, and rows without one come last, so
    the first of several equal rows keeps its text.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1 OR doc_id IS NULL")
    if shared.isEmpty():
        docs = docs.withColumn("own_id", F.col("doc_id"))
    else:
        in_order = with_row_index(docs.withColumn("text_hash", F.xxhash64("text")), [F.col("doc_id").asc_nulls_last(), "text_hash"], "row")
        docs = stored(in_order.select(F.col("row").cast("bigint").alias("doc_id"), "text", F.col("doc_id").alias("own_id")), "numbered-texts")
    stretches = repeated_stretches(docs.select("doc_id", "text"))

    def cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [_kept(*row) for row in zip(text, starts, ends)]
        return pd.DataFrame({"kept": [r[0] for r in rows], "n_spans": [r[1] for r in rows]})

    joined = docs.join(stretches, "doc_id", "left")
    cut_text = F.pandas_udf(cut, "kept binary, n_spans bigint")("text", "starts", "ends")
    return joined.select(F.col("own_id").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                         cut_text.alias("c")).select("doc_id", "n_bytes", "c.kept", "c.n_spans")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Bytes removed and a digest of what stays, per document."""
    kept = remove_repeats(docs)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
