"""Byte-level BPE: texts to token ids with character offsets, and back to bytes.

The vocabulary comes as a rank file: one token (base64 of its bytes) and its
rank per line.  The tokenizers library works on characters, so every byte
stands for one printable character there.  A merge is possible wherever both
halves of a token are tokens, and the merge that makes the lowest rank goes
first.

No token reaches across a place where white space begins, so a text is a row of
units, each white space and what follows up to the next.  Most units recur:
workers remember the tokens of those they met lately and encode only new ones.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

# How a text is divided before merging: contractions, words, numbers and other
# signs with at most one space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The bytes that stand for themselves; the others follow from character 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# White space by Unicode, and anything else.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
UNIT = re.compile(f"{SPACE}*{OTHER}+|{SPACE}+")
REMEMBERED_UNITS = 400_000
ENCODED = "ids array<int>, starts array<int>, ends array<int>"


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte."""
    others = [b for b in range(256) if b not in PRINTABLE]
    return {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Every token of a rank file with its rank, which is its id."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int]) -> str:
    """The vocabulary as the tokenizers library stores it."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers
    characters = byte_characters()

    def spelled(token: bytes) -> str:
        return "".join(characters[b] for b in token)

    halves = sorted((rank, ranks[token[:i]], ranks[token[i:]], token[:i], token[i:]) for token, rank in ranks.items()
                    for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
    tokenizer = Tokenizer(models.BPE({spelled(t): r for t, r in ranks.items()},
                                     [(spelled(a), spelled(b)) for *_, a, b in halves], ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


class UnitEncoder:
    """Encodes texts unit by unit with a tokenizer stored as text, with the
    characters that each token spans if ``offsets`` is set."""

    def __init__(self, stored: str, offsets: bool = True):
        self.offsets = offsets
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(stored)
        vocabulary = self.tokenizer.get_vocab()  # one character for each byte
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        # Units met lately with their ids and offsets, and those met before them.
        self.seen: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def _learn(self, units: set[str]) -> None:
        new = units.difference(self.seen)
        if len(self.seen) + len(new) > REMEMBERED_UNITS:
            self.seen, self.older, new = {}, self.seen, units
        self.seen.update((unit, self.older[unit]) for unit in new if unit in self.older)
        new = [unit for unit in new if unit not in self.seen]
        if self.offsets:
            for unit, found in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
                self.seen[unit] = found.ids, found.offsets
            return
        # Units that begin with white space and do not end with it are encoded
        # as one text, which costs half as much, and told apart by their bytes.
        inner = [unit for unit in new if unit[0] in " \n" and not unit[-1].isspace()]
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(inner)], add_special_tokens=False)[0].ids, np.int64)
        ends = np.cumsum(np.fromiter((len(unit.encode()) for unit in inner), np.int64))
        cuts = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
        ids = ids.tolist()
        start = 0
        for unit, end in zip(inner, cuts.tolist()):
            self.seen[unit] = ids[start:end],
            start = end
        outer = [unit for unit in new if unit not in self.seen]
        for unit, found in zip(outer, self.tokenizer.encode_batch_fast(outer, add_special_tokens=False)):
            self.seen[unit] = found.ids,

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids, the first character of each token and the one after its
        last."""
        units = UNIT.findall(text or "")
        self._learn(set(units))
        known = [self.seen[unit] for unit in units]
        ids = np.fromiter(chain.from_iterable(k[0] for k in known), np.int32)
        if not self.offsets:
            return ids, ids[:0], ids[:0]
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(k[1] for k in known)), np.int32).reshape(-1, 2)
        starts = np.cumsum([0, *map(len, units)], dtype=np.int32)[:-1]
        spans += np.repeat(starts, [len(k[0]) for k in known])[:, None]
        return ids, spans[:, 0], spans[:, 1]


_encoders: dict[tuple[str, bool], UnitEncoder] = {}


def worker_encoder(stored: str, offsets: bool) -> UnitEncoder:
    """The encoder of this Python worker, kept by its vocabulary from task to
    task."""
    key = hashlib.sha256(stored.encode()).hexdigest(), offsets
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = UnitEncoder(stored, offsets)
    return _encoders[key]


def encoder(spark: SparkSession, rank_file: str, offsets: bool = True):
    """A function from a text column to a struct of token ``ids`` and, with
    ``offsets``, the first character of each token (``starts``) and the one
    after its last (``ends``).

    Tokens that share a character, as parts of one outside ASCII do, all span
    the whole character.  Null and empty texts have no tokens.
    """
    stored = spark.sparkContext.broadcast(build_tokenizer(read_ranks(rank_file)))

    @F.pandas_udf(ENCODED)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        worker = worker_encoder(stored.value, offsets)
        for texts in batches:
            yield pd.DataFrame([worker.encode(t) for t in texts], columns=["ids", "starts", "ends"])
    return encode


def spelled_tokens(ranks: dict[bytes, int]) -> dict[int, str]:
    """Every token by its id, a character for each of its bytes."""
    characters = byte_characters()
    return {rank: "".join(map(characters.__getitem__, token)) for token, rank in ranks.items()}


class TokenDecoder:
    """Turns token ids back into bytes with the reversed byte table."""

    def __init__(self, spelled: dict[int, str]):
        values = {c: b for b, c in byte_characters().items()}
        self.tokens = {i: bytes(map(values.__getitem__, token)) for i, token in spelled.items()}

    def decode(self, ids: np.ndarray | None) -> bytes:
        return b"" if ids is None else b"".join(map(self.tokens.__getitem__, ids.tolist()))


def decoder(spark: SparkSession, rank_file: str):
    """A function from a column of token ids to the bytes they stand for.

    Bytes are joined before anything reads them as characters, so a character
    that several tokens share comes back whole.  Null or empty ids give no
    bytes.
    """
    spelled = spark.sparkContext.broadcast(spelled_tokens(read_ranks(rank_file)))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        worker = TokenDecoder(spelled.value)
        for rows in batches:
            yield rows.map(worker.decode)
    return decode


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", name: str = "tokens",
                     offsets: bool = True) -> DataFrame:
    """``docs`` with the tokens of every text as a struct ``name``."""
    return docs.withColumn(name, encoder(docs.sparkSession, rank_file, offsets)(F.col(text)))


def token_report(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the
    bytes that they decode to.

    Tokens stay in the task that makes them.  Repeated rows stay; an empty table
    gives an empty result.
    """
    ranks = read_ranks(rank_file)
    shared = docs.sparkSession.sparkContext.broadcast((build_tokenizer(ranks), spelled_tokens(ranks)))

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer, spelled = shared.value
        worker, back = worker_encoder(tokenizer, offsets=False), TokenDecoder(spelled)

        def row(text: str | None) -> tuple[int, str, str]:
            ids = worker.encode(text)[0]
            listed = ",".join(map(str, ids.tolist())).encode()
            return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(back.decode(ids)).hexdigest()

        for texts in batches:
            yield pd.DataFrame([row(text) for text in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("found")).select("doc_id", "found.*")


def default_rank_file() -> str:
    """The vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
