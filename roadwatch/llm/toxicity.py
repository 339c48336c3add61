"""Toxicity scores that see through disguised spelling.

Toxic words are often written so that word lists miss them: ``1d10t``,
``i d i o t``, ``idiooot``.  The disguise is treated as a noisy channel.  A
suspicious stretch becomes a lattice of the letters each character may stand
for, and Viterbi decoding picks the reading that a character trigram model of
the corpus finds most likely.  Spaced letters may hide several words; there
the lattice also chooses the word boundaries, helped by the words that the
labelled documents use.  The restored words are then scored by a logistic
model of whole words and word beginnings learned from labels.

The character model counts all documents; its size is fixed by the alphabet.
The classifier is fitted on all labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.llm.common import stored

MAX_SENT_LABELS = 1_000_000  # labels that every executor may hold at once
MAX_FEATURES = 5_000  # words and word beginnings it may use
MIN_FEATURE_DOCS = 3
MAX_LEXICON = 20_000  # known words that help to divide spaced letters
PREFIXES = (4, 5)

# Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SUBSTITUTION_COST = 1.0
DROP_REPEAT_COST = 0.5
NEW_WORD_COST = 5.0  # of a word that is not known, besides its letters

# Alphabet of the character model: word edge, a to z, any other letter.
EDGE, OTHER, LETTERS = 0, 27, 28
BYTE_CLASS = np.zeros(256, np.int64)
BYTE_CLASS[ord("a"):ord("z") + 1] = BYTE_CLASS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
BYTE_CLASS[0x80:] = OTHER

SIGN = r"[a-z0-9@$!|+]"
SPACED = re.compile(rf"(?<![^\W_]){SIGN}(?:\s+{SIGN}){{2,}}(?![^\W_])")  # l i k e  t h i s
JOINED = re.compile(rf"{SIGN}([._*\x2D]){SIGN}(?:\1{SIGN})+")  # l.i.k.e
PUNCTUATION = ".,;:?!'\"()"
SIGNS = re.compile(rf"{SIGN}+")
LOOKALIKE = re.compile(r"[0-9@$!|+]")
DRAWN_OUT = re.compile(r"([a-z])\1\1")
TRIPLES = [c * 3 for c in "abcdefghijklmnopqrstuvwxyz"]
WORD = re.compile(r"[^\W\d_]+")
LONGEST_CACHED = 64  # signs of a stretch whose reading is remembered


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after the two before it, as an array of
    shape (28, 28, 28), counted over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                c = BYTE_CLASS[np.frombuffer(f"  {text or ''} ".encode(), np.uint8)]
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS ** 3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    counts = np.full(LETTERS ** 3, 0.1)
    grams = docs.select("text").mapInPandas(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    for gram, n in grams.collect():  # at most 28 to the third rows
        counts[gram] += n
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _letters(signs: Sequence[str], i: int) -> tuple[list[tuple[str, float]], bool]:
    """The letters that a sign may stand for with their costs, and whether it
    may be a repeat that only draws the word out."""
    sign = signs[i]
    drawn_out = i > 0 and signs[i - 1] == sign and sign * 3 in "".join(signs[max(0, i - 2):i + 3])
    return [(sign, 0.0)] if sign.isalpha() else [(c, SUBSTITUTION_COST) for c in LOOKALIKES.get(sign, "")], drawn_out


def _letter_class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else OTHER


def _spelled(chain: tuple | None) -> str:
    """The text of a chain of (chain before, character)."""
    out = []
    while chain:
        chain, character = chain
        out.append(character)
    return "".join(reversed(out))


def decode(signs: str, model: list) -> str:
    """The most likely reading of a disguised word."""
    # State: the last two letters; value: cost and the chain of letters so far.
    states: dict = {(EDGE, EDGE): (0.0, None)}
    for i in range(len(signs)):
        options, drawn_out = _letters(signs, i)
        following: dict = {}
        for (a, b), (cost, chain) in states.items():
            if drawn_out and cost + DROP_REPEAT_COST < following.get((a, b), (math.inf,))[0]:
                following[a, b] = cost + DROP_REPEAT_COST, chain
            for letter, extra in options:
                c = _letter_class(letter)
                total = cost + extra - model[a][b][c]
                if total < following.get((b, c), (math.inf,))[0]:
                    following[b, c] = total, (chain, letter)
        states = following or states
    return _spelled(min(((cost - model[a][b][EDGE], chain) for (a, b), (cost, chain) in states.items()),
                        key=lambda end: end[0])[1])


class Lexicon:
    """Known words with their costs (negative log probabilities)."""

    def __init__(self, costs: dict[str, float]):
        self.costs = costs

    @cached_property
    def beginnings(self) -> set[str]:
        return {w[:k] for w in self.costs for k in range(1, len(w) + 1)}


def decode_spaced(signs: list[str], model: list, lexicon: Lexicon) -> list[str]:
    """The most likely words behind letters that stand apart."""
    # State: the beginning of a known word, or the last two letters of a new one.
    states: dict = {}

    def best_end() -> tuple:
        ends = [(cost + lexicon.costs[s] if isinstance(s, str) else cost - model[s[0]][s[1]][EDGE], chain)
                for s, (cost, chain) in states.items() if not isinstance(s, str) or s in lexicon.costs]
        return min(ends, key=lambda end: end[0], default=(0.0, None))

    for i in range(len(signs)):
        options, drawn_out = _letters(signs, i)
        cost, chain = best_end()
        following = {s: (c + DROP_REPEAT_COST, w) for s, (c, w) in states.items()} if drawn_out else {}
        starts = [("", (cost, (chain, " "))), ((EDGE, EDGE), (cost + NEW_WORD_COST, (chain, " ")))]
        for state, (cost, chain) in [*states.items(), *starts]:
            for letter, extra in options:
                if isinstance(state, str):
                    after, total = state + letter, cost + extra
                    if after not in lexicon.beginnings:
                        continue
                else:
                    c = _letter_class(letter)
                    after, total = (state[1], c), cost + extra - model[state[0]][state[1]][c]
                if total < following.get(after, (math.inf,))[0]:
                    following[after] = total, (chain, letter)
        states = following or states
    return _spelled(best_end()[1]).split()


def plain_and_disguised(text: str) -> tuple[set[str], set[str]]:
    """The distinct words of a lower-case text, and the stretches that may hide
    words.  Signs that stand apart are separated by single spaces."""
    disguised = {" ".join(m[0].split()) for m in SPACED.finditer(text)}
    tokens = {token.strip(PUNCTUATION) for token in set(text.split())}
    words = set(filter(str.isalpha, tokens))
    for token in tokens - words:
        words.update(WORD.findall(token))
        if JOINED.fullmatch(token):
            disguised.add(" ".join(token[::2]))
        elif LOOKALIKE.search(token) and not token.isdigit():
            disguised.update(part for part in SIGNS.findall(token) if not part.isdigit())
    if any(t in text for t in TRIPLES):
        disguised.update(filter(DRAWN_OUT.search, words))
    return words, disguised


def restored_words(text: str | None, model: list, cache: dict, lexicon: Lexicon = Lexicon({})) -> set[str]:
    """The distinct lower-case words of a text and the readings of disguised
    ones.  ``cache`` remembers readings."""
    words, disguised = plain_and_disguised((text or "").lower())
    for signs in disguised:
        reading = cache.get(signs)
        if reading is None:
            reading = decode_spaced(signs.split(" "), model, lexicon) if " " in signs else [decode(signs, model)]
            if len(signs) <= LONGEST_CACHED:
                if len(cache) > 100_000:
                    cache.clear()
                cache[signs] = reading
        words.update(reading)
    return words


class WordFeatures:
    """Finds known features among words: whole words, and word beginnings
    written with a trailing hyphen."""

    def __init__(self, names: list[str]):
        self.words = {n for n in names if not n.endswith("-")}
        self.beginnings = [(k, {n[:-1] for n in names if n.endswith("-") and len(n) == k + 1}) for k in PREFIXES]

    def present(self, words: set[str]) -> list[str]:
        found = list(words & self.words)
        for length, known in self.beginnings:
            found += [f"{start}-" for start in {w[:length] for w in words} & known]
        return found


def _all_features(words: Column) -> Column:
    """The words of an array and their beginnings, each once."""
    beginnings = [F.array_distinct(F.transform(F.filter(words, lambda w: F.char_length(w) >= k),
                                               lambda w: F.concat(F.substring(w, 1, k), F.lit("-")))) for k in PREFIXES]
    return F.concat(words, *beginnings)


def _fit(rows: DataFrame, names: list[str], penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L2-penalised logistic model of the features
    among the ``words`` of every row; ``toxic`` is the label."""
    def numbers(words: pd.Series) -> pd.Series:
        features, number = WordFeatures(names), {name: i for i, name in enumerate(names)}
        return words.map(lambda w: sorted(number[f] for f in features.present(set(w))))

    width = len(names)
    vector = F.udf(lambda present: Vectors.sparse(width, present, [1.0] * len(present)), VectorUDT())
    examples = stored(rows.select(F.col("toxic").cast("double").alias("label"),
                                  F.pandas_udf(numbers, "array<int>")("words").alias("present")), "labelled-features")
    model = LogisticRegression(regParam=penalty / examples.count(), standardization=False, maxIter=100).fit(
        examples.select("label", vector("present").alias("features")))
    return model.coefficients.toArray(), model.intercept


def word_costs(docs: DataFrame) -> dict[str, float]:
    """Costs of the words that most documents use, by their share of all uses."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}']+"))).alias("word"))
    counts = stored(words.filter("word != ''").groupBy("word").agg(F.count("*").alias("n")), "word-uses")
    total = counts.agg(F.sum("n")).first()[0]
    common = counts.filter(F.col("n") >= MIN_FEATURE_DOCS).orderBy(F.desc("n"), "word").limit(MAX_LEXICON)
    return {r.word: math.log(total / r.n) for r in common.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> tuple[dict[str, float], dict[str, float]]:
    """Weights by feature, the intercept under the empty string, and the costs
    of known words, learned from every document with a label.

    ``labels`` has ``doc_id`` and ``toxic``.
    """
    marks = stored(labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")), "labels")
    # Few enough labels go to the texts; else both are shuffled.
    marks = F.broadcast(marks) if marks.count() <= MAX_SENT_LABELS else marks.hint("merge")
    known = docs.select("doc_id", "text").join(marks, "doc_id").select("toxic", "text")
    grams, costs = model.tolist(), word_costs(known)

    def restore(texts: pd.Series) -> pd.Series:
        cache, lexicon = {}, Lexicon(costs)
        return texts.map(lambda t: sorted(restored_words(t, grams, cache, lexicon)))

    rows = stored(known.select("toxic", F.pandas_udf(restore, "array<string>")("text").alias("words")), "labelled-words")
    toxic, clean = rows.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic or not clean:
        return {"": 30.0 if toxic else -30.0}, {}

    # Features that are most over-represented in toxic documents.
    uses = rows.select("toxic", F.explode(_all_features(F.col("words"))).alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("n"), F.count_if(~F.col("toxic")).alias("clean"))
    excess = F.col("n") / toxic - F.col("clean") / clean
    best = (uses.select("feature", "n", excess.alias("excess")).filter((F.col("n") >= MIN_FEATURE_DOCS) & (F.col("excess") > 0))
            .orderBy(F.desc("excess"), "feature").limit(MAX_FEATURES))
    names = [r.feature for r in best.collect()]
    if not names:
        return {"": math.log(toxic / clean)}, costs
    weights, intercept = _fit(rows, names)
    return {"": float(intercept)} | {name: float(w) for name, w in zip(names, weights) if abs(w) > 1e-3}, costs


def toxicity_score(text: Column, model: np.ndarray, weights: dict[str, float], costs: dict[str, float]) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""
    grams, base = model.tolist(), weights[""]
    names = [name for name in weights if name]

    def score(texts: pd.Series) -> pd.Series:
        cache, lexicon = {}, Lexicon(costs)
        features = WordFeatures(names)

        def one(t: str | None) -> float:
            logit = base + math.fsum(weights[f] for f in features.present(restored_words(t, grams, cache, lexicon)))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))
        return texts.map(one).astype("float64")
    return F.pandas_udf(score, "double")(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Documents kept apart from training, by a checksum of their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, dict[str, float], dict[str, float]]:
    """The character model of ``docs``, and the weights and known words learned
    from all ``labels``."""
    model = letter_model(docs)
    return model, *fit_toxicity(docs, labels, model)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and decision for every document, learned from the labels of those
    that are not held out; an empty table gives an empty result, and repeated
    rows get equal scores."""
    score = toxicity_score(F.col("text"), *train_toxicity(docs, labels.filter(~held_out(F.col("doc_id")))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a model learned from all labels calls
    toxic."""
    return docs.filter(toxicity_score(F.col("text"), *train_toxicity(docs, labels)) < 0.5)
