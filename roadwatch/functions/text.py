"""Word tokens and keyword features, as array expressions.

The rules approximate a word tokenizer followed by an "alphabetic only"
filter: contractions and punctuation become spaces, the text is split on
white space, and only pieces made entirely of letters survive.  Hyphenated
or alphanumeric pieces such as ``road-closed`` and ``M25`` are dropped whole
rather than split into invented words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Replaced by a space, in this order, before splitting on white space:
# contraction endings; runs of dots, double dashes and single punctuation
# marks; and runs of dots or apostrophes that end a word.
TOKEN_BREAK_PATTERNS = (
    r"(?i)(n't|'s|'m|'d|'ll|'re|'ve)\b",
    r"""\.{2,}|--|[;@#$%&?!*,:()\[\]{}<>"]""",
    r"[.']+(\s|$)",
)
LETTERS_ONLY = r"^\p{L}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: Column | str) -> Column:
    """Split text into pieces by the break rules; empty pieces are dropped
    and a null or empty text gives an empty list."""
    text = F.coalesce(_col(c), F.lit(""))
    for pattern in TOKEN_BREAK_PATTERNS:
        text = F.regexp_replace(text, pattern, " ")
    pieces = F.split(text, r"\s+")
    return F.filter(pieces, lambda t: t != F.lit(""))


def alphabetic(tokens: Column | str) -> Column:
    """Keep tokens made only of Unicode letters."""
    return F.filter(_col(tokens), lambda t: t.rlike(LETTERS_ONLY))


def word_tokens(c: Column | str) -> Column:
    """Alphabetic word tokens of a text, order, case and repeats kept."""
    return alphabetic(tokenize(c))


def remove_words(tokens: Column | str, words: Sequence[str]) -> Column:
    """Drop tokens equal to one of ``words`` (exact, case-sensitive).

    Membership is an ``IN`` list, which the optimizer turns into a hash-set
    lookup for lists of more than a few words."""
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(*words))


def lowercase(tokens: Column | str) -> Column:
    """Lower-case every token."""
    return F.transform(_col(tokens), lambda t: F.lower(t))


def multi_hot(tokens: Column | str, vocabulary: Sequence[str],
              active: Sequence[bool] | None = None) -> Column:
    """0/1 array in vocabulary order marking which words occur in tokens.

    ``active[j]`` false forces position ``j`` to 0, for vocabulary words that a
    later token filter would remove anyway.  ``tokens`` should be a column
    (not an expression), since it is read once per vocabulary word.
    """
    flags = active if active is not None else [True] * len(vocabulary)
    words = F.array(*[F.lit(w) if on else F.lit(None).cast("string")
                      for w, on in zip(vocabulary, flags)])
    t = _col(tokens)
    return F.transform(words, lambda w: F.coalesce(F.array_contains(t, w), F.lit(False)).cast("int"))


def feature_sum(features: Column | str) -> Column:
    """Sum of a 0/1 feature array: the number of distinct keywords."""
    return F.aggregate(_col(features), F.lit(0), lambda acc, x: acc + x)


def strip_commas(c: Column | str) -> Column:
    """Delete every comma without inserting anything."""
    return F.translate(_col(c), ",", "")
