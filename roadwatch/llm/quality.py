"""Quality rules: how far a document's characters and common words diverge
from those of its language.

Each document gets two histograms: character classes, and the common words of
its language with one more bin for all other words.  The reference of a
language is the sum of the histograms of all its documents.  A document is
rejected when the Jensen-Shannon distance to its language's reference exceeds
a threshold; texts too short for a stable histogram skip that comparison.
Plain rules (too few words, too much repetition) come first.

Everything is a SQL expression over one row; only histograms are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.llm.common import WORD, let, stored, words_of

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Minimum lengths below which a histogram is too noisy to judge.
MIN_CLASS_CHARS = 200
MIN_COMMON_WORDS = 100
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25

# Frequent words of each language, most frequent first.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "was", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "des", "auf", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "dans", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por"],
}
# Character classes by pattern; white space and all other characters follow.
CHAR_CLASSES = [r"\p{Ll}+", r"\p{Lu}+", r"[0-9]+"]
SYMBOLS = "[#*$%&|<>]+"


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words covered by ``window``-word runs that occur at least twice in the
    text, the first occurrence included."""
    def covered(starts: Column) -> Column:
        # Each repeated run covers up to the next repeated run or its own end.
        gaps = F.transform(starts, lambda at, i: F.when(
            i + 1 < F.size(starts), F.least(F.lit(window), F.get(starts, i + 1) - at)).otherwise(window))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(runs: Column) -> Column:
        # Equal runs are neighbours once sorted.
        def twice(run: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(runs, i + step)["h"] == run["h"], F.lit(False)) for step in (-1, 1)]
            return same[0] | same[1]
        return let(F.sort_array(F.transform(F.filter(runs, twice), lambda r: r["i"])), covered)

    def from_hashes(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        # Most texts repeat nothing and skip the sort.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(numbered), repeated))

    def run_hashes(hashes: Column) -> Column:
        # A run is identified by the hash of its words' hashes; the last
        # positions start no full run.
        runs = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, window)]))
        return F.slice(runs, 1, F.size(hashes) - (window - 1))

    return F.when(F.size(words) < window, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(run_hashes(hashes), from_hashes)))


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))


def chars_matching(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def class_histogram(text: Column, word_chars: Column) -> Column:
    """Characters per class, then white space, then all others."""
    counts = F.array(*[chars_matching(text, pattern) for pattern in CHAR_CLASSES])
    return let(counts, lambda c: F.concat(c, F.array(
        F.length(text) - word_chars, word_chars - F.aggregate(c, F.lit(0), lambda a, b: a + b))))


def word_histogram(words: Column, lang: Column) -> Column:
    """Occurrences of the language's common words as written, other words
    last; null for a language without a word list."""
    def counts(common: list[str]) -> Column:
        return let(F.filter(words, lambda w: w.isin(*common)), lambda known: F.array(
            *[F.size(known) - F.size(F.array_remove(known, c)) for c in common], F.size(words) - F.size(known)))

    chosen = F.lit(None).cast("array<int>")
    for code, common in COMMON_WORDS.items():
        chosen = F.when(lang == code, counts(common)).otherwise(chosen)
    return chosen


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two count arrays of equal
    length; null when either is null or sums to zero."""
    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)

    def shares(counts: Column) -> Column:
        return let(total(counts), lambda t: F.transform(counts, lambda c: F.try_divide(c.cast("double"), t)))

    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.when(a == 0, 0.0))

    pairs = F.zip_with(shares(p), shares(q), lambda a, b: (term(a, b) + term(b, a)) / 2)
    return F.sqrt(F.greatest(total(pairs), F.lit(0.0)))


def quality_features(docs: DataFrame) -> DataFrame:
    """One row of counts and histograms per document.  A null text counts as
    an empty one."""
    text = F.coalesce("text", F.lit(""))

    def features(words: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            word_chars.cast("bigint").alias("word_chars"),
            chars_matching(text, SYMBOLS).cast("bigint").alias("n_symbols"),
            duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
            class_histogram(text, word_chars).alias("classes"),
            word_histogram(words, F.col("lang")).alias("common"))

    return docs.select("doc_id", "lang", "text").select("doc_id", "lang", let(words_of(text), features).alias("f")) \
        .select("doc_id", "lang", "f.*")


def language_references(features: DataFrame) -> DataFrame:
    """Summed histograms per language, one row each."""
    bins = [F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(len(CHAR_CLASSES) + 2)]
    longest = max(map(len, COMMON_WORDS.values())) + 1
    common = [F.sum(F.get("common", F.lit(i))).alias(f"w{i}") for i in range(longest)]
    return features.groupBy("lang").agg(*bins, *common).select(
        F.col("lang").alias("ref_lang"),
        F.array(*[f"c{i}" for i in range(len(bins))]).alias("ref_classes"),
        F.filter(F.array(*[f"w{i}" for i in range(longest)]), lambda n: n.isNotNull()).alias("ref_common"))


def quality_rules(docs: DataFrame, max_class_distance: float = MAX_CLASS_DISTANCE,
                  max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored.  Documents without a language form a group of their own and are
    judged by characters only.  Repeated rows are judged separately; an empty
    table gives an empty result.
    """
    features = stored(quality_features(docs), "quality-features")
    refs = language_references(features)
    joined = features.join(refs, features["lang"].eqNullSafe(refs["ref_lang"]), "left")
    too_far = (
        (F.aggregate("classes", F.lit(0), lambda a, b: a + b) >= MIN_CLASS_CHARS)
        & (F.col("class_distance") > max_class_distance)
        | (F.col("n_words") >= MIN_COMMON_WORDS) & (F.col("word_distance") > max_word_distance))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (joined.withColumn("class_distance", jensen_shannon(F.col("classes"), F.col("ref_classes")))
            .withColumn("word_distance", jensen_shannon(F.col("common"), F.col("ref_common")))
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~F.coalesce(too_far, F.lit(False))).alias("kept"),
                    "class_distance", "word_distance"))
