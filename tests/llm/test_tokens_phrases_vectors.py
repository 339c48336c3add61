"""Byte-level tokens, phrases and whitened vectors against plain versions, over
small rows made up for the test."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import byte_bpe, collocations, whitening

ODD_TEXTS = [None, "", " ", "\n\n  \t x", "à \x1c\x1d b", "日本語のテキスト 12 345", "🎉🎉‍ it's WE'LL", " 　 no-break", "ab" * 300]


# -- byte-level tokens ----------------------------------------------------------

@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pieces = ["the ", "Straße", " été", "\n", "  ", "12", "'s", "!?", "語", "🎉", "\t", "word", "x\x1c"]
    return ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 200))) for _ in range(60)]


def test_ids_match_the_reference_encoder_and_decode_to_the_text(spark, texts):
    import tiktoken
    path = byte_bpe.default_rank_file()
    reference = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                                  special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = byte_bpe.token_report(docs.withColumn("_tokens", F.lit(1)).union(docs.withColumn("_tokens", F.lit(2))), path).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        ids = reference.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert byte_bpe.token_report(docs.limit(0), path).count() == 0


def test_units_encode_as_the_whole_text_does(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_UNITS", 4)
    stored = byte_bpe.build_tokenizer(byte_bpe.read_ranks(byte_bpe.default_rank_file()))
    encoder, plain = byte_bpe.UnitEncoder(stored), byte_bpe.UnitEncoder(stored, offsets=False)
    for text in ["word  two\n\n \x1c x it's   " * 5, "a\u3000  b \x85 \xa0c!\x1c\x1d ", "\n \n  x"]:
        together = encoder.tokenizer.encode(text, add_special_tokens=False)
        ids, starts, ends = encoder.encode(text)
        assert plain.encode(text)[0].tolist() == ids.tolist() == together.ids and list(zip(starts, ends)) == together.offsets


def test_offsets_cover_whole_characters(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    path = byte_bpe.default_rank_file()
    encoded = byte_bpe.encode_documents(docs, path)
    for r in encoded.withColumn("back", byte_bpe.decoder(spark, path)("tokens.ids")).collect():
        assert bytes(r.back).decode() == (r.text or "")
        spans = list(zip(r.tokens.starts, r.tokens.ends))
        assert len(spans) == len(r.tokens.ids) and all(a < b for a, b in spans)
        covered = sorted({i for a, b in spans for i in range(a, b)})
        assert covered == list(range(len(r.text or "")))


# -- phrases ----------------------------------------------------------------------

def plain_phrases(rows, least_uses, kept):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, result = collections.defaultdict(collections.Counter), {}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least_uses}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in found.items():
            cuts = [(10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:kept], 1):
            result[lang, rank] = phrase.decode(), -a, l, r, n, -score
    return result


@pytest.mark.parametrize("kept", [3, 12, 2000])
def test_phrases_match_a_plain_version(spark, kept, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 500)
    rng = random.Random(kept)
    common, fixed = [f"w{i}" for i in range(12)], ["New York City", "new york", "é ß", "x y z", "out of order"]
    rows = [(lang, "".join(rng.choice([*common, *fixed]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(80)))
            for lang in ["en", "de", None] for _ in range(40)]
    rows += [("en", None), ("fr", ""), ("fr", "only once"), ("en", "?!")] + rows[:3]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("uses", F.lit("own")).repartition(3)
    got = {(r.lang, r["rank"]): tuple(r)[2:] for r in collocations.mine_phrases(docs, least_uses=4, kept=kept).collect()}
    assert got == plain_phrases(rows, 4, kept) and len(got) >= 9


def test_phrase_scores_beyond_64_bits_are_exact(spark):
    row = spark.createDataFrame([(9 * 10 ** 13 + 1, 10 ** 14 + 7, 10 ** 14 + 9)], "a bigint, l bigint, r bigint")
    a, l, r = row.first()
    assert row.select(collocations.cut_score("a", "l", "r")).first()[0] == 10 ** 6 * a * a // (l * r)


def test_no_phrases_without_texts(spark):
    docs = spark.createDataFrame([(None, None)], "lang string, text string")
    assert collocations.mine_phrases(docs).count() == collocations.mine_phrases(docs.limit(0)).count() == 0


# -- whitened vectors ---------------------------------------------------------------

def test_whitening_matches_exact_sums(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(300, None), (301, [1.0, None] + [0.0] * 4), (302, [float("nan")] + [0.0] * 5), (303, [float("inf")] + [0.0] * 5), (304, [])]
    table = spark.createDataFrame(rows + odd + rows[:2] + [(None, rows[5][1])], "vec_id bigint, embedding array<double>")
    got = whitening.whitening_report(table.withColumn("x", F.lit("own")), components=4).collect()
    fit = np.concatenate([values, values[:2], values[5:6]])
    x = np.floor(fit * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    variance, directions = np.linalg.eigh(covariance)
    assert len(got) == 4 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    assert sum(r.vec_id is None for r in got) == 4 and sum(r.vec_id == 1 for r in got) == 8
    for r in got:
        v = x[5 if r.vec_id is None else r.vec_id]
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))
        expected = (v - sums / n) @ directions[:, -r.component] / np.sqrt(variance[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-8)
        assert r.explained == pytest.approx(variance[-r.component] / np.trace(covariance))


def test_sums_of_very_large_entries_stay_exact(spark):
    values = [[3.0e9, 1.0], [-2.5e9, 2.0], [1.0e9, 4.0]]
    table = spark.createDataFrame(list(enumerate(values)), "vec_id bigint, embedding array<double>")
    fit = whitening.fit_whitener(whitening.integer_vectors(table, "vec_id", "embedding"))
    x = [[int(v * 1024) + 100_000 for v in row] for row in values]
    means = [sum(c) / 3 for c in zip(*x)]
    assert fit.total == pytest.approx(sum((v - m) ** 2 for row in x for v, m in zip(row, means)) / 3, rel=1e-12)


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 7.0]) for i in range(20)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert {r.component for r in whitening.whitening_report(table).collect()} == {1}
    assert whitening.whitening_report(table.limit(1)).count() == whitening.whitening_report(table.limit(0)).count() == 0
    uneven = table.union(spark.createDataFrame([(99, [1.0])], table.schema))
    with pytest.raises(ValueError, match="length"):
        whitening.whitening_report(uneven)
