"""Text operators against plain versions over small rows made up for the test."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import (
    components, decontamination, mixing, ngram_model, personal_data, quality, repeated_passages, sharding, simhash,
    token_counts, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def texts():
    """Invented word salad with copies, near copies, repeats and odd rows."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "to", "in"] * 8 + ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(150)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))) for _ in range(60)]
    out += out[:6]
    for t in out[6:16]:
        words = t.split()
        words[len(words) // 2] = "changed"
        out.append(" ".join(words))
    out += [f"{out[20]} {out[21]}\n{out[20]}\n{out[20]}", (out[1] + " ") * 40, None, "", "  \n\t", "one", "A b É", "aaaa " * 300]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, texts()).cache()


def frame(spark, values):
    return spark.createDataFrame([(i, t, ["en", "de", None][i % 3], None if i % 7 == 0 else f"s{i % 2}", len(t or ""))
                                  for i, t in enumerate(values)], SCHEMA)


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_personal_data_matches_plain_patterns(spark):
    rows = ["mail a@b.c_x@d.e.f or a@b@c.de, 1.2.3.4.5.6.7.8 999.1.1.1", "card 4111 1111-1111 1111 and 4111111111111112",
            "call +1 (555) 010-9999 now", "IBAN DE89 3704 0044 0532 0130 00 or DE88 3704 0044 0532 0130 00", None, "",
            "ssn 123-45-6789", "code 123-45-6789", "é" * 9 + " x@y.zz", "1" * 6000 + ".1.1.1"]
    got = {r.doc_id: r for r in personal_data.personal_data_report(frame(spark, rows)).collect()}
    assert got[0].spans == "email:5:10,email:10:18,email:24:30,ip:32:39,ip:40:47"
    assert (got[1].n_card, got[2].n_phone, got[9].n_ip) == (1, 1, 0)
    assert got[3].spans == "iban:5:32"
    assert got[6].spans == "national_id:4:15" and got[7].spans == "" and got[4].spans == "" == got[5].spans
    assert got[8].spans == "email:10:16"
    assert got[4].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_quality_counts_match_a_plain_version(docs):
    def plain(text):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        runs = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)
    for r in quality.quality_rules(docs).collect():
        expected = plain(texts()[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[3] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def test_divergence_is_zero_for_equal_and_one_for_disjoint_histograms(spark):
    row = spark.sql("select array(1,2,0) a, array(2,4,0) b, array(0,0,5) c").select(
        quality.jensen_shannon(F.col("a"), F.col("b")).alias("same"), quality.jensen_shannon(F.col("a"), F.col("c")).alias("apart")).first()
    assert row.same == pytest.approx(0, abs=1e-6) and row.apart == pytest.approx(1)


def test_repeated_passages_match_a_plain_version(docs):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                removed[at:at + 100] = True
            seen.add(piece)
        runs = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
        expected[i] = len(data), int(removed.sum()), runs, hashlib.sha256(kept).hexdigest()
    assert {r.doc_id: tuple(r)[1:] for r in repeated_passages.repeat_report(docs).collect()} == expected


def test_all_runs_of_a_very_common_token_are_opened(monkeypatch):
    monkeypatch.setattr(repeated_passages, "MAX_HELD", 10)
    # Runs of token 5 share a side only with runs that come much later.
    rows = pd.DataFrame({"token": [1] + [5] * 40 + [9] * 2, "run": range(43), "doc_id": range(43),
                         "place": [1 << 24 | (i % 20 + 1) << 12 for i in range(43)]})
    batches = [rows[at:at + 15] for at in range(0, len(rows), 15)]
    found = pd.concat(repeated_passages._compare_neighbours(iter(batches)))
    assert sorted(found.loc[found["open"].astype(bool), "doc_id"]) == list(range(43))


def test_close_pairs_match_all_pairs():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2 ** 63, 200, dtype=np.uint64)
    flips = [int(v) ^ (1 << int(a)) ^ (1 << int(b)) for v in values[:50] for a, b in rng.integers(0, 64, (6, 2))]
    values = np.unique(np.concatenate([values, np.array(flips, np.uint64)]))
    got = {(i, int(j)) for i, others in simhash.close_pairs(values, 4) for j in others}
    assert got == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                   if (int(values[i]) ^ int(values[j])).bit_count() <= 4}


def test_near_duplicate_groups_match_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)  # so that shared keys are cut into tiles
    prints = [simhash.simhash(t) for t in texts()]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (2 ** 64 - 1)).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()} == dict(enumerate(group))
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_near_duplicates_with_null_and_shared_ids(spark):
    a, b, c, d, e = (t for t in texts()[:5])
    rows = [(None, a), (None, b), (7, c), (7, d), (None, c), (9, e), (8, e), (None, a)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select((F.col("id") - 1).alias("a"), F.col("id").alias("b"))
    roots = components.component_roots(links.union(spark.sql("select 500L, 501L"))).collect()
    assert {r.root for r in roots if r.node < 200} == {0} and len(roots) == 202


def test_language_scores_match_a_plain_model(docs, monkeypatch):
    lower = [[w.decode() for w in (t or "").encode().lower().split()] + ["\n"] for t in texts()]
    train = [w for i, w in enumerate(lower) if zlib.crc32(str(i).encode()) % 10]
    single = collections.Counter(w for ws in train for w in ws)
    pairs = collections.Counter(p for ws in train for p in zip(["^"] + ws, ws))
    after = collections.Counter(p for ws in train for p in (["^"] + ws)[:-1])
    total = sum(single.values())
    d1, d2 = (ngram_model.good_turing([len(c)] + [sum(v == i for v in c.values()) for i in range(1, 7)]) for c in (single, pairs))
    unseen = 1 - sum(d1[min(n, 6)] * n / (total + 1) for n in single.values())
    alone = {w: d1[min(n, 6)] * n / (total + 1) for w, n in single.items()}
    following = collections.defaultdict(dict)
    for (h, w), n in pairs.items():
        following[h][w] = d2[min(n, 6)] * n / (after[h] + 1)
    backoff = {h: (1 - sum(f.values())) / (1 - sum(alone[w] for w in f)) for h, f in following.items()}
    for h, f in list(following.items())[:20]:  # probabilities after a history sum to one
        assert sum(f.values()) + backoff[h] * (unseen + sum(p for w, p in alone.items() if w not in f)) == pytest.approx(1)
    for r in ngram_model.score_texts(docs).collect():
        ws = lower[r.doc_id]
        score = sum(math.log10(following.get(h, {}).get(w) or backoff.get(h, 1) * alone.get(w, unseen)) for h, w in zip(["^"] + ws, ws))
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in ws)
        assert (r.n_tokens, r.train_tokens) == (len(ws), total)
        assert r.score == pytest.approx(score) and r.base_score == pytest.approx(base)


def test_disguised_words_are_read():
    counts = np.full((28, 28, 28), 0.1)
    for word in ["idiot", "moron", "stupid", "loser"]:
        c = toxicity.BYTE_CLASS[np.frombuffer(f"  {word} ".encode(), np.uint8)]
        np.add.at(counts, (c[:-2], c[1:-1], c[2:]), 50)
    model = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()
    for text, word in [("an 1d10t!", "idiot"), ("you i d i o t .", "idiot"), ("m.o.r.o.n", "moron"), ("stuuuupid", "stupid"), ("l0s3r,", "loser")]:
        assert word in toxicity.restored_words(text, model, {})


def test_words_are_found_in_spaced_letters():
    # Disguised insults made up for the test.
    counts = np.full((28, 28, 28), 0.1)
    uses = {"such": 50, "a": 400, "you": 200, "are": 200, "an": 100, "idiot": 5, "moron": 5, "stupid": 5, "here": 50}
    for word, n in uses.items():
        c = toxicity.BYTE_CLASS[np.frombuffer(f"  {word} ".encode(), np.uint8)]
        np.add.at(counts, (c[:-2], c[1:-1], c[2:]), n)
    model = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()
    lexicon = toxicity.Lexicon({w: math.log(sum(uses.values()) / n) for w, n in uses.items()})
    sentence = " ".join("youareastupididiot" * 5)
    for text, expected in [("such a m o r o n here", {"moron"}), ("so\ni d i o t", {"idiot"}), ("(i d i o t)", {"idiot"}),
                           ("s t u p i d 1 d i 0 t", {"stupid", "idiot"}), (sentence, {"you", "are", "stupid", "idiot"})]:
        assert expected <= toxicity.restored_words(text, model, {}, lexicon)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    rows = [" ".join(rng.choices(["red", "green", "stone", "river", "cloud"], k=30) + (["horrid"] if i % 3 == 0 else [])) for i in range(300)]
    docs = frame(spark, rows + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    result = toxicity.toxicity_report(docs, labels).collect()
    assert all(r.predicted == (r.doc_id % 3 == 0 and r.doc_id < 300) for r in result) and len(result) == 302
    assert any(r.held_out for r in result)


def test_toxicity_learns_from_every_label(spark):
    # Documents made up for the test.  The toxic ones come last in the order of hashed ids.
    order = [r.id for r in spark.range(27_000).orderBy(F.xxhash64("id"), "id").collect()]
    toxic = set(order[-1000:])
    rows = [(i, "a horrid stone" if i in toxic else "a green stone", int(i in toxic)) for i in order]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    report = toxicity.toxicity_report(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert {r.doc_id for r in report.filter("predicted = 1").collect()} == toxic


def test_removal_of_toxic_documents_learns_from_every_label(spark):
    # Documents made up for the test.  The toxic ones are those that a report holds out.
    ids = spark.range(200).withColumnRenamed("id", "doc_id").withColumn("toxic", toxicity.held_out(F.col("doc_id")).cast("int"))
    docs = ids.select("doc_id", F.when(F.col("toxic") == 1, "a horrid stone").otherwise("a green stone").alias("text"))
    left = {r.doc_id for r in toxicity.without_toxic(docs, ids).collect()}
    assert left == {r.doc_id for r in ids.filter("toxic = 0").collect()}


def test_token_counts_match_the_tokenizer_library():
    from tokenizers import Tokenizer, models
    pieces, byte_fallback = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    low = min(score for _, score in pieces)
    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", low) for i in range(256)), *pieces]
    library = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback))
    counter = token_counts.PieceCounter(pieces, byte_fallback)
    for text in [t for t in texts() if t] + ["  a  b ", "日本\n\n語 x", "🎉🎉 hi  ", "\n", "ééé\t\t"]:
        expected = library.encode(token_counts.SPACE + text.replace(" ", token_counts.SPACE)).ids
        assert counter.count(text)[1] == len(expected)


def test_contamination_matches_a_plain_version(spark):
    base = [t for t in texts() if t and len(t.split()) > 30]
    # The lower case of a Greek sigma depends on what follows it.
    items = [" ".join(base[3].split()[4:25]).upper(), "One", base[5], None, "...", base[3], "ΟΔΟΣ"]
    docs = frame(spark, texts() + ["x " + " ".join(base[3].split()[2:16]) + " y", "one, ONE two", "ΟΔΟΣ:Α x", "οδος"])
    found = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = collections.defaultdict(set)
    for i, item in enumerate(items):
        w = found.findall((item or "").translate(lower))
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at:at + 10])].add(str(i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts_by_id = {r.doc_id: r.text for r in docs.collect()}
    for r in decontamination.contamination_report(docs, benchmark).collect():
        w, hit, ids = found.findall((texts_by_id[r.doc_id] or "").translate(lower)), set(), set()
        for window, owners in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= owners
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (
            len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest())


def test_mix_keeps_targets_and_limits(docs):
    rows = mixing.mix_report(docs).collect()
    total = sum(r["size"] for r in rows)
    by_source = collections.defaultdict(list)
    for r, source in zip(sorted(rows), docs.orderBy("doc_id").select("source").collect()):
        by_source[source[0]].append(r)
        assert r.taken <= 2 * r["size"]
    assert sum(rs[0].target for rs in by_source.values()) == pytest.approx(1.5 * total)
    for rs in by_source.values():
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= mixing.BLOCK_WORDS
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(8)
    docs = frame(spark, ["x" * rng.randint(1, 400) for _ in range(3000)] + [None, ""])
    shards = collections.defaultdict(list)
    for r in sharding.shard_documents(docs, shards=7).collect():
        shards[r.shard].append(r)
    sizes = [sum(r["size"] for r in rs) for rs in shards.values()]
    assert sorted(shards) == list(range(7)) and max(sizes) < 1.03 * min(sizes)
    assert all(sorted(r.slot for r in rs) == list(range(len(rs))) for rs in shards.values())
    placed = sharding.place_documents(docs.withColumn("shard", F.lit("own")), shards=3)
    assert placed.columns == [*docs.columns, "shard", "shard_", "slot"] and placed.count() == 3002


def test_a_size_shared_by_many_documents_is_divided(spark):
    # A third of the bytes has one size, with other sizes close to it.
    sizes = [1000] * 2000 + [900 + i % 200 for i in range(4000)] + [1, 200_000]
    docs = frame(spark, ["x" * n for n in sizes]).withColumns({"lang": F.lit("en"), "source": F.lit("s")})
    shards = sharding.shard_documents(docs, shards=8).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()
    assert len(shards) == 8 and max(r.bytes for r in shards) < 1.03 * min(r.bytes for r in shards)


def test_few_large_documents_make_even_shards(spark):
    rng = random.Random(6)
    sizes = [int(300 * 1.012 ** rng.randrange(400)) for _ in range(600)]
    shards = sharding.shard_documents(frame(spark, ["x" * n for n in sizes]), shards=12).groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.count_distinct("slot").alias("slots")).collect()
    assert len(shards) == 12 and max(r.bytes for r in shards) < 1.01 * min(r.bytes for r in shards)
    assert all(r.rows == r.slots for r in shards) and sum(r.rows for r in shards) == 600


def test_equal_rows_are_spread_over_shards(spark):
    docs = spark.range(2000).select(F.lit(5).cast("bigint").alias("doc_id"), F.lit("same text").alias("text"), F.lit("en").alias("lang"),
                                    F.lit(None).cast("string").alias("source"))
    rows = [r["count"] for r in sharding.shard_documents(docs, shards=4).groupBy("shard").count().collect()]
    assert len(rows) == 4 and max(rows) <= 1.05 * min(rows)


def test_one_of_several_equal_rows_keeps_its_text(spark):
    long, other = "".join(map(str, range(200))), "".join(map(str, range(900, 1100)))
    rows = [(3, long), (3, long), (2 ** 60 + 1, other), (2 ** 60 + 1, long), (None, other), (None, None), (4, "short")]
    found = repeated_passages.repeat_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept = sorted((r.doc_id or 0, r.n_bytes - r.n_removed) for r in found)
    assert kept == [(0, 0), (0, 0), (3, 0), (3, len(long)), (4, 5), (2 ** 60 + 1, 0), (2 ** 60 + 1, len(other))]


def test_mix_of_documents_with_clashing_columns(docs):
    odd = docs.withColumns({"pieces": F.lit(1), "taken_size": F.lit("x"), "key": F.lit(2), "copies": F.lit(3)})
    assert mixing.mixed_documents(odd).select(docs.columns).count() == mixing.mixed_documents(docs).count()


def test_empty_tables_and_clashing_columns(spark, docs):
    empty = docs.limit(0)
    benchmark = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int")
    odd = docs.withColumns({"size": F.lit(1), "fingerprint": F.lit("x"), "spans": F.lit(2), "shards": F.lit(3), "words": F.lit(4)})
    for run in (personal_data.personal_data_report, quality.quality_rules, repeated_passages.repeat_report,
                simhash.near_duplicate_report, ngram_model.language_report, mixing.mix_report, sharding.shard_report,
                lambda d: decontamination.contamination_report(d, benchmark), lambda d: toxicity.toxicity_report(d, labels)):
        assert run(empty).count() == 0
        assert run(odd).count() == docs.count()
