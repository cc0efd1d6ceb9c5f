"""Jobs over whole tables: folds, thresholds, columns and the chain of stages.  All texts are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from contractlens.llm import decontamination, jobs, language, prefix_trie, ranked_search
from contractlens.llm.samples import labelled_sample
from tests.llm.test_text_operators import frame, words
from tests.test_maintenance import fresh

GOOD, BAD = "the report describes measured results of the river study".split(), "buy now click win free prize offer".split()


@pytest.fixture(scope="module")
def folder(spark):
    """Documents with labels that their words tell, copies, near copies and benchmark passages."""
    texts, quality = {}, {}
    for i in range(240):
        kind = GOOD if i % 2 else BAD
        texts[i] = " ".join([kind[(i * 7 + k * k) % len(kind)] + (str(i) if k % 9 == 0 else "") for k in range(60)])
        quality[i] = i % 2
    item = " ".join(words(3, 25))
    texts[241] = texts[240] = f"{' '.join(GOOD * 8)} alone"
    texts[242] = texts[240] + " changed"
    texts[243] = f"{' '.join(GOOD)} {item} {' '.join(GOOD)}"
    root = fresh("corpus")
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, q, 1 - q) for i, q in quality.items()], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_scores_and_folds(spark, folder):
    for job, folds, held in ((jobs.run_quality, 4, 2), (jobs.run_toxicity, 3, 1)):
        found = job(spark, folder)
        assert found.columns == ["doc_id", "held_out", "score", "predicted"]
        for r in found.collect():
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    quality = {r.doc_id: r.score for r in jobs.run_quality(spark, folder).where("held_out AND doc_id < 240").collect()}
    assert sum((score >= 0.5) == (i % 2 == 1) for i, score in quality.items()) >= 0.9 * len(quality)


def test_shards_and_near_duplicate_columns(spark, folder):
    shards = jobs.run_sharding(spark, folder).collect()
    assert {r.law for r in shards} == {"rows"} and {r.grown_shard for r in shards} == {None}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(r.size == len(texts[r.doc_id].encode()) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in shards)
    found = {r.doc_id: (r.component_id, r.kept) for r in jobs.run_minhash(spark, folder).collect()}
    assert found[240] == (240, True) and found[241] == found[242] == (240, False)


def test_stages_as_a_chain(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    left = {r.doc_id for r in packed.collect()}
    assert left & {240, 241, 242, 243} == {240}
    assert len([i for i in left if i % 2]) > 100 > 10 > len([i for i in left if i < 240 and i % 2 == 0])


def test_sample_takes_the_same_rows_within_its_bounds(spark):
    docs = frame(spark, [(i, "x" * 10) for i in range(100)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, label int")
    assert sorted(labelled_sample(docs, labels, "label", 7)["label"].to_pylist()) == [0] * 7 + [1] * 7
    assert labelled_sample(docs, labels, "label", 7, most_bytes=25).num_rows == 6
    assert labelled_sample(docs, labels.limit(0), "label", 7).num_rows == 0


def test_numbers_are_not_letters(spark):
    sample = labelled_sample(frame(spark, [(1, "one two three " * 3)]), spark.createDataFrame([(1, "en")], "doc_id long, lang string"), "lang", 5)
    assert language.Model(sample).predict(["10² ½ ①", "_ 7", "two"])[0] == ["und", "und", "en"]


def test_short_items_may_be_edited(spark):
    item = "which river flows past the old mill"  # 7 words, one of which may differ
    docs = frame(spark, [(1, "ask which river flows past the new mill today"), (2, "which river runs past a new mill")])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(1, 1, 1)]


def _ranking(docs, items, k):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    held = [(i, Counter(terms(text))) for i, text in docs]
    total, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df, out = Counter(t for _, c in held for t in c), []
    for item, text in items:
        scores = []
        for i, c in held:
            spread = 50 + 50 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * spread))
                        for t in set(terms(text)) if t in c)
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "POSTINGS", 300)
    texts = [(i, " ".join(words(i, 5 + i % 40, 60)).upper()) for i in range(120)] + [(200, None), (201, ""), (202, "été-w1 ÉTÉ_w2"), (203, "w1 " * 3000)]
    texts += [(300 + i, texts[7][1]) for i in range(9)]  # ties
    items = [(1, "w1 w2 w3 W3"), (2, "été"), (3, None), (4, "..."), (5, " ".join(words(7, 30, 60))), (6, "unknown")]
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = ranked_search.best_documents(frame(spark, texts).repartition(3), benchmark, 10)
    assert sorted(map(tuple, found.collect())) == _ranking(texts, items, 10)
    assert ranked_search.best_documents(frame(spark, []), benchmark).count() == 0
    assert ranked_search.best_documents(frame(spark, texts), benchmark.limit(0)).count() == 0


def _trie(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest())
                   for n, m in members.items()), key=str)


def test_prefix_trie_equals_brute_force(spark):
    said = [("user", "hello"), ("assistant", "hi there"), ("user", ""), ("", "é"), ("user", "bye")]
    conversations = {i: [said[(i // 3 ** k) % 3] for k in range(i % 6)] for i in range(150)}
    conversations |= {500 + i: [said[k % 5] for k in range(300 - i)] for i in range(3)}  # a deep chain
    conversations |= {900 + i: said for i in range(60)}  # copies
    rows = [(c, t if t else None, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x")], "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, ids).collect()), key=str) == _trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
