"""Small tables with odd rows, compared with brute-force versions.  All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from contractlens.llm import (decontamination, exact_dedup, language, language_model, packing, quality, set_join,
                              sharding, substring_dedup, toxicity)
from contractlens.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, shard string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(seed, n, kinds=500):
    pick = random.Random(seed)
    return [f"w{pick.randrange(kinds)}" for _ in range(n)]


PASSAGE = " ".join(words(1, 60))
TEXTS = [
    (0, " ".join(words(2, 80))), (1, " ".join(words(2, 80))), (2, " ".join([*words(2, 79), "changed"])),
    (3, f"{' '.join(words(3, 30))} {PASSAGE}\n{' '.join(words(4, 30))}"), (4, f"Before it: {PASSAGE}"),
    (5, ""), (6, None), (7, "one"), (8, "one"), (9, "ÀÉ two\tthree"), (10, "a " * 200), (11, " ".join(words(5, 9000))),
]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", "x", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, TEXTS)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows without an id, and rows that repeat an id with the same or another text."""
    return frame(spark, [*TEXTS, (None, PASSAGE), (None, None), (3, "another text"), (4, f"Before it: {PASSAGE}")])


def test_exact_copies(docs, odd):
    rows = {r.doc_id: r for r in exact_dedup.mark_copies(docs, "largest").collect()}
    for i, text in TEXTS:
        same = [j for j, other in TEXTS if (other or "") == (text or "")]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({r.text or "" for r in odd.collect()})


def test_repeated_passages(docs, odd):
    seen, expected = set(), {}
    for i, text in TEXTS:
        own = (text or "").split()
        cut = [False] * len(own)
        for at in range(len(own) - 19):
            if (window := tuple(own[at: at + 20])) in seen:
                cut[at: at + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(own), sum(cut), " ".join(w for w, c in zip(own, cut) if not c))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == expected
    assert substring_dedup.remove_repeats(odd).count() == odd.count()


@pytest.mark.parametrize("shingle, least", [(3, 90), (5, 80)])
def test_near_duplicates(spark, shingle, least):
    base = words(7, 120)
    rows = list(TEXTS)
    for k in range(12):  # a chain of copies, each with more words changed
        rows.append((100 + k, " ".join([*base[: 120 - 2 * k], *words(50 + k, 2 * k)])))
    sets = {}
    for i, text in rows:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[j: j + shingle]) for j in range(max(1, len(own) - shingle + 1))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= least * len(a | b):
                    root[i] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in set_join.near_duplicates(frame(spark, rows), shingle, least).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40)], "node long, other long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_shards_are_even_and_keep_copies(spark, odd):
    rows = frame(spark, [(i, f"text {i // 3 if i < 60 else i}") for i in range(240)])
    found = sharding.shard_documents(rows, shards=8).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(30)) for s in slots.values()) and len(slots) == 8
    together = [len({r.shard for r in found if r.doc_id // 3 == g}) for g in range(20)]
    assert sum(n == 1 for n in together) >= 15
    assert sharding.shard_documents(odd, shards=3).count() == odd.count()


def test_small_groups_stay_whole_beside_a_large_one(spark):
    """A text that a third of the rows hold leaves room for all pairs of copies."""
    rows = frame(spark, [(i, "common" if i % 3 == 0 else f"text {i // 6 if i < 1200 else i}") for i in range(2400)])
    found = {r.doc_id: r.shard for r in sharding.shard_documents(rows, shards=8).collect()}
    assert sorted(list(found.values()).count(s) for s in range(8)) == [300] * 8
    split = [g for g in range(200) if len({found[i] for i in range(6 * g, 6 * g + 6) if i % 3}) > 1]
    assert not split
    large = [sum(found[i] == s for i in range(0, 2400, 3)) for s in range(8)]
    assert max(large) < 200


def test_packing_round_trip(docs, odd):
    whole = Tokenizer.from_file(VOCABULARY)
    found = packing.pack(packing.token_pieces(docs, VOCABULARY, 512), 512).collect()
    pieces = {(r.doc_id, r.piece): r for r in found}
    for i, text in TEXTS:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k, at in enumerate(range(0, len(ids), 512)):
            r = pieces.pop((i, k))
            assert (r.start, r.length, r.ids_crc32) == (at, len(ids[at: at + 512]), zlib.crc32(ids[at: at + 512].tobytes()))
    assert not pieces
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert packing.token_pieces(odd, VOCABULARY, 1 << 20).count() == odd.count()


def test_letters_that_part_from_their_marks():
    """Lower case and normal form can turn one letter into a letter and a mark."""
    with open(VOCABULARY, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    # Texts made up for the test.
    texts = ["\u0130! x\u0130, I.", "\u0958! \u0958\u0915", None, "It's a<|endoftext|>b 12,5\t\u00a0end.", ""]
    whole = Tokenizer.from_file(VOCABULARY)
    for _ in range(2):  # the second time from memory
        ids, bounds = words.encode(pa.array(texts))
        found = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
        assert found == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_binds(rule):
    lengths = np.random.default_rng(0).integers(1, 60, 500)
    bins, _ = packing.best_fit(lengths, 100, 4, 4000, rule)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 4000


def test_leaks_with_edits(spark, docs, odd):
    item = PASSAGE.split()[10:40]
    edited = [*item[:7], "new", *item[8:20], *item[21:]]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited)), (3, " ".join(words(99, 30))), (4, None)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(i, 1, 0) for i in (3, 4)} | {(i, 2, 2) for i in (3, 4)}
    left = decontamination.drop_leaks(odd, items)
    assert left.columns == odd.columns and left.count() == odd.count() - 4


def test_edit_distance():
    pick = random.Random(5)
    for _ in range(200):
        a, b = ([pick.randrange(4) for _ in range(pick.randrange(1, 9))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.distance(np.array(a), np.array(b)) == min(row)


@pytest.mark.parametrize("module, mark", [(quality, "||| "), (toxicity, "nasty ")])
def test_classifiers_learn(docs, odd, module, mark):
    def table(seeds):
        rows = [(" ".join(words(s, 40)) + (" " + mark * 5 if s % 2 else ""), s % 2) for s in seeds]
        return pa.table({"text": [t for t, _ in rows], "label": [n for _, n in rows]})

    model = module.train(table(range(200)))
    test = table(range(1000, 1100))
    right = (model.score(test["text"].combine_chunks()) > 0.5) == test["label"].to_numpy()
    assert right.mean() > 0.95
    scores = [r.s for r in odd.select(module.score(model).alias("s")).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
    assert module.train(table([1, 3])).score(pa.array(["x", None])).tolist() == [0.5, 0.5]


def test_toxicity_learns_pairs_of_terms():
    """Each marked word is in half of both kinds of documents: only the pair tells them apart."""
    def table(seeds):
        rows = [(" ".join([*words(s, 5), ("darling", "idiot")[s % 2], ("weather", "people")[s // 2 % 2]]),
                 int(s % 2 == s // 2 % 2)) for s in seeds]
        return pa.table({"text": [t for t, _ in rows], "label": [n for _, n in rows]})

    test = table(range(1000, 1200))
    scores = toxicity.train(table(range(400))).score(test["text"].combine_chunks())
    assert ((scores > 0.5) == test["label"].to_numpy()).mean() > 0.95


def test_language_falls_back_to_ngrams(spark):
    sample = pa.table({"text": ["the thing with that thought"] * 9 + ["der schnee macht schöne sachen"] * 9,
                       "label": ["en"] * 9 + ["de"] * 9})
    rows = frame(spark, [(0, "Thinking"), (1, "schneemacht"), (2, "12 !"), (3, None), (4, "the the")])
    found = [r.f.lang_pred for r in rows.orderBy("doc_id").select(language.identify(language.Model(sample)).alias("f")).collect()]
    assert found == ["en", "de", "und", "und", "en"]
    assert language.Model(sample.slice(0, 0)).predict(["a"]) == (["und"], [0.0])


def test_language_model_sums_to_one_and_counts(docs, odd):
    rows = language_model.score_texts(docs, docs.where("doc_id < 11")).collect()
    train = [w for i, t in TEXTS if i < 11 for w in [*(t or "").lower().split(), None]]
    for r in rows:
        own = [*(dict(TEXTS)[r.doc_id] or "").lower().split(), None]
        base = sum(np.log10((train.count(w) + 0.5) / (len(train) + 0.5 * (len(set(train)) + 1))) for w in own[:300])
        assert (r.n_tokens, r.train_tokens) == (len(own), len(train))
        if len(own) <= 300:
            assert r.base_score == pytest.approx(base)
    model = language_model.Model(np.arange(50), np.arange(50) + 1, 1275, 50)
    shares = np.exp(model.class_bias)
    assert shares.sum() == pytest.approx(1, abs=1e-4)
    assert language_model.score_texts(odd, odd).count() == odd.count()


def test_language_model_learns_contexts_of_less_frequent_words(spark):
    """Pairs of words far down the frequency list: the first tells the second."""
    common = " ".join(f"c{i} c{i}" for i in range(1100))
    pairs = " ".join(f"a{i} b{i}" for i in range(40))
    rows = frame(spark, [(i, pairs if i % 2 else f"{common} {common}") for i in range(60)])
    scores = language_model.score_texts(rows, rows).where("doc_id % 2 = 1").collect()
    assert all(r.score > r.base_score + 150 for r in scores)


def test_language_model_tree_sums_to_one():
    model = language_model.Model(np.arange(3000), np.arange(3000) + 1, 4_600_000, 3500)
    random = np.random.default_rng(0)
    for table in model.tables:
        table[:] = random.normal(size=table.shape)
    contexts = [np.full(3001, 7, np.uint64), np.full(3001, 11, np.uint64)]
    rank, leaf = np.append(model.rank, 1024), np.append(model.leaf, model.rare_leaf)
    logs = np.zeros(3001)
    for rows, _, shares, target in model.layers(contexts, rank, leaf):
        logs[rows] += np.log(shares[target, np.arange(len(rows))])
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-3)


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (exact_dedup.mark_copies(none), exact_dedup.drop_copies(none), substring_dedup.remove_repeats(none),
                   set_join.near_duplicates(none), sharding.shard_documents(none, 4),
                   packing.pack(packing.token_pieces(none, VOCABULARY)), language_model.score_texts(none, none)):
        assert result.count() == 0
