"""Near-duplicate classes on small tables against a brute-force version.  All texts are made up for the tests."""

import pytest

from contractlens.llm import minhash, near_links, set_join
from tests.llm.test_text_operators import TEXTS, frame, words

METHODS = [set_join, minhash]


def brute_force(rows, shingle, least):
    sets = []
    for _, text in rows:
        own = (text or "").lower().split()
        sets.append({tuple(own[j: j + shingle]) for j in range(max(1, len(own) - shingle + 1))} if own else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= least * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return sorted(((rows[i][0], len(sets[i]), ids[root[i]]) for i in range(len(rows))), key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("method, shingle, least", [(set_join, 5, 80), (minhash, 4, 80)])
def test_classes_equal_brute_force(spark, method, shingle, least):
    base = words(7, 120)
    rows = list(TEXTS)
    for k in range(12):  # a chain of copies, each with more words changed
        rows.append((100 + k, " ".join([*base[: 120 - 2 * k], *words(50 + k, 2 * k)])))
    assert found(method.near_duplicates(frame(spark, rows), shingle, least)) == brute_force(rows, shingle, least)


@pytest.mark.parametrize("method", METHODS)
def test_repeated_and_missing_ids(spark, method):
    """A set is compared by its own text, whatever else its id stands for."""
    base = words(8, 90)
    near = " ".join([*base[:89], "changed"])
    rows = [(1, " ".join(base)), (1, " ".join(words(9, 90))), (1, " ".join(base)), (2, near), (None, " ".join(words(10, 90))),
            (None, " ".join([*words(10, 89), "changed"])), (3, " ".join(words(11, 90))), (3, None)]
    assert found(method.near_duplicates(frame(spark, rows), 5, 80)) == brute_force(rows, 5, 80)
    kept = method.drop_near_duplicates(frame(spark, rows))
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 1, 1, None, None, 3, 3], key=str)


@pytest.mark.parametrize("method", METHODS)
def test_no_documents(spark, method):
    assert method.near_duplicates(frame(spark, []), 5, 80).count() == 0


def test_a_common_phrase_brings_no_strangers_together(spark, monkeypatch):
    phrase = " ".join(words(1, 30))
    rows = [(i, f"{' '.join(words(100 + i, 150, 10**6))} {phrase}") for i in range(200)]
    rows.append((200, rows[0][1] + " more"))
    compared = []
    linked = near_links._linked
    monkeypatch.setattr(near_links, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    classes = set_join.near_duplicates(frame(spark, rows)).collect()
    assert [r.doc_id for r in classes if r.component_id != r.doc_id] == [200]
    assert sum(compared) <= 2
