"""Duplicate operators against brute force on small rows with odd ones among them."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cabtrail.llm import components as linking
from cabtrail.llm import exact_dedup, ngram_join, substring_dedup
from cabtrail.llm.components import components

SCHEMA = "doc_id long, text string, id string, block int, n string"


def _texts() -> dict[int, str | None]:
    """Texts made up for these tests: copies, near copies, a shared passage, odd ones."""
    rng = random.Random(4)

    def word():
        return "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))

    passage = [word() for _ in range(50)]
    first = [word() for _ in range(120)]
    rows = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "One", 6: "four words are here", 7: "x" * 70_000, 8: "x" * 70_000}
    for i in range(10, 40):
        own = list(first)
        for _ in range(rng.randint(0, 6)):
            own[rng.randrange(len(own))] = word()
        rows[i] = " ".join(own)
    for i in range(40, 60):
        rows[i] = " ".join([word() for _ in range(rng.randint(1, 90))] + passage + [word() for _ in range(rng.randint(0, 9))])
    for i in range(60, 70):
        rows[i] = rows[i - 25]
    rows[70] = " ".join(passage + passage)
    # One passage with endings of its own: the longest text is below 75 % with both others.
    shared = [word() for _ in range(104)]
    for i, more in ((71, 5), (72, 10), (73, 33)):
        rows[i] = " ".join(shared + [f"{i}x{k}" for k in range(more)])
    return rows


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "clash", 7, None) for i, t in texts.items()], SCHEMA).repartition(3)


def _words(text):
    return (text or "").encode().split()


def test_near_duplicates_have_the_components_of_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = _words((t or "").encode().lower().decode())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(component) - 20  # the texts do have groups


def test_large_groups_are_compared_in_pieces(docs, monkeypatch):
    whole = sorted(ngram_join.near_duplicates(docs).collect())
    monkeypatch.setattr(ngram_join, "GROUP_SETS", 7)
    assert sorted(ngram_join.near_duplicates(docs).collect()) == whole


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    got = {r.doc_id: r[1:] for r in exact_dedup.exact_duplicates(docs).collect()}
    for t, ids in groups.items():
        for i in ids:
            assert got[i] == (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
    assert len(got) == len(texts)


@pytest.mark.parametrize("window", [1, 35])
def test_repeated_runs_are_removed(docs, texts, window):
    words = {i: _words(t) for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    got = {r.doc_id: r[1:] for r in substring_dedup.remove_repeats(docs, window).collect()}
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(k, k + window)}
        assert got[i] == (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None, "a b", "", 1, ""), (None, "a b", "", 1, ""), (5, "a b", "", 1, ""), (5, "a b", "", 1, "")], SCHEMA)
    for operator in (ngram_join.near_duplicates, exact_dedup.exact_duplicates, substring_dedup.remove_repeats):
        assert operator(empty).collect() == []
        assert sorted(str(r[0]) for r in operator(odd).collect()) == ["5", "5", "None", "None"]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 7), (9, 9)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: 100 for i in range(101, 141)} | {7: 3}


def test_steps_start_from_stored_links(spark, monkeypatch):
    """What the links come from must not be part of each step's plan, many times over."""
    step, plans = linking._neighbour_minimum, []

    def recorded(links, larger):
        if larger:
            plans.append(links._jdf.queryExecution().optimizedPlan().toString())
        return step(links, larger)

    monkeypatch.setattr(linking, "_neighbour_minimum", recorded)
    pairs = spark.range(40).repartition(3).selectExpr("id % 7 AS a", "id % 3 AS b")
    assert {r.component for r in components(pairs).collect()} == {0}
    assert plans and all(p.startswith("Relation") and p.count("\n") <= 1 for p in plans)
