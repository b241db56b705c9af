"""Top-k search, near-duplicate groups, components and benchmark overlaps against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from priorline.llm import decontamination, jaccard, topk
from priorline.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def test_top_k_equals_brute_force_with_ties_and_repeated_ids(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(300)]
    rows += [(i, [1, 1, 1, 1, 1]) for i in range(300, 420)] + [(7, [3, 3, 3, 3, 3]), (None, [1] * 5), (500, None), (501, [9, 9])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    got = topk.exact_top_k(frame, frame.where("id % 10 = 0 OR id = 7"), k=6, tile_rows=50, query_rows=9, fan_in=2).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], []).append((r["rank"], r["item_id"], r["score"]))
    usable = [(i, v) for i, v in rows if i is not None and v is not None]
    for q in {i for i, _ in usable if i % 10 == 0 or i == 7}:
        best = {}
        for _, a in (x for x in usable if x[0] == q):
            for i, b in usable:
                if i != q and len(a) == len(b):
                    best[i] = max(best.get(i, -(10**9)), sum(x * y for x, y in zip(a, b)))
        want = [(n + 1, i, s) for n, (s, i) in enumerate(sorted((-s, i) for i, s in best.items())[:6])]
        assert sorted(found.get(q, [])) == [(n, i, -s) for n, i, s in want]


def test_large_products_stay_exact():
    a = np.array([[2**28, 3]]), np.array([[2**29, 5], [2**29, 4]])
    assert topk._product(*a).tolist() == [[2**57 + 15, 2**57 + 12]]


def test_scaling_rejects_vectors_with_missing_or_infinite_parts(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    frame = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in frame.select(topk.finite_scaled("v", 1024)).collect()] == [[512, -2], None, None, None, None, []]


def test_components_of_random_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    least = {x: x for link in links for x in link}
    for _ in range(500):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert got == {x: c for x, c in least.items() if x != c}


def _texts(rng):
    """Made-up texts: families of copies with a few changed words, and texts of their own."""
    texts = []
    for _ in range(6):
        base = rng.choices(WORDS, k=rng.choice([12, 60, 150]))
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(WORDS, k=40)) for _ in range(20)]
    return texts + [None, "", "...", "w1 w2", "W1, w2!", "w3", texts[0].upper(), texts[0], "x " * 3000]


def _grams(text):
    words = re.findall(r"\w+", (text or "").lower())
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


@pytest.mark.parametrize("block", [512, 4])
def test_similarity_groups_equal_brute_force(spark, block):
    texts = _texts(random.Random(11))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS class_id", "2 AS bands")
    got = {r["doc_id"]: r for r in jaccard.similarity_groups(frame, block=block).collect()}
    sets = [_grams(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
    least, count = list(range(len(texts))), [0] * len(texts)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert [got[i]["class_id"] for i in range(len(texts))] == least
    assert [got[i]["n_links"] for i in range(len(texts))] == count


def test_groups_of_repeated_rows_and_missing_ids(spark):
    rng = random.Random(4)
    a, b, c, d = (" ".join(rng.choices(WORDS, k=60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a + " tail"), (2, a + " tail"), (None, b), (None, b), (None, c), (3, d), (3, b + " tail"), (5, None), (5, None), (None, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_hash", F.lit("extra"))
    got = Counter((r["doc_id"], r["class_id"], r["n_links"]) for r in jaccard.similarity_groups(frame).collect())
    assert got == Counter([(1, 1, 3)] * 2 + [(2, 1, 3)] * 2 + [(None, 3, 2)] * 2 + [(None, None, 0)] * 2 + [(3, 3, 0), (3, 3, 2)] + [(5, 5, 0)] * 2)
    kept = jaccard.one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(1, a), (None, c), (3, d), (3, b + " tail"), (5, None), (5, None), (None, "")]
    )


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = jaccard.choose_bands(threshold, 0.999)
        assert 1 - (1 - threshold**rows) ** bands >= 0.999 and bands * rows <= 256


def test_similarity_groups_of_an_empty_table(spark):
    assert jaccard.similarity_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def every_alignment(docs, tests):
    """Pairs of ids found by laying every item over every text at every place."""
    found = set()
    texts = [(r["doc_id"], re.findall(r"[^\W_]+", (r["text"] or "").lower())) for r in docs.collect()]
    items = [(r["item_id"], re.findall(r"[^\W_]+", (r["text"] or "").lower())) for r in tests.collect()]
    for (doc_id, text), (item_id, item) in ((d, i) for d in texts for i in items if i[1]):
        window = min(len(item), 20)
        needed = len(item) if len(item) < 7 else -(-4 * window // 5)
        for start in range(1 - len(item), len(text)):
            same = [0 <= start + i < len(text) and text[start + i] == word for i, word in enumerate(item)]
            if any(sum(same[i:i + window]) >= needed for i in range(len(item) - window + 1)):
                found.add((doc_id, item_id))
    return found


def test_overlaps_find_every_pattern_of_replaced_words(spark):
    rng = random.Random(5)
    items = [[f"i{n}x{k}" for k in range(n)] for n in (*range(1, 26), 40)]
    docs = []
    for item in items * 12:
        text = list(item)
        # Around the allowed number of replaced words, at any places.
        for place in rng.sample(range(len(item)), min(len(item), len(item) // 5 + rng.randint(-1, 1)) if len(item) > 5 else rng.randint(0, 1)):
            text[place] = "other"
        docs.append((len(docs), " ".join(rng.choices(WORDS, k=rng.randint(0, 4)) + text + rng.choices(WORDS, k=rng.randint(0, 4)))))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame([(len(item), " ".join(item)) for item in items], "item_id long, text string")
    want = every_alignment(docs, tests)
    assert 100 < len(want) < docs.count()
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_overlaps(docs, tests).collect()} == want


def test_overlaps_survive_replaced_words_and_leave_other_texts(spark):
    rng = random.Random(2)
    items = [rng.choices(WORDS, k=n) for n in (16, 30, 55)]

    def noise(n):
        return rng.choices(WORDS, k=n)

    changed = list(items[1])
    changed[4] = changed[14] = changed[24] = "other"
    docs = [
        (1, " ".join(noise(50) + items[0] + noise(9))),
        (2, " ".join(changed)),
        (3, (", ".join(noise(5) + items[2][20:50])).upper()),
        (4, " ".join(noise(300))),
        (5, " ".join(noise(20) + items[1][:8] + noise(20))),
        (6, None), (7, ""), (8, "w1"), (None, " ".join(items[0])),
        (9, " ".join(items[0] + noise(3) + items[2])),
    ]
    benchmark = [(10, " ".join(items[0])), (11, " ".join(items[1])), (12, " ".join(items[2])), (13, None), (14, "w1 w2"), (None, "w3")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS item_id", "0 AS words")
    tests = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["first_word"] for r in decontamination.benchmark_overlaps(docs, tests).collect()}
    planted = {(1, 10): 50, (2, 11): 0, (3, 12): -15, (9, 10): 0, (9, 12): 19, (None, 10): 0}
    assert {pair: place for pair, place in got.items() if pair[1] in (10, 11, 12)} == planted
    assert got.keys() == every_alignment(docs, tests)
    assert decontamination.benchmark_overlaps(docs, tests.limit(0)).count() == 0
    assert decontamination.benchmark_overlaps(docs.limit(0), tests).count() == 0


def test_leaking_documents_go_whatever_their_id(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = [(None, f"a {passage} b"), (None, "clean words"), (7, f"c {passage}"), (7, "other clean words"), (8, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'web' AS source", "1L AS n_chars")
    rows = corpus_pipeline.drop_benchmark_leaks(spark, frame, str(tmp_path)).collect()
    assert {(r["doc_id"], r["text"]) for r in rows} == {(None, "clean words"), (7, "other clean words"), (8, None)}
