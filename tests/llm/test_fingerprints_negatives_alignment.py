"""SimHash groups, hard negatives and tokenizer alignment against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from priorline.llm import alignment, jobs, negatives, simhash
from priorline.llm.byte_bpe import SPLIT_PATTERN, encoding

ODD_TEXTS = [
    None, "", " ", " ", "a", "A b", "a B", "it's  they'll\n\n x", "naïve café 漢字、かな 12345 ...", "a" * 5000, "one two\tthree\x0bFOUR",
    "ONE TWO three four", "🙂🙃 👩‍👩‍👧", "word " * 20000, "<|endoftext|> </s> [INST]", "ﬁne ① ２", "  two  spaces  ", "é ́x", "\x1c\x85",
]


def _fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _least(n, links):
    least = list(range(n))
    for _ in range(n):
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_fingerprint_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [*ODD_TEXTS, base[0], " ".join(base), " ".join(base)]
    for _ in range(150):  # made-up near copies
        copy = list(base)
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    prints = [_fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    least = _least(len(texts), links)
    assert len(set(least)) > 10 and Counter(least).most_common(1)[0][1] > 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS component")
    for size in (16_384, 20):
        got = {r["doc_id"]: r for r in simhash.fingerprint_groups(docs, shard_size=size).collect()}
        assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
        assert [got[i]["component_id"] for i in range(len(texts))] == least
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0
    same = spark.createDataFrame([(4, "x y"), (4, "x y"), (None, "x y"), (None, "other words")], "doc_id long, text string")
    assert Counter((r["doc_id"], r["component_id"]) for r in simhash.fingerprint_groups(same).collect()) == Counter(
        [(4, 4), (4, 4), (None, 4), (None, None)]
    )


def test_vantage_point_trees_lose_no_pair():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**64, 3000, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 3000), np.uint64)
    points = np.unique(np.r_[points, points ^ flips[0], points ^ flips[0] ^ flips[1], np.arange(700, dtype=np.uint64)])
    a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2, 1))
    want = simhash._smallest_linked(len(points), a, b)
    tree = simhash.build_tree(points[::3], 50, 2)
    x, y = [], []
    for _, at in simhash.shards_of(tree, points, 2):
        assert len(at) < len(points) / 2
        left, right = simhash.links_within(points[at], 2)
        x.append(np.searchsorted(points, left))
        y.append(np.searchsorted(points, right))
    assert (simhash._smallest_linked(len(points), np.concatenate(x), np.concatenate(y)) == want).all()


def _negatives(items, anchors, k=5, m=3):
    out = []
    for anchor, label, vector in anchors:
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in items if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [(i, -s) for s, i, other in scored if other != label and -50 * score <= -100 * s <= -95 * score]
            out += [(anchor, positive, n + 1, i, -score, s) for n, (i, s) in enumerate(fits[:m])]
    return sorted(out)


@pytest.mark.parametrize("tile_rows", [8192, 40])
def test_hard_negatives_equal_brute_force(spark, tile_rows):
    rng = np.random.default_rng(8)
    items = [(i, int(rng.integers(0, 4)), rng.integers(-6, 9, 6).tolist()) for i in range(600)]
    items += [(i, i % 4, [4, 4, 4, 4, 4, 4]) for i in range(600, 900)]  # many ties
    items += [(900, 1, [2, 2]), (901, 1, [3, 1]), (902, 2, [2, 1])]
    odd = [(None, 1, [9] * 6), (903, None, [9] * 6), (904, 2, None)]
    frame = spark.createDataFrame(items + odd, "id long, label int, vector array<long>").selectExpr("*", "'x' AS anchor", "0 AS tile")
    anchors = [x for x in items if x[0] % 20 == 0]
    chosen = frame.where("id % 20 = 0")
    got = negatives.hard_negatives(frame, chosen.union(chosen), tile_rows=tile_rows, block_rows=7)
    want = _negatives(items, anchors)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want
    assert negatives.hard_negatives(frame.limit(0), frame.limit(0)).columns == got.columns
    assert negatives.hard_negatives(frame, frame.limit(0)).count() == 0


def _aligned(text, codec, pieces):
    a = codec.encode_ordinary(" " + text)
    b = pieces.encode(text)
    plain = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, b)]
    if not text or b"".join(plain) != (" " + text).encode():
        return None
    sides = [[codec.decode_single_token_bytes(i) for i in a], plain]
    ends = []
    for side in sides:
        at, found = 0, []
        for token in side:
            at += len(token)
            found.append(at)
        ends.append(found)
    groups = []
    for end in sorted(set(ends[0]) & set(ends[1])):
        start = groups[-1][0] if groups else 0
        groups.append((end, [i for i, e in zip(a, ends[0]) if start < e <= end], [i for i, e in zip(b, ends[1]) if start < e <= end]))
    return a, b, [(x, y) for _, x, y in groups]


def test_alignment_equals_brute_force(spark, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    with open(files[0], "rb") as f:
        codec = encoding(f.read(), SPLIT_PATTERN)
    pieces = SentencePieceProcessor(model_file=files[1])
    short = [t for t in ODD_TEXTS if len(t or "") < 3000]
    texts = [*short, "Unbelievable tokenization of antidisestablishmentarianism", "Tokenization of words", *["a B"] * 40, "x=1;" * 300]
    each = [_aligned(t or "", codec, pieces) for t in texts]
    count = Counter()
    for found in each:
        if found:
            count.update({(x, y) for xs, ys in found[2] for x in xs for y in ys})
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS copies", "2 AS a")
    monkeypatch.setattr(alignment, "MAX_COPIES", 10)
    rows = {r["doc_id"]: r for r in alignment.align_documents(docs, *files).collect()}
    assert len(rows) == len(texts)
    for i, found in enumerate(each):
        got = rows[i]
        if not found:
            assert [got[c] for c in alignment.MEASURES] == [0] * 6 and got["groups_sha256"] == ""
            continue
        a, b, groups = found
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        assert [got[c] for c in alignment.MEASURES] == [
            len(a), len(b), len(groups), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links)
        ]
        assert got["groups_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert alignment.align_documents(docs.limit(0), *files).count() == 0


def test_links_of_large_groups_are_counted_in_parts(monkeypatch):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 50, 400), rng.integers(0, 50, 300)
    groups = np.sort(rng.integers(0, 5, 400)), np.sort(rng.integers(0, 5, 300))
    whole = alignment.link_counts(a, b, *groups, 5)
    monkeypatch.setattr(alignment, "PART", 100)
    parts = alignment.link_counts(a, b, *groups, 5)
    want = Counter((int(x) << 32) + int(y) for x, i in zip(a, groups[0]) for y, j in zip(b, groups[1]) if i == j)
    for pairs, times in (whole, parts):
        assert dict(zip(pairs.tolist(), times.tolist())) == want


def test_registered_fingerprints_are_hexadecimal(spark, tmp_path):
    rows = [(1, "some words here"), (2, None), (3, "Some  words here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.fingerprint_components(spark, str(tmp_path)).collect()}
    assert got == {i: (f"{_fingerprint(t):016x}", min(i, 1) if t else i) for i, t in rows}
