"""Encoding, token files, chat formatting, toxicity, languages and licences."""

from __future__ import annotations

import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from priorline.llm import byte_bpe, chat, language, licenses, sharding, token_files, toxicity

ODD_TEXTS = [
    None, "", " ", "a", "it's  they'll\n\n x", "naïve café 漢字、かな 12345 ...", "a" * 9000, " " * 5000 + "b", "ab \n" * 3000,
    " wide space \x1c sep\u0085", "🙂🙃 👩‍👩‍👧", "word " * 20000, "x\r\n\ty  .", "<|endoftext|> [INST]", "Σίσυφος ΣΑΣ ς", "é ́x",
]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_tree_encoding_equals_encoding_at_once(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        codec = byte_bpe.encoding(f.read(), byte_bpe.SPLIT_PATTERN)
    rng = random.Random(1)
    signs = ["a", "é", " ", "  ", "\n", "'s", "'", "1", ".", "漢", "\t", "\x1c", "B", " ", "́"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(2000)]
    for text in texts:
        for size in (1, 7, 2048) if len(text) < 100 else (64, 2048):
            ids = byte_bpe.encode_text(text, codec.encode_ordinary, size)
            assert ids == codec.encode_ordinary(text)
            assert byte_bpe.decode_ids(np.array(ids, "<u4"), codec.decode_bytes, 5) == text.encode()


def test_documents_encode_to_packed_ids(spark, tokenizers):
    codec = byte_bpe.ByteBpe(spark, os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, token_ids string")
    rows = byte_bpe.encode_documents(docs, codec).withColumn("decoded", codec.decode("token_ids")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert bytes(r["decoded"]).decode() == (r["text"] or "") and r["n_tokens"] * 4 == len(r["token_ids"])


def test_token_files_round_trip(spark, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    docs = [(i * 3, t) for i, t in enumerate(ODD_TEXTS)]
    random.Random(4).shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    manifest = token_files.write_token_files(frame, path, str(tmp_path / "files"), files=4)
    rows = token_files.read_token_files(manifest, str(tmp_path / "files")).collect()
    got = {r["doc_id"]: (r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()) for r in rows}
    start = 0
    for doc_id, text in sorted(docs):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert got[doc_id] == (start, ids)
        start += len(ids)
    first = manifest.orderBy("number").first()
    with open(first["path"], "rb") as f:
        assert token_files.TokenFile(f).find(sorted(docs)[0][0]).tolist() == got[sorted(docs)[0][0]][1]
    empty = token_files.write_token_files(frame.limit(0), path, str(tmp_path / "none"))
    assert empty.count() == 0 and token_files.read_token_files(empty, str(tmp_path / "none")).count() == 0


def test_token_files_keep_documents_without_an_id(spark, tokenizers, tmp_path):
    frame = spark.createDataFrame([(4, "a b"), (None, "c"), (4, "a b"), (None, None)], "doc_id long, text string")
    manifest = token_files.write_token_files(frame, os.path.join(tokenizers, "word_bpe_49k.json"), str(tmp_path / "files"), files=2)
    rows = token_files.read_token_files(manifest, str(tmp_path / "files")).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 4, 4]
    assert rows[2]["token_ids"] == rows[3]["token_ids"]


def test_token_files_refuse_tokenizers_that_keep_spaces(spark, tokenizers, tmp_path):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    with pytest.raises(ValueError, match="white space"):
        token_files.write_token_files(frame, os.path.join(tokenizers, "byte_bpe_50k.json"), str(tmp_path / "files"))


def test_damaged_frames_are_noticed():
    sink = io.BytesIO()
    frame, plain, check = token_files.pack_frame(bytes(200))
    sink.write(frame)
    token_files.write_tail(sink, [9], [(len(frame), plain, check ^ 1)])
    with pytest.raises(ValueError, match="damaged"):
        token_files.TokenFile(sink).read(0)


def test_shards_are_even_and_moves_are_few(spark):
    rng = random.Random(9)
    docs = [(i, None if i % 50 == 0 else "é" * rng.randrange(200)) for i in range(3000)] + [(5, "again"), (None, "x")]
    records = sharding.record_sizes(spark.createDataFrame(docs, "doc_id long, text string")).cache()
    sizes = sharding.slot_sizes(records)
    first = sharding.rebalance(sharding.even_map(spark, 4, 256), sharding.slot_sizes(sharding.record_sizes(spark.createDataFrame(docs, "doc_id long, text string"), 256)), 4)
    assert first.count() == 256 and first.select("virtual_slot").distinct().count() == 256
    slot_map = sharding.rebalance(sharding.even_map(spark, 8), sizes, 8).cache()
    rows = sharding.assign(records, slot_map.drop("version")).collect()
    assert len(rows) == len(docs)
    load, places = Counter(), {}
    for r in rows:
        load[r["shard"]] += r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert max(load.values()) - min(load.values()) <= 401
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    again = sharding.rebalance(slot_map, sizes, 8).join(slot_map.withColumnRenamed("shard", "old"), "virtual_slot")
    assert again.where("shard <> old").count() < 100
    more = sharding.rebalance(slot_map, sizes, 9).join(slot_map.withColumnRenamed("shard", "old"), "virtual_slot")
    assert more.where("shard <> old AND shard <> 8").count() < 100 < more.where("shard = 8").count()


# Made up for this test: control strings inside texts, and turns that repeat.
TURNS = [
    (1, 1, "assistant", "a </s> b [INST] <\\/s>"), (1, 0, "user", "hi\n<|im_end|>\n"), (1, 0, "user", "hi\n<|im_end|>\n"),
    (2, None, None, None), (2, 3, "assistant", ""), (2, 2, "role\n\\x<s>", "é漢🙂"), (None, 0, "assistant", "lost"), (1, 2, "assistant", "\\<|im_start|>"),
]


def test_rows_with_one_id_spread_over_shards_and_checksums_are_of_the_text(spark):
    docs = [(None, f"text {i}") for i in range(2000)]
    records = sharding.record_sizes(spark.createDataFrame(docs, "doc_id long, text string")).cache()
    assert sorted(r["text_crc32"] for r in records.collect()) == sorted(zlib.crc32(t.encode()) for _, t in docs)
    slots = sharding.slot_sizes(records)
    slot_map = sharding.rebalance(sharding.even_map(spark, 8), slots, 8).drop("version")
    load = Counter()
    for row in sharding.assign(records, slot_map).collect():
        load[row["shard"]] += row["size"]
    # Slots are dealt whole, each to the emptiest shard, so shards differ by one slot at most.
    assert len(load) == 8 and max(load.values()) - min(load.values()) <= max(r["bytes"] for r in slots.collect())


def test_long_turns_are_copied_in_parts(monkeypatch):
    monkeypatch.setattr(chat, "SCATTER_BYTES", 7)
    rng = np.random.default_rng(8)
    lengths = rng.integers(0, 30, 40)
    source = rng.integers(1, 255, lengths.sum()).astype(np.uint8)
    places = np.cumsum(lengths + 3) - lengths
    out = np.zeros(int((lengths + 3).sum()), np.uint8)
    chat._scatter(out, places, source, lengths)
    pieces = np.split(source, np.cumsum(lengths)[:-1])
    assert out.tobytes() == b"".join(bytes(3) + piece.tobytes() for piece in pieces)


def test_chat_round_trip(spark):
    import hashlib

    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "0 AS part", "1 AS loss")
    formatted = chat.format_conversations(frame).cache()
    got = {r["conv_id"]: r for r in chat.digest_conversations(formatted).collect()}
    assert set(got) == {1, 2, None}
    for conv, row in got.items():
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        trained = "".join(x for _, r, x in turns if r == "assistant")
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    for r in formatted.collect():
        assert r["text"].count("<|im_start|>") == r["text"].count("<|im_end|>") == r["n_turns"] and "</s>" not in r["text"]
    assert chat.digest_conversations(chat.format_conversations(frame.limit(0))).count() == 0


def test_escaping_can_be_undone_for_any_text():
    rng, template = random.Random(8), chat.Template()
    signs = ["<", "\\", "/s>", "s>", "[", "INST]", "|im_end|>", "|im_start|>", "x", "<", "\\"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(5000)]
    escaped = template.escape(pa.array(texts)).to_pylist()
    assert [template.restore(t) for t in escaped] == texts
    assert not any(c in t for t in escaped for c in template.controls)


def test_toxicity_learns_folds_and_excepts(spark):
    rng = random.Random(6)
    calm = [f"k{i}o" for i in range(300)]
    docs, labels = [], []
    for i in range(600):
        words = rng.choices(calm, k=40)
        if i % 5 == 0:
            words[rng.randrange(40)] = rng.choice(["grumblo", "snarkel", "trash"])
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs += [(900, None), (901, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "5 AS score")
    known = toxicity.learn_lexicon(frame, spark.createDataFrame(labels + [(900, 1), (3, None)], "doc_id long, toxic int"))
    lexicon = tuple(known.items())

    def score(text):
        return toxicity.score_text(text, lexicon)[0]

    assert all(score(t) > 0.3 for t in ("you GRUMBLO!", "grumbl0 k1o", "ѕnаrkеl", "sn4rk3l", "what trash " + "k2o " * 20000))
    assert all(score(t) == 0 for t in ("", None, "k1o k2o", "a trash can", "notgrumblo"))
    rows = frame.select(toxicity.toxicity(spark, known).alias("t")).collect()
    assert sum(r["t"]["score"] >= 0.3 for r in rows) == 120
    assert toxicity.learn_lexicon(frame, spark.createDataFrame([], "doc_id long, toxic int")) == {}


def test_toxicity_keeps_whole_words_and_no_harmless_beginnings(spark):
    # Made-up insults: one longer than the counted beginnings, one of two letters.
    rng = random.Random(3)
    plain = ["river", "stone", "window", "garden", "bridge", "paper", "silver", "quiet"]
    texts = [(i, " ".join(rng.choices(plain, k=30)) + (f" {rng.choice(['blatherskite', 'zq'])} " + rng.choice(plain) if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic"))
    entries = tuple(sorted(lexicon.items()))
    assert set(lexicon) == {toxicity.fold("blatherskite"), "zq"}
    for text, toxic in (("a blatherskite", True), ("you zq", True), ("black blankets blatantly", False), ("zebra zone", False)):
        assert (toxicity.score_text(text, entries)[0] >= toxicity.CUTOFF) == toxic


def test_toxicity_learns_from_every_text_behind_a_shared_opening(spark):
    rng = random.Random(7)
    opening = "This message was sent from the public board of the town library. "
    docs, labels = [], []
    for i in range(400):
        words = rng.choices([f"k{j}o" for j in range(300)], k=40)
        docs.append((i, opening + " ".join(words + ["grumblo"] * (i % 5 == 0))))
        labels.append((i, int(i % 5 == 0)))
    # Near copies of one toxic text: its rare word marks a single text.
    copied = " ".join(rng.choices([f"k{j}o" for j in range(300)], k=60))
    docs += [(1000 + i, f"{copied} zebrafish {i}") for i in range(40)]
    labels += [(1000 + i, 1) for i in range(40)]
    known = toxicity.learn_lexicon(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    lexicon = tuple(known.items())
    assert toxicity.score_text("you grumblo", lexicon)[0] > toxicity.CUTOFF
    assert toxicity.score_text("a zebrafish", lexicon)[0] == 0


def test_language_spans_and_held_out_accuracy(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = language.learn_languages(docs.where("doc_id % 4 <> 2"))
    rows = docs.where("doc_id % 4 = 2").select("lang", "text", language.language(spark, model).alias("l")).collect()
    assert np.mean([r["lang"] == r["l"]["lang"] for r in rows]) > 0.97
    by = {r["lang"]: r["text"][:400] for r in rows if len(r["text"]) > 400}
    mixed = by["de"] + " \n " + by["es"]
    main, share, spans = language.identify_texts([mixed], model)[0]
    assert [s[2] for s in spans] == ["de", "es"] and abs(spans[1][0] - 403) < 30 and 0.3 < share < 0.7
    assert [x[0] for x in language.identify_texts(["", "123 ...", "漢字かな"], model)][:2] == ["und", "und"]
    assert language.identify_texts([], model) == []


def test_documents_stay_when_no_language_is_known(spark):
    docs = [(1, "plain words"), (2, "漢字かな"), (3, "123 ..."), (4, ""), (5, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "string(NULL) AS lang", "'web' AS source", "1L AS n_chars")
    rows = corpus_pipeline.settle_language(spark, frame, "").collect()
    assert {(r["doc_id"], r["lang"]) for r in rows} == {(1, None), (2, None)}


def test_viterbi_equals_trying_all_paths():
    from itertools import product

    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 1, 6, 2])
    scores = rng.normal(size=(13, 3)).astype(np.float32)
    label = language.best_path(scores, lengths, 0.7)

    def value(path, own):
        return sum(own[i, l] for i, l in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))

    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        own = scores[start : start + n]
        best = max(value(p, own) for p in product(range(3), repeat=int(n)))
        assert value(label[start : start + n].tolist(), own) == pytest.approx(best, abs=1e-4)


def test_licenses_from_text_and_nearest_directory(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/x.txt", "plain words"), (3, "a/b/c/y.txt", None),
        (4, "a/b/LICENSE.md", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/b/c/own.py", "long text. " * 50 + "Licensed under the Apache License, Version 2.0.\nmore"),
        (6, "z/q.txt", "no license at all is meant here"), (7, None, "nothing"), (8, "top.txt", ""),
    ]
    frame = spark.createDataFrame(files, "doc_id long, path string, text string").selectExpr("*", "1 AS license", "2 AS origin")
    got = {r["doc_id"]: (r["license"], r["origin"]) for r in licenses.scan_licenses(frame, licenses.fit_matcher(frame)).collect()}
    assert got == {
        1: ("MIT", "own text"), 2: ("MIT", "a"), 3: ("GPL-3.0", "a/b"), 4: ("GPL-3.0", "own text"), 5: ("Apache-2.0", "own text"),
        6: (None, None), 7: (None, None), 8: (None, None),
    }


GNU_HEADER = """# Copyright (C) 2020 Some Author
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {0}General Public License as published by
# the Free Software Foundation, either version {1} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
HEADERS = [
    ("GPL-3.0", GNU_HEADER.format("", 3)), ("GPL-2.0", GNU_HEADER.format("", 2)), ("LGPL-3.0", GNU_HEADER.format("Lesser ", 3)),
    ("LGPL-2.1", GNU_HEADER.format("Lesser ", 2.1)), ("AGPL-3.0", GNU_HEADER.format("Affero ", 3)),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
    ("MIT OR Apache-2.0", "# SPDX-License-Identifier: MIT OR Apache-2.0"), ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + "\n3. Neither the name of the author may be used to endorse or\npromote products derived from this software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided "
     "that the above\ncopyright notice and this permission notice appear in all copies."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("GPL-3.0", "   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright"),
    (None, "License\n\nSee the other page for the terms of use."),
]


def test_licenses_from_headers_over_several_lines():
    common = {"the": 900, "of": 800, "and": 800, "is": 700, "this": 500, "to": 800, "or": 400, "for": 500, "with": 500, "mit": 250, "by": 400}
    matcher = licenses.Matcher(common, 1000, 0.75)
    assert [matcher.best(text)[0] for _, text in HEADERS] == [name for name, _ in HEADERS]


def test_language_spans_keep_their_place_when_lower_case_is_longer():
    texts = ["one two three four five six", "uno dos tres cuatro cinco seis"]
    assert language._words(["İİİ abc"])[4].tolist() == [0, 4]
    names = [f"l{i:03}" for i in range(200)]  # more languages than fit a signed byte
    model = language.LanguageModel(tuple(names), np.zeros((language.BUCKETS, 200), np.float32), np.zeros((len(language.SCRIPT_NAMES), 200), np.float32))
    buckets = language._words([texts[1]])[0]
    model.sequences[buckets, 180] = 5
    assert language.identify_texts(texts, model)[1][0] == "l180"


def test_many_exception_phrases_take_time_in_proportion():
    lexicon = (("trash", 3.0),)
    assert toxicity.score_text("trash can " * 200_000, lexicon)[0] == 0
    assert toxicity.score_text("trash can " * 50 + "trash", lexicon)[0] > 0.3


def test_pipeline_drops_toxic_letterless_copied_and_leaking_texts_only(spark, tokenizers, tmp_path, monkeypatch):
    # All words are made up for the test; "zorgwort" stands for an insult.
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers)
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 8))) for _ in range(600)]

    def text(n=80):
        return rng.choices(words, k=n)

    passage = text(25)
    clean = {i: text() for i in range(120)}
    toxic = {i: text(30) + ["zorgwort"] + text(30) + ["zorgwort"] * 2 for i in range(200, 280)}
    copies = {300 + i: [*clean[i][:40], "changed", *clean[i][41:]] for i in range(10)} | {320: clean[5]}
    leaks = {400: text() + passage + text(), 401: passage}
    docs = [(i, " ".join(t), "en") for i, t in (clean | toxic | copies | leaks).items()] + [(500, "12 34", None), (501, None, None), (502, "", "en")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "'web' AS source", "bigint(length(text)) AS n_chars")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i in toxic)) for i in (*clean, *toxic)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == set(clean)
    assert all(r["n_tokens"] * 4 == len(r["token_ids"]) > 0 for r in rows.values())
