"""Language identification of texts that may mix languages.

Every word gets a score for each language from the three-letter sequences in
it. The script of the word rules out languages that are not written in it. A
Viterbi pass over the words then finds the best sequence of languages, where
each change of language costs a penalty, so spans of different languages in one
text are told apart without single odd words breaking them up.

All steps run on numpy arrays over many texts at once: the Viterbi pass takes
its step for every text in the batch together.

Defined cases: a text that is NULL or has no letter is ``und`` with score 0 and
no spans; with no learned language, every other text has the language NULL;
texts in a script that no known language uses are scored by letters
alone; ties go to the language that comes first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priorline.llm.sampling import sample_ids

UNKNOWN = "und"
BUCKETS = 1 << 16
#: First code point of each range of letters, and the script it holds.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"),
    (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
RANGE_STARTS = np.array([start for start, _ in SCRIPTS])
RANGE_SCRIPT = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
SLICE_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _lower(text: str) -> str:
    """The text in lower case, with every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of all texts: sequence buckets, where each word's begin, its text, its script, its first and end character."""
    joined = "\n".join(map(_lower, texts)) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[chars]
    before = np.r_[False, letter[:-1]]
    plain = np.where(letter, chars, 32).astype(np.uint32)
    second = np.r_[np.uint32(32), plain[:-1]]
    third = np.where(before, np.r_[np.uint32(32), np.uint32(32), plain[:-2]][: len(plain)], 32).astype(np.uint32)
    used = np.flatnonzero(letter | before)  # the place after a word shows how it ends
    mixed = plain[used] * np.uint32(0x9E3779B1) + second[used] * np.uint32(0x85EBCA6B) + third[used] * np.uint32(0xC2B2AE35)
    buckets = ((mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    first = np.flatnonzero(letter & ~before)
    end = np.flatnonzero(~letter & before)
    begins = np.searchsorted(used, first)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    script = RANGE_SCRIPT[np.searchsorted(RANGE_STARTS, chars[first], "right") - 1]
    return buckets, begins, np.searchsorted(ends_of_texts, first, "right"), script, first, end


@dataclass(frozen=True)
class LanguageModel:
    """Scores of letter sequences and scripts for each language."""

    languages: tuple[str, ...]
    sequences: np.ndarray  # bucket x language
    scripts: np.ndarray  # script x language, 0 where the language is written in it


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for lang, texts in rows.groupby("lang")["text"]:
            for part in _slices(list(texts)):
                buckets, _, _, script, _, _ = _words(part)
                n = np.bincount(np.r_[buckets, BUCKETS + script], minlength=BUCKETS + len(SCRIPT_NAMES))
                used = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "feature": used, "n": n[used]})


def learn_languages(docs: DataFrame, max_texts: int = 20_000) -> LanguageModel:
    """Fit on the ``text`` and ``lang`` of at most ``max_texts`` documents, chosen by a hash of their id."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = sample_ids(known.select("doc_id"), max_texts)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    # At most one row for each language and feature: the fixed table sizes bound this result.
    counts = sample.mapInPandas(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counts["feature"], counts["lang"].map(languages.index)] = counts["n"]
    seen, scripts = table[:BUCKETS], table[BUCKETS:]
    logs = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * BUCKETS))
    logs -= logs.mean(1, keepdims=True) if len(languages) else 0
    written = scripts >= 0.01 * np.maximum(1, scripts.sum(0))
    barred = np.where(written | ~written.any(1, keepdims=True), 0.0, -20.0)
    return LanguageModel(languages, logs.astype(np.float32), barred.astype(np.float32))


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, with ``lengths`` words in each text one after another."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")  # texts with more than t words
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    number = np.min_scalar_type(scores.shape[1])
    came = np.empty(scores.shape, number)
    own = np.arange(scores.shape[1], dtype=number)
    for t in range(steps):
        n = active[t]
        v, at = value[:n], starts[:n] + t
        top = v.argmax(1)
        switched = v[np.arange(n), top][:, None] - penalty
        stay = v >= switched
        came[at] = np.where(stay, own, top[:, None])
        value[:n] = np.where(stay, v, switched) + scores[at]
    label = np.empty(len(scores), np.int64)
    current = value.argmax(1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        label[at] = current[:n]
        current[:n] = came[at, current[:n]]
    return label


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def identify_texts(texts: list[str], model: LanguageModel, penalty: float = 12.0) -> list[tuple[str | None, float, list]]:
    """For each text: its main language, the share of its words in that language, and (start, end, language) spans."""
    buckets, begins, owner, script, first, end = _words(texts)
    out = [(UNKNOWN, 0.0, [])] * len(texts)
    if not model.languages:
        for text in np.unique(owner).tolist():
            out[text] = None, 0.0, []
    if not len(first) or not model.languages:
        return out
    scores = np.add.reduceat(model.sequences[buckets], begins, axis=0) + model.scripts[script]
    lengths = np.bincount(owner, minlength=len(texts))
    label = best_path(scores, lengths, penalty)
    size = len(model.languages)
    share = np.bincount(owner * size + label, minlength=len(texts) * size).reshape(-1, size)
    main = share.argmax(1)
    new = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])])
    last = np.r_[new[1:], len(label)] - 1
    begin_of_text = np.cumsum([0] + [len(t) + 1 for t in texts])
    spans: dict[int, list] = {}
    for text, a, b, lang in zip(owner[new].tolist(), first[new].tolist(), end[last].tolist(), label[new].tolist()):
        offset = int(begin_of_text[text])
        spans.setdefault(text, []).append((a - offset, b - offset, model.languages[lang]))
    for text, found in spans.items():
        out[text] = model.languages[main[text]], float(share[text, main[text]] / lengths[text]), found
    return out


def language(spark, model: LanguageModel, text: str | Column = "text", penalty: float = 12.0) -> Column:
    """A struct column of the main language, its share of words, and the spans of each language."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def identified(texts: pd.Series) -> pd.DataFrame:
        found = [x for part in _slices([t or "" for t in texts]) for x in identify_texts(part, shared.value, penalty)]
        spans = [[{"start": a, "end": b, "lang": lang} for a, b, lang in x[2]] for x in found]
        return pd.DataFrame({"lang": [x[0] for x in found], "score": [x[1] for x in found], "spans": spans})

    # Spark would otherwise repeat the work for every use of the column.
    return identified.asNondeterministic()(text)
