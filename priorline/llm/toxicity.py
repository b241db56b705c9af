"""Toxicity scores from a weighted lexicon of word beginnings.

Texts are folded first: case, letters of other scripts that look Latin, and
digits used as letters all become one plain form. A text with accents is
followed by a copy without them, since accents can tell words apart as well as
disguise them. One Aho-Corasick pass finds every lexicon entry that begins a
word; an entry that ends in + needs at least one more letter. Matches inside an exception
phrase do not count. The sum of weights is divided by a slowly growing function
of the text's length and mapped to a score from 0 to 1.

The lexicon is learned from labelled texts: a word beginning is kept if it
marks toxic texts beyond what chance allows among all beginnings tried. Of
several that mark the same texts the longest is kept.

Defined cases: a NULL or empty text scores 0; with no labelled toxic text the
lexicon is empty and every score is 0; labels that are NULL are not learned
from; repeated texts with the same label are learned from once, and a word
beginning counts once for each label in a group of near copies.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priorline.llm.jaccard import similarity_groups
from priorline.llm.sampling import sample_ids

#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash collection", "clown fish", "clown shoes")
#: Cyrillic and Greek letters and the Latin letters they look like.
LOOKALIKES = dict(zip("абвгдеёзіїјкмнорѕстухһԁԛԝαβγεηικμνορτυχω", "aбbгдeeзiijkmhopsctyxhdqwabyenikuvoptuxw"))
#: Digits and signs used as letters; i, l and 1 stand for each other, so all become i.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
#: Beginnings of more letters than this are learned only as whole words.
MAX_LETTERS = 9
OPEN = "+"
CUTOFF = 0.3
#: Groups of near copies are read in pieces of about this many texts.
PIECE = 100


@lru_cache(maxsize=1)
def _folding() -> dict[int, str]:
    table = {}
    for code in range(0xFF01, 0xFF5F):  # full-width signs
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        table[code] = SUBSTITUTES.get(plain, plain)
    table |= {ord(k): SUBSTITUTES.get(v, v) for k, v in (LOOKALIKES | SUBSTITUTES).items()}
    # Soft hyphens, zero-width characters and combining accents hide letters; line breaks and tabs end words like spaces.
    table |= dict.fromkeys([0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF, *range(0x300, 0x370)], "")
    return table | {ord(c): " " for c in "\n\t\r"}


@lru_cache(maxsize=1)
def _accents() -> dict[int, str]:
    bases = {code: unicodedata.normalize("NFKD", chr(code))[0] for code in range(0xC0, 0x250)}
    return {code: SUBSTITUTES.get(base, base) for code, base in bases.items()}


def fold(text: str) -> str:
    """The plain form in which texts and lexicon entries are compared."""
    plain = text.lower().translate(_folding())
    bare = plain if plain.isascii() else plain.translate(_accents())
    return plain if bare == plain else f"{plain} {bare}"


def _beginnings(text: str) -> set[str]:
    words = {w.strip(".,;:!?\"'()[]*_-") for w in fold(text).split(" ")} - {""}
    found = {w[:n] for w in words for n in range(1, min(len(w), MAX_LETTERS) + 1)} | words
    return found | {w[:n] + OPEN for w in words for n in range(1, min(len(w) - 1, MAX_LETTERS) + 1)}


def _count_beginnings(grouped: DataFrame, wanted: Iterable[str] | None = None) -> DataFrame:
    """How many groups of near copies hold each word beginning, or each of the wanted ones."""
    shared = grouped.sparkSession.sparkContext.broadcast(wanted and frozenset(wanted))
    tasks = grouped.sparkSession.sparkContext.defaultParallelism

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for near, groups in rows.groupby("near")["texts"]:
                seen = Counter()
                for texts in groups:
                    found = set().union(*map(_beginnings, texts))
                    seen.update(found if shared.value is None else found & shared.value)
                yield pd.DataFrame({"entry": list(seen), "near": near, "n": list(seen.values())})

    key = ["class_id", "near", "piece"]
    return (
        grouped.repartition(tasks, *key)
        .groupBy(*key)
        .agg(F.collect_list("text").alias("texts"))
        .select("near", "texts")
        .coalesce(tasks)  # few tasks add up more before the shuffle
        .mapInPandas(count, "entry string, near long, n long")
        .groupBy("entry", "near")
        .agg(F.expr("if(near = 0, sum(n), 1)").alias("n"))
        .groupBy("entry")
        .agg(F.sum("n").alias("n"))
    )


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000) -> dict[str, float]:
    """Weights of word beginnings from the ``text`` of documents and their ``toxic`` labels (0 or 1).

    Learns from at most ``max_texts`` labelled documents, chosen by a hash of
    their id; that bounds the lexicon too.
    """
    chosen = sample_ids(labels.where("toxic IS NOT NULL").selectExpr("doc_id", "int(toxic) AS toxic"), max_texts)
    texts = (
        docs.where("text IS NOT NULL")
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .selectExpr("xxhash64(text) AS doc_id", "text", "toxic")
        .groupBy("doc_id")
        .agg(F.first("text").alias("text"), F.collect_set("toxic").alias("labels"))
        .checkpoint()
    )
    # Near copies of one text would make its rare words look like markers, so they count as one.
    members = similarity_groups(texts).select("doc_id", "class_id").checkpoint()
    pieces = members.groupBy("class_id").agg(F.expr(f"int(ceil(count(*) / {PIECE})) AS pieces"))
    grouped = texts.join(F.broadcast(members.join(pieces, "class_id")), "doc_id").selectExpr(
        "text", "explode(labels) AS toxic", "class_id", "if(pieces > 1, class_id, 0) AS near", "pmod(doc_id, pieces) AS piece"
    )
    totals = grouped.select("class_id", "toxic").distinct().agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n_toxic, n_clean = totals["toxic"], totals["n"] - totals["toxic"]
    if not n_toxic or not n_clean:
        return {}
    base = n_toxic / totals["n"]
    # Few beginnings occur in several toxic texts, and only these are counted in the clean ones.
    toxic = _count_beginnings(grouped.where("toxic = 1")).where("n > 2").withColumnRenamed("n", "toxic").checkpoint()
    clean = _count_beginnings(grouped.where("toxic = 0"), [r["entry"] for r in toxic.select("entry").collect()])
    counts = (
        toxic.join(clean, "entry", "left")
        .selectExpr("entry", "toxic", "coalesce(n, 0) AS clean")
        .withColumn("share", F.expr("toxic / (toxic + clean)"))
        .where(F.col("share") >= 0.97)
        # How much likelier the counts are under the entry's own toxic share than under the overall one.
        .withColumn(
            "evidence",
            F.expr(f"toxic * ln(share / {base}D) + if(clean = 0, 0D, clean * ln((1 - share) / {1 - base}D))"),
        )
        .where(F.col("evidence") > math.log(1e6))
    )
    # Of beginnings found in the same toxic texts the longest is kept: "mor" would also match "more".
    # Whatever begins with a kept entry, or is the beginning of one, adds no text to it.
    lexicon: dict[str, float] = {}
    covered: set[str] = set()
    for row in sorted(counts.collect(), key=lambda r: (-r["toxic"], -len(r["entry"].rstrip(OPEN)), r["entry"])):
        entry = row["entry"]
        letters = entry.rstrip(OPEN)
        beginnings = {letters[:n] for n in range(1, len(letters) + 1)}
        if letters not in covered and not any(s in lexicon or s + OPEN in lexicon for s in beginnings):
            odds = (row["toxic"] + 0.5) / (n_toxic + 1) / ((row["clean"] + 0.5) / (n_clean + 1))
            lexicon[entry] = math.log(odds)
            covered |= beginnings
    return lexicon


@lru_cache(maxsize=4)
def _automaton(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None, False))
    for entry, weight in lexicon:
        letters = entry.rstrip(OPEN)
        found.add_word(letters, (len(letters), weight, letters != entry))
    found.make_automaton()
    return found


def score_text(text: str | None, lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...] = EXCEPTIONS):
    """The score of one text and the lexicon entries that it was given for."""
    if not text or not lexicon:
        return 0.0, []
    plain = fold(text)
    matches, harmless = [], []
    for last, (length, weight, open_end) in _automaton(lexicon, exceptions).iter(plain):
        start = last + 1 - length
        if (start and plain[start - 1].isalnum()) or (open_end and not plain[last + 1 : last + 2].isalnum()):
            continue
        if weight is None:
            harmless.append((start, last))
        else:
            matches.append((start, last, weight))
    harmless.sort()
    starts = [a for a, _ in harmless]
    reached = [-1, *accumulate((b for _, b in harmless), max)]  # the last place covered by phrases that start so far
    matches = [m for m in matches if m[1] > reached[bisect_right(starts, m[0])]]
    words = plain.count(" ") + 1
    total = sum(w for _, _, w in matches) / (1 + math.log10(1 + words / 1000))
    return 1 - math.exp(-total / 4), sorted({plain[a : b + 1] for a, b, _ in matches})


def toxicity(spark, lexicon: dict[str, float], text: str | Column = "text", exceptions: tuple[str, ...] = EXCEPTIONS) -> Column:
    """A struct column of the score and the matched lexicon entries of a text column."""
    entries = spark.sparkContext.broadcast(tuple(sorted(lexicon.items())))

    @F.pandas_udf("score double, entries array<string>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [score_text(t, entries.value, exceptions) for t in texts]
        return pd.DataFrame({"score": [f[0] for f in found], "entries": [f[1] for f in found]})

    return scored(text)
