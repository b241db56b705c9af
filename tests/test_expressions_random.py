"""Column expressions against plain-Python versions on random inputs."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from priorline.functions.money import clean_money
from priorline.functions.timefn import iso_timestamp, whole_days

ALPHABET = "0123456789.,$- aUSDn/"


def python_money(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    if not re.search(r"[0-9]", kept) or kept.count(".") > 1:
        return None
    whole, _, frac = kept.partition(".")
    if len(whole.lstrip("0")) > 16 or len(frac.rstrip("0")) > 2:
        return None
    return Decimal(kept).quantize(Decimal("0.01"))


def test_money_text_matches_python(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", clean_money("t").alias("v")).collect()
    for row in got:
        assert row["v"] == python_money(row["t"]), row


def test_whole_days_match_python(spark):
    rng = random.Random(11)
    base = dt.datetime(2023, 1, 1)
    pairs = []
    for _ in range(300):
        a = base + dt.timedelta(microseconds=rng.randint(0, 400 * 86_400_000_000))
        b = a + dt.timedelta(microseconds=rng.randint(-5 * 86_400_000_000, 40 * 86_400_000_000))
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    for row in df.select("a", "b", whole_days("a", "b").alias("d")).collect():
        assert row["d"] == (row["b"] - row["a"]) // dt.timedelta(days=1), row


def test_iso_text_matches_python(spark):
    rng = random.Random(3)
    texts, expected = [], []
    for _ in range(300):
        moment = dt.datetime(2022, 6, 1) + dt.timedelta(seconds=rng.randint(0, 900 * 86_400),
                                                        microseconds=rng.randint(0, 999_999))
        style = rng.randint(0, 4)
        if style == 0:
            texts.append(moment.date().isoformat())
            expected.append(dt.datetime.combine(moment.date(), dt.time()))
        elif style == 1:
            texts.append(moment.isoformat(sep=" "))
            expected.append(moment)
        elif style == 2:
            texts.append(moment.isoformat() + "Z")
            expected.append(moment)
        else:
            minutes = rng.choice([-300, -240, 0, 60, 330, 540])
            zone = dt.timezone(dt.timedelta(minutes=minutes))
            aware = moment.replace(tzinfo=zone)
            texts.append(aware.isoformat())
            expected.append(aware.astimezone(dt.timezone.utc).replace(tzinfo=None))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_timestamp("t")).collect()]
    assert got == expected
