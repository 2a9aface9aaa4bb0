"""The weighted draw against a plain sort of all documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from docledger.llm.resampling import draw_documents, lowest_drawn


def _runs(text: str | None, longest: int) -> list[str]:
    held = (text or "").split()
    return [" ".join(held[k : k + n]) for n in range(1, longest + 1) for k in range(len(held) - n + 1)]


def plain_draw(rows, target, percent, longest, least_words) -> dict:
    """Features, weight, score and rank of every id, by one sort."""
    bucket = lambda run: crc32(run.encode()) % 10_000
    s = Counter(bucket(x) for _, t in rows for x in _runs(t, longest))
    t = Counter(bucket(x) for text in target for x in _runs(text, longest))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out, able = {}, []
    for id, text in rows:
        runs = _runs(text, longest)
        weight = sum(gain(bucket(x)) for x in runs) // len(runs) if runs else 0
        h = int(sha256(f"2024:{id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[id] = [len(runs), weight, score, None]
        if len((text or "").split()) >= least_words:
            able.append((-score, id))
    for k, (_, id) in enumerate(sorted(able)[: percent * len(able) // 100]):
        out[id][3] = k + 1
    return out


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (37, 3), (100, 2), (0, 1)])
def test_draw_equals_one_sort(spark, percent, longest):
    chance = random.Random(percent)
    word = lambda: f"w{int(chance.paretovariate(0.7)) % 500}é"
    rows = [(k, " ".join(word() for _ in range(chance.choice([0, 3, 25, 60])))) for k in range(400)] + [(900, None)]
    target = [" ".join(word() for _ in range(30)) for _ in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = draw_documents(docs, benchmark, percent=percent, longest=longest, least_words=5).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == plain_draw(rows, target, percent, longest, 5)


def test_threshold_is_the_greatest_that_enough_rows_reach(spark):
    chance = random.Random(3)
    values = [chance.choice([-7, 0, 12, chance.randrange(-10**12, 10**12)]) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    for wanted in (1, 2, 77, 150, 299, 300):
        assert lowest_drawn(rows, F.col("v"), wanted) == sorted(values, reverse=True)[wanted - 1]


def test_repeated_rows_and_missing_ids_are_drawn_in_the_exact_number(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(5, text, "x")] * 40 + [(None, text, "x")] * 40
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string").repartition(3)
    target = spark.createDataFrame([(None,), ("w1",)], "text string")
    got = draw_documents(docs, target, percent=35)
    assert got.schema["doc_id"].dataType.simpleString() == "int"
    got = got.collect()
    assert len(got) == 80
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 29))
    assert draw_documents(docs.limit(0), target).count() == 0
    assert draw_documents(docs, target.limit(0)).count() == 80
