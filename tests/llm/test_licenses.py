"""License texts found by the set-similarity join, against a comparison of every block with every template."""

from __future__ import annotations

import random
import re

from docledger.llm.licenses import NOTICES, PHRASES, find_licenses

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def every_block(text: str | None, containment: float) -> set[tuple]:
    """Phrases at their places, and notices by the block they fill well enough, without any filter."""
    held, out = _words(text), set()
    for label, phrase in PHRASES:
        want = phrase.split()
        out |= {(label, k, k + len(want), True) for k in range(len(held)) if held[k : k + len(want)] == want}
    for label, notice in NOTICES:
        want = set(notice.split())
        half = 4
        while half < len(notice.split()):
            half *= 2
        for start in range(0, len(held), half):
            inside = [k for k in range(start, min(start + 2 * half, len(held))) if held[k] in want]
            if len({held[k] for k in inside}) >= containment * len(want) - 1e-9:
                out.add((label, inside[0], inside[-1] + 1, False))
    return out


def _found(df) -> dict:
    return {r.doc_id: {(x.label, x.first, x.last, x.named) for x in r.licenses} for r in df.collect()}


def test_matches_equal_a_comparison_of_all_blocks(spark):
    chance = random.Random(5)
    common = ["the", "license", "of", "and", "mit", "cc", "by", "this", "software", "free", "Ñandú", "is"]
    texts = []
    for _ in range(300):
        parts = []
        for _ in range(chance.randrange(6)):
            parts += chance.choices(common, k=chance.randrange(30))
            quoted = chance.choice([*PHRASES, *NOTICES])[1].split()
            # A quote with some words dropped, so that many blocks lie near the threshold.
            parts += [w.title() for w in quoted if chance.random() > chance.choice([0, 0.1, 0.25])]
        texts.append(chance.choice([" ", "\n", "--"]).join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for containment in (0.6, 0.8, 1.0):
        got = _found(find_licenses(docs, containment=containment))
        assert got == {k: every_block(t, containment) for k, t in enumerate(texts)}


def test_odd_rows_hold_nothing_and_stay(spark):
    long = "word " * 200_000 + "MIT License"
    rows = [(1, None, "a", 0), (1, None, "a", 0), (2, "", "b", 0), (None, "...", "c", 0), (3, long, "d", 0), (4, "Apache-License", "e", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string, N_WORDS int")
    got = find_licenses(docs)
    assert got.columns == ["doc_id", "text", "n_words", "licenses"]
    held = [(r.doc_id, r.n_words, [(x.label, x.first) for x in r.licenses]) for r in got.collect()]
    assert sorted(held, key=str) == sorted(
        [(1, 0, []), (1, 0, []), (2, 0, []), (None, 0, []), (3, 200_002, [("mit", 200_000)]), (4, 2, [("apache", 0)])], key=str)
    assert find_licenses(docs.limit(0)).count() == 0
