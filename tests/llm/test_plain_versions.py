"""Text operators against slow, plain versions of the same rules, on random texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from docledger.llm import encoded_secrets, privacy, quality, simhash


def _random_texts(alphabet: list[str], count: int, longest: int, seed: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["".join(random.choice(alphabet, int(random.integers(0, longest)))) for _ in range(count)]


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def test_personal_spans_equal_the_plain_patterns():
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    texts = _random_texts([*"a@@..-+_ é٣", "1", "25", "0"], 6000, 30, 1)
    texts += _random_texts([*"0123456789", " ", "-", "  ", "+", "(", ".", "x"], 6000, 50, 2)
    texts += _random_texts([*"0123456789"], 3000, 22, 3)
    texts += _random_texts(["1.", "25.", "007.", "300.", "9", " ", "."], 6000, 24, 8)
    texts += _random_texts(["+", "1", "25", "377", "(", ") ", "-", "x"], 6000, 24, 11)
    seen = Counter()
    for text in texts:
        want = {(k, *m.span()) for k, (pattern, good) in rules.items() for m in re.finditer(pattern, text) if good(m[0])}
        assert set(privacy.personal_spans(text)) == want, text
        seen.update(k for k, _, _ in want)
    assert min(seen[k] for k in rules) > 100


def test_secret_spans_equal_the_plain_patterns():
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {"assign": (assign, lambda m: len(m[2]) >= 12), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    parts = ["Token", "toKen", "api_key", "APIKEY", "password", "ſecret", "=", ":", " ", '"', "'", "AKIA", "0a1b2c3d", "ABCD1234", "é", "f", "x/y", "\n"]
    seen = Counter()
    texts = _random_texts(parts, 15_000, 16, 4) + _random_texts(["AKIA", "ABCD1234", "Z9", "a"], 1000, 12, 9)
    for text in texts + _random_texts(["secret", "Api_Key", "=", ": ", "'", "0a1b2c3d", "x/y"], 3000, 12, 10):
        want = {(k, *m.span()) for k, (pattern, good) in rules.items() for m in re.finditer(pattern, text) if good(m)}
        assert set(encoded_secrets.secret_spans(text)) == want, text
        seen.update(k for k, _, _ in want)
    assert min(seen[k] for k in rules) > 100


def test_revealing_words_equal_a_plain_count(spark):
    # Made up: a few addresses, each with words that stand with it often or always.
    random = np.random.default_rng(5)
    texts = []
    for _ in range(300):
        words = [f"{'abcdefgh'[k % 8] * 3}{'xyz'[k % 3]}" for k in random.integers(0, 24, int(random.integers(1, 6)))]
        who = int(random.integers(0, 60))
        if who < 12:
            words += [f"{'klmnopqrstuv'[who] * 4}"] * int(random.integers(0, 2)) + [f"{who}@{who}.99"]
        texts.append(" ".join(words))
    texts += texts[:40]
    held = {t: set(re.findall(r"[0-9]+@[0-9]+\.99", t)) for t in texts}
    words = {t: set(re.findall("[a-z]{3,}", t)) for t in texts}
    n_word, n_value = Counter(w for t in words for w in words[t]), Counter(v for t in held for v in held[t])
    n_both = Counter((v, w) for t in held for v in held[t] for w in words[t])
    total = len(held)
    reveals = {
        (v, w)
        for (v, w), n in n_both.items()
        if n > 1 and math.log2(n * total / (n_value[v] * n_word[w])) >= 0.8 * math.log2(total / n_value[v]) - 1e-9
    }
    want = {t: {w for v in held[t] for w in words[t] if (v, w) in reveals} for t in held}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in privacy.find_personal_data(docs).collect():
        text = texts[r.doc_id]
        spans = [s.split(":") for s in r.spans.split(",") if s.startswith("word")]
        assert {text[int(a) : int(b)] for _, a, b in spans} == want[text], text
    assert len(reveals) > 5


@pytest.mark.parametrize("large", [4096, 3])
def test_near_duplicates_equal_all_pairs_compared(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "LARGE_SHARD", large)
    random = np.random.default_rng(6)
    texts = [None, "", "One", "one two\x0bthree"]
    for _ in range(12):
        words = [f"W{k}" for k in random.integers(0, 500, 150)]
        for _ in range(25):  # later copies differ by ever more words
            texts.append(" ".join(words))
            words[int(random.integers(150))] = "other"
    want = []
    for text in texts:
        words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        want.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(texts)))
    near = [[j for j, q in enumerate(want) if (p ^ q).bit_count() <= 4] for p in want]
    while (new := [min(label[j] for j in near[i]) for i in range(len(texts))]) != label:
        label = new
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (f"{p:016x}", label[k]) for k, p in enumerate(want)}
    assert 20 < len(set(label)) < len(texts) - 20


def test_quality_measures_equal_plain_counts(spark):
    parts = ["a", "bb", "é", "#", "$x", "|", " ", " ", "\n", "\n", "\t", "\x0b", "\x85", " ", "same words again and over again to fill eight ", "a line\n"]
    texts = [None, *_random_texts(parts, 400, 60, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = quality.judge_quality(docs, quality.ngram_ratios(docs, docs.select("doc_id").limit(50))).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if count[w] > 1 for i in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert tuple(r[m] for m in quality.MEASURES) == want, text
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)
