"""Find license notices in texts by an exact set-similarity join.

Texts are cut into overlapping blocks of words. A block matches a template if it
holds a given share of the template's different words (containment). Words are
ordered from rare to frequent over the whole corpus, so that three filters leave
few blocks to compare: a match shares one of the template's rarest words
(prefix), has enough known words at all (length), and has enough of them left
after the first shared one (position).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docledger.llm.text_arrays import ALPHANUMERIC, Words, pieces, word_hashes, words
from docledger.llm.token_counts import replaced, with_columns

# Names of licenses, found where their words stand one after the other.
PHRASES = (
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("gpl", "gnu general public license"),
    ("mit", "mit license"),
)
# Sentences of notices, which also tell a license that is not named.
NOTICES = (
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc0", "cc0 1 0 universal public domain dedication"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
_FOUND = [("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("containment", pa.float64()), ("named", pa.bool_())]
FOUND = T.ArrayType(T.StructType([T.StructField(n, t) for n, t in zip(
    (n for n, _ in _FOUND), (T.StringType(), T.LongType(), T.LongType(), T.DoubleType(), T.BooleanType()), strict=True)]))


class Template(NamedTuple):
    """A license text: its words in order, its different words, how many of them a block needs."""

    label: str
    words: list[bytes]
    different: set[bytes]
    least: int
    named: bool


def _templates(phrases: tuple, notices: tuple, containment: float) -> list[Template]:
    out = []
    for named, (label, text) in [*((True, x) for x in phrases), *((False, x) for x in notices)]:
        found = words(pa.array([text]), ALPHANUMERIC)
        listed = [found.text(k) for k in range(len(found.starts))]
        # The margin keeps a share such as 0.8 of 5 words from counting as a little over 4.
        least = max(1, math.ceil(containment * len(set(listed)) - 1e-9))
        if listed:
            out.append(Template(label, listed, set(listed), least, named))
    return out


def _known_words(templates: list[Template]) -> tuple[list[bytes], np.ndarray]:
    """The templates' words and their hashes, ordered by hash."""
    listed = sorted(set().union(*(t.different for t in templates)))
    hashes = word_hashes(words(pa.array([b" ".join(listed).decode()]), ALPHANUMERIC))
    order = np.argsort(hashes)
    return [listed[k] for k in order], hashes[order]


def _places(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where known words stand among ``hashes``, and which they are."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    where = np.flatnonzero(known[at] == hashes)
    return where, at[where]


def word_frequencies(docs: DataFrame, text: str, known: np.ndarray) -> np.ndarray:
    """How often each known word occurs in all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for piece in pieces(batch, text):
                total += np.bincount(_places(known, word_hashes(words(piece.column(text), ALPHANUMERIC)))[1], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])

    out = np.zeros(len(known), np.int64)
    for word, n in docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return out


class Join:
    """Matches blocks of words with templates."""

    def __init__(self, templates: list[Template], frequencies: np.ndarray):
        listed, self.known = _known_words(templates)
        self.rank = np.empty(len(listed), np.int64)
        self.rank[np.lexsort((np.arange(len(listed)), frequencies))] = np.arange(len(listed))
        rank_of = dict(zip(listed, self.rank.tolist(), strict=True))
        # By half the length of a block: each rare word's templates, and its place among their ordered words.
        self.rare: dict[int, dict[int, list[tuple[Template, int]]]] = {}
        for t in templates:
            half = max(4, 1 << (len(t.words) - 1).bit_length())
            ordered = sorted(rank_of[w] for w in t.different)
            for place, rank in enumerate(ordered[: len(ordered) - t.least + 1]):
                self.rare.setdefault(half, {}).setdefault(rank, []).append((t, place))

    def matches(self, found: Words) -> Iterator[tuple[int, int, Template]]:
        """First and last word (exclusive) of every block that matches, with its template."""
        at, which = _places(self.known, word_hashes(found))
        ranks = self.rank[which]
        text_of = np.searchsorted(found.first, at, "right") - 1
        for half, rare in self.rare.items():
            few = np.isin(ranks, list(rare))
            begin = found.first[text_of[few]]
            # Blocks begin at every half block of a text, so each word lies in two of them.
            start = begin + (at[few] - begin) // half * half
            before = start - half
            blocks = np.unique(np.concatenate([start, before[before >= begin]]))
            ends = np.minimum(blocks + 2 * half, found.first[np.searchsorted(found.first, blocks, "right")])
            edges = np.searchsorted(at, [blocks, ends])
            for a, b, low, high in zip(blocks.tolist(), ends.tolist(), *edges.tolist(), strict=True):
                yield from ((a, b, t) for t in _candidates(sorted(set(ranks[low:high].tolist())), rare) if _shared(found, a, b, t) >= t.least)


def _candidates(block: list[int], rare: dict[int, list[tuple[Template, int]]]) -> list[Template]:
    """Templates that may match a block of ordered words, by the place of the first word they share."""
    seen, out = set(), []
    for k, rank in enumerate(block):
        for t, place in rare.get(rank, ()):
            if id(t) not in seen:
                seen.add(id(t))
                if min(len(block) - k, len(t.different) - place) >= t.least:
                    out.append(t)
    return out


def _shared(found: Words, a: int, b: int, t: Template) -> int:
    return len(t.different.intersection(found.text(k) for k in range(a, b)))


def find_licenses(
    docs: DataFrame, text: str = "text", phrases: tuple = PHRASES, notices: tuple = NOTICES, containment: float = 0.8
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the license texts that each document holds.

    ``phrases`` and ``notices`` are pairs of a label and a text. Every block that
    holds at least ``containment`` of a text's different words matches. A notice is
    listed once for each matching block, with the words from its first to its last
    shared one. A phrase (``named``) is listed at each place in the block where its
    words stand in order. ``first`` and ``last`` count words, ``last`` exclusive.

    Words are runs of letters and digits, with A-Z lower-cased and every character
    above ASCII counted as a letter. Null, empty and wordless texts hold nothing.
    All rows stay, repeated ones included; a column with an added name is replaced.
    """
    templates = _templates(phrases, notices, containment)
    schema = with_columns(docs, T.StructField("n_words", T.LongType()), T.StructField("licenses", FOUND))
    frequencies = word_frequencies(docs, text, _known_words(templates)[1])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = Join(templates, frequencies)
        for batch in batches:
            for piece in pieces(batch, text):
                found = words(piece.column(text), ALPHANUMERIC)
                held: list[set[tuple]] = [set() for _ in range(len(piece))]
                for a, b, t in join.matches(found):
                    doc = int(np.searchsorted(found.first, a, "right")) - 1
                    held[doc].update(_listed(found, a, b, int(found.first[doc]), t))
                rows = [[dict(zip((n for n, _ in _FOUND), x, strict=True)) for x in sorted(row, key=lambda x: (x[1], x[2], x[0]))] for row in held]
                yield replaced(piece, n_words=pa.array(np.diff(found.first).astype(np.int64)), licenses=pa.array(rows, pa.list_(pa.struct(_FOUND))))

    return docs.mapInArrow(scan, schema)


def _listed(found: Words, a: int, b: int, begin: int, t: Template) -> Iterator[tuple]:
    block = [found.text(k) for k in range(a, b)]
    if t.named:
        n = len(t.words)
        yield from ((t.label, a + k - begin, a + k + n - begin, 1.0, True) for k in range(len(block) - n + 1) if block[k : k + n] == t.words)
    else:
        shared = [k for k, w in enumerate(block) if w in t.different]
        share = len(t.different.intersection(block)) / len(t.different)
        yield t.label, a + shared[0] - begin, a + shared[-1] + 1 - begin, share, False
