"""Byte-pair merging of many pre-tokens at once.

All pre-tokens of a batch lie end to end in one symbol array. Each round finds
every pre-token's lowest-rank neighbouring pair and merges all its occurrences
at the same time, until no pre-token has a pair left that merges.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from unicodedata import category, normalize

import numpy as np
import regex
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

from docledger.llm.text_arrays import distinct, gathered, range_hashes

_WRITTEN_SMALL = Sequence([NFC(), Lowercase()])
LETTER, DIGIT, WHITE, OTHER = 1, 2, 3, 0
_NEVER = np.int32(2**31 - 1)
REMEMBERED = 300_000
_SHIFT = np.uint64(20)
_EMPTY = np.uint64(2**64 - 1)


_KINDS = ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (WHITE, r"\p{White_Space}+"))


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Letter, digit, white space or other for every code point."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in _KINDS:
        for m in regex.finditer(pattern, every):
            gap = lambda i: i if i < 0xD800 else i + 0x800  # the surrogates hold no characters
            classes[gap(m.start()) : gap(m.end() - 1) + 1] = kind
    return classes


@lru_cache(1)
def newer_characters() -> np.ndarray:
    """Which code points Unicode has assigned since the version that Python knows."""
    newer = np.zeros(0x110000, bool)
    newer[[c for c in np.flatnonzero(character_classes()).tolist() if category(chr(c)) == "Cn"]] = True
    return newer


@lru_cache(1)
def split_classes() -> np.ndarray:
    """Character classes as the library's splitting patterns see them, which know an older version of Unicode."""
    classes, newer = character_classes().copy(), np.flatnonzero(newer_characters())
    classes[newer] = OTHER
    for kind, pattern in _KINDS:
        for _, (start, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str("".join(map(chr, newer))):
            classes[newer[start:end]] = kind
    return classes


def written_small(texts: list[str]) -> list[str]:
    """Composed and lower-cased texts; by the library, which is slow, if they have characters new to Python."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if newer_characters()[points].any():
        return [_WRITTEN_SMALL.normalize_str(t) for t in texts]
    return [normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]


class PairTable:
    """Rank and merged symbol for symbol pairs, found by two hashed arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = (left.astype(np.uint64) << _SHIFT) | right.astype(np.uint64)
        self.merged = merged.astype(np.int32)
        self.levels, rest, random = [], np.arange(len(keys)), np.random.default_rng(3)
        while len(rest):
            factor = random.integers(1, 2**63, dtype=np.uint64) | np.uint64(1)
            bits = max(4, int(len(rest) * 3).bit_length())
            slot = (keys[rest] * factor) >> np.uint64(64 - bits)
            table = np.full(1 << bits, -1, np.int64)
            table[slot] = rest
            held = np.full(1 << bits, _EMPTY)
            held[table >= 0] = keys[table[table >= 0]]
            self.levels.append((factor, np.uint64(64 - bits), held, table.astype(np.int32)))
            rest = rest[table[slot] != rest]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << _SHIFT) | right.astype(np.uint64)
        found, rest = np.full(len(keys), _NEVER), None
        for factor, shift, held, table in self.levels:
            slot = (keys * factor) >> shift
            there = held[slot]
            hit = np.flatnonzero(there == keys)
            found[hit if rest is None else rest[hit]] = table[slot[hit]]
            other = np.flatnonzero((there != keys) & (there != _EMPTY))
            keys, rest = keys[other], other if rest is None else rest[other]
        return found


class BytePairs:
    """The byte-pair vocabulary of a tokenizer file, given as its JSON text.

    Handles byte-level vocabularies of two kinds: with spaces kept in front of
    words, and lower-casing with white space dropped and word ends marked.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        end = spec["model"].get("end_of_word_suffix") or ""
        self.drops_spaces = bool(end)
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        shown = [chr(b) if b in plain else chr(next(others)) for b in range(256)]
        byte_of = {c: b for b, c in enumerate(shown)}
        self.piece = {i: bytes(byte_of.get(c, 0) for c in t) for t, i in vocabulary.items()}
        self.inner = np.array([vocabulary[c] for c in shown], np.int32)
        self.last = np.array([vocabulary[c + end] for c in shown], np.int32)
        self.memory = (np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.table = PairTable(
            np.array([vocabulary[a] for a, _ in pairs]),
            np.array([vocabulary[b] for _, b in pairs]),
            np.array([vocabulary[a + b] for a, b in pairs]),
        )

    def decode(self, ids: list[int]) -> str:
        """The text of some token ids of a vocabulary that keeps spaces."""
        return b"".join(map(self.piece.__getitem__, ids)).decode("utf-8", "surrogatepass")

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pre-tokens given as bytes end to end; returns their symbols end to end and the counts."""
        counts = lengths.astype(np.int64).copy()
        symbols = self.inner[data]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[data[ends - 1]]
        open_ = np.arange(len(lengths))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), _NEVER)
        ranks[:-1] = self.table.ranks(symbols[:-1], symbols[1:])
        ranks[ends - 1] = _NEVER
        size = counts.copy()
        while len(open_):
            starts = np.cumsum(size) - size
            best = np.minimum.reduceat(ranks, starts)
            live = best < _NEVER
            if not live.all():
                over, keep = ~live, np.repeat(live, size)
                done.append((open_[over], symbols[~keep]))
                counts[open_[over]] = size[over]
                symbols, ranks = symbols[keep], ranks[keep]
                open_, size, best = open_[live], size[live], best[live]
                if not len(open_):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, size))
            follows = np.zeros(len(at), bool)
            follows[1:] = at[1:] == at[:-1] + 1
            if follows.any():  # a run of one symbol: merge its pairs from the left
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(follows, 0, place))
                at = at[(place - run) % 2 == 0]
            symbols[at] = self.table.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            owner = np.repeat(np.arange(len(size)), size)[at]
            size = size - np.bincount(owner, minlength=len(size))
            ends = np.cumsum(size) - 1
            at = at - np.arange(len(at))  # where each merged symbol stands after the removals
            symbols, ranks = symbols[keep], ranks[keep]
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[near < len(symbols) - 1]
            ranks[near] = self.table.ranks(symbols[near], symbols[near + 1])
            ranks[ends] = _NEVER
        order = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        flat = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int32)
        held = np.zeros(len(lengths), np.int64)
        held[order] = np.cumsum(counts[order]) - counts[order]
        return gathered(flat, held, counts), counts

    def _merged(
        self, keys: np.ndarray, points: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A symbol array, and where in it each of the different pre-tokens begins and how many it has.

        The first pre-tokens met are remembered, so later batches merge only the others.
        """
        known, symbols, begins, counts = self.memory
        at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
        new = np.flatnonzero(known[at] != keys) if len(known) else np.arange(len(keys))
        begin, count = (begins[at], counts[at]) if len(known) else (np.zeros((2, len(keys)), np.int64))
        if len(new):
            data, sizes = _encoded(gathered(points, starts[new], widths[new]), widths[new])
            more, count[new] = self.merge(data, sizes)
            begin[new] = len(symbols) + np.cumsum(count[new]) - count[new]
            symbols = np.concatenate([symbols, more])
            if len(known) < REMEMBERED and len(more) < 8 * REMEMBERED:
                every = np.concatenate([known, keys[new]])
                order = np.argsort(every)
                both = (np.concatenate(x)[order] for x in ((begins, begin[new]), (counts, count[new])))
                self.memory = (every[order], symbols, *both)
        return symbols, begin, count

    def _pre_tokens(self, points: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every pre-token; ``edges`` are the starts of the non-empty texts."""
        n = len(points)
        kind = (split_classes() if self.drops_spaces else character_classes())[points]
        first = np.zeros(n + 1, bool)
        first[edges] = first[n] = True
        cut = first.copy()
        cut[1:n] |= kind[1:] != kind[:-1]
        white = kind == WHITE
        if self.drops_spaces:
            cut[:n] |= kind == DIGIT
        else:
            # The last of several spaces goes with the word after it; other white space stands alone there.
            before_word = np.flatnonzero(white[:-1] & ~white[1:] & ~first[1:n])
            cut[before_word] = True
            cut[before_word[points[before_word] == 32] + 1] = False
        quote = np.flatnonzero((points == 39) & cut[:n])
        quote = quote[quote + 1 < n]
        quote = quote[(kind[quote + 1] == LETTER) & ~first[quote + 1]]
        for i in quote.tolist():
            tail = "".join(map(chr, points[i + 1 : i + 3].tolist()))
            size = 1 if tail[0] in "stmd" else 2 if tail in ("re", "ve", "ll") and not first[i + 2] else 0
            if size:
                cut[i + 1] = False
                cut[i + 1 + size] = True
        at = np.flatnonzero(cut)
        starts, ends = at[:-1], at[1:]
        if self.drops_spaces:
            word = ~white[starts]
            starts, ends = starts[word], ends[word]
        return starts, ends

    def encode(self, texts: list[str], ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end (empty unless asked for), and each text's token count."""
        parts, owners, marks = texts, np.arange(len(texts)), []
        if any("<|" in t for t in texts):
            parts, own = [], []
            for k, text in enumerate(texts):
                at = 0
                for m in self.special_pattern.finditer(text):
                    parts += [text[at : m.start()], ""]
                    own += [k, k]
                    marks.append((len(parts) - 1, self.special[m[0]]))
                    at = m.end()
                parts.append(text[at:])
                own.append(k)
            owners = np.array(own)
        if self.drops_spaces:

            parts = written_small(parts)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.cumsum(lengths) - lengths
        starts, ends = self._pre_tokens(points, offsets[lengths > 0]) if len(points) else (np.zeros(0, np.int64),) * 2
        keys, one, which = distinct(range_hashes(points.astype(np.uint64) + np.uint64(0x51ED27), starts, ends))
        symbols, begins, counts = self._merged(keys, points, starts[one], (ends - starts)[one])
        each = counts[which]
        total = np.concatenate([[0], np.cumsum(each)])
        first = np.searchsorted(starts, np.append(offsets, len(points)))
        per_part = total[first[1:]] - total[first[:-1]]
        out = gathered(symbols, begins[which], each) if ids else np.zeros(0, np.int32)
        if marks:
            place = np.array([p for p, _ in marks])
            if ids:
                out = np.insert(out, (np.cumsum(per_part) - per_part)[place], [i for _, i in marks])
            per_part[place] = 1
        return out, np.bincount(owners, weights=per_part, minlength=len(texts)).astype(np.int64)


def _encoded(points: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of ranges of code points laid end to end, and each range's byte count."""
    data = np.frombuffer(points.astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
    size = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    total = np.concatenate([[0], np.cumsum(size)])
    ends = np.cumsum(widths)
    return data, total[ends] - total[ends - widths]


@lru_cache(2)
def byte_pairs(definition: str) -> BytePairs:
    """The vocabulary of a tokenizer's JSON text, built once in each Python process."""
    return BytePairs(definition)
