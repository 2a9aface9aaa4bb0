"""Marked ranges of a text, in code points with exclusive ends."""

from __future__ import annotations

from hashlib import sha256

Span = tuple[str, int, int]


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of all spans, by start and then by the order of ``kinds``."""
    place = {k: i for i, k in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(set(spans), key=lambda s: (s[1], place[s[0]], s[2])))


def digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    return sha256(listed(spans, kinds).encode()).hexdigest()


def replaced_text(text: str, spans: list[Span]) -> str:
    """The text with each run of touching or overlapping spans replaced by ``<kind>`` of its first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
