"""Remove personal data and the words that give it away.

Patterns find emails, addresses, card and phone numbers. The words of the same
documents are then judged by information theory: how much a word's presence says
about a particular person's data (pointwise mutual information), as a share of
all there is to say about it (information content). A word that gives away most
of it is hidden at every place in the documents that hold that data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.llm.spans import Span, digest, listed, replaced_text
from docledger.llm.text_arrays import pieces
from docledger.sources.tables import shared_dir

KINDS = ("email", "ip", "card", "phone", "word")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = regex.compile(r"\p{L}{3,}")
FEW = 1 << 20
FREQUENT = 1 << 17


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card and phone numbers of a text."""
    found: list[Span] = []
    at = text.find("@")
    free = 0
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        m = _HOST.match(text, at) if start < at else None
        if m:
            found.append(("email", start, m.end()))
        free = m.end() if m else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def words_beside(text: str, spans: list[Span]) -> Iterator[re.Match[str]]:
    """All words of a text outside its personal data."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if end > at:
            parts += [text[at:start], " " * (end - max(at, start))]
            at = end
    return _WORD.finditer("".join([*parts, text[at:]]))


def name_words(text: str, spans: list[Span]) -> set[str]:
    """Words of a text that look like a name of whoever its personal data belongs to, lower-cased.

    Those are words that share letters with an email address, and words written
    with a capital inside a sentence. The latter tell nothing in a text that writes
    more than a fifth of its words so, as German does.
    """
    parts = {p for kind, a, b in spans if kind == "email" for p in re.findall("[a-z]{3,}", text[a:b].split("@")[0].lower())}
    named, inside, capital = set(), 0, set()
    for m in words_beside(text, spans):
        word = m[0].lower()
        if any(p in word or word in p for p in parts):
            named.add(word)
        before = text[max(0, m.start() - 3) : m.start()].rstrip(" ")[-1:]
        if before.isalnum() or before in tuple(",;()\"'"):
            inside += 1
            if m[0].istitle():
                capital.add(word)
    return named | capital if 5 * len(capital) <= inside else named


def word_spans(text: str, spans: list[Span], hidden: list[str] | None) -> list[Span]:
    """Every place of the ``hidden`` words in a text, outside its personal data."""
    wanted = set(hidden or ())
    return [("word", *m.span()) for m in words_beside(text, spans) if m[0].lower() in wanted] if wanted else []


def _as_structs(rows: list[list[tuple]], names: str) -> pa.Array:
    names = names.split()
    kinds = pa.struct([(n, pa.int32() if n in ("start", "end") else pa.string()) for n in names])
    return pa.array([[dict(zip(names, x, strict=True)) for x in row] for row in rows], pa.list_(kinds))


def _different(texts: DataFrame) -> tuple[DataFrame, int]:
    """Each text (``key``, ``text``) once, and their number. Only texts with copies are dealt out, if those are few."""
    keys = texts.groupBy("key").agg(F.count("*").alias("n")).checkpoint()
    total, n_copied = keys.agg(F.count("*"), F.count_if(F.col("n") > 1)).first()
    if n_copied > FEW:
        return texts.dropDuplicates(["key"]), total
    copied = F.broadcast(keys.where("n > 1").select("key"))
    once = texts.join(copied, "key", "left_anti")
    return once.unionByName(texts.join(copied, "key", "left_semi").dropDuplicates(["key"])), total


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n_word``, the number of ``texts`` that hold it; every task sums before it sends."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for piece in pieces(batch, "text"):
                for text in piece.column("text").to_pylist():
                    counts.update({m[0].lower() for m in words_beside(text, personal_spans(text))})
                if len(counts) > FEW:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(scan, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_word"))


def _holders(texts: DataFrame) -> DataFrame:
    """``key``, ``values`` (personal data) and ``words`` (and which are ``named``) of each text that holds personal data."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                keys, values, words = [], [], []
                for key, text in zip(piece.column("key").to_pylist(), piece.column("text").to_pylist(), strict=True):
                    if spans := personal_spans(text):
                        keys.append(key)
                        values.append(list({f"{k}:{re.sub('[^a-z0-9@.]', '', text[a:b].lower())}" for k, a, b in spans}))
                        names = name_words(text, spans)
                        words.append([{"word": w, "named": w in names} for w in {m[0].lower() for m in words_beside(text, spans)}])
                lists = (pa.list_(pa.string()), pa.list_(pa.struct([("word", pa.string()), ("named", pa.bool_())])))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *map(pa.array, (values, words), lists)], ["key", "values", "words"])

    return texts.select("key", "text").mapInArrow(scan, "key string, values array<string>, words array<struct<word:string,named:boolean>>")


def revealing_words(docs: DataFrame, text: str = "text", share: float = 0.8, support: int = 1) -> DataFrame:
    """``key`` (MD5 of a text) and ``words``, the lower-cased words in it that give away its personal data.

    A word reveals a value if their mutual information is at least ``share`` of
    the value's information content, and at least ``support`` texts hold both. A
    single text that holds both says little, as any rare word would pass. There only
    words that look like a name count (:func:`name_words`).
    Words, values and pairs are all counted in different texts, so copies of a
    text count once. Texts without such words have no row.
    """
    shared_dir(docs.sparkSession)
    texts, total = _different(docs.select(F.md5(F.col(text)).alias("key"), F.col(text).alias("text")).where("text is not null"))
    total = F.lit(float(max(1, total)))
    words = _word_counts(texts).checkpoint()
    holders = _holders(texts).checkpoint()
    held = holders.select("key", F.explode("values").alias("value"))
    values = held.groupBy("value").agg(F.count("*").alias("n_value"))
    # Values that stand in one text only share all its figures, so the text stands for them.
    owner = F.when(F.col("n_value") > 1, F.col("value")).otherwise(F.col("key"))
    owners = held.join(values, "value").select("key", owner.alias("owner"), "n_value").distinct()
    owners = owners.groupBy("key").agg(F.collect_list(F.struct("owner", "n_value")).alias("owners"))

    content = F.log2(total / F.col("n_value"))
    mutual = lambda n_both: F.log2(n_both * total / (F.col("n_value") * F.col("n_word")))
    # A hair below the limit, as equal figures may differ in their last digit.
    enough = lambda n_both: mutual(n_both) >= share * content - 1e-9
    # Frequent words pair with nearly every value; most are too frequent to reveal it even if they always stood with it.
    frequent = F.broadcast(words.orderBy(F.desc("n_word"), "word").limit(FREQUENT))
    pairs = holders.join(owners, "key").select("key", "words", F.inline("owners")).where(content > 0)
    pairs = pairs.select("key", "owner", "n_value", F.inline("words")).join(frequent, "word", "left")
    pairs = pairs.where(F.col("n_word").isNull() | enough(F.col("n_value"))).drop("n_word")
    together = pairs.groupBy("owner", "word", "n_value").agg(F.count("*").alias("n_both"), F.max("named").alias("named"))
    together = together.where((F.col("n_both") >= support) & ((F.col("n_both") > 1) | F.col("named")))
    reveals = together.join(words, "word").where(enough(F.col("n_both"))).select("owner", "word")
    return pairs.join(reveals, ["owner", "word"]).groupBy("key").agg(F.collect_set("word").alias("words"))


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", share: float = 0.8, support: int = 1) -> DataFrame:
    """Personal data of every row: counts by kind, a digest of the pattern spans, and all spans.

    ``spans`` lists ``kind:start:end``, with revealing words as kind ``word``.
    Null and empty texts have none. All rows stay, repeated ones included.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = piece.column("text").to_pylist()
                spans = [personal_spans(t or "") for t in texts]
                # Words are looked up later, and only in texts with personal data.
                kept = pa.array([t if s else None for t, s in zip(texts, spans, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("key"), kept, _as_structs(spans, "kind start end")], ["id", "key", "text", "spans"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = [[(s["kind"], s["start"], s["end"]) for s in row] for row in batch.column("spans").to_pylist()]
            words = [word_spans(*row) for row in zip(batch.column("text").to_pylist(), base, batch.column("words").to_pylist(), strict=True)]
            counts = [pa.array([sum(s[0] == kind for s in row) for row in base], pa.int64()) for kind in KINDS[:4]]
            texts = [pa.array([digest(b, KINDS) for b in base]), pa.array([listed(b + w, KINDS) for b, w in zip(base, words, strict=True)])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *counts, *texts], [id, *(f"n_{k}" for k in KINDS[:4]), "base_sha256", "spans"])

    rows = docs.select(F.col(id).alias("id"), F.md5(F.col(text)).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {kind}, key string, text string, spans array<struct<kind:string,start:int,end:int>>")
    joined = found.join(revealing_words(docs, text, share, support), "key", "left").select("id", "text", "spans", "words")
    return joined.mapInArrow(finish, f"`{id}` {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def sanitise(docs: DataFrame, text: str = "text", share: float = 0.8, support: int = 1) -> DataFrame:
    """Replace personal data by ``<email>``, ``<ip>``, ``<card>`` or ``<phone>``, and revealing words by ``<word>``.

    Texts without personal data, null ones and all other columns stay as they are.
    """
    words = revealing_words(docs, text, share, support)
    rows = docs.select(F.struct("*").alias("row"), F.md5(F.col(text)).alias("key"), F.col(text).alias("text")).join(words, "key", "left")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = []
            for value, more in zip(batch.column("text").to_pylist(), batch.column("words").to_pylist(), strict=True):
                spans = personal_spans(value or "")
                spans += word_spans(value, spans, more)
                new.append(replaced_text(value, spans) if spans else value)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(new, pa.string())], ["row", "text"])

    schema = f"row {docs.select(F.struct('*').alias('row')).schema['row'].dataType.simpleString()}, text string"
    clean = rows.select("row", "text", "words").mapInArrow(scan, schema)
    return clean.select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
