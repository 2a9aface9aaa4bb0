"""Quality rules in DataFrame expressions: repetition counts and an n-gram likelihood ratio.

The likelihood ratio compares two multinomials over hashed n-grams: one of
trusted documents, one of the whole corpus. A document whose n-grams are much
rarer among trusted documents than in the corpus is rejected. The n-grams are
pairs of neighbouring words' last two characters, which also say something
about words that were never seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
BUCKETS = 1 << 16
TRUSTED_DOCUMENTS = 20_000
LEAST_RATIO = -0.8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _held(df: DataFrame, **columns: Column) -> DataFrame:
    # A generator keeps the optimizer from copying these expressions into every later use of them.
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def _ngrams(words: Column) -> Column:
    """The bucket of each word's ending together with the ending before it."""
    ends = F.transform(words, lambda w: F.substring(w, -2, 2))
    return F.transform(
        F.arrays_zip(F.concat(F.array(F.lit("")), ends).alias("a"), F.concat(ends, F.array(F.lit(""))).alias("b")),
        lambda x: F.pmod(F.xxhash64(x["a"], x["b"]), F.lit(BUCKETS)).cast("int"),
    )


def ngram_ratios(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-likelihood ratio of every n-gram bucket, trusted documents against all of ``docs``.

    ``trusted`` lists ids of documents known to be good. The trusted side learns
    from at most 20,000 of them, those with the lowest hashes; the corpus side
    counts every document. Returns one row for each of the 65,536 buckets.
    """
    few = trusted.select(F.col(id).alias("known")).where("known is not null").distinct()
    few = few.orderBy(F.xxhash64("known"), "known").limit(TRUSTED_DOCUMENTS)
    marked = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(few), F.col("id") == F.col("known"), "left")
    grams = marked.select(F.col("known").isNotNull().cast("long").alias("good"), F.explode(_ngrams(_words(F.col("text")))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    # The corpus gets one more of each n-gram; the trusted side leans on the corpus by a tenth of that weight.
    every = every.withColumns({"n": F.col("n") + 1, "all": F.sum(F.col("n") + 1).over(Window.partitionBy()), "all_good": F.sum("good").over(Window.partitionBy())})
    lean, share = BUCKETS / 10, F.col("n") / F.col("all")
    return every.select("bucket", F.log((F.col("good") + lean * share) / (F.col("all_good") + lean) / share).alias("ratio"))


def judge_quality(docs: DataFrame, ratios: DataFrame, text: str = "text", least: float = LEAST_RATIO) -> DataFrame:
    """Add repetition measures and a verdict to every document.

    Words are runs between ASCII white space; a null text has none. Adds

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``)
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in windows of eight words that occur twice or more
    * ``base_failed``: fewer than 20 words, or over 30 % repeated
    * ``ratio``: the mean log-likelihood ratio of its n-grams
    * ``kept``: not ``base_failed`` and ``ratio`` at least ``least``

    A column that has one of these names is replaced; all rows stay.
    """
    added = {*MEASURES, "base_failed", "ratio", "kept"}
    docs = docs.select([c for c in docs.columns if c.lower() not in added])
    row = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    df = _held(row, w=_words(F.col("t")))
    df = _held(df, h=F.transform("w", lambda w: F.xxhash64(w)), n=F.size("w").cast("long"))
    starts = F.when(F.col("n") >= 8, F.sequence(F.lit(1), F.col("n").cast("int") - 7)).otherwise(F.array().cast("array<int>"))
    df = _held(df, v=F.transform(starts, lambda i: F.xxhash64(F.slice("h", i, 8))))
    # Windows that occur again stand side by side once sorted; few texts have any.
    repeats = F.size(F.array_distinct("v")) < F.size("v")
    by_hash = F.array_sort(F.transform("v", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = _held(df, s=F.when(repeats, by_hash).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    same = lambda x, k: F.coalesce(F.get("s", k)["h"] == x["h"], F.lit(False))
    again = F.filter("s", lambda x, k: same(x, k - 1) | same(x, k + 1))
    df = _held(df, p=F.array_sort(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("p", lambda i, k: F.least(F.lit(8), F.coalesce(F.get("p", k + 1) - i, F.lit(8)))), F.lit(0).cast("long"), lambda a, x: a + x
    )
    lines = F.filter(F.split("t", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    # One number for each bucket, so 65,536 of them for a corpus of any size, travel as a constant of the plan.
    table = F.split(F.lit(",".join(f"{r['ratio']:.4f}" for r in ratios.orderBy("bucket").collect())), ",").cast("array<double>")
    total = F.aggregate(_ngrams(F.col("w")), F.lit(0.0), lambda a, b: a + F.get(table, b))
    df = _held(
        df,
        word_chars=F.length(F.translate("t", " \t\n\x0b\f\r", "")).cast("long"),
        n_symbols=(F.length("t") - F.length(F.translate("t", "#*$%&|<>", ""))).cast("long"),
        lines=lines,
        n_repeat_words=covered,
        ratio=total / (F.col("n") + 1),
    )
    df = df.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).withColumnRenamed("n", "n_words")
    df = df.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    return df.select("row.*", *MEASURES, "base_failed", "ratio", (~F.col("base_failed") & (F.col("ratio") >= least)).alias("kept"))


def keep_good(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text", least: float = LEAST_RATIO) -> DataFrame:
    """The documents that the quality rules keep, with their columns as they are."""
    wrapped = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    judged = judge_quality(wrapped, ngram_ratios(docs, trusted, id, text), least=least)
    return judged.where("kept").select("document.*")
