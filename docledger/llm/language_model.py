"""A hidden Markov language model over the words of a corpus.

Latent states emit words, each with a probability of its own in every state.
They are learned by Baum-Welch, with expected counts summed over all partitions
in every round. At first the rarer words count as one. The last round then gives
each of them probabilities of its own, which are joined to the texts that hold it,
so the vocabulary has no bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.llm.resampling import lowest_drawn
from docledger.llm.text_arrays import distinct, mixed, pieces, word_hashes, words
from docledger.sources.tables import output_dir, shared_dir, write_table

STATES = 4
ROUNDS = 6
# Words with probabilities of their own from the first round on, and words whose final ones are broadcast.
LEARNED_FIRST = (1 << 16) - 1
FREQUENT = 1 << 18
STRETCH = 256
SCORES = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
END = np.uint64(0x5BD1E995C0FFEE11)


class Markov(NamedTuple):
    """Probabilities of the first state, of each next state, and of each word (rows) in each state."""

    first: np.ndarray
    after: np.ndarray
    emits: np.ndarray


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's lower-cased words and its end, and where each text begins."""
    found = words(column)
    first = found.first + np.arange(len(found.first))
    return np.insert(word_hashes(found), found.first[1:], END), first


class Stretches:
    """Sequences cut into stretches of up to 256 words, longest first.

    One array operation then handles the same step of all stretches. What a stretch
    needs to know of the words before and after it is passed on exactly, so the cuts
    change no result.
    """

    def __init__(self, first: np.ndarray):
        self.count = -(-np.diff(first) // STRETCH)
        self.text = np.repeat(np.arange(len(self.count)), self.count)
        self.head = np.cumsum(self.count) - self.count
        starts = first[self.text] + (np.arange(len(self.text)) - self.head[self.text]) * STRETCH
        lengths = np.minimum(STRETCH, first[self.text + 1] - starts)
        self.order = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(-lengths[self.order], -np.arange(lengths.max(initial=0)), "left")
        # Each step's words lie side by side: where they come from, and where the steps begin and end.
        ends = np.cumsum(running)
        self.places = starts[self.order][np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - running, running)] + np.repeat(np.arange(len(running)), running)
        self.steps = list(zip((ends - running).tolist(), ends.tolist(), strict=True))


def _by_step(model: Markov, words: np.ndarray, cut: Stretches) -> np.ndarray:
    """The chance of each word in every state (rows), in the order of the steps."""
    return np.ascontiguousarray(model.emits.T)[:, words[cut.places]]


def _passed_on(model: Markov, chance: np.ndarray, cut: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State probabilities ahead of each stretch, weights of the states after it, and log10 probability of each text."""
    k, m = len(model.first), len(cut.order)
    # From each state (first axis) to each state (second) through a whole stretch.
    steps, size = np.repeat(np.eye(k, dtype=chance.dtype)[:, :, None], m, axis=2), np.zeros(m)
    for t, (a, b) in enumerate([*cut.steps, (0, m)]):
        n = b - a
        if t < len(cut.steps):
            steps[:, :, :n] = model.after.T @ (steps[:, :, :n] * chance[:, a:b])
        # Sixteen chances multiplied are still far above the smallest number.
        if t % 16 == 15 or t == len(cut.steps):
            total = steps[:, :, :n].sum(axis=(0, 1))
            steps[:, :, :n] /= total
            size[:n] += np.log10(total)
    through, sizes = np.empty((m, k, k)), np.empty_like(size)
    through[cut.order], sizes[cut.order] = steps.transpose(2, 0, 1), size
    ahead, later, score = np.tile(model.first, (m, 1)), np.ones((m, k)), np.zeros(len(cut.count))
    most = int(cut.count.max(initial=0))
    for j in range(most):
        texts = np.flatnonzero(cut.count > j)
        at = cut.head[texts] + j
        come = np.einsum("ni,nij->nj", ahead[at], through[at])
        total = come.sum(axis=1)
        score[texts] += sizes[at] + np.log10(total)
        more = cut.count[texts] > j + 1
        ahead[at[more] + 1] = (come / total[:, None])[more]
    for j in range(most - 1, 0, -1):
        at = cut.head[cut.count > j] + j
        back = np.einsum("nij,nj->ni", through[at], later[at])
        later[at - 1] = back / back.sum(axis=1, keepdims=True)
    return ahead, later, score


def log_likelihoods(model: Markov, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log10 probability of each word sequence, by the scaled forward recursion over its full length."""
    cut = Stretches(first)
    return _passed_on(model, _by_step(model, words, cut), cut)[2]


def expected_counts(model: Markov, words: np.ndarray, first: np.ndarray) -> Markov:
    """Expected uses of every parameter in the sequences, by the forward-backward recursion."""
    cut = Stretches(first)
    chance = _by_step(model, words, cut)
    before, later, _ = _passed_on(model, chance, cut)
    before, later = before[cut.order].T.astype(chance.dtype), later[cut.order].T.astype(chance.dtype)
    goes_on = cut.order + 1 < (cut.head + cut.count)[cut.text[cut.order]]
    ahead, scales = np.empty_like(chance), np.empty_like(chance[0])
    state = before
    for a, b in cut.steps:
        state = (model.after.T @ state[:, : b - a] if a else before) * chance[:, a:b]
        scales[a:b] = state.sum(axis=0)
        state /= scales[a:b]
        ahead[:, a:b] = state
    weights, moves = np.empty_like(chance), np.zeros_like(model.after)
    come = chance[:, :0]
    for a, b in reversed(cut.steps):
        n, still = b - a, come.shape[1]
        back = np.empty((len(model.first), n), chance.dtype)
        # Stretches that end here look on to the next one of their text.
        ends = model.after @ later[:, still:n]
        total = (ahead[:, a + still : b] * ends).sum(axis=0)
        back[:, still:] = ends / total
        moves += (ahead[:, a + still : b] / total * goes_on[still:n]) @ later[:, still:n].T
        moves += ahead[:, a : a + still] @ come.T
        back[:, :still] = model.after @ come
        weights[:, a:b] = ahead[:, a:b] * back
        come = back * chance[:, a:b] / scales[a:b]
    begin = np.zeros(len(model.first))
    if cut.steps:
        begin = weights[:, : cut.steps[0][1]] @ (cut.order == cut.head[cut.text[cut.order]])
    emits = np.stack([np.bincount(words[cut.places], w, len(model.emits)) for w in weights], axis=1)
    return Markov(begin, moves * model.after, emits)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and its count ``c`` over all ``texts``, each text's end included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                different, _, which = distinct(tokens(piece.column("text"))[0])
                yield pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), pa.array(np.bincount(which))], ["word", "c"])

    return texts.select("text").mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _place(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word stands among the sorted ``known`` ones; their number if it is none of them."""
    at = np.searchsorted(known, words)
    return np.where(np.append(known, 0)[at] == words, at, len(known)) if len(known) else at


def _encoded(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """The texts as places of their words among ``known``, two bytes each, so that no round has to split them again."""
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first = tokens(piece.column("text"))
                different, _, which = distinct(hashes.view(np.int64))
                data = _place(sent.value, different).astype(np.uint16)[which]
                binary = pa.Array.from_buffers(pa.large_binary(), len(piece), [None, pa.py_buffer(2 * first), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([binary.cast(pa.binary())], ["words"])

    return write_table(texts.select("text").mapInArrow(encode, "words binary"), f"{output_dir(texts.sparkSession, 'language_model')}/words")


def _decoded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of all texts' words end to end, and where each text begins."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 2
    return np.frombuffer(data, np.uint16)[first[0] : first[-1]], first - first[0]


def _emissions(figures: np.ndarray, in_state: np.ndarray, n: float, v: float) -> np.ndarray:
    """Probability of words in each state, from their count and expected count by state.

    Every state leans a little on the corpus, and has half a count more for
    every word and for the unseen.
    """
    of_state = (figures[:, 1:] + 100 * figures[:, :1] / max(1.0, n)) * (n / (in_state + 100))
    return (of_state + 0.5) / (n + 0.5 * (v + 1))


def _by_word(rows: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of a small table in order, and their figures."""
    found = rows.select("word", *names).toPandas().sort_values("word")
    return found["word"].to_numpy(np.int64), found[names].to_numpy(float)


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The words that occur most often, at most ``limit`` of them; of equally frequent ones all or none."""
    if counts.count() <= limit:
        return counts
    return counts.where(F.col("c") > lowest_drawn(counts, F.col("c"), limit + 1))


def _learn(texts: DataFrame, counts: DataFrame, n: int, states: int, rounds: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """First states, moves, and a table of every word's count ``c`` and expected count by state (``s0``, ...)."""
    names = [f"s{k}" for k in range(states)]
    known, c = _by_word(_most_frequent(counts, LEARNED_FIRST), ["c"])
    # The last line stands for all rarer words together.
    c = np.append(c[:, 0], n - c.sum())
    spread = mixed(np.append(known, 0).view(np.uint64)[:, None] + np.arange(1, states + 1, dtype=np.uint64)) % np.uint64(1000)
    emits = c[:, None] * (0.2 + 1.6 * spread / 1000) / states
    begin, after = np.full(states, 1 / states), np.full((states, states), 0.05 / max(1, states - 1))
    np.fill_diagonal(after, 0.95 if states > 1 else 1.0)
    names, schema = ["c", *names], f"kind int, word long, c long, {', '.join(f'{x} float' for x in names)}"
    # Single precision halves what is sent; Spark adds up in double precision.
    as_batch = lambda kind, words, x: pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(words), kind, np.int32)), pa.array(words), pa.array(x[:, 0].astype(np.int64)), *map(pa.array, x[:, 1:].T.astype(np.float32))], ["kind", "word", *names])
    encoded = _encoded(texts, known)
    for turn in range(rounds):
        last = turn == rounds - 1
        chance = _emissions(np.column_stack([c, emits]), emits.sum(axis=0), n, len(c))
        # Only the ratio between states matters here, so the greatest chance of each word is set to one.
        model = Markov(*(x.astype(np.float32) for x in (begin, after, chance / chance.max(axis=1, keepdims=True))))
        sent = texts.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            uses, shared = np.zeros((len(known) + 1, 1 + states)), np.zeros((1 + states, 1 + states))
            for batch in batches:
                for piece in pieces(batch, "words", 1_500_000):
                    found = expected_counts(sent.value, *_decoded(piece.column("words")))
                    uses[:, 1:] += found.emits
                    shared[:, 1:] += np.vstack([found.first, found.after])
            yield as_batch(0, np.arange(len(uses)), uses)
            yield as_batch(1, np.arange(1 + states), shared)

        def count_each(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            model, shared = sent.value, np.zeros((1 + states, 1 + states))
            for batch in batches:
                for piece in pieces(batch, "text"):
                    hashes, first = tokens(piece.column("text"))
                    different, _, which = distinct(hashes.view(np.int64))
                    found = expected_counts(model._replace(emits=model.emits[_place(known, different)]), which, first)
                    shared[:, 1:] += np.vstack([found.first, found.after])
                    yield as_batch(0, different, np.column_stack([np.bincount(which, minlength=len(different)), found.emits]))
            yield as_batch(1, np.arange(1 + states), shared)

        found = texts.select("text").mapInArrow(count_each, schema) if last else encoded.mapInArrow(count, schema)
        found = found.groupBy("kind", "word").agg(*(F.sum(x).alias(x) for x in names))
        found = write_table(found, f"{output_dir(texts.sparkSession, 'language_model')}/round_{turn}")
        if n:
            moves = _by_word(found.where("kind = 1"), names[1:])[1] + 1
            begin, after = moves[0] / moves[0].sum(), moves[1:] / moves[1:].sum(axis=1, keepdims=True)
            if not last:
                emits = _by_word(found.where("kind = 0"), names[1:])[1]
    return begin, after, found.where("kind = 0 and c > 0").drop("kind")


def score_texts(docs: DataFrame, learns: Column, id: str = "doc_id", text: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every text by a model learned from the rows where ``learns`` is true.

    Returns ``id``, ``held_out`` (not learned from), ``n_tokens`` (words and one
    end), ``n_known`` (those seen in learning), ``train_tokens``, ``base_score``
    (log10 probability by word counts alone, with half a count more for every
    word and for the unseen) and ``score`` (log10 probability by the hidden
    Markov model). A null or empty text is only an end. All rows stay, repeated
    ones and those without an id included. With nothing to learn from, every
    word is unseen.

    The figures of the most frequent words, 262,144 at most, are broadcast. Those of all
    other words stay in a table, which is joined once to the texts that hold them.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    learned = rows.where("learns")
    counts = word_counts(learned).checkpoint()
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    begin, after, table = _learn(learned, counts, n, states, max(1, rounds))
    names = ["c", *(f"s{k}" for k in range(states))]
    in_state = np.array(table.agg(*(F.coalesce(F.sum(x), F.lit(0.0)) for x in names[1:])).first(), float)
    frequent, figures = _by_word(_most_frequent(table, FREQUENT), names)
    sent = docs.sparkSession.sparkContext.broadcast((begin, after, frequent, figures))

    def rarer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value[2]
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first = tokens(piece.column("text"))
                hashes = hashes.view(np.int64)
                rare = np.flatnonzero(_place(known, hashes) == len(known))
                at = np.searchsorted(first, rare, "right") - 1
                yield pa.RecordBatch.from_arrays([piece.column("key").take(pa.array(at)), pa.array(hashes[rare])], ["key", "word"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, after, known, figures = sent.value
        unseen = np.zeros((1, 1 + states))
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first = tokens(piece.column("text"))
                different, _, which = distinct(hashes.view(np.int64))
                # The figures that came along with the texts hold each rarer word once or more.
                came = piece.column("figures").flatten()
                rare, at = np.unique(came.field(0).to_numpy(zero_copy_only=False).astype(np.int64), return_index=True)
                more = np.stack([came.field(k + 1).to_numpy(zero_copy_only=False)[at] for k in range(1 + states)], axis=1)
                of_word = np.vstack([figures, unseen])[_place(known, different)] + np.vstack([more, unseen])[_place(rare, different)]
                per_text = lambda x, first=first, which=which: np.add.reduceat(x[which], first[:-1])
                base = np.log10((of_word[:, 0] + 0.5) / (n + 0.5 * (v + 1)))
                score = log_likelihoods(Markov(begin, after, _emissions(of_word, in_state, n, v)), which, first)
                numbers = [np.diff(first), per_text((of_word[:, 0] > 0).astype(np.int64)), np.full(len(piece), n, np.int64), per_text(base), score]
                held_out = pc.invert(piece.column("learns"))
                yield pa.RecordBatch.from_arrays([piece.column("id"), held_out, *map(pa.array, numbers)], [id, *SCORES])

    # Repeated rows share a key, and with it their rarer words.
    keyed = rows.withColumn("key", F.xxhash64("id", "text"))
    places = keyed.select("key", "text").mapInArrow(rarer, "key long, word long").distinct()
    single = [F.col("c"), *(F.col(x).cast("float").alias(x) for x in names[1:])]
    attached = places.join(table.select("word", *single), "word").groupBy("key").agg(F.collect_list(F.struct("word", *names)).alias("figures"))
    kind = docs.schema[id].dataType.simpleString()
    schema = f"`{id}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return keyed.join(attached, "key", "left").select("id", "learns", "text", "figures").mapInArrow(scan, schema).checkpoint()
