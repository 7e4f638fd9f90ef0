"""Language-model scores that sum over all ways to cut words into subwords.

A public tokenizer's vocabulary gives the pieces and their first scores, by rank.
A word's probability is the sum over every segmentation into pieces, found by a
forward recursion in log space; single characters keep any word reachable.  The
scores are then fitted to the corpus: each step counts how often every piece is
expected to occur over all segmentations of all training words.

Texts are read once.  Each task turns its texts into one row per distinct word,
with the texts that hold it.  Everything else works on those rows: a word is
counted, and its lattice summed, once for the whole corpus.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.storage import corpus_table, store, tokenizer_file

STEPS = 2
"""Times that the piece scores are fitted to the corpus."""

END = b"\n"
"""Stands for the end of a text; no word contains it."""

LONGEST_PIECE = 16
CHARACTER_SHARE = 1e-4
"""Probability that a word goes on by single bytes, of which each is equally likely."""

TABLE_BITS = 20
PLACE_BITS = 24
"""Bits for a text's place within a batch."""


def piece_scores(path: str) -> dict[bytes, float]:
    """Pieces of a tokenizer's vocabulary and their share, taken to fall with the rank.

    The vocabulary writes bytes as printable characters and marks a word's end;
    here a word ends with a space.
    """
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    scores: dict[bytes, float] = {}
    for token, rank in vocabulary.items():
        text = token.removesuffix("</w>")
        if all(c in byte_of for c in text):
            piece = bytes(byte_of[c] for c in text) + b" " * token.endswith("</w>")
            if len(piece) <= LONGEST_PIECE:
                scores[piece] = scores.get(piece, 0.0) + 1 / (rank + 100)
    total = sum(scores.values())
    return {piece: score / total for piece, score in scores.items()}


class Lattice:
    """All segmentations of words into pieces, for many words at a time."""

    def __init__(self, pieces: list[bytes], shares: np.ndarray):
        self.pieces, self.logs = pieces, np.log(np.maximum(shares, 1e-12))
        self.by_length = {}
        lengths = defaultdict(list)
        for number, piece in enumerate(pieces):
            lengths[len(piece)].append(number)
        for length, numbers in lengths.items():
            codes = self._codes(np.frombuffer(b"".join(pieces[n] for n in numbers), np.uint8).reshape(-1, length))
            order = np.argsort(codes)
            known = np.zeros(1 << TABLE_BITS, bool)
            known[codes >> np.uint64(64 - TABLE_BITS)] = True
            self.by_length[length] = codes[order], np.array(numbers)[order], known

    @staticmethod
    def _extend(code: np.ndarray, column: np.ndarray) -> np.ndarray:
        code = (code ^ column) * np.uint64(0x9E3779B97F4A7C15)
        return code ^ (code >> np.uint64(29))

    @classmethod
    def _codes(cls, rows: np.ndarray) -> np.ndarray:
        code = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            code = cls._extend(code, column)
        return code

    def arcs(self, rows: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, pieces) of the pieces in words of one length."""
        found = []
        for start in range(rows.shape[1]):
            own = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, min(rows.shape[1], start + LONGEST_PIECE) + 1):
                own = self._extend(own, rows[:, end - 1])
                if end - start in self.by_length:
                    codes, numbers, known = self.by_length[end - start]
                    maybe = np.flatnonzero(known[own >> np.uint64(64 - TABLE_BITS)])
                    at = np.minimum(np.searchsorted(codes, own[maybe]), len(codes) - 1)
                    hit = codes[at] == own[maybe]
                    if hit.any():
                        found.append((start, end, maybe[hit], numbers[at[hit]]))
        return found

    def forward(self, rows: np.ndarray, arcs: list) -> np.ndarray:
        """Log of the summed probability of all ways to reach each position."""
        reach = np.full((rows.shape[1] + 1, len(rows)), -np.inf)
        reach[0] = 0
        single = np.log(CHARACTER_SHARE / 256)
        by_end = defaultdict(list)
        for arc in arcs:
            by_end[arc[1]].append(arc)
        for end in range(1, rows.shape[1] + 1):
            reach[end] = reach[end - 1] + single
            for start, _, at, pieces in by_end[end]:
                reach[end, at] = np.logaddexp(reach[end, at], reach[start, at] + self.logs[pieces])
        return reach

    def expected(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected over all segmentations of the weighted words."""
        arcs = self.arcs(rows)
        reach = self.forward(rows, arcs)
        rest = np.full_like(reach, -np.inf)
        rest[-1] = 0
        by_start = defaultdict(list)
        for arc in arcs:
            by_start[arc[0]].append(arc)
        counts, single = np.zeros(len(self.pieces)), np.log(CHARACTER_SHARE / 256)
        for start in reversed(range(rows.shape[1])):
            rest[start] = rest[start + 1] + single
            for _, end, at, pieces in by_start[start]:
                through = self.logs[pieces] + rest[end, at]
                rest[start, at] = np.logaddexp(rest[start, at], through)
                counts += np.bincount(pieces, weights[at] * np.exp(reach[start, at] + through - reach[-1, at]),
                                      len(self.pieces))
        return counts


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, bytes as rows) of the words of each length; each ends with a space."""
    groups = defaultdict(list)
    for place, word in enumerate(words):
        groups[len(word)].append(place)
    for length, places in groups.items():
        rows = np.frombuffer(b"".join(words[p] + b" " for p in places), np.uint8)
        yield np.array(places), rows.reshape(-1, length + 1)


def count_words(docs: DataFrame, trained: Column, id_col: str, text_col: str) -> DataFrame:
    """Rows per text (``word`` is NULL) and per distinct word of a batch of texts, stored.

    ``part`` and ``place`` number the texts; a word's row lists the places that
    hold it, each with how often above ``PLACE_BITS``, and its occurrences in
    texts to learn from.
    """
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"), trained.alias("_trained"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [[*t.encode().lower().split(), END] for t in batch.column(1).to_pylist()]
            n, sizes = len(texts), np.fromiter(map(len, texts), np.int64, len(texts))
            learn = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            coded = pa.array([w for ws in texts for w in ws], pa.binary()).dictionary_encode()
            keys, times = np.unique(coded.indices.to_numpy().astype(np.int64) * max(n, 1) + np.repeat(np.arange(n), sizes),
                                    return_counts=True)
            word, place = np.divmod(keys, max(n, 1))
            total = len(coded.dictionary)
            cuts = pa.array(np.searchsorted(word, np.arange(total + 1)), pa.int32())
            none = lambda kind, k: pa.nulls(k, kind)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([part] * n, pa.int64()), pa.array(range(n), pa.int32()),
                pa.array(sizes), none(pa.binary(), n), none(pa.int64(), n), none(pa.list_(pa.int64()), n)], names)
            yield pa.RecordBatch.from_arrays([
                none(batch.schema.field(0).type, total), pa.array([part] * total, pa.int64()), none(pa.int32(), total),
                none(pa.int64(), total), coded.dictionary,
                pa.array(np.bincount(word, times * learn[place], total).astype(np.int64)),
                pa.ListArray.from_arrays(cuts, pa.array(place + (times << PLACE_BITS)))], names)
            part += 1

    names = [id_col, "part", "place", "n_tokens", "word", "trained", "places"]
    return store(rows.mapInArrow(count, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, part long, place int, "
                                        "n_tokens long, word binary, trained long, places array<long>"),
                 "words")


def fit_pieces(counts: DataFrame, scores: dict[bytes, float], steps: int = STEPS) -> dict[bytes, float]:
    """Piece shares fitted to (``word``, ``c``); only the table of pieces comes to the driver.

    Every training word counts once: the pieces are for words that are new or rare.
    """
    pieces = list(scores)
    shares = np.array([scores[p] for p in pieces])
    for _ in range(steps):
        sent = counts.sparkSession.sparkContext.broadcast((pieces, shares))

        def expect(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            lattice, counted = Lattice(*sent.value), np.zeros(len(sent.value[0]))
            for words, weights in batched(batches):
                for at, rows in by_length(words):
                    counted += lattice.expected(rows, weights[at])
            used = np.flatnonzero(counted)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counted[used])], ["piece", "n"])

        found = counts.where("c > 0").select("word", F.lit(1.0).alias("weight")).mapInArrow(expect, "piece long, n double") \
            .groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        new = np.full(len(pieces), 0.01)
        new[found.column(0).to_numpy()] += found.column(1).to_numpy()
        shares = new / new.sum() * (1 - CHARACTER_SHARE)
    return dict(zip(pieces, shares.tolist(), strict=True))


AT_ONCE = 20_000


def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and their numbers, many at a time."""
    words, numbers = [], []
    for batch in batches:
        words += batch.column(0).to_pylist()
        numbers.append(batch.column(1).to_numpy())
        if len(words) >= AT_ONCE:
            yield words, np.concatenate(numbers)
            words, numbers = [], []
    if words:
        yield words, np.concatenate(numbers)


def score_words(counts: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """(``word``, ``c``, ``lattice``): the natural log of each word's summed probability."""
    sent = counts.sparkSession.sparkContext.broadcast((list(scores), np.array(list(scores.values()))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*sent.value)
        for words, numbers in batched(batches):
            logs = np.zeros(len(words))
            for at, rows in by_length(words):
                logs[at] = lattice.forward(rows, lattice.arcs(rows))[-1]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(numbers), pa.array(logs)],
                                             ["word", "c", "lattice"])

    return counts.select("word", "c").mapInArrow(score, "word binary, c long, lattice double")


def score_texts(docs: DataFrame, trained: Column, vocabulary: str | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where ``trained`` holds.

    Returns the id, ``n_tokens`` (words and an end), ``n_known`` (tokens that the
    training rows have), ``train_tokens``, ``base_score`` (smoothed word counts)
    and ``score``.  A training word is also a piece of its own: its count is
    joined by the lattice's probability, weighted by the number of distinct
    words.  A NULL or empty text has an end alone; repeated rows are scored alike.
    """
    rows = count_words(docs, trained, id_col, text_col)
    words = rows.where("word IS NOT NULL")
    counts = store(words.groupBy("word").agg(F.sum("trained").alias("c")), "word-counts")
    total, distinct = counts.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    scores = fit_pieces(counts, piece_scores(vocabulary or tokenizer_file("word_bpe_49k.json")))
    base = F.log10((F.col("c") + 0.5) / (total + 0.5 * (distinct + 1)))
    # A long word's probability is too small for a double, so unseen words stay in log space.
    own = F.when(F.col("c") > 0, F.log10((F.col("c") + (distinct + 1) * F.exp("lattice")) / (total + distinct + 1))) \
        .otherwise((F.col("lattice") + math.log(distinct + 1) - math.log(total + distinct + 1)) / math.log(10))
    scored = score_words(counts, scores).select("word", (F.col("c") > 0).cast("int").alias("known"),
                                                base.alias("base"), own.alias("own"))
    held = words.select("word", "part", "places").join(scored, "word")
    times = F.shiftright("at", PLACE_BITS)
    sums = held.select("part", F.explode("places").alias("at"), "known", "base", "own").groupBy(
        "part", F.col("at").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("place")).agg(
        F.sum(times * F.col("known")).alias("n_known"), F.sum(times * F.col("base")).alias("base_score"),
        F.sum(times * F.col("own")).alias("score"))
    texts = rows.where("word IS NULL").select(id_col, "part", "place", "n_tokens")
    return texts.join(sums, ["part", "place"]).select(
        id_col, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; one in five, by a checksum of the id, isn't learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = corpus_table(spark, folder, "documents")
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                               "train_tokens", "base_score", "score")
