"""Toxicity by compression distance, with a zstandard dictionary for each kind of text.

A window of words compresses better with a dictionary of text of its own kind.
Both dictionaries begin with the same common words, so that ordinary windows
come out equally long.  The toxic one continues with the fragments that toxic
texts use at a much higher rate than ordinary ones, and with words that hold
them; the ordinary one has filler there.  What the windows gain from the toxic
dictionary is evidence, and a text's score is calibrated on the mean gain of all
its windows.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.storage import corpus_table, store

FIT_TEXTS = 3000
"""Labelled texts of each kind that the dictionaries are trained on, at most."""

FIT_TASKS = 32
"""Tasks that share these texts."""

COMMON_WORDS = 20_000
FRAGMENT_LENGTHS = range(4, 13)
MOST_FRAGMENTS = 256
FRAGMENT_WORDS = 8
"""Words in the toxic dictionary for each fragment."""

TIMES_AS_OFTEN = 20
"""How much higher a fragment's rate among the words of toxic texts must be."""

CHANCE = 18.0
"""Evidence, as a natural log, from which a fragment isn't put down to chance or near copies."""

WINDOW_WORDS = 12
UNSEEN_WINDOWS = 3
"""Windows without gain that every text is taken to have besides its own, so that short ones need more evidence."""

GAIN_STEPS = 10
"""Steps for each byte of mean gain."""

TOXIC_SCORE = 0.3

SETTINGS = dict(compression_level=19, min_match=4, strategy=zstandard.STRATEGY_BTOPT, search_log=5, hash_log=17,
                chain_log=17, window_log=21, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False,
                write_checksum=False, write_dict_id=False)


def text_words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def fragments(word: str) -> set[str]:
    """Pieces of a word with the spaces around it."""
    word = f" {word} "
    return {word[at:at + n] for n in FRAGMENT_LENGTHS for at in range(len(word) - n + 1)}


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic) to a text's words: 1 if it is toxic, and how often it has the word, by kind of text."""
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = Counter(text_words(text.as_py()))
            n, none = pa.array(words.values(), pa.int64()), pa.array([0] * len(words), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([int(toxic)] * len(words), pa.int64()), n if toxic else none,
                 none if toxic else n], ["word", "held", "toxic", "ordinary"])


def _pieces_of(words: DataFrame, among: set[str] | None = None) -> DataFrame:
    """(piece, word, held, toxic, ordinary) for each piece of each word, or for those ``among`` given ones."""
    sent = words.sparkSession.sparkContext.broadcast(among)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = sent.value
        for batch in batches:
            found = [(piece, row) for row, word in enumerate(batch.column(0).to_pylist())
                     for piece in (fragments(word) if chosen is None else fragments(word) & chosen)]
            rows = pa.array([row for _, row in found], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([piece for piece, _ in found], pa.string()),
                                              *(column.take(rows) for column in batch.columns)], ["piece", *batch.schema.names])

    return words.mapInArrow(split, "piece string, word string, held long, toxic long, ordinary long")


def toxic_fragments(words: DataFrame, often: float, least: float) -> list[str]:
    """Pieces of words that mark toxic texts, by the texts that each adds.

    ``words`` counts, per word, the toxic texts that hold it, and its occurrences
    in toxic and in ordinary texts.  Rates are compared, so a piece that ordinary
    texts use now and then still counts.  The piece that explains most comes
    first, and the words that it explains count no more.

    Tasks count the pieces; only those that can be chosen, and the words that
    hold them, come to the driver.
    """
    marked = words.where(F.col("toxic") > often * F.col("ordinary"))
    held = _pieces_of(marked).groupBy("piece").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic")).where(
        F.col("held") >= least)
    times_toxic = {r.piece: r.toxic for r in held.select("piece", "toxic").toLocalIterator()}
    elsewhere = {r.piece: r.n for r in _pieces_of(words.where("ordinary > 0"), set(times_toxic)).groupBy("piece").agg(
        F.sum("ordinary").alias("n")).toLocalIterator()}
    able = {piece for piece, n in times_toxic.items() if n > often * elsewhere.get(piece, 0)}
    holders, left, toxic = defaultdict(list), {}, {}
    for r in _pieces_of(marked, able).toLocalIterator():
        holders[r.piece].append(r.word)
        left[r.word], toxic[r.word] = r.held, r.toxic

    def order(piece: str) -> tuple[float, int, str]:
        new = [w for w in holders[piece] if w in left]
        n, times = sum(left[w] for w in new), sum(toxic[w] for w in new)
        return -n if n >= least and times > often * elsewhere.get(piece, 0) else 0, -len(piece), piece

    queue, found = [order(p) for p in holders], []
    heapq.heapify(queue)
    while queue and len(found) < MOST_FRAGMENTS:
        top = heapq.heappop(queue)
        now = order(top[2])
        if now[0] != top[0]:  # some of its words have been explained meanwhile
            heapq.heappush(queue, now)
        elif not now[0]:
            break
        else:
            found.append(top[2])
            for word in holders[top[2]]:
                left.pop(word, None)
    return found


class Gauge:
    """Measures how much better texts compress with the toxic dictionary."""

    def __init__(self, common: bytes, toxic: bytes):
        settings = zstandard.ZstdCompressionParameters(**SETTINGS)
        self.toxic, self.ordinary = (self._compressor(common + end, settings) for end in (toxic, b"\1" * len(toxic)))

    @staticmethod
    def _compressor(text: bytes, settings: zstandard.ZstdCompressionParameters) -> zstandard.ZstdCompressor:
        words = zstandard.ZstdCompressionDict(text.rjust(8, b"\1"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def gain(self, text: str | None) -> int:
        """Mean bytes that all windows gain, in steps; 0 for a text without words."""
        words, gains = text_words(text), []
        for at in range(0, len(words), WINDOW_WORDS):
            window = " ".join(["", *words[at:at + WINDOW_WORDS], ""]).encode()
            gains.append(max(0, len(self.ordinary.compress(window)) - len(self.toxic.compress(window))))
        return GAIN_STEPS * sum(gains) // (len(gains) + UNSEEN_WINDOWS)


@dataclass
class Model:
    """Dictionaries, and the chance of the label for each gain; the last holds for all above."""

    common: bytes
    toxic: bytes
    chances: list[float]


def fit(labelled: DataFrame, ordinary_weight: float = 1.0) -> Model:
    """Train on the columns ``text`` and ``toxic`` (boolean) of a stored table.

    ``ordinary_weight`` is the number that each ordinary text stands for.  The
    texts stay in the tasks; the driver gets counts and the dictionaries' words.
    """
    once = labelled.distinct()  # copies count once
    kinds = {r.toxic: r["count"] for r in once.groupBy("toxic").count().collect()}
    words = store(once.mapInArrow(_counted_words, "word string, held long, toxic long, ordinary long").groupBy("word").agg(
        *[F.sum(c).alias(c) for c in ("held", "toxic", "ordinary")]), "toxicity-words")
    totals = words.agg(F.sum("toxic"), F.sum("ordinary")).first()
    least = CHANCE / np.log(1 + (kinds.get(False, 0) + 1) / (kinds.get(True, 0) + 1))
    pieces = toxic_fragments(words, TIMES_AS_OFTEN * (totals[0] or 0) / max(1, totals[1] or 0), max(2.0, float(least)))

    # Many words are equally rare; their hash picks among them, as their names would favour some beginnings.
    frequent = words.where("ordinary > 0").orderBy(F.desc("ordinary"), F.xxhash64("word"), "word").limit(COMMON_WORDS).collect()
    common = [r.word for r in frequent if not any(p in f" {r.word} " for p in pieces)]
    by_count = Window.partitionBy("piece").orderBy(F.desc("toxic"), F.xxhash64("word"), "word")
    holding = defaultdict(list)
    for r in _pieces_of(words.where("toxic > 0"), set(pieces)).withColumn("at", F.row_number().over(by_count)).where(
            F.col("at") <= FRAGMENT_WORDS).orderBy("piece", "at").collect():
        holding[r.piece].append(r.word)
    marked = [word for piece in pieces for word in holding[piece]]
    model = Model(" ".join([*reversed(common), ""]).encode(),
                  " ".join([*reversed(marked), "".join(reversed(pieces))]).encode(), [])

    gains = _with_gains(labelled, model).groupBy("gain", "toxic").count().collect()
    weights = defaultdict(float)
    for r in gains:
        weights[r.gain, r.toxic] = r["count"] * (1.0 if r.toxic else ordinary_weight)
    toxic = sum(w for (_, label), w in weights.items() if label)
    prior = toxic / (sum(weights.values()) or 1.0)
    for gain in range(max((r.gain for r in gains), default=0) + 1):
        chance = (weights[gain, True] + prior) / (weights[gain, True] + weights[gain, False] + 1)
        model.chances.append(max([chance, *model.chances[-1:]]))
    return model


def _with_gains(labelled: DataFrame, model: Model) -> DataFrame:
    sent = labelled.sparkSession.sparkContext.broadcast((model.common, model.toxic))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gauge = Gauge(*sent.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([gauge.gain(text.as_py()) for text in batch.column(0)], pa.int64()),
                                              batch.column(1)], ["gain", "toxic"])

    return labelled.select("text", "toxic").mapInArrow(measure, "gain long, toxic boolean")


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> Model:
    """Train on at most ``FIT_TEXTS`` labelled rows of each kind, chosen by a hash of their id."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label_col).distinct()
    sizes = {row[0]: row[1] for row in known.groupBy(label_col).count().collect()}
    chosen = [known.where(F.col(label_col) == kind).orderBy(F.xxhash64(id_col), id_col).limit(FIT_TEXTS)
              for kind in (0, 1)]
    sample = chosen[0].unionByName(chosen[1])
    labelled = docs.select(id_col, text_col).join(F.broadcast(sample), id_col).select(
        F.col(text_col).alias("text"), (F.col(label_col) == 1).alias("toxic"))
    weight = sizes.get(0, 0) / max(1, min(sizes.get(0, 0), FIT_TEXTS)) * min(sizes.get(1, 0), FIT_TEXTS) / max(
        1, sizes.get(1, 0))
    return fit(store(labelled.repartition(FIT_TASKS), "toxicity-labelled"), weight or 1.0)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the chance from 0 to 1 that a text is toxic.

    Whole texts are read, all windows of them.  NULL and empty texts have the
    chance of a text without any evidence.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(**sent.value)
        gauge, last = Gauge(fitted.common, fitted.toxic), len(fitted.chances) - 1
        for batch in batches:
            scores = [fitted.chances[min(gauge.gain(text.as_py()), last)] for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("toxicity")).schema)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Rows whose labels are never learned: one in four, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that aren't held out."""
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    model = fit_on_labels(docs, labels.where(~is_held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
