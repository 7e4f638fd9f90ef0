"""Removes passages that occur earlier in the corpus, with a graph of word sequences.

An edge of the graph is a sequence of ``PASSAGE_WORDS`` words; a text walks over
one edge for each word it goes on.  Edges are compared by way of anchors.  An
edge's anchor is the least coded of the short sequences in it, so equal edges
have equal anchors, and neighbouring edges mostly share one.  Neighbouring edges
with the same anchor form a path, which is one row.

Where an anchor has only one path in the whole corpus, the graph doesn't branch,
and the path's edges stand or fall together: they stay where the path starts
first.  Where an anchor has several paths, only their edges are compared singly.
What stays is brought back to the source texts by id and place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.llm.storage import corpus_table, store
from cartlake.llm.words import BASE, BASE_INVERSE, NOT_SPACE, WordReader, shards_of, text_buffer

PASSAGE_WORDS = 20
ANCHOR_WORDS = 6


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Codes whose every bit depends on every bit of ``codes``."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Sequence:
    """Codes stretches of a sequence; equal stretches get equal codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(BASE, len(self.sums))[:-1], out=self.sums[1:])
        self.inverses = _powers(BASE_INVERSE, len(self.sums))

    def codes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


@dataclass
class Paths:
    """Paths of several texts: where each starts, and its edges' codes and anchors.

    ``texts`` and ``at`` say in which text, and at which word of it, an edge
    starts; ``firsts`` are the places in these lists where a path starts.
    """

    texts: np.ndarray
    at: np.ndarray
    edges: np.ndarray
    anchors: np.ndarray
    firsts: np.ndarray
    codes: np.ndarray
    n_words: np.ndarray


def read_paths(reader: WordReader, texts: pa.Array) -> Paths:
    data, bounds = text_buffer(texts)
    data = data[bounds[0]:bounds[-1]]
    words = reader.read(data, bounds)
    n_words = np.bincount(words.texts, minlength=len(texts))
    sequence = Sequence(Sequence(BYTE_CODES[data]).codes(words.starts, words.ends))
    starts = np.arange(max(0, len(words.texts) - PASSAGE_WORDS + 1))
    starts = starts[words.texts[starts] == words.texts[starts + PASSAGE_WORDS - 1]]
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Paths(none, none, none, none, none, none, n_words)
    short = np.arange(len(words.texts) - ANCHOR_WORDS + 1)
    short = sequence.codes(short, short + ANCHOR_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(short, PASSAGE_WORDS - ANCHOR_WORDS + 1).argmin(1)[starts] + starts
    firsts = np.flatnonzero(np.diff(least, prepend=-1))
    lasts = np.append(firsts[1:], len(starts)) - 1
    of = words.texts[starts]
    return Paths(
        of, starts - (np.cumsum(n_words) - n_words)[of],
        sequence.codes(starts, starts + PASSAGE_WORDS).view(np.int64), short[least].view(np.int64), firsts,
        sequence.codes(starts[firsts], starts[lasts] + PASSAGE_WORDS).view(np.int64), n_words)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to one row for each path."""
    reader = WordReader(NOT_SPACE)
    for batch in batches:
        done = 0
        for texts in shards_of(batch.column(1)):
            p = read_paths(reader, texts)
            yield pa.RecordBatch.from_arrays([
                pa.array(p.anchors[p.firsts]), pa.array(p.codes), batch.column(0).take(pa.array(p.texts[p.firsts] + done)),
                pa.array(p.at[p.firsts].astype(np.int32))], ["anchor", "path", "id", "at"])
            done += len(texts)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, starts of paths) to one row for each edge of these paths."""
    reader = WordReader(NOT_SPACE)
    for batch in batches:
        for row in range(len(batch)):
            p = read_paths(reader, batch.column(1).slice(row, 1))
            chosen = np.isin(p.at[p.firsts], batch.column(2)[row].values.to_numpy(zero_copy_only=False))
            chosen = np.repeat(chosen, np.diff(np.append(p.firsts, len(p.at))))
            yield pa.RecordBatch.from_arrays([
                pa.array(p.anchors[chosen]), pa.array(p.edges[chosen]),
                batch.column(0).take(pa.array(np.full(chosen.sum(), row))), pa.array(p.at[chosen].astype(np.int32))],
                ["anchor", "edge", "id", "at"])


def removed_words(p: Paths, text: int, paths: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Marks the words of one text that lie in an edge that doesn't stay.

    Edges stay that belong to a path starting in ``paths``, or start in ``edges``.
    """
    first, end = np.searchsorted(p.texts, [text, text + 1])
    at = p.at[first:end]
    starts = p.firsts[np.searchsorted(p.firsts, first):np.searchsorted(p.firsts, end)] - first
    stay = np.repeat(np.isin(at[starts], paths), np.diff(np.append(starts, len(at)))) | np.isin(at, edges)
    change = np.zeros(p.n_words[text] + 1, int)
    change[at[~stay]] += 1
    change[at[~stay] + PASSAGE_WORDS] -= 1
    return np.cumsum(change)[:-1] > 0


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, paths and edges that stay) to the text that stays."""
    reader = WordReader(NOT_SPACE)
    for batch in batches:
        rows = []
        for texts in shards_of(batch.column(1)):
            p = read_paths(reader, texts)
            for i, text in enumerate(texts):
                words = (text.as_py() or "").encode().split()
                row, gone = len(rows), np.zeros(0, bool)
                if batch.column(0)[row].is_valid and len(words) >= PASSAGE_WORDS:
                    stay = [np.array(batch.column(c)[row].as_py() or [], int) for c in (2, 3)]
                    gone = removed_words(p, i, *stay)
                if gone.any():
                    rows.append((len(words), int(gone.sum()), b" ".join(compress(words, ~gone)).decode()))
                else:
                    rows.append((len(words), 0, b" ".join(words).decode()))
        n_words, n_removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept_text) for each row of ``docs``.

    A word is removed if it lies in a sequence of ``PASSAGE_WORDS`` words of one
    text that also starts earlier: in a text with a smaller id, or before in the
    same one.  ``kept_text`` joins the other words with single spaces.

    NULL and empty texts have no words.  Rows without an id are kept whole and
    take no part.  Rows that share an id count as one place, so repeated rows
    don't remove each other.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType
    place = T.StructType([T.StructField("id", id_type), T.StructField("at", T.IntegerType())])
    named = docs.where("id is not null")

    def first_of(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min(F.struct("id", "at")).alias("first")).select(
            *keys, "first.id", "first.at")

    paths = first_of(named.mapInArrow(_paths, T.StructType(
        [T.StructField("anchor", T.LongType()), T.StructField("path", T.LongType()), *place])), "anchor", "path")
    branching = paths.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("branching"))
    found = store(paths.select("anchor", "id", "at").join(branching, "anchor", "left").select(
        "id", "at", F.coalesce("branching", F.lit(False)).alias("branching")), "passage-paths")

    unclear = found.where("branching").groupBy("id").agg(F.collect_list("at").alias("paths"))
    edges = first_of(docs.join(unclear, "id").select("id", "text", "paths").mapInArrow(_edges, T.StructType(
        [T.StructField("anchor", T.LongType()), T.StructField("edge", T.LongType()), *place])), "anchor", "edge")
    stay = found.where("not branching").select("id", F.col("at").alias("path"), F.lit(None).cast("int").alias("edge")) \
        .unionByName(edges.select("id", F.lit(None).cast("int").alias("path"), F.col("at").alias("edge"))) \
        .groupBy("id").agg(F.collect_list("path").alias("paths"), F.collect_list("edge").alias("edges"))
    return docs.join(stay, "id", "left").select("id", "text", "paths", "edges").mapInArrow(_kept_text, T.StructType([
        T.StructField("id", id_type), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept_text", T.StringType())])).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages that occur earlier are removed."""
    return remove_repeats(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
