"""Benchmark decontamination with an FM-index per shard of training text.

The test items are cut into phrases of 13 words.  Each task takes its documents
in shards of bounded size and builds a full-text index of a shard's words: the
suffix array, the Burrows-Wheeler transform, and a wavelet matrix over it that
answers rank queries.  Backward search narrows all phrases at once, word by
word.  Occurrences are located by walking back to sampled suffix positions, and
the words that they cover are merged into spans to remove.

Words that no test item contains can't be part of an occurrence.  They separate
the others, so that only runs as long as the shortest phrase need an index, and
suffixes are compared within a run alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.storage import corpus_table, store
from cartlake.llm.words import ALPHANUMERIC, WordReader, Words, shards_of, text_buffer

PHRASE_WORDS = 13
BLOCK_BYTES = 64 << 20
"""Text of test items that is sent to the tasks at once; more items take further passes."""

HIT_SHARE = 20
"""A document is contaminated if at least one in so many of its words is part of a test phrase."""

SAMPLE_EVERY = 8


@dataclass
class Phrases:
    """Test phrases as numbered words, with the items that each occurs in."""

    vocabulary: np.ndarray  # sorted word codes; a word's number is its place, from 1
    by_length: dict[int, np.ndarray]  # length: rows of word numbers
    items: dict[int, list[np.ndarray]]  # length: for each row, the places of its items in ``names``
    names: list[str]

    @classmethod
    def of(cls, names: list[str | None], texts: list[str | None], words: int = PHRASE_WORDS) -> Phrases:
        data, bounds = text_buffer(pa.array(texts, pa.large_string()))
        read = WordReader(ALPHANUMERIC).read(data[bounds[0]:bounds[-1]], bounds)
        vocabulary = np.unique(read.codes)
        numbers = np.searchsorted(vocabulary, read.codes) + 1
        edges = np.searchsorted(read.texts, np.arange(len(texts) + 1))
        rows: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[int]] = {}
        for item, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if b > a:
                length = min(words, int(b - a))
                windows = np.lib.stride_tricks.sliding_window_view(numbers[a:b], length)
                rows.setdefault(length, []).extend(windows)
                owners.setdefault(length, []).extend([item] * len(windows))
        by_length, items = {}, {}
        for length, found in rows.items():
            by_length[length], which = np.unique(np.array(found), axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            cuts = np.searchsorted(which.ravel()[order], np.arange(1, len(by_length[length])))
            items[length] = [np.unique(x) for x in np.split(np.array(owners[length])[order], cuts)]
        return cls(vocabulary, by_length, items, [None if n is None else str(n) for n in names])

    def number(self, codes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for those that no phrase contains."""
        if not len(self.vocabulary):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == codes, at + 1, 0)


class FMIndex:
    """Full-text index of a sequence of numbered words, in which every 0 is a separator of its own."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        gaps = np.flatnonzero(words == 0)
        suffixes = self._suffix_array(words, gaps)
        self.last = words[suffixes - 1]
        counts = np.bincount(words, minlength=2)
        self.before = np.cumsum(counts) - counts  # rows of smaller words
        self.bits = max(1, int(len(counts) - 1).bit_length())
        self._build_ranks()
        # Words after a separator are sampled, so that no walk back has to cross one.
        sampled = (np.arange(n) % SAMPLE_EVERY == 0) | (np.roll(words, 1) == 0)
        self.position = np.where(sampled[suffixes], suffixes, -1)

    @staticmethod
    def _suffix_array(words: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Starts of the sorted suffixes, by prefix doubling; ranks of unique prefixes end the work."""
        rank = words + len(gaps)
        rank[gaps] = np.arange(len(gaps))
        step, n = 1, len(words)
        while True:
            after = np.zeros(n, np.int64)
            after[:-step or None] = rank[step:] + 1
            key = rank * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1 or step >= n:
                return order
            step *= 2

    def _build_ranks(self) -> None:
        """The wavelet matrix: per bit of the words, the zeros before each row, then rows by that bit."""
        rows, self.zeros, self.first = self.last, [], {}
        for bit in reversed(range(self.bits)):
            ones = (rows >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~ones))))
            rows = np.concatenate((rows[~ones], rows[ones]))
        numbers, starts = np.unique(rows, return_index=True)
        self.starts = np.zeros(1 << self.bits, np.int64)
        self.starts[numbers] = starts

    def rank(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each word comes before each row of the transform."""
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            low = zeros[rows]
            rows = np.where(words >> bit & 1, zeros[-1] + rows - low, low)
        return np.maximum(rows - self.starts[words], 0)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first row, end row) of the phrases that occur."""
        which = np.flatnonzero((phrases < len(self.before)).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last))
        for at in reversed(range(phrases.shape[1])):
            words = phrases[which, at]
            low = self.before[words] + self.rank(words, low)
            high = self.before[words] + self.rank(words, high)
            left = high > low
            which, low, high = which[left], low[left], high[left]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows``."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_rows := np.flatnonzero(self.position[rows] < 0)):
            words = self.last[rows[open_rows]]
            rows[open_rows] = self.before[words] + self.rank(words, rows[open_rows])
            steps[open_rows] += 1
        return self.position[rows] + steps


def long_runs(numbers: np.ndarray, texts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of numbered words within a text, each closed by 0, and the word that each symbol stands for."""
    known = numbers > 0
    edge = np.concatenate(([True], (texts[1:] != texts[:-1]) | (known[1:] != known[:-1]), [True]))
    bounds = np.flatnonzero(edge)
    first, length = bounds[:-1], np.diff(bounds)
    keep = known[first] & (length >= shortest)
    first, length = first[keep], length[keep]
    sizes = length + 1
    at = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
    symbols = numbers[np.minimum(at, len(numbers) - 1)]
    symbols[np.cumsum(sizes) - 1] = 0
    return symbols, at


def find_in_shard(read: Words, texts: int, phrases: Phrases) -> tuple[np.ndarray, list[set[int]]]:
    """Which words of the shard an occurrence covers, and the items that each text holds phrases of."""
    covered, items = np.zeros(len(read.codes) + 1, np.int64), [set() for _ in range(texts)]
    if not len(read.codes) or not phrases.by_length:
        return covered[:-1] > 0, items
    symbols, at = long_runs(phrases.number(read.codes), read.texts, min(phrases.by_length))
    if not len(symbols):
        return covered[:-1] > 0, items
    index = FMIndex(symbols)
    for length, rows in phrases.by_length.items():
        which, low, high = index.search(rows)
        spans = high - low
        found = np.arange(int(spans.sum())) - np.repeat(np.cumsum(spans) - spans, spans) + np.repeat(low, spans)
        words = at[index.locate(found)]
        np.add.at(covered, words, 1)
        np.add.at(covered, words + length, -1)
        pairs = np.unique(np.stack([read.texts[words], np.repeat(which, spans)]), axis=1)
        for text, phrase in pairs.T:
            items[text].update(phrases.items[length][phrase].tolist())
    return np.cumsum(covered)[:-1] > 0, items


def covered_ranges(read: Words, hit: np.ndarray, text: int) -> np.ndarray:
    """First and end of each range of neighbouring covered words of a text, counted within the text."""
    own = slice(*np.searchsorted(read.texts, [text, text + 1]))
    return np.flatnonzero(np.diff(hit[own].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)


def removal_spans(read: Words, ranges: np.ndarray, number: int, text: str, at: int) -> list[dict]:
    """The character ranges of word ``ranges`` of a text whose bytes begin at ``at``."""
    first = int(np.searchsorted(read.texts, number))
    raw, spans, done, chars = text.encode(), [], 0, 0
    for start, end in ranges + first:
        ends = []
        for byte in (int(read.starts[start]) - at, int(read.ends[end - 1]) - at):
            chars += len(raw[done:byte].decode())
            done = byte
            ends.append(chars)
        spans.append({"start": ends[0], "end": ends[1]})
    return spans


RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FOUND = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "words": RANGES, "spans": RANGES}
FOUND_SCHEMA = ("n_words long, n_hit long, items array<string>, "
                "words array<struct<start:long,end:long>>, spans array<struct<start:long,end:long>>")


def find_phrases(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """``docs`` (an id and a text) with the columns of ``FOUND``.

    If ``docs`` has those columns already, from other test items, both are merged.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(phrases))
    key, kind = docs.columns[0], docs.schema[0].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, wanted = WordReader(ALPHANUMERIC), Phrases(**sent.value)
        for batch in batches:
            done = 0
            for texts in shards_of(batch.column(1)):
                data, bounds = text_buffer(texts)
                read = reader.read(data[bounds[0]:bounds[-1]], bounds)
                hit, held = find_in_shard(read, len(texts), wanted)
                items = [{n for i in own if (n := wanted.names[i]) is not None} for own in held]
                part = batch.slice(done, len(texts))
                for i, earlier in enumerate(part.to_pylist() if part.num_columns > 2 else ()):
                    items[i].update(earlier["items"])
                    first = int(np.searchsorted(read.texts, i))
                    for words in earlier["words"]:
                        hit[first + words["start"]:first + words["end"]] = True
                covered = np.bincount(read.texts, weights=hit, minlength=len(texts)).astype(np.int64)
                ranges = [covered_ranges(read, hit, i) if n else np.zeros((0, 2), np.int64) for i, n in enumerate(covered)]
                spans = [removal_spans(read, r, i, texts[i].as_py(), int(bounds[i] - bounds[0])) if len(r) else []
                         for i, r in enumerate(ranges)]
                found = (np.bincount(read.texts, minlength=len(texts)), covered, [sorted(own) for own in items],
                         [[{"start": a, "end": b} for a, b in r.tolist()] for r in ranges], spans)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], *(pa.array(x, t) for x, t in zip(found, FOUND.values(), strict=True))],
                    [*batch.schema.names[:2], *FOUND])
                done += len(texts)

    return docs.mapInArrow(search, f"`{key}` {kind}, `{docs.columns[1]}` string, {FOUND_SCHEMA}")


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """Ids and texts of the test items, at most about ``BLOCK_BYTES`` at a time."""
    names, texts, size, first = [], [], 0, True
    for row in items.select(id_col, text_col).toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") + 16
        if size >= BLOCK_BYTES:
            yield names, texts
            names, texts, size, first = [], [], 0, False
    if names or first:
        yield names, texts


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, ``n_words``, ``n_hit``, ``items``, ``words``, ``spans``) for every row of ``docs``.

    ``items`` are the ids of the test items whose phrases occur, ``words`` the
    ranges of words that they cover and ``spans`` the same in characters.  NULL and empty texts have no
    words; items without words match nothing; an item without an id counts for
    the words but isn't listed.  Repeated rows have equal results.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    blocks = item_blocks(items, item_id_col, item_text_col)
    found = find_phrases(rows, Phrases.of(*next(blocks)))
    for names, texts in blocks:  # stored in between, so that a task holds one block at a time
        found = find_phrases(store(found, "decontamination"), Phrases.of(names, texts))
    return found.drop("_text")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, unchanged."""
    whole = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_whole"))
    return find_contamination(whole, items, "_row", "_whole").where(~is_contaminated()).select("_row.*")


def is_contaminated() -> Column:
    """Whether enough of a document's words lie in test phrases."""
    return (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that benchmark items share with it, and the verdict."""
    found = find_contamination(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
