"""Packing examples into training sequences as vector bin packing.

A sequence has several limits at once: its tokens, the segments it may hold
(each needs its own attention mask), and the tokens that bear loss.  A sequence
is filled one example at a time with the one whose needs point most in the
direction of what is still free: the largest dot product of the two vectors,
each dimension weighted by how scarce it is.

Instruction examples stay whole (``pack_examples``).  Plain texts may be cut
(``pack_texts``): full sequences come off each text first, the rests are packed
by the same rule, and a rest is cut where it closes the last gap.  Each task
packs the rows that it reads, so nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlake.llm.storage import corpus_table, tokenizer_file

SEQUENCE_TOKENS = 2048
SEGMENTS = 256
LOSS_TOKENS = 2048
END_ID = 1
"""Token that closes every text."""

PLACED = np.iinfo(np.int64).max
TASK_SHIFT = 40
"""Sequence ids are numbered within a task, whose number stands above this bit."""


def best_fit(needs: np.ndarray, free: np.ndarray, scarcity: np.ndarray) -> int | None:
    """The row of ``needs`` that fits into ``free`` and has the largest weighted dot product with it."""
    fits = np.flatnonzero((needs <= free).all(axis=1))
    return int(fits[np.argmax(needs[fits] @ (free * scarcity))]) if len(fits) else None


def scarcity_of(needs: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Weight of each dimension: total need as a share of the limit, on comparable scales."""
    return needs.sum(axis=0) / limits.astype(float) ** 3


def pack_whole(needs: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Rows of ``needs`` in sequences under all ``limits``; rows that fit into none are left out."""
    needs = needs.copy()
    scarcity = scarcity_of(needs, limits)
    sequences = []
    while True:
        free, held = limits.copy(), []
        while (i := best_fit(needs, free, scarcity)) is not None:
            free -= needs[i]
            needs[i] = PLACED
            held.append(i)
        if not held:
            return sequences
        sequences.append(held)


def pack_examples(examples: DataFrame, id_col: str = "conv_id", tokens_col: str = "tokens",
                  segments_col: str = "segments", loss_col: str = "loss_tokens",
                  limits: tuple[int, int, int] = (SEQUENCE_TOKENS, SEGMENTS, LOSS_TOKENS)) -> DataFrame:
    """(id, ``sequence_id``, ``offset``) of whole examples under three limits.

    ``examples`` has a row per example with its needs; a NULL need counts as 0.
    ``offset`` is the example's first token in the sequence.  An example that
    exceeds a limit by itself has a NULL ``sequence_id``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << TASK_SHIFT
        for batch in batches:
            needs = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in (1, 2, 3)], axis=1)
            sequence, offset = [None] * len(needs), [None] * len(needs)
            for held in pack_whole(needs, np.array(limits, np.int64)) if len(needs) else []:
                at = 0
                for i in held:
                    sequence[i], offset[i] = first, at
                    at += int(needs[i, 0])
                first += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                [id_col, "sequence_id", "offset"])

    need = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(f"_need{i}")
            for i, c in enumerate((tokens_col, segments_col, loss_col))]
    rows = examples.select(F.col(id_col), *need)
    return rows.mapInArrow(pack, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, sequence_id long, offset long")


def _is_letters(word: bytes) -> bool:
    return word.isalpha() or word.decode().lower().isalpha()


def letter_encoding(model: str) -> tiktoken.Encoding:
    """The tokenizer's merges within words of the letters a to z, whose last letter is written as a capital.

    The capital stands for a letter with the mark of a word's end.
    """
    bpe = json.loads(model)["model"]
    merged = [bpe["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in bpe["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids don't follow the order of the merges")
    ranks = {}
    for token, i in bpe["vocab"].items():
        stem = token.removesuffix("</w>")
        if stem.isascii() and stem.isalpha() and stem.islower():
            ranks[(stem if stem == token else stem[:-1] + stem[-1].upper()).encode()] = i
    return tiktoken.Encoding("letters", pat_str="[a-z]*[A-Z]", mergeable_ranks=ranks, special_tokens={})


class WordTokenizer:
    """Token ids of texts, for a lower-casing tokenizer that never joins text across white space.

    Each distinct word is tokenized once and its ids are looked up afterwards.
    Words of letters alone are tokenized many at a time: each ends with a token
    that marks a word's end.  The table of words starts anew when it is full.
    ``model`` is the tokenizer's JSON text.
    """

    MOST_WORDS, MOST_IDS = 400_000, 8_000_000
    AT_ONCE = 1000

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(model)
        self.letters = letter_encoding(model)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {mark: vocabulary[f"{mark.decode()}</w>"] for mark in (b".", b",")}
        self._restart()

    def _restart(self) -> None:
        self.known: dict[bytes, int] = {}
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _add(self, words: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, ids)

    def _encode_each(self, words: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]

    def _learn_plain(self, words: list[bytes]) -> None:
        """Words of the letters a to z."""
        text = np.frombuffer(b"".join(words).lower(), np.uint8).copy()
        text[np.cumsum([*map(len, words)]) - 1] -= 32  # as a capital
        ids = self.letters.encode_to_numpy(text.tobytes().decode(), disallowed_special=())
        self._add(words, ids, np.diff(np.flatnonzero(self.closes[ids]) + 1, prepend=0))

    def _learn_letters(self, words: list[bytes]) -> None:
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), self.AT_ONCE):
            part = words[at:at + self.AT_ONCE]
            ids.append(np.array(self.tokenizer.encode(b" ".join(part).decode(), add_special_tokens=False).ids, np.uint32))
            lengths.append(np.diff(np.flatnonzero(self.closes[ids[-1]]) + 1, prepend=0))
            if len(lengths[-1]) != len(part):
                each = self._encode_each(part)
                ids[-1] = np.array([i for found in each for i in found], np.uint32)
                lengths[-1] = np.array([*map(len, each)], np.int64)
        self._add(words, np.concatenate(ids), np.concatenate(lengths))

    def _learn(self, words: set[bytes]) -> None:
        letters, marked, others = set(), [], []
        for word in words:
            if _is_letters(word):
                letters.add(word)
            elif word[-1:] in self.marks and _is_letters(word[:-1]):
                marked.append(word)
                if word[:-1] not in self.known:
                    letters.add(word[:-1])
            else:
                others.append(word)
        plain = [w for w in letters if w.isalpha()]
        if plain:
            self._learn_plain(plain)
        self._learn_letters(list(letters.difference(plain)))
        if others:
            each = self._encode_each(others)
            self._add(others, np.array([i for ids in each for i in ids], np.uint32), np.array([*map(len, each)], np.int64))
        if marked:  # a mark after letters is a token of its own
            ids, lengths = self._look_up([w[:-1] for w in marked])
            self._add(marked, np.insert(ids, np.cumsum(lengths), [self.marks[w[-1:]] for w in marked]), lengths + 1)

    def _look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words one after another, and each word's number of ids."""
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        lengths = self.lengths[at]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[at] - before, lengths) + np.arange(int(lengths.sum()))], lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        # Lower case makes words repeat, but could turn "<|...|>" into a special token.
        words = [(t.encode() if "<|" in t else t.encode().lower()).split() for t in texts]
        if len(self.known) > self.MOST_WORDS or len(self.ids) > self.MOST_IDS:
            self._restart()
        new = set().union(*words).difference(self.known)
        if new:
            self._learn(new)
        return [self._look_up(ws)[0] for ws in words]


class TextPacker:
    """Packs pieces of texts into sequences without padding.

    A sequence is full, or its length is a power of two, which needs none.
    """

    def __init__(self, first: int, tokens: int, segments: int):
        self.sequence, self.limits = first, np.array([tokens, segments, tokens], np.int64)
        self.rests: list[tuple[int, int, int]] = []  # text, start, length

    def add(self, text: int, length: int) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, start, length, sequence, offset) of the full sequences of a text; its rest waits."""
        size = int(self.limits[0])
        full = length // size * size
        for start in range(0, full, size):
            yield text, start, size, self.sequence, 0
            self.sequence += 1
        if length > full:
            self.rests.append((text, full, length - full))

    def pack(self, last: bool) -> Iterator[tuple[int, int, int, int, int]]:
        """Pieces of sequences made of the waiting rests; without ``last``, too few to fill one stay."""
        rests, size = self.rests, int(self.limits[0])
        needs = np.array([(n, 1, n) for _, _, n in rests], np.int64).reshape(-1, 3)
        waiting = int(needs[:, 0].sum())
        scarcity = scarcity_of(needs, self.limits)
        while waiting >= (1 if last else size):
            free, held = self.limits.copy(), []
            while free[0] and free[1] and len(held) < len(rests):
                i = best_fit(needs, free, scarcity)
                if i is None:
                    open_rests = np.where(needs[:, 0] == PLACED, 0, needs[:, 0])
                    i = int(open_rests.argmax())
                    if not open_rests[i]:
                        break
                take = min(int(needs[i, 0]), int(free[0]))
                text, start, length = rests[i]
                held.append((i, text, start, take))
                rests[i] = text, start + take, length - take
                needs[i] = (length - take, 1, length - take) if length > take else PLACED
                free -= (take, 1, take)
            used = size - int(free[0])
            excess = used - (1 << used.bit_length() - 1)
            while excess:  # give back what is above the power of two
                i, text, start, take = held.pop()
                back = min(excess, take)
                length = rests[i][2] + back
                rests[i], needs[i] = (text, start + take - back, length), (length, 1, length)
                if take > back:
                    held.append((i, text, start, take - back))
                excess -= back
            at = 0
            for _, text, start, take in held:
                yield text, start, take, self.sequence, at
                at += take
            self.sequence += 1
            waiting -= at
        self.rests = [r for r in rests if r[2]]


def pack_texts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
               tokens: int = SEQUENCE_TOKENS, segments: int = SEGMENTS) -> DataFrame:
    """Token pieces of all texts, placed in sequences of at most ``tokens`` tokens.

    Returns the id, ``start`` and ``length`` of the piece within the text's
    tokens, ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  Every text is closed by ``END_ID``, so a NULL or empty one has
    that token alone.  Repeated rows are packed once each; an empty table has
    no sequences.  ``tokens`` must be a power of two.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(model.value)
        packer = TextPacker(TaskContext.get().partitionId() << TASK_SHIFT, tokens, segments)
        texts: dict[int, tuple[object, np.ndarray]] = {}  # those with tokens to place
        seen = 0

        def rows(pieces: list[tuple[int, int, int, int, int]]) -> pa.RecordBatch:
            whole = [texts[text] for text, *_ in pieces]
            return pa.RecordBatch.from_arrays([
                pa.array([key for key, _ in whole], id_type), *(
                    pa.array([p[k] for p in pieces], pa.int64()) for k in (1, 2)),
                pa.array([ids[s:s + n].tobytes() for (_, ids), (_, s, n, _, _) in zip(whole, pieces, strict=True)],
                         pa.binary()),
                pa.array([len(ids) for _, ids in whole], pa.int64()), *(
                    pa.array([p[k] for p in pieces], pa.int64()) for k in (3, 4))], names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            keys = batch.column(0).to_pylist()
            for at in range(0, len(keys), SLICE):
                part = [t or "" for t in batch.column(1).slice(at, SLICE).to_pylist()]
                pieces = []
                for key, ids in zip(keys[at:], words.encode(part), strict=False):
                    texts[seen] = key, np.append(ids, np.uint32(END_ID)).astype("<u4")
                    pieces += packer.add(seen, len(ids) + 1)
                    seen += 1
                pieces += packer.pack(last=False)
                if pieces:
                    yield rows(pieces)
                texts = {text: texts[text] for text, _, _ in packer.rests}
        pieces = list(packer.pack(last=True))
        if pieces:
            yield rows(pieces)

    rows_in = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return rows_in.mapInArrow(pack, f"`{id_col}` {rows_in.schema[0].dataType.simpleString()}, start long, length long, "
                                    "ids binary, doc_tokens long, sequence_id long, offset long")


SLICE = 500
"""Texts that are tokenized and packed together."""


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with its place in the training sequences."""
    return pack_texts(corpus_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
