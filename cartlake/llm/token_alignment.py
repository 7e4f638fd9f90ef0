"""Aligns the tokens that two tokenizers cut the same text into.

One tokenizer is a byte-level BPE in the tokenizers library's format, the other
a SentencePiece BPE.  The ends of each one's tokens are kept in a dictionary that
leads to the token; ends that both have cut the tokens into groups.  Neither
joins text across a space that follows a word, so long texts are aligned in parts
that end there.

Two tokens are linked where they end at the same byte.  The bytes of one are
then the end of the other's, so the two vocabularies alone bound the pairs that
can ever be linked, and counts of all pairs are small enough to send to tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cartlake.llm.storage import corpus_table, store, tokenizer_file
from cartlake.llm.words import shards_of

WORD_END = re.compile(r"(?<=\S)(?= )")
TEXT_PART = 1 << 18
"""Characters that are aligned at once, and on to the end of the word."""
LONG_BLANK = re.compile(r"(?<!\s)\s{100000}")

PRETOKENS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
"""What a byte-level BPE merges within: contractions, words, numbers, signs and white space."""

SPACE_PIECE = "▁"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def pairs_that_end_alike(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Codes, sorted, of all pairs of ids where one token's bytes end in the other's."""
    found = set()
    for longer, shorter, a_first in ((a, b, True), (b, a, False)):
        ids: dict[bytes, list[int]] = {}
        for i, data in enumerate(shorter):
            ids.setdefault(data, []).append(i)
        for i, data in enumerate(longer):
            for at in range(len(data)):
                found.update(pair_code(i, j) if a_first else pair_code(j, i) for j in ids.get(data[at:], ()))
    return np.array(sorted(found), np.int64)


def pair_code(a, b):
    """One number for two ids, or an array of them for two arrays."""
    return a << 32 | b


def byte_level_encoding(model: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoding that a byte-level BPE's JSON text describes, and the bytes of its ids."""
    values = byte_characters()
    bpe = json.loads(model)["model"]
    merged = [bpe["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in bpe["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids don't follow the order of the merges")
    ids = [bpe["vocab"][c] for c in values] + merged
    token_of = {i: token for token, i in bpe["vocab"].items()}
    ranks = {bytes(values[c] for c in token_of[i]): i for i in ids}
    data = [b""] * (max(ids) + 1)
    for token, i in ranks.items():
        data[i] = token
    return tiktoken.Encoding("byte-level", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={}), data


class Aligned(NamedTuple):
    """Tokens of each kind, groups, the groups' ids as text, and the numbers of the linked pairs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


NOTHING = Aligned(0, 0, 0, "", b"")


def joined(parts: list[Aligned]) -> Aligned:
    if len(parts) == 1:
        return parts[0]
    n_a, n_b, n_groups, groups, links = zip(*parts, strict=True)
    return Aligned(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))


class Aligner:
    """Aligns texts; ``a`` is a byte-level BPE's JSON text, ``b`` a SentencePiece model."""

    def __init__(self, a: str, b: bytes, pairs: np.ndarray | None = None):
        self.model = a
        self.a, self.a_bytes = byte_level_encoding(a)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(SPACE_PIECE in piece.lstrip(SPACE_PIECE) for piece in pieces):
            raise ValueError("the SentencePiece model joins text across spaces")
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_PIECE, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.pairs = pairs_that_end_alike(self.a_bytes, self.b_bytes) if pairs is None else pairs
        self.space = [self.b.piece_to_id(SPACE_PIECE)]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        self.names = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    @cached_property
    def plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.model)
        tokenizer.encode_special_tokens = True  # their names are plain text
        return tokenizer

    def _encode(self, part: str) -> tuple[np.ndarray, list[int]]:
        # tiktoken is several times faster, but its search for a blank's end can't hold a very long one.
        a = (self.plain.encode(part, add_special_tokens=False).ids if LONG_BLANK.search(part)
             else self.a.encode_to_numpy(part, disallowed_special=()))
        # The SentencePiece model adds the first space itself, but for an empty text.
        return np.asarray(a, np.int64), self.b.encode(part[1:]) or self.space

    def _align(self, part: str) -> Aligned | None:
        """Align text that starts with a space; None if its tokens don't give it back."""
        a, b_ids = self._encode(part)
        data = part.encode()
        if b"".join([self.b_bytes[i] for i in b_ids]) != data:
            return None
        b = np.array(b_ids, np.int64)
        # Dictionaries from an end to the tokens up to it, with an entry for each byte offset.
        a_upto, b_upto = np.zeros(len(data) + 1, np.int32), np.zeros(len(data) + 1, np.int32)
        a_upto[np.cumsum(self.a_lengths[a])] = np.arange(1, len(a) + 1)
        b_upto[np.cumsum(self.b_lengths[b])] = np.arange(1, len(b) + 1)
        common = np.flatnonzero((a_upto > 0) & (b_upto > 0))
        a_cuts, b_cuts = a_upto[common], b_upto[common]
        links = pair_code(a[a_cuts - 1], b[b_cuts - 1])
        return Aligned(len(a), len(b), len(common), self._groups(a, b, a_cuts, b_cuts),
                       np.searchsorted(self.pairs, links).astype("<i4").tobytes())

    def _groups(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        """The ids of each group, those of ``a`` first; a mark follows each id."""
        a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_marks[a_cuts - 1], b_marks[b_cuts - 1] = 1, 2
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.repeat(b_cuts - b_sizes, a_sizes)] = 3 * a + a_marks
        names[np.arange(len(b)) + np.repeat(a_cuts, b_sizes)] = 3 * b + b_marks
        return "".join([self.names[i] for i in names.tolist()])[:-1]

    def align(self, text: str | None) -> Aligned:
        """All of a text; without tokens if it is empty or they don't give it back."""
        if not text:
            return NOTHING
        text, at, parts = " " + text, 0, []
        while at < len(text):
            end = WORD_END.search(text, min(len(text), at + TEXT_PART))
            end = end.start() if end else len(text)
            part = self._align(text[at:end])
            if part is None:
                return NOTHING
            parts.append(part)
            at = end
        return joined(parts)


@dataclass
class TokenizerPair:
    """Both tokenizers' files, and the pairs of ids that can be linked."""

    a: str
    b: bytes
    pairs: np.ndarray


def tokenizer_pair(a: str | None = None, b: str | None = None) -> TokenizerPair:
    """Read the files ``a`` (tokenizers library) and ``b`` (SentencePiece)."""
    with open(a or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        a_model = f.read()
    with open(b or tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        b_model = f.read()
    return TokenizerPair(a_model, b_model, Aligner(a_model, b_model).pairs)


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, groups, links) for each row of ``docs``.

    Both tokenizers read the text with a space before it.  ``groups`` lists the
    ids of both in each group, as ``a1,a2|b1;a3|b2,b3``; ``links`` holds the
    numbers of the linked pairs, 32 bits each, for ``rate_links``.

    Texts that are NULL or empty, or that the tokens of either kind don't give
    back byte by byte, have no tokens.  Repeated rows are aligned each; an empty
    table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast((tokenizers.a, tokenizers.b, tokenizers.pairs))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*sent.value)
        for batch in batches:
            at = 0
            for texts in shards_of(batch.column(1)):
                rows = [aligner.align(text.as_py()) for text in texts]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)),
                    pa.array([r.groups for r in rows], pa.string()), pa.array([r.links for r in rows], pa.binary())],
                    ["id", "n_a", "n_b", "n_groups", "groups", "links"])
                at += len(texts)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([texts.schema["id"], *(T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups")),
                           T.StructField("groups", T.StringType()), T.StructField("links", T.BinaryType())])
    return texts.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def _numbers(links: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py() or b"", "<i4") for x in links]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's rows link each pair."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        new = np.bincount(np.concatenate([np.zeros(0, "<i4"), *_numbers(batch.column(0))]), minlength=len(counts))
        new[:len(counts)] += counts
        counts = new
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["pair", "n"])


def rate_links(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A pair's count is the number of links of all rows that hold it.  ``n_best``
    counts the links whose pair no other pair of the same second token beats;
    ``count_sum`` adds up the counts over a row's links.  ``aligned`` is read
    twice, so it should be stored.
    """
    second = tokenizers.pairs & 0xFFFFFFFF
    counts, best = np.zeros(len(second), np.int64), np.zeros(second.max() + 1, np.int64)
    # At most one row for each pair that the vocabularies allow.
    for pair, n in aligned.select("links").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    np.maximum.at(best, second, counts)
    sent = aligned.sparkSession.sparkContext.broadcast((counts, counts == best[second]))
    at = aligned.columns.index("links")
    names = [c for c in aligned.columns if c != "links"] + ["n_links", "n_best", "count_sum"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = sent.value
        for batch in batches:
            links = _numbers(batch.column(at))
            yield pa.RecordBatch.from_arrays([
                *(column for i, column in enumerate(batch.columns) if i != at), pa.array([len(x) for x in links], pa.int64()),
                pa.array([int(best[x].sum()) for x in links], pa.int64()),
                pa.array([int(counts[x].sum()) for x in links], pa.int64())], names)

    schema = T.StructType([*aligned.drop("links").schema, *(T.StructField(n, T.LongType()) for n in names[-3:])])
    return aligned.mapInArrow(rate, schema)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers' tokens correspond in every document."""
    tokenizers = tokenizer_pair()
    aligned = align_tokens(corpus_table(spark, folder, "documents"), tokenizers).select(
        "doc_id", "n_a", "n_b", "n_groups", "links",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    return rate_links(store(aligned, "token-links"), tokenizers).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
