"""Secret scanning with a guess-cost estimate of values in credential contexts.

Fixed patterns find assigned credentials, access keys and long hexadecimal
strings.  They miss passwords with other characters or under other names, so
every value that follows such a name is priced: dynamic programming finds the
cheapest way to guess it piece by piece, as words, dates, repeats, keyboard
walks or brute force.  A value that is dear to guess is a secret; one that is
cheap, such as a placeholder or an ordinary word, is not.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.storage import corpus_table, tokenizer_file

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CONTEXT = re.compile(r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?|auth)"""
                     r"""["']?[\x20\t]{0,3}(?:=>|:=|[:=])[\x20\t]{0,3}"""
                     r"""(?:(["'`])(?=\S)((?:\\.|(?!\1)[^\\\r\n]){6,}+)(?<!\s)\1(?!\w)|["'`]?([^\s"'`<>,;(){}]{6,}))""", re.ASCII)
"""A name and its value: in quotes all up to the closing one, on the same line; else up to a space or a delimiter."""

KINDS = ("assign", "access", "hex", "guess")
MIN_GUESSES = 8.0
"""Log10 of the guesses from which a value in a credential context counts as a secret."""

KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SUBSTITUTES = str.maketrans("@4301$57", "aaeoisst")
LONGEST_WORD, LONGEST_UNIT, SHORTEST_WALK = 24, 8, 3
DATE = re.compile(r"(?:(?:19|20)\d\d|(?:19|20)?\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])"
                  r"|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)?\d\d)")
YEARS = 120


def _neighbours() -> dict[str, set[str]]:
    at = {key: (row, col) for row, keys in enumerate(KEY_ROWS) for col, key in enumerate(keys)}
    return {a: {b for b, (r, c) in at.items() if a != b and abs(r - at[a][0]) <= 1 and abs(c - at[a][1]) <= 1}
            for a in at}


NEIGHBOURS = _neighbours()


def _brute(text: str) -> float:
    """Log10 of the strings of the same length and character classes."""
    sizes = (10 if c.isdigit() else 26 if c.isalpha() else 33 for c in text)
    return sum(map(math.log10, sizes))


def _word(text: str, ranks: Mapping[str, int]) -> float:
    """Log10 guesses of a listed word: its rank, doubled for capitals and for swapped characters."""
    plain = text.lower()
    rank = ranks.get(plain)
    swapped = rank is None
    if swapped:
        rank = ranks.get(plain.translate(SUBSTITUTES))
    if rank is None:
        return math.inf
    return math.log10((rank + 1) * (2 if text != plain else 1) * (2 if swapped else 1))


def guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` needs.

    ``ranks`` gives common words, in lower case, their place by frequency.  An
    empty value costs nothing.  Work grows in proportion to the length.
    """
    low = value.lower()
    best = [0.0] * (len(value) + 1)
    same = [0] * (LONGEST_UNIT + 1)  # characters up to here that equal the one a unit's length before
    walk = 1  # keys up to here that touch the one before
    for end in range(1, len(value) + 1):
        options = [best[end - 1] + _brute(value[end - 1])]
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            options.append(best[start] + _word(value[start:end], ranks))
            if 4 <= end - start <= 10 and DATE.fullmatch(value, start, end):
                options.append(best[start] + math.log10(YEARS * (1 if end - start == 4 else 366)))
        for unit in range(1, LONGEST_UNIT + 1):
            same[unit] = same[unit] + 1 if end > unit and value[end - 1] == value[end - 1 - unit] else 0
            times = 1 + same[unit] // unit
            if times > 1 and times * unit > 2:
                text = value[end - unit:end]
                options.append(best[end - times * unit] + min(_brute(text), _word(text, ranks)) + math.log10(times))
        walk = walk + 1 if end > 1 and low[end - 1] in NEIGHBOURS.get(low[end - 2], ()) else 1
        if walk >= SHORTEST_WALK:
            options.append(best[end - walk] + math.log10(len(NEIGHBOURS)) + (walk - 1) * math.log10(3))
        best[end] = min(options)
    return best[-1]


def scan_text(text: str, ranks: Mapping[str, int]) -> list[dict]:
    """Spans of secrets in ``text``, by start and then by kind; offsets are in characters.

    A fixed pattern's span covers the credential's name too; a "guess" span is
    the value alone, which may lie within it.
    """
    found = [(m.start(), 0, m.end(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    for m in CONTEXT.finditer(text):
        value = m.lastindex
        if (cost := guess_cost(m[value], ranks)) >= MIN_GUESSES:
            found.append((m.start(value), 3, m.end(value), cost))
    return [{"kind": KINDS[kind], "start": start, "end": end, "guesses_log10": cost}
            for start, kind, end, cost in sorted(found, key=lambda x: x[:2])]


def word_ranks(path: str) -> dict[str, int]:
    """Words by frequency, from a public tokenizer's vocabulary, which lists frequent ones first."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    words = sorted((i, t[:-4]) for t, i in vocabulary.items() if t.endswith("</w>") and t[:-4].isalpha() and len(t) > 6)
    return {word: rank for rank, (_, word) in enumerate(words)}


SPANS = "array<struct<kind:string,start:long,end:long,guesses_log10:double>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("guesses_log10", pa.float64())]))


def find_secrets(docs: DataFrame, words: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(``id_col``, ``spans``) for every row of ``docs``.

    ``words`` is the file of the tokenizer whose vocabulary ranks the words.
    NULL and empty texts have no spans; repeated rows are scanned alike; other
    columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(words or tokenizer_file("word_bpe_49k.json")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [scan_text(text.as_py() or "", ranks.value) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPAN_TYPE)], [id_col, "spans"])

    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(scan, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, spans {SPANS}")


def mask_secrets(docs: DataFrame, words: str | None = None, text_col: str = "text",
                 mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows and columns stay."""
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(words or tokenizer_file("word_bpe_49k.json")))
    at = docs.columns.index(text_col)

    def masked(text: str | None) -> str | None:
        parts, done = [], 0
        for span in scan_text(text or "", ranks.value):
            if span["end"] > done:
                if span["start"] >= done:
                    parts += [text[done:span["start"]], mask]
                done = span["end"]
        return text if not parts else "".join([*parts, text[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(text.as_py()) for text in batch.column(at)], pa.string())
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(replace, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets each fixed pattern finds, and all spans."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(corpus_table(spark, folder, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))
