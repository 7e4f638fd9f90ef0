"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Each document becomes a set of word shingles.  Documents with one set form a
class, and only classes are compared.  MinHash samples of a set give two things:

- band keys: classes that share one are candidates for a link;
- an odd sketch, a bitmap that holds the parity of the samples folded into each
  bit.  The bits that differ between two sketches estimate high similarities
  closely, so that clearly different candidates are dropped without their sets.

The remaining candidates are confirmed on the full sets.  A band's classes are
first compared with one of their own, its pivot, which differs from band to
band; that finds nearly every link of a large group at a cost in proportion to
the group.  Another pivot is the class that shares most bands with others, the
centre of its group.  Where a band still joins several components, the classes
outside its main component are compared with all others there, in blocks of full
sets, so no link is lost that a shared band offers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.components import connected_components
from cartlake.llm.storage import corpus_table, store
from cartlake.llm.words import NOT_SPACE, WordReader, shards_of, text_buffer

SHINGLE_WORDS = 5
SIMILARITY = 80
"""Percent of the union that two linked sets share at least."""

BANDS, BAND_SAMPLES = 32, 5
"""Sets of the least similarity share no band with a probability of about 3 in a million."""

SAMPLES = BANDS * BAND_SAMPLES
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
ESTIMATE_ERRORS = 5
"""Standard errors by which an estimate may lie below the least similarity."""

MOST_SENT = 1_000_000
"""Numbers of candidates, of 8 bytes each, that are sent to every task."""

BLOCK_BYTES = 1 << 18
"""Stored sets, in bytes, that are compared with as many others at once."""

BLOCK_CODES = 4096

CODE_BYTES = 6
"""Bytes that are kept of a shingle's hash in a stored set."""

_random = np.random.default_rng(2024)
MULTIPLIERS = _random.integers(1, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
PLACE_CODES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
BAND_CODES = _random.integers(1, 1 << 63, (BANDS, BAND_SAMPLES), dtype=np.uint64) | np.uint64(1)
BAND_SALTS = _random.integers(1, 1 << 63, BANDS, dtype=np.uint64)
SAMPLE_SALTS = _random.integers(1, 1 << 63, SAMPLES, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct codes of the ``length``-word shingles; of all words if there are fewer."""
    if not len(words):
        return np.zeros(0, np.uint64)
    length = min(length, len(words))
    codes = np.zeros(len(words) - length + 1, np.uint64)
    for place in range(length):
        codes = mix(codes + words[place:place + len(codes)]) * PLACE_CODES[place % len(PLACE_CODES)]
    return np.unique(mix(codes) >> np.uint64(64 - 8 * CODE_BYTES))


def min_samples(codes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    low = codes.astype(np.uint32)
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (MULTIPLIERS[:, None] * low[at:at + 2048]).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A key per band, of rows of samples."""
    parts = samples.reshape(-1, BANDS, BAND_SAMPLES).astype(np.uint64)
    return mix((mix(parts + np.uint64(1)) * BAND_CODES).sum(axis=2) + BAND_SALTS).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps, as 64-bit words, of the parity of the samples that fall on each bit."""
    bits = (mix(samples.astype(np.uint64) + SAMPLE_SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    cells = (np.arange(len(samples))[:, None] * SKETCH_BITS + bits).ravel()
    odd = np.bincount(cells, minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH_WORDS)


def most_differing_bits(similarity: float) -> int:
    """Differing sketch bits up to which two sets may still have ``similarity``."""
    spread = (similarity * (1 - similarity) / SAMPLES) ** 0.5
    apart = 2 * SAMPLES * (1 - similarity + ESTIMATE_ERRORS * spread)
    return int(SKETCH_BITS / 2 * (1 - np.exp(-2 * apart / SKETCH_BITS))) + 1


def pack_codes(codes: np.ndarray) -> bytes:
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()


def unpack_codes(data: bytes) -> np.ndarray:
    raw = np.zeros((len(data) // CODE_BYTES, 8), np.uint8)
    raw[:, :CODE_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, CODE_BYTES)
    return raw.view("<u8").ravel()


SKETCHED = "n_shingles long, set_id binary, bands array<long>, sketch array<long>, codes binary"


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Each row's id with the columns of ``SKETCHED``; they are NULL for a text without words."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(NOT_SPACE)
        for batch in batches:
            done = 0
            for texts in shards_of(batch.column(1)):
                data, bounds = text_buffer(texts)
                read = reader.read(data[bounds[0]:bounds[-1]], bounds)
                edges = np.searchsorted(read.texts, np.arange(len(texts) + 1))
                sets = [shingle_set(read.codes[a:b], shingle_words) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                samples = np.stack([min_samples(s) for s in sets])
                full = np.array([len(s) > 0 for s in sets])
                names = [mix(s + np.uint64(1)).sum().tobytes() + mix(s * PLACE_CODES[0] + np.uint64(7)).sum().tobytes()
                         for s in sets]

                def known(values: list, kind: pa.DataType) -> pa.Array:
                    return pa.array([v if f else None for v, f in zip(values, full, strict=True)], kind)

                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                    known(names, pa.binary()), known(list(band_keys(samples)), pa.list_(pa.int64())),
                    known(list(odd_sketches(samples)), pa.list_(pa.int64())),
                    known([pack_codes(s) for s in sets], pa.binary())],
                    [id_col, "n_shingles", "set_id", "bands", "sketch", "codes"])
                done += len(texts)

    return rows.mapInArrow(sketch, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {SKETCHED}")


def confirm(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full sets reach ``similarity``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("codes_a"), batch.column("codes_b"), strict=True):
                a, b = unpack_codes(a.as_py()), unpack_codes(b.as_py())
                both = np.concatenate((a, b))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= similarity * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    full = (pairs.select("a", "b")
            .join(sets.select(F.col("node").alias("a"), F.col("codes").alias("codes_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("codes").alias("codes_b")), "b"))
    return full.select("a", "b", "codes_a", "codes_b").mapInArrow(compare, "a long, b long")


def shared_counts(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many codes each set of ``one`` shares with each of ``other``."""
    codes = [np.concatenate(one), np.concatenate(other)]
    owners = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (one, other)]
    common = np.intersect1d(*codes)
    counts = np.zeros((len(one), len(other)))
    for first in range(0, len(common), BLOCK_CODES):
        span = common[first:first + BLOCK_CODES]
        has = []
        for sets, code, owner in zip((one, other), codes, owners, strict=True):
            at = np.minimum(np.searchsorted(span, code), len(span) - 1)
            hit = span[at] == code
            table = np.zeros((len(sets), len(span)), np.float32)
            table[owner[hit], at[hit]] = 1
            has.append(table)
        counts += has[0] @ has[1].T
    return counts


def link_outsiders(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """(a, b): links of every ``outside`` member of a group (``main``) with all other members.

    Full sets are compared in blocks of bounded size, and only links leave a task.
    """
    rows = store(members.join(sets, "node"), "outsiders")
    parts = rows.groupBy("main", "outside").agg(F.ceil(F.sum(F.length("codes")) / BLOCK_BYTES).alias("parts"))
    blocks = store(rows.join(parts, ["main", "outside"])
                   .groupBy("main", "outside", F.pmod(F.xxhash64("node"), "parts").alias("part"))
                   .agg(F.collect_list("node").alias("nodes"), F.collect_list("codes").alias("codes")), "blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, codes_a, b, codes_b = (column[row].as_py() for column in batch.columns)
                one, other = [unpack_codes(c) for c in codes_a], [unpack_codes(c) for c in codes_b]
                both = shared_counts(one, other)
                union = np.array([len(s) for s in one])[:, None] + np.array([len(s) for s in other]) - both
                at, to = np.nonzero(100 * both >= similarity * union)
                a, b = np.array(a)[at], np.array(b)[to]
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    pairs = blocks.where("outside").select("main", F.col("nodes").alias("a"), F.col("codes").alias("codes_a")).join(
        blocks.select("main", F.col("nodes").alias("b"), F.col("codes").alias("codes_b")), "main")
    return pairs.select("a", "codes_a", "b", "codes_b").mapInArrow(compare, "a long, b long")


def _differing(one: str, other: str) -> Column:
    """Bits that differ between two sketches."""
    return sum((F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def sets_of(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The stored rows of ``sets`` for ``nodes`` alone.

    A list of nodes within ``MOST_SENT`` goes to every task, which spares a
    shuffle of all sets; a longer one is joined by shuffling both.
    """
    few = nodes.count() <= MOST_SENT
    return store(sets.join(F.broadcast(nodes) if few else nodes, "node", "left_semi"), "sets")


def link_classes(classes: DataFrame, all_sets: DataFrame, similarity: int) -> DataFrame:
    """(node, component) of the classes that are linked to another one.

    ``classes`` are stored rows with ``node``, ``bands`` and ``sketch``, and
    ``all_sets`` stored rows with ``node`` and ``codes``.
    """
    most = most_differing_bits(similarity / 100)
    sketches = classes.select("node", "sketch")
    buckets = classes.select("node", F.explode("bands").alias("key"))
    band = Window.partitionBy("key")
    members = buckets.withColumn("n", F.count("*").over(band)).where("n > 1")
    # The members of large bands are the centre of their group: most links of the group lead to them.
    weighted = members.withColumn("weight", F.sum("n").over(Window.partitionBy("node")))
    # A number combined with the key orders a band's classes differently for each band.
    shared = store(weighted.select(
        "key", "node", "n", F.max(F.struct("weight", "node")).over(band)["node"].alias("pivot"),
        F.min(F.col("node").bitwiseXOR(F.col("key"))).over(band).bitwiseXOR(F.col("key")).alias("other")), "pivots")
    sets = sets_of(store(shared.select("node").distinct(), "candidates"), all_sets)

    def sketched(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
                .select("a", "b", _differing("sketch_a", "sketch_b").alias("bits")).where(F.col("bits") <= most))

    stars = store(sketched(shared.select(F.col("node").alias("a"), F.explode(F.array("pivot", "other")).alias("b"))
                           .where("a != b").distinct()), "stars")
    # Each class with its most similar pivot first: most other candidates are then in one component.
    nearest = stars.groupBy("a").agg(F.min_by("b", "bits").alias("b"))
    joined = connected_components(confirm(nearest, sets, similarity), "a", "b")

    def across(pairs: DataFrame) -> DataFrame:
        """The pairs whose ends are in different components."""
        return (pairs.join(joined.toDF("a", "of_a"), "a", "left").join(joined.toDF("b", "of_b"), "b", "left")
                .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")))

    def extended(links: DataFrame) -> DataFrame:
        """The components when ``links`` are added."""
        return connected_components(joined.toDF("a", "b").unionByName(links), "a", "b")

    joined = extended(confirm(across(stars), sets, similarity))

    # What is left: bands over several components.  Two classes of a band have met if one is its pivot.
    placed = (shared.where("n > 2").join(joined.toDF("node", "of_node"), "node", "left")
              .join(joined.toDF("pivot", "of_pivot"), "pivot", "left")
              .select("key", "node", F.coalesce("of_pivot", "pivot").alias("main"),
                      (F.coalesce("of_node", "node") != F.coalesce("of_pivot", "pivot")).alias("outside")))
    mixed = placed.withColumn("mixed", F.max("outside").over(band)).where("mixed").select("main", "node", "outside")
    return extended(link_outsiders(mixed.distinct(), sets, similarity))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(id, ``n_shingles``, ``component_id``, ``kept``) for every row of ``docs``.

    ``component_id`` is the least id among the documents that links reach, and
    ``kept`` marks that document.  A NULL or empty text has no shingles and is
    linked with nothing.  Rows that repeat an id are compared by their own texts.
    """
    sketched = store(sketch_documents(docs, id_col, text_col, shingle_words)
                     .withColumn("row", F.monotonically_increasing_id()), "sketches")
    # A class goes by the number of one of its rows, whose stored set stands for all.
    classes = store(sketched.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(id_col).alias("first"), F.min("row").alias("node"), F.any_value("bands").alias("bands"),
        F.any_value("sketch").alias("sketch")), "classes")
    joined = link_classes(classes, sketched.select(F.col("row").alias("node"), "codes"), similarity)
    component = F.coalesce("component", "node")
    placed = classes.select("set_id", "first", "node").join(joined, "node", "left").select(
        "set_id", "first", component.alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    found = placed.join(least, "component").select("set_id", "component_id")
    return (sketched.select(id_col, "n_shingles", "set_id").join(found, "set_id", "left")
            .select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_duplicates(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; texts without words all stay.

    ``docs`` must be read from Parquet: a row goes by its file and place there,
    so that rows with one id, or all columns equal, are told apart.
    """
    keyed = docs.withColumn("_row", F.concat_ws(":", "_metadata.file_path", "_metadata.row_index"))
    gone = store(near_duplicates(keyed, "_row", text_col, shingle_words, similarity).where("NOT kept").select("_row"),
                 "duplicates")
    few = gone.count() <= MOST_SENT // 8
    return keyed.join(F.broadcast(gone) if few else gone, "_row", "left_anti").drop("_row")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, by shingles of two words."""
    return near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=2)
