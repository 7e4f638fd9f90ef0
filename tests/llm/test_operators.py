"""The text operators on small made-up rows, held against plain restatements of what they compute."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlake.llm import (
    compression_toxicity,
    fm_decontamination,
    guess_cost,
    hash_tree_sharding,
    odd_sketch_dedup,
    projection_forest,
    subword_lattice,
    url_filters,
    vector_packing,
    warc_archive,
)
from cartlake.llm.storage import prepare
from cartlake.llm.words import ALPHANUMERIC, WordReader, text_buffer

TEXTS = "doc_id long, text string, shard string"
WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll lagoon".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: ordinary, NULL, empty, repeated, very long, and with a NULL id; ``shard`` clashes by name."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(30)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [
        (30, None, "x"), (31, "", None), (32, " \n ", "x"), (33, texts[3], "x"), (33, texts[3], "x"),
        (34, "long " * 50_000, "x"), (None, "no id", "x"), (35, texts[5] + " tail", "x")]
    prepare(spark)
    return spark.createDataFrame(rows, TEXTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], TEXTS)


def test_rules_take_the_longest_and_follow_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    pages = spark.createDataFrame([
        (1, "https://a.example.net/de/x", ""), (2, "http://EXAMPLE.net/en/x?q", None), (3, "https://other.io/p", link.format("//b.net/q")),
        (4, "https://free.io/a", link.format("https://c.org/fr/1")), (5, "https://free.io/b", link.format("/a")),
        (6, None, ""), (7, "no-scheme", ""), (8, "https://net", ""), (9, "https://free.io/b", link.format("https://b.net/q2")),
    ], "page_id long, url string, html string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_pages(pages, url_filters.RULES).collect()}
    assert got == {1: ("net/", "block"), 2: ("example.net/en/", "allow"), 3: (None, "block"), 4: (None, "allow"),
                   5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow")}


def test_aliases_are_told_apart_by_their_query(spark):
    """Made-up pages: only the item that declares a blocked address is blocked."""
    blocked = '<link rel="canonical" href="http://ads.net/x?q=1">'
    pages = spark.createDataFrame(
        [(1, "http://shop.com/item?id=1", blocked), (2, "http://shop.com/item?id=2", "<p>"), (3, "http://shop.com/item", None),
         (4, "http://shop.com/item?id=1#part", "<p>"), (5, "http://shop.com?id=3", blocked), (6, "http://shop.com", "")],
        "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filters.judge_pages(pages, url_filters.RULES).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "allow"}


def test_a_new_shard_takes_rows_only_into_itself(docs, nothing):
    for count in (5, 16):
        rows = hash_tree_sharding.shard_documents(
            docs, hash_tree_sharding.even_tree(count), hash_tree_sharding.even_tree(count + 1)).collect()
        assert len(rows) == docs.count()
        assert all(r.grown_shard in (r.shard, count) for r in rows)
        slots = {}
        for r in rows:
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hash_tree_sharding.shard_documents(nothing, hash_tree_sharding.even_tree(3)).count() == 0


def test_archives_give_every_page_back(spark, scratch):
    same = "x" * 200
    rows = [(1, "http://a/é \n", "<p>\r\n\r\né</p>"), (2, None, None), (3, "u", same), (4, "u", same), (5, "u", "short"),
            (6, "u", "short"), (None, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc_archive.write_archives(pages, scratch)
    got = {r.page_id: r for r in warc_archive.read_records(index, scratch).collect()}
    assert len(got) == len(rows)
    for key, url, html in rows:
        payload = (html or "").encode()
        assert (got[key].url, got[key].payload_bytes) == (url, len(payload))
        assert got[key].payload_digest == hashlib.sha256(payload).hexdigest()
        assert got[key].payload == (None if key in (4, None) else payload)
    assert got[4].refers_to == 3 and got[6].record_type == "response"


def test_phrases_are_found_like_a_plain_search():
    rng = random.Random(5)
    for _ in range(60):
        words = ["".join(rng.choices("abéZ0", k=rng.randint(1, 3))) for _ in range(rng.choice([2, 5, 12]))]
        items = [" ".join(rng.choices([*words, "zz"], k=rng.randint(0, 8))) for _ in range(4)] + [None]
        texts = ["-".join(rng.choices([*words, "qq"], k=rng.randint(0, 50))) for _ in range(5)] + [None, items[0]]
        length = rng.randint(1, 5)
        data, bounds = text_buffer(pa.array(texts, pa.string()))
        read = WordReader(ALPHANUMERIC).read(data[bounds[0]:bounds[-1]], bounds)
        hit, held = fm_decontamination.find_in_shard(
            read, len(texts), fm_decontamination.Phrases.of(list("abcde"), items, length))
        split = [re.findall(r"[^\W_]+", (t or "").lower()) for t in texts]
        for number, own in enumerate(split):
            covered, found = [False] * len(own), set()
            for item, text in enumerate(items):
                phrase = re.findall(r"[^\W_]+", (text or "").lower())
                size = min(length, len(phrase))
                windows = {tuple(phrase[a:a + size]) for a in range(len(phrase) - size + 1)} if size else set()
                for a in range(len(own) - size + 1):
                    if tuple(own[a:a + size]) in windows:
                        found.add(item)
                        covered[a:a + size] = [True] * size
            assert (hit[read.texts == number].tolist(), held[number]) == (covered, found)


def test_removal_spans_are_characters_and_blocks_merge(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "éé one TWO, three. four"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two"), (8, "four"), (9, None)], "item_id long, text string")
    monkeypatch.setattr(fm_decontamination, "BLOCK_BYTES", 1)  # one item at a time
    got = {r.doc_id: r for r in fm_decontamination.find_contamination(docs, items).collect()}
    assert [(s.start, s.end) for s in got[1].spans] == [(3, 10), (19, 23)]
    assert (got[1].items, got[1].n_hit, got[2].n_words) == (["7", "8"], 3, 0)


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, docs, nothing, length):
    rng, rows = random.Random(9), [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    base = [f"w{i}" for i in range(120)]
    for i in range(40):  # copies of one text, each with its own changes
        rows.append((100 + i, " ".join(w if rng.random() > 0.03 else f"n{rng.random()}" for w in base)))
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        size = min(length, len(words))
        sets.append({tuple(words[a:a + size]) for a in range(len(words) - size + 1)} if size else set())
    least = [key for key, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and least[a] != least[b]:
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    found = odd_sketch_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=length)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == sorted(
        (key, len(s), c) for (key, _), s, c in zip(rows, sets, least, strict=True))
    assert odd_sketch_dedup.near_duplicates(nothing).count() == 0


def test_dear_values_are_secrets_and_cheap_ones_are_not(docs):
    ranks = {"password": 1, "monkey": 20, "dragon": 30}
    for cheap in ("password", "monkey1999", "aaaaaaaaaaaa", "qwertyuiop", "P@ssword"):
        assert guess_cost.guess_cost(cheap, ranks) < guess_cost.MIN_GUESSES < guess_cost.guess_cost("x9$Kq!72vLp", ranks)
    # Made-up credentials.
    text = 'pwd: x9$Kq!72vLp and token = "abcdefgh12" AKIAABCDEFGH1234 ' + "0f" * 16
    assert [s["kind"] for s in guess_cost.scan_text(text, ranks)] == ["guess", "assign", "guess", "access", "hex"]
    masked = guess_cost.mask_secrets(docs.limit(2).withColumn("text", F.lit(text))).first().text
    assert "Kq!72" not in masked and "0f0f" not in masked
    assert guess_cost.find_secrets(docs).where(F.size("spans") > 0).count() == 0


def test_quoted_values_are_secrets_up_to_the_closing_quote():
    # Made-up credentials.
    for value in ("aB3,kL9;x$Q2", "kT7#vR2m(Zq}9<w", "it's;9Xq{Lp2", r'vK8\",pZ4;tR1'):
        text = f'password: "{value}", user: "x"'
        assert [text[s["start"]:s["end"]] for s in guess_cost.scan_text(text, {}) if s["kind"] == "guess"] == [value]
    text = "f(token=x9$Kq!72vLp, 'b')"
    assert [text[s["start"]:s["end"]] for s in guess_cost.scan_text(text, {})] == ["x9$Kq!72vLp"]


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 16)))] + [
        (600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, None)]
    rows += [(700 + i, rows[0][1]) for i in range(30)]  # equal vectors
    vectors = projection_forest.usable(spark.createDataFrame(rows, "id long, vector array<double>"), "id", "vector")
    found = projection_forest.nearest_neighbours(vectors, vectors.where("id % 50 = 0"), projection_forest.fit_forest(vectors))
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.id
    kept = {i: np.array(v) for i, v in rows if v and np.isfinite(v).all() and np.any(v)}
    right = 0
    for query, ranked in got.items():
        best = sorted((float(np.sqrt(((v - kept[query]) ** 2).sum())), i) for i, v in kept.items() if i != query)[:10]
        right += len({i for _, i in best} & set(ranked.values()))
    assert right >= 0.9 * 10 * len(got) and len(got) == sum(i % 50 == 0 for i in kept)


def test_copies_of_one_vector_leave_room_for_nearer_neighbours(spark):
    rng = np.random.default_rng(3)
    hot = rng.normal(size=32)
    near = hot + 0.3 * rng.normal(size=(40, 1, 32)) + 0.29 * rng.normal(size=(40, 12, 32))  # groups around the copies
    matrix = np.concatenate([near.reshape(-1, 32), np.repeat(hot[None], 1333, 0), rng.normal(size=(2187, 32))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "id long, vector array<double>")
    forest = projection_forest.fit_forest(vectors)
    leaves = [projection_forest.leaves_of(tree, matrix) for tree in forest]
    right = 0
    for query in range(0, 480, 12):
        seen = np.zeros(len(matrix), bool)
        for number, leaf in projection_forest.visited_leaves(forest, matrix[query], 2400):
            seen |= leaves[number] == leaf
        apart = np.linalg.norm(matrix - matrix[query], axis=1)
        right += seen[np.argsort(apart, kind="stable")[1:11]].sum()
    assert right >= 0.98 * 10 * 40, right


def test_toxic_words_are_learned_and_found_in_new_texts(spark, docs):
    rng = random.Random(8)
    # Made-up texts; the insult is an invented word.
    texts = [" ".join(rng.choices(WORDS, k=80)) for _ in range(300)]
    labels = [i % 4 == 0 for i in range(300)]
    texts = [t + " grumblefrump " + t[:40] if bad else t for t, bad in zip(texts, labels, strict=True)]
    model = compression_toxicity.fit(spark.createDataFrame(list(zip(texts[:200], labels[:200])), "text string, toxic boolean"))
    gauge = compression_toxicity.Gauge(model.common, model.toxic)
    scores = [model.chances[min(gauge.gain(t), len(model.chances) - 1)] >= 0.3 for t in texts[200:]]
    assert np.mean(np.array(scores) == np.array(labels[200:])) > 0.95
    scored = compression_toxicity.score_toxicity(docs, model)
    assert scored.count() == docs.count() and scored.where("toxicity BETWEEN 0 AND 1").count() == docs.count()


def test_markers_that_ordinary_texts_use_now_and_then_still_count(spark):
    rng = random.Random(6)
    # Made-up texts; toxic ones often use words with an invented beginning, ordinary ones rarely.
    texts, labels = [], [i % 8 == 0 for i in range(800)]
    for bad in labels:
        marked = 6 if bad else rng.random() < 0.2
        words = rng.choices(WORDS, k=100) + ["zorquim" + rng.choice(WORDS)[:3] for _ in range(marked)]
        texts.append(" ".join(rng.sample(words, len(words))))
    model = compression_toxicity.fit(spark.createDataFrame(list(zip(texts[:600], labels[:600])), "text string, toxic boolean"))
    gauge = compression_toxicity.Gauge(model.common, model.toxic)
    found = np.array([model.chances[min(gauge.gain(t), len(model.chances) - 1)] >= 0.3 for t in texts[600:]])
    assert found[labels[600:]].mean() > 0.9 and found[~np.array(labels[600:])].mean() < 0.05


def test_packing_places_every_token_once(docs, nothing):
    rows = vector_packing.pack_texts(docs, tokens=64, segments=4).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        assert len(r.ids) == 4 * r.length
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0 and len(held) <= 4
    assert set(pieces) == {r.doc_id for r in docs.collect()}
    assert vector_packing.pack_texts(nothing).count() == 0


def test_whole_examples_keep_all_limits():
    needs = np.array([[50, 2, 10], [50, 3, 60], [30, 1, 30], [70, 1, 5], [200, 1, 1]], np.int64)
    limits = np.array([100, 4, 70], np.int64)
    packed = vector_packing.pack_whole(needs, limits)
    assert sorted(i for held in packed for i in held) == [0, 1, 2, 3]
    assert all((needs[held].sum(axis=0) <= limits).all() for held in packed)


def test_the_lattice_sums_all_segmentations():
    pieces = {b"a": 0.3, b"b": 0.2, b"ab": 0.1, b"b ": 0.1, b" ": 0.2}
    lattice = subword_lattice.Lattice(list(pieces), np.array(list(pieces.values())))
    single = subword_lattice.CHARACTER_SHARE / 256

    def total(word):
        if not word:
            return 1.0
        return single * total(word[1:]) + sum(p * total(word[len(k):]) for k, p in pieces.items() if word.startswith(k))

    for at, rows in subword_lattice.by_length([b"ab", b"abab", b"c", b"ba"]):
        sums = lattice.forward(rows, lattice.arcs(rows))[-1]
        assert np.allclose(np.exp(sums), [total(bytes(row)) for row in rows])


def test_scores_of_whole_texts(docs):
    got = subword_lattice.score_texts(docs, F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))).collect()
    assert len(got) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.n_tokens == len((texts[r.doc_id] or "").split()) + 1 and r.score < 0 for r in got)


def test_long_unseen_words_cost_their_full_length(spark):
    rng = random.Random(2)
    word = "".join(rng.choices("bcdfghjkqvwxz0123456789", k=4000))
    rows = [(0, "amber basin amber"), (1, "amber"), (2, f"amber {word}"), (3, f"amber {word[:2000]}")]
    got = {r.doc_id: r.score for r in subword_lattice.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 0).collect()}
    assert got[2] < got[3] - 1000 < got[1] - 2000


def test_outsiders_meet_every_member_in_blocks(spark, monkeypatch):
    """Links of outside members equal a comparison of all pairs, with blocks of a few sets each."""
    monkeypatch.setattr(odd_sketch_dedup, "BLOCK_BYTES", 600)
    monkeypatch.setattr(odd_sketch_dedup, "BLOCK_CODES", 7)
    rng = np.random.default_rng(5)
    base = np.arange(40, dtype=np.uint64)
    made = {n: np.unique(np.where(rng.random(40) < 0.12, rng.integers(100, 200, 40).astype(np.uint64), base))
            for n in range(24)}
    sets = spark.createDataFrame([(n, bytearray(odd_sketch_dedup.pack_codes(s))) for n, s in made.items()],
                                 "node long, codes binary")
    members = spark.createDataFrame([(0, n, n % 3 == 0) for n in made], "main long, node long, outside boolean")
    found = {tuple(sorted(r)) for r in odd_sketch_dedup.link_outsiders(members, sets, 80).collect()}
    expected = {(a, b) for a in made for b in made if a < b and (a % 3 == 0 or b % 3 == 0)
                and 100 * len(np.intersect1d(made[a], made[b])) >= 80 * len(np.union1d(made[a], made[b]))}
    assert expected and found == expected


def test_partition_folders_do_not_mix_up_rows(spark, tmp_path):
    text = " ".join(WORDS)
    rows = [(1, text, "en"), (2, "one " + text[::-1], "en"), (3, text, "de"), (4, "two other words", "de")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).write.partitionBy("lang").parquet(str(tmp_path / "t"))
    kept = odd_sketch_dedup.drop_duplicates(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert {r.doc_id for r in kept} in ({1, 2, 4}, {2, 3, 4}) and len(kept) == 3
