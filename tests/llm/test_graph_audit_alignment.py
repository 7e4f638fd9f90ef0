"""Repeated passages, the filter audit and token alignment, held against plain restatements over made-up rows."""

import itertools
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlake.llm import filter_audit, passage_graph, token_alignment
from cartlake.llm.storage import prepare, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, id long, part string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts that share passages; NULL, empty, repeated and long ones, odd characters, and columns with clashing names."""
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(40)] + ["Caps", "é́", "x\x1cy", "a b", "$5", "<s>", "日本語", "<0x41>", "▁", "<|endoftext|>"]
    passages = [rng.choices(pool, k=n) for n in (19, 20, 21, 30, 75)]
    rows = []
    for i in range(60):
        words = rng.choices(pool, k=rng.randint(0, 60))
        for passage in rng.sample(passages, rng.randint(0, 3)):
            start = rng.randint(0, 5)
            words[len(words) // 2:len(words) // 2] = passage[start:] if rng.random() < 0.4 else passage
        rows.append((i, rng.choice([" ", "\n", "  ", "\t "]).join(words), rng.choice(["a", "b", None, ""]), 1, "p"))
    rows += [(100, None, "a", 1, None), (101, "", None, 1, None), (102, " \n ", "c", 1, None), (103, rows[7][1], "a", 1, "q"),
             (104, "same " * 5000, "b", 1, "q"), (105, rows[7][1], "b", 1, "q"), (106, "tail ", "b", 1, "q"),
             (107, "word\n  next \n\n last\n ", "b", 1, "q"), (108, " two  spaces ", "b", 1, "q"), (109, "y" * 30_000, "b", 1, "q")]
    prepare(spark)
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None if i % 5 else 1) for i in range(0, 60, 2)] + [(3, 1, 1), (3, 0, 1), (None, 1, 1)],
                                 "doc_id long, quality int, toxic int")


def test_later_passages_go(spark, docs):
    size = passage_graph.PASSAGE_WORDS
    texts = sorted((r.doc_id, WORD.findall(r.text or "")) for r in docs.collect())
    seen, expected = set(), {}
    for doc_id, words in texts:
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone[at:at + size] = [True] * size
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert sum(n for _, n, _ in expected.values()) > 1000
    got = {r.doc_id: tuple(r)[1:] for r in passage_graph.remove_repeats(docs).collect()}
    assert got == expected


def test_rows_without_id_and_repeated_rows_stay_whole(spark):
    text = " ".join(f"t{i}" for i in range(25))
    rows = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in passage_graph.remove_repeats(rows).collect())
    assert got == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 25)]
    assert passage_graph.remove_repeats(rows.limit(0)).count() == 0


def plain_audit(docs, labels):
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    parts, seen = {}, set()
    for r in sorted(docs, key=lambda r: r.doc_id):
        text = r.text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        parts.setdefault(r.source or "", []).append(({f for f in fails if fails[f]}, r.doc_id in good, r.doc_id in toxic))
    rows = {}
    for part, members in parts.items():
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                total[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in m[0] for m in members) - len(gone), sum(m[0] == {f} for m in members),
                    sum(m[1] for m in gone), sum(m[2] for m in gone)]
        for key in rows:
            if key[0] == part:
                rows[key].append(total[key[1][key[2] - 1]])
    return rows


def test_audit_of_all_orders(docs, labels):
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == plain_audit(docs.collect(), labels.collect())
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def plain_alignment(text, a, b):
    """(ids of a, ids of b, groups, links) of a whole text, encoded at once."""
    values = token_alignment.byte_characters()
    encoded = a.encode(" " + text, add_special_tokens=False)
    pieces = b.encode(text, out_type=str)
    a_ends = list(itertools.accumulate(len([values[c] for c in t]) for t in encoded.tokens))
    b_data = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
    a_data = b"".join(bytes(values[c] for c in t) for t in encoded.tokens)
    if not text or a_data != (" " + text).encode() or b"".join(b_data) != (" " + text).encode():
        return [], [], [], []
    b_ends, b_ids = list(itertools.accumulate(map(len, b_data))), b.encode(text)
    links = [(i, j) for i, x in enumerate(a_ends) for j in [b_ends.index(x) if x in set(b_ends) else None] if j is not None]
    groups, at = [], (0, 0)
    for i, j in links:
        groups.append(",".join(map(str, encoded.ids[at[0]:i + 1])) + "|" + ",".join(map(str, b_ids[at[1]:j + 1])))
        at = i + 1, j + 1
    return encoded.ids, b_ids, groups, [(encoded.ids[i], b_ids[j]) for i, j in links]


def test_alignment_equals_whole_texts(docs):
    docs = docs.where("doc_id not in (104, 109)").unionByName(docs.where("doc_id = 104").withColumn("text", F.substring("text", 1, 900)))
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    expected = {r.doc_id: plain_alignment(r.text or "", a, b) for r in docs.collect()}
    counts = Counter(link for *_, links in expected.values() for link in links)
    best = Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    pair = token_alignment.tokenizer_pair()
    aligned = token_alignment.align_tokens(docs, pair)
    got = {r.doc_id: r for r in token_alignment.rate_links(aligned, pair).collect()}
    assert got.keys() == expected.keys() and sum(r.n_groups == 0 for r in got.values()) > 3
    for doc_id, (a_ids, b_ids, groups, links) in expected.items():
        r = got[doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a_ids), len(b_ids), len(groups), len(links)), doc_id
        assert r.groups == ";".join(groups)
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    assert token_alignment.rate_links(token_alignment.align_tokens(docs.limit(0), pair), pair).count() == 0


def test_long_texts_are_aligned_in_parts():
    """Each kind's ids, read from the groups, are those of the whole text, whatever blanks and words it holds."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    pair = token_alignment.tokenizer_pair()
    text = "some words, 日本語 \n" * 30_000 + " " * 1_100_000 + "end " + "x1" * 150_000 + " \n\n last"
    aligned = token_alignment.Aligner(pair.a, pair.b, pair.pairs).align(text)
    first, second = zip(*(group.split("|") for group in aligned.groups.split(";")), strict=True)
    assert ",".join(first) == ",".join(map(str, a.encode(" " + text, add_special_tokens=False).ids))
    assert ",".join(second) == ",".join(map(str, b.encode(text)))
    assert aligned.n_groups == len(first) == len(aligned.links) // 4
