"""Resampling, quality scores and the prefix trie against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sparktally.llm import prefix_trie, quality_model, resampling
from test_corpus_jobs import ODD, documents, prose, rows


def features(text):
    w = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return w, [zlib.crc32(f.encode()) for f in [*w, *map(" ".join, zip(w, w[1:]))]]


def test_resampling_equals_a_plain_version(spark):
    # Long second words leave the table of shifts; repeated ids and texts stay documents of their own.
    texts = [*ODD, *[prose(i, 15 + i) for i in range(40)], "ab " + "q" * 126 + " " + "r" * 127 + " " + "s" * 300 + " t", "Same Text"]
    ids = [*range(len(texts) - 2), 3, None]
    target = [None, "", prose(3, 90), "q-q R2"]
    found = resampling.resample(documents(spark, texts, ids), documents(spark, target), min_words=5, buckets=997).collect()
    count = lambda ts: Counter(f % 997 for t in ts for f in features(t)[1])
    s, t = count(texts), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 997) / ((s[b] + 1) * (t.total() + 997)))) for b in range(997)]
    expected = []
    for i, text in zip(ids, texts):
        w, f = features(text)
        weight = sum(gain[x % 997] for x in f) // len(f) if f else 0
        u = (int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None, len(w) >= 5])
    able = sorted((r for r in expected if r[5]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for place, r in enumerate(able[:25 * len(able) // 100], 1):
        r[4] = place
    assert sorted(map(str, (r[:5] for r in expected))) == sorted(str(list(r)) for r in found)


def test_words_outside_the_head_get_the_same_buckets():
    texts = pa.array([*ODD, prose(1, 300), prose(2, 5)])
    words = resampling.split_words(texts)
    empty = resampling.Head({}, {}, np.zeros((0, 0), dtype=np.int32))
    some = words.distinct[::3]
    pairs = np.array([[zlib.crc32(a + b" " + b) % 100 for b in some] for a in some], dtype=np.int32)
    head = resampling.Head({w: zlib.crc32(w) for w in some}, {w: i for i, w in enumerate(some)}, pairs)
    for one, other in zip(resampling.feature_buckets(words, empty, 100), resampling.feature_buckets(words, head, 100)):
        assert np.array_equal(one, other)
    assert [words.distinct[c] for c in words.codes[words.ends[5]:words.ends[6]]] == [b"same", b"text", b"here"]


def test_resampling_of_empty_tables(spark):
    none = documents(spark, [])
    assert resampling.resample(none, none).count() == 0
    found = resampling.resample(documents(spark, [prose(i, 30) for i in range(8)]), none).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2]


def test_quality_model_tells_unseen_good_texts_from_bad_ones(spark):
    def text(i):
        rng = random.Random(i)
        if i % 3:
            return prose(i, 60 + i % 50)
        return " ".join(w + rng.choice(["!!", "###"]) for w in prose(i, 60).split()) if i % 2 else " ".join(w for w in prose(i, 6).split() for _ in range(12))

    docs = documents(spark, [text(i) for i in range(600)] + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(400)] + [(None, 1, 0), (1, None, 0), (599, 7, 0)], "doc_id long, quality int, toxic int")
    vectors = quality_model.word_vectors(docs)
    net = quality_model.train(docs, labels, vectors)
    scored = rows(docs.select("doc_id", quality_model.quality(docs, docs["text"], vectors, net).alias("score")))
    assert all(0 <= r["score"] <= 1 for r in scored.values()) and len(scored) == 600 + len(ODD)
    assert np.mean([(scored[i]["score"] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.95


def test_word_vectors_do_not_depend_on_partitions(spark):
    docs = documents(spark, [prose(i, 50) for i in range(30)] + ODD)
    assert np.array_equal(quality_model.word_vectors(docs.repartition(1)), quality_model.word_vectors(docs.repartition(7)))


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 1), (2, 1)]])
def test_quality_model_without_both_classes_gives_the_base_rate(spark, labels):
    docs = documents(spark, ODD)
    vectors = quality_model.word_vectors(docs)
    net = quality_model.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"), vectors)
    scores = {r["score"] for r in docs.select(quality_model.quality(docs, docs["text"], vectors, net).alias("score")).collect()}
    assert len(scores) == 1 and math.isclose(scores.pop(), (len(labels) + 1) / (len(labels) + 2))
    assert quality_model.word_vectors(documents(spark, [])).sum() == 0


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        own = (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
        saved[p] = own + sum(saved[q] for q in children[p])
    ends = lambda p: ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(ends(p).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize(("block", "shard"), [(1, 7), (3, 40), (4096, 500_000)])
def test_prefix_trie_equals_a_plain_version(spark, block, shard):
    rng, conversations = random.Random(4), {0: (), 1: (), 2: (("", ""),)}
    for c in range(3, 80):
        # Chat turns made up for the test; many conversations begin alike, some are the same throughout.
        conversations[c] = tuple((rng.choice(["user", "assistant"]), rng.choice(["a b", "c", ""])) for _ in range(rng.randrange(5)))
    conversations[80] = (("user", "a b"),) * 50
    conversations[81] = (("user", "a b"),) * 37 + (("user", "end"),)
    turns = [(c, None if i == 0 else i, r or None, t or None, 5, "x") for c, ts in conversations.items() for i, (r, t) in enumerate(ts)]
    rng.shuffle(turns)
    table = spark.createDataFrame([*turns, (None, 1, "user", "no conversation", 5, "x")], "conv_id long, turn long, role string, text string, depth int, a string")
    found = prefix_trie.prefix_trie(table, spark.createDataFrame([(c,) for c in [*conversations, 2, None]], "conv_id long"), block, shard)
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found.collect()) == plain_trie(conversations)


def test_prefix_trie_of_an_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**63, (2, 5000), dtype=np.uint64)
    a[:100] = a[100]
    table = prefix_trie.Slots(a, b)
    assert np.array_equal(np.sort(table.find(a, b)), np.arange(5000))
    assert (table.find(a, b + np.uint64(1)) == -1).all()
