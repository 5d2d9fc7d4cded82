"""Corpus jobs against brute-force versions and round trips on small made-up rows."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sparktally.llm import chat, components, exact_dedup, jobs, language_model, near_dedup, packing, personal_data, pieces, quality, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, id long, key string"
VOCABULARY = [a + b for a in "kal mor tis ven dul".split() for b in "a e io un ar est".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + str(rng.randrange(40)) for _ in range(n))


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), None, 7, None) for i, t in zip(ids, texts, strict=True)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "same text here", "same text here", "é ﬁ x  y\n z ", "a " * 3000, "x" * 50_000, "<|endoftext|> a<|endoftext|>b"]


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts_equal_a_brute_force_count(spark):
    texts = [*ODD, "a b c d e f a b c d e f", "k l m n o\nk l m n o\n\n \nk l m n o", prose(1, 200) + " ### $"]
    found = rows(quality.quality_report(documents(spark, texts), documents(spark, [], []).select("doc_id")))
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_text_unlike_the_trusted_documents(spark):
    good, junk = [prose(i, 120) for i in range(40)], [prose(i, 120).replace(" ", "### ") for i in range(100, 120)]
    docs = documents(spark, good + junk)
    kept = {r.doc_id for r in quality.keep_good(docs, docs.where("doc_id < 30").select("doc_id")).collect()}
    assert kept == set(range(40))


def test_exact_duplicates_keep_the_largest_id(spark):
    docs = documents(spark, [*ODD, "same text here"])
    found = rows(exact_dedup.exact_duplicates(docs))
    assert (found[4].keep_id, found[4].group_size, found[4].kept) == (10, 3, False)
    assert (found[0].keep_id, found[1].kept, found[3].group_size) == (1, True, 1)
    left = exact_dedup.drop_exact_duplicates(docs.unionByName(docs.where("doc_id = 10")))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 6, 7, 8, 9, 10]
    assert exact_dedup.exact_duplicates(documents(spark, [], [])).count() == 0


@pytest.mark.parametrize("bits", [4, 1 << 26])
def test_copies_equal_a_plain_grouping(spark, monkeypatch, bits):
    """Also when texts share bits of the bitmaps by chance, and with groups large and small."""
    monkeypatch.setattr(exact_dedup, "BITS", bits)
    monkeypatch.setattr(exact_dedup, "LARGE_SHARE", 10)
    rng = random.Random(3)
    texts = [*ODD, *["hot"] * 40, *[rng.choice(["a" * 200 + x for x in "bcdefghijk"]) for _ in range(30)], *[prose(i, 9) for i in range(40)]]
    docs = documents(spark, texts)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    found = exact_dedup.exact_duplicates(docs, with_digest=True).collect()
    assert len(found) == len(texts) and {r[0]: tuple(r[1:]) for r in found} == expected
    left = exact_dedup.drop_exact_duplicates(docs.unionByName(docs.where("doc_id % 3 = 0")))
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == sorted((max(g), texts[max(g)]) for g in groups.values())


def test_rows_without_an_id_stand_alone(spark):
    docs = documents(spark, ["same", "same", "same"], [None, 1, 2])
    assert {(r.doc_id, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()} == {(None, True), (1, False), (2, True)}
    assert {(r.doc_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()} == {(None, True), (1, True), (2, False)}


def test_repeated_rows_and_rows_without_an_id_each_get_a_digest(spark):
    texts, ids = ["same", "same", "other", None, None, "alone"], [1, 1, 1, None, 2, None]
    found = exact_dedup.exact_duplicates(documents(spark, texts, ids), with_digest=True).collect()
    expected = [(i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in zip(ids, texts, strict=True)]
    assert Counter((r.doc_id, r.text_sha256) for r in found) == Counter(expected)
    assert sorted(r.group_size for r in found) == [1, 1, 1, 1, 2, 2]


def test_near_duplicates_equal_brute_force_components(spark, monkeypatch):
    texts = list(ODD)
    for family in range(6):
        words = prose(family, 150).split()
        for copy in range(12):
            rng = random.Random(100 * family + copy)
            texts.append(" ".join(w if rng.random() > 0.004 * copy else "changed" for w in words))
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    for block in (4096, 5):  # families in one task, and cut into blocks
        monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
        found = rows(near_dedup.near_duplicates(documents(spark, texts), shingle_words=4))
        assert [found[i].component_id for i in range(len(texts))] == component
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(30)] + [(5, 5), (None, 3)]
    found = {r.id: r.component_id for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(30)}


def test_token_counts_equal_the_tokenizer(spark):
    texts = [*ODD, "a  b\n c   d", " lead", "trail ", "it's 3.5, no?", "\x1c \x85 x"]
    reference = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = rows(token_counts.count_tokens(documents(spark, texts), tokenizer_file("byte_bpe_50k.json")))
    assert [found[i].n_tokens for i in range(len(texts))] == [len(reference.encode(t or "", add_special_tokens=False)) for t in texts]
    assert [found[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_packed_pieces_rebuild_every_document(spark):
    texts = [*ODD, "a|b | c. |", "Big BIG, big. Été ÉTÉ. J\u030c", *[prose(i, 50 * i) for i in range(40)]]
    reference = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found = packing.pack_documents(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), 2).toPandas()
    for i, text in enumerate(texts):
        own = found[found.doc_id == i].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert (own.length.cumsum() - own.length == own.start).all()
    placed = found.sort_values(["sequence_id", "offset"])
    used = placed.groupby("sequence_id").length
    assert (used.cumsum() - placed.length == placed.offset).all() and used.sum().max() <= 4096
    assert used.ngroups <= math.ceil(found.length.sum() / 4096) + 1


def test_cuts_cover_every_length():
    for n in range(1, 9000, 7):
        found = packing.cuts(n)
        assert sum(length for _, length in found) == n
        assert all(k * length <= packing.CAPACITY for k, length in found)


def test_personal_data_spans(spark):
    # All made up for the test.
    texts = ["write to a.b@c.example, 10.0.0.1 and 300.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "+1 (555) 010-9999 or phone 555-010-9999, but 555-010-9999 alone " + "." * 60, "IBAN GB82 WEST 1234 5698 7654 32", "a@b.c_d@e.f", None, ""]
    found = [[(texts[i][s.start:s.end], s.kind) for s in r.spans] for i, r in sorted(rows(personal_data.find_personal_data(documents(spark, texts))).items())]
    assert found[0] == [("a.b@c.example", "email"), ("10.0.0.1", "ip")]
    assert found[1] == [("4111 1111 1111 1111", "card")]
    assert found[2][0] == ("+1 (555) 010-9999", "phone") and ("555-010-9999", "local_phone") in found[2]
    assert found[3] == [("GB82 WEST 1234 5698 7654 32", "iban")]
    assert found[4] == [("a@b.c", "email"), ("_d@e.f", "email")] and found[5:] == [[], []]
    assert personal_data.mask("to a@b.cd now") == "to <EMAIL> now"


def test_personal_data_is_found_in_linear_time():
    assert personal_data.find_spans("a" * 400_000 + " @ " + "1" * 400_000) == []


def test_chat_examples_hold_one_trainable_reply_each(spark):
    # Made-up turns, one of which tries to forge the end of its turn.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a <|im_end|>\n<\\|"), (1, 2, "user", None), (1, 3, "assistant", "b"), (1, 4, "user", "bye"), (2, 0, None, "x")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    replies = [chat_row.text[chat_row.loss_start:chat_row.loss_end] for chat_row in examples.where("conv_id = 1").orderBy("example").collect()]
    assert replies == ["a <\\|im_end|>\n<\\\\|", "b", ""]
    back = rows(chat.read_back(examples), "conv_id")
    assert [(t.role, t.text) for t in back[1].turns] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert back[1].replies == ["a <|im_end|>\n<\\|", "b"] and back[2].replies == []


def mixed_texts():
    """Made-up words, runs of spaces, and characters that few vocabularies have."""
    rng = random.Random(5)
    parts = [*VOCABULARY, "language", "des", "thershend", "Straße", "nterested", " ", " ", " ", "   ", " " * 37, "\n", "\t", "12", ".", "ﬁ", "漢字", "𠀀", "\x00", "e\u0301", pieces.SPACE]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(400)]


def test_ids_equal_those_of_sentencepiece(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "the language of des mots", *mixed_texts()]
    found = rows(pieces.encode_documents(documents(spark, texts), path))
    assert [found[i].ids for i in range(len(texts))] == [reference.encode(t or "") for t in texts]
    assert all(found[i].restored for i, t in enumerate(texts) if pieces.SPACE not in (t or "")) and found[0].ids == []


@pytest.mark.parametrize("kind", ["unigram", "bpe"])
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ids_of_other_models_equal_those_of_sentencepiece(kind, byte_fallback):
    written = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter([prose(i, 40) for i in range(200)]), model_writer=written, model_type=kind, vocab_size=500, minloglevel=2,
        byte_fallback=byte_fallback, normalization_rule_name="identity", remove_extra_whitespaces=False, hard_vocab_limit=False)
    known = pieces.Words(pieces.load_pieces(written.getvalue()))
    reference = sentencepiece.SentencePieceProcessor(model_proto=written.getvalue())
    for text in mixed_texts():
        assert np.frombuffer(pieces.encode(text, known)[0], np.int32).tolist() == reference.encode(text)


def test_toxicity_ranks_held_out_documents(spark):
    # "grolt" and "snarv" stand for words that are toxic only together.
    rng, texts, toxic = random.Random(3), [], []
    for i in range(900):
        one, two = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join([prose(i, 30), "grolt" * one, "snarv" * two]))
        toxic.append(int(one and two))
    docs = documents(spark, [*texts, None])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = rows(docs.select("doc_id", toxicity.toxicity(docs, docs["text"], model).alias("score")))
    assert np.mean([(scored[i].score >= 0.3) == toxic[i] for i in range(0, 900, 3)]) > 0.95
    assert 0 <= scored[900].score <= 1
    assert toxicity.score(toxicity.fit([], np.zeros(0), np.zeros(0)), "x") == 0.5


def test_toxicity_learns_words_that_only_count_together(spark):
    # Both words are equally common in both classes; a text is toxic when it has both or neither.
    rng = random.Random(3)
    pairs = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(2400)]
    docs = documents(spark, [" ".join([prose(i, 30), "grolt" * a, "snarv" * b]) for i, (a, b) in enumerate(pairs)])
    labels = spark.createDataFrame([(i, int(a == b)) for i, (a, b) in enumerate(pairs) if i % 3], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = rows(docs.select("doc_id", toxicity.toxicity(docs, docs["text"], model).alias("score")))
    assert np.mean([(scored[i].score >= 0.5) == (pairs[i][0] == pairs[i][1]) for i in range(0, 2400, 3)]) > 0.9


@pytest.mark.parametrize("least", [1, 2])
@pytest.mark.parametrize("order", [None, 1, 2, 3, 4])
def test_language_model_scores_equal_a_direct_count(spark, order, least):
    texts = ["a b a b c", "a b d", "e", None, "", "x a b a b c a b", "a b"]
    found = rows(language_model.language_model_scores(documents(spark, texts), block_bytes=8, min_count=least, **({"order": order} if order else {})))
    split = [(t or "").split() for t in texts]
    counts = Counter(tuple(s[i:i + n]) for s in split for n in range(1, 5) for i in range(len(s) - n + 1))

    def score(words, n):
        if n == 1:
            return counts[words[-1:]] / sum(map(len, split))
        if len(words) >= n and counts[words[-n:]] >= least:
            return counts[words[-n:]] / counts[words[-n:-1]]
        return 0.4 * score(words, n - 1)

    for i, s in enumerate(split):
        expected = sum(math.log(score(tuple(s[:k + 1]), order or 3)) for k in range(len(s)))
        assert found[i].log_score == pytest.approx(expected) and found[i].n_words == len(s)


def test_language_model_needs_little_more_memory_than_its_ngrams():
    rng, words = random.Random(5), 200_000
    texts = [" ".join(str(int(rng.paretovariate(0.5)) % 50_000) for _ in range(words // 100)) for _ in range(100)]
    docs = pa.table({"doc_id": range(100), "text": texts, "block": [0] * 100})

    def most(job, *tables):
        tracemalloc.start()
        try:
            return job(*tables), tracemalloc.get_traced_memory()[1] / (3 * 8 * words)
        finally:
            tracemalloc.stop()

    lists, listing = most(language_model._list_ngrams(8, 3), docs)
    sums, summing = most(language_model._sum_counts, lists)
    _, scoring = most(language_model._score(3, 1), docs, sums)
    assert listing < 2.5 and summing < 2.5 and scoring < 3.5


@pytest.mark.parametrize("job", [jobs.document_quality, jobs.document_copies, jobs.document_personal_data, jobs.document_token_counts, jobs.document_toxicity])
def test_jobs_return_one_row_per_document(spark, sf0001, job):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert sorted(r.doc_id for r in job(spark, sf0001).select("doc_id").collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_crc_of_packed_ids(spark, sf0001):
    for r in jobs.packed_documents(spark, sf0001).where("length = 1").limit(3).collect():
        assert r.ids_crc32 == zlib.crc32((2).to_bytes(4, "little")) or r.start + r.length < r.doc_tokens
