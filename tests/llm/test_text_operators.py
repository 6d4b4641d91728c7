"""Operators on texts, against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from corpus_pipeline import line_dedup
from parity.llm import ngram_join
from parity.llm.line_crf import fit_on, score_documents
from parity.llm.line_dedup import remove_repeated_lines
from parity.llm.mixing import mix_documents
from parity.llm.ngram_join import drop_near_duplicates, similar_documents
from parity.llm.pieces import SPACE, default_model_path, vocabulary
from parity.llm.quality_rules import keep_quality_documents, text_measures
from parity.llm.sampled_pieces import PieceSampler, decode_pieces, encode_pieces, sampled_document_pieces
from parity.llm.token_counts import count_tokens
from pyspark.sql import functions as F
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, `row key` string, `cut lines` int"
ODD = [None, "", " ", "\n\n", "one", "two words", "a\tb\x0bc\fd\re", "ﬁ ½ é 漢字 😀", f"{SPACE}x {SPACE}", "a\x00b", "</s> <s><unk>",
       "#" * 3000, "ab" * 900, "word " * 400, "  spaced   out  ", "x\r\ny"]


def made_up_texts(n: int = 60) -> list[str | None]:
    """Odd texts, and random prose with near copies and repeated lines."""
    random.seed(7)
    vocabulary = ["".join(random.choices("etaoinshr", k=random.randint(1, 9))) for _ in range(300)]
    texts = []
    for _ in range(n):
        texts.append("\n".join(" ".join(random.choices(vocabulary, k=random.randint(3, 40))) for _ in range(random.randint(1, 6))))
        if random.random() < 0.5:
            words = random.choice(texts).split(" ")
            words[random.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return ODD + texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "k", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def measured(text):
    words, seen, repeated = WORD.findall(text or ""), set(), 0
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for k in range(3)}
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_text_measures(docs, texts):
    got = docs.select("doc_id", *[c.alias(n) for n, c in text_measures(docs["text"]).items()]).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: measured(t) for i, t in texts.items()}


def test_quality_keeps_prose_and_drops_noise(spark):
    random.seed(1)
    prose = " ".join("".join(random.choices("etaoinshr", k=5)) for _ in range(80))
    rows = [(1, prose), (2, " ".join(w + "$$$" for w in prose.split())), (3, prose.upper()), (4, None), (5, "too short"), (6, (prose[:60] + " ") * 20)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r["doc_id"] for r in keep_quality_documents(frame).collect()] == [1]
    assert keep_quality_documents(frame.limit(0)).count() == 0


def test_token_counts_equal_the_library(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, default_model_path()).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in texts.items()}


def test_sampled_pieces_decode_to_the_text_and_repeat(docs, texts):
    encoded = encode_pieces(docs, default_model_path()).persist()
    assert {r["doc_id"]: r["text"] for r in decode_pieces(encoded, default_model_path()).collect()} == texts
    again = {r["doc_id"]: r["pieces"] for r in encode_pieces(docs.repartition(5), default_model_path()).collect()}
    assert again == {r["doc_id"]: r["pieces"] for r in encoded.collect()}
    assert again != {r["doc_id"]: r["pieces"] for r in encode_pieces(docs, default_model_path(), seed=5).collect()}


def test_new_words_are_laid_out_in_bounded_steps(monkeypatch):
    sizes, learn = [], PieceSampler._learn
    monkeypatch.setattr(PieceSampler, "_learn", lambda self, words: (sizes.append(sum(map(len, words))), learn(self, words)))
    text = " ".join(f"word{i}" for i in range(150_000))
    ids = PieceSampler(vocabulary(default_model_path()), 1.0).encode([text], np.zeros(1, np.uint64))
    assert len(ids[0]) > 150_000
    assert sum(sizes) > 1_400_000 and max(sizes) < 600_000


def test_each_epoch_has_its_own_pieces(spark):
    docs = spark.range(2).select(F.lit(7).alias("doc_id"), F.lit("some words that can be cut in many ways").alias("text"), F.col("id").alias("epoch"))
    first, second = (r["pieces"] for r in encode_pieces(docs, default_model_path(), F.concat_ws("/", "doc_id", "epoch")).collect())
    assert first != second


def test_document_pieces_come_with_their_decoded_text(spark):
    documents = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet"))
    got = sampled_document_pieces(spark, tables_dir("sf0.01")).select("doc_id", "text")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, documents.select("doc_id", "text").collect()))


def test_very_long_texts_decode(spark):
    rows = [(1, "long words é 漢字 \n" * 200_000), (2, None), (3, ""), (4, "a" * 500_000), (5, "short")]
    encoded = encode_pieces(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), default_model_path())
    assert {r["doc_id"]: r["text"] for r in decode_pieces(encoded, default_model_path()).collect()} == dict(rows)


def lines_left(texts, percent=90, least=1):
    """Compares every line with all earlier ones."""
    earlier, out = [], {}
    for i, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(WORD.findall(line))
            if len(words) >= least and any(100 * len(words & w) >= percent * len(words | w) for w in earlier):
                earlier.append(words)
                continue
            if len(words) >= least:
                earlier.append(words)
            kept.append(line)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_repeated_lines(docs, texts):
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == lines_left(texts)


def test_short_lines_repeat_too(spark):
    rows = [(1, "All rights reserved.\n\nHello"), (2, "New words here\n\nAll rights reserved."), (3, "Hello\nHello there")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: "New words here\n", 3: "Hello there"}


def test_copies_leave_the_corpus_whole(spark):
    """Neither short lines nor blank ones keep a copy."""
    text = "A heading\n\nSome longer line of several words\n\n \nThe end"
    rows = [(1, text, len(text)), (2, text, len(text)), (3, text + "\nNew", len(text) + 4)]
    got = line_dedup(spark, spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint"), "").collect()
    assert {r["doc_id"]: (r["text"].split(), r["n_chars"]) for r in got} == {1: (text.split(), len(text)), 3: (["New"], 7)}


def test_repeated_rows_keep_their_lines(spark):
    line = "one line of several different words"
    rows = [(1, line), (1, line), (2, line), (None, line)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r[0] or 0, r[1]) for r in got) == [(0, line), (1, line), (1, line), (2, "")]


def classes(texts, width, percent):
    """Links every pair of similar documents."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    root = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, texts, width, percent):
    got = {r["doc"]: (r["n"], r["component"]) for r in similar_documents(docs, width=width, percent=percent).collect()}
    assert got == classes(texts, width, percent)


def test_frequent_ngrams_open_many_documents(spark, monkeypatch):
    """The order starts from frequent n-grams, so that most documents open with the same ones."""
    rarity = ngram_join._Join._rarity
    monkeypatch.setattr(ngram_join._Join, "_rarity", lambda join: np.uint64(ngram_join.RARITY_RANGES - 1) - rarity(join))
    monkeypatch.setattr(ngram_join, "HOT_GROUPS", 8)
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    hot, find = [], ngram_join._Join._find_hot
    monkeypatch.setattr(ngram_join._Join, "_find_hot", lambda join, met: hot.append(find(join, met)) or hot[-1])
    notice = "all rights of this text are reserved by its author"
    texts = [f"{notice} {t}" if t and i % 5 else t for i, t in enumerate(made_up_texts())] + [notice] * 3
    texts = dict(enumerate(texts))
    rows = [(i, t, "k", 1) for i, t in texts.items()]
    got = {r["doc"]: (r["n"], r["component"]) for r in similar_documents(spark.createDataFrame(rows, SCHEMA), width=3, percent=80).collect()}
    assert got == classes(texts, 3, 80)
    assert hot[0] and len(hot) > 1


def test_one_document_of_each_class_stays(docs, texts):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, c) in classes(texts, 5, 80).items() if c == i}
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_mixture_shares_shortages_with_siblings_first(spark):
    """Language a is short of one source: its sibling makes up for it, not language b."""
    rows = ([(i, "a", "small", 10) for i in range(5)] + [(100 + i, "a", "large", 10) for i in range(200)]
            + [(1000 + i, "b", None, 10) for i in range(200)] + [(5000, "b", None, None)])
    frame = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, size int")
    levels = {"lang": frame["lang"], "source": frame["source"]}
    got = mix_documents(frame, levels, {("a",): 1, ("b",): 1}, frame["size"], budget=2000, max_epochs=2).collect()
    totals = Counter()
    for r in got:
        totals[r["lang"], r["source"]] += r["size"] or 0
    assert totals == {("a", "small"): 100, ("a", "large"): 900, ("b", None): 1000}
    assert max(r["epoch"] for r in got if r["source"] == "small") == 1
    assert mix_documents(frame.limit(0), levels, {}, frame["size"]).count() == 0


def test_line_quality_on_held_out_labels(spark):
    read = lambda name: spark.read.parquet(os.path.join(tables_dir("sf0.01"), f"{name}.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    field = fit_on(read("documents"), read("labels").where(~held_out))
    scored = score_documents(read("documents").join(read("labels").where(held_out), "doc_id"), field).select("quality", "score").collect()
    assert np.mean([(r["score"] >= 0.7) == (r["quality"] == 1) for r in scored]) > 0.95


def test_line_quality_of_odd_texts(docs, texts, spark):
    labels = spark.createDataFrame([(20, 1), (21, 0), (22, 1), (None, 1), (23, None)], "doc_id bigint, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_documents(docs, fit_on(docs, labels)).collect()}
    assert scores.keys() == texts.keys() and all(0 <= s <= 1 for s in scores.values())
    assert all(scores[i] == 0 for i in range(4))
