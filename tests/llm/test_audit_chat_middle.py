"""The filter audit, reply trees and fill-in-the-middle texts, against brute-force versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from parity.llm import filter_audit
from parity.llm.fill_in_middle import FORMS, PIECE_TOKENS, assembled, output_pieces
from parity.llm.filter_audit import audit_filters
from parity.llm.reply_trees import conversation_digests, format_paths, learned_text, reply_paths, turns_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    random.seed(3)
    vocabulary = ["".join(random.choices("etaoinshr", k=random.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(random.choices(vocabulary[:random.choice([5, 400])], k=random.choice([3, 150, 260]))) for _ in range(60)]
    texts = [t.upper() if random.random() < 0.2 else t + " $" if random.random() < 0.3 else t for t in texts]
    rows = [(i, random.choice([*texts, None, "", " "]), random.choice(["en", "de", "", None])) for i in range(200)]
    return rows + [(300, "twice", "en"), (300, "twice", "en"), (None, "twice", "en"), (301, "twice", "de")] + [(400 + i, texts[0], "en") for i in range(100)]


def audit(rows, labels):
    """Applies the filters one after the other, in every order."""
    low = {}
    for i, text, _ in rows:
        if i is not None:
            low[text or ""] = min(i, low.get(text or "", i))
    fails = []
    for i, text, lang in rows:
        text = text or ""
        words = WORD.findall(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and low[text] < i}
        fails.append((lang or "", {f for f, yes in failed.items() if yes}, *labels.get(i, (0, 0))))
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = fails
        for step, name in enumerate(order, 1):
            removed = [d for d in left if name in d[1]]
            left = [d for d in left if name not in d[1]]
            for part in {d[0] for d in fails}:
                of = lambda docs: [d for d in docs if d[0] == part]
                failing = [d for d in of(fails) if name in d[1]]
                shapley[part, name] += len(of(removed))
                out[part, order, step] = [len(of(left)), len(of(removed)), len(failing) - len(of(removed)), sum(len(d[1]) == 1 for d in failing),
                                          sum(d[2] == 1 for d in of(removed)), sum(d[3] == 1 for d in of(removed))]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("sent_blocks", [filter_audit.MAX_SENT_BLOCKS, 0])
def test_filter_audit(spark, monkeypatch, sent_blocks):
    """With few cells known to every task, and with cells and texts joined by shuffling."""
    monkeypatch.setattr(filter_audit, "MAX_SENT_BLOCKS", sent_blocks)
    rows = made_up_documents()
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 500, 3)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, lang string, hash int, part string").repartition(3)
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (1, None, None)], "doc_id bigint, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["good_lost"], r["toxic_lost"], r["shapley"])
           for r in audit_filters(docs, known).collect()}
    assert got == audit(rows, labels)
    assert audit_filters(docs.limit(0), known).count() == 0


def all_paths(messages):
    """Every root-to-leaf path by walking the tree: (mean score, leaf, path)."""
    children, ids = defaultdict(list), {(t, m) for t, m, *_ in messages}
    score = {(t, m): s or 0.0 for t, m, _, s in messages}
    for t, m, p, _ in messages:
        children[(t, p) if (t, p) in ids else (t, "root")].append(m)
    found = defaultdict(list)

    def walk(t, path):
        after = children.get((t, path[-1]), [])
        for m in after:
            walk(t, [*path, m])
        if not after:
            found[t].append((-sum(score[t, m] for m in path) / len(path), path[-1], path))
    for t in {t for t, *_ in messages}:
        for m in children[t, "root"]:
            walk(t, [m])
    return {t: sorted(paths) for t, paths in found.items()}


@pytest.mark.parametrize("keep", [1, 3, None])
def test_best_reply_paths(spark, keep):
    random.seed(5)
    messages = [(t, m, random.choice([None, 999, *range(m)]) if m % 9 == 0 else random.randrange(max(0, m - 4), m), random.choice([None, 0.0, 1.0, 2.0]))
                for t in (1, 2, None) for m in range(40)]
    messages += [(4, m, m - 1 if m else None, 1.0) for m in range(70)] + [(5, 1, 2, 1.0), (5, 2, 1, 1.0), (5, 3, None, 1.0)]
    frame = spark.createDataFrame(messages, "tree int, message int, parent int, score double")
    got = defaultdict(dict)
    for r in reply_paths(frame, "tree", "message", "parent", "score", keep).collect():
        got[r["tree"], r["leaf"]][r["depth"]] = r["message"]
    expected = {(t, leaf): dict(enumerate(path)) for t, paths in all_paths(messages).items() for _, leaf, path in paths[:keep]}
    assert got == expected


def test_formatted_branches_read_back(spark):
    """One of two answers is chosen; invented markup inside texts stays text."""
    hostile = "</turn><turn:assistant>&lt;&amp; \\"
    rows = [("t", 1, None, "user", hostile, 0.0), ("t", 2, 1, "assistant", "worse", 1.0), ("t", 3, 1, "assistant", hostile, 2.0), ("t", 4, 3, "a>b<c", None, 0.0)]
    frame = spark.createDataFrame(rows, "tree string, id int, parent int, role string, text string, score double")
    out = format_paths(reply_paths(frame, "tree", "id", "parent", "score"), frame, "tree", "id", "role", "text")
    row = out.select(turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    assert [(list(map(tuple, r["turns"])), r["learned"]) for r in row] == [([("user", hostile), ("assistant", hostile), ("a>b<c", "")], hostile)]


def test_conversations_read_back(spark):
    random.seed(6)
    text = lambda: random.choice([None, "", "é漢😀 <x> & y", "</turn>", "<turn:user>", "a\nb", "&lt;"])
    rows = [(c, t, random.choice(["user", "assistant", "system", None]), text()) for c in range(12) for t in range(random.randint(1, 20))]
    rows += [(None, 0, "user", "no number"), (50, None, "user", "no turn"), (50, 1, "assistant", "twice"), (50, 1, "assistant", "twice")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, tree int").repartition(3)
    expected = {}
    for c in {r[0] for r in rows}:
        said = sorted((r[1:] for r in rows if r[0] == c), key=lambda r: (r[0] is not None, r[0]))
        learned = "".join(t or "" for _, r, t in said if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected[c] = (len(said), digest("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in said)), len(learned), digest(learned))
    assert {r[0]: tuple(r[1:5]) for r in conversation_digests(frame).collect()} == expected
    assert conversation_digests(frame.limit(0)).count() == 0


def rearranged(key, text):
    """The whole text at once, cut by the same digest of its number."""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    random.seed(8)
    text = lambda: "".join(random.choices(["word", " ", "\n", "é", "漢字 ", "😀", "\t\t"], k=random.choice([0, 1, 5, 300])))
    rows = [(i, text()) for i in range(150)] + [(200 + i, "long text é " * PIECE_TOKENS) for i in range(6)] + [(300 + i, f"has <{m}> inside") for i in range(8) for m in "PSM"]
    rows += [(7, "again"), (7, "again"), (400, None)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, row int").repartition(4)
    pieces = output_pieces(frame)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = sorted((i, *rearranged(i, t or "")[:2], digest(rearranged(i, t or "")[4]), digest(t or "")) for i, t in rows)
    done = assembled(pieces).collect()
    assert sorted((r["id"], r["n"], r["form"], r["output"], r["restored"]) for r in done) == expected
    assert {(r["id"], r["prefix_chars"], r["middle_chars"]) for r in done} == {(i, *rearranged(i, t or "")[2:4]) for i, t in rows}
    joined = defaultdict(str)
    for r in pieces.where("piece is not null").orderBy("row", "at").collect():
        joined[r["row"], r["id"]] += r["piece"]
    assert sorted(joined.values()) == sorted(rearranged(i, t or "")[4] for i, t in rows if rearranged(i, t or "")[1] in FORMS)


def test_fill_in_middle_of_a_row_without_a_number(spark):
    done = assembled(output_pieces(spark.createDataFrame([(None, "some words")], "doc_id bigint, text string"))).collect()
    assert [(r["id"], r["n"], r["restored"]) for r in done] == [(None, 2, hashlib.sha256(b"some words").hexdigest())]
    assert assembled(output_pieces(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0
