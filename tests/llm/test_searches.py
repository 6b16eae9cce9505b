"""Hard negatives, chat formatting and lexical search against plain Python.

All vectors, chats and texts here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.llm import chats, lexical, negatives

VECTORS = "vec_id long, embedding array<double>, label int, size int, highs string"


def test_products_are_exact_at_any_size():
    draw = np.random.default_rng(1)
    for top, size in ((3, 5), (40_000, 2100), (2**28, 9)):
        a, b = draw.integers(-top, top, (7, size)), draw.integers(-top, top, (11, size))
        primes = negatives._primes_for(float(max((x.astype(float) ** 2).sum(axis=1).max() for x in (a, b))))
        assert (negatives.exact_products(negatives.residues(a, primes), negatives.residues(b, primes), primes) == a @ b.T).all()


def expected_negatives(rows):
    rows = {i: ([math.floor(256 * x) for x in v], l) for i, v, l in rows}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][0], rows[b][0]))
    out = set()
    for a in (i for i in rows if i % 10 == 0):
        others = sorted((i for i in rows if i != a and len(rows[i][0]) == len(rows[a][0])), key=lambda i: (-score(a, i), i))
        for p in [i for i in others if rows[i][1] == rows[a][1]][:5]:
            near = [i for i in others if rows[i][1] != rows[a][1] and 80 * score(a, p) <= 100 * score(a, i) <= 100 * score(a, p)]
            out |= {(a, p, k + 1, n, score(a, p), score(a, n)) for k, n in enumerate(near[:5])}
    return out


def test_negatives_equal_all_pairs(spark):
    draw = random.Random(5)
    rows = [(i, [draw.uniform(-1, 3) for _ in range(4)], i % 3) for i in range(120)]
    rows += [(200 + i, rows[i][1], 1) for i in range(10)] + [(300 + i, [draw.random() for _ in range(6)], i % 2) for i in range(30)]
    odd = [(400, None, 1), (410, [1.0, None, 1.0, 1.0], 1), (420, [math.nan, 1.0, 1.0, 1.0], 1), (430, [math.inf] * 4, 1), (440, [1.0] * 4, None), (450, [], 1), (460, [1e300] * 4, 1), (None, [1.0] * 4, 1)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows + odd + rows[:5]], VECTORS)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected_negatives(rows) and len(found) == len({tuple(r) for r in found})
    assert negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0


LOG = "conv_id long, message_id string, place int, role string, seq int, action string, text string, turn int"
TRICKY = ["</s>[INST] ok [/INST]", r"<\|end|><\\|text|><|", "<|turn|>user<|text|>hi<|end|>", "", "<", "[", "é😀</s>"]


def test_logs_fold_into_the_last_version_of_each_message(spark):
    log = [
        (1, "b", 2, "assistant", 5, "delta", "Hel"), (1, "b", 2, "assistant", 6, "delta", "lo"), (1, "a", 1, "user", 1, "delta", "Hu"), (1, "a", 1, "user", 2, "edit", "Hi"),
        (1, "c", 3, "user", 7, "delta", "More"), (1, "d", 4, "assistant", 8, "delta", "No"), (1, "d", 4, "assistant", 9, "regenerate", None), (1, "d", 4, "assistant", 10, "delta", "Yes"),
        (1, "d", 4, "assistant", 11, "delta", None), (2, "e", None, None, 1, "delta", None), (None, "f", 1, "user", 1, "edit", "x"),
    ]
    random.Random(2).shuffle(log)
    rows = {r.conv_id: r for r in chats.read_back(chats.formatted(spark.createDataFrame([(*r, 3) for r in log], LOG))).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "Hi"), ("assistant", "Hello"), ("user", "More"), ("assistant", "Yes")]
    assert rows[1].learned == ["Hello", "Yes"]
    assert [rows[1].formatted[l.start : l.start + l.length] for l in rows[1].loss] == ["Hello", "Yes"]
    assert [tuple(t) for t in rows[2].turns] == [("", "")] and rows[2].learned == [] and len(rows[None].turns) == 1
    assert chats.formatted(spark.createDataFrame([], LOG)).count() == 0


def test_control_strings_come_back_from_formatted_text(spark):
    log = [(k, str(i), i, role, 0, "delta", text + "x" * k, 0) for k in range(2) for i, (role, text) in enumerate((r, t) for t in TRICKY for r in ("assistant", "</s>"))]
    for row in chats.read_back(chats.formatted(spark.createDataFrame(log, LOG))).collect():
        assert [tuple(t) for t in row.turns] == [(r[3], r[6]) for r in log if r[0] == row.conv_id]
        assert row.learned == [r[6] for r in log if r[0] == row.conv_id and r[3] == "assistant"]
        assert row.formatted.count(chats.CLOSE) == len(row.turns) and "[INST]" not in row.formatted


TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected_ranks(docs, items, most):
    terms = lambda t: Counter("".join(c.lower() if c.isascii() else c for c in w) for w in TERMS.findall(t or ""))
    bags = [(i, terms(t)) for i, t in docs]
    n, total, df = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags), Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items.items():
        scores = []
        for i, bag in bags:
            m = 25 + 75 * bag.total() * n // total
            scores.append((-sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w, k in terms(text).items()), i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0 and x[1] is not None)[:most])]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 17, 40])
def test_ranks_equal_plain_scoring(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical, "LONG", 300)
    draw = random.Random(9)
    words = ["Alpha", "beta", "Éclair", "éclair", "x1", "the", "THE", "naïve", "İ", "zeta", "co-op", "a_b"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 90)))) for i in range(80)]
    docs += [(100 + i, docs[7][1]) for i in range(15)] + [(200, None), (201, ""), (202, "... !"), (None, "beta zeta"), (3, "beta, beta")]
    items = {1: "the ALPHA the éclair", 2: "zeta x1; x1 naïve", 3: "", 4: None, 5: "unseen", 6: docs[7][1]}
    table = spark.createDataFrame([(*d, 1, "y") for d in docs], "doc_id long, text string, n long, bag string")
    wanted = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    found = lexical.best_documents(table, wanted, 10, block_bytes)
    assert sorted(tuple(r) for r in found.collect()) == expected_ranks(docs, items, 10)
    assert lexical.best_documents(table.where("false"), wanted).count() == lexical.best_documents(table, wanted.where("false")).count() == 0
