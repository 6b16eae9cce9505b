"""Near-duplicates, repeated passages, benchmark matches and embeddings against brute force.

All texts and vectors here are made up for the tests.
"""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcast.llm import benchmarks, repeats, simhash, vectors

DOCS = "doc_id long, text string, lang string, n_chars long, bits long, node long, starts long"


def make_docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None if t is None else len(t), 7, None, 1) for i, t in texts.items()], DOCS)


def word_texts(seed=3):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7)))
    texts = {i: [word() for _ in range(draw.randint(5, 90))] for i in range(60)}
    shared = [word() for _ in range(30)]
    for i in (3, 17, 29, 40):
        at = draw.randint(0, len(texts[i]))
        texts[i][at:at] = shared[: draw.randint(14, 30)]
    for i in (50, 51, 52, 53):
        texts[i] = list(texts[49])
        if i > 50:
            texts[i][len(texts[i]) // 2] = word()
    texts = {i: " ".join(t) for i, t in texts.items()}
    return texts | {60: None, 61: "", 62: " \n\t", 63: "one", 64: "x " * 30000, 65: "x " * 30000, 66: "É é"}


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_simhash_groups_equal_all_pairs(spark):
    texts = word_texts()
    rows = {r.doc_id: r for r in simhash.near_duplicates(make_docs(spark, texts), max_bits=5).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    close = [(a, b) for a, b in itertools.combinations(texts, 2) if (prints[a] ^ prints[b]).bit_count() <= 5]
    assert {i: r.component_id for i, r in rows.items()} == smallest_reachable(texts, close)
    assert prints[60] == prints[61] == prints[62] == 0


def covered(rows):
    out = {}
    for r in rows:
        out.setdefault((r.doc_id, r.is_copy), set()).update(range(r.start_word, r.end_word))
    return out


def test_repeated_passages_equal_all_stretches(spark):
    texts, size = word_texts(), 12
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = {}
    for i, w in words.items():
        for s in range(len(w) - size + 1):
            seen.setdefault(tuple(w[s : s + size]), set()).add(i)
    want = {}
    for i, w in words.items():
        for s in range(len(w) - size + 1):
            docs = seen[tuple(w[s : s + size])]
            if len(docs) > 1:
                want.setdefault((i, min(docs) < i), set()).update(range(s, s + size))
    docs = make_docs(spark, texts)
    found = repeats.repeated_passages(docs, min_words=size, gram_words=4)
    assert covered(found.collect()) == want

    left = {r.doc_id: r.text for r in repeats.without_copies(docs, found).collect()}
    assert left[60] is None and left[61] == "" and left[63] == "one"
    assert 50 not in left and 65 not in left and left[49] == texts[49]
    for i, text in left.items():
        cut = want.get((i, True), set())
        assert (text or "").encode().split() == [w for k, w in enumerate(words[i]) if k not in cut]


def test_passages_of_repeated_ids_are_those_of_each_text(spark):
    texts = word_texts()
    shared = " ".join(f"w{k}" for k in range(20))
    rows = [(1, f"a b {shared} c"), (2, f"{shared} d e f"), (2, "short"), (2, f"g h i j {shared} k"), (3, f"x {shared}"), (3, f"x {shared}"), (None, shared)]
    docs = spark.createDataFrame(rows + [(100 + i, t) for i, t in texts.items()], "doc_id long, text string")
    found = repeats.repeated_passages(docs, min_words=12, gram_words=4)
    early = sorted((r.doc_id, r.start_word, r.end_word, r.is_copy) for r in found.collect() if r.doc_id < 100)
    assert early == [(1, 2, 22, False), (2, 0, 20, True), (2, 4, 24, True), (3, 1, 21, True)]
    left = sorted((r.doc_id or 0, " ".join(r.text.split())) for r in repeats.without_copies(docs, found).where("doc_id < 100 or doc_id is null").collect())
    assert left == [(0, shared), (1, f"a b {shared} c"), (2, "d e f"), (2, "g h i j k"), (2, "short"), (3, "x"), (3, "x")]


def test_stretches_are_stored_without_a_shuffle_of_their_own(spark, monkeypatch):
    plans, store = {}, repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda df, name: plans.update({name: df._jdf.queryExecution().optimizedPlan().toString()}) or store(df, name))
    words = [f"w{k}" for k in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(["x", *words[3:]]))], "doc_id long, text string")
    assert repeats.repeated_passages(docs, min_words=12, gram_words=4).count() == 2
    assert plans["stretches"].startswith("MapInArrow")  # there are far more of them than texts, so nothing may follow that moves them


def test_the_least_of_every_window_and_long_texts_in_parts(monkeypatch):
    draw = np.random.default_rng(1)
    for width in (1, 2, 5, 8, 43):
        values = draw.integers(0, 20, 200).astype(np.uint64)
        want = [k + int(np.argmin(values[k : k + width])) for k in range(200 - width + 1)]
        assert repeats._least(values, width).tolist() == want
    text = " one two\tthree  four\n".encode() * 50
    whole = repeats.word_hashes(text).tolist()
    for size in (1, 7, 64):
        monkeypatch.setattr(repeats, "PART_BYTES", size)
        assert repeats._words(text).tolist() == whole


def test_one_of_equal_rows_stays_among_near_duplicates(spark):
    texts = {i: " ".join(f"{w}{i}" for w in "abcdefghij") for i in range(4)}
    docs = make_docs(spark, texts | {9: texts[1]})
    both = docs.union(docs.where("doc_id = 2")).union(docs.where("doc_id = 3").withColumn("lang", F.lit("xx")))
    left = corpus_pipeline.drop_near_duplicates(spark, both, "")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 3, 3]


def test_documents_that_stay_whole_are_not_shuffled(spark, scratch):
    """The ids of all documents are too many to broadcast here, those of the few changed ones are not."""
    draw = random.Random(5)
    rows = [(i, " ".join(str(draw.random()) for _ in range(9))) for i in range(4000)]
    spark.createDataFrame([*rows, (4000, rows[0][1])], "doc_id long, text string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.lit(0).alias("start_word"), F.lit(4).alias("end_word"), (F.col("doc_id") == 4000).alias("is_copy"))
    found.write.parquet(f"{scratch}/passages")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        for left, n in ((corpus_pipeline.drop_near_duplicates(spark, docs, ""), 4000), (repeats.without_copies(docs, spark.read.parquet(f"{scratch}/passages")), 4001)):
            plan = left._jdf.queryExecution().executedPlan().toString()
            whole = [line for line in plan.splitlines() if "LeftSemi" in line or "LeftAnti" in line]
            assert whole and all("BroadcastHashJoin" in line for line in whole)
            assert left.count() == n
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bands_are_the_same_however_many_grams_are_counted_at_a_time(monkeypatch):
    items = [(1, b"again " * 50), (2, b"some other item of the benchmark, again again again again")]
    index, text = benchmarks._Index(items), b"again " * 400 + items[1][1]
    whole = [x.tolist() for x in index.regions(text)]
    monkeypatch.setattr(benchmarks, "HITS", 1000)
    assert [x.tolist() for x in index.regions(text)] == whole and len(whole[0]) > 10
    assert [len(x) for x in index.regions(b"")] == [0, 0]


def test_benchmark_matches_allow_few_edits(spark):
    draw = random.Random(5)
    line = lambda n: "".join(draw.choice("abcdefghijklmnop     ") for _ in range(n)).strip()
    item, other = line(160), line(90)
    edited = item[:40] + item[42:90] + "zz" + item[90:]
    broken = "".join(c if k % 4 else "#" for k, c in enumerate(item))
    texts = {1: f"{line(300)} {item.upper()} {line(50)}", 2: f"{line(20)} {edited}", 3: broken, 4: line(5000), 5: None, 6: "", 7: other, 8: item[:60]}
    items = spark.createDataFrame([(1, item), (2, f"  {other}\n"), (3, None), (4, "short"), (1, item)], "item_id long, text string")
    for block_bytes in (1 << 20, 100):  # one block for all items, and one for each
        rows = benchmarks.benchmark_matches(make_docs(spark, texts), items, block_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == {(1, 1), (2, 1), (7, 2)}
        exact = next(r for r in rows if r.doc_id == 1 and r.edits == 0)
        assert texts[1].encode()[exact.start : exact.end].decode() == item.upper()
        assert min(r.edits for r in rows if r.doc_id == 2) == 4


@pytest.mark.parametrize("kind", ["float", "double"])
def test_embedding_links_equal_all_pairs(spark, kind):
    draw = np.random.default_rng(2)
    centers = draw.standard_normal((12, 16))
    x = (centers[draw.integers(0, 12, 300)] + 0.3 * draw.standard_normal((300, 16))).astype(np.float32)
    x[10:20] = x[9]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(300 + i, v, 0) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, size int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9) & ~np.eye(300, dtype=bool)
    root = smallest_reachable(got, np.argwhere(close).tolist())
    assert {i: r.component_id for i, r in got.items()} == root
    assert [got[i].n_links for i in range(300)] == close.sum(axis=1).tolist()
    assert all(got[300 + i].n_links == 0 and got[300 + i].kept for i in range(len(odd)))


def test_rows_that_share_an_id_are_grouped_each_by_itself(spark):
    same, other = "one two three four five", "quite another text about nothing at all"
    docs = spark.createDataFrame([(2, same), (2, same), (2, other), (5, same), (7, other)], "doc_id long, text string")
    found = sorted((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    prints = {i: p for i, p, _ in found if i != 2}
    assert found == sorted([(2, prints[5], 2)] * 2 + [(2, prints[7], 2), (5, prints[5], 2), (7, prints[7], 2)])
    rows = spark.createDataFrame([(2, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [0.0, 1.0]), (5, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(rows).collect())
    assert found == [(2, 0, 2, True), (2, 2, 2, True), (2, 2, 2, True), (5, 2, 2, False)]


def test_empty_tables_give_empty_results(spark):
    docs = make_docs(spark, {0: "x"}).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert repeats.repeated_passages(docs).count() == 0
    assert benchmarks.benchmark_matches(docs, items).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
