"""Ranked lexical search: a stated set of items against all documents, with integer scores.

To a set of items, a document is no more than how often it holds their terms, and
its length. Documents alike in both form a class, which is scored once; members
come back only for the classes that win.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.ranking import first_by_score, row_candidates
from loadcast.llm.storage import stored, text_groups

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")  # of lower-cased UTF-8: digits, letters and all beyond ASCII
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LONG = 1 << 20
BLOCK_BYTES = 1 << 17
CLASSES = 512
EXACT = 2.0**53  # up to here, float64 holds every integer


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs; the terms of a long text are never all held at once."""
    text = text.translate(LOWER)
    return Counter(TERM.findall(text) if len(text) < LONG else (m.group() for m in TERM.finditer(text)))


def _blocks(items: DataFrame, most: int) -> Iterator[tuple[list[int], list[Counter[bytes]]]]:
    """Items with their terms, about ``most`` bytes of text at a time."""
    ids, terms, size = [], [], 0
    for row in items.where("item_id is not null").select("item_id", "text").distinct().orderBy("item_id").toLocalIterator():
        text = (row.text or "").encode()
        if ids and ids[-1] == row.item_id:
            terms[-1].update(term_counts(text))
            continue
        if ids and size + len(text) > most:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(row.item_id)
        terms.append(term_counts(text))
        size += len(text)
    if ids:
        yield ids, terms


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats) and ``bag``: places in the vocabulary, then counts, as 32-bit integers."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = known.value
        for batch, texts in text_groups(batches):
            sizes, bags = [], []
            for text in texts:
                counts = term_counts(text)
                held = sorted((places[t], counts[t]) for t in counts.keys() & places.keys())
                sizes.append(counts.total())
                bags.append(np.array(held, np.uint32).T.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, bag binary")


def _documents_with(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for bag in batch.column(0).to_pylist():
                total[np.frombuffer(bag, np.uint32, len(bag) // 8)] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "df"])

    out = np.zeros(size, np.int64)
    for row in bags.select("bag").mapInArrow(run, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).toLocalIterator():
        out[row.term] = row.df
    return out


def _winning_classes(classes: DataFrame, ids: list[int], items: np.ndarray, weights: np.ndarray, most: int) -> DataFrame:
    """Per item, in each task, the ``most`` best classes: ``item_id``, ``first_doc``, ``code``, ``score``.

    ``items`` holds how often each item (column) has each term (row).
    """
    given = classes.sparkSession.sparkContext.broadcast((np.array(ids, np.int64), items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted, weight = given.value
        matrix, longest = wanted.astype(np.float64), int(wanted.sum(axis=0).max())
        best = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            for at in range(0, batch.num_rows, CLASSES):
                part = batch.slice(at, CLASSES)
                docs, codes, m, bags = *(part.column(k).to_numpy() for k in range(3)), part.column(3).to_pylist()
                values = np.zeros((len(docs), len(weight)), np.int64)
                for row, length, bag in zip(values, m.tolist(), bags):
                    term, tf = np.frombuffer(bag, np.uint32).reshape(2, -1).astype(np.int64)
                    row[term] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
                exact = int(values.max()) * longest < EXACT  # else integers, which are slower
                scores = ((values.astype(np.float64) @ matrix).astype(np.int64) if exact else values @ wanted.astype(np.int64)).T
                item, column = row_candidates(scores, most, 1)
                best = [np.concatenate(x) for x in zip(best, (item, docs[column], codes[column], scores[item, column]))]
                keep = first_by_score(best[0], best[3], best[1], most)
                best = [x[keep] for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (names[best[0]], *best[1:])], ["item_id", "first_doc", "code", "score"])

    return classes.select("first_doc", "code", "m", "bag").mapInArrow(run, "item_id long, first_doc long, code long, score long")


def _first(rows: DataFrame, key: str, order: list, most: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= most)


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``most`` highest-scoring documents.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. With N
    documents that hold a term, L terms in all of them and n in this one, its length weighs
    ``m = 25 + 75 * n * N div L``. A term in df documents weighs ``w = floor(1000 * ln((2 N + 2) / (2 df + 1)))``,
    and adds ``w * (10**9 * tf div (1000 * tf + 8 * m))`` for each time that the item has it. Equal scores
    rank by ``doc_id``, and only scores above zero count.

    Items are taken in blocks of ``block_bytes`` of text, each held against all documents, so what
    is sent to the executors is bounded. Documents without text or terms match nothing, and neither do
    items. Repeated items count once; texts that share an ``item_id`` are one item. Documents that share
    a ``doc_id`` rank each by themselves, and those without one take no part in the ranks.
    """
    found = []
    for ids, terms in _blocks(items, block_bytes):
        vocabulary = {t: k for k, t in enumerate(sorted(set().union(*terms)))}
        if not vocabulary:
            continue
        bags = stored(_bags(docs, vocabulary), "bags")
        n, total = bags.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n:
            break
        counts = np.zeros((len(vocabulary), len(ids)), np.int32)
        for column, held in enumerate(terms):
            counts[[vocabulary[t] for t in held], column] = list(held.values())
        weights = np.floor(1000 * np.log((2 * n + 2) / (2 * _documents_with(bags, len(vocabulary)) + 1))).astype(np.int64)

        length = F.expr(f"25 + 75 * cast(n AS decimal(20, 0)) * {n} div {total}")
        members = bags.where("doc_id is not null and length(bag) > 0").select("doc_id", length.alias("m"), "bag")
        # However many copies a class has, an item needs no more than its first ones; tasks leave out the rest before the shuffle.
        order = Window.partitionBy("m", "bag").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
        copies = members.select("*", F.row_number().over(order).alias("copy"), F.first("doc_id").over(order).alias("first_doc")).where(F.col("copy") <= most)
        copies = copies.select("first_doc", F.xxhash64("m", "bag").alias("code"), "doc_id", "m", F.when(F.col("copy") == 1, F.col("bag")).alias("bag"))
        copies = stored(copies, "classes")
        best = _winning_classes(copies.where("bag is not null"), ids, counts, weights, most)
        best = stored(_first(best, "item_id", [F.col("score").desc(), "first_doc", "code"], most).drop("rank"), "winners")
        ranked = _first(best.join(copies, ["first_doc", "code"]), "item_id", [F.col("score").desc(), "doc_id"], most)
        found.append(ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return best_documents(read("documents"), read("benchmark"))
