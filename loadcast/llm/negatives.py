"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are exact integers although the products run in float32: integer
components are multiplied modulo several small primes, where no sum outgrows
float32, and Chinese remaindering puts the signed scores together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.ranking import first_by_score, row_candidates
from loadcast.llm.storage import stored

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
SLICE = 1024  # dimensions per product: 1024 * 125 * 125 is below 2**24, so float32 sums are exact
LONGEST = 2.0**61  # squared length of a vector; scores then stay below half the product of all primes
BLOCK_ANCHORS = 8192
STRIPES, STRIPE_ROWS = 16, 1 << 22
NONE = -(2**63)  # below every score


def residues(x: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """``x`` modulo each prime, as float32 numbers around zero."""
    left = [(x % p, p) for p in primes]
    return [(r - p * (r > p // 2)).astype(np.float32) for r, p in left]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """The integer products of all rows of one matrix with all of another, from their residues."""
    total, weight = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, p in zip(a, b, primes):
        product = sum((x[:, k : k + SLICE] @ y[:, k : k + SLICE].T).astype(np.int64) for k in range(0, x.shape[1], SLICE))
        total += (product - total) % p * pow(weight, -1, p) % p * weight
        weight *= p
    return np.where(total > weight // 2, total - weight, total)


def _primes_for(largest: float) -> tuple[int, ...]:
    """As many primes as scores between plus and minus ``largest`` need."""
    count = 1
    while count < len(PRIMES) and math.prod(PRIMES[:count]) <= 2.1 * largest + 2:
        count += 1
    return PRIMES[:count]


class _Block:
    """A block of anchors, and the best rows found for each of its searches so far.

    Without ``bands`` an anchor has one search, for other rows of its label. Else
    it has one per band (lowest, highest score), for rows of other labels in it.
    """

    def __init__(self, parts: list[tuple], most: int):
        self.ids, self.labels = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        self.vectors = [np.concatenate(x) for x in zip(*(p[2] for p in parts))]
        self.bands = [b for p in parts for b in p[3]]
        self.width = max((len(b) for b in self.bands if b), default=0)
        self.most, self.best = most, [np.zeros(0, np.int64)] * 3  # search, row, score

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: list[np.ndarray], primes: tuple[int, ...]) -> None:
        found = [self.best]
        for at in range(0, len(self.ids), 256):
            cut = slice(at, at + 256)
            scores = exact_products([x[cut] for x in self.vectors], vectors, primes)
            same = self.labels[cut, None] == labels
            if not self.width:
                fit = np.where(same & (self.ids[cut, None] != ids), scores, NONE)
                anchor, row = row_candidates(fit, self.most, NONE + 1)
                found.append([anchor + at, ids[row], scores[anchor, row]])
            for slot in range(self.width):
                low, high = np.array([b[slot] if slot < len(b) else (1, 0) for b in self.bands[cut]], np.int64).T
                fit = np.where(~same & (scores >= low[:, None]) & (scores <= high[:, None]), scores, NONE)
                anchor, row = row_candidates(fit, self.most, NONE + 1)
                found.append([(anchor + at) * self.width + slot, ids[row], scores[anchor, row]])
        search, row, score = (np.concatenate(x) for x in zip(*found))
        keep = first_by_score(search, score, row, self.most)
        self.best = [search[keep], row[keep], score[keep]]

    def result(self) -> pa.RecordBatch:
        search, row, score = self.best
        anchor, slot = np.divmod(search, max(1, self.width))
        high = np.array([self.bands[a][s][1] for a, s in zip(anchor.tolist(), slot.tolist())] if self.width else np.zeros(len(anchor)), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (self.ids[anchor], high, row, score)], ["anchor_id", "high", "row_id", "score"])


def _best_rows(rows: DataFrame, anchors: DataFrame, primes: tuple[int, ...], most: int, least_share: tuple[int, int]) -> DataFrame:
    """The ``most`` highest-scoring rows per anchor and search: ``anchor_id``, ``high``, ``row_id``, ``score``.

    Each partition holds one block of anchors and one stripe of the rows. Anchors come
    first, and rows stream past them, so memory doesn't grow with the number of rows.
    ``highs`` holds the upper ends of an anchor's bands; it is empty in a search for positives.
    """
    blocks, stripes = max(1, -(-anchors.count() // BLOCK_ANCHORS)), max(STRIPES, rows.count() // STRIPE_ROWS)
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one = anchors.select("*", number(blocks).alias("block"), every(stripes).alias("stripe"), F.lit(0).alias("kind"))
    two = rows.select("*", number(stripes).alias("stripe"), every(blocks).alias("block"), F.lit(1).alias("kind"), F.array().cast("array<long>").alias("highs"))
    laid = one.unionByName(two).repartitionById(blocks * stripes, F.col("block") * stripes + F.col("stripe"))
    low, of = least_share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, parts, block = None, [], None
        for batch in batches:
            sizes, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(sizes, prepend=-1) != 0) | (np.diff(kinds, prepend=-1) != 0)).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(sizes)]):
                part = batch.slice(start, end - start)
                if sizes[start] != size:
                    if block:
                        yield block.result()
                    size, parts, block = sizes[start], [], None
                ids, labels = part.column(2).to_numpy(), part.column(3).to_numpy()
                vectors = residues(part.column(4).flatten().to_numpy().reshape(-1, size), primes)
                if kinds[start] == 0:
                    parts.append((ids, labels, vectors, [[(-(-low * h // of), h) for h in highs] for highs in part.column(5).to_pylist()]))
                elif parts or block:
                    block, parts = block or _Block(parts, most), []
                    block.meet(ids, labels, vectors, primes)
        if block:
            yield block.result()

    columns = ["size", "kind", "vec_id", "label", "vector", "highs"]
    return laid.sortWithinPartitions("size", "kind", "vec_id").select(*columns).mapInArrow(run, "anchor_id long, high long, row_id long, score long")


def _first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_share: tuple[int, int] = (80, 100)
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components become
    ``floor(scale * x)``, and two rows score their integer inner product; equal scores
    rank by ``vec_id``. An anchor's positives are the ``positives`` highest-scoring
    other rows of its label. For each of them, the result has the first ``negatives``
    rows of other labels that score no more than it and at least ``least_share`` of it.

    Rows without an id or label take no part, nor do vectors that are null, empty, or hold
    null or non-finite components, or whose squared length passes 2**61, beyond which
    scores leave 64 bits. Vectors of different lengths don't meet. Of rows that share a
    ``vec_id``, the one with the smallest label and vector counts. No anchors, no positives or
    an empty table give no rows. All rows are compared, whatever the size of a label.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))).where(F.col("length") < LONGEST)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "length", "is_anchor")).alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("size"))
    rows = stored(rows, "scored-vectors")
    primes = _primes_for(rows.agg(F.max("length")).first()[0] or 0.0)
    anchors, rows = rows.where("is_anchor").drop("is_anchor", "length"), rows.drop("is_anchor", "length")

    found = _best_rows(rows, anchors.withColumn("highs", F.array().cast("array<long>")), primes, positives, least_share)
    chosen = stored(_first(found, ["anchor_id"], positives).select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    highs = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("positive_score")).alias("highs"))
    near = _first(_best_rows(rows, anchors.join(highs, "vec_id"), primes, negatives, least_share), ["anchor_id", "high"], negatives)
    out = chosen.join(near.withColumnRenamed("high", "positive_score"), ["anchor_id", "positive_score"])
    return out.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
