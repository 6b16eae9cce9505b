"""Embedding near-duplicates by cosine, compared tile by tile in principal-axis order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.components import connected_components, spanning_links
from loadcast.llm.storage import stored

MIN_COSINE = 0.9
TILE = 2048
CLOSE = 1e-9  # rounding of rotated products; pairs this near the threshold are decided by the original vectors


def _rows(column: pa.ListArray) -> list[np.ndarray]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _units(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """By number of dimensions: an orthonormal basis, the axis with the most weight first.

    Tasks send sums of products, one per pair of dimensions, never vectors.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = _rows(batch.column(0))
            sizes = np.array([len(r) for r in rows])
            for size in np.unique(sizes).tolist():
                x = _units(np.stack([r for r in rows if len(r) == size]))
                sums[size] = sums.get(size, 0) + x.T @ x
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size * size, size, np.int32)), pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())], ["size", "cell", "total"])

    cells = vectors.select("embedding").mapInArrow(products, "size int, cell int, total double").groupBy("size", "cell").agg(F.sum("total").alias("total")).toPandas()
    return {int(size): np.linalg.eigh(part.sort_values("cell").total.to_numpy().reshape(size, size))[1][:, ::-1].copy() for size, part in cells.groupby("size")}


def _close_pairs(one: np.ndarray, two: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows at ``least`` cosine or more.

    Leading axes are summed first. What the rest can still add is bounded by the
    product of the vectors' remaining norms; a pair is dropped, and a block
    left, as soon as the bound falls short.
    """
    a_all, b = _units(one) @ axes, _units(two) @ axes
    size = len(axes)
    cuts = sorted({max(1, size // 8), max(1, size // 4), max(1, size // 2), size})
    rest = lambda x, k: np.sqrt(np.maximum(0, 1 - (x[:, :k] ** 2).sum(axis=1)))
    for at in range(0, len(a_all), 256):
        a, total, done = a_all[at : at + 256], 0, 0
        for cut in cuts:
            total = total + a[:, done:cut] @ b[:, done:cut].T
            i, j = np.nonzero(total + np.outer(rest(a, cut), rest(b, cut)) >= least - CLOSE)
            done = cut
            if len(i) < total.size // 16:
                break
        for low in range(0, len(i), 1 << 16):
            x, y = i[low : low + (1 << 16)], j[low : low + (1 << 16)]
            cosine = total[x, y] + np.einsum("ij,ij->i", a[x, done:], b[y, done:])
            near = np.flatnonzero(np.abs(cosine - least) <= CLOSE)
            if len(near):
                cosine[near] = np.einsum("ij,ij->i", _units(one[at + x[near]]), _units(two[y[near]]))
            yield at + x[cosine >= least], y[cosine >= least]


def _tile_pairs(tiles: DataFrame, reach: float) -> DataFrame:
    """Numbers ``one``, ``two`` of the tiles that can hold linked vectors, each pair once, a tile with itself included.

    Vectors further apart than ``reach`` on the first axis are not linked. Tiles
    meet on stretches of that axis.
    """
    spot = lambda x: F.floor(x / F.lit(reach)).cast("int")
    later = tiles.select("size", spot(F.col("low")).alias("spot"), F.col("tile").alias("two"), F.col("low").alias("two_low"))
    earlier = tiles.select("size", "tile", "low", "high", F.explode(F.sequence(spot(F.col("low")), spot(F.col("high") + reach))).alias("spot"))
    met = earlier.join(later, ["size", "spot"]).where("two_low <= high + %r and (low < two_low or low = two_low and tile <= two)" % reach)
    swap = F.pmod(F.xxhash64("tile", "two"), F.lit(2)) == 0  # spreads the pairs evenly over the tiles
    return met.select(F.when(swap, F.col("two")).otherwise(F.col("tile")).alias("one"), F.when(swap, F.col("tile")).otherwise(F.col("two")).alias("two"))


def near_duplicates(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked at a cosine of ``least`` or more, in double precision.
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest
    ``vec_id`` that links reach, and ``kept`` marks that one. Vectors that are null,
    empty, zero, or hold null or non-finite values link with nothing, nor do
    vectors of different lengths. Equal vectors are compared once. Rows that share a
    ``vec_id`` give one row each, and count as others to each other.
    """
    number = vectors.schema["embedding"].dataType.elementType
    kind = np.float32 if isinstance(number, T.FloatType) else np.float64
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    distinct = stored(vectors.where("vec_id is not null").where(sound).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    axes = _principal_axes(distinct)
    reach = float(np.sqrt(2 - 2 * least)) + 1e-6

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(0))
            first = [float((_units(r[None]) @ axes[len(r)][:, 0])[0]) for r in rows]
            values = [r.astype(kind).tobytes() for r in rows]
            yield pa.RecordBatch.from_arrays([pa.array([len(r) for r in rows], pa.int32()), pa.array(first, pa.float64()), batch.column(1), batch.column(2), pa.array(values, pa.binary())], ["size", "lead", "first", "copies", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
            rows = []
            for start, end in zip(cuts, cuts[1:]):
                for at in range(start, end, TILE):
                    part = batch.slice(at, min(TILE, end - at))
                    leads, first = part.column(1).to_numpy(), part.column(2).to_numpy()
                    rows.append((int(sizes[at]), int(first[0]), leads[0], leads[-1], first.tobytes(), part.column(3).to_numpy().tobytes(), b"".join(part.column(4).to_pylist())))
            if rows:
                kinds = (pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["size", "tile", "low", "high", "ids", "copies", "values"])

    laid = distinct.mapInArrow(lead, "size int, lead double, first long, copies long, vector binary")
    laid = laid.repartitionByRange("size", "lead", "first").sortWithinPartitions("size", "lead", "first")
    tiles = stored(laid.mapInArrow(pack, "size int, tile long, low double, high double, ids binary, copies binary, values binary"), "tiles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, counts, x), (others, weights, y) = (
                    (np.frombuffer(row[f"ids{k}"], np.int64), np.frombuffer(row[f"copies{k}"], np.int64), np.frombuffer(row[f"values{k}"], kind).reshape(-1, row["size1"])) for k in "12"
                )
                here, there, links = np.zeros(len(ids)), np.zeros(len(others)), []
                for i, j in _close_pairs(x, y, axes[row["size1"]], least):
                    if ids[0] == others[0]:
                        i, j = i[i < j], j[i < j]
                    here += np.bincount(i, weights[j], len(ids))
                    there += np.bincount(j, counts[i], len(others))
                    links.append(spanning_links(ids[i], others[j]))
                a, b = (np.concatenate(c) for c in zip(*links)) if links else (ids[:0], ids[:0])
                nodes, n = np.concatenate([ids, others]), np.concatenate([here, there]).astype(np.int64)
                nodes, n = nodes[n > 0], n[n > 0]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a, nodes])), pa.array(np.concatenate([b, nodes])), pa.array(np.concatenate([np.zeros(len(a), np.int64), n]))], ["a", "b", "n"])

    side = lambda k: tiles.select(F.col("tile").alias("one" if k == 1 else "two"), *[F.col(c).alias(f"{c}{k}") for c in ("size", "ids", "copies", "values")])
    pairs = _tile_pairs(tiles, reach).join(side(1), "one").join(side(2).drop("size2"), "two").drop("one", "two")
    found = stored(pairs.mapInArrow(compare, "a long, b long, n long"), "vector-links")

    groups = connected_components(found.where("a != b"), "a", "b")
    linked = found.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    classes = distinct.join(linked, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
    classes = classes.select(F.col("embedding").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("root"))
    joined = vectors.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding")).join(classes, F.col("embedding") == F.col("same"), "left")
    out = joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
