"""SimHash near-duplicates: exact tiled comparison of 64-bit fingerprints."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.components import connected_components, spanning_links
from loadcast.llm.storage import stored, text_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
TILE = 4096
PARTS = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set if
    it is set in over half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    spans = zip((ends - sizes)[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[i:j], 42) for i, j in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (cell, bits) rows packed into tiles of one cell and TILE fingerprints at most."""
    for batch in batches:
        cells, bits = (batch.column(i).to_numpy() for i in (0, 1))
        cuts = np.flatnonzero(np.diff(cells, prepend=-1, append=-1)).tolist()
        out = [(int(cells[at]), int(bits[at]), bits[at : min(at + TILE, end)].tobytes()) for i, end in itertools.pairwise(cuts) for at in range(i, end, TILE)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary()))], ["cell", "head", "tile"])


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join every two of the distinct ``bits`` at ``max_bits`` or fewer differing bits.

    Fingerprints are laid out by the population counts of their four 16-bit
    parts. Two fingerprints differ in at least as many bits as these counts do,
    so a tile meets only tiles whose counts are within the radius; the rest are
    skipped unread. Within a tile pair, exclusive-or and bit counts compare
    all with all. Tiles of a crowded cell are bounded and pair up over many
    tasks.
    """
    width = 64 // PARTS
    side = width + 1
    parts = [F.bit_count(F.shiftrightunsigned("bits", width * i).bitwiseAND((1 << width) - 1)) for i in range(PARTS)]
    cell = sum((p * side**i for i, p in enumerate(parts)), F.lit(0)).cast("int")
    laid = distinct.select(cell.alias("cell"), "bits").repartitionByRange("cell", "bits").sortWithinPartitions("cell", "bits")
    tiles = stored(laid.mapInArrow(_tiles, "cell int, head long, tile binary"), "tiles")

    steps = [s for s in itertools.product(range(-max_bits, max_bits + 1), repeat=PARTS) if sum(map(abs, s)) <= max_bits and s >= (0,) * PARTS]
    shifts = F.array(*[F.struct(*[F.lit(v).alias(f"s{i}") for i, v in enumerate(s)]) for s in steps])
    inside = [(F.floor(F.col("cell") / side**i) % side + F.col(f"s.s{i}")).between(0, width) for i in range(PARTS)]
    to = F.col("cell") + sum((F.col(f"s.s{i}") * side**i for i in range(PARTS)), F.lit(0))
    guests = tiles.withColumn("s", F.explode(shifts)).where(inside[0] & inside[1] & inside[2] & inside[3])
    guests = guests.select(to.cast("int").alias("cell"), F.col("cell").alias("home"), F.col("head").alias("other"), F.col("tile").alias("guest"))
    pairs = tiles.join(guests, "cell").where("cell != home or head <= other").select("tile", "guest")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def links() -> pa.RecordBatch:
            a, b = spanning_links(*(np.concatenate(x) for x in zip(*found)))
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            for one, two in zip(batch.column(0), batch.column(1)):
                x, y = (np.frombuffer(t.as_buffer(), np.int64) for t in (one, two))
                for at in range(0, len(x), 256):
                    i, j = np.nonzero(np.bitwise_count((x[at : at + 256, None] ^ y).view(np.uint64)) <= max_bits)
                    if len(i):
                        i, j = x[at + i], y[j]
                        found.append((i[i != j], j[i != j]))
                        if sum(len(f[0]) for f in found) > 1 << 20:
                            yield links()
        if found:
            yield links()

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach.
    Copies share a fingerprint and are compared once. Null and empty texts have
    fingerprint zero and are linked like any other. An empty table gives none.
    Rows that share a ``doc_id`` give one row each, grouped by their own text.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(close_links(distinct.select("bits"), max_bits), "a", "b")
    rooted = distinct.join(groups, F.col("bits") == F.col("node"), "left").withColumn("root", F.coalesce("root", "bits"))
    lowest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = rooted.join(lowest, "root").select("bits", "component_id")
    return prints.join(classes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by 3-word shingles and 3 bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
