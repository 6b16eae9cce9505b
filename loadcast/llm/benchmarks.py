"""Benchmark passages inside documents, by q-gram filtering and banded alignment."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadcast.llm.storage import text_groups

GRAM = 8  # bytes, so that a gram is one 64-bit integer
EDIT_RATE = 0.1
MIN_BYTES = 24
BLOCK_BYTES = 1 << 20
_SLOTS = 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
HITS = 1 << 18  # shared grams held at a time
_PLAIN = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _plain(text: bytes) -> bytes:
    """Lower-cased, white space as spaces; the same length as ``text``, so offsets stay those of the text.

    The few letters whose lower case has another length in UTF-8 stay as they are.
    """
    lower = text.lower()
    if not text.isascii():
        letters = text.decode(errors="surrogateescape")
        lower = letters.lower().encode(errors="surrogateescape")
        if len(lower) != len(text):
            size = lambda c: len(c.encode(errors="surrogateescape"))
            lower = "".join(c.lower() if size(c.lower()) == size(c) else c for c in letters).encode(errors="surrogateescape")
    return lower.translate(_PLAIN)


def _grams(text: bytes) -> np.ndarray:
    """The 8-byte gram at every offset."""
    out = np.empty(max(0, len(text) - GRAM + 1), np.uint64)
    for k in range(min(GRAM, len(out))):
        out[k::GRAM] = np.frombuffer(text, "<u8", len(out[k::GRAM]), k)
    return out


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts by key from several lists of them."""
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


class _Index:
    """The grams of a block of benchmark items, with the places where they stand."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.texts = [np.frombuffer(t, np.uint8) for _, t in items]
        self.sizes = np.array([len(t) for _, t in items], np.int64)
        self.edits = (self.sizes * EDIT_RATE).astype(np.int64)
        grams = [_grams(t) for _, t in items]
        all_grams = np.concatenate(grams)
        order = np.argsort(all_grams, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.grams, self.first, self.count = np.unique(all_grams[order], return_index=True, return_counts=True)
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[(self.grams * _FACTOR) >> np.uint64(64 - _SLOTS)] = True

    def _shared(self, at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands, numbered with their item, and how many of these grams of a text lie in each."""
        count = self.count[known]
        hit = np.repeat(self.first[known] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[hit]
        band = (np.repeat(at, count) - self.place[hit]) // (self.edits[item] + 1)
        keys = (item << 40) + band + (1 << 39)
        return np.unique(np.concatenate([keys, keys - 1]), return_counts=True)

    def regions(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Item and first diagonal of the bands that can hold the item within its edit budget.

        With e edits, an item of m bytes keeps at least m - q + 1 - q * e of its
        grams, on diagonals that spread over e at most. Bands are twice that
        wide and overlap by half, so one of them holds all. Grams are counted a part
        at a time, so a text and an item that repeat one word need little memory.
        """
        grams = _grams(text)
        at = np.flatnonzero(self.slots[(grams * _FACTOR) >> np.uint64(64 - _SLOTS)])
        known = np.searchsorted(self.grams, grams[at])
        known[known == len(self.grams)] = 0
        same = self.grams[known] == grams[at]
        at, known = at[same], known[same]
        ends = np.cumsum(self.count[known])
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, HITS), side="right")).tolist()
        parts = [self._shared(at[a:b], known[a:b]) for a, b in itertools.pairwise([*cuts, len(at)])]
        keys, shared = parts[0] if len(parts) == 1 else _added_up(parts)
        item = keys >> 40
        needed = self.sizes[item] - GRAM + 1 - GRAM * self.edits[item]
        keys, item = keys[shared >= np.maximum(needed, 1)], item[shared >= np.maximum(needed, 1)]
        return item, ((keys & ((1 << 40) - 1)) - (1 << 39)) * (self.edits[item] + 1)


def _align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between ``item`` and a part of each window, and that part's end in the window.

    Row by row over the item, all windows at once, on the diagonals of the band only.
    """
    width = windows.shape[1] - len(item) + 1
    steps = np.arange(width, dtype=np.int32)
    cost = np.zeros((len(windows), width + 1), np.int32)
    cost[:, width] = 1 << 20
    for j, byte in enumerate(item.tolist()):
        row = np.minimum(cost[:, :-1] + (windows[:, j : j + width] != byte), cost[:, 1:] + 1)
        cost[:, :-1] = np.minimum.accumulate(row - steps, axis=1) + steps
    best = cost[:, :-1].argmin(axis=1)
    return cost[np.arange(len(cost)), best], best + len(item)


def _verified(index: _Index, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
    """(text number, item number, start, end, edits) of every match within budget."""
    wanted: dict[int, list[tuple[int, int]]] = {}
    for number, text in enumerate(texts):
        for item, start in zip(*(x.tolist() for x in index.regions(text))):
            wanted.setdefault(item, []).append((number, start))
    for item, places in wanted.items():
        pattern, budget = index.texts[item], int(index.edits[item])
        size = len(pattern) + 3 * budget + 2
        for at in range(0, len(places), 512):
            part = places[at : at + 512]
            windows = np.zeros((len(part), size), np.uint8)
            for row, (number, start) in zip(windows, part):
                low, high = max(0, start), min(len(texts[number]), start + size)
                row[low - start : high - start] = np.frombuffer(texts[number], np.uint8)[low:high] if high > low else 0
            edits, ends = _align(pattern, windows)
            _, backward = _align(pattern[::-1], windows[:, ::-1])
            for (number, start), edit, end, back in zip(part, edits.tolist(), ends.tolist(), backward.tolist()):
                if edit <= budget:
                    yield number, item, max(0, start + min(size - back, end - 1)), min(start + end, len(texts[number])), edit


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for row in benchmark.where("item_id is not null").select("item_id", "text").distinct().toLocalIterator():
        text = _plain((row.text or "").strip().encode())
        if len(text) >= MIN_BYTES:
            if block and size + len(text) > most:
                yield block
                block, size = [], 0
            block.append((row.item_id, text))
            size += len(text)
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Places where a document holds a benchmark item with at most one edit in ten bytes.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (byte offsets) and
    ``edits``. Case and the kind of white space don't matter. The
    benchmark is read in blocks of ``block_bytes``, each sent to the executors
    and held against all documents, so its size is bounded whatever its length.
    Items under 24 bytes are too short to tell a leak from chance and match
    nothing, nor do null or empty texts. Equal rows of ``docs`` each give their
    matches; equal items count once. An empty table on either side gives none.
    """
    columns = {"doc_id": pa.int64(), "item_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32()}
    schema = "doc_id long, item_id long, start long, end long, edits int"

    def against(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _Index(block.value)  # built here: broadcasts hold plain values only, so workers can read them without this package
            for batch, texts in text_groups(batches):
                ids = batch.column(0).to_pylist()
                best: dict[tuple[int, int, int], tuple[int, int]] = {}
                for number, item, start, end, edits in _verified(index, [_plain(t) for t in texts]):
                    key = (number, item, end)
                    best[key] = min(best.get(key, (edits, start)), (edits, start))
                rows = [(ids[n], int(index.ids[i]), start, end, edits) for (n, i, end), (edits, start) in best.items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], list(columns))

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    context = docs.sparkSession.sparkContext
    found = [against(context.broadcast(block)) for block in _blocks(benchmark, block_bytes)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return benchmark_matches(read("documents"), read("benchmark"))
