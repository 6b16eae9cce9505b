"""Interpolated modified Kneser-Ney word-pair model, counted in Spark and memory-mapped by the workers.

The model is a set of raw files:

* words: sorted 64-bit word hashes with their counts; a word's number is its
  place over all files
* pairs: sorted 64-bit keys, one-to-one with (number of the word before, number
  of the word), with their counts
* contexts: by word number, how many different words follow it once, twice and
  more often, and how many different words precede it

All arrays grow with the training text; none of them passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.hashing import mix, unmix, word_hashes
from loadcast.llm.storage import map_file, stored, text_groups, write_file
from loadcast.session import work_path

END = np.uint64(0x5DEECE66D1234567)  # the hash that stands for the end of a text
PAIRS_PER_SHARD = 4_000_000
WORDS_PER_RANGE = 1 << 20


class SortedFiles:
    """Sorted key arrays over several memory-mapped files, each with a count per key."""

    def __init__(self, files: list[tuple[int, str, int]]):
        self.first = np.array([f[0] for f in sorted(files)], np.int64)
        self.parts, self.before = [], [0]
        for _, path, n in sorted(files):
            data = map_file(path)
            self.parts.append((np.frombuffer(data, np.int64, n), np.frombuffer(data, np.int64, n, 8 * n)))
            self.before.append(self.before[-1] + n)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place over all files (-1 where missing) and count (0 where missing) of sorted ``keys``."""
        places, counts = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        cuts = np.append(np.searchsorted(keys, self.first), len(keys))
        for (own, n), before, low, high in zip(self.parts, self.before, cuts[:-1].tolist(), cuts[1:].tolist()):
            if low < high:
                at = np.searchsorted(own, keys[low:high])
                at[at == len(own)] = 0
                same = own[at] == keys[low:high]
                places[low:high][same], counts[low:high][same] = at[same] + before, n[at[same]]
        return places, counts


@dataclass
class Model:
    """File lists and totals; small whatever the size of the training text."""

    words: list[tuple[int, str, int]]
    pairs: list[tuple[int, str, int]]
    contexts: list[tuple[int, str, int]]
    tokens: int
    pair_counts: list[int]
    preceding_counts: list[int]

    @property
    def distinct(self) -> int:
        return sum(n for _, _, n in self.words)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and text ends, and where each text starts among them."""
    parts = [x for t in texts for x in (word_hashes(t.lower()), [END])]
    sizes = [len(a) + 1 for a in parts[::2]]
    return np.concatenate(parts).astype(np.uint64).view(np.int64), np.cumsum([0, *sizes[:-1]])


def _pair_keys(numbers: np.ndarray, starts: np.ndarray, start_number: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word before each token, a text's start counting as a word, and the pair's key."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[starts] = start_number
    return before, mix((before.astype(np.uint64) << np.uint64(32)) | (numbers.astype(np.uint64) & np.uint64(0xFFFFFFFF))).view(np.int64)


def _planes(x: np.ndarray) -> bytes:
    """Byte planes of an array: those of sorted keys and small counts compress, whole integers don't."""
    return x.view(np.uint8).reshape(len(x), -1).T.tobytes()


def _whole(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


def _up_to_four(n: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()


def train(docs: DataFrame) -> Model:
    """Count the words and word pairs of all ``docs``; null and empty texts are an end alone."""
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "ngrams")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_groups(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(_tokens(texts)[0], return_counts=True)], ["word", "n"])

    def word_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if parts:
            keys, counts = (np.concatenate(x) for x in zip(*parts))
            row = (keys[0], write_file(folder, [keys.tobytes(), counts.tobytes()]), len(keys), counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in row], ["first", "path", "n", "tokens"])

    counted = docs.select("text").mapInArrow(words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    laid = counted.repartitionByRange("word").sortWithinPartitions("word")
    files = stored(laid.mapInArrow(word_files, "first long, path string, n long, tokens long"), "word-files").collect()
    vocabulary, tokens = [(f.first, f.path, f.n) for f in files], sum(f.tokens for f in files)
    if not tokens:
        return Model([], [], [], 0, [0] * 4, [0] * 4)
    start_number = sum(n for _, _, n in vocabulary)
    shards = -(-tokens // PAIRS_PER_SHARD)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SortedFiles(vocabulary)
        for _, texts in text_groups(batches, 8 << 20):
            hashes, starts = _tokens(texts)
            distinct, place = np.unique(hashes, return_inverse=True)
            keys, counts = np.unique(_pair_keys(known.find(distinct)[0][place], starts, start_number)[1], return_counts=True)
            # Keys are spread evenly, so equal stretches of their range are shards of equal size.
            shard = (((keys >> 32) + (1 << 31)) * shards) >> 32
            cuts = np.searchsorted(shard, np.arange(shards + 1)).tolist()
            rows = [(s, _planes(keys[a:b]), _planes(counts[a:b].astype(np.int32))) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["shard", "keys", "counts"])

    columns = ["part", "first", "path", "n", "seen", "keys", "counts"]
    kinds = [pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    schema = "part int, first long, path string, n long, seen array<long>, keys binary, counts binary"

    def merge(table: pa.Table) -> pa.Table:
        """One shard's pair file, and by word range what its pairs add to their words' contexts."""
        keys, counts = _summed(*(np.concatenate([_whole(x.as_py(), k) for x in table[c]]) for c, k in (("keys", np.int64), ("counts", np.int32))))
        rows = [(-1, int(keys[0]), write_file(folder, [keys.tobytes(), counts.tobytes()]), len(keys), _up_to_four(counts), None, None)]
        both = unmix(keys.view(np.uint64))
        before, word = (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)
        cells, n = np.unique(np.concatenate([before * 4 + np.minimum(counts, 3) - 1, word * 4 + 3]), return_counts=True)
        part = cells // (4 * WORDS_PER_RANGE)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        rows += [(int(part[a]), None, None, None, None, _planes(cells[a:b]), _planes(n[a:b].astype(np.int32))) for a, b in zip(cuts, cuts[1:])]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    def contexts(table: pa.Table) -> pa.Table:
        """The dense context file of one range of word numbers."""
        part = table["part"][0].as_py()
        dense = np.zeros((WORDS_PER_RANGE, 4), np.int32)
        for cells, n in zip(table["keys"], table["counts"]):
            dense.reshape(-1)[_whole(cells.as_py(), np.int64) - part * 4 * WORDS_PER_RANGE] += _whole(n.as_py(), np.int32)
        dense = dense[: start_number + 1 - part * WORDS_PER_RANGE]
        row = (part, part * WORDS_PER_RANGE, write_file(folder, [dense.tobytes()]), len(dense), _up_to_four(dense[:, 3]), None, None)
        return pa.Table.from_arrays([pa.array([c], k) for c, k in zip(row, kinds)], columns)

    merged = stored(docs.select("text").mapInArrow(pairs, "shard int, keys binary, counts binary").groupBy("shard").applyInArrow(merge, schema), "pair-files")
    wide = stored(merged.where("part >= 0").groupBy("part").applyInArrow(contexts, schema), "context-files")
    listed = lambda rows: ([(r.first, r.path, r.n) for r in rows], np.sum([r.seen for r in rows], axis=0).tolist())
    pair_files, pair_counts = listed(merged.where("part < 0").select("first", "path", "n", "seen").collect())
    context_files, preceding = listed(wide.select("first", "path", "n", "seen").collect())
    return Model(vocabulary, pair_files, context_files, tokens, pair_counts, preceding)


def discounts(seen: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more are lowered by, from how many things were seen 1 to 4 times.

    Where small data leave a class empty, half a count is taken.
    """
    one, two, three, four = seen
    if not (one and two and three and four):
        return np.array([0, 0.5, 0.5, 0.5])
    share = one / (one + 2 * two)
    raw = np.array([0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three])
    return np.clip(raw, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


class Scorer:
    """The model's files mapped into memory, with the probabilities computed from them."""

    def __init__(self, model: Model):
        self.model = model
        self.words, self.pairs = SortedFiles(model.words), SortedFiles(model.pairs)
        self.contexts = [(first, np.frombuffer(map_file(path), np.int32, 4 * n).reshape(n, 4)) for first, path, n in sorted(model.contexts)]
        self.cuts, self.lower_cuts = discounts(model.pair_counts), discounts(model.preceding_counts)
        classes = np.zeros(4, np.int64)
        for _, dense in self.contexts:
            classes += np.bincount(np.minimum(dense[:, 3], 3), minlength=4)
        self.types = max(1, sum(n for _, _, n in model.pairs))
        self.spare = float((classes * self.lower_cuts).sum()) / self.types if model.tokens else 1.0
        self.starts = int(self.words.find(np.array([END], np.uint64).view(np.int64))[1][0])

    def context(self, numbers: np.ndarray) -> np.ndarray:
        """Context rows of sorted word numbers; zeros for unknown words (-1)."""
        out = np.zeros((len(numbers), 4), np.int64)
        for first, dense in self.contexts:
            low, high = np.searchsorted(numbers, [first, first + len(dense)])
            out[low:high] = dense[numbers[low:high] - first]
        return out

    def by_token(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Where each text starts, and per token: whether it is known, its add-half score, and its log10 probability."""
        hashes, starts = _tokens(texts)
        distinct, place = np.unique(hashes, return_inverse=True)
        number, count = self.words.find(distinct)
        base = np.log10((count + 0.5) / (self.model.tokens + 0.5 * (self.model.distinct + 1)))
        order = np.argsort(number, kind="stable")
        context = np.zeros((len(number), 4), np.int64)
        context[order] = self.context(number[order])
        follow = np.maximum(context[:, 3] - self.lower_cuts[np.minimum(context[:, 3], 3)], 0) / self.types
        follow += self.spare / (self.model.distinct + 1)

        # Rows of the word before each token; the last row is the start of a text.
        start = self.context(np.array([self.model.distinct]))
        times = np.append(count, self.starts).astype(float)
        kept = np.concatenate([context, start])[:, :3] @ self.cuts[1:]
        share = np.divide(kept, times, out=np.ones(len(times)), where=times > 0)
        row = np.empty_like(place)
        row[1:] = place[:-1]
        row[starts] = len(distinct)

        _, keys = _pair_keys(number[place], starts, self.model.distinct)
        keys, at = np.unique(keys, return_inverse=True)
        pair = self.pairs.find(keys)[1][at]
        pair[(number[place] < 0) | (times[row] == 0)] = 0
        direct = np.divide(np.maximum(pair - self.cuts[np.minimum(pair, 3)], 0), times[row], out=np.zeros(len(row)), where=times[row] > 0)
        return starts, count[place] > 0, base[place], np.log10(direct + share[row] * follow[place])

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, add-half word score, and the model's log10 probability."""
        starts, known, base, scores = self.by_token(texts)
        total = lambda x: np.add.reduceat(x, starts)
        return total(np.ones(len(known), np.int64)), total(known.astype(np.int64)), total(base), total(scores)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs``' ``doc_id`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.

    Tokens are the words, A-Z lower-cased, and one end. ``score`` is the log10
    probability of the whole text; ``base_score`` that of its words alone, each
    count raised by a half. Null and empty texts are scored for their end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch, texts in text_groups(batches):
            n, known, base, score = scorer.score(texts)
            columns = [n, known, np.full(len(n), model.tokens), base, score, 10 ** np.minimum(-score / n, 300)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: one in ``folds``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = scored(docs, train(docs.where(~held_out(5))))
    return scores.select("doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
