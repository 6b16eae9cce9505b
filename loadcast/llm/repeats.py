"""Passages that repeat across documents, found from a sparse set of suffixes.

Only suffixes that start at content-selected positions are kept: of every
stretch of ``min_words`` words, the one whose leading gram has the smallest
hash. Two documents that share such a stretch select the same position in it,
so equal leading grams bring every shared passage together. Matches are then
extended left and right over the words around that position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.hashing import mix, span_hashes, word_bounds, word_hashes
from loadcast.llm.storage import stored, text_groups

MIN_WORDS = 50
GRAM_WORDS = 8
PART_BYTES = 1 << 20
BITMAPS, BITMAP_BITS = 256, 1 << 15  # the length that Spark's bitmaps have
_SPACE = re.compile(rb"[\t-\r ]")


def _words(text: bytes) -> np.ndarray:
    """The hash of every word, a part of the text at a time, so that a long one needs little memory beside itself."""
    hashes, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        space = _SPACE.search(text, at + PART_BYTES)
        end = space.start() if space else len(text)
        hashes.append(word_hashes(text[at:end]))
        at = end
    return np.concatenate(hashes)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` neighbouring values stands, the first of equal ones."""
    best, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best


def _suffixes(text: bytes, min_words: int, gram_words: int) -> tuple[np.ndarray, ...] | None:
    """Word hashes; per stretch its selected position; and of the positions kept: place, gram, surroundings, reach.

    The surroundings are all words that a stretch around the position can hold,
    with their hash, so equal surroundings need no word-by-word comparison.
    """
    words = _words(text)
    n = len(words)
    if n < min_words:
        return None
    at = np.arange(n - gram_words + 1)
    grams = span_hashes(words, at, at + gram_words)
    reach = min_words - gram_words
    chosen = _least(grams, reach + 1)
    kept = np.unique(chosen)
    low, high = np.maximum(kept - reach, 0), np.minimum(kept + min_words, n)
    around = span_hashes(words, low, high) ^ mix((kept - low) * 2 * min_words + high - kept)
    # The stretches that select this position, from the first word to the last.
    first, last = np.searchsorted(chosen, kept), np.searchsorted(chosen, kept, side="right") - 1
    return words, chosen, kept, grams[kept], around, first, last + min_words


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without nearly all rows whose id is no ``first_doc`` of ``wanted``, so that a join need not shuffle their texts.

    The ids are hashed into a bitmap of 1 MB, however many there are; more ids only let more other rows pass.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(BITMAPS * BITMAP_BITS))
    marks = wanted.groupBy(F.floor(slot("first_doc") / BITMAP_BITS).alias("bitmap_no")).agg(F.bitmap_construct_agg(slot("first_doc") % BITMAP_BITS).alias("bitmap"))
    at = slot("doc_id") % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(marks), F.floor(slot("doc_id") / BITMAP_BITS) == F.col("bitmap_no"))
    return found.where(F.get(F.array(*[byte.bitwiseAND(1 << k) > 0 for k in range(8)]), (at % 8).cast("int"))).select(docs.columns)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, gram_words: int = GRAM_WORDS) -> DataFrame:
    """Every passage of ``min_words`` words or more that stands in two documents or more.

    Returns ``doc_id``, ``text_key``, ``start_word``, ``end_word``, ``is_copy`` and
    ``first_doc_id``. Words are runs without ASCII white space, compared
    exactly. A passage is a copy where a document with a smaller id has the same
    words; where it is the first, ``is_copy`` is false. Overlapping finds are
    merged. Texts that are null, empty or shorter give no rows, nor does a
    passage that repeats inside one document only. Rows with the same ``doc_id``
    are one document; ``text_key``, a hash of the text, tells which of its texts
    a passage is in, and equal rows give equal passages once. Rows without an id
    give none.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            ids = zip(*(batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2)))
            found = [(i, x[2:]) for i, t in zip(ids, texts) if (x := _suffixes(t, min_words, gram_words))]
            if found:
                place, gram, around, low, high = (np.concatenate(c) for c in zip(*(x for _, x in found)))
                doc, key = np.repeat(np.array([i for i, _ in found], np.int64), [len(x[0]) for _, x in found], axis=0).T
                columns = [doc, key, place.astype(np.int32), low.astype(np.int32), high.astype(np.int32), gram.view(np.int64), around.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "text_key", "place", "low", "high", "gram", "around"])

    known = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    kept = stored(known.mapInArrow(suffixes, "doc_id long, text_key long, place int, low int, high int, gram long, around long"), "suffixes")

    # Suffixes with equal leading grams match; copies with equal surroundings collapse to one.
    shared = kept.groupBy("gram").agg(F.min("doc_id").alias("d"), F.max("doc_id").alias("e"), (F.min("around") != F.max("around")).alias("mixed"))
    # Stored, so that the join deals out both sides itself and can split a passage that very many documents share.
    shared = stored(shared.where("d < e").select("gram", "mixed"), "grams")
    matched = stored(kept.join(shared, "gram").drop("gram"), "matches")
    places = stored(matched.groupBy("around").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.first("mixed").alias("mixed")), "places")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches around the wanted places, with their first word counted from the place."""
        for batch, texts in text_groups(batches):
            out = []
            for text, doc, wanted in zip(texts, batch.column(1).to_pylist(), batch.column(2)):
                found = _suffixes(text, min_words, gram_words)
                if not found:  # a short text under the id of a longer one
                    continue
                words, chosen, kept, _, around, _, _ = found
                sought, last_docs = (c.to_numpy() for c in wanted.values.flatten())
                _, at, of = np.intersect1d(around.view(np.int64), sought, return_indices=True)  # equal surroundings have equal stretches, so one of them will do
                own, last = np.zeros(len(kept), bool), np.zeros(len(kept), np.int64)
                own[at], last[at] = True, last_docs[of]
                slot = np.searchsorted(kept, chosen)
                start = np.flatnonzero(own[slot])
                slot = slot[start]
                shift = (start - kept[slot]).astype(np.int32)
                out.append((span_hashes(words, start, start + min_words).view(np.int64), around[slot].view(np.int64), shift, np.full(len(start), doc), last[slot]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["stretch", "around", "shift", "first_doc", "last_doc"])

    # The texts take along what is known of their places, so the many stretches need no join to learn it.
    wanted = places.where("mixed").groupBy("first_doc").agg(F.collect_list(F.struct("around", "last_doc")).alias("wanted"))
    texts = _marked(known, places.where("mixed")).join(wanted, F.col("doc_id") == F.col("first_doc")).select("text", "first_doc", "wanted")
    stretches = stored(texts.mapInArrow(extend, "stretch long, around long, shift int, first_doc long, last_doc long"), "stretches")
    spread = stretches.groupBy("stretch").agg(F.min("first_doc").alias("origin"), F.max("last_doc").alias("end_doc")).where("origin < end_doc")
    early = F.col("origin") < F.col("first_doc")
    extended = stretches.join(spread, "stretch").groupBy("around").agg(
        F.min(F.when(~early, F.col("shift"))).alias("own_low"), F.max(F.when(~early, F.col("shift"))).alias("own_high"),
        F.min(F.when(early, F.col("shift"))).alias("early_low"), F.max(F.when(early, F.col("shift"))).alias("early_high"),
        F.min("origin").alias("origin"),
    )

    # Surroundings seen in an earlier document are copied whole; else only the extended part is.
    # Stored, so that the join can split surroundings that very many documents share.
    origins = stored(places.join(extended, "around", "left"), "origins")
    later = F.col("doc_id") > F.col("first_doc")
    source = F.least("first_doc", F.coalesce("origin", "first_doc"))
    span = lambda is_copy, src, whole, low, high: F.struct(
        F.lit(is_copy).alias("is_copy"), src.alias("src"),
        F.when(whole, F.col("low")).otherwise(F.col("place") + F.col(low)).alias("a"),
        F.when(whole, F.col("high")).otherwise(F.col("place") + F.col(high) + min_words).alias("b"),
    )
    copied = span(True, source, later, "early_low", "early_high")
    first = F.when(~later, span(False, F.col("doc_id"), ~F.col("mixed"), "own_low", "own_high"))
    seen = matched.drop("mixed").join(origins, "around").select("doc_id", "text_key", F.explode(F.array(copied, first)).alias("s"))
    spans = seen.select("doc_id", "text_key", "s.*").where("a is not null").distinct()
    order = Window.partitionBy("doc_id", "text_key", "is_copy").orderBy("a", "b")
    opens = F.col("a") > F.coalesce(F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    numbered = spans.withColumn("opens", opens.cast("int")).withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("doc_id", "text_key", "is_copy", "passage").agg(F.min("a").alias("start_word"), F.max("b").alias("end_word"), F.min("src").alias("first_doc_id"))
    return merged.select("doc_id", "text_key", "start_word", "end_word", "is_copy", "first_doc_id")


def without_copies(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with every copied passage cut out; its first occurrence stays.

    Documents of which nothing is left but white space go; untouched ones stay as they are,
    empty ones included. ``n_chars``, where present, follows the text. Where rows
    share a ``doc_id``, each loses only what was found in its own text.
    """
    starts, ends = (f"{max(docs.columns, key=len)}_{k}" for k in ("starts", "ends"))  # longer than any column's name, so new
    cuts = passages.where("is_copy").groupBy("doc_id", "text_key").agg(F.collect_list("start_word").alias(starts), F.collect_list("end_word").alias(ends))

    # Only documents with copies meet their cuts; the others need no shuffle where the ids can be broadcast.
    ids = stored(passages.where("is_copy").select(F.col("doc_id").alias(f"{starts}_id")).distinct(), "cut-documents")
    touched, others = (docs.join(ids, docs["doc_id"] == ids[f"{starts}_id"], how) for how in ("left_semi", "left_anti"))
    same = (touched["doc_id"] == cuts["doc_id"]) & (F.xxhash64(touched["text"]) == cuts["text_key"])
    joined = touched.join(cuts, same, "left").select(*[touched[c] for c in docs.columns], starts, ends)

    def cut(text: bytes, starts: list[int], ends: list[int]) -> str:
        places, at, out = [*word_bounds(text)[0].tolist(), len(text)], 0, []
        for start, end in sorted(zip(starts, ends)):
            out.append(text[at : places[start]])
            at = places[end]
        return b"".join([*out, text[at:]]).decode()

    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            columns, (starts, ends) = batch.columns[:-2], (c.to_pylist() for c in batch.columns[-2:])
            new = [cut(*x) if x[1] is not None else None for x in zip(texts, starts, ends)]
            changed = pa.array([t is not None for t in new])
            for name, values in (("text", new), ("n_chars", [None if t is None else len(t) for t in new])):
                if name in names:
                    at = names.index(name)
                    columns[at] = pc.if_else(changed, pa.array(values, columns[at].type), columns[at])
            left = pa.array([t is None or bool(t.strip()) for t in new])
            yield pa.RecordBatch.from_arrays(columns, names).filter(left)

    return joined.mapInArrow(run, docs.schema).union(others)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across the documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
