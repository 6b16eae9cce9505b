"""Token ids in binary files, each document compressed by itself with a shared dictionary.

A file holds, all little-endian:

* ``TOKZ``, the width of an id in bytes (32 bits), the dictionary's SHA-256
* one zstandard frame per document, in ascending ``doc_id`` order
* the index: per document ``doc_id``, the frame's offset, the number of ids, and
  the number of ids before it in the file (64 bits each)
* the index's offset and the number of documents (64 bits each)

One document is read by its index entry alone. The dictionary makes up for the
little that a short document has to compress against.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadcast.llm.hashing import kept
from loadcast.llm.storage import map_file, stored, text_groups, write_file
from loadcast.session import work_path

END_ID = 2
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
CACHED_WORDS = 500_000
MANIFEST = "path string, first_doc long, n_docs long, n_ids long"


def _byte_letters() -> dict[int, str]:
    """Byte-level tokenizers write each byte as a letter: printable Latin-1 as itself, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder(dict):
    """Ids of whole texts by a tokenizer that never joins words across white space.

    Words repeat, so each is encoded once and kept here, word by word, as bytes. A
    closing comma or full stop is a token of its own, and words of letters alone
    need no splitting, so those go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ",." and word[:-1].lower().isalpha():  # a lower-cased dotted I ends in a mark, which would join the full stop
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):  # capital sigma has two lower cases
            plain = word.lower()
            if plain != word:
                ids = self[plain]
            else:
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], f"<u{self.width}").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, f"<u{self.width}").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        # str.split also cuts at four separator controls, which are no white space to the tokenizer.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        words = re.findall(r"(?:\S|[\x1c-\x1f])+", text) if odd else text.split()
        return b"".join(map(self.__getitem__, words))


def _encoder(path: str) -> WordEncoder:
    return kept(f"words {path}", lambda: WordEncoder(path))


def _dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary trained on the ids of at most SAMPLE_DOCS documents' first SAMPLE_CHARS characters.

    It only helps compression; whatever it holds, all ids of all documents are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [_encoder(tokenizer).encode(t.decode()) for _, texts in text_groups(batches) for t in texts]
        try:
            made = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:  # too few samples to train on: their text itself serves
            made = b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")
        yield pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], ["dictionary"])

    sample = docs.select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).limit(SAMPLE_DOCS).coalesce(1)
    made = sample.mapInArrow(run, "dictionary binary").first()
    return bytes(made[0]) if made else bytes(8)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> tuple[DataFrame, bytes]:
    """Encode every text, close it with ``end_id`` and write the files; returns their list and the dictionary.

    The list has a row per file: ``path``, ``first_doc``, ``n_docs``, ``n_ids``.
    Files follow each other in ``doc_id`` order. Null and empty texts hold the
    end id alone. Rows without ``doc_id`` have no place in the order and are left out.
    """
    dictionary = _dictionary(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, index = _encoder(tokenizer), []
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        end = np.array([end_id], f"<u{encoder.width}").tobytes()

        def parts() -> Iterator[bytes]:
            head = b"TOKZ" + encoder.width.to_bytes(4, "little") + hashlib.sha256(dictionary).digest()
            at, before = len(head), 0
            yield head
            for batch, texts in text_groups(batches):
                frames = []
                for doc, text in zip(batch.column(0).to_pylist(), texts):
                    ids = encoder.encode(text.decode()) + end
                    frames.append(packer.compress(ids))
                    index.append((doc, at, len(ids) // encoder.width, before))
                    at += len(frames[-1])
                    before += len(ids) // encoder.width
                yield b"".join(frames)
            yield np.array(index, "<i8").tobytes()
            yield np.array([at, len(index)], "<i8").tobytes()

        path = write_file(folder, parts())
        if index:
            row = (path, index[0][0], len(index), index[-1][2] + index[-1][3])
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in row], ["path", "first_doc", "n_docs", "n_ids"])

    ordered = docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, MANIFEST), "token-files"), dictionary


def read_token_files(files: DataFrame, dictionary: bytes) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` as 32-bit little-endian integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = map_file(path)
                width = int.from_bytes(data[4:8], "little")
                if data[:4] != b"TOKZ" or data[8:40] != hashlib.sha256(dictionary).digest():
                    raise ValueError(f"{path} was not written with this dictionary")
                at, n = np.frombuffer(data, "<i8", 2, len(data) - 16).tolist()
                index = np.frombuffer(data[at : at + 32 * n], "<i8").reshape(n, 4)
                ends = np.append(index[1:, 1], at)
                low = 0
                while low < n:  # about a million ids at a time
                    high = max(low + 1, int(np.searchsorted(index[:, 3], index[low, 3] + (1 << 20))))
                    ids = [np.frombuffer(reader.decompress(data[a:b]), f"<u{width}").astype("<u4").tobytes() for a, b in zip(index[low:high, 1].tolist(), ends[low:high].tolist())]
                    part = index[low:high]
                    yield pa.RecordBatch.from_arrays([pa.array(part[:, 0].copy()), pa.array(part[:, 3] + base), pa.array(part[:, 2].copy()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    low = high

    # One row per file, so a running sum over all of them is small.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", before.alias("base"))
    spread = placed.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 4))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_ids(files: DataFrame, dictionary: bytes, doc_id: int) -> np.ndarray | None:
    """One document's ids, or None where there is no such document.

    The list of files tells which one can hold it, and that file's index where it
    starts, so nothing else is decompressed. Of documents that share the id, the first in the file counts.
    """
    row = files.where(F.col("first_doc") <= doc_id).orderBy(F.col("first_doc").desc()).select("path").first()
    if row is None:
        return None
    data = map_file(row.path)
    at, n = np.frombuffer(data, "<i8", 2, len(data) - 16).tolist()
    index = np.frombuffer(data[at : at + 32 * n], "<i8").reshape(n, 4)
    place = int(np.searchsorted(index[:, 0], doc_id))
    if place == n or index[place, 0] != doc_id:
        return None
    start, end = index[place, 1], index[place + 1, 1] if place + 1 < n else at
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return np.frombuffer(reader.decompress(data[start:end]), f"<u{int.from_bytes(data[4:8], 'little')}")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' ids by the word tokenizer in the folder TOKENIZER_DIR, written to files and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files, dictionary = write_token_files(docs, tokenizer, work_path(spark, "tokens"))
    return read_token_files(files, dictionary).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
