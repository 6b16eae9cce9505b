"""SentencePiece encoding that keeps the original byte span of every piece."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from loadcast.llm.hashing import kept
from loadcast.llm.storage import text_groups

MARK = "▁"  # stands for a space inside pieces
CACHED_WORDS = 400_000


class CharacterMap:
    """The compiled character map of a model: a double-array trie from byte strings to replacements.

    The format is that of the model file: the trie's size in bytes, its 32-bit
    units, then the replacements, each ended by a zero byte.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist()
        self.strings = blob[4 + size :]
        root = self._offset(self.units[0])
        starts = [b for b in range(1, 256) if self.units[root ^ b] & 0x800000FF == b]
        self.starts = re.compile(b"[" + b"".join(b"\\x%02x" % b for b in starts) + b"]")

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest mapped prefix of ``text[at:]``."""
        node, found = self._offset(self.units[0]), None
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = self.units[node] & 0x7FFFFFFF, end + 1 - at
        if found:
            return self.strings[found[0] : self.strings.index(b"\0", found[0])], found[1]
        return None


class Encoder:
    """Encodes as the sentencepiece library does and projects each piece to source bytes.

    Normalisation runs here, by longest mapped prefixes, and records where every
    normalised byte comes from. The library then cuts the normalised text into
    pieces. No piece goes on after a word's end into the next word's mark, so
    words are cut one by one and remembered.
    """

    def __init__(self, path: str | None = None, model: bytes | None = None):
        if model is None:
            with open(path, "rb") as f:
                model = f.read()
        spec = model_pb2.ModelProto.FromString(model)
        if any(p.type == p.USER_DEFINED for p in spec.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rules = spec.normalizer_spec
        self.rules = {n: getattr(self.rules, n) for n in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces")}
        self.suffix = spec.trainer_spec.treat_whitespace_as_suffix
        blob = spec.normalizer_spec.precompiled_charsmap
        self.map = CharacterMap(blob) if blob else None
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces], np.int32)
        self.by_word = spec.trainer_spec.byte_fallback and not self.suffix and not any(MARK in p.piece.lstrip(MARK) for p in spec.pieces)
        self.byte_fallback = spec.trainer_spec.byte_fallback
        spec.normalizer_spec.Clear()
        spec.normalizer_spec.name = "identity"
        for name in self.rules:
            setattr(spec.normalizer_spec, name, False)
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.words: dict[str, bytes] = {}

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source offset."""
        parts, sources, at = [], [], 0
        if self.map:
            hit = self.map.starts.search(text)
            while hit:
                found = self.map.longest(text, hit.start())
                # Only whole characters start a prefix; continuation bytes never do.
                if found and text[hit.start()] & 0xC0 != 0x80:
                    parts += [text[at : hit.start()], found[0]]
                    sources += [np.arange(at, hit.start()), np.full(len(found[0]), hit.start())]
                    at = hit.start() + found[1]
                    hit = self.map.starts.search(text, at)
                else:
                    hit = self.map.starts.search(text, hit.start() + 1)
        out = np.frombuffer(b"".join([*parts, text[at:]]), np.uint8)
        source = np.concatenate([*sources, np.arange(at, len(text) + 1)])
        if self.rules["remove_extra_whitespaces"]:
            space = out == 32
            keep = ~(space & np.concatenate([[True], space[:-1]])[: len(out)])
            kept_at = np.flatnonzero(keep)
            if len(kept_at) and space[kept_at[-1]]:
                kept_at = kept_at[:-1]
            end = source[kept_at[-1] + 1] if len(kept_at) else len(text)
            out, source = out[kept_at], np.append(source[kept_at], end)
        if not len(out):
            return b"", source[-1:]
        if self.rules["add_dummy_prefix"]:
            order = (out, [32], source, source[-1:]) if self.suffix else ([32], out, source[:1], source)
            out, source = np.concatenate(order[:2]).astype(np.uint8), np.concatenate(order[2:])
        if self.rules["escape_whitespaces"]:
            times = np.where(out == 32, 3, 1)
            source = np.repeat(source, np.append(times, 1))
            normal = out.tobytes().replace(b" ", MARK.encode())
            if self.rules["remove_extra_whitespaces"]:  # a mark in the text itself counts as a space at the end
                while normal.endswith(MARK.encode()):
                    normal, source = normal[:-3], source[:-3]
            return normal, source
        return out.tobytes(), source

    def _ids(self, text: str) -> np.ndarray:
        if not (self.by_word and text.startswith(MARK)):
            return np.array(self.cutter.encode(text), np.int32)
        words = text[1:].split(MARK) if MARK * 2 not in text else [w[1:] for w in re.findall(f"{MARK}+[^{MARK}]*", text)]
        new = [w for w in set(words) if w not in self.words]
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = list(set(words))
        for word, ids in zip(new, self.cutter.encode([MARK + w for w in new], num_threads=1) if new else ()):
            self.words[word] = np.array(ids, np.int32).tobytes()
        return np.frombuffer(b"".join([self.words[w] for w in words]), np.int32)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the source bytes that each piece starts at and ends before."""
        normal, source = self.normalise(text)
        if not normal:
            return (np.empty(0, np.int32),) * 3
        letters = normal.decode(errors="replace")
        ids = self._ids(letters)
        if self.byte_fallback:
            sizes = self.sizes[ids]
        else:
            cut = self.cutter.encode(letters, out_type="immutable_proto")
            sizes = [len(p.surface.encode()) for p in cut.pieces]
        ends = np.minimum(np.cumsum(sizes), len(source) - 1)
        places = source[np.concatenate([[0], ends])].astype(np.int32)
        return ids, places[:-1], places[1:]


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids``, ``starts``, ``ends`` and ``decoded`` of every text.

    ``ids`` are those of the library, without begin or end ids; ``starts`` and
    ``ends`` are the pieces' byte offsets in the original text; ``decoded`` is what
    the library makes of the ids. Null and empty texts give empty arrays and
    an empty string. ``model`` is the path of a model file on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(f"pieces {model}", lambda: Encoder(model))
        for batch, texts in text_groups(batches, 2 << 20):
            rows = [encoder.encode(t) for t in texts]
            ends = np.cumsum([0, *(len(r[0]) for r in rows)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(c)) for c in zip(*rows)]
            decoded = pa.array([encoder.library.decode(r[0].tolist()) for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists, decoded], ["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string")


def encoding_digests(docs: DataFrame, model: str) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids and of the decoded text."""
    return encoded(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' encoding by the 32,000-piece model in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
