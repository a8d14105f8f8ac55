"""Token-id files: documents as token ids in byte planes, compressed plane by plane.

The folder holds Parquet files of chunks. A chunk has whole documents, about
``CHUNK_IDS`` ids. Its ids are cut into blocks of ``BLOCK_IDS``, each block is
transposed so that the lowest bytes of all ids come first, then the second
bytes, and so on, and each such plane is compressed with zstandard. Beside the
planes, each chunk stores its index: shard, number, place of its first id in the
shard, and the ids and lengths of its documents. A reader that wants only the
index doesn't touch the planes.

Documents are range-partitioned by the wanted order, encoded where they land,
and written through Spark's commit protocol, so lost executors and repeated
tasks leave no partial files. Memory is bound by the longest document.

Null texts are empty documents: just the end id. A null doc_id sorts first and is
kept. Rows that repeat a doc_id are all written.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 0
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
CHUNK_TYPE = "shard int, chunk int, start long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
_BATCH_CHARS = 1 << 20
_CACHED_WORDS = 1_000_000
#: A space that is inside or ends a run of white space; elsewhere a byte-level tokenizer always parts at a space.
_JOINED_SPACE = re.compile(r"\s (?:\s|\Z)")
#: Latin letters, perhaps with a full stop or comma; such a tokenizer parts the two and nothing else.
_LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,]?)")
#: Byte-level vocabularies write visible Latin-1 characters as they are, and the other bytes from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_WRITTEN = {b: 256 + n for n, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}
_SPACE = chr(_WRITTEN[32])


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of words seen before.

    Such a tokenizer never merges across the start of ``" word"``, so a text's
    ids are those of its words in a row. Texts with other white space are
    encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.stops = {stop: self.whole(stop) for stop in ("", ".", ",")}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _merge(self, part: str) -> bytes:
        """Ids of a part that the tokenizer wouldn't split before merging."""
        written = f"{_SPACE}{part[1:]}" if part.isascii() else part.encode().decode("latin-1").translate(_WRITTEN)
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of each word with a space before it."""
        known, others = self.known, []
        for word in words:
            if latin := _LATIN_WORD.fullmatch(word):
                letters, stop = latin.groups()
                known[word] = (known.get(letters) or self._merge(f" {letters}")) + self.stops[stop]
            else:
                others.append(word)
        found = self.tokenizer.encode([f" {w}" for w in others], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        cuts = (4 * np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(others) + 1))).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(others, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        parts = [None if _JOINED_SPACE.search(t) else t.split(" ") for t in texts]
        new = set().union(*(p[1:] for p in parts if p)).difference(self.known)
        if new:
            self._learn(new)
        return [self.whole(t) if p is None else self.whole(p[0]) + b"".join(map(self.known.__getitem__, p[1:]))
                for t, p in zip(texts, parts)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def pack_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of the ids, four for each block."""
    packer = zstandard.ZstdCompressor(level=3)
    blocks = (ids[at:at + BLOCK_IDS].astype("<u4") for at in range(0, len(ids), BLOCK_IDS))
    return [packer.compress(plane.tobytes()) for b in blocks for plane in b.view(np.uint8).reshape(-1, 4).T]


def unpack_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    reader = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(reader.decompress(p), dtype=np.uint8) for p in planes]
    blocks = [np.stack(raw[at:at + 4], axis=1).reshape(-1).view("<u4") for at in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype="<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, order: list[Column | str] | None = None,
                      end_id: int = END_ID) -> None:
    """Write the ids of every whole text, each document closed by ``end_id``, in ascending order (by default of doc_id).

    ``path`` must not exist yet. ``tokenizer_file`` is read here and sent along.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer_json), TaskContext.get().partitionId()
        schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])
        chunk, start, doc_ids, data, size = 0, 0, [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(data), dtype="<u4")
            row = dict(shard=shard, chunk=chunk, start=start, n_ids=len(ids), doc_ids=doc_ids,
                       lengths=[len(d) // 4 for d in data], planes=pack_planes(ids))
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for ids, texts in _portions(batch):
                for doc_id, encoded in zip(ids, encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    data.append(encoded + end)
                    size += len(data[-1]) // 4
                    if size >= CHUNK_IDS:
                        yield packed()
                        chunk, start, doc_ids, data, size = chunk + 1, start + size, [], [], 0
        if data:
            yield packed()

    keys = [F.col(c).alias(f"_k{n}") if isinstance(c, str) else c.alias(f"_k{n}") for n, c in enumerate(order or ["doc_id"])]
    names = [f"_k{n}" for n in range(len(keys))]
    (docs.select(F.col("doc_id").cast("long"), "text", *keys).repartitionByRange(*names).sortWithinPartitions(*names)
     .select("doc_id", "text").mapInArrow(encode, CHUNK_TYPE).write.option("compression", "none").parquet(path))


def _portions(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """The rows of a batch, some million characters at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0), batch.column(1)):
        ids.append(doc_id.as_py())
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= _BATCH_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit) per document."""
    schema = [("shard", pa.int32()), ("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for at in range(len(batch)) for r in batch.slice(at, 1).to_pylist()):
            data, lengths = unpack_planes(row["planes"]).tobytes(), np.array(row["lengths"])
            ends = np.cumsum(lengths)
            columns = [np.full(len(ends), row["shard"]), row["doc_ids"], ends - lengths + row["start"], lengths,
                       [data[4 * a:4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, (_, t) in zip(columns, schema)], [n for n, _ in schema])

    chunks = spark.read.schema(CHUNK_TYPE).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote, so it is small enough to send to all.
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    docs = chunks.mapInArrow(decode, "shard int, doc_id long, at long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")
