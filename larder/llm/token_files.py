"""Token-id files: one concatenated id array with Elias-Fano coded document boundaries.

Documents are range partitioned by id, encoded, and written as binary files in ascending
id order. A file is a sequence of self-contained blocks:

    magic ``TOK1``; then little-endian: partition and block number (which give the order of
    all blocks), documents without an id, bytes per token id, and the sizes of three parts;
    the document ids (Elias-Fano), the ends of the documents in the block (Elias-Fano), the
    token ids; a line feed.

Spark's own writer commits the files, so lost tasks leave nothing behind and any storage
that Spark can write to will do.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.elias_fano import EliasFano
from larder.llm.tables import freeze
from larder.llm.words import hash_ranges

MAGIC = b"TOK1"
HEAD = struct.Struct("<4sQQQBQQQ")
BLOCK_IDS = 4_000_000
PLACES = 1 << 22  # pieces that an encoder can remember

# White space that byte-level encoders may join to a space beside it: ASCII bytes, and the
# first bytes of characters among which there are other white spaces.
SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), *range(28, 33)]] = True
SPACE_LEADS = np.zeros(256, bool)
SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Places of spaces that always begin a new piece: those between two visible characters."""
    at = np.flatnonzero(data == 32)
    at = at[(at >= 3) & (at < len(data) - 1)]
    beside = SPACE[data[at - 1]] | SPACE[data[at + 1]] | SPACE_LEADS[data[at + 1]]
    return at[~(beside | SPACE_LEADS[data[at - 2]] | SPACE_LEADS[data[at - 3]])]


class Encoder:
    """Encodes whole texts piece by piece, remembering the ids of pieces seen before.

    The memory is a table in which two places are open to each piece; who comes first keeps a
    place, as common pieces turn up early. Pieces without a place are encoded anew.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core it was given
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.keys = np.zeros(PLACES, np.uint64)
        self.where = np.zeros(PLACES, np.uint32)
        self.sizes = np.zeros(PLACES, np.uint32)
        self.pool = np.zeros(0, self.width)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(text) for text in texts])
        borders = np.concatenate([[0], ends])
        starts = np.unique(np.concatenate([borders[:-1][np.diff(borders) > 0], piece_starts(data)]))
        if not len(starts):
            return [np.zeros(0, self.width)] * len(texts)
        stops = np.append(starts[1:], len(data))
        keys = hash_ranges(data, starts, stops) | np.uint64(1)
        first, second = self._places(keys)
        place = np.where(self.keys[first] == keys, first, second)
        where, sizes = self.where[place].astype(np.int64), self.sizes[place].astype(np.int64)

        missing = np.flatnonzero(self.keys[place] != keys)
        if len(missing):
            _, once, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            one = missing[once]
            ids = self._encode_pieces([data[a:b].tobytes().decode() for a, b in zip(starts[one], stops[one])])
            lengths = np.array([len(i) for i in ids])
            offsets = len(self.pool) + np.cumsum(lengths) - lengths
            pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), self.width, lengths.sum())])
            where[missing], sizes[missing] = offsets[which], lengths[which]
        else:
            pool, one = self.pool, missing

        total = np.cumsum(sizes)
        ids = pool[np.repeat(where - total + sizes, sizes) + np.arange(total[-1])]
        if len(one):
            self._remember(keys[one], where[one], sizes[one], pool)
        bounds = np.concatenate([[0], total])[np.searchsorted(starts, borders)]
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> np.uint64(42)).astype(np.int64), (keys >> np.uint64(20)).astype(np.int64) & PLACES - 1

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _remember(self, keys: np.ndarray, where: np.ndarray, sizes: np.ndarray, pool: np.ndarray) -> None:
        """Store the new pieces that find an empty place, and only their ids."""
        first, second = self._places(keys)
        place = np.where(self.keys[first] == 0, first, second)
        _, once = np.unique(place, return_index=True)
        once = once[self.keys[place[once]] == 0]
        if len(once):
            place, where, sizes = place[once], where[once], sizes[once]
            total = np.cumsum(sizes)
            ids = pool[np.repeat(where - total + sizes, sizes) + np.arange(total[-1])]
            self.keys[place], self.sizes[place] = keys[once], sizes
            self.where[place] = len(self.pool) + total - sizes
            self.pool = np.concatenate([self.pool, ids])


@functools.lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker, which goes on from task to task with what it remembers."""
    return Encoder(tokenizer_json)


def pack_block(partition: int, number: int, doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    """One block; documents without an id come first, the others in ascending id order."""
    ids = EliasFano.encode(np.array([d for d in doc_ids if d is not None], np.int64)).to_bytes()
    ends = EliasFano.encode(np.cumsum([len(t) for t in tokens], dtype=np.int64)).to_bytes()
    body = np.concatenate(tokens)
    head = HEAD.pack(MAGIC, partition, number, doc_ids.count(None), body.itemsize, len(ids), len(ends), body.nbytes)
    return head + ids + ends + body.tobytes()


def unpack_blocks(data: bytes) -> Iterator[tuple[int, int, list[int | None], np.ndarray, np.ndarray]]:
    """(partition, number, document ids, document ends, token ids) of each block of a file."""
    at = 0
    while at < len(data):
        magic, partition, number, without, size, a, b, c = HEAD.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError(f"no block begins at byte {at}")
        at += HEAD.size
        doc_ids = [None] * without + EliasFano.from_bytes(data[at : at + a]).values().tolist()
        ends = EliasFano.from_bytes(data[at + a : at + a + b]).values()
        yield partition, number, doc_ids, ends, np.frombuffer(data, f"<u{size}", c // size, at + a + b)
        at += a + b + c + 1


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0) -> None:
    """Encode every ``text`` (NULL counts as empty), append ``end_id``, and write the files to ``path``.

    Special tokens spelled out in a text are encoded as the tokenizer itself does. Documents
    without an id come first; rows that repeat an id keep the order of the input.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shipped.value)
        end = np.array([end_id], encoder.width)
        partition, number, doc_ids, tokens, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                for ids in encoder.encode(part["text"].to_pylist()):
                    tokens.append(np.append(ids, end))
                    held += len(ids) + 1
                doc_ids += part["doc_id"].to_pylist()
                if held >= BLOCK_IDS:
                    yield pa.record_batch({"block": [pack_block(partition, number, doc_ids, tokens)]})
                    number, doc_ids, tokens, held = number + 1, [], [], 0
        if doc_ids:
            yield pa.record_batch({"block": [pack_block(partition, number, doc_ids, tokens)]})

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    blocks = ordered.mapInArrow(encode, "block binary")
    # The text writer stores a string's bytes as they are and ends each row with a line feed.
    blocks.select(F.col("block").cast("string").alias("value")).write.option("maxRecordsPerFile", 16).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                for partition, number, doc_ids, ends, ids in unpack_blocks(data.as_py()):
                    wide, starts = ids.astype("<u4"), np.concatenate([[0], ends[:-1]])
                    crcs = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    yield pa.record_batch(
                        {
                            "partition": pa.array([partition] * len(ends), pa.int64()),
                            "number": pa.array([number] * len(ends), pa.int64()),
                            "doc_id": pa.array(doc_ids, pa.int64()),
                            "at": pa.array(starts, pa.int64()),
                            "n_tokens": pa.array(ends - starts, pa.int64()),
                            "ids_crc32": pa.array(crcs, pa.int64()),
                        }
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    found = freeze(
        files.mapInArrow(
            unpack, "partition bigint, number bigint, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint"
        )
    )
    blocks = found.groupBy("partition", "number").agg(F.sum("n_tokens").alias("ids"))
    parts = blocks.groupBy("partition").agg(F.sum("ids").alias("ids"))
    earlier = (Window.unboundedPreceding, -1)
    parts = parts.select("partition", F.sum("ids").over(Window.orderBy("partition").rowsBetween(*earlier)).alias("a"))
    within = Window.partitionBy("partition").orderBy("number").rowsBetween(*earlier)
    blocks = blocks.select("partition", "number", F.sum("ids").over(within).alias("b")).join(parts, "partition")
    start = F.col("at") + F.coalesce("a", F.lit(0)) + F.coalesce("b", F.lit(0))
    return found.join(blocks, ["partition", "number"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
