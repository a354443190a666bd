"""Files of token ids with direct access to any single token.

Ids are stored as directly addressable codes. Each id is split into bytes; the
low bytes of all ids form the first level, the next bytes of those ids that
have more form the second, and so on. A bitmap per level says which ids go on,
and a directory of ranks, one per 512 ids, says how many did so before. Any
token is read with one look-up per level, without decoding its neighbours.

A file set is a Parquet table with a row per segment: the segment's documents
in ascending order, where each one's ids end, and the coded ids.
"""

from __future__ import annotations

import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinlens.llm import words
from spinlens.llm.token_ids import word_tokenizer
from spinlens.session import work_dir

_RANK_BITS = 512
#: A segment ends with the batch that brings it to so many tokens.
_SEGMENT_TOKENS = 1 << 23
#: A range of documents, which one task encodes, has about so many segments or bytes of text.
_RANGE_SEGMENTS, _RANGE_BYTES = 4, 1 << 26
SEGMENT_SCHEMA = "segment bigint, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, codes binary"


def encode_codes(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids. Per level: the number of bytes, the ranks, the bitmap, the bytes."""
    out = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (_RANK_BITS // 8)))
        per_block = np.bitwise_count(bitmap.reshape(-1, _RANK_BITS // 8)).sum(axis=1, dtype=np.uint64)
        out += [np.uint64(len(rest)).tobytes(), (np.cumsum(per_block) - per_block).astype("<u8").tobytes(),
                bitmap.tobytes(), (rest & np.uint32(255)).astype(np.uint8).tobytes()]
        if not more.any():
            return b"".join(out)
        rest = rest[more] >> np.uint32(8)


class CodedIds:
    """Read access to coded ids: any token by its place, or a whole range."""

    def __init__(self, codes: bytes):
        self.levels, at = [], 0
        while at < len(codes):
            n = int(np.frombuffer(codes, "<u8", 1, at)[0])
            blocks = -(-n // _RANK_BITS)
            ranks = np.frombuffer(codes, "<u8", blocks, at + 8)
            bitmap = np.frombuffer(codes, np.uint8, blocks * _RANK_BITS // 8, at + 8 + 8 * blocks)
            at += 8 + 8 * blocks + len(bitmap)
            self.levels.append((ranks, bitmap, np.frombuffer(codes, np.uint8, n, at)))
            at += n

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def _rank(self, level: int, place: int) -> int:
        """How many ids before `place` go on to the next level."""
        ranks, bitmap, _ = self.levels[level]
        block = place // _RANK_BITS
        if block == len(ranks):
            return len(self.levels[level + 1][2]) if level + 1 < len(self.levels) else 0
        bits = np.unpackbits(bitmap[block * _RANK_BITS // 8:place // 8 + 1], bitorder="little")
        return int(ranks[block]) + int(bits[:place % _RANK_BITS].sum())

    def __getitem__(self, place: int) -> int:
        value = 0
        for level, (_, bitmap, low) in enumerate(self.levels):
            value |= int(low[place]) << 8 * level
            if not bitmap[place // 8] >> (place % 8) & 1:
                break
            place = self._rank(level, place)
        return value

    def range(self, start: int, end: int) -> np.ndarray:
        """The ids from start up to end."""
        out = np.zeros(end - start, np.uint32)
        at = np.arange(end - start)
        for level, (_, bitmap, low) in enumerate(self.levels):
            if start == end:
                break
            out[at] |= low[start:end].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bitmap[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start].astype(bool)
            at = at[more]
            start = self._rank(level, start)
            end = start + len(at)
        return out


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, segment_documents: int = 2048) -> None:
    """Encode whole texts, each followed by end_id, and write them in ascending doc_id order to path.

    `tokenizer` is the text of a tokenizer's JSON file. Rows with the same
    doc_id are in order of a hash of their text and rows without one come
    first. NULL texts are empty. Documents are dealt into ranges that follow
    the distribution of this order. A task sorts its range, which can spill,
    and cuts it into segments as it goes, so it holds one segment at a time.
    """
    n, size = docs.agg(F.count("*"), F.sum(F.octet_length(F.col("text").cast("string")))).first()
    ranges = max(1, math.ceil(n / (_RANGE_SEGMENTS * segment_documents)), math.ceil((size or 0) / _RANGE_BYTES))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = ["doc_id", "hash"]
    dealt = texts.withColumn("hash", F.xxhash64("text")).repartitionByRange(ranges, *order).sortWithinPartitions(*order)

    def encode(batches):
        encoder, segment = word_tokenizer(tokenizer), TaskContext.get().partitionId() << 32
        doc_ids, parts, ends, rows, total = [], [], [], 0, 0

        def coded():
            return pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int64()), pa.array([total], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), pa.concat_arrays(doc_ids)),
                 pa.array([np.concatenate(ends)], pa.list_(pa.int64())), pa.array([encode_codes(np.concatenate(parts))], pa.binary())],
                ["segment", "n_tokens", "doc_ids", "ends", "codes"])

        for batch in words.small_batches(batches, "text"):
            while batch.num_rows:
                piece = batch.slice(0, segment_documents - rows)
                batch = batch.slice(piece.num_rows)
                ids, first = encoder.encode(piece.column("text"))
                doc_ids.append(piece.column("doc_id"))
                parts.append(np.insert(ids, first[1:], end_id))
                ends.append(total + first[1:] + np.arange(1, len(first)))
                rows, total = rows + piece.num_rows, int(ends[-1][-1])
                if rows == segment_documents or total >= _SEGMENT_TOKENS:
                    yield coded()
                    segment += 1
                    doc_ids, parts, ends, rows, total = [], [], [], 0, 0
        if rows:
            yield coded()

    dealt.select("doc_id", "text").mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = segments.select("segment", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def digest(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                codes = CodedIds(batch.column("codes")[k].as_py())
                ends = batch.column("ends")[k].values.to_numpy()
                starts = np.append(0, ends[:-1])
                ids = codes.range(0, len(codes)).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[k].values, pa.array(starts + batch.column("before")[k].as_py()), pa.array(ends - starts),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (segments.join(F.broadcast(before), "segment").select("doc_ids", "ends", "codes", "before")
            .mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def tokenized_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    path = f"{work_dir(docs.sparkSession, 'token-files')}/segments"
    write_token_files(docs, Path(tokenizer_file).read_text(encoding="utf-8"), path, end_id)
    return read_token_files(docs.sparkSession, path)
