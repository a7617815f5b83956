"""Token files: all ids of a corpus in document order, packed in patched blocks.

A file row holds the tokens of some consecutive documents.  Their ids are cut
into blocks of 256.  A block stores its minimum and the differences to it in as
many bits as 90 % of them need; larger differences keep their high bits in an
exception list.  An index of block starts lets a reader unpack any block alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propval.llm.bpe import PieceIds, Vocabulary
from propval.llm.flat import text_blocks

BLOCK, LANES = 256, 8
STEPS = BLOCK // LANES
PERCENTILE = 90

STORE_SCHEMA = (
    "part int, ids_before long, doc_ids array<long>, doc_sizes array<int>, n_ids long, minima binary, widths binary, "
    "block_starts binary, packed binary, exception_starts binary, exception_at binary, exception_high binary"
)


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Pack unsigned 32-bit ids; ``unpack`` gives them back."""
    blocks = -(-len(ids) // BLOCK)
    values = np.empty(blocks * BLOCK, np.uint32)
    values[: len(ids)] = ids
    values[len(ids) :] = ids[-1] if len(ids) else 0
    values = values.reshape(blocks, BLOCK)
    minima = values.min(axis=1) if blocks else np.empty(0, np.uint32)
    values = values - minima[:, None]
    at = BLOCK * PERCENTILE // 100
    common = np.partition(values, at, axis=1)[:, at] if blocks else minima
    widths = np.frexp(common.astype(np.float64))[1].astype(np.uint8)
    # Each step packs one value per lane, so that 32 * width bits fill whole words.
    starts = np.append(0, np.cumsum(widths.astype(np.int64) * LANES))
    packed = np.zeros(int(starts[-1]), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        lanes = (values[mine] & np.uint32((1 << width) - 1)).reshape(len(mine), STEPS, LANES)
        words = np.zeros((len(mine), width, LANES), np.uint32)
        for step in range(STEPS):
            word, shift = divmod(step * width, 32)
            words[:, word] |= lanes[:, step] << np.uint32(shift)
            if shift + width > 32:
                words[:, word + 1] |= lanes[:, step] >> np.uint32(32 - shift)
        packed[starts[mine][:, None] + np.arange(width * LANES)] = words.reshape(len(mine), -1)
    high = (values.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype(np.uint32)
    block, where = np.nonzero(high)
    return {
        "minima": minima.tobytes(),
        "widths": widths.tobytes(),
        "block_starts": starts.astype(np.uint32).tobytes(),
        "packed": packed.tobytes(),
        "exception_starts": np.searchsorted(block, np.arange(blocks + 1)).astype(np.uint32).tobytes(),
        "exception_at": where.astype(np.uint8).tobytes(),
        "exception_high": high[block, where].tobytes(),
    }


def unpack(row: dict[str, bytes], n_ids: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the blocks ``first`` to ``last`` (excluded; by default the end)."""
    last = -(-n_ids // BLOCK) if last is None else last
    minima = np.frombuffer(row["minima"], np.uint32)[first:last]
    widths = np.frombuffer(row["widths"], np.uint8)[first:last]
    starts = np.frombuffer(row["block_starts"], np.uint32)[first : last + 1].astype(np.int64)
    packed = np.frombuffer(row["packed"], np.uint32)
    values = np.zeros((len(minima), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        words = packed[starts[mine][:, None] + np.arange(width * LANES)].reshape(len(mine), width, LANES)
        lanes = np.empty((len(mine), STEPS, LANES), np.uint32)
        for step in range(STEPS):
            word, shift = divmod(step * width, 32)
            lanes[:, step] = words[:, word] >> np.uint32(shift)
            if shift + width > 32:
                lanes[:, step] |= words[:, word + 1] << np.uint32(32 - shift)
        values[mine] = lanes.reshape(len(mine), BLOCK) & np.uint32((1 << width) - 1)
    bounds = np.frombuffer(row["exception_starts"], np.uint32)[first : last + 1].astype(np.int64)
    if len(bounds) and bounds[-1] > bounds[0]:
        block = np.repeat(np.arange(len(minima)), np.diff(bounds))
        where = np.frombuffer(row["exception_at"], np.uint8)[bounds[0] : bounds[-1]]
        high = np.frombuffer(row["exception_high"], np.uint32)[bounds[0] : bounds[-1]]
        values[block, where] |= high << widths[block].astype(np.uint32)
    return (values + minima[:, None]).reshape(-1)[: n_ids - first * BLOCK]


@lru_cache(maxsize=1)
def library_pieces(definition: str) -> PieceIds:
    """Piece ids as the tokenizers library gives them; it encodes the new pieces of a block in one call."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = Vocabulary(definition)

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.int64), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))

    return PieceIds(encode, vocabulary.special, vocabulary.special_id)


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int = 0) -> None:
    """Encode ``text`` of all documents and write their ids in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null text has only that.  Documents with
    equal ids follow each other in any order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, before = library_pieces(definition), TaskContext.get().partitionId(), 0
        for rows, data, bounds in text_blocks(batches):
            tokens, at = pieces.encode(data, bounds)
            ids = np.insert(tokens, at[1:], end_id)
            row = {"part": part, "ids_before": before, "doc_ids": rows.column("doc_id").to_pylist()}
            row |= {"doc_sizes": (np.diff(at) + 1).tolist(), "n_ids": len(ids)} | pack(ids)
            before += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, STORE_SCHEMA).write.option("compression", "none").parquet(path)


_ARROW = pa.schema(
    [("part", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
    + [("doc_sizes", pa.list_(pa.int32())), ("n_ids", pa.int64())]
    + [(name, pa.binary()) for name in ("minima", "widths", "block_starts", "packed", "exception_starts", "exception_at", "exception_high")]
)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: where its ids start in the whole corpus, how many they are and their crc32.

    Only one total per file part comes to the driver.
    """
    rows = spark.read.schema(STORE_SCHEMA).parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = np.cumsum([0] + [t["n"] for t in totals]).tolist()
    starts = spark.createDataFrame([(t["part"], b) for t, b in zip(totals, before, strict=False)], "part int, part_start long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                ids = unpack(row, row["n_ids"]).astype("<u4", copy=False)
                sizes = np.array(row["doc_sizes"], np.int64)
                ends = np.cumsum(sizes)
                raw = memoryview(ids).cast("B")
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                start = row["part_start"] + row["ids_before"] + ends - sizes
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.join(F.broadcast(starts), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
