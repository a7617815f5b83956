"""Many texts as one flat byte array, and vectorised hashing, windows and minima over it.

Python tasks receive Arrow batches.  Looping over words or bytes there would
dominate every job, so each batch is cut into blocks of whole texts and every
step below handles a block with a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)

SPACE_SEPARATED = np.ones(256, bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, bounds) with at most ``limit`` bytes unless one text alone is longer.

    The text of row i is ``bytes[bounds[i]:bounds[i + 1]]``; a null is an empty text.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            at = to
        # Freed buffers would otherwise stay with this worker, beside those of others on the machine.
        del batch, texts, offsets, data, ends
        pa.default_memory_pool().release_unused()


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, broken at text bounds."""
    cuts = bounds[(bounds > 0) & (bounds < len(inside))]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    fresh[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(fresh), np.flatnonzero(last) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of two neighbouring contents from their identifiers."""
    x = a * np.uint64(_MULTIPLIER)
    x ^= x >> np.uint64(29)
    x += b
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal contents wherever they stand."""
    up, down = _powers(max(BLOCK_BYTES, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def gram_ids(ids: np.ndarray, length: int, have: int = 1) -> np.ndarray:
    """Identifier of ``length`` consecutive items from each position, given those of ``have`` items.

    Each step pairs the identifiers at a position and at a later offset, so it reuses
    what the step before found; the last step overlaps them.
    """
    while have < length:
        step = min(have, length - have)
        if len(ids) <= step:
            return ids[:0]
        ids = pair(ids[:-step], ids[step:])
        have += step
    return ids


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` consecutive values from each position; shorter by width - 1."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def whole_windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """True for each position from which ``length`` items lie within one text."""
    n = int(bounds[-1])
    change = np.zeros(n + 1, np.int32)
    long = np.diff(bounds) >= length
    np.add.at(change, bounds[:-1][long], 1)
    np.add.at(change, bounds[1:][long] - length + 1, -1)
    return np.cumsum(change[:n], dtype=np.int32) > 0


def signed(ids: np.ndarray) -> np.ndarray:
    """The same 64 bits as a signed column that Spark can hold."""
    return ids.view(np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift


def map_texts(
    docs: DataFrame,
    columns: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Sequence],
    added: str,
    keep: Sequence[str] | None = None,
    text: str = "text",
    reads: Sequence[str] = (),
) -> DataFrame:
    """``docs`` with columns computed from blocks of whole texts.

    ``columns`` gets a block as ``text_blocks`` yields it and returns the values of
    the columns that ``added`` declares.  Existing columns of those names are
    replaced.  ``keep`` names the columns to carry along, by default all;
    ``reads`` names further columns that ``columns`` needs.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in docs.schema.fields if f.name not in new.names and (keep is None or f.name in keep)]
    schema = T.StructType([*kept, *new.fields])
    arrow = to_arrow_schema(schema)
    names = [f.name for f in kept]
    source = docs if keep is None else docs.select(*(f"`{n}`" for n in dict.fromkeys([*names, text, *reads])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, text):
            values = [rows.column(n) for n in names] + list(columns(rows, data, bounds))
            arrays = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow, strict=True)], schema=arrow)

    return source.mapInArrow(run, schema)


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An array column whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words made of the bytes in ``inside``, and the bounds of each text's words."""
    starts, ends = spans(inside[data], bounds)
    return starts, ends, np.searchsorted(starts, bounds)
