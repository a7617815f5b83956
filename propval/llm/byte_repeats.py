"""Cut repeated byte strings out of a corpus, by bucket-pointer refinement.

``repeats`` brings the passages that may share strings together.  There every position
starts in the bucket of its first eight bytes.  Buckets with several positions are
sorted again by the bucket pointers of a later offset; the refined pointers then serve
the next, twice as long, comparison, until the buckets hold equal strings of full length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propval.llm import repeats
from propval.llm.columns import carries_columns
from propval.llm.flat import map_texts, ranges, spans

LENGTH, GRAM, FIRST = 100, 32, 8


def byte_items(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, bounds


def buckets(data: np.ndarray, length: int) -> np.ndarray:
    """A pointer for each position, equal for those where equal strings of ``length`` bytes start.

    Positions closer than ``length`` to the end have pointers without meaning.
    """
    padded = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64)
    have = min(FIRST, length)
    key = np.zeros(len(data), np.uint64)
    for i in range(have):
        key = key << np.uint64(8) | padded[i : i + len(data)]
    active = np.arange(len(data))
    pointers = np.zeros(len(data) + length, np.int64)
    while True:
        # A bucket's pointer is the place where its last member would stand in sorted order.
        _, group, members = np.unique(key, return_inverse=True, return_counts=True)
        if have <= FIRST:
            pointers[: len(data)] = np.cumsum(members)[group]
        else:
            # Refined buckets keep their old one's range, so pointers stay distinct.
            order = np.argsort(group, kind="stable")
            old = pointers[active[order]]
            start = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
            sizes = np.diff(np.append(start, len(old)))
            end_in_old = np.cumsum(members)[group[order]] - np.repeat(start, sizes)
            pointers[active[order]] = old - np.repeat(sizes, sizes) + end_in_old
        active = active[members[group] > 1]
        if have >= length or not len(active):
            return pointers[: len(data)]
        step = min(have, length - have)
        key = pointers[active].astype(np.uint64) << np.uint64(32) | pointers[active + step].astype(np.uint64)
        have += step


def in_earlier_passage(length: int) -> repeats.Resolver:
    def resolve(data: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        found = buckets(data, length)[ranges(np.cumsum(sizes) - sizes, counts)]
        earlier = np.ones(len(found), bool)
        earlier[np.unique(found, return_index=True)[1]] = False
        return earlier

    return resolve


@carries_columns("doc_id", "text")
def remove_repeated_bytes(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep: Sequence[str] | None = None, often: int = repeats.COMMON
) -> DataFrame:
    """``docs`` without the bytes of any ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one.
    Strings are judged on the input, overlaps count, and none crosses documents.  Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs cut out) and the remaining bytes as
    ``kept``.  A null text is empty.  Rows with equal id and text are one document and
    share its result.
    ``often`` sets from how many contexts in a block an anchor counts as common; it does not change results.
    """

    def columns(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        gone = repeats.covered(rows.column("spans"), bounds)
        starts, _ = spans(gone, bounds)
        before = np.append(0, np.cumsum(gone))[bounds]
        kept, ends = data[~gone].tobytes(), bounds - before
        parts = [kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        return [np.diff(bounds), np.diff(before), np.diff(np.searchsorted(starts, bounds)), parts]

    keep = [c for c in (keep or docs.columns) if c not in repeats.DOCUMENT]
    texts = repeats.keyed(docs.select(*dict.fromkeys(["doc_id", "text", *keep])))
    found = repeats.repeated_spans(texts, byte_items, np.uint8, gram, length, in_earlier_passage(length), often)
    return map_texts(found, columns, "n_bytes long, n_removed long, n_spans long, kept binary", keep=keep, reads=["spans"])
