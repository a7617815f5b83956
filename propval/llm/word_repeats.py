"""Cut repeated passages of words out of a corpus, with a full-text index per shard.

``repeats`` deals the passages that may repeat each other to shards.  Each shard is
indexed in compressed form, and its passages are matched against the index from right
to left; those whose interval still holds an earlier place at full length are repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propval.llm import repeats
from propval.llm.columns import carries_columns
from propval.llm.flat import SPACE_SEPARATED, map_texts, ranges, span_hashes, word_spans
from propval.llm.fm_index import occurs_earlier

LENGTH, GRAM = 20, 6


def word_items(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, words = word_spans(data, bounds, SPACE_SEPARATED)
    return span_hashes(data, starts, ends), words


def in_earlier_passage(length: int) -> repeats.Resolver:
    def resolve(words: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts = np.cumsum(sizes + 1) - sizes - 1
        symbols = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
        symbols[ranges(starts, sizes)] = np.unique(words, return_inverse=True)[1] + 1
        return occurs_earlier(symbols, ranges(starts, counts), length)

    return resolve


@carries_columns("doc_id", "text")
def remove_repeated_words(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep: Sequence[str] | None = None, often: int = repeats.COMMON
) -> DataFrame:
    """``docs`` without the words of any ``length``-word passage that also starts earlier.

    Words are what ASCII white space separates, compared as they are.  Earlier means in
    a document with a smaller ``doc_id``, or before in the same one.  Passages are judged
    on the input, overlaps count, and none crosses documents.  Adds ``n_words``,
    ``n_removed`` and the remaining words, joined by single spaces, as ``kept``.  A null
    text has no words.  Rows with equal id and text are one document and share its result.
    ``often`` sets from how many contexts in a block an anchor counts as common; it does not change results.
    """

    def columns(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        starts, ends, words = word_spans(data, bounds, SPACE_SEPARATED)
        gone = repeats.covered(rows.column("spans"), words)
        before = np.append(0, np.cumsum(gone))[words]
        starts, sizes = starts[~gone], (ends - starts)[~gone] + 1
        kept = np.append(data, np.uint8(0x20))[ranges(starts, sizes)]
        after = np.append(0, np.cumsum(sizes))
        kept[after[1:] - 1] = 0x20
        raw, cuts = kept.tobytes(), after[words - before]
        parts = [raw[a : b - 1] if b > a else b"" for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        return [np.diff(words), np.diff(before), pa.array(parts, pa.binary()).cast(pa.string())]

    keep = [c for c in (keep or docs.columns) if c not in repeats.DOCUMENT]
    texts = repeats.keyed(docs.select(*dict.fromkeys(["doc_id", "text", *keep])))
    found = repeats.repeated_spans(texts, word_items, np.uint64, gram, length, in_earlier_passage(length), often)
    return map_texts(found, columns, "n_words long, n_removed long, kept string", keep=keep, reads=["spans"])
