"""Find documents that repeat passages of benchmark items, by winnowed fingerprints.

Of the five-word hashes inside every ten-word window only the smallest is kept, on
both sides.  Equal windows keep equal hashes, so no shared window is missed; each
match is then extended to the full windows around it, which are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval.llm.columns import carries_columns
from propval.llm.flat import LOWER, gram_ids, list_column, map_texts, ranges, sliding_min, span_hashes, whole_windows, word_spans
from propval.llm.saved import save

WINDOW, GRAM = 10, 5
# Benchmark text that one pass over the documents looks for; more is done in further passes.
PASS_CHARS = 32 << 20

WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class HashSet:
    """Sorted 64-bit hashes behind a small table that turns most others away."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << 18, bool)
        self.maybe[self.hashes >> np.uint64(46)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are in the set, and where in it."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(46)])
        if not len(at) or not len(self.hashes):
            return at[:0], at[:0]
        slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[slot] == hashes[at]
        return at[known], slot[known]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a block, and the bounds of each text's words."""
    data = LOWER[data]
    starts, ends, words = word_spans(data, bounds, WORD)
    return span_hashes(data, starts, ends), words


def fingerprints(hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest five-word hash of each whole window: window starts and hashes."""
    lowest = sliding_min(gram_ids(hashes, GRAM), WINDOW - GRAM + 1)
    at = np.flatnonzero(whole_windows(words, WINDOW)[: len(lowest)])
    return at, lowest[at]


class Passages:
    """The windows of some benchmark items; an item of fewer words is one window of its own length."""

    def __init__(self, items: Sequence[tuple[str, str]]) -> None:
        self.names = [name for name, _ in items]
        texts = [text.encode() for _, text in items]
        bounds = np.cumsum([0] + [len(t) for t in texts])
        hashes, words = word_hashes(np.frombuffer(b"".join(texts), np.uint8), bounds)
        sizes = np.diff(words)
        self.marks = HashSet(fingerprints(hashes, words)[1])
        self.windows: dict[int, tuple[HashSet, np.ndarray, np.ndarray]] = {}
        for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
            item = np.flatnonzero(sizes >= WINDOW if length == WINDOW else sizes == length)
            count = sizes[item] - length + 1
            ids = gram_ids(hashes, length)[ranges(words[item], count)]
            known = HashSet(ids)
            owner = np.unique(np.stack([np.searchsorted(known.hashes, ids), np.repeat(item, count)]), axis=1)
            self.windows[length] = known, np.searchsorted(owner[0], np.arange(len(known.hashes) + 1)), owner[1]

    def columns(self, _: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        """Number of words, positions of words in known windows, and items with such windows, per text."""
        hashes, words = word_hashes(data, bounds)
        change = np.zeros(len(hashes) + 1, np.int64)
        texts, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for length, (known, first, owner) in self.windows.items():
            ids = gram_ids(hashes, length)
            if length == WINDOW:
                at, lowest = fingerprints(hashes, words)
                at = at[self.marks.find(lowest)[0]]
            else:
                at = np.flatnonzero(whole_windows(words, length)[: len(ids)]) if length > 1 else np.arange(len(ids))
            found, slot = known.find(ids[at])
            at = at[found]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            count = first[slot + 1] - first[slot]
            items.append(owner[ranges(first[slot], count)])
            texts.append(np.repeat(np.searchsorted(words, at, "right") - 1, count))
        hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        text_bounds = np.searchsorted(hit, words)
        hit_words = (hit - np.repeat(words[:-1], np.diff(text_bounds))).astype(np.int32)
        pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(items)]), axis=1)
        named: list[list[str]] = [[] for _ in range(len(words) - 1)]
        for text, item in pairs.T.tolist():
            named[text].append(self.names[item])
        return [np.diff(words), list_column(hit_words, text_bounds), named]


@carries_columns("text")
def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] | None = None, pass_chars: int = PASS_CHARS
) -> DataFrame:
    """``docs`` with ``n_words``, the positions of ``hit_words`` and the ``items`` they repeat.

    Words are letters, digits and non-ASCII characters, without regard to case in
    A-Z.  A null or empty text has no words, and such an item matches nothing.
    An item without an id is listed as an empty string.  Equal item ids are one item.

    The items of one pass go to every task.  Their text is at most about
    ``pass_chars`` long; a larger benchmark takes several passes over the documents.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.coalesce("text", F.lit("")).alias("text")
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-total // pass_chars))
    keep = [c for c in (keep or docs.columns) if c not in ("n_words", "hit_words", "items")]
    found = docs.withColumn("hit_words", F.array().cast("array<int>")).withColumn("items", F.array().cast("array<string>"))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == i)
        passages = Passages([(r["name"], r["text"]) for r in part.collect()])
        last = i == passes - 1
        marked = map_texts(
            found,
            passages.columns,
            "n_words long, new_words array<int>, new_items array<string>",
            keep=[*keep, "hit_words", "items", *([] if last else ["text"])],
        )
        found = marked.select(
            *(c for c in marked.columns if c not in ("hit_words", "items", "new_words", "new_items")),
            F.array_union("hit_words", "new_words").alias("hit_words"),
            F.array_union("items", "new_items").alias("items"),
        )
        if not last:
            found = save(found, "contamination")
    return found
