"""Find fixed phrases of two to five words, from a weighted graph of word sequences.

The longest sequence from every word on, up to five words or the end of its piece, is an
edge between two overlapping shorter ones.  Only these edges are counted in the texts.
The count of a shorter phrase is the flow through it: the edges that start with it, those
cut short by the end of a piece included.  A phrase whose whole flow runs into one longer
phrase is part of it and not reported.

A frequent phrase holds only frequent words and frequent pairs of words.  Both are counted
first and kept as bits in a table of fixed size; an edge ends where a pair cannot be
frequent.  A wrong bit only leaves an edge longer than needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propval.llm.flat import LOWER, pair, ranges, signed, span_hashes, text_blocks, word_spans
from propval.llm.marks import Marks
from propval.llm.saved import save

LONGEST, MIN_COUNT, TOP = 5, 100, 2000
UNKNOWN = "und"

WORD = np.ones(256, bool)
WORD[[0x20, *range(0x09, 0x0E), *b".,;:!?"]] = False
# What ends a piece; the other separators only end a word.
STOP = ~WORD
STOP[[0x20, 0x09]] = False

# Parts in which the best phrases of a language are found before they are compared.
RANK_PARTS = 64


@dataclass
class Words:
    """The words of a block of texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # The text of each word, its identifier within its language, and whether the next word continues its piece.
    text: np.ndarray
    ids: np.ndarray
    joined: np.ndarray

    @staticmethod
    def of(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> Words:
        data = LOWER[data]
        starts, ends, words = word_spans(data, bounds, WORD)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
        tongue = rows.column("tongue").to_numpy(zero_copy_only=False).view(np.uint64)
        stops = np.cumsum(STOP[data], dtype=np.int32)
        joined = np.zeros(len(starts), bool)
        joined[:-1] = (stops[starts[1:]] == stops[starts[:-1]]) & (text[1:] == text[:-1])
        return Words(data, starts, ends, text, pair(tongue[text], span_hashes(data, starts, ends)), joined)

    def phrases(self, first: np.ndarray, length: np.ndarray) -> pa.Array:
        """``length`` words from each of ``first`` on, with one space between them."""
        word = ranges(first, length)
        size = self.ends[word] - self.starts[word] + 1
        after = np.cumsum(size)
        # Every word with the byte after it, which becomes the space.
        out = np.append(self.data, np.uint8(0))[ranges(self.starts[word], size)]
        out[after - 1] = 0x20
        last = np.cumsum(length) - 1
        keep = np.ones(len(out), bool)
        keep[after[last] - 1] = False
        offsets = np.append(0, after[last] - np.arange(1, len(last) + 1)).astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(out[keep])))


def count_in_blocks(docs: DataFrame, count: Callable[[pa.RecordBatch, Words], Sequence], schema: str) -> DataFrame:
    """What ``count`` finds in each block of texts, as rows of ``schema``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            if len(data):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in count(rows, Words.of(rows, data, bounds))], names)

    return docs.mapInArrow(run, schema)


def with_tongue(docs: DataFrame) -> DataFrame:
    """``text`` and ``lang`` of ``docs``, with what tells languages apart in identifiers."""
    lang = F.coalesce("lang", F.lit(UNKNOWN))
    return docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("tongue"))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: (lang, word, n)."""

    def count(rows: pa.RecordBatch, words: Words) -> list:
        _, first, n = np.unique(words.ids, return_index=True, return_counts=True)
        lang = rows.column("lang").take(pa.array(words.text[first]))
        return [lang, words.phrases(first, np.ones(len(first), np.int64)), n]

    counted = count_in_blocks(docs, count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_ids(words: DataFrame) -> DataFrame:
    """The identifiers of ``words`` (lang, word)."""
    texts = with_tongue(words.withColumnRenamed("word", "text"))
    return count_in_blocks(texts, lambda _, found: [signed(found.ids)], "id long")


def count_pairs(docs: DataFrame, frequent: Marks) -> DataFrame:
    """How often each pair of frequent words occurs: (id, n)."""

    def count(_: pa.RecordBatch, words: Words) -> list:
        known = frequent.has(words.ids)
        at = np.flatnonzero(words.joined[:-1] & known[:-1] & known[1:])
        ids, n = np.unique(pair(words.ids[at], words.ids[at + 1]), return_counts=True)
        return [signed(ids), n]

    return count_in_blocks(docs, count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def count_edges(docs: DataFrame, frequent: Marks, pairs: Marks, longest: int) -> DataFrame:
    """How often each longest sequence of two or more words starts at a word of a block: (lang, phrase, n).

    Few of them occur in several blocks, so they are added up only with what they flow into.
    """

    def count(rows: pa.RecordBatch, words: Words) -> list:
        known = frequent.has(words.ids)
        linked = words.joined.copy()
        linked[:-1] &= known[:-1] & known[1:]
        at = np.flatnonzero(linked)
        linked[at] = pairs.has(pair(words.ids[at], words.ids[at + 1]))
        length = np.ones(len(linked), np.int64)
        for _ in range(longest - 1):
            length[:-1] = 1 + linked[:-1] * length[1:]
        start = np.flatnonzero(length > 1)
        size = length[start]
        ids = words.ids[start]
        for i in range(1, longest):
            more = size > i
            ids[more] = pair(ids[more], words.ids[start[more] + i])
        _, first, n = np.unique(ids + size.astype(np.uint64), return_index=True, return_counts=True)
        lang = rows.column("lang").take(pa.array(words.text[start[first]]))
        return [lang, words.phrases(start[first], size[first]), n]

    return count_in_blocks(docs, count, "lang string, phrase string, n long")


def part(count: Column | int) -> Column:
    """The first ``count`` words of a phrase, or the last ones for a negative count."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.lit(count))


def flows(edges: DataFrame, longest: int) -> DataFrame:
    """The count of every phrase of two or more words, from the edges that start with it: (lang, phrase, n)."""
    starts = [part(k) for k in range(2, longest)]
    shorter = edges.select("lang", "n", F.explode(F.array_distinct(F.array(*starts, "phrase"))).alias("phrase"))
    return shorter.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    White space separates words and ``.,;:!?`` or a line break ends a piece, which no phrase
    crosses; A-Z count as a-z.  Texts without a ``lang`` are one language, "und"; null texts
    have no words.  A phrase has two to ``longest`` words and occurs at least ``min_count``
    times (a).  Cut in two parts that occur l and r times among n words, it has the score
    1000 * a * n / (l * r), rounded down; the cut with the lowest score counts, then the
    first.  A phrase that only occurs within one longer phrase is left out.  Equal scores
    rank by a, then by the phrase's bytes.
    """
    docs = with_tongue(docs)
    words = save(count_words(docs), "word-counts")
    common = words.where(F.col("n") >= min_count)
    frequent = Marks(word_ids(common))
    pairs = Marks(count_pairs(docs, frequent).where(F.col("n") >= min_count).select("id"))
    found = flows(count_edges(docs, frequent, pairs, longest), longest).where(F.col("n") >= min_count)
    phrases = save(found, "phrase-counts")

    counts = phrases.union(common.select("lang", F.col("word").alias("phrase"), "n"))
    size = F.size(F.split("phrase", " "))
    inner = phrases.where(size > 2).select("lang", "n", F.explode(F.array(part(size - 1), part(1 - size))).alias("phrase"))
    kept = phrases.join(inner.distinct(), ["lang", "phrase", "n"], "left_anti").withColumnRenamed("n", "a")
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), size.alias("size"))
    cuts = cuts.withColumns({"left": part(F.col("k")), "right": part(F.col("k") - F.col("size"))})
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    # Products may need more than 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"], wide["l"] * wide["r"])
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
