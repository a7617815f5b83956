"""Find documents that share most of their word shingles, by min-max hashing.

Every hash function gives two signature values, its smallest and its largest value
over a document's shingles.  Documents that agree in a band of four values are
candidates, and candidates of candidates form a family.  The full shingle sets of a
family are compared exactly, in blocks, so every link is confirmed and none is missed
because a family is large.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propval.llm.columns import carries_columns
from propval.llm.components import components, local_components
from propval.llm.flat import LOWER, SPACE_SEPARATED, gram_ids, list_column, map_texts, mix, pair, ranges, signed, span_hashes, word_spans
from propval.llm.marks import Marks
from propval.llm.saved import save

SHINGLE = 5
PERCENT = 75
# 32 bands of four values miss a pair at 75 % similarity with probability 5e-6.
BANDS, HASHES_PER_BAND = 32, 2
# Members of a family in one block, and about how many shingles they may have; a task compares two blocks.
BLOCK, BLOCK_SHINGLES = 256, 1 << 18
COLUMNS = 8192

_FACTORS = np.random.default_rng(4099).integers(1, 2**63, BANDS * HASHES_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and their bounds.

    A text of fewer words has its whole word sequence as its only shingle.
    """
    data = LOWER[data]
    starts, ends, words = word_spans(data, bounds, SPACE_SEPARATED)
    hashes = span_hashes(data, starts, ends)
    counts = np.diff(words)
    full = np.maximum(counts - size + 1, 0)
    ids = [gram_ids(hashes, size)[ranges(words[:-1], full)]]
    texts = [np.repeat(np.arange(len(counts)), full)]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            ids.append(gram_ids(hashes, n)[words[short]] + np.uint64(n))
            texts.append(short)
    text, shingle = np.concatenate(texts), np.concatenate(ids)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Band hashes of each non-empty set, one column per band."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        values = shingles * factor
        band = i // HASHES_PER_BAND
        for ends in (np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)):
            bands[:, band] = pair(bands[:, band], ends)
    return bands + np.arange(BANDS, dtype=np.uint64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the size of its shingle set, a digest of the set and its bands."""

    def columns(_: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        shingles, at = shingle_sets(data, bounds)
        sizes = np.diff(at)
        full = np.flatnonzero(sizes > 0)
        digests = np.zeros((2, len(sizes)), np.uint64)
        band_bounds = np.append(0, np.cumsum((sizes > 0) * BANDS))
        bands = np.empty(0, np.uint64)
        if len(full):
            digests[0, full] = np.add.reduceat(mix(shingles), at[full])
            digests[1, full] = np.add.reduceat(mix(shingles + np.uint64(1)), at[full])
            bands = signatures(shingles, at).ravel()
        return [sizes, *map(signed, digests), list_column(signed(bands), band_bounds)]

    return map_texts(docs, columns, "n_shingles long, digest long, digest2 long, bands array<long>", keep=["doc_id"])


def links_in_block(bounds: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of which sets share at least ``percent`` of their union."""
    sizes = np.diff(bounds)
    _, code, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sizes)), sizes), seen[code] > 1
    _, code = np.unique(code[shared], return_inverse=True)
    row = row[shared]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        a, b = np.searchsorted(code, [first, first + COLUMNS])
        has = np.zeros((len(sizes), min(COLUMNS, int(code[-1]) + 1 - first)), np.float32)
        has[row[a:b], code[a:b] - first] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    return (100 * common >= percent * union) & (common > 0)


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is linked within each family of ``members`` (family, doc, shingles)."""
    needed = F.greatest(F.count("*") / BLOCK, F.sum(F.size("shingles")) / BLOCK_SHINGLES)
    sizes = members.groupBy("family").agg(F.ceil(needed).cast("int").alias("blocks"))
    blocks = F.col("blocks")
    dealt = members.join(sizes, "family").withColumn("block", F.pmod(F.hash("doc"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc", "shingles")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc").combine_chunks()
        doc, sets = rows.column("doc").to_numpy(), rows.column("shingles").combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        bounds = np.append(0, np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False)))
        label = local_components(links_in_block(bounds, sets.flatten().to_numpy(), percent))
        linked = label != np.arange(len(label))
        found = pa.table({"a": doc[linked], "b": doc[label[linked]]})
        # Freed buffers would otherwise stay with this worker.
        del rows, sets
        pa.default_memory_pool().release_unused()
        return found

    return dealt.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of few more rows than those in ``members``, so that not all texts are shuffled."""
    marks = Marks(members.select(F.xxhash64("doc_id").alias("id")))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = marks.has(rows.column("id").to_numpy().view(np.uint64))
            yield rows.filter(pa.array(found)).select(["doc_id", "text"])

    texts = docs.select("doc_id", "text")
    return texts.withColumn("id", F.xxhash64("doc_id")).mapInArrow(marked, texts.schema)


@carries_columns("doc_id", "text")
def near_copies(docs: DataFrame, percent: int = PERCENT, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``n_shingles``, the ``component_id`` they belong to and whether they are ``kept``.

    Words are what ASCII white space separates, without regard to case in A-Z; a
    document's set holds its distinct five-word shingles.  Two documents are linked when
    they share at least ``percent`` of all their shingles, and a component holds all that
    links connect; its smallest ``doc_id`` names it and is kept.  Documents without words,
    and rows without an id, are linked with nothing.  Rows with one id are one document.
    """
    sketched = save(sketches(docs).where("doc_id IS NOT NULL"), "sketches")
    digest = ["digest", "digest2", "n_shingles"]
    filled = sketched.where("n_shingles > 0")
    sets = filled.groupBy(*digest).agg(F.min("doc_id").alias("doc"), F.min("bands").alias("bands"))
    equal = filled.join(sets.drop("bands"), digest).where("doc_id != doc").select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    bands = sets.select("doc", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = bands.join(hubs, "band").where("doc != hub").select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct()
    families = components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    def columns(_: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        shingles, at = shingle_sets(data, bounds)
        return [list_column(signed(shingles), at)]

    texts = _texts_of(docs, families).join(families, "doc_id")
    members = map_texts(texts, columns, "shingles array<long>", keep=["doc_id", "family"]).withColumnRenamed("doc_id", "doc")
    found = components(confirmed_links(save(members, "shingle-sets"), percent).union(equal))
    found = found.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    keep = [c for c in (keep or docs.columns) if c not in ("n_shingles", "component_id", "kept")]
    sizes = sketched.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(found, "doc_id", "left")
    return (
        docs.select(*keep)
        .join(sizes, "doc_id", "left")
        .withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0)).cast("long"))
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )
