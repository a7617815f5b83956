"""Link nearly equal embeddings, by product quantisation.

Vectors lie in coarse lists and are coded by their residuals, one byte per subspace.
Each vector looks into the lists nearest to it, adds up tabled distances to the codes
there, and compares exactly with those that may be close enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval.llm.columns import carries_columns
from propval.llm.components import components, local_components
from propval.llm.saved import save

LEAST_COSINE = 0.93
# Vectors that the codes are fitted on, at most about.
SAMPLE = 8192
LISTS, PROBES, PARTS, CODES = 64, 4, 8, 64
# Vectors of a list in one block; a task compares a block of searches with one of entries.
BLOCK = 1024


def nearest(x: np.ndarray, centres: np.ndarray, n: int = 1) -> np.ndarray:
    """The ``n`` nearest centres of each row, nearest first."""
    distance = (centres**2).sum(axis=1) - 2 * x @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


def fit_centres(x: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``n`` clusters of the rows."""
    random = np.random.default_rng(11)
    centres = x[random.permutation(len(x))[:n]].copy()
    for _ in range(rounds):
        member = nearest(x, centres)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, member, x)
        counts = np.bincount(member, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class Quantiser:
    lists: np.ndarray
    codebooks: list[np.ndarray]
    columns: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, n_lists: int = LISTS) -> Quantiser:
        lists = fit_centres(x, n_lists)
        rest = x - lists[nearest(x, lists)[:, 0]]
        columns = np.array_split(np.arange(x.shape[1]), min(PARTS, x.shape[1]))
        return cls(lists, [fit_centres(rest[:, c], CODES) for c in columns], columns)

    def encode(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and how far each vector is from what its codes stand for."""
        rest = x - self.lists[home]
        codes = np.stack([nearest(rest[:, c], book)[:, 0] for c, book in zip(self.columns, self.codebooks, strict=True)], axis=1)
        error = sum(((rest[:, c] - book[codes[:, i]]) ** 2).sum(axis=1) for i, (c, book) in enumerate(zip(self.columns, self.codebooks, strict=True)))
        return codes.astype(np.uint8), np.sqrt(error)

    def distances(self, x: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance of every search in ``x`` to what every code in the list ``cell`` stands for, from tables."""
        rest, total = x - self.lists[cell], np.zeros((len(x), len(codes)))
        for i, (c, book) in enumerate(zip(self.columns, self.codebooks, strict=True)):
            part = rest[:, c]
            total += ((part**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * part @ book.T)[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def unit_vectors(column: pa.Array) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in column.to_numpy(zero_copy_only=False)])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@carries_columns("vec_id", "label", "embedding")
def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, keep: Sequence[str] | None = None) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and whether they are ``kept``.

    Vectors with the same label and length are linked at a cosine of ``least`` or more, which is
    always confirmed in double precision.  A component holds all that links connect; its
    smallest ``vec_id`` names it and is kept.  Rows without an id or label, and vectors that
    are null, empty, zero, or hold null or non-finite values, are linked with nothing.  Ids are taken to be unique.
    """
    value = F.col("embedding")
    good = F.exists(value, lambda v: v != 0) & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(good).select("vec_id", "label", "embedding")
    sizes = usable.groupBy(F.size("embedding").alias("n")).count().where("count > 1").orderBy("n").collect()
    keep = [c for c in (keep or vectors.columns) if c not in ("n_links", "component_id", "kept")]
    links = None
    for size, count in sizes:
        alike = usable.where(F.size("embedding") == size)
        share = min(1.0, SAMPLE / count)
        sample = alike.where(F.pmod(F.xxhash64("vec_id"), F.lit(10**6)) < share * 10**6).select("embedding").toArrow()
        if not len(sample):
            sample = alike.limit(1).select("embedding").toArrow()
        # Few vectors make one list, in which all are compared.
        model = Quantiser.fit(unit_vectors(sample.column("embedding").combine_chunks()), LISTS if count > BLOCK else 1)
        found = _links(alike, model, least)
        links = found if links is None else links.union(found)
    if links is not None:
        links = save(links, "vector-links")
    result = vectors.select(*keep)
    if links is None:
        result = result.withColumn("n_links", F.lit(0).cast("long")).withColumn("component_id", F.col("vec_id"))
    else:
        found = components(links.select("a", "b")).select(F.col("node").alias("vec_id"), "component")
        counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
        result = result.join(counts, "vec_id", "left").join(found, "vec_id", "left").select(
            *keep, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
        )
    return result.withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def _links(usable: DataFrame, model: Quantiser, least: float) -> DataFrame:
    """Per linked vector the number ``n`` of its links, in parts, and edges (a, b) that connect what is linked."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if len(rows):
                cells = nearest(unit_vectors(rows.column("embedding")), model.lists, PROBES).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))], [*rows.schema.names, "cells"])

    kind = dict(usable.dtypes)
    placed = usable.mapInArrow(place, ", ".join(f"{c} {t}" for c, t in kind.items()) + ", cells array<int>")
    dealt = placed.select(*kind, "cells", F.posexplode("cells").alias("turn", "cell"))
    sizes = dealt.groupBy("label", "cell").agg(F.count("*").alias("searches"), F.count_if(F.col("turn") == 0).alias("entries"))

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / BLOCK).cast("int")

    def to_all(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(count) - 1))

    sized = dealt.join(sizes.where("entries > 0"), ["label", "cell"])
    own = F.xxhash64("vec_id")
    searches = sized.select("label", "cell", F.pmod(own, blocks("searches")).alias("low"), to_all("entries").alias("high"), "vec_id", "embedding", "cells", F.lit(False).alias("entry"))
    entries = sized.where("turn = 0").select("label", "cell", to_all("searches").alias("low"), F.pmod(own, blocks("entries")).alias("high"), "vec_id", "embedding", "cells", F.lit(True).alias("entry"))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        entry = rows.column("entry").to_numpy()
        ids, x, cell = rows.column("vec_id").to_numpy(), unit_vectors(rows.column("embedding").combine_chunks()), key[1].as_py()
        cells = rows.column("cells").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        q, e = np.flatnonzero(~entry), np.flatnonzero(entry)
        codes, error = model.encode(x[e], np.full(len(e), cell))
        reach = np.sqrt(2 - 2 * least) + 1e-6
        # What the codes stand for is at most the coding error away from the vector.
        i, j = np.nonzero(model.distances(x[q], cell, codes) <= reach + error)
        exact = np.concatenate([np.einsum("ij,ij->i", x[q[i[a : a + 65536]]], x[e[j[a : a + 65536]]]) for a in range(0, len(i), 65536)] or [np.empty(0)])
        linked = (exact >= least) & (ids[q[i]] != ids[e[j]])
        i, j = i[linked], j[linked]
        nodes, at = np.unique(np.concatenate([ids[q[i]], ids[e[j]]]), return_inverse=True)
        matrix = np.zeros((len(nodes), len(nodes)), bool)
        matrix[at[: len(i)], at[len(i) :]] = matrix[at[len(i) :], at[: len(i)]] = True
        # An entry that looks into the list of the search finds this link itself, and counts it there.
        unseen = np.ones(len(i), bool)
        for probe in cells.T:
            unseen &= probe[e[j]] != cells[q[i], 0]
        n = np.bincount(np.concatenate([at[: len(i)], at[len(i) :][unseen]]), minlength=len(nodes))
        return pa.table({"a": nodes, "b": nodes[local_components(matrix)], "n": n})

    return searches.union(entries).groupBy("label", "cell", "low", "high").applyInArrow(compare, "a long, b long, n long")
