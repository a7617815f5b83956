"""Find every stretch of fixed length that also starts earlier in the corpus.

Items are bytes or words.  Comparing all stretches of a corpus with each other
would ship many times its size, so the search narrows down in steps:

1. Every window of ``length`` items has an anchor, the gram in it with the smallest
   hash.  Neighbouring windows share anchors; a run of windows with one anchor is a
   segment.  Equal windows have equal anchors, so a segment whose anchor occurs
   nowhere else is new.
2. Segments with equal content are copies: all windows of all but the first started
   earlier.
3. What remains are first segments that share an anchor but differ, at the edges of
   copied passages.  The passages of one anchor meet in one task, where a ``Resolver``
   finds the windows they share.

An anchor with many different segments, such as a very common line, would fill one
task.  Blocks of text notice such anchors early, and a count over the corpus finds those
that are spread thinly; their windows are compared one by one with aggregates and joins,
which Spark combines before the shuffle and splits where they are skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propval.llm.flat import (
    BLOCK_BYTES,
    BYTE_VALUES,
    gram_ids,
    list_column,
    pair,
    ranges,
    signed,
    sliding_min,
    spans,
    text_blocks,
    whole_windows,
)
from propval.llm.saved import save

# The order of documents: by id, and by text where ids repeat.
DOCUMENT = ["doc", "twin"]
PLACE = [*DOCUMENT, "start"]
_POSITION_BITS = np.uint64(22)
# An anchor with more different segments than this in one block of text is common.
COMMON = 16
# Windows of common anchors that are compared together.
RUN = 16
# Passages that a task resolves together, at least; an anchor with more different segments in the corpus is common.
RESOLVE_ROWS = 8192

# Gives the items of a block and the bounds of each text's items.
Items = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Gets passages in a row (items, sizes, number of windows in each) and tells which windows occur in an earlier one.
Resolver = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the order of documents; a null id comes first, rows with equal id and text are one document."""
    return docs.withColumns(
        {"doc": F.coalesce("doc_id", F.lit(-(2**63))).cast("long"), "twin": F.hash(F.coalesce("text", F.lit("")))}
    )


def item_ids(items: np.ndarray) -> np.ndarray:
    """64-bit identifiers of items; words are already hashes."""
    return BYTE_VALUES[items] if items.dtype == np.uint8 else items


def segments(items: np.ndarray, bounds: np.ndarray, gram: int, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of a block: start, number of windows, anchor and content."""
    for at in range(0, int(bounds[-1]), BLOCK_BYTES):
        piece = item_ids(items[at : at + BLOCK_BYTES + length - 1])
        local = np.clip(bounds - at, 0, len(piece))
        grams = gram_ids(piece, gram)
        windows = gram_ids(grams, length, have=gram)
        if not len(windows):
            continue
        # The position in the low bits makes the leftmost of equal grams the smallest.
        places = grams >> _POSITION_BITS << _POSITION_BITS | np.arange(len(grams), dtype=np.uint64)
        lowest = sliding_min(places, length - gram + 1)
        chosen = (lowest & np.uint64((1 << int(_POSITION_BITS)) - 1)).astype(np.int64)
        whole = whole_windows(local, length)[: len(chosen)]
        change = np.append(True, (chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1]))
        starts = np.flatnonzero(change)
        counts = np.diff(np.append(starts, len(chosen)))
        starts, counts = starts[whole[starts]], counts[whole[starts]]
        content = pair(pair(windows[starts], windows[starts + counts - 1]), counts.astype(np.uint64))
        yield starts + at, counts, grams[chosen[starts]], content


def _turns(keys: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by the keys given last to first, and the turn of each row among those with its ``keys``."""
    order = np.lexsort((*more, keys))
    group = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else order
    turn = np.empty(len(keys), np.int64)
    turn[order] = np.arange(len(keys)) - np.repeat(group, np.diff(np.append(group, len(keys))))
    return order, turn


def _once(rows: pa.RecordBatch) -> np.ndarray:
    """Whether each row of a block is the first of its document."""
    doc, twin = (rows.column(name).to_numpy().astype(np.uint64) for name in DOCUMENT)
    return _turns(pair(doc, twin))[1] == 0


def open_segments(docs: DataFrame, items: Items, gram: int, length: int, often: int = COMMON) -> DataFrame:
    """Segments that are copies, or may hold windows of others; saved.

    ``kind`` is "copy" where the same content started earlier, "edge" for the first of
    its content whose anchor has other contents too, and "common" for those of anchors with
    more than ``often`` contents in one block, or more than ``RESOLVE_ROWS`` in all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            found, item_bounds = items(data, bounds)
            doc, twin = (rows.column(name).to_numpy() for name in DOCUMENT)
            once = _once(rows)
            for part in segments(found, item_bounds, gram, length):
                row = np.searchsorted(item_bounds, part[0], "right") - 1
                # A repeated row has the same places, so it is no copy of the first.
                new = once[row]
                starts, counts, anchor, content, row = (values[new] for values in (*part, row))
                start = starts - item_bounds[row]
                # Copies within the block need no further look, except the first of each content.
                copy = _turns(content, start, twin[row], doc[row])[1] > 0
                first = np.flatnonzero(~copy)
                turn = np.zeros(len(copy), np.int64)
                turn[first] = _turns(anchor[first])[1]
                common = np.isin(anchor, anchor[turn >= often])
                apart = copy | (turn >= often)
                route = np.where(apart, pair(content, starts.astype(np.uint64)), anchor)
                found_columns = [doc[row], twin[row], start.astype(np.int32), counts.astype(np.int32)]
                found_columns += [signed(anchor), signed(content), signed(route), copy, common]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found_columns)), names)

    names = [*PLACE, "windows", "anchor", "content", "route", "copy", "common"]
    kinds = "doc long, twin int, start int, windows int, anchor long, content long, route long, copy boolean, common boolean"
    place = F.struct(*PLACE)
    same_content = Window.partitionBy("route", "anchor", "content")
    same_anchor = Window.partitionBy("route", "anchor")
    found = (
        docs.select(*DOCUMENT, "text")
        .mapInArrow(run, kinds)
        .repartition("route")
        .withColumn("copy", F.col("copy") | (place != F.min(place).over(same_content)))
        .withColumn("common", F.max("common").over(same_anchor) | (F.count_if(~F.col("copy")).over(same_anchor) > RESOLVE_ROWS))
        .withColumn("several", F.min("content").over(same_anchor) != F.max("content").over(same_anchor))
    )
    kind = F.when(F.col("copy"), "copy").when(F.col("common"), "common").when(F.col("several"), "edge")
    return save(found.select(*PLACE, "windows", "anchor", "content", kind.alias("kind")).where("kind IS NOT NULL"), "segments")


def passages(docs: DataFrame, parts: DataFrame, items: Items, length: int) -> DataFrame:
    """The items of the segments in ``parts``, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            found, item_bounds = items(data, bounds)
            row, part = list_parts(rows.column("parts"))
            once = _once(rows)[row]
            row, part = row[once], {name: values[once] for name, values in part.items()}
            sizes = part["windows"].astype(np.int64) + length - 1
            cut = found[ranges(item_bounds[row] + part["start"], sizes)]
            ends = np.append(0, np.cumsum(sizes)) * cut.itemsize
            place = [rows.column(name).take(pa.array(row)) for name in DOCUMENT]
            cuts = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(cut.tobytes())])
            yield pa.RecordBatch.from_arrays([*place, *(pa.array(part[n]) for n in ("start", "windows", "anchor")), cuts], names)

    names = [*PLACE, "windows", "anchor", "items"]
    # All columns go along, so that Spark shuffles the texts once for every use.
    joined = with_lists(docs, parts, "parts", "inner")
    return joined.mapInArrow(run, "doc long, twin int, start int, windows int, anchor long, items binary")


def _passage_items(rows: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    column = rows.column("items").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(kind).itemsize
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    return data.copy().view(kind), np.diff(ends).astype(np.int64) // size


def resolved_edges(found: DataFrame, resolver: Resolver, kind: type) -> DataFrame:
    """Runs of windows in ``found`` passages that occur in an earlier passage of their anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_anchors(batches):
            # Repeated rows from several blocks bring the same places, which are neighbours here.
            places = np.stack([rows.column(name).to_numpy() for name in PLACE])
            rows = rows.filter(pa.array(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0))))
            items, sizes = _passage_items(rows, kind)
            counts = rows.column("windows").to_numpy().astype(np.int64)
            earlier = resolver(items, sizes, counts)
            first, last = spans(earlier, np.append(0, np.cumsum(counts)))
            row = np.searchsorted(np.cumsum(counts), first, "right")
            place = [rows.column(name).to_numpy()[row] for name in PLACE]
            place[2] = (place[2] + first - (np.cumsum(counts) - counts)[row]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array((last - first).astype(np.int32))], [*PLACE, "windows"])

    ordered = found.repartition("anchor").sortWithinPartitions("anchor", *PLACE)
    return ordered.mapInArrow(run, "doc long, twin int, start int, windows int")


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Collect rows until an anchor ends after ``RESOLVE_ROWS``."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        anchors = held.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if cut >= RESOLVE_ROWS:
            yield held.slice(0, cut).combine_chunks()
            held = held.slice(cut)
    if held is not None and len(held):
        yield held.combine_chunks()


def common_windows(found: DataFrame, kind: type, gram: int, length: int) -> DataFrame:
    """Runs of windows in ``found`` passages that occur in an earlier one, however many passages share an anchor.

    Windows are compared sixteen at a time, in runs counted from the anchor, and one by
    one only in runs that are new.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if not len(rows):
                continue
            items, sizes = _passage_items(rows, kind)
            first = np.cumsum(sizes) - sizes
            counts = rows.column("windows").to_numpy().astype(np.int64)
            anchors = rows.column("anchor").to_numpy()
            ids = item_ids(items)
            owner = np.repeat(np.arange(len(rows)), sizes)[: len(ids) - gram + 1]
            here = np.flatnonzero(signed(gram_ids(ids, gram)) == anchors[owner])
            anchor_at = here[np.searchsorted(owner[here], np.arange(len(rows)))]
            at = ranges(first, counts)
            row = np.repeat(np.arange(len(rows)), counts)
            turn = (at - anchor_at[row]) // RUN
            starts = np.flatnonzero(np.append(True, (turn[1:] != turn[:-1]) | (row[1:] != row[:-1])))
            bounds = np.append(starts, len(at))
            windows = gram_ids(ids, length)[at]
            content = pair(pair(windows[starts], windows[bounds[1:] - 1]), np.diff(bounds).astype(np.uint64))
            place = [rows.column(name).to_numpy()[row[starts]] for name in PLACE]
            place[2] = (place[2] + at[starts] - first[row[starts]]).astype(np.int32)
            columns = [*place, np.diff(bounds).astype(np.int32), anchors[row[starts]], signed(content)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), list_column(signed(windows), bounds)], names)

    names = [*PLACE, "windows", "anchor", "content", "each"]
    # Three plans below read the runs, so they are written once.
    runs = save(
        found.mapInArrow(run, "doc long, twin int, start int, windows int, anchor long, content long, each array<long>"),
        "common-runs",
    )
    first = first_places(runs)
    single = (
        new_places(runs, first)
        .select(*PLACE, "anchor", F.posexplode("each").alias("i", "content"))
        .select(*DOCUMENT, (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("windows"), "anchor", "content")
    )
    return later_places(runs, first).union(later_places(single, first_places(single)))


def first_places(rows: DataFrame) -> DataFrame:
    """For each content the first place and the number of places."""
    return rows.groupBy("anchor", "content").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("places"))


def later_places(rows: DataFrame, first: DataFrame) -> DataFrame:
    """Windows in ``rows`` whose content has an earlier place."""
    again = rows.join(first.where("places > 1"), ["anchor", "content"]).where(F.struct(*PLACE) != F.col("first"))
    return again.select(*PLACE, "windows")


def new_places(rows: DataFrame, first: DataFrame) -> DataFrame:
    """The first of each content in ``rows``."""
    return rows.join(first, ["anchor", "content"]).where(F.struct(*PLACE) == F.col("first"))


def repeated_spans(docs: DataFrame, items: Items, kind: type, gram: int, length: int, resolver: Resolver, often: int = COMMON) -> DataFrame:
    """``keyed`` documents with ``spans``: item ranges covered by windows that started earlier, which may overlap."""
    found = open_segments(docs, items, gram, length, often)
    edges = passages(docs, found.where("kind = 'edge'").drop("kind", "content"), items, length)
    crowd = found.where("kind = 'common'").drop("kind")
    first = first_places(crowd)
    common = passages(docs, new_places(crowd, first).select(*PLACE, "windows", "anchor"), items, length)
    again = found.where("kind = 'copy'").select(*PLACE, "windows").union(later_places(crowd, first))
    again = again.union(resolved_edges(edges, resolver, kind)).union(common_windows(common, kind, gram, length))
    covered_ranges = again.select(*DOCUMENT, "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    return with_lists(docs, covered_ranges, "spans", "left")


def with_lists(docs: DataFrame, rows: DataFrame, name: str, how: str) -> DataFrame:
    """``docs`` joined with a list of the different ``rows`` of each."""
    lists = rows.groupBy(*DOCUMENT).agg(F.collect_set(F.struct(*(c for c in rows.columns if c not in DOCUMENT))).alias(name))
    return docs.join(lists, DOCUMENT, how)


def list_parts(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row numbers and fields of a list-of-structs column, flattened."""
    sizes = np.array(column.value_lengths().fill_null(0), np.int64)
    flat = column.flatten()
    return np.repeat(np.arange(len(column)), sizes), {f.name: flat.field(i).to_numpy() for i, f in enumerate(flat.type)}


def covered(column: pa.Array, item_bounds: np.ndarray) -> np.ndarray:
    """Which items of a block lie in the spans listed for their text."""
    row, spans = list_parts(column)
    change = np.zeros(int(item_bounds[-1]) + 1, np.int32)
    np.add.at(change, item_bounds[row] + spans["start"], 1)
    np.add.at(change, item_bounds[row] + spans["end"], -1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0
