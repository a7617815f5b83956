"""Token counts that follow edits without encoding a document again.

A document is kept as a tree over runs of its pieces: each leaf knows its bytes and
tokens, each inner node the sum below it.  An edit encodes the touched leaves and their
neighbours again and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval.llm.bpe import PieceIds, task_vocabulary
from propval.llm.flat import map_texts

LEAF_PIECES = 32
# Unchanged bytes on each side of an edit that are read with it, more than any special token has.
CONTEXT = 32


class TokenTree:
    """Byte and token sums over the leaves of one document."""

    def __init__(self, text: bytes, pieces: PieceIds) -> None:
        self.pieces, self.encoded = pieces, 0
        self._build(*self._leaves(text))

    def _leaves(self, text: bytes) -> tuple[list[bytes], list[int]]:
        """Runs of whole pieces and their token counts."""
        data = np.frombuffer(text, np.uint8)
        starts, entries = self.pieces.pieces(data, np.array([0, len(data)]))
        cuts = np.arange(0, len(starts), LEAF_PIECES)
        tokens = np.add.reduceat(self.pieces.sizes[entries], cuts).tolist() if len(cuts) else []
        at = [*starts[cuts].tolist(), len(data)]
        self.encoded += len(data)
        return [text[a:b] for a, b in zip(at[:-1], at[1:], strict=True)], tokens

    def _build(self, leaves: list[bytes], tokens: list[int]) -> None:
        self.leaves = leaves
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + len(leaves)] = np.array([[len(x), n] for x, n in zip(leaves, tokens, strict=True)]).reshape(-1, 2)
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf_at(self, byte: int) -> tuple[int, int]:
        """The leaf that holds a byte, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if byte >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def _set(self, leaf: int, text: bytes, tokens: int) -> None:
        change = np.array([len(text), tokens]) - self.sums[self.width + leaf]
        self.leaves[leaf] = text
        node = self.width + leaf
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``."""
        if not self.leaves:
            self._build(*self._leaves(new))
            return
        (first, at), (last, _) = self._leaf_at(start), self._leaf_at(max(start, end - 1))
        middle = b"".join(self.leaves[first : last + 1])
        # An edit can join pieces on either side, or break them, up to CONTEXT bytes or a run of
        # white space before it.  Further pieces are as before where old and new ones start at
        # the same byte, which is looked for at the bounds of leaves.
        near, first = self._leaves_before(first, CONTEXT)
        text = near + middle[: start - at] + new + middle[end - at :]
        stop = last + 1
        while True:
            lead, before = self._leaves_before(first, CONTEXT)
            follow, after = self._leaves_after(stop, CONTEXT)
            data = np.frombuffer(lead + text + follow, np.uint8)
            starts, entries = self.pieces.pieces(data, np.array([0, len(data)]))
            self.encoded += len(data)
            left, right = not lead or len(lead) in starts, not follow or len(lead) + len(text) in starts
            if left and right:
                break
            if not left:
                text, first = lead + text, before
            if not right:
                text, stop = text + follow, after
        inside = (starts >= len(lead)) & (starts < len(lead) + len(text))
        self._set(first, text, int(self.pieces.sizes[entries[inside]].sum()))
        for leaf in range(first + 1, stop):
            self._set(leaf, b"", 0)

    def _leaves_before(self, leaf: int, least: int) -> tuple[bytes, int]:
        """At least so many bytes of whole leaves before one, if there are, and the first of them."""
        text = b""
        while leaf > 0 and len(text) < least:
            leaf -= 1
            text = self.leaves[leaf] + text
        return text, leaf

    def _leaves_after(self, leaf: int, least: int) -> tuple[bytes, int]:
        """At least so many bytes of whole leaves from one on, if there are, and the next leaf."""
        text = b""
        while leaf < len(self.leaves) and len(text) < least:
            text += self.leaves[leaf]
            leaf += 1
        return text, leaf


def count_after_edits(docs: DataFrame, definition: str, edits: str = "edits", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with token counts before and after the ``edits`` of each text.

    ``edits`` is an array of (start, end, new) in characters, in ascending order without
    overlaps.  Adds ``n_tokens``, ``n_tokens_after`` and ``n_encoded``, the bytes encoded for
    the edits.  A null text is empty; null edits are none.
    """

    def columns(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        _, pieces = task_vocabulary(definition)
        _, at = pieces.encode(data, bounds)
        before = np.diff(at)
        after, encoded = before.copy(), np.zeros(len(before), np.int64)
        changes = rows.column(edits)
        for i in np.flatnonzero(changes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist():
            raw = data[bounds[i] : bounds[i + 1]].tobytes()
            text, tree = raw.decode(), TokenTree(raw, pieces)
            built = tree.encoded
            for edit in reversed(changes[i].as_py()):
                start = len(text[: edit["start"]].encode())
                tree.replace(start, start + len(text[edit["start"] : edit["end"]].encode()), edit["new"].encode())
            after[i], encoded[i] = tree.tokens, tree.encoded - built
        return [before, after, encoded]

    return map_texts(docs, columns, "n_tokens long, n_tokens_after long, n_encoded long", keep=keep, reads=[edits])


def masking_edits(text: str, patterns: Sequence[tuple[str, str]]) -> Column:
    """Edits that put a mask in place of every match, for (pattern, mask) pairs tried in this order at each place."""
    every = "|".join(f"(?:{pattern})" for pattern, _ in patterns)
    rest = F.split(F.col(text), every, -1)
    found = F.regexp_extract_all(text, F.lit(f"({every})"), 1)

    def mask(match: Column) -> Column:
        return F.coalesce(*(F.when(match.rlike(f"^(?:{p})$"), F.lit(m)) for p, m in patterns), F.lit(""))

    done = F.aggregate(
        F.arrays_zip(rest.alias("r"), found.alias("f")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,new:string>>").alias("edits")),
        lambda done, part: F.struct(
            (done["at"] + F.length(part["r"]) + F.coalesce(F.length(part["f"]), F.lit(0))).alias("at"),
            F.when(part["f"].isNull(), done["edits"])
            .otherwise(
                F.array_append(
                    done["edits"],
                    F.struct(
                        (done["at"] + F.length(part["r"])).alias("start"),
                        (done["at"] + F.length(part["r"]) + F.length(part["f"])).alias("end"),
                        mask(part["f"]).alias("new"),
                    ),
                )
            )
            .alias("edits"),
        ),
    )
    return done["edits"]
