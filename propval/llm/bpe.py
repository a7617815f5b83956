"""Byte-level BPE: whole texts to token ids and back, in vectorised merge rounds.

Every distinct piece of a text (a word with its space, a number, a run of signs)
is merged once per task and then looked up.  New pieces are merged together: their
symbols lie in one flat array, each round finds the lowest-ranked neighbouring
pair of every piece by binary search over the sorted pair keys, and joins it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propval.llm.flat import list_column, map_texts, ranges, span_hashes
from propval.llm.pretokens import drop_inner, piece_starts, stretches

NO_RANK = np.iinfo(np.int64).max
CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 22


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    """The definition as text, which jobs send to their tasks; only the driver opens the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Merge ranks and token bytes of a byte-level BPE definition."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        of_letter = {letter: b for b, letter in enumerate(letters)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.byte_ids = np.array([ids[letter] for letter in letters], np.int64)
        special = [(t["content"], t["id"]) for t in spec.get("added_tokens", [])]
        if len(special) > 1:
            raise ValueError("only one added token is supported")
        self.special, self.special_id = (special[0][0].encode(), special[0][1]) if special else (b"", -1)
        tokens = {i: bytes(of_letter[c] for c in token) for token, i in ids.items() if i != self.special_id}
        tokens[self.special_id] = self.special
        size = max(tokens) + 1
        self.token_bytes = [tokens.get(i, b"") for i in range(size)]
        self.token_sizes = np.array([len(t) for t in self.token_bytes], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.digits = [b"%d," % i for i in range(size)]
        self.token_data = np.frombuffer(b"".join(self.token_bytes), np.uint8)

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces ``data[starts:ends]``, and how many each has."""
        sizes = ends - starts
        symbols = self.byte_ids[data[ranges(starts, sizes)]]
        piece = np.repeat(np.arange(len(starts)), sizes)
        rank = self._ranks(symbols, piece, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            counts = np.diff(np.append(first, len(piece)))
            lowest = np.minimum.reduceat(rank, first)
            open_ = np.repeat(lowest != NO_RANK, counts)
            if not open_.all():
                done.append((piece[~open_], symbols[~open_]))
            joins = np.flatnonzero((rank == np.repeat(lowest, counts)) & open_)
            # In a run such as "aaaa" every other pair is joined, from the left.
            run = np.flatnonzero(np.append(True, np.diff(joins) != 1)) if len(joins) else joins
            in_run = np.arange(len(joins)) - np.repeat(run, np.diff(np.append(run, len(joins))))
            joins = joins[in_run % 2 == 0]
            symbols[joins] = self.merged[rank[joins]]
            open_[joins + 1] = False
            moved = (np.cumsum(open_) - 1)[joins]
            symbols, piece, rank = symbols[open_], piece[open_], rank[open_]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            rank[changed] = self._ranks(symbols, piece, changed)
        owner = np.concatenate([p for p, _ in done]) if done else np.empty(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.empty(0, np.int64)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(starts))

    def _ranks(self, symbols: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the pair that starts at each position, if it is one of the vocabulary."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[found] == key) & (piece[at] == piece[after]) & (at != after)
        return np.where(known, self.ranks[found], NO_RANK)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each token's bytes start (and the last end)."""
        sizes = self.token_sizes[ids]
        return self.token_data[ranges(self.token_starts[ids], sizes)], np.append(0, np.cumsum(sizes))


class PieceIds:
    """Token ids of texts, with a bounded memory of pieces met before.

    ``merge`` turns pieces, given as data, starts and ends, into their ids and counts.
    A piece has one slot by its hash; another piece in the slot replaces it, and is
    merged anew when it comes again.
    """

    def __init__(self, merge: Callable, special: bytes, special_id: int) -> None:
        self.merge, self.special, self.special_id = merge, special, special_id
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(CACHE_SLOTS, np.uint64)
        self.entries = np.zeros(CACHE_SLOTS, np.int32)
        self.ids = np.empty(0, np.int32)
        self.starts = self.sizes = np.empty(0, np.int64)

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of a block start, and the entry that holds the ids of each."""
        if len(self.ids) > CACHE_IDS:
            self.clear()
        cuts, special_at = stretches(data, bounds, self.special)
        starts = drop_inner(piece_starts(data, cuts), special_at, len(self.special))
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes = span_hashes(data, starts, ends)
        slots = (hashes >> np.uint64(43)).astype(np.int64)
        entries = self.entries[slots]
        missing = np.flatnonzero((self.hashes[slots] != hashes) | (hashes == 0))
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            ids, sizes = self.merge(data, starts[at], ends[at])
            entry = len(self.sizes) + np.arange(len(new))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, ids.astype(np.int32))
            self.hashes[slots[at]], self.entries[slots[at]] = new, entry
            entries[missing] = entry[inverse]
        if len(special_at):
            entries[np.searchsorted(starts, special_at)] = len(self.sizes)
            self.starts, self.sizes = np.append(self.starts, len(self.ids)), np.append(self.sizes, 1)
            self.ids = np.append(self.ids, np.int32(self.special_id))
        return starts, entries

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text's ids."""
        starts, entries = self.pieces(data, bounds)
        sizes = self.sizes[entries]
        before = np.append(0, np.cumsum(sizes))
        return self.ids[ranges(self.starts[entries], sizes)], before[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def task_vocabulary(definition: str) -> tuple[Vocabulary, PieceIds]:
    """One vocabulary for all tasks of a Python worker."""
    vocabulary = Vocabulary(definition)
    return vocabulary, PieceIds(vocabulary.merge, vocabulary.special, vocabulary.special_id)


def encode_texts(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` as an array column; a null text has no tokens.

    An added token's string in a text becomes that token.  A column already named
    ``ids`` is replaced.
    """

    def columns(_: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        _, pieces = task_vocabulary(definition)
        return [list_column(*pieces.encode(data, bounds))]

    return map_texts(docs, columns, f"`{ids}` array<int>", text=text)


def decode_ids(docs: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``ids`` stand for; bytes that are no UTF-8 become U+FFFD, a null stays null."""
    docs = docs.drop(text)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields) + f", `{text}` string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = task_vocabulary(definition)
        for rows in batches:
            texts: list[str | None] = []
            for row in rows.column(ids):
                if not row.is_valid:
                    texts.append(None)
                    continue
                data, _ = vocabulary.decode(row.values.to_numpy(zero_copy_only=False).astype(np.int64))
                texts.append(data.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, text])

    return docs.mapInArrow(run, schema)
