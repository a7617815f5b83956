"""Split texts into the pieces that byte-level BPE encodes on their own, without a regex per text.

The split follows the published pattern of byte-level vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Runs of letters, numbers, other signs and white space are found on the byte
array; a space joins the run after it, and English contractions are cut off.
"""

from __future__ import annotations

from functools import lru_cache
from unicodedata import category

import numpy as np

from propval.llm.flat import ranges

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
# Letters and numbers of Unicode 16 that Python's own tables may lack, as (first, last).
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
    (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
    (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
    (0x1E5F0, 0x1E5F0),
)
NEW_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
)
CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letters, numbers and white space by Unicode category."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    classes = np.fromiter((kinds.get(category(chr(p))[0], OTHER) for p in range(0x110000)), np.uint8, 0x110000)
    classes[[*range(0x09, 0x0E), 0x85]] = SPACE
    for kind, blocks in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in blocks:
            classes[first : last + 1] = kind
    return classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte of UTF-8 text belongs to."""
    table = character_classes()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return kinds
    padded = np.concatenate([data[lead[0] :], np.zeros(3, np.uint8)])
    first, at = data[lead].astype(np.int32), lead - lead[0]
    second, third, fourth = (padded[at + i].astype(np.int32) & 0x3F for i in (1, 2, 3))
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    point = np.where(
        size == 2,
        (first & 0x1F) << 6 | second,
        np.where(size == 3, (first & 0x0F) << 12 | second << 6 | third, (first & 0x07) << 18 | second << 12 | third << 6 | fourth),
    )
    kind = table[point]
    for i in range(4):
        more = size > i
        kinds[lead[more] + i] = kind[more]
    return kinds


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start; each ends where the next starts or the data end.

    ``bounds`` holds the first and last offset of every stretch split on its own.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    kinds = _byte_classes(data)
    fresh = np.zeros(n + 1, bool)
    fresh[1:n] = kinds[1:] != kinds[:-1]
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    cut[0] = fresh[0] = True
    fresh |= cut
    starts = np.flatnonzero(fresh[:n])
    ends = np.append(starts[1:], n)
    white = kinds[starts] == SPACE
    # White space before a sign: its last character stands alone, or joins the sign if it is a space.
    before = white & ~cut[ends]
    last = ends[before] - 1
    wide = (data[last] & 0xC0) == 0x80
    while wide.any():
        last[wide] -= 1
        wide = (data[last] & 0xC0) == 0x80
    fresh[last] = True
    joins = last[data[last] == 0x20]
    fresh[joins + 1] = False
    # An apostrophe alone between pieces, with letters after it, may open a contraction.
    quote = starts[(data[starts] == 0x27) & (ends - starts == 1)]
    quote = quote[fresh[quote] & ~cut[quote + 1]]
    if len(quote):
        letters = np.searchsorted(starts, quote + 1)
        room = ends[np.minimum(letters, len(ends) - 1)] - quote - 1
        tail = np.concatenate([data, np.zeros(2, np.uint8)])
        for letters in CONTRACTIONS:
            hit = room >= len(letters)
            for i, letter in enumerate(letters):
                hit &= tail[quote + 1 + i] == letter
            fresh[quote[hit] + 1] = False
            fresh[quote[hit] + 1 + len(letters)] = True
    return np.flatnonzero(fresh[:n])


def stretches(data: np.ndarray, bounds: np.ndarray, special: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the texts cut around each ``special`` string, and where those strings start."""
    raw, found, at = data.tobytes(), [], 0
    while special and (at := raw.find(special, at)) >= 0:
        text = int(np.searchsorted(bounds, at, "right"))
        if at + len(special) <= bounds[text]:
            found.append(at)
            at += len(special)
        else:
            at += 1
    special_starts = np.array(found, np.int64)
    return np.unique(np.concatenate([bounds, special_starts, special_starts + len(special)])), special_starts


def drop_inner(starts: np.ndarray, special_starts: np.ndarray, length: int) -> np.ndarray:
    """Piece starts without those inside special strings."""
    if not len(special_starts):
        return starts
    inner = ranges(special_starts + 1, np.full(len(special_starts), length - 1))
    return starts[~np.isin(starts, inner)]
