"""Words and word n-grams of many texts at once, as 64-bit hashes.

Words are runs of bytes other than the ASCII white-space characters (space and
0x09 to 0x0D). The functions work on the bytes of a whole Arrow column with
NumPy, so the cost per word is small and Python sees no single word. Two equal
words have equal hashes; two different ones collide with a probability of about
2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# One random 64-bit number per byte value; the second table gives A-Z those of a-z.
_EXACT = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


# Bytes or words hashed at once, so that temporary arrays stay small however long a text is.
BLOCK = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, _U(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSE_POWERS = _powers(_BASE, BLOCK), _powers(_BASE_INVERSE, BLOCK)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse; only a single longer word needs more than BLOCK."""
    return (_POWERS[:n], _INVERSE_POWERS[:n]) if n <= BLOCK else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))


@dataclass
class Words:
    """The words of several texts, in order."""

    hashes: np.ndarray
    starts: np.ndarray  # byte positions in the texts laid end to end
    ends: np.ndarray
    first: np.ndarray  # of each text, the index of its first word; one entry more at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column laid end to end, and where each text starts (one entry more at the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def _word_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where to cut ``data`` into blocks of about BLOCK bytes without cutting a word: after white space or between texts."""
    cuts = [0]
    while cuts[-1] + BLOCK < len(data):
        at = cuts[-1]
        text = int(bounds[np.searchsorted(bounds, at + BLOCK, side="right") - 1])
        spaces = np.flatnonzero(_SPACE[data[at : at + BLOCK]])
        best = max(text, at + int(spaces[-1]) + 1 if len(spaces) else 0)
        while best <= at:
            # A word longer than a block: it ends at the next white space or with its text.
            end = int(bounds[np.searchsorted(bounds, at, side="right")])
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            best = at + int(spaces[0]) + 1 if len(spaces) else end
        cuts.append(best)
    return np.unique([*cuts, len(data)])


def _hash_block(data: np.ndarray, edges: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words of one block; ``edges`` are the places in it where texts begin."""
    inside = ~_SPACE[data]
    edge = np.zeros(data.size + 1, bool)
    edge[[0, *edges, data.size]] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(data.size + 1, np.uint64)
    up, down = powers(data.size)
    np.cumsum(table[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def words(column: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of every text of ``column``; ``fold_case`` lower-cases A-Z."""
    data, bounds = text_bytes(column)
    if not data.size:
        none = np.zeros(0, np.int64)
        return Words(none.view(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    found = []
    cuts = _word_ends(data, bounds)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        edges = bounds[np.searchsorted(bounds, a) : np.searchsorted(bounds, b, side="right")] - a
        hashes, starts, ends = _hash_block(data[a:b], edges, _FOLDED if fold_case else _EXACT)
        found.append((hashes, starts + a, ends + a))
    hashes, starts, ends = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words, runs across texts included."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for start in range(0, len(out), BLOCK - n):
        part = hashes[start : start + BLOCK - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        up, down = powers(len(part))
        np.cumsum(part * up, out=sums[1:])
        found = mix((sums[n:] - sums[:-n]) * down[: len(part) - n + 1])
        out[start : start + len(found)] = found
    return out
