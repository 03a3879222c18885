"""Words, lines and n-grams of Arrow text columns as 64-bit hashes.

Whole batches are hashed with numpy over the column's UTF-8 buffer, so that no
Python object is made for a word. A word is a run of bytes other than the six
ASCII white-space characters. Equal words have equal hashes; different ones
share a hash with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACES = np.array([9, 10, 11, 12, 13, 32], dtype=np.uint8)
_BLOCK = 1 << 21
_FACTOR = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_values(fold_case: bool) -> np.ndarray:
    table = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR)) | np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    return table


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
for _table in _VALUES.values():
    _table[_SPACES] = 0
_LINE_VALUES = _byte_values(False)
_LINE_VALUES[10] = 0
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[_SPACES] = True
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(n, _BLOCK + (1 << 16))
        _tables["up"], _tables["down"] = _powers(_FACTOR, size), _powers(_INVERSE, size)
    return _tables["up"], _tables["down"]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offsets where rows begin (one more at the end); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """The words of a batch in order: hash and byte span of each, and where each row's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # rows[i]:rows[i + 1] are the words of row i

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def _segment_hashes(data: np.ndarray, starts: np.ndarray, end: int, values: np.ndarray) -> np.ndarray:
    """A hash for each stretch from one start to the next; bytes of value 0 don't count."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _BLOCK, side="right")) - 1)
        begin, stop = starts[first], (starts[last] if last < len(starts) else end)
        up, down = _power_tables(stop - begin)
        own = starts[first:last] - begin
        out[first:last] = np.add.reduceat(values[data[begin:stop]] * up[: stop - begin], own) * down[own]
        first = last
    return mixed(out)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run ``hashes[starts[i]:ends[i]]``; runs of equal hashes in equal order have the same one."""
    up, down = _power_tables(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    return mixed((total[ends] - total[starts]) * down[starts])


def words(texts: pa.Array, fold_case: bool = False) -> Words:
    """The words of every row; ``fold_case`` treats A-Z as a-z."""
    data, offsets = text_buffer(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = inside[cuts]
    ends = inside
    ends[:-1] &= ~inside[1:] | begins[1:]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), starts, stops, np.zeros(len(offsets), dtype=np.int64))
    hashes = _segment_hashes(data, starts, int(stops[-1]), _VALUES[fold_case])
    return Words(hashes, starts, stops, np.searchsorted(starts, offsets))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and where each row's runs begin.

    A row with fewer words gives one hash, of its whole sequence; a row
    without words gives none.
    """
    hashes, rows = found.hashes, found.rows
    counts = np.diff(rows)
    factors = _powers(0xD6E8FEB86659FD93, n + 1)
    total = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(min(n, len(hashes))):
        total[: len(hashes) - k] += hashes[k:] * factors[k]
    keep = np.ones(len(hashes), dtype=bool)
    for k in range(1, n):
        tail = (rows[1:] - k)[counts >= k]
        keep[tail] = False
    short = np.flatnonzero((counts > 0) & (counts < n))
    for i in short:
        own = hashes[rows[i]: rows[i + 1]]
        total[rows[i]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        keep[rows[i]] = True
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(sizes)])


class Lines(NamedTuple):
    """The lines with a word of a batch: hash of each one's bytes, its number in the text, and its word count."""

    hashes: np.ndarray
    numbers: np.ndarray
    n_words: np.ndarray
    rows: np.ndarray  # rows[i]:rows[i + 1] are the lines of row i


def text_lines(texts: pa.Array, found: Words) -> Lines:
    """The lines of every row, split at ``\\n``, that hold at least one of its words ``found``."""
    data, offsets = text_buffer(texts)
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Lines(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    first = np.searchsorted(found.starts, np.append(starts, len(data)))
    n_words = np.diff(first)
    full = n_words > 0
    numbers = np.arange(len(starts)) - np.searchsorted(starts, offsets[:-1])[np.searchsorted(offsets, starts, side="right") - 1]
    hashes = _segment_hashes(data, starts, len(data), _LINE_VALUES)
    return Lines(hashes[full], numbers[full], n_words[full], np.searchsorted(starts[full], offsets))
