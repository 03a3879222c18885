"""Quality rules: word, symbol and line counts, and limits on text that repeats itself.

Repetition is measured on the suffix array of a text's words. Neighbouring suffixes share their longest common
prefix; the longer of the two around a suffix is the longest repeat that begins there. The spans of all repeats of
four words or more are united, and a text is rejected when they cover too much of it or one is too long. So a text that
stammers, each word a few times over, goes too, though none of its five-word windows occurs twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.batches import slices, sums
from tapline.llm.words import Words, mixed, ngrams, text_buffer, text_lines, words

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_REPEAT = 4  # words of the shortest repeat that counts as covering
MAX_COVERED_PERCENT = 25
MEASURED_BYTES = 1 << 20  # of text at once: the suffix sort takes many times its size

COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(values: np.ndarray, rows: np.ndarray, first_too: bool) -> np.ndarray:
    """Which values occur earlier in their row too; with ``first_too``, which occur more than once in it."""
    own = values ^ mixed(np.repeat(np.arange(1, len(rows), dtype=np.uint64), np.diff(rows)))
    order = np.argsort(own, kind="stable")
    same = np.zeros(len(own), dtype=bool)
    equal = own[order][1:] == own[order][:-1]
    same[order[1:]] = equal
    if first_too:
        same[order[:-1]] |= equal
    return same


def _covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    depth = np.zeros(size + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return np.cumsum(depth[:-1]) > 0


def longest_repeats(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest run from there that its row holds elsewhere too.

    The suffix array comes from prefix doubling: ranks of runs of 1, 2, 4, ... symbols. The same ranks give the
    common prefix of neighbours, from the longest runs down.
    """
    size, n_rows = len(symbols), len(rows) - 1
    if not size:
        return np.zeros(0, dtype=np.int64)
    row = np.repeat(np.arange(n_rows), np.diff(rows))
    place = np.arange(size) + row  # one end mark after each row, unlike all others
    text = np.zeros(size + n_rows, dtype=np.int64)
    _, known = np.unique(symbols ^ mixed(row.astype(np.uint64) + np.uint64(1)), return_inverse=True)
    text[place] = known + n_rows
    text[rows[1:] + np.arange(n_rows)] = np.arange(n_rows)
    ranks, run = [text], 1
    while True:
        rank = ranks[-1]
        after = np.zeros_like(rank)
        after[:-run or None] = rank[run:] + 1
        _, rank = np.unique(rank * (len(rank) + n_rows + 2) + after, return_inverse=True)
        if rank.max() == len(rank) - 1:
            break
        ranks.append(rank)
        run *= 2
        if run >= len(text):
            break
    order = np.argsort(rank, kind="stable")
    one, two = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(one), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((one < len(text)) & (two < len(text)))
        equal = inside[ranks[level][one[inside]] == ranks[level][two[inside]]]
        for side in (one, two, common):
            side[equal] += 1 << level
    longest = np.zeros(len(text) + 1, dtype=np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest[place]


def _repetition(found: Words, again: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words covered by repeats and the longest repeat of each row; only those that repeat ``MIN_REPEAT`` words need a look."""
    counts = np.diff(found.rows)
    covered, longest = np.zeros(len(counts), dtype=np.int64), np.zeros(len(counts), dtype=np.int64)
    chosen = np.flatnonzero(again)
    if len(chosen):
        keep = np.repeat(again, counts)
        rows = np.concatenate([[0], np.cumsum(counts[chosen])])
        lengths = longest_repeats(found.hashes[keep], rows)
        long = np.flatnonzero(lengths >= MIN_REPEAT)
        covered[chosen] = _per_row(_covered(long, lengths[long], len(lengths)), rows)
        longest[chosen] = np.maximum.reduceat(lengths, rows[:-1])
    return covered, longest


def _measure(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = text_buffer(texts)
    found = words(texts)
    counts = np.diff(found.rows)
    begins = (data & 0xC0) != 0x80
    in_words = begins & ~np.isin(data, np.frombuffer(b"\t\n\x0b\x0c\r ", dtype=np.uint8))
    lines = text_lines(texts, found)
    windows, window_rows = ngrams(found, WINDOW)
    twice = _repeated(windows, window_rows, first_too=True)
    # a window's place among the words: its place in the row, after the row's first word
    place = np.arange(len(windows)) - np.repeat(window_rows[:-1] - found.rows[:-1], np.diff(window_rows))
    repeat_words = _per_row(_covered(place[twice], np.full(int(twice.sum()), WINDOW), len(found.hashes)), found.rows)
    runs, run_rows = ngrams(found, MIN_REPEAT)
    return [counts, _per_row(in_words, offsets), _per_row(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)), offsets),
            sums(_repeated(lines.hashes, lines.rows, first_too=False), lines.rows), repeat_words,
            *_repetition(found, sums(_repeated(runs, run_rows, first_too=False), run_rows) > 0)]


def measured_slices(batches: Iterable[pa.RecordBatch], text: int = 1) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The rows of all batches in slices, each with the columns of ``_measure`` for its texts."""
    for batch in slices(batches, text=text, most=MEASURED_BYTES):
        yield batch, _measure(batch.column(text))


def _verdicts(measured: list[np.ndarray], max_covered_percent: int, max_repeat: int) -> tuple[np.ndarray, np.ndarray]:
    """``base_failed`` and ``kept`` for the columns of ``_measure``."""
    n_words, repeat_words, covered, longest = (measured[COLUMNS.index(c)] for c in (
        "n_words", "n_repeat_words", "covered_words", "longest_repeat"))
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_PERCENT * n_words)
    return failed, ~failed & (100 * covered <= max_covered_percent * n_words) & (longest <= max_repeat)


def measure_quality(docs: DataFrame, max_covered_percent: int = MAX_COVERED_PERCENT, max_repeat: int = 50, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, the counts, ``base_failed`` and ``kept``.

    Words are runs of other than ASCII white space. ``word_chars``: code points in words. ``n_symbols``: characters
    of ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``: words in
    5-word windows that the text holds twice or more. ``covered_words`` and ``longest_repeat`` come from the suffix
    array and count repeats of ``MIN_REPEAT`` words or more. ``base_failed``: fewer than 10 words, or over 20 % of them in repeated windows. ``kept``: not so, and
    repeats cover at most ``max_covered_percent`` of the words, the longest at most ``max_repeat`` words. A null or
    empty text has no words and isn't kept. Words, lines and windows are compared by 64-bit hash.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in measured_slices(batches):
            own += _verdicts(own, max_covered_percent, max_repeat)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, own)], ["id", *COLUMNS, "base_failed", "kept"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(work, f"id {id_type}, " + ", ".join(f"{c} long" for c in COLUMNS) + ", base_failed boolean, kept boolean")
            .withColumnRenamed("id", id_column))


def drop_low_quality(docs: DataFrame, max_covered_percent: int = MAX_COVERED_PERCENT, max_repeat: int = 50,
                     text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`measure_quality` keeps, with all their columns, in one pass without a shuffle."""
    place = docs.columns.index(text_column)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in measured_slices(batches, place):
            yield batch.filter(pa.array(_verdicts(own, max_covered_percent, max_repeat)[1]))

    return docs.mapInArrow(work, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return measure_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
