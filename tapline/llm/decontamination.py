"""Benchmark decontamination: find passages within a small edit distance of benchmark items.

Words are the symbols of the distance, so case, spacing and a few changed, missing or added words don't hide a
passage. The steps, all within one pass over the texts:

1. Each edit breaks at most r of an item's n - r + 1 runs of r words, so a passage at k edits still has
   n - r + 1 - r * k of them, at most k places out of line. Windows of the item's size are laid only where that
   many occur; no passage within the distance is lost by it. Runs have ``RUN`` words, and fewer for items so short
   that no longer run is sure to be left.
2. The CGK random walk embeds items and windows: both are read symbol by symbol, and random bits of the symbol
   decide whether to step on. Sequences a few edits apart fall into step again, so most embedded places agree.
3. Several samples of embedded places are hash keys. A window meets an item when one key agrees.
4. The edit distance itself is computed for those pairs, over the window with some words on either side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.batches import slices
from tapline.llm.words import mixed, ngrams, words

RUN = 3
WALKS, SAMPLES, PLACES = 8, 10, 3
ITEMS_AT_ONCE = 20_000
PAIRS_AT_ONCE = 1 << 22  # places where a run of a text meets a run of an item; beyond it, texts and items are halved
FOUND_SCHEMA = "item string, distance int, first_word int, n_words int"


class Items(NamedTuple):
    """Benchmark items ready for search: words, allowed edits, the runs that lead to them, and their keys."""

    run: int  # words of a run
    ids: list[str]
    words: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray  # how many of its runs a passage must have
    filled: np.ndarray  # by a run's last 20 bits, whether there is one
    runs: np.ndarray  # sorted hashes of all runs
    run_item: np.ndarray
    run_place: np.ndarray
    keys: np.ndarray  # sorted embedded keys
    key_item: np.ndarray


def embedded_keys(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``WALKS * SAMPLES`` keys for each row of ``symbols``, whose first ``lengths`` entries count.

    A key that would sample a place after the last symbol is 0, which stands for none.
    """
    n, width = symbols.shape
    padded = np.concatenate([symbols, np.zeros((n, 1), dtype=np.uint64)], axis=1)
    rows, keys = np.arange(n), []
    dice = np.random.default_rng(20)
    for walk in range(WALKS):
        at = np.zeros(n, dtype=np.int64)
        seen = np.empty((3 * width, n), dtype=np.uint64)
        for step in range(3 * width):
            symbol = padded[rows, np.minimum(at, width)]
            seen[step] = symbol
            coin = mixed(symbol ^ np.uint64((walk << 32) + step + 1)) & np.uint64(1)
            at = np.minimum(at + coin.astype(np.int64), lengths)
        # a walk passes one symbol in two steps: places are drawn from the part where words still come
        for sample in range(SAMPLES):
            draws = (np.arange(PLACES) + dice.random(PLACES)) / PLACES  # spread, or all may be the first word
            key = np.full(n, walk * SAMPLES + sample + 1, dtype=np.uint64)
            whole = np.ones(n, dtype=bool)
            for draw in draws:
                # of fewer words than places, the first one stands for all
                step = np.where(lengths < PLACES, 0, draw * 1.8 * lengths).astype(np.int64)
                symbol = seen[step, rows]
                key, whole = mixed(key ^ symbol), whole & (symbol != 0)
            keys.append(np.where(whole, key, np.uint64(0)))
    return np.stack(keys, axis=1)


def _matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), int(lengths.max())), dtype=np.uint64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out, lengths


def prepare(ids: list[str], texts: list[str], max_edit_percent: int) -> list[Items]:
    """The items with a word, indexed; apart for each length of runs that leads to them."""
    found = words(pa.array(texts, pa.string()), fold_case=True)
    symbols = [found.hashes[a:b] for a, b in zip(found.rows[:-1], found.rows[1:])]
    sizes = np.array([len(s) for s in symbols])
    # the longest run of which k edits leave one: (k + 1) * run <= size
    runs = np.minimum(sizes // (sizes * max_edit_percent // 100 + 1), RUN)
    return [_indexed(run, [i for i in range(len(ids)) if runs[i] == run], ids, texts, symbols, max_edit_percent)
            for run in range(1, RUN + 1) if (runs == run).any()]


def _indexed(run: int, keep: list[int], ids: list[str], texts: list[str], symbols: list[np.ndarray],
             max_edit_percent: int) -> Items:
    ids, symbols = [ids[i] for i in keep], [symbols[i] for i in keep]
    sizes = np.array([len(s) for s in symbols])
    edits = sizes * max_edit_percent // 100
    grams, rows = ngrams(words(pa.array([texts[i] for i in keep], pa.string()), fold_case=True), run)
    owner = np.repeat(np.arange(len(sizes)), np.diff(rows))
    starts = np.arange(len(grams)) - rows[owner]
    filled = np.zeros(1 << 20, dtype=bool)
    filled[grams & np.uint64(0xFFFFF)] = True
    order = np.argsort(grams, kind="stable")
    keys = embedded_keys(*_matrix(symbols))
    items = np.repeat(np.arange(len(symbols)), keys.shape[1])
    by_key = np.argsort(keys.ravel(), kind="stable")
    by_key = by_key[keys.ravel()[by_key] != 0]
    return Items(run, ids, symbols, edits, np.diff(rows) - run * edits, filled, grams[order], owner[order], starts[order],
                 keys.ravel()[by_key], items[by_key])


def _pairs(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ``(i, j)`` with ``wanted[i] == sorted_values[j]``."""
    lo, hi = np.searchsorted(sorted_values, wanted), np.searchsorted(sorted_values, wanted, side="right")
    i = np.repeat(np.arange(len(wanted)), hi - lo)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[i]


def best_match(item: np.ndarray, window: np.ndarray) -> tuple[int, int, int]:
    """The least edit distance from ``item`` to a stretch of ``window``, with the stretch's begin and end."""
    width = len(window)
    places = np.arange(width + 1)
    cost, begin = np.zeros(width + 1, dtype=np.int64), places.copy()
    for i, symbol in enumerate(item, 1):
        diagonal, above = cost[:-1] + (window != symbol), cost[1:] + 1
        step = np.concatenate([[i], np.minimum(diagonal, above)])
        source = np.concatenate([[0], np.where(diagonal <= above, begin[:-1], begin[1:])])
        # from the left, each word costs one: the least of step[j] - j so far
        best = np.minimum.accumulate((step - places) * (width + 1) + places)
        at = best % (width + 1)
        cost, begin = step[at] + places - at, source[at]
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end


def _halves(items: Items, own: np.ndarray) -> Iterator[Items]:
    """The index of ``items`` in two: of the first half of the item numbers ``own``, and of the others."""
    middle = own[len(own) // 2]
    for first in (True, False):
        runs, keys = (items.run_item < middle) == first, (items.key_item < middle) == first
        yield items._replace(runs=items.runs[runs], run_item=items.run_item[runs], run_place=items.run_place[runs],
                             keys=items.keys[keys], key_item=items.key_item[keys])


def find_passages(items: Items, texts: pa.Array, most: int = PAIRS_AT_ONCE) -> list[tuple[int, int, int, int, int]]:
    """``(row, item, distance, first word, words)``: the best passage for each item in each text, if near enough.

    Frequent runs in many items meet often: beyond ``most`` meetings, one half is searched after the other.
    """
    found = words(texts, fold_case=True)
    grams, rows = ngrams(found, items.run)
    hits = np.flatnonzero(items.filled[grams & np.uint64(0xFFFFF)])
    meetings = np.searchsorted(items.runs, grams[hits], side="right") - np.searchsorted(items.runs, grams[hits])
    own = np.unique(items.run_item)
    if meetings.sum() > most and len(texts) > 1:
        half = len(texts) // 2
        return find_passages(items, texts[:half], most) + [
            (half + row, *match) for row, *match in find_passages(items, texts[half:], most)]
    if meetings.sum() > most and len(own) > 1:
        return [match for part in _halves(items, own) for match in find_passages(part, texts, most)]
    of_hit, of_run = _pairs(items.runs, grams[hits])
    if not len(of_hit):
        return []
    row, item = np.searchsorted(rows, hits[of_hit], side="right") - 1, items.run_item[of_run]
    first = hits[of_hit] - rows[row] - items.run_place[of_run]
    # runs of one item in one text, by where the item would begin; enough of them must be near each other
    line = (row * len(items.ids) + item) * (1 << 32) + first + (1 << 16)
    order = np.argsort(line)
    near = np.searchsorted(line, line + items.edits[item], side="right", sorter=order) - np.searchsorted(
        line, line - items.edits[item], sorter=order)
    enough = near >= items.least[item]
    if not enough.any():
        return []
    row, item, first = row[enough], item[enough], first[enough]
    sizes = np.array([len(w) for w in items.words])[item]
    counts = np.diff(found.rows)[row]
    first = np.clip(first, 0, np.maximum(counts - sizes, 0))
    windows = np.unique(np.stack([row, first, np.minimum(sizes, counts)]), axis=1)
    place = found.rows[windows[0]] + windows[1]
    width = int(windows[2].max())
    inside = np.arange(width) < windows[2][:, None]
    symbols = np.where(inside, found.hashes[np.minimum(place[:, None] + np.arange(width), len(found.hashes) - 1)],
                       np.uint64(0))
    keys = embedded_keys(symbols, windows[2])
    window, key = _pairs(items.keys, keys.ravel())
    candidates = np.unique(np.stack([windows[0][window // keys.shape[1]], items.key_item[key],
                                     windows[1][window // keys.shape[1]]]), axis=1)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for r, item, start in candidates.T.tolist():
        edits, size = int(items.edits[item]), len(items.words[item])
        begin = max(0, start - edits)
        text = found.hashes[found.rows[r]: found.rows[r + 1]]
        if (r, item) in best and abs(best[r, item][1] - start) <= edits:
            continue
        window = text[begin: start + size + edits]
        if np.isin(items.words[item], window, invert=True).sum() > edits:  # each word that it lacks is an edit
            continue
        distance, a, b = best_match(items.words[item], window)
        if distance <= edits and distance < best.get((r, item), (edits + 1,))[0]:
            best[r, item] = distance, begin + a, b - a
    return [(r, item, *match) for (r, item), match in best.items()]


def _blocks(benchmark: DataFrame, max_edit_percent: int) -> Iterator[list[Items]]:
    """The benchmark in blocks of bounded size; each is searched for in all texts."""
    ids, texts = [], []
    for item, text in benchmark.where("text IS NOT NULL").toLocalIterator():
        ids.append(item)
        texts.append(text)
        if len(ids) == ITEMS_AT_ONCE:
            yield prepare(ids, texts, max_edit_percent)
            ids, texts = [], []
    if ids:
        yield prepare(ids, texts, max_edit_percent)


def _search(block: list[Items]):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, items in ((batch, items) for batch in slices(batches) for items in block):
            found = find_passages(items, batch.column(1))
            row, item, *rest = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array([items.ids[i] for i in item], pa.string()),
                 *[pa.array(x, pa.int32()) for x in rest]], ["id", "item", "distance", "first_word", "n_words"])
    return work


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_edit_percent: int = 20, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage.

    Columns: the document's and the item's id, the edit distance in words (at most ``max_edit_percent`` of the item's
    words), and the passage's first word and length. A-Z count as a-z. Null and wordless texts and items match
    nothing. Repeated rows match alike.
    Items are searched for ``ITEMS_AT_ONCE`` at a time, each lot in all texts.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {FOUND_SCHEMA}"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark.select(F.col(item_column).cast("string"), F.col(item_text).alias("text")),
                         max_edit_percent):
        if block:
            found = found.unionByName(texts.mapInArrow(_search(block), schema))
    item_type = benchmark.schema[item_column].dataType
    return found.withColumn("item", F.col("item").cast(item_type)).withColumnsRenamed(
        {"id": id_column, "item": item_column if item_column != id_column else f"{item_column}_found"})


def without_passages(docs: DataFrame, benchmark: DataFrame, max_edit_percent: int = 20, text_column: str = "text",
                     item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of the benchmark, with all their columns."""
    place = docs.columns.index(text_column)

    def clean(block: list[Items]):
        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text=place):
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[match[0] for items in block for match in find_passages(items, batch.column(place))]] = False
                yield batch.filter(pa.array(keep))
        return work

    for block in _blocks(benchmark.select(F.lit("").alias("item"), F.col(item_text).alias("text")), max_edit_percent):
        if block:
            docs = docs.mapInArrow(clean(block), docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with up to a fifth of its words edited."""
    return benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
