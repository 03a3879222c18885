"""Line dedup: lines that an earlier document holds in the same order are deleted from the later one.

Two documents overlap where they share a run of lines long enough to be rare by nature: from each line, the shortest
run forward and the shortest run backward that has enough words. A long line is such a run by itself, short lines are
one together with their neighbours. So the runs cover every shared block with enough words up to its first and last
line, whatever its lines are like. A run points to the first document that holds it, so a run in a million documents
makes a million pointers, not all pairs.

Two such runs in a row are in the same order wherever an earlier document holds them in a row. They are deleted from
the later one first, and each two have a first holder of their own. With what is left, the later document is aligned
with each earlier one it points to, as patience diff does it: lines that occur once are the anchors, and their longest
increasing sequence is kept. Aligned runs are deleted too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.batches import list_column, slices
from tapline.llm.words import Lines, mixed, run_hashes, text_lines, words

RUN_SCHEMA = "run long, number int, reach int, double boolean"


def _rare_runs(lines: Lines, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Start, end and own line of the shortest runs of ``min_words`` words forward and backward from each line.

    A text with fewer words is one run as a whole. After the single runs, whose number comes last, follow the double
    ones: each run with the next one in its direction.
    """
    own = np.arange(len(lines.hashes))
    row = np.repeat(np.arange(len(lines.rows) - 1), np.diff(lines.rows))
    begin, stop = lines.rows[row], lines.rows[row + 1]
    total = np.concatenate([[0], np.cumsum(lines.n_words)])
    forward = np.searchsorted(total, total[:-1] + min_words)
    forward = np.where((own == begin) & (total[stop] - total[begin] < min_words), stop, forward)
    backward = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    ends = np.append(forward, [len(own) + 1] * 2)
    parts = []
    for forth, back in ((forward, backward), (ends[forward], np.append(-1, backward)[np.maximum(backward, 0)])):
        ahead = np.flatnonzero(forth <= stop)
        # a run that is the shortest both ways counts once
        behind = np.flatnonzero((back >= begin) & (forth[np.maximum(back, 0)] != own + 1))
        parts.append((np.concatenate([ahead, back[behind]]), np.concatenate([forth[ahead], behind + 1]),
                      np.concatenate([ahead, behind])))
    start, end, line = map(np.concatenate, zip(*parts))
    return start, end, line, len(parts[0][0])


def _occurrences(keys: np.ndarray, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each one in its row, in the order of ``places``."""
    order = np.lexsort((places, keys, rows))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(rows[order]) != 0)
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.arange(len(keys)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return out


def _runs(min_words: int):
    """The rare runs of every text: hash, number of the own line, how far it reaches after or before that, if double.

    A single run that occurs again in its text has a second hash with its count, so that the k-th finds the k-th elsewhere.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = text_lines(batch.column(1), words(batch.column(1)))
            if not len(lines.hashes):
                continue
            start, end, own, singles = _rare_runs(lines, min_words)
            row = np.searchsorted(lines.rows, own, side="right") - 1
            reach = lines.numbers[start] + lines.numbers[end - 1] - 2 * lines.numbers[own]
            keys = run_hashes(lines.hashes, start, end)
            times = _occurrences(keys[:singles], row[:singles], own[:singles])
            again = np.flatnonzero(times)
            each = np.concatenate([np.arange(len(keys)), again])
            keys = np.concatenate([keys, mixed(keys[again] + times[again].astype(np.uint64))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[each])), pa.array(keys.view(np.int64)),
                 pa.array(lines.numbers[own[each]].astype(np.int32)), pa.array(reach[each].astype(np.int32)),
                 pa.array(each >= singles)],
                ["id", "run", "number", "reach", "double"])
    return work


def aligned_lines(shared: Iterable[tuple]) -> list[int]:
    """Numbers of the later document's lines in runs aligned with earlier ones.

    ``shared`` has ``(earlier document, line's number there, number here, how many lines after it are alike too)``;
    the last is negative for lines before it.
    """
    by_document: dict = {}
    for earlier, there, here, reach in shared:
        by_document.setdefault(earlier, {}).setdefault((here, there), []).append(reach)
    gone: set[int] = set()
    for reaches in by_document.values():
        times = Counter(there for _, there in reaches)
        pairs = sorted(reaches, key=lambda p: (p[0], -p[1]))
        unique = [p for p in pairs if times[p[1]] == 1]
        tails: list[int] = []
        ends: list[int] = []
        back = [-1] * len(unique)
        for i, (_, there) in enumerate(unique):
            k = bisect_left(tails, there)
            back[i] = ends[k - 1] if k else -1
            tails[k:k + 1], ends[k:k + 1] = [there], [i]
        chain, i = [], ends[-1] if ends else -1
        while i >= 0:
            chain.append(unique[i])
            i = back[i]
        chain.reverse()
        kept = list(chain)
        # a repeated line joins where one of its places in the earlier document doesn't cross the anchors
        own: dict[int, list[int]] = {}
        for here, there in pairs:
            own.setdefault(here, []).append(there)
        places: dict[int, set[int]] = {}
        for found in own.values():
            places.setdefault(min(found), set()).update(found)
        ordered = {there: sorted(found) for there, found in places.items()}
        for here, there in (p for p in pairs if times[p[1]] > 1):
            k = bisect_left(chain, (here,))
            able = ordered[min(own[here])]
            at = bisect_left(able, chain[k - 1][1]) if k else 0
            if at < len(able) and (k == len(chain) or able[at] <= chain[k][1]):
                chain.insert(k, (here, able[at]))
                kept.append((here, there))
        for pair in kept:
            for reach in reaches[pair]:
                gone.update(range(pair[0] + min(reach, 0), pair[0] + max(reach, 0) + 1))
    return sorted(gone)


def _alignments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
        earlier, *columns = batch.column(1).flatten().flatten()
        there, here, reach, double = (x.to_numpy(zero_copy_only=False) for x in columns)
        first, last = here + np.minimum(reach, 0), here + np.maximum(reach, 0)
        sizes = np.zeros(batch.num_rows, dtype=np.int64)
        np.maximum.at(sizes, row, last + 1)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        base = offsets[row]
        n = int(offsets[-1]) + 1
        opened = np.bincount((base + first)[double], minlength=n) - np.bincount((base + last + 1)[double], minlength=n)
        gone = np.cumsum(opened)[:-1] > 0
        left = np.flatnonzero(~double & ~gone[base + here])
        left = left[np.argsort(row[left], kind="stable")]
        pairs = list(zip(earlier.take(pa.array(left)).to_pylist(), there[left].tolist(), here[left].tolist(), reach[left].tolist()))
        cuts = np.flatnonzero(np.diff(row[left], prepend=-1))
        for begin, end in zip(cuts, np.append(cuts[1:], len(left))):
            gone[offsets[row[left[begin]]] + np.array(aligned_lines(pairs[begin:end]), dtype=np.int64)] = True
        yield pa.RecordBatch.from_arrays([batch.column(0), list_column(gone, offsets)], ["id", "gone"])


def repeated_lines(docs: DataFrame, min_words: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, gone)`` for documents with lines to delete; ``gone[i]`` tells whether line i goes, false past its end."""
    runs = (docs.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_runs(min_words), f"id {docs.schema[id_column].dataType.simpleString()}, {RUN_SCHEMA}"))
    first = (runs.groupBy("run").agg(F.min(F.struct("id", "number")).alias("first"), F.max("id").alias("last"))
             .where("first.id < last").drop("last"))
    shared = runs.join(first, "run").where("id > first.id").select(
        "id", F.struct(F.col("first.id").alias("earlier"), F.col("first.number").alias("there"), "number", "reach", "double")
        .alias("pair"))
    id_type = shared.schema["id"].dataType.simpleString()
    return (shared.groupBy("id").agg(F.collect_list("pair").alias("pairs"))
            .mapInArrow(_alignments, f"id {id_type}, gone array<boolean>"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 8, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` with its columns, and ``text`` without the lines that an earlier document (by id) holds.

    Two more columns: ``lines_deleted`` and ``emptied``, true where no word is left of a text that had some. Lines
    of fewer than ``min_words`` words go only with neighbours that make up so many together, or where the whole text
    has fewer and equals an earlier one. The first document with a line keeps it, and so do repeats within one text. Null and empty texts and rows without an id stay as they are; rows with the same
    id count as one document.
    """
    gone = repeated_lines(docs, min_words, id_column, text_column).select(F.col("id").alias("__id"), F.col("gone").alias("__gone"))
    text = F.col(text_column)
    left = F.expr(f"array_join(filter(split(`{text_column}`, '\\n', -1), (x, i) -> NOT coalesce(get(__gone, i), false)), '\\n')")
    joined = docs.join(gone, F.col(id_column) == F.col("__id"), "left").drop("__id")
    deleted = F.coalesce(F.size(F.filter("__gone", lambda x: x)), F.lit(0))
    return (joined.withColumn("lines_deleted", F.when(F.col("__gone").isNull(), 0).otherwise(deleted))
            .withColumn(text_column, F.when(F.col("__gone").isNull(), text).otherwise(left)).drop("__gone")
            .withColumn("emptied", (F.col("lines_deleted") > 0) & ~F.col(text_column).rlike(r"[^\x20\x09-\x0D]")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the blocks of lines that an earlier document holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_lines(docs.select("doc_id", "text"))
