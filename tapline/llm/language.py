"""Language identification of mixed text: script ranges, per-word scores, and Viterbi with a switching penalty.

A word's script narrows the languages that it can be in. Its score in each is the log-likelihood of its letter
trigrams, hashed to ``BUCKETS`` and counted over the training texts. Viterbi then finds the labels with the best sum of
scores, where each change of language costs ``SWITCH``: one odd word doesn't break a span, a sentence does.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.batches import slices, sums
from tapline.llm.words import mixed, text_buffer, words

BUCKETS = 1 << 14
SWITCH = 12.0
UNKNOWN = "und"

# first code points of blocks, with the script that letters from there on belong to
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1800, "Mongolian"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "Han"), (0x10000, "Other"),
)
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_BLOCK = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

_LETTER = np.zeros(256, dtype=np.uint8)  # ASCII letters without case, and all other bytes of non-ASCII characters
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


class Model(NamedTuple):
    """What training learns: languages, log-probability of each bucket, and the scripts each language uses."""

    languages: list[str]
    scores: np.ndarray  # language x bucket
    uses: np.ndarray  # script x language


class Spelled(NamedTuple):
    """The words of a batch with a letter, as trigram buckets."""

    buckets: np.ndarray
    first: np.ndarray  # where each word's buckets begin
    letters: np.ndarray
    script: np.ndarray
    rows: np.ndarray  # rows[i]:rows[i + 1] are the words of row i


def spell(texts: pa.Array) -> Spelled:
    """Trigrams of all words; white space, digits and signs are the same mark, and words don't touch each other."""
    data, offsets = text_buffer(texts)
    found = words(texts)
    none = np.zeros(0, dtype=np.int64)
    if not len(found.starts):
        return Spelled(none, none, none, none, np.zeros(len(offsets), dtype=np.int64))
    code = _LETTER[data].astype(np.uint32)
    before, after = np.roll(code, 1), np.roll(code, -1)
    before[found.starts], after[found.ends - 1] = 0, 0
    total = np.concatenate([[0], np.cumsum(code > 0)])
    letters = total[found.ends] - total[found.starts]
    keep = letters > 0
    buckets = (mixed((before << np.uint32(16) | code << np.uint32(8) | after).astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int32)
    at = np.flatnonzero(code)
    first = np.searchsorted(at, found.starts[keep])
    # the highest code point names a word's script: foreign words may hold Latin letters, not the reverse
    script = np.zeros(len(found.starts), dtype=np.int64)
    leads = np.flatnonzero(data >= 0xC2)
    if len(leads):
        lead, follow = data[leads].astype(np.int64), lambda k: data[np.minimum(leads + k, len(data) - 1)].astype(np.int64) & 63
        points = np.where(lead < 0xE0, (lead & 31) << 6 | follow(1),
                          np.where(lead < 0xF0, (lead & 15) << 12 | follow(1) << 6 | follow(2), 0x10000))
        np.maximum.at(script, np.searchsorted(found.starts, leads, side="right") - 1, points)
    script = SCRIPT_OF_BLOCK[np.searchsorted(SCRIPT_STARTS, script, side="right") - 1]
    row = found.row_of_word()[keep]
    return Spelled(buckets[at], first, letters[keep], script[keep], np.searchsorted(row, np.arange(len(offsets))))


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: how often each bucket, and after those each script, occurs in this task's texts."""
    total: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        own = spell(batch.column(1))
        languages = batch.column(0).to_pylist()
        ends = np.append(own.first, len(own.buckets))
        for language in set(languages):
            mine = np.array([x == language for x in languages])
            chosen = np.repeat(mine, np.diff(own.rows))
            seen = total.setdefault(language, np.zeros(BUCKETS + len(SCRIPT_NAMES), dtype=np.int64))
            seen[:BUCKETS] += np.bincount(own.buckets[np.repeat(chosen, np.diff(ends))], minlength=BUCKETS)
            seen[BUCKETS:] += np.bincount(own.script[chosen], minlength=len(SCRIPT_NAMES))
    for language, seen in total.items():
        place = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(place), pa.string()), pa.array(place.astype(np.int32)),
                                          pa.array(seen[place])], ["lang", "place", "seen"])


def train(labelled: DataFrame) -> Model:
    """Learn from all rows of ``labelled(lang, text)``. What reaches the driver is one table of fixed size a language."""
    rows = (labelled.where("lang IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text")
            .mapInArrow(_counts, "lang string, place int, seen long")
            .groupBy("lang", "place").agg(F.sum("seen").alias("seen")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)))
    table[np.searchsorted(languages, rows["lang"]) if languages else [], rows["place"]] = rows["seen"]
    grams, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    uses = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return Model(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), uses.T)


def word_scores(model: Model, own: Spelled) -> np.ndarray:
    """Each word's score in each language; languages that don't use its script are out, unless none does."""
    scores = np.stack([np.add.reduceat(table[own.buckets], own.first) for table in model.scores], axis=1)
    able = model.uses[own.script]
    return np.where(able | ~able.any(axis=1, keepdims=True), scores, scores.min(axis=1, keepdims=True) - 100)


def best_labels(scores: np.ndarray, rows: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Viterbi: the label of each word. All rows go step by step together, the longest first."""
    counts = np.diff(rows)
    order = np.argsort(-counts, kind="stable")
    begins, longest = rows[:-1][order], int(counts.max()) if len(counts) else 0
    active = np.searchsorted(-counts[order], -np.arange(longest), side="left")
    own = np.arange(scores.shape[1])
    total = np.zeros((len(order), scores.shape[1]))
    source = np.zeros(scores.shape, dtype=np.int16)
    for step in range(longest):
        n = active[step]
        best = total[:n].argmax(axis=1)
        moved = total[np.arange(n), best][:, None] - switch
        stay = total[:n] >= moved
        at = begins[:n] + step
        source[at] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, total[:n], moved) + scores[at]
    labels = np.zeros(len(scores), dtype=np.int64)
    label = total.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        labels[at] = label[:n]
        label[:n] = source[at, label[:n]]
    return labels


def _labelled(model: Model):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = spell(batch.column(1))
            n, known = batch.num_rows, len(model.languages)
            share, best = np.zeros(n), np.full(n, known)
            new, label = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
            if known and len(own.first):
                label = best_labels(word_scores(model, own), own.rows)
                weight = np.stack([sums(np.where(label == k, own.letters, 0), own.rows) for k in range(known)], axis=1)
                best = np.where(weight.sum(axis=1) > 0, weight.argmax(axis=1), known)
                share = weight.max(axis=1) / np.maximum(weight.sum(axis=1), 1)
                change = np.ones(len(label), dtype=bool)
                change[1:] = label[1:] != label[:-1]
                change[own.rows[:-1][np.diff(own.rows) > 0]] = True
                new = np.flatnonzero(change)
            lengths = np.diff(np.append(new, len(label)))
            # non-ASCII signs count as letters above; texts without an ASCII letter are looked at closely
            data, offsets = text_buffer(batch.column(1))
            plain = sums((_LETTER[data] > 0) & (_LETTER[data] < 128), offsets)
            signs = np.zeros(n, dtype=bool)
            for i in np.flatnonzero((best < known) & (plain == 0)):
                signs[i] = not any(map(str.isalpha, batch.column(1)[int(i)].as_py()))
            best[signs], share[signs] = known, 0.0
            spoken = ~signs[np.searchsorted(own.rows, new, side="right") - 1]
            new, lengths = new[spoken], lengths[spoken]
            names = pa.array([*model.languages, UNKNOWN])
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(label[new])), pa.array(lengths.astype(np.int32))], ["lang", "n_words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names.take(pa.array(best)), pa.array(share),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(new, own.rows), pa.int32()), spans)],
                ["id", "lang_pred", "score", "spans"])
    return work


def identify_languages(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` labels most letters, and ``score`` is its share of them. ``spans`` are the runs of words with a
    letter in one language, in order. A null text, one without letters, or a model without languages gives ``und``
    with a score of 0. Repeated rows are labelled alike.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(_labelled(model), f"id {id_type}, lang_pred string, score double, "
                                               "spans array<struct<lang:string,n_words:int>>")
            .withColumnRenamed("id", id_column))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them by a hash of their ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, train(docs.where(~held_out).select("lang", "text")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
