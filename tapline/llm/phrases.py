"""Phrases whose words keep company: frequent runs of two to four words, scored by how seldom their parts go apart.

Counting every run of words would need a table of nearly all of them. Instead:

1. Runs are dealt by hash to many parts. Each part merges Misra-Gries summaries: counters that are lowered together
   whenever they are more than the part's mass divided by the threshold. The total taken off stays below the threshold,
   so every frequent run keeps a counter. Words come first, then pairs of words that may be frequent, then longer runs
   of such pairs.
2. The runs that may be frequent mark a bitmap of fixed size. A second pass counts exactly the runs it lets through.

The bitmap can let rare runs through, which the exact counts drop. The more frequent runs a corpus has, the more
rare ones pass: this costs time, not results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.llm.batches import slices
from tapline.llm.storage import stored
from tapline.llm.words import mixed, text_buffer, words

MAP_BITS = 28  # places of the bitmap: 32 MB
KEY_BITS = 40  # of a hash within its part
PART_BYTES = 1 << 26  # text for each part
SUMMARY_KEYS = 1 << 21  # runs that a task holds before it sends them on
BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(BREAKS)] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[_BREAK] = 10
_PLAIN[65:91] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Runs:
    """The words of a batch of texts, and the hashes of the runs they form within pieces."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        nothing, end = (pa.scalar(v, pa.large_string()) for v in ("", "\n"))
        closed = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, end)
        data, offsets = text_buffer(closed)
        self.text = _PLAIN[data]
        found = words(pa.LargeStringArray.from_buffers(
            len(closed), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.text)))
        self.starts, self.ends = found.starts, found.ends
        self.piece = np.cumsum(_BREAK[data], dtype=np.int64)[found.starts]
        names = langs.cast(pa.string()).dictionary_encode()
        seeds = np.array([int.from_bytes(hashlib.blake2b(str(v).encode(), digest_size=8).digest(), "little")
                          for v in names.dictionary.to_pylist()], dtype=np.uint64)
        self.row = found.row_of_word()
        self.words = found.hashes
        self.seed = seeds[names.indices.to_numpy()][self.row] if len(seeds) else self.words[:0]
        self._hashed: dict[int, np.ndarray] = {}

    def inside(self, size: int) -> np.ndarray:
        """Where a run of ``size`` words begins that lies within one piece."""
        last = len(self.words) - size + 1
        return np.flatnonzero(self.piece[:last] == self.piece[size - 1:]) if last > 0 else np.zeros(0, dtype=np.int64)

    def hashes(self, size: int) -> np.ndarray:
        """The hash of the run of ``size`` words from each word on, in its language."""
        if size not in self._hashed:
            last = max(len(self.words) - size + 1, 0)
            total = self.seed[:last] + np.uint64(size)
            for k in range(size):
                total = total * _STEP + self.words[k:last + k]
            self._hashed[size] = mixed(total)
        return self._hashed[size]

    def able(self, size: int, bitmap: np.ndarray | None) -> np.ndarray:
        """Where runs of ``size`` words begin whose shorter runs are all marked in ``bitmap``."""
        places = self.inside(size)
        if bitmap is not None and size > 1:
            inner = min(size - 1, 2)
            marked = _marked(self.hashes(inner), bitmap)
            for k in range(size - inner + 1):
                places = places[marked[places + k]]
        return places

    def texts(self, places: np.ndarray, size: int) -> pa.Array:
        """The runs of ``size`` words from ``places`` on, joined by single spaces."""
        kept = np.zeros(len(self.text) + 1, dtype=np.int8)
        kept[self.starts] = 1
        kept[self.ends] -= 1
        kept = np.cumsum(kept[:-1], dtype=np.int8).astype(bool)
        kept[self.ends] = True  # the byte after a word becomes the space
        text = self.text.copy()
        text[self.ends] = 32
        text = text[kept]
        moved = np.cumsum(kept) - 1
        first = moved[self.starts[places]]
        length = moved[self.ends[places + size - 1]] - first
        offsets = np.concatenate([[0], np.cumsum(length)])
        chosen = np.repeat(first - offsets[:-1], length) + np.arange(offsets[-1])
        return pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(offsets.astype(np.int64)),
                                                pa.py_buffer(text[chosen]))


def _marked(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - MAP_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _packed(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) * 8 // KEY_BITS, 8), dtype=np.uint8)
    keys[:, :KEY_BITS // 8] = np.frombuffer(data, dtype=np.uint8).reshape(-1, KEY_BITS // 8)
    return keys.view("<u8").ravel()


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


SUMMARY = "part int, mass long, once binary, often binary, counts binary"


def _summaries(sizes: tuple[int, ...], part_bits: int, bitmap: Broadcast | None):
    """For each part: a task's mass, and the runs that it found once and more often."""
    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cuts = np.searchsorted(keys >> np.uint64(KEY_BITS), np.arange((1 << part_bits) + 1))
        parts = np.flatnonzero(np.diff(cuts))
        keys = keys & np.uint64((1 << KEY_BITS) - 1)
        once, often, many = [], [], []
        for part in parts:
            own, times = keys[cuts[part]:cuts[part + 1]], counts[cuts[part]:cuts[part + 1]]
            once.append(_packed(own[times == 1]))
            often.append(_packed(own[times > 1]))
            many.append(times[times > 1].astype("<i8").tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), pa.nulls(len(parts), pa.int64()), pa.array(once, pa.binary()),
             pa.array(often, pa.binary()), pa.array(many, pa.binary())], ["part", "mass", "once", "often", "counts"])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(1 << part_bits, dtype=np.int64)
        keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in slices(batches):
            runs = Runs(batch.column(1), batch.column(0))
            known = None if bitmap is None else bitmap.value
            found = np.concatenate([runs.hashes(s)[runs.able(s, known)] for s in sizes])
            own, times = np.unique(found >> np.uint64(64 - part_bits - KEY_BITS), return_counts=True)
            mass += np.bincount((own >> np.uint64(KEY_BITS)).astype(np.int64), times, len(mass)).astype(np.int64)
            keys, counts = _merged(np.concatenate([keys, own]), np.concatenate([counts, times]))
            if len(keys) > SUMMARY_KEYS:
                yield rows(keys, counts)
                keys, counts = keys[:0], counts[:0]
        if len(keys):
            yield rows(keys, counts)
        full = np.flatnonzero(mass)
        empty = pa.nulls(len(full), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(mass[full]), empty, empty, empty],
                                         ["part", "mass", "once", "often", "counts"])
    return work


class Summary:
    """A Misra-Gries summary of weighted keys that never takes ``threshold`` or more off a key's count."""

    def __init__(self, mass: int, threshold: int):
        self.capacity = mass // threshold + 1
        self.threshold = threshold
        self.lowered = 0
        self.keys, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        self._size += len(keys)
        if self._size > max(self.capacity, 1 << 20):
            self.merge()

    def merge(self) -> None:
        self.keys, self.counts = _merged(np.concatenate([self.keys, *[k for k, _ in self._waiting]]),
                                         np.concatenate([self.counts, *[c for _, c in self._waiting]]))
        self._waiting, self._size = [], 0
        if len(self.keys) > self.capacity:
            off = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            kept = self.counts > off
            self.keys, self.counts = self.keys[kept], self.counts[kept] - off
            self.lowered += int(off)

    def survivors(self) -> np.ndarray:
        """Every key whose count may reach the threshold."""
        self.merge()
        return self.keys[self.counts + self.lowered >= self.threshold]


def _survivors(part_bits: int, threshold: int):
    """Each part's stretch of the bitmap. Its rows come together, those with the mass first."""
    def stretch(part: int, summary: Summary) -> pa.RecordBatch:
        bits = np.zeros(1 << (MAP_BITS - part_bits), dtype=np.uint8)
        bits[summary.survivors() >> np.uint64(KEY_BITS - MAP_BITS + part_bits)] = 1
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()),
                                           pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())],
                                          ["part", "bits"])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, mass, summary = None, 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                part, weight, once, often, counts = (column[row].as_py() for column in batch.columns)
                if part != current:
                    if summary is not None:
                        yield stretch(current, summary)
                    current, mass, summary = part, 0, None
                if weight is not None:
                    mass += weight
                    continue
                if summary is None:
                    summary = Summary(mass, threshold)
                for keys, many in ((once, None), (often, counts)):
                    keys = _unpacked(keys)
                    summary.add(keys, np.ones(len(keys), dtype=np.int64) if many is None else np.frombuffer(many, "<i8"))
        if summary is not None:
            yield stretch(current, summary)
    return work


def _exact(most: int, bitmap: Broadcast):
    """Counts of the runs that the bitmap lets through, and of all words (without a phrase), for each slice."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = Runs(batch.column(1), batch.column(0))
            rows = np.bincount(runs.row, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.nulls(batch.num_rows, pa.string()), pa.array(rows)],
                                             ["lang", "phrase", "n"])
            for size in range(1, most + 1):
                places = runs.able(size, bitmap.value)
                hashes = runs.hashes(size)[places]
                passed = _marked(hashes, bitmap.value)
                _, first, counts = np.unique(hashes[passed], return_index=True, return_counts=True)
                first = places[passed][first]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(runs.row[first])),
                                                  runs.texts(first, size).cast(pa.string()), pa.array(counts)],
                                                 ["lang", "phrase", "n"])
    return work


def frequent_runs(docs: DataFrame, most: int = 4, threshold: int = 30) -> DataFrame:
    """``lang, phrase, n``: every run of up to ``most`` words found ``threshold`` times or more in a language.

    ``docs`` has ``lang`` and ``text``. A row without a phrase holds the number of all words of its language.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-size // PART_BYTES))
    part_bits = min(max(parts - 1, 1).bit_length() + 1, MAP_BITS - 3)
    bits, known = np.zeros(1 << (MAP_BITS - 3), dtype=np.uint8), None
    width = len(bits) >> part_bits
    for sizes in ((1,), (2,), tuple(range(3, most + 1))):
        summaries = docs.mapInArrow(_summaries(sizes, part_bits, known), SUMMARY)
        stretches = (summaries.repartition(1 << part_bits, "part").sortWithinPartitions("part", F.col("mass").isNull())
                     .mapInArrow(_survivors(part_bits, threshold), "part int, bits binary"))
        for row in stretches.collect():  # together no more than the bitmap
            bits[row["part"] * width:(row["part"] + 1) * width] |= np.frombuffer(row["bits"], dtype=np.uint8)
        if known is not None:
            known.unpersist()
        known = spark.sparkContext.broadcast(bits)
    return (docs.mapInArrow(_exact(most, known), "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= threshold) | F.col("phrase").isNull()))


def mine_phrases(docs: DataFrame, top: int = 2000, most: int = 4, threshold: int = 30, contained: int = 80,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: two to ``most`` words found together ``threshold`` times or more.

    Texts are cut at ``.,;:!?`` and line ends, A-Z lower-cased, and split at spaces and tabs. ``a`` counts the phrase.
    It is cut in two where the parts, ``l`` and ``r`` times found, go apart most often; ``score`` is two million times
    ``a`` over ``l + r``, rounded down, so a phrase whose parts never go apart has a million. ``n`` counts all words
    of the language. A phrase inside a longer one that makes up ``contained`` percent of its finds is left out.

    Null texts are empty, a null language is ``und``. Repeated rows count each time. Ties in score go by count, then
    by the phrase's bytes. Languages without such a phrase, and empty tables, give no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counts = stored(frequent_runs(docs, most, threshold), "frequent-runs")
    totals = counts.where("phrase IS NULL").select("lang", F.col("n").alias("words"))
    runs = counts.where("phrase IS NOT NULL").withColumn("size", F.size(F.split("phrase", " ")))
    phrases = runs.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    part = runs.select("lang", F.col("phrase").alias("part"), "n")
    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - size)")))
    scored = (cuts.join(part.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(part.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    spans = F.expr("flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, w), ' '))))")
    longest = (phrases.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longest, ["lang", "phrase"], "left")
            .where(f"longer IS NULL OR 100 * cast(longer AS decimal(20, 0)) < {contained} * cast(a AS decimal(20, 0))"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select(F.col("lang").alias(lang_column), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l",
                    "cut.r", F.col("words").alias("n"), "cut.score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
