"""Quality by importance resampling: a sample of the documents that looks like the good ones.

Words and word pairs are hashed to ``BUCKETS``. Their frequencies in good texts and in all texts are two generative
models. A document's weight is the log of the ratio of its likelihoods under both. The sample is drawn without
replacement, with chances in proportion to the weights, by the Gumbel top-k trick: noise is added to each log-weight and
the largest k are taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.batches import slices, sums
from tapline.llm.storage import stored
from tapline.llm.words import mixed, words

BUCKETS = 1 << 16
TARGET_SAMPLE = 50_000
BINS = 4096


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs within a row, two for each word, and where each row's begin."""
    found = words(texts, fold_case=True)
    pair = mixed(found.hashes * np.uint64(3) + np.roll(found.hashes, 1))
    first = found.rows[:-1][np.diff(found.rows) > 0]
    pair[first] = found.hashes[first]
    both = np.stack([mixed(found.hashes), pair], axis=1).ravel()
    return (both % np.uint64(BUCKETS)).astype(np.int32), 2 * found.rows


def _counts(good: frozenset):
    """In how many of this task's documents each bucket occurs: all, and those in ``good``."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in slices(batches):
            buckets, rows = _features(batch.column(1))
            mine = np.array([x in good for x in batch.column(0).to_pylist()])
            total[0] += np.bincount(buckets, minlength=BUCKETS)
            total[1] += np.bincount(buckets[np.repeat(mine, np.diff(rows))], minlength=BUCKETS)
        place = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), *map(pa.array, total[:, place])],
                                         ["bucket", "raw", "target"])
    return work


def log_ratios(texts: DataFrame, good: frozenset) -> np.ndarray:
    """Per bucket, the log of its share in the good texts over its share in all; the counts cover all ``texts``."""
    rows = (texts.mapInArrow(_counts(good), "bucket int, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[rows["bucket"]], target[rows["bucket"]] = rows["raw"], rows["target"]
    share = raw / max(raw.sum(), 1.0)
    # the good texts may be few: each bucket starts with some of its share in all texts, and so with a ratio of one
    start = 2 * BUCKETS
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(raw > 0, np.log((target / share + start) / (target.sum() + start)), 0.0)


def _weights(ratios: np.ndarray):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, rows = _features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums(ratios[buckets], rows)),
                                              pa.array(np.diff(rows) // 2)], ["id", "log_weight", "n_words"])
    return work


def largest(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``key``, ties by ``id``, without bringing all rows into one order.

    The k-th value is closed in on by counting rows in ``BINS`` bins, then in the bins of the bin that holds it.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    above, rest = 0, rows
    while low is not None and high > low and k > above:
        width = (high - low) / BINS
        bin_of = F.least(F.floor((F.col(key) - low) / width), F.lit(BINS - 1))
        counts = dict(rest.groupBy(bin_of.alias("bin")).count().collect())
        for chosen in range(BINS - 1, -1, -1):
            if above + counts.get(chosen, 0) >= k:
                break
            above += counts.get(chosen, 0)
        inside = rest.where(bin_of == chosen)
        rest = inside
        low, high = inside.agg(F.min(key), F.max(key)).first()
        if counts.get(chosen, 0) <= BINS:
            break
    if low is None or k <= 0:
        return rows.limit(0)
    last = rows.where(F.col(key).between(low, high)).orderBy(F.desc(key), "id").limit(k - above)
    return rows.where(F.col(key) > high).unionByName(last)


def resample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             seed: int = 1) -> DataFrame:
    """The sampled documents: id, ``log_weight`` and ``sample_key``, the weight with its noise.

    ``labels(id, good)`` marks some documents. At most ``TARGET_SAMPLE`` good ones, chosen by a hash of their ids, make
    the target model; the raw model counts all texts. The sample is as large a part of ``docs`` as the good ones are of
    the labels. Texts without words aren't drawn, and neither are rows without an id; without labels the sample is
    empty. Rows with equal ids and texts get the same key.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = labels.where("id IS NOT NULL AND good IS NOT NULL")
    good_share = known.agg(F.avg(F.col("good").cast("double"))).first()[0] or 0.0
    good = frozenset(r[0] for r in known.where("good").select("id").distinct().orderBy(F.xxhash64("id")).limit(TARGET_SAMPLE).collect())
    ratios = log_ratios(texts, good)
    id_type = texts.schema["id"].dataType.simpleString()
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    keys = stored(texts.mapInArrow(_weights(ratios), f"id {id_type}, log_weight double, n_words long")
                  .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "sample-keys")
    size = int(round(good_share * keys.count()))
    return (largest(keys.where("n_words > 0"), "sample_key", size).drop("n_words").withColumnRenamed("id", id_column))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents that resembles those labelled good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"),
                    labels.select(F.col("doc_id").alias("id"), F.expr("quality = 1 AND toxic = 0").alias("good")))
