"""Sharding: documents into shards of near equal size, by vector bin packing.

Bytes, tokens and rows are balanced together. What is packed are groups of equal texts: large ones on their own, small
ones bundled by hash, so that the number of items depends on the number of shards and not on the data. From the
largest on, each item goes to the shard whose residual capacity has the highest dot product with the item's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.storage import stored

GRAINS = 256  # bundles a shard; a group that holds more than one bundle's share is placed on its own
SIZES = ("size", "tokens", "rows")
# Without counts of a tokenizer, tokens are words, and single letters in scripts that don't part words by spaces.
NO_SPACES = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
TOKEN = rf"[{NO_SPACES}]|[^\x20\x09-\x0D{NO_SPACES}]+"
WEIGHTS = np.array([4.0, 1.0, 1.0])  # bytes come first, since the law is theirs


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``items``, whose columns are shares of the whole in each dimension."""
    residual = np.full((shards, items.shape[1]), 1.0 / shards)
    placed = np.zeros(len(items), dtype=np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        placed[i] = np.argmax(residual @ (items[i] * WEIGHTS))
        residual[placed[i]] -= items[i]
    return placed


def shard_documents(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text",
                    tokens_column: str | None = None) -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8, 8 for a null text, whose ``text_crc32`` is null. The law is ``bytes``:
    the shards' sizes are near equal. Equal texts share a shard, unless they fill over half of one; then they are
    dealt out in parts. Slots count from 0 within a shard. ``grown_shard`` is null, since one more shard would move
    documents between all of them.

    ``tokens_column`` holds the token counts to balance; without it they are estimated from the text. Rows with the
    same id get a slot each, in any order. An empty table gives an empty one.
    """
    text = F.col(text_column)
    tokens = F.col(tokens_column) if tokens_column else F.regexp_count(text, F.lit(TOKEN))
    sized = stored(docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("group"), F.crc32(text).alias("text_crc32"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows")), "document-sizes")
    whole = sized.agg(*[F.sum(c).alias(c) for c in SIZES]).first()
    share = F.greatest(*[F.col(c) / F.lit(float(whole[c] or 1)) for c in SIZES])
    grain = 1.0 / (shards * GRAINS)
    # at most one group of each dimension's sum fits above a grain: 3 * shards * GRAINS rows
    large = (sized.groupBy("group").agg(*[F.sum(c).alias(c) for c in SIZES]).where(share > grain)
             .select("group", F.ceil(share * 2 * shards).alias("parts")))
    spread = lambda seed, n: F.pmod(F.xxhash64("id", F.lit(seed)), n)
    placed = sized.join(F.broadcast(large), "group", "left").select(
        "id", "size", "tokens", "rows", "text_crc32",
        F.when(F.col("parts").isNull(), F.pmod("group", F.lit(shards * GRAINS))).otherwise(F.col("group")).alias("item"),
        F.when(F.col("parts").isNull(), F.lit(-1)).otherwise(spread(1, F.col("parts"))).alias("part"))
    cells = placed.withColumn("cell", F.when(F.col("part") < 0, 0).otherwise(spread(2, F.lit(GRAINS))))
    cell = ["item", "part", "cell"]
    counts = cells.groupBy(*cell).agg(*[F.sum(c).alias(c) for c in SIZES]).orderBy(*cell).toPandas()
    if counts.empty:
        target = counts.assign(shard=0, first=0)[[*cell, "shard", "first"]]
    else:
        items = counts.groupby(["item", "part"], sort=True)[list(SIZES)].sum()
        number = counts.groupby(["item", "part"], sort=True).ngroup().to_numpy()
        shares = items.to_numpy(dtype=float) / np.maximum([whole[c] for c in SIZES], 1)
        counts["shard"] = pack(shares, shards)[number]
        counts["first"] = counts.groupby("shard")["rows"].cumsum() - counts["rows"]
        target = counts[[*cell, "shard", "first"]]
    places = docs.sparkSession.createDataFrame(target.astype("int64"), "item long, part long, cell long, shard long, first long")
    return (cells.join(F.broadcast(places), cell)
            .withColumn("slot", F.col("first") - 1 + F.expr("row_number() OVER (PARTITION BY item, part, cell ORDER BY id)"))
            .select(F.col("id").alias(id_column), "size", "text_crc32", F.lit("bytes").alias("law"),
                    F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal size."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
