"""Token counts of whole texts, without making their token ids.

A byte-level BPE tokenizer first splits a text into pre-tokens and then encodes each on its own. So a document's count
is the sum, over its different pre-tokens, of their frequency times their number of pieces:

1. Each block of documents becomes one row: its different pre-tokens, and per document which it has and how often.
2. The blocks' pre-tokens are dealt out by hash. All rows of a pre-token meet in one shard, where its pieces are
   counted once. A pre-token comes once from each block, however often texts repeat it.
3. The piece counts are joined to the blocks' frequencies and summed per document.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapline.llm.batches import slices, sums
from tapline.llm.storage import stored

# how a byte-level BPE tokenizer splits text: English clitics, letters, digits, other signs, white space
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLOCK_BYTES = 1 << 25
SHARDS = 1024


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def _splitter(path: str):
    """A function from a text to its pre-tokens; special tokens are found first and stand alone."""
    special = [t.content for t in _tokenizer(path).get_added_tokens_decoder().values()]
    pieces = regex.compile(PRE_TOKEN).findall
    if not special:
        return pieces
    cut = regex.compile("(" + "|".join(regex.escape(s) for s in special) + ")")

    def split(text: str) -> list[str]:
        if not any(s in text for s in special):
            return pieces(text)
        parts = cut.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else pieces(part))]
    return split


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype(np.int32).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=np.int32)


def _blocks(path: str):
    """Each slice of a batch as one row: the documents, their pre-tokens' numbers and frequencies, and the pre-tokens."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _splitter(path)
        for batch in slices(batches, most=BLOCK_BYTES):
            known: dict[str, int] = defaultdict(count().__next__)
            gaps, often, different = [], [], []
            for text in batch.column(1):
                own = np.fromiter(map(known.__getitem__, split(text.as_py() or "")), dtype=np.int32)
                which, times = np.unique(own, return_counts=True)
                gaps.append(np.diff(which, prepend=0))
                often.append(times)
                different.append(len(which))
            words = pa.array(known, pa.string())
            shard = np.fromiter((zlib.crc32(w.encode()) % SHARDS for w in known), dtype=np.int64, count=len(known))
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(SHARDS + 1))
            dealt = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words.take(pa.array(order)))
            one = pa.array([0, batch.num_rows], pa.int32())
            sizes = pc.binary_length(batch.column(1)).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(one, batch.column(0)),
                 pa.ListArray.from_arrays(one, sizes), pa.array([_packed(np.array(different))]),
                 pa.array([_packed(np.concatenate(gaps))]), pa.array([_packed(np.concatenate(often))]),
                 pa.array([_packed(order)]), pa.ListArray.from_arrays(pa.array([0, SHARDS], pa.int32()), dealt)],
                ["block", "ids", "n_bytes", "different", "gaps", "often", "order", "dealt"])
    return work


def _pieces(path: str):
    """The number of pieces of each pre-token; a shard's rows come together, so each is encoded once."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last, known = _tokenizer(path).encode_batch, None, {}
        for batch in batches:
            for block, shard, words in zip(*(column.to_pylist() for column in batch.columns)):
                if shard != last:
                    last, known = shard, {}
                new = [w for w in words if w not in known]
                known.update(zip(new, map(len, encode(new, add_special_tokens=False))))
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([shard], pa.int32()),
                                                  pa.array([_packed(np.array([known[w] for w in words]))])],
                                                 ["block", "shard", "pieces"])
    return work


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, sizes = batch.column(0)[i].values, batch.column(1)[i].values
            different, gaps, often, order = (_unpacked(batch.column(k)[i].as_py()) for k in range(2, 6))
            pieces = np.zeros(len(order), dtype=np.int64)
            if len(order):
                pieces[order] = np.concatenate([_unpacked(x["pieces"]) for x in batch.column(6)[i].as_py()])
            rows = np.concatenate([[0], np.cumsum(different)])
            # numbers are kept as gaps within a document: their running sum starts anew with each
            total = np.concatenate([[0], np.cumsum(gaps, dtype=np.int64)])
            which = total[1:] - np.repeat(total[rows[:-1]], different)
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(sums(pieces[which] * often, rows))],
                                             ["id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens``, and ``over_limit``, whether those exceed ``limit``.

    ``tokenizer`` is the file of a byte-level BPE tokenizer on every machine. The counts are those of its library
    for the whole text, without tokens added at the ends. A special token's string in a text counts as that token.
    A null text counts as empty, with no tokens. Repeated rows are counted alike.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    blocks = stored(texts.mapInArrow(
        _blocks(tokenizer), f"block string, ids array<{id_type}>, n_bytes array<long>, different binary, gaps binary, "
                            "often binary, order binary, dealt array<array<string>>"), "pre-tokens")
    pieces = (blocks.select("block", F.posexplode("dealt").alias("shard", "words")).where("size(words) > 0")
              .repartition("shard").sortWithinPartitions("shard")
              .mapInArrow(_pieces(tokenizer), "block string, shard int, pieces binary"))
    by_block = pieces.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "pieces"))).alias("pieces"))
    return (blocks.drop("dealt").join(by_block, "block", "left").drop("block")
            .mapInArrow(_totals, f"id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_column))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document by the 50k byte-level BPE in the folder that TOKENIZER_DIR names."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
