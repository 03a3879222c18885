"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The model compiles to one machine. Its normaliser writes spaces as ``▁`` and puts one before the text. Its states are
the pieces; an arc reads a piece's characters, writes its id and costs nothing. A character that no piece covers
takes a fallback arc at a cost of one, which writes its bytes. Composed with an input, the machine becomes a lattice
over the input's characters, and the encoding is its shortest path in the tropical semiring (costs add, the least wins).

A BPE model merges by rank, which no sum of piece costs can state. The arcs state it: the piece ``b`` may follow ``a``
only if merging the characters of ``a`` and ``b`` by rank gives these two pieces again. A sequence is the model's own
encoding exactly when all its neighbours are such pairs, so one path is left.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tapline.llm.batches import list_column, slices

SPACE = "▁"
CHUNKS = re.compile(rf"{SPACE}*[a-zA-Z]+(?=[.,])|{SPACE}*[^{SPACE}]+|{SPACE}+")
CROSSED = regex.compile(rf"[^{SPACE}]{SPACE}|\p{{L}}[.,]")
REMEMBERED = 500_000


class PieceMachine:
    """A SentencePiece BPE model with byte fallback, compiled from its file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._compile(file.read())

    def _compile(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only a normaliser that keeps characters and white space is supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        if any(map(CROSSED.search, self.ids)):
            raise ValueError("pieces that go on after a word's end are not supported")
        self.scores = {p.piece: p.score for p in spec.pieces}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.reach: dict[str, int] = {}  # the longest piece that begins with two given characters
        for piece in self.ids:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        self.texts = [p.piece.replace(SPACE, " ").encode() if p.type != kinds.BYTE else bytes([int(p.piece[3:5], 16)])
                      for p in spec.pieces]
        self.texts = [b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else t for p, t in zip(spec.pieces, self.texts)]
        self.follows: defaultdict[str, dict[str, bool]] = defaultdict(dict)  # arcs looked at, by state
        self.splits: dict[str, tuple] = {}
        self.starts: dict[str, list | None] = {}
        self.ends: dict[str, list | None] = {}
        self.known: dict[str, list[int]] = {}

    def _merged(self, text: str, down_to: int = 1) -> list[str]:
        """``text`` merged by rank: the best-scored joint piece first, the leftmost among equals."""
        parts = list(text)
        while len(parts) > down_to:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not joined:
                break
            _, i = min(joined)
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, piece: str, left: bool) -> list[tuple[str, float, float]] | None:
        """The parts that stand at one edge of ``piece`` while it is merged, each with the ranks that make and use it.

        None if merging doesn't give ``piece``, or not in order of rank.
        """
        found, used = [], float("inf")
        while len(piece) > 1:
            split = self.splits.get(piece)
            if split is None:
                parts = self._merged(piece, down_to=2)
                split = self.splits[piece] = tuple(parts) if len(parts) == 2 and self._merged(piece) == [piece] else ()
            made = -self.scores[piece]
            if not split or made >= used:
                return None
            found.append((piece, made, used))
            piece, used = split[0 if left else 1], made
        return [*found, (piece, -1.0, used)]

    def _may_follow(self, a: str, b: str) -> bool:
        """Whether the machine has an arc for ``b`` in state ``a``; the empty state starts a chunk.

        It has none if some part at the end of ``a`` and some at the start of ``b`` would merge first.
        """
        if a not in self.ends:
            self.ends[a] = self._edge(a, left=False) if a else []
        if b not in self.starts:
            self.starts[b] = self._edge(b, left=True)
        end, start = self.ends[a], self.starts[b]
        if end is None or start is None:
            return self._merged(a + b) == ([a, b] if a else [b])
        scores, ids = self.scores, self.ids
        for x, made_x, used_x in end:
            for y, made_y, used_y in start:
                if x + y in ids:
                    rank = -scores[x + y]
                    if rank < used_x and rank <= used_y and made_x < used_y and made_y < used_x:
                        return False
        return True

    def _shortest_path(self, chunk: str) -> list[int]:
        """The lattice is built as far as the search needs it: longest arcs first, back from where none fits."""
        size, ids, follows, reach = len(chunk), self.ids, self.follows, self.reach
        path: list[tuple[int, str, int]] = []  # where an arc begins, its piece ("" for bytes), where to look next
        dead: set[tuple[int, str]] = set()
        i, last, j = 0, "", min(size, reach.get(chunk[:2], 1))
        after = follows[""]
        while i < size:
            while j > i:
                piece = chunk[i:j]
                if piece in ids and not (dead and (j, piece) in dead):
                    fits = after.get(piece)
                    if fits is None:
                        fits = after[piece] = self._may_follow(last, piece)
                    if fits:
                        break
                j -= 1
            if j > i:
                path.append((i, piece, j))
                i, last, after = j, piece, follows[piece]
            elif chunk[i] not in ids and (i + 1, "") not in dead:
                path.append((i, "", i))
                i, last, after = i + 1, "", follows[""]
            else:
                dead.add((i, last))
                i, _, j = path.pop()
                last, j = path[-1][1] if path else "", j - 1
                after = follows[last]
                continue
            j = min(size, i + reach.get(chunk[i:i + 2], 1))
        out: list[int] = []
        for i, piece, _ in path:
            out += [ids[piece]] if piece else [self.bytes[b] for b in chunk[i].encode()]
        return out

    def encode(self, text: str) -> list[int]:
        """The piece ids of ``text``. Words are composed one by one, since no piece goes on after a word's end."""
        if not text:
            return []
        out: list[int] = []
        known = self.known
        for chunk in CHUNKS.findall(self.prefix + text.replace(" ", SPACE)):
            ids = known.get(chunk)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                    if sum(map(len, self.follows.values())) >= 10 * REMEMBERED:
                        self.follows.clear()
                ids = known[chunk] = self._shortest_path(chunk)
            out += ids
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` stand for: the machine run backwards."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@lru_cache(maxsize=2)
def machine(path: str) -> PieceMachine:
    """The compiled model at ``path``, once in each process."""
    return PieceMachine(path)


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The model's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``piece_ids``, ``n_pieces``, and ``restored``, whether decoding gives the text back.

    The model's file must lie at ``model`` on every machine. A null or empty text has no pieces; null counts as
    empty. Repeated rows are encoded alike, and texts of any length are encoded whole.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = machine(model)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ids = [np.array(pieces.encode(text), dtype=np.int32) for text in texts]
            restored = [pieces.decode(own.tolist()) == text for own, text in zip(ids, texts)]
            sizes = np.array([len(own) for own in ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), list_column(np.concatenate(ids), np.concatenate([[0], np.cumsum(sizes)])),
                 pa.array(sizes), pa.array(restored)], ["id", "piece_ids", "n_pieces", "restored"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(work, f"id {id_type}, piece_ids array<int>, n_pieces long, restored boolean")
            .withColumnRenamed("id", id_column))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, each checked by decoding them again."""
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path())
