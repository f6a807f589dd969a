"""Encoding and decoding with a SentencePiece vocabulary by streaming Viterbi search.

The search keeps, for every position in a window as long as the longest piece, the best
way to cut the text up to there. As soon as the ways to all positions that a later piece
can start from share a boundary, the ids before it are final and leave the window. Memory
therefore doesn't grow with the text.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from arealens.llm.tokens import in_slices, tokenizer_path
from arealens.session import read_table

SPACE = "▁"
BREAK = re.compile("(?<=[^ ])(?= )")
#: Bytes that a dictionary needs for an entry, besides its key and value.
SLOT = 100


class Remembered(dict):
    """Keeps what ``work`` gives for the first words, until they fill ``room`` bytes."""

    def __init__(self, work: Callable[[str], bytes], room: int):
        super().__init__()
        self.work, self.room = work, room

    def __missing__(self, word: str) -> bytes:
        ids = self.work(word)
        size = getsizeof(word) + getsizeof(ids) + SLOT
        if size <= self.room:
            self[word] = ids
            self.room -= size
        return ids


class PieceModel:
    """Pieces and log probabilities of a SentencePiece model file.

    A unigram model holds log probabilities. A BPE model only holds ranks, which become
    log probabilities by Zipf's law. Characters without a piece are spelt in UTF-8 bytes.
    """

    def __init__(self, path: str, room: int = 64 << 20):
        model = ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.processor = SentencePieceProcessor(model_file=path)
        if model.normalizer_spec.name != "identity" or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep texts as they are can be decoded exactly")
        kinds, unigram = ModelProto.SentencePiece, model.trainer_spec.model_type == model.trainer_spec.UNIGRAM
        normal = [(i, p) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        total = math.log(sum(1 / (rank + 1) for rank in range(len(normal))))
        self.pieces = {p.piece: (i, p.score if unigram else -math.log(rank + 1) - total) for rank, (i, p) in enumerate(normal)}
        self.octets = {int(p.piece[3:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        prefixes = {piece[:n] for piece in self.pieces for n in range(1, len(piece))}
        self.steps = dict.fromkeys(prefixes, (0, -math.inf)) | self.pieces
        self.spelling = [bytes([int(p.piece[3:-1], 16)]) if p.type == kinds.BYTE else
                         p.piece.replace(SPACE, " ").encode("utf-8") for p in model.pieces]
        self.joined = {piece[at:at + 2] for piece in self.pieces for at in range(len(piece) - 1)}
        self.longest = max(map(len, self.pieces), default=1)
        self.unknown = min((s for _, s in self.pieces.values()), default=0) - 10
        self.dummy = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.inner = any(a != SPACE and b == SPACE for piece in self.pieces for a, b in zip(piece, piece[1:]))
        self.known = Remembered(self._searched, room)

    def spelt(self, character: str) -> list[int]:
        """Ids of a character without a piece of its own."""
        return [self.octets.get(octet, self.processor.unk_id()) for octet in character.encode("utf-8")]

    def stream(self, parts: Iterable[str]) -> Iterator[int]:
        """Ids of the best segmentation of a text that arrives in parts.

        Ids are given out as soon as nothing that follows can change them.
        """
        text, score, before, chosen = "", [0.0], [0], [0]  # the window, and for each of its boundaries the best way there
        at, source, more, full = 0, iter(parts), True, 4 * self.longest
        while True:
            while more and len(text) < full + self.longest:
                part = next(source, None)
                more = part is not None
                if part:
                    text += part
                    score += [-math.inf] * len(part)
                    before += [0] * len(part)
                    chosen += [0] * len(part)
            stop = min(full, len(text))
            self._search(text, score, before, chosen, at, stop)
            if stop == len(text):
                break
            meeting = self._meeting(score, before, stop)
            yield from self._ids(text, before, chosen, meeting)
            text, score, chosen = text[meeting:], score[meeting:], chosen[meeting:]
            before, at = [b - meeting for b in before[meeting:]], stop - meeting
            full = at + 4 * self.longest
        yield from self._ids(text, before, chosen, stop)

    def _search(self, text: str, score: list[float], before: list[int], chosen: list[int], start: int, stop: int) -> None:
        """Extend the best ways to the boundaries ``start`` to ``stop - 1`` by every piece that fits there."""
        step_to, longest, unknown, size = self.steps.get, self.longest, self.unknown, len(text)
        for at in range(start, stop):
            here = score[at]
            for end in range(at + 1, min(at + longest, size) + 1):
                if (step := step_to(text[at:end])) is None:
                    break
                if (total := here + step[1]) > score[end]:
                    score[end] = total
                    before[end] = at
                    chosen[end] = step[0]
            if here + unknown > score[at + 1]:
                score[at + 1], before[at + 1], chosen[at + 1] = here + unknown, at, -1

    @staticmethod
    def _meeting(score: list[float], before: list[int], at: int) -> int:
        """The last boundary that the best ways to all boundaries from ``at`` on share."""
        ways = {b for b in range(at, len(score)) if score[b] > -math.inf}
        while len(ways) > 1:
            last = max(ways)
            ways.remove(last)
            ways.add(before[last])
        return ways.pop()

    def _ids(self, text: str, before: list[int], chosen: list[int], stop: int) -> list[int]:
        """Ids of the best way from the start of the window to ``stop``."""
        ids = []
        while stop > 0:
            ids += [chosen[stop]] if chosen[stop] >= 0 else self.spelt(text[stop - 1])[::-1]
            stop = before[stop]
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; null counts as empty.

        No piece reaches from another character into a following space, so all ways meet
        before a word's space. The search runs word by word and its results are remembered.
        """
        if not text:
            return b""
        text = " " * len(self.dummy) + text
        if self.inner:
            return array("I", self.stream([text.replace(" ", SPACE)])).tobytes()
        words = BREAK.split(text) if "\0" in text or "  " in text else text.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.known.__getitem__, words))

    def _searched(self, word: str) -> bytes:
        """Ids of a word; a last character that no piece joins to the one before, such as a comma, is cut off first."""
        text, size = word.replace(" ", SPACE), len(word)
        if size > 4 * self.longest:
            return array("I", self.stream([text])).tobytes()
        if size > 1 and text[-2:] not in self.joined:
            return self.known[word[:-1]] + self.known[word[-1]]
        score, before, chosen = [0.0] + [-math.inf] * size, [0] * (size + 1), [0] * (size + 1)
        self._search(text, score, before, chosen, 0, size)
        return array("I", self._ids(text, before, chosen, size)).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids."""
        octets = b"".join(map(self.spelling.__getitem__, memoryview(ids).cast("I")))
        return octets.decode("utf-8", "replace")[len(self.dummy) if ids else 0:]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """One model for each Python worker."""
    return PieceModel(path)


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, the ids of the text as an array, and whether decoding gives the text again.

    Null texts count as empty and have no ids. Every row is encoded by itself, so repeated
    rows, missing doc_ids and an empty table need no special care.
    """
    path = model or tokenizer_path("piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(path)
        for batch in batches:
            at = 0
            for texts in in_slices(batch.column("text").to_pylist()):
                ids = [pieces.encode(text) for text in texts]
                exact = [pieces.decode(i) == (text or "") for i, text in zip(ids, texts)]
                stops = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(stops), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), lists, pa.array(exact)],
                                                 ["doc_id", "ids", "exact"])
                at += len(texts)

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, ids array<int>, exact boolean")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    out = encoded(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "exact")
