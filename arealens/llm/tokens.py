"""Fast encoding of whole texts with a byte-level BPE tokenizer."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

from tokenizers import Tokenizer

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores

#: How a byte-level vocabulary writes bytes: printable Latin-1 characters as they are, the others from U+0100 on.
HIDDEN = [byte for byte in range(256) if not (33 <= byte < 127 or 161 <= byte < 256 and byte != 173)]
BYTES = {byte: 256 + n for n, byte in enumerate(HIDDEN)}
SPACE = chr(BYTES[32])
BREAK, WIDE_GAP = re.compile(r"(?<=\S)(?= )"), re.compile(r"\s ")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """File ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Cut a text where a space follows another character than white space.

    No token of a byte-level BPE reaches over such a place, so the pieces can be
    encoded one by one. Special tokens hold no space and stay whole.
    """
    if "\0" in text or WIDE_GAP.search(text):
        return BREAK.split(text)
    return text.replace(" ", "\0 ").split("\0")


class Encoder(dict):
    """Encodes texts piece by piece and remembers the ids of up to ``limit`` pieces.

    Natural text repeats most of its words, so few pieces reach the tokenizer. Once half of the memory
    is full, only pieces that come a second time are added. Those made of
    letters or digits are one word for its split pattern and go straight to its BPE model, and
    punctuation after letters is a word of its own. So is a line end between two other characters than white
    space: the piece around it is put together each time, as hardly any comes twice.
    """

    def __init__(self, path: str, limit: int):
        super().__init__()
        self.limit, self.tokenizer = limit, Tokenizer.from_file(path)
        self.seen = bytearray(1 << 23)
        self.model = self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        bare = piece[1:] if piece[:1] == " " else piece
        if bare.isalpha() or bare.isdecimal():
            word = piece.replace(" ", SPACE) if piece.isascii() else piece.encode("utf-8").decode("latin-1").translate(BYTES)
            ids = array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
        elif 0 < (at := piece.find("\n")) < len(piece) - 1 and not (piece[at - 1].isspace() or piece[at + 1].isspace()):
            return self[piece[:at]] + self["\n"] + self[piece[at + 1:]]
        elif (word := bare.rstrip(punctuation)) != bare and word.isalpha():
            tail = len(word) - len(bare)
            ids = self[piece[:tail]] + self[piece[tail:]]
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) < self.limit:
            mark = hash(piece) % len(self.seen)
            if self.seen[mark] or 2 * len(self) < self.limit:
                self[piece] = ids
            self.seen[mark] = 1
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        return [b"".join(map(self.__getitem__, pieces(text or ""))) for text in texts]


@lru_cache(maxsize=1)
def encoder(path: str, limit: int = 150_000) -> Encoder:
    """One encoder for each Python worker; 100,000 pieces take about 20 MB."""
    return Encoder(path, limit)


def in_slices(texts: Iterable[str | None], characters: int = 1 << 20) -> Iterator[list[str | None]]:
    """Group texts so that a group has about ``characters`` characters or one text."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group
