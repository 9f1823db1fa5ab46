"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary writes each byte as one printable character. Encoding goes
through the tokenizers library; decoding turns the characters of the tokens
back into bytes and reads these as UTF-8 only when all are joined, so tokens
may end inside a character.

No token crosses the border between a visible character and the space after
it. Texts are cut there, and a task encodes each different piece once.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from erpmart.llm.texts import Texts, map_texts

# Different pieces after which a task's memory of their tokens begins to forget
# those it has not met lately.
REMEMBERED = 800_000

_HIDDEN_BORDER = re.compile(r"\s ")
_BORDER = re.compile(r"(?<=\S)(?= )")
# A text's first piece, which has no space before it, is a tuple of one string;
# any other is a string, without its space.
Piece = str | tuple[str]


def byte_characters() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves; the others follow from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Spelled:
    """Byte strings by number, to write out long sequences of numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.array([len(x) for x in strings], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def write(self, numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined strings of ``numbers``, and where each range between ``bounds`` begins in them."""
        sizes = self.sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))
        source = np.repeat(self.starts[numbers] - ends[:-1], sizes)
        source += np.arange(ends[-1])
        return self.data[source], ends[bounds]


class ByteTokenizer:
    """Encoder and decoder for a vocabulary file of the tokenizers library, given as text."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        byte_of = byte_characters()
        ids = self.tokenizer.get_vocab(with_added_tokens=False)
        tokens = [b""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            tokens[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.tokens = Spelled(tokens)
        self.recent: dict[Piece, bytes] = {}
        self.older: dict[Piece, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and each text's range; names of special tokens are ordinary text."""
        cut = [self._cut(text) for text in texts]
        known = self._encode_pieces({piece for pieces in cut for piece in pieces})
        parts = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        bounds = np.append(0, np.cumsum([len(x) // 4 for x in parts]))
        return np.frombuffer(b"".join(parts), np.int32), bounds.astype(np.int64)

    def _encode_pieces(self, pieces: set[Piece]) -> dict[Piece, bytes]:
        """Ids of each piece, as the bytes of 32-bit integers."""
        if len(self.recent) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        known, missing = {}, []
        for piece in pieces:
            ids = self.recent.get(piece) or self.older.get(piece)
            if ids is None:
                missing.append(piece)
            else:
                known[piece] = ids
        for start in range(0, len(missing), 1000):
            part = missing[start : start + 1000]
            encoded = self.tokenizer.encode_batch_fast([" " + x if isinstance(x, str) else x[0] for x in part], add_special_tokens=False)
            for piece, found in zip(part, encoded, strict=True):
                known[piece] = array("i", found.ids).tobytes()
        self.recent.update(known)
        return known

    @staticmethod
    def _cut(text: str) -> list[Piece]:
        """Pieces of the text: the first, marked as such, and the others without the space they begin with."""
        if not text:
            return []
        if _HIDDEN_BORDER.search(text) or text[0] == " ":
            first, *others = _BORDER.split(text)
            return [(first,), *[piece[1:] for piece in others]]
        first, *others = text.split(" ")
        return [(first,), *others]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for, incomplete characters included."""
        return self.tokens.write(np.asarray(ids, np.int64), np.zeros(1, np.int64))[0].tobytes()

    def starts(self, ids: np.ndarray) -> np.ndarray:
        """Position in the text of the character in which each token begins."""
        data = np.frombuffer(self.decode(ids), np.uint8)
        sizes = self.tokens.sizes[ids]
        characters = np.cumsum((data & 0xC0) != 0x80) - 1
        return characters[np.cumsum(sizes) - sizes]


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> ByteTokenizer:
    return ByteTokenizer(vocabulary)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; tasks get it from the driver and need no such file."""
    return Path(path).read_text(encoding="utf-8")


def text_list(texts: Texts) -> list[str]:
    data, offsets = texts.data.tobytes(), texts.offsets.tolist()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:], strict=False)]


def encode_texts(df: DataFrame, text_col: str, vocabulary: str, offsets: bool = True) -> DataFrame:
    """Add ``token_ids`` to every row; a null text has no tokens.

    With ``offsets`` also ``token_starts``, the position of the character in
    which each token begins.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make_worker():
        tokenizer = _tokenizer(shared.value)

        def encode(texts: Texts) -> list:
            ids, bounds = tokenizer.encode(text_list(texts))
            columns = [ids]
            if offsets:
                columns.append(np.concatenate([ids[:0], *(tokenizer.starts(ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False))]))
            return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in columns]

        return encode

    return map_texts(df, text_col, "token_ids array<int>" + ", token_starts array<int>" * offsets, make_worker)


def decode_tokens(df: DataFrame, ids_col: str, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text of the tokens in ``ids_col``, to every row; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(lists):
        tokenizer = _tokenizer(shared.value)
        return lists.map(lambda ids: tokenizer.decode([] if ids is None else ids).decode("utf-8", "replace"))

    return df.withColumn("decoded", decode(ids_col))


def round_trip_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """For every document the number of tokens and digests of its ids and of the bytes they decode to."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def make_worker():
        tokenizer = _tokenizer(shared.value)
        decimal = Spelled([b"%d " % i for i in range(len(tokenizer.tokens.sizes))])

        def digests(texts: Texts) -> list:
            ids, bounds = tokenizer.encode(text_list(texts))
            found = [np.diff(bounds)]
            for spelled, gap in ((decimal, 1), (tokenizer.tokens, 0)):
                data, ends = spelled.write(ids, bounds)
                digests = [sha256(data[a : max(a, b - gap)]).hexdigest() for a, b in zip(ends, ends[1:], strict=False)]
                found.append(pa.array(digests, pa.string()))
            return found

        return digests

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(documents.select("doc_id", "text"), "text", schema, make_worker, keep=["doc_id"])


def default_vocabulary(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_vocabulary(f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
