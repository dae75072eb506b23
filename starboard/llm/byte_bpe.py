"""Byte-level BPE encoding and decoding with a sentencepiece model built from ranks.

The vocabulary is a rank file (one base64 token and its rank per line).  Each
byte is written as one printable character, each token becomes a piece with the
score ``-rank``, and the model is serialised directly, with identity
normalisation; nothing is trained.  Texts are cut into pre-tokens by the split
pattern, pre-tokens are encoded one by one, and ids are decoded by the inverse
mapping.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from starboard.config import ship_package
from starboard.llm.hashing import slices

#: Splits a text into pre-tokens; published with the vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Pre-tokens remembered by a task before it forgets them all.
_CACHE_SIZE = 350_000

#: Text handled at once by a task.
_SLICE_BYTES = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


#: One visible character per byte value; no white space, which sentencepiece treats specially.
BYTE_CHARS = [chr(0x4E00 + b) for b in range(256)]
_TO_CHARS = dict(enumerate(BYTE_CHARS))


def _chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_CHARS)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _bytes(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model; piece ``rank + 1`` is the token of that rank.

    Field numbers are those of the public sentencepiece model format.
    """
    def piece(text: str, score: float, kind: int) -> bytes:
        return _bytes(1, _bytes(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score)
                      + _number(3, kind))

    normal, unknown, bpe = 1, 2, 2
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must count up from 0 without gaps")
    trainer = _number(3, bpe) + _number(4, len(tokens) + 1) + _number(40, 0)
    trainer += b"".join(_number(field, 2**64 - 1) for field in (41, 42, 43))  # no other special ids
    normalizer = _bytes(1, b"identity") + b"".join(_number(field, 0) for field in (3, 4, 5))
    return (piece("<unk>", 0.0, unknown)
            + b"".join(piece(_chars(t), -float(rank), normal) for rank, t in enumerate(tokens))
            + _bytes(2, trainer) + _bytes(3, normalizer))


class ByteBpe:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern)
        from_chars = {ord(c): b for b, c in enumerate(BYTE_CHARS)}
        self._tokens = [self._pieces.id_to_piece(i).translate(from_chars).encode("latin-1")
                        for i in range(1, self._pieces.get_piece_size())]
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids.  Texts that come together share the work on new pre-tokens."""
        parts = [self._split.findall(text) for text in texts]
        distinct = set().union(*parts)
        new = list(distinct.difference(self._known))
        if len(self._known) + len(new) > _CACHE_SIZE:
            self._known.clear()
            new = list(distinct)
        encoded = self._pieces.encode([_chars(p.encode()) for p in new], num_threads=1)
        for part, ids in zip(new, encoded):
            self._known[part] = struct.pack(f"<{len(ids)}I", *[i - 1 for i in ids])
        return [b"".join(map(self._known.__getitem__, p)) for p in parts]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The UTF-8 bytes behind each row of ids."""
        return [b"".join(map(self._tokens.__getitem__, memoryview(i).cast("I"))) for i in ids]


_LOADED: dict[bytes, ByteBpe] = {}


def _loaded(model: bytes, pattern: str) -> ByteBpe:
    key = hashlib.sha256(model + pattern.encode()).digest()
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(model, pattern)
    return _LOADED[key]


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _coded(docs: DataFrame, ranks: dict[bytes, int], pattern: str, decode: bool) -> DataFrame:
    ship_package(docs.sparkSession)
    model = sentencepiece_model(ranks)
    names = ["doc_id", "ids", "decoded"][:2 + decode]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(model, pattern)
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                ids = coder.encode([text or "" for text in part.column("text").to_pylist()])
                columns = [ids, coder.decode(ids)] if decode else [ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(c, pa.binary()) for c in columns]], names)

    schema = f"doc_id {_id_type(docs)}, ids binary" + ", decoded binary" * decode
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids``: each whole text as token ids (packed little-endian uint32).

    A NULL text is encoded as the empty text, which has no tokens.  One row per
    input row, repeated ones included; other columns are ignored.
    """
    return _coded(docs, ranks, pattern, decode=False)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids, decoded``: ``encode_documents``, with the UTF-8 bytes that the ids decode to.

    One task does both, so each executor holds the model once per core.
    """
    return _coded(docs, ranks, pattern, decode=True)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids, decoded``: the UTF-8 bytes behind each row's packed ``ids`` (NULL: none)."""
    ship_package(encoded.sparkSession)
    model = sentencepiece_model(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(model, SPLIT_PATTERN)
        for batch in batches:
            for part in slices(batch, "ids", _SLICE_BYTES):
                decoded = coder.decode([ids or b"" for ids in part.column("ids").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return (encoded.select("doc_id", "ids")
            .mapInArrow(rows, f"doc_id {_id_type(encoded)}, ids binary, decoded binary"))
