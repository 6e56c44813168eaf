"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges characters, always choosing the leftmost pair that forms the highest-scoring piece.
Mapping each byte to a character, scoring by negative rank and disabling normalisation makes this
equivalent to byte-level BPE. The model is serialised directly from the vocabulary, without training.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from plotmill.llm.batches import Columns, as_lists, as_strings, with_arrow_columns
from plotmill.llm.vocabularies import BoundedCache

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The reference tokenizer for these vocabularies
# pre-tokenizes with Unicode 16, so it treats them as unassigned.
_POST_UNICODE_16_HEX = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2
    1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_POST_UNICODE_16_RANGES = re.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_HEX
)
_POST_UNICODE_16_PATTERN = re.compile(
    f"[{_POST_UNICODE_16_RANGES[0]}-{_POST_UNICODE_16_RANGES[-1]}](?<=[{_POST_UNICODE_16_RANGES}])"
)
_NONCHARACTER = "\uffff"

# Visible ASCII maps to itself. Other bytes are offset by 256 to avoid whitespace and control characters.
_TO_CHARACTER = {byte: byte if 32 < byte < 127 else byte + 256 for byte in range(256)}
_TO_BYTE = {character: byte for byte, character in _TO_CHARACTER.items()}

# SentencePiece requires an unknown piece. No byte sequence maps to this one.
_UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``token_ids``. Null and empty texts produce no tokens; special tokens are encoded as plain text."""
    bc_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_texts(texts: pa.Array) -> Columns:
        encoded = [bc_tokenizer.value.encode(text) for text in as_strings(texts)]
        return [as_lists(np.concatenate(encoded), [len(ids) for ids in encoded])]

    return with_arrow_columns(docs, encode_texts, "token_ids array<int>", "text")


def decode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end in a partial UTF-8 character.

    A null list decodes to empty bytes. A list containing a null or out-of-vocabulary ID decodes to null.
    """
    bc_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return with_arrow_columns(
        docs,
        lambda ids: [bc_tokenizer.value.decode(ids)],
        "decoded binary",
        "token_ids",
    )


class ByteBpe:
    """Byte-level BPE tokenizer. Only the serialised model, ranks and split pattern are sent to executors."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) > 2**24
        ):
            raise ValueError(
                "Every byte needs a rank, and a 32-bit float must hold each rank exactly."
            )
        ranks = {token: rank for token, rank in ranks.items() if token}
        self.model = serialise_model(ranks)
        self.ranks = list(ranks.values())
        self.pattern = pattern

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __getstate__(self) -> dict:
        return {"model": self.model, "ranks": self.ranks, "pattern": self.pattern}

    def encode(self, text: str) -> np.ndarray:
        if _POST_UNICODE_16_PATTERN.search(text):
            matches = self._splitter.finditer(
                _POST_UNICODE_16_PATTERN.sub(_NONCHARACTER, text)
            )
            pre_tokens = [text[match.start() : match.end()] for match in matches]
        else:
            pre_tokens = self._splitter.findall(text, concurrent=False)
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, pre_tokens)), "<i4"
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        piece_ids = pc.index_in(
            id_lists.flatten(), pa.array(self.ranks, id_lists.type.value_type)
        )
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pc.binary_join(as_lists(self._piece_bytes.take(piece_ids), sizes), b"")

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _packed_ids(self) -> BoundedCache:
        return BoundedCache(self._merge)

    @cached_property
    def _piece_bytes(self) -> pa.Array:
        pieces = map(self._processor.id_to_piece, range(len(self.ranks)))
        return pa.array(
            [piece.translate(_TO_BYTE).encode("latin-1") for piece in pieces]
        )

    def _merge(self, pre_token: str) -> bytes:
        mapped_text = pre_token.encode().decode("latin-1").translate(_TO_CHARACTER)
        # Encode an in-vocabulary pre-token as a single token, even if BPE merges would not produce it.
        piece_id = self._processor.piece_to_id(mapped_text)
        piece_ids = (
            [piece_id]
            if piece_id < len(self.ranks)
            else self._processor.encode(mapped_text)
        )
        return struct.pack(
            f"<{len(piece_ids)}i", *map(self.ranks.__getitem__, piece_ids)
        )


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise the vocabulary as a SentencePiece ``ModelProto``. Field numbers follow its published schema."""
    pieces = [
        _encode_message(
            {
                1: token.decode("latin-1").translate(_TO_CHARACTER).encode(),
                2: float(-rank),
            }
        )
        for token, rank in ranks.items()
    ]
    unknown_piece = _encode_message({1: _UNKNOWN_PIECE.encode(), 3: 2})  # type: UNKNOWN
    trainer_spec = _encode_message({3: 2})  # model_type: BPE
    normaliser_spec = _encode_message(
        {1: b"identity", 3: 0, 4: 0, 5: 0}
    )  # spaces are not added, removed or escaped
    return b"".join(
        _encode_message({1: piece}) for piece in [*pieces, unknown_piece]
    ) + _encode_message({2: trainer_spec, 3: normaliser_spec})


def _encode_message(fields: Mapping[int, bytes | float | int]) -> bytes:
    """Encode fields in the Protocol Buffers wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
