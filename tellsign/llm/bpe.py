"""Byte-level BPE encoding and decoding, compatible with tiktoken's ``encode_ordinary``.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training data
loaders memory-map. Null text is treated as empty and produces no tokens. Special tokens are not
recognized and are encoded as ordinary text. Runtime is linear in the text length, even for a single
word of millions of bytes. Ties between merges are resolved leftmost first. No shuffle is required,
and empty input produces empty output.
"""

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.llm.transducer import TOKEN_STRUCT, Merge, Transducer, derive_merges
from tellsign.llm.utf8 import Utf8StreamDecoder
from tellsign.llm.workers import CHUNK_BYTES, flatten_bytes, map_bytes, map_texts

# Pre-tokenization pattern for GPT-2-style vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_PIECE_CACHE_SIZE = 80_000
_MAX_CACHED_PIECE_LENGTH = 64
_DECODE_CHUNK_BYTES = 4096 * TOKEN_STRUCT.size


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and merge rules. Serialized with the tasks, so executors do not need the file."""

    digest: str
    pattern: str
    ranks: dict[bytes, int] = field(compare=False, repr=False)
    merges: list[Merge] = field(compare=False, repr=False)


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load base64 tokens and their ranks from a local file, by default in ``$TOKENIZER_DIR``."""
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    ).read_bytes()
    entries = (line.split() for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return Vocabulary(
        hashlib.sha256(content).hexdigest(), pattern, ranks, derive_merges(ranks)
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as packed token ids."""

    def encode_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(codec_for(vocabulary).encode, texts.to_pylist()), pa.binary()
        )

    return map_texts(encode_chunk, text, "binary")


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids. Null decodes to an empty string; an unknown id fails the job."""

    def decode_chunk(packed: pa.Array) -> pa.Array:
        return pa.array(
            map(codec_for(vocabulary).decode, packed.to_pylist()), pa.string()
        )

    return map_bytes(decode_chunk, F.coalesce(token_ids, F.lit(b"")), "string")


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode in a single UDF, returning a struct of ``token_ids`` and ``decoded``."""

    def round_trip_chunk(texts: pa.Array) -> pa.Array:
        codec = codec_for(vocabulary)
        packed = [codec.encode(text) for text in texts.to_pylist()]
        fields = [
            pa.array(packed, pa.binary()),
            pa.array(map(codec.decode, packed), pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    return map_texts(
        round_trip_chunk, text, "struct<token_ids: binary, decoded: string>"
    )


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.octet_length(token_ids) / TOKEN_STRUCT.size).cast("long")


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns. Duplicate rows are preserved."""
    encoded_df = docs.withColumn("token_ids", encode(text_col, vocabulary))
    return encoded_df.withColumn("n_tokens", token_count("token_ids"))


class Codec:
    """Per-process encoder and decoder for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._pattern = regex.compile(vocabulary.pattern)
        self._tokens_of = _PieceCache(
            Transducer(vocabulary.ranks, vocabulary.merges)
        ).__getitem__
        tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
        self._spellings = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def encode(self, utf8: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        text = utf8.decode(errors="replace")
        if len(text) <= CHUNK_BYTES:
            return b"".join(map(self._tokens_of, self._pattern.findall(text)))
        # Iterate lazily over long texts: a list of all pieces would use many times their memory.
        packed = bytearray()
        for piece in self._pattern.finditer(text):
            packed += self._tokens_of(piece[0])
        return bytes(packed)

    def decode(self, packed: bytes) -> str:
        """Decode packed token ids to text."""
        offsets = range(0, len(packed), _DECODE_CHUNK_BYTES)
        return "".join(
            self.stream(
                packed[offset : offset + _DECODE_CHUNK_BYTES] for offset in offsets
            )
        )

    def stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Incrementally decode chunks of packed token ids, flushing buffered bytes at the end."""
        decoder = Utf8StreamDecoder()
        for packed in chunks:
            token_bytes = self._spellings.take(
                pa.array(np.frombuffer(packed, TOKEN_STRUCT.format))
            )
            if token_bytes.null_count:
                raise IndexError("a token id is not in the vocabulary")
            yield decoder.feed(flatten_bytes(token_bytes)[0].tobytes())
        yield decoder.close()


@lru_cache(maxsize=2)
def codec_for(vocabulary: Vocabulary) -> Codec:
    """Return a codec cached per process, so later tasks on a worker reuse its transducer states."""
    return Codec(vocabulary)


class _PieceCache(dict):
    """Bounded cache of token ids for short pieces, since frequent words make up most of a text."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        tokens = self._transducer.encode(piece.encode())
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _PIECE_CACHE_SIZE:
                self.clear()
            self[piece] = tokens
        return tokens
