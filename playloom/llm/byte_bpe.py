"""Byte-level BPE with the tiktoken library and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.arrays import to_lists
from playloom.llm.expressions import to_utf8
from playloom.llm.resources import limit_arrow_batches

# Pre-tokenisation pattern for GPT-2 style vocabularies. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a match of the split pattern ends regardless of context: at the start of whitespace, and where a
# Latin, kana or Han letter is followed by a digit or a punctuation mark.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[A-Za-zぁ-ゖ一-龥])[!-@、。，]")


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to token id. A lower id means an earlier merge."""

    ranks: Mapping[bytes, int]

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Vocabulary":
        """Load a `.tiktoken` file from `directory` (default: $TOKENIZER_DIR). Executors do not need the file."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, piece_chars: int = 1 << 15
) -> DataFrame:
    """Tokenise each `text` in full and add `token_ids` and `n_tokens`, without a shuffle.

    Long texts are encoded in chunks of about `piece_chars` characters, split at boundaries that cannot affect the ids.
    Special token strings are treated as ordinary text. Null or empty text produces no tokens, invalid UTF-8 bytes
    are replaced with U+FFFD, and every row is encoded independently, regardless of its id.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or _Encoder(broadcast_ranks.value, piece_chars)
            batch_ids = [
                encoder.encode(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
            yield to_lists(
                np.concatenate(batch_ids).astype(np.int32),
                [len(ids) for ids in batch_ids],
            )

    encoded = docs.withColumn("token_ids", encode_batches(to_utf8("text")))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded` with the raw bytes of `token_ids`, preserved even if the ids end mid-character.

    The result is null if the list is null or contains a null or an out-of-vocabulary id.
    """
    limit_arrow_batches(df.sparkSession)
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = None
        for batch_ids in batches:
            encoding = encoding or _build_encoding(broadcast_ranks.value, SPLIT_PATTERN)
            yield pa.array(
                [_try_decode_bytes(encoding, ids.values) for ids in batch_ids],
                pa.binary(),
            )

    return df.withColumn("decoded", decode_batches("token_ids"))


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Yield chunks of the text, splitting at the first safe boundary after every `piece_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + piece_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], piece_chars: int):
        self._ranks = ranks
        self._piece_chars = piece_chars
        self._splitting = _build_encoding(ranks, SPLIT_PATTERN)
        self._merging: tiktoken.Encoding | None = None

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                ids
                for chunk in split_at_safe_boundaries(text, self._piece_chars)
                for ids in self._ids(chunk)
            ]
        )

    def _ids(self, chunk: str) -> list[np.ndarray]:
        if len(chunk) <= 4 * self._piece_chars:
            return [self._splitting.encode_to_numpy(chunk, disallowed_special=())]
        # A huge run of one character class overflows tiktoken's regex engine, so split here and let it only merge.
        self._merging = self._merging or _build_encoding(self._ranks, r"(?s).+")
        matches = regex.findall(SPLIT_PATTERN, chunk)
        return [
            self._merging.encode_to_numpy(match, disallowed_special=())
            for match in matches
        ]


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _try_decode_bytes(
    encoding: tiktoken.Encoding, ids: pa.Array | None
) -> bytes | None:
    if ids is None or ids.null_count:
        return None
    try:
        return encoding.decode_bytes(ids.to_numpy().tolist())
    except (KeyError, OverflowError):
        return None
