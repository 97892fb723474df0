"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

The rank file is read on the driver and serialized with the tasks, so executors need neither the file
nor network access. Neither encoding nor decoding requires a shuffle.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from ridegain.llm.batches import make_batch_udf

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the 50k rank files. Each match is encoded independently.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# PATTERN has no lookbehind and no match crosses from non-whitespace to whitespace, so splitting here preserves tokens.
SAFE_BOUNDARY = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
LAST_LONG_SPACE_MATCH = regex.compile(
    r"\p{White_Space}{1000,}(?!\P{White_Space})", regex.REVERSE
)
CHUNK_CHARS = 32_768


class Tokenizer:
    """A BPE tokenizer for one vocabulary. Special token strings are encoded as ordinary text.

    Args:
        rank_file: Path to a file with one base64 token and its rank per line. Defaults to `DEFAULT_RANK_FILE` in
            the directory set by the TOKENIZER_DIR environment variable.
        piece_chars: Target chunk size. Longer texts are split at the first safe boundary after this many characters.
    """

    def __init__(
        self, rank_file: str | None = None, piece_chars: int = CHUNK_CHARS
    ) -> None:
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        self._encoding = self._with_pattern(PATTERN)
        self._piece_chars = piece_chars

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids. Null texts produce an empty list."""
        return pa.array(
            [self._ids(text or "") for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or null if the list is null or contains a null or unknown id."""
        return pa.array([self._bytes(ids.values) for ids in id_lists], pa.binary())

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := SAFE_BOUNDARY.search(text, start + self._piece_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _ids(self, text: str) -> np.ndarray:
        return np.concatenate(
            [np.array(self._piece_ids(chunk), np.int32) for chunk in self._pieces(text)]
        )

    def _piece_ids(self, chunk: str) -> list[int]:
        """Encode a chunk, handling a very long whitespace run separately to avoid a regex stack overflow in tiktoken."""
        encode_text = self._encoding.encode_ordinary
        space_match = len(
            chunk
        ) > 2 * self._piece_chars and LAST_LONG_SPACE_MATCH.search(chunk)
        if not space_match:
            return encode_text(chunk)
        encode_unsplit = self._with_pattern("(?s).+").encode_ordinary
        return (
            encode_text(chunk[: space_match.start()])
            + encode_unsplit(space_match[0])
            + encode_text(chunk[space_match.end() :])
        )

    def _bytes(self, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return self._encoding.decode_bytes(ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row's full `text`, adding or replacing the `token_ids` column.

    Null and empty texts produce an empty array. Duplicate rows are preserved, and empty input returns empty output.
    """
    return docs.withColumn(
        "token_ids", make_batch_udf(tokenizer.encode, "array<int>")("text")
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is null unless every id is in the vocabulary.

    The bytes are not converted to a string, since a slice of token ids may start or end inside a multi-byte character.
    """
    return df.withColumn(
        "decoded", make_batch_udf(tokenizer.decode, "binary")("token_ids")
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply `encode` and then `decode` in a single UDF call."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
        )

    result = make_batch_udf(
        encode_and_decode, "struct<token_ids: array<int>, decoded: binary>"
    )("text")
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
