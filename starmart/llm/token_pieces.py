"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import functools
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.arrays import lengths_to_offsets, positions_in_runs, slice_texts
from starmart.llm.columns import sanitize_text

TOKEN_TYPE = np.dtype("<u4")

# The pre-tokenization regex that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Outside Latin, Greek, Cyrillic and general punctuation, the two libraries' Unicode versions may disagree.
_OTHER_SCRIPTS = r"[^\x{0}-\x{52f}\x{2000}-\x{206f}]"
# tiktoken's regex engine overflows its stack on very long runs of a single character class.
_MAX_FAST_PATH_LENGTH = 400_000


class TextEncoder:
    """Encode texts to token ids using a `tokenizers` file, without adding special tokens.

    Plain byte-level BPE uses tiktoken with the same vocabulary, which is five times as fast. Other tokenizer
    types, and texts on which the two libraries could differ, fall back to `tokenizers`.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._ranks = _byte_level_ranks(definition)
        added_token_patterns = (
            re.escape(token["content"]) for token in definition["added_tokens"]
        )
        self._unusual = "|".join([_OTHER_SCRIPTS, *added_token_patterns])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        fallback_mask = pc.match_substring_regex(texts, self._unusual).to_pylist()
        return [
            (
                np.array(
                    self._general.encode(text, add_special_tokens=False).ids, TOKEN_TYPE
                )
                if needs_fallback
                or self._ranks is None
                or len(text) > _MAX_FAST_PATH_LENGTH
                else self._fast.encode_to_numpy(text, disallowed_special=())
            )
            for text, needs_fallback in zip(texts.to_pylist(), fallback_mask)
        ]

    @functools.cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    # The file represents printable bytes as themselves, and all others as code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + index: byte for index, byte in enumerate(unprintable)}
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    byte_tokens = [token for token in model["vocab"] if len(token) == 1]
    if len(byte_tokens) != 256 or np.any(
        np.diff([model["vocab"][token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in byte_tokens + merged_tokens
    }


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece`, `start`, `length` and `token_ids` (packed little-endian uint32).

    `end_id` is appended to each document, so null or empty text yields only that id. Only documents longer than
    `capacity` are split: the first piece holds the remainder and all others are full. Every row is a document, even
    with a duplicate or null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    encoder = TextEncoder(tokenizer_file)
    end_token = np.array([end_id], TOKEN_TYPE)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_texts(batch["text"]):
                encoded = encoder.encode(batch["text"][batch_slice])
                tokens = np.concatenate(
                    [ids for document in encoded for ids in (document, end_token)],
                    dtype=TOKEN_TYPE,
                )
                doc_lengths = np.array([len(document) + 1 for document in encoded])
                yield _build_piece_batch(
                    batch["doc_id"][batch_slice], tokens, doc_lengths, capacity
                )

    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, tokens: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = positions_in_runs(piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    offsets = (lengths_to_offsets(end - start) * TOKEN_TYPE.itemsize).astype(np.int32)
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(piece_index),
        [None, pa.py_buffer(offsets), pa.py_buffer(tokens)],
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        start,
        end - start,
        token_ids,
    ]
    return pa.record_batch(
        columns, names=["doc_id", "piece", "start", "length", "token_ids"]
    )
