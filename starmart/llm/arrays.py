"""NumPy and Arrow helpers for vectorised processing of text batches inside a task."""

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limits task memory: intermediate arrays are tens of times larger than the text slice being processed.
SLICE_BYTES = 2 << 20

# Maps every ASCII byte that isn't a letter to a space.
_LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed `target_size` by at most their last row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // target_size
    return itertools.starmap(
        slice,
        itertools.pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(sizes)]
        ),
    )


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text array into slices of about `target_bytes` bytes. Individual texts are never split."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to size-limited slices of each text batch."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in slice_texts(texts, target_bytes):
                yield func(texts[text_slice])

    return F.arrow_udf(process_batches, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, preserving order."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings, and their offsets."""
    _, offsets, data = (strings := strings.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null strings, and the length of each string."""
    joined = utf8_bytes(strings)[0].tobytes().decode()
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(strings).to_numpy(),
    )


def lower_case_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace every character that is not a Unicode letter or mark with a space."""
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " ")
    )
    return strings_from_utf8(_LETTER_BYTES[data], offsets)


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch, in order: word i is `vocabulary[codes[i]]`, from text `rows[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(non_empty).dictionary_encode()
        rows = pc.list_parent_indices(word_lists).filter(non_empty)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy())
