"""Build shingle (word n-gram) sets, with corpus-wide document frequencies computed per hash range.

N-grams are range-partitioned into fragments by their 64-bit hash. Each batch of documents deduplicates its n-grams
before the shuffle, so even one found in a third of the corpus is sent only once per batch. Each fragment returns the
n-grams that occur in more than one document. The rest can't contribute to any overlap and are dropped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.arrays import (
    Words,
    flatten_lists,
    hash_strings,
    list_lengths,
    to_list_array,
    mix_hashes,
    lengths_to_offsets,
    positions_in_runs,
    run_start_mask,
    slice_texts,
)
from starmart.llm.columns import document_key, alias_columns, sanitize_text
from starmart.sources.scratch import materialize

# Bounds on the input text size per fragment, which limit a fragment to about a million n-grams.
MIN_FRAGMENT_BYTES = 64 << 10
MAX_FRAGMENT_BYTES = 6 << 20
# Target fragments per shuffle partition, within those bounds. Using several reduces skew from hash partitioning.
FRAGMENTS_PER_TASK = 3
# Documents within a batch are identified by 16-bit indices.
_MAX_BATCH_DOCUMENTS = 2**15
_MULTIPLE_DOCUMENTS = -1
# The length of a set's bitmap, in 64-bit words.
BITMAP_WORDS = 8

_DOCUMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
    }
)
# A message holds one batch's n-grams for one fragment. Each batch also emits a metadata message with a unique negative
# fragment id, holding its documents and the postings of n-grams shared within the batch.
_MESSAGE_SCHEMA = pa.schema(
    {
        "fragment": pa.int64(),
        "batch": pa.int64(),
        "hashes": pa.list_(pa.int64()),
        "holders": pa.list_(pa.int16()),
        "counts": pa.list_(pa.int32()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)


def shingle_sets(
    docs: DataFrame, doc_id: str, text: str, width: int, percent: int, segments: int
) -> DataFrame:
    """Materialize one row per row of `docs`, with its key and the `size` and 128-bit `digest` of its shingle set.

    A set that shares at least `percent` of its n-grams with other rows also includes those n-grams, split into
    `segments` hash ranges, and their `prefix`: enough of the rarest, in ascending frequency, that any similar set
    must contain one of them. `shared` is the number of n-grams in the segments, each of which flips one bit of the
    `bitmap`. Equal-sized sets that differ only in n-grams unique to them match the same sets; if they also match
    each other, they have the same `family`.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.select(
        *alias_columns(document_key(doc_id, text)), sanitize_text(text).alias("text")
    )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    target_bytes = (
        text_bytes
        / FRAGMENTS_PER_TASK
        / int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    num_fragments = math.ceil(
        text_bytes / min(max(target_bytes, MIN_FRAGMENT_BYTES), MAX_FRAGMENT_BYTES)
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            _split_batches(batches), TaskContext.get().partitionId() << 32
        ):
            yield from _build_messages(batch, batch_id, width, num_fragments)

    def build_sets(messages: pa.Table) -> pa.Table:
        return _build_batch_sets(messages, percent, segments)

    # Sort so that a retried task produces the same batches as the original attempt.
    messages_df = texts.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
        emit_messages, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    shared_shingles = materialize(
        messages_df.groupBy("fragment").applyInArrow(
            _count_shared_shingles, messages_df.schema
        )
    )
    schema = "doc_id long, text_hash long, size long, digest binary"
    schema += ", shared long, segments array<array<long>>, prefix array<long>, bitmap array<long>, family binary"
    return materialize(
        shared_shingles.groupBy("batch").applyInArrow(build_sets, schema)
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_texts(batch["text"]):
            for start in range(
                batch_slice.start, batch_slice.stop, _MAX_BATCH_DOCUMENTS
            ):
                yield batch[start : min(start + _MAX_BATCH_DOCUMENTS, batch_slice.stop)]


def _hash_to_fragment(hashes: np.ndarray, num_fragments: int) -> np.ndarray:
    """Map each hash to one of `num_fragments` equal ranges of the signed 64-bit integers."""
    return ((hashes >> 32) + 2**31) * num_fragments >> 32


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (n-gram hash, row index) pairs. A text shorter than `width` words is one n-gram."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    word_counts = np.bincount(words.rows, minlength=len(texts))
    padded = np.zeros(len(word_hashes) + width * len(texts), np.uint64)
    padded[np.arange(len(word_hashes)) + width * words.rows] = word_hashes
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = mix_hashes(hashes + padded[offset : offset + len(hashes)])
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    rows = np.repeat(np.arange(len(texts), dtype=np.int16), shingle_counts)
    hashes = hashes.view(np.int64)[
        lengths_to_offsets(word_counts + width)[rows]
        + positions_in_runs(shingle_counts)
    ]
    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    is_distinct = run_start_mask(hashes) | run_start_mask(rows)
    return hashes[is_distinct], rows[is_distinct]


def _build_messages(
    batch: pa.RecordBatch, batch_id: int, width: int, num_fragments: int
) -> Iterator[pa.RecordBatch]:
    hashes, rows = _distinct_shingles(batch["text"], width)
    run_starts = np.flatnonzero(run_start_mask(hashes))
    counts = np.diff(run_starts, append=len(hashes))
    fragment_ids, lengths = np.unique(
        _hash_to_fragment(hashes[run_starts], num_fragments), return_counts=True
    )
    holders = np.where(counts == 1, rows[run_starts], _MULTIPLE_DOCUMENTS)
    yield _build_message_batch(
        fragment_ids,
        np.full(len(fragment_ids), batch_id),
        lengths,
        hashes[run_starts],
        holders,
        counts,
    )

    documents = [
        batch["doc_id"],
        batch["text_hash"],
        np.bincount(rows, minlength=len(batch)),
    ]
    documents = pa.StructArray.from_arrays(
        [*documents, _compute_digests(hashes, rows, len(batch))],
        fields=list(_DOCUMENT_TYPE),
    )
    is_shared = np.repeat(counts > 1, counts)
    lists = [
        to_list_array(values, [len(values)])
        for values in (hashes[is_shared], rows[is_shared], documents)
    ]
    yield pa.record_batch(
        [[-1 - batch_id], [batch_id], lists[0], lists[1], [[]], lists[2]],
        schema=_MESSAGE_SCHEMA,
    )


def _build_message_batch(
    fragment_ids: np.ndarray,
    batches: np.ndarray,
    lengths: np.ndarray,
    hashes: np.ndarray,
    holders: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    # Counts are only used to rank n-grams by rarity, so clamping the largest to int32 is safe.
    counts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)
    lists = [to_list_array(values, lengths) for values in (hashes, holders, counts)]
    null_documents = pa.nulls(len(lengths), pa.list_(_DOCUMENT_TYPE))
    return pa.record_batch(
        [fragment_ids, batches, *lists, null_documents], schema=_MESSAGE_SCHEMA
    )


def _compute_digests(hashes: np.ndarray, rows: np.ndarray, row_count: int) -> pa.Array:
    halves = np.zeros((2, row_count), np.uint64)
    np.add.at(halves[0], rows, hashes.view(np.uint64))
    np.add.at(halves[1], rows, mix_hashes(hashes.view(np.uint64)))
    return _as_bytes(halves.T)


def _as_bytes(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _count_shared_shingles(messages: pa.Table) -> pa.Table:
    """Filter a fragment's messages to n-grams found in multiple documents, with their corpus-wide counts."""
    if messages["fragment"][0].as_py() < 0:
        return messages
    hashes = flatten_lists(messages["hashes"])
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes, flatten_lists(messages["counts"]))[codes]
    is_shared = counts > 1
    lengths = np.add.reduceat(
        is_shared,
        lengths_to_offsets(list_lengths(messages["hashes"]))[:-1],
        dtype=np.int64,
    )
    fragment_ids, batch_ids = (
        messages[name].to_numpy()[lengths > 0] for name in ("fragment", "batch")
    )
    entries = (
        hashes[is_shared],
        flatten_lists(messages["holders"])[is_shared],
        counts[is_shared],
    )
    return pa.table(
        _build_message_batch(fragment_ids, batch_ids, lengths[lengths > 0], *entries)
    )


def _build_batch_sets(messages: pa.Table, percent: int, segments: int) -> pa.Table:
    documents = pa.Table.from_struct_array(pc.list_flatten(messages["documents"]))
    hashes = flatten_lists(messages["hashes"])
    rows = flatten_lists(messages["holders"]).astype(np.int64)
    shared_counts = np.bincount(
        rows[rows != _MULTIPLE_DOCUMENTS], minlength=len(documents)
    )
    sizes = documents["size"].to_numpy()
    min_overlap = np.maximum(-(-sizes * percent // 100), 1)
    shared_counts[shared_counts < min_overlap] = 0
    keep_indices = np.flatnonzero(
        (rows != _MULTIPLE_DOCUMENTS) & (shared_counts[rows] > 0)
    )
    keep_indices = keep_indices[np.lexsort((hashes[keep_indices], rows[keep_indices]))]
    hashes = hashes[keep_indices]
    rows = rows[keep_indices]

    count_messages = messages.filter(pc.field("fragment") >= 0)
    count_indices = pc.index_in(
        pa.array(hashes), pc.list_flatten(count_messages["hashes"])
    ).to_numpy()
    frequency_order = np.lexsort(
        (flatten_lists(count_messages["counts"])[count_indices], rows)
    )
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)
    prefix = hashes[frequency_order][
        positions_in_runs(shared_counts) < prefix_lengths[rows]
    ]

    lengths = np.bincount(
        rows * segments + _hash_to_fragment(hashes, segments),
        minlength=len(documents) * segments,
    )
    segment_lists = to_list_array(
        hashes, lengths.reshape(-1, segments)[shared_counts > 0].ravel()
    )
    set_columns = {
        "shared": shared_counts,
        "segments": to_list_array(segment_lists, (shared_counts > 0) * segments),
        "prefix": to_list_array(prefix, prefix_lengths),
        "bitmap": _build_bitmaps(hashes, rows, shared_counts > 0),
        "family": pc.if_else(
            100 * shared_counts >= percent * (2 * sizes - shared_counts),
            pc.binary_join_element_wise(
                _compute_digests(hashes, rows, len(sizes)),
                _as_bytes(sizes[:, None]),
                b"",
            ),
            documents["digest"],
        ),
    }
    return pa.table(
        {**dict(zip(documents.column_names, documents.columns)), **set_columns}
    )


def _build_bitmaps(
    hashes: np.ndarray, rows: np.ndarray, row_mask: np.ndarray
) -> pa.Array:
    bitmaps = np.zeros(len(row_mask) * BITMAP_WORDS, np.int64)
    np.bitwise_xor.at(
        bitmaps, rows * BITMAP_WORDS + (hashes >> 6) % BITMAP_WORDS, 1 << (hashes & 63)
    )
    return to_list_array(
        bitmaps[np.repeat(row_mask, BITMAP_WORDS)], row_mask * BITMAP_WORDS
    )
