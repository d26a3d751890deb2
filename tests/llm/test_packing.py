import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.packing import assemble_sequences, best_fit, pack_pieces
from starmart.llm.token_pieces import TextEncoder, tokenize_into_pieces
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LENGTH_SCHEMA = pa.schema({"name": pa.int64(), "length": pa.int64()})


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.BYTE_LEVEL_TOKENIZER)


def build_reference_chunks(docs, tokenizer_file, capacity):
    texts = [text or "" for _, text in docs]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(docs, encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for chunk_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_query_packs_all_tokens_with_minimal_padding(spark, small_dir, tokenizer_file):
    rows = queries.best_fit_packing(spark, small_dir).collect()
    expected = build_reference_chunks(
        read_table_rows(small_dir, "documents", "doc_id", "text"), tokenizer_file, 1024
    )
    assert Counter(row[:5] for row in rows) == Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert validate_and_count_sequences(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


@pytest.mark.parametrize("name", [queries.BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    characters = map(
        chr, [*range(0x700), *range(0x2000, 0x2100), 0x3000, 0x4E2D, 0x1F600, 0x1E4D0]
    )
    texts = [f"a{c}b {c}{c} 1{c}2 .{c}'s  {c} \n{c}" for c in characters]
    texts += ["a<|endoftext|>b", " " * 399_000 + "x", "z" * 30_000, "\n" * 1_100_000]
    path = queries.tokenizer_file(name)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in TextEncoder(path).encode(pa.array(texts))] == [
        encoding.ids for encoding in expected
    ]


def test_chunks_and_packs_edge_case_documents(spark, tokenizer_file):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 7),
        (3, " a" * 7),
        (4, " a" * 8),
        (5, generate_text(1, 9000)),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "length", "piece")
    packed_rows = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, capacity=8, end_id=2), 8
    ).collect()
    assert Counter((*row[:4], bytes(row.token_ids)) for row in packed_rows) == Counter(
        build_reference_chunks(rows, tokenizer_file, 8)
    )
    validate_and_count_sequences(packed_rows, 8)


def test_assembles_chunks_in_offset_order(spark, tokenizer_file):
    chunks_df = tokenize_into_pieces(
        create_df(spark, [(1, "a"), (2, "b c")]), tokenizer_file, capacity=8, end_id=2
    )
    [sequence] = assemble_sequences(pack_pieces(chunks_df, 8)).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [65, 269, 2, 64, 2]
    assert (sequence.doc_ids, sequence.offsets) == ([2, 1], [0, 3])


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit([5, 7, 3, 5, 9], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 5, 0])


def test_merges_underfilled_bins_hierarchically(spark):
    lengths = random.Random(1).choices(range(1, 12), k=400)
    packed_rows = pack_pieces(
        create_df(spark, enumerate(lengths), LENGTH_SCHEMA),
        1000,
        group_items=25,
        fan_in=4,
    ).collect()
    assert sorted(row.name for row in packed_rows) == list(range(400))
    assert validate_and_count_sequences(packed_rows, 1000) <= 4


def test_handles_invalid_lengths_and_conflicting_columns(spark):
    chunks_df = with_conflicting_columns(
        create_df(spark, enumerate([None, 0, 11, 10, 6, 4]), LENGTH_SCHEMA),
        "offset",
        "bin",
    )
    packed_df = pack_pieces(chunks_df, 10)
    assert sorted(to_multiset(packed_df, "name", "offset", "item")) == [
        (name, offset, "mine")
        for name, offset in enumerate([None, None, None, 0, 0, 6])
    ]


def test_empty_input(spark, tokenizer_file):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                create_df(spark, []), tokenizer_file, capacity=8, end_id=2
            ),
            8,
        ).collect()
        == []
    )
