import itertools
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from starmart.llm import queries
from starmart.llm.piece_lattice import PieceModel
from starmart.llm.sentence_pieces import (
    max_plus_product,
    with_decoded_text,
    with_token_ids,
)
from tests.llm.corpus import (
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "a" * 301,
    " " * 150 + "x" + " " * 37,
    "-" * 211 + "=" * 97,
    "ab" * 120,
    "中文没有空格的句子😀\x00\U00010348" * 15,
    "def f(x):\n\t\treturn  x ** 2  # internationalization\r\n" * 6,
    "".join(random.Random(1).choices("etaoin", k=700)),
    *(generate_text(length, 60)[:length] for length in range(30, 100, 3)),
]


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.SENTENCE_PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def encode_texts(spark, texts, model, chunk_characters):
    rows = with_token_ids(
        create_df(spark, enumerate(texts)), model, chunk_characters=chunk_characters
    ).collect()
    return [row.token_ids for row in sorted(rows)]


def test_query_matches_sentencepiece_ids_and_round_trips(spark, small_dir, library):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, text in docs
        for ids in [library.encode(text)]
    ]
    assert sorted(
        queries.sentence_piece_round_trip(spark, small_dir).collect()
    ) == sorted(expected)


def test_lattice_matches_bpe_on_random_piece_sequences(model, library):
    rng = random.Random(2)
    texts = [
        library.decode(rng.choices(range(259, id_limit), k=6))
        for id_limit in (600, 32_000)
        for _ in range(5000)
    ]
    assert model.encode(model.normalize(pa.array(texts))).to_pylist() == library.encode(
        texts
    )


def test_chunk_boundaries_do_not_affect_token_ids(spark, model, library):
    assert encode_texts(spark, EDGE_CASE_TEXTS, model, 33) == library.encode(
        EDGE_CASE_TEXTS
    )


def test_scan_finds_viterbi_path_for_unigram_model(spark, tmp_path):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, kind=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    # Build the model protobuf manually, using synthetic scores that sum without floating-point rounding.
    rng = random.Random(3)
    vocabulary = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in itertools.product("ab▁", repeat=length)
    ]
    pieces = [
        encode_piece("<unk>", 0, kind=2),
        *(encode_piece(text, -rng.randint(1024, 6000) / 1024) for text in vocabulary),
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join(pieces) + encode_field(3, encode_field(1, b"identity")))
    processor = SentencePieceProcessor(model_file=str(path))
    docs = ["".join(rng.choices("aaabbb ", k=length)) for length in range(1, 400, 13)]
    for text, ids in zip(docs, encode_texts(spark, docs, PieceModel(str(path)), 7)):
        assert processor.decode(ids) == processor.decode(processor.encode(text))
        assert sum(map(processor.get_score, ids)) == sum(
            map(processor.get_score, processor.encode(text))
        )


def test_max_plus_product_is_associative():
    rng = random.Random(4)
    cells = list(itertools.product(range(4), repeat=2))
    a, b, c = (
        {cell: rng.randint(-9, 0) for cell in rng.sample(cells, 9)} for _ in range(3)
    )
    assert max_plus_product(max_plus_product(a, b), c) == max_plus_product(
        a, max_plus_product(b, c)
    )


def test_round_trip_handles_edge_cases_and_long_text(spark, model, library):
    long_text = generate_text(5, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, long_text),
        (4, long_text[:70_000]),
        (4, long_text[:70_000]),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "token_ids", "row", "ids")
    decoded_df = with_decoded_text(with_token_ids(docs, model), model)
    assert decoded_df.columns == [*docs.columns, "decoded_text"]
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded_text)
        for row in decoded_df.collect()
    ) == Counter(
        (doc_id, tuple(library.encode(text or "")), text or "") for doc_id, text in rows
    )


def test_decode_handles_special_and_invalid_ids(model, library):
    valid_id_lists = [
        [],
        [1, 2],
        [1, *library.encode("two  words"), 2],
        [0],
        [35, 300],
        [3 + 0xFF, 300],
    ]
    id_lists = pa.array(
        [*valid_id_lists, None, [None, -5, 99_999]], pa.list_(pa.int32())
    )
    assert model.decode(id_lists).to_pylist() == [
        *map(library.decode, valid_id_lists),
        "",
        library.decode([0, 0, 0]),
    ]


def test_empty_input(spark, model):
    assert (
        with_decoded_text(with_token_ids(create_df(spark, []), model), model).collect()
        == []
    )
