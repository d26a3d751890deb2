from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import queries
from starmart.sources.scratch import new_scratch_path
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_TABLE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
FOOTER = "subscribe to our newsletter"
STORY = generate_text(1000, 80)
LONG_TEXT = generate_text(1001, 60_000, "abcde")
# The insult and the password are synthetic test data.
LABELLED_DOCS = [(n, generate_text(n, 15) + " grumbo" * (n % 2)) for n in range(40)]
INJECTED_DOCS = [
    *(
        (100, f"first\n{FOOTER}"),
        (101, f"second\n{FOOTER}"),
        (102, f"third\n{FOOTER}"),
        (103, f"grumbo\n{FOOTER}"),
    ),
    *(
        (104, STORY),
        (104, STORY),
        (105, f"{STORY} again"),
        (106, "my password=madeup123 is safe"),
    ),
    *((107, None), (108, ""), (None, "no id"), (109, LONG_TEXT)),
]
EXPECTED_RETAINED_DOCS = [
    *LABELLED_DOCS[::2],
    *(
        (100, "first"),
        (101, "second"),
        (102, f"third\n{FOOTER}"),
        (104, STORY),
        (106, "my [REDACTED] is safe"),
    ),
    *INJECTED_DOCS[-4:],
]


def to_document_rows(rows):
    return [
        (doc_id, text, None, None if text is None else len(text))
        for doc_id, text in rows
    ]


def write_data_folder(spark, folder, docs, labels):
    create_df(spark, to_document_rows(docs), DOCUMENT_TABLE_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("planted"),
        LABELLED_DOCS + INJECTED_DOCS,
        [(n, n % 2) for n in range(40)],
    )


def test_cleaning_stages_produce_expected_rows_and_preserve_schema(spark, planted_dir):
    conflicting_columns = ("toxic", "kept_text", "n_dropped", "component_id", "secrets")
    docs = input_df = with_conflicting_columns(
        queries.read_table(spark, planted_dir, "documents"), *conflicting_columns
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(
            stage(spark, docs, planted_dir).toArrow()
        ).coalesce(2)
        assert docs.dtypes == input_df.dtypes
    extra_values = ("mine",) * (len(input_df.columns) - len(DOCUMENT_TABLE_SCHEMA))
    assert to_multiset(docs) == Counter(
        row + extra_values for row in to_document_rows(EXPECTED_RETAINED_DOCS)
    )


def test_packed_tokens_decode_to_cleaned_documents_and_intermediate_files_are_removed(
    spark, planted_dir
):
    scratch_dir = Path(new_scratch_path(spark, "any")).parent
    existing_paths = set(scratch_dir.glob("*"))
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, planted_dir).orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        queries.tokenizer_file(queries.BYTE_LEVEL_TOKENIZER)
    )
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded_texts == {
        doc_id: text or "" for doc_id, text in EXPECTED_RETAINED_DOCS
    }
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )
