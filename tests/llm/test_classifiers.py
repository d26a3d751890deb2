"""Tests for the language, quality and toxicity classifiers: held-out accuracy and edge cases."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.language import LanguageModel, fit_language_model, with_language
from starmart.llm.ordinal import TrainingExamples, fit_cumulative_link
from starmart.llm.quality import fit_quality_model, with_quality
from starmart.llm.samples import in_fold, sample_labelled_texts
from starmart.llm.toxicity import drop_toxic, fit_severity_model, with_severity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "mark": pa.int32()})
DOCUMENT_WITH_LANGUAGE_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, " \n"),
    (None, "no id"),
    (-4, "twice"),
    (-4, "twice"),
]
EDGE_CASE_LABELS = [(None, 1), (-1, 0), (-2, None), (-4, 0), (-4, 0), (-99, 1)]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_language_id_accuracy_on_held_out_documents(spark, small_dir, tmp_path):
    """Held-out documents get a dummy language label, which must not leak into training."""
    docs = queries.read_table(spark, small_dir, "documents")
    masked_df = docs.withColumn(
        "lang", F.when(in_fold("doc_id", 1, of=3), "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.language_id(spark, tmp_path).collect()
    true_labels = dict(read_table_rows(small_dir, "documents", "doc_id", "lang"))
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 3) == 1) for doc_id in sorted(true_labels)
    ]
    assert {row.lang_pred for row in rows} == set(true_labels.values()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_language_id_handles_edge_cases(spark):
    alphabets = {"latin": "abcdefghij", "greek": "αβγδεζηθικ"}

    def make_text(lang, seed, num_words):
        return " ".join(
            random.Random(seed).choices(
                generate_text(0, 300, alphabets[lang]).split(), k=num_words
            )
        )

    train_rows = [
        (n, make_text(lang, n, 200), lang) for lang in alphabets for n in range(10)
    ]
    model = fit_language_model(
        create_df(
            spark,
            [*train_rows, (None, "efg", None), (1, None, "none")],
            DOCUMENT_WITH_LANGUAGE_SCHEMA,
        )
    )
    uppercase_latin = make_text("latin", 22, 30).upper()
    mostly_greek = f"{make_text('latin', 20, 2000)} {make_text('greek', 21, 200_000)}"
    texts = [None, "", "12 ?! 😀", uppercase_latin, uppercase_latin, mostly_greek, "中"]
    docs = with_conflicting_columns(
        create_df(spark, enumerate(texts)), "score", "language"
    )
    rows = with_language(docs, model).drop("text").orderBy("doc_id").collect()
    assert model.dictionaries.keys() == alphabets.keys()
    assert [row.language for row in rows] == [
        "und",
        "und",
        "und",
        "latin",
        "latin",
        "greek",
        "und",
    ]
    assert [(row.closest_language, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert (rows[-1].closest_language, rows[-1].margin, rows[-1].score) == (
        next(iter(model.dictionaries)),
        0,
        0.5,
    )


def test_language_id_handles_empty_input(spark):
    model = fit_language_model(create_df(spark, [], DOCUMENT_WITH_LANGUAGE_SCHEMA))
    assert to_multiset(
        with_language(create_df(spark, [(1, "text")]), model), "language", "score"
    ) == {("und", 0): 1}
    assert (
        with_language(create_df(spark, []), LanguageModel({"en": b" the "})).collect()
        == []
    )


def test_quality_accuracy_on_held_out_documents(spark, small_dir, tmp_path):
    """Held-out labels are flipped, so any leakage into training would reduce accuracy."""
    labels = queries.read_table(spark, small_dir, "labels")
    flipped_label = F.when(in_fold("doc_id", 2, of=4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    rows = queries.quality_classifier(spark, tmp_path).collect()
    true_labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_quality_handles_edge_cases(spark):
    def make_text(seed, is_high_quality, num_words=30):
        return generate_text(seed, num_words, "abcde" if is_high_quality else "#$%&*")

    train_rows = [(n, make_text(n, n % 2)) for n in range(40)]
    long_texts = [
        (100 + label, f"{make_text(1, not label, 2000)} {make_text(2, label, 200_000)}")
        for label in (0, 1)
    ]
    docs = with_conflicting_columns(
        create_df(spark, train_rows + EDGE_CASE_DOCS + long_texts),
        "quality_score",
        "weight",
        "mark",
    )
    labels = create_df(
        spark, [(n, n % 2) for n in range(40)] + EDGE_CASE_LABELS, LABEL_SCHEMA
    )
    scores = to_multiset(
        with_quality(docs, fit_quality_model(docs, labels, "mark", steps=2000)),
        "doc_id",
        "quality_score",
    )
    score_by_id = dict(scores.keys())
    assert scores.total() == 48 and all(
        0 <= score <= 1 for score in score_by_id.values()
    )
    assert (
        score_by_id[-1] == score_by_id[-2] == score_by_id[-3]
        and scores[-4, score_by_id[-4]] == 2
    )
    assert score_by_id[100] < 0.1 and score_by_id[101] > 0.9


def test_quality_handles_empty_input(spark):
    model = fit_quality_model(
        create_df(spark, []), create_df(spark, [], LABEL_SCHEMA), "mark"
    )
    assert to_multiset(
        with_quality(create_df(spark, [(1, "a"), (2, None)]), model), "quality_score"
    ) == {(0.5,): 2}
    assert with_quality(create_df(spark, []), model).collect() == []


def test_toxicity_accuracy_on_held_out_documents(spark, small_dir):
    data_dir = Path(small_dir).with_name("sf0.1")
    rows = queries.toxicity_severity(spark, data_dir).collect()
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    clean_preds, toxic_preds = (
        [
            row.toxic
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) < 0.01 and np.mean(toxic_preds) > 0.85
    assert {row.grade for row in rows} == {0, 1, 2, 3}
    assert all(0 <= row.severity <= 3 and row.toxic == (row.grade > 0) for row in rows)


def test_ordinal_regression_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [0.0, 1.0, 2.5]
    thresholds = [1.0, 2.0, 4.0]
    features = rng.random((20_000, 3)) < 0.5
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    examples = TrainingExamples(
        *np.nonzero(features), np.ones(features.sum()), grades, np.ones(len(grades))
    )
    fitted_params = np.concatenate(fit_cumulative_link(examples, 3, penalty=0))
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.1)


def test_severity_predicts_grades_and_handles_edge_cases(spark):
    # Synthetic insults, indexed by severity grade.
    insults = ["", "grumbo", "zorkface"]
    train_rows = [(n, f"{generate_text(n, 20)} {insults[n % 3]}") for n in range(90)]
    eval_rows = [
        (100, "You GRUMBO!"),
        (101, "«zorkface»"),
        (102, f"{generate_text(1, 200_000, 'abcde')} grumbo"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, train_rows + EDGE_CASE_DOCS + eval_rows),
        "toxic",
        "severity",
        "mark",
    )
    model = fit_severity_model(
        docs,
        create_df(
            spark, [(n, n % 3) for n in range(90)] + EDGE_CASE_LABELS, LABEL_SCHEMA
        ),
        "mark",
    )
    rows = {
        row.doc_id: row for row in with_severity(docs, model).drop("text").collect()
    }
    assert [rows[doc_id].grade for doc_id in (-1, -2, None, 100, 101, 102)] == [
        0,
        0,
        0,
        1,
        2,
        1,
    ]
    assert [rows[doc_id].severity for doc_id in (-1, 100, 101)] == pytest.approx(
        [0, 1, 2], abs=0.1
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns and non_toxic_df.count() == 30 + len(
        EDGE_CASE_DOCS
    )


def test_severity_handles_empty_input(spark):
    model = fit_severity_model(
        create_df(spark, []), create_df(spark, [], LABEL_SCHEMA), "mark", split_at=[0.5]
    )
    assert drop_toxic(create_df(spark, EDGE_CASE_DOCS), model).count() == len(
        EDGE_CASE_DOCS
    )
    assert with_severity(create_df(spark, []), model).collect() == []


def test_sampling_caps_rows_per_class_and_sets_class_weights(spark):
    docs = create_df(
        spark,
        [
            *((n, f"text {n}") for n in range(1000)),
            *((0, f"also {n}") for n in range(500)),
        ],
    )
    labels = create_df(spark, [(n, int(n >= 10)) for n in range(1000)], LABEL_SCHEMA)
    sample = sample_labelled_texts(docs, labels, F.col("mark"), 99, "doc_id", "text")
    assert to_multiset(sample, "label", "weight") == {(0, 1.0): 10, (1, 10.0): 99}
