"""Score text toxicity with ordinal regression on word and word-stem features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    Words,
    list_lengths,
    to_list_array,
    lower_case_letters,
    make_text_udf,
    slice_texts,
)
from starmart.llm.columns import sanitize_text, with_struct_fields
from starmart.llm.ordinal import TrainingExamples, fit_cumulative_link, sigmoid
from starmart.llm.samples import sample_labelled_texts
from starmart.sources.scratch import freeing_intermediates, materialize

STEM_LETTERS = 5
# Feature selection thresholds: the minimum ratio of a term's relative document frequency in toxic versus clean texts,
# and the minimum G statistic for that difference (p = 0.001).
LEAST_LIFT, LEAST_EVIDENCE = 20, 10.8


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with term weights shared by all grades and a threshold between each pair of adjacent grades."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        rows, columns, counts = _term_counts(texts, self.terms)
        scores = np.bincount(
            rows, self.weights[columns] * _sublinear_tf(counts), len(texts)
        )
        prob_above = sigmoid(scores[:, None] - self.thresholds)
        outputs = [
            prob_above.sum(axis=1),
            (prob_above >= 0.5).sum(axis=1, dtype=np.int32),
            prob_above[:, 0],
            prob_above[:, 0] >= 0.5,
        ]
        return pa.StructArray.from_arrays(
            outputs, ["severity", "grade", "toxic_probability", "toxic"]
        )


@freeing_intermediates()
def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str,
    *,
    split_at: Sequence[float] = (),
    per_grade: int = 20_000,
    max_terms: int = 20_000,
    penalty: float = 0.05,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SeverityModel:
    """Fit a model on the full text of at most `per_grade` documents per `grade`, where 0 or less means clean.

    Use `split_at` to derive grades from binary labels: an initial fit scores each toxic text, and its grade increases
    by one for each of these quantiles that the score exceeds. Term counting and selection run in Spark, and only the
    sample's counts for at most `max_terms` terms are collected to the driver. Null ids and grades are ignored,
    duplicates count once, and conflicting grades resolve to the highest. Without both clean and toxic examples, the
    model classifies everything as clean.
    """
    clamped_grade = F.when(F.col(grade).cast("int") < 0, 0).otherwise(
        F.col(grade).cast("int")
    )
    sample = materialize(
        sample_labelled_texts(docs, labels, clamped_grade, per_grade, doc_id, text)
    )
    terms = _select_top_terms(sample, max_terms)
    examples = _build_training_examples(sample, terms)
    weights, thresholds = fit_cumulative_link(examples, len(terms), penalty=penalty)
    if split_at and len(terms):
        scores = np.bincount(
            examples.rows,
            weights[examples.columns] * examples.values,
            len(examples.grades),
        )
        is_toxic = examples.grades > 0
        grades = examples.grades + is_toxic * np.searchsorted(
            np.quantile(scores[is_toxic], sorted(split_at)), scores
        )
        weights, thresholds = fit_cumulative_link(
            examples._replace(grades=grades), len(terms), penalty=penalty
        )
    return SeverityModel(terms.filter(weights > 0), weights[weights > 0], thresholds)


def with_severity(
    docs: DataFrame, model: SeverityModel, *, text: str = "text"
) -> DataFrame:
    """Add the expected `severity`, the median `grade`, the `toxic_probability` of a grade above 0, and `toxic`.

    Each text is scored in full without a shuffle, and scores aren't diluted by text length. Null and empty texts are
    clean. A probability of exactly 0.5 counts as toxic. All rows are preserved, including duplicates, regardless of
    their other columns. Existing columns of the same names are overwritten. Empty input returns an empty DataFrame.
    """
    predict_udf = make_text_udf(
        model.predict,
        "severity double, grade int, toxic_probability double, toxic boolean",
    )
    return with_struct_fields(docs, predict_udf(sanitize_text(text)))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, *, text: str = "text"
) -> DataFrame:
    """Drop the rows that `with_severity` would flag as toxic, leaving the columns unchanged."""
    is_toxic = make_text_udf(
        lambda texts: model.predict(texts).field("toxic"), "boolean"
    )
    return docs.where(~is_toxic(sanitize_text(text)))


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts) / 2


def _words_and_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and their stems. Stems are marked with a trailing hyphen."""
    words = vocabulary.cast(pa.string())
    return [
        words,
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), "", "-"
        ),
    ]


def _term_counts(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document-term matrix for `terms` in sparse COO format: rows, columns and counts."""
    words = Words.of(lower_case_letters(texts))
    doc_term_keys = []
    for forms in _words_and_stems(words.vocabulary):
        columns = pc.index_in(forms, terms).fill_null(-1).to_numpy()[words.codes]
        doc_term_keys.append(words.rows[columns >= 0] << 32 | columns[columns >= 0])
    doc_term_keys, counts = np.unique(np.concatenate(doc_term_keys), return_counts=True)
    return doc_term_keys >> 32, doc_term_keys.astype(np.int32), counts


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each term, per batch."""
    for batch in batches:
        for batch_slice in slice_texts(batch["text"]):
            words = Words.of(lower_case_letters(batch["text"][batch_slice]))
            is_toxic = batch["label"][batch_slice].to_numpy() > 0
            for forms in map(pc.dictionary_encode, _words_and_stems(words.vocabulary)):
                doc_term_keys = pc.unique(
                    words.rows << 32 | forms.indices.to_numpy()[words.codes]
                ).to_numpy()
                term_class_keys = (
                    2 * doc_term_keys.astype(np.int32) + is_toxic[doc_term_keys >> 32]
                )
                clean, toxic = (
                    np.bincount(term_class_keys, minlength=2 * len(forms.dictionary))
                    .reshape(-1, 2)
                    .T
                )
                yield pa.record_batch(
                    {"term": forms.dictionary, "clean": clean, "toxic": toxic}
                )


def _select_top_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    total_clean, total_toxic = sample.agg(
        F.expr("count_if(label = 0)"), F.expr("count_if(label > 0)")
    ).first()
    if not (total_clean and total_toxic):
        return pa.array([], pa.string())
    doc_freqs = sample.mapInArrow(
        _document_frequencies, "term string, clean long, toxic long"
    ).groupBy("term")
    doc_freqs = doc_freqs.agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = F.col("clean"), F.col("toxic")

    def compute_g_component(observed: Column, class_size: int) -> Column:
        expected = (clean + toxic) * class_size / (total_clean + total_toxic)
        return 2 * observed * F.log(F.greatest(observed, F.lit(1)) / expected)

    g_statistic = compute_g_component(clean, total_clean) + compute_g_component(
        toxic, total_toxic
    )
    candidates = doc_freqs.where(
        (toxic / total_toxic >= LEAST_LIFT * clean / total_clean)
        & (g_statistic >= LEAST_EVIDENCE)
    )
    top_terms = (
        candidates.orderBy(g_statistic.desc(), "term").limit(max_terms).collect()
    )
    return pa.array([row.term for row in top_terms], pa.string())


def _build_training_examples(sample: DataFrame, terms: pa.Array) -> TrainingExamples:
    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, counts = _term_counts(texts, terms)
        cells = pa.StructArray.from_arrays(
            [columns, _sublinear_tf(counts)], ["column", "value"]
        )
        return to_list_array(cells, np.bincount(rows, minlength=len(texts)))

    vectorize_udf = make_text_udf(
        vectorize, "array<struct<column: int, value: double>>"
    )
    table = sample.select(
        vectorize_udf("text").alias("cells"),
        "label",
        "weight",
        F.xxhash64("text").alias("hash"),
    ).toArrow()
    table = table.sort_by("hash")
    columns, values = (
        field.to_numpy() for field in pc.list_flatten(table["cells"]).flatten()
    )
    rows = np.repeat(np.arange(len(table)), list_lengths(table["cells"]))
    weights = table["weight"].to_numpy()
    return TrainingExamples(
        rows,
        columns,
        values,
        table["label"].to_numpy(),
        weights / weights.min(initial=np.inf),
    )
