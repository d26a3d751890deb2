"""Score text quality with a fastText-style supervised classifier (Joulin et al., 2017).

Words, word bigrams and each word's character n-grams are hashed to rows of an embedding table. A text is
represented by the mean of its feature embeddings, which a softmax layer then classifies.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    Words,
    code_points,
    hash_strings,
    mix_hashes,
    lengths_to_offsets,
    positions_in_runs,
    make_text_udf,
    slice_texts,
)
from starmart.llm.columns import sanitize_text
from starmart.llm.samples import sample_labelled_texts

# Character n-gram lengths. Each word is padded with a space on both sides first.
GRAM_LENGTHS = (2, 3, 4)
_TRAINING_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket and a softmax layer over two classes, poor and good."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Features(NamedTuple):
    """Hashed features: word and character n-gram buckets by word code, and word bigram buckets by text row."""

    words: Words
    word_codes: np.ndarray
    word_buckets: np.ndarray
    pair_rows: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, buckets: int) -> "_Features":
        words = Words.of(texts)
        word_hashes = hash_strings(words.vocabulary)
        characters, lengths = code_points(
            pc.binary_join_element_wise("", words.vocabulary.cast("string"), "", " ")
        )
        char_to_word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        codes = [np.arange(len(lengths), dtype=np.int32)]
        bucket_ids = [_hash_to_bucket(word_hashes, buckets)]
        ngram_hashes = np.zeros(len(characters), np.uint64)
        for length in range(1, max(GRAM_LENGTHS) + 1):
            last_chars = characters[length - 1 :]
            ngram_hashes = mix_hashes(ngram_hashes[: len(last_chars)] + last_chars)
            if length in GRAM_LENGTHS:
                within_word = np.flatnonzero(
                    char_to_word[: len(last_chars)] == char_to_word[length - 1 :]
                )
                codes.append(char_to_word[within_word])
                bucket_ids.append(_hash_to_bucket(ngram_hashes[within_word], buckets))
        # A bigram's hash is the difference of its word hashes, so all immediately repeated words share one bucket.
        same_row = np.diff(words.rows) == 0
        bigram_buckets = _hash_to_bucket(
            np.diff(word_hashes[words.codes])[same_row], buckets
        )
        return cls(
            words,
            np.concatenate(codes),
            np.concatenate(bucket_ids),
            words.rows[1:][same_row],
            bigram_buckets,
        )

    def sums(self, values: np.ndarray, text_count: int) -> np.ndarray:
        """Sum the per-bucket `values` over each text's features."""
        sums_by_word = np.bincount(self.word_codes, values[self.word_buckets])
        sums_by_text = np.bincount(
            self.words.rows, sums_by_word[self.words.codes], text_count
        )
        return sums_by_text + np.bincount(
            self.pair_rows, values[self.pair_buckets], text_count
        )

    def shares(self, text_count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct feature buckets and their relative frequencies."""
        features_per_word = np.bincount(self.word_codes)
        repeats = features_per_word[self.words.codes]
        indices = np.repeat(
            lengths_to_offsets(features_per_word)[self.words.codes], repeats
        ) + positions_in_runs(repeats)
        word_buckets = self.word_buckets[np.argsort(self.word_codes, kind="stable")][
            indices
        ]
        keys = [
            np.repeat(self.words.rows, repeats) << 32 | word_buckets,
            self.pair_rows << 32 | self.pair_buckets,
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> 32
        frequencies = (counts / np.bincount(rows, counts)[rows]).astype(np.float32)
        ends = np.searchsorted(rows, np.arange(1, text_count))
        return list(
            zip(np.split(keys.astype(np.int32), ends), np.split(frequencies, ends))
        )


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int32
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    per_class: int = 2000,
    bytes_per_class: int = 6 << 20,
    buckets: int = 2**18,
    dimensions: int = 8,
    steps: int = 20_000,
    learning_rate: float = 2.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit the model by stochastic gradient descent, one text per step. A positive `label` marks a good text.

    Training uses untruncated texts, capped at `per_class` texts and `bytes_per_class` bytes per class. Classes are
    sampled in their original proportions. Null ids and labels are ignored, texts are deduplicated, and conflicting
    labels resolve to good. With no training examples, the model scores every text 0.5.
    """
    sample = sample_labelled_texts(
        docs, labels, F.col(label).cast("int") > 0, per_class, doc_id, text
    )
    class_window = Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    with_cumulative_bytes = sample.where(
        F.octet_length("text") <= bytes_per_class
    ).withColumn("filled", F.sum(F.octet_length("text")).over(class_window))
    table = (
        with_cumulative_bytes.where(F.col("filled") <= bytes_per_class)
        .toArrow()
        .sort_by("text")
    )
    return _fit_sgd(
        table, buckets, dimensions, steps, learning_rate, np.random.default_rng(seed)
    )


def _fit_sgd(
    sample: pa.Table,
    buckets: int,
    dimensions: int,
    steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> QualityModel:
    vectors = rng.uniform(
        -1 / dimensions, 1 / dimensions, (buckets, dimensions)
    ).astype(np.float32)
    output = np.zeros((dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    if not len(sample):
        return QualityModel(vectors, output, bias)
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    examples = []
    for chunk in slice_texts(texts, _TRAINING_SLICE_BYTES):
        examples += _Features.of(texts[chunk], buckets).shares(len(texts[chunk]))
    for step, example_index in enumerate(
        rng.choice(len(sample), steps, p=weights / weights.sum())
    ):
        features, frequencies = examples[example_index]
        feature_vectors = vectors.take(features, axis=0)
        mean = frequencies @ feature_vectors
        error = _softmax(mean @ output + bias)
        error[labels[example_index]] -= 1
        error *= learning_rate * (1 - step / steps)
        vectors[features] = feature_vectors - np.outer(frequencies, output @ error)
        output -= np.outer(mean, error)
        bias -= error / 100
    return QualityModel(vectors, output, bias)


def with_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add `quality_score`, the probability from 0 to 1 that the full text is of good quality.

    Scoring needs no shuffle. The output layer is linear, so it is applied to the embeddings before they are sent to
    tasks. Null or blank texts have no features and get the zero vector's score. Identical texts get identical scores.
    All rows are preserved and an existing `quality_score` is overwritten. Empty input returns an empty DataFrame.
    """
    logits_by_class = (model.vectors @ model.output).T.copy()
    bias = model.bias

    def score(texts: pa.Array) -> pa.Array:
        buckets = logits_by_class.shape[1]
        features = _Features.of(texts, buckets)
        counts = np.maximum(features.sums(np.ones(buckets, np.float32), len(texts)), 1)
        logits = np.stack(
            [features.sums(values, len(texts)) / counts for values in logits_by_class],
            axis=1,
        )
        return pa.array(_softmax(logits + bias)[:, 1])

    return docs.withColumn(
        "quality_score", make_text_udf(score, "double")(sanitize_text(text))
    )
