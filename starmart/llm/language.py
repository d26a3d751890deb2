"""Compression-based language identification: a text compresses best with a zstandard dictionary for its language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import lower_case_letters, make_text_udf
from starmart.llm.columns import sanitize_text, with_struct_fields
from starmart.llm.samples import sample_per_class

UNDETERMINED = "und"
# Compress in blocks; otherwise a long text would effectively act as its own dictionary.
BLOCK_BYTES = 2048
COMPRESSION_LEVEL = 5
# Longer letter sequences, as in scripts without spaces, are split into several dictionary entries.
_WORD_PATTERN = r"[\p{L}\p{M}]{1,24}"


@dataclass(frozen=True)
class LanguageModel:
    """Raw compression dictionaries by language, ordered from most to least frequent language."""

    dictionaries: dict[str, bytes]

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return the compressed size in bytes of each text's words with each dictionary."""
        cleaned = [
            b" ".join([b"", *text.split(), b""])
            for text in lower_case_letters(texts).cast("binary").to_pylist()
        ]
        rows = [
            row
            for row, text in enumerate(cleaned)
            for _ in range(0, len(text), BLOCK_BYTES)
        ]
        blocks = [
            text[start : start + BLOCK_BYTES]
            for text in cleaned
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        sizes = np.zeros((len(texts), len(self.dictionaries)))
        for column, content in enumerate(self.dictionaries.values()):
            compress = _build_compressor(content).compress
            sizes[:, column] = np.bincount(
                rows, [len(compress(block)) for block in blocks], len(texts)
            )
        return sizes

    def predict(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        sizes = self.compressed_sizes(texts)
        sizes[
            ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        ] = np.inf
        # Pad with two infinite sentinel columns in case the model has fewer than two languages.
        sizes = np.pad(sizes, ((0, 0), (2, 0)), constant_values=np.inf)
        labels = np.array([UNDETERMINED, UNDETERMINED, *self.dictionaries], object)
        best, second_best = np.sort(sizes, axis=1)[:, :2].T
        valid = np.isfinite(best)
        margin, score = np.zeros((2, len(texts)))
        margin[valid] = 1 - best[valid] / second_best[valid]
        score[valid] = 1 / np.exp(best[valid, None] - sizes[valid]).sum(axis=1)
        closest = labels[sizes.argmin(axis=1)]
        language = np.where(margin >= min_margin, closest, UNDETERMINED)
        outputs = [
            pa.array(language, pa.string()),
            pa.array(closest, pa.string()),
            margin,
            score,
        ]
        return pa.StructArray.from_arrays(
            outputs, ["language", "closest_language", "margin", "score"]
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=dictionary)


def fit_language_model(
    docs: DataFrame,
    *,
    per_language: int = 2000,
    dictionary_bytes: int = 96 << 10,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Build each language's dictionary from its words with the highest document frequency.

    Samples at most `per_language` distinct, untruncated texts per language. Words are counted in Spark, and only
    `dictionary_bytes` per language are collected to the driver. Rows with no language or no letters are ignored.
    """
    labelled = docs.select(
        F.col(lang).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    sample = sample_per_class(labelled, "text", per_language).repartition("text")
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    words = sample.select("label", "weight", F.explode(distinct_words).alias("word"))
    doc_freqs = words.groupBy("label", "word").agg(
        (F.count("*") * F.max("weight")).alias("holders")
    )
    frequency_window = Window.partitionBy("label").orderBy(
        F.desc("holders"), F.xxhash64("word"), "word"
    )
    cumulative_sizes = doc_freqs.withColumn(
        "filled", F.sum(F.octet_length("word") + 1).over(frequency_window)
    )
    # Put the most frequent words last, where back-references to them are shortest.
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("filled", "word")), asc=False)["word"], " "
    )
    top_words = cumulative_sizes.where(F.col("filled") <= dictionary_bytes).groupBy(
        "label"
    )
    languages = top_words.agg(
        content.alias("content"), F.max("holders").alias("texts")
    ).collect()
    languages.sort(key=lambda row: (-row.texts, row.label))
    return LanguageModel({row.label: f" {row.content} ".encode() for row in languages})


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_margin: float = 0.02,
    text: str = "text",
) -> DataFrame:
    """Detect each text's language, adding `language`, `closest_language`, `margin` and `score` columns.

    The margin is the fraction of bytes saved relative to the second-best language. Below `min_margin`, `language`
    is ``und``. The score, from 0 to 1, is the closest language's softmax probability over the negated compressed
    sizes. Texts are compressed in full, without a shuffle.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. On
    ties the more frequent language is closest, with margin 0. All rows are preserved, including duplicates and
    regardless of their other columns. The new columns replace existing ones with the same names. Empty input gives
    an empty result.
    """
    schema = "language string, closest_language string, margin double, score double"
    return with_struct_fields(
        docs,
        make_text_udf(lambda texts: model.predict(texts, min_margin), schema)(
            sanitize_text(text)
        ),
    )
