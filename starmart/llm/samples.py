"""Deterministic, size-limited sampling of labelled texts for training the classifiers."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.columns import sanitize_text

MAX_CLASSES = 1000
_SAMPLING_HASH_RANGE = 2**40


def in_fold(doc_id: str, fold: int, *, of: int) -> Column:
    """Return whether the CRC32 of the id's decimal string, modulo `of`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col(doc_id).cast("string")) % of).eqNullSafe(fold)


def sample_per_class(df: DataFrame, key: str, per_class: int) -> DataFrame:
    """Return a stratified sample of at most `per_class` distinct rows per non-null `label`, by the hash of `key`.

    `weight` is the number of input rows each sampled row represents. Classes are downsampled before ranking, so no
    task sees much more than twice `per_class` rows. Raises `ValueError` if there are more than `MAX_CLASSES` classes.
    """
    df = df.where(F.col("label").isNotNull())
    class_counts = df.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")
    if not class_counts:
        return df.withColumn("weight", F.lit(1.0))
    class_size = F.create_map(*map(F.lit, itertools.chain.from_iterable(class_counts)))[
        F.col("label")
    ]
    hash_fraction = (
        F.pmod(F.xxhash64(key), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    downsampled = df.where(hash_fraction * class_size < 2 * per_class).distinct()
    ranked = downsampled.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("label").orderBy(hash_fraction, key)),
    )
    weight = F.greatest(class_size / per_class, F.lit(1.0))
    return (
        ranked.where(F.col("place") <= per_class)
        .drop("place")
        .withColumn("weight", weight)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    per_class: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return the full `text`, integer `label` and `weight` of at most `per_class` documents per class.

    Ids are sampled first and then broadcast to avoid shuffling the corpus. Null ids and labels are dropped,
    texts are deduplicated, and conflicting labels resolve to the maximum.
    """
    join_key = F.col(doc_id).cast("long").alias("doc_id")
    valid_labels = labels.select(join_key, label.cast("int").alias("label")).dropna()
    sampled_ids = sample_per_class(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id",
        per_class,
    )
    sampled_docs = docs.select(join_key, F.col(text).alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    deduped_docs = sampled_docs.groupBy("doc_id", "label", "weight").agg(
        F.max(sanitize_text("text")).alias("text")
    )
    return deduped_docs.groupBy("text").agg(
        F.max("label").alias("label"), F.max_by("weight", "label").alias("weight")
    )
