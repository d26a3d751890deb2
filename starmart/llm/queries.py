"""Queries that run each operator on a full table in a data directory, using production parameters.

The directory contains the Parquet tables `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding). Long output values are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import sanitize_text
from starmart.llm.exact_search import exact_top_k
from starmart.llm.jaccard_join import near_duplicate_groups
from starmart.llm.language import fit_language_model, with_language
from starmart.llm.line_dedup import drop_repeated_lines
from starmart.llm.packing import pack_pieces
from starmart.llm.piece_lattice import PieceModel
from starmart.llm.quality import fit_quality_model, with_quality
from starmart.llm.samples import in_fold
from starmart.llm.secret_scan import BASE_RULES, with_secrets
from starmart.llm.sentence_pieces import with_decoded_text, with_token_ids
from starmart.llm.token_pieces import tokenize_into_pieces
from starmart.llm.toxicity import fit_severity_model, with_severity
from starmart.llm.tree_search import approximate_top_k
from starmart.session import apply_unset_settings

NEIGHBOURS = 20
# Rows whose id is a multiple of this are the query vectors for both exact and approximate search.
QUERY_STRIDE = 20
QUANTISATION_STEPS = 64
GOOD_QUALITY_THRESHOLD = 0.7
# Toxicity labels are binary, so toxic texts are ranked by amount of abuse and split into three grades at these quantiles.
SEVERITY_SPLITS = (0.5, 0.85)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def limit_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Cap the session's Arrow batch size, unless a limit is already configured.

    Each batch of full texts is held off-heap, once in the executor and once in each Python worker. Spark reads
    the limit at execution time, so it must stay set after a query function has returned its DataFrame.
    """
    apply_unset_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 20 neighbours by integer inner product, with components floored to steps of 1/64."""
    # Non-finite components become null, which excludes their vector from the search.
    quantised = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda component: F.when(
            F.abs(component) < float("inf"), F.floor(QUANTISATION_STEPS * component)
        ),
    )
    embeddings = read_table(limit_arrow_batch_size(spark), data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    return exact_top_k(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate and return each document's total and dropped line counts and a digest of the remaining text."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to exactly the same text."""
    model = PieceModel(tokenizer_file(SENTENCE_PIECE_MODEL, tokenizer_dir))
    docs = read_table(limit_arrow_batch_size(spark), data_dir, "documents").select(
        "doc_id", "text"
    )
    return with_decoded_text(with_token_ids(docs, model), model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_text") == sanitize_text("text")).alias("round_trips"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the data. Low-margin predictions are marked rejected."""
    docs = read_table(limit_arrow_batch_size(spark), data_dir, "documents")
    docs = docs.withColumn("held_out", in_fold("doc_id", 1, of=3))
    return with_language(docs, fit_language_model(docs.where("NOT held_out"))).select(
        "doc_id",
        "held_out",
        F.col("closest_language").alias("lang_pred"),
        "score",
        "margin",
        F.expr("language != closest_language AS rejected"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    groups = near_duplicate_groups(
        read_table(limit_arrow_batch_size(spark), data_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training on 75% of the labels."""
    docs = read_table(limit_arrow_batch_size(spark), data_dir, "documents")
    held_out = in_fold("doc_id", 2, of=4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out), "quality"
    )
    return with_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_QUALITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected toxicity severity from 0 to 3, training on 90% of the labels."""
    docs = read_table(limit_arrow_batch_size(spark), data_dir, "documents")
    held_out = in_fold("doc_id", 0, of=10)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = with_severity(
        docs, fit_severity_model(docs, labels, "toxic", split_at=SEVERITY_SPLITS)
    )
    return scored.select(
        "doc_id",
        "toxic",
        "severity",
        "grade",
        "toxic_probability",
        held_out.alias("held_out"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the three base rules and spans for all rules."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return with_secrets(
        read_table(limit_arrow_batch_size(spark), data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's placement and a checksum of its token ids."""
    docs = read_table(limit_arrow_batch_size(spark), data_dir, "documents")
    tokenizer_path = tokenizer_file(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's approximate top 20 by inner product, using a k-means tree calibrated to 0.95 recall."""
    vectors = read_table(limit_arrow_batch_size(spark), data_dir, "embeddings")
    return approximate_top_k(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )
