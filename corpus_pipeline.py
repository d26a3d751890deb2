"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized as Parquet and becomes the next stage's input. Every stage except the last
preserves the `documents` schema, recomputing `n_chars` where the text changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.columns import unused_column_name
from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.line_dedup import drop_repeated_lines
from starmart.llm.packing import pack_pieces
from starmart.llm.secret_scan import redact_secrets
from starmart.llm.token_pieces import tokenize_into_pieces
from starmart.llm.toxicity import drop_toxic, fit_severity_model
from starmart.sources.scratch import materialize_and_clean_up


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model fit on the labelled documents in `sf_dir`.

    Null and empty texts are kept, and duplicate rows get the same prediction. Nothing is dropped unless the labels
    include both classes.
    """
    queries.limit_arrow_batch_size(spark)
    training_docs, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(
        docs,
        fit_severity_model(
            training_docs, labels, "toxic", split_at=queries.SEVERITY_SPLITS
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping each in the document with the highest id.

    No rows are dropped, including duplicates and documents that lose all their lines. Null text stays null.
    """
    deduped_df = drop_repeated_lines(_nest_original_row(docs))
    return _replace_text(
        deduped_df,
        F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows with the same id and text are deduplicated. Texts with no words never match another document and are kept.
    """
    queries.limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and null texts and texts without secrets are unchanged."""
    queries.limit_arrow_batch_size(spark)
    return _replace_text(redact_secrets(_nest_original_row(docs)), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Every row is packed; null or empty text yields only the end-of-document token. Other input columns are dropped.
    """
    queries.limit_arrow_batch_size(spark)
    tokenizer = queries.tokenizer_file(queries.BYTE_LEVEL_TOKENIZER)
    chunks = tokenize_into_pieces(
        docs,
        tokenizer,
        capacity=queries.SEQUENCE_TOKENS,
        end_id=queries.END_OF_DOCUMENT_ID,
    )
    return pack_pieces(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, deleting each stage's output once the next has been written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return queries.read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the full row in a struct so output columns cannot overwrite its fields."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def _replace_text(df: DataFrame, text: Column) -> DataFrame:
    new_text_col = unused_column_name(df.select("original.*"))
    docs = df.select("original.*", text.alias(new_text_col))
    updates = {"text": F.col(new_text_col)}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.expr(
            f"IF({new_text_col} <=> text, n_chars, length({new_text_col}))"
        )
    return docs.withColumns(updates).drop(new_text_col)
