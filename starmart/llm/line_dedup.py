"""Remove boilerplate lines repeated across documents, such as menus, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import (
    document_key,
    alias_columns,
    unused_column_name,
    sanitize_text,
    with_struct_fields,
    with_lookup,
)
from starmart.operators.joins import spread_join
from starmart.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    min_length: int = 20,
    doc_id: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Deduplicate lines across documents, adding `n_lines`, `n_dropped` and `kept_text` (remaining lines, in order).

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. A line of at
    least `min_length` code points that appears under at least `min_documents` ids is kept only in the document with
    the highest id. Counting uses only 128-bit hashes and positions, with partial aggregation, and each text is
    shuffled once, to join it with the line positions to drop.

    All rows and columns are preserved, except that the new columns replace existing ones with the same names. A
    null or empty text is one empty line. Rows with the same id count as one document, as do all rows with a null id,
    which sorts lowest. Processing time is linear in text length. Empty input gives an empty result.
    """
    key = document_key(doc_id, text)
    drop_positions = _find_positions_to_drop(
        _hash_lines(docs, key, text, min_length), min_documents
    )
    return with_lookup(
        docs,
        key,
        drop_positions,
        lambda df, match: _reassemble_text(df, text, match["positions"]),
    )


def _split_lines(text: str) -> Column:
    return F.split(sanitize_text(text), "\n", -1)


def _hash_lines(
    docs: DataFrame, key: dict[str, Column], text: str, min_length: int
) -> DataFrame:
    lines = docs.select(*alias_columns(key), _split_lines(text).alias("lines")).select(
        *key, F.posexplode_outer("lines")
    )
    trimmed = lines.select(
        *key, "pos", F.btrim("col", F.lit(WHITE_SPACE)).alias("line")
    )
    line_hash = F.unhex(
        F.md5(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    )
    return materialize(
        trimmed.where(F.length("line") >= min_length).select(
            *key, "pos", line_hash.alias("line_hash")
        )
    )


def _find_positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    docs_by_line = lines.select("line_hash", "doc_id").distinct().groupBy("line_hash")
    doc_counts = docs_by_line.agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    repeated = doc_counts.where(F.col("documents") >= min_documents)
    lines_to_drop = spread_join(
        lines, repeated, "line_hash", where=F.expr("NOT doc_id <=> keeper")
    )
    return lines_to_drop.groupBy("doc_id", "text_hash").agg(
        F.collect_set("pos").alias("positions")
    )


def _reassemble_text(docs: DataFrame, text: str, drop_positions: Column) -> DataFrame:
    temp_col = unused_column_name(docs)
    lines = F.col(temp_col)
    kept_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_positions),
        lambda i: lines[i],
    )
    result = F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(drop_positions), F.lit(0))
        .cast("long")
        .alias("n_dropped"),
        F.array_join(
            F.when(drop_positions.isNull(), lines).otherwise(kept_lines), "\n"
        ).alias("kept_text"),
    )
    return with_struct_fields(
        docs.withColumn(temp_col, _split_lines(text)), result
    ).drop(temp_col)
