"""An inverted index from trigrams to the texts that contain them.

The index is partitioned by document: a *shard* is a few megabytes of text with its own posting lists. This keeps
lists bounded as the corpus grows, even for common trigrams, and lets each shard evaluate a query independently.
"""

import functools
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_list_array, slice_texts, utf8_bytes
from starmart.llm.columns import text_hash, sanitize_text
from starmart.llm.trigram_queries import AllOf, Query, trigrams_in


def trigram_index(
    docs: DataFrame, *, only: Collection[bytes] | None = None, text: str = "text"
) -> DataFrame:
    """Build the `postings` for each `trigram` and `shard`: the hashes of the texts that contain the trigram.

    Materialize the result before using it, since a retried task may produce different shards. A full index can be
    reused for future rules; pass `only` to index just the trigrams currently needed.
    """
    trigram_ids = (
        None if only is None else [_trigram_to_int(trigram) for trigram in only]
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(2**24, trigram_ids is None)
        is_indexed[trigram_ids or []] = True
        shards = (
            batch[batch_slice]
            for batch in batches
            for batch_slice in slice_texts(batch["text"])
        )
        for shard_id, shard in enumerate(shards, TaskContext.get().partitionId() << 32):
            yield _build_posting_lists(shard, shard_id, is_indexed)

    texts = docs.select(
        text_hash(text).alias("text_hash"), sanitize_text(text).alias("text")
    )
    return texts.mapInArrow(
        index_partition, "trigram int, shard long, postings array<long>"
    )


def matching_texts(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `text_hash` that matches at least one query, with the matching query indices as `queries`.

    Every query must have a mandatory trigram. Only the posting lists referenced by the queries are read.
    """
    trigram_ids = sorted(
        {
            _trigram_to_int(trigram)
            for query in queries
            for trigram in trigrams_in(query)
        }
    )
    posting_lists = F.map_from_entries(
        F.collect_list(F.struct("trigram", "postings"))
    ).alias("lists")
    shards = (
        index.where(F.col("trigram").isin(trigram_ids))
        .groupBy("shard")
        .agg(posting_lists)
    )
    query_results = F.array(*map(_query_postings, queries)).cast("array<array<long>>")
    matches = shards.select(F.posexplode(query_results)).select(
        "pos", F.explode("col").alias("text_hash")
    )
    return matches.groupBy("text_hash").agg(F.collect_set("pos").alias("queries"))


def _trigram_to_int(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def _query_postings(query: Query) -> Column:
    if isinstance(query, bytes):
        return F.coalesce(
            F.try_element_at("lists", F.lit(_trigram_to_int(query))), F.array()
        )
    combine = F.array_intersect if isinstance(query, AllOf) else F.array_union
    return functools.reduce(combine, map(_query_postings, query.parts))


def _build_posting_lists(
    shard: pa.RecordBatch, shard_id: int, is_indexed: np.ndarray
) -> pa.RecordBatch:
    data, offsets = utf8_bytes(pc.ascii_lower(shard["text"]))
    data = data.astype(np.int32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    starts = np.flatnonzero(is_indexed[trigrams])
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts + 3 <= offsets[rows + 1]
    postings = np.unique((trigrams[starts].astype(np.int64) << 32 | rows)[within_text])
    trigram_ids, lengths = np.unique(postings >> 32, return_counts=True)
    posting_lists = to_list_array(
        shard["text_hash"].take(postings.astype(np.int32)), lengths
    )
    return pa.record_batch(
        {
            "trigram": trigram_ids.astype(np.int32),
            "shard": np.full(len(trigram_ids), shard_id),
            "postings": posting_lists,
        }
    )
