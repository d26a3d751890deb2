"""SentencePiece encoding with a max-plus parallel scan, and decoding.

A text is split into fixed-length chunks, regardless of word boundaries. The *state* at a chunk boundary is the piece
covering the next character, expressed as how far it extends back and ahead. Each chunk yields a sparse *transfer
matrix*: the best path weight from each entry state to each exit state. The max-plus product is associative, so a
balanced tree reduction resolves the state at every boundary. Chunks are then backtraced independently, in any task.
A single-chunk text has no boundaries to resolve and is encoded without a shuffle.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import list_lengths, slice_by_size, make_text_udf
from starmart.llm.columns import unused_column_name, sanitize_text, with_lookup
from starmart.llm.piece_lattice import BestPaths, PieceModel
from starmart.sources.scratch import materialize

State = tuple[int, int]
Matrix = dict[tuple[State, State], float]
# The state at the start and at the end of a text.
BOUNDARY_STATE: State = (0, 0)

# Each distinct word is encoded once per batch, and larger batches contain more repeated words.
_ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_IDS = 1 << 20
_MATRIX_ENTRY_SCHEMA = (
    "back int, ahead int, next_back int, next_ahead int, weight double"
)


def with_token_ids(
    docs: DataFrame,
    model: PieceModel,
    *,
    chunk_characters: int = 1 << 16,
    text: str = "text",
) -> DataFrame:
    """Add `token_ids`, the model's encoding of the full text. The result is independent of `chunk_characters`.

    Null or empty text yields no ids. Out-of-vocabulary characters fall back to bytes, or to a single unknown id if
    the model has no byte pieces. Ties between unigram paths favour longer final pieces. All rows are preserved,
    including duplicates, regardless of their other columns. An existing `token_ids` column is overwritten, and
    empty input returns an empty DataFrame.
    """
    max_piece_len = model.reach
    if chunk_characters < 2 * max_piece_len:
        raise ValueError(f"a chunk must hold at least {2 * max_piece_len} characters")
    is_short = F.length(sanitize_text(text)) <= chunk_characters
    encode_udf = make_text_udf(
        lambda texts: model.encode(model.normalize(texts)),
        "array<int>",
        _ENCODE_BATCH_BYTES,
    )
    encoded_short = docs.where(is_short).withColumn(
        "token_ids", encode_udf(sanitize_text(text))
    )

    row_id_col = unused_column_name(docs)
    long_docs = materialize(
        docs.where(~is_short).withColumn(row_id_col, F.monotonically_increasing_id())
    )
    if long_docs.isEmpty():
        return encoded_short
    ids_by_row = _encode_chunked(
        long_docs.select(
            F.col(row_id_col).alias("row"), sanitize_text(text).alias("text")
        ),
        model,
        chunk_characters,
    )
    encoded_long = with_lookup(
        long_docs,
        {"row": F.col(row_id_col)},
        ids_by_row,
        lambda df, lookup: df.withColumn("token_ids", lookup.ids),
    )
    return encoded_short.union(encoded_long.drop(row_id_col))


def with_decoded_text(
    docs: DataFrame, model: PieceModel, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded_text`, which equals the original text after the model's normalisation.

    A null or empty list decodes to an empty string, control ids are skipped, and null or out-of-vocabulary ids decode
    to the unknown piece. All rows are preserved without a shuffle, and an existing `decoded_text` is overwritten.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for batch_slice in slice_by_size(
                list_lengths(id_lists) + 1, _DECODE_BATCH_IDS
            ):
                yield model.decode(id_lists[batch_slice])

    return docs.withColumn("decoded_text", decode(F.col(token_ids)))


def _encode_chunked(
    texts: DataFrame, model: PieceModel, chunk_characters: int
) -> DataFrame:
    """Return the `ids` of each `row`. Until the final aggregation, only the small chunk matrices are grouped by text."""
    max_piece_len = model.reach

    def split_into_chunks(full_texts: pa.Array) -> pa.Array:
        normalized = model.normalize(full_texts).to_pylist()
        return pa.array(
            [
                _split_overlapping_chunks(text, chunk_characters, max_piece_len)
                for text in normalized
            ],
            pa.list_(pa.string()),
        )

    @F.arrow_udf(f"array<struct<{_MATRIX_ENTRY_SCHEMA}>>")
    def compute_matrices(
        windows: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        matrices = transfer_matrices(
            model, windows, is_first.to_pylist(), is_last.to_pylist()
        )
        fields = {
            **dict.fromkeys(("back", "ahead", "next_back", "next_ahead"), pa.int32()),
            "weight": pa.float64(),
        }
        entries = [
            [(*entry, *exit_, weight) for (entry, exit_), weight in matrix.items()]
            for matrix in matrices
        ]
        return pa.array(entries, pa.list_(pa.struct(fields)))

    windows = texts.select(
        "row",
        make_text_udf(split_into_chunks, "array<string>")("text").alias("windows"),
    )
    chunks = windows.select(
        "row",
        F.size("windows").alias("chunks"),
        F.posexplode("windows").alias("chunk", "window"),
    )
    chunks_with_matrices = chunks.repartition("row", "chunk").withColumn(
        "matrix",
        compute_matrices("window", F.expr("chunk = 0"), F.expr("chunk = chunks - 1")),
    )
    chunks = materialize(chunks_with_matrices)
    boundaries = chunks.select("row", "chunk", "matrix").groupBy("row")
    boundaries = boundaries.applyInArrow(
        _resolve_chunk_boundaries, "row long, chunk int, back int, next_back int"
    )
    start = F.expr(f"IF(chunk = 0, 0, {max_piece_len} - back)")
    end = F.length("window") - F.expr(
        f"IF(chunk = chunks - 1, 0, {max_piece_len} + next_back)"
    )
    ids = make_text_udf(model.encode, "array<int>", _ENCODE_BATCH_BYTES)(
        F.substring("window", start + 1, end - start)
    )
    encoded_chunks = chunks.join(boundaries, ["row", "chunk"]).select(
        "row", F.struct("chunk", ids.alias("ids")).alias("part")
    )
    return encoded_chunks.groupBy("row").agg(
        F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("ids")
    )


def _split_overlapping_chunks(
    text: str, chunk_characters: int, overlap: int
) -> list[str]:
    """Split a text into chunks with `overlap` extra characters per side. A short remainder joins the last chunk."""
    boundaries = [
        0,
        *range(chunk_characters, len(text) - overlap, chunk_characters),
        len(text),
    ]
    return [
        text[max(start - overlap, 0) : end + overlap]
        for start, end in itertools.pairwise(boundaries)
    ]


def transfer_matrices(
    model: PieceModel,
    windows: pa.Array,
    is_first: Sequence[bool],
    is_last: Sequence[bool],
) -> list[Matrix]:
    """Compute each chunk's matrix, up to a constant, with one forward pass per possible start of its first piece."""
    max_piece_len = model.reach
    boundary_texts = [
        _drop_interior_words(words, max_piece_len)
        for words in model.words(windows).to_pylist()
    ]
    passes = [
        (chunk, back)
        for chunk, first in enumerate(is_first)
        for back in range(1 if first else max_piece_len)
    ]
    matrices: list[Matrix] = [{} for _ in boundary_texts]
    for batch_slice in slice_by_size(
        np.array([len(boundary_texts[chunk]) + 1 for chunk, _ in passes]), 1 << 20
    ):
        texts = [
            boundary_texts[chunk][0 if is_first[chunk] else max_piece_len - back :]
            for chunk, back in passes[batch_slice]
        ]
        paths = model.best_paths(pa.array(texts, pa.string()))
        for (chunk, back), end in zip(passes[batch_slice], paths.origins[1:] - 1):
            for ahead, exit_, weight in _exit_transitions(
                model, paths, end, back, is_last[chunk]
            ):
                matrices[chunk][
                    BOUNDARY_STATE if is_first[chunk] else (back, ahead), exit_
                ] = weight
    return matrices


def _exit_transitions(
    model: PieceModel, paths: BestPaths, end: int, back: int, is_last: bool
) -> Iterator[tuple[int, State, float]]:
    """Yield (entry `ahead`, exit state, weight) for each best path whose outer pieces cover both chunk boundaries."""
    for next_ahead in [0] if is_last else range(1, model.reach + 1):
        position = end if is_last else end - model.reach + next_ahead
        first = paths.first_piece[position]
        last = paths.last_piece[position]
        ahead = int(model.piece_lengths[first]) - back
        next_back = int(model.piece_lengths[last]) - next_ahead
        if ahead > 0 and is_last:
            yield ahead, BOUNDARY_STATE, paths.weight[position]
        elif ahead > 0 and next_back >= 0:
            # The piece spanning the next boundary is counted in the next chunk.
            yield ahead, (next_back, next_ahead), paths.weight[
                position
            ] - model.weights[last]


def _drop_interior_words(words: list[str], max_piece_len: int) -> str:
    """Drop words far from both chunk boundaries, since every path segments them identically."""
    ends = list(itertools.accumulate(map(len, words)))
    return "".join(
        word
        for word, end in zip(words, ends)
        if min(end - len(word), ends[-1] - end) <= 2 * max_piece_len
    )


def max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    product: Matrix = {}
    for (entry, left_exit), left_weight in left.items():
        for (right_entry, exit_), right_weight in right.items():
            if left_exit == right_entry and left_weight + right_weight > product.get(
                (entry, exit_), -math.inf
            ):
                product[entry, exit_] = left_weight + right_weight
    return product


def best_states(matrices: Sequence[Matrix]) -> list[State]:
    """Return the best path's state before each matrix and after the last, using an up-sweep and a down-sweep."""
    if len(matrices) == 1:
        return [BOUNDARY_STATE, BOUNDARY_STATE]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    parent_states = best_states(
        [*itertools.starmap(max_plus_product, pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry, exit_ in zip(pairs, parent_states, parent_states[1:]):
        candidates = (
            middle
            for start, middle in left
            if start == entry and (middle, exit_) in right
        )
        states += [
            entry,
            max(
                candidates,
                key=lambda middle: (left[entry, middle] + right[middle, exit_], middle),
            ),
        ]
    return states + parent_states[len(pairs) :]


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    matrices = [
        {
            (
                (cell["back"], cell["ahead"]),
                (cell["next_back"], cell["next_ahead"]),
            ): cell["weight"]
            for cell in cells
        }
        for cells in chunks["matrix"].to_pylist()
    ]
    back_offsets = pa.array([back for back, _ in best_states(matrices)], pa.int32())
    return (
        chunks.drop_columns("matrix")
        .append_column("back", back_offsets[:-1])
        .append_column("next_back", back_offsets[1:])
    )
