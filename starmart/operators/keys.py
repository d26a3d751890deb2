"""Consecutive surrogate keys, generated without moving all rows to a single partition."""

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low-order bits and the partition ID above them.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, output_col: str, after: int = 0, dense: bool = False
) -> DataFrame:
    """Number rows from `after` + 1 in their existing order, without a shuffle.

    The rows are materialized first, so the numbers are stable across later actions and task retries.
    Only one count per partition is collected to the driver. For `dense`, see `materialize`.
    """
    with_ids = materialize(
        df.withColumn(output_col, F.monotonically_increasing_id()), dense
    )
    partition_id = F.expr(f"CAST(shiftright({output_col}, {_ROW_BITS}) AS int)")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return with_ids.withColumn(
        output_col, offset + F.expr(f"{output_col} & {2**_ROW_BITS - 1}")
    )


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    after: int = 0,
    dense: bool = False,
) -> DataFrame:
    """Assign consecutive integer keys from `after` + 1 in `order_by` order.

    If the ordering has no ties, the keys are independent of the input partitioning.
    """
    return add_row_numbers(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        key_col,
        after,
        dense,
    )


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the highest assigned key, or 0 for an empty table."""
    return df.agg(F.max(key_col)).collect()[0][0] or 0
