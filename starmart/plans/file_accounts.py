"""File-level audit of a staged drop: staged and rejected record counts, and duplicate file detection."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.operators.joins import spread_join, union_all
from starmart.plans.staging import Staging, StagingReport
from starmart.session import run_concurrently
from starmart.sources.drop import Drop
from starmart.sources.table import Table

FILE_AUDIT_COLUMNS = {
    "file_id": "bigint",
    "source_name": "string",
    "outcome": "string",
    "records": "bigint",
    "staged_records": "bigint",
    "rejected_records": "bigint",
    "copy_of": "bigint",
    "file_path": "string",
    "original_path": "string",
    "etl_batch_id": "string",
}
_OUTCOME = """
    CASE WHEN source_name IS NULL THEN 'unmatched' WHEN records = 0 THEN 'empty' WHEN rejected_records = 0 THEN 'staged'
         WHEN staged_records = 0 THEN 'rejected' ELSE 'partial' END
"""


def audit_staged_files(
    staging: Staging, drop: Drop, batch: Batch, report: StagingReport
) -> DataFrame:
    """Write and return an audit row for each file in the drop that was just staged as `batch`.

    Record counts come from the staging tables and the quarantine. A file that has records and is byte-identical to
    an earlier file of the same source references it in `copy_of` and `original_path`, and is still counted in full.
    """
    files_df = drop.files().join(
        _count_records_per_file(staging, batch, report), "file_path", "left"
    )
    counts_df = files_df.withColumns(
        {
            f"{status}_records": F.expr(
                f"IF(source_name IS NULL, NULL, nvl({status}, 0))"
            )
            for status in ("staged", "rejected")
        }
    ).withColumn("records", F.expr("staged_records + rejected_records"))
    audit_df = counts_df.join(
        _find_duplicate_files(drop), "file_path", "left"
    ).withColumns(
        {
            "outcome": F.expr(_OUTCOME),
            "copy_of": F.expr("IF(records > 0, original.file_id, NULL)"),
            "original_path": F.expr("IF(records > 0, original.file_path, NULL)"),
        }
    )
    table = Table(
        staging.spark,
        f"{staging.root}/file_accounts",
        FILE_AUDIT_COLUMNS,
        "etl_batch_id",
    )
    table.replace_partitions(
        batch.stamp(audit_df).select(*FILE_AUDIT_COLUMNS), [batch.id]
    )
    return table.read().where(F.col("etl_batch_id") == batch.id)


def _count_records_per_file(
    staging: Staging, batch: Batch, report: StagingReport
) -> DataFrame:
    def read_file_paths(table: Table, is_staged: bool) -> DataFrame:
        batch_df = table.read().where(F.col("etl_batch_id") == batch.id)
        return batch_df.select("file_path", F.lit(is_staged).alias("is_staged"))

    staged_dfs = run_concurrently(
        staging.spark,
        (partial(read_file_paths, staging.table(name), True) for name in report.staged),
    )
    grouped_by_file = union_all(
        [read_file_paths(staging.quarantine, False), *staged_dfs]
    ).groupBy("file_path")
    return grouped_by_file.agg(
        F.expr("count_if(is_staged) AS staged"),
        F.expr("count_if(NOT is_staged) AS rejected"),
    )


def _find_duplicate_files(drop: Drop) -> DataFrame:
    digests_df = drop.digests()
    join_keys = ["source_name", "digest"]
    originals_df = digests_df.groupBy(*join_keys).agg(
        F.min(F.struct("file_id", "file_path")).alias("original")
    )
    duplicates_df = spread_join(digests_df, originals_df, join_keys).where(
        "file_path != original.file_path"
    )
    return duplicates_df.select("file_path", "original")
