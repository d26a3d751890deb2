import re
from pathlib import Path

import pytest

from starmart.cli import main
from starmart.jobs.catalog import all_jobs
from starmart.schemas import SOURCE_COLUMNS
from tests.building import split_lines


def write_drop(folder, sources):
    folder.mkdir()
    for source, text in sources.items():
        (folder / f"{source}.csv").write_text(
            "\n".join([",".join(SOURCE_COLUMNS[source]), *split_lines(text)])
        )
    return str(folder)


def test_publish_extract_fails_without_writing_when_warehouse_is_missing(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        main(["publish-extract", str(tmp_path / "nowhere"), str(tmp_path / "extract")])
    assert list(tmp_path.iterdir()) == []


def test_job_writes_result_to_output_path(spark, tiny_dir, tmp_path):
    main(["--output", str(tmp_path / "result"), "job", "recent_loads", tiny_dir])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 50


def test_every_job_is_documented():
    docs_path = Path(__file__).parents[1] / "docs" / "jobs.md"
    assert sorted(
        re.findall(r"^\| `(\w+)`", docs_path.read_text("utf-8"), re.MULTILINE)
    ) == sorted(all_jobs())
