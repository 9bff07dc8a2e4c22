"""Tests that the documentation examples run as written."""

import re
from pathlib import Path

import pytest

from typeshift import run_mapping_file
from typeshift.sources.installation import Installation

ROOT = Path(__file__).parents[1]


def test_readme_example_runs(spark, sample_dir, tmp_path):
    (code,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    namespace = {"spark": spark, "export_dir": sample_dir, "target_dir": str(tmp_path)}
    exec(code, namespace)
    assert namespace["releases"].count() == namespace["repo"]["releases"].count()


@pytest.mark.parametrize("name", ["entity_upgrade", "task_upgrade"])
def test_example_mappings_match_sample_rows(spark, sample_dir, name):
    counts_df = run_mapping_file(
        spark, f"{ROOT}/examples/{name}.json", sample_dir, preview=True
    )
    assert counts_df.filter("step = 1").first().rows_matched > 0


def test_example_installation_defines_both_databases(spark):
    installation = Installation.from_json(
        (ROOT / "examples" / "installation.json").read_text()
    )
    archive_db, live_db = installation.databases(
        "document", ask_password=lambda prompt: ""
    )
    assert (archive_db.table_name(spark, "archive_tasks"), live_db.connections) == (
        "tasks",
        32,
    )
