from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.support.tables import read_rows
from tillbook.cli import main
from tillbook.jobs import all_jobs

pytestmark = pytest.mark.usefixtures("spark")


def test_job_accepts_parameters_as_cli_options(odd_tables, tmp_path):
    date_args = ["--first-day", "2022-02-27", "--last-day", "2022-03-01"]
    output_args = ["--output", str(tmp_path / "backlog.parquet")]
    assert main(["daily_order_backlog", odd_tables, *date_args, *output_args]) == 0
    assert len(read_rows(tmp_path, "backlog")) == 3 * len(
        read_rows(odd_tables, "stores")
    )


def test_exit_code_distinguishes_failures_from_usage_errors(
    odd_tables, tmp_path, capsys
):
    script = tmp_path / "checks.sql"
    script.write_text("-- 1. Sound\nSELECT 1;\n-- 2. Unsound\nSELECT nothing;\n")
    assert main(["script", str(script), odd_tables, "1"]) == 0
    assert main(["script", str(script), odd_tables]) == 1
    assert main(["script", str(tmp_path / "none.sql")]) == 2
    assert main(["apply_correction_script", odd_tables, "--script", str(script)]) == 1
    script.write_text("SELECT 'no heading';")
    assert main(["script", str(script), odd_tables]) == 2
    assert main(["sales_by_store", str(tmp_path / "nowhere")]) == 2
    assert main(["sales_by_store", odd_tables, "--output", str(tmp_path)]) == 2
    assert main(["reports", odd_tables, "11"]) == 2
    assert "There is no number 11" in capsys.readouterr().err


def test_lists_reports_and_jobs_and_shows_job_help(capsys):
    assert main(["reports"]) == main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert "10. Stock per store and product" in listing
    for name in all_jobs():
        assert f"  {name} " in listing
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])


def test_docs_list_every_job_with_its_module():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented_modules = dict(
        re.findall(r"^\| `(\w+)` \| `([\w.]+)`", text, re.MULTILINE)
    )
    job_modules = {
        name: job.__module__.removeprefix("tillbook.")
        for name, job in all_jobs().items()
    }
    assert documented_modules == job_modules
