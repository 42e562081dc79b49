"""The command line lists jobs and runs one into an output folder."""

from __future__ import annotations

import tempfile

from omspark.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) >= 70
    assert any(line.startswith("customer_revenue ") for line in listed)


def test_runs_a_job_to_an_output_folder(spark):
    out = tempfile.mkdtemp(prefix="run-cli-", dir="/tmp") + "/counts"
    assert main(["table_row_count", data_dir("sf0.001"), "--output", out]) == 0
    written = {r.table_name: r.record_count for r in spark.read.parquet(out).collect()}
    assert written["customers"] == 50 and len(written) == 12
