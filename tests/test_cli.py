"""The command line runs a job by name and writes its result."""

from __future__ import annotations

from pulsegrid.__main__ import main
from pulsegrid.session import scratch_path


def test_cli_writes_a_job_result(spark, tiny):
    out = scratch_path(spark, "cli")
    main(["issue_rollup", tiny, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["bizid", "osid", "issue", "version", "pv", "uv", "tip"]
    assert written.count() > 0
