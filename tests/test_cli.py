"""The command-line runner."""

from __future__ import annotations

import pytest

from capstan.__main__ import find_job, main


def test_runner_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "seeds")
    assert main(["seed_keys", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
