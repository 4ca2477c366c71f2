from __future__ import annotations

import pytest

from driftline.cli import main
from driftline.jobs import discover_jobs
from tests.support import collect_column


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())


def test_production_check_requires_initialized_store(spark, store_dir, capsys):
    assert main(["check", store_dir], spark) == 0
    assert main(["check", store_dir, "--production"], spark) == 1
    assert "instruments, bars" in capsys.readouterr().err
    assert main(["setup", store_dir], spark) == 0
    assert main(["check", store_dir, "--production"], spark) == 0


def test_run_command_accepts_parameters_and_writes_output(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "sweep")
    assert (
        main(
            [
                "run",
                "lookback_sweep",
                awkward_dir,
                "lookbacks=[7,25]",
                "--output",
                output_dir,
            ],
            spark,
        )
        == 0
    )
    assert set(collect_column(spark.read.parquet(output_dir), "lookback")) == {7, 25}


def test_unknown_parameter_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "breakout", "anywhere", "length=5"])
    assert "length" in capsys.readouterr().err
