"""The command line lists jobs and runs one into a Parquet folder."""

import os


def test_command_line_runs_a_job(spark, data_root, tmp_path, capsys):
    from shopflow.cli import JOBS, main
    assert main(["list"]) == 0 and "area_top_products" in capsys.readouterr().out
    out = str(tmp_path / "report")
    assert main(["run", "area_top_products", os.path.join(data_root, "sf0.001"), "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    assert len(JOBS) >= 40
