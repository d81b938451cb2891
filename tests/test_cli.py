"""Tests for the command-line interface."""

import pytest

from soilbreath import __version__
from soilbreath.cli import main
from tests.made_up import make_log_lines


def test_version_and_usage(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--version"])
    assert capsys.readouterr().out == f"soilbreath {__version__}\n"
    with pytest.raises(SystemExit, match="2"):
        main(["process", "logs", "out"])


def test_example_config_produces_reports_and_chart_data(spark, tmp_path, capsys):
    config_path = tmp_path / "config.toml"
    log_path = tmp_path / "tray 4.dat"
    output_dir = tmp_path / "out"
    assert main(["example-config"]) == 0
    config_path.write_text(capsys.readouterr().out)
    log_path.write_text("\n".join(make_log_lines(separator="\t", minutes=range(120))))

    assert (
        main(["process", str(log_path), str(output_dir), "--config", str(config_path)])
        == 0
    )
    *printed_paths, summary = capsys.readouterr().out.splitlines()[1:]
    reports = sorted(output_dir.glob("reports/*/*"))
    assert summary.startswith("5 reports")
    assert printed_paths == list(map(str, reports))
    assert [path.name for path in reports] == [
        f"tray 4_{sample}_out.csv" for sample in range(2, 7)
    ]

    assert main(["chart", str(reports[0]), str(output_dir)]) == 0
    assert (
        main(["show", f"{output_dir}/chart_layers", "--to", f"{tmp_path}/layers"]) == 0
    )
    layer_counts_df = spark.read.parquet(f"{tmp_path}/layers").groupBy("layer").count()
    assert dict(layer_counts_df.collect()) == {"raw": 2 * 2 * 8, "mean": 2 * 2}


def test_missing_config_is_reported_without_traceback(spark, tmp_path, capsys):
    assert (
        main(["process", str(tmp_path), str(tmp_path), "-c", f"{tmp_path}/none.toml"])
        == 1
    )
    assert "none.toml" in capsys.readouterr().err


def test_lists_and_runs_queries(small, capsys):
    assert main(["queries"]) == 0
    assert "slot_statistics" in capsys.readouterr().out
    assert main(["query", "gap_spread", small.folder]) == 0
    assert "plausible" in capsys.readouterr().out
