"""The command line lists and runs queries."""

from blotter.__main__ import main, query_names


def test_lists_queries(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "category_counts" in out and "raw_incidents" not in out
    assert out == query_names()


def test_runs_a_query_to_parquet(spark, sf0001, tmp_path):
    target = str(tmp_path / "top")
    assert main(["run", "top_districts", sf0001, "--output", target]) == 0
    assert spark.read.parquet(target).count() == 3
