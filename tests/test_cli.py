"""The command-line entry point runs a named report and writes its rows."""

import os

from cardledger.__main__ import main, reports


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split("\n")
    assert len([line for line in listed if line.strip()]) == len(reports())


def test_writes_a_report(spark, data_root, run_dir):
    out = run_dir + "/summary"
    assert main(["search_variant_summary", os.path.join(data_root, "sf0.001"), out, "--q", "kx05"]) == 0
    from cardledger import catalog

    written = spark.read.parquet(out)
    expected = catalog.search_variant_summary(spark, os.path.join(data_root, "sf0.001"), q="kx05")
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
