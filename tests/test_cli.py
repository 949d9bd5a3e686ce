"""The command-line runner lists every job that takes (spark, data_dir)."""

from bourse.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == job_names()
    for name in ("prepare_quotes", "sector_report", "publish_reports", "ticker_market_beta"):
        assert name in listed
    assert "ingested_quote_files" not in listed
