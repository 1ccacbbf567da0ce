"""The command line runs a publishing job end to end."""

from caseledger.__main__ import main


def test_monthly_billing_from_the_command_line(spark, sf001, capsys):
    assert main(["monthly-billing", "--root", sf001, "--month", "2026-11", "--run-id", "cli-test"]) == 0
    assert "monthly-billing:" in capsys.readouterr().out


def test_backfill_from_the_command_line(spark, sf001, capsys):
    assert main(["backfill", "--root", sf001, "--months", "2026-10", "2026-11", "--run-id", "cli-backfill"]) == 0
    assert "backfill:" in capsys.readouterr().out
