import pytest

from cardlake.__main__ import main


def test_report_command_shows_rows(spark, tables, capsys):
    main(["report", "top_cards_by_risk_ratio", "--tables", tables, "--rows", "3"])
    out = capsys.readouterr().out
    assert "avg_high_risk_ratio" in out and "card_id" in out


def test_unknown_report_is_refused(spark, tables):
    with pytest.raises(SystemExit):
        main(["report", "no_such_job", "--tables", tables])
