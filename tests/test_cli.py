"""The command line lists every job and runs one."""

from __future__ import annotations

import pytest

from storeledger import __main__ as cli
from storeledger.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in job_names())
    assert "mart_daily_revenue" in job_names() and "shop_model" not in job_names()


@pytest.mark.parametrize("status, code", [("PASS", 0), ("FAIL", 1)])
def test_failed_tests_fail_the_run(spark, monkeypatch, status, code):
    # a made-up test result stands in for the whole suite
    rows = spark.createDataFrame([("a", "PASS"), ("b", status)], "test string, status string")
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(cli.jobs, "test_suite", lambda spark, folder: rows)
    monkeypatch.setattr(cli, "job_names", lambda: ["test_suite"])
    assert main(["run", "test_suite", "unused"]) == code
