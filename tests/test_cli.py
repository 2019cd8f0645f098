"""The command-line entry point lists every job with a description and rejects unknown jobs."""

from __future__ import annotations

import pytest

from wagebasket.__main__ import available, main


def test_every_job_is_listed_with_a_description(capsys):
    jobs = available()
    assert {"wage_by_branch_year", "research_answers_run", "price_wage_gap", "payroll_ingest"} <= set(jobs)
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert len(out.strip().splitlines()) == len(jobs)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
