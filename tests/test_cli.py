"""The command-line runner's parameter handling."""

from __future__ import annotations

import pytest

from deskpulse.__main__ import job_names, parse_params, report_for
from deskpulse.plans import satisfaction
from deskpulse.plans import tickets_by_area as tba


def test_parameters_are_typed():
    got = parse_params(["status=6", "statuses=1,2,3", "whole_end_day=true", "fraction=0.5",
                        "area=ORVANTE > TECNOLOGIA", "start=2025-01-01"])
    assert got == {"status": 6, "statuses": [1, 2, 3], "whole_end_day": True,
                   "fraction": 0.5, "area": "ORVANTE > TECNOLOGIA", "start": "2025-01-01"}
    with pytest.raises(ValueError):
        parse_params(["novalue"])


def test_jobs_find_their_reports():
    names = job_names()
    assert "tickets_by_area" in names and "run_folder" not in names
    assert report_for("tickets_by_area") is tba.tickets_by_area
    assert report_for("comment_preview") is satisfaction.comment_previews
    assert report_for("load_helpdesk_snapshot") is None
