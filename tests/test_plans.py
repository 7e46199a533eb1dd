"""Physical plans: filters reach the scans, columns are pruned, no Python or cartesian steps."""

from __future__ import annotations

import re

import pytest

from deskpulse import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def scans(text: str) -> list[str]:
    """The text of each 'Scan parquet' node of a formatted plan."""
    return [block for block in re.split(r"\n\(\d+\) ", text) if block.startswith("Scan parquet")]


def scan_of(text: str, table: str) -> str:
    hits = [s for s in scans(text) if f"/{table}.parquet" in s]
    assert hits, f"no scan of {table}"
    return hits[0]


@pytest.mark.parametrize("name", ["tickets_by_area", "satisfaction_detail",
                                  "satisfaction_all_areas", "top_requesters_per_group",
                                  "dangling_references", "tickets_by_area_page"])
def test_no_python_or_cartesian_steps(spark, data_dir, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"), capsys)
    for op in BANNED:
        assert op not in text, f"{name} plans {op}"


def test_ticket_filters_reach_the_scan(spark, data_dir, capsys):
    text = plan_text(jobs.tickets_by_area(spark, f"{data_dir}/sf0.01"), capsys)
    scan = scan_of(text, "tickets")
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    for f in ("EqualTo(is_deleted,0)", "EqualTo(status,6)", "GreaterThanOrEqual(date,",
              "LessThanOrEqual(date,"):
        assert f in pushed
    schema = re.search(r"ReadSchema: (.*)", scan).group(1)
    assert "content" not in schema and "name" not in schema
    parts = scan_of(text, "participants")
    assert "EqualTo(type,1)" in parts and "alternative_email" not in parts


def test_survey_scan_reads_only_used_columns(spark, data_dir, capsys):
    text = plan_text(jobs.satisfaction_detail(spark, f"{data_dir}/sf0.01"), capsys)
    schema = re.search(r"ReadSchema: (.*)", scan_of(text, "surveys")).group(1)
    assert "date_begin" not in schema and "satisfaction" in schema
    assert "IsNotNull(satisfaction)" in scan_of(text, "surveys")


def test_top_k_is_limited_before_the_shuffle(spark, data_dir, capsys):
    text = plan_text(jobs.top_requesters_per_group(spark, f"{data_dir}/sf0.01"), capsys)
    assert "WindowGroupLimit" in text


def test_area_map_is_broadcast(spark, data_dir, capsys):
    text = plan_text(jobs.satisfaction_detail(spark, f"{data_dir}/sf0.01"), capsys)
    assert "BroadcastHashJoin" in text
