"""Estimating jobs against their exact counterparts on the shared tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from deskpulse.plans import satisfaction
from deskpulse.plans import tickets_by_area as tba
from deskpulse.plans.common import ReportInputs
from deskpulse.sources.tables import read_parquet_tables


def within(est: float, exact: float, rel: float) -> bool:
    return abs(est - exact) <= rel * exact


def test_estimated_report_counts(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        tables = read_parquet_tables(spark, f"{data_dir}/{folder}")
        exact = {(r.grupo_requisitante, r.categoria_nivel2, r.groups_id): r.qtde_chamados
                 for r in tba.group_area_counts(tables, tba.DEFAULT_START, tba.DEFAULT_END,
                                                (6,)).collect()}
        est = tba.group_area_counts(tables, tba.DEFAULT_START, tba.DEFAULT_END, (6,),
                                    approximate=True).collect()
        assert len(est) == len(exact)
        good = sum(within(r.qtde_chamados_est, exact[(r.grupo_requisitante, r.categoria_nivel2,
                                                      r.groups_id)], 0.05) for r in est)
        assert good >= 0.95 * len(est)
        assert all(within(r.qtde_chamados_est, exact[(r.grupo_requisitante, r.categoria_nivel2,
                                                      r.groups_id)], 0.15) for r in est)


def test_estimated_distinct_requesters(spark, data_dir):
    tables = read_parquet_tables(spark, f"{data_dir}/sf0.1")
    inp = ReportInputs(tables)
    t = inp.with_area(inp.tickets(), "left").select("ticket_id", inp.area_text().alias("area"))
    links = inp.requester_links()
    exact = {r.area: r.n for r in t.join(links, t["ticket_id"] == links["tickets_id"])
             .groupBy("area").agg(F.countDistinct("users_id").alias("n")).collect()}
    est = {r.area: r.requesters_est for r in tba.approx_distinct_requesters_by_area(inp).collect()}
    assert set(est) == set(exact)
    assert all(within(est[a], exact[a], 0.15) for a in exact)
    assert sum(within(est[a], exact[a], 0.05) for a in exact) >= 0.95 * len(exact)


def test_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    tables = read_parquet_tables(spark, f"{data_dir}/sf0.1")
    inp = ReportInputs(tables)
    scores: dict[str, list[int]] = {}
    for r in inp.selected_surveys().select("l2_name", "satisfaction").collect():
        scores.setdefault(r.l2_name, []).append(r.satisfaction)
    for r in satisfaction.approx_score_median_by_area(inp).collect():
        values = sorted(scores[r.area])
        n = len(values)
        assert r.total == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            window = values[max(0, target - 1 - slack): target + slack]
            assert got in window


def test_sample_is_repeatable_and_close(spark, data_dir):
    tables = read_parquet_tables(spark, f"{data_dir}/sf0.1")
    inp = ReportInputs(tables)
    first = sorted(map(tuple, satisfaction.sampled_satisfaction_mean(inp, 0.5, 3).collect()))
    again = sorted(map(tuple, satisfaction.sampled_satisfaction_mean(inp, 0.5, 3).collect()))
    assert first == again
    population = {r.area: (r.n, r.m) for r in inp.selected_surveys().groupBy(
        F.col("l2_name").alias("area")).agg(F.count(F.lit(1)).alias("n"),
                                            F.avg("satisfaction").alias("m")).collect()}
    sampled = sum(r[1] for r in first)
    total = sum(n for n, _ in population.values())
    assert abs(sampled - 0.5 * total) <= 0.2 * 0.5 * total
    full = {r.area: r.media_est for r in satisfaction.sampled_satisfaction_mean(inp, 1.0).collect()}
    assert all(abs(full[a] - m) < 1e-9 for a, (_, m) in population.items())


def test_resolution_time_quantiles(spark, data_dir):
    from deskpulse.plans import trends

    tables = read_parquet_tables(spark, f"{data_dir}/sf0.01")
    inp = ReportInputs(tables)
    t = inp.tickets(statuses=[5, 6], require_date=True, columns=["date", "solvedate"])
    t = inp.with_area(t.where(F.col("solvedate") >= F.col("date")), "left")
    hours: dict[tuple, list[float]] = {}
    for r in t.select(inp.area_text().alias("area"), "date", "solvedate").collect():
        key = (r.area, r.date.date().replace(day=1))
        hours.setdefault(key, []).append((r.solvedate - r.date).total_seconds() / 3600.0)
    got = trends.ticket_resolution_time_by_area(inp).collect()
    assert len(got) == len(hours)
    for r in got:
        values = sorted(hours[(r.area, r.month)])
        n = len(values)
        assert r.solved == n and abs(r.mean_hours - sum(values) / n) < 1e-6
        for q, est in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            target = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            window = values[max(0, target - 1 - slack): target + slack]
            assert any(abs(est - v) < 1e-6 for v in window)
