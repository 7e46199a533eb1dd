"""The mail gateway's links are split over several tasks and change no result."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from deskpulse.plans import tickets_by_area as tba
from deskpulse.sources.tables import read_parquet_tables
from tests.conftest import normalise

# Thresholds low enough for the small test tables to count as skewed.
SMALL = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256b",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256b",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


REPORTS = {
    "tickets_by_area": tba.tickets_by_area,
    "counted_requesters": tba.counted_requesters,
    "top_requesters_per_group": tba.top_requesters_per_group,
    "bound_statement": lambda t: tba.tickets_by_area_bound_sql(t.tickets.sparkSession, t),
}


@pytest.mark.parametrize("name", REPORTS)
def test_hot_requester_is_split_with_equal_results(spark, data_dir, name):
    tables = read_parquet_tables(spark, f"{data_dir}/sf0.01")
    plain = normalise(REPORTS[name](tables).collect())
    with settings(spark, SMALL):
        report = REPORTS[name](tables)
        assert normalise(report.collect()) == plain
        plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "skew=true" in plan
    assert plan.count("FileScan parquet [tickets_id") == 1  # participants are read once
