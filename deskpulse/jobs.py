"""Ready-to-run jobs over a Parquet snapshot folder.

Each job takes a session and the folder holding `<table>.parquet` for the
seven helpdesk tables, runs one report or check with its default
parameters, and returns the result DataFrame.  Jobs that write files put
them in a fresh run folder under the shared `spark.checkpoint.dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from deskpulse.plans import (
    categories,
    exports,
    pages,
    quality,
    report_facts,
    satisfaction,
    status_history,
)
from deskpulse.plans import tickets_by_area as tba
from deskpulse.session import checkpoint_root
from deskpulse.sources import archive, snapshot
from deskpulse.sources.tables import read_parquet_tables


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's output: <checkpoint dir>/deskpulse/<job>/<run id>."""
    return f"{checkpoint_root(spark)}/deskpulse/{job}/{uuid.uuid4().hex}"


def _t(spark: SparkSession, root: str):
    return read_parquet_tables(spark, root)


# The two reports and their display forms.
def tickets_by_area(spark: SparkSession, root: str) -> DataFrame:
    return tba.tickets_by_area(_t(spark, root))


def tickets_by_area_page(spark: SparkSession, root: str) -> DataFrame:
    return pages.tickets_by_area_page(_t(spark, root))


def tickets_by_area_whole_day(spark: SparkSession, root: str) -> DataFrame:
    return tba.tickets_by_area_whole_day(_t(spark, root))


def tickets_by_area_bound_sql(spark: SparkSession, root: str) -> DataFrame:
    return tba.tickets_by_area_bound_sql(spark, _t(spark, root))


def month_to_date_tickets_by_area(spark: SparkSession, root: str) -> DataFrame:
    return tba.month_to_date_tickets_by_area(_t(spark, root), as_of="2026-03-15")


def open_backlog_by_area(spark: SparkSession, root: str) -> DataFrame:
    return tba.open_backlog_by_area(_t(spark, root))


def tickets_by_area_all_statuses(spark: SparkSession, root: str) -> DataFrame:
    return tba.tickets_by_area_all_statuses(_t(spark, root))


def tickets_by_area_monthly(spark: SparkSession, root: str) -> DataFrame:
    return tba.tickets_by_area_monthly(_t(spark, root))


def approx_tickets_by_area(spark: SparkSession, root: str) -> DataFrame:
    return tba.approx_tickets_by_area(_t(spark, root))


def area_share_within_group(spark: SparkSession, root: str) -> DataFrame:
    return tba.area_share_within_group(_t(spark, root))


def top_areas_per_group(spark: SparkSession, root: str) -> DataFrame:
    return tba.top_areas_per_group(_t(spark, root))


def top_requesters_per_group(spark: SparkSession, root: str) -> DataFrame:
    return tba.top_requesters_per_group(_t(spark, root))


def group_ticket_totals(spark: SparkSession, root: str) -> DataFrame:
    return tba.group_ticket_totals(_t(spark, root))


def area_ticket_totals(spark: SparkSession, root: str) -> DataFrame:
    return tba.area_ticket_totals(_t(spark, root))


def counted_requesters(spark: SparkSession, root: str) -> DataFrame:
    return tba.counted_requesters(_t(spark, root))


def user_main_group(spark: SparkSession, root: str) -> DataFrame:
    return tba.user_main_group(_t(spark, root))


def ticket_area_lookup(spark: SparkSession, root: str) -> DataFrame:
    return tba.ticket_area_lookup(_t(spark, root))


def report_row_total(spark: SparkSession, root: str) -> DataFrame:
    return tba.report_row_total(_t(spark, root))


def blocked_tickets(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.operators.relational import blocked_tickets as blocked

    return blocked(_t(spark, root).participants)


def satisfaction_detail(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.satisfaction_detail(_t(spark, root))


def satisfaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.satisfaction_summary(_t(spark, root))


def satisfaction_page(spark: SparkSession, root: str) -> DataFrame:
    return pages.satisfaction_page(_t(spark, root))


def satisfaction_all_areas(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.satisfaction_all_areas(_t(spark, root))


def satisfaction_monthly_by_area(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.satisfaction_monthly_by_area(_t(spark, root))


def satisfaction_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.satisfaction_rolling_mean(_t(spark, root))


def satisfaction_by_requester_group(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.satisfaction_by_requester_group(_t(spark, root))


def score_distribution_by_area(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.score_distribution_by_area(_t(spark, root))


def survey_response_rate_by_area(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.survey_response_rate_by_area(_t(spark, root))


def answered_surveys_by_ticket(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.answered_surveys_by_ticket(_t(spark, root))


def comment_preview(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.comment_previews(_t(spark, root))


def survey_comment_search(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.survey_comment_search(_t(spark, root))


def approx_score_median_by_area(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.approx_score_median_by_area(_t(spark, root))


def approx_distinct_requesters_by_area(spark: SparkSession, root: str) -> DataFrame:
    return tba.approx_distinct_requesters_by_area(_t(spark, root))


def sampled_satisfaction_mean(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.sampled_satisfaction_mean(_t(spark, root))


# The category tree.
def category_ancestor_walk(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_ancestor_walk(_t(spark, root))


def category_area_map(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_area_map(_t(spark, root))


def area_map_at_level(spark: SparkSession, root: str) -> DataFrame:
    return categories.area_map_at_level(_t(spark, root))


def category_closure(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_closure(_t(spark, root))


def orphan_categories(spark: SparkSession, root: str) -> DataFrame:
    return categories.orphan_categories(_t(spark, root))


def category_level_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_level_mismatches(_t(spark, root))


def category_path_rebuild(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_path_rebuild(_t(spark, root))


def category_subtree_ticket_counts(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_subtree_ticket_counts(_t(spark, root))


def uncategorised_tickets_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return categories.uncategorised_tickets_by_reason(_t(spark, root))


def duplicate_area_paths(spark: SparkSession, root: str) -> DataFrame:
    return categories.duplicate_area_paths(_t(spark, root))


# Data quality.
def tickets_by_status(spark: SparkSession, root: str) -> DataFrame:
    return quality.tickets_by_status(_t(spark, root))


def duplicate_group_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_group_names(_t(spark, root))


def repeated_rows_by_table(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_rows_by_table(_t(spark, root))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_references(_t(spark, root))


def dropped_requesters_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return quality.dropped_requesters_by_reason(_t(spark, root))


def validate_surveys(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "validate_surveys")
    return quality.validate_surveys(_t(spark, root), f"{out}/clean", f"{out}/quarantine")


# Snapshots and exports.
def load_helpdesk_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.load_helpdesk_snapshot(_t(spark, root),
                                           run_folder(spark, "snapshot"))


def partition_tickets_by_month(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.partition_tickets_by_month(_t(spark, root),
                                               run_folder(spark, "tickets_by_month"))


def export_satisfaction_all_areas(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_satisfaction_all_areas(_t(spark, root),
                                                 run_folder(spark, "satisfaction_csv"))


def export_tickets_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Write the tickets-by-area CSV and return its lines as read back.

    Spark's text reader drops the leading byte-order mark; the file keeps it.
    """
    path = exports.export_tickets_by_area(_t(spark, root), run_folder(spark, "tickets_csv"))
    return spark.read.option("lineSep", "\n").text(path)


def export_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    """Write one area's satisfaction CSV and return its lines as read back."""
    path = exports.export_satisfaction(_t(spark, root), run_folder(spark, "satisfaction_csv"))
    return spark.read.option("lineSep", "\n").text(path)


def satisfaction_sentence(spark: SparkSession, root: str) -> DataFrame:
    return satisfaction.satisfaction_sentence(_t(spark, root))


def satisfaction_page_info(spark: SparkSession, root: str) -> DataFrame:
    return pages.satisfaction_page_info(_t(spark, root))


def tickets_by_area_collated(spark: SparkSession, root: str) -> DataFrame:
    return tba.tickets_by_area_collated(_t(spark, root))


def ticket_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import models

    return models.ticket_volume_forecast(_t(spark, root))


def low_score_predictor(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import models

    return models.low_score_predictor(_t(spark, root))


def ticket_area_classifier(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import models

    return models.ticket_area_classifier(_t(spark, root))


def comment_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import models

    return models.comment_topic_clusters(_t(spark, root))


def ticket_resolution_time_by_area(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import trends

    return trends.ticket_resolution_time_by_area(_t(spark, root))


def backlog_age_by_area(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import trends

    return trends.backlog_age_by_area(_t(spark, root))


def requester_group_trend(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import trends

    return trends.requester_group_trend(_t(spark, root))


def technician_workload_by_group(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import trends

    return trends.technician_workload_by_group(_t(spark, root))


# The log of status changes.
def build_status_history(spark: SparkSession, root: str) -> DataFrame:
    return status_history.build_status_history(_t(spark, root),
                                               run_folder(spark, "status_history"))


def daily_backlog_by_area(spark: SparkSession, root: str) -> DataFrame:
    return status_history.daily_backlog_by_area(_t(spark, root))


def time_in_status_by_area(spark: SparkSession, root: str) -> DataFrame:
    return status_history.time_in_status_by_area(_t(spark, root))


def reopened_tickets_by_area(spark: SparkSession, root: str) -> DataFrame:
    return status_history.reopened_tickets_by_area(_t(spark, root))


def ticket_status_journeys(spark: SparkSession, root: str) -> DataFrame:
    return status_history.ticket_status_journeys(_t(spark, root))


def technician_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return status_history.technician_outcomes(_t(spark, root))


def published_report_changes(spark: SparkSession, root: str) -> DataFrame:
    return status_history.published_report_changes(_t(spark, root))


def ticket_surge_alerts(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import trends

    return trends.ticket_surge_alerts(_t(spark, root))


def archive_old_tickets(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_old_tickets(_t(spark, root), run_folder(spark, "ticket_archive"))


# Stored facts, exact exports and page positions.
def build_report_facts(spark: SparkSession, root: str) -> DataFrame:
    return report_facts.build_report_facts(_t(spark, root), run_folder(spark, "report_facts"))


def satisfaction_export_bytes(spark: SparkSession, root: str) -> DataFrame:
    return exports.satisfaction_export_bytes(_t(spark, root), run_folder(spark, "satisfaction_csv"))


def report_page_info(spark: SparkSession, root: str) -> DataFrame:
    return pages.report_page_info(_t(spark, root))


def similar_solved_tickets(spark: SparkSession, root: str) -> DataFrame:
    from deskpulse.plans import similar_tickets

    return similar_tickets.similar_solved_tickets(_t(spark, root))
