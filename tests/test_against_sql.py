"""Every job with an expected-result statement returns the statement's rows.

Each job runs on the sf0.01 snapshot and on the small snapshot of odd rows
(nulls, repeated rows, repeated keys); DuckDB runs the statement over the
same files.  Row order is compared separately, in the report tests.
"""

from __future__ import annotations

import pytest

from deskpulse import jobs
from deskpulse.plans import (
    categories,
    exports,
    pages,
    quality,
    report_facts,
    satisfaction,
    status_history,
    trends,
)
from deskpulse.plans import tickets_by_area as tba
from deskpulse.sources import archive
from tests.conftest import duck_over, normalise

CASES = {
    "tickets_by_area": (jobs.tickets_by_area, tba.TICKETS_BY_AREA_SQL),
    "tickets_by_area_whole_day": (jobs.tickets_by_area_whole_day,
                                  tba.TICKETS_BY_AREA_WHOLE_DAY_SQL),
    "tickets_by_area_bound_sql": (jobs.tickets_by_area_bound_sql, tba.TICKETS_BY_AREA_SQL),
    "tickets_by_area_page": (jobs.tickets_by_area_page, pages.TICKETS_BY_AREA_PAGE_SQL),
    "satisfaction_page": (jobs.satisfaction_page, pages.SATISFACTION_PAGE_SQL),
    "month_to_date_tickets_by_area": (jobs.month_to_date_tickets_by_area,
                                      tba.MONTH_TO_DATE_TICKETS_BY_AREA_SQL),
    "open_backlog_by_area": (jobs.open_backlog_by_area, tba.OPEN_BACKLOG_BY_AREA_SQL),
    "tickets_by_area_all_statuses": (jobs.tickets_by_area_all_statuses,
                                     tba.TICKETS_BY_AREA_ALL_STATUSES_SQL),
    "tickets_by_area_monthly": (jobs.tickets_by_area_monthly, tba.TICKETS_BY_AREA_MONTHLY_SQL),
    "area_share_within_group": (jobs.area_share_within_group, tba.AREA_SHARE_WITHIN_GROUP_SQL),
    "top_areas_per_group": (jobs.top_areas_per_group, tba.TOP_AREAS_PER_GROUP_SQL),
    "top_requesters_per_group": (jobs.top_requesters_per_group,
                                 tba.TOP_REQUESTERS_PER_GROUP_SQL),
    "group_ticket_totals": (jobs.group_ticket_totals, tba.GROUP_TICKET_TOTALS_SQL),
    "area_ticket_totals": (jobs.area_ticket_totals, tba.AREA_TICKET_TOTALS_SQL),
    "counted_requesters": (jobs.counted_requesters, tba.COUNTED_REQUESTERS_SQL),
    "user_main_group": (jobs.user_main_group, tba.USER_MAIN_GROUP_SQL),
    "ticket_area_lookup": (jobs.ticket_area_lookup, tba.TICKET_AREA_LOOKUP_SQL),
    "report_row_total": (jobs.report_row_total, tba.REPORT_ROW_TOTAL_SQL),
    "blocked_tickets": (jobs.blocked_tickets, tba.BLOCKED_TICKETS_SQL),
    "satisfaction_detail": (jobs.satisfaction_detail, satisfaction.SATISFACTION_DETAIL_SQL),
    "satisfaction_summary": (jobs.satisfaction_summary, satisfaction.SATISFACTION_SUMMARY_SQL),
    "satisfaction_all_areas": (jobs.satisfaction_all_areas,
                               satisfaction.SATISFACTION_ALL_AREAS_SQL),
    "satisfaction_monthly_by_area": (jobs.satisfaction_monthly_by_area,
                                     satisfaction.SATISFACTION_MONTHLY_BY_AREA_SQL),
    "satisfaction_rolling_mean": (jobs.satisfaction_rolling_mean,
                                  satisfaction.SATISFACTION_ROLLING_MEAN_SQL),
    "satisfaction_by_requester_group": (jobs.satisfaction_by_requester_group,
                                        satisfaction.SATISFACTION_BY_REQUESTER_GROUP_SQL),
    "score_distribution_by_area": (jobs.score_distribution_by_area,
                                   satisfaction.SCORE_DISTRIBUTION_BY_AREA_SQL),
    "survey_response_rate_by_area": (jobs.survey_response_rate_by_area,
                                     satisfaction.SURVEY_RESPONSE_RATE_BY_AREA_SQL),
    "answered_surveys_by_ticket": (jobs.answered_surveys_by_ticket,
                                   satisfaction.ANSWERED_SURVEYS_BY_TICKET_SQL),
    "comment_preview": (jobs.comment_preview, satisfaction.COMMENT_PREVIEW_SQL),
    "survey_comment_search": (jobs.survey_comment_search, satisfaction.SURVEY_COMMENT_SEARCH_SQL),
    "category_ancestor_walk": (jobs.category_ancestor_walk, categories.CATEGORY_ANCESTOR_WALK_SQL),
    "category_area_map": (jobs.category_area_map, categories.CATEGORY_AREA_MAP_SQL),
    "area_map_at_level": (jobs.area_map_at_level, categories.AREA_MAP_AT_LEVEL_SQL),
    "category_closure": (jobs.category_closure, categories.CATEGORY_CLOSURE_SQL),
    "orphan_categories": (jobs.orphan_categories, categories.ORPHAN_CATEGORIES_SQL),
    "category_level_mismatches": (jobs.category_level_mismatches,
                                  categories.CATEGORY_LEVEL_MISMATCHES_SQL),
    "category_path_rebuild": (jobs.category_path_rebuild, categories.CATEGORY_PATH_REBUILD_SQL),
    "category_subtree_ticket_counts": (jobs.category_subtree_ticket_counts,
                                       categories.CATEGORY_SUBTREE_TICKET_COUNTS_SQL),
    "uncategorised_tickets_by_reason": (jobs.uncategorised_tickets_by_reason,
                                        categories.UNCATEGORISED_TICKETS_BY_REASON_SQL),
    "duplicate_area_paths": (jobs.duplicate_area_paths, categories.DUPLICATE_AREA_PATHS_SQL),
    "tickets_by_status": (jobs.tickets_by_status, quality.TICKETS_BY_STATUS_SQL),
    "duplicate_group_names": (jobs.duplicate_group_names, quality.DUPLICATE_GROUP_NAMES_SQL),
    "repeated_rows_by_table": (jobs.repeated_rows_by_table, quality.REPEATED_ROWS_BY_TABLE_SQL),
    "dangling_references": (jobs.dangling_references, quality.DANGLING_REFERENCES_SQL),
    "dropped_requesters_by_reason": (jobs.dropped_requesters_by_reason,
                                     quality.DROPPED_REQUESTERS_BY_REASON_SQL),
    "validate_surveys": (jobs.validate_surveys, quality.VALIDATE_SURVEYS_SQL),
    "load_helpdesk_snapshot": (jobs.load_helpdesk_snapshot, quality.SNAPSHOT_COUNTS_SQL),
    "partition_tickets_by_month": (jobs.partition_tickets_by_month, quality.TICKETS_BY_MONTH_SQL),
    "backlog_age_by_area": (jobs.backlog_age_by_area, trends.BACKLOG_AGE_BY_AREA_SQL),
    "export_tickets_by_area": (jobs.export_tickets_by_area, exports.EXPORT_TICKETS_BY_AREA_SQL),
    "requester_group_trend": (jobs.requester_group_trend, trends.REQUESTER_GROUP_TREND_SQL),
    "technician_workload_by_group": (jobs.technician_workload_by_group,
                                     trends.TECHNICIAN_WORKLOAD_BY_GROUP_SQL),
    "build_status_history": (jobs.build_status_history, status_history.STATUS_HISTORY_SQL),
    "daily_backlog_by_area": (jobs.daily_backlog_by_area,
                              status_history.DAILY_BACKLOG_BY_AREA_SQL),
    "time_in_status_by_area": (jobs.time_in_status_by_area,
                               status_history.TIME_IN_STATUS_BY_AREA_SQL),
    "reopened_tickets_by_area": (jobs.reopened_tickets_by_area,
                                 status_history.REOPENED_TICKETS_BY_AREA_SQL),
    "ticket_status_journeys": (jobs.ticket_status_journeys,
                               status_history.TICKET_STATUS_JOURNEYS_SQL),
    "technician_outcomes": (jobs.technician_outcomes, status_history.TECHNICIAN_OUTCOMES_SQL),
    "published_report_changes": (jobs.published_report_changes,
                                 status_history.PUBLISHED_REPORT_CHANGES_SQL),
    "ticket_surge_alerts": (jobs.ticket_surge_alerts, trends.TICKET_SURGE_ALERTS_SQL),
    "archive_old_tickets": (jobs.archive_old_tickets, archive.ARCHIVE_OLD_TICKETS_SQL),
    "build_report_facts": (jobs.build_report_facts, report_facts.REPORT_FACTS_SQL),
    "satisfaction_export_bytes": (jobs.satisfaction_export_bytes,
                                  exports.SATISFACTION_EXPORT_RECORDS_SQL),
    "report_page_info": (jobs.report_page_info, pages.REPORT_PAGE_INFO_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    got = normalise(job(spark, root).collect())
    want = normalise(duck_over(root).execute(sql).fetchall())
    assert got == want
