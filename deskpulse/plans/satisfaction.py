"""The satisfaction report and its variants.

Selected surveys: one row per survey id with a score (0 is an answer) whose
ticket is live, opened in the range and filed under a level-2 area, and has
no link of the monitoring bot in a requester, technician or observer role.
Status and requesters play no part.

Plan shape: tickets are reduced first (range filter in the scan, inner join
to the area map cut to the wanted areas and broadcast, anti join on the
bot's ticket ids), then joined to the answered surveys on the ticket id;
repeated survey deliveries are removed after the join, when only selected
rows are left.  Means are computed by partial aggregates, never by pulling
rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.constants import DEFAULT_AREA, DEFAULT_END, DEFAULT_START, PREVIEW_WIDTH
from deskpulse.functions.params import parse_date
from deskpulse.functions.scalar import (
    area_label,
    comment_preview,
    display_date,
    display_mean,
    mean_or_zero,
    month_start,
    score_as_double,
    summary_text,
)
from deskpulse.operators.relational import report_columns, ticket_surveys
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.sources.tables import HelpdeskTables

DETAIL_COLUMNS = ("ticket_id", "categoria_nivel2", "nota_satisfacao", "comentario_satisfacao")


def _inputs(tables: HelpdeskTables | ReportInputs) -> ReportInputs:
    return tables if isinstance(tables, ReportInputs) else ReportInputs(tables)


def _areas(area: str | list[str] | tuple[str, ...]) -> list[str]:
    areas = [area] if isinstance(area, str) else list(area)
    if not areas or any(not isinstance(a, str) or not a for a in areas):
        raise ValueError("area must be a non-empty path")
    return areas


def sort_surveys(detail: DataFrame) -> DataFrame:
    """Area, then ticket id, with score and comment as tie-breakers."""
    return detail.orderBy("categoria_nivel2", "ticket_id", "nota_satisfacao",
                          "comentario_satisfacao")


def satisfaction_rows(tables: HelpdeskTables | ReportInputs, start: dt.date, end: dt.date,
                      area: str | list[str]) -> DataFrame:
    """Unordered detail rows of the satisfaction report."""
    inp = _inputs(tables)
    sel = inp.selected_surveys(start, end, areas=_areas(area), survey_columns=["comment"])
    return report_columns(sel, {"ticket_id": "ticket_id", "l2_name": "categoria_nivel2",
                                "satisfaction": "nota_satisfacao",
                                "comment": "comentario_satisfacao"})


def satisfaction_detail(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                        end: object = DEFAULT_END, area: str | list[str] = DEFAULT_AREA
                        ) -> DataFrame:
    """The second report: an area's selected surveys, ordered by area and ticket id.

    The area path is compared byte-exact, so a path differing in case or a
    trailing space is another area.  A ticket with two surveys gives two rows.
    """
    rows = satisfaction_rows(tables, parse_date(start, "start"), parse_date(end, "end"), area)
    return sort_surveys(rows)


def summarize(detail: DataFrame, area: str, start: dt.date, end: dt.date,
              labels: Mapping[str, str] | None = None) -> DataFrame:
    """Exactly one row: area_label, inicio, fim, total, media.

    An ungrouped aggregate always yields one row, so an empty detail gives
    total 0 and media 0.0.  The mean is rounded to two decimals the way
    Python rounds the exact binary double.
    """
    agg = detail.agg(F.count(F.lit(1)).alias("total"),
                     F.avg(score_as_double(F.col("nota_satisfacao"))).alias("mean"))
    return agg.select(
        area_label(F.lit(area), labels).alias("area_label"),
        F.lit(start).cast("date").alias("inicio"),
        F.lit(end).cast("date").alias("fim"),
        F.col("total"),
        mean_or_zero(F.col("mean")).alias("media"),
    )


# The sentence above the satisfaction table, as the web page words it, with and
# without answered surveys.
NO_ANSWERS_SENTENCE = "Nenhum chamado com pesquisa respondida para {} entre {} e {}."
SUMMARY_SENTENCE = ("O departamento {} obteve {} respostas de pesquisa de satisfação entre {} e {} "
                    "e obteve uma média de {} na avaliação de pesquisa de satisfação.")


def satisfaction_sentence(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                          end: object = DEFAULT_END, area: str = DEFAULT_AREA,
                          labels: Mapping[str, str] | None = None) -> DataFrame:
    """The summary as a sentence: day/month/year dates and a two-decimal mean.

    One row, `sentence`.  An area without an answered survey in the range has a
    sentence of its own.
    """
    summary = satisfaction_summary(tables, start, end, area, labels)
    days = display_date(F.col("inicio")), display_date(F.col("fim"))
    text = summary_text(SUMMARY_SENTENCE, F.col("area_label"), F.col("total"), *days,
                        display_mean(F.col("media")))
    nothing = summary_text(NO_ANSWERS_SENTENCE, F.col("area_label"), *days)
    return summary.select(F.when(F.col("total") > 0, text).otherwise(nothing).alias("sentence"))


def satisfaction_summary(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                         end: object = DEFAULT_END, area: str = DEFAULT_AREA,
                         labels: Mapping[str, str] | None = None) -> DataFrame:
    """Count and two-decimal mean of an area's selected surveys, as one row."""
    start_d, end_d = parse_date(start, "start"), parse_date(end, "end")
    detail = satisfaction_rows(tables, start_d, end_d, area)
    return summarize(detail, area, start_d, end_d, labels)


def level2_areas(categories: DataFrame, level: int = 2) -> DataFrame:
    """Distinct paths of the categories stored at `level`: area."""
    return (categories.where(F.col("level") == level)
            .select(F.col("completename").alias("area")).where(F.col("area").isNotNull())
            .distinct())


def satisfaction_all_areas(tables: HelpdeskTables | ReportInputs,
                           start: object = DEFAULT_START, end: object = DEFAULT_END
                           ) -> DataFrame:
    """Count and two-decimal mean for every level-2 path, empty areas included."""
    inp = _inputs(tables)
    sel = inp.selected_surveys(parse_date(start, "start"), parse_date(end, "end"))
    per_area = sel.groupBy(F.col("l2_name").alias("area")).agg(
        F.count(F.lit(1)).alias("total"), F.avg(score_as_double(F.col("satisfaction"))).alias("m"))
    areas = level2_areas(inp.tables.categories, inp.level)
    out = areas.join(per_area, "area", "left")
    return out.select("area", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                      mean_or_zero(F.col("m")).alias("media"))


def satisfaction_monthly_by_area(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Monthly survey count and unrounded mean per area, by the ticket's opening month."""
    inp = _inputs(tables)
    sel = inp.selected_surveys(require_date=True, ticket_columns=["date"])
    return sel.groupBy(month_start(F.col("date")).alias("month"),
                       F.col("l2_name").alias("area")).agg(
        F.count(F.lit(1)).alias("total"), F.avg(score_as_double(F.col("satisfaction"))).alias("media"))


def satisfaction_rolling_mean(tables: HelpdeskTables | ReportInputs, months: int = 3
                              ) -> DataFrame:
    """Rolling count and mean over each month and the months before it, per area.

    Monthly sums are aggregated first; the window then runs over at most one
    row per month of an area, with a range frame on a month index so missing
    months count as zero.
    """
    inp = _inputs(tables)
    sel = inp.selected_surveys(require_date=True, ticket_columns=["date"])
    monthly = sel.groupBy(F.col("l2_name").alias("area"),
                          month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score_as_double(F.col("satisfaction"))).alias("s"))
    idx = F.year("month") * 12 + F.month("month")
    frame = Window.partitionBy("area").orderBy(idx).rangeBetween(-(months - 1), 0)
    rolled = monthly.select(
        "area", "month", F.sum("n").over(frame).alias("total_3m"),
        F.sum("s").over(frame).alias("s_3m"))
    return rolled.select("area", "month", F.col("total_3m").cast("bigint").alias("total_3m"),
                         (F.col("s_3m") / F.col("total_3m")).alias("media_3m"))


def score_distribution_by_area(tables: HelpdeskTables | ReportInputs,
                               start: object = DEFAULT_START, end: object = DEFAULT_END
                               ) -> DataFrame:
    """Selected surveys per (area, score), with the score's share of the area."""
    inp = _inputs(tables)
    sel = inp.selected_surveys(parse_date(start, "start"), parse_date(end, "end"))
    counts = sel.groupBy(F.col("l2_name").alias("area"), "satisfaction").agg(
        F.count(F.lit(1)).alias("surveys"))
    area_total = F.sum("surveys").over(Window.partitionBy("area"))
    return counts.withColumn("share", F.col("surveys") / area_total)


def survey_response_rate_by_area(tables: HelpdeskTables | ReportInputs,
                                 start: object = DEFAULT_START, end: object = DEFAULT_END
                                 ) -> DataFrame:
    """Sent and answered surveys per area (fallback label included), and their ratio."""
    inp = _inputs(tables)
    sel = inp.selected_surveys(parse_date(start, "start"), parse_date(end, "end"),
                               require_area=False, apply_block=False, answered=False)
    agg = sel.groupBy(inp.area_text().alias("area")).agg(
        F.count(F.lit(1)).alias("sent"), F.count("satisfaction").alias("answered"))
    return agg.withColumn("rate", F.col("answered") / F.col("sent"))


def satisfaction_by_requester_group(tables: HelpdeskTables | ReportInputs,
                                    start: object = DEFAULT_START, end: object = DEFAULT_END
                                    ) -> DataFrame:
    """Mean score per requester main group; a survey counts once per group."""
    inp = _inputs(tables)
    t = inp.tickets(parse_date(start, "start"), parse_date(end, "end"))
    surveys = ticket_surveys(t.select("ticket_id"), inp.surveys())
    surveys = surveys.dropDuplicates(["ticket_id", "survey_id"])
    groups = inp.counted_links(surveys)
    per_group = groups.select("survey_id", "satisfaction", "groups_id", "group_name")
    per_group = per_group.dropDuplicates(["survey_id", "groups_id"])
    return per_group.groupBy("groups_id", "group_name").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.avg(score_as_double(F.col("satisfaction"))).alias("media"))


def answered_surveys_by_ticket(tables: HelpdeskTables | ReportInputs,
                               start: object = DEFAULT_START, end: object = DEFAULT_END
                               ) -> DataFrame:
    """Live tickets of the range joined to their answered surveys, one row per survey."""
    inp = _inputs(tables)
    t = inp.tickets(parse_date(start, "start"), parse_date(end, "end")).select("ticket_id")
    joined = ticket_surveys(t, inp.surveys(columns=["comment", "date_answered"]))
    return joined.dropDuplicates(["ticket_id", "survey_id"]).select(
        "survey_id", "ticket_id", "satisfaction", "comment", "date_answered")


def comment_previews(tables: HelpdeskTables | ReportInputs, width: int = PREVIEW_WIDTH
                     ) -> DataFrame:
    """The web table's short comment for every answered survey: survey_id, preview, comment_length."""
    inp = _inputs(tables)
    # Shortened first, so that whole comments are not shuffled to drop repeated rows.
    return inp.surveys(columns=["comment"]).select(
        "survey_id", comment_preview(F.col("comment"), width).alias("preview"),
        F.length("comment").cast("int").alias("comment_length")).dropDuplicates(["survey_id"])


def survey_comment_search(tables: HelpdeskTables | ReportInputs, term: str = "demora"
                          ) -> DataFrame:
    """Answered surveys whose comment contains `term`, ignoring case but not accents."""
    if not isinstance(term, str) or not term:
        raise ValueError("search term must be a non-empty string")
    inp = _inputs(tables)
    s = inp.surveys(columns=["comment"]).where(F.col("comment").isNotNull())
    # Lower case of single characters: the capitals whose lower case depends on
    # their neighbours, or is longer than one character, are mapped first.
    plain = F.lower(F.translate(F.col("comment"), "İΣ", "iσ"))
    hit = F.instr(plain, term.translate(str.maketrans("İΣ", "iσ")).lower()) > 0
    return s.where(hit).dropDuplicates(["survey_id"]).select(
        "survey_id", F.col("s_ticket").alias("tickets_id"), "satisfaction", "comment")


def approx_score_median_by_area(tables: HelpdeskTables | ReportInputs,
                                accuracy: int = 10_000) -> DataFrame:
    """Exact survey count and approximate median and 90th percentile per area.

    percentile_approx keeps a bounded quantile sketch per partition and
    merges them, with rank error at most total/accuracy.
    """
    inp = _inputs(tables)
    sel = inp.selected_surveys()
    pct = F.percentile_approx("satisfaction", [0.5, 0.9], accuracy)
    agg = sel.groupBy(F.col("l2_name").alias("area")).agg(
        F.count(F.lit(1)).alias("total"), pct.alias("p"))
    return agg.select("area", "total", F.col("p")[0].cast("int").alias("p50"),
                      F.col("p")[1].cast("int").alias("p90"))


def sampled_satisfaction_mean(tables: HelpdeskTables | ReportInputs, fraction: float = 0.1,
                              seed: int = 7) -> DataFrame:
    """Per-area mean score estimated from a Bernoulli sample of the selected surveys.

    Each survey is kept when a hash of its id and the seed falls below
    `fraction`, so the sample does not depend on partitioning or task
    retries, and the same seed always keeps the same surveys.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    inp = _inputs(tables)
    sel = inp.selected_surveys()
    u = (F.xxhash64(F.col("survey_id"), F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / float(1 << 53))
    kept = sel.where(u < F.lit(fraction))
    return kept.groupBy(F.col("l2_name").alias("area")).agg(
        F.count(F.lit(1)).alias("sampled"),
        F.avg(score_as_double(F.col("satisfaction"))).alias("media_est"))


def _mean2(col: str) -> str:
    return f"CAST(printf('%.2f', avg(CAST({col} AS DOUBLE))) AS DOUBLE)"


SATISFACTION_DETAIL_SQL = q.with_ctes(
    *q.SURVEY_CTES, q.selected_surveys(q.in_range("t.date"))
) + """SELECT ticket_id, area AS categoria_nivel2, satisfaction AS nota_satisfacao,
       comment AS comentario_satisfacao
FROM selected WHERE area = 'ORVANTE > TECNOLOGIA'"""

SATISFACTION_SUMMARY_SQL = q.with_ctes(
    *q.SURVEY_CTES, q.selected_surveys(q.in_range("t.date"))
) + f"""SELECT 'ORVANTE > TECNOLOGIA' AS area_label, DATE '2025-01-01' AS inicio,
       DATE '2025-12-31' AS fim, count(*) AS total,
       coalesce({_mean2('satisfaction')}, 0.0) AS media
FROM selected WHERE area = 'ORVANTE > TECNOLOGIA'"""

SATISFACTION_ALL_AREAS_SQL = q.with_ctes(
    *q.SURVEY_CTES, q.selected_surveys(q.in_range("t.date"))
) + f"""SELECT a.area, count(s.survey_id) AS total,
       coalesce({_mean2('s.satisfaction')}, 0.0) AS media
FROM (SELECT DISTINCT completename AS area FROM categories WHERE level = 2) a
LEFT JOIN selected s ON s.area = a.area
GROUP BY a.area"""

SATISFACTION_MONTHLY_BY_AREA_SQL = q.with_ctes(
    *q.SURVEY_CTES, q.selected_surveys("t.date IS NOT NULL")
) + """SELECT CAST(date_trunc('month', date) AS DATE) AS month, area, count(*) AS total,
       avg(CAST(satisfaction AS DOUBLE)) AS media
FROM selected GROUP BY 1, 2"""

SATISFACTION_ROLLING_MEAN_SQL = q.with_ctes(
    *q.SURVEY_CTES, q.selected_surveys("t.date IS NOT NULL"),
    """monthly AS (
  SELECT area, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n,
         sum(satisfaction) AS s
  FROM selected GROUP BY 1, 2
)""",
) + """SELECT a.area, a.month, sum(b.n) AS total_3m, sum(b.s) / sum(b.n) AS media_3m
FROM monthly a JOIN monthly b ON a.area = b.area
 AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.area, a.month"""

SCORE_DISTRIBUTION_BY_AREA_SQL = q.with_ctes(
    *q.SURVEY_CTES, q.selected_surveys(q.in_range("t.date"))
) + """SELECT area, satisfaction, count(*) AS surveys,
       count(*) / sum(count(*)) OVER (PARTITION BY area) AS share
FROM selected GROUP BY area, satisfaction"""

SURVEY_RESPONSE_RATE_BY_AREA_SQL = q.with_ctes(q.ANCESTORS, q.AREA_MAP, q.SURVEYS_ONCE) + f"""
SELECT coalesce(am.l2_name, {q.FALLBACK_SQL}) AS area, count(*) AS sent,
       count(s.satisfaction) AS answered, count(s.satisfaction) / count(*) AS rate
FROM tickets t
JOIN surveys_once s ON s.tickets_id = t.id
LEFT JOIN area_map am ON am.cat_id = t.itilcategories_id
WHERE t.is_deleted = 0 AND {q.in_range('t.date')}
GROUP BY 1"""

SATISFACTION_BY_REQUESTER_GROUP_SQL = q.with_ctes(
    q.MAIN_GROUP, q.COUNTED_USERS, q.SURVEYS_ONCE,
    f"""pairs AS (
  SELECT DISTINCT s.id AS survey_id, s.satisfaction, cu.groups_id, cu.group_name
  FROM tickets t
  JOIN surveys_once s ON s.tickets_id = t.id AND s.satisfaction IS NOT NULL
  JOIN participants p ON p.tickets_id = t.id AND p.type = 1
  JOIN counted_users cu ON cu.users_id = p.users_id
  WHERE t.is_deleted = 0 AND {q.in_range('t.date')}
)""",
) + """SELECT groups_id, group_name, count(*) AS surveys, avg(CAST(satisfaction AS DOUBLE)) AS media
FROM pairs GROUP BY groups_id, group_name"""

ANSWERED_SURVEYS_BY_TICKET_SQL = q.with_ctes(q.SURVEYS_ONCE) + f"""
SELECT s.id AS survey_id, t.id AS ticket_id, s.satisfaction, s.comment, s.date_answered
FROM tickets t JOIN surveys_once s ON s.tickets_id = t.id AND s.satisfaction IS NOT NULL
WHERE t.is_deleted = 0 AND {q.in_range('t.date')}"""

COMMENT_PREVIEW_SQL = q.with_ctes(q.SURVEYS_ONCE) + """
SELECT id AS survey_id,
       CASE WHEN comment IS NULL OR comment = '' THEN '—'
            WHEN length(comment) > 50 THEN substring(comment, 1, 49) || '…'
            ELSE comment END AS preview,
       CAST(length(comment) AS INTEGER) AS comment_length
FROM surveys_once WHERE satisfaction IS NOT NULL"""

SURVEY_COMMENT_SEARCH_SQL = q.with_ctes(q.SURVEYS_ONCE) + """
SELECT id AS survey_id, tickets_id, satisfaction, comment
FROM surveys_once
WHERE satisfaction IS NOT NULL AND comment IS NOT NULL AND contains(lower(comment), 'demora')"""

SATISFACTION_STREAM_BY_AREA_SQL = q.with_ctes(
    *q.SURVEY_CTES, q.selected_surveys("t.date IS NOT NULL")
) + """SELECT area, count(*) AS total, avg(CAST(satisfaction AS DOUBLE)) AS media
FROM selected GROUP BY area"""

DAILY_ANSWERED_SURVEYS_SQL = q.with_ctes(q.SURVEYS_ONCE) + """
SELECT CAST(date_answered AS DATE) AS day, count(*) AS answered,
       avg(CAST(satisfaction AS DOUBLE)) AS media
FROM surveys_once WHERE satisfaction IS NOT NULL AND date_answered IS NOT NULL
GROUP BY 1"""
