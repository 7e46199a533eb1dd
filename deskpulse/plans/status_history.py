"""Reports from the log of status changes: stays, backlog, waiting times, reopenings.

The tickets table says only what a ticket's status is now.  The log says when
it changed, so these reports can look back.  Each of them shuffles the log once,
on the ticket id; live tickets with their area meet it there, and everything
that needs a ticket's order runs on that partitioning.  What is left to shuffle
after that is one row per ticket or less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.constants import CLOSED_STATUS, DEFAULT_END, DEFAULT_START
from deskpulse.functions.params import parse_date, parse_instant, parse_statuses
from deskpulse.functions.scalar import exact_sum, hours, instant
from deskpulse.operators.relational import answered_surveys, without_tickets
from deskpulse.operators.status_log import (
    in_order,
    is_open,
    is_solved,
    latest_status,
    log_entries,
    only_changes,
    status_before,
)
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.session import materialize
from deskpulse.sources.tables import HelpdeskTables

DEFAULT_AS_OF = dt.datetime(2026, 3, 15)
PUBLISHED = dt.datetime(2026, 1, 1)


def _inputs(tables: HelpdeskTables | ReportInputs) -> ReportInputs:
    return tables if isinstance(tables, ReportInputs) else ReportInputs(tables)


def status_history(tables: HelpdeskTables) -> DataFrame:
    """From when to when each ticket was in which status, one row per stay.

    Columns ticket_id, stay_number (from 1), status, from_time, to_time (null
    while the stay lasts).  A new stay begins when an entry's status differs
    from the one before.  Stays of no length are kept, and so are tickets that
    were purged since.
    """
    stays = only_changes(log_entries(tables.status_log))
    return stays.select(
        "ticket_id", F.row_number().over(in_order()).alias("stay_number"), "status",
        F.col("date_mod").alias("from_time"), F.lead("date_mod").over(in_order()).alias("to_time"))


def build_status_history(tables: HelpdeskTables, target: str) -> DataFrame:
    """Write the status history as a new Parquet table at `target` and return it."""
    history = status_history(tables)
    history.write.parquet(target)
    return history.sparkSession.read.schema(history.schema).parquet(target)


def live_entries(inp: ReportInputs, before: dt.datetime | None = None,
                 columns: tuple[str, ...] = ()) -> DataFrame:
    """Log entries of live tickets with the ticket's area text."""
    tickets = inp.with_area(inp.tickets(), "left").select("ticket_id",
                                                          inp.area_text().alias("area"))
    return log_entries(inp.tables.status_log, before, columns).join(tickets, "ticket_id")


def daily_backlog_by_area(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                          end: object = DEFAULT_END) -> DataFrame:
    """Open tickets at the end of each day per area: day, area, open_tickets.

    A ticket adds one to its area on the day it opens and takes it away on the
    day it is solved; only its last entry of a day counts.  These few changes
    are summed per area and day, and each running total holds until the next
    change, so there is never a row per ticket and day.  What happened before
    the range counts as a change on its first day.
    """
    first, last = parse_date(start, "start"), parse_date(end, "end")
    entries = live_entries(_inputs(tables), before=dt.datetime.combine(
        last + dt.timedelta(days=1), dt.time()))
    entries = entries.withColumn("day", F.greatest(F.to_date("date_mod"), F.lit(first)))
    next_day = F.lead("day").over(in_order())
    ends = (entries.withColumn("next_day", next_day)
            .where(F.col("next_day").isNull() | (F.col("next_day") > F.col("day")))
            .withColumn("open", is_open(F.col("status")).cast("int")))
    change = F.col("open") - F.coalesce(F.lag("open").over(in_order()), F.lit(0))
    changes = (ends.withColumn("change", change)
               .where((F.col("change") != 0) & (F.col("day") <= F.lit(last)))
               .groupBy("area", "day").agg(F.sum("change").alias("change")))
    by_day = Window.partitionBy("area").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last))
    totals = changes.select("area", "day", F.sum("change").over(by_day).alias("open_tickets"),
                            until.alias("until")).where(F.col("open_tickets") > 0)
    return totals.select(F.explode(F.sequence("day", "until")).alias("day"), "area",
                         "open_tickets")


def time_in_status_by_area(tables: HelpdeskTables | ReportInputs, as_of: object = DEFAULT_AS_OF
                           ) -> DataFrame:
    """Hours that live tickets spent in each status up to `as_of`, per area.

    Columns area, status, tickets (distinct, even if in it for no time),
    total_hours, mean_hours (per ticket).  A ticket's last entry before
    `as_of` lasts until then.  Times are added up in whole microseconds.
    """
    at = parse_instant(as_of)
    entries = live_entries(_inputs(tables), before=at)
    until = F.coalesce(F.lead("date_mod").over(in_order()), instant(at))
    spent = (entries.withColumn("spent", F.timestamp_diff("MICROSECOND", F.col("date_mod"), until))
             .groupBy("ticket_id", "area", "status").agg(F.sum("spent").alias("spent")))
    total = hours(exact_sum(F.col("spent")))
    return spent.groupBy("area", "status").agg(
        F.count("*").alias("tickets"), total.alias("total_hours"),
        (total / F.count("*")).alias("mean_hours"))


def reopened_tickets_by_area(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """How often solved tickets come back, per area with at least one solved ticket.

    Columns area, solved and reopened (tickets), reopenings, rate (reopened /
    solved).  A reopening is a step from solved or closed to an open status.
    """
    entries = live_entries(_inputs(tables)).withColumn("before", status_before())
    tickets = entries.groupBy("ticket_id", "area").agg(
        F.max(is_solved(F.col("status"))).alias("was_solved"),
        F.count_if(is_open(F.col("status")) & is_solved(F.col("before"))).alias("times"))
    areas = tickets.where("was_solved").groupBy("area").agg(
        F.count("*").alias("solved"), F.count_if(F.col("times") > 0).alias("reopened"),
        F.sum("times").alias("reopenings"))
    return areas.withColumn("rate", F.col("reopened") / F.col("solved"))


def ticket_status_journeys(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """The routes that closed tickets took through the statuses, such as '1 > 2 > 5 > 6'.

    Columns journey, tickets, share (of all closed tickets), mean_hours (from
    the first to the last change).  A ticket counts when its last change
    closed it, whatever the tickets table says.
    """
    inp = _inputs(tables)
    entries = log_entries(inp.tables.status_log).join(inp.tickets().select("ticket_id"),
                                                      "ticket_id")
    steps = F.sort_array(F.collect_list(F.struct("date_mod", "id", "status")))
    tickets = (only_changes(entries).groupBy("ticket_id").agg(steps.alias("steps"))
               .where(F.element_at("steps", -1)["status"] == CLOSED_STATUS))
    took = F.timestamp_diff("MICROSECOND", F.element_at("steps", 1)["date_mod"],
                            F.element_at("steps", -1)["date_mod"])
    journeys = materialize(tickets.select(
        F.concat_ws(" > ", F.col("steps.status").cast("array<string>")).alias("journey"),
        took.alias("took")).groupBy("journey").agg(F.count("*").alias("tickets"),
                                                   exact_sum(F.col("took")).alias("took")))
    counted = journeys.agg(F.sum("tickets")).first()[0]
    return journeys.select("journey", "tickets", (F.col("tickets") / F.lit(counted)).alias("share"),
                           (hours(F.col("took")) / F.col("tickets")).alias("mean_hours"))


def technician_outcomes(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """What became of the tickets each technician solved.

    Columns users_id, solvings, came_back (solvings after which the ticket was
    open again), surveys and media (count and mean score of the answered
    surveys of tickets whose last solving is theirs, without those that the
    monitoring bot joined).  A solving takes a ticket from an open status, or
    from none, to solved or closed; automatic ones (user 0 or null) count for
    nobody.
    """
    inp = _inputs(tables)
    entries = log_entries(inp.tables.status_log, columns=("users_id",)).join(
        inp.tickets().select("ticket_id"), "ticket_id")
    place = F.struct("date_mod", "id")
    last_open = F.max(F.when(is_open(F.col("status")), place)).over(Window.partitionBy("ticket_id"))
    solvings = materialize(
        entries.withColumn("before", status_before()).withColumn("last_open", last_open)
        .where(is_solved(F.col("status"))
               & ~F.coalesce(is_solved(F.col("before")), F.lit(False)))
        .select("ticket_id", "users_id", place.alias("place"),
                F.coalesce(F.col("last_open") > place, F.lit(False)).alias("came_back")))
    people = F.col("users_id").isNotNull() & (F.col("users_id") != 0)
    work = solvings.where(people).groupBy("users_id").agg(
        F.count("*").alias("solvings"), F.count_if("came_back").alias("came_back"))
    last = solvings.groupBy("ticket_id").agg(F.max_by("users_id", "place").alias("users_id"))
    surveys = answered_surveys(inp.tables.surveys).select(
        "id", F.col("tickets_id").alias("ticket_id"), "satisfaction")
    rated = (without_tickets(last.where(people), inp.blocked()).join(surveys, "ticket_id")
             .dropDuplicates(["ticket_id", "id"]).groupBy("users_id")
             .agg(F.count("*").alias("surveys"), F.avg("satisfaction").alias("media")))
    return work.join(rated, "users_id", "left").select(
        "users_id", "solvings", "came_back", F.coalesce("surveys", F.lit(0)).alias("surveys"),
        "media")


def published_report_changes(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                             end: object = DEFAULT_END, status: object = CLOSED_STATUS,
                             as_of: object = PUBLISHED) -> DataFrame:
    """Why tickets-by-area counts published at `as_of` differ from today's.

    Columns groups_id, grupo_requisitante, categoria_nivel2, tickets_then,
    tickets_now, recorded_late (count now, recorded since), moved_in (other
    tickets that came into the status since), moved_out (left it since).  A
    ticket counted then if it was recorded and its last status change before
    `as_of` had put it into the status.  Groups, areas and deletions are today's.
    """
    at, wanted = parse_instant(as_of), parse_statuses(status)
    inp = _inputs(tables)
    tickets = inp.tickets(parse_date(start, "start"), parse_date(end, "end"),
                          columns=("status", "date_creation"))
    was = latest_status(log_entries(inp.tables.status_log, before=at)).select(
        "ticket_id", F.col("status").alias("was"))
    recorded = F.col("date_creation") < instant(at)
    no = F.lit(False)
    counted = (tickets.join(was, "ticket_id", "left")
               .withColumn("now", F.coalesce(F.col("status").isin(*wanted), no))
               .withColumn("then", F.coalesce(recorded & F.col("was").isin(*wanted), no))
               .withColumn("late", F.coalesce(~recorded, no)).where("now OR then"))
    links = inp.counted_links(inp.with_area(counted, "left").select(
        "ticket_id", inp.area_text().alias("area"), "now", "then", "late"))
    now, then, late = F.col("now"), F.col("then"), F.col("late")
    return links.dropDuplicates(["ticket_id", "groups_id"]).groupBy(
        "groups_id", F.col("group_name").alias("grupo_requisitante"),
        F.col("area").alias("categoria_nivel2")).agg(
        F.count_if(then).alias("tickets_then"), F.count_if(now).alias("tickets_now"),
        F.count_if(now & ~then & late).alias("recorded_late"),
        F.count_if(now & ~then & ~late).alias("moved_in"),
        F.count_if(then & ~now).alias("moved_out"))


# Log entries once each, with the entry before and after them.
_LOG = """log AS (
  SELECT *, lag(new_status) OVER per_ticket AS previous, lead(date_mod) OVER per_ticket AS next_time
  FROM (SELECT DISTINCT id, tickets_id, users_id, date_mod, new_status FROM status_log)
  WINDOW per_ticket AS (PARTITION BY tickets_id ORDER BY date_mod, id)
)"""

STATUS_HISTORY_SQL = f"""WITH {_LOG},
begun AS (SELECT * FROM log WHERE previous IS DISTINCT FROM new_status)
SELECT tickets_id AS ticket_id,
       CAST(row_number() OVER per_ticket AS INTEGER) AS stay_number,
       new_status AS status, date_mod AS from_time, lead(date_mod) OVER per_ticket AS to_time
FROM begun WINDOW per_ticket AS (PARTITION BY tickets_id ORDER BY date_mod, id)"""

# For every day and ticket, the status that its latest entry before midnight gave it.
DAILY_BACKLOG_BY_AREA_SQL = q.with_ctes(q.ANCESTORS, q.AREA_MAP, q.LIVE_AREAS, """days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) x(d)
)""") + """SELECT day, area, count(*) AS open_tickets FROM (
  SELECT d.day, l.ticket_id, l.area, arg_max(s.new_status, (s.date_mod, s.id)) AS status
  FROM days d JOIN status_log s ON s.date_mod < d.day + INTERVAL 1 DAY
  JOIN live l ON l.ticket_id = s.tickets_id GROUP BY ALL
) WHERE status IN (1, 2, 3, 4) GROUP BY day, area"""

TIME_IN_STATUS_BY_AREA_SQL = q.with_ctes(q.ANCESTORS, q.AREA_MAP, q.LIVE_AREAS, _LOG) + """
SELECT area, new_status AS status, count(DISTINCT ticket_id) AS tickets,
       sum(spent) / 3600e6 AS total_hours,
       sum(spent) / 3600e6 / count(DISTINCT ticket_id) AS mean_hours
FROM (SELECT *, epoch_us(least(coalesce(next_time, TIMESTAMP '2026-03-15'),
                               TIMESTAMP '2026-03-15')) - epoch_us(date_mod) AS spent
      FROM log JOIN live ON ticket_id = tickets_id WHERE date_mod < TIMESTAMP '2026-03-15')
GROUP BY area, new_status"""

REOPENED_TICKETS_BY_AREA_SQL = q.with_ctes(q.ANCESTORS, q.AREA_MAP, q.LIVE_AREAS, _LOG) + """
SELECT area, count(*) AS solved, count(*) FILTER (times > 0) AS reopened,
       CAST(sum(times) AS BIGINT) AS reopenings, count(*) FILTER (times > 0) / count(*) AS rate
FROM (SELECT ticket_id, area, count(*) FILTER (new_status <= 4 AND previous >= 5) AS times
      FROM log JOIN live ON ticket_id = tickets_id
      GROUP BY ticket_id, area HAVING bool_or(new_status >= 5))
GROUP BY area"""

TICKET_STATUS_JOURNEYS_SQL = f"""WITH {_LOG}, closed AS (
  SELECT string_agg(new_status, ' > ' ORDER BY l.date_mod, l.id) AS journey,
         epoch_us(max(l.date_mod)) - epoch_us(min(l.date_mod)) AS took
  FROM log l JOIN tickets t ON t.id = l.tickets_id AND t.is_deleted = 0
  WHERE previous IS DISTINCT FROM new_status
  GROUP BY l.tickets_id HAVING arg_max(new_status, (l.date_mod, l.id)) = 6
)
SELECT journey, count(*) AS tickets, count(*) / (SELECT count(*) FROM closed) AS share,
       avg(took) / 3600e6 AS mean_hours
FROM closed GROUP BY journey"""

TECHNICIAN_OUTCOMES_SQL = f"""WITH {_LOG}, {q.BLOCKED}, solvings AS (
  SELECT l.*, EXISTS (SELECT 1 FROM status_log later WHERE later.tickets_id = l.tickets_id
                      AND later.new_status <= 4
                      AND (later.date_mod, later.id) > (l.date_mod, l.id)) AS came_back
  FROM log l JOIN tickets t ON t.id = l.tickets_id AND t.is_deleted = 0
  WHERE new_status >= 5 AND coalesce(previous, 1) <= 4
), last_solving AS (
  SELECT tickets_id, arg_max(coalesce(users_id, 0), (date_mod, id)) AS users_id
  FROM solvings GROUP BY tickets_id
), rated AS (
  SELECT users_id, count(*) AS surveys, avg(satisfaction) AS media
  FROM last_solving JOIN (SELECT DISTINCT id, tickets_id, satisfaction FROM surveys
                          WHERE satisfaction IS NOT NULL) USING (tickets_id)
  WHERE tickets_id NOT IN (SELECT ticket_id FROM blocked) GROUP BY users_id
)
SELECT users_id, count(*) AS solvings, count(*) FILTER (came_back) AS came_back,
       coalesce(any_value(r.surveys), 0) AS surveys, any_value(r.media) AS media
FROM solvings LEFT JOIN rated r USING (users_id)
WHERE users_id <> 0 GROUP BY users_id"""


PUBLISHED_REPORT_CHANGES_SQL = q.with_ctes(
    *q.REPORT_CTES, q.report_rows(q.in_range("t.date"), ", t.status, t.date_creation"), """marked AS (
  SELECT r.*, coalesce(r.status = 6, FALSE) AS is_now, coalesce(was = 6, FALSE)
         AND coalesce(date_creation < TIMESTAMP '2026-01-01', FALSE) AS was_then,
         coalesce(date_creation >= TIMESTAMP '2026-01-01', FALSE) AS late
  FROM report_rows r LEFT JOIN (
    SELECT tickets_id, arg_max(new_status, (date_mod, id)) AS was FROM status_log
    WHERE date_mod < TIMESTAMP '2026-01-01' GROUP BY tickets_id) ON tickets_id = ticket_id
)""") + """
SELECT groups_id, group_name, area,
       count(DISTINCT ticket_id) FILTER (was_then), count(DISTINCT ticket_id) FILTER (is_now),
       count(DISTINCT ticket_id) FILTER (is_now AND NOT was_then AND late),
       count(DISTINCT ticket_id) FILTER (is_now AND NOT was_then AND NOT late),
       count(DISTINCT ticket_id) FILTER (was_then AND NOT is_now)
FROM marked WHERE is_now OR was_then GROUP BY groups_id, group_name, area"""
