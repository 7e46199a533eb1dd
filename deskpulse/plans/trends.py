"""Service-level views over the ticket history: resolution time, backlog age, group trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.functions.params import parse_date
from deskpulse.functions.scalar import day_start, month_start
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.session import materialize
from deskpulse.sources.tables import HelpdeskTables

# Age buckets of open tickets, in whole days since opening: label, lowest age.
AGE_BUCKETS = (("0-7", 0), ("8-30", 8), ("31-90", 31), ("91+", 91))

# Weeks before a day with which it is compared.
SURGE_WEEKS = 8

DEFAULT_AS_OF = dt.date(2026, 3, 15)


def _inputs(tables: HelpdeskTables | ReportInputs) -> ReportInputs:
    return tables if isinstance(tables, ReportInputs) else ReportInputs(tables)


def ticket_resolution_time_by_area(tables: HelpdeskTables | ReportInputs,
                                   accuracy: int = 10_000) -> DataFrame:
    """Hours from opening to solving per area and opening month, for solved live tickets.

    Columns area, month, solved, mean_hours (exact), p50_hours and
    p90_hours (quantile sketches merged across partitions, rank error at
    most solved/accuracy).  Tickets solved before they were opened are left
    out as inconsistent.
    """
    inp = _inputs(tables)
    t = inp.tickets(statuses=[5, 6], require_date=True, columns=["date", "solvedate"])
    t = t.where(F.col("solvedate").isNotNull() & (F.col("solvedate") >= F.col("date")))
    t = inp.with_area(t, "left").select(
        inp.area_text().alias("area"), month_start(F.col("date")).alias("month"),
        (F.timestamp_diff("MICROSECOND", F.col("date"), F.col("solvedate")) / 3.6e9)
        .alias("hours"))
    pct = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    agg = t.groupBy("area", "month").agg(F.count(F.lit(1)).alias("solved"),
                                         F.avg("hours").alias("mean_hours"), pct.alias("p"))
    return agg.select("area", "month", "solved", "mean_hours",
                      F.col("p")[0].alias("p50_hours"), F.col("p")[1].alias("p90_hours"))


def backlog_age_by_area(tables: HelpdeskTables | ReportInputs, as_of: object = DEFAULT_AS_OF
                        ) -> DataFrame:
    """Live tickets open at `as_of` 00:00:00 per area and age bucket.

    Open means opened at or before that instant and neither solved nor
    closed by then.  Columns area, age_bucket, tickets, oldest_days.
    """
    day = parse_date(as_of, "as_of")
    at = day_start(day)
    inp = _inputs(tables)
    t = inp.tickets(require_date=True, columns=["date", "solvedate", "closedate"])
    t = t.where((F.col("date") <= at)
                & (F.col("solvedate").isNull() | (F.col("solvedate") > at))
                & (F.col("closedate").isNull() | (F.col("closedate") > at)))
    age = F.datediff(F.lit(day), F.to_date("date"))
    bucket = F.lit(AGE_BUCKETS[0][0])
    for label, lowest in AGE_BUCKETS[1:]:
        bucket = F.when(age >= lowest, F.lit(label)).otherwise(bucket)
    t = inp.with_area(t, "left").select(inp.area_text().alias("area"),
                                        bucket.alias("age_bucket"), age.alias("age"))
    return t.groupBy("area", "age_bucket").agg(F.count(F.lit(1)).alias("tickets"),
                                               F.max("age").alias("oldest_days"))


def requester_group_trend(tables: HelpdeskTables | ReportInputs, status: int | None = None
                          ) -> DataFrame:
    """Distinct tickets per requester main group and opening month, with the monthly change.

    Counted requesters follow the tickets-by-area rules; any status unless
    one is given.  Columns groups_id, grupo_requisitante, month, tickets,
    previous (the group's count in the previous calendar month, 0 when it
    had none) and change.
    """
    inp = _inputs(tables)
    t = inp.tickets(statuses=None if status is None else [status], require_date=True,
                    columns=["date"])
    rows = inp.counted_links(t.select("ticket_id", month_start(F.col("date")).alias("month")))
    monthly = rows.groupBy("groups_id", "group_name", "month").agg(
        F.countDistinct("ticket_id").alias("tickets"))
    idx = F.year("month") * 12 + F.month("month")
    prev = Window.partitionBy("groups_id").orderBy(idx).rangeBetween(-1, -1)
    out = monthly.withColumn("previous", F.coalesce(F.sum("tickets").over(prev), F.lit(0)))
    return out.select("groups_id", F.col("group_name").alias("grupo_requisitante"), "month",
                      "tickets", F.col("previous").cast("bigint").alias("previous"),
                      (F.col("tickets") - F.col("previous")).cast("bigint").alias("change"))


BACKLOG_AGE_BY_AREA_SQL = q.with_ctes(q.ANCESTORS, q.AREA_MAP) + f"""
SELECT area, age_bucket, count(*) AS tickets, max(age) AS oldest_days FROM (
  SELECT coalesce(am.l2_name, {q.FALLBACK_SQL}) AS area,
         CAST(DATE '2026-03-15' - CAST(t.date AS DATE) AS INTEGER) AS age,
         CASE WHEN DATE '2026-03-15' - CAST(t.date AS DATE) >= 91 THEN '91+'
              WHEN DATE '2026-03-15' - CAST(t.date AS DATE) >= 31 THEN '31-90'
              WHEN DATE '2026-03-15' - CAST(t.date AS DATE) >= 8 THEN '8-30'
              ELSE '0-7' END AS age_bucket
  FROM tickets t LEFT JOIN area_map am ON am.cat_id = t.itilcategories_id
  WHERE t.is_deleted = 0 AND t.date IS NOT NULL
    AND t.date <= TIMESTAMP '2026-03-15 00:00:00'
    AND (t.solvedate IS NULL OR t.solvedate > TIMESTAMP '2026-03-15 00:00:00')
    AND (t.closedate IS NULL OR t.closedate > TIMESTAMP '2026-03-15 00:00:00')
) x GROUP BY area, age_bucket"""

REQUESTER_GROUP_TREND_SQL = q.with_ctes(
    *q.REPORT_CTES,
    q.report_rows("t.date IS NOT NULL", ", CAST(date_trunc('month', t.date) AS DATE) AS month"),
    """monthly AS (
  SELECT groups_id, group_name, month, count(DISTINCT ticket_id) AS tickets
  FROM report_rows GROUP BY groups_id, group_name, month
)""",
) + """SELECT m.groups_id, m.group_name AS grupo_requisitante, m.month, m.tickets,
       coalesce(p.tickets, 0) AS previous, m.tickets - coalesce(p.tickets, 0) AS change
FROM monthly m LEFT JOIN monthly p
  ON p.groups_id = m.groups_id AND p.month = m.month - INTERVAL 1 MONTH"""


def technician_workload_by_group(tables: HelpdeskTables | ReportInputs,
                                 as_of: object = DEFAULT_AS_OF,
                                 technician_role: int = 2) -> DataFrame:
    """Live tickets open at `as_of` 00:00:00 per assigned technician, with their main group.

    Open follows backlog_age_by_area.  Links are counted per technician
    before the user and group lookups, so a busy account travels as partial
    counts.  Columns users_id, groups_id, group_name (NULL when the
    technician has no eligible group or it does not exist), is_active,
    open_tickets, oldest_days.
    """
    from deskpulse.operators.relational import main_group

    day = parse_date(as_of, "as_of")
    at = day_start(day)
    inp = _inputs(tables)
    t = inp.tickets(require_date=True, columns=["date", "solvedate", "closedate"])
    t = t.where((F.col("date") <= at)
                & (F.col("solvedate").isNull() | (F.col("solvedate") > at))
                & (F.col("closedate").isNull() | (F.col("closedate") > at)))
    p = inp.tables.participants.where(
        (F.col("type") == technician_role) & F.col("users_id").isNotNull()
        & F.col("tickets_id").isNotNull()).select("tickets_id", "users_id")
    # Repeated links are dropped after the join, which leaves only open tickets'.
    links = t.select("ticket_id", F.datediff(F.lit(day), F.to_date("date")).alias("age")).join(
        p, F.col("ticket_id") == F.col("tickets_id"), "inner").dropDuplicates(
        ["ticket_id", "users_id"])
    per_tech = links.groupBy("users_id").agg(F.count(F.lit(1)).alias("open_tickets"),
                                             F.max("age").alias("oldest_days"))
    groups = inp.tables.user_groups.select(F.col("id").alias("groups_id"),
                                           F.col("name").alias("group_name"))
    users = inp.tables.users.select(F.col("id").alias("users_id"), "is_active")
    out = (per_tech.join(main_group(inp.tables.memberships, inp.excluded_groups), "users_id",
                         "left")
           .join(groups, "groups_id", "left").join(users, "users_id", "left"))
    return out.select("users_id", F.when(F.col("group_name").isNotNull(), F.col("groups_id"))
                      .alias("groups_id"), "group_name", "is_active", "open_tickets",
                      "oldest_days")


TECHNICIAN_WORKLOAD_BY_GROUP_SQL = q.with_ctes(q.MAIN_GROUP) + """
SELECT l.users_id, g.id AS groups_id, g.name AS group_name, u.is_active,
       count(*) AS open_tickets, max(l.age) AS oldest_days
FROM (
  SELECT DISTINCT p.tickets_id, p.users_id,
         CAST(DATE '2026-03-15' - CAST(t.date AS DATE) AS INTEGER) AS age
  FROM tickets t JOIN participants p ON p.tickets_id = t.id AND p.type = 2
  WHERE t.is_deleted = 0 AND t.date IS NOT NULL AND p.users_id IS NOT NULL
    AND t.date <= TIMESTAMP '2026-03-15 00:00:00'
    AND (t.solvedate IS NULL OR t.solvedate > TIMESTAMP '2026-03-15 00:00:00')
    AND (t.closedate IS NULL OR t.closedate > TIMESTAMP '2026-03-15 00:00:00')
) l
LEFT JOIN main_group mg ON mg.users_id = l.users_id
LEFT JOIN user_groups g ON g.id = mg.groups_id
LEFT JOIN users u ON u.id = l.users_id
GROUP BY l.users_id, g.id, g.name, u.is_active"""



def ticket_surge_alerts(tables: HelpdeskTables | ReportInputs, least: int = 3) -> DataFrame:
    """Days on which an area received unusually many tickets, as in an outage.

    Columns day, area, tickets, usual.  A day is compared with the same weekday
    of the eight weeks before it, whose mean is `usual`; days without tickets
    count as zero.  It is a surge if it has at least `least` tickets and lies
    more than three standard deviations above that mean.  The first eight weeks
    of the history are not judged.

    Tickets are counted per area and day first; only these counts are compared,
    in whole numbers, so that exactly three deviations are never a surge.
    """
    inp = _inputs(tables)
    t = inp.with_area(inp.tickets(require_date=True, columns=["date"]), "left")
    daily = materialize(t.groupBy(inp.area_text().alias("area"), F.to_date("date").alias("day"))
                        .agg(F.count("*").alias("tickets")))
    begin = daily.agg(F.min("day")).first()[0]
    weeks = (Window.partitionBy("area", F.weekday("day")).orderBy(F.unix_date("day"))
             .rangeBetween(-SURGE_WEEKS * 7, -1))
    before = F.coalesce(F.sum("tickets").over(weeks), F.lit(0))
    squares = F.coalesce(F.sum(F.col("tickets") * F.col("tickets")).over(weeks), F.lit(0))
    above = SURGE_WEEKS * F.col("tickets") - F.col("before")
    spread = SURGE_WEEKS * F.col("squares") - F.col("before") * F.col("before")
    return (daily.withColumn("before", before).withColumn("squares", squares)
            .where((F.col("tickets") >= least) & (above > 0) & (above * above > 9 * spread)
                   & (F.datediff("day", F.lit(begin)) >= SURGE_WEEKS * 7))
            .select("day", "area", "tickets", (F.col("before") / SURGE_WEEKS).alias("usual")))


TICKET_SURGE_ALERTS_SQL = q.with_ctes(q.ANCESTORS, q.AREA_MAP, f"""daily AS (
  SELECT coalesce(am.l2_name, {q.FALLBACK_SQL}) AS area, CAST(t.date AS DATE) AS day, count(*) AS n
  FROM tickets t LEFT JOIN area_map am ON am.cat_id = t.itilcategories_id
  WHERE t.is_deleted = 0 AND t.date IS NOT NULL GROUP BY ALL
)""") + """
SELECT d.day, d.area, d.n AS tickets, avg(coalesce(b.n, 0)) AS usual
FROM daily d CROSS JOIN range(1, 9) weeks(k)
LEFT JOIN daily b ON b.area = d.area AND b.day = d.day - CAST(7 * k AS INTEGER)
WHERE d.n >= 3 AND d.day >= (SELECT min(day) FROM daily) + 56
GROUP BY d.day, d.area, d.n
HAVING d.n > avg(coalesce(b.n, 0)) + 3 * stddev_pop(coalesce(b.n, 0)) + 1e-9"""
