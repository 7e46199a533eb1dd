"""Filters, joins and aggregates the reports are made of.

Filters are written so Catalyst pushes them into the table scan; joins are
equi-joins on ids.  Fixed-size dimensions (groups, the category area map)
are broadcast; tables that grow with the ticket history (tickets,
participants, users, memberships, surveys) are left to shuffle joins, with
adaptive execution splitting the partitions of hot keys such as the mail
gateway account.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.constants import (
    BLOCKING_ROLES,
    EXCLUDED_GROUPS,
    EXCLUDED_USERS,
    REQUESTER_ROLE,
)
from deskpulse.functions.scalar import opened_in_range


def report_columns(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Select and rename output columns, in the order of `aliases`."""
    return df.select(*[F.col(src).alias(dst) for src, dst in aliases.items()])


def live_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets that are not soft-deleted."""
    return tickets.where(F.col("is_deleted") == 0)


def opened_between(tickets: DataFrame, start: dt.date, end: dt.date,
                   whole_end_day: bool = False) -> DataFrame:
    """Tickets opened in the inclusive range; the end is midnight by default.

    A table partitioned by month is cut to the range's months first.
    """
    if "month" in tickets.columns:
        tickets = tickets.where(F.col("month").between(start.replace(day=1), end.replace(day=1)))
    return tickets.where(opened_in_range(F.col("date"), start, end, whole_end_day))


def with_status(tickets: DataFrame, statuses: Iterable[int]) -> DataFrame:
    """Tickets whose status is one of `statuses`."""
    return tickets.where(F.col("status").isin(*list(statuses)))


def requesters(participants: DataFrame, requester_role: int = REQUESTER_ROLE) -> DataFrame:
    """Requester links with both keys present: tickets_id, users_id."""
    return participants.where(
        (F.col("type") == requester_role)
        & F.col("tickets_id").isNotNull()
        & F.col("users_id").isNotNull()
    ).select("tickets_id", "users_id")


def active_users(users: DataFrame) -> DataFrame:
    """Ids of users who are active and not deleted."""
    return users.where((F.col("is_active") == 1) & (F.col("is_deleted") == 0)).select("id")


def eligible_memberships(memberships: DataFrame,
                         excluded_groups: Iterable[int] = EXCLUDED_GROUPS) -> DataFrame:
    """Membership links to a real group outside the excluded set (NULL groups dropped)."""
    excluded = list(excluded_groups)
    cond = F.col("groups_id").isNotNull() & F.col("users_id").isNotNull()
    if excluded:
        cond = cond & ~F.col("groups_id").isin(*excluded)
    return memberships.where(cond).select("users_id", "groups_id")


def main_group(memberships: DataFrame,
               excluded_groups: Iterable[int] = EXCLUDED_GROUPS) -> DataFrame:
    """Each user's lowest eligible group id: users_id, groups_id.

    MIN is insensitive to repeated links; the partial aggregate runs before
    the shuffle, so a user with many links sends one row.
    """
    return eligible_memberships(memberships, excluded_groups).groupBy("users_id").agg(
        F.min("groups_id").alias("groups_id")
    )


def keep_active_requesters(df: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of `df` whose users_id is an active, non-deleted user (a semi join, no columns added)."""
    active = active_users(users).withColumnRenamed("id", "users_id")
    return df.join(active, "users_id", "left_semi")


def attach_main_group(df: DataFrame, main_groups: DataFrame) -> DataFrame:
    """Add each user's main groups_id; users without an eligible group drop out."""
    return df.join(main_groups, "users_id", "inner")


def attach_group_name(df: DataFrame, user_groups: DataFrame) -> DataFrame:
    """Add group_name; ids without a group row drop out.  The groups table is a
    fixed-size dimension, which the planner broadcasts from its file size."""
    groups = user_groups.select(F.col("id").alias("groups_id"), F.col("name").alias("group_name"))
    return df.join(groups, "groups_id", "inner")


def counted_users(users: DataFrame, memberships: DataFrame, user_groups: DataFrame,
                  excluded_groups: Iterable[int] = EXCLUDED_GROUPS) -> DataFrame:
    """Users whose requests the tickets-by-area report counts, with their main group.

    Columns users_id, groups_id, group_name.  A user drops out when inactive,
    deleted, without an eligible group, or when the lowest group id has no
    group row.  One row per user.
    """
    groups = main_group(memberships, excluded_groups)
    named = attach_group_name(keep_active_requesters(groups, users), user_groups)
    return named.select("users_id", "groups_id", "group_name")


def ticket_requesters(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """One row per (selected ticket, requester link): the ticket's columns plus users_id."""
    joined = tickets.join(links, tickets["ticket_id"] == links["tickets_id"], "inner")
    return joined.drop("tickets_id")


def ticket_surveys(tickets: DataFrame, surveys: DataFrame) -> DataFrame:
    """One row per (selected ticket, survey) on the ticket id, repeats kept.

    `surveys` carries its ticket id as `s_ticket`.
    """
    joined = tickets.join(surveys, tickets["ticket_id"] == surveys["s_ticket"], "inner")
    return joined.drop("s_ticket")


def blocking_participants(participants: DataFrame,
                          excluded_users: Iterable[int] = EXCLUDED_USERS,
                          roles: Iterable[int] = BLOCKING_ROLES) -> DataFrame:
    """Ticket ids with a link of an excluded user in one of `roles` (with repeats)."""
    return participants.where(
        F.col("users_id").isin(*list(excluded_users))
        & F.col("type").isin(*list(roles))
        & F.col("tickets_id").isNotNull()
    ).select(F.col("tickets_id").alias("ticket_id"))


def blocked_tickets(participants: DataFrame,
                    excluded_users: Iterable[int] = EXCLUDED_USERS,
                    roles: Iterable[int] = BLOCKING_ROLES) -> DataFrame:
    """Distinct ids of tickets the satisfaction report leaves out: ticket_id."""
    return blocking_participants(participants, excluded_users, roles).distinct()


def answered_surveys(surveys: DataFrame) -> DataFrame:
    """Surveys with a score; 0 is an answer, only NULL is unanswered."""
    return surveys.where(F.col("satisfaction").isNotNull())


def without_tickets(df: DataFrame, blocking: DataFrame, key: str = "ticket_id") -> DataFrame:
    """Rows of `df` whose ticket is not in `blocking` (NOT EXISTS as an anti join).

    An anti join, unlike NOT IN, is not emptied by a NULL key.
    """
    return df.join(blocking, df[key] == blocking["ticket_id"], "left_anti")


def in_areas(area_lookup: DataFrame, areas: Iterable[str]) -> DataFrame:
    """The area map cut to the given level-2 paths (byte-exact), so its subtrees."""
    return area_lookup.where(F.col("l2_name").isin(*list(areas)))


def attach_area(tickets: DataFrame, area_lookup: DataFrame, how: str = "left",
                broadcast: bool = True, category_col: str = "itilcategories_id") -> DataFrame:
    """Join tickets to the area map on their category id.

    `how="left"` keeps uncategorised tickets with NULL l2_id/l2_name (the
    first report); `how="inner"` keeps only tickets that have an area (the
    satisfaction report).  The map is broadcast when its size was checked.
    """
    side = F.broadcast(area_lookup) if broadcast else area_lookup
    return tickets.join(side, tickets[category_col] == side["cat_id"], how).drop("cat_id")


def require_area(tickets: DataFrame, area_lookup: DataFrame, broadcast: bool = True
                 ) -> DataFrame:
    """Only tickets whose category has an area, with l2_id and l2_name."""
    known = area_lookup.where(F.col("l2_name").isNotNull())
    return attach_area(tickets, known, "inner", broadcast)


def result_total(df: DataFrame) -> DataFrame:
    """One row with the number of result rows: total."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def count_distinct_tickets(df: DataFrame, keys: list[str], ticket_col: str = "ticket_id",
                           alias: str = "qtde_chamados") -> DataFrame:
    """Exact distinct ticket count per key.

    Spark plans this as a de-duplicating aggregate on (keys, ticket) followed
    by a count per key; both have partial aggregates, so a hot group never
    collects its tickets in one task.
    """
    return df.groupBy(*keys).agg(F.countDistinct(ticket_col).alias(alias))
