"""Building blocks shared by the report plans.

`ReportInputs` wraps a table bundle and builds the derived relations every
report needs (the area map, the counted requester links, the selected
surveys) exactly once per bundle, so a report that uses the area map twice
plans one walk of the category tree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.constants import (
    AREA_LEVEL,
    BLOCKING_ROLES,
    EXCLUDED_GROUPS,
    EXCLUDED_USERS,
    FALLBACK_AREA,
    REQUESTER_ROLE,
)
from deskpulse.functions.scalar import area_or_fallback
from deskpulse.operators import hierarchy
from deskpulse.operators.relational import (
    answered_surveys,
    attach_area,
    attach_main_group,
    blocking_participants,
    counted_users,
    in_areas,
    live_tickets,
    opened_between,
    require_area,
    requesters,
    ticket_requesters,
    ticket_surveys,
    with_status,
    without_tickets,
)
from deskpulse.sources.tables import HelpdeskTables

# Largest dimension, in rows, that is shipped to every executor as a
# broadcast; a larger category table is joined with a shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000


class ReportInputs:
    """Derived relations of one table bundle, with the report's parameters."""

    def __init__(self, tables: HelpdeskTables, *, level: int = AREA_LEVEL,
                 excluded_groups: Iterable[int] = EXCLUDED_GROUPS,
                 requester_role: int = REQUESTER_ROLE,
                 excluded_users: Iterable[int] = EXCLUDED_USERS,
                 blocking_roles: Iterable[int] = BLOCKING_ROLES,
                 fallback: str = FALLBACK_AREA) -> None:
        self.tables = tables
        self.level = level
        self.excluded_groups = tuple(excluded_groups)
        self.requester_role = requester_role
        self.excluded_users = tuple(excluded_users)
        self.blocking_roles = tuple(blocking_roles)
        self.fallback = fallback

    @cached_property
    def _checked_map(self) -> tuple[DataFrame, int]:
        return hierarchy.checked_area_map(self.tables.categories, self.level)

    @cached_property
    def broadcast_areas(self) -> bool:
        """Whether the area map is small enough to broadcast.

        The map has exactly one row per category; the row count is measured
        by the same small job that writes it.
        """
        return self._checked_map[1] <= MAX_BROADCAST_ROWS

    @cached_property
    def area_map(self) -> DataFrame:
        """cat_id, l2_id, l2_name for every category."""
        return self._checked_map[0]

    def with_area(self, tickets: DataFrame, how: str = "left",
                  areas: Iterable[str] | None = None) -> DataFrame:
        """Add l2_id and l2_name to tickets (`itilcategories_id` column).

        With `areas`, the map is first cut to those paths (compared byte-exact)
        and the join becomes inner, so only their tickets survive.
        """
        if areas is not None:
            return attach_area(tickets, in_areas(self.area_map, areas), "inner",
                               self.broadcast_areas)
        if how == "inner":
            return require_area(tickets, self.area_map, self.broadcast_areas)
        return attach_area(tickets, self.area_map, how, self.broadcast_areas)

    def area_text(self) -> Column:
        """The report's area column: the level-2 path or the fallback label."""
        return area_or_fallback(F.col("l2_name"), self.fallback)

    def tickets(self, start: dt.date | None = None, end: dt.date | None = None,
                statuses: Iterable[int] | None = None, whole_end_day: bool = False,
                require_date: bool = False, columns: Iterable[str] = ()) -> DataFrame:
        """Live tickets in the range and statuses: ticket_id, itilcategories_id, *columns."""
        t = live_tickets(self.tables.tickets)
        if start is not None and end is not None:
            t = opened_between(t, start, end, whole_end_day)
        elif require_date:
            t = t.where(F.col("date").isNotNull())
        if statuses is not None:
            t = with_status(t, statuses)
        return t.select(F.col("id").alias("ticket_id"), "itilcategories_id", *columns)

    @cached_property
    def counted_users(self) -> DataFrame:
        """users_id, groups_id, group_name of users whose requests count.

        The rows are rebalanced, so a join on users_id shuffles both of its
        sides and adaptive execution can split the partition of a hot user.
        """
        t = self.tables
        return counted_users(t.users, t.memberships, t.user_groups,
                             self.excluded_groups).hint("rebalance")

    def requester_links(self) -> DataFrame:
        """tickets_id, users_id of requester links (repeats kept)."""
        return requesters(self.tables.participants, self.requester_role)

    def join_counted_users(self, links: DataFrame) -> DataFrame:
        """Attach users_id's counted group; links of other users drop out."""
        return attach_main_group(links, self.counted_users)

    def counted_links(self, tickets: DataFrame) -> DataFrame:
        """Join selected tickets to their counted requesters.

        The ticket join runs first, so only the selected tickets' links take
        part in the user join, where adaptive execution splits those of the
        mail gateway over several tasks.  Columns of `tickets` plus users_id,
        groups_id, group_name.
        """
        return self.join_counted_users(ticket_requesters(tickets, self.requester_links()))

    def blocked(self) -> DataFrame:
        """Ticket ids joined by an excluded user in a blocking role (repeats kept)."""
        return blocking_participants(self.tables.participants, self.excluded_users,
                                     self.blocking_roles)

    def surveys(self, answered: bool = True, columns: Iterable[str] = ()) -> DataFrame:
        """survey_id, ticket_id, satisfaction, *columns of the (answered) surveys."""
        s = self.tables.surveys
        if answered:
            s = answered_surveys(s)
        return s.select(F.col("id").alias("survey_id"), F.col("tickets_id").alias("s_ticket"),
                        "satisfaction", *columns)

    def selected_surveys(self, start: dt.date | None = None, end: dt.date | None = None,
                         areas: Iterable[str] | None = None, require_area: bool = True,
                         apply_block: bool = True, answered: bool = True,
                         require_date: bool = False, ticket_columns: Iterable[str] = (),
                         survey_columns: Iterable[str] = ()) -> DataFrame:
        """One row per distinct survey id of live tickets, with the ticket's area.

        The satisfaction reports' selection: surveys with a score (0 counts)
        of live tickets in the range, optionally only those with an area (or
        one of `areas`) and without a blocking participant.  Tickets are cut
        first (range, area through the broadcast map, anti join on blocked
        ids), then joined to surveys on the ticket id; repeated survey
        deliveries are removed last, when only selected rows remain.  Copies
        of a survey share its ticket id, so de-duplicating on (ticket_id,
        survey_id) needs no shuffle beyond the join's own partitioning.
        Columns: survey_id, ticket_id, l2_id, l2_name, satisfaction,
        *ticket_columns, *survey_columns.
        """
        t = self.tickets(start, end, require_date=require_date, columns=ticket_columns)
        t = self.with_area(t, "inner" if require_area else "left", areas)
        if apply_block:
            t = without_tickets(t, self.blocked())
        joined = ticket_surveys(t, self.surveys(answered, survey_columns))
        return joined.dropDuplicates(["ticket_id", "survey_id"])
