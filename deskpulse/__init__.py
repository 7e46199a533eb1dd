"""deskpulse: helpdesk reporting on Spark DataFrames.

The library reads the helpdesk tables (tickets, participants, users,
memberships, user_groups, categories, surveys), resolves each ticket's
category to its level-2 service area, and produces the tickets-by-area and
satisfaction reports plus their variants, data-quality checks, exports and
streaming versions.  Every result is an ordinary lazy DataFrame built from
Spark's built-in operators.
"""

from deskpulse.sources.tables import HelpdeskTables, read_parquet_tables

__all__ = ["HelpdeskTables", "read_parquet_tables"]
