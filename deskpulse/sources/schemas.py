"""Declared schemas of the helpdesk tables and the log of status changes.

Ids are bigint, codes and 0/1 flags are int, times are timestamps without a
time zone (wall clock as stored by the helpdesk), text is string.  Every
field is nullable because the extracts are not cleaned.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORIES = _schema(
    ("id", _L), ("itilcategories_id", _L), ("level", _I), ("name", _S), ("completename", _S)
)
USER_GROUPS = _schema(
    ("id", _L), ("name", _S), ("completename", _S), ("is_requester", _I), ("date_mod", _TS)
)
USERS = _schema(
    ("id", _L), ("name", _S), ("firstname", _S), ("realname", _S), ("is_active", _I),
    ("is_deleted", _I), ("entities_id", _L), ("date_creation", _TS),
)
MEMBERSHIPS = _schema(
    ("id", _L), ("users_id", _L), ("groups_id", _L), ("is_dynamic", _I), ("is_manager", _I)
)
TICKETS = _schema(
    ("id", _L), ("entities_id", _L), ("name", _S), ("date", _TS), ("date_creation", _TS),
    ("date_mod", _TS), ("solvedate", _TS), ("closedate", _TS), ("status", _I), ("type", _I),
    ("urgency", _I), ("impact", _I), ("priority", _I), ("requesttypes_id", _L),
    ("is_deleted", _I), ("itilcategories_id", _L), ("content", _S),
)
PARTICIPANTS = _schema(
    ("id", _L), ("tickets_id", _L), ("users_id", _L), ("type", _I), ("use_notification", _I),
    ("alternative_email", _S),
)
SURVEYS = _schema(
    ("id", _L), ("tickets_id", _L), ("type", _I), ("date_begin", _TS), ("date_answered", _TS),
    ("satisfaction", _I), ("comment", _S),
)
STATUS_LOG = _schema(
    ("id", _L), ("tickets_id", _L), ("users_id", _L), ("date_mod", _TS), ("old_status", _I),
    ("new_status", _I),
)

# Table name -> declared schema, in the order the reports list them.
SCHEMAS: dict[str, T.StructType] = {
    "tickets": TICKETS,
    "participants": PARTICIPANTS,
    "users": USERS,
    "memberships": MEMBERSHIPS,
    "user_groups": USER_GROUPS,
    "categories": CATEGORIES,
    "surveys": SURVEYS,
}

# Tables that only some reports read; snapshots may lack them.
EXTRA_SCHEMAS: dict[str, T.StructType] = {"status_log": STATUS_LOG}

# Source-database table names without the installation's table prefix; the
# JDBC reader prepends the prefix the caller gives.
SOURCE_TABLE_NAMES: dict[str, str] = {
    "tickets": "tickets",
    "participants": "tickets_users",
    "users": "users",
    "memberships": "groups_users",
    "user_groups": "groups",
    "categories": "itilcategories",
    "surveys": "ticketsatisfactions",
}
