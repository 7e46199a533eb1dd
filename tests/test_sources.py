"""Conforming source frames to the declared schemas."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from deskpulse.sources.schemas import SCHEMAS, USER_GROUPS
from deskpulse.sources.tables import HelpdeskTables, SchemaMismatchError, conform


def test_narrower_types_are_widened(spark):
    df = spark.createDataFrame(
        [(1, "G", "G", True, None, "extra")],
        "id int, name string, completename string, is_requester boolean, "
        "date_mod timestamp, unused string")
    out = conform(df, USER_GROUPS, "user_groups")
    assert out.schema == USER_GROUPS
    assert out.first().is_requester == 1


def test_wrong_kind_and_missing_columns_are_rejected(spark):
    df = spark.createDataFrame([("x", "G")], "id string, name string")
    with pytest.raises(SchemaMismatchError, match="'id' is string"):
        conform(df, USER_GROUPS, "user_groups")
    ok = spark.createDataFrame([(1, "G")], "id long, name string")
    with pytest.raises(SchemaMismatchError, match="completename"):
        conform(ok, USER_GROUPS, "user_groups")


def test_bundle_loads_each_table_once_and_only_known_names(spark):
    calls = []

    def loader(name):
        calls.append(name)
        schema = SCHEMAS[name]
        return spark.createDataFrame([], schema)

    bundle = HelpdeskTables(loader)
    assert bundle.users.schema == SCHEMAS["users"] and bundle.users is bundle.users
    assert calls == ["users"]
    with pytest.raises(ValueError):
        bundle.table("customers")
    with pytest.raises(ValueError):
        HelpdeskTables(orders=spark.createDataFrame([], T.StructType([])))
