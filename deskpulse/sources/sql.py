"""Running SQL statements with bound values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def bound_query(spark: SparkSession, statement: str, args: Mapping[str, object] | list,
                **tables: DataFrame) -> DataFrame:
    """Run `statement` with its `:name` (or `?`) markers bound to `args`.

    Values travel as typed literals and never become statement text, so a
    value holding quotes or SQL stays a value.  `{name}` placeholders in the
    statement name the DataFrames passed as keyword arguments.
    """
    return spark.sql(statement, args=dict(args) if isinstance(args, Mapping) else list(args),
                     **tables)
