"""Reading the helpdesk tables with their declared schemas.

`HelpdeskTables` is a lazy bundle: a table is only read (and its schema only
checked) when a report first touches it, so a report that needs three tables
never opens the other four.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.sources.schemas import EXTRA_SCHEMAS, SCHEMAS, SOURCE_TABLE_NAMES

TABLE_NAMES = tuple(SCHEMAS)
_DECLARED = {**SCHEMAS, **EXTRA_SCHEMAS}


class SchemaMismatchError(ValueError):
    """A source table lacks a declared column or holds one of another kind."""


# Source type classes that may be cast to each declared type without loss of
# meaning.  Anything else (a string where an id is declared, say) is rejected.
_COMPATIBLE: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType, T.LongType, T.BooleanType,
                    T.DecimalType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType, T.DateType),
}


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Return `df` with exactly the declared columns, cast to the declared types.

    Raises SchemaMismatchError when a declared column is missing or has a type
    that cannot stand for the declared one.  Casts run in ANSI mode, so a value
    that does not fit (an out-of-range id) fails the job instead of turning
    into NULL.  Casts to the column's own type are removed by the optimizer,
    which keeps filter pushdown intact.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            raise SchemaMismatchError(f"{table}: column {field.name!r} is missing")
        allowed = _COMPATIBLE.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(src.dataType, allowed):
            raise SchemaMismatchError(
                f"{table}: column {field.name!r} is {src.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        col = F.col(f"`{src.name}`")
        if src.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    if table == "tickets" and "month" in present:  # the partitions of a table by month
        cols.append(F.col("month"))
    return df.select(*cols)


class HelpdeskTables:
    """The helpdesk tables, each loaded on first use.

    `loader(name)` must return the raw DataFrame of one table; the bundle
    conforms it to the declared schema.  Tables can also be given directly
    (already conformed), which is how tests and streaming jobs pass
    hand-built or snapshot frames.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None,
                 **frames: DataFrame) -> None:
        unknown = set(frames) - set(_DECLARED)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in _DECLARED:
            raise ValueError(f"unknown table {name!r}")
        if name not in self._frames:
            if self._loader is None:
                raise ValueError(f"table {name!r} was not given")
            self._frames[name] = conform(self._loader(name), _DECLARED[name], name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> HelpdeskTables:
        """A bundle that uses the given frames and this bundle for the rest."""
        merged = HelpdeskTables(self._loader, **{**self._frames, **frames})
        return merged

    @cached_property
    def tickets(self) -> DataFrame:
        return self.table("tickets")

    @cached_property
    def participants(self) -> DataFrame:
        return self.table("participants")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def memberships(self) -> DataFrame:
        return self.table("memberships")

    @cached_property
    def user_groups(self) -> DataFrame:
        return self.table("user_groups")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def surveys(self) -> DataFrame:
        return self.table("surveys")

    @cached_property
    def status_log(self) -> DataFrame:
        return self.table("status_log")


def table_path(root: str, name: str) -> str:
    """Location of one table of a Parquet snapshot folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet_tables(spark: SparkSession, root: str) -> HelpdeskTables:
    """Lazy bundle over a snapshot folder holding `<name>.parquet` per table.

    The files' own schemas are read first, so a missing or mistyped column
    raises an error instead of reading as NULL.
    """
    return HelpdeskTables(lambda name: spark.read.parquet(table_path(root, name)))


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    prefix: str = "",
    properties: dict[str, str] | None = None,
    partitioning: dict[str, tuple[str, int, int, int]] | None = None,
    names: Iterable[str] = TABLE_NAMES,
) -> HelpdeskTables:
    """Lazy bundle that reads the tables from the helpdesk's relational database.

    `prefix` is the installation's table prefix.  `partitioning` maps a table
    name to `(column, lower_bound, upper_bound, num_partitions)` so large
    tables (tickets, participants, surveys) are read by parallel range
    queries on their id instead of one connection.  Timestamps are read
    without a zone (`preferTimestampNTZ`), and every table is conformed to its
    declared schema, so a missing column fails the read.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    parts = partitioning or {}
    wanted = set(names)

    def load(name: str) -> DataFrame:
        if name not in wanted:
            raise ValueError(f"table {name!r} is not read from this source")
        dbtable = prefix + SOURCE_TABLE_NAMES[name]
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
        for key, value in props.items():
            reader = reader.option(key, value)
        if name in parts:
            column, lower, upper, num = parts[name]
            reader = (reader.option("partitionColumn", column)
                      .option("lowerBound", str(lower)).option("upperBound", str(upper))
                      .option("numPartitions", str(num)))
        return reader.load()

    return HelpdeskTables(load)
