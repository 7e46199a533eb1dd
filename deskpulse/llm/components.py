"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: `id`, `component`.

    `links` has two id columns; direction and repeats do not matter.  Every pass
    ties each id's larger neighbours to its smallest one, then each id to its
    smallest remaining neighbour, until every component is a star around its
    smallest id; the number of passes grows with the logarithm of the links.
    An id with very many links never needs them in one task: its smallest
    neighbour is pre-aggregated and joined back from a stored table, which
    adaptive execution can split.
    """
    one, other = links.columns
    ties = stored(links.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("id"), F.least(one, other).alias("to")).distinct(), "links")
    state = None
    while True:
        both = ties.unionByName(ties.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = stored(both.groupBy("id").agg(F.least(F.min("to"), F.first("id")).alias("least")),
                       "least-neighbours")
        large = (both.join(least, "id").where(F.col("to") > F.col("id"))
                 .select(F.col("to").alias("id"), F.col("least").alias("to")).distinct())
        small = (large.groupBy("id").agg(F.min("to").alias("least"), F.collect_set("to").alias("all"))
                 .select("least", F.explode(F.array_append("all", F.col("id"))).alias("id"))
                 .where(F.col("id") != F.col("least"))
                 .select("id", F.col("least").alias("to")).distinct())
        ties = stored(small, "links")
        now = ties.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()
        if now == state:
            return ties.select("id", F.col("to").alias("component"))
        state = now
