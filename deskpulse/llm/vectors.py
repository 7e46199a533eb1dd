"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import read_table, shipped_if_small, stored

NEIGHBOURS = 5
SCALE = 256
# Vectors compared at a time: candidates and queries of one block.
CANDIDATE_ROWS = 2_048
QUERY_ROWS = 512
# Longest vectors that every query is compared with first.
PROBE_ROWS = 4_096
# Cosine from which single components rule out more than lengths do.
COORDINATE_COSINE = 0.6
# Length buckets per doubling of a vector's length.
BUCKETS_PER_DOUBLING = 4

HITS = "query_id long, vec_id long, score long"
BLOCK = ("dims int, block string, longest double, bar double, ids binary, vectors binary, "
         "bars binary")


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """id, dims, numbers (each floor(256 x)), length and length bucket of the usable vectors.

    Vectors that are null or hold a null, infinite or not-a-number component are left out.
    """
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: (
        x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = vectors.where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), F.size("embedding").alias("dims"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
        .alias("numbers"))
    length = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x * x))
    return whole.withColumn("length", length).withColumn("bucket", F.when(
        F.col("length") > 0, F.floor(F.log2("length") * BUCKETS_PER_DOUBLING)).otherwise(-1)
        .cast("int"))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of like length packed into blocks of about `rows` rows."""
    sizes = vectors.groupBy("dims", "bucket").count()
    parts = (vectors.join(F.broadcast(sizes), ["dims", "bucket"])
             .withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / rows))))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id"], ascending=[False, True])
        return pd.DataFrame({
            "dims": group["dims"].iloc[:1].to_numpy(), "block": [
                f"{group['dims'].iloc[0]}/{group['bucket'].iloc[0]}/{group['part'].iloc[0]}"],
            "longest": [group["length"].max()], "bar": [group["bar"].min()],
            "ids": [group["id"].to_numpy(np.int64).tobytes()],
            "vectors": [np.array(group["numbers"].to_list(), np.float64).tobytes()],
            "bars": [group["bar"].to_numpy(np.float64).tobytes()]})

    return parts.groupBy("dims", "bucket", "part").applyInPandas(pack, BLOCK)


def products_above(vectors: np.ndarray, lengths: np.ndarray, query: np.ndarray,
                   bar: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the vectors that may reach `bar` with the query.

    `vectors` come in falling order of length.  Where the bar asks for a high
    cosine with the longest of them, a vector's component at the query's
    largest one must lie near the query's own, which leaves few products to
    compute; where it asks for a low one, only the lengths are compared.
    """
    size = float(np.linalg.norm(query))
    if bar > 0:
        bar *= 1 - 1e-9  # lengths are rounded
        if size * lengths[0] < bar:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        places = np.flatnonzero(lengths * size >= bar)
        cosine = min(1.0, bar / (size * lengths[0]))
        if cosine >= COORDINATE_COSINE:
            axis = int(np.abs(query).argmax())
            own = query[axis] / size
            slack = math.sqrt(max(0.0, (1 - cosine ** 2) * (1 - own ** 2))) + 1e-9
            share = vectors[places, axis] / lengths[places]
            # Beyond the query's own share any cosine above the bar is possible
            # only within the same slack on the far side.
            low = own * cosine - slack if own > 0 else -1.0
            high = own * cosine + slack if own < 0 else 1.0
            places = places[(share >= low) & (share <= high)]
    else:
        places = np.arange(len(vectors))
    chosen = vectors if len(places) == len(vectors) else vectors[places]
    if size * lengths[0] < 2 ** 52:  # whole numbers that doubles hold exactly
        return places, (chosen @ query).astype(np.int64)
    return places, chosen.astype(np.int64) @ query.astype(np.int64)


def best_in_block(ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, query_id: int,
                  query: np.ndarray, bar: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the query's `k` best vectors of a block, smaller ids first in ties."""
    places, products = products_above(vectors, lengths, query, bar)
    other = ids[places] != query_id
    found, products = ids[places][other], products[other]
    if len(found) > k:
        high = products >= np.partition(products, -k)[-k]
        found, products = found[high], products[high]
    order = np.lexsort((found, -products))[:k]
    return found[order], products[order]


def top_products(vectors: DataFrame, every: int, k: int = NEIGHBOURS) -> DataFrame:
    """The `k` vectors with the largest inner products for every row whose id `every` divides.

    Returns query_id, rank, vec_id, score; ties go to the smaller id, and
    queries with fewer than `k` others get them all.  Vectors are compared
    within the same number of dimensions only.  Repeated rows count once, and
    a row is never an answer to its own id.

    A bounded probe of the longest vectors gives every query a first bar that
    its answers must reach.  All vectors are grouped by length into blocks;
    query blocks meet those blocks alone whose length lets them reach the bar,
    and within one the bar decides how vectors are ruled out before products
    are computed.  The result is exact.
    """
    whole = stored(whole_vectors(vectors).distinct(), "vectors")
    probe = whole.orderBy(F.desc("length"), "id").limit(PROBE_ROWS).toPandas()
    shared = whole.sparkSession.sparkContext.broadcast({
        dims: (g["id"].to_numpy(np.int64), np.array(g["numbers"].to_list(), np.float64),
               g["length"].to_numpy(np.float64)) for dims, g in probe.groupby("dims")})

    def first_bar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bars = []
            for query_id, dims, numbers in zip(batch["id"], batch["dims"], batch["numbers"],
                                               strict=True):
                scores = (best_in_block(*shared.value[dims], query_id, np.asarray(numbers),
                                        -math.inf, k)[1] if dims in shared.value else ())
                bars.append(float(scores[-1]) if len(scores) == k else -math.inf)
            yield batch.assign(bar=bars)

    queries = whole.where(F.col("id") % every == 0)
    queries = stored(queries.mapInPandas(first_bar, f"{_ddl(whole)}, bar double"), "queries")
    blocks = stored(_blocks(whole.withColumn("bar", F.lit(0.0)), CANDIDATE_ROWS), "vector-blocks")
    catalogue = stored(blocks.select("dims", "block", "longest"), "vector-block-lengths")
    asked = (_blocks(queries, QUERY_ROWS).drop("block").alias("q")
             .join(shipped_if_small(catalogue).alias("c"), F.expr(
                 "q.dims = c.dims AND q.longest * c.longest >= q.bar * (1 - 1e-9)"))
             .select("c.block", F.col("q.dims").alias("dims"), F.col("q.ids").alias("query_ids"),
                     F.col("q.vectors").alias("queries"), F.col("q.bars").alias("bars")))
    met = asked.join(blocks.select("block", "ids", "vectors"), "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                block = np.frombuffer(row.vectors, np.float64).reshape(len(ids), row.dims)
                lengths = np.linalg.norm(block, axis=1)
                query_ids = np.frombuffer(row.query_ids, np.int64)
                asked = np.frombuffer(row.queries, np.float64).reshape(len(query_ids), row.dims)
                found = [best_in_block(ids, block, lengths, q, v, b, k) for q, v, b in
                         zip(query_ids, asked, np.frombuffer(row.bars, np.float64), strict=True)]
                yield pd.DataFrame({
                    "query_id": np.repeat(query_ids, [len(f[0]) for f in found]),
                    "vec_id": np.concatenate([f[0] for f in found]),
                    "score": np.concatenate([f[1] for f in found])})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInPandas(search, HITS).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding, against all others."""
    return top_products(read_table(spark, folder, "embeddings"), every=50)
