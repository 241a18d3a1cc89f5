"""Exact top-k inner product search over any number of queries and vectors.

Vectors are partitioned into blocks by descending norm, and queries by hash. Every query first
searches the block with the largest norms, which sets a score threshold for later matches. It is
then routed only to blocks whose norms are large enough to reach that threshold. Each task holds one
query block and one vector block at a time and searches them with ``norm_buckets``; nothing is
broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from driftgate.llm.norm_buckets import TOLERANCE, Vectors, find_top_k_matches
from driftgate.llm.tasks import named, ship_library, unpack_lists
from driftgate.operators.frames import aggregate
from driftgate.operators.skew import top_n_per_group
from driftgate.session import checkpoint

BLOCK_SIZE = 4096
# Norm histogram buckets. Each is 5% below the previous one, and the last holds all smaller norms.
LENGTH_CLASSES, CLASS_RATIO = 256, 0.95


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Scores are exact longs if both inputs contain integers, otherwise doubles. Ties go to the
    smaller id, a query never matches its own id, and all candidates are returned if there are fewer
    than ``k``. Shorter vectors are zero-padded and rows are deduplicated by id. A row is dropped if
    its id, its vector or a component is null, if a component is not finite, or if its squared norm
    would overflow the score type. Other columns are ignored.

    Args:
        block_size: Approximate number of vectors a task holds from each input. Shuffle volume is
            inversely proportional to it, so set it as high as worker memory allows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    )
    sql_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = _filter_valid_vectors(queries, id_column, vector_column, sql_type)
    candidates = _filter_valid_vectors(candidates, id_column, vector_column, sql_type)
    partitioner = _NormPartitioner(candidates, block_size)
    candidates = candidates.withColumn(
        "block", partitioner.block_of(col("norm"), col("id"))
    )
    num_query_blocks = max(math.ceil(queries.count() / block_size), 1)
    queries = queries.withColumn(
        "query_block", pmod(xxhash64("id"), lit(num_query_blocks))
    )

    initial_probes = queries.withColumns(
        {"block": lit(0).cast("long"), "floor": lit(-math.inf)}
    )
    initial_hits = checkpoint(
        _search_tiles(initial_probes, candidates.filter("block = 0"), k, sql_type)
    )
    hit_stats = aggregate(
        initial_hits, ["query_id"], "double(min(score)) AS floor", "count(*) AS hits"
    )
    thresholds = hit_stats.filter(col("hits") == k).selectExpr(
        "query_id AS id", "floor"
    )
    queries_with_thresholds = queries.join(thresholds, "id", "left").fillna(
        -math.inf, "floor"
    )

    min_norm = when(
        col("floor") > 0, try_divide("floor", "norm") * (1 - TOLERANCE)
    ).otherwise(0)
    pending_queries = queries_with_thresholds.withColumn(
        "last", partitioner.last_block_from(min_norm)
    ).filter("last > 0")
    probes = pending_queries.withColumn(
        "block", expr("explode(sequence(1L, last))")
    ).drop("last")
    hits = initial_hits.union(
        _search_tiles(probes, candidates.filter("block > 0"), k, sql_type)
    )
    ranked = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, sql_type: str
) -> DataFrame:
    typed = df.select(
        named(id_column).cast("long"), named(vector_column).cast(f"array<{sql_type}>")
    )
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    # A null component makes the norm null, and Spark orders NaN above infinity.
    is_valid_norm = col("norm") < (
        math.sqrt(2**63) * (1 - TOLERANCE) if sql_type == "long" else math.inf
    )
    with_norm = typed.toDF("id", "vector").withColumn("norm", norm)
    return checkpoint(
        with_norm.filter(col("id").isNotNull() & is_valid_norm).dropDuplicates(["id"])
    )


class _NormPartitioner:
    """Partitions vectors into blocks of roughly equal size by descending norm, without a sort."""

    def __init__(self, vectors: DataFrame, block_size: int) -> None:
        self._block_size = block_size
        self._longest = vectors.agg(F.max("norm")).first()[0] or 1.0
        counts = dict(vectors.groupBy(self._class_of(col("norm"))).count().collect())
        sizes = np.array(
            [counts.get(bucket, 0) for bucket in range(LENGTH_CLASSES)], np.int64
        )
        self._sizes = _long_array(sizes)
        self._ends = _long_array(np.cumsum(sizes))

    def block_of(self, norm: Column, vector_id: Column) -> Column:
        """Assign a block by norm bucket and id hash, so duplicate vectors are also spread out."""
        bucket = self._class_of(norm)
        position = (
            self._ends[bucket] - 1 - pmod(xxhash64(vector_id), self._sizes[bucket])
        )
        return floor(position / self._block_size)

    def last_block_from(self, min_norm: Column) -> Column:
        """Return the last block that may contain a vector with a norm of at least ``min_norm``."""
        return floor((self._ends[self._class_of(min_norm)] - 1) / self._block_size)

    def _class_of(self, norm: Column) -> Column:
        bucket = floor(log(norm / self._longest) / math.log(CLASS_RATIO))
        # The logarithm of zero is null, which ``least`` skips.
        return greatest(least(bucket, lit(LENGTH_CLASSES - 1)), lit(0)).cast("int")


def _long_array(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _search_tiles(
    probes: DataFrame, candidates: DataFrame, k: int, sql_type: str
) -> DataFrame:
    """Cogroup each candidate block with the query blocks that probe it, and search each pair."""

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        column_names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            score_type = pa.int64() if sql_type == "long" else pa.float64()
            return pa.schema(
                zip(column_names, (pa.int64(), pa.int64(), score_type))
            ).empty_table()
        queries, vectors = _as_vectors(left, right)
        return pa.table(
            list(find_top_k_matches(queries, left["floor"].to_numpy(), vectors, k)),
            column_names,
        )

    ship_library(probes.sparkSession)
    tiles = probes.selectExpr("block", "query_block AS visitor").distinct()
    replicated_candidates = candidates.join(tiles, "block").selectExpr(
        "block AS visited", "visitor", "id AS id", "vector AS vector", "norm AS norm"
    )
    cogrouped = probes.groupBy("block", "query_block").cogroup(
        replicated_candidates.groupBy("visited", "visitor")
    )
    return cogrouped.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {sql_type}"
    )


def _as_vectors(*tables: pa.Table) -> list[Vectors]:
    unpacked = [unpack_lists(table["vector"].combine_chunks()) for table in tables]
    max_dim = max(np.diff(offsets).max(initial=1) for _, offsets in unpacked)
    vector_batches = []
    for table, (components, offsets) in zip(tables, unpacked):
        components = components.to_numpy()
        values = np.zeros((len(table), max_dim), components.dtype)
        values[np.arange(max_dim) < np.diff(offsets)[:, None]] = components
        vector_batches.append(
            Vectors(table["id"].to_numpy(), values, table["norm"].to_numpy())
        )
    return vector_batches
