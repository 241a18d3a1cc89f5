"""Ranking, grouping and join operators that stay parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from driftgate.functions.keys import key_hash
from driftgate.functions.text import quote_name
from driftgate.operators.frames import aggregate
from driftgate.session import checkpoint, get_shuffle_partitions

MAX_WINDOW_ROWS = 50_000
TASK_ROWS = 250_000

_NUM_BINS = 4096


def lookup(
    rows: DataFrame, values: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``values``, which has at most one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, which is not the case when ``values`` was just grouped by the same keys.
    Null-safe equality partitions on different expressions, so this join can always be split.
    """
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quote_name(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(
        values.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def salted_lookup(
    rows: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup``, but salt each join key with a hash of ``spread_by`` to spread it over tasks.

    A lookup row is replicated only for the salts that occur with its key, so a rare key costs one
    row and a hot key at most two per task. This does not depend on AQE. ``rows`` is read twice.

    Neither side is ever broadcast. Spark estimates an exploded table at the size of its source, and
    would otherwise collect all of it on the driver.
    """
    num_salts = 2 * get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*spread_by), lit(num_salts)))
    replicated_df = lookup(
        salted_df.select(*keys, "_salt").distinct().hint("merge"), values, keys
    )
    return lookup(salted_df.hint("merge"), replicated_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def split_by_group_key(
    rows: DataFrame, group_by: Sequence[str], rows_per_task: int = TASK_ROWS
) -> list[DataFrame]:
    """Split ``rows`` into DataFrames with disjoint groups, for aggregating by a nearly unique key.

    Such an aggregation holds state for almost every row in a task. The first DataFrame therefore
    has whole groups in partitions of about ``rows_per_task`` rows, regardless of input size. A
    fixed-size histogram of key hashes determines the partition count and identifies skewed bins
    that would overload a task. Their rows form a second DataFrame, which is not repartitioned, so
    that Spark partially aggregates them before any shuffle.
    """
    key_bin = pmod(key_hash(group_by), lit(_NUM_BINS))
    bin_sizes = dict(rows.groupBy(key_bin).count().collect())
    total_rows = sum(bin_sizes.values())
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(total_rows / rows_per_task),
    )
    skewed_bins = [
        bin_id
        for bin_id, size in bin_sizes.items()
        if size > total_rows / _NUM_BINS + rows_per_task
    ]
    if not skewed_bins:
        return [rows.repartition(num_partitions, *group_by)]
    is_skewed = key_bin.isin(skewed_bins)
    return [
        rows.filter(~is_skewed).repartition(num_partitions, *group_by),
        rows.filter(is_skewed),
    ]


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group and number them in ``position``.

    Spark applies the limit in each task before the shuffle, so large groups are not fully shuffled.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {int(n)}")


def add_row_numbers(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "position",
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group as the column ``name``.

    A window sorts each group in a single task, so it is used only when no group exceeds
    ``max_window_rows``. Otherwise the rows are range-partitioned, letting a group span partitions.
    """
    if rows.groupBy(*group_by).count().filter(col("count") > max_window_rows).isEmpty():
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return rows.withColumn(name, row_number().over(window))
    return _add_row_numbers_by_range(rows, group_by, order_by, name)


def _add_row_numbers_by_range(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    # The input partition ID breaks ties, so even duplicate rows spread over several ranges. The
    # checkpoint keeps the sampled range boundaries stable for the two passes that follow.
    sorted_df = checkpoint(
        rows.withColumn("_split", spark_partition_id())
        .repartitionByRange(*group_by, *order_by, "_split")
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    range_stats_df = aggregate(
        sorted_df, [*group_by, "_range"], "count(*) AS _rows", "max(_serial) AS _last"
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*group_by).orderBy("_range")
    )
    offsets_df = range_stats_df.select(
        *group_by, "_range", (cumulative_rows - col("_last")).alias("_shift")
    )
    joined_df = lookup(sorted_df, offsets_df, [*group_by, "_range"])
    return joined_df.selectExpr(
        *map(quote_name, rows.columns), f"int(_serial + _shift) AS {name}"
    )
