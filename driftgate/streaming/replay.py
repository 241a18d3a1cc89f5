"""Replay static tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from driftgate.session import run_concurrently, new_work_folder
from driftgate.sources.files import FileSystem
from driftgate.streaming.job import StreamJob, read_parquet_stream


def replay(
    build_job: Callable[..., StreamJob],
    tables: Sequence[tuple[DataFrame, str]],
    num_deliveries: int = 3,
) -> DataFrame:
    """Feed tables to a job as file streams with out-of-order rows, and return its output table.

    The job is stopped after the first delivery and rebuilt for the rest, which forces it to resume
    from its persisted state.

    Args:
        build_job: Builds the job from one stream per table and an output directory.
        tables: Pairs of an input table and the schema that the job declares for it.
        num_deliveries: Number of chunks to split each table into.
    """
    spark = tables[0][0].sparkSession
    work_dir = new_work_folder(spark, "replay")
    fs = FileSystem(spark, work_dir)

    def stage_table(index: int) -> DataFrame:
        """Stage a table's deliveries and return a stream that reads about one per micro-batch."""
        df, schema = tables[index]
        staging_dir = f"{work_dir}/pending/{index}"
        input_dir = f"{work_dir}/inbox/{index}"
        delivery_expr = f"pmod(xxhash64(monotonically_increasing_id()), {num_deliveries}) AS delivery"
        staged_df = df.to(StructType.fromDDL(schema)).selectExpr("*", delivery_expr)
        staged_df.write.partitionBy("delivery").parquet(staging_dir)
        fs.make_folder(input_dir)
        return read_parquet_stream(
            spark, input_dir, schema, len(fs.names(f"{staging_dir}/delivery=0"))
        )

    streams = run_concurrently(spark, stage_table, range(len(tables)))
    for delivery_ids in ([0], range(1, num_deliveries)):
        for index, delivery_id in product(range(len(tables)), delivery_ids):
            delivery_dir = f"{work_dir}/pending/{index}/delivery={delivery_id}"
            if fs.exists(delivery_dir):
                fs.move(delivery_dir, f"{work_dir}/inbox/{index}/{delivery_id}")
        job = build_job(*streams, f"{work_dir}/result")
        job.catch_up()
    fs.remove_own(f"{work_dir}/inbox")
    return job.table.read()
