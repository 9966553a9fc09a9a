"""Replay historical data through a streaming job, to backtest the job or rebuild its output table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motelake.session import create_scratch_dir

StartJob = Callable[[str, str], StreamingQuery]

# Gzip files are not splittable and are each read by a single task, so cap their size.
LOG_FILE_LINES = 100_000


def split_into_batches(df: DataFrame, order_col: Column, count: int) -> list[DataFrame]:
    """Split all of ``df`` into up to ``count`` batches of similar size, ordered by the numeric ``order_col``."""
    quantiles = [i / count for i in range(1, count)]
    boundaries = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches = []
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries or [])), None]
    ):
        batch = df if lower_bound is None else df.filter(order_col > lower_bound)
        batches.append(
            batch if upper_bound is None else batch.filter(order_col <= upper_bound)
        )
    return batches


def replay(
    df: DataFrame,
    order_col: Column,
    start_job: StartJob,
    count: int = 2,
    as_log: bool = False,
) -> None:
    """Write ``df`` to a scratch directory one batch at a time, running the job after each batch.

    ``start_job(input_dir, checkpoint_dir)`` must start a query that stops once it has processed the available data,
    so every batch after the first is handled by a job resumed from its checkpoint. Batches are written as Parquet,
    or with ``as_log`` as gzipped text files of the ``line`` column.
    """
    root = create_scratch_dir(df.sparkSession, "replay")
    for batch in split_into_batches(df, order_col, count):
        if as_log:
            writer = (
                batch.select("line")
                .write.mode("append")
                .option("maxRecordsPerFile", LOG_FILE_LINES)
            )
            writer.text(f"{root}/inbox", compression="gzip")
        else:
            batch.write.parquet(f"{root}/inbox", mode="append")
        await_all(start_job(f"{root}/inbox", f"{root}/checkpoint"))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
