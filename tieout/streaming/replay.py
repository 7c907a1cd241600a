"""Backfill by replaying stored history through a streaming job as a series of batches.

The job is started for each batch and stops once it has caught up, as it would under a scheduler, so every
batch after the first resumes from the job's checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tieout.feeds import Feeds
from tieout.functions.clock import timestamp_lit
from tieout.plans.frames import union_all
from tieout.plans.parallel import parallel_map
from tieout.sources.external import stream_source
from tieout.sources.folders import glob, make_folder, move, make_temp_folder

DEFAULT_NUM_BATCHES = 3


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    in_order_of: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``df`` in ``deliveries`` batches through the streaming job started by ``start_query``.

    Batches are consecutive ranges of the timestamp column ``in_order_of``. Without it, rows are assigned by hash.
    """
    _replay_tables([df], start_query, in_order_of, deliveries)


def replay_feeds(
    raw_feeds: Feeds,
    start_query: Callable[[Feeds], StreamingQuery],
    in_order_of: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay both feeds through a job that takes one stream per feed. See ``replay``."""
    _replay_tables(
        raw_feeds,
        lambda *streams: start_query(Feeds(*streams)),
        in_order_of,
        deliveries,
    )


def _assign_batch_number(
    df: DataFrame, in_order_of: str | None, deliveries: int
) -> Column:
    if in_order_of is None:
        return pmod(xxhash64(*df.columns), lit(deliveries))
    min_ts, max_ts = df.agg(F.min(in_order_of), F.max(in_order_of)).first()
    bounds = (
        []
        if min_ts is None
        else [min_ts + (max_ts - min_ts) * i / deliveries for i in range(1, deliveries)]
    )
    return sum(
        (
            when(col(in_order_of) > timestamp_lit(bound), 1).otherwise(0)
            for bound in bounds
        ),
        lit(0),
    )


def _replay_tables(
    dfs: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    in_order_of: str | None,
    deliveries: int,
) -> None:
    spark = dfs[0].sparkSession
    batch_col = _assign_batch_number(union_all(dfs), in_order_of, deliveries)
    inputs = {make_temp_folder(spark, "deliveries"): df for df in dfs}

    def prepare_stream(folder: str) -> DataFrame:
        inputs[folder].withColumn("delivery", batch_col).write.parquet(
            f"{folder}/waiting", partitionBy="delivery"
        )
        source_folder = make_folder(spark, f"{folder}/inbox")
        return stream_source(
            spark, source_folder, inputs[folder].schema, recursiveFileLookup="true"
        )

    streams = parallel_map(spark, inputs, prepare_stream)
    for batch_number in range(deliveries):
        for folder in inputs:
            for partition_folder in glob(
                spark, f"{folder}/waiting/delivery={batch_number}"
            ):
                move(spark, partition_folder, f"{folder}/inbox/{batch_number}")
        start_query(*streams).awaitTermination()
