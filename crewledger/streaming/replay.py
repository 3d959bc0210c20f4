"""Replay a recorded feed through a landing folder to backfill or test a stream."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from crewledger.functions.times import timestamp_ntz_literal
from crewledger.sources.scratch import create_scratch_folder
from crewledger.sources.versioned import Batch
from crewledger.streaming.flow import Flow

NUM_REPLAY_BATCHES = 3
MIN_ROWS_PER_FILE = 25_000


@dataclass(frozen=True)
class Landing:
    """A recorded feed and the landing folder its rows are copied to unchanged."""

    feed: DataFrame
    folder: str
    rows_per_file: int

    @classmethod
    def of(cls, feed: DataFrame) -> "Landing":
        """Create an empty landing folder for a feed.

        A batch tends to come from only a few source files, so it is split into about one file per
        core for parallelism.
        """
        spark = feed.sparkSession
        rows_per_core = ceil(
            feed.count() / NUM_REPLAY_BATCHES / spark.sparkContext.defaultParallelism
        )
        return cls(
            feed, create_scratch_folder(spark), max(rows_per_core, MIN_ROWS_PER_FILE)
        )

    def land(self, batch_filter: Column) -> None:
        """Append the rows matching the filter to the landing folder."""
        writer = self.feed.filter(batch_filter).write.option(
            "maxRecordsPerFile", self.rows_per_file
        )
        writer.mode("append").parquet(self.folder)

    def stream(self) -> DataFrame:
        """Read the landing folder as a stream."""
        return self.feed.sparkSession.readStream.schema(self.feed.schema).parquet(
            self.folder
        )


def build_batch_filters(
    *feeds: DataFrame, count: int = NUM_REPLAY_BATCHES
) -> list[Column]:
    """Return filters that split feeds by ``landed_at`` into consecutive batches of similar size."""
    landed_at = col("landed_at")
    landing_times = reduce(DataFrame.union, (feed.select(landed_at) for feed in feeds))
    quantiles = [i / count for i in range(count)]
    start_times = landing_times.agg(
        percentile_approx(landed_at, quantiles, 100).cast("array<string>")
    ).first()[0]
    start_filters = [
        landed_at >= timestamp_ntz_literal(start)
        for start in dict.fromkeys(start_times or [])
    ]
    bounds = [lit(True), *start_filters[1:], lit(False)]
    return [
        from_start & ~from_next_start
        for from_start, from_next_start in pairwise(bounds)
    ]


def replay_batches(
    flow: Flow, batch_filters: Iterable[Column], *landings: Landing
) -> None:
    """Run a flow to completion, processing each filter's rows as one micro-batch.

    The next batch's files land while the current batch is being written. The stream lists new
    files only between micro-batches, so it never reads a partially landed batch.
    """
    pending_filters = iter(batch_filters)

    def land_next_batch() -> None:
        batch_filter = next(pending_filters, None)
        if batch_filter is not None:
            for landing in landings:
                landing.land(batch_filter)

    def write_batch_and_land_next(batch_df: DataFrame, batch: Batch) -> None:
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(land_next_batch)
            flow.write_batch(batch_df, batch)
        future.result()

    land_next_batch()
    query = replace(flow, write_batch=write_batch_and_land_next).start(
        processingTime="0 seconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def replay(job: Callable[..., Flow], *feeds: DataFrame) -> None:
    """Replay entire feeds in arrival order through the flow ``job`` builds from their streams."""
    landings = [Landing.of(feed) for feed in feeds]
    replay_batches(
        job(*(landing.stream() for landing in landings)),
        build_batch_filters(*feeds),
        *landings,
    )
