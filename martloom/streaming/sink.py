"""A ``foreachBatch`` sink that applies each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martloom.sources.scratch import materialize_to_parquet, releasing_scratch
from martloom.sources.store import RESTORED_AS_KEY, Store, Version, empty_table
from martloom.streaming.feeds import validate_batch_schema


class StreamOutOfSync(RuntimeError):
    """Raised when a stream's checkpoint is ahead of the data in the store's tables."""


def write_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[Version, DataFrame], None],
    trigger_interval: str | None = None,
    start_over: Callable[[Version], None] = lambda version: None,
    take_in: Callable[
        [Version, DataFrame], DataFrame
    ] = lambda version, batch_df: materialize_to_parquet(batch_df),
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch and publish its table changes as a new version.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query runs in the background. Without one,
    the call blocks until all available data is processed. Progress is checkpointed in the store under
    ``stream_name``, so the next call resumes from there. The batch ID is committed together with the
    batch's changes, so a batch that Spark replays after a failure is detected and skipped.

    After a restore, or in a new sandbox, the stream reprocesses all of its input. If ``process_batch``
    would then double-count rows, ``start_over`` must reset its output. A restore stops a running stream.

    The source is read only once: ``take_in`` writes each batch to Parquet (in scratch by default) and returns
    the written rows. Unlike a cached partition, Parquet stays compressed, is splittable and supports column pruning.
    """
    progress_key = f"stream {stream_name}"
    generation = store.current().notes.get(RESTORED_AS_KEY, 0)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = store.current()
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_commit = version.notes.get(progress_key, {"query": None})
        last_batch_id = (
            last_commit["batch"]
            if query_id and last_commit["query"] == query_id
            else -1
        )
        if (
            version.notes.get(RESTORED_AS_KEY, 0) != generation
            or batch_id > last_batch_id + 1
        ):
            raise StreamOutOfSync(
                f"The stream {stream_name!r} is ahead of the tables in {store.root}"
            )
        if batch_id <= last_batch_id:
            return
        if batch_id == 0:
            start_over(version)
        with releasing_scratch(store.spark):
            process_batch(version, validate_batch_schema(take_in(version, batch_df)))
        version.publish(**{progress_key: {"query": query_id, "batch": batch_id}})

    checkpoint_location = store.locate(f"streams/{stream_name}/{generation}")
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_location
    )
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if progress_key not in store.current().notes:
        # No data has arrived yet. Commit an empty batch so readers find empty tables instead of missing ones.
        commit_batch(empty_table(store.spark, stream_df.schema), 0)
    return query
