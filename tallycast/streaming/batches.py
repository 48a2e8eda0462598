"""Apply a stream's micro-batches to a table store with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallycast.runtime import configured
from tallycast.sources.store import TableStore, Update

ApplyBatch = Callable[[Update, DataFrame], None]

# Duplicates can arrive arbitrarily late, so every key stays in state. RocksDB keeps it off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Streaming `dropDuplicates` shuffles every row before dropping any, so a hot key would overload
    one task. To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_within_batches(batches):
        for batch in batches:
            keys_pdf = batch.select(list(keys)).to_pandas(types_mapper=pd.ArrowDtype)
            yield batch.filter(~keys_pdf.duplicated().to_numpy())

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def start(
    stream: DataFrame,
    store: TableStore,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes to `store`.

    `interval` sets a processing-time trigger, such as '5 minutes'. Without it, the query processes
    all available data and stops. Each batch's ID is committed with its changes to detect replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("last_batch", -1):
            # This batch is already committed, but must be consumed for the stream state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        # Stateful streams disable adaptive query execution. The batch's own plan is already fixed,
        # so re-enable it to keep the following writes from producing a file per task and month.
        aqe_context = configured(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_context, store.update() as update:
            apply_batch(update, batch_df)
            update.notes["last_batch"] = batch_id

    writer = (
        stream.writeStream.option("checkpointLocation", f"{store.root}/_stream")
        .foreachBatch(process_batch)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    settings = {
        key: store.spark.conf.get(key, default)
        for key, default in STATE_SETTINGS.items()
    }
    with configured(stream.sparkSession, settings):
        return writer.start()


def run_to_completion(
    stream: DataFrame,
    store: TableStore,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> TableStore:
    """Start the query, await termination and return the store.

    If no batch has ever been committed, the store is initialized with empty tables.
    """
    start(stream, store, apply_batch, interval).awaitTermination()
    if "last_batch" not in store.notes:
        with store.update() as update:
            apply_batch(update, store.spark.createDataFrame([], stream.schema))
    return store


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
