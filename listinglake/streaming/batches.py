"""Run streaming queries with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listinglake.runtime import configured, scratch_scope
from listinglake.sources.versioned_table import VersionedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream: DataFrame,
    table: VersionedTable,
    apply_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch(batch, version)`` for each micro-batch, with versions starting at 1.

    ``apply_batch`` must commit that version of ``table`` as its last step, and any earlier writes
    must use paths derived from the version. This makes replays after a restart idempotent: a
    committed batch is skipped, and an uncommitted batch overwrites its own partial output.

    The query runs every ``trigger_interval``, such as '5 minutes'. By default it processes all
    available data and stops. In both cases it resumes from the checkpoint in ``folder``. State is
    stored off-heap in RocksDB unless the session configures another state store provider.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        expected_version = table.next_version()
        if version == expected_version:
            with scratch_scope():
                apply_batch(batch, version)
        elif version == expected_version - 1:
            # Spark commits its state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The progress saved in {folder} does not belong to its tables"
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    spark = stream.sparkSession
    with configured(
        spark,
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    ):
        return (
            stream.writeStream.foreachBatch(apply_once)
            .outputMode("update")
            .option("checkpointLocation", f"{folder}/_progress")
            .trigger(**trigger)
            .start()
        )
