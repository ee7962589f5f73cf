"""Streaming routers: app log split and archive, change capture to ODS topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import cdc, logs
from shoplake.sinks.tables import write_batch, write_text_by_day, write_topics


def start_log_split(messages: DataFrame, topics: str, archive: str, rejects: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Per micro-batch: launch and common rows to their topics, raw text to
    the daily archive, unparsable messages to quarantine; each written under
    the batch id, so a replay rewrites the same files."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        routed = logs.split_logs(batch).persist()
        write_topics(routed.filter(F.col("route") != "reject")
                     .select("partition", "offset", "value", F.col("route").alias("target")),
                     topics, batch_id=batch_id)
        write_text_by_day(routed, archive, "archive_day", batch_id=batch_id)
        write_batch(routed.filter(F.col("route") == "reject"), rejects, batch_id)
        routed.unpersist()

    writer = messages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 seconds")
    return writer.start()


def start_cdc_router(messages: DataFrame, topics: str, rejects: str, checkpoint: str,
                     statement_level: bool = False, available_now: bool = True) -> StreamingQuery:
    """Route change messages to ``ODS_<TABLE>`` topics per micro-batch, keeping
    source positions (and array positions) so one key's changes stay in
    order; rejects go to quarantine.  Written under the batch id."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if statement_level:
            routed = cdc.route_statement_changes(batch).select(
                "partition", "offset", "pos", "target", "change_type", F.col("row").alias("value"))
            bad = cdc.change_rejects(batch.limit(0), batch)
        else:
            routed = cdc.route_row_changes(batch).select(
                "partition", "offset", "target", "change_type", F.col("row").alias("value"))
            bad = cdc.change_rejects(batch, batch.limit(0))
        write_topics(routed, topics, batch_id=batch_id)
        write_batch(bad, rejects, batch_id)
        batch.unpersist()

    writer = messages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 seconds")
    return writer.start()
