"""Replicate the current state of all CRM objects from the stream of exported records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyard.sinks.keyed import UpsertTable
from tallyard.sinks.table import Table
from tallyard.sources import crm
from tallyard.streaming.runner import RunningStream, start


def start_crm_replication(
    records: DataFrame, folder: str, *, every: str | None = None
) -> RunningStream:
    """Upsert each micro-batch into a table holding the latest version of every record.

    Deleted records are kept as tombstones and filtered on read, so a late-arriving older version
    can't restore them. Records without a string id or a boolean delete flag are quarantined.
    """
    spark = records.sparkSession
    replica = UpsertTable(Table(spark, f"{folder}/records"), crm.newest)
    quarantine = Table(spark, f"{folder}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = crm.parse_record_versions(batch_df).persist()
        try:
            quarantine.put(str(batch_id), parsed_df.dropna(subset="reject_reason"))
            replica.merge(
                parsed_df.filter("reject_reason IS NULL").drop("reject_reason"),
                str(batch_id),
            )
        finally:
            parsed_df.unpersist()
        quarantine.bundle(but=str(batch_id))

    def read_active_records() -> DataFrame:
        return replica.read().filter("NOT is_deleted").drop("is_deleted")

    projected_df = records.select("object_name", "record_seq", "payload")
    return RunningStream(
        start(projected_df, write_batch, folder, every), read_active_records
    )
