"""Join streaming referral payments to their items, regardless of arrival order.

A matching row can arrive arbitrarily late, so no state can be evicted. A stream-stream join would
keep all rows in executor state, with those of a hot item id in a single partition. Instead, incoming
rows are buffered as narrow Parquet rows, partitioned by join side and id block. Each micro-batch
uses a batch join, which can split a hot key, and reads only the blocks containing its own ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.money import narrow
from tallyard.operators.joins import union_by_name
from tallyard.sinks.table import Table
from tallyard.streaming.runner import RunningStream, start

ITEM_ID_COLUMN = "commission_item_id"

# A block is a range of about a million ids. Block numbers are taken modulo BLOCKS to cap the number
# of directories that sparse ids can create.
BLOCK_BITS = 20
BLOCKS = 4096


def start_referral_matching(
    payments: DataFrame, items: DataFrame, folder: str, *, every: str | None = None
) -> RunningStream:
    """Append each payment-item pair to the matches table once both sides have arrived."""
    spark = payments.sparkSession
    arrivals = Table(spark, f"{folder}/arrivals")
    matches = Table(spark, f"{folder}/matches")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        arrivals.put_by("part", batch_df.withColumn("part", _part_name(batch_name)))
        parts = [tuple(name.split("_")) for name in arrivals.current().parts]
        new_parts = [part for part in parts if part[2] == batch_name]

        def read_side(
            side: str, candidates: list[tuple], other_parts: list[tuple]
        ) -> DataFrame:
            blocks = {block for part_side, block, _ in other_parts if part_side != side}
            return arrivals.read(
                "_".join(p) for p in candidates if p[0] == side and p[1] in blocks
            )

        old_parts = [part for part in parts if part[2] != batch_name]
        joined_dfs = [
            _join_payments_to_items(
                read_side("payment", new_parts, parts),
                read_side("item", parts, new_parts),
            ),
            _join_payments_to_items(
                read_side("payment", old_parts, new_parts),
                read_side("item", new_parts, old_parts),
            ),
        ]
        matches.put(batch_name, union_by_name(joined_dfs))
        matches.bundle(but=batch_name)
        arrivals.bundle(
            but=batch_name,
            prefixes=[f"{side}_{block}_" for side, block, _ in new_parts],
        )

    combined_df = union_by_name([_project_payments(payments), _project_items(items)])
    return RunningStream(start(combined_df, write_batch, folder, every), matches.read)


def _part_name(batch_name: str) -> Column:
    """Build the partition name for an incoming row: ``<side>_<block>_<batch>``."""
    side = F.when(F.col("item").isNull(), "payment").otherwise("item")
    return F.concat_ws(
        "_",
        side,
        F.pmod(F.shiftright(ITEM_ID_COLUMN, BLOCK_BITS), BLOCKS),
        F.lit(batch_name),
    )


def _project_payments(payments: DataFrame) -> DataFrame:
    payment = F.struct(
        F.col("referral_payment_referral_id").alias("referral_id"),
        "run_key",
        "pay_to_agency_key",
        narrow(F.col("referral_payment_amount")).alias("amount"),
    )
    item_id = F.col("referral_payment_commission_item_id").alias(ITEM_ID_COLUMN)
    return payments.select(item_id, payment.alias("payment")).dropna(
        subset=ITEM_ID_COLUMN
    )


def _project_items(items: DataFrame) -> DataFrame:
    item = F.struct(
        "run_key", "rep_key", F.col("commission_item_gross_commission").alias("gross")
    )
    return items.select(ITEM_ID_COLUMN, item.alias("item"))


def _join_payments_to_items(payments: DataFrame, items: DataFrame) -> DataFrame:
    payment_side = payments.select(ITEM_ID_COLUMN, "payment")
    item_side = items.select(ITEM_ID_COLUMN, "item")
    return payment_side.join(item_side, ITEM_ID_COLUMN).select(
        "payment.referral_id",
        ITEM_ID_COLUMN,
        F.col("payment.run_key").alias("payment_run_key"),
        F.col("item.run_key").alias("item_run_key"),
        "payment.pay_to_agency_key",
        F.col("item.rep_key").alias("commission_rep_key"),
        F.col("payment.amount").alias("payment_amount"),
        narrow(F.col("item.gross")).alias("gross_commission"),
    )
