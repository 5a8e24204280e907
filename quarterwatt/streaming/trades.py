"""Ingest the trade feeds exactly once and aggregate prices and P&L per quarter-hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.operators import market
from quarterwatt.sources import trade_feed
from quarterwatt.sources.tables import SCHEMAS
from quarterwatt.storage.merging import (
    BY_EXECUTION_DATE,
    BY_EXECUTION_HOUR,
    MergedTable,
    PartitionedTable,
)
from quarterwatt.streaming.base import StreamingJob

# Broadcast the keys of batches up to this size, so the ledger is scanned but never shuffled.
BROADCAST_LIMIT_TRADES = 100_000
# Compact a closed partition if it has more than this many files.
COMPACT_ABOVE_FILES = 8

_LEDGER_SCHEMA = f"feed string, {SCHEMAS['public_trades']}, batch_id bigint"


class TradeLedger(StreamingJob):
    """Ingest each public trade exactly once, including late and replayed trades.

    A replay is identical to the original, including its execution time. The ledger is partitioned
    by execution time, so each batch is deduplicated against only the affected partitions and then
    appended. When the feed advances to a new partition, small files in the recently closed
    partitions are compacted.
    """

    streamed_tables = ("public_trades",)

    def decode(self, public_trades: DataFrame) -> DataFrame:
        return trade_feed.with_feed(public_trades, trade_feed.PUBLIC_FEED)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.land(batch, batch_id)

    def result(self) -> DataFrame:
        return self._ledger.read().drop("feed", "batch_id")

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's trades that did not appear in any earlier batch.

        A retried batch appends only the trades that the interrupted attempt did not write.
        """
        ledger = self._ledger
        key_columns = ["trade_id", "feed"]
        ledger.finish()
        affected_partitions = ledger.partitions_for(batch)
        existing_partitions = ledger.partitions()
        existing_trades = ledger.read(affected_partitions)
        if batch.count() <= BROADCAST_LIMIT_TRADES:
            existing_trades = existing_trades.join(
                F.broadcast(batch.select(*key_columns)), key_columns, "left_semi"
            )
        trades = trade_feed.without_nan(batch).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        ledger.append(
            trades.dropDuplicates(key_columns).join(
                existing_trades, key_columns, "left_anti"
            )
        )

        if (
            existing_partitions
            and max(affected_partitions, default="") > existing_partitions[-1]
        ):
            closed_partitions = (
                name
                for name in existing_partitions[-3:]
                if name not in affected_partitions
            )
            partitions_to_compact = [
                name
                for name in closed_partitions
                if ledger.file_count(name) > COMPACT_ABOVE_FILES
            ]
            if partitions_to_compact:
                ledger.replace(ledger.read(partitions_to_compact))
        return ledger.read(affected_partitions).filter(F.col("batch_id") == batch_id)

    @property
    def _ledger(self) -> PartitionedTable:
        partitioning = BY_EXECUTION_DATE if self.daily else BY_EXECUTION_HOUR
        return PartitionedTable(
            self.spark, self.path("trades"), _LEDGER_SCHEMA, partitioning
        )


class MarketPrices(TradeLedger):
    """Maintain the market's volume-weighted average price (VWAP) per delivery quarter-hour."""

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_trades = trade_feed.filter_valid_rows(self.land(batch, batch_id))
        self._prices.merge(market.compute_product_contributions(new_trades), batch_id)

    def result(self) -> DataFrame:
        return market.compute_vwap(self._prices.read(), "last_execution")

    @property
    def _prices(self) -> MergedTable:
        return self.table("prices", market.TOTALS_SCHEMA, market.add_up_totals)


class TradingMonitor(TradeLedger):
    """Maintain the firm's P&L, net position and VWAP spread to the market from both trade feeds."""

    streamed_tables = ("private_trades", "public_trades")

    def decode(self, private_trades: DataFrame, public_trades: DataFrame) -> DataFrame:
        return trade_feed.union_feeds(private_trades, public_trades)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_trades = trade_feed.filter_valid_rows(self.land(batch, batch_id))
        self._desk.merge(market.compute_desk_contributions(new_trades), batch_id)

    def result(self) -> DataFrame:
        return self._desk.read().select(
            "delivery_start",
            "pnl_eur",
            "net_sold_mw",
            "own_vwap_eur_mwh",
            "market_vwap_eur_mwh",
            "spread_eur_mwh",
        )

    @property
    def _desk(self) -> MergedTable:
        return self.table("desk", market.DESK_SCHEMA, market.own_against_market)
