"""Alerts for postcodes that stop sending views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.times import HOUR_MS, slot
from viewtally.operators.scaling import cached
from viewtally.sources.storage import BatchId
from viewtally.sources.table import TableLayout
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.job import WarehouseJob


class InactivityAlertJob(WarehouseJob):
    """Writes to ``silence_alert`` once a postcode has been inactive for more than ``threshold_ms``.

    An alert's ``resumed_at`` is null until the next view arrives. The current time is taken from the latest
    arrival of any record, so a replay raises the same alerts as the live stream.
    """

    name = "silence"

    def __init__(
        self,
        warehouse: Warehouse,
        threshold_ms: int = 2 * HOUR_MS,
        checkpoint: str | None = None,
    ):
        super().__init__(warehouse, checkpoint)
        self.quiet_us = threshold_ms * 1000
        self.alerts = self.upserted("silence_alert")
        self.last_seen = self.state_table(
            "last_seen", TableLayout("postcode string, last_us bigint, alerted boolean")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr("postcode", "unix_micros(arrival_time) AS arrival_us")

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.last_seen.has(batch_id):
            return
        now_us = batch_df.agg(
            F.greatest(F.max("arrival_us"), F.lit(self.last_seen.notes().get("now_us")))
        ).first()[0]
        if now_us is None:
            return
        with cached(self._spans(batch_df)) as spans:
            flagged_spans = spans.selectExpr(
                "*",
                f"coalesce(resumed_us, {now_us}L) - last_us > {self.quiet_us} AS is_silent",
            )
            latest_arrivals = flagged_spans.filter("resumed_us IS NULL").selectExpr(
                "postcode", "last_us", "is_silent AS alerted"
            )
            staged_state = self.last_seen.stage(latest_arrivals)
            self.alerts.stream_upsert(_build_alerts(flagged_spans), batch_id)
        self.last_seen.commit(
            staged_state, self.last_seen.folders(), batch_id, {"now_us": now_us}
        )

    def _spans(self, arrivals: DataFrame) -> DataFrame:
        """Return each postcode's stored last arrival and new activity spans, each with the start of the next span.

        Slots are as long as the inactivity threshold, so no gap within a slot can exceed it and only each slot's
        first and last arrivals are needed.
        """
        slot_bounds = (
            arrivals.filter("postcode IS NOT NULL")
            .groupBy("postcode", slot("arrival_us", self.quiet_us).alias("slot"))
            .agg(
                F.min("arrival_us").alias("first_us"),
                F.max("arrival_us").alias("last_us"),
            )
        )
        postcode_window = Window.partitionBy("postcode")
        return slot_bounds.unionByName(
            self.last_seen.read(), allowMissingColumns=True
        ).select(
            "*",
            F.lead(F.coalesce("first_us", "last_us"))
            .over(postcode_window.orderBy("last_us", "first_us"))
            .alias("resumed_us"),
            F.max(F.when(F.isnull("first_us"), F.col("last_us")))
            .over(postcode_window)
            .alias("known_us"),
        )


def _build_alerts(spans: DataFrame) -> DataFrame:
    """Build alerts for gaps that just ended or crossed the threshold. Arrivals older than the stored state raise none."""
    return (
        spans.filter("is_silent AND (resumed_us IS NOT NULL OR alerted IS NOT TRUE)")
        .filter("known_us IS NULL OR last_us >= known_us")
        .selectExpr(
            "postcode",
            "timestamp_micros(last_us) AS last_seen",
            "timestamp_micros(resumed_us) AS resumed_at",
        )
    )
