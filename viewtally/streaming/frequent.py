"""Track the most viewed URLs (heavy hitters) with a fixed number of counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.session import run_concurrently
from viewtally.sources.storage import BatchId
from viewtally.sources.table import TableLayout
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.job import WarehouseJob


class FrequentPagesJob(WarehouseJob):
    """Maintains ``frequent_page``, which lists every URL that may account for at least ``min_share`` of views so far.

    The state is a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). Each
    micro-batch's exact counts are added to the counters. The (``counters`` + 1)-th largest count is then subtracted
    from all of them, leaving at most ``counters`` above zero. A counter never overestimates, and underestimates by at
    most 1 / (``counters`` + 1) of all views, regardless of record order or micro-batch boundaries.
    """

    name = "frequent-pages"

    def __init__(
        self,
        warehouse: Warehouse,
        min_share: float = 0.005,
        counters: int = 2_000,
        checkpoint: str | None = None,
    ):
        super().__init__(warehouse, checkpoint)
        self.counters = counters
        self.listed_share = min_share - 1 / (counters + 1)
        if self.listed_share <= 0:
            raise ValueError(
                f"{counters} counters cannot find every address with a share of {min_share}"
            )
        self.pages = warehouse["frequent_page"]
        self.summary = self.state_table(
            "summary", TableLayout("webpage string, views bigint")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("webpage IS NOT NULL").selectExpr(
            "webpage", "1L AS views"
        )

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        if self.summary.has(batch):
            return
        staged_state, new_view_count = run_concurrently(
            self.spark,
            lambda: self.summary.stage(self._merged_with(batch_df)),
            batch_df.count,
        )
        total_views = self.summary.notes().get("total_views", 0) + new_view_count
        frequent_df = self.summary.scan(staged_state).filter(
            F.col("views") >= self.listed_share * total_views
        )
        self.pages.replace(
            frequent_df.selectExpr(
                "webpage", "views AS approx_views", f"{total_views}L AS total_views"
            )
        )
        self.summary.commit(
            staged_state, self.summary.folders(), batch, {"total_views": total_views}
        )

    def _merged_with(self, batch_df: DataFrame) -> DataFrame:
        merged_df = (
            batch_df.union(self.summary.read())
            .groupBy("webpage")
            .agg(F.sum("views").alias("views"))
        )
        top_df = merged_df.orderBy(F.desc("views")).limit(self.counters + 1)
        decrement_sql = f"if(count(*) OVER () > {self.counters}, min(views) OVER (), 0)"
        return top_df.selectExpr("webpage", f"views - {decrement_sql} AS views").filter(
            "views > 0"
        )
