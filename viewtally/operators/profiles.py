"""Archive profiling: daily statistics, postcode spelling variants and postcode skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.text import normalize_postcode
from viewtally.functions.times import utc_day
from viewtally.operators.counts import count_views
from viewtally.operators.ordered import in_blocks, with_running_aggregates
from viewtally.operators.scaling import join_lookup, materialise


def compute_daily_statistics(views: DataFrame) -> DataFrame:
    """Return each event day's row count, first and last event time, distinct postcode count and text bytes."""
    return views.groupBy(utc_day("event_time").alias("event_day")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(event_time) AS first_event"),
        F.expr("max(event_time) AS last_event"),
        F.expr("count(DISTINCT postcode) AS postcode_count"),
        F.expr("sum(octet_length(postcode) + octet_length(webpage)) AS text_bytes"),
    )


def find_spelling_variants(views: DataFrame) -> DataFrame:
    """Return postcodes that differ from another only in whitespace or case, each with the most common spelling."""
    spellings = materialise(
        views.groupBy("postcode")
        .agg(F.count("*").alias("view_count"))
        .withColumn("plain_form", normalize_postcode("postcode"))
    )
    most_common = (
        spellings.groupBy("plain_form")
        .agg(
            F.expr("min(struct(-view_count, postcode)).postcode AS usual_spelling"),
            F.count("*").alias("variants"),
        )
        .filter("variants > 1 AND plain_form != ''")
    )
    variants = join_lookup(spellings, most_common, ["plain_form"])
    return variants.select("postcode", "plain_form", "view_count", "usual_spelling")


def profile_skew(views: DataFrame) -> DataFrame:
    """Rank postcodes by view count, with their share, cumulative share and peak views per minute."""
    postcode_counts = materialise(
        count_views(views)
        .groupBy("postcode")
        .agg(
            F.sum("view_count").alias("view_count"),
            F.max("view_count").alias("peak_minute_views"),
        )
        .selectExpr("*", "-view_count AS lightness")
    )
    order_by = ["lightness", "postcode"]
    agg_specs = {"load_rank": ("sum", "1"), "running_views": ("sum", "view_count")}
    ranked = with_running_aggregates(
        in_blocks(postcode_counts, order_by), order_by, agg_specs, include_own=True
    )
    return ranked.withColumn(
        "all_views", postcode_counts.agg(F.sum("view_count")).scalar()
    ).selectExpr(
        "postcode",
        "view_count",
        "load_rank",
        "view_count / all_views AS view_share",
        "running_views / all_views AS running_share",
        "peak_minute_views",
    )
