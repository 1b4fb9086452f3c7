"""Simulate the counting job's watermarks and late-data handling from stored records, without running a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import HOUR_MS, SECOND_MS, floor_to_multiple
from viewtally.operators.event_time import (
    BATCH_MS,
    DEFAULT_POLICY,
    LatenessPolicy,
    compute_batch_progress,
    arrival_batch_start,
    get_countable_views,
    is_usable,
    compute_partition_progress,
    get_partition_max_event_times,
    min_active_progress,
    compute_min_partition_progress,
    with_first_batch_reaching,
    with_record_progress,
)
from viewtally.operators.scaling import join_lookup, materialise, size_in_bytes
from viewtally.schemas import OFFSET_KEY
from viewtally.sources.literals import create_literal_df


def _with_batch_progress(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the views joined with the progress before and after their batch, and the progress table itself."""
    batch_progress = materialise(
        compute_batch_progress(views).select("batch_ms", "before_ms", "through_ms")
    )
    return (
        join_lookup(
            views,
            batch_progress,
            ["batch_ms"],
            lookup_bytes=size_in_bytes(batch_progress),
        ),
        batch_progress,
    )


def _assign_batches(feed: DataFrame) -> DataFrame:
    """Assign each record to its arrival batch, setting ``event_ms`` to null for unusable records."""
    return feed.select(
        *OFFSET_KEY,
        arrival_batch_start(),
        F.when(is_usable(), F.col("event_ms")).alias("event_ms"),
    )


def build_watermark_log(
    feed: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each batch's usable row count, maximum event time, and the watermark before and after it."""
    return compute_batch_progress(_assign_batches(feed)).select(
        F.timestamp_millis("batch_ms").alias("batch_start"),
        "usable_rows",
        "max_event_ms",
        policy.watermark("before_ms").alias("watermark_before_ms"),
        policy.watermark("through_ms").alias("watermark_after_ms"),
    )


def build_partition_watermark_log(
    feed: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return, per batch, the minimum watermark across partitions, the slowest partition and its lag behind the fastest."""
    return compute_min_partition_progress(
        get_partition_max_event_times(get_countable_views(feed, policy))
    ).select(
        F.timestamp_millis("batch_ms").alias("batch_start"),
        policy.watermark("through_ms").alias("watermark_ms"),
        "slowest_partition_id",
        F.expr("fastest_ms - through_ms AS held_back_ms"),
    )


def classify_lateness(
    feed: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each record as ``on_time``, a ``refinement`` of a published count, ``too_late`` or ``unusable``."""
    records, _ = _with_batch_progress(
        _assign_batches(feed).withColumn(
            "window_ms", floor_to_multiple("event_ms", policy.window_length_ms)
        )
    )
    lateness = (
        F.when(F.isnull("event_ms"), "unusable")
        .when(policy.is_closed("before_ms"), "too_late")
        .when(policy.is_published("before_ms"), "refinement")
        .otherwise("on_time")
    )
    return records.select(
        *OFFSET_KEY,
        F.timestamp_millis("window_ms").alias("window_start"),
        lateness.alias("lateness"),
    )


def find_late_views_per_record(
    feed: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the views that would be too late if progress advanced per record instead of per batch."""
    views = with_record_progress(get_countable_views(feed, policy))
    return views.filter(policy.is_closed("max_seen_ms")).select(
        *OFFSET_KEY, "postcode", "event_ms", "max_seen_ms"
    )


def _get_published_views(feed: DataFrame, policy: LatenessPolicy) -> DataFrame:
    """Return the counted views in published windows, with the publishing batch as ``published_ms``."""
    views, batch_progress = _with_batch_progress(get_countable_views(feed, policy))
    counted_views = views.filter(~policy.is_closed("before_ms"))
    windows = counted_views.selectExpr(
        "window_ms", f"window_ms + {policy.publish_after_ms} AS goal_ms"
    ).distinct()
    publications = with_first_batch_reaching(windows, batch_progress).selectExpr(
        "window_ms", "reached_in_ms AS published_ms"
    )
    return join_lookup(counted_views, publications.dropna(), ["window_ms"])


def build_publication_log(
    feed: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each published window's publication latency, and its initial and final view counts.

    ``latency_ms`` runs from the end of the window to the end of the publishing batch. It is negative when clock skew
    causes a window to be published before it ends.
    """
    windows = (
        _get_published_views(feed, policy)
        .groupBy("window_ms", "published_ms")
        .agg(
            F.expr("count_if(batch_ms <= published_ms) AS first_views"),
            F.count("*").alias("final_views"),
        )
    )
    return windows.selectExpr(
        "timestamp_millis(window_ms) AS window_start",
        "timestamp_millis(published_ms) AS published_in",
        f"published_ms + {BATCH_MS} - window_ms - {policy.window_length_ms} AS latency_ms",
        "first_views",
        "final_views",
    )


def build_changelog(
    feed: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the cumulative counts emitted per key: one at publication, then one for each batch that updates it."""
    deltas = (
        _get_published_views(feed, policy)
        .groupBy(
            "postcode",
            "window_ms",
            F.greatest("batch_ms", "published_ms").alias("emitted_ms"),
        )
        .agg(F.count("*").alias("added"))
    )
    return deltas.selectExpr(
        "postcode",
        "timestamp_millis(window_ms) AS window_start",
        "timestamp_millis(emitted_ms) AS batch_start",
        "sum(added) OVER (PARTITION BY postcode, window_ms ORDER BY emitted_ms) AS view_count",
    )


def build_window_timeline(
    feed: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count, per arrival hour, the keys that are pending publication, open to late views, and final.

    A key has up to three state transitions: created, published and finalised. The hour of each is computed once
    per window, and running sums over the hours give the totals.
    """
    views, batch_progress = _with_batch_progress(get_countable_views(feed, policy))
    cohorts = materialise(
        views.filter(~policy.is_closed("before_ms"))
        .groupBy("postcode", "window_ms")
        .agg(F.min("batch_ms").alias("born_ms"))
        .groupBy("window_ms", floor_to_multiple("born_ms", HOUR_MS).alias("born_ms"))
        .agg(F.count("*").alias("keys"))
    )
    targets = cohorts.selectExpr(
        "born_ms",
        "keys",
        f"""stack(2, 'published', window_ms + {policy.publish_after_ms}, 'final', window_ms + {policy.close_after_ms})
            AS (milestone, goal_ms)""",
    )
    state_transitions = (
        with_first_batch_reaching(targets, batch_progress)
        .filter("reached_in_ms IS NOT NULL")
        .selectExpr("greatest(born_ms, reached_in_ms) AS batch_ms", "milestone", "keys")
        .union(cohorts.selectExpr("born_ms", "'born'", "keys"))
        .union(batch_progress.selectExpr("batch_ms", "'born'", "0"))
    )
    hourly = state_transitions.groupBy(
        floor_to_multiple("batch_ms", HOUR_MS).alias("hour_ms")
    ).agg(
        *(
            F.expr(f"sum(if(milestone = '{name}', keys, 0)) AS {name}")
            for name in ("born", "published", "final")
        )
    )
    return hourly.selectExpr(
        "timestamp_millis(hour_ms) AS arrival_hour",
        "sum(born - published) OVER (ORDER BY hour_ms) AS pending_keys",
        "sum(published - final) OVER (ORDER BY hour_ms) AS open_keys",
        "sum(final) OVER (ORDER BY hour_ms) AS final_keys",
    )


def summarise_record_outcomes(
    decoded: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return a single row of record counts by outcome: quarantined, too late, published or pending.

    Views in the same batch and window have the same outcome, so payloads are decoded once and pre-aggregated
    to that grain.
    """
    records = decoded.select(
        arrival_batch_start(), F.expr("if(reason IS NULL, event_ms, NULL) AS event_ms")
    )
    batch_window_counts = materialise(
        records.groupBy(
            "batch_ms",
            floor_to_multiple("event_ms", policy.window_length_ms).alias("window_ms"),
        ).agg(F.count("*").alias("records"), F.max("event_ms").alias("event_ms"))
    )
    batch_progress = compute_batch_progress(batch_window_counts).selectExpr(
        "batch_ms", "before_ms", "max(through_ms) OVER () AS last_ms"
    )
    outcome = (
        F.when(F.isnull("window_ms"), "quarantined")
        .when(policy.is_closed("before_ms"), "too_late")
        .when(policy.is_published("last_ms"), "published")
        .otherwise("pending")
    )
    metric_filters = {
        "input_records": "true",
        "quarantined": "fate = 'quarantined'",
        "too_late": "fate = 'too_late'",
        "counted": "fate IN ('published', 'pending')",
        "published": "fate = 'published'",
        "pending": "fate = 'pending'",
    }
    return (
        batch_window_counts.join(batch_progress, "batch_ms")
        .withColumn("fate", outcome)
        .selectExpr(
            *(
                f"coalesce(sum(records) FILTER (WHERE {predicate}), 0) AS {name}"
                for name, predicate in metric_filters.items()
            )
        )
    )


def compare_allowed_lateness(
    feed: DataFrame,
    settings_seconds: Sequence[int],
    policy: LatenessPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """For each allowed-lateness setting, count the views it would drop and the keys it would undercount."""
    views, _ = _with_batch_progress(get_countable_views(feed, policy))
    return _count_overdue_views(
        views, f"before_ms - window_ms - {policy.publish_after_ms}", settings_seconds
    ).selectExpr(
        "seconds AS lateness_seconds",
        "overdue_views AS late_views",
        "overdue_keys AS short_windows",
        "try_divide(overdue_views, all_views) AS late_share",
    )


def compare_publish_delays(
    feed: DataFrame,
    bounds_seconds: Sequence[int],
    policy: LatenessPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """For each out-of-order bound, count the views that would miss first publication and the keys affected."""
    views = with_record_progress(get_countable_views(feed, policy))
    return _count_overdue_views(
        views, f"max_seen_ms - window_ms - {policy.window_length_ms}", bounds_seconds
    ).selectExpr(
        "seconds AS bound_seconds",
        "overdue_views AS missed_views",
        "overdue_keys AS incomplete_keys",
        "all_keys - overdue_keys AS complete_keys",
    )


def compare_idle_timeouts(
    feed: DataFrame,
    timeouts_seconds: Sequence[int | None],
    policy: LatenessPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """For each partition idle timeout, report the late views, pending keys and wait time until publication.

    Idle partitions are excluded from the watermark; ``None`` disables the timeout. Progress is monotonic, so a key
    exists if its first view is counted. Views can therefore be pre-aggregated once by window and batch, before any
    timeout is applied.
    """
    views = get_countable_views(feed, policy)
    first_batches = views.groupBy("postcode", "window_ms").agg(
        F.min("batch_ms").alias("batch_ms")
    )
    views_and_keys = views.selectExpr(
        "window_ms", "batch_ms", "1L AS views", "0L AS keys"
    ).union(first_batches.selectExpr("window_ms", "batch_ms", "0L", "1L"))
    batch_window_counts = materialise(
        views_and_keys.groupBy("window_ms", "batch_ms").agg(
            F.sum("views").alias("views"), F.sum("keys").alias("keys")
        )
    )
    batch_window_counts = batch_window_counts.selectExpr(
        "*", f"explode(sequence(0, {len(timeouts_seconds) - 1})) AS setting"
    )

    progress_by_timeout = materialise(
        _compute_progress_by_timeout(views, timeouts_seconds)
    )
    targets = batch_window_counts.selectExpr(
        "setting", "window_ms", f"window_ms + {policy.publish_after_ms} AS goal_ms"
    ).distinct()
    publications = with_first_batch_reaching(
        targets, progress_by_timeout, by=["setting"]
    )
    totals = (
        batch_window_counts.join(progress_by_timeout, ["setting", "batch_ms"])
        .join(publications, ["setting", "window_ms"])
        .withColumn("is_late", policy.is_closed("before_ms"))
        .withColumn(
            "is_done", F.expr("NOT is_late AND keys > 0 AND reached_in_ms IS NOT NULL")
        )
        .withColumn(
            "wait",
            F.expr(
                f"if(is_done, greatest(reached_in_ms - batch_ms, 0) div {SECOND_MS}, NULL)"
            ),
        )
        .groupBy("setting")
        .agg(
            F.expr("sum(views) FILTER (WHERE is_late) AS late_views"),
            F.expr(
                "sum(keys) FILTER (WHERE NOT is_late AND NOT is_done) AS pending_keys"
            ),
            F.expr(
                "sum(double(keys) * wait) / sum(keys) FILTER (WHERE is_done) AS mean_wait_seconds"
            ),
            F.expr("max(wait) AS max_wait_seconds"),
        )
    )
    setting_rows = (
        {"setting": index, "timeout_seconds": seconds}
        for index, seconds in enumerate(timeouts_seconds)
    )
    settings = create_literal_df(
        feed.sparkSession, setting_rows, "setting int, timeout_seconds int"
    )
    return (
        settings.join(totals, "setting", "left")
        .drop("setting")
        .fillna(0, ["late_views", "pending_keys"])
    )


def _compute_progress_by_timeout(
    views: DataFrame, timeouts_seconds: Sequence[int | None]
) -> DataFrame:
    """Compute batch progress for each idle timeout, keyed by the timeout's list index (``setting``)."""
    min_progress = F.array(
        *(
            min_active_progress(seconds and seconds * SECOND_MS)
            for seconds in timeouts_seconds
        )
    )
    batches = (
        compute_partition_progress(materialise(get_partition_max_event_times(views)))
        .groupBy("batch_ms")
        .agg(min_progress.alias("slowest"))
    )
    over_template = "OVER (PARTITION BY setting ORDER BY batch_ms ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    return batches.selectExpr(
        "batch_ms", "posexplode(slowest) AS (setting, slowest_ms)"
    ).selectExpr(
        "setting",
        "batch_ms",
        f"max(slowest_ms) {over_template.format('1 PRECEDING')} AS before_ms",
        f"max(slowest_ms) {over_template.format('CURRENT ROW')} AS through_ms",
    )


def _count_overdue_views(
    views: DataFrame, overdue_ms_sql: str, thresholds_seconds: Sequence[int]
) -> DataFrame:
    """Count the views overdue by at least each threshold, and the keys affected, in a single pass."""
    thresholds = list(enumerate(thresholds_seconds))
    counts_by_key = views.groupBy("postcode", "window_ms").agg(
        F.count("*").alias("views"),
        *(
            F.expr(
                f"count_if({overdue_ms_sql} >= {seconds * SECOND_MS}) AS over_{index}"
            )
            for index, seconds in thresholds
        ),
    )
    threshold_structs = ", ".join(
        f"""struct({seconds} AS seconds, coalesce(sum(over_{index}), 0) AS overdue_views,
                   count_if(over_{index} > 0) AS overdue_keys)"""
        for index, seconds in thresholds
    )
    totals = counts_by_key.selectExpr(
        "sum(views) AS all_views",
        "count(*) AS all_keys",
        f"array({threshold_structs}) AS limits",
    )
    return totals.selectExpr("all_views", "all_keys", "inline(limits)")
