"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import ms_to_datetime, make_payload, write_tables
from viewtally.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from viewtally.plans import (
    archive,
    audience,
    count_tables,
    dashboards,
    event_time,
    topic_health,
)

DAY_1, DAY_2, DAY_3, DAY_4 = (date(1970, 1, day) for day in (1, 2, 3, 4))
# Event-time progress (ms) at which the window starting at the epoch is published and closed, respectively.
PUBLISHED, CLOSED = 80_000, 86_480_000


def at_minute(minute: int):
    return ms_to_datetime(minute * MINUTE_MS)


def counts(*rows: tuple[str, int, int]) -> list[tuple]:
    """Build count rows from (postcode, minute, count) tuples."""
    return [(postcode, at_minute(minute), count) for postcode, minute, count in rows]


def make_feed_rows(*rows: tuple) -> list[tuple]:
    """Build feed rows from (arrival minute, event time, optional partition) tuples. Offsets increment from 0."""
    return [
        (
            partition[0] if partition else 0,
            offset,
            at_minute(arrival_minute),
            1,
            "A",
            "w",
            event_ms,
        )
        for offset, (arrival_minute, event_ms, *partition) in enumerate(rows)
    ]


def views(*rows: tuple[int, str, str, int]) -> list[tuple]:
    return [(*values, ms_to_datetime(event_ms)) for *values, event_ms in rows]


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path / query.__name__, tables))
    )


def test_rollup_distinguishes_empty_postcode_from_all_postcodes_total(report):
    rows = report(
        dashboards.count_rollup, postcode_view_count=counts(("", 59, 2), ("", 60, 3))
    )
    assert rows == [
        (grain, start, postcode, total, windows)
        for grain, start, total, windows in [
            ("all", None, 5, 2),
            ("day", at_minute(0), 5, 2),
            ("hour", at_minute(0), 2, 1),
            ("hour", at_minute(60), 3, 1),
        ]
        for postcode in (None, "")
    ]


def test_top_postcodes_break_ties_by_code_point_and_report_share_of_hourly_total(
    report,
):
    count_rows = counts(
        *((postcode, 0, 1) for postcode in "aBCDEF"), ("F", 59, 2), ("A", 60, 0)
    )
    assert report(
        dashboards.top_postcodes_per_hour, postcode_view_count=count_rows
    ) == [
        (at_minute(0), 1, "F", 3, 3 / 8),
        *(
            (at_minute(0), rank, postcode, 1, 1 / 8)
            for rank, postcode in enumerate("BCDE", 2)
        ),
        (at_minute(60), 1, "A", 0, None),
    ]


def test_hourly_series_fill_only_days_with_rows(report):
    rows = report(
        dashboards.filled_hourly_series,
        postcode_view_count=counts(("A", 60, 2), ("A", 1_439, 3)),
    )
    assert [row[2:] for row in rows] == [(0, 0), (2, 2), *[(0, 2)] * 21, (3, 5)]


def test_spike_uses_one_hour_lookback_and_must_exceed_twice_the_baseline(report):
    count_rows = counts(
        ("A", 0, 4), ("A", 60, 8), ("A", 61, 17), ("A", 122, 5), ("B", 1, 5)
    )
    assert report(dashboards.traffic_spikes, postcode_view_count=count_rows) == [
        ("A", at_minute(61), 17, 8),
        ("A", at_minute(122), 5, 0),
        ("B", at_minute(1), 5, 0),
    ]


def test_daily_summary_compares_with_previous_calendar_day(report):
    count_rows = counts(("A", 5, 2), ("A", 1_439, 2), ("A", 1_440, 1), ("A", 4_320, 7))
    assert report(
        dashboards.daily_postcode_summary, postcode_view_count=count_rows
    ) == [
        ("A", DAY_1, 4, 2, 2, at_minute(5), 0, None),
        ("A", DAY_2, 1, 1, 1, at_minute(1_440), 4, -0.75),
        ("A", DAY_4, 7, 1, 7, at_minute(4_320), 0, None),
    ]


def test_postcode_spelling_variants_and_skew_profile(report):
    view_rows = views(
        *(
            (1, postcode, "w", ms)
            for postcode, ms in [("a 1", 59_999), ("a 1", 60_000), ("A1", 0), (" ", 0)]
        )
    )
    assert report(dashboards.postcode_spelling_variants, page_view=view_rows) == [
        ("A1", "A1", 1, "a 1"),
        ("a 1", "A1", 2, "a 1"),
    ]
    assert report(dashboards.postcode_skew_profile, page_view=view_rows) == [
        (" ", 1, 2, 0.25, 0.75, 1),
        ("A1", 1, 3, 0.25, 1.0, 1),
        ("a 1", 2, 1, 0.5, 0.5, 1),
    ]


def test_views_are_dropped_at_or_beyond_allowed_lateness(report):
    rows = report(
        event_time.allowed_lateness_tradeoff,
        view_feed=make_feed_rows((0, CLOSED), (0, 0), (1, 59_999), (1, 60_000)),
    )
    assert rows == [
        *((limit, 2, 2, 0.5) for limit in (0, 60, 3_600, 21_600)),
        (86_400, 1, 1, 0.25),
        (172_800, 0, 0, 0),
    ]


def test_views_miss_publication_at_or_beyond_publish_delay(report):
    rows = report(
        event_time.publish_delay_tradeoff,
        view_feed=make_feed_rows((0, 0), (0, 69_999), (0, 1), (0, 70_000), (0, 2)),
    )
    assert rows == [
        (0, 2, 1, 1),
        (5, 2, 1, 1),
        (10, 1, 1, 1),
        (20, 0, 0, 2),
        (60, 0, 0, 2),
        (300, 0, 0, 2),
    ]


def test_idle_partition_is_skipped_exactly_at_timeout(report):
    records = make_feed_rows(
        (0, 0, 0), (1, CLOSED, 1), (4, CLOSED, 1), (5, CLOSED, 1), (6, 1, 0)
    )
    assert report(event_time.idle_partition_tradeoff, view_feed=records) == [
        (None, 0, 2, None, None),
        (60, 1, 1, 60.0, 60),
        (300, 1, 1, 300.0, 300),
        (1_800, 0, 2, None, None),
        (7_200, 0, 2, None, None),
    ]


def test_window_transitions_from_pending_to_open_to_final(report):
    records = make_feed_rows(
        (0, 0),
        (59, PUBLISHED - 1),
        (60, PUBLISHED),
        (61, 1),
        (180, CLOSED),
        (181, 2),
        (181, None),
    )
    assert report(event_time.open_window_timeline, view_feed=records) == [
        (at_minute(0), 2, 0, 0),
        (at_minute(60), 1, 1, 0),
        (at_minute(180), 1, 1, 1),
    ]
    classes = [
        row[-1] for row in report(event_time.lateness_classes, view_feed=records)
    ]
    assert classes == [
        "on_time",
        "on_time",
        "on_time",
        "refinement",
        "on_time",
        "too_late",
        "unusable",
    ]
    assert report(event_time.count_changelog, view_feed=records) == [
        ("A", at_minute(0), at_minute(60), 1),
        ("A", at_minute(0), at_minute(61), 2),
        ("A", at_minute(1), at_minute(180), 2),
    ]
    assert report(event_time.publication_latency, view_feed=records) == [
        (at_minute(0), at_minute(60), HOUR_MS, 1, 2),
        (at_minute(1), at_minute(180), 179 * MINUTE_MS, 2, 2),
    ]


def test_watermarks_by_batch_by_partition_and_by_record(report):
    records = make_feed_rows((0, CLOSED, 0), (0, 0, 0), (1, 30_000, 1))
    assert report(event_time.batch_watermarks, view_feed=records) == [
        (at_minute(0), 2, CLOSED, None, CLOSED - 20_001),
        (at_minute(1), 1, 30_000, CLOSED - 20_001, CLOSED - 20_001),
    ]
    assert report(event_time.partition_watermarks, view_feed=records) == [
        (at_minute(0), None, None, None),
        (at_minute(1), 9_999, 1, CLOSED - 30_000),
    ]
    assert report(event_time.late_views_by_record, view_feed=records) == [
        (0, 1, "A", 0, CLOSED),
        (1, 2, "A", 30_000, CLOSED),
    ]


def test_consumer_lag_includes_arrivals_up_to_commit_and_offset_gaps(report):
    records = [
        (0, offset, at_minute(arrival_minute), None)
        for offset, arrival_minute in [(3, 1), (4, 1), (9, 2), (11, 3)]
    ]
    commits = [
        ("g", 0, offset, at_minute(commit_minute))
        for offset, commit_minute in [(2, 0), (1, 2), (4, 2), (50, 3), (7, 4)]
    ]
    assert report(
        topic_health.consumer_lag, view_topic=records, consumer_offsets=commits
    ) == [
        ("g", 0, at_minute(0), 2, None, 0),
        ("g", 0, at_minute(2), 4, 10, 6),
        ("g", 0, at_minute(3), 50, 12, 0),
        ("g", 0, at_minute(4), 7, 12, 5),
    ]
    assert report(topic_health.consumer_rewinds, consumer_offsets=commits) == [
        ("g", 0, at_minute(4), 50, 7, 43)
    ]
    assert report(
        topic_health.offset_gaps, view_topic=[*records, (1, 20, at_minute(0), None)]
    ) == [
        (0, 5, 8, 4, at_minute(2)),
        (0, 10, 10, 1, at_minute(3)),
    ]


def test_arrival_delays_and_clock_anomalies_at_class_boundaries(report):
    now_ms = 3 * DAY_MS
    delays = [
        -20_001,
        -20_000,
        0,
        10_000,
        10_001,
        DAY_MS + 1,
        2 * DAY_MS,
        now_ms - now_ms // 1_000,
    ]
    records = make_feed_rows(
        *((now_ms // MINUTE_MS, now_ms - delay) for delay in delays)
    )
    assert [
        row[1:5]
        for row in report(topic_health.arrival_delay_profile, view_feed=records)
    ] == [
        ("ahead", 2, -20_001, -20_000),
        ("older", 1, delays[-1], delays[-1]),
        ("one_day", 1, 10_001, 10_001),
        ("prompt", 2, 0, 10_000),
        ("two_days", 2, DAY_MS + 1, 2 * DAY_MS),
    ]
    assert report(topic_health.clock_anomalies, view_feed=records) == [
        (0, 0, now_ms + 20_001, "ahead", None),
        (0, 7, now_ms // 1_000, "seconds", now_ms),
    ]


def test_session_continues_across_gap_of_exactly_30_minutes(report):
    view_rows = views(
        (1, "A", "a?x", 0),
        (1, "A", "b", HOUR_MS // 2),
        (1, "A", "c", HOUR_MS + 1),
        (2, "A", "d", 1),
    )
    assert [
        row[:3] for row in report(audience.page_transitions, page_view=view_rows)
    ] == [("a", "b", 1)]
    assert report(audience.page_entries_and_exits, page_view=view_rows) == [
        ("a", 1, 1, 0, 0.0),
        ("b", 1, 0, 1, 1.0),
        ("c", 1, 1, 1, 1.0),
        ("d", 1, 1, 1, 1.0),
    ]


def test_users_count_as_new_once_and_as_returning_only_from_previous_day(report):
    visits = [
        (1, "A", 0),
        (2, "A", 0),
        (1, "B", 1),
        (1, "B", 1),
        (3, "B", 1),
        (2, "A", 2),
    ]
    view_rows = views(
        *((user_id, postcode, "w", day * DAY_MS) for user_id, postcode, day in visits)
    )
    assert report(audience.daily_audience, page_view=view_rows) == [
        (DAY_1, "A", 2, 2, 2, 0),
        (DAY_2, "B", 3, 2, 1, 1),
        (DAY_3, "A", 1, 1, 0, 0),
    ]
    assert report(audience.user_retention_cohorts, page_view=view_rows) == [
        (DAY_1, 0, 2, 1.0),
        (DAY_1, 1, 1, 0.5),
        (DAY_1, 2, 1, 0.5),
        (DAY_2, 0, 1, 1.0),
    ]


def test_top_pages_ignore_query_strings_and_count_empty_page(report):
    view_rows = views(*((1, "A", url, 0) for url in ("z?1", "z#2", "?only", "a", "B")))
    assert report(audience.top_pages_per_postcode, page_view=view_rows) == [
        ("A", 1, "z", 2, 1),
        ("A", 2, "", 1, 1),
        ("A", 3, "B", 1, 1),
    ]


def test_reports_invalid_duplicate_and_late_topic_messages(report):
    old_payload = make_payload(1, "A", "w", 0)
    new_payload = make_payload(1, "A", "w", CLOSED)
    records = [
        (1, 5, at_minute(0), old_payload),
        (0, 1, at_minute(0), new_payload),
        (0, 2, at_minute(0), None),
        (0, 3, at_minute(1), old_payload),
    ]
    records += [(0, 4, at_minute(1), None), (1, 6, at_minute(0), new_payload)]
    assert report(topic_health.strict_ingest_check, view_topic=records) == [
        (0, 4, 2, 2, 1, 3),
        (1, 2, 0, None, 2, 0),
    ]
    assert report(topic_health.redelivered_messages, view_topic=records) == [
        (0, 3, 1, 5, 60_000),
        (1, 6, 0, 1, 0),
    ]
    assert report(event_time.event_accounting, view_topic=records) == [
        (6, 2, 1, 3, 1, 2)
    ]


def test_audit_and_backfill_preview_explain_each_discrepancy(report):
    tables = {
        "page_view": views(*((1, postcode, "w", 59_999) for postcode in "AABBCCC")),
        "postcode_view_count": counts(("A", 0, 3), ("B", 0, 1), ("C", 0, 1)),
        "late_topic": [
            (0, offset, at_minute(0), make_payload(1, postcode, "w", 59_999))
            for offset, postcode in enumerate("BCD")
        ],
    }
    assert report(count_tables.count_table_audit, **tables) == [
        ("A", at_minute(0), 3, 2, 0, "excess"),
        ("B", at_minute(0), 1, 2, 1, "late"),
        ("C", at_minute(0), 1, 3, 1, "shortfall"),
    ]
    assert report(count_tables.backfill_corrections, **tables) == [
        ("B", at_minute(0), 1, 1, 2, 1),
        ("C", at_minute(0), 1, 1, 3, 2),
        ("D", at_minute(0), 1, None, None, None),
    ]
    assert report(count_tables.unarchived_late_views, **tables) == [
        (1, "D", "w", ms_to_datetime(59_999), 1)
    ]


def test_archive_partition_stats_count_bytes_and_split_at_midnight(report):
    view_rows = views(
        (1, "é", "w", DAY_MS), (1, "A", "", 2 * DAY_MS - 1), (1, "A", "w", 2 * DAY_MS)
    )
    assert report(archive.archive_partition_stats, page_view=view_rows) == [
        (DAY_2, 2, ms_to_datetime(DAY_MS), ms_to_datetime(2 * DAY_MS - 1), 2, 4),
        (DAY_3, 1, ms_to_datetime(2 * DAY_MS), ms_to_datetime(2 * DAY_MS), 1, 2),
    ]
