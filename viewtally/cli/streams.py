"""Commands that run a streaming job."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from viewtally import schemas
from viewtally.cli import options
from viewtally.cli.options import (
    ADDRESS_HELP,
    CATALOG_PATH_OPTION,
    MIRROR_CATALOG_OPTION,
    SOURCE_OPTIONS,
    WAREHOUSE_OPTION,
    duration_option,
    mutually_exclusive,
    option,
    open_topic_from_args,
)
from viewtally.functions.payloads import decode, filter_valid
from viewtally.operators.event_time import LatenessPolicy
from viewtally.operators.topic_health import get_committed_offsets
from viewtally.sources.datasets import stream_files
from viewtally.sources.generated import VIEWS_PER_SECOND, generate_view_stream
from viewtally.sources.keyed_table import DEFAULT_MERGE_INTERVAL
from viewtally.sources.raw_archive import RawArchive
from viewtally.sources.topics import RECORDS_PER_CORE
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.archiving import ArchiveJob, PublishJob
from viewtally.streaming.counting import CountJob, FinalCountJob, LoggedCountJob
from viewtally.streaming.frequent import FrequentPagesJob
from viewtally.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob
from viewtally.streaming.raw_files import FileRollingPolicy
from viewtally.streaming.sessions import SessionJob
from viewtally.streaming.silence import InactivityAlertJob
from viewtally.streaming.updates import HourlyTotalsJob, UpdateMergeJob
from viewtally.streaming.watermarked import (
    DistinctCountJob,
    LiveCountJob,
    SlidingCountJob,
)

LIVE_JOBS = {
    job_cls.name: job_cls
    for job_cls in (
        LiveCountJob,
        SlidingCountJob,
        DistinctCountJob,
        SessionJob,
        InactivityAlertJob,
        FrequentPagesJob,
    )
}

STRICT = option(
    "--strict",
    action="store_true",
    help="stop at an invalid message instead of quarantining it",
)
PACE = option(
    "--max-records",
    type=int,
    help=f"of Kafka in a micro-batch (default: {RECORDS_PER_CORE} per core)",
)
TRIGGER = (
    option(
        "--interval",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="time between checkpoints (default: %(default)s)",
    ),
    option(
        "--until-caught-up",
        action="store_true",
        help="stop once the input is read, instead of waiting for more",
    ),
)
STREAM = (
    WAREHOUSE_OPTION,
    option("--checkpoint", help="path of the checkpoint (default: in the warehouse)"),
    option(
        "--merge-every",
        type=int,
        default=DEFAULT_MERGE_INTERVAL,
        metavar="MICRO_BATCHES",
        help="how soon other engines see upserts (default: %(default)s)",
    ),
    *TRIGGER,
)

commands = options.CommandGroup()


def _run_streaming_job(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    if args.until_caught_up:
        job.drain(stream_df)
    else:
        job.start(stream_df, args.interval).awaitTermination()


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.merge_every)


@commands.add(
    mutually_exclusive(
        option(
            "--views",
            help="folder of Parquet files with user_id, postcode, webpage and event_ms",
        ),
        option(
            "--generate",
            type=int,
            nargs="?",
            const=VIEWS_PER_SECOND,
            metavar="PER_SECOND",
            help="make views up",
        ),
        required=True,
    ),
    option("--destination", required=True, help=ADDRESS_HELP),
    option("--checkpoint", required=True, help="path of the checkpoint"),
    options.TOPIC_OPTION,
    options.CLIENT_SETTING_OPTION,
    *TRIGGER,
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish views to the topic as JSON messages."""
    if args.views:
        views_df = stream_files(spark, args.views, schemas.DECODED_RECORD_SCHEMA)
    else:
        views_df = generate_view_stream(spark, args.generate)
    _run_streaming_job(
        PublishJob(
            open_topic_from_args(spark, args, args.destination, args.topic),
            args.checkpoint,
        ),
        views_df,
        args,
    )


@commands.add(
    *SOURCE_OPTIONS,
    PACE,
    *STREAM,
    options.RAW_PATH_OPTION,
    options.FILE_PREFIX_OPTION,
    option(
        "--file-bytes",
        type=int,
        help="join raw files while running, until they are this large",
    ),
    option(
        "--file-minutes",
        type=int,
        default=FileRollingPolicy.checkpoints,
        help="and at most so long (default: %(default)s)",
    ),
    STRICT,
    MIRROR_CATALOG_OPTION,
    CATALOG_PATH_OPTION,
    option(
        "--resume-from",
        metavar="PATH",
        help="Parquet table of committed offsets to start at",
    ),
    option(
        "--group",
        default=ArchiveJob.name,
        help="whose offsets to resume from (default: %(default)s)",
    ),
    option(
        "--partition-count",
        type=int,
        default=0,
        help="lets Kafka seek to the offsets rather than read up to them",
    ),
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic as raw JSON-lines files and as a typed table."""
    committed_offsets = (
        get_committed_offsets(spark.read.parquet(args.resume_from), args.group)
        if args.resume_from
        else None
    )
    job = ArchiveJob(
        _open_warehouse(spark, args),
        RawArchive(spark, args.raw_path, args.file_prefix),
        strict=args.strict,
        start_positions=committed_offsets,
        mirror=options.get_mirror_table(spark, args, "page_view"),
        file_rule=(
            FileRollingPolicy(args.file_bytes, args.file_minutes)
            if args.file_bytes
            else None
        ),
        checkpoint=args.checkpoint,
    )
    starting_offsets = {
        partition: job.start_positions.get(partition)
        for partition in range(args.partition_count)
    }
    _run_streaming_job(
        job,
        open_topic_from_args(spark, args, args.source, args.topic).stream(
            job.name, starting_offsets
        ),
        args,
    )


@commands.add(
    *SOURCE_OPTIONS,
    PACE,
    *STREAM,
    option("--late-destination", help=f"{ADDRESS_HELP} (default: the source)"),
    options.LATE_TOPIC_OPTION,
    STRICT,
    options.WINDOW_OPTION,
    duration_option(
        "--out-of-order",
        "out_of_order_ms",
        "wait after a window's end before publishing it",
    ),
    duration_option(
        "--allowed-lateness",
        "allowed_lateness_ms",
        "how much longer a published count is refined",
    ),
    option(
        "--slowest-of",
        type=int,
        nargs="*",
        metavar="PARTITION",
        help="let the slowest partition set event time; all are found as they deliver, and those named are awaited",
    ),
    option(
        "--idle-timeout",
        type=options.seconds,
        metavar="SECONDS",
        help="pass over a partition this long silent",
    ),
    option(
        "--max-lead",
        type=options.seconds,
        metavar="SECONDS",
        help="how far event time may run ahead of arrival",
    ),
    mutually_exclusive(
        option(
            "--final-only",
            action="store_true",
            help="append each count once it is final",
        ),
        MIRROR_CATALOG_OPTION,
    ),
    option(
        "--log-publications",
        action="store_true",
        help="record when each upserted count was first published",
    ),
    CATALOG_PATH_OPTION,
)
def count(spark: SparkSession, args: Namespace) -> None:
    """Count views per postcode and window, routing views past the allowed lateness to the late topic."""
    warehouse = _open_warehouse(spark, args)
    late_topic = open_topic_from_args(
        spark, args, args.late_destination or args.source, args.late_topic
    )
    job_kwargs = {
        "policy": LatenessPolicy(
            args.window_length_ms, args.out_of_order_ms, args.allowed_lateness_ms
        ),
        "strict": args.strict,
        "partitions": args.slowest_of,
        "idle_timeout_ms": args.idle_timeout,
        "max_lead_ms": args.max_lead,
        "checkpoint": args.checkpoint,
    }
    if args.final_only:
        job = FinalCountJob(warehouse, late_topic, **job_kwargs)
    else:
        job_cls = LoggedCountJob if args.log_publications else CountJob
        job = job_cls(
            warehouse,
            late_topic,
            mirror=options.get_mirror_table(spark, args, "postcode_view_count"),
            **job_kwargs,
        )
    _run_streaming_job(
        job,
        open_topic_from_args(spark, args, args.source, args.topic).stream(job.name),
        args,
    )


@commands.add(
    option("job", choices=LIVE_JOBS),
    *SOURCE_OPTIONS,
    PACE,
    *STREAM,
    options.ARGUMENT_OPTION,
)
def live(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming analytics job on the topic's valid messages."""
    job_cls = LIVE_JOBS[args.job]
    job = job_cls(
        _open_warehouse(spark, args),
        checkpoint=args.checkpoint,
        **options.parse_run_arguments(job_cls, args),
    )
    _run_streaming_job(
        job,
        filter_valid(
            decode(
                open_topic_from_args(spark, args, args.source, args.topic).stream(
                    job.name
                )
            )
        ),
        args,
    )


@commands.add(
    option(
        "--updates",
        required=True,
        help="folder in which Parquet files of count updates arrive",
    ),
    option(
        "--hourly-totals",
        action="store_true",
        help="also keep totals per postcode and hour",
    ),
    *STREAM,
)
def merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply a stream of upserts to the count table."""
    job = (HourlyTotalsJob if args.hourly_totals else UpdateMergeJob)(
        _open_warehouse(spark, args), args.checkpoint
    )
    _run_streaming_job(
        job, stream_files(spark, args.updates, schemas.COUNT_UPDATE_SCHEMA), args
    )
