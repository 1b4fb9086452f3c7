"""Synthetic page views for testing a deployment before it receives real traffic."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.times import DAY_MS, SECOND_MS

# Maps each cumulative percentage of views to its maximum delay in milliseconds.
DELAY_DISTRIBUTION = {80: 10 * SECOND_MS, 90: DAY_MS, 100: 2 * DAY_MS}
VIEWS_PER_SECOND = 10


def generate_view_stream(
    spark: SparkSession, views_per_second: int = VIEWS_PER_SECOND
) -> DataFrame:
    return generate_views(
        spark.readStream.format("rate").option("rowsPerSecond", views_per_second).load()
    )


def generate_views(
    rate_df: DataFrame, num_users: int = 9_999, num_postcodes: int = 1_000
) -> DataFrame:
    """Deterministically generate one view per rate source row (a sequential ``value`` and its ``timestamp``)."""

    def hash_bucket(salt: str, num_buckets: int | str) -> str:
        return f"pmod(xxhash64(value, '{salt}'), {num_buckets})"

    max_delay_cases = " ".join(
        f"WHEN {hash_bucket('class', 100)} < {percent} THEN {delay}"
        for percent, delay in DELAY_DISTRIBUTION.items()
    )
    return rate_df.selectExpr(
        f"{hash_bucket('user', num_users)} + 1 AS user_id",
        f"format_string('%05d', {hash_bucket('user', num_users)} % {num_postcodes}) AS postcode",
        "'www.example.com/index.html' AS webpage",
        f"unix_millis(timestamp) - {hash_bucket('delay', f'CASE {max_delay_cases} END')} AS event_ms",
    )
