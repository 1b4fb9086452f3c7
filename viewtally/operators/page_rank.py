"""PageRank over visitors' page-to-page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.journeys import count_transitions, summarise_page_traffic
from viewtally.operators.scaling import (
    cached,
    join_lookup,
    materialise,
    size_in_bytes,
    materialise_as_parquet,
)

LINKS_PER_TASK = 500_000
STEPS_PER_CYCLE = 6


def rank_pages(
    views: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each page's PageRank for a random walk that follows a transition with probability ``damping``.

    Otherwise, and from dangling pages, the walk teleports to a uniformly chosen page. Both cases add the same
    amount to every page, so they only scale the solution: the iteration uses weights with a constant teleport
    term and normalises them at the end. The L1 error of the scores is at most ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance positive"
        )
    pages, links = _build_indexed_graph(views)
    weights = pages.selectExpr("node", "salts", "1D AS weight")
    link_count, max_salts = pages.selectExpr(
        "sum(next_pages + 1)", "max(salts)"
    ).first()
    if link_count:
        join_keys = ["node"] if max_salts == 1 else ["node", "salt"]
        # Every iteration has the same size, so one fixed partitioning fits all and avoids reshuffling the links.
        # Use a separate session so that the required settings do not affect the caller's other queries.
        isolated_session = views.sparkSession.newSession()
        isolated_session.conf.set("spark.sql.adaptive.enabled", False)
        isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        isolated_session.conf.set(
            "spark.sql.shuffle.partitions", link_count // LINKS_PER_TASK + 2
        )
        with cached(
            materialise_as_parquet(links, isolated_session).repartition(*join_keys)
        ) as partitioned_links:
            converged = _iterate_until_converged(
                materialise_as_parquet(weights, isolated_session),
                partitioned_links,
                join_keys,
                damping,
                tolerance,
            )
        weights = materialise_as_parquet(converged, views.sparkSession)
    total_weight = weights.agg(F.sum("weight")).scalar()
    return weights.join(pages, "node").select(
        "page", (F.col("weight") / total_weight).alias("score")
    )


def _build_indexed_graph(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pages with ``node`` IDs, and the links with their ``share`` of the source page's transitions.

    The links of a page with a high out-degree are salted across ``salts`` buckets. Every page also has a
    self-loop with a null share, so that pages without inbound links are not dropped during iteration.
    """
    transitions = materialise(count_transitions(views))
    pages = materialise(
        summarise_page_traffic(transitions).selectExpr(
            "page",
            "leaving",
            "next_pages",
            f"next_pages div {LINKS_PER_TASK} + 1 AS salts",
            "monotonically_increasing_id() AS node",
        )
    )
    pages_bytes = size_in_bytes(pages)
    transitions = transitions.filter("from_page IS NOT NULL")
    transitions = join_lookup(
        transitions,
        pages.withColumnRenamed("page", "from_page"),
        ["from_page"],
        lookup_bytes=pages_bytes,
    )
    transitions = join_lookup(
        transitions,
        pages.selectExpr("page AS to_page", "node AS target"),
        ["to_page"],
        lookup_bytes=pages_bytes,
    )
    links = transitions.selectExpr(
        "node",
        "pmod(xxhash64(target), salts) AS salt",
        "target",
        "move_count / leaving AS share",
    )
    self_loops = pages.selectExpr(
        "node", "0L AS salt", "node AS target", "double(NULL) AS share"
    )
    return pages, links.union(self_loops)


def _iterate_until_converged(
    weights: DataFrame,
    links: DataFrame,
    join_keys: list[str],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run cycles of power iteration until the weights converge. Each step scales the error by at most ``damping``.

    Weights converge slowly between weakly linked parts of a site, in a nearly geometric series. After every second
    cycle the remainder of that series is extrapolated, which saves about half of the steps. As long as a cycle
    halves the error, even a bad extrapolation cannot undo the two preceding cycles.
    """
    contraction = damping**STEPS_PER_CYCLE
    previous_delta = None
    while True:
        updated = weights
        for _ in range(STEPS_PER_CYCLE):
            updated = _propagate_weights(updated, links, join_keys, damping)
        previous_weights = weights.selectExpr("node", "weight AS weight_before").hint(
            "shuffle_hash"
        )
        updated = materialise(
            updated.join(previous_weights, "node").selectExpr(
                *weights.columns, "weight - weight_before AS moved"
            )
        )
        delta, total_weight = updated.selectExpr(
            "sum(abs(moved))", "abs(sum(weight))"
        ).first()
        if 2 * delta * contraction / (1 - contraction) <= tolerance * total_weight:
            return updated
        extrapolation_factor = (
            delta / (previous_delta - delta)
            if previous_delta and contraction < 0.5
            else 0
        )
        weights = updated.select(
            "node",
            "salts",
            (F.col("weight") + extrapolation_factor * F.col("moved")).alias("weight"),
        )
        previous_delta = None if previous_delta else delta


def _propagate_weights(
    weights: DataFrame, links: DataFrame, join_keys: list[str], damping: float
) -> DataFrame:
    if "salt" in join_keys:
        weights = weights.selectExpr("*", "explode(sequence(0L, salts - 1)) AS salt")
    return (
        weights.hint("shuffle_hash")
        .join(links, join_keys)
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.expr("max(if(share IS NULL, salts, NULL)) AS salts"),
            F.expr(
                f"{1 - damping}D + {damping}D * coalesce(sum(weight * share), 0) AS weight"
            ),
        )
    )
