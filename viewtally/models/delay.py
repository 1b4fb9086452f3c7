"""Model which traffic arrives later than the out-of-order bound."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.text import extract_host
from viewtally.operators.event_time import DEFAULT_POLICY, is_usable
from viewtally.operators.scaling import join_lookup, materialise, size_in_bytes
from viewtally.schemas import OFFSET_KEY

_MISSING_ADDRESS = "/"


def label_delays(
    feed: DataFrame, bound_ms: int = DEFAULT_POLICY.out_of_order_ms
) -> DataFrame:
    """Return model features for usable records, labelled ``delayed`` if their arrival lag exceeds ``bound_ms``."""
    return feed.filter(is_usable()).select(
        *OFFSET_KEY,
        "arrival_time",
        "postcode",
        F.coalesce(extract_host("webpage"), F.lit(_MISSING_ADDRESS)).alias("host"),
        F.expr(
            f"unix_micros(arrival_time) - {bound_ms * 1000} > try_multiply(event_ms, 1000) AS delayed"
        ),
    )


@dataclass(frozen=True)
class DelayModel:
    """A logistic model: the log-odds of a delay are an intercept (``base``) plus host and postcode effects.

    The host is a proxy for the client, such as an app that buffers views while offline, and the postcode is a
    proxy for the network. Values not seen in training have zero effect.
    """

    base: float
    hosts: DataFrame
    postcodes: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame, prior_views: float = 50) -> "DelayModel":
        """Fit host effects, then fit postcode effects to the residuals.

        Each effect is smoothed with ``prior_views`` pseudo-observations at the overall delay rate.
        """
        counts = materialise(
            training_df.groupBy("host", "postcode").agg(
                F.count("*").alias("views"), F.count_if("delayed").alias("delays")
            )
        )
        rate = counts.selectExpr(
            "(coalesce(sum(delays), 0) + 0.5D) / (coalesce(sum(views), 0) + 1)"
        ).first()[0]
        intercept = math.log(rate / (1 - rate))
        totals = [
            F.sum("views").alias("view_count"),
            F.sum("delays").alias("delayed_views"),
        ]

        odds = (F.sum("delays") + prior_views * rate) / (
            F.expr("sum(views - delays)") + prior_views * (1 - rate)
        )
        hosts = materialise(
            counts.groupBy("host").agg(
                *totals, (F.log(odds) - intercept).alias("effect")
            )
        )

        scored = _with_effect(counts, hosts, "host").withColumn(
            "chance", _probability(F.col("host_effect") + intercept)
        )
        # One Newton step on the penalised log-likelihood.
        gradient = F.expr("sum(delays - views * chance)")
        curvature = F.expr(
            "sum(views * chance * (1 - chance))"
        ) + prior_views * rate * (1 - rate)
        postcodes = materialise(
            scored.groupBy("postcode").agg(
                *totals, (gradient / curvature).alias("effect")
            )
        )
        return cls(intercept, hosts, postcodes)

    def predict(self, views: DataFrame) -> DataFrame:
        """Add ``delay_probability`` to a DataFrame with ``host`` and ``postcode`` columns."""
        scored = _with_effect(
            _with_effect(views, self.hosts, "host"), self.postcodes, "postcode"
        )
        log_odds = F.col("host_effect") + F.col("postcode_effect") + self.base
        return scored.select(
            *views.columns, _probability(log_odds).alias("delay_probability")
        )

    def sources(self) -> DataFrame:
        """Return the view counts and delay odds ratio for every host and postcode."""
        columns = ["view_count", "delayed_views", "exp(effect) AS odds_ratio"]
        return self.hosts.selectExpr(
            "'host' AS feature", "host AS value", *columns
        ).union(self.postcodes.selectExpr("'postcode'", "postcode", *columns))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_effect(df: DataFrame, effects: DataFrame, feature: str) -> DataFrame:
    joined = join_lookup(
        df, effects.select(feature, "effect"), [feature], "left", size_in_bytes(effects)
    )
    return joined.selectExpr(*df.columns, f"coalesce(effect, 0D) AS {feature}_effect")
