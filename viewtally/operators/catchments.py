"""Catchment areas: connected components of postcodes linked by shared users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.components import find_connected_components
from viewtally.operators.scaling import join_lookup, materialise


def assign_catchment_areas(views: DataFrame) -> DataFrame:
    """Return each non-empty postcode with its area, identified by the area's smallest postcode, and the area's size.

    Each user adds an edge from each of their postcodes to their smallest one (``home``). This gives the same
    connected components as linking all pairs, and counts every user once.
    """
    visits = materialise(
        views.filter("postcode != ''").select("user_id", "postcode").distinct()
    )
    homes = visits.groupBy("user_id").agg(F.min("postcode").alias("home"))
    edges = materialise(
        join_lookup(visits, homes, ["user_id"])
        .groupBy("postcode", "home")
        .agg(F.count("*").alias("users"))
    )
    home_user_counts = edges.groupBy("postcode").agg(
        F.expr("sum(if(postcode = home, users, 0)) AS users")
    )
    components = find_connected_components(
        edges.selectExpr("postcode AS node", "home AS root").filter("node != root")
    )
    members = home_user_counts.join(
        components.selectExpr("node AS postcode", "root"), "postcode", "left"
    ).selectExpr("postcode", "coalesce(root, postcode) AS area", "users")
    area_sizes = members.groupBy("area").agg(
        F.count("*").alias("area_postcodes"), F.sum("users").alias("area_users")
    )
    return join_lookup(members, area_sizes, ["area"]).select(
        "postcode", "area", "area_postcodes", "area_users"
    )
