"""Boxes that monitored owners publish but that no target watches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.json import parse_body
from uptake.operators.readings import box_list
from uptake.operators.requests import is_url_of, plan_requests

SOURCE = "vagrantup"


def unwatched_boxes(targets: DataFrame, responses: DataFrame, endpoints: dict | None = None) -> DataFrame:
    """``(org, name, first_seen, last_seen, pulls)`` of boxes in the landed lists of
    the targets' owners that aren't a target themselves.

    Names are compared exactly. A list counts a name's first element only.
    ``pulls`` is taken from the latest list that names the box, the greatest value
    if several were fetched at that moment; it is NULL if none is a 64-bit integer.
    """
    watched = plan_requests(targets, endpoints).where(F.col("source") == SOURCE)
    lists = (responses.where(is_url_of(F.col("url"), SOURCE, endpoints))
             .select("url", "fetched_at", F.sha2("body", 256).alias("body_id"), parse_body("body").alias("doc"))
             .select("url", "fetched_at", "body_id", box_list(F.col("doc")).alias("boxes"))
             .select("url", "fetched_at", "body_id", F.posexplode_outer("boxes").alias("at", "box"))
             .where("box.name IS NOT NULL"))
    first = (lists.groupBy("url", "fetched_at", "body_id", F.col("box.name").alias("name"))
             .agg(F.min_by("box.pulls", "at").alias("pulls")))
    seen = (first.groupBy("url", "name")
            .agg(F.min("fetched_at").alias("first_seen"), F.max(F.struct("fetched_at", "pulls")).alias("last")))
    return (seen.join(watched.select("org", "url").distinct(), "url")
            .join(watched.select("org", "name"), ["org", "name"], "left_anti")
            .select("org", "name", "first_seen", F.col("last.fetched_at").alias("last_seen"), "last.pulls"))
