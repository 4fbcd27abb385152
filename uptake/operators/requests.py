"""Targets: fetch plan, topics and up-front validation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import regex_is_valid, target_pattern, topic_for

SOURCES = ("dockerhub", "github", "reddit", "vagrantup", "mattermost",
           "distrowatch", "epel")

# URL template of each source's API; {org} and {name} are filled with the
# target's text as is.
DEFAULT_ENDPOINTS = {
    "dockerhub": "https://registry.hub.test/v2/repositories/{org}/{name}/",
    "github": "https://api.code.test/repos/{org}/{name}",
    "vagrantup": "https://boxes.vagrant.test/api/v1/user/{org}/",
    "reddit": "https://forum.social.test/r/{name}/about.json",
    "mattermost": "https://{name}/api/v4/analytics/old?name=standard",
    "distrowatch": "https://rank.distros.test/index.php?dataspan=1",
    "epel": "https://countme.stats.test/csv-reports/countme/totals.db",
}

# Request header names per source.  The chat server's bearer token is added
# by the fetcher at request time and is never stored in a column.
HEADER_NAMES = {
    "github": ["User-Agent"],
    "reddit": ["User-Agent"],
    "mattermost": ["Authorization", "Content-Type"],
}


def _template(template: str) -> Column:
    """``concat`` of a ``{org}``/``{name}`` template; NULL if a used part is NULL."""
    parts, rest = [], template
    while rest:
        i = min([p for p in (rest.find("{org}"), rest.find("{name}")) if p >= 0],
                default=-1)
        if i < 0:
            parts.append(F.lit(rest))
            break
        if i:
            parts.append(F.lit(rest[:i]))
        key = "org" if rest.startswith("{org}", i) else "name"
        parts.append(F.col(key))
        rest = rest[i + len(key) + 2:]
    return F.concat(*parts)


def url_for(source="source", endpoints: dict | None = None) -> Column:
    endpoints = endpoints or DEFAULT_ENDPOINTS
    src = F.col(source) if isinstance(source, str) else source
    expr = None
    for key, template in endpoints.items():
        expr = (F.when(src == key, _template(template)) if expr is None
                else expr.when(src == key, _template(template)))
    return expr


def is_url_of(url: Column, source: str, endpoints: dict | None = None) -> Column:
    """Whether a URL has the fixed beginning and end of a source's template."""
    parts = re.split(r"\{(?:org|name)\}", (endpoints or DEFAULT_ENDPOINTS)[source])
    return url.startswith(parts[0]) & url.endswith(parts[-1])


def header_names(source="source") -> Column:
    src = F.col(source) if isinstance(source, str) else source
    expr = F.when(F.lit(False), F.array())
    for key, names in HEADER_NAMES.items():
        expr = expr.when(src == key, F.array(*[F.lit(n) for n in sorted(names)]))
    return expr.otherwise(F.array().cast("array<string>"))


def plan_requests(targets: DataFrame, endpoints: dict | None = None) -> DataFrame:
    """One row per target whose URL can be built: ``url`` and ``header_names``.

    Targets sharing a URL keep a row each; ``fetch_list`` gives one fetch per
    distinct URL.  Other columns of ``targets`` pass through.
    """
    return (targets
            .withColumn("url", url_for("source", endpoints))
            .withColumn("header_names", header_names("source"))
            .where(F.col("url").isNotNull()))


def request_plan(targets: DataFrame, endpoints: dict | None = None) -> DataFrame:
    return plan_requests(targets, endpoints).select(
        "target_id", "source", "url", "header_names")


def fetch_list(plan: DataFrame) -> DataFrame:
    """One fetch per distinct URL of a request plan, with its header names."""
    return plan.groupBy("url").agg(F.first("header_names").alias("header_names"))


def topics_for_targets(targets: DataFrame, endpoints: dict | None = None) -> DataFrame:
    """The topic each target publishes on (EPEL: its ``all`` total)."""
    return (plan_requests(targets, endpoints)
            .select("target_id", topic_for("source").alias("topic")))


def validate_targets(targets: DataFrame, endpoints: dict | None = None) -> DataFrame:
    """Targets that cannot run, with the first reason that applies."""
    endpoints = endpoints or DEFAULT_ENDPOINTS
    known = F.col("source").isin(*SOURCES)
    url = url_for("source", endpoints)
    bad_query = ((F.col("source") == "distrowatch")
                 & ~regex_is_valid(target_pattern()))
    reason = (F.when(~known, F.lit("unknown_source"))
              .when(url.isNull(), F.lit("no_url"))
              .when(bad_query, F.lit("bad_query")))
    return (targets.select("target_id", "source", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Reference SQL (DuckDB) of the fetch plan and the topics, with the default
# endpoints.
_URL_SQL = """CASE source
  WHEN 'dockerhub' THEN 'https://registry.hub.test/v2/repositories/' || org || '/' || name || '/'
  WHEN 'github' THEN 'https://api.code.test/repos/' || org || '/' || name
  WHEN 'vagrantup' THEN 'https://boxes.vagrant.test/api/v1/user/' || org || '/'
  WHEN 'reddit' THEN 'https://forum.social.test/r/' || name || '/about.json'
  WHEN 'mattermost' THEN 'https://' || name || '/api/v4/analytics/old?name=standard'
  WHEN 'distrowatch' THEN 'https://rank.distros.test/index.php?dataspan=1'
  WHEN 'epel' THEN 'https://countme.stats.test/csv-reports/countme/totals.db' END"""

REQUEST_PLAN_SQL = f"""
SELECT target_id, source, url,
       CASE WHEN source IN ('github', 'reddit') THEN ['User-Agent']
            WHEN source = 'mattermost' THEN ['Authorization', 'Content-Type']
            ELSE CAST([] AS VARCHAR[]) END AS header_names
FROM (SELECT *, {_URL_SQL} AS url FROM targets) WHERE url IS NOT NULL
"""

TOPICS_FOR_TARGETS_SQL = f"""
SELECT target_id, CASE source
  WHEN 'dockerhub' THEN 'stats/usage/dockerhub/' || org || '/' || name
  WHEN 'vagrantup' THEN 'stats/usage/vagrantup/' || org || '/' || name
  WHEN 'epel' THEN 'stats/usage/epel/' || org || '/all'
  WHEN 'github' THEN 'stats/social/github/' || org || '/' || name
  WHEN 'reddit' THEN 'stats/social/reddit/' || name
  WHEN 'distrowatch' THEN 'stats/social/distrowatch/' || org
  WHEN 'mattermost' THEN 'stats/social/' || name END AS topic
FROM (SELECT *, {_URL_SQL} AS url FROM targets) WHERE url IS NOT NULL
"""
