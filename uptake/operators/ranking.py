"""Distribution ranking pages: table rows, per-target rank and hits.

A *ranking table* is a ``table`` element whose class attribute is exactly
``News`` and which has a direct ``tr`` child holding a ``th`` whose text is
exactly ``Page Hit Ranking``; enclosing layout tables do not matter.  Its
*candidate rows* are its direct ``tr`` children (rows under ``tbody`` do not
count) with a ``td`` of class ``phr2`` holding a direct ``a`` child, whose
text is the distribution's name.  Rank is the first text of the row's
``th class="phr1"`` and hits the first text of its ``td class="phr3"``.

Spark's XPath functions need well-formed XML, which web pages are not, so
each distinct page is turned into an array of rows by Python's standard
``html.parser`` inside an Arrow-batched pandas UDF.  Everything after that
(matching targets, choosing the first row, typing the numbers) is Spark.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from uptake import schemas
from uptake.functions import ranking_html
from uptake.functions.columns import regex_is_valid, regex_search, target_pattern
from uptake.operators.filters import keep_rows
from uptake.operators.requests import DEFAULT_ENDPOINTS, plan_requests

# Executors need no copy of this package: the page parser travels with the UDF.
cloudpickle.register_pickle_by_value(ranking_html)
parse_ranking = pandas_udf(ranking_html.rows_of_pages, schemas.RANKING_ROWS)


def _plain_int(text):
    """Trimmed text of ASCII digits as BIGINT; NULL otherwise."""
    digits = F.regexp_extract(text, r"\A\s*([0-9]+)\s*\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def ranking_url(endpoints: dict | None = None) -> str:
    return (endpoints or DEFAULT_ENDPOINTS)["distrowatch"]


def ranking_pages(responses: DataFrame, url: str) -> DataFrame:
    """Distinct landed pages at the ranking URL, each parsed once."""
    pages = (responses.where(F.col("url") == url)
             .select("url", "fetched_at", "body").dropDuplicates())
    return pages.select("url", "fetched_at", F.sha2("body", 256).alias("body_id"),
                        "body", parse_ranking("body").alias("rows"))


def ranking_table_rows(responses: DataFrame, endpoints: dict | None = None) -> DataFrame:
    """Every candidate row of every distinct landed ranking page."""
    pages = ranking_pages(responses, ranking_url(endpoints))
    return (pages.select("url", "fetched_at", F.explode_outer("rows").alias("r"))
            .where(F.col("r").isNotNull())
            .select("url", "fetched_at",
                    F.col("r.position").cast("int").alias("position"),
                    F.col("r.name").alias("name"),
                    _plain_int(F.col("r.rank_text")).alias("rank"),
                    _plain_int(F.col("r.hits_text")).alias("hits")))


def page_rank_pairs(targets: DataFrame, responses: DataFrame,
                    endpoints: dict | None = None) -> DataFrame:
    """Every (ranking target, distinct ranking page) pair with rank, hits and error.

    Errors: ``bad_query`` (invalid pattern), ``not_found`` (no ranking table or
    no matching row), ``bad_value`` (rank or hits of the first matching row
    not plain digits).
    """
    url = ranking_url(endpoints)
    plan = (plan_requests(targets, endpoints)
            .where(F.col("source") == "distrowatch")
            .select("target_id", "source", "org", "name", "url",
                    target_pattern().alias("pattern")))
    # Each page is parsed once; every (page, target) pair then scans the
    # page's rows for the first name its pattern finds.  The search runs only
    # for valid patterns: CASE evaluates just the branch it takes.
    pages = ranking_pages(responses, url).drop("body")
    pairs = (pages.join(plan, "url")
             .withColumn("valid", regex_is_valid("pattern")))
    first = F.when(F.col("valid"), F.try_element_at(
        F.filter("rows", lambda r: regex_search(r["name"], F.col("pattern"))), F.lit(1)))
    out = pairs.withColumn("m", first)
    rank = _plain_int(F.col("m.rank_text"))
    hits = _plain_int(F.col("m.hits_text"))
    error = (F.when(~F.col("valid"), F.lit("bad_query"))
             .when(F.col("m").isNull(), F.lit("not_found"))
             .when(rank.isNull() | hits.isNull(), F.lit("bad_value")))
    return out.select(
        "target_id", "source", "org", "name", "url", "fetched_at", "body_id",
        F.date_trunc("second", "fetched_at").alias("ts"),
        F.when(error.isNull(), rank).alias("rank"),
        F.when(error.isNull(), hits).alias("hits"),
        error.alias("error"))


def page_rank_stats(targets: DataFrame, responses: DataFrame,
                    endpoints: dict | None = None) -> DataFrame:
    """Rank and seven-day hits of each ranking target per distinct page."""
    return (keep_rows(page_rank_pairs(targets, responses, endpoints), F.col("error").isNull())
            .select("target_id", "fetched_at", "ts", "rank", "hits"))


def ranking_leaderboard(responses: DataFrame, k: int = 10,
                        endpoints: dict | None = None) -> DataFrame:
    """Rows ranked 1 to ``k`` of the most recent landed ranking page.

    The newest page is the greatest fetched_at, ties going to the greater
    body in byte order, among pages that have ranking rows.
    """
    pages = ranking_pages(responses, ranking_url(endpoints))
    # The condition sits inside the aggregate: as a filter it would be pushed
    # below the parse and run the parser twice.
    newest = pages.agg(F.max(F.when(F.size("rows") > 0, F.struct("fetched_at", "body", "rows")))
                       .alias("p"))
    top = (newest.select(F.col("p.fetched_at").alias("fetched_at"),
                         F.explode_outer(F.col("p.rows")).alias("r"))
           .where(F.col("r").isNotNull()))
    rank = _plain_int(F.col("r.rank_text"))
    return (top.select(F.col("r.position").cast("int").alias("position"),
                       F.col("r.name").alias("name"), rank.alias("rank"),
                       _plain_int(F.col("r.hits_text")).alias("hits"),
                       "fetched_at")
            .where((F.col("rank") >= 1) & (F.col("rank") <= k)))


def ranking_movers(responses: DataFrame, endpoints: dict | None = None) -> DataFrame:
    """Per listed name: pages listing it, first and last rank, and the climb."""
    rows = (ranking_pages(responses, ranking_url(endpoints))
            .select("fetched_at", "body_id", F.explode_outer("rows").alias("r"))
            .where(F.col("r").isNotNull())
            .select("fetched_at", "body_id", F.col("r.name").alias("name"),
                    _plain_int(F.col("r.rank_text")).alias("rank"))
            .where(F.col("rank").isNotNull()))
    per_page = (rows.groupBy("name", "fetched_at", "body_id")
                .agg(F.min("rank").alias("rank")))
    per_time = (per_page.groupBy("name", "fetched_at")
                .agg(F.min("rank").alias("rank"), F.count(F.lit(1)).alias("pages")))
    return (per_time.groupBy("name")
            .agg(F.sum("pages").alias("pages"),
                 F.min(F.struct("fetched_at", "rank")).alias("first"),
                 F.max(F.struct("fetched_at", F.negative("rank").alias("neg"))).alias("last"))
            .select("name", F.col("pages").cast("bigint").alias("pages"),
                    F.col("first.rank").alias("first_rank"),
                    F.negative(F.col("last.neg")).alias("last_rank"))
            .withColumn("climb", F.col("first_rank") - F.col("last_rank")))
