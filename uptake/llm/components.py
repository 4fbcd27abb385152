"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.steps import Steps

#: Links that one task contracts at a time (16 bytes each, some 100 MB at work).
TASK_LINKS = 1 << 20


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the least one that it reaches by the links (a, b)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while True:
        x, y = least[a], least[b]
        if (x == y).all():
            break
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (further := least[least]).tobytes() != least.tobytes():
            least = further
    moved = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[moved], nodes[least[moved]]


def _contracted(links: DataFrame, task_links: int) -> DataFrame:
    """The same components in fewer links, as far as each task sees them."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def stars() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in contract(*(np.concatenate(x) for x in zip(*held, strict=True)))], ["a", "b"])

        for batch in batches:
            held.append((batch.column("a").to_numpy(), batch.column("b").to_numpy()))
            size += batch.num_rows
            if size > 2 * task_links:
                yield stars()
                held, size = [], 0
        if held:
            yield stars()

    return links.mapInArrow(each, "a long, b long")


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours, those above it or the rest, to the least of them and itself."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # `a` is the centre; with `larger` false, links run from the greater node to the lesser.
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = both.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one link upwards, or only links from others."""
    up, down = (F.struct(F.col(c).alias("id"), F.lit(n).alias("up")) for c, n in (("a", 1), ("b", 0)))
    return (links.select(F.explode(F.array(up, down)).alias("end")).groupBy("end.id")
            .agg(F.sum("end.up").alias("up"), F.count("*").alias("n")).where("up > 0 AND n > 1").isEmpty())


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(id, component) for each node of `links` (a, b); a component is named by its least id.

    Each task first contracts the links it holds. Where links take several tasks,
    larger and smaller neighbours are then pulled to the least one in turn, so that
    paths halve, until every component is a star. Needs a checkpoint folder."""
    steps = Steps(links.sparkSession, "components")
    now = steps.keep(links.where("a <> b").select("a", "b"))
    while True:
        tasks = max(1, -(-now.count() // task_links))
        now = steps.keep(_contracted(now.coalesce(tasks), task_links))
        if tasks == 1 or _are_stars(now):
            break
        now = steps.keep(_tidy(_stars(_tidy(_stars(now, larger=True)), larger=False)).distinct())
    return (now.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
