"""Rearrange texts so that a language model learns to fill in a missing middle.

A text is cut at two random places between its units (code points, words or
whatever a pattern matches) and written as prefix, suffix, middle. The places
are found in a skip list over the units, so that both cuts fall exactly on the
units drawn, however long the text and whatever its units."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CODE_POINT = "(?s:.)"
#: Each express lane links every eighth node of the lane below.
LANE_STEP = 8


class SkipList:
    """Units of a text under express lanes. Each link of a lane carries how many
    units and how many code points it spans."""

    def __init__(self, text: str, unit: re.Pattern):
        ends = np.fromiter(map(re.Match.end, unit.finditer(text)), np.int64)
        self.units = len(ends)
        if self.units:
            ends[-1] = len(text)  # what follows the last match belongs to it
        lane = np.ones(self.units, np.int64), np.diff(ends, prepend=0)
        self.lanes = [lane]
        while len(lane[0]) > LANE_STEP:
            starts = np.arange(0, len(lane[0]), LANE_STEP)
            lane = np.add.reduceat(lane[0], starts), np.add.reduceat(lane[1], starts)
            self.lanes.append(lane)

    def code_points_before(self, rank: int) -> int:
        """Code points in the first `rank` units."""
        node = units = points = 0
        for widths, lengths in reversed(self.lanes):
            node *= LANE_STEP
            while units < rank and units + widths[node] <= rank:
                units += int(widths[node])
                points += int(lengths[node])
                node += 1
        return points


def _draw(seed: str, k: int) -> Column:
    """The k-th of eight random numbers below 2^32 that belong to a document's id."""
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, seed: str, unit: str = CODE_POINT, plain_percent: int = 10,
              suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of `docs` (doc_id, text).

    `n` is the number of units, the matches of `unit` from left to right; what lies
    before a match belongs to it. Both cuts are drawn from all n + 1 places. `form`
    is psm (prefix, suffix, middle), spm (suffix first) or plain, the unchanged text
    with null cuts. Empty texts and those that hold a marker stay plain. The draws
    depend on `seed` and doc_id only; rows of one doc_id share them, and a null
    doc_id counts as empty text. A null text counts as empty. Other columns are
    left out."""

    @F.arrow_udf("struct<n long, low long, high long>")
    def cut(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        pattern, found = re.compile(unit), np.zeros((3, len(text)), np.int64)
        for k, (t, a, b) in enumerate(zip(text, first, second, strict=True)):
            units = SkipList(t.as_py(), pattern)
            ranks = sorted(draw.as_py() % (units.units + 1) for draw in (a, b))
            found[:, k] = units.units, *map(units.code_points_before, ranks)
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["n", "low", "high"])

    text, place = F.col("text"), F.col("place")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text, F.lit(marker))
    plain = (text == "") | marked | (_draw(seed, 2) % 100 >= 100 - plain_percent)
    form = (F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "text", form.alias("form"), cut("text", _draw(seed, 0), _draw(seed, 1)).alias("place")))
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), place.low.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, (place.low + 1).cast("int"), (place.high - place.low).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, (place.high + 1).cast("int"), F.length(text)))
    is_cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", place.n.alias("n"), "form", F.when(is_cut, place.low).alias("prefix_chars"),
        F.when(is_cut, place.high - place.low).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias("output"))


def restore(rearranged: DataFrame) -> DataFrame:
    """`rearranged` (form, output) with the column `restored`: the text before it was cut up."""

    def between(start: str, stop: str | None) -> Column:
        rest = F.split_part("output", F.lit(start), F.lit(2))
        return F.split_part(rest, F.lit(stop), F.lit(1)) if stop else rest

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return rearranged.withColumn("restored", F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm)
                                 .otherwise(F.col("output")))
