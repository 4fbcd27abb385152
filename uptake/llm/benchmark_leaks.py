"""Find benchmark passages in documents, also with other numbers, units and names.

Texts become templates: numbers, the units after them and capitalised names
within a sentence turn into typed placeholders. Windows of five template words
are joined by hash. Where they hold placeholders, windows of the plain words in
lower case are joined too, as text without its capitals shows no names. What stood in the placeholders must map consistently: one
value of the benchmark to one value in the document. Built-in functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SIMILARITY = 0.8
#: Windows of the benchmark that are broadcast at once, about 50 bytes each.
BROADCAST_WINDOWS = 1_000_000
UNITS = ("km|m|cm|mm|mi|miles?|ft|feet|inch(?:es)?|kg|g|mg|lbs?|pounds?|tons?|l|ml|litres?|liters?|gallons?|"
         "s|sec(?:onds?)?|min(?:utes?)?|h|hours?|days?|weeks?|months?|years?|°[CF]|%|[$€£]|dollars?|euros?|cents?")


def template(text: Column) -> Column:
    """The text in lower case with typed placeholders; white space stays as it is."""
    text = F.regexp_replace(text, r"\d+(?:[.,:/]\d+)*", "<0>")
    text = F.regexp_replace(text, rf"<0>([ -]?)(?:{UNITS})(?![\p{{L}}\p{{N}}])", "<0>$1<1>")
    # Few letters are capitals, so what stands before is looked at after that.
    text = F.regexp_replace(text, r"(?=\p{Lu})(?<=[\p{L}\p{N},;>] )\p{Lu}\p{Ll}+", "<2>")
    return F.lower(text)


def windows(rows: DataFrame, key: str) -> DataFrame:
    """(key, n, at, hash, plain, words, template): each window's place and hash, with the text's words.

    A window with placeholders has a second row for its plain words, with `plain`
    set. `n` is the number of windows. A text of fewer than five words has none."""
    text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    words = rows.select(key, text.alias("text")).select(
        key, *(F.split(t, " ").alias(name) for t, name in (
            (F.col("text"), "words"), (template(F.col("text")), "template"), (F.lower("text"), "lower"))))
    size = F.size("template")
    n = size - (WINDOW - 1)
    # A window starts at one of the template words, or of the plain ones that follow them.
    start = F.explode_outer(F.when(n > 0, F.sequence(F.lit(0), size + n - 1)))
    each = (words.select(key, "words", "template", F.concat("template", "lower").alias("all"))
            .select(key, "words", "template", "all", start.alias("start"))
            .withColumns({"n": n, "plain": F.col("start") >= size})
            .withColumn("at", F.when(F.col("plain"), F.col("start") - size).otherwise(F.col("start")) + 1)
            .where("start IS NOT NULL AND at <= n"))
    return (each.where(~F.col("plain") | reduce(Column.__or__, (_word("template", k).contains("<") for k in range(WINDOW))))
            .select(key, "n", "at", F.xxhash64(F.slice("all", F.col("start") + 1, WINDOW)).alias("hash"),
                    "plain", "words", "template"))


def _word(column: str, k: int) -> Column:
    return F.get(column, F.col("at") + (k - 1))


def slots() -> Column:
    """The words of a row of `windows` that hold a placeholder, the others empty; all empty if it is plain.

    Taken from the whole text only for windows that are wanted."""
    return F.concat_ws(" ", *(F.when(~F.col("plain") & _word("template", k).contains("<"), _word("words", k)).otherwise("")
                              for k in range(WINDOW)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, same_values) for each benchmark item that a document holds.

    `docs` has doc_id and text, `benchmark` item_id and text. `similarity` is the
    share of the item's windows found, 0.8 or more; `same_values` is false if
    numbers, units or names differ. An item's first word counts in no window but
    its only one: where a passage lies within a sentence, its capital looks like a
    name's. Null and empty texts, texts under five words and null ids never match;
    repeated rows count once."""
    items = windows(benchmark.where("item_id IS NOT NULL").select("item_id", "text").distinct(), "item_id")
    items = (items.where("at > 1 OR n = 1")
             .select("item_id", F.greatest(F.col("n") - 1, F.lit(1)).alias("of"), F.col("at").alias("item_at"), "hash",
                     slots().alias("item_slots")))
    parts = -(-max(items.count(), 1) // BROADCAST_WINDOWS)
    own = windows(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), "doc_id")
    hits = reduce(DataFrame.unionByName, (
        own.join(F.broadcast(items.where(F.pmod("hash", F.lit(parts)) == part)), "hash")
        .select("doc_id", "at", slots().alias("slots"), "item_id", "of", "item_at", "item_slots") for part in range(parts)))

    pairs = F.arrays_zip(F.split("item_slots", " ").alias("item"), F.split("slots", " ").alias("doc"))
    # Windows at the same distance belong to one copy of the item.
    copies = (hits.groupBy("doc_id", "item_id", "of", (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.collect_set("item_at").alias("found"),
                   F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
              .withColumn("pairs", F.filter("pairs", lambda p: p["item"] != ""))
              .where(F.size("pairs") == F.size(F.array_distinct("pairs.item"))))
    return (copies.groupBy("doc_id", "item_id", "of")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"),
                 F.min(F.forall("pairs", lambda p: p["item"] == p["doc"])).alias("same_values"))
            .select("doc_id", "item_id", (F.col("found") / F.col("of")).alias("similarity"), "same_values")
            .where(F.col("similarity") >= SIMILARITY))
