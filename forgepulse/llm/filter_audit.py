"""How quality filters act on each other: what every order of them removes, step by step.

Four filters look at one text alone; the fifth removes repeats of a text. To find
repeats, a counting Bloom filter is built first: every text adds one to a cell for
each of several hash functions. Spark merges the counts of all tasks, so a cell is
a row and the filter grows with the table. A text with a cell of its own is certainly
unique and is cleared; only the others are brought together to compare
whole texts, by their SHA-256, and find the least id of each.

A document's failures make a mask, and all reports follow from the number of
documents for each mask. Repeats correct these numbers, so they never have to
be joined back to all documents.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.session import materialize

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Cells for each row and hash function: about one unique text in 270 is compared needlessly.
CELLS_PER_ROW = 16
HASH_FUNCTIONS = 2
TOTALS = ("documents", "good", "toxic")


def text_failures(text: Column) -> Column:
    """Mask of the filters that a text fails by itself.

    A: under 50 words. B: under 65 distinct words in 100. C: over 5 plain
    capitals in 100 characters. D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    fails = [count < 50, 100 * distinct < 65 * count, 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]
    mask = F.lit(0)
    for bit, failed in enumerate(fails):
        mask = mask + F.when(failed, 1 << bit).otherwise(0)
    return mask


def possible_repeats(rows: DataFrame, cells: int) -> DataFrame:
    """Rows whose ``print`` shares every one of its cells with another row. Certainly unique ones are gone."""
    for function in range(HASH_FUNCTIONS):
        cell = F.pmod(F.xxhash64("print", F.lit(function)), F.lit(cells))
        counts = rows.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("count"))
        rows = rows.withColumn("cell", cell).join(counts.filter("count > 1"), "cell", "left_semi").drop("cell")
    return rows


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones for every part and mask of failures.

    ``docs`` needs doc_id, text and source, ``labels`` doc_id, quality and toxic.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("print"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").withColumn("documents", F.lit(1).cast("long")).na.fill(0, ["good", "toxic"])
    rows = materialize(rows, "filter-masks")
    suspects = materialize(possible_repeats(rows, CELLS_PER_ROW * max(1, rows.count())), "filter-suspects")
    firsts = suspects.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("count")).filter("count > 1")
    repeats = suspects.join(firsts.select("print", "first"), "print").filter(F.col("doc_id") > F.col("first"))
    corrections = [repeats.select("part", (F.col("mask") + bit).alias("mask"), *((sign * F.col(c)).alias(c) for c in TOTALS)) for sign, bit in ((-1, 0), (1, REPEATED))]
    counted = rows.select("part", "mask", *TOTALS).unionByName(corrections[0]).unionByName(corrections[1])
    return counted.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in TOTALS))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does in every order of all five, for each source.

    Output, one row per part (the source; null counts as the empty text),
    filter_order and step: documents kept after the step; removed by it; redundant
    (failing its filter, but removed earlier); unique_fails (failing no other
    filter); good_lost and toxic_lost among the removed; and shapley, what the
    filter removes summed over all orders. Null texts are empty. A document
    without a doc_id is never a repeat, nor are rows that share the least doc_id
    of their text. Several labels of a doc_id count as one. An empty table gives no rows.
    """
    steps = [
        {"filter_order": order, "step": step + 1, "own": 1 << FILTERS.index(name), "earlier": sum(1 << FILTERS.index(e) for e in order[:step])}
        for order in map("".join, permutations(FILTERS)) for step, name in enumerate(order)
    ]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>")
    counts = materialize(failure_counts(docs, labels), "filter-counts").select("*", F.inline(listed))
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    gone = F.col("mask").bitwiseAND(F.col("earlier")) != 0

    def total(which: Column, column: str = "documents") -> Column:
        return F.sum(F.when(which, F.col(column)).otherwise(0)).cast("long")

    orders = len(steps) // len(FILTERS)
    return counts.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
        # a filter comes before the others that a document fails in an equal share of the orders
        F.sum(F.when(fails, F.col("documents") * (orders / F.bit_count("mask")).cast("long")).otherwise(0)).cast("long").alias("shapley"),
    )
