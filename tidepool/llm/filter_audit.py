"""Audit how corpus filters interact: what each removes after, before and without the others.

The filters applied so far are a state, and applying one more is an edge to the next state. An
order of n filters is a path of n edges through the lattice of all 2^n states. An edge removes the
same documents on every path, so each is worked out once: weighted by the number of paths through it, its
removals give Shapley values, and the edges along one path give the steps of that order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def path_counts(n: int) -> list[tuple[int, int, int]]:
    """Every edge of the lattice of ``n`` filters: filters applied before (bits), the filter's bit, and the number of orders through it."""
    full = (1 << n) - 1
    bits = [1 << k for k in range(n)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full):
        for bit in bits:
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    return [(state, bit, reaching[state] * leaving[state | bit]) for state in range(full) for bit in bits if not state & bit]


def failed_filters(failing: Sequence[Column]) -> Column:
    """A bitmask with bit k for ``failing[k]``; a null condition is false."""
    return sum((F.coalesce(f, F.lit(False)).cast("int") * (1 << k) for k, f in enumerate(failing)), F.lit(0))


def failure_counts(documents: DataFrame, filters: int, counted: Sequence[str] = ()) -> DataFrame:
    """Documents by part and by the filters they fail, with one more filter for copies.

    ``documents`` has part, ``failed`` (bits of the other ``filters``, which depend on the text alone), ``digest`` (equal for equal texts),
    ``rank`` and a boolean column for each name of ``counted``; null is false. Of the documents that share a digest all but
    that of lowest rank (null last, one of several) fail the filter for copies, whose bit comes next. Returns part, failed, ``rows``, and the
    rows with each flag. Copies are added up before anything is compared, so a text that very many documents share takes a few rows.
    """
    flags = [F.coalesce(name, F.lit(False)).cast("int").alias(name) for name in counted]
    texts = documents.select("part", "failed", "digest", "rank", *flags).groupBy("digest", "part", "failed", *counted).agg(
        F.count(F.lit(1)).alias("all"), F.min("rank").alias("rank"))
    order = Window.partitionBy("digest").orderBy(F.col("rank").asc_nulls_last(), "part", *counted)
    texts = texts.withColumn("first", (F.row_number().over(order) == 1).cast("long"))
    split = F.array(F.struct("failed", F.col("first").alias("rows")),
                    F.struct((F.col("failed") + (1 << filters)).alias("failed"), (F.col("all") - F.col("first")).alias("rows")))
    return texts.select("part", *counted, F.inline(split)).groupBy("part", "failed").agg(
        *(F.sum(F.col("rows") * F.col(name)).alias(name) for name in counted), F.sum("rows").alias("rows"))


def edge_removals(counts: DataFrame, filters: int, counted: Sequence[str] = ()) -> DataFrame:
    """What every edge of the lattice removes in every part.

    ``counts`` is a table as made by ``failure_counts``. Returns part, ``applied`` and ``bit`` (the edge), ``kept`` (documents
    left after it), ``removed``, ``redundant`` (failing its filter, removed before), ``unique_fails`` (failing
    no other filter), ``shapley`` (the filter's removals, added up over all orders) and, for each name of ``counted``, its removed documents.
    """
    edges = F.array(*(F.struct(F.lit(a).alias("applied"), F.lit(b).alias("bit"), F.lit(n).cast("long").alias("orders")) for a, b, n in path_counts(filters)))
    failed, applied, bit = F.col("failed"), F.col("applied"), F.col("bit")
    fails = failed.bitwiseAND(bit) != 0
    removed = fails & (failed.bitwiseAND(applied) == 0)

    def total(where: Column, column: str = "rows") -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    summed = counts.select("*", F.inline(edges)).groupBy("part", "applied", "bit", "orders").agg(
        total(failed.bitwiseAND(applied + bit) == 0).alias("kept"), total(removed).alias("removed"), total(fails & ~removed).alias("redundant"),
        total(failed == bit).alias("unique_fails"), *(total(removed, name).alias(name) for name in counted))
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit"))
    return summed.withColumn("shapley", shapley).drop("orders")


def steps_of_orders(removals: DataFrame, names: str, orders: Sequence[str] | None = None) -> DataFrame:
    """The edges along each order of filters: ``filter_order``, ``step`` (from 1) and the columns of ``removals``.

    ``names`` has a letter for each bit; ``orders`` lists words of all these letters, by default every permutation.
    """
    routes = []
    for order in orders or map("".join, permutations(names)):
        applied = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            routes.append((order, step, applied, bit))
            applied |= bit
    routes = removals.sparkSession.createDataFrame(routes, "filter_order string, step int, applied int, bit int")
    # A row for each step of an order, so its size does not depend on the documents.
    return removals.join(F.broadcast(routes), ["applied", "bit"]).drop("applied", "bit")
