"""Audit how quality filters interact: what each one removes, alone and behind the others.

A document's failed filters form a mask. Documents are counted per part of the corpus,
mask and label, which leaves at most a few hundred cells whatever the corpus holds. Each
cell is then folded across every order in which the filters can be applied, and the
weighted results of a part's cells are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a filter removes: A too few words, B too repetitive, C too many capitals,
#: D symbols of markup or code, E copies of a document with a smaller id.
FILTERS = "ABCDE"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters A to D on a text that isn't NULL."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * distinct < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, a boolean per filter (true: failed), ``good``, ``toxic`` and the count ``n``.

    Texts are compared by their SHA-256. Only digests, ids and flags are shuffled. A
    digest's smallest id is looked up by id and digest, so a text that very many documents
    share isn't gathered anywhere.
    """
    text = F.coalesce("text", F.lit(""))
    described = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"),
        *(fails.alias(name) for name, fails in text_failures(text).items()))
    firsts = (docs.select("doc_id", F.sha2(text, 256).alias("digest")).groupBy("digest")
              .agg(F.min("doc_id").alias("first")).withColumn("is_first", F.lit(True)))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    return (described
            .join(firsts.withColumnRenamed("digest", "same"),
                  F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("same")),
                  "left")
            .join(marks, F.col("doc_id") == F.col("labelled"), "left")
            .groupBy("part", *FILTERS[:-1], F.col("is_first").isNull().alias(FILTERS[-1]),
                     F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
            .agg(F.count("*").alias("n")))


def _steps(order: Column) -> Column:
    """One struct of weighted MEASURES per step of ``order``, for the cell in this row."""
    failed = F.create_map(*(c for f in FILTERS for c in (F.lit(f), F.col(f))))
    alone = sum(F.col(f).cast("int") for f in FILTERS) == 1
    n = lambda holds: F.when(holds, F.col("n")).otherwise(0).cast("long")

    def apply(state: Column, name: Column) -> Column:
        fails, gone = failed[name], state["gone"]
        now = fails & ~gone
        step = F.struct(
            n(~gone & ~fails).alias("kept"), n(now).alias("removed"),
            n(fails & gone).alias("redundant"), n(fails & alone).alias("unique_fails"),
            n(now & F.col("good")).alias("good_lost"), n(now & F.col("toxic")).alias("toxic_lost"))
        return F.struct((gone | fails).alias("gone"),
                        F.concat(state["steps"], F.array(step)).alias("steps"))

    fields = ",".join(f"{m}:bigint" for m in MEASURES)
    start = F.struct(F.lit(False).alias("gone"),
                     F.array().cast(f"array<struct<{fields}>>").alias("steps"))
    return F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each of the 120 orders, per ``part`` (``lang``).

    Counts documents that are ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing it, but removed before), failing it only (``unique_fails``), and removed by it
    though of good quality (``good_lost``) or as toxic (``toxic_lost``). ``shapley`` is what
    the step's filter removes, summed over all orders.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. A NULL text counts as empty and a
    NULL lang as an empty name. A NULL id comes after all others. Rows repeated with one id
    count each and aren't copies of each other. Of repeated labels, any that says good or
    toxic holds. An empty table gives no rows.
    """
    orders = F.array(*(F.lit("".join(o)) for o in permutations(FILTERS)))
    cells = failure_cells(docs, labels).withColumn("results", F.transform(orders, lambda o: F.struct(
        o.alias("filter_order"), _steps(o).alias("steps"))))
    sums = (cells.select("part", F.explode("results").alias("result"))
            .select("part", "result.filter_order", F.posexplode("result.steps"))
            .groupBy("part", "filter_order", (F.col("pos") + 1).alias("step"))
            .agg(*(F.sum(f"col.{m}").alias(m) for m in MEASURES)))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    shares = sums.groupBy("part", own.alias("own")).agg(F.sum("removed").alias("shapley"))
    return (sums.withColumn("own", own).join(shares, ["part", "own"])
            .select("part", "filter_order", "step", *MEASURES, "shapley"))
