"""Exact interpolated quantiles of groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one buffer. Here a
group beyond a given size is narrowed first: a sketch of its values brackets each
wanted rank, exact counts say on which side of the bracket's ends the rank falls,
and only what lies between them is looked at again. The share that is left falls
by a factor of about eighty a pass, whatever the distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.sources.storage import persist_shared

# Values of one group that a task may hold at once.
MOST_VALUES = 1 << 18
# Evenly spaced quantiles that bracket a rank, and the accuracy of their sketch.
GRID = 256
ACCURACY = 4096


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], most: int = MOST_VALUES) -> DataFrame:
    """``keys`` and ``quantiles``: one double per entry of ``probs``, interpolated
    between neighbouring values. Null values don't count; a group of nulls alone
    has null ``quantiles``. A null key is a group of its own."""
    values = df.select(*keys, F.col(value).cast("double").alias("v"))
    largest = values.groupBy(*keys).agg(F.count("v").alias("n")).agg(F.max("n")).first()[0] or 0
    if largest <= most:
        return values.groupBy(*keys).agg(F.percentile("v", F.array(*map(F.lit, probs))).alias("quantiles"))

    # One struct as key makes null keys meet in joins.
    values = persist_shared(values.select(F.struct(*keys).alias("group"), "v"))
    sizes = persist_shared(values.groupBy("group").agg(F.count("v").alias("n")))
    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[end(place).cast("long") for place in places for end in (F.floor, F.ceil)]))
    found = _values_at(values.filter("v is not null"), sizes.filter("n > 0").select("group", F.explode(ranks).alias("rank"), "n"), most)

    at = found.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def between(place):
        low, high = F.floor(place).cast("long"), F.ceil(place).cast("long")
        a, b = F.element_at("at", low), F.element_at("at", high)
        return F.when(a == b, a).otherwise((high - place) * a + (place - low) * b)

    out = sizes.join(at, "group", "left")
    return out.select("group.*", F.when(F.col("n") > 0, F.array(*map(between, places))).alias("quantiles"))


def _values_at(values: DataFrame, wanted: DataFrame, most: int) -> DataFrame:
    """(group, rank, v): the value at each wanted rank, counted from 0.

    A rank is open while its value is known only to lie between ``low`` and
    ``high``, with ``before`` values up to ``low`` and ``n`` between the two.
    """
    none = F.lit(None).cast("double")
    open_ = wanted.select("group", "rank", none.alias("low"), none.alias("high"), F.lit(0).cast("long").alias("before"), "n")
    grid = F.array(*[F.lit(i / GRID) for i in range(GRID + 1)])
    done = None
    while True:
        inside = (F.col("low").isNull() | (F.col("v") > F.col("low"))) & (F.col("high").isNull() | (F.col("v") < F.col("high")))
        if (open_.agg(F.max("n")).first()[0] or 0) <= most:
            rest = open_.join(values, "group").filter(inside).groupBy("group", "rank", "before").agg(F.sort_array(F.collect_list("v")).alias("vs"))
            rest = rest.select("group", "rank", F.get("vs", (F.col("rank") - F.col("before")).cast("int")).alias("v"))
            return done.union(rest) if done else rest
        edges = open_.join(values, "group").filter(inside).groupBy("group", "rank").agg(F.percentile_approx("v", grid, ACCURACY).alias("edges"))
        step = F.floor((F.col("rank") - F.col("before")) * GRID / F.col("n")).cast("int")
        bracket = persist_shared(open_.join(edges, ["group", "rank"]).select(
            *open_.columns,
            F.get("edges", F.greatest(step - 1, F.lit(0))).alias("a"), F.get("edges", F.least(step + 2, F.lit(GRID))).alias("b"),
        ))
        counted = bracket.join(values, "group").filter(inside).groupBy("group", "rank", "before", "a", "b").agg(
            F.count_if(F.col("v") < F.col("a")).alias("below"), F.count_if(F.col("v") == F.col("a")).alias("at_a"),
            F.count_if((F.col("v") > F.col("a")) & (F.col("v") < F.col("b"))).alias("between"),
        )
        upto = F.col("before") + F.col("below") + F.col("at_a")
        v = F.when(F.col("rank") < upto, F.col("a")).when(F.col("rank") >= upto + F.col("between"), F.col("b"))
        counted = persist_shared(counted.select("group", "rank", "a", "b", upto.alias("upto"), "between", v.alias("v")))
        settled = counted.filter("v is not null").select("group", "rank", "v")
        done = done.union(settled) if done else settled
        open_ = counted.filter("v is null").selectExpr("group", "rank", "a as low", "b as high", "upto as before", "between as n")
