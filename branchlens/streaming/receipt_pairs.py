"""Per-branch item-pair support and lift, maintained while till lines arrive.

Lines arrive in posting order: late lines can reach a receipt weeks after its
other lines, and some lines arrive twice. Three tables hold what is known:

* receipts: for each batch the items that it added to a receipt, with those known
  before if it was seen earlier, so an item of a receipt is stored once, or once
  more when a late line joins it. Parts are ranges of receipt numbers: a batch
  reads only the ranges its lines fall into.
* counts: baskets of each branch, and those holding an item or a pair of items.
* pairs: the published support and lift.

A batch derives count changes from the items it adds, and rewrites counts and pairs
of the branches it touches. Nothing expires, so late lines always find their
receipt. Each table lists its live parts per batch (see ``parts``): a restart or a
replay neither loses nor double-counts lines, and readers always find a whole
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from branchlens.operators.baskets import baskets, pair_ratios, sorted_pairs, split_counts
from branchlens.streaming.parts import PartTable

RECEIPTS, COUNTS, PAIRS = "receipts", "counts", "pairs"
PAIR_SCHEMA = "branch_id bigint, a string, b string, support double, lift double"
# A range of this many receipt numbers is one part, and parts repeat after so many.
RECEIPTS_PER_RANGE, RANGES = 1 << 20, 4096
BRANCH_PARTS = 64


def receipt_range() -> Column:
    return F.pmod(F.floor(F.col("receipt_id") / RECEIPTS_PER_RANGE), F.lit(RANGES))


def branch_part() -> Column:
    return F.pmod(F.xxhash64("branch_id"), F.lit(BRANCH_PARTS))


def added_items(lines: DataFrame, receipts: PartTable, batch_id: int) -> DataFrame:
    """(branch_id, receipt_id, items, earlier): what the lines add to each receipt,
    and what it held before."""
    keys = ["branch_id", "receipt_id"]
    arrived = baskets(lines)
    known = None
    if receipts.live(batch_id):
        touched = lines.select(receipt_range().cast("string").alias("part")).distinct().collect()
        known = receipts.read([r["part"] for r in touched], batch_id)
    if known is None:
        return arrived.withColumn("earlier", F.array().cast("array<string>"))
    known = known.join(arrived.select(*keys), keys, "left_semi").groupBy(*keys).agg(F.flatten(F.collect_list("items")).alias("earlier"))
    earlier = F.coalesce("earlier", F.array().cast("array<string>"))
    found = arrived.join(known, keys, "left").select(*keys, F.array_except("items", earlier).alias("items"), earlier.alias("earlier"))
    return found.filter(F.size("items") > 0)


def count_changes(added: DataFrame) -> DataFrame:
    """(branch_id, a, b, n): baskets (a and b null), items (b null) and pairs that
    ``added_items`` rows bring."""
    null = F.lit(None).cast("string")
    entry = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    basket = F.when(F.size("earlier") == 0, F.array(entry(null, null))).otherwise(F.array().cast("array<struct<a:string,b:string>>"))
    with_earlier = F.flatten(F.transform("items", lambda x: F.transform("earlier", lambda y: entry(F.least(x, y), F.greatest(x, y)))))
    entries = F.concat(basket, F.transform("items", lambda x: entry(x, null)), sorted_pairs(F.col("items")), with_earlier)
    return added.select("branch_id", F.explode(entries).alias("e")).groupBy("branch_id", "e.a", "e.b").agg(F.count("*").alias("n"))


def fold_lines(spark: SparkSession, lines: DataFrame, batch_id: int, state_dir: str) -> None:
    """Fold one batch of till lines into the tables and publish its branches' pairs."""
    receipts, counts, pairs = (PartTable(spark, f"{state_dir}/{n}") for n in (RECEIPTS, COUNTS, PAIRS))
    written = receipts.write(added_items(lines, receipts, batch_id), batch_id, receipt_range(), extend=True)
    if not written:
        return
    changes = count_changes(spark.read.parquet(*[f"{receipts.path}/batch={batch_id}/part={p}" for p in written]))
    if counts.live(batch_id):
        touched = spark.read.parquet(f"{receipts.path}/batch={batch_id}").select(branch_part().cast("string").alias("part")).distinct().collect()
        earlier = counts.read([r["part"] for r in touched], batch_id)
        if earlier is not None:
            changes = changes.unionByName(earlier).groupBy("branch_id", "a", "b").agg(F.sum("n").alias("n"))
    renewed = counts.write(changes, batch_id, branch_part())
    pairs.write(pair_ratios(*split_counts(counts.read(renewed, batch_id + 1))), batch_id, branch_part())


def run_receipt_pairs_stream(
    spark: SparkSession,
    source: str,
    schema,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet till-line files at ``source``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on new files. ``published_pairs`` reads the result.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source).select("branch_id", "receipt_id", "item_id")
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: fold_lines(df.sparkSession, df, batch_id, state_dir))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def published_pairs(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest complete pair table; empty before the first pair."""
    pairs = PartTable(spark, f"{state_dir}/{PAIRS}").read()
    return pairs if pairs is not None else spark.createDataFrame([], PAIR_SCHEMA)
