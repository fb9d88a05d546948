"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the words by its weight, but at most a fixed number of times its
own words; what it cannot use goes to the others. Every document is taken as many whole times
as its source's target holds its source. What the target still needs is a sample in which longer
texts are likelier: each doubling of a text's size raises its inclusion probability p by a fixed
factor, and p is scaled so that the expected words are those needed. Where p would reach 1 the
document is taken for certain. The others are ranked by

    (u / (1 - u)) / (p / (1 - p))        with u a random number fixed by the document's id,

the random odds over the inclusion odds. The documents ranked first are taken until their
words fill what the source still needs, so the sample's size is fixed, not random. Ranks are
found from sums over narrow bands of the ranking; only the band that holds the cut, about a
two-thousandth of a source, is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweetledger.llm.shared import stored, unused_name
from sweetledger.operators.ordering import materialize

WEIGHTS = (5.0, 2.0, 1.0)
BANDS = 512  # per unit of log odds; bounds the rows of a source's sums, however large it is


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, most_copies: int = 3) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in code-point order, null last, weigh ``weights``, repeating. ``share`` of all
    words is dealt out by weight, but no source gets over ``most_copies`` times its words; the
    excess goes to the others by weight until none is above.
    """
    of = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = of.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    # Filled in the order in which sources reach their limit; "level" is the words per weight
    # that a source would get if all before it were full.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("level") < F.col("most") / F.col("weight"), F.col("level"))).over(whole)
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def inclusion(classes: DataFrame, targets: DataFrame, per_doubling: float) -> DataFrame:
    """(planned_source, planned_doublings, source_size, target, certain, odds, needed) from rows (source, doublings, words).

    A class holds a source's texts of 2 ** doublings words up to twice as many. ``certain`` is
    the number of copies that all its documents get, ``odds`` are those of one more, and
    ``needed`` is the number of words that the source's sample has to add to the certain ones.
    """
    whole = F.floor(F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0)))
    known = targets.select(F.col("source").alias("planned_source"), "source_size", "target", whole.alias("whole"))
    planned = classes.join(known, F.col("source").eqNullSafe(F.col("planned_source"))).drop("source")
    planned = planned.withColumn("weight", F.pow(F.lit(per_doubling), "doublings")).withColumn("rest", F.expr("target - whole * source_size"))
    # Likeliest first. "level" is the scale of the weights if all classes before are certain.
    source = Window.partitionBy("planned_source")
    order = source.orderBy(F.desc("weight"), "doublings")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0))
    planned = planned.withColumn("level", F.try_divide(left, F.sum(F.col("words") * F.col("weight")).over(onward)))
    level = F.max(F.when(F.col("level") * F.col("weight") < 1, F.col("level"))).over(source)
    chance = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(level * F.col("weight"), F.lit(1.0))))
    planned = planned.withColumn("chance", F.when(F.col("rest") > 0, chance).otherwise(0.0))
    sure = F.when(F.col("chance") == 1, F.col("words")).otherwise(0)
    return planned.select(
        "planned_source",
        F.col("doublings").alias("planned_doublings"),
        "source_size",
        "target",
        (F.col("whole") + F.floor("chance")).alias("certain"),
        F.when(F.col("chance") < 1, F.col("chance") / (1 - F.col("chance"))).otherwise(0.0).alias("odds"),
        (F.col("rest") - F.sum(sure).over(source)).alias("needed"),
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.0,
    most_copies: int = 3,
    per_doubling: float = 1.1,
    seed: int = 1,
    row: str | None = None,
) -> DataFrame:
    """(doc_id, row, size, source_size, target, copies, taken) for each row of ``docs``.

    ``docs`` has doc_id, text and source; ``row`` may name a column with a number for each row.
    size counts words and taken = copies * size. A text twice as long as another is
    ``per_doubling`` times as likely to be sampled. Null and empty texts have size 0 and are
    never sampled. Reruns take the same documents. Rows that are equal throughout count one by
    one. An empty table gives an empty result.
    """
    number = F.col(row) if row else F.lit(0).cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = materialize(
        docs.select(
            F.col("doc_id").cast("long"), number.alias("row"), F.col("source").cast("string"), word_count(text).alias("size"), F.xxhash64(text).alias("tie")
        )
    )
    sized = sized.withColumn("doublings", F.length(F.bin("size")) - 1)
    classes = materialize(sized.groupBy("source", "doublings").agg(F.sum("size").alias("words")))
    targets = source_targets(classes.withColumnRenamed("words", "size"), weights, share, most_copies)
    planned = materialize(inclusion(classes, targets, per_doubling))

    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12) + 0.5) / float(1 << 52)
    of_class = F.col("source").eqNullSafe(F.col("planned_source")) & (F.col("doublings") == F.col("planned_doublings"))
    joined = sized.join(planned, of_class).drop("planned_source", "planned_doublings", "doublings")
    ranked = joined.withColumn("rank", F.log(random / (1 - random)) - F.log("odds")).withColumn("band", F.floor(F.col("rank") * BANDS))
    sampled = (F.col("size") > 0) & (F.col("odds") > 0)

    bands = ranked.filter(sampled).groupBy("source", "band").agg(F.sum("size").alias("words"), F.first("needed").alias("needed"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("band"))
    cut = (
        bands.withColumn("before", upto - F.col("words"))
        .filter("before < needed and before + words >= needed")
        .select(F.col("source").alias("cut_source"), F.col("band").alias("cut_band"), "before")
    )
    found = ranked.join(materialize(cut), F.col("source").eqNullSafe(F.col("cut_source")), "left")
    # A row's own position matters in the band that holds the cut alone.
    within = sampled & (F.col("band") == F.col("cut_band"))
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "size", "tie", "row").rowsBetween(Window.unboundedPreceding, -1)
    at_cut = found.filter(within).withColumn("ahead", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    at_cut = at_cut.withColumn("more", (F.col("ahead") + F.col("size") / 2 <= F.col("needed")).cast("long"))
    others = found.filter(~F.coalesce(within, F.lit(False)))
    below = sampled & (F.col("needed") > 0) & (F.col("cut_band").isNull() | (F.col("band") < F.col("cut_band")))
    others = others.withColumn("more", F.coalesce(below, F.lit(False)).cast("long"))
    taken = others.unionByName(at_cut.drop("ahead")).withColumn("copies", F.col("certain") + F.col("more"))
    return taken.select("doc_id", "row", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_rows(docs: DataFrame, row: str | None = None, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them.

    ``row`` may name a column with a lasting number for each row; without it, a numbered copy
    of ``docs`` is stored.
    """
    if row is None:
        row = unused_name(docs, "row")
        return mixed_rows(stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row, **options).drop(row)
    copies, copy = unused_name(docs, "copies"), unused_name(docs, "copy")
    taken = mix(docs, row=row, **options).filter("copies > 0")
    taken = taken.select(F.col("row").alias(row), F.col("copies").cast("int").alias(copies))
    repeated = docs.join(taken, row).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.drop(copies, copy)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """All documents mixed to the weights 5, 2, 1 over their sources, as many words as they have."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet")).drop("row", "copies")
