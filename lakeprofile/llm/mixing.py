"""Mix sources to target weights by repeating documents.

A source's repetition rate is its target share of the text over its present
share.  Every document draws its number of copies from a Poisson distribution
with that mean, by inverting the distribution at a hash of its id and a seed:
the same seed gives the same corpus on any cluster.  Copies are then dealt out
and ordered by another hash, which shuffles the corpus globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprofile.llm.shared import free_names


def uniform(*columns) -> F.Column:
    """A number from 0 up to 1, exclusive, from the hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def poisson_thresholds(rates: DataFrame, tail: int = 12) -> DataFrame:
    """Cumulative Poisson probabilities of 0, 1, 2 ... copies for each row (source, rate), as ``sums``.

    They end ``tail`` deviations above the mean.  Running sums give the log
    probabilities and then their total, so the work grows with the rate alone.
    Sources with a rate of 0 have no row.
    """
    last = F.ceil(F.col("rate") + tail * F.sqrt("rate") + tail).cast("int")
    counts = rates.where("rate > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    so_far = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    log = F.sum(F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log("rate") - F.log(F.greatest("k", F.lit(1))))).over(so_far)
    sums = counts.select("source", "k", log.alias("log")).select("source", F.sum(F.exp("log")).over(so_far).alias("sum"))
    return sums.groupBy("source").agg(F.sort_array(F.collect_list("sum")).alias("sums"))


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None, size: float, source_column: str, text_column: str) -> DataFrame:
    """The rate of each source: target over present characters; one row a source.

    ``weights`` maps sources to relative weights, and sources it leaves out
    get none; without it all sources weigh the same.  ``size`` is the size of
    the mix against that of the input.
    """
    amounts = documents.groupBy(F.col(source_column).alias("source")).agg(F.sum(F.coalesce(F.length(text_column), F.lit(0)) + 1).cast("double").alias("amount"))
    if weights is None:
        weighted = amounts.withColumn("weight", F.lit(1.0))
    else:
        known = F.map_from_arrays(F.array(*[F.lit(k) for k in weights]), F.array(*[F.lit(float(w)) for w in weights.values()]))
        weighted = amounts.withColumn("weight", F.coalesce(F.try_element_at(known, F.col("source").cast("string")), F.lit(0.0)))
    # Two numbers for the whole corpus, read once.
    total, weight = weighted.agg(F.sum("amount"), F.sum("weight")).first()
    scale = size * total / weight if weight else 0.0
    return weighted.select("source", (F.lit(scale) * F.col("weight") / F.col("amount")).alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    size: float = 1.0,
    seed: int = 1,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """The mixed corpus: all columns, one row a copy, with its number from 1 in ``copy``.

    Null is a source of its own.  Rows with the same id draw the same number
    of copies.  An empty input, or weights that name no present source, gives
    no rows.  A column named ``copy`` is replaced.
    """
    rates = repetition_rates(documents, weights, size, source_column, text_column)
    kept = documents.drop("copy")
    source, sums, order = free_names(kept, "source_key", "source_sums", "copy_order")
    thresholds = poisson_thresholds(rates).select(F.col("source").alias(source), F.col("sums").alias(sums))
    joined = kept.join(thresholds, F.col(source_column).eqNullSafe(F.col(source)))
    drawn = uniform(F.lit(seed), F.col(id_column))
    count = F.size(F.filter(sums, lambda p: p <= drawn))
    copies = joined.where(count > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), count))).drop(source, sums)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = copies.withColumn(order, F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_column), F.col("copy")))
    return ordered.repartition(parts, order).sortWithinPartitions(order).drop(order)
