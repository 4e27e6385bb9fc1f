"""Descriptive statistics, mergeable moments and exact or approximate percentiles.

Everything is grouped by an optional ``by`` list; the empty default treats the whole input
as one sample. No operator gathers a group's values into one task or onto the driver:
exact percentiles rank values inside value-range buckets whose edges come from a sketch,
so a group holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = "decimal(38,0)"


def _group(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def _window(by: Sequence[str]):
    """A window spec partitioned by ``by`` (no partitioning when ``by`` is empty)."""
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def _attach(df: DataFrame, small: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join a per-group table back; with no groups it is a single row, broadcast as such."""
    return df.join(small, list(by)) if by else df.crossJoin(F.broadcast(small))


def _variance_cols(n: Column, m2: Column) -> list[Column]:
    variance = F.when(n >= 2, m2 / (n - F.lit(1)))
    return [variance.alias("variance"), F.sqrt(variance).alias("stddev")]


def summarize(df: DataFrame, value: str = "value", by: Sequence[str] = (),
              exact: bool = False) -> DataFrame:
    """One pass: ``n, sum, min, max, range, mean, variance, stddev`` per group.

    variance is the sample variance (divisor n-1), NULL when n < 2, computed by Spark's
    numerically stable central-moment aggregate. With ``exact=True`` (integer input) sum and
    range are exact ``decimal(38,0)`` and the mean is taken from the exact sum.
    """
    v = F.col(value)
    if exact:
        s = F.sum(v.cast(EXACT))
        rng = F.max(v).cast(EXACT) - F.min(v).cast(EXACT)
        mean = s.cast("double") / F.count(v)
    else:
        s = F.sum(v)
        rng = F.max(v) - F.min(v)
        mean = F.avg(v)
    variance = F.var_samp(v.cast("double"))
    return _group(df, by).agg(
        F.count(v).alias("n"),
        s.alias("sum"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        rng.alias("range"),
        mean.alias("mean"),
        variance.alias("variance"),
        F.sqrt(variance).alias("stddev"),
    )


def moments(df: DataFrame, value: str = "value", by: Sequence[str] = (),
            exact: bool = False) -> DataFrame:
    """Mergeable summary per group: ``n, min, max, sum, sum_sq, m2``.

    ``m2`` is the sum of squared deviations from the group mean. With ``exact=True``
    (integer input) sum and sum_sq are exact ``decimal(38,0)``.
    """
    v = F.col(value)
    if exact:
        s = F.sum(v.cast(EXACT))
        sq = F.sum(v.cast(EXACT) * v.cast(EXACT))
    else:
        s = F.sum(v)
        sq = F.sum(v * v)
    n = F.count(v)
    return _group(df, by).agg(
        n.alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        s.alias("sum"),
        sq.alias("sum_sq"),
        (F.var_pop(v.cast("double")) * n).alias("m2"),
    ).filter(F.col("n") > 0)


def merge_moments(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge ``moments`` rows into ``n, sum, min, max, range, mean, variance, stddev``.

    Pooled m2 = sum of part m2 + sum of n_i * (mean_i - mean)^2 (Chan, Golub and LeVeque),
    which stays accurate when the mean is large against the spread. The result does not
    depend on how the values were split into parts.
    """
    by = list(by)
    totals = _group(parts, by).agg(
        F.sum("n").alias("_n"),
        F.sum("sum").alias("_sum"),
        F.min("min").alias("_min"),
        F.max("max").alias("_max"),
    ).withColumn("_mean", F.col("_sum").cast("double") / F.col("_n"))
    spread = _attach(parts, totals.select(*by, "_n", "_mean"), by).withColumn(
        "_dev",
        F.col("m2") + F.col("n") * F.pow(F.col("sum").cast("double") / F.col("n") - F.col("_mean"), 2),
    )
    m2 = _group(spread, by).agg(F.sum("_dev").alias("_m2"))
    merged = _attach(totals, m2, by)
    return merged.select(
        *by,
        F.col("_n").alias("n"),
        F.col("_sum").alias("sum"),
        F.col("_min").alias("min"),
        F.col("_max").alias("max"),
        (F.col("_max").cast(parts.schema["sum"].dataType) - F.col("_min").cast(parts.schema["sum"].dataType)).alias("range"),
        F.col("_mean").alias("mean"),
        *_variance_cols(F.col("_n"), F.col("_m2")),
    )


def value_counts(df: DataFrame, value: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Frequency table ``*by, value, n``: the same multiset as the input, one row per value."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))


def _bucketed(vc: DataFrame, value: str, by: Sequence[str], buckets: int | None) -> DataFrame:
    """Add ``_bucket``: an order-preserving bucket of ``value`` within its group.

    Bucket edges are approximate quantiles of the group's distinct values, so buckets hold
    similar numbers of rows however the values are distributed. By default there are as
    many as shuffle partitions, and 64 at least, so one group can use the whole cluster.
    """
    buckets = buckets or max(64, int(vc.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    step = math.isqrt(buckets)
    qs = [i / buckets for i in range(1, buckets)]
    # Filtering on the count keeps it in the plan, so this branch reads the same
    # value-count shuffle as the ranking instead of planning a second one without it.
    edges = _group(vc.filter(F.col("n") > 0), by).agg(
        F.percentile_approx(value, qs, 10 * buckets).alias("_edges")
    )
    # The edges below a value are counted in two steps: whole runs of edges, then one run.
    starts = F.array(*[F.lit(i) for i in range(1, buckets, step)])
    runs = edges.select(*by, F.transform(starts, lambda i: F.slice("_edges", i, step)).alias("_runs"))
    below = lambda items, first: F.size(F.filter(items, lambda x: first(x) < F.col(value)))
    return (
        _attach(vc, runs, by)
        .withColumn("_run", below("_runs", lambda run: run[0]) - 1)
        .withColumn(
            "_bucket",
            F.when(F.col("_run") < 0, 0).otherwise(
                F.col("_run") * step + below(F.get("_runs", F.col("_run")), lambda edge: edge)
            ),
        )
        .drop("_runs", "_run")
    )


def _bucket_offsets(bucketed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (group, bucket): rows in the bucket and rows in all lower buckets (small table)."""
    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum("n").alias("_bn"))
    before = _window(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))


def rank_values(df: DataFrame, value: str = "value", by: Sequence[str] = (),
                buckets: int | None = None) -> DataFrame:
    """``*by, value, n, cum_n``: each distinct value with its count and running count.

    cum_n counts the group's rows with a value less than or equal to it. Running counts are
    computed inside value buckets and shifted by the counts of the lower buckets, so no
    single task sorts a whole group.
    """
    by = list(by)
    vc = value_counts(df, value, by)
    b = _bucketed(vc, value, by, buckets)
    offsets = _bucket_offsets(b, by).select(*by, "_bucket", "_off")
    within = Window.partitionBy(*by, "_bucket").orderBy(value)
    return b.join(offsets, [*by, "_bucket"]).select(
        *by, value, "n", (F.col("_off") + F.sum("n").over(within)).alias("cum_n")
    )


def _rank_targets(offsets: DataFrame, by: Sequence[str], ps: Sequence[float]) -> DataFrame:
    """For each group and p: the ranks either side of h = p(n+1), with the buckets they are in.

    h is clamped to [1, n]. One row per rank ``_r``, which is ``_lo``, ``_hi`` or both.
    """
    sizes = offsets.groupBy(*by).agg(F.sum("_bn").alias("_size"))
    # Each p is carried both as a double (the output) and as an exact decimal, so that
    # h = p(n+1) landing on an integer is computed exactly.
    wanted = F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.lit(str(p)).cast("decimal(20,10)").alias("_p"))
        for p in ps
    ])
    h = F.least(F.greatest(F.col("_p") * (F.col("_size") + 1), F.lit(1)), F.col("_size"))
    grid = sizes.select(*by, "_size", F.inline(wanted)).select(
        *by, "p", F.floor(h).alias("_lo"), F.ceil(h).alias("_hi"), (h - F.floor(h)).cast("double").alias("_frac")
    )
    ranks = grid.select("*", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_r"))
    return (ranks.join(offsets, list(by)) if by else ranks.crossJoin(offsets)).filter(
        (F.col("_r") > F.col("_off")) & (F.col("_r") <= F.col("_off") + F.col("_bn"))
    ).select(*by, "p", "_lo", "_hi", "_frac", "_r", "_bucket")


def percentiles(df: DataFrame, value: str = "value", ps: Sequence[float] = (0.25, 0.5, 0.75),
                by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Exact percentiles ``*by, p, value`` with the rank rule h = p(n+1).

    With the ascending values x[1..n] (repeats kept) and h clamped to [1, n], the result is
    ``x[floor h] + (h - floor h) * (x[ceil h] - x[floor h])`` (type 6 of Hyndman and Fan).
    Only the buckets holding a wanted rank are ranked row by row.
    """
    by = list(by)
    vc = value_counts(df, value, by)
    b = _bucketed(vc, value, by, buckets)
    offsets = _bucket_offsets(b, by)
    located = _rank_targets(offsets, by, ps)
    wanted = b.join(located.select(*by, "_bucket").distinct(), [*by, "_bucket"], "left_semi")
    within = Window.partitionBy(*by, "_bucket").orderBy(value)
    ranked = wanted.join(offsets.select(*by, "_bucket", "_off"), [*by, "_bucket"]).select(
        *by, "_bucket", value, (F.col("_off") + F.sum("n").over(within)).alias("cum_n")
    )
    at_rank = lambda rank: F.min(F.when(F.col("_r") == F.col(rank), F.col(value)))
    out = (
        ranked.join(located, [*by, "_bucket"])
        .filter(F.col("cum_n") >= F.col("_r"))
        .groupBy(*by, "p")
        .agg(at_rank("_lo").alias("_xlo"), at_rank("_hi").alias("_xhi"), F.first("_frac").alias("_frac"))
    )
    x_lo = F.col("_xlo").cast("double")
    x_hi = F.col("_xhi").cast("double")
    return out.select(*by, "p", (x_lo + F.col("_frac") * (x_hi - x_lo)).alias(value))


def approx_percentiles(df: DataFrame, value: str = "value",
                       ps: Sequence[float] = (0.25, 0.5, 0.75), by: Sequence[str] = (),
                       k: int = 2000) -> DataFrame:
    """Approximate percentiles ``*by, p, value`` from a mergeable quantile sketch.

    Each answer is a value of the group, integers exactly so. ``k`` sets the size of the
    sketch, whatever the group holds; 2000 keeps the rank error near 0.2 % of the group.
    """
    by = list(by)
    ps = [float(p) for p in ps]
    if df.schema[value].dataType in (T.DoubleType(), T.FloatType()):
        sketch, quantile = F.kll_sketch_agg_double, F.kll_sketch_get_quantile_double
    else:
        sketch, quantile = F.kll_sketch_agg_bigint, F.kll_sketch_get_quantile_bigint
    sketches = _group(df.filter(F.col(value).isNotNull()), by).agg(sketch(F.col(value), k).alias("_s"))
    answers = F.array(*[F.struct(F.lit(p).alias("p"), quantile("_s", F.lit(p)).alias(value)) for p in ps])
    return sketches.select(*by, F.inline(answers))


def distribution_distances(df: DataFrame, value: str, source: str) -> DataFrame:
    """How far each source's distribution lies from that of all other sources together.

    Returns ``source, n, others_n, distance``, the distance being the largest difference
    between the two shares of values up to some x (Kolmogorov and Smirnov): 0 for equal
    distributions, 1 for ones without overlap, null without other values. Between two values
    of a source its own share stands still and the others' only grows, so the largest
    difference lies at one of its values or just before one.
    """
    own = rank_values(df, value, [source])
    pooled = rank_values(df, value).toDF(value, "all_at", "all_to")
    sizes = own.groupBy(source).agg(F.sum("n").alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))
    placed = own.join(pooled, value).join(sizes, source).crossJoin(F.broadcast(total))
    others = F.col("total") - F.col("size")
    gap = lambda mine, everyone: F.abs(mine / F.col("size") - F.try_divide(everyone - mine, others))
    widest = F.greatest(gap(F.col("cum_n"), F.col("all_to")), gap(F.col("cum_n") - F.col("n"), F.col("all_to") - F.col("all_at")))
    return placed.groupBy(source, F.col("size").alias("n"), others.alias("others_n")).agg(F.max(widest).alias("distance"))
