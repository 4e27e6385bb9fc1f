"""Statistics jobs over integer sample files and whitespace-separated reading logs.

Integer lines are valid when, trimmed of spaces, tabs and CRs, they are an optional sign
and ASCII digits that fit in 64 bits. A reading line is valid when its second whitespace
field is a finite decimal. Invalid lines are set aside with their origin, never guessed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import stats
from skylark.session import new_run_dir
from skylark.sources import lines as line_io
from skylark.sources.tables import read_table

QUARTILES = (0.25, 0.5, 0.75)
DECILES = tuple(round(i / 10, 1) for i in range(1, 10))


def integers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Integer sample lines parsed leniently: ``(valid, invalid)``."""
    return line_io.read_integers(read_table(spark, base_dir, "number_lines"))


def observations(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reading lines parsed leniently: ``(valid, invalid)``."""
    return line_io.read_observations(read_table(spark, base_dir, "observation_lines"))


def integer_read_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line parsed as one integer; fails, naming bad lines, if any line is invalid."""
    return line_io.read_integers_strict(read_table(spark, base_dir, "clean_number_lines"))


def observation_read_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line parsed as a reading; fails, naming bad lines, if any line is invalid."""
    return line_io.read_observations_strict(read_table(spark, base_dir, "clean_observation_lines"))


def integer_read_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid integer lines; invalid ones are written to a quarantine table."""
    valid, invalid = integers(spark, base_dir)
    invalid.write.mode("errorifexists").parquet(new_run_dir(spark, "number_quarantine"))
    return valid


def number_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer lines that are not exactly one 64-bit integer, unchanged, with their origin."""
    return integers(spark, base_dir)[1]


def observation_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings as label and value; invalid lines go to a quarantine table."""
    valid, invalid = observations(spark, base_dir)
    invalid.write.mode("errorifexists").parquet(new_run_dir(spark, "observation_quarantine"))
    return valid


def observation_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading lines without a finite decimal second field, unchanged, with their origin."""
    return observations(spark, base_dir)[1]


def value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-pass statistics of each integer file; exact sum and range."""
    return stats.summarize(integers(spark, base_dir)[0], "value", ["source"], exact=True)


def observation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-pass statistics of each reading log."""
    return stats.summarize(observations(spark, base_dir)[0], "value", ["source"])


def store_moments(parts: DataFrame, path: str) -> DataFrame:
    """Write per-source moments as a table for later merging and read it back."""
    parts.write.mode("errorifexists").parquet(path)
    return parts.sparkSession.read.parquet(path)


def source_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable summary of each integer file, stored as a table and read back."""
    parts = stats.moments(integers(spark, base_dir)[0], "value", ["source"], exact=True)
    return store_moments(parts, new_run_dir(spark, "source_moments"))


def observation_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable summary of each reading log, stored as a table and read back."""
    parts = stats.moments(observations(spark, base_dir)[0], "value", ["source"])
    return store_moments(parts, new_run_dir(spark, "observation_moments"))


def merged_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of all integer files pooled, merged from stored per-file summaries."""
    return stats.merge_moments(source_moments(spark, base_dir))


def value_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each integer value per file."""
    return stats.value_counts(integers(spark, base_dir)[0], "value", ["source"])


def value_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of each distinct integer value per file, in ascending order."""
    return stats.rank_values(integers(spark, base_dir)[0], "value", ["source"])


def exact_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles (rank p(n+1)) of all integer values pooled."""
    return stats.percentiles(integers(spark, base_dir)[0], "value", QUARTILES)


def quartiles_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles (rank p(n+1)) of each integer file."""
    return stats.percentiles(integers(spark, base_dir)[0], "value", QUARTILES, ["source"])


def observation_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles (rank p(n+1)) of each reading log."""
    return stats.percentiles(observations(spark, base_dir)[0], "value", QUARTILES, ["source"])


def percentile_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact deciles (rank p(n+1)) of each integer file."""
    return stats.percentiles(integers(spark, base_dir)[0], "value", DECILES, ["source"])


def approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based quartiles of each integer file, within 1 % of n in rank."""
    return stats.approx_percentiles(integers(spark, base_dir)[0], "value", QUARTILES, ["source"])


def outliers(readings: DataFrame, reach: float = 1.5) -> DataFrame:
    """Readings more than ``reach`` interquartile ranges outside their source's quartiles.

    Adds the limits ``lower`` and ``upper``; readings within a millionth of one are not listed.
    """
    q1, q3 = (F.max(F.when(F.col("p") == p, F.col("value"))) for p in (0.25, 0.75))
    quartiles = stats.percentiles(readings, "value", (0.25, 0.75), ["source"]).groupBy("source").agg(q1.alias("q1"), q3.alias("q3"))
    spread = reach * (F.col("q3") - F.col("q1"))
    limits = quartiles.select("source", (F.col("q1") - spread).alias("lower"), (F.col("q3") + spread).alias("upper"))
    beyond = (F.col("value") < F.col("lower") - 1e-6) | (F.col("value") > F.col("upper") + 1e-6)
    return readings.join(limits, "source").where(beyond)


def reading_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings far outside the usual range of their log file, which point to faulty sensors."""
    found = outliers(observations(spark, base_dir)[0])
    return found.select("source", "line_no", "label", "value", "lower", "upper")


def pool_sources(tables: dict[str, DataFrame], value: str = "value") -> DataFrame:
    """Union-all of several samples, each row tagged with the name of its table."""
    frames = [
        df.select(F.lit(name).alias("origin"), "source", "line_no", F.col(value).cast("double").alias(value))
        for name, df in tables.items()
    ]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def pooled_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid integer lines and valid readings as one sample, tagged by origin."""
    return pool_sources(
        {"number_lines": integers(spark, base_dir)[0], "observation_lines": observations(spark, base_dir)[0]}
    )


def report(summary: DataFrame, metrics: Sequence[tuple[str, str]], by: Sequence[str] = ()) -> DataFrame:
    """Lay a one-row-per-group summary out as ``*by, position, metric, value`` rows."""
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(label).alias("metric"),
                    F.col(column).cast("double").alias("value"),
                )
                for i, (label, column) in enumerate(metrics)
            ]
        )
    )
    return summary.select(*by, stack)


BASIC_METRICS = [("count", "n"), ("max", "max"), ("min", "min"), ("sum", "sum"), ("mean", "mean"),
                 ("variance", "variance"), ("deviation", "stddev"), ("range", "range")]
QUARTILE_METRICS = [("count", "n"), ("mean", "mean"), ("deviation", "stddev"), ("min", "min"),
                    ("max", "max"), ("range", "range"), ("p25", "p25"), ("p50", "p50"), ("p75", "p75")]
MOMENT_METRICS = [("count", "n"), ("max", "max"), ("min", "min"), ("sum", "sum"), ("sum_sq", "sum_sq")]
MEAN_METRICS = [("mean", "mean"), ("variance", "variance")]


def write_report(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``metric<TAB>value`` report lines, one file per group (or one file).

    The rows are calculated once, for the table ``<path>_rows``, and returned from there.
    """
    rows.write.mode("errorifexists").parquet(f"{path}_rows")
    rows = rows.sparkSession.read.parquet(f"{path}_rows")
    line = F.concat_ws("\t", F.col("metric"), F.coalesce(F.col("value").cast("string"), F.lit("NULL")))
    out = rows.select(*by, "position", line.alias("value"))
    if by:
        out.repartition(*by).sortWithinPartitions(*by, "position").select(*by, "value").write.mode(
            "errorifexists"
        ).partitionBy(*by).text(path)
    else:
        out.coalesce(1).sortWithinPartitions("position").select("value").write.mode(
            "errorifexists"
        ).text(path)
    return rows


def basic_stats_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per integer file: the eight-line basic report; invalid lines quarantined."""
    out = out_dir or new_run_dir(spark, "basic_stats")
    valid, invalid = integers(spark, base_dir)
    invalid.write.parquet(f"{out}/quarantine")
    rows = report(stats.summarize(valid, "value", ["source"], exact=True), BASIC_METRICS, ["source"])
    return write_report(rows, f"{out}/report", ["source"])


def quartile_stats_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All integer files pooled through stored per-file summaries: the nine-line quartile report."""
    out = out_dir or new_run_dir(spark, "quartile_stats")
    valid, invalid = integers(spark, base_dir)
    invalid.write.parquet(f"{out}/quarantine")
    parts = store_moments(stats.moments(valid, "value", ["source"], exact=True), f"{out}/moments")
    merged = stats.merge_moments(parts)
    qs = stats.percentiles(valid, "value", QUARTILES).groupBy().pivot("p", list(QUARTILES)).agg(
        F.first("value")
    )
    qs = qs.select(*[F.col(f"`{p}`").alias(f"p{int(p * 100)}") for p in QUARTILES])
    rows = report(merged.crossJoin(F.broadcast(qs)), QUARTILE_METRICS)
    return write_report(rows, f"{out}/report")


def observation_stats_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All reading logs as one sample: count, extremes, sums, then mean and variance."""
    out = out_dir or new_run_dir(spark, "observation_stats")
    valid, invalid = observations(spark, base_dir)
    invalid.write.parquet(f"{out}/quarantine")
    parts = store_moments(stats.moments(valid, "value"), f"{out}/moments")
    merged = stats.merge_moments(parts).crossJoin(F.broadcast(parts.select("sum_sq")))
    first = report(merged, MOMENT_METRICS)
    second = report(merged, MEAN_METRICS).withColumn("position", F.col("position") + len(MOMENT_METRICS))
    return write_report(first, f"{out}/totals").unionByName(write_report(second, f"{out}/mean_variance"))


def sample_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each integer file's distribution lies from that of all others, to find files that don't belong."""
    return stats.distribution_distances(integers(spark, base_dir)[0], "value", "source")
