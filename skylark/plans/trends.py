"""City trends in the post feed: resolution, sliding-window counts, leaderboards, reports.

A post's city is its place's full name when it has a place, else its author's profile
location; names that are not plain ASCII letters and digits count as 'Unknown'. Windows
are event-time windows of ``created_at``: 10 s long, sliding by 2 s, so a post counts in
five windows. Every stored row counts, however late and however often delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.functions.cities import city_of, place_key, resolve_location
from skylark.operators import ranking, stats, text, windows
from skylark.operators.keywords import filter_keywords, keyword_set
from skylark.session import new_run_dir
from skylark.sources import versions
from skylark.sources.tables import read_table
from skylark.streaming import outputs

# Window length and slide (seconds), leaderboard depth, the lateness bound of the live
# feed (seconds from creation to arrival) and the keyword list the keyword jobs track.
WINDOW_S = 10
SLIDE_S = 2
TOP_K = 20
LATE_AFTER_S = 10
TRACKED_LIST = "weather"

# Texts of the published outputs: the report header (city total), one report line per
# ranked city, and the per-window summary message (posts in the window).
REPORT_HEADER = "These are the current top tweeting cities: (%d total):"
REPORT_LINE = "%s (%d tweets)"
SUMMARY_MESSAGE = "%d is the total number of tweets analyzed"


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feed; jobs select the columns they need, which prunes the scan."""
    return read_table(spark, base_dir, "posts")


def city_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``created_at, city`` per post: the two columns the window jobs need (pruned scan)."""
    return posts(spark, base_dir).select("created_at", city_of().alias("city"))


def city_window_counts(df: DataFrame, length_s: int = WINDOW_S, slide_s: int = SLIDE_S) -> DataFrame:
    """``window_start, window_end, city, n`` from rows with ``created_at`` and ``city``."""
    return windows.sliding_counts(df, ["city"], "created_at", length_s, slide_s)


def post_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post with the city it is counted under."""
    return posts(spark, base_dir).select("status_id", "created_at", city_of().alias("city"))


def raw_post_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The location text each post is attributed to, before validation; null is 'Unknown'."""
    return posts(spark, base_dir).select(
        "status_id", F.coalesce(resolve_location(), F.lit("Unknown")).alias("location")
    )


def sliding_city_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per city in every 10 s window sliding by 2 s."""
    return city_window_counts(city_posts(spark, base_dir))


def hourly_city_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per city per UTC clock hour."""
    return windows.tumbling_counts(city_posts(spark, base_dir), ["city"], "created_at", 3600)


def top_cities(df: DataFrame, k: int = TOP_K, length_s: int = WINDOW_S,
               slide_s: int = SLIDE_S) -> DataFrame:
    """The k cities with most posts per sliding window, ties broken by name."""
    board = ranking.leaderboard(city_window_counts(df, length_s, slide_s), k=k)
    return board.select("window_start", "window_end", "rank", "city", "n")


def top_cities_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 cities per 10 s window sliding by 2 s over the whole stored feed."""
    return top_cities(city_posts(spark, base_dir))


def city_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full ranking of cities in every window, ties broken by name."""
    board = ranking.leaderboard(city_window_counts(city_posts(spark, base_dir)))
    return board.select("window_start", "window_end", "rank", "city", "n")


def leaderboard_tie_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities whose count is among the 20 highest distinct counts of their window."""
    board = ranking.leaderboard(
        city_window_counts(city_posts(spark, base_dir)), k=TOP_K, ties="groups", name="group_rank"
    )
    return board.select("window_start", "window_end", "group_rank", "city", "n")


def tied_city_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window and count, the sorted set of cities with exactly that count."""
    groups = ranking.tie_groups(city_window_counts(city_posts(spark, base_dir)))
    return groups.select("window_start", "window_end", "n", "cities")


def window_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading city of each window (ties to the smallest name)."""
    return top_cities(city_posts(spark, base_dir), k=1).select(
        "window_start", "window_end", "city", "n"
    )


def window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, distinct cities and distinct count values per window."""
    totals = ranking.window_totals(city_window_counts(city_posts(spark, base_dir)))
    return totals.select("window_start", "window_end", "n_statuses", "n_cities", "n_groups")


def wide_window_top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 cities in 10 h windows sliding by 2 h."""
    return top_cities(city_posts(spark, base_dir), length_s=36000, slide_s=7200)


def keyword_filtered_posts(spark: SparkSession, base_dir: str,
                           list_name: str = TRACKED_LIST) -> DataFrame:
    """Posts mentioning any keyword of the tracked list (whole tokens, any case)."""
    keywords = keyword_set(read_table(spark, base_dir, "track_terms"), list_name)
    return filter_keywords(
        posts(spark, base_dir).select("status_id", "created_at", "text"), keywords
    )


def keyword_top_cities(spark: SparkSession, base_dir: str,
                       list_name: str = TRACKED_LIST) -> DataFrame:
    """Top 20 cities per sliding window, counting only posts that mention a tracked keyword."""
    keywords = keyword_set(read_table(spark, base_dir, "track_terms"), list_name)
    matching = filter_keywords(
        posts(spark, base_dir).select("created_at", "text", city_of().alias("city")), keywords
    )
    return top_cities(matching.select("created_at", "city"))


def report_lines(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Printable leaderboard per window: a header with the city total, then one line per city.

    ``window_start, line_no, line``; line 0 is the header, line r the city ranked r.
    """
    # One pass ranks the cities and counts them; the leading city's row also gives the header.
    whole = Window.partitionBy("window_start", "window_end")
    board = ranking.leaderboard(counts.withColumn("_cities", F.count(F.lit(1)).over(whole)), k=k)
    header = F.struct(F.lit(0).alias("line_no"), F.format_string(REPORT_HEADER, F.col("_cities")).alias("line"))
    entry = F.struct(F.col("rank").alias("line_no"), F.format_string(REPORT_LINE, F.col("city"), F.col("n")).alias("line"))
    return board.select(
        "window_start", F.inline(F.when(F.col("rank") == 1, F.array(header, entry)).otherwise(F.array(entry)))
    )


def leaderboard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printable top-20 leaderboard lines per window."""
    return report_lines(city_window_counts(city_posts(spark, base_dir)))


def summary_messages(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """One message per window: how many posts the window analysed."""
    counts = windows.sliding_counts(df.select(ts), [], ts, WINDOW_S, SLIDE_S)
    return counts.select(
        "window_start",
        "window_end",
        F.format_string(SUMMARY_MESSAGE, F.col("n")).alias("message"),
    )


def window_summary_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary messages per window, published to an outbox table keyed by window."""
    messages = summary_messages(posts(spark, base_dir))
    outbox = new_run_dir(spark, "outbox")
    outputs.write_outbox(messages, outbox)
    return outputs.read_outbox(spark, outbox)


def snapshot_lines(counts: DataFrame) -> DataFrame:
    """Tied-count leaderboard lines per window: ``(n,CityACityB)`` per count value."""
    groups = ranking.tie_groups(counts)
    return groups.select(
        "window_start",
        "n",
        F.concat(F.lit("("), F.col("n").cast("string"), F.lit(","),
                 F.array_join("cities", ""), F.lit(")")).alias("line"),
    )


def leaderboard_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each window's tied-count leaderboard as its own folder, then read them back."""
    lines = snapshot_lines(city_window_counts(city_posts(spark, base_dir)))
    folder = new_run_dir(spark, "snapshots")
    outputs.write_snapshots(lines, folder)
    return outputs.read_snapshots(spark, folder)


def late_posts(spark: SparkSession, base_dir: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Posts that arrived more than ``late_after_s`` seconds after they were created."""
    return outputs.late_rows(
        posts(spark, base_dir).select("status_id", "created_at", "received_at"), late_after_s
    )


def arrival_time_top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 cities per 10 s window sliding by 2 s of arrival time (``received_at``)."""
    df = posts(spark, base_dir).select(
        F.col("received_at").alias("created_at"), city_of().alias("city")
    )
    return top_cities(df)


def post_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace tokens of every post with their 1-based position."""
    return text.tokens(
        posts(spark, base_dir).select("status_id", "text"), keep=("status_id",), with_position=True
    )


def post_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every whitespace token over all posts."""
    return text.word_count(posts(spark, base_dir).select("text"))


def trending_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent tokens per UTC clock hour."""
    hourly = posts(spark, base_dir).select(*windows.tumbling_window("created_at", 3600), "text")
    counts = text.word_count(hourly, by=("window_start", "window_end")).withColumnRenamed(
        "word", "token"
    )
    board = ranking.leaderboard(counts, key="token", k=k)
    return board.select("window_start", "window_end", "rank", "token", "n")


def posts_per_user_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of the number of posts per author."""
    per_user = (
        posts(spark, base_dir)
        .select(F.col("user.id").alias("user_id"))
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return stats.percentiles(per_user, "c").select("p", "c").withColumnRenamed("c", "value")


def approx_window_city_count(spark: SparkSession, base_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct cities per sliding window from mergeable HLL sketches.

    Each map task keeps one sketch per window (bounded memory, however many cities), and
    sketches are merged after the shuffle. Small windows are counted exactly: a sketch
    keeps its items as a list until it grows.
    """
    w = F.window("created_at", f"{WINDOW_S} seconds", f"{SLIDE_S} seconds")
    return (
        city_posts(spark, base_dir)
        .groupBy(w.alias("w"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("city", lg_k)).alias("n_cities_approx"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_cities_approx"
        )
    )


def city_distinctive_terms(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top k TF-IDF terms per city, all posts of a city taken as one document."""
    docs = posts(spark, base_dir).select(city_of().alias("doc_id"), "text")
    counts = text.term_counts(docs)
    n_docs = docs.agg(F.countDistinct("doc_id").alias("n_docs"))
    scored = text.tfidf(counts, n_docs)
    board = ranking.top_k(
        scored, ["doc_id"], [F.col("tfidf").desc(), F.col("term").asc()], k
    )
    return board.select(F.col("doc_id").alias("city"), "rank", "term", "tfidf")


def top_hashtags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most used hashtags per UTC clock hour.

    A hashtag is a whitespace token that starts with '#' followed by at least one more
    character, compared lower-cased; every delivery counts. Ties go to the smaller tag.
    """
    hourly = posts(spark, base_dir).select(*windows.tumbling_window("created_at", 3600), "text")
    tags = text.tokens(hourly, keep=("window_start", "window_end"), out="tag").select(
        "window_start", "window_end", F.lower("tag").alias("hashtag")
    ).filter(F.col("hashtag").rlike(r"\A#.+"))
    counts = tags.groupBy("window_start", "window_end", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    board = ranking.leaderboard(counts, key="hashtag", k=k)
    return board.select("window_start", "window_end", "rank", "hashtag", "n")


def rising_cities(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per UTC hour, the k cities whose post count grew most since the previous hour.

    ``growth = n - previous_n``, where an hour without posts counts as 0; only cities with
    posts in the hour are listed. The hourly series of a city holds one row per active
    hour, so the look-back window stays small however many posts a city has.
    """
    hourly = windows.tumbling_counts(city_posts(spark, base_dir), ["city"], "created_at", 3600)
    by_city = Window.partitionBy("city").orderBy("window_start")
    prev_start = F.lag("window_start").over(by_city)
    prev_n = F.lag("n").over(by_city)
    adjacent = prev_start == F.col("window_start") - F.expr("INTERVAL 1 HOUR")
    growth = hourly.withColumn(
        "previous_n", F.when(adjacent, prev_n).otherwise(F.lit(0)).cast("bigint")
    ).withColumn("growth", F.col("n") - F.col("previous_n"))
    board = ranking.top_k(
        growth, ["window_start", "window_end"], [F.col("growth").desc(), F.col("city").asc()], k
    )
    return board.select("window_start", "window_end", "rank", "city", "n", "previous_n", "growth")


def both_rankings(df: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Cities of every sliding window as the live job ranks them and as all posts rank them.

    ``df`` has ``created_at``, ``received_at`` and ``city``. Returns ``window_start,
    window_end, city, live_n, live_rank, final_n, final_rank``; a city whose posts all came
    late has no live rank. One pass over the posts counts for both.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    in_time = F.coalesce(delay <= late_after_s * windows.MICROS, F.lit(False))
    w = F.window("created_at", f"{WINDOW_S} seconds", f"{SLIDE_S} seconds")
    counts = df.groupBy(w.alias("w"), "city").agg(F.count_if(in_time).alias("live_n"), F.count("*").alias("final_n"))
    part = ["window_start", "window_end"]
    ranked = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "live_n", "final_n")
    for name in ("live", "final"):
        ranked = ranking.rank_within(ranked, part, [F.desc(f"{name}_n"), F.asc("city")], name=f"{name}_rank")
    live_rank = F.when(F.col("live_n") > 0, F.col("live_rank"))
    return ranked.select(*part, "city", "live_n", live_rank.alias("live_rank"), "final_n", "final_rank")


def store_board(board: DataFrame, path: str) -> None:
    """Write leaderboards in place of the stored ones of the same windows; others stay as they are."""
    version, folder = versions.new_version(path)
    board.write.parquet(folder)
    stored = board.sparkSession.read.parquet(folder)
    versions.publish(board.sparkSession, path, version, stored.select(outputs.window_name(F.col("window_start"))))


def read_boards(spark: SparkSession, path: str) -> DataFrame:
    """The stored leaderboards, of every window the one written last."""
    current = versions.current_versions(spark, path)
    rows = spark.read.parquet(path).withColumn("part", outputs.window_name(F.col("window_start")))
    return rows.join(current, ["part", "version"], "left_semi").drop("part", "version")


def correct_boards(ranked: DataFrame, path: str, k: int = TOP_K) -> DataFrame:
    """Replace the stored top k of every window that late posts change, and say what changed.

    ``ranked`` is what ``both_rankings`` returns. The result has its rows within either top k
    that differ in count or rank.
    """
    shown = F.least("live_rank", "final_rank") <= k  # skips a rank that is null
    differs = (F.col("live_n") != F.col("final_n")) | ~F.col("live_rank").eqNullSafe(F.col("final_rank"))
    changes = ranked.where(shown & differs)
    final = ranked.where(F.col("final_rank") <= k).join(changes.select("window_start").distinct(), "window_start", "left_semi")
    store_board(final.select("window_start", "window_end", F.col("final_rank").alias("rank"), "city", F.col("final_n").alias("n")), path)
    return changes


def leaderboard_corrections(spark: SparkSession, base_dir: str, board_dir: str | None = None) -> DataFrame:
    """Store the live leaderboards, then correct those that late posts change; returns the changes."""
    folder = new_run_dir(spark, "leaderboards")
    df = posts(spark, base_dir).select("created_at", "received_at", city_of().alias("city"))
    both_rankings(df).write.parquet(f"{folder}/rankings")
    ranked = spark.read.parquet(f"{folder}/rankings")
    live = ranked.where(F.col("live_rank") <= TOP_K)
    boards = board_dir or f"{folder}/boards"
    store_board(live.select("window_start", "window_end", F.col("live_rank").alias("rank"), "city", F.col("live_n").alias("n")), boards)
    return correct_boards(ranked, boards)


def place_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of a place in the feed, with the most used one as its name.

    ``location, name, n, place_n``: posts with exactly this text, and posts of the place in
    all spellings. Locations without a letter or digit name no place. Posts are added up per
    spelling first, so a place with very many posts is a few rows from then on.
    """
    counts = posts(spark, base_dir).select(resolve_location().alias("location")).groupBy("location").agg(F.count("*").alias("n"))
    spellings = counts.withColumn("key", place_key(F.col("location"))).where("key <> ''")
    best = F.min(F.struct((-F.col("n")).alias("order"), "location"))
    places = spellings.groupBy("key").agg(best.getField("location").alias("name"), F.sum("n").alias("place_n"))
    return spellings.join(places, "key").select("location", "name", "n", "place_n")
