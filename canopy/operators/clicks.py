"""Click-log operators: parse, quarantine, windowed counts and reports.

Every aggregate is a hash aggregate with a partial step before the shuffle,
so a hot website costs one row per map task and window, never one task
holding all of its clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canopy.functions import click_line as CL

US = "US"
WINDOW = "10 seconds"


def classify(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when good)."""
    p = lines.withColumn("_parts", CL.parts(F.col("value")))
    p = p.withColumn("time_spent", CL.time_spent(F.col("_parts")))
    fields = [F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(CL.CLICK_FIELDS[:5])]
    return p.select(
        "file", "line_no", "ts", "value", *fields, "time_spent",
        CL.bad_reason(F.col("_parts"), F.col("time_spent")).alias("reason"),
    )


def parsed(classified: DataFrame) -> DataFrame:
    """Good lines as typed clicks."""
    return classified.where(F.col("reason").isNull()).select(
        "file", "line_no", "ts", *CL.CLICK_FIELDS
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Lines that are not good: file, line_no, ts, value, reason."""
    return classified.where(F.col("reason").isNotNull()).select("file", "line_no", "ts", "value", "reason")


def for_country(clicks: DataFrame, country: str = US) -> DataFrame:
    """Clicks whose country field is exactly ``country`` (case and spaces count)."""
    return clicks.where(F.col("user_country") == F.lit(country))


def windowed(clicks: DataFrame, size: str = WINDOW) -> DataFrame:
    """Add window_start and window_end: epoch-aligned tumbling windows on ts."""
    w = F.window("ts", size)
    return clicks.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")


def window_counts(clicks: DataFrame, size: str = WINDOW, *keys: str) -> DataFrame:
    """Clicks per window and website (and any extra ``keys``)."""
    group = ["window_start", "window_end", *keys, "website"]
    return windowed(clicks, size).groupBy(*group).agg(F.count(F.lit(1)).alias("clicks"))


def site_stats(clicks: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per window and website: clicks, distinct users and mean time spent."""
    return windowed(clicks, size).groupBy("window_start", "window_end", "website").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("user_id").alias("users"),
        F.avg("time_spent").alias("avg_time_spent"),
    )


def extreme_sites(counts: DataFrame) -> DataFrame:
    """Per window: the most and the least clicked website.

    Ties go to the smallest website in code-point order.  Computed as a
    min over (order key, website) structs, i.e. an aggregate, not a sort.
    """
    most = F.min(F.struct((-F.col("clicks")).alias("k"), F.col("website"), F.col("clicks")))
    least = F.min(F.struct(F.col("clicks").alias("k"), F.col("website"), F.col("clicks")))
    return counts.groupBy("window_start", "window_end").agg(most.alias("most"), least.alias("least"))


def top_site(counts: DataFrame) -> DataFrame:
    """Most-clicked website per window: window_start, window_end, website, clicks."""
    e = extreme_sites(counts)
    return e.select("window_start", "window_end", "most.website", "most.clicks")


def bottom_site(counts: DataFrame) -> DataFrame:
    """Least-clicked website per window: window_start, window_end, website, clicks."""
    e = extreme_sites(counts)
    return e.select("window_start", "window_end", "least.website", "least.clicks")


def mark_extremes(stats: DataFrame) -> DataFrame:
    """Add most_clicked / least_clicked flags, true on exactly one row per window."""
    e = extreme_sites(stats).select(
        "window_start",
        F.col("most.website").alias("_most"),
        F.col("least.website").alias("_least"),
    )
    return stats.join(e, "window_start").select(
        *stats.columns,
        (F.col("website") == F.col("_most")).alias("most_clicked"),
        (F.col("website") == F.col("_least")).alias("least_clicked"),
    )


def day_stamp(ts_col):
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int"))


def approx_users_per_day(clicks: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct users per UTC day and website.

    Uses mergeable HLL sketches (Apache DataSketches): small groups are kept
    as exact coupon lists, large ones as 2**lg_config_k registers (about 1.6%
    relative error at 12).  Partial sketches merge across tasks, micro-batches
    and days, so the state never holds the user ids themselves.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return clicks.groupBy(day_stamp(F.col("ts")).alias("day"), "website").agg(
        F.hll_sketch_estimate(sketch).alias("users_approx")
    )


def file_hour(file_col):
    """The yyyyMMdd-HH stamp before ``.log`` in a file name, as a UTC timestamp."""
    stamp = F.regexp_extract(file_col, r"(\d{8})-(\d{2})\.log$", 0)
    y = F.substring(stamp, 1, 4).cast("int")
    m = F.substring(stamp, 5, 2).cast("int")
    d = F.substring(stamp, 7, 2).cast("int")
    h = F.substring(stamp, 10, 2).cast("int")
    return F.when(stamp != "", F.make_timestamp(y, m, d, h, F.lit(0), F.lit(0), F.lit("UTC")))


def file_stats(classified: DataFrame) -> DataFrame:
    """Per log file: lines, good, bad, late rows, and the largest lateness in seconds."""
    hour = file_hour(F.col("file"))
    late_secs = F.floor((F.unix_micros(hour) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000))
    is_late = F.col("ts") < hour
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
        F.count_if(is_late).alias("late"),
        F.max(F.when(is_late, late_secs)).cast("bigint").alias("max_late_seconds"),
    )


def crawler_share(clicks: DataFrame, prefix: str = "ucrawl", size: str = "1 hour") -> DataFrame:
    """Per window and website: clicks, clicks by crawler users, and their share."""
    crawler = F.col("user_id").startswith(prefix)
    return windowed(clicks, size).groupBy("window_start", "window_end", "website").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(crawler).alias("crawler_clicks"),
    ).withColumn("crawler_share", F.col("crawler_clicks") / F.col("clicks"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Per log file: lines identical to the line just before them in the same file.

    Log files are per server and hour, so a file is a bounded group.
    """
    prev = F.lag("value").over(Window.partitionBy("file").orderBy("line_no"))
    marked = lines.select("file", (F.col("value") == prev).alias("_rep"))
    return marked.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.coalesce("_rep", F.lit(False))).alias("repeated")
    )


def sessions(clicks: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of each user: a click more than ``gap`` after the one before begins a new one.

    Clicks are ordered by ts, file and line_no.  They are first joined to
    stretches within each user's hour and added up per stretch and website;
    only these sums are then put in order for each user.  So a crawler that
    clicks all the time has a few rows an hour there, not all its clicks.
    """
    micros = F.unix_micros("ts")
    gap_micros = F.expr(f"unix_micros(timestamp_micros(0) + INTERVAL {gap})")
    hour = Window.partitionBy("user_id", "_hour").orderBy("_at")
    pause = F.col("_at") - F.lag("_at").over(hour)
    stretches = (
        clicks.withColumns({"_at": micros, "_hour": F.floor(micros / F.lit(3_600_000_000))})
        .withColumn("_begins", F.when(pause.isNull() | (pause > gap_micros), F.col("_at")))
        .withColumn("_stretch", F.max("_begins").over(hour))
    )
    place = F.struct("ts", "file", "line_no", "website")
    sites = stretches.groupBy("user_id", "_stretch", "website").agg(
        F.min(place).alias("_first"), F.max(place).alias("_last"),
        F.count("*").alias("clicks"), F.sum("time_spent").alias("time_spent"),
    )
    user = Window.partitionBy("user_id").orderBy("_stretch")
    pause = F.col("_stretch") - F.max(F.unix_micros("_last.ts")).over(user.rangeBetween(Window.unboundedPreceding, -1))
    visits = sites.withColumn("_begins", F.when(pause.isNull() | (pause > gap_micros), F.col("_stretch"))).withColumn(
        "_visit", F.max("_begins").over(user.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_site = visits.groupBy("user_id", "_visit", "website").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("clicks").alias("clicks"), F.sum("time_spent").alias("time_spent"),
    )
    return per_site.groupBy("user_id", "_visit").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("clicks").alias("clicks"),
        F.count("*").alias("websites"), F.sum("time_spent").alias("time_spent"),
    ).select(
        "user_id", F.col("_first.ts").alias("session_start"), F.col("_last.ts").alias("session_end"), "clicks", "websites",
        F.col("_first.website").alias("entry_site"), F.col("_last.website").alias("exit_site"), "time_spent",
    )


def site_flows(clicks: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Moves from one website to the next within the visits of :func:`sessions`.

    Per pair of websites: moves, the users who made them, their share of all
    clicks on the first website, and the mean time spent there before.  Only
    the first and last clicks of a user's hours are put in order over all time,
    so a crawler's clicks are sorted hour by hour.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).alias("hour")
    here = F.struct("ts", "file", "line_no", "website", "time_spent").alias("here")
    placed = clicks.select("user_id", hour, here)
    following = F.lead("here").over(Window.partitionBy("user_id", "hour").orderBy("here"))
    hours = placed.groupBy("user_id", "hour").agg(F.max("here").alias("here"), F.min("here").alias("first"))
    next_hour = F.lead("first").over(Window.partitionBy("user_id").orderBy("hour"))
    steps = placed.select("user_id", "here", following.alias("next")).union(hours.select("user_id", "here", next_hour.alias("next")))
    moves = steps.where(F.col("next.ts") <= F.col("here.ts") + F.expr(f"INTERVAL {gap}"))
    per_user = moves.groupBy(F.col("here.website").alias("from_site"), F.col("next.website").alias("to_site"), "user_id").agg(
        F.count("*").alias("moves"), F.sum("here.time_spent").alias("time_spent")
    )
    flows = per_user.groupBy("from_site", "to_site").agg(
        F.sum("moves").alias("moves"), F.count("*").alias("users"), F.sum("time_spent").alias("time_spent")
    )
    clicked = clicks.groupBy(F.col("website").alias("from_site")).agg(F.count("*").alias("clicks"))
    return flows.join(clicked, "from_site").select(
        "from_site", "to_site", "moves", "users", (F.col("moves") / F.col("clicks")).alias("share"),
        (F.col("time_spent") / F.col("moves")).alias("avg_time_spent"),
    )


def corrections(clicks: DataFrame) -> DataFrame:
    """What late clicks change in window counts that an hourly load has published before.

    All log files of an hour are loaded together, hour after hour.  One row for
    each load, window and website where the load adds clicks to a window that
    ended by the start of the load's hour, with the counts before and after.
    """
    loads = windowed(clicks.withColumn("load_hour", file_hour(F.col("file")))).groupBy(
        "load_hour", "window_start", "window_end", "website"
    ).agg(F.count("*").alias("added"))
    so_far = Window.partitionBy("window_start", "website").orderBy("load_hour").rowsBetween(Window.unboundedPreceding, 0)
    return loads.withColumn("new_clicks", F.sum("added").over(so_far)).where("window_end <= load_hour").select(
        "load_hour", "window_start", "website", (F.col("new_clicks") - F.col("added")).alias("old_clicks"), "new_clicks"
    )
