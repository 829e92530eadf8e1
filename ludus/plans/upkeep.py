"""Jobs that keep derived tables current as the event stream grows.

Each notes how far it came in a record of its own, so that the next run reads new entries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludus.operators import events as ev
from ludus.operators.ranking import exact_rank, top_n_per_group
from ludus.plans.events import EVENT_CTES_SQL, game_events, valid_events
from ludus.session import fresh_dir, new_run_dir, path_exists

BATCH_ENTRIES = 50
POPULAR_SIZE = 50
TAIL_RECORD = "path string, last_ms long, last_seq long, next_batch long, at timestamp"
TAIL_COLUMNS = "batch long, first_id string, last_id string, n_entries int, users array<string>"
DAY_RECORD = "dt date, n_events long, path string, at timestamp"


# --- Following the stream ------------------------------------------------------------------

def follow_events(events: DataFrame, folder: str, size: int = BATCH_ENTRIES) -> None:
    """Cut the entries after the last finished one into batches of ``size``, in stream id order.

    The batches go to a table of their own below ``folder``.  Only then is the last id noted, so
    a run that stops before leaves no entry out and none in two batches.
    """
    spark = events.sparkSession
    ms, seq = ev.msg_order()
    rows = events.select("msg_id", "user_id", ms.alias("ms"), seq.alias("seq"))
    done, number = _last_tail(spark, folder), 0
    if done:
        rows = rows.filter((F.col("ms") > done.last_ms) | (F.col("ms") == done.last_ms) & (F.col("seq") > done.last_seq))
        number = done.next_batch
    ranked = exact_rank(rows.dropDuplicates(["msg_id"]), ["ms", "seq"], F.shiftright("ms", 16), "rank")
    batch = F.floor((F.col("rank") - 1) / size) + number
    users = F.array_sort(F.filter(F.collect_set("user_id"), lambda u: u != ""))
    path = fresh_dir(folder, "batches")
    (ranked.groupBy(batch.cast("long").alias("batch"))
     .agg(F.min_by("msg_id", "rank").alias("first_id"), F.max_by("msg_id", "rank").alias("last_id"), F.count("*").cast("int").alias("n_entries"),
          users.alias("users")).write.parquet(path))
    last = spark.read.schema(TAIL_COLUMNS).parquet(path).select(F.max_by(F.struct("batch", "last_id"), "batch").alias("r")).first().r
    if last:
        ms, seq = map(int, last.last_id.split("-"))
        spark.createDataFrame([(path, ms, seq, last.batch + 1)], TAIL_RECORD.removesuffix(", at timestamp")).withColumn(
            "at", F.current_timestamp()).write.mode("append").json(f"{folder}/finished")


def _last_tail(spark: SparkSession, folder: str):
    if not path_exists(spark, f"{folder}/finished"):
        return None
    return spark.read.schema(TAIL_RECORD).json(f"{folder}/finished").orderBy(F.desc("next_batch")).first()


def followed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All finished batches: ids of the first and last entry, and the users whose profiles became stale."""
    if not path_exists(spark, f"{folder}/finished"):
        return spark.createDataFrame([], TAIL_COLUMNS)
    return spark.read.schema(TAIL_COLUMNS).parquet(*[r.path for r in spark.read.schema(TAIL_RECORD).json(f"{folder}/finished").collect()])


def event_tail(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The event stream in batches of 50 entries, with the users that each one concerns."""
    folder = folder or new_run_dir(spark, "event-tail")
    follow_events(game_events(spark, root), folder)
    return followed_batches(spark, folder)


# --- The popular list ----------------------------------------------------------------------

def _day_sums(spark: SparkSession, folder: str) -> DataFrame:
    """(dt, n_events, path): the table that holds the sums of each day last."""
    if not path_exists(spark, f"{folder}/days"):
        return spark.createDataFrame([], "dt date, n_events long, path string")
    last = F.max_by(F.struct("n_events", "path"), "at").alias("r")
    return spark.read.schema(DAY_RECORD).json(f"{folder}/days").groupBy("dt").agg(last).select("dt", "r.*")


def refresh_day_sums(events: DataFrame, folder: str) -> list:
    """Add up the minutes per game of the days that are new or have other events than before.

    ``events`` are valid ones.  Returns the days that were added up; the sums of others aren't
    touched, nor are their events read beyond the count of each day.
    """
    spark = events.sparkSession
    played = events.filter((F.col("event_type") == "playtime") & (F.col("playtime") > 0)).withColumn("dt", ev.utc_date("received_at"))
    now = played.groupBy("dt").agg(F.count("*").alias("n"))
    changed = [r for r in now.join(_day_sums(spark, folder), "dt", "left").filter("n_events is null or n_events <> n").select("dt", "n").collect()]
    if changed:
        path = fresh_dir(folder, "sums")
        (played.filter(F.col("dt").isin([r.dt for r in changed])).groupBy("dt", "item_name").agg(F.sum("playtime").alias("minutes"))
         .write.partitionBy("dt").parquet(path))
        spark.createDataFrame([(r.dt, r.n, path) for r in changed], "dt date, n_events long, path string").withColumn(
            "at", F.current_timestamp()).coalesce(1).write.mode("append").json(f"{folder}/days")
    return sorted(r.dt for r in changed)


def popular_by_day(spark: SparkSession, folder: str, size: int = POPULAR_SIZE) -> DataFrame:
    """(dt, rank, item_name, score): the most played games up to the end of each day, from the daily sums."""
    days = _day_sums(spark, folder).collect()                   # a row for each day
    if not days:
        return spark.createDataFrame([], "dt date, rank int, item_name string, score double")
    sums = None
    for path in sorted({r.path for r in days}):
        part = spark.read.schema("item_name string, minutes double, dt date").parquet(path).filter(F.col("dt").isin([r.dt for r in days if r.path == path]))
        sums = part if sums is None else sums.unionByName(part)
    # A game's score holds from a day with events to the day before the next one.
    by_day = Window.partitionBy("item_name").orderBy("dt")
    until = F.coalesce(F.date_sub(F.lead("dt").over(by_day), 1), F.lit(max(r.dt for r in days)))
    scores = sums.select("item_name", "dt", until.alias("until"), F.round(F.sum("minutes").over(by_day), 3).alias("score"))
    scores = scores.select("item_name", "score", F.explode(F.sequence("dt", "until")).alias("dt"))
    return top_n_per_group(scores, ["dt"], [F.desc("score"), F.asc("item_name")], size).select("dt", "rank", "item_name", "score")


def popular_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The 50 most played games at the end of each day, kept current from daily sums."""
    folder = folder or new_run_dir(spark, "popular")
    refresh_day_sums(valid_events(spark, root), folder)
    return popular_by_day(spark, folder)


# Reference SQL (DuckDB).

EVENT_TAIL_SQL = """
WITH entries AS (SELECT DISTINCT msg_id, user_id FROM game_events),
ranked AS (SELECT *, row_number() OVER (ORDER BY split_part(msg_id, '-', 1)::BIGINT, split_part(msg_id, '-', 2)::BIGINT) - 1 AS place FROM entries)
SELECT place // 50 AS batch, arg_min(msg_id, place) AS first_id, arg_max(msg_id, place) AS last_id, count(*)::INTEGER AS n_entries,
       coalesce(list_sort(list(DISTINCT user_id) FILTER (user_id <> '')), []) AS users
FROM ranked GROUP BY batch
"""

POPULAR_REFRESH_SQL = "WITH " + EVENT_CTES_SQL + """,
played AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS dt, item_name, playtime_value AS minutes FROM checked
           WHERE reason IS NULL AND event_type = 'playtime' AND playtime_value > 0),
days AS (SELECT unnest(range(min(dt), max(dt) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS dt FROM played),
scores AS (SELECT d.dt, p.item_name, round(sum(p.minutes), 3) AS score FROM days d JOIN played p ON p.dt <= d.dt GROUP BY ALL)
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY score DESC, item_name)::INTEGER AS rank, item_name, score
FROM scores QUALIFY rank <= 50
"""
