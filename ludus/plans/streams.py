"""Streaming queries: each runs its Structured Streaming job over the event
stream to completion (``availableNow``) in a fresh folder and returns the
final state of its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludus.operators import events as ev
from ludus.operators import features
from ludus.operators import retrieval as rt
from ludus.operators.ranking import first_per_group
from ludus.plans.events import EVENT_CTES_SQL
from ludus.plans.serving import VECTOR_CTES_SQL, Serving
from ludus.plans.stages import Stages
from ludus.plans.training import STAGE_CTES_SQL
from ludus.session import new_run_dir
from ludus.sources.tables import read_stream_table, read_table
from ludus.streaming import ingest, refresh, state


def event_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Valid events appended by the streaming ingest (redeliveries dropped)."""
    out = new_run_dir(spark, "ingest")
    ingest.run_ingest(spark, root, out)
    return ingest.read_valid(spark, out)


def _greatest_arrival(spark: SparkSession, root: str):
    return read_table(spark, root, "game_events").agg(F.max("received_at")).scalar()


def _final_played_sets(spark: SparkSession, root: str, out: str, as_of=None) -> DataFrame:
    rows = refresh.latest_by_key(spark.read.parquet(f"{out}/played_sets"), "user_id")
    cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else _greatest_arrival(spark, root)
    live = rows.filter(F.col("expires_at_us").isNotNull() & (F.size("items") > 0))
    return (live.withColumn("expires_at", F.timestamp_micros("expires_at_us"))
            .filter(F.col("expires_at") > cutoff).select("user_id", "items", "expires_at"))


def _run_refresh(spark: SparkSession, root: str, with_profiles: bool = True, max_files_per_trigger: int | None = None) -> str:
    out = new_run_dir(spark, "refresh")
    if with_profiles:
        stages = Stages(spark, root)
        refresh.run_refresh(spark, root, out, stages.vocab, stages.content, max_files_per_trigger)
    else:
        refresh.run_refresh(spark, root, out, max_files_per_trigger=max_files_per_trigger)
    return out


def played_sets_stream(spark: SparkSession, root: str, as_of: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user played sets kept by the stream, live at ``as_of`` (default: last arrival)."""
    out = _run_refresh(spark, root, False, max_files_per_trigger)
    return _final_played_sets(spark, root, out, as_of)


def nearline_profile_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Latest refreshed profile vector of every user with a live played set holding vocabulary games."""
    out = _run_refresh(spark, root)
    profiles = refresh.latest_by_key(spark.read.parquet(f"{out}/profiles"), "user_id").filter("n > 0")
    live = _final_played_sets(spark, root, out)
    return profiles.join(live.select("user_id"), "user_id", "left_semi").select("user_id", "features", "n",
                                                                              "refreshed_at")


def nearline_recommendations(spark: SparkSession, root: str, version: str | None = None, count: int = 20) -> DataFrame:
    """New recommendations for every user whose profile the event stream refreshed.

    The vectors of the streamed games give the user a new vector, which is merged into the table
    of current vectors; streamed games count as played.
    """
    sv = Serving(spark, root, version, count)
    out = _run_refresh(spark, root)
    profiles = refresh.latest_by_key(spark.read.parquet(f"{out}/profiles"), "user_id").filter("n > 0")
    live = _final_played_sets(spark, root, out).select("user_id", F.explode("items").alias("item_name"))
    users = profiles.join(live, "user_id", "left_semi").select("user_id", "refreshed_at")

    streamed = live.join(users, "user_id", "left_semi").join(sv.items_v.select("item_name", "embedding"), "item_name")
    new = rt.unit_sums(streamed).join(users, "user_id").select(
        "user_id", sv.version.alias("model_version"), "embedding", F.col("refreshed_at").alias("updated_at"))
    rt.merge_user_vectors(sv.latest, new).write.parquet(f"{out}/user_vectors")
    current = spark.read.parquet(f"{out}/user_vectors").join(users, "user_id", "left_semi")

    vectors = rt.version_users(current, sv.item_embeddings, sv.version)
    rt.candidates(vectors, sv.items_v, 3 * count).write.parquet(f"{out}/candidates")
    played = sv.normalized.select("user_id", "item_name").unionByName(live).distinct()
    ranked = rt.rerank(spark.read.parquet(f"{out}/candidates"), played, features.item_meta(sv.vocab), count)
    return (ranked.join(vectors.select("user_id", "refreshed"), "user_id")
            .select("user_id", "rank", "item_name", "score", "refreshed"))


def rate_limit_stream(spark: SparkSession, root: str, limit: int = 100, window_seconds: int = 60,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Events rejected by exact per-caller admission (accepted events only count)."""
    out = new_run_dir(spark, "admission")
    events = read_stream_table(spark, root, "game_events", max_files_per_trigger)
    revisions = state.admissions(events, limit, window_seconds)
    query = (revisions.writeStream.outputMode("append").format("parquet").option("path", f"{out}/decisions")
             .option("checkpointLocation", f"{out}/checkpoints/admission").trigger(availableNow=True).start())
    query.awaitTermination()
    return state.rejected_events(spark.read.schema(state.ADMISSION_OUTPUT).parquet(f"{out}/decisions"))


def dead_letter_stream(spark: SparkSession, root: str) -> DataFrame:
    """Invalid events diverted by the streaming ingest."""
    out = new_run_dir(spark, "ingest")
    ingest.run_ingest(spark, root, out)
    return ingest.read_dead_letters(spark, out)


def played_sets_batch(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Batch form of the played-set state: sets split where a user's played events are 30 days apart."""
    valid = ev.valid_events(ev.distinct_events(read_table(spark, root, "game_events")))
    ms, seq = ev.msg_order()
    played = valid.filter("played").withColumn("_ms", ms).withColumn("_seq", seq)
    w = Window.partitionBy("user_id").orderBy("received_at", "_ms", "_seq")
    gap = F.col("received_at") >= F.lag("received_at").over(w) + F.make_dt_interval(F.lit(30))
    sessions = played.withColumn("_new", F.coalesce(gap, F.lit(True)).cast("int")) \
                     .withColumn("_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = sessions.groupBy("user_id").agg(F.max("_s").alias("_s"))
    cur = sessions.join(last, ["user_id", "_s"])
    out = cur.groupBy("user_id").agg(F.array_sort(F.collect_set("item_name")).alias("items"),
                                     (F.max("received_at") + F.make_dt_interval(F.lit(30))).alias("expires_at"))
    cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else _greatest_arrival(spark, root)
    return out.filter(F.col("expires_at") > cutoff)


def current_playtime(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per user and game from the libraries plus the streamed playtime events, written
    as a table for the next retraining and read back."""
    first = first_per_group(Stages(spark, root).flat, ["user_id", "item_id"], [F.asc("line_no"), F.asc("position")])
    library = (first.filter(F.col("item_name").isNotNull()).groupBy("user_id", "item_name")
               .agg(F.sum(F.greatest(F.coalesce("playtime", F.lit(0)), F.lit(0))).cast("long").alias("library_minutes")))
    events = ev.valid_events(ev.distinct_events(read_table(spark, root, "game_events")))
    streamed = (events.filter((F.col("event_type") == "playtime") & (F.col("playtime") > 0)).groupBy("user_id", "item_name")
                .agg(F.sum("playtime").alias("event_minutes"), F.max("received_at").alias("last_event_at")))
    both = library.join(streamed, ["user_id", "item_name"], "full_outer")
    library_minutes, event_minutes = F.coalesce("library_minutes", F.lit(0)), F.coalesce("event_minutes", F.lit(0.0))
    path = new_run_dir(spark, "current-playtime")
    both.select("user_id", "item_name", library_minutes.alias("library_minutes"), event_minutes.alias("event_minutes"),
                (library_minutes + event_minutes).alias("minutes"), "last_event_at").write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB): the final results of the streams stated in batch form.

CURRENT_PLAYTIME_SQL = "WITH " + STAGE_CTES_SQL + "," + EVENT_CTES_SQL + """,
owned AS (SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY line_no, position) = 1),
library AS (SELECT user_id, item_name, sum(greatest(coalesce(playtime, 0), 0)) AS m FROM owned
            WHERE item_name IS NOT NULL GROUP BY ALL),
streamed AS (SELECT user_id, item_name, sum(playtime_value) AS m, max(received_at) AS last_event_at FROM checked
             WHERE reason IS NULL AND event_type = 'playtime' AND playtime_value > 0 GROUP BY user_id, item_name)
SELECT user_id, item_name, CAST(coalesce(l.m, 0) AS BIGINT) AS library_minutes, coalesce(s.m, 0.0)::DOUBLE AS event_minutes,
       (coalesce(l.m, 0) + coalesce(s.m, 0.0))::DOUBLE AS minutes, last_event_at
FROM library l FULL JOIN streamed s USING (user_id, item_name)
"""

EVENT_INGEST_STREAM_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT msg_id, received_at, user_id, item_name, event_type, playtime_value AS playtime,
       CASE WHEN metadata = '' THEN '{}' ELSE metadata END AS metadata,
       event_type IN ('purchase', 'playtime', 'click', 'add_to_cart') AS played
FROM checked WHERE reason IS NULL
"""

PLAYED_SETS_CTES_SQL = STAGE_CTES_SQL + "," + EVENT_CTES_SQL + """,
valid AS (SELECT * FROM checked WHERE reason IS NULL),
played AS (SELECT user_id, item_name, received_at, CAST(split_part(msg_id, '-', 1) AS BIGINT) AS ms,
                  CAST(split_part(msg_id, '-', 2) AS BIGINT) AS seq
           FROM valid WHERE event_type IN ('purchase', 'playtime', 'click', 'add_to_cart')),
gaps AS (SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                          OR received_at >= lag(received_at) OVER w + INTERVAL 30 DAY THEN 1 ELSE 0 END AS new_set
         FROM played WINDOW w AS (PARTITION BY user_id ORDER BY received_at, ms, seq)),
sets AS (SELECT *, sum(new_set) OVER (PARTITION BY user_id ORDER BY received_at, ms, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS set_no FROM gaps),
current_set AS (SELECT s.* FROM sets s JOIN (SELECT user_id, max(set_no) AS set_no FROM sets GROUP BY user_id) m
                USING (user_id, set_no)),
live AS (SELECT user_id, list_sort(list(DISTINCT item_name)) AS items,
                max(received_at) + INTERVAL 30 DAY AS expires_at
         FROM current_set GROUP BY user_id
         HAVING max(received_at) + INTERVAL 30 DAY > (SELECT max(received_at) FROM game_events))
"""

PLAYED_SETS_STREAM_SQL = "WITH " + PLAYED_SETS_CTES_SQL + "SELECT * FROM live"

NEARLINE_PROFILE_REFRESH_SQL = "WITH " + PLAYED_SETS_CTES_SQL + """,
members AS (SELECT DISTINCT l.user_id, v.item_idx
            FROM live l CROSS JOIN unnest(l.items) AS t(item_name) JOIN vocab v ON v.item_name = t.item_name),
n AS (SELECT user_id, count(*) AS n FROM members GROUP BY user_id),
slots AS (SELECT m.user_id, c.feature_idx, count(*) AS k FROM members m JOIN content c USING (item_idx)
          GROUP BY m.user_id, c.feature_idx),
dense AS (SELECT n.user_id, list(coalesce(s.k, 0) / (n.n + 1e-9) ORDER BY r.j) AS sl
          FROM n CROSS JOIN range(320) r(j) LEFT JOIN slots s ON s.user_id = n.user_id AND s.feature_idx = r.j
          GROUP BY n.user_id)
SELECT n.user_id, CAST(list_concat(d.sl, [n.n::DOUBLE, n.n::DOUBLE]) AS FLOAT[]) AS features, CAST(n.n AS INTEGER) AS n,
       (SELECT max(received_at) FROM valid v WHERE v.user_id = n.user_id) AS refreshed_at
FROM n JOIN dense d USING (user_id)
"""

NEARLINE_RECOMMENDATIONS_SQL = "WITH " + PLAYED_SETS_CTES_SQL + "," + VECTOR_CTES_SQL + """,
streamed AS (SELECT DISTINCT l.user_id, t.item_name FROM live l CROSS JOIN unnest(l.items) AS t(item_name)),
refreshed AS (SELECT user_id, (SELECT max(received_at) FROM valid v WHERE v.user_id = s.user_id) AS refreshed_at
              FROM (SELECT DISTINCT user_id FROM streamed WHERE item_name IN (SELECT item_name FROM vocab)) s),
dims AS (SELECT user_id, d, sum(e[d]) AS x
         FROM (SELECT s.user_id, i.e, unnest(range(1, len(i.e) + 1)) AS d FROM streamed s JOIN items_v i USING (item_name))
         GROUP BY user_id, d),
sums AS (SELECT user_id, list(x ORDER BY d) AS v, sqrt(sum(x * x)) AS norm FROM dims GROUP BY user_id HAVING norm > 0),
both_v AS (SELECT r.user_id, CAST(list_transform(s.v, lambda x: x / s.norm) AS FLOAT[])::DOUBLE[] AS e, r.refreshed_at AS t, true AS fresh
           FROM refreshed r JOIN sums s USING (user_id)
           UNION ALL
           SELECT l.user_id, l.embedding::DOUBLE[], l.updated_at, false FROM latest l
           WHERE l.model_version = (SELECT v FROM mv) AND l.user_id IN (SELECT user_id FROM refreshed)),
now_v AS (SELECT * FROM both_v QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t DESC, fresh DESC) = 1),
near AS (SELECT u.user_id, u.fresh, i.item_name, list_dot_product(u.e, i.e) AS score,
                row_number() OVER (PARTITION BY u.user_id ORDER BY list_dot_product(u.e, i.e) DESC, i.item_name) AS place
         FROM now_v u, items_v i WHERE u.e IS NOT NULL QUALIFY place <= 60),
open_games AS (SELECT n.*, coalesce(v.genres[1], 'Unknown') AS genre FROM near n LEFT JOIN vocab v USING (item_name)
               WHERE (n.user_id, n.item_name) NOT IN (SELECT (user_id, item_name) FROM streamed)
                 AND (n.user_id, n.item_name) NOT IN (SELECT (user_id, item_name) FROM normalized)),
few AS (SELECT * FROM open_games QUALIFY row_number() OVER (PARTITION BY user_id, genre ORDER BY place) <= 3)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY place) AS INTEGER) AS rank, item_name, score,
       fresh AS refreshed
FROM few QUALIFY rank <= 20
"""

PLAYED_SETS_BATCH_SQL = PLAYED_SETS_STREAM_SQL
