"""Streams over tables that are folders, in several micro-batches."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludus.operators import events as ev
from ludus.operators import pairs as pr
from ludus.plans import streams
from ludus.session import new_run_dir
from ludus.sources.tables import SCHEMAS, read_stream_table, read_table
from ludus.streaming import ingest, refresh, state

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def event(number: int, seconds: float, user: str = "u1", item: str = "Chess", caller: str = "key") -> tuple:
    """A made-up event of the given second."""
    at = START + dt.timedelta(seconds=seconds)
    return (f"{int(at.timestamp() * 1000)}-{number}", at, caller, user, item, "click", "", "{}")


def folder_table(spark, batches: list) -> str:
    """A ``game_events`` table that is a folder with one part file for each batch."""
    root = new_run_dir(spark, "stream-test")
    columns = ["msg_id", "received_at", "caller", "user_id", "item_name", "event_type", "playtime", "metadata"]
    for batch in batches:
        df = batch if hasattr(batch, "columns") else spark.createDataFrame(batch, ", ".join(
            f"{c} {'timestamp' if c == 'received_at' else 'string'}" for c in columns))
        df.select(SCHEMAS["game_events"].names).coalesce(1).write.mode("append").parquet(f"{root}/game_events.parquet")
    return root


def test_ingest_of_a_folder_after_a_batch_without_invalid_events(spark, small):
    events = read_table(spark, small, "game_events")
    bad = ev.validation_reason().isNotNull()
    root, out = folder_table(spark, [events.filter(~bad).limit(500), events]), new_run_dir(spark, "stream-test")
    ingest.run_ingest(spark, root, out, max_files_per_trigger=1)
    distinct = ev.distinct_events(events)
    ids = lambda df: sorted(r[0] for r in df.select("msg_id").collect())
    assert ids(ingest.read_valid(spark, out)) == ids(ev.valid_events(distinct))
    assert ids(ingest.read_dead_letters(spark, out)) == ids(ev.dead_letters(distinct))


def test_a_rejected_event_is_rejected_once(spark):
    burst = [event(i, i / 1000) for i in range(105)]
    root = folder_table(spark, [burst, burst[100:], [event(200, 120.0)], burst[103:]])
    got = [r.msg_id for r in streams.rate_limit_stream(spark, root, max_files_per_trigger=1).collect()]
    assert sorted(got) == sorted(e[0] for e in burst[100:])


@pytest.mark.parametrize("seed", [1, 2])
def test_results_do_not_depend_on_the_order_of_files(spark, seed):
    draw = random.Random(seed)
    day = 86_400
    # Made-up events of three users over 80 days, dense at times, with pauses around 30 days and repeats.
    times = [draw.choice([0, 10, 29.5, 45, 80]) * day + draw.choice([0.0, 20, 59.999, 60, 61]) + draw.randrange(3) for _ in range(240)]
    events = [event(i, t, f"u{i % 3}", f"game {draw.randrange(9)}", f"key {i % 2}") for i, t in enumerate(times)]
    events += draw.sample(events, 30)
    whole, parts = folder_table(spark, [events]), folder_table(spark, [events[k::6] for k in range(6)])
    rows = lambda df: sorted(map(tuple, df.collect()))
    sets = rows(streams.played_sets_batch(spark, whole))
    assert sets and rows(streams.played_sets_stream(spark, parts, max_files_per_trigger=1)) == sets
    late = rows(streams.rate_limit_stream(spark, parts, limit=4, max_files_per_trigger=1))
    assert late and late == rows(streams.rate_limit_stream(spark, whole, limit=4))


def test_old_keys_leave_the_state(spark):
    day = 86_400
    root, out = folder_table(spark, [[event(i, i * 40.0 * day, f"u{i}", caller=f"key {i}")] for i in range(5)]), new_run_dir(spark, "stream-test")
    events = read_stream_table(spark, root, "game_events", 1)
    for name, rows in (("sets", state.played_sets(ev.valid_events(events), lateness="1 day")), ("admission", state.admissions(events, lateness="1 day"))):
        query = (rows.writeStream.outputMode("update" if name == "sets" else "append").foreachBatch(lambda df, _: df.count())
                 .option("checkpointLocation", f"{out}/{name}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2


def test_expired_sets_stay_gone_and_end_their_profiles(spark):
    day = 86_400
    old, new = event(1, 0.0, item="Chess"), event(2, 40.0 * day, item="Unlisted")
    root, out = folder_table(spark, [[old], [new], [old]]), new_run_dir(spark, "stream-test")
    vocab = spark.createDataFrame([(0, "Chess")], "item_idx int, item_name string")
    content = spark.createDataFrame([(0, 3, 1.0)], "item_idx int, feature_idx int, value double")
    refresh.run_refresh(spark, root, out, vocab, content, max_files_per_trigger=1)
    sets = refresh.latest_by_key(spark.read.parquet(f"{out}/played_sets"), "user_id").collect()
    assert [r["items"] for r in sets] == [["Unlisted"]]
    profiles = refresh.latest_by_key(spark.read.parquet(f"{out}/profiles"), "user_id").collect()
    assert [r["n"] for r in profiles] == [0]


def test_random_negatives_are_uniform(spark):
    """Each of 57 unplayed names is as likely as the others, also those behind played ones."""
    users = 3000
    vocab = spark.range(60).select(F.col("id").cast("int").alias("item_idx"), F.concat(F.lit("g"), "id").alias("item_name"))
    played = spark.range(users).select(F.concat(F.lit("u"), "id").alias("user_id"), F.explode(F.array(*map(F.lit, ["g10", "g11", "g12"]))).alias("item_name"))
    played = played.withColumn("interaction", F.when(F.col("item_name") == "g10", 1.0).otherwise(0.0))
    counts = {r.item_name: r["count"] for r in pr.random_negatives(played, vocab).groupBy("item_name").count().collect()}
    assert sum(counts.values()) == 2 * users and len(counts) == 57
    expected = 2 * users / 57
    assert sum((n - expected) ** 2 / expected for n in counts.values()) < 110      # chi-square, 56 degrees of freedom


def test_hard_negatives_come_from_the_exact_pool(spark):
    from ludus.operators.features import content_centroid

    rng = np.random.default_rng(3)
    items = {i: set(rng.choice(6, size=2, replace=False).tolist()) for i in range(90)}
    vocab = spark.createDataFrame([(i, f"g{i}") for i in items], "item_idx int, item_name string")
    content = spark.createDataFrame([(i, f, 1.0) for i, fs in items.items() for f in fs], "item_idx int, feature_idx int, value double")
    played = {f"u{u}": rng.choice(90, size=3 + u, replace=False).tolist() for u in range(6)}
    inter = spark.createDataFrame([(u, f"g{i}", 1.0) for u, owned in played.items() for i in owned], "user_id string, item_name string, interaction double")
    drawn = pr.hard_negatives(inter, vocab, content, content_centroid(inter, vocab, content)).collect()
    for u, owned in played.items():
        score = lambda i: sum(len(items[i] & items[j]) for j in owned)
        pool = sorted((i for i in items if i not in owned), key=lambda i: (-score(i), i))[:50]
        mine = [int(r.item_name[1:]) for r in drawn if r.user_id == u]
        assert len(mine) == len(set(mine)) == 2 * len(owned) and set(mine) <= set(pool)


def test_events_of_a_busy_caller_reach_the_state_in_one_row():
    # made-up events: one caller sends 30,000 in three batches, another one a single event
    batches = [pa.RecordBatch.from_pydict({"caller": ["busy"] * 10_000 + ["rare"] * (k == 1), "t_us": [*range(k, 30_000, 3)] + [5] * (k == 1),
                                           "ms": [k] * (10_000 + (k == 1)), "seq": [0] * (10_000 + (k == 1))}) for k in range(3)]
    rows = [r for batch in state.pack_events(iter(batches)) for r in batch.to_pylist()]
    assert [r["caller"] for r in rows] == ["busy", "rare"]
    events = np.frombuffer(rows[0]["events"], np.int64).reshape(-1, 3)
    assert sorted(events[:, 0].tolist()) == list(range(30_000)) and (events[:, 1] == events[:, 0] % 3).all()


def test_users_reach_the_played_set_state_in_groups(spark):
    # made-up events: 3,000 users with one click each
    root, out = folder_table(spark, [[event(i, float(i), f"u{i}") for i in range(3000)]]), new_run_dir(spark, "stream-test")
    query = (state.played_sets(ev.valid_events(read_stream_table(spark, root, "game_events"))).writeStream.outputMode("update")
             .foreachBatch(lambda df, _: df.write.mode("append").parquet(f"{out}/sets"))
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= state.USER_GROUPS
    assert spark.read.parquet(f"{out}/sets").filter(F.col("items") == F.array(F.lit("Chess"))).select("user_id").distinct().count() == 3000
