"""Stateful per-key stream operators (``applyInPandasWithState``) whose results don't depend on
the order in which files arrive.

* played sets: a user's played events form chains, each event less than 30 days after the one
  before; the last chain holds the current set.  An event joins the chains it is near to, which
  gives the same chains in any order, and a repeated event changes nothing.
* admission: an event is rejected when ``limit`` accepted events of its caller fall in the 60
  seconds before it.  The state keeps the events of a caller in order; when some come late, the
  decisions after them are made again and those that change are sent out as revisions.

Event time drives both: rows may come up to ``lateness`` after later ones.  What no row can
change any more leaves the state, and a timer removes keys that have nothing left.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ludus.operators import events as ev
from ludus.session import ship_by_value

ship_by_value(__name__)

DAY_US = 86_400_000_000
LATENESS = "90 days"
PACKED_EVENTS = 1_000_000
USER_GROUPS = 512           # a running stream keeps its number

PLAYED_OUTPUT = "user_id string, items array<string>, expires_at_us long, last_at_us long"
PLAYED_STATE = "plays binary, last binary"
ADMISSION_OUTPUT = "msg_id string, caller string, t_us long, rejected boolean, revision long"
ADMISSION_STATE = "events binary, rejected binary, revision long"


def join_chains(plays: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Plays (user_id, item_name, start, end) with the times of the chain that each belongs to, and a chain's games once.

    Chains of a user that are less than ``gap`` apart become one.
    """
    user = pd.factorize(plays["user_id"])[0]
    order = np.lexsort((plays["start"].to_numpy(), user))
    plays, user = plays.iloc[order].reset_index(drop=True), user[order]
    start, until = plays["start"].to_numpy(), plays["end"].groupby(user).cummax().to_numpy()
    first = np.flatnonzero(np.r_[True, (user[1:] != user[:-1]) | (start[1:] >= until[:-1] + gap)][:len(plays)])
    sizes = np.diff(np.r_[first, len(plays)])
    joined = plays.assign(start=np.repeat(start[first], sizes), end=np.repeat(until[first + sizes - 1], sizes))
    return joined.drop_duplicates(["user_id", "start", "item_name"], ignore_index=True)


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_all().to_pandas()


def played_sets_update(ttl_days: int = 30):
    ttl = ttl_days * DAY_US

    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        final = state.getCurrentWatermarkMs() * 1000            # no row before this comes any more
        events = pd.concat([_unpacked(packed) for rows in frames for packed in rows["events"]], ignore_index=True)
        events = events[events["t_us"] >= final]
        played = events[events["played"]]
        plays = played[["user_id", "item_name"]].assign(start=played["t_us"], end=played["t_us"])
        last = events[["user_id", "t_us"]]
        if state.exists:
            known_plays, known_last = map(_unpacked, state.get)
            plays, last = pd.concat([known_plays, plays], ignore_index=True), pd.concat([known_last, last], ignore_index=True)
        plays, last = join_chains(plays, ttl), last.groupby("user_id", sort=False)["t_us"].max()
        until = plays.groupby("user_id", sort=False)["end"].max()
        current = plays["end"].to_numpy() == plays["user_id"].map(until).to_numpy()

        users = pd.Index(events["user_id"].unique())
        sets = plays[current & plays["user_id"].isin(users).to_numpy()].sort_values("item_name").groupby("user_id", sort=False)["item_name"].agg(list)
        expires = (until.reindex(users).astype("Int64") + ttl).array
        out = pd.DataFrame({"user_id": users, "items": [sets.get(u, []) for u in users], "expires_at_us": expires, "last_at_us": last.reindex(users).to_numpy()})

        plays = plays[plays["end"] + ttl > final]
        last = last[(last > final) | last.index.isin(plays["user_id"])]
        if len(last):
            state.update(tuple(_packed(pa.Table.from_pandas(df, preserve_index=False)) for df in (plays, last.reset_index())))
            state.setTimeoutTimestamp(max([int(last.max()), final, *(plays["end"] + ttl).nlargest(1)]) // 1000 + 1)
        elif state.exists:
            state.remove()
        if len(out):
            yield out
    return fn


def distinct_rows(rows: np.ndarray) -> np.ndarray:
    """Positions of the distinct rows in ascending order; of equal rows the first one counts."""
    order = np.lexsort(rows.T[::-1])
    return order[np.r_[True, (rows[order[1:]] != rows[order[:-1]]).any(axis=1)]] if len(order) else order


def decide(times: np.ndarray, rejected: np.ndarray, first: int, limit: int, window: int) -> np.ndarray:
    """Which of the events, in order, are rejected, if those before ``first`` are decided."""
    rejected = rejected.copy()
    rejected[first:] = False
    since = np.searchsorted(times, times[first:] - window, side="right")      # where the window of each event begins
    # Only events with ``limit`` others in their window can be rejected, so only these are looked at one by one.
    crowded = np.flatnonzero(np.arange(first, len(times)) - since >= limit)
    gone = np.flatnonzero(rejected).tolist()
    for i, start in zip((crowded + first).tolist(), since[crowded].tolist(), strict=True):
        if i - start - (len(gone) - bisect_left(gone, start)) >= limit:
            gone.append(i)
    rejected[gone] = True
    return rejected


def admission_update(limit: int = 100, window_seconds: int = 60):
    window = window_seconds * 1_000_000

    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known, rejected, revision = np.zeros((0, 3), np.int64), np.zeros(0, bool), 0
        if state.exists:
            known, rejected, revision = state.get
            known, rejected = np.frombuffer(known, np.int64).reshape(-1, 3), np.frombuffer(rejected, bool)
        final = state.getCurrentWatermarkMs() * 1000            # decisions before this stand
        new = [np.frombuffer(packed, np.int64).reshape(-1, 3) for rows in frames for packed in rows["events"]]
        new = [rows[rows[:, 0] >= final] for rows in new]
        # Sorted by time and stream id; of equal rows the known one comes first and stays.
        rows = np.concatenate([known, *new])
        first = distinct_rows(rows)
        rows = rows[first]
        fresh = first >= len(known)
        before = np.zeros(len(rows), bool)
        before[~fresh] = rejected[first[~fresh]]
        after = decide(rows[:, 0], before, int(fresh.argmax()), limit, window) if fresh.any() else before
        changed = np.flatnonzero(after != before)
        keep = rows[:, 0] >= final - window
        state.update((rows[keep].tobytes(), after[keep].tobytes(), revision + 1))
        state.setTimeoutTimestamp(max(int(rows[-1, 0]) + window if len(rows) else 0, final) // 1000 + 1)
        yield pd.DataFrame({"msg_id": [f"{ms}-{seq}" for _, ms, seq in rows[changed].tolist()], "caller": [key[0]] * len(changed),
                            "t_us": rows[changed, 0], "rejected": after[changed], "revision": np.full(len(changed), revision + 1)})
    return fn


def with_order_columns(events: DataFrame) -> DataFrame:
    ms, seq = ev.msg_order()
    return events.withColumn("t_us", F.unix_micros("received_at")).withColumn("ms", ms).withColumn("seq", seq)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task, ``PACKED_EVENTS`` or so at a time."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held, n = [*held, batch], n + batch.num_rows
        if n >= PACKED_EVENTS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def pack_plays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each group of users and ``PACKED_EVENTS`` events or so: its events and the latest time."""
    for table in _blocks(batches):
        table = table.sort_by("users").combine_chunks()
        users, times = table["users"].to_numpy(), table["t_us"].to_numpy()
        start = np.flatnonzero(np.diff(users, prepend=-1))
        events = table.select(["user_id", "item_name", "played", "t_us"])
        packed = [_packed(events.slice(a, b - a)) for a, b in zip(start, [*start[1:], len(users)], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(users[start], pa.int32()), pa.array(packed, pa.binary()),
                                          pa.array(np.maximum.reduceat(times, start), pa.timestamp("us", "UTC"))], names=["users", "events", "received_at"])


def played_sets(valid: DataFrame, ttl_days: int = 30, lateness: str = LATENESS) -> DataFrame:
    """Per-user played-set updates from a stream of valid events (update mode).

    Every valid event advances the user's last activity time; played events
    also add their game and extend the expiry.

    A call for each user would take longer than its work, so users are dealt into ``USER_GROUPS``
    groups, each with one state.
    """
    group = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).cast("int")
    rows = valid.select(group.alias("users"), "user_id", "item_name", "played", F.unix_micros("received_at").alias("t_us")).mapInArrow(
        pack_plays, "users int, events binary, received_at timestamp").withWatermark("received_at", lateness)
    return rows.groupBy("users").applyInPandasWithState(
        played_sets_update(ttl_days), PLAYED_OUTPUT, PLAYED_STATE, "update", GroupStateTimeout.EventTimeTimeout)


def pack_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each caller and ``PACKED_EVENTS`` events or so: its events (time, stream id) and the latest time."""
    for table in _blocks(batches):
        table = table.sort_by("caller").combine_chunks()
        events = np.column_stack([table[c].fill_null(0).to_numpy() for c in ("t_us", "ms", "seq")])
        caller = table["caller"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        start = np.flatnonzero(np.diff(caller, prepend=-1))
        latest = np.maximum.reduceat(events[:, 0], start)
        yield pa.RecordBatch.from_arrays(
            [table["caller"].take(pa.array(start)).combine_chunks(), pa.array([e.tobytes() for e in np.split(events, start[1:])], pa.binary()),
             pa.array(latest, pa.timestamp("us", "UTC"))], names=["caller", "events", "received_at"])


def admissions(events: DataFrame, limit: int = 100, window_seconds: int = 60, lateness: str = LATENESS) -> DataFrame:
    """Revisions of decisions on events of a stream (append mode); see `rejected_events`.

    Spark hands the state over again with every few thousand rows of a caller, so the events of a task are
    packed into a few rows first.
    """
    rows = with_order_columns(events).select("caller", "t_us", "ms", "seq").mapInArrow(
        pack_events, "caller string, events binary, received_at timestamp").withWatermark("received_at", lateness)
    return rows.groupBy("caller").applyInPandasWithState(
        admission_update(limit, window_seconds), ADMISSION_OUTPUT, ADMISSION_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def rejected_events(revisions: DataFrame) -> DataFrame:
    """(msg_id, caller, received_at) of the events whose last decision is a rejection."""
    last = revisions.groupBy("caller", "msg_id").agg(F.max_by(F.struct("t_us", "rejected"), "revision").alias("r"))
    return last.filter("r.rejected").select("msg_id", "caller", F.timestamp_micros("r.t_us").alias("received_at"))
