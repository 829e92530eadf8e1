"""Jobs that go on from where the last run stopped: event batches, daily sums, archive days."""

from __future__ import annotations

from pyspark.sql import functions as F

from ludus.operators import events as ev
from ludus.plans import events, upkeep
from ludus.session import new_run_dir
from ludus.sources.tables import read_table
from tests.test_streams import event, folder_table


def test_a_restarted_reader_goes_on_after_the_last_entry(spark):
    entries = [event(i, i // 3, f"u{i % 4}" if i % 7 else "") for i in range(130)]
    folder = new_run_dir(spark, "tail-test")
    table = lambda rows: read_table(spark, folder_table(spark, [rows]), "game_events")
    order = [e[0] for e in sorted(entries, key=lambda e: tuple(map(int, e[0].split("-"))))]
    upkeep.follow_events(table(entries[:70][::-1]), folder)
    upkeep.follow_events(table(entries[:70]), folder)                   # nothing new
    upkeep.follow_events(table(entries + entries[60:80]), folder)       # copies change nothing
    got = upkeep.followed_batches(spark, folder).orderBy("batch").collect()
    ends = [(0, 50), (50, 70), (70, 120), (120, 130)]
    assert [(r.batch, r.first_id, r.last_id, r.n_entries) for r in got] == [(i, order[a], order[b - 1], b - a) for i, (a, b) in enumerate(ends)]
    users = {e[0]: e[3] for e in entries}
    assert [r.users for r in got] == [sorted({users[m] for m in order[a:b]} - {""}) for a, b in ends]


def test_refreshing_day_by_day_equals_one_run(spark, small):
    valid = ev.valid_events(ev.distinct_events(read_table(spark, small, "game_events")))
    day = ev.utc_date("received_at")
    days = [r[0] for r in valid.filter("event_type = 'playtime' and playtime > 0").select(day).distinct().orderBy(day).collect()]
    whole, parts = new_run_dir(spark, "popular-test"), new_run_dir(spark, "popular-test")
    assert upkeep.refresh_day_sums(valid, whole) == days
    late = F.pmod(F.xxhash64("msg_id"), F.lit(50)) == 0         # some events of old days are written late
    middle = days[len(days) // 2]
    first = upkeep.refresh_day_sums(valid.filter((day <= middle) & ~late), parts)
    second = upkeep.refresh_day_sums(valid.filter((day <= middle) | (day > middle)), parts)
    assert first[-1] <= middle and set(second) >= {d for d in days if d > middle} and len(second) <= len(days)
    assert upkeep.refresh_day_sums(valid, parts) == []
    rows = lambda folder: sorted(map(tuple, upkeep.popular_by_day(spark, folder).collect()))
    assert rows(parts) == rows(whole) and len(rows(whole)) > len(days)


def test_a_day_archived_twice_reads_back_once(spark, small):
    folder = new_run_dir(spark, "archive-test")
    first = sorted(map(str, events.archive_events(spark, small, folder).collect()))
    assert first and sorted(map(str, events.archive_events(spark, small, folder).collect())) == first
