"""Live feed and raw streams on small feeds built here, across a restart."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from zonecast.streaming import backfill, live

T0 = datetime(2024, 4, 1, 0, 0, 0)
PICK = (12.97, 77.59)
DROP = (12.93, 77.62)


def _event(eid, ts_min, recv_min, number="7", pick=PICK, drop=DROP):
    return {
        "event_id": eid,
        "event_ts": T0 + timedelta(minutes=ts_min),
        "received_at": T0 + timedelta(minutes=recv_min),
        "number": number,
        "pick_lat": pick[0],
        "pick_lng": pick[1],
        "drop_lat": drop[0],
        "drop_lng": drop[1],
    }


LIVE = pa.schema(
    [
        ("event_id", pa.int64()),
        ("event_ts", pa.timestamp("us")),
        ("received_at", pa.timestamp("us")),
        ("number", pa.string()),
        ("pick_lat", pa.float64()),
        ("pick_lng", pa.float64()),
        ("drop_lat", pa.float64()),
        ("drop_lng", pa.float64()),
    ]
)


def _publish(folder, i, rows, schema):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/feed-{i:04d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = 1_700_000_000 + i * 60
    os.utime(path, (stamp, stamp))


def _zones(spark):
    return spark.createDataFrame([(0, 12.97, 77.59), (1, 13.10, 77.70)], "pickup_cluster INT, lat DOUBLE, lng DOUBLE")


def test_live_feed_keeps_earliest_copy_and_survives_restart(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    # Event 1 comes twice in one file; event 2 comes again two files later.
    _publish(feed, 0, [_event(1, 5, 10), _event(1, 5, 12), _event(2, 6, 20)], LIVE)
    _publish(feed, 1, [_event(3, 5, 91), _event(4, 5, 89.99), _event(5, 7, 30, number="abc")], LIVE)
    live.run_live_feed(spark, feed, out, zones=_zones(spark))
    _publish(feed, 2, [_event(2, 6, 200), _event(6, 40, 45, number="8"), _event(7, 8, 40)], LIVE)
    result = live.run_live_feed(spark, feed, out, zones=_zones(spark))

    events = {r.event_id: r.received_at for r in result.events().collect()}
    assert events == {
        1: T0 + timedelta(minutes=10),
        2: T0 + timedelta(minutes=20),
        3: T0 + timedelta(minutes=91),
        4: T0 + timedelta(minutes=89.99),
        5: T0 + timedelta(minutes=30),
        6: T0 + timedelta(minutes=45),
        7: T0 + timedelta(minutes=40),
    }
    demand = {(r.ts, r.pickup_cluster): r.request_count for r in result.demand().collect()}
    assert demand == {(T0, 0): 4, (T0 + timedelta(minutes=30), 0): 1}
    late = [(r.event_id, r.slot, r.delay_s) for r in result.late().collect()]
    assert late == [(3, T0, 61 * 60)]

    clean = sorted(r.event_id for r in result.clean().collect())
    assert clean == [1, 2, 3, 4, 6, 7]
    gaps = {r.event_id: (r.gap_min, r.rapid) for r in result.gaps().collect()}
    t0_min = int((T0 - datetime(1970, 1, 1)).total_seconds()) // 60
    # Customer 7 in event time, ties by id: 1, 3, 4 (all 00:05), 2 (00:06), 7 (00:08).
    assert gaps[1] == (t0_min + 5, False)
    assert gaps[3] == (0, True)
    assert gaps[4] == (0, True)
    assert gaps[2] == (1, True)
    assert gaps[7] == (2, True)
    assert gaps[6][1] is False


def test_late_requests_are_folded_in_once_however_runs_fall(spark, scratch):
    feed, kept = f"{scratch}/feed", ("events", "demand", "late")
    far = (13.10, 77.70)
    _publish(feed, 0, [_event(1, 5, 10), _event(2, 5, 95), _event(3, 7, 100, pick=far)], LIVE)
    _publish(feed, 1, [_event(2, 5, 130), _event(4, 40, 119), _event(5, 9, 140, number="abc")], LIVE)
    _publish(feed, 2, [_event(6, 1, 500), _event(7, 40, 501)], LIVE)
    often, once = f"{scratch}/often", f"{scratch}/once"
    for files in (1, 2):
        out = often if files == 1 else once
        result = live.run_live_feed(spark, feed, out, kept, _zones(spark), files_per_batch=files)
        backfill.fold_late_requests(result, _zones(spark))
    _publish(feed, 3, [_event(8, 2, 600), _event(6, 1, 601)], LIVE)
    half = T0 + timedelta(minutes=30)
    for out in (often, once):
        result = live.run_live_feed(spark, feed, out, kept, _zones(spark))
        for _ in range(2 if out == often else 1):
            backfill.fold_late_requests(result, _zones(spark))
        got = {(r.ts, r.pickup_cluster): (r.request_count, r.late_count) for r in backfill.complete_demand(result).collect()}
        # On time: 1. Late: 2, 6 and 8 in the same slot and zone, 3 in another zone, 4 on time and 7 late in the next slot.
        assert got == {(T0, 0): (4, 3), (T0, 1): (1, 1), (half, 0): (2, 1)}


def test_late_event_changes_its_successor_gap(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    _publish(feed, 0, [_event(1, 0, 1), _event(2, 20, 21)], LIVE)
    live.run_live_feed(spark, feed, out, tables=("clean", "gaps"))
    _publish(feed, 1, [_event(3, 15, 40)], LIVE)
    result = live.run_live_feed(spark, feed, out, tables=("clean", "gaps"))
    gaps = {r.event_id: r.gap_min for r in result.gaps().collect()}
    assert gaps[2] == 5 and gaps[3] == 15


RAW = pa.schema(
    [
        ("seq", pa.int64()),
        ("ts", pa.string()),
        ("number", pa.string()),
        ("pick_lat", pa.float64()),
        ("pick_lng", pa.float64()),
        ("drop_lat", pa.float64()),
        ("drop_lng", pa.float64()),
    ]
)


def _raw(seq, ts, number):
    return {"seq": seq, "ts": ts, "number": number, "pick_lat": 1.0, "pick_lng": 1.0, "drop_lat": 1.0, "drop_lng": 1.0}
