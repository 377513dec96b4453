from zonecast import schemas
from zonecast.operators import cleaning as C
from zonecast.plans import incremental as I

ROWS = [
    (0, "2024-04-01 08:00:00", "1", 12.97, 77.59, 12.93, 77.62),
    (1, "2024-04-01 09:00:00", "2", 12.97, 77.59, 12.93, 77.62),
    (2, "2024-04-01 10:00:00", "1", 12.96, 77.58, 12.93, 77.62),
    # Same raw key as seq 0: replaces it, so seq 0 leaves the clean table.
    (3, "2024-04-01 08:00:00", "1", 12.95, 77.57, 12.93, 77.62),
    # Three minutes after customer 2's booking: a rapid repeat.
    (4, "2024-04-01 09:03:00", "2", 12.90, 77.50, 12.93, 77.62),
    # A booking before customer 1's others changes their gaps.
    (5, "2024-04-01 07:00:00", "1.0", 12.94, 77.56, 12.93, 77.62),
    (6, "bad time", "3", 12.94, 77.56, 12.93, 77.62),
]


def test_each_batch_equals_a_full_clean_and_reruns_change_nothing(spark, scratch):
    raw = spark.createDataFrame(ROWS, schemas.RAW_BOOKINGS)
    inc = I.IncrementalClean(spark, f"{scratch}/inc")
    cuts = [(0, 3), (3, 5), (5, 7)]
    for i, (a, b) in enumerate(cuts):
        inc.apply(i, raw.filter((raw.seq >= a) & (raw.seq < b)))
        want = C.clean_bookings(raw.filter(raw.seq < b))
        got = inc.clean_at(i)
        assert sorted(got.collect()) == sorted(want.collect())
    inc.apply(1, raw.filter((raw.seq >= 3) & (raw.seq < 5)))
    assert sorted(inc.clean_at(2).collect()) == sorted(C.clean_bookings(raw).collect())
    assert 0 not in {r.seq for r in inc.clean_at(2).collect()}
