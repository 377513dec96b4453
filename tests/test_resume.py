from pathlib import Path

import pytest

from zonecast import schemas
from zonecast.operators import cleaning as C
from zonecast.plans import clean


def test_a_stopped_run_goes_on_from_its_last_complete_stage(spark, scratch, monkeypatch):
    rows = [(i, f"2024-04-01 {h:02d}:00:00", str(c), 12.97 + i / 100, 77.59, 12.93, 77.62) for i, (h, c) in enumerate([(8, 1), (12, 1), (9, 2)])]
    raw = spark.createDataFrame(rows, schemas.RAW_BOOKINGS)

    def stopped(df):
        raise RuntimeError("stopped")

    with monkeypatch.context() as during:
        during.setattr(C, "drop_rapid_repeats", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            clean.resumable_cleaning(spark, raw, scratch)
    before = sorted(p.name for p in Path(scratch).glob("*/attempt-*"))
    assert len(before) == 2

    # Rows that arrive later don't get into stages that are complete.
    got = clean.resumable_cleaning(spark, raw.limit(0), scratch)
    assert sorted(got.collect()) == sorted(C.clean_bookings(raw).collect()) and got.count() == 3
    after = sorted(p.name for p in Path(scratch).glob("*/attempt-*"))
    assert len(after) == 4 and set(before) < set(after)
