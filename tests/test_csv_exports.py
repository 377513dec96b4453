import gzip
import os

import pyarrow as pa

from zonecast import schemas
from zonecast.sources import csv_exports

HEADER = "ts,number,pick_lat,pick_lng,drop_lat,drop_lng"


def _gz(path, lines):
    with open(path, "wb") as f:
        f.write(gzip.compress(("\n".join(lines) + "\n").encode()))


def test_ingest_reads_misnamed_gzip_numbers_lines_and_quarantines(spark, scratch):
    folder = f"{scratch}/exports"
    os.makedirs(folder)
    # Made-up export rows; the second file is gzip though named .csv.
    _gz(f"{folder}/a.csv.gz", [HEADER, "2024-04-01 00:00:00, 12 ,12.9,77.5,12.8,77.6", "2024-04-01 00:01:00,,12.9,77.5,12.8,77.6"])
    _gz(f"{folder}/b.csv", [HEADER, "1.5,2.5", "2024-04-01 00:02:00,13,not-a-number,77.5,12.8,77.6", "2024-04-01 00:03:00,14,12.9,77.5,12.8,77.6"])
    raw, quarantine = csv_exports.ingest_exports(spark, folder, f"{scratch}/out")
    rows = sorted((r.seq, r.number) for r in raw.collect())
    assert rows == [(0, " 12 "), (1, None), (4, "14")]
    assert sorted(r.text for r in quarantine.collect()) == sorted(
        ["1.5,2.5", "2024-04-01 00:02:00,13,not-a-number,77.5,12.8,77.6"]
    )
    assert [(f.name, f.dataType) for f in raw.schema] == [(f.name, f.dataType) for f in schemas.RAW_BOOKINGS]


def test_gzip_csv_round_trip_replaces_earlier_output(spark, scratch):
    df = spark.createDataFrame(
        [(1, "a b", 0.1 + 0.2, None), (2, " x ", 1e-300, 3)], "seq BIGINT, s STRING, d DOUBLE, n BIGINT"
    )
    path = f"{scratch}/csv"
    csv_exports.write_gzip_csv(df.limit(1), path)
    csv_exports.write_gzip_csv(df, path)
    back = csv_exports.read_gzip_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert all(n.endswith(".csv.gz") for n in os.listdir(path) if n.startswith("part-"))


def test_long_files_are_read_piece_by_piece(monkeypatch):
    monkeypatch.setattr(csv_exports, "LINES_AT_ONCE", 3)
    text = b"head\r\n1\n\n caf\xc3\xa9 \n4\n5\n6"
    files = pa.RecordBatch.from_pydict({"path": ["plain", "zipped", "empty"], "content": [text, gzip.compress(text), b""]})
    pieces = list(csv_exports._numbered_lines([files]))
    assert [p.num_rows for p in pieces] == [3, 3, 1] * 2
    lines = ["head", "1", "", " caf\u00e9 ", "4", "5", "6"]
    got = [(r["file"], r["line"], r["text"]) for p in pieces for r in p.to_pylist()]
    assert got == [(f, i, t) for f in ("plain", "zipped") for i, t in enumerate(lines)]


def test_a_file_in_pieces_is_read_while_they_come(monkeypatch):
    monkeypatch.setattr(csv_exports, "LINES_AT_ONCE", 100)
    lines, taken = [f"{i},{hash(str(i))}" for i in range(60_000)], []
    content = gzip.compress("\n".join(lines).encode())

    def batches():
        for piece in content.split(b"\n"):
            taken.append(len(piece))
            yield pa.RecordBatch.from_pydict({"path": ["a"], "size": [len(content)], "content": [piece]})

    read = csv_exports._numbered_lines(batches())
    got = next(read).column("text").to_pylist()
    assert sum(taken) < len(content) / 2
    assert got + [t for b in read for t in b.column("text").to_pylist()] == lines


def test_names_and_cuts_of_files_change_no_line(spark, scratch):
    want = {}
    # Made-up lines; some files are not what their names say, and some end without a newline.
    for name, zipped, end in (("a b.csv.gz", False, ""), ("c+d.csv", True, "\n"), ("e.csv.gz", True, ""), ("f.csv", False, "\n")):
        lines = ["head", "", *(f"{name} {i} {i**9 % 977}" for i in range(3_000))]
        text = ("\n".join(lines) + end).encode()
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(gzip.compress(text) if zipped else text)
        want |= {(f"file:{scratch}/{name}", i): t for i, t in enumerate(lines)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert {(r.file, r.line): r.text for r in csv_exports.read_export_lines(spark, scratch).collect()} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
