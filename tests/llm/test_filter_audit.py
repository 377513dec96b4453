import random
import re
from collections import Counter
from itertools import permutations

from zonecast.llm import filter_audit

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _expected(rows, good, toxic):
    """The same report from one pass over all rows, step by step for every order."""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        fails.append((lang or "", {f for f, bad in failed.items() if bad}, i in good, i in toxic))
    out = {}
    for part in {f[0] for f in fails}:
        total = Counter()
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            for step, f in enumerate(order, 1):
                here, gone = [d for d in left if f in d[1]], [d for d in fails if d[0] == part and f in d[1] and d not in left]
                left = [d for d in left if f not in d[1]]
                total[f] += len(here)
                out[part, "".join(order), step] = [
                    len(left), len(here), sum(f in d[1] for d in fails if d[0] == part) - len(here),
                    sum(d[0] == part and d[1] == {f} for d in fails), sum(d[2] for d in here), sum(d[3] for d in here), f,
                ]
                assert len(gone) <= out[part, "".join(order), step][2]
        for key, counts in out.items():
            if key[0] == part:
                counts[-1] = total[counts[-1]]
    return out


def test_streamed_report_equals_one_pass(spark, scratch):
    rng = random.Random(9)
    pool = [" ".join(str(rng.randint(0, n)) for _ in range(size)) + end for n, size, end in (
        (999, 250, ""), (9, 250, ""), (999, 20, ""), (999, 250, " #"), (9, 30, " ABCDEFGHIJ" * 9), (9999, 300, ""))]
    rows = [(i, rng.choice([*pool, None, "", "a b", "a  b"]), rng.choice(["en", "de", None])) for i in range(120)]
    rows += [(None, pool[0], "en"), (None, pool[0], "en"), (7, rows[7][1], "de")]
    rng.shuffle(rows)
    # Several files in arbitrary order, so that smaller ids arrive later.
    for k in range(6):
        spark.createDataFrame(rows[k::6], "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
    good, toxic = set(range(0, 120, 3)), set(range(0, 120, 5))
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(0, 120)], "doc_id long, quality int, toxic int")
    counters = filter_audit.mask_counters(spark, f"{scratch}/docs", labels, batches=6)
    got = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COUNTS] for r in filter_audit.audit_orders(counters).collect()}
    assert got == _expected(rows, good, toxic)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/docs")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.mask_counters(spark, f"{scratch}/docs", labels)).count() == 0
