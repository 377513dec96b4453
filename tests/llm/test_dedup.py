import random

from pyspark.sql import functions as F

from zonecast.llm import simhash
from zonecast.llm.components import connected_components
from zonecast.llm.line_dedup import drop_repeated_lines


def test_later_passages_of_three_lines_go(documents):
    passage = "one\ntwo\nthree"
    rows = [(1, f"a\n{passage}\nb"), (2, f"{passage}\nfour"), (3, "one\ntwo"), (4, None), (5, ""), (None, passage),
            (6, "x\nx\nx\nx\nx"), (7, "\n\n\n\n"), (8, f"q\n{passage}")]
    out = drop_repeated_lines(documents(rows))
    assert out.columns == ["doc_id", "text", "lang", "n", "group"]
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got == {1: f"a\n{passage}\nb", 2: "four", 3: "one\ntwo", 4: None, 5: "", None: passage, 6: "x", 7: "\n\n\n\n", 8: "q"}


def test_rows_that_share_an_id_lose_only_their_own_repeats(documents):
    rows = [(1, "one\ntwo\nthree"), (2, "one\ntwo\nthree\nfour"), (2, "five\nsix\nseven\neight"), (2, "five\nsix\nseven\nnine")]
    got = sorted(r["text"] for r in drop_repeated_lines(documents(rows)).collect())
    rest = [["eight", "five\nsix\nseven\nnine"], ["five\nsix\nseven\neight", "nine"]]
    assert got in [sorted(["one\ntwo\nthree", "four", *r]) for r in rest]


def test_empty_table(documents):
    assert drop_repeated_lines(documents([])).count() == 0


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (202, 201), (201, 202)]
    got = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {201: 201, 202: 201}


def test_fingerprint_by_hand():
    import xxhash

    words = "The quick brown fox jumps over".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint("The  quick\nbrown fox jumps over") % 2**64 == expected
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One two") % 2**64 == xxhash.xxh64_intdigest("one two", seed=42)


def test_groups_equal_a_brute_force_search(spark, monkeypatch):
    # A low limit, so that the crowded block values are split into parts.
    monkeypatch.setattr(simhash, "LEAST_GROUP", 16)
    rng = random.Random(5)
    prints = []
    for _ in range(30):
        centre = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            prints.append(centre)
            for _ in range(rng.randint(0, 5)):
                prints[-1] ^= 1 << rng.randrange(64)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    rows = spark.createDataFrame(list(enumerate(signed)), "doc long, fingerprint long")
    got = {r["doc"]: r["component"] for r in simhash.near_duplicate_groups(rows).collect()}
    assert got == {i: find(i) for i in range(len(prints))}


def test_fingerprints_of_null_and_empty_texts_agree(documents):
    rows = documents([(1, None), (2, ""), (3, "word")]).select(
        F.col("doc_id").alias("doc"), simhash.fingerprint_column(F.col("text")).alias("fingerprint")
    )
    assert {r["doc"]: r["component"] for r in simhash.near_duplicate_groups(rows).collect()} == {1: 1, 2: 1, 3: 3}
