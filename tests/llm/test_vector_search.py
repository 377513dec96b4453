import random

from zonecast.llm import vector_search


def test_neighbours_equal_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 20)
    monkeypatch.setattr(vector_search, "PART_QUERIES", 3)
    rng = random.Random(8)
    vectors = {i: [rng.randint(-3, 3) for _ in range(6)] for i in range(200)} | {i: [1, 1, 1, 1, 1, 1] for i in range(200, 260)}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    got = sorted(map(tuple, vector_search.nearest(table.where("id % 10 = 0"), table, k=5).collect()))
    expected = []
    for q in range(0, 260, 10):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:5])]
    assert got == expected


def test_few_and_no_rows(spark):
    one = spark.createDataFrame([(0, [1, 2])], "id long, vector array<long>")
    assert vector_search.nearest(one, one, k=5).count() == 0
    assert vector_search.nearest(one.limit(0), one.limit(0), k=5).count() == 0


def test_clusters_and_vectors_of_unequal_length(spark, monkeypatch):
    """Groups far apart, so that most are ruled out; some vectors have a component that the sample lacks."""
    monkeypatch.setattr(vector_search, "SAMPLE", 60)
    rng = random.Random(9)
    vectors = {}
    for i in range(400):
        centre = [0] * 8
        centre[i % 8] = 500
        vectors[i] = [c + rng.randint(-9, 9) for c in centre] + ([rng.randint(-900, 900)] if i % 37 == 0 else [])
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    got = sorted(map(tuple, vector_search.nearest(table.where("id % 10 = 0"), table, k=3).collect()))
    expected = []
    for q in range(0, 400, 10):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:3])]
    assert got == expected
