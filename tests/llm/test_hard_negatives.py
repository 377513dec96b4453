import random

import numpy as np

from zonecast.llm import hard_negatives


def _expected(rows, every, k=5):
    out = []
    for a, own, v in (r for r in rows if r[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, label) for i, label, w in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == own][:k]:
            fits = [(n, j) for n, j, label in scored if label != own and -80 * p <= -100 * n <= -100 * p]
            out += [(a, i, r + 1, j, -p, -n) for r, (n, j) in enumerate(fits[:k])]
    return sorted(out)


def test_equals_brute_force_with_ties_and_copies(spark, monkeypatch):
    # Small blocks and leaves, so that the trees have several levels and groups are cut.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 10)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "PIVOTS", 6)
    monkeypatch.setattr(hard_negatives, "TOGETHER", 3)
    rng = random.Random(4)
    centres = [[rng.randint(-40, 40) for _ in range(5)] for _ in range(8)]
    rows = [(i, rng.randint(0, 2), [c + rng.randint(-4, 4) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(i, i % 2, [30, 1, 0, 0, 2]) for i in range(300, 420)] + [(420, 7, [0] * 5), (430, 8, [-5] * 5)]
    table = spark.createDataFrame(rows, "id long, label long, vector array<long>")
    got = hard_negatives.mine_hard_negatives(table, "id % 10 = 0")
    expected = _expected(rows, 10)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100


def test_tree_covers_every_row_once_within_its_radii():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (3000, 3))
    tree = hard_negatives.CoverTree(vectors)
    below = lambda n: np.concatenate([below(c) for c in tree.children[n]]) if tree.rows[n] is None else tree.order[tree.rows[n]]
    assert sorted(below(0)) == list(range(3000)) and len(tree.centres) > 30
    for node, radius in enumerate(tree.radii):
        apart = np.linalg.norm(vectors[below(node)] - vectors[tree.centres[node]], axis=1)
        assert apart.max() <= radius + 1e-9


def test_few_and_no_rows(spark):
    one = spark.createDataFrame([(0, 1, [1, 2])], "id long, label long, vector array<long>")
    assert hard_negatives.mine_hard_negatives(one, "id = 0").count() == 0
    assert hard_negatives.mine_hard_negatives(one.limit(0), "id = 0").count() == 0
