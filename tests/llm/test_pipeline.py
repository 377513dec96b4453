import random

from pyspark.sql import functions as F

import corpus_pipeline
from zonecast.llm import packing


def test_one_row_of_each_group_stays_with_or_without_ids(spark, documents):
    rng = random.Random(7)
    a, b, c, d, e = (" ".join(str(rng.random()) for _ in range(30)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (4, c), (4, c), (None, d), (9, d), (8, d), (4, e)]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "n", "group"]
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted([(a, None), (b, None), (c, 4), (d, 8), (e, 4)])


def test_packing_keeps_large_ids_beside_null_ones(documents):
    ids = [None, None, 2**60 + 1, 5]
    rows = packing.pack_sequences(documents([(i, "x") for i in ids]), "doc_id", F.lit(3)).collect()
    assert sorted(r["doc_id"] or 0 for r in rows) == [0, 0, 5, 2**60 + 1]
