"""How text filters interact: what each removes alone, first, or only after others.

The table's files are read as a stream of micro-batches.  Every document gets a
mask of the filters it fails.  Four of them depend on its text alone; the fifth,
for repeated texts, depends on whether any other document holds the same text
under a smaller id.  The stream keeps, for every text, the smallest id seen.
When a smaller one arrives, the document that was first until then becomes a
repeat: its earlier mask is taken back from the counters and its new one added.
Each micro-batch appends what it changes in the counters, so a stopped run goes
on where it was, and the sum over all micro-batches equals one pass over all rows.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from zonecast.sources.batch_tables import BatchTable
from zonecast.sources.stages import hadoop_path
from zonecast.sources.workspace import run_folder

FILTERS = "ABCDE"
#: Bit of the filter for repeated texts, and those that mark a good and a toxic document.
REPEATED, GOOD, TOXIC = 16, 32, 64
#: Micro-batches that the table's files are dealt to.
MICRO_BATCHES = 4
#: Texts whose smallest ids are kept together in one state entry, on average.
TEXTS_PER_STATE = 64

COUNTERS = T.StructType([
    T.StructField("part", T.StringType()), T.StructField("bits", T.IntegerType()), T.StructField("n", T.LongType()),
])


def failed_filters(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: under 200 words.  B: fewer than half of the words are distinct.
    C: over 3 % capital letters A-Z.  D: holds any of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    size, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    failed = [size < 200, 100 * distinct < 50 * size, 100 * capitals > 3 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one text as few rows: those with its smallest id here, and the rest, which are repeats for certain."""
    for rows in batches:
        least = rows.groupby("digest")["id"].transform("min")
        repeat = rows["has_id"] & (rows["id"] > least)
        rows = rows.assign(id=rows["id"].where(~repeat, 0), bits=rows["bits"].where(~repeat, rows["bits"] | REPEATED))
        keys = ["bucket", "digest", "has_id", "id", "part", "bits"]
        yield rows.groupby(keys, as_index=False, sort=False).agg(n=("n", "sum"))


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows change in the counters, given each text's smallest id so far.

    The state maps a text's digest to that id and to the counters of the rows that have it.
    """
    first = json.loads(state.get[0]) if state.exists else {}
    change: Counter = Counter()
    for rows in batches:
        for digest, has_id, doc, part, bits, n in zip(
            *(rows[c].tolist() for c in ("digest", "has_id", "id", "part", "bits", "n")), strict=True
        ):
            if not has_id or bits & REPEATED:
                change[part, bits] += n
                continue
            known = first.get(digest)
            if known is not None and doc > known[0]:
                change[part, bits | REPEATED] += n
                continue
            change[part, bits] += n
            if known is None or doc < known[0]:
                for old_part, old_bits, old_n in known[1] if known else []:
                    change[old_part, old_bits] -= old_n
                    change[old_part, old_bits | REPEATED] += old_n
                first[digest] = [doc, [[part, bits, n]]]
            else:
                known[1].append([part, bits, n])
    state.update((json.dumps(first),))
    rows = [(part, bits, n) for (part, bits), n in change.items() if n]
    yield pd.DataFrame(rows, columns=COUNTERS.fieldNames()).astype({"part": "object", "bits": "int32", "n": "int64"})


def _stream(spark: SparkSession, path: str, schema: T.StructType, batches: int) -> DataFrame:
    """The table's rows as a stream that deals its files to so many micro-batches."""
    root, fs = hadoop_path(spark, path)
    files = sum(s.isFile() and not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(root))
    if fs.getFileStatus(root).isFile():
        # A stream takes a folder or a pattern; this pattern matches the one file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max(1, -(-files // batches))).parquet(path)


def mask_counters(spark: SparkSession, documents: str, labels: DataFrame, batches: int = MICRO_BATCHES) -> DataFrame:
    """Documents per part and mask: (part, bits, n), from a stream over the table at ``documents``.

    ``part`` is the document's lang, an empty string where that is null.  A null
    text counts as empty.  A document without an id is never a repeat and makes
    none; rows that share text and smallest id all count as first.  Of several
    labels of one id, any that says good or toxic holds.
    """
    table = spark.read.parquet(documents)
    buckets = max(1, table.count() // TEXTS_PER_STATE)
    folder = run_folder(spark, "filter-audit")
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("toxic"),
    )
    text = F.coalesce("text", F.lit(""))
    docs = (
        _stream(spark, documents, table.schema, batches)
        .select(
            "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters(text).alias("bits"),
            # Half of a SHA-256 digest: no two texts are known to share one.
            F.left(F.sha2(text, 256), F.lit(32)).alias("digest"),
        )
        .join(marks, "doc_id", "left")
        .select(
            F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"), "digest",
            F.col("doc_id").isNotNull().alias("has_id"),
            # Rows without an id sort behind all others, so that they never make a repeat.
            F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), "part",
            (F.col("bits") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))).cast("int").alias("bits"),
            F.lit(1).cast("long").alias("n"),
        )
    )
    changes = (
        docs.mapInPandas(_combined, "bucket long, digest string, has_id boolean, id long, part string, bits int, n long")
        .groupBy("bucket")
        .applyInPandasWithState(_changes, COUNTERS, "first string", "update", GroupStateTimeout.NoTimeout)
    )
    table = BatchTable(spark, f"{folder}/changes", COUNTERS)
    query = (
        changes.writeStream.outputMode("update").trigger(availableNow=True)
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(lambda rows, batch: table.write(batch, rows.groupBy("part", "bits").agg(F.sum("n").alias("n"))))
        .start()
    )
    query.awaitTermination()
    return table.read().groupBy("part", "bits").agg(F.sum("n").alias("n")).where("n <> 0")


def audit_orders(counters: DataFrame) -> DataFrame:
    """One row per part, filter order and step: what the step's filter removes and how it overlaps with the others.

    A document that fails m filters is removed by each of them in 120 / m of the 120 orders.
    """
    steps = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order):
            steps.append(f"struct('{name}' as filter_order, {step + 1} as step, {1 << i} as own, {before} as before)")
            before |= 1 << i
    # At most 128 rows a part, each counted for all steps.
    each = counters.select("part", "bits", "n", F.inline(F.expr(f"array({', '.join(steps)})")))
    fails, gone = "bits & own <> 0", "bits & before <> 0"
    here = f"{fails} and not {gone}"
    counts = {
        "kept": f"not {gone} and not {fails}", "removed": here, "redundant": f"{fails} and {gone}",
        "unique_fails": "bits & 31 = own", "good_lost": f"{here} and bits & {GOOD} <> 0",
        "toxic_lost": f"{here} and bits & {TOXIC} <> 0",
    }
    return each.groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.expr(f"if({when}, n, 0)")).alias(name) for name, when in counts.items()],
        F.sum(F.expr(f"if({fails}, n * 120 div greatest(bit_count(bits & 31), 1), 0)")).alias("shapley"),
    )
