"""How five quality filters interact: what each removes in every order they can be applied in.

A document is described by the set of filters it fails (a mask of five bits). In a given order it is
removed at the first filter of its mask. All orders that begin with the same filters are
neighbours in lexicographic order: they form one interval of ranks, which the Lehmer code of the
beginning gives. So the orders in which a mask is removed at some step are a few intervals. Each
document count is added where such an interval begins and taken away where it ends, and running
sums over the ranks give the removals of every order and step without applying any order to the documents.

Documents are counted by part and mask first, so everything after the scan works on a few rows per
part. Copies are found by digest, in counts combined before each shuffle.

Edge cases: a null text is empty; a null part is the part ''; documents without an id have no labels
and count as copies of documents with one; rows that repeat the smallest id of a text are no copies;
of repeated labels the larger counts; an empty table gives an empty result. Only the named columns are
read, so others may have any name.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = "[#$%&*|]"
_SPACE = " \t\n\x0b\f\r"
_COPY = 1 << FILTERS.index("E")


def text_failures(text: Column) -> Column:
    """The mask of filters A to D that ``text`` fails: A is bit 0.

    A: fewer than 100 words. B: under 80 % of the words are distinct. C: over 10 % of the characters
    are A-Z. D: holds one of # $ % & * |. Words are separated by ASCII white space.
    """
    body = F.btrim(text, F.lit(_SPACE))
    words = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, r"[ \t-\r]+"))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = [
        F.size(words) < MIN_WORDS,
        F.lit(100).cast("long") * F.size(F.array_distinct(words)) < F.lit(MIN_DISTINCT_PERCENT).cast("long") * F.size(words),
        F.lit(100).cast("long") * capitals > F.lit(MAX_CAPITAL_PERCENT).cast("long") * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def removal_intervals(mask: int) -> list[tuple[int, int, int]]:
    """(step, first rank, rank after the last) of the orders in which a document failing ``mask`` goes at ``step``."""
    found = []

    def extend(first_rank: int, left: str) -> None:
        step = len(FILTERS) - len(left) + 1
        width = factorial(len(left) - 1)
        for digit, name in enumerate(left):
            start = first_rank + digit * width
            if mask >> FILTERS.index(name) & 1:
                found.append((step, start, start + width))
            else:
                extend(start, left.replace(name, ""))

    if mask:
        extend(0, FILTERS)
    return found


def count_failures(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """(part, mask, good, toxic, n): documents by part, failed filters and labels.

    ``docs`` has doc_id, text and the column ``part_col``; ``labels`` has doc_id, quality and toxic.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text")
        )
        .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), text_failures(F.col("text")).alias("mask"))
        .groupBy("doc_id", "part", "digest", "mask")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    # Rows without an id match no label; a second key spreads them over all tasks.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("digest")).otherwise(0)
    labelled = rows.withColumn("spread", spread).join(marks.withColumn("spread", F.lit(0).cast("long")), ["doc_id", "spread"], "left")
    # Per text, part and labels: the number of rows, the smallest id and the rows that have it.
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))
    texts = (
        labelled.groupBy("digest", "mask", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.sum("n").alias("n"), F.min(F.struct(first.alias("row"), "n")).alias("first"))
        .withColumn("smallest", F.min("first.row").over(Window.partitionBy("digest")))
    )
    originals = F.when(F.col("first.row") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = F.explode(
        F.array(
            F.struct(F.col("mask").alias("mask"), originals.alias("n")),
            F.struct(F.col("mask").bitwiseOR(F.lit(_COPY)).alias("mask"), (F.col("n") - originals).alias("n")),
        )
    )
    return (
        texts.select("part", "good", "toxic", split.alias("s"))
        .where("s.n > 0")
        .groupBy("part", F.col("s.mask").alias("mask"), "good", "toxic")
        .agg(F.sum("s.n").alias("n"))
    )


def audit_filter_orders(failures: DataFrame) -> DataFrame:
    """One row per part, filter order and step, from the counts of :func:`count_failures`.

    kept, removed: documents after and at the step. redundant: those that fail its filter but went
    earlier. unique_fails: those that fail only its filter. good_lost, toxic_lost: removed ones with that
    label. shapley: what the filter removes, summed over all orders.
    """
    spark = failures.sparkSession
    counted = failures.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")
    )
    measures = ["n", "good", "toxic"]
    intervals = spark.createDataFrame(
        [(m, s, r, sign) for m in range(1 << len(FILTERS)) for s, a, b in removal_intervals(m) for r, sign in ((a, 1), (b, -1))],
        "mask int, step int, rank int, sign int",
    )
    changes = (
        counted.join(F.broadcast(intervals), "mask")
        .groupBy("part", "step", "rank")
        .agg(*[F.sum(F.col(m) * F.col("sign")).alias(m) for m in measures])
    )
    steps = spark.createDataFrame(
        [(r * len(order) + s, r, order, s + 1, FILTERS.index(f)) for r, order in enumerate(ORDERS) for s, f in enumerate(order)],
        "line int, rank int, filter_order string, step int, bit int",
    )
    lines = F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) * len(FILTERS) - 1))).alias("line")
    fails = [F.sum(F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.col("n")).otherwise(0)) for i in range(len(FILTERS))]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(len(FILTERS))]
    parts = counted.groupBy("part").agg(F.sum("n").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))
    running = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    removed = (
        parts.select("*", lines)
        .join(F.broadcast(steps), "line")
        .join(changes, ["part", "step", "rank"], "left")
        .withColumns({f"{m}_removed": F.sum(F.coalesce(F.col(m), F.lit(0))).over(running) for m in measures})
    )
    so_far = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    gone = F.col("n_removed")
    return removed.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum(gone).over(so_far)).alias("kept"),
        gone.alias("removed"),
        (F.col("fails")[F.col("bit")] - gone).alias("redundant"),
        F.col("alone")[F.col("bit")].alias("unique_fails"),
        F.col("good_removed").alias("good_lost"),
        F.col("toxic_removed").alias("toxic_lost"),
        F.sum(gone).over(Window.partitionBy("part", "bit")).alias("shapley"),
    )
