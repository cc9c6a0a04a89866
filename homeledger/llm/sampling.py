"""Bounded, reproducible training samples of labelled documents, and models fitted on them in a task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.session import ship_python_code

FOLDS = 5
BYTES_PER_GROUP = 16 << 20
LONGEST_SAMPLE_TEXT = 1 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def training_sample(
    docs: DataFrame,
    groups: list[str],
    per_group: int,
    bytes_per_group: int = BYTES_PER_GROUP,
    longest: int = LONGEST_SAMPLE_TEXT,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Up to ``per_group`` rows and ``bytes_per_group`` bytes of text of each combination of ``groups``.

    Rows are chosen by a hash of their id; texts of more than ``longest`` bytes are never chosen.
    Choosing reads narrow columns only, and the few chosen ids are then broadcast to fetch their
    texts. ``docs`` holds no rows of the test fold. Groups that it lacks come from ``labels`` by
    doc_id, joined without the texts. The result has doc_id, text and the groups.
    """
    own = [g for g in groups if g in docs.columns]
    sizes = docs.select("doc_id", *own, F.octet_length("text").alias("size")).where(F.col("size") <= longest)
    if labels is not None:
        sizes = sizes.join(labels, "doc_id")
    order = Window.partitionBy(*groups).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        sizes.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_group)
        .withColumn("total", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("total") <= bytes_per_group)
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("rows"), *[F.max(g).alias(g) for g in groups if g not in own])
        .drop("rows")
    )
    return docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", *groups)


def fit_in_tasks(sample: DataFrame, fit: Callable[[pa.Table, int], Any], tasks: int = 1) -> list[Any]:
    """``fit(sample, number)`` for each number below ``tasks``, each in a task of its own.

    Every task gets the whole bounded ``sample``, ordered by doc_id. Only what ``fit`` returns comes
    back, in the order of the numbers, so the texts and the memory of training stay off Spark's
    driver. The list is empty for an empty sample; otherwise it holds numpy arrays and plain values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            number = rows[0].column("task")[0].as_py()
            fitted = fit(pa.Table.from_batches(rows), number)
            yield pa.RecordBatch.from_pydict({"task": pa.array([number], pa.int32()), "fitted": [pickle.dumps(fitted)]})

    ship_python_code()
    copies = sample.withColumn("task", F.explode(F.array(*[F.lit(n) for n in range(tasks)])))
    dealt = copies.repartitionById(tasks, F.col("task")).sortWithinPartitions("doc_id")
    fitted = dealt.mapInArrow(run, "task int, fitted binary").collect()
    return [pickle.loads(row["fitted"]) for row in sorted(fitted, key=lambda row: row["task"])]
