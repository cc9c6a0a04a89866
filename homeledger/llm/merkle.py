"""Merkle manifest of a document table: a hash tree per source and one over the sources.

A leaf is the SHA-256 of a document's fields. The leaves of a source stand in the order of doc_id;
every 16 nodes in a row become their hash, until one is left, the subroot. The subroots, in the
order of their sources, become the root in the same way. For each document the siblings on its way
up form its proof.

**Places without sorting.** A leaf's place is the number of leaves before it. Per source, each 64
ids in a row share a word with one bit per id that occurs; only words that hold an id are kept.
Directories over the words hold running counts, level by level, so that no group has over 2**15
entries. A leaf's place is its word's count plus the bits below its own.

**Levels from slots.** Nodes are dealt by (tree, place / 256) into arrays of 256 slots, which give two
levels at once. The number of shuffles therefore grows with the logarithm to base 256, and no task
gets more than one block at a time, however large a source is.

Edge cases: null ids come first in their source, null sources first of all; rows that share source
and id are ordered by leaf; whole repeated rows have a leaf each, next to each other; an empty table gives
an empty result. Only the five hashed columns are read, so others may have any name.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.session import cut_lineage

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
RUN = 16
BLOCK = RUN * RUN
_WORD_BITS = 6
_DIRECTORY_BITS = 15
# Below every word of a real id: the word that all rows without an id share.
_NO_ID = -(1 << 63 - _WORD_BITS) - 1
_STEPS = "array<struct<before:string,after:string>>"


def _shifted(value: int, bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), bit)


def _hash(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ""), 256)


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text, or '-' if null."""
    texts = [c.cast("string") for c in fields.values()]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def document_leaves(docs: DataFrame, tampered: Column) -> DataFrame:
    """(tree, doc_id, leaf, shown): ``shown`` is the leaf of the text with A-Z lower-cased where ``tampered`` holds.

    ``tree`` names the source so that names sort as the trees do: '' for null, else 's' and the source.
    """
    fields = {name: F.col(name) for name in FIELDS}
    changed = fields | {"text": F.translate(F.col("text"), ascii_uppercase, ascii_lowercase)}
    leaf = leaf_digest(fields)
    return docs.select(
        F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf.alias("leaf"),
        F.when(tampered, leaf_digest(changed)).alias("shown"),
    )


def _running_counts(words: DataFrame) -> DataFrame:
    """``words`` (tree, word, n, ...) with ``before``: the sum of ``n`` over the tree's smaller words.

    Sums are taken inside directory pages of at most 2**15 words, then over pages of pages.
    """
    levels = -(-(64 - _WORD_BITS + 1) // _DIRECTORY_BITS)
    page = lambda level: F.shiftright("word", _DIRECTORY_BITS * level)
    counts, offsets = words.select("tree", "word", "n"), []
    for level in range(levels):
        counts = counts.withColumn("page", page(1) if level < levels - 1 else F.lit(0).cast("long"))
        earlier = Window.partitionBy("tree", "page").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        counts = cut_lineage(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
        offsets.append(counts.select("tree", F.col("word").alias(f"at{level}"), F.col("before").alias(f"before{level}")))
        counts = counts.groupBy("tree", F.col("page").alias("word")).agg(F.sum("n").alias("n"))
    for level in range(levels):
        words = words.withColumn(f"at{level}", page(level))
    words = reduce(lambda rows, o: rows.join(o, ["tree", o.columns[1]]), offsets, words)
    total = sum((F.col(f"before{level}") for level in range(levels)), F.lit(0))
    return words.withColumn("before", total).drop(*[f"{name}{level}" for level in range(levels) for name in ("at", "before")])


def leaf_places(leaves: DataFrame) -> DataFrame:
    """(tree, doc_id, leaf, shown, n, place): equal rows as one with their number ``n`` and first place."""
    leaves = cut_lineage(leaves.groupBy("tree", "doc_id", "leaf", "shown").agg(F.count(F.lit(1)).alias("n")))
    word = F.coalesce(F.shiftright("doc_id", _WORD_BITS), F.lit(_NO_ID))
    bit = F.coalesce(F.col("doc_id").bitwiseAND(F.lit((1 << _WORD_BITS) - 1)), F.lit(0)).cast("int")
    ids = leaves.groupBy("tree", "doc_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("leaves"))
    repeated = F.when(F.col("rows") > 1, F.struct(bit.alias("bit"), (F.col("rows") - 1).alias("more"), F.col("leaves")))
    words = ids.groupBy("tree", word.alias("word")).agg(
        F.bit_or(_shifted(1, bit)).alias("bits"), F.sum("rows").alias("n"), F.collect_list(repeated).alias("repeated")
    )
    indexed = _running_counts(cut_lineage(words)).drop("n")
    found = leaves.withColumns({"word": word, "bit": bit}).join(indexed, ["tree", "word"])
    smaller = F.bitwise_not(_shifted(-1, F.col("bit")))
    rank = F.bit_count(F.col("bits").bitwiseAND(smaller)) + F.aggregate(
        "repeated", F.lit(0).cast("long"), lambda total, r: total + F.when(r["bit"] < F.col("bit"), r["more"]).otherwise(0)
    )
    several = F.exists("repeated", lambda r: (r["bit"] == F.col("bit")) & (r["leaves"] > 1))
    placed = cut_lineage(found.select("tree", "doc_id", "leaf", "shown", "n", (F.col("before") + rank).alias("place"), several.alias("several")))
    disputed = placed.where("several").drop("several")
    single = placed.where("NOT several").drop("several")
    return single if disputed.isEmpty() else single.unionByName(_order_by_leaf(disputed))


def _order_by_leaf(rows: DataFrame) -> DataFrame:
    """Different rows under one source and id, moved on from their common place in the order of their leaves.

    The leaves' first digits split even a single id with very many rows into 4,096 groups.
    """
    same_id = ["tree", "doc_id", "place"]
    rows = rows.withColumns({"id_key": F.coalesce("doc_id", F.lit(0)), "head": F.substring("leaf", 1, 3)})
    heads = rows.groupBy("tree", "place", "head").agg(F.sum("n").alias("rows"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.withColumn("head_before", F.coalesce(F.sum("rows").over(earlier("tree", "place").orderBy("head")), F.lit(0)))
    within = F.coalesce(F.sum("n").over(earlier(*same_id, "head").orderBy("leaf", "shown")), F.lit(0))
    moved = rows.withColumn("within", within).join(heads.drop("rows"), ["tree", "place", "head"])
    return moved.select("tree", "doc_id", "leaf", "shown", "n", (F.col("place") + F.col("head_before") + F.col("within")).alias("place"))


def _runs(nodes: Column) -> Column:
    """The hash of each 16 nodes in a row."""
    starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(starts, lambda i: _hash(F.slice(nodes, i * RUN + 1, F.lit(RUN))))


def _step(nodes: Column, at: Column) -> Column:
    """What stands before and after node ``at`` (from 0) in its run."""
    first = F.floor(at / RUN).cast("int") * RUN
    return F.struct(
        F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
        F.array_join(F.slice(nodes, at + 2, first + RUN - 1 - at), "").alias("after"),
    )


def _block_steps(at: Column) -> Column:
    """The steps of node ``at`` inside its block, by the number of levels that its tree has there."""
    lower, upper = _step(F.col("nodes"), at), _step(F.col("runs"), F.floor(at / RUN).cast("int"))
    return F.when(F.col("total") > RUN, F.array(lower, upper)).when(F.col("total") > 1, F.array(lower)).otherwise(F.array().cast(_STEPS))


def _blocks(nodes: DataFrame, totals: DataFrame, members: Column) -> DataFrame:
    """Nodes (tree, block, slot, n, digest) in arrays by block, with the hashes above them.

    ``members`` is kept per node, in the same order.
    """
    item = F.struct("slot", "digest", "n", members.alias("member"))
    blocks = nodes.groupBy("tree", "block").agg(F.sort_array(F.collect_list(item)).alias("items")).join(totals, "tree")
    digests = F.flatten(F.transform("items", lambda i: F.array_repeat(i["digest"], i["n"])))
    blocks = blocks.withColumn("nodes", digests).withColumn("runs", _runs(F.col("nodes")))
    top = F.when(F.col("total") > RUN, _hash(F.col("runs"))).otherwise(F.when(F.col("total") > 1, F.col("runs")[0]).otherwise(F.col("nodes")[0]))
    return blocks.withColumn("digest", top)


def _grow(nodes: DataFrame, members: Column) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every two levels of all trees, lowest first, and each tree's root (tree, digest).

    ``nodes`` has tree, place, n (equal nodes from that place on) and digest.
    """
    levels = []
    while True:
        totals = nodes.groupBy("tree").agg(F.sum("n").alias("total"))
        last = F.col("place") + F.col("n") - 1
        block = F.explode(F.sequence(F.floor(F.col("place") / BLOCK), F.floor(last / BLOCK))).alias("block")
        start = F.greatest("place", F.col("block") * BLOCK)
        dealt = nodes.select("*", block).withColumns(
            {"slot": (start - F.col("block") * BLOCK).cast("int"), "n": (F.least(last, F.col("block") * BLOCK + BLOCK - 1) - start + 1).cast("int")}
        )
        levels.append(cut_lineage(_blocks(dealt, totals, members)))
        nodes = levels[-1].select("tree", F.col("block").alias("place"), F.lit(1).cast("long").alias("n"), "digest")
        members = F.lit(None).cast("string")
        if levels[-1].where("block > 0").isEmpty():
            return levels, nodes.select("tree", "digest")


def _upper_steps(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, block, steps): the steps from the top of each lowest block to the end of ``above`` (tree, steps)."""
    steps = above.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(levels[1:]):
        known = level.join(steps, ["tree", "block"])
        own = F.transform("nodes", lambda _, at: F.concat(_block_steps(at), F.col("steps")))
        steps = cut_lineage(
            known.select("tree", F.col("block").alias("upper"), F.posexplode(own).alias("at", "steps")).select(
                "tree", (F.col("upper") * BLOCK + F.col("at")).alias("block"), "steps"
            )
        )
    return steps


def _numbered(names: DataFrame) -> DataFrame:
    """Distinct ``tree`` names with their ``place`` in sorted order, numbered range by range."""
    row = F.monotonically_increasing_id()
    ranged = cut_lineage(names.repartitionByRange("tree").sortWithinPartitions("tree").withColumn("row", row))
    ranged = ranged.select("*", F.shiftright("row", 33).alias("part"), F.col("row").bitwiseAND(F.lit((1 << 33) - 1)).alias("inside"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    parts = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    return ranged.join(F.broadcast(parts), "part").select(*names.columns, (F.col("inside") + F.col("offset")).alias("place"))


def merkle_manifest(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``proof_sha256`` is the hash of all siblings on the way to the root. ``folded_root`` is the root that
    the document's leaf and these siblings give; ``verified`` is whether it is the root. Where
    ``tampered`` holds, that leaf is taken from the text with A-Z lower-cased, as a check that changes show.
    """
    leaves = leaf_places(document_leaves(docs, F.lit(False) if tampered is None else tampered))
    levels, subroots = _grow(leaves.withColumnRenamed("leaf", "digest"), F.struct("doc_id", "shown"))

    tops = _numbered(subroots).select(
        F.lit("").alias("tree"), "place", F.lit(1).cast("long").alias("n"), "digest", F.col("tree").alias("source_tree")
    )
    top_levels, root = _grow(tops, F.col("source_tree"))
    no_steps = root.select("tree", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("root"))
    above = _upper_steps(top_levels, no_steps.drop("root"))
    own = F.transform("items", lambda i, at: F.struct(i["member"].alias("tree"), F.concat(_block_steps(at), F.col("steps")).alias("steps"), i["digest"].alias("subroot")))
    sources = (
        top_levels[0].join(above, ["tree", "block"]).join(no_steps.drop("steps"), "tree").select("root", F.explode(own).alias("s")).select("s.*", "root")
    )
    sources = cut_lineage(sources)

    steps = _upper_steps(levels, sources.select("tree", "steps"))
    known = levels[0].join(steps, ["tree", "block"]).join(sources.drop("steps"), "tree")

    def document(item: Column, copy: Column) -> Column:
        way = F.concat(_block_steps(item["slot"] + copy), F.col("steps"))
        shown = F.coalesce(item["member"]["shown"], item["digest"])
        return F.struct(
            item["member"]["doc_id"].alias("doc_id"),
            item["digest"].alias("leaf"),
            _hash(F.transform(way, lambda s: F.concat(s["before"], s["after"]))).alias("proof_sha256"),
            F.aggregate(way, shown, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256)).alias("folded_root"),
        )

    rows = F.flatten(F.transform("items", lambda i: F.transform(F.sequence(F.lit(0), i["n"] - 1), lambda copy: document(i, copy))))
    return known.select("subroot", "root", F.explode(rows).alias("d")).select(
        "d.doc_id", "d.leaf", "subroot", "root", "d.proof_sha256", "d.folded_root", (F.col("d.folded_root") == F.col("root")).alias("verified")
    )
