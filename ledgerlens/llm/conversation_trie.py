"""The prefix trie of conversations: which openings they share, and how much text that saves.

A node is a distinct sequence of first turns. Each turn gets a digest of its place
and content, and the digests of a conversation are summed in order, so that equal
sums mean equal prefixes and a conversation of any length can be cut over many
tasks (``ledgerlens.operators.ordered``).

Totals over subtrees come from a centroid decomposition of the parent edges. A
node's weight is the number of turns that its conversations have from there on,
which is the sum of positive weights over its subtree and known without a rollup.
Every round halves a bound on the weight of components: in each component above
it, the nodes of at least that weight form a path from its top down to its
centroid. The subtree of the centroid is cut off, its total is added to the path
above, and the children of the centroid become components of their own. So there
are as many rounds as the weight of the largest trie has binary digits, however
deep the tries are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import tables
from ledgerlens.operators.ordered import BUCKET, Prefix, range_bucket, running

#: Numbers of 32 bits that a digest is summed in; up to two thousand million turns cannot overflow a sum.
PARTS = 4
#: Conversation ids that are joined to one text at a time before they are hashed.
IDS = 4096


def _key(sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *sums).cast("binary")))


#: Key of the empty sequence.
ROOT = hashlib.md5(",".join("0" * PARTS).encode()).digest()


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, the key of the sequence that it ends and that of the one before.

    Columns: conv_id, depth (from 1), node, parent, n_chars. Turns with equal
    ``turn`` are put in an order that depends on their content alone.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("content"),
    )
    placed = running(
        rows, ["conv_id"], ["turn", "content"], range_bucket(F.col("turn"), 4096),
        [Prefix("depth", "count", F.lit(1))], keep_bucket=True,
    )
    digest = F.sha2(F.concat_ws(":", "depth", "content"), 256)
    parts = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"part{i}") for i in range(PARTS)]
    summed = running(
        placed.select("conv_id", "depth", "n_chars", BUCKET, *parts), ["conv_id"], ["depth"], None,
        [Prefix(f"sum{i}", "sum", F.col(f"part{i}")) for i in range(PARTS)],
    )
    return summed.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        _key([F.col(f"sum{i}") for i in range(PARTS)]).alias("node"),
        _key([F.col(f"sum{i}") - F.col(f"part{i}") for i in range(PARTS)]).alias("parent"), "n_chars",
    )


def ends(last: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the ids of conversations that end there, ascending and joined by commas.

    Ids are joined in ranges first, so even a node where most conversations end
    is hashed from few rows, one after the other.
    """
    texts = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = last.groupBy("node", range_bucket(F.col("conv_id"), IDS).alias("piece")).agg(texts.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for of, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if of == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = of, hashlib.sha256(ids.encode())
            yield _ends_batch(done)
        if state:
            yield _ends_batch([(node, state.hexdigest())])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        digest, "node binary, ends_sha256 string"
    )


def _ends_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"]
    )


def subtree_totals(forest: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """Per ``node`` the sums of ``values`` over its subtree.

    ``forest`` has node, conv_id, depth, top (the node of depth 1 above it),
    weight and the values; ``paths`` has the nodes of each conv_id by depth, with
    their parents. A node must weigh more than all its children together.
    """
    left = forest.select(
        "node", "conv_id", "depth", F.col("top").alias("component"), "weight", *values,
        *(F.lit(0).cast("long").alias(f"cut_{v}") for v in values),
    )
    steps = paths.select("conv_id", F.col("depth").alias("step"), F.col("node").alias("child"), "parent")
    totals = left.select("node", *values).limit(0)
    while heaviest := left.agg(F.max("weight")).first()[0]:
        above = F.col("weight") >= F.lit(1 << (heaviest.bit_length() - 1))
        cuts = left.where(above).groupBy("component").agg(F.min(F.struct("weight", "node", "depth")).alias("centroid"))
        step = F.when(F.col("depth") > F.col("centroid.depth"), F.col("centroid.depth") + 1)
        under = F.col("parent") == F.col("centroid.node")
        marked = tables.stored(
            left.join(cuts, "component", "left").withColumn("step", step).join(steps, ["conv_id", "step"], "left")
            .withColumn("child", F.when(under, F.col("child"))).drop("step", "parent"),
            "components",
        )
        is_centroid = F.coalesce(F.col("node") == F.col("centroid.node"), F.lit(False))
        sums = marked.where(is_centroid | F.col("child").isNotNull()).groupBy("component").agg(
            *(F.sum(v).alias(f"total_{v}") for v in values)
        )
        gets_total = is_centroid | (above & F.col("child").isNull())
        after = tables.stored(
            marked.join(sums, "component", "left").select(
                "node", "conv_id", "depth", F.coalesce("child", "component").alias("component"),
                F.when(gets_total, F.col("weight") - F.col("centroid.weight")).otherwise(F.col("weight")).alias("weight"),
                *values,
                *((F.col(f"cut_{v}") + F.when(gets_total, F.col(f"total_{v}")).otherwise(0)).alias(f"cut_{v}") for v in values),
                is_centroid.alias("is_done"),
            ),
            "components",
        )
        totals = totals.union(after.where("is_done").select("node", *(F.col(f"cut_{v}").alias(v) for v in values)))
        left = after.where("NOT is_done").drop("is_done")
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``conversations`` names every ``conv_id``, should some have no turns. A null
    role or text counts as empty, a null ``turn`` comes first, a repeated row is a
    turn of its own, and rows without a conv_id are left out. Without
    conversations nothing is returned.

    ``conv_id`` is the smallest conversation that starts with the sequence, so it
    identifies the node together with ``depth``. ``parent_conv_id`` is that of the
    sequence without its last turn. ``n_convs`` conversations start with the
    sequence, ``n_children`` sequences are one turn longer, and ``n_leaves`` is the
    number of longest ones from here on. ``saved_tokens`` is what storing shared
    turns once saves from here on, in code points. ``ends_sha256`` is a digest of
    the ids of conversations that end here.
    """
    turns = turns.where("conv_id IS NOT NULL")
    rows = tables.stored(prefixes(turns), "prefixes")
    per_conversation = rows.groupBy("conv_id").agg(
        F.max(F.struct("depth", "node")).alias("last"), F.min(F.struct("depth", "node")).alias("first")
    )
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id"))
    known = tables.stored(
        ids.where("conv_id IS NOT NULL").distinct().join(per_conversation, "conv_id", "left")
        .select("conv_id", F.col("last.depth").alias("turns"), F.coalesce("last.node", F.lit(ROOT)).alias("node"), F.col("first.node").alias("top")),
        "conversations",
    )
    nodes = tables.stored(
        rows.join(known.select("conv_id", "turns", "top"), "conv_id").groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
            F.min("top").alias("top"), F.min("n_chars").alias("n_chars"), F.count(F.lit(1)).alias("n_convs"),
            F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"),
        ),
        "nodes",
    )
    saved = (F.col("n_convs") - 1) * F.col("n_chars")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum(F.when(F.col("n_convs") == 1, 1).otherwise(0)).alias("alone")
    )
    nodes = tables.stored(
        nodes.join(children, "node", "left").fillna(0, ["n_children", "alone"]), "nodes"
    )
    # A sequence of one conversation is followed by one leaf and saves nothing.
    shared = nodes.where("n_convs > 1").select(
        "node", "conv_id", "depth", "top", "weight",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("alone")).cast("long").alias("n_leaves"),
        saved.alias("saved_tokens"),
    )
    owners = shared.groupBy("conv_id").agg(F.max("depth").alias("deepest"))
    paths = tables.stored(rows.join(owners, "conv_id").where("depth <= deepest").drop("deepest", "n_chars"), "paths")
    totals = subtree_totals(shared, paths, ["n_leaves", "saved_tokens"])

    columns = ["node", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = nodes.drop("top", "weight", "n_chars", "alone").join(totals, "node", "left").withColumns(
        {"n_leaves": F.coalesce("n_leaves", F.lit(1)), "saved_tokens": F.coalesce("saved_tokens", F.lit(0))}
    )
    every = nodes.agg(
        F.sum(F.when(F.col("depth") == 1, 1)), F.sum(F.when(F.col("n_children") == 0, 1)), F.sum(saved)
    ).first()
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), "conv_id", F.lit(0).alias("depth"), "n_convs", F.lit(every[0] or 0).alias("n_children"),
        F.lit(every[1] or 1).alias("n_leaves"), F.lit(every[2] or 0).alias("saved_tokens"), F.lit(None).cast("binary").alias("parent"),
    )
    found = tables.stored(found.select(*columns, "parent").union(root.select(*columns, "parent")), "nodes")
    parents = found.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings")
    )
    return (
        tables.join_counted(found, parents, "parent", "siblings", F.col("node"))
        .join(ends(known), "node", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            *(F.col(c).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
