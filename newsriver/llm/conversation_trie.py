"""Conversations as a prefix trie, to see what a model or a cache would save by reading shared beginnings once.

Each node stands for a sequence of turns with which at least one conversation
begins.  Its identity is a running hash of these turns, so no node is found by
comparing texts, and a long conversation is hashed in blocks.

What lies at or below each node is added up by centroid decomposition.  The
centroid of a component is the deepest node with at least half of its weight
below it.  The totals below the centroid are added to every node from there up
to the component's top.  Then the centroid goes, and each branch below it and
the rest above it are components of their own.  Weights halve each time, so a
few rounds suffice even if one conversation has a third of all turns or one
turn begins a third of all conversations.  Components of up to ``PART`` nodes
are finished in the same way inside tasks.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsriver.llm.rows import stored
from newsriver.session import ship_package

#: Values of ``turn`` that are put in order together; a longer conversation is spread over several tasks.
BLOCK = 100_000
#: Most nodes of a component that one task finishes.
PART = 20_000

NODE = "struct<a:bigint,b:bigint>"


def root() -> Column:
    """The node without any turn."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``n`` (turns of the conversation), ``role``, ``text``, and the ``block`` that a turn is in.

    Turns go by ``turn``, null first, then by role and text.  A null role or
    text is empty.  Rows without a conversation are left out; repeated rows are
    turns of their own.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]).filter("conv_id is not null")
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))))
    of_conversation = Window.partitionBy("conv_id")
    sizes = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.select("conv_id", "block", F.sum("size").over(of_conversation).alias("n"),
                         (F.sum("size").over(of_conversation.orderBy("block")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return rows.join(sizes, ["conv_id", "block"]).select("conv_id", (F.col("before") + place).alias("depth"), "n", "role", "text", "block")


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The ``node`` that each conversation reaches at each ``depth``, from the root at 0 to its last turn at ``n``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, in the order of
    :func:`in_order`.  ``conversations`` may name more ``conv_id``, which have no
    turns.  ``parent`` is the node before, null for the root, and ``size`` is
    the number of characters in the last text.
    """
    # Two hashes make one of 128 bits.
    marks = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(side) for seed, side in enumerate("ab")]
    rows = stored(in_order(turns).select("conv_id", "depth", "n", "block", F.length("text").cast("long").alias("size"), *marks), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
               .select("conv_id", "block", *[F.coalesce(F.bit_xor(s).over(earlier), F.lit(0)).alias(f"before_{s}") for s in "ab"]))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    here = lambda s: F.bit_xor(s).over(so_far).bitwiseXOR(F.col(f"before_{s}")).alias(f"node_{s}")
    reached = (rows.join(carried, ["conv_id", "block"]).select("conv_id", "depth", "n", "size", "a", "b", here("a"), here("b"))
               .select("conv_id", "depth", "n", "size", F.struct(F.col("node_a").alias("a"), F.col("node_b").alias("b")).alias("node"),
                       F.struct(*[F.col(f"node_{s}").bitwiseXOR(F.col(s)).alias(s) for s in "ab"]).alias("parent")))
    lengths = rows.filter("depth = 1").select("conv_id", "n")
    if conversations is not None:
        none = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n")).filter("conv_id is not null")
        lengths = lengths.unionByName(none).groupBy("conv_id").agg(F.max("n").alias("n"))
    roots = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), "n", F.lit(0).cast("long").alias("size"), root().alias("node"),
                           F.lit(None).cast(NODE).alias("parent"))
    return stored(reached.unionByName(roots), "conversation_paths")


def trie(reached: DataFrame, part: int = PART) -> DataFrame:
    """One row for each node of the :func:`paths` in ``reached``.

    ``conv_id`` is the smallest conversation that begins with the node's turns
    and ``n_convs`` the number of those that do; ``parent_conv_id`` is the
    parent's ``conv_id``.  ``n_children`` counts the next turns.  ``n_leaves``
    and ``saved`` are totals at and below the node: the nodes without children,
    and the characters that need not be read again if shared turns are read once.
    An empty table has no nodes.
    """
    nodes = reached.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("n") - F.col("depth") + 1).alias("weight"))
    nodes = stored(nodes, "conversation_nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")}
    nodes = stored(nodes.select("*", *[v.alias(f"own_{k}") for k, v in own.items()]), "conversation_nodes")
    totals = subtree_totals(nodes, reached, {f"own_{k}": k for k in own}, part)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A parent may have very many children.  Both sides are read from files, so that Spark can split such a join.
    return (nodes.join(parents, "parent", "left").join(totals, "node")
            .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *own))


def subtree_totals(nodes: DataFrame, reached: DataFrame, values: dict[str, str], part: int = PART) -> DataFrame:
    """``node`` and the sum of each column of ``values`` over the node and all below it, under its new name.

    ``nodes`` has ``node``, ``parent``, ``depth``, a ``conv_id`` whose path in
    ``reached`` leads there, and the ``weight`` at and below it.
    """
    steps = reached.select(F.col("conv_id").alias("of"), F.col("depth").alias("at"), F.col("node").alias("branch"), F.col("parent").alias("above"))
    n_nodes = nodes.count()
    open_parts = nodes.select("node", "parent", "depth", "conv_id", "weight", *values, root().alias("top"))
    finished, added = [], []
    while True:
        # At most one row for every ``part`` nodes, here and for the centroids.
        large = F.broadcast(open_parts.groupBy("top").agg(F.count(F.lit(1)).alias("size"), F.max("weight").alias("whole"), F.min("depth").alias("top_depth"))
                            .filter(F.col("size") > part))
        heavy = open_parts.join(large, "top").filter(2 * F.col("weight") >= F.col("whole"))
        centroid = F.min_by(F.struct("node", "depth", "conv_id", "weight", "top_depth"), "weight").alias("centroid")
        centroids = stored(heavy.groupBy("top").agg(centroid), "centroids")
        if centroids.isEmpty():
            finished.append(open_parts)
            break
        finished.append(open_parts.join(F.broadcast(centroids), "top", "left_anti"))
        inside = open_parts.join(F.broadcast(centroids), "top")
        below = (F.col("depth") > F.col("centroid.depth")) & F.col("above").eqNullSafe(F.col("centroid.node"))
        sides = inside.join(steps, (F.col("conv_id") == F.col("of")) & (F.col("at") == F.col("centroid.depth") + 1), "left")
        sides = stored(sides.select(*inside.columns, F.when(below, F.col("branch")).alias("branch")), "split_components")
        is_centroid = F.col("node") == F.col("centroid.node")
        totals = sides.filter(F.col("branch").isNotNull() | is_centroid).groupBy("centroid").agg(*[F.sum(v).alias(v) for v in values])
        upwards = (steps.join(F.broadcast(totals), (F.col("of") == F.col("centroid.conv_id")) & F.col("at").between(F.col("centroid.top_depth"), F.col("centroid.depth")))
                   .select(F.col("branch").alias("node"), F.col("centroid.weight").alias("gone"), *values))
        upwards = stored(upwards, "centroid_paths")
        added.append(upwards.select("node", *values))
        rest = sides.filter(~is_centroid)
        down = rest.filter("branch is not null").withColumn("top", F.col("branch"))
        up = (rest.filter("branch is null").join(upwards.select("node", "gone"), "node", "left")
              .withColumn("weight", F.col("weight") - F.coalesce("gone", F.lit(0))))
        open_parts = stored(down.select(*open_parts.columns).unionByName(up.select(*open_parts.columns)), "components")
    n_tasks = max(1, -(-n_nodes // part))
    small = reduce(DataFrame.unionByName, finished).withColumn("task", F.pmod(F.xxhash64("top"), n_tasks))
    ship_package(nodes.sparkSession)
    names = list(values)
    sums = (small.select("task", "node", "parent", "depth", *names).groupBy("task")
            .applyInArrow(lambda table: component_totals(table, names), f"node {NODE}, " + ", ".join(f"{v} long" for v in names)))
    return reduce(DataFrame.unionByName, [sums, *added]).groupBy("node").agg(*[F.sum(v).alias(name) for v, name in values.items()])


def component_totals(table: pa.Table, values: list[str]) -> pa.Table:
    """The rows' nodes with their totals; a node whose parent isn't in the table is a top."""
    table = table.sort_by("depth")
    keys = [(n["a"], n["b"]) for n in table["node"].to_pylist()]
    places = {k: i for i, k in enumerate(keys)}
    parents = [places.get((p["a"], p["b"]), -1) if p else -1 for p in table["parent"].to_pylist()]
    sums = centroid_sums(parents, list(zip(*[table[v].to_pylist() for v in values], strict=True)))
    columns = zip(*sums, strict=True) if sums else [[] for _ in values]
    return pa.table({"node": table["node"]} | {v: pa.array(c, pa.int64()) for v, c in zip(values, columns, strict=True)})


def centroid_sums(parents: list[int], values: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """For each node the sums of ``values`` over it and all below it; ``parents`` are -1 for tops."""
    children: list[list[int]] = [[] for _ in parents]
    waiting = []
    for i, p in enumerate(parents):
        (children[p] if p >= 0 else waiting).append(i)
    plus = lambda a, b: tuple(x + y for x, y in zip(a, b, strict=True))
    gone, size = [False] * len(parents), [0] * len(parents)
    sums = [tuple(0 for _ in v) for v in values]
    while waiting:
        top = waiting.pop()
        component = [top]
        for i in component:
            component += [c for c in children[i] if not gone[c]]
        for i in reversed(component):
            size[i] = 1 + sum(size[c] for c in children[i] if not gone[c])
        centroid = top
        while (heavy := next((c for c in children[centroid] if not gone[c] and 2 * size[c] >= size[top]), None)) is not None:
            centroid = heavy
        under = [centroid]
        total = values[centroid]
        for i in under:
            for c in children[i]:
                if not gone[c]:
                    under.append(c)
                    total = plus(total, values[c])
        i = centroid
        while True:
            sums[i] = plus(sums[i], total)
            if i == top:
                break
            i = parents[i]
        gone[centroid] = True
        waiting += [c for c in children[centroid] if not gone[c]] + ([top] if centroid != top else [])
    return sums


def members_digest(reached: DataFrame) -> DataFrame:
    """``node`` and ``ends``, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are put in order in ranges first, so that the conversations of a common
    node are sorted by many tasks and only joined by one.
    """
    ends = reached.filter("depth = n").select("node", "conv_id", F.floor(F.col("conv_id") / BLOCK).alias("range"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = ends.groupBy("node", "range").agg(ids.alias("ids"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("range", "ids"))), lambda r: r["ids"]), ",")
    return ranges.groupBy("node").agg(F.sha2(joined, 256).alias("ends"))
