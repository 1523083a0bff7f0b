"""Hierarchies stored as versioned parent pointers (``org_tree``).

A tree changes only when a node version starts or ends, so time is cut into
*epochs* per tree: maximal date ranges on which the set of valid versions is
constant.  Within an epoch every node has one upward chain, found by a few
iterated self-joins (one per level, never a driver-side recursion).  Chains
give nested-set bounds, ancestor/descendant pairs and ancestors at a level.

The epoch tables have as many rows as nodes times tree changes.  Where only the
chains are needed, ``timelines`` cuts each node's time at the changes of its own
ancestors instead, so its table grows with the versions of the tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.codes import open_end
from fundloom.session import materialize

EARLIEST = "0001-01-01"


def versions_of(org_tree: DataFrame, tree: str | None = None) -> DataFrame:
    t = org_tree.dropDuplicates(["dk_tree", "sk_node", "effective_from"])
    if tree is not None:
        t = t.filter(F.col("dk_tree") == tree)
    return t


def tree_epochs(versions: DataFrame) -> DataFrame:
    """Epochs per tree covering all time: (dk_tree, epoch_from, epoch_to), inclusive."""
    starts = versions.select("dk_tree", F.col("effective_from").alias("b"))
    ends = versions.filter(F.col("effective_to") < open_end()).select(
        "dk_tree", F.date_add("effective_to", 1).alias("b"))
    first = versions.select("dk_tree").distinct().select("dk_tree", F.lit(EARLIEST).cast("date").alias("b"))
    b = starts.unionByName(ends).unionByName(first).distinct()
    w = Window.partitionBy("dk_tree").orderBy("b")
    return b.select(
        "dk_tree", F.col("b").alias("epoch_from"),
        F.coalesce(F.date_sub(F.lead("b").over(w), 1), open_end()).alias("epoch_to"))


def epoch_nodes(versions: DataFrame, epochs: DataFrame) -> DataFrame:
    """The node versions valid in each epoch (latest start if versions overlap)."""
    j = versions.alias("v").join(
        F.broadcast(epochs).alias("e"),
        (F.col("v.dk_tree") == F.col("e.dk_tree"))
        & (F.col("v.effective_from") <= F.col("e.epoch_from"))
        & (F.col("v.effective_to") >= F.col("e.epoch_from")))
    w = Window.partitionBy("e.dk_tree", "e.epoch_from", "v.sk_node").orderBy(F.col("v.effective_from").desc())
    return (j.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(F.col("e.dk_tree").alias("dk_tree"), "e.epoch_from", "e.epoch_to", "v.sk_node",
                    F.col("v.sk_node_parent").alias("parent"), "v.node_level", "v.node_code", "v.node_name"))


def snapshot_nodes(versions: DataFrame, as_of: str, root: int | None = None) -> DataFrame:
    """Node versions valid on one date, in the same shape as ``epoch_nodes``."""
    d = F.lit(as_of).cast("date")
    v = versions.filter((F.col("effective_from") <= d) & (F.col("effective_to") >= d))
    w = Window.partitionBy("dk_tree", "sk_node").orderBy(F.col("effective_from").desc())
    v = v.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    parent = F.col("sk_node_parent")
    if root is not None:
        parent = F.when(F.col("sk_node") == root, F.lit(None).cast("bigint")).otherwise(parent)
    return v.select("dk_tree", d.alias("epoch_from"), d.alias("epoch_to"), "sk_node",
                    parent.alias("parent"), "node_level", "node_code", "node_name")


def chains(nodes: DataFrame) -> DataFrame:
    """Upward chain of every node within its epoch.

    Output: dk_tree, epoch_from, epoch_to, sk_node, parent, path (root first,
    ending with the node), levels (node_level along path), depth, rooted (the
    chain ends at a node without parent), cyclic (the chain returns to itself).
    Each iteration climbs one level for chains still open; the loop ends when
    no chain is open, so it runs as many small jobs as the tree is deep.
    """
    n = nodes.select("dk_tree", "epoch_from", "sk_node", "parent", "node_level")
    cur = nodes.select(
        "dk_tree", "epoch_from", "epoch_to", "sk_node", "parent",
        F.array("sk_node").alias("path"), F.array("node_level").alias("levels"),
        F.col("parent").alias("_up"), F.lit(False).alias("cyclic"))
    cur = materialize(cur)
    done = None
    while True:
        finished = cur.filter(F.col("_up").isNull())
        done = finished if done is None else done.unionByName(finished)
        pending = cur.filter(F.col("_up").isNotNull())
        if pending.limit(1).count() == 0:
            break
        p = pending.alias("c").join(
            n.alias("n"),
            (F.col("c.dk_tree") == F.col("n.dk_tree")) & (F.col("c.epoch_from") == F.col("n.epoch_from"))
            & (F.col("c._up") == F.col("n.sk_node")), "left")
        hit = F.col("n.sk_node").isNotNull()
        loop = hit & F.array_contains(F.col("c.path"), F.col("n.sk_node"))
        grow = hit & ~loop
        cur = p.select(
            "c.dk_tree", "c.epoch_from", "c.epoch_to", "c.sk_node", "c.parent",
            F.when(grow, F.concat(F.array(F.col("n.sk_node")), F.col("c.path"))).otherwise(F.col("c.path")).alias("path"),
            F.when(grow, F.concat(F.array(F.col("n.node_level")), F.col("c.levels"))).otherwise(F.col("c.levels")).alias("levels"),
            # an absent parent ends the chain (orphan); a repeated node ends it as a cycle
            F.when(grow, F.col("n.parent")).alias("_up"),
            loop.alias("cyclic"))
        cur = materialize(cur)
    done = materialize(done)
    out = done.alias("d").join(
        nodes.select("dk_tree", "epoch_from", F.col("sk_node").alias("_top"),
                     F.col("parent").alias("_top_parent")).alias("t"),
        (F.col("d.dk_tree") == F.col("t.dk_tree")) & (F.col("d.epoch_from") == F.col("t.epoch_from"))
        & (F.element_at(F.col("d.path"), 1) == F.col("t._top")), "left")
    return out.select(
        "d.dk_tree", "d.epoch_from", "d.epoch_to", "d.sk_node", "d.parent", "d.path", "d.levels",
        F.size("d.path").alias("depth"), "d.cyclic",
        ((~F.col("d.cyclic")) & F.col("t._top_parent").isNull()).alias("rooted"))


def bounds(ch: DataFrame, start: int = 0) -> DataFrame:
    """Nested-set bounds of rooted nodes, siblings in ``sk_node`` order.

    size(n) counts n and its descendants.  Each step down the path adds
    ``1 + 2 * (sizes of earlier siblings)``, so lval is ``start`` plus that sum
    over the node's path, and rval = lval + 2 * size - 1.
    """
    r = ch.filter("rooted")
    key = ["dk_tree", "epoch_from"]
    sizes = (r.select(*key, F.explode("path").alias("sk_node")).groupBy(*key, "sk_node")
             .agg(F.count(F.lit(1)).alias("size")))
    sib_parent = F.when(F.col("depth") > 1, F.element_at("path", -2))
    s = r.select(*key, "sk_node", sib_parent.alias("_sib_parent")).join(sizes, key + ["sk_node"])
    w = Window.partitionBy(*key, "_sib_parent").orderBy("sk_node").rowsBetween(Window.unboundedPreceding, -1)
    off = s.select(*key, "sk_node", "size",
                   (1 + 2 * F.coalesce(F.sum("size").over(w), F.lit(0))).alias("off"))
    steps = r.select(*key, F.col("sk_node").alias("_n"), F.explode("path").alias("sk_node"))
    lv = (steps.join(off.select(*key, "sk_node", "off"), key + ["sk_node"])
          .groupBy(*key, F.col("_n").alias("sk_node")).agg((F.lit(start) + F.sum("off")).alias("lval")))
    return (r.join(lv, key + ["sk_node"]).join(off.select(*key, "sk_node", "size"), key + ["sk_node"])
            .select(*key, "epoch_to", "sk_node", "parent", F.col("lval").cast("bigint").alias("lval"),
                    (F.col("lval") + 2 * F.col("size") - 1).cast("bigint").alias("rval"),
                    F.col("depth").cast("int").alias("depth"), "path", "levels"))


def tree_bounds(org_tree: DataFrame, tree: str, as_of: str, start: int = 0,
                root: int | None = None) -> DataFrame:
    """Nested-set numbering of tree ``tree`` as of ``as_of``."""
    ch = chains(snapshot_nodes(versions_of(org_tree, tree), as_of, root))
    b = bounds(ch, start)
    return b.select("sk_node", F.col("parent").alias("sk_node_parent"), "lval", "rval", "depth")


def tree_closure(org_tree: DataFrame, tree: str, as_of: str) -> DataFrame:
    """Every (ancestor, node) pair, the node itself at distance 0."""
    ch = chains(snapshot_nodes(versions_of(org_tree, tree), as_of)).filter("rooted")
    return ch.select("sk_node", "depth", F.posexplode("path").alias("pos", "ancestor")).select(
        "ancestor", "sk_node", (F.col("depth") - 1 - F.col("pos")).cast("int").alias("distance"))


def epoch_chains(org_tree: DataFrame, trees: list[str]) -> DataFrame:
    """Chains of every node of ``trees`` in every epoch of its tree."""
    v = versions_of(org_tree).filter(F.col("dk_tree").isin(*trees))
    return chains(materialize(epoch_nodes(v, tree_epochs(v))))


def own_pieces(versions: DataFrame) -> DataFrame:
    """All time per node, cut at its own versions; the latest start holds where versions overlap.

    Columns: dk_tree, sk_node, own_from, own_to (inclusive), parent, node_level; the last two are null where the node is absent.
    """
    node = ["dk_tree", "sk_node"]
    starts = versions.select(*node, F.col("effective_from").alias("own_from"))
    ends = versions.filter(F.col("effective_to") < open_end()).select(*node, F.date_add("effective_to", 1).alias("own_from"))
    first = versions.select(*node, F.lit(EARLIEST).cast("date").alias("own_from"))
    w = Window.partitionBy(*node).orderBy("own_from")
    pieces = starts.unionByName(ends).unionByName(first).distinct().withColumn(
        "own_to", F.coalesce(F.date_sub(F.lead("own_from").over(w), 1), open_end()))
    valid = F.col("own_from").between(F.col("effective_from"), F.col("effective_to"))
    version = F.when(valid, F.struct("effective_from", F.col("sk_node_parent").alias("parent"), "node_level"))
    latest = F.max_by(version, F.when(valid, F.col("effective_from"))).alias("_v")
    return pieces.join(versions, node).groupBy(*node, "own_from", "own_to").agg(latest).select(
        *node, "own_from", "own_to", F.col("_v").isNotNull().alias("present"), "_v.parent", "_v.node_level")


def timelines(org_tree: DataFrame, trees: list[str]) -> DataFrame:
    """``node_timeline`` of every node of ``trees``, without bounds.

    Each step climbs one level: a node's range is cut where its ancestor changes, and nowhere else.
    """
    own = materialize(own_pieces(versions_of(org_tree).filter(F.col("dk_tree").isin(*trees))))
    above = own.select(F.col("dk_tree").alias("_t"), F.col("sk_node").alias("_n"), F.col("own_from").alias("_from"),
                       F.col("own_to").alias("_to"), F.col("present").alias("_hit"), F.col("parent").alias("_next"),
                       F.col("node_level").alias("_level"))
    cur = own.filter("present").select(
        "dk_tree", "sk_node", F.col("own_from").alias("epoch_from"), F.col("own_to").alias("epoch_to"),
        F.array("sk_node").alias("path"), F.array("node_level").alias("levels"), F.col("parent").alias("_up"),
        F.lit(False).alias("cyclic"))
    done = []
    while True:
        done.append(cur.filter(F.col("_up").isNull()))
        pending = cur.filter(F.col("_up").isNotNull())
        if pending.isEmpty():
            break
        j = pending.join(above, (F.col("dk_tree") == F.col("_t")) & (F.col("_up") == F.col("_n"))
                         & (F.col("_from") <= F.col("epoch_to")) & (F.col("_to") >= F.col("epoch_from")), "left")
        hit = F.coalesce("_hit", F.lit(False))
        loop = hit & F.array_contains("path", F.col("_n"))
        grow = hit & ~loop
        cur = materialize(j.select(
            "dk_tree", "sk_node", F.greatest("epoch_from", "_from").alias("epoch_from"), F.least("epoch_to", "_to").alias("epoch_to"),
            F.when(grow, F.concat(F.array("_n"), "path")).otherwise(F.col("path")).alias("path"),
            F.when(grow, F.concat(F.array("_level"), "levels")).otherwise(F.col("levels")).alias("levels"),
            F.when(grow, F.col("_next")).alias("_up"), F.coalesce(loop, F.lit(False)).alias("cyclic")))
    chained = reduce(DataFrame.unionByName, done)
    return node_timeline(chained.withColumn("depth", F.size("path")))


def node_timeline(ch: DataFrame, with_bounds: bool = False) -> DataFrame:
    """Per tree and node, date ranges covering all time with the node's chain.

    Consecutive epochs with the same chain are merged; ranges where the node
    has no version carry a null path (the node is absent).  Cyclic chains count
    as absent.  Columns: dk_tree, sk_node, valid_from, valid_to (inclusive),
    path, levels, depth, present.
    """
    c = ch.filter(~F.col("cyclic"))
    if with_bounds:
        b = bounds(ch).select("dk_tree", "epoch_from", "sk_node", "lval", "rval")
        c = c.join(b, ["dk_tree", "epoch_from", "sk_node"], "left")
    else:
        c = c.withColumn("lval", F.lit(None).cast("bigint")).withColumn("rval", F.lit(None).cast("bigint"))
    w = Window.partitionBy("dk_tree", "sk_node").orderBy("epoch_from")
    same = (F.lag("path").over(w) == F.col("path")) & (F.lag("levels").over(w) == F.col("levels")) & (
        F.date_add(F.lag("epoch_to").over(w), 1) == F.col("epoch_from")) & (
        F.lag("lval").over(w).eqNullSafe(F.col("lval"))) & (F.lag("rval").over(w).eqNullSafe(F.col("rval")))
    g = c.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_grp", F.sum("_new").over(w))
    merged = g.groupBy("dk_tree", "sk_node", "_grp").agg(
        F.min("epoch_from").alias("valid_from"), F.max("epoch_to").alias("valid_to"),
        F.first("path").alias("path"), F.first("levels").alias("levels"), F.first("depth").alias("depth"),
        F.first("lval").alias("lval"), F.first("rval").alias("rval"))
    w2 = Window.partitionBy("dk_tree", "sk_node").orderBy("valid_from")
    gaps_before = merged.select(
        "dk_tree", "sk_node",
        F.coalesce(F.date_add(F.lag("valid_to").over(w2), 1), F.lit(EARLIEST).cast("date")).alias("valid_from"),
        F.date_sub("valid_from", 1).alias("valid_to"))
    gap_after = merged.withColumn("_last", F.lead("valid_from").over(w2).isNull()).filter(
        "_last AND valid_to < DATE'9999-12-31'").select(
        "dk_tree", "sk_node", F.date_add("valid_to", 1).alias("valid_from"), open_end().alias("valid_to"))
    absent = gaps_before.unionByName(gap_after).filter(F.col("valid_from") <= F.col("valid_to")).select(
        "dk_tree", "sk_node", "valid_from", "valid_to", F.lit(None).cast("array<bigint>").alias("path"),
        F.lit(None).cast("array<int>").alias("levels"), F.lit(None).cast("int").alias("depth"),
        F.lit(None).cast("bigint").alias("lval"), F.lit(None).cast("bigint").alias("rval"))
    present = merged.select("dk_tree", "sk_node", "valid_from", "valid_to", "path", "levels",
                            F.col("depth").cast("int"), "lval", "rval")
    return materialize(present.unionByName(absent).withColumn("present", F.col("path").isNotNull()))


def epoch_bounds(org_tree: DataFrame, tree: str, start: int = 0) -> DataFrame:
    """Bounds of every rooted node of ``tree`` per epoch, as date ranges."""
    v = versions_of(org_tree, tree)
    b = bounds(chains(materialize(epoch_nodes(v, tree_epochs(v)))), start)
    return b.select("sk_node", F.col("epoch_from").alias("valid_from"), F.col("epoch_to").alias("valid_to"),
                    "lval", "rval", "depth")


def roll_to_level(rows: DataFrame, node_col: str, date_col: str, timeline: DataFrame, level: int,
                  keep: list[int] | None = None, out: str = "rolled") -> DataFrame:
    """Replace ``node_col`` by its ancestor at ``node_level == level`` on ``date_col``.

    Nodes at that level or shallower, nodes listed in ``keep``, nulls, -1 and
    nodes absent that day stay as they are.
    """
    t = timeline.filter("present").select(
        F.col("sk_node").alias("_rn"), F.col("valid_from").alias("_rf"), F.col("valid_to").alias("_rt"),
        F.col("path").alias("_rpath"), F.col("levels").alias("_rlev"))
    j = rows.join(t, (F.col(node_col) == F.col("_rn")) & (F.col(date_col) >= F.col("_rf"))
                  & (F.col(date_col) <= F.col("_rt")), "left")
    idx = F.array_position(F.col("_rlev"), F.lit(level))
    own = F.element_at(F.col("_rlev"), -1)
    anc = F.when(idx > 0, F.element_at(F.col("_rpath"), idx.cast("int")))
    keep_list = keep or []
    stays = (F.col(node_col).isNull() | (F.col(node_col) == -1) | F.col("_rn").isNull()
             | (own <= level) | anc.isNull())
    if keep_list:
        stays = stays | F.col(node_col).isin(*keep_list)
    return j.withColumn(out, F.when(stays, F.col(node_col)).otherwise(anc)).drop("_rn", "_rf", "_rt", "_rpath", "_rlev")
