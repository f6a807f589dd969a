"""Graphs as tables of links: connected parts, spanning trees, and trees cut into regions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealens.session import written


def roots(parents: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Follow ``(node, parent)`` to the top: ``(node, root)``. A root is its own parent.

    Every round doubles how far a node sees, so even a long chain takes few rounds.
    """
    by = by or []
    while True:
        above = parents.select(*by, F.col("node").alias("parent"), F.col("parent").alias("root"))
        parents = written(parents.join(above, [*by, "parent"]).select(*by, "node", F.col("root").alias("parent"), (F.col("root") != F.col("parent")).alias("moved")))
        if parents.where("moved").isEmpty():
            return parents.select(*by, "node", F.col("parent").alias("root"))
        parents = parents.drop("moved")


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the smallest node it can reach.

    In each round every connected part joins the smallest one that it has a link to. Links inside a part are dropped.
    """
    links = written(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct())
    found = written(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
    while not links.isEmpty():
        parents = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("parent"))
        up = roots(parents)
        found = written(found.withColumnRenamed("root", "part").join(up.withColumnRenamed("node", "part"), "part", "left")
                            .select("node", F.coalesce("root", "part").alias("root")))
        for end in ("a", "b"):
            links = links.join(up.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = written(links.where("a <> b").select("a", "b").distinct())
    return found


def spanning_tree(links: DataFrame, by: list[str]) -> DataFrame:
    """The lightest links that keep each group's nodes connected, by Borůvka's rounds.

    ``links`` has the group columns, ``a``, ``b`` and ``weight``, any sortable value that no two links of a group share. In every round each
    connected part keeps its lightest link to another part, so their number at least halves.
    """
    open_links = written(links.select(*by, "a", "b", "weight", F.col("a").alias("part_a"), F.col("b").alias("part_b")).where("a <> b"))
    kept = []
    while not open_links.isEmpty():
        ways = open_links.select(*by, "a", "b", "weight", F.col("part_a").alias("node"), F.col("part_b").alias("other")).union(
            open_links.select(*by, "a", "b", "weight", "part_b", "part_a"))
        best = written(ways.groupBy(*by, "node").agg(F.min(F.struct("weight", "other", "a", "b")).alias("l")).select(*by, "node", "l.*"))
        kept.append(best.select(*by, "a", "b", "weight").distinct())
        # Two parts that chose the same link would point at each other; the smaller one stays on top.
        back = best.select(*by, F.col("node").alias("other"), F.col("other").alias("chosen"))
        on_top = (F.col("chosen") == F.col("node")) & (F.col("node") < F.col("other"))
        up = roots(best.join(back, [*by, "other"]).select(*by, "node", F.when(on_top, F.col("node")).otherwise(F.col("other")).alias("parent")), by)
        for end in ("part_a", "part_b"):
            open_links = open_links.join(up.withColumnRenamed("node", end), [*by, end]).drop(end).withColumnRenamed("root", end)
        open_links = written(open_links.where("part_a <> part_b"))
    return written(reduce(DataFrame.union, kept)) if kept else links.select(*by, "a", "b", "weight").limit(0)


def walked(tree: DataFrame, by: list[str]) -> DataFrame:
    """Walk around each tree: ``node``, its ``weight`` (of the link to its parent), ``enter`` and ``leave``, ``top`` of its tree.

    The walk follows every link down and up again, so the nodes below a node are those entered between its ``enter`` and its ``leave``.
    The steps form one list for each tree. As in ``roots``, every round doubles how far a step sees, and the number of
    steps left gives its place. The tops themselves have no row.
    """
    arcs = tree.select(*by, F.col("a").alias("u"), F.col("b").alias("v"), "weight").union(tree.select(*by, "b", "a", "weight"))
    around = Window.partitionBy(*by, "u").orderBy("v")
    first = F.first("v").over(around)
    leaving = arcs.select("*", F.coalesce(F.lead("v").over(around), first).alias("turn"), F.lead("v").over(around).isNull().alias("round"))
    tops = connected_within(tree, by)
    # After the arc (v, u) comes (u, turn), where turn follows v around u. The list ends where the top has no further branch.
    after = leaving.select(*by, F.col("v").alias("u"), F.col("u").alias("v"), "weight", F.col("u").alias("next_u"), F.col("turn").alias("next_v"), "round")
    after = after.join(tops.select(*by, F.col("node").alias("v"), "top"), [*by, "v"])
    ends = F.col("round") & (F.col("v") == F.col("top"))
    steps = written(after.select(*by, "u", "v", "weight", "top", F.lit(1).cast("long").alias("left"), *(F.when(~ends, F.col(c)).alias(c) for c in ("next_u", "next_v"))))
    while not steps.where("next_u is not null").isEmpty():
        further = steps.select(*by, F.col("u").alias("next_u"), F.col("v").alias("next_v"), F.col("left").alias("more"), F.col("next_u").alias("far_u"), F.col("next_v").alias("far_v"))
        steps = written(steps.join(further, [*by, "next_u", "next_v"], "left").select(
            *by, "u", "v", "weight", "top", (F.col("left") + F.coalesce("more", F.lit(0))).alias("left"), F.col("far_u").alias("next_u"), F.col("far_v").alias("next_v")))
    back = steps.select(*by, F.col("u").alias("v"), F.col("v").alias("u"), (-F.col("left")).alias("leave"))
    return steps.select(*by, "u", "v", "weight", "top", (-F.col("left")).alias("enter")).join(back, [*by, "u", "v"]).where("enter < leave").select(
        *by, F.col("v").alias("node"), "weight", "enter", "leave", "top")


def connected_within(links: DataFrame, by: list[str]) -> DataFrame:
    """Connected parts of each group by itself: the group columns, ``node`` and ``top``, the smallest node reached."""
    end = lambda name: F.struct(*by, name) if name == "a" else F.struct(*by, F.col(name).alias("a"))
    found = connected(links.select(end("a").alias("a"), end("b").alias("b")))
    return found.select(*(F.col(f"node.{c}").alias(c) for c in by), F.col("node.a").alias("node"), F.col("root.a").alias("top"))


def divided(nodes: DataFrame, tree: DataFrame, by: list[str], parts: int) -> DataFrame:
    """Cut the trees of each group into connected regions of similar values: adds ``region``.

    ``nodes`` has the group columns, ``node`` and ``value``. While a group has fewer than ``parts`` regions, the link goes whose removal most
    lowers the squared differences between values and their region's mean, compared to six decimals. Ties go to the link
    of smallest weight, and cutting ends when nothing is gained. A region is named after its topmost node.
    """
    value = F.col("value") - F.avg("value").over(Window.partitionBy(*by))  # smaller numbers, fewer rounding errors
    walk = walked(tree, by)
    far = F.lit(1).cast("long")
    rows = nodes.select(*by, "node", value.alias("value")).join(walk, [*by, "node"], "left")
    rows = written(rows.select(*by, "node", "value", "weight", F.coalesce("enter", F.lit(-(1 << 62))).alias("enter"), F.coalesce("leave", far).alias("leave"),
                                   F.coalesce("top", "node").alias("region")))
    for _ in range(parts - 1):
        region = Window.partitionBy(*by, "region")
        marks = F.explode(F.array(F.struct(F.col("enter").alias("at"), F.lit(1).alias("n"), F.col("value").alias("v")),
                                  F.struct(F.col("leave").alias("at"), F.lit(0).alias("n"), F.lit(0.0).alias("v"))))
        so_far = region.orderBy("at", F.desc("n"), "node").rowsBetween(Window.unboundedPreceding, 0)
        sums = rows.select(*by, "region", "node", "value", "weight", "enter", "leave", marks.alias("m")).select("*", "m.*").select(
            "*", F.sum("n").over(so_far).alias("n_before"), F.sum("v").over(so_far).alias("v_before"), F.sum("n").over(region).alias("n_all"), F.sum("v").over(region).alias("v_all"))
        below = sums.groupBy(*by, "region", "node", "weight", "enter", "leave", "n_all", "v_all").agg(
            (F.max("n_before") - F.min("n_before") + 1).alias("k"),
            (F.max_by("v_before", "at") - F.min_by("v_before", "at") + F.max("value")).alias("s"))
        gain = (F.col("s") ** 2 / F.col("k") + (F.col("v_all") - F.col("s")) ** 2 / F.nullif(F.col("n_all") - F.col("k"), F.lit(0)) - F.col("v_all") ** 2 / F.col("n_all"))
        best = below.where("node <> region").groupBy(*by).agg(F.min(F.struct(
            (-F.round(gain, 6)).alias("loss"), "weight", F.col("region").alias("cut"), F.col("node").alias("new"), F.col("enter").alias("from"), F.col("leave").alias("to"))).alias("c"))
        count = rows.groupBy(*by).agg(F.count_distinct("region").alias("regions"))
        cuts = written(best.where("c.loss < 0").join(count, by).where(F.col("regions") < parts).select(*by, "c.cut", "c.new", "c.from", "c.to"))
        if cuts.isEmpty():
            break
        inside = (F.col("region") == F.col("cut")) & F.col("enter").between(F.col("from"), F.col("to"))
        rows = written(rows.join(cuts, by, "left").withColumn("region", F.when(inside, F.col("new")).otherwise(F.col("region"))).drop("cut", "new", "from", "to"))
    return rows.select(*by, "node", "region")
