"""Even shards that keep linked documents together, by balanced label propagation.

Documents start in shards of equal size. In every round, groups of linked documents look
up where most of their members are, and members elsewhere ask to move there. A move from
one shard to another takes place only if another document comes back for it: one that asks
for the opposite move or closes a ring of moves, or one without links that doesn't mind. Shard sizes therefore never
change, and links between shards become fewer until no move is possible. All steps are built-in column functions.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from arealens.llm.storage import stored
from arealens.session import materialize, read_table


def with_number(rows: DataFrame, name: str, *group: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, without gathering a group in one task.

    ``rows`` has a written column ``part`` that spreads every group and a unique ``row``.
    Rows are numbered within each part, and the sizes of earlier parts are added.
    """
    sizes = rows.groupBy("part", *group).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("part", *group, F.coalesce(before, F.lit(0)).alias("_before"))
    return rows.withColumn("_at", F.row_number().over(Window.partitionBy("part", *group).orderBy("row"))).join(sizes, ["part", *group]).withColumn(
        name, F.col("_before") + F.col("_at") - 1).drop("_before", "_at")


def _rings(left: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """Take moves that form closed rings of shards out of ``left`` and return them."""
    moves, onward = defaultdict(int), defaultdict(list)
    for (a, b), n in sorted(left.items()):
        if n:
            onward[a].append(b)
    for start in list(onward):
        path = [start]
        while path:
            if not onward[path[-1]]:
                path.pop()
                if path:
                    onward[path[-1]].pop()
            elif (there := onward[path[-1]][-1]) not in path:
                path.append(there)
            else:
                ring = path[path.index(there):]
                steps = list(zip(ring, ring[1:] + ring[:1]))
                n = min(left[step] for step in steps)
                for step in steps:
                    moves[step] += n
                    left[step] -= n
                    if not left[step]:
                        onward[step[0]].pop()
                path = path[:path.index(there) + 1]
    return moves


def exchanges(wanted: dict[tuple[int, int], int], free: dict[int, int]) -> tuple[dict, dict]:
    """Moves allowed between each two shards: of documents that want to, and of free ones in return.

    Every shard gets as many documents as it gives away.
    """
    moves, returns, left = defaultdict(int), defaultdict(int), dict(wanted)
    for (a, b), n in wanted.items():
        moves[a, b] = min(n, wanted.get((b, a), 0))
        left[a, b] -= moves[a, b]
    for step, n in _rings(left).items():
        moves[step] += n
    for (a, b), n in sorted(left.items(), key=lambda x: (-x[1], x[0])):
        back = min(n, free.get(b, 0))
        moves[a, b] += back
        returns[b, a] += back
        free[b] = free.get(b, 0) - back
    return dict(moves), dict(returns)


def _targets(linked: DataFrame, free: dict[int, int], turn: int) -> DataFrame:
    """Per group its ``home`` shards, and those of them that can still take in members (``homes``).

    A group needs the fewest shards, those with most of its members first, whose members and
    room together make up the group. Room is made by rows without links, and in every other ``turn``
    also by members of other groups that are away from most of their own: they may swap places, but
    can't always leave. Equal shards take a new order every turn.
    """
    group = Window.partitionBy("group")
    order = group.orderBy(F.desc("members"), F.xxhash64("group", "shard", F.lit(turn)))
    sizes = linked.groupBy("group", "shard").agg(F.count("*").alias("members"))
    away = F.when(F.row_number().over(order) > 1, F.col("members")).otherwise(0) if turn % 2 == 0 else F.lit(0)
    sizes = materialize(sizes.withColumn("away", away))
    room = defaultdict(int, free)
    for row in sizes.groupBy("shard").agg(F.sum("away").alias("away")).collect():
        room[row["shard"]] += row["away"]
    room = F.create_map(*(F.lit(int(x)) for item in room.items() for x in item)) if room else F.lit(None).cast("map<int,int>")
    ranked = sizes.withColumn("room", F.coalesce(F.try_element_at(room, F.col("shard")), F.lit(0)) - F.col("away")).withColumns({
        "size": F.sum("members").over(group),
        "earlier": F.coalesce(F.sum(F.col("members") + F.col("room")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    return ranked.where("earlier < size").groupBy("group").agg(
        F.collect_list("shard").alias("home"), F.collect_list(F.when(F.col("room") > 0, F.col("shard"))).alias("homes"))


def propagated(rows: DataFrame, rounds: int) -> DataFrame:
    """Move rows ``(part, row, group, shard)`` between shards; ``group`` is null for rows without links."""
    rows, idle = materialize(rows), 0
    for turn in range(rounds):
        free = {r["shard"]: r["count"] for r in rows.where("group is null").groupBy("shard").count().collect()}
        linked = rows.where("group is not null")
        targets = _targets(linked, free, turn)
        pick = F.get("homes", F.pmod(F.xxhash64("row"), F.size("homes")).cast("int"))
        asked = rows.join(targets, "group", "left").withColumn(
            "to", F.when((F.size("homes") > 0) & ~F.array_contains("home", F.col("shard")), pick)).drop("home", "homes")
        asked = materialize(asked.withColumn("to", F.coalesce("to", F.when(F.col("group").isNull(), F.lit(-1)), F.col("shard"))))
        wanted = {(r["shard"], r["to"]): r["count"] for r in
                  asked.where("to >= 0 and to <> shard").groupBy("shard", "to").count().collect()}
        idle = 0 if wanted else idle + 1
        if idle == 2:
            break
        moves, returns = exchanges(wanted, free)
        if sum(moves.values()):
            rows = materialize(_moved(asked, moves, returns))
    return rows


def _moved(asked: DataFrame, moves: dict, returns: dict) -> DataFrame:
    """Carry out the allowed moves: the first rows of each queue go, the others stay."""
    spark, spans = asked.sparkSession, []
    taken = defaultdict(int)
    for (a, b), n in moves.items():
        spans.append((a, b, 0, n, b))
    for (a, b), n in returns.items():
        spans.append((a, -1, taken[a], taken[a] + n, b))
        taken[a] += n
    spans = spark.createDataFrame(spans, "source int, queue int, low long, high long, new int").where("high > low")
    here = F.expr("shard = source and to = queue and place >= low and place < high")
    queued = with_number(asked, "place", "shard", "to").join(F.broadcast(spans), here, "left")  # at most two rows a shard pair
    return queued.select("part", "row", "group", F.coalesce("new", "shard").alias("shard"))


def balanced(docs: DataFrame, shards: int = 40, rounds: int = 10) -> DataFrame:
    """Deal documents out to shards whose row counts differ by one at most, equal texts together.

    Returns ``doc_id``, ``size`` (bytes of the text, plus 16), ``text_crc32``, ``shard`` and
    ``slot``, gapless from 0 in each shard. A group larger than a shard fills several.
    Null texts count as empty, every row is placed once whatever its doc_id, and an empty
    table gives an empty result.
    """
    body = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"), "doc_id",
        (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash")), "sharding")
    copies = rows.groupBy("text_hash", "text_crc32", "size").agg(F.count("*").alias("n"), F.min("row").alias("group")).where("n > 1").drop("n")
    start = with_number(rows.join(copies, ["text_hash", "text_crc32", "size"], "left").withColumn("all", F.lit(0)), "place", "all")
    start = start.select("part", "row", "group", (F.col("place") % shards).cast("int").alias("shard"))
    placed = with_number(propagated(start, rounds), "slot", "shard").select("row", "shard", "slot")
    return rows.join(placed, "row").select("doc_id", "size", "text_crc32", "shard", "slot")


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return balanced(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
