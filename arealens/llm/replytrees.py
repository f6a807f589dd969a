"""Reply trees as training conversations.

Every message names the one it answers, so one question can lead to many branches. The
paths from the first message to each last reply are found with self-joins that double
their reach: after ``k`` joins a message knows the one ``2 ** k`` replies above it.
However long a thread, it takes as many joins as its length has binary digits.

The format puts each turn between marks, ``<|turn|>role<|text|>text<|end|>``. All marks
begin with ``<|``. Where a text holds ``<|``, or ``<`` and ``|`` with only backslashes between
them, it gets one more backslash there, so no text can imitate a mark and reading takes
exactly one away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from arealens.llm.storage import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
#: A path is written in sections of this many turns or about this many characters.
SECTION, CHARACTERS = 4096, 1 << 22
PATH = ["tree_id", "leaf_id"]


def escaped(text: str) -> str:
    """The text without anything that could pass for a mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _jumps(nodes: DataFrame) -> list[DataFrame]:
    """Tables ``(tree_id, node, up, above)``: the k-th leads ``2 ** k`` replies up and adds the scores on the way."""
    parents = nodes.select("tree_id", F.col("node").alias("up"), F.col("score").alias("above"))
    found, steps, most = [stored(nodes.select("tree_id", "node", F.col("parent").alias("up")).join(parents, ["tree_id", "up"]), "replies")], 1, nodes.count()
    while steps < most and not found[-1].isEmpty():
        more = found[-1].select("tree_id", F.col("node").alias("up"), F.col("up").alias("next"), F.col("above").alias("more"))
        longer = found[-1].join(more, ["tree_id", "up"])
        found.append(stored(longer.select("tree_id", "node", F.col("next").alias("up"), (F.col("above") + F.col("more")).alias("above")), "replies"))
        steps *= 2
    return found


def paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Every message of the chosen branches: ``tree_id, leaf_id, length, position, message_id``.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree), ``parent_id`` and ``score``. A
    branch is the path from a first message to a last reply, and its score is the mean of
    its messages' scores, where null counts as 0. With ``best``, only that many branches of each
    first message stay, ties to the smaller last message. A message whose parent is null
    or missing is a first one. Messages that answer each other in a circle belong to no path.
    Of several rows with one id, the one with the smallest parent and score counts.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    nodes = messages.groupBy("tree_id", F.col("message_id").alias("node")).agg(F.min(F.struct(F.col("parent_id").alias("parent"), score.alias("score"))).alias("m"))
    nodes = stored(nodes.where("tree_id is not null and node is not null").select("tree_id", "node", "m.*"), "messages")
    jumps = _jumps(nodes)
    answered = jumps[0].select("tree_id", F.col("up").alias("node")).distinct()
    ends = nodes.join(answered, ["tree_id", "node"], "left_anti").select(
        "tree_id", F.col("node").alias("leaf_id"), "node", "score", F.lit(1).cast("long").alias("length"))
    for k, jump in reversed(list(enumerate(jumps))):
        ends = ends.join(jump, ["tree_id", "node"], "left").select(
            *PATH, F.coalesce("up", "node").alias("node"), (F.col("score") + F.coalesce("above", F.lit(0.0))).alias("score"),
            (F.col("length") + F.when(F.col("up").isNotNull(), 1 << k).otherwise(0)).alias("length"))
    ends = ends.join(jumps[0].select("tree_id", "node"), ["tree_id", "node"], "left_anti")  # the others hang from a circle
    if best is not None:
        order = Window.partitionBy("tree_id", "node").orderBy(F.desc(F.col("score") / F.col("length")), "leaf_id")
        ends = ends.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    members = stored(ends.select(*PATH, "length", F.col("leaf_id").alias("node"), (F.col("length") - 1).alias("position")), "branches")
    for k, jump in reversed(list(enumerate(jumps))):
        above = members.join(jump, ["tree_id", "node"]).select(*PATH, "length", F.col("up").alias("node"), F.col("position") - (1 << k))
        members = stored(members.union(above), "branches")
    return members.withColumnRenamed("node", "message_id")


def _written(batches: Iterator[pa.RecordBatch], speaker: str) -> Iterator[pa.RecordBatch]:
    """Sections of the sorted turns; a turn that several rows describe is written once."""
    last, section, texts, size = None, None, [], 0

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([section | {"text": "".join(texts)}], schema)

    for batch in batches:
        fields = [batch.schema.field(name) for name in (*PATH, "length")]
        longs = [pa.field(name, pa.int64()) for name in ("start", "turns")]
        schema = pa.schema([*fields, *longs, pa.field("text", pa.string()), pa.field("loss", pa.list_(pa.list_(pa.int64())))])
        for row in batch.to_pylist():
            path, place = [row[name] for name in PATH], row["position"]
            if [path, place] == last:
                continue
            if section and ([path, section["start"] // SECTION] != [last[0], place // SECTION] or size >= CHARACTERS):
                yield done()
                section = None
            if not section:
                section, texts, size = {**dict(zip(PATH, path)), "length": row["length"], "start": place, "turns": 0, "loss": []}, [], 0
            head, text = TURN + escaped(row["role"] or "") + TEXT, escaped(row["text"] or "")
            if row["role"] == speaker:
                section["loss"].append([size + len(head), size + len(head) + len(text)])
            texts += [head, text, END]
            size += len(head) + len(text) + len(END)
            section["turns"] += 1
            last = [path, place]
    if section:
        yield done()


def conversations(messages: DataFrame, best: int | None = None, speaker: str = "assistant") -> DataFrame:
    """Format the chosen branches (see ``paths``) as one conversation each.

    ``messages`` also has ``role`` and ``text``; null counts as empty. Returns ``tree_id``,
    ``leaf_id``, ``length`` (turns of the branch), ``start`` (turns before this row), ``turns``, ``text``
    and ``loss``, the ranges ``[from, to]`` of characters that a model shall learn: the texts of
    ``speaker``. Only a branch of over ``SECTION`` turns or ``CHARACTERS`` characters takes several
    rows, so a very long thread fills neither one task nor one value.
    """
    said = messages.select("tree_id", "message_id", "role", "text")
    turns = paths(messages, best).join(said, ["tree_id", "message_id"])
    section = F.floor(F.col("position") / SECTION)
    turns = turns.select(*PATH, "length", "position", "role", "text").repartition(*PATH, section)
    types = dict(turns.dtypes)
    schema = f"tree_id {types['tree_id']}, leaf_id {types['leaf_id']}, length long, start long, turns long, text string, loss array<array<bigint>>"
    return turns.sortWithinPartitions(*PATH, "position", "role", "text").mapInArrow(lambda batches: _written(batches, speaker), schema)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, schema = None, None

    def done() -> pa.RecordBatch:
        values = [*path, turns, spoken.hexdigest(), learnt, loss.hexdigest(), size]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    names = [*PATH, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        types = [batch.schema.field(name).type for name in PATH] + [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for row in batch.to_pylist():
            if [row[name] for name in PATH] != path:
                if path:
                    yield done()
                path, turns, learnt, size = [row[name] for name in PATH], 0, 0, 0
                spoken, loss = hashlib.sha256(), hashlib.sha256()
            for role, text in TURNS.findall(row["text"]):
                spoken.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                turns += 1
            for start, stop in row["loss"]:
                text = unescaped(row["text"][start:stop])
                loss.update(text.encode())
                learnt += len(text)
            size += len(row["text"])
    if path:
        yield done()


def digests(written: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, characters and checksums of each.

    A checksum needs a conversation's rows one after the other, so only conversations of
    several rows are shuffled; the rows stream through, and none is held longer than its turn.
    """
    whole = F.col("turns") == F.col("length")
    rest = written.where(~whole).repartition(*PATH).sortWithinPartitions(*PATH, "start")
    types = dict(written.dtypes)
    schema = (f"tree_id {types['tree_id']}, leaf_id {types['leaf_id']}, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long")
    return written.where(whole).union(rest).mapInArrow(_digested, schema)
