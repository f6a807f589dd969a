"""A probabilistic suffix tree over words, trained on the corpus and used to score texts.

The tree's states are contexts of up to ``DEPTH`` preceding words. A context is a candidate
if it occurs ``CONTEXT`` times, and stays if its next-word distribution diverges from that of its
longest retained suffix. It stores the next words that follow it ``FOLLOWER`` times; all others
get the suffix's probability times one factor, so every distribution sums to one. The root is
the unigram distribution with one added to each count.

A token's log probability is a sum: its root value, plus for each longer state the state's
factor and what a stored next word changes. The tree is therefore a table of weights by word
sequence ("gram"), and a text's score is the sum over its grams. The table grows with the corpus. Tasks
hold most of its ``KNOWN`` most frequent grams, one per slot of a table of fixed size, and the weights of
all others come from a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from arealens.llm.counting import counted, equal_runs
from arealens.llm.parts import in_parts, part_of, whole
from arealens.llm.storage import passing, shuffles_removed, stored
from arealens.llm.tokens import in_slices
from arealens.session import read_table

DEPTH, CONTEXT, FOLLOWER, DIVERGENCE = 2, 20, 2, 0.02
KNOWN, DISCOUNT = 1_000_000, 0.5
#: Most bits of a slot's address in the table that tasks hold; 2 ** 20 slots are 24 MiB.
SLOTS = 20
#: Grams that a task gathers before it sends them on; each takes about 100 bytes meanwhile.
GATHERED = 1_000_000
#: Bits of a sieve's address; 2 ** 26 bits are 8 MiB.
SIEVE = 26
STEP, HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
END = np.uint64(0xEF46DB3751D8E999)
#: A random number for each byte, and an odd one whose powers stand for places, with its inverse.
BYTE, PLACE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64), 0xD1342543DE82EF95
BACK = pow(PLACE, -1, 2**64)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, modulo 2 ** 64."""
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed tokens of several texts in a row, each token's place in its text, and the texts' lengths.

    Tokens are the words between ASCII white space, ASCII letters lower-cased, then one end.
    A word's hash is a sum over its bytes, so that all words of the texts are hashed at once.
    """
    raw = [(text or "").encode("utf-8").lower() for text in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data])) + 1
    starts, stops = edges[::2], edges[1::2]
    sums = BYTE[data]
    sums *= powers(PLACE, len(data))
    np.cumsum(sums, out=sums)
    words = (sums[stops - 1] - sums[starts - 1]) * powers(BACK, len(data))[starts]
    words = (words ^ words >> HALF) * STEP
    words ^= words >> HALF
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in raw]))
    lengths = np.diff(ends, prepend=0) + 1
    words = np.insert(words, ends, END)
    return words, np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths), lengths


def longer(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the gram whose beginning is ``first`` and whose end, one word later, is ``last``."""
    return first * STEP + last


def grams_of(words: np.ndarray, depth: int) -> np.ndarray:
    """Hash of each token with the ``depth`` words before it (only valid from place ``depth`` on)."""
    for _ in range(depth):
        words = np.concatenate([words[:1], longer(words[:-1], words[1:])])
    return words


def sieve_rows(grams: DataFrame) -> DataFrame:
    """The words of a sieve that have a bit set: ``at`` and ``bits``, at most ``2 ** (SIEVE - 6)`` rows."""
    return grams.groupBy(F.expr(f"shiftrightunsigned(gram, {70 - SIEVE})").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(gram, {64 - SIEVE}) & 63 as int)))").alias("bits"))


def sieve(grams: DataFrame) -> np.ndarray:
    """Bits that are set for every one of ``grams``, and for few others while these are not too many."""
    at, bits = _columns(sieve_rows(grams))
    out = np.zeros(1 << SIEVE - 6, np.uint64)
    out[at.astype(np.int64)] = bits
    return out


def passes(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether each gram may belong to the sieve's; never false for one that does."""
    at = grams >> np.uint64(64 - SIEVE)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def swapped(grams: DataFrame) -> DataFrame:
    """The grams with their halves swapped, for a second sieve that errs on other grams."""
    return grams.select(F.expr("shiftleft(gram, 32) | shiftrightunsigned(gram, 32)").alias("gram"))


def slots(grams: np.ndarray, size: int) -> np.ndarray:
    """Each gram's place in a table of ``size`` slots, a power of two."""
    return (grams >> np.uint64(65 - size.bit_length())).astype(np.int64)


def slot_table(grams: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """One gram per slot with its values; of several, the last one stays."""
    size = 1 << min(max(len(grams).bit_length(), 1), SLOTS)
    last = np.full(size, -1)
    np.maximum.at(last, slots(grams, size), np.arange(len(grams)))
    return [np.where(last >= 0, column[last], 0).astype(column.dtype) if len(column) else np.zeros(size, column.dtype)
            for column in (grams, *values)]


def counted_words(docs: DataFrame) -> DataFrame:
    """Count ``n`` of every hashed word of the texts."""
    parts = docs.select("text").mapInArrow(lambda b: counted(b, lambda t: words_of(t)[0][None, :]), "word long, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def counted_followers(docs: DataFrame, depth: int, contexts: np.ndarray, ends: np.ndarray, bits: int) -> DataFrame:
    """Count ``n`` of each gram of ``depth + 1`` words by its beginning ``context`` and its end ``last``.

    Both are grams of ``depth`` words. Those that don't pass the sieves ``contexts`` and ``ends`` are left out, and
    so are grams that occur fewer than ``FOLLOWER`` times. The counts of each task travel in ``2 ** bits`` parts.
    """
    sieves = docs.sparkSession.sparkContext.broadcast((contexts, ends))

    def pairs(texts: list) -> np.ndarray:
        contexts, ends = sieves.value
        words, place, _ = words_of(texts)
        grams = grams_of(words, depth - 1)
        at = np.flatnonzero(place >= depth)
        at = at[passes(contexts, grams[at - 1])]
        at = at[passes(ends, grams[at])]
        return np.stack([grams[at - 1], grams[at]])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in counted(batches, pairs, GATHERED):
            context, last, n = (column.to_numpy().view(np.uint64) for column in batch.columns)
            yield in_parts(part_of(longer(context, last), bits), context, last, n)

    def total(part: pa.Table) -> pa.Table:
        context, last, n = whole(part)
        first, order = equal_runs(longer(context, last))
        n = np.add.reduceat(n[order], first)
        kept = n >= FOLLOWER
        first = order[first[kept]]
        return pa.table({name: column.view(np.int64) for name, column in (("context", context[first]), ("last", last[first]), ("n", n[kept]))})

    packed = docs.select("text").mapInArrow(parts, "part int, a binary, b binary, c binary")
    return packed.groupBy("part").applyInArrow(total, "context long, last long, n long")


def _columns(rows: DataFrame) -> list[np.ndarray]:
    """A table of bounded size as one array per column, whole numbers without a sign."""
    columns = [np.asarray(c.to_numpy()) for c in rows.toArrow().columns]
    return [c.view(np.uint64) if c.dtype == np.int64 else c for c in columns]


def frequent(grams: DataFrame, most: int) -> DataFrame:
    """The largest set of grams above one count that has at most ``most`` members."""
    level = F.floor(4 * F.log2("n")).cast("int")
    sizes = grams.groupBy(level.alias("level")).agg(F.count("*").alias("grams")).collect()
    least, total = 0, 0
    for row in sorted(sizes, key=lambda r: -r["level"]):
        total += row["grams"]
        if total > most:
            least = row["level"] + 1
            break
    return grams.where(level >= least)


def trained(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Fit the tree to the texts whose counted words are ``vocabulary``.

    Returns each ``gram`` with its count ``n``, whether it is a ``known`` word, and what it adds to log
    probabilities: to that of its last word under the root (``base``, without the common divisor),
    to the same in the tree (``change``), and to that of the next word (``factor``). A gram that is
    a context has a second row for it, with the same count.
    """
    root, mass = F.ln(F.col("n") + 1), root_mass(vocabulary)
    words = vocabulary.select(F.col("word").alias("gram"), "n")
    zero = F.lit(0.0)
    parts = words.select("gram", "n", F.lit(1).alias("known"), root.alias("base"), zero.alias("change"), zero.alias("factor"))
    grams = words.withColumn("log", root - F.lit(float(np.log(mass))))
    join = F.pandas_udf(lambda a, b: pd.Series(longer(a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64)).view(np.int64)), "long")
    for depth in range(1, DEPTH + 1):
        often = grams.where(F.col("n") >= CONTEXT)
        followers = counted_followers(docs, depth, sieve(often), sieve(grams.where(F.col("n") >= FOLLOWER)), part_bits(mass))
        followers = (followers
                     .join(often.select(F.col("gram").alias("context"), F.col("n").alias("total")), "context")
                     .join(grams.select(F.col("gram").alias("last"), F.col("log").alias("above")), "last"))
        own = (F.col("n") - DISCOUNT) / F.col("total")
        with passing(followers, "followers") as followers:
            followers = followers.withColumn("own", own)
            states = stored(_diverging(followers), "states")
            rows = followers.join(states.select("context", "factor"), "context", "left")
            grams = stored(rows.select(
                join("context", "last").alias("gram"), "n", F.when(F.col("factor").isNull(), F.col("above")).otherwise(F.ln("own")).alias("log"),
                (F.ln("own") - F.col("above") - F.col("factor")).alias("change")), "grams")
        parts = parts.union(states.select("context", "n", F.lit(0), zero, zero, "factor"))
        parts = parts.union(grams.where("change is not null").select("gram", "n", F.lit(0), zero, "change", zero))
    return parts


def root_mass(vocabulary: DataFrame) -> int:
    """What the root divides by: all tokens, and one for each word and for all unknown ones."""
    return vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)) + F.count("*") + 1).first()[0]


def part_bits(tokens: int) -> int:
    """Bits of a part's number, so that a part comes from two million ``tokens`` at most."""
    return max(4, (tokens >> 21).bit_length())


def _diverging(followers: DataFrame) -> DataFrame:
    """Contexts whose next words diverge from those of their suffix, with the log ``factor`` for words not stored."""
    sums = followers.groupBy("context").agg(
        F.max("total").alias("n"), F.sum("own").alias("own"), F.sum(F.exp("above")).alias("above"),
        F.sum(F.col("own") * (F.ln("own") - F.col("above"))).alias("gain"))
    left = lambda c: F.greatest(1 - F.col(c), F.lit(1e-9))
    sums = sums.withColumn("factor", F.ln(left("own") / left("above")))
    return sums.where(F.col("gain") + (1 - F.col("own")) * F.col("factor") >= DIVERGENCE).select("context", "n", "factor")


def _score(batches: Iterator[pa.RecordBatch], model, bits: int) -> Iterator[pa.RecordBatch]:
    """What tasks know of each text, and the grams that they have to look up for it."""
    (table, bases, weights), every, again = model.value
    pending, size = [], 0
    for batch in batches:
        at = 0
        for texts in in_slices(batch.column("text").to_pylist()):
            words, place, lengths = words_of(texts)
            rows = batch.slice(at, len(texts))
            at += len(texts)
            ids = rows.column("row").to_numpy().view(np.uint64) * STEP
            owners, sums = np.repeat(np.arange(len(texts)), lengths), np.zeros((3, len(texts)))
            for depth in range(DEPTH + 1):
                grams = grams_of(words, depth)
                valid = place >= depth
                slot = slots(grams, len(table))
                here = np.flatnonzero(valid & (table[slot] == grams))
                base = bases[slot[here]]
                for total, value in zip(sums, (base > 0, base, weights[slot[here]])):
                    total += np.bincount(owners[here], value, len(texts))
                valid[here] = False
                other = np.flatnonzero(valid)
                other = other[passes(every, grams[other])]
                other = other[passes(again, grams[other] << HALF | grams[other] >> HALF)]
                pending.append((grams[other], ids[owners[other]]))
                size += len(other)
            own = [pa.array(ids.view(np.int64)), rows.column("doc_id"), rows.column("held_out"), pa.array(lengths), *map(pa.array, sums)]
            yield _lookups(part=pa.array(part_of(ids, bits).astype(np.int32)), **dict(zip(OWN.names, own)))
            if size >= GATHERED:
                yield _gathered(pending, bits)
                size = 0
    if size:
        yield _gathered(pending, bits)


def _gathered(pending: list[tuple[np.ndarray, np.ndarray]], bits: int) -> pa.RecordBatch:
    """Grams to look up and the texts that hold them, by the grams' parts."""
    grams, rows = map(np.concatenate, zip(*pending))
    pending.clear()
    _, order = equal_runs(grams)
    grams, rows = grams[order], rows[order]
    return _lookups(**_by_name(in_parts(part_of(grams, bits), grams, rows)))


OWN = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                 ("known", pa.float64()), ("base", pa.float64()), ("weight", pa.float64())])
SUMS = ["known", "base", "weight"]
LOOKUP = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in "abcd"), *OWN])


def _by_name(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def _lookups(**columns: pa.Array) -> pa.RecordBatch:
    """Rows of ``LOOKUP``: a text's own values, or packed columns for many texts."""
    size = len(columns["part"])
    return pa.RecordBatch.from_arrays([columns.get(field.name, pa.nulls(size, field.type)) for field in LOOKUP], schema=LOOKUP)


def _looked_up(found: pa.Table, tree: pa.Table, bits: int) -> pa.Table:
    """The texts' own values in one part, and packed sums of what its grams add to each text."""
    own, packed = found.filter(found["a"].is_null()), found.filter(found["a"].is_valid())
    if not len(packed) or not len(tree):
        return own
    grams, rows = whole(packed.select(["part", "a", "b"]))
    stored_grams = tree["gram"].to_numpy().view(np.uint64)
    first, order = equal_runs(stored_grams)
    known = stored_grams[order[first]]
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    here = np.flatnonzero(known[at] == grams)
    if not len(here):
        return own
    at, rows = at[here], rows[here]
    start, by_row = equal_runs(rows)
    sums = [np.add.reduceat(np.add.reduceat(tree[name].to_numpy()[order].astype(float), first)[at[by_row]], start) for name in SUMS]
    rows = rows[by_row[start]]
    batch = _lookups(**_by_name(in_parts(part_of(rows, bits), rows, *(column.view(np.uint64) for column in sums))))
    return pa.concat_tables([own, pa.Table.from_batches([batch])])


def _summed(part: pa.Table) -> pa.Table:
    """Each text of one part with its own values and the packed sums added up."""
    own, packed = part.filter(part["a"].is_null()).select(OWN.names), part.filter(part["a"].is_valid())
    if len(packed):
        rows, *sums = whole(packed.select(["part", *"abcd"]))
        _, order = equal_runs(own["row"].to_numpy().view(np.uint64))
        at = order[np.searchsorted(own["row"].to_numpy().view(np.uint64)[order], rows)]
        for name, column in zip(SUMS, sums):
            total = own[name].to_numpy() + np.bincount(at, column.view(float), len(own))
            own = own.set_column(OWN.get_field_index(name), name, pa.array(total))
    return own


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text, under the root alone (``base_score``) and under the tree (``score``).

    Learns from the rows where ``held_out`` is false or null. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and both scores.
    Null and empty texts hold one token, the end. Repeated rows are counted and
    scored one by one. Without training texts every word is equally unlikely. Rows are told apart by their
    place in ``docs``, so pass a written table, whose rows keep their places if an executor is lost.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    with shuffles_removed(docs.sparkSession):
        vocabulary = stored(counted_words(training), "vocabulary")
        tree = trained(training, vocabulary).select("gram", "n", "known", "base", F.expr("base + change + factor").alias("weight"))
        common = frequent(tree, KNOWN).groupBy("gram").agg(F.max("n").alias("n"), F.sum("base").alias("base"), F.sum("weight").alias("weight"))
        common = slot_table(*_columns(common.orderBy("n", "gram").drop("n")))
        model = docs.sparkSession.sparkContext.broadcast((common, sieve(tree), sieve(swapped(tree))))
    mass = root_mass(vocabulary)
    bits = part_bits(mass)
    own = "row long, doc_id long, held_out boolean, n_tokens long, known double, base double, weight double"
    lookup = f"part int, a binary, b binary, c binary, d binary, {own}"
    rows = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        lambda b: _score(b, model, bits), lookup)
    parts = tree.select(F.expr(f"cast(shiftrightunsigned(gram, {64 - bits}) as int)").alias("part"), "gram", "known", "base", "weight")
    found = rows.groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(lambda a, b: _looked_up(a, b, bits), lookup)
    found = found.groupBy("part").applyInArrow(_summed, own)
    log10 = lambda c: (F.col(c) - F.col("n_tokens") * F.lit(float(np.log(mass)))) / F.lit(float(np.log(10)))
    tokens = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return found.select(
        "doc_id", "held_out", "n_tokens", F.col("known").cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        log10("base").alias("base_score"), log10("weight").alias("score"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a tree trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scored(read_table(spark, data_dir, "documents"), held_out)
