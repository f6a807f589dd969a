"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. They are
the protected entities. A word in the same text may reveal one even when the entity is
hidden, as a name does that always comes with one address. How strongly is estimated
from co-occurrence in the whole corpus: the pointwise mutual information of word and
entity, as a share of the entity's own information. Words above a threshold are
generalised, and those that all but name the entity are removed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from arealens.llm.counting import counted
from arealens.llm.storage import stored
from arealens.llm.suffixtree import SIEVE, sieve_rows
from arealens.session import read_table

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
EDGES = string.punctuation + "«»„“”‘’…–—"

#: Different texts in which word and entity must meet before the estimate counts.
SUPPORT = 3
#: Share of the entity's information from which a word is generalised, and removed.
GENERALISED, REMOVED = 0.9, 0.97

FOUND = ("spans array<struct<kind:int,start:int,stop:int>>, entities array<bigint>,"
         " words array<struct<term:bigint,start:int,stop:int>>")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses; looks back from every ``@`` and so stays linear in the text."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = map(int, digits[-1::-2]), (2 * int(d) for d in digits[-2::-2])
    return (sum(odd) + sum(d - 9 if d > 9 else d for d in even)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, stop)`` of all personal data by pattern, in the order of ``KINDS``, then of the text."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    small = lambda part: len(part.lstrip("0")) < 4 and int(part) < 256
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(map(small, m.group().split(".")))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and luhn(d)]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def term(word: str) -> str:
    """A word as it is counted: lower case, without punctuation at its ends."""
    return word.strip(EDGES).lower()


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def words_beside(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(term, start, stop)`` of all words of a text that overlap none of the entities ``found``."""
    taken = sorted((a, b) for _, a, b in found)
    reach = np.maximum.accumulate([0, *(b for _, b in taken)])
    words = [(t, *m.span()) for m in WORD.finditer(text) if (t := term(m.group()))]
    before = np.searchsorted([a for a, _ in taken], [b for _, _, b in words])
    return [(_hash(t), a, b) for (t, a, b), i in zip(words, before) if reach[i] <= a]


def _find(texts: pd.Series) -> pd.DataFrame:
    spans, named, words = [], [], []
    for text in texts:
        text = text or ""
        spans.append(found := entities(text))
        values = {(kind, text[a:b].lower() if kind == 0 else re.sub("[^0-9.]" if kind == 1 else "[^0-9]", "", text[a:b])) for kind, a, b in found}
        named.append([_hash(f"{kind}:{value}") for kind, value in values])
        words.append(words_beside(text, found) if found else [])
    return pd.DataFrame({"spans": pd.Series(spans, dtype=object), "entities": pd.Series(named, dtype=object), "words": pd.Series(words, dtype=object)})


def document_terms(texts: list[str | None]) -> np.ndarray:
    """Hashes of the different terms of each text."""
    each = [set(map(term, set((text or "").split()))) for text in texts]
    hashes = [xxhash.xxh64_intdigest(t) for terms in each for t in terms]
    return (np.array(hashes, np.uint64) - np.uint64(1 << 63))[None, :]


def different_texts(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` to a table ``text`` that holds every different text once.

    Only texts that may have a copy are shuffled to find it. The others are worked on where they are. Spark tells
    them apart without Python, so that ``work`` doesn't need a second Python process for each task.
    """
    hashed = docs.select("text", F.xxhash64("text").alias("gram"))
    copied = stored(sieve_rows(hashed.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")), "copied")
    marked = hashed.withColumn("at", F.expr(f"shiftrightunsigned(gram, {70 - SIEVE})")).join(F.broadcast(copied), "at", "left")
    bit = F.expr(f"shiftrightunsigned(bits, cast(shiftrightunsigned(gram, {64 - SIEVE}) & 63 as int)) & 1")
    marked = marked.select("text", F.coalesce(bit == 1, F.lit(False)).alias("repeats"))
    return work(marked.where(~F.col("repeats")).select("text")).union(work(marked.where("repeats").select("text").distinct()))


def disclosure(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``(entity, term, degree)`` of the words that reveal an entity at least to the degree ``GENERALISED``.

    Word and entity meet in every text that holds both. Equal texts count once on all sides, so copies of one
    document prove nothing and hide nothing.
    """
    parts = different_texts(docs, lambda texts: texts.mapInArrow(lambda b: counted(b, document_terms), "word long, n long"))
    frequency = parts.groupBy(F.col("word").alias("term")).agg(F.sum("n").alias("documents")).where(F.col("documents") >= SUPPORT)
    total = F.lit(max(docs.select(F.xxhash64("text")).distinct().count(), 2)).cast("double")
    held = found.select("text_hash", F.explode("entities").alias("entity")).distinct()
    alone = held.groupBy("entity").agg(F.count("*").alias("alone")).where(F.col("alone") >= SUPPORT)
    information = F.log(F.greatest(total / F.col("alone"), F.lit(1.0 + 1e-9)))
    # A word in more texts can't reach the degree, even if it stands in every text with the entity.
    most = F.col("alone") * F.exp((1 - GENERALISED) * F.col("information")) * (1 + 1e-9)
    held = held.join(alone.withColumn("information", information).withColumn("most", most), "entity")
    words = found.join(held.select("text_hash").distinct(), "text_hash", "left_semi")
    words = words.select("text_hash", F.explode("words.term").alias("term")).distinct().join(frequency, "term")
    together = words.join(held, "text_hash").where("documents <= most").groupBy("entity", "term").agg(
        F.count("*").alias("together"), F.max("documents").alias("documents"), F.max("information").alias("information"))
    degree = 1 - F.log(F.greatest(F.col("documents") / F.col("together"), F.lit(1.0))) / F.col("information")
    return together.where(F.col("together") >= SUPPORT).select("entity", "term", degree.alias("degree")).where(F.col("degree") >= GENERALISED)


def examined(docs: DataFrame, keep_row: bool = False) -> DataFrame:
    """One row per document with its personal data ``spans`` and the revealing ``terms`` in it.

    ``spans`` has ``kind`` (index in ``KINDS``), ``start`` and ``stop`` in characters; ``terms`` has
    ``start``, ``stop`` and ``degree``, and never overlaps a span. With ``keep_row`` the input
    row comes along in the struct column ``doc``. Null texts count as empty, and repeated
    rows are looked at one by one.
    """
    find = F.pandas_udf(_find, FOUND)
    row = [F.struct("*").alias("doc")] if keep_row else []
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("text_hash"), *row, find("text").alias("found"))
    found = stored(found.select("doc_id", "row", "text_hash", *(["doc"] if keep_row else []), "found.*"), "privacy")
    revealing = found.select("row", F.explode("entities").alias("entity")).join(disclosure(found, docs), "entity")
    revealing = revealing.groupBy("row", "term").agg(F.max("degree").alias("degree"))
    revealing = revealing.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "degree"))).alias("degrees"))
    place = lambda w: F.struct(w["start"].alias("start"), w["stop"].alias("stop"), F.try_element_at("degrees", w["term"]).alias("degree"))
    terms = F.filter(F.transform("words", place), lambda t: t["degree"].isNotNull())
    return found.join(revealing, "row", "left").withColumn("terms", F.coalesce(terms, F.expr("array()"))).drop(
        "text_hash", "entities", "words", "degrees")


def hidden(text: str | None, spans, terms) -> str | None:
    """``text`` with entities replaced by their kind, and revealing words by a class or nothing."""
    marks = [(s["start"], s["stop"], f"<{KINDS[s['kind']].upper()}>") for s in spans]
    for t in terms:
        word = text[t["start"]:t["stop"]]
        general = "<NUMBER>" if any(c.isdigit() for c in word) else "<NAME>" if word.strip(EDGES)[:1].isupper() else "<WORD>"
        marks.append((t["start"], t["stop"], "" if t["degree"] >= REMOVED else general))
    if not marks:
        return text
    kept, at = [], 0
    for start, stop, mark in sorted(marks):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, stop)
    return "".join(kept) + text[at:]


def sanitised(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with personal data and revealing words hidden in ``text``."""
    hide = F.pandas_udf(lambda t, s, w: pd.Series([hidden(*x) for x in zip(t, s, w)], dtype=object), "string")
    rows = examined(docs, keep_row=True)
    return rows.select(F.col("doc").withField("text", hide("doc.text", "spans", "terms")).alias("doc")).select("doc.*")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas in the order of kind and start."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data and revealing words in every document."""
    rows = examined(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    terms = F.transform("terms", lambda t: F.struct(F.lit(len(KINDS) - 1).alias("kind"), t["start"].alias("start"), t["stop"].alias("stop")))
    return rows.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])),
                       F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                       listed(F.concat("spans", terms)).alias("spans"))
