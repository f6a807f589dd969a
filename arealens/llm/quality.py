"""Host-level quality rules, in built-in column functions only.

Each document is measured, rule failures are summed by host, and every host's
failure rates are shrunk towards the rate of all hosts with a beta prior fitted
to the hosts themselves. A document goes if it fails a base rule, or if it fails
a further rule that its host breaks often. Clean documents stay, whatever their
host does, and a single odd document of a good host stays too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from arealens.llm.storage import stored
from arealens.session import read_table

GAP = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` for a text column; a null text counts as empty.

    ``n_repeat_words`` counts the words inside windows of eight words that occur
    more than once in the text. Windows are compared by hash after one sort per
    text, so the work stays near-linear in a text's length.
    """
    def repeated(x: Column, i: Column) -> Column:
        before, after = F.get("_sorted", i - 1), F.get("_sorted", i + 1)
        return F.coalesce(before["h"] == x["h"], F.lit(False)) | F.coalesce(after["h"] == x["h"], F.lit(False))

    def cover(seen: Column, at: Column) -> Column:
        return F.struct((seen["n"] + F.least(at - seen["last"], F.lit(WINDOW))).alias("n"), at.alias("last"))

    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({
        "_words": F.array_remove(F.split(body, GAP), ""),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_CHARACTER)),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOL)).cast("long"),
    })
    window = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") > WINDOW,
                           F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), window)),
    })
    out = out.withColumn("_sorted", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    out = out.withColumn("_at", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda x: x["i"])))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate("_at", start, cover, lambda seen: seen["n"])
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return out.drop("_words", "_lines", "_windows", "_sorted", "_at")


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def host_rules() -> dict[str, Column]:
    """Rules that only count against a document when its host breaks them often."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": 10 * F.col("n_symbols") > words,
        "lines": 10 * F.col("n_dup_lines") > words,
        "word_length": (F.col("word_chars") > 20 * words) | (F.col("word_chars") < 2 * words),
    }


def host_rates(docs: DataFrame, host: str, rules: dict[str, str]) -> DataFrame:
    """Per host the shrunk failure rate of every rule (``rules``: output name to boolean column).

    The beta prior of a rule has the mean of all documents and the spread of the
    hosts' own rates (method of moments). A host with few documents stays near the
    common rate; one with many keeps its own. Only one row of moments is fetched.
    """
    counts = docs.groupBy(host).agg(
        F.count("*").alias("n_docs"), *(F.sum(F.col(c).cast("long")).alias(name) for name, c in rules.items()))
    moments = counts.agg(F.sum("n_docs").alias("n"), *(
        f for name in rules for f in (F.sum(name).alias(name), F.sum(F.col(name) * F.col(name) / F.col("n_docs")).alias(f"{name}_sq"))
    )).first()
    total, shrunk = moments["n"] or 1, {}
    for name in rules:
        mean = (moments[name] or 0) / total
        spread = max((moments[f"{name}_sq"] or 0) / total - mean * mean, 0.0)
        strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread > 1e-12 else 1000.0
        shrunk[name] = (F.col(name) + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength))
    return counts.withColumns(shrunk)


def judged(docs: DataFrame, text: str = "text", host: str = "source", max_host_rate: float = 0.05,
           keep_row: bool = False) -> DataFrame:
    """Measure and judge documents; one row out per row in.

    Returns ``doc_id``, the measures, ``base_failed``, ``host_failed`` (fails a rule
    that its host breaks at a shrunk rate above ``max_host_rate``) and ``kept``.
    With ``keep_row`` the input row comes along in the struct column ``doc``.
    Null texts count as empty and fail; documents without a host form one host;
    repeated rows are judged one by one; an empty table gives an empty result.
    """
    rules = host_rules()
    row = [F.struct("*").alias("doc")] if keep_row else []
    narrow = docs.select("doc_id", F.col(host).alias("host"), F.col(text).alias("text"), *row)
    flagged = measured(narrow).drop("text").withColumns(
        {"base_failed": base_failed()} | {f"fails_{name}": rule for name, rule in rules.items()})
    flagged = stored(flagged, "quality")
    rates = host_rates(flagged, "host", {f"rate_{name}": f"fails_{name}" for name in rules})
    rates = rates.select(F.col("host").alias("rated_host"), *(f"rate_{name}" for name in rules))
    failed = reduce(Column.__or__, (F.col(f"fails_{n}") & (F.col(f"rate_{n}") > max_host_rate) for n in rules))
    out = flagged.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left")
    out = out.withColumn("host_failed", F.coalesce(failed, F.lit(False)))
    out = out.withColumn("kept", ~(F.col("base_failed") | F.col("host_failed")))
    return out.select("doc_id", *MEASURES, "base_failed", "host_failed", "kept", *(["doc"] if keep_row else []))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return judged(docs, keep_row=True).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(read_table(spark, data_dir, "documents"))
