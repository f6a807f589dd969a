"""Proposals for misspelt place names, so that they need no cleaning rule written by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.session import materialize

#: Most letters inserted, deleted or replaced between a name and its proposal.
MAX_DISTANCE = 2


def compared(name: Column) -> Column:
    """The form in which names are compared: no outer spaces, lower case."""
    return F.lower(F.trim(name))


def deletions(name: Column) -> Column:
    """Hashes of the name and of everything left of it without one or two of its letters.

    Two names at most two edits apart have at least one of these in common.
    """
    without_one = lambda text: F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text))))
    shorter = lambda text: F.when(F.char_length(text) > 0, without_one(text)).otherwise(F.array().cast("array<string>"))
    one = shorter(name)
    every = F.array_distinct(F.flatten(F.array(F.array(name), one, F.flatten(F.transform(one, shorter)))))
    return F.transform(every, lambda text: F.xxhash64(text))


def place_forms(gazetteer: DataFrame) -> DataFrame:
    """Every ``(country, form)`` a place goes by, its full text or first word, with its largest place ``best``.

    Places without a population rank last, and ties go to the smaller place_id.
    """
    full = compared(F.col("place"))
    forms = gazetteer.select("country", F.explode(F.array_distinct(F.array(full, F.substring_index(full, " ", 1)))).alias("form"),
                             F.struct(F.coalesce(-F.col("population"), F.lit(1)).alias("order"), "place_id", "place").alias("best"))
    return forms.where("form <> ''").groupBy("country", "form").agg(F.min("best").alias("best"))


def name_repairs(names: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Propose a known place for every unknown ``(country, name)``, one row each.

    ``names`` has one row per use. Names that a place of their country goes by are known. The proposal is the
    place with the fewest edits to its nearer form, at most ``MAX_DISTANCE``; then the larger one. Names
    meet places only over shared deletion variants, and the edit distance decides.
    """
    uses = names.select("country", compared(F.col("name")).alias("name")).where("name <> ''").groupBy("country", "name").agg(F.count("*").alias("n_uses"))
    forms = materialize(place_forms(gazetteer))
    unknown = materialize(uses.join(forms.withColumnRenamed("form", "name"), ["country", "name"], "left_anti"))
    keyed = lambda table, name: table.select("country", name, F.explode(deletions(F.col(name))).alias("variant"))
    met = keyed(unknown, "name").join(keyed(forms, "form"), ["country", "variant"]).select("country", "name", "form").distinct()
    near = met.withColumn("distance", F.levenshtein("name", "form", MAX_DISTANCE)).where("distance >= 0")
    best = near.join(forms, ["country", "form"]).groupBy("country", "name").agg(F.min(F.struct("distance", "best.*")).alias("best"))
    return unknown.join(best, ["country", "name"], "left").select("country", "name", "n_uses", "best.place_id", "best.place", "best.distance")
