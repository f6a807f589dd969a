"""Rent and bridge operators: district prices, priced bridge rows and area prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions.numbers import round_half_even
from arealens.operators.cleaning import acting_rules, apply_city_rules, latest_per_key, rules_by_city
from arealens.sources.rent_csv import read_rent_csv


def current_sheets(sheets: DataFrame) -> DataFrame:
    """Each city's current sheet: latest ``published_at``, ties to the larger sheet_id."""
    return latest_per_key(sheets, ["city"], ["published_at", "sheet_id"])


def cleaned_rent_lines(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Valid lines of the given sheets with the city's ``rent`` rules applied."""
    lines = read_rent_csv(sheets).where("valid")
    return apply_city_rules(lines, rules, "rent", "district")


def group_mean_rent(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Unrounded mean price and line count per city and cleaned district (current sheets)."""
    lines = cleaned_rent_lines(current_sheets(sheets), rules)
    return lines.groupBy("city", "district").agg(
        F.avg("price").alias("price"), F.count(F.lit(1)).alias("n_lines")
    )


def round_prices(means: DataFrame) -> DataFrame:
    """Add ``price_rounded``: the mean rounded half to even at two decimals."""
    return means.select("city", "district", "price", round_half_even(F.col("price")).alias("price_rounded"))


def district_prices(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """The price table: one rounded price per city and cleaned district."""
    return round_prices(group_mean_rent(sheets, rules)).select(
        "city", "district", F.col("price_rounded").alias("price")
    )


def attach_prices(bridge: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join of cleaned bridge rows to district prices on (city, district).

    Unpriced districts and unused prices drop out; repeated bridge rows stay.
    """
    joined = bridge.join(prices.select("city", "district", "price"), ["city", "district"], "inner")
    return joined.select("entry_id", "city", "district", F.col("postal_code").alias("area_id"), "price")


def concat_labels(priced: DataFrame, sep: str = "//", distinct: bool = False) -> DataFrame:
    """Per area the district names sorted by code point, joined by ``sep``.

    Repeats are kept (a repeated bridge row shows twice) unless ``distinct``.
    ``n_rows`` is the number of names joined.
    """
    names = F.collect_set("district") if distinct else F.collect_list("district")
    return priced.groupBy("city", "area_id").agg(F.array_sort(names).alias("names")).select(
        "city", "area_id", F.array_join("names", sep).alias("districts"), F.size("names").cast("bigint").alias("n_rows")
    )


def area_prices(priced: DataFrame, area_geo: DataFrame, sep: str = "//") -> DataFrame:
    """One row per priced, located area: label, unrounded mean price, coordinates.

    Labels and means come from one aggregate; coordinates are joined once after
    aggregating, so a repeated bridge row cannot multiply rows.
    """
    per_area = priced.groupBy("city", "area_id").agg(
        F.array_join(F.array_sort(F.collect_list("district")), sep).alias("districts"),
        F.avg("price").alias("price"),
    )
    geo = area_geo.select("city", "area_id", "lat", "lon")
    return per_area.join(geo, ["city", "area_id"], "inner").select(
        "city", "area_id", "districts", "price", "lat", "lon"
    )


def located_prices(priced: DataFrame, area_geo: DataFrame) -> DataFrame:
    """Priced bridge rows with their area's coordinates (inner join on city, area_id)."""
    geo = area_geo.select("city", "area_id", "lat", "lon")
    return priced.join(geo, ["city", "area_id"], "inner").select(
        "entry_id", "city", "area_id", "district", "price", "lat", "lon"
    )


def unpriced_districts(bridge: DataFrame, prices: DataFrame) -> DataFrame:
    """Bridge districts without a price, with their rows, codes and codes lost entirely."""
    keys = prices.select("city", "district").distinct()
    unpriced = bridge.join(keys, ["city", "district"], "left_anti")
    priced_codes = (
        bridge.join(keys, ["city", "district"], "left_semi")
        .select("city", "postal_code")
        .distinct()
        .withColumn("is_priced", F.lit(True))
    )
    flagged = unpriced.join(priced_codes, ["city", "postal_code"], "left")
    return flagged.groupBy("city", "district").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("postal_code").alias("n_codes"),
        F.count_distinct(F.when(F.col("is_priced").isNull(), F.col("postal_code"))).alias("lost_codes"),
    )


def unused_rent_rows(prices: DataFrame, bridge: DataFrame) -> DataFrame:
    """District prices that no cleaned bridge row names."""
    return prices.join(bridge.select("city", "district"), ["city", "district"], "left_anti").select(
        "city", "district", "price"
    )


def duplicate_bridge_rows(bridge: DataFrame) -> DataFrame:
    """(city, district, postal_code) groups with two or more cleaned bridge rows."""
    return (
        bridge.groupBy("city", "district", "postal_code")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("line_no")).alias("lines"))
        .where(F.col("n") >= 2)
    )


def bridge_overlap(bridge: DataFrame) -> DataFrame:
    """Per (city, postal_code): rows, distinct districts and their sorted names."""
    return bridge.groupBy("city", "postal_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("district").alias("n_districts"),
        F.array_sort(F.collect_set("district")).alias("districts"),
    )


def rent_sheet_changes(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Rounded district prices of each city's current sheet against its previous one.

    Sheets with equal body and published_at count as one.  Only cities with at
    least two distinct sheets appear.
    """
    distinct = latest_per_key(sheets, ["city", "published_at", "body"], ["sheet_id"])
    from pyspark.sql import Window

    w = Window.partitionBy("city").orderBy(F.col("published_at").desc(), F.col("sheet_id").desc())
    ranked = distinct.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= 2)
    lines = cleaned_rent_lines(ranked.drop("pos"), rules).join(
        ranked.select("sheet_id", "pos"), "sheet_id"
    )
    per_sheet = lines.groupBy("city", "pos", "district").agg(F.avg("price").alias("mean"))
    rounded = per_sheet.withColumn("price", round_half_even(F.col("mean")))
    two = ranked.groupBy("city").agg(F.max("pos").alias("n")).where(F.col("n") == 2).select("city")
    new = rounded.where(F.col("pos") == 1).select("city", "district", F.col("price").alias("new_price"))
    old = rounded.where(F.col("pos") == 2).select("city", "district", F.col("price").alias("old_price"))
    both = old.join(new, ["city", "district"], "full_outer").join(two, "city", "left_semi")
    return both.select(
        "city",
        "district",
        "old_price",
        "new_price",
        (F.col("new_price") - F.col("old_price")).alias("change"),
    )


def district_price_coverage(district_codes: DataFrame, rules: DataFrame, prices: DataFrame) -> DataFrame:
    """How many postal codes of each city get a price, and through which bridge rules.

    One row per city and bridge rule, and one with a null rule for codes priced by a row that
    no rule changed. The city's totals repeat in each of its rows.
    """
    lines = district_codes.join(rules_by_city(rules, "bridge"), "city", "left").select(
        "city", "postal_code", acting_rules(F.col("district"), F.col("rules"), F.col("line_no")).alias("clean")
    )
    known = prices.select("city", "district").distinct().withColumn("priced", F.lit(True))
    lines = lines.select("city", "postal_code", F.col("clean.text").alias("district"), "clean.rule_ids").join(
        known, ["city", "district"], "left"
    )
    # One row per (city, code, rule set) is enough for everything below.
    lines = lines.select("city", "postal_code", "rule_ids", F.coalesce("priced", F.lit(False)).alias("priced")).distinct()
    cities = lines.groupBy("city").agg(
        F.count_distinct("postal_code").alias("n_listed"),
        F.count_distinct(F.when(F.col("priced"), F.col("postal_code"))).alias("n_priced"),
    )
    used = lines.where("priced").select("city", "postal_code", F.explode_outer("rule_ids").alias("rule_id"))
    counts = used.groupBy("city", F.col("rule_id").alias("used_rule")).agg(F.count_distinct("postal_code").alias("n"))
    listed = rules.where(F.col("target") == "bridge").select("city", "rule_id").distinct()
    rows = cities.select("city", F.lit(None).cast("bigint").alias("rule_id")).unionByName(
        listed.join(cities.select("city"), "city", "left_semi")
    )
    out = rows.join(counts.withColumnRenamed("city", "used_city"),
                    (F.col("city") == F.col("used_city")) & F.col("rule_id").eqNullSafe(F.col("used_rule")), "left")
    return out.join(cities, "city").select(
        "city", "rule_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_codes"), "n_listed", "n_priced",
        (F.col("n_priced") / F.col("n_listed")).alias("priced_share"),
    )
