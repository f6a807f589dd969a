"""Cleaning operators: ordered name rules, record folding, field splitting and strict casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.functions.numbers import is_decimal_text, strict_double, strict_int
from arealens.functions.text import literal_replacement

# Header positions of the postcode directory's place table.
PLACE_COLUMNS = ["counter", "place", "code", "country_name", "admin1", "admin2", "admin3", "admin4"]

_RULE_FIELDS = ["rule_order", "rule_id", "pattern", "replacement", "line_from", "line_to"]


def rules_by_city(rules: DataFrame, target: str) -> DataFrame:
    """Rules of one target per city as an array in ascending ``rule_order``."""
    return (
        rules.where(F.col("target") == target)
        .groupBy("city")
        .agg(F.array_sort(F.collect_list(F.struct(*_RULE_FIELDS))).alias("rules"))
    )


def apply_rules(text: Column, rules: Column, line_no: Column | None = None) -> Column:
    """Apply an ordered rule array to a text, each rule seeing the previous result.

    A rule with a pattern replaces every match of the Java regular expression by
    its replacement taken literally.  A rule without a pattern replaces the whole
    text when ``line_no`` lies in ``[line_from, line_to]``.
    """

    def step(acc: Column, r: Column) -> Column:
        by_pattern = F.regexp_replace(acc, r["pattern"], literal_replacement(r["replacement"]))
        if line_no is None:
            by_range = acc
        else:
            by_range = F.when(line_no.between(r["line_from"], r["line_to"]), r["replacement"]).otherwise(acc)
        return F.when(r["pattern"].isNull(), by_range).otherwise(by_pattern)

    return F.when(rules.isNull(), text).otherwise(F.aggregate(rules, text, step))


def acting_rules(text: Column, rules: Column, line_no: Column) -> Column:
    """struct(text, rule_ids): the text after the ordered rules, and the rules that changed it on the way."""

    def step(acc: Column, r: Column) -> Column:
        after = apply_rules(acc["text"], F.array(r), line_no)
        acted = F.when(after == acc["text"], acc["rule_ids"]).otherwise(F.array_append(acc["rule_ids"], r["rule_id"]))
        return F.struct(after.alias("text"), acted.alias("rule_ids"))

    start = F.struct(text.alias("text"), F.array().cast("array<bigint>").alias("rule_ids"))
    return F.when(rules.isNull(), start).otherwise(F.aggregate(rules, start, step))


def apply_city_rules(
    df: DataFrame, rules: DataFrame, target: str, text_col: str, line_col: str | None = None
) -> DataFrame:
    """Rewrite ``text_col`` with the city's rules of ``target``.

    The rule arrays are one row per city, so the join is small on one side and
    adaptive execution broadcasts it once its size is known.
    """
    per_city = rules_by_city(rules, target)
    joined = df.join(per_city, "city", "left")
    line = F.col(line_col) if line_col else None
    return joined.withColumn(text_col, apply_rules(F.col(text_col), F.col("rules"), line)).drop("rules")


def replace_all(district_codes: DataFrame, rules: DataFrame) -> DataFrame:
    """Bridge rows with the city's ordered ``bridge`` rules applied to the district."""
    out = apply_city_rules(district_codes, rules, "bridge", "district", "line_no")
    return out.select("entry_id", "city", "line_no", "district", "postal_code")


def override_ranges(district_codes: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply only the range rules (pattern null); the highest covering rule_order wins."""
    ranges = rules.where(F.col("pattern").isNull())
    per_city = ranges.groupBy("city").agg(
        F.collect_list(F.struct("rule_order", "rule_id", "replacement", "line_from", "line_to")).alias("ranges")
    )
    df = district_codes.join(per_city, "city", "left")
    covering = F.filter(
        F.coalesce(F.col("ranges"), F.array()), lambda r: F.col("line_no").between(r["line_from"], r["line_to"])
    )
    best = F.array_max(covering)
    return df.select(
        "entry_id",
        "city",
        "line_no",
        F.coalesce(best["replacement"], F.col("district")).alias("district"),
        (F.size(covering) > 0).alias("changed"),
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], count_as: str | None = None) -> DataFrame:
    """Keep one row per key: the greatest by ``order``; optionally count the key's rows.

    Written as a ``max_by`` aggregate, so rows combine map-side before the shuffle.
    """
    cols = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*cols), F.struct(*order)).alias("row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "row.*", *([count_as] if count_as else []))
    return out.select(*df.columns, *([count_as] if count_as else []))


def latest_place_pages(pages: DataFrame) -> DataFrame:
    """Latest fetch of each url (ties to the larger page_id) and the url's fetch count."""
    return latest_per_key(pages, ["url"], ["fetched_at", "page_id"], count_as="n_fetches")


def fold_pairs(rows: Column) -> Column:
    """Fold a table's body rows pairwise into records (array of struct).

    Row 0 is the header.  Rows 1 and 2 form record 0, rows 3 and 4 record 1 and
    so on; an odd last row forms a record alone.  Each record keeps both raw
    rows and, per position 0 to 7, the non-empty cell texts joined by a space.
    """
    n = F.coalesce(F.size(rows), F.lit(0))
    n_records = F.floor(n / 2).cast("int")

    def record(r: Column) -> Column:
        first = F.get(rows, r * 2 + 1)
        second = F.get(rows, r * 2 + 2)

        def joined(p: int) -> Column:
            vals = F.filter(F.array(F.get(first, p), F.get(second, p)), lambda x: x.isNotNull() & (x != ""))
            return F.array_join(vals, " ").alias(PLACE_COLUMNS[p])

        return F.struct(
            r.alias("record_idx"),
            first.alias("first_row"),
            second.alias("second_row"),
            *[joined(p) for p in range(len(PLACE_COLUMNS))],
        )

    return F.when(n_records > 0, F.transform(F.sequence(F.lit(0), n_records - 1), record)).otherwise(
        F.array().cast(
            "array<struct<record_idx:int,first_row:array<string>,second_row:array<string>,"
            + ",".join(f"{c}:string" for c in PLACE_COLUMNS)
            + ">>"
        )
    )


def page_records(pages: DataFrame, table_index: int = 2) -> DataFrame:
    """Folded records of each page's table number ``table_index``.

    Works on the nested arrays of one page at a time, so folding needs no shuffle.
    """
    from arealens.sources.html_tables import table_rows

    tables = pages.select("page_id", table_rows(F.col("html"), table_index).alias("rows"))
    return tables.select("page_id", F.explode(fold_pairs(F.col("rows"))).alias("rec")).select(
        "page_id", "rec.*"
    )


def fold_rows(latest_pages: DataFrame, table_index: int = 2) -> DataFrame:
    """Records of joined cell texts: ``page_id, record_idx, counter .. admin4``."""
    return page_records(latest_pages, table_index).select(
        "page_id", F.col("record_idx").cast("int"), *PLACE_COLUMNS
    )


def split_fields(records: DataFrame) -> DataFrame:
    """Split place into city, lat_text, lon_text and code into code_text.

    Every ``/`` becomes a space, then the text is split at single spaces at most
    twice, the third field keeping the rest.  A multi-word place shifts fields.
    """

    def parts(c: Column) -> Column:
        return F.split(F.replace(c, F.lit("/"), F.lit(" ")), " ", 3)

    place = parts(F.col("place"))
    return records.select(
        "page_id",
        "record_idx",
        F.get(place, 0).alias("city"),
        F.get(place, 1).alias("lat_text"),
        F.get(place, 2).alias("lon_text"),
        F.get(parts(F.col("code")), 0).alias("code_text"),
    )


def cast_columns(split: DataFrame) -> DataFrame:
    """Strict casts of lat_text, lon_text (double) and code_text (int).

    A non-null text that does not parse makes the row invalid: all three values
    become null and ``valid`` is false.  Null texts stay null and valid.
    """

    def ok(text: Column, parsed: Column) -> Column:
        return text.isNull() | parsed.isNotNull()

    lat = strict_double(F.col("lat_text"))
    lon = strict_double(F.col("lon_text"))
    code = strict_int(F.col("code_text"))
    valid = ok(F.col("lat_text"), lat) & ok(F.col("lon_text"), lon) & ok(F.col("code_text"), code)
    return split.select(
        "page_id",
        "record_idx",
        F.when(valid, lat).alias("lat"),
        F.when(valid, lon).alias("lon"),
        F.when(valid, code).alias("code"),
        valid.alias("valid"),
    )


def point_from_text(text: Column) -> tuple[Column, Column]:
    """Latitude and longitude from ``'lat/lon'``; both null unless both parse."""
    m = r"^\s*(\S+?)\s*/\s*(\S+?)\s*$"
    lat_t = F.regexp_extract(text, m, 1)
    lon_t = F.regexp_extract(text, m, 2)
    both = is_decimal_text(lat_t) & is_decimal_text(lon_t)
    return (
        F.when(both, lat_t.try_cast("double")),
        F.when(both, lon_t.try_cast("double")),
    )
