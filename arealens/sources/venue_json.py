"""Stored venue-search responses: choose one per area and flatten its venues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the fields the profiles use; the rest of each response is ignored.
VENUE_BODY_SCHEMA = (
    "response STRUCT<groups: ARRAY<STRUCT<items: ARRAY<STRUCT<venue: STRUCT<"
    "name: STRING, location: STRUCT<lat: DOUBLE, lng: DOUBLE>, "
    "categories: ARRAY<STRUCT<name: STRING>>>>>>>>"
)


def parsed_body(body: Column) -> Column:
    """The body parsed with the explicit response schema."""
    return F.from_json(body, VENUE_BODY_SCHEMA)


def readable(body: Column) -> Column:
    """True when the body is one valid JSON value, whatever its fields hold and however often they are named.

    The value is read as text, both as an object's field and as the only element of an array.
    No text can close both of these early, so nothing may follow the value.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    field = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), "value STRING, broken STRING", strict)
    return field["broken"].isNull() & F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def first_group_items(parsed: Column) -> Column:
    """Items of the first result group; later (sponsored) groups are ignored."""
    return F.get(parsed["response"]["groups"], 0)["items"]


def with_usability(responses: DataFrame) -> DataFrame:
    """Adds ``parsed`` and ``usable`` (status 200 and a readable body)."""
    parsed = responses.withColumn("parsed", parsed_body(F.col("body")))
    return parsed.withColumn(
        "usable", (F.col("status") == 200) & F.coalesce(readable(F.col("body")), F.lit(False))
    )


def _flatten(df: DataFrame, items: Column, keep: list[str]) -> DataFrame:
    exploded = df.select(*keep, F.posexplode(items).alias("item_idx", "item"))
    venue = F.col("item")["venue"]
    return exploded.select(
        *keep,
        F.col("item_idx").cast("int"),
        venue["name"].alias("venue"),
        venue["location"]["lat"].alias("venue_lat"),
        venue["location"]["lng"].alias("venue_lon"),
        F.get(venue["categories"], 0)["name"].alias("category"),
    )


def flatten_venue_responses(responses: DataFrame) -> DataFrame:
    """One row per item of the first group of every usable response."""
    usable = with_usability(responses).where("usable")
    out = _flatten(
        usable.withColumn("items", first_group_items(F.col("parsed"))),
        F.col("items"),
        ["response_id", "city", "area_id", "lat", "lon"],
    )
    return out.select(
        "response_id", "city", "area_id", "lat", "lon", "item_idx", "venue", "venue_lat", "venue_lon", "category"
    )


def latest_venue_responses(responses: DataFrame) -> DataFrame:
    """Per area the latest usable response (ties to the larger id) with request counts.

    ``max_by`` skips rows whose ordering is null, so failed or unreadable
    responses never win; the aggregate combines map-side, so a busy area does
    not gather its rows in one task.
    """
    df = with_usability(responses)
    order = F.when(F.col("usable"), F.struct("requested_at", "response_id"))
    agg = df.groupBy("city", "area_id").agg(
        F.max_by(F.struct("response_id", "requested_at"), order).alias("chosen"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(~F.col("usable"), 1)).alias("n_failed"),
    )
    return agg.where(F.col("chosen").isNotNull()).select(
        "city",
        "area_id",
        F.col("chosen")["response_id"].alias("response_id"),
        F.col("chosen")["requested_at"].alias("requested_at"),
        "n_requests",
        "n_failed",
    )


def chosen_responses(responses: DataFrame) -> DataFrame:
    """Per area the chosen response with its first-group items, in one aggregate.

    The items ride along inside ``max_by``, so only one response per area and
    map task crosses the shuffle and no join back to the raw bodies is needed.
    """
    df = with_usability(responses).where("usable")
    payload = F.struct("response_id", "lat", "lon", first_group_items(F.col("parsed")).alias("items"))
    agg = df.groupBy("city", "area_id").agg(
        F.max_by(payload, F.struct("requested_at", "response_id")).alias("chosen"),
        F.max(F.struct("requested_at", "response_id"))["requested_at"].alias("requested_at"),
    )
    return agg.select(
        "city",
        "area_id",
        "requested_at",
        F.col("chosen")["response_id"].alias("response_id"),
        F.col("chosen")["lat"].alias("lat"),
        F.col("chosen")["lon"].alias("lon"),
        F.col("chosen")["items"].alias("items"),
    )


def area_venues_from_chosen(chosen: DataFrame) -> DataFrame:
    """Flatten chosen responses into the area-venue table."""
    out = _flatten(chosen, F.col("items"), ["city", "area_id", "response_id", "lat", "lon"])
    return out.select(
        "city", "area_id", "item_idx", "response_id", "lat", "lon", "venue", "venue_lat", "venue_lon", "category"
    )


def venue_ingest(responses: DataFrame) -> DataFrame:
    """The area-venue table: every item of each area's chosen response."""
    return area_venues_from_chosen(chosen_responses(responses))


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is not valid JSON, for the quarantine."""
    df = with_usability(responses)
    return df.where((F.col("status") == 200) & ~F.col("usable")).select(
        "response_id", "city", "area_id", "requested_at", "body"
    )


def area_points(responses: DataFrame) -> DataFrame:
    """Request point of each area: the latest row by time (ties larger id), any status."""
    agg = responses.groupBy("city", "area_id").agg(
        F.max_by(F.struct("lat", "lon"), F.struct("requested_at", "response_id")).alias("p")
    )
    return agg.select("city", "area_id", F.col("p")["lat"].alias("lat"), F.col("p")["lon"].alias("lon"))
