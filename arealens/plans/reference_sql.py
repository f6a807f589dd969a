"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a complete statement over the raw tables registered as views
under their own names.  They are written independently of the Spark plans,
often by brute force, and the tests compare the Spark results with them.
"""

# -- shared building blocks (common table expressions) -------------------------------------

_BRIDGE = r"""
bridge_rules AS (
  SELECT city, list(struct_pack(pattern := pattern, replacement := replacement,
                                line_from := line_from, line_to := line_to)
                    ORDER BY rule_order, rule_id) AS rules
  FROM name_rules WHERE target = 'bridge' GROUP BY city),
bridge AS (
  SELECT d.entry_id, d.city, d.line_no,
         CASE WHEN br.rules IS NULL THEN d.district ELSE list_reduce(br.rules,
           lambda acc, x: CASE WHEN x.pattern IS NULL
                               THEN (CASE WHEN d.line_no BETWEEN x.line_from AND x.line_to
                                          THEN x.replacement ELSE acc END)
                               ELSE regexp_replace(acc, x.pattern, x.replacement, 'g') END,
           d.district) END AS district,
         d.postal_code
  FROM district_codes d LEFT JOIN bridge_rules br USING (city))"""

_RENT_LINES = r"""
sheet_body AS (
  SELECT sheet_id, city, published_at,
         string_split_regex(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END,
                            '\r?\n') AS lines
  FROM rent_sheets),
raw_lines AS (
  SELECT sheet_id, city, published_at, unnest(lines) AS raw_line,
         unnest(range(len(lines))) AS line_no
  FROM sheet_body),
fields AS (
  SELECT *, len(string_split(regexp_replace(raw_line, '"(?:[^"]|"")*"', '', 'g'), ',')) AS n_fields,
         starts_with(raw_line, '"') AS quoted
  FROM raw_lines WHERE line_no > 0),
split AS (
  SELECT *,
    CASE WHEN n_fields = 1 THEN raw_line
         WHEN quoted THEN replace(regexp_extract(raw_line, '^"((?:[^"]|"")*)"', 1), '""', '"')
         ELSE split_part(raw_line, ',', 1) END AS district,
    CASE WHEN n_fields < 2 THEN NULL
         WHEN quoted THEN regexp_extract(raw_line, '^"(?:[^"]|"")*",(.*)$', 1)
         ELSE substr(raw_line, strpos(raw_line, ',') + 1) END AS rest
  FROM fields),
second AS (
  SELECT *, CASE WHEN starts_with(rest, '"') THEN regexp_extract(rest, '^("(?:[^"]|"")*")', 1)
                 ELSE split_part(rest, ',', 1) END AS price_field
  FROM split),
rent_lines AS (
  SELECT sheet_id, city, published_at, CAST(line_no AS INTEGER) AS line_no, raw_line, n_fields, district,
    CASE WHEN regexp_matches(pf, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
         THEN CAST(trim(pf) AS DOUBLE) END AS price
  FROM (SELECT *, CASE WHEN starts_with(price_field, '"') AND ends_with(price_field, '"') AND length(price_field) >= 2
                       THEN replace(substr(price_field, 2, length(price_field) - 2), '""', '"')
                       ELSE price_field END AS pf FROM second))"""

_DISTRICT_PRICES = _RENT_LINES + r""",
current_sheet AS (
  SELECT sheet_id FROM rent_sheets
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY published_at DESC, sheet_id DESC) = 1),
rent_rules AS (
  SELECT city, list(struct_pack(pattern := pattern, replacement := replacement) ORDER BY rule_order, rule_id) AS rules
  FROM name_rules WHERE target = 'rent' GROUP BY city),
clean_rent AS (
  SELECT l.city,
         CASE WHEN rr.rules IS NULL THEN l.district ELSE list_reduce(rr.rules,
           lambda acc, x: CASE WHEN x.pattern IS NULL THEN acc
                               ELSE regexp_replace(acc, x.pattern, x.replacement, 'g') END, l.district) END AS district,
         l.price
  FROM rent_lines l JOIN current_sheet USING (sheet_id) LEFT JOIN rent_rules rr USING (city)
  WHERE l.n_fields = 2 AND l.price IS NOT NULL),
group_mean_rent AS (
  SELECT city, district, avg(price) AS price, count(*) AS n_lines FROM clean_rent GROUP BY city, district),
rounded AS (
  SELECT city, district, price, n_lines, price * 100 AS r, floor(price * 100) AS f FROM group_mean_rent),
round_half_even AS (
  SELECT city, district, price,
         (CASE WHEN r - f > 0.5 THEN f + 1 WHEN r - f < 0.5 THEN f
               WHEN CAST(f AS BIGINT) % 2 = 0 THEN f ELSE f + 1 END) / 100 AS price_rounded
  FROM rounded),
district_prices AS (SELECT city, district, price_rounded AS price FROM round_half_even)"""

_PRICED = _BRIDGE + "," + _DISTRICT_PRICES + r""",
attach_prices AS (
  SELECT b.entry_id, b.city, b.district, b.postal_code AS area_id, p.price
  FROM bridge b JOIN district_prices p ON b.city = p.city AND b.district = p.district)"""

_VENUES = r"""
resp AS (
  SELECT *, (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS usable
  FROM venue_responses),
area_points AS (
  SELECT city, area_id, arg_max(lat, (requested_at, response_id)) AS lat,
         arg_max(lon, (requested_at, response_id)) AS lon
  FROM venue_responses GROUP BY city, area_id),
located_pois AS (
  SELECT DISTINCT poi_id, name, lat, lon, category FROM pois WHERE lat IS NOT NULL AND lon IS NOT NULL),
nearby AS (
  SELECT a.city, a.area_id, p.poi_id, p.name AS venue, p.category,
         2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin((radians(p.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(p.lat)) * pow(sin((radians(p.lon) - radians(a.lon)) / 2), 2))))
           AS distance_m
  FROM area_points a, located_pois p),
nearby_pois AS (SELECT * FROM nearby WHERE distance_m <= 500),
capped AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city, area_id ORDER BY distance_m, poi_id) AS INTEGER) AS rank
  FROM nearby_pois QUALIFY rank <= 100),
shares AS (
  SELECT city, area_id, category, count(*) AS n,
         count(*) / sum(count(*)) OVER (PARTITION BY city, area_id) AS share
  FROM capped WHERE category IS NOT NULL GROUP BY city, area_id, category),
vocab AS (
  SELECT category, count(*) AS n_pairs, count(DISTINCT (city, area_id)) AS n_areas,
         CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_index
  FROM capped WHERE category IS NOT NULL GROUP BY category),
top AS (
  SELECT city, area_id, CAST(row_number() OVER (PARTITION BY city, area_id ORDER BY share DESC, category) AS INTEGER) AS rank,
         category, share
  FROM shares QUALIFY rank <= 10)"""

_RANK_NAMES = ["rank_1st", "rank_2nd", "rank_3rd", "rank_4th", "rank_5th",
               "rank_6th", "rank_7th", "rank_8th", "rank_9th", "rank_10th"]
_RANKS = ", ".join(f"max(CASE WHEN rank = {i} THEN category END) AS {n}" for i, n in enumerate(_RANK_NAMES, 1))

# -- bridge and prices -------------------------------------------------------------------

REPLACE_ALL_SQL = "WITH " + _BRIDGE + "\nSELECT entry_id, city, line_no, district, postal_code FROM bridge"

OVERRIDE_RANGES_SQL = r"""
WITH covering AS (
  SELECT d.entry_id, arg_max(r.replacement, (r.rule_order, r.rule_id)) AS replacement
  FROM district_codes d JOIN name_rules r
    ON r.city = d.city AND r.pattern IS NULL AND d.line_no BETWEEN r.line_from AND r.line_to
  GROUP BY d.entry_id)
SELECT d.entry_id, d.city, d.line_no, coalesce(c.replacement, d.district) AS district,
       c.entry_id IS NOT NULL AS changed
FROM district_codes d LEFT JOIN covering c USING (entry_id)"""

DUPLICATE_BRIDGE_ROWS_SQL = "WITH " + _BRIDGE + r"""
SELECT city, district, postal_code, count(*) AS n, list(line_no ORDER BY line_no) AS lines
FROM bridge GROUP BY city, district, postal_code HAVING count(*) >= 2"""

BRIDGE_OVERLAP_SQL = "WITH " + _BRIDGE + r"""
SELECT city, postal_code, count(*) AS n_rows, count(DISTINCT district) AS n_districts,
       list_sort(list_distinct(list(district))) AS districts
FROM bridge GROUP BY city, postal_code"""

READ_RENT_CSV_SQL = "WITH " + _RENT_LINES + r"""
SELECT sheet_id, city, line_no, district, price, (n_fields = 2 AND price IS NOT NULL) AS valid
FROM rent_lines"""

RENT_SHEET_QUARANTINE_SQL = "WITH " + _RENT_LINES + r"""
SELECT sheet_id, city, line_no, raw_line, CASE WHEN n_fields <> 2 THEN 'fields' ELSE 'price' END AS reason
FROM rent_lines WHERE NOT (n_fields = 2 AND price IS NOT NULL)"""

GROUP_MEAN_RENT_SQL = "WITH " + _DISTRICT_PRICES + "\nSELECT city, district, price, n_lines FROM group_mean_rent"

ROUND_HALF_EVEN_SQL = "WITH " + _DISTRICT_PRICES + "\nSELECT city, district, price, price_rounded FROM round_half_even"

DISTRICT_PRICES_SQL = "WITH " + _DISTRICT_PRICES + "\nSELECT city, district, price FROM district_prices"

ATTACH_PRICES_SQL = "WITH " + _PRICED + "\nSELECT entry_id, city, district, area_id, price FROM attach_prices"

CONCAT_LABELS_SQL = "WITH " + _PRICED + r"""
SELECT city, area_id, string_agg(district, '//' ORDER BY district) AS districts, count(*) AS n_rows
FROM attach_prices GROUP BY city, area_id"""

UNPRICED_DISTRICTS_SQL = "WITH " + _PRICED + r""",
priced_codes AS (SELECT DISTINCT city, area_id AS postal_code FROM attach_prices),
unpriced AS (
  SELECT b.* FROM bridge b
  WHERE NOT EXISTS (SELECT 1 FROM district_prices p WHERE p.city = b.city AND p.district = b.district))
SELECT u.city, u.district, count(*) AS n_rows, count(DISTINCT u.postal_code) AS n_codes,
       count(DISTINCT CASE WHEN pc.postal_code IS NULL THEN u.postal_code END) AS lost_codes
FROM unpriced u LEFT JOIN priced_codes pc ON pc.city = u.city AND pc.postal_code = u.postal_code
GROUP BY u.city, u.district"""

UNUSED_RENT_ROWS_SQL = "WITH " + _PRICED + r"""
SELECT p.city, p.district, p.price FROM district_prices p
WHERE NOT EXISTS (SELECT 1 FROM bridge b WHERE b.city = p.city AND b.district = p.district)"""

RENT_SHEET_CHANGES_SQL = "WITH " + _RENT_LINES + r""",
distinct_sheets AS (
  SELECT city, published_at, max(sheet_id) AS sheet_id FROM rent_sheets GROUP BY city, published_at, body),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY published_at DESC, sheet_id DESC) AS pos
  FROM distinct_sheets),
rent_rules AS (
  SELECT city, list(struct_pack(pattern := pattern, replacement := replacement) ORDER BY rule_order, rule_id) AS rules
  FROM name_rules WHERE target = 'rent' GROUP BY city),
clean AS (
  SELECT r.city, r.pos,
         CASE WHEN rr.rules IS NULL THEN l.district ELSE list_reduce(rr.rules,
           lambda acc, x: CASE WHEN x.pattern IS NULL THEN acc
                               ELSE regexp_replace(acc, x.pattern, x.replacement, 'g') END, l.district) END AS district,
         l.price
  FROM rent_lines l JOIN ranked r ON r.sheet_id = l.sheet_id AND r.pos <= 2
  LEFT JOIN rent_rules rr ON rr.city = r.city
  WHERE l.n_fields = 2 AND l.price IS NOT NULL),
means AS (SELECT city, pos, district, avg(price) AS m, avg(price) * 100 AS r, floor(avg(price) * 100) AS f
          FROM clean GROUP BY city, pos, district),
prices AS (
  SELECT city, pos, district,
         (CASE WHEN r - f > 0.5 THEN f + 1 WHEN r - f < 0.5 THEN f
               WHEN CAST(f AS BIGINT) % 2 = 0 THEN f ELSE f + 1 END) / 100 AS price
  FROM means),
two AS (SELECT city FROM ranked GROUP BY city HAVING max(pos) >= 2),
old AS (SELECT city, district, price FROM prices WHERE pos = 2),
new AS (SELECT city, district, price FROM prices WHERE pos = 1)
SELECT coalesce(o.city, n.city) AS city, coalesce(o.district, n.district) AS district,
       o.price AS old_price, n.price AS new_price, n.price - o.price AS change
FROM old o FULL OUTER JOIN new n ON o.city = n.city AND o.district = n.district
WHERE coalesce(o.city, n.city) IN (SELECT city FROM two)"""

LATEST_PLACE_PAGES_SQL = r"""
SELECT page_id, url, country, fetched_at, html, count(*) OVER (PARTITION BY url) AS n_fetches
FROM place_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1"""

GEOCODE_SQL = r"""
WITH wanted AS (SELECT DISTINCT city, country FROM rent_sheets),
best AS (
  SELECT lower(trim(place, ' ')) AS key, country, place_id, lat, lon
  FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY lower(trim(place, ' ')), country
                             ORDER BY population DESC NULLS LAST, place_id) = 1)
SELECT w.city, w.country, b.place_id, b.lat, b.lon
FROM wanted w LEFT JOIN best b ON b.key = lower(trim(w.city, ' ')) AND b.country = w.country"""

# -- venue responses ---------------------------------------------------------------------

_ITEMS = r"""
usable_items AS (
  SELECT response_id, city, area_id, lat, lon, requested_at,
         json_extract(body, '$.response.groups[0].items') AS items
  FROM resp WHERE usable),
flat AS (
  SELECT response_id, city, area_id, lat, lon, requested_at, items,
         unnest(range(CAST(coalesce(json_array_length(items), 0) AS BIGINT))) AS i
  FROM usable_items WHERE json_type(items) = 'ARRAY'),
flat_items AS (
  SELECT response_id, city, area_id, lat, lon, requested_at, CAST(i AS INTEGER) AS item_idx,
         json_extract(items, '$[' || i || '].venue') AS v
  FROM flat)"""

FLATTEN_VENUE_RESPONSES_SQL = "WITH " + _VENUES + "," + _ITEMS + r"""
SELECT response_id, city, area_id, lat, lon, item_idx, v ->> '$.name' AS venue,
       CAST(v -> '$.location.lat' AS DOUBLE) AS venue_lat, CAST(v -> '$.location.lng' AS DOUBLE) AS venue_lon,
       v ->> '$.categories[0].name' AS category
FROM flat_items"""

LATEST_VENUE_RESPONSES_SQL = "WITH " + _VENUES + r"""
SELECT city, area_id,
       arg_max(response_id, (requested_at, response_id)) FILTER (WHERE usable) AS response_id,
       arg_max(requested_at, (requested_at, response_id)) FILTER (WHERE usable) AS requested_at,
       count(*) AS n_requests, count(*) FILTER (WHERE NOT usable) AS n_failed
FROM resp GROUP BY city, area_id HAVING count(*) FILTER (WHERE usable) > 0"""

VENUE_INGEST_SQL = "WITH " + _VENUES + "," + _ITEMS + r""",
chosen AS (
  SELECT city, area_id, arg_max(response_id, (requested_at, response_id)) AS response_id
  FROM resp WHERE usable GROUP BY city, area_id)
SELECT f.city, f.area_id, f.item_idx, f.response_id, f.lat, f.lon, v ->> '$.name' AS venue,
       CAST(v -> '$.location.lat' AS DOUBLE) AS venue_lat, CAST(v -> '$.location.lng' AS DOUBLE) AS venue_lon,
       v ->> '$.categories[0].name' AS category
FROM flat_items f JOIN chosen c USING (response_id)"""

# -- spatial and profiles ----------------------------------------------------------------

NEARBY_POIS_SQL = "WITH " + _VENUES + "\nSELECT city, area_id, poi_id, distance_m FROM nearby_pois"

NEARBY_POIS_CAPPED_SQL = "WITH " + _VENUES + "\nSELECT city, area_id, poi_id, distance_m, rank, venue, category FROM capped"

NEAREST_VENUE_SQL = "WITH " + _VENUES + r"""
SELECT city, area_id, arg_min(poi_id, (distance_m, poi_id)) AS poi_id, min(distance_m) AS distance_m
FROM nearby GROUP BY city, area_id"""

AREA_VENUE_COUNTS_SQL = "WITH " + _VENUES + r""",
w AS (SELECT city, area_id, count(*) AS n FROM nearby_pois GROUP BY city, area_id),
k AS (SELECT city, area_id, count(*) AS n, count(DISTINCT category) AS c FROM capped GROUP BY city, area_id)
SELECT a.city, a.area_id, coalesce(w.n, 0) AS n_within, coalesce(k.n, 0) AS n_kept, coalesce(k.c, 0) AS n_categories
FROM area_points a LEFT JOIN w USING (city, area_id) LEFT JOIN k USING (city, area_id)"""

CATEGORY_SHARES_SQL = "WITH " + _VENUES + "\nSELECT city, area_id, category, n, share FROM shares"

CATEGORY_VOCABULARY_SQL = "WITH " + _VENUES + "\nSELECT category, n_pairs, n_areas, category_index FROM vocab"

ONE_HOT_SQL = "WITH " + _VENUES + r"""
SELECT c.city, c.area_id, c.poi_id, c.category, v.category_index,
       CAST((SELECT count(*) FROM vocab) AS INTEGER) AS vocab_size
FROM capped c JOIN vocab v USING (category)"""

TOP_CATEGORIES_SQL = "WITH " + _VENUES + "\nSELECT city, area_id, rank, category, share FROM top"

TOP_CATEGORIES_PADDED_SQL = "WITH " + _VENUES + r""",
areas AS (SELECT DISTINCT city, area_id FROM shares),
full_grid AS (
  SELECT a.city, a.area_id, v.category, coalesce(s.share, 0.0) AS share
  FROM areas a CROSS JOIN vocab v
  LEFT JOIN shares s ON s.city = a.city AND s.area_id = a.area_id AND s.category = v.category)
SELECT city, area_id, CAST(row_number() OVER (PARTITION BY city, area_id ORDER BY share DESC, category) AS INTEGER) AS rank,
       category, share
FROM full_grid QUALIFY rank <= 10"""

RANKING_WIDE_SQL = "WITH " + _VENUES + "\nSELECT city, area_id, " + _RANKS + "\nFROM top GROUP BY city, area_id"

_FIXED_CENTROIDS = r""",
profiled AS (SELECT DISTINCT city, area_id FROM shares),
cent AS (
  SELECT city AS c_city, area_id AS c_area, CAST(row_number() OVER (ORDER BY city, area_id) - 1 AS INTEGER) AS cluster
  FROM profiled QUALIFY cluster < 5),
ac AS (SELECT p.city, p.area_id, c.* FROM profiled p CROSS JOIN cent c),
cats AS (
  SELECT ac.city, ac.area_id, ac.cluster, ac.c_city, ac.c_area, s.category
  FROM ac JOIN shares s ON s.city = ac.city AND s.area_id = ac.area_id
  UNION
  SELECT ac.city, ac.area_id, ac.cluster, ac.c_city, ac.c_area, s.category
  FROM ac JOIN shares s ON s.city = ac.c_city AND s.area_id = ac.c_area),
dist AS (
  SELECT k.city, k.area_id, k.cluster,
         list_sum(list(pow(coalesce(sa.share, 0.0) - coalesce(sc.share, 0.0), 2) ORDER BY k.category)) AS distance
  FROM cats k
  LEFT JOIN shares sa ON sa.city = k.city AND sa.area_id = k.area_id AND sa.category = k.category
  LEFT JOIN shares sc ON sc.city = k.c_city AND sc.area_id = k.c_area AND sc.category = k.category
  GROUP BY k.city, k.area_id, k.cluster),
assigned AS (
  SELECT city, area_id, arg_min(cluster, (distance, cluster)) AS cluster, min(distance) AS distance
  FROM dist GROUP BY city, area_id)"""

ASSIGN_SEGMENTS_SQL = "WITH " + _VENUES + _FIXED_CENTROIDS + "\nSELECT city, area_id, cluster, distance FROM assigned"

# -- POIs --------------------------------------------------------------------------------

POI_DEDUP_SQL = "SELECT DISTINCT poi_id, name, lat, lon, category, updated_at FROM pois"

POI_QUARANTINE_SQL = r"""
SELECT poi_id, name, lat, lon,
  CASE WHEN lat IS NULL OR lon IS NULL THEN 'null_position'
       WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'out_of_range'
       WHEN lat = 0.0 AND lon = 0.0 THEN 'zero_position'
       WHEN trim(coalesce(name, ''), ' ') = '' THEN 'empty_name' END AS reason
FROM (SELECT DISTINCT poi_id, name, lat, lon FROM pois)
WHERE reason IS NOT NULL"""

_POI_MERGE = r"""
base AS (SELECT DISTINCT poi_id, name, lat, lon, category, updated_at FROM pois),
changes AS (SELECT DISTINCT * FROM poi_changes {where}),
winner AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY poi_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT b.poi_id, b.name, b.lat, b.lon, b.category, b.updated_at
FROM base b WHERE NOT EXISTS (SELECT 1 FROM winner w WHERE w.poi_id = b.poi_id)
UNION ALL
SELECT poi_id, name, lat, lon, category, changed_at AS updated_at FROM winner WHERE op = 'upsert'"""

POI_UPSERT_SQL = "WITH " + _POI_MERGE.format(where="")

POI_SNAPSHOT_ASOF_SQL = "WITH " + _POI_MERGE.format(
    where="WHERE changed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'"
)

# -- streams: the maintained tables equal the batch answers over the whole feed -------------

POI_STATE_STREAM_SQL = POI_UPSERT_SQL

VENUE_INGEST_STREAM_SQL = VENUE_INGEST_SQL

CHANGE_VOLUME_STREAM_SQL = r"""
WITH changes AS (SELECT DISTINCT * FROM poi_changes)
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, op, count(DISTINCT change_id) AS n_changes,
       count(DISTINCT poi_id) AS n_pois,
       count(*) FILTER (WHERE epoch(received_at) - epoch(changed_at) > 3600) AS n_late
FROM changes GROUP BY 1, 2"""

PROFILE_REFRESH_STREAM_SQL = "WITH " + _POI_MERGE.format(where="").replace(
    "\nSELECT b.poi_id, b.name", ",\ncurrent_pois AS (SELECT b.poi_id, b.name", 1
).rstrip() + ")," + _VENUES.replace(
    "FROM pois WHERE lat IS NOT NULL AND lon IS NOT NULL", "FROM current_pois WHERE lat IS NOT NULL AND lon IS NOT NULL"
) + "\nSELECT city, area_id, category, n, share FROM shares"

# -- directory pages ---------------------------------------------------------------------

_CLEAN_CELL = r"""trim(regexp_replace(
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      regexp_replace({x}, '<[^>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)),
      '&copy;', chr(169)), '&uuml;', chr(252)), '&ouml;', chr(246)), '&auml;', chr(228)), '&amp;', '&'),
    '\s+', ' ', 'g'))"""

_PAGE_TABLES = r"""
visible AS (
  SELECT page_id, regexp_replace(regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
                                 '(?is)<script\b.*?(</script\s*>|$)', '', 'g') AS v
  FROM {pages}),
page_tables AS (
  SELECT page_id, unnest(t) AS tbl, unnest(range(len(t))) AS table_idx
  FROM (SELECT page_id, regexp_extract_all(v, '(?is)<table\b[^>]*>(.*?)(?:</table\s*>|$)', 1) AS t FROM visible)),
table_rows AS (
  SELECT page_id, table_idx, unnest(r[2:]) AS row_html, unnest(range(len(r) - 1)) AS row_idx
  FROM (SELECT page_id, table_idx, string_split_regex(tbl, '(?i)<tr\b[^>]*>') AS r FROM page_tables)),
row_pieces AS (
  SELECT page_id, table_idx, row_idx,
         string_split_regex(regexp_replace(row_html, '(?is)</tr\s*>.*$', ''), '(?i)<t[dh]\b')[2:] AS pieces
  FROM table_rows),
html_rows AS (
  SELECT page_id, CAST(table_idx AS INTEGER) AS table_idx, CAST(row_idx AS INTEGER) AS row_idx,
         flatten(list_transform(pieces, lambda p:
           list_transform(range(least(greatest(coalesce(TRY_CAST(regexp_extract(regexp_extract(p, '^([^>]*)>', 1),
                                   '(?i)\bcolspan\s*=\s*["'']?\s*([0-9]+)', 1) AS INTEGER), 1), 1), 1000)),
                          lambda i: """ + _CLEAN_CELL.format(
    x=r"regexp_replace(regexp_replace(p, '^[^>]*>', ''), '(?is)</t[dh]\s*>.*$', '')"
) + r"""))) AS cells
  FROM row_pieces)"""

_LATEST_PAGES = r"""
latest_pages AS (
  SELECT * FROM place_pages
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1)"""

_RECORDS = r"""
records AS (
  SELECT page_id, CAST((row_idx - 1) // 2 AS INTEGER) AS record_idx,
         first(cells) FILTER (WHERE (row_idx - 1) % 2 = 0) AS r1,
         first(cells) FILTER (WHERE (row_idx - 1) % 2 = 1) AS r2
  FROM html_rows WHERE table_idx = 2 AND row_idx >= 1
  GROUP BY page_id, (row_idx - 1) // 2)"""

_FOLD_COLUMNS = ", ".join(
    f"concat_ws(' ', NULLIF(r1[{i + 1}], ''), NULLIF(r2[{i + 1}], '')) AS {name}"
    for i, name in enumerate(["counter", "place", "code", "country_name", "admin1", "admin2", "admin3", "admin4"])
)

_PLACE_ROWS = r"""
place_rules AS (
  SELECT list(struct_pack(pattern := pattern, replacement := replacement) ORDER BY city, rule_order, rule_id) AS rules
  FROM name_rules WHERE target = 'place'),
place_rows AS (
  SELECT page_id, record_idx,
         CASE WHEN rules IS NULL OR len(rules) = 0 THEN r1[2] ELSE list_reduce(rules,
           lambda acc, x: regexp_replace(acc, x.pattern, x.replacement, 'g'), r1[2]) END AS city,
         r1[3] AS area_id,
         regexp_extract(r2[1], '^\s*(\S+?)\s*/\s*(\S+?)\s*$', 1) AS lat_t,
         regexp_extract(r2[1], '^\s*(\S+?)\s*/\s*(\S+?)\s*$', 2) AS lon_t
  FROM records, place_rules),
place_points AS (
  SELECT page_id, record_idx, city, area_id,
         CASE WHEN ok THEN CAST(lat_t AS DOUBLE) END AS lat, CASE WHEN ok THEN CAST(lon_t AS DOUBLE) END AS lon
  FROM (SELECT *, coalesce(regexp_matches(lat_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                           AND regexp_matches(lon_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false) AS ok
        FROM place_rows))"""

_AREA_GEO = _LATEST_PAGES + "," + _PAGE_TABLES.format(pages="latest_pages") + "," + _RECORDS + "," + _PLACE_ROWS + r""",
area_geo AS (
  SELECT city, area_id, arg_min(lat, (page_id, record_idx)) AS lat, arg_min(lon, (page_id, record_idx)) AS lon,
         min(page_id) AS page_id
  FROM place_points GROUP BY city, area_id)"""

_AREA_PRICES = _PRICED + "," + _AREA_GEO + r""",
area_prices AS (
  SELECT p.city, p.area_id, p.districts, p.price, g.lat, g.lon
  FROM (SELECT city, area_id, string_agg(district, '//' ORDER BY district) AS districts, avg(price) AS price
        FROM attach_prices GROUP BY city, area_id) p
  JOIN area_geo g ON g.city = p.city AND g.area_id = p.area_id)"""

EXTRACT_HTML_TABLES_SQL = "WITH " + _PAGE_TABLES.format(pages="place_pages") + "\nSELECT page_id, table_idx, row_idx, cells FROM html_rows"

FOLD_ROWS_SQL = "WITH " + _LATEST_PAGES + "," + _PAGE_TABLES.format(pages="latest_pages") + "," + _RECORDS + (
    "\nSELECT page_id, record_idx, " + _FOLD_COLUMNS + " FROM records"
)

_SPLIT = r"""
folded AS (SELECT page_id, record_idx, replace(""" + "concat_ws(' ', NULLIF(r1[2], ''), NULLIF(r2[2], ''))" + r""", '/', ' ') AS p,
                  replace(""" + "concat_ws(' ', NULLIF(r1[3], ''), NULLIF(r2[3], ''))" + r""", '/', ' ') AS c FROM records),
split_fields AS (
  SELECT page_id, record_idx, split_part(p, ' ', 1) AS city,
         CASE WHEN strpos(p, ' ') > 0 THEN split_part(p, ' ', 2) END AS lat_text,
         CASE WHEN regexp_matches(p, '^[^ ]* [^ ]* ') THEN regexp_extract(p, '^[^ ]* [^ ]* ((?s).*)$', 1) END AS lon_text,
         split_part(c, ' ', 1) AS code_text
  FROM folded)"""

SPLIT_FIELDS_SQL = "WITH " + _LATEST_PAGES + "," + _PAGE_TABLES.format(pages="latest_pages") + "," + _RECORDS + "," + _SPLIT + (
    "\nSELECT page_id, record_idx, city, lat_text, lon_text, code_text FROM split_fields"
)

CAST_COLUMNS_SQL = "WITH " + _LATEST_PAGES + "," + _PAGE_TABLES.format(pages="latest_pages") + "," + _RECORDS + "," + _SPLIT + r""",
typed AS (
  SELECT page_id, record_idx,
    CASE WHEN regexp_matches(lat_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(lat_text AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(lon_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(lon_text AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(code_text, '^[+-]?[0-9]+$') THEN TRY_CAST(code_text AS INTEGER) END AS code,
    lat_text, lon_text, code_text
  FROM split_fields),
checked AS (
  SELECT *, (lat_text IS NULL OR lat IS NOT NULL) AND (lon_text IS NULL OR lon IS NOT NULL)
            AND (code_text IS NULL OR code IS NOT NULL) AS valid
  FROM typed)
SELECT page_id, record_idx, CASE WHEN valid THEN lat END AS lat, CASE WHEN valid THEN lon END AS lon,
       CASE WHEN valid THEN code END AS code, valid
FROM checked"""

AREA_GEO_SQL = "WITH " + _AREA_GEO + "\nSELECT city, area_id, lat, lon, page_id FROM area_geo"

AREA_GEO_CONFLICTS_SQL = "WITH " + _PAGE_TABLES.format(pages="place_pages") + "," + _RECORDS + "," + _PLACE_ROWS + r""",
pts AS (SELECT DISTINCT city, area_id, lat, lon FROM place_points WHERE lat IS NOT NULL AND lon IS NOT NULL),
n AS (SELECT city, area_id, count(*) AS n_records FROM place_points GROUP BY city, area_id),
shift AS (
  SELECT a.city, a.area_id, count(DISTINCT (a.lat, a.lon)) AS n_points,
         max(2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))))
           AS max_shift_m
  FROM pts a JOIN pts b ON a.city = b.city AND a.area_id = b.area_id
  GROUP BY a.city, a.area_id)
SELECT s.city, s.area_id, n.n_records, s.n_points, s.max_shift_m
FROM shift s JOIN n USING (city, area_id) WHERE s.n_points >= 2"""

CITY_AREAS_SQL = "WITH " + _AREA_GEO + r"""
SELECT city, area_id, lat, lon, page_id FROM area_geo WHERE city IN (SELECT city FROM rent_sheets)"""

AREA_PRICES_SQL = "WITH " + _AREA_PRICES + "\nSELECT city, area_id, districts, price, lat, lon FROM area_prices"

LOCATED_PRICES_SQL = "WITH " + _PRICED + "," + _AREA_GEO + r"""
SELECT a.entry_id, a.city, a.area_id, a.district, a.price, g.lat, g.lon
FROM attach_prices a JOIN area_geo g ON g.city = a.city AND g.area_id = a.area_id"""

SORTED_PREVIEW_SQL = "WITH " + _AREA_PRICES + r"""
SELECT city, area_id, districts, price, lat, lon FROM area_prices ORDER BY city, area_id LIMIT 5"""

_FIXED_SEGMENTS = _AREA_PRICES + "," + _VENUES + _FIXED_CENTROIDS + r""",
ranks AS (SELECT city, area_id, """ + _RANKS + r""" FROM top GROUP BY city, area_id),
attach_segments AS (
  SELECT p.city, p.area_id, p.districts, p.price, p.lat, p.lon, a.cluster, """ + ", ".join(
    f"r.{n}" for n in _RANK_NAMES
) + r"""
  FROM area_prices p LEFT JOIN assigned a USING (city, area_id) LEFT JOIN ranks r USING (city, area_id))"""

ATTACH_SEGMENTS_SQL = "WITH " + _FIXED_SEGMENTS + "\nSELECT * FROM attach_segments"

CLUSTER_MEMBERS_SQL = "WITH " + _FIXED_SEGMENTS + (
    "\nSELECT city, area_id, cluster, " + ", ".join(_RANK_NAMES) + " FROM attach_segments WHERE cluster IS NOT NULL"
)

CLUSTER_MEAN_PRICE_SQL = "WITH " + _FIXED_SEGMENTS + r"""
SELECT s.cluster, avg(a.price) AS mean_price, count(*) AS n_rows
FROM attach_prices a JOIN attach_segments s ON s.city = a.city AND s.area_id = a.area_id
WHERE s.cluster IS NOT NULL GROUP BY s.cluster"""

CLUSTER_MEAN_PRICE_BY_AREA_SQL = "WITH " + _FIXED_SEGMENTS + r"""
SELECT cluster, avg(price) AS mean_price, count(*) AS n_areas
FROM attach_segments WHERE cluster IS NOT NULL GROUP BY cluster"""

CLUSTER_VENUE_COUNTS_SQL = "WITH " + _FIXED_SEGMENTS + r"""
SELECT s.cluster, count(c.venue) AS n_venues
FROM capped c JOIN attach_segments s ON s.city = c.city AND s.area_id = c.area_id
WHERE s.cluster IS NOT NULL GROUP BY s.cluster"""

CLUSTER_TOP_CATEGORIES_SQL = "WITH " + _FIXED_SEGMENTS + r""",
counts AS (
  SELECT s.cluster, c.category, count(*) AS n
  FROM capped c JOIN attach_segments s ON s.city = c.city AND s.area_id = c.area_id
  WHERE s.cluster IS NOT NULL AND c.category IS NOT NULL GROUP BY s.cluster, c.category)
SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY n DESC, category) AS INTEGER) AS rank,
       category, n, n / sum(n) OVER (PARTITION BY cluster) AS share
FROM counts QUALIFY rank <= 5"""

MARKER_LABEL_SQL = "WITH " + _FIXED_SEGMENTS + r"""
SELECT city, area_id, area_id || ' Cluster ' || CAST(cluster AS VARCHAR) AS label FROM attach_segments"""

CLUSTER_COLOUR_SQL = "WITH " + _FIXED_SEGMENTS + r"""
SELECT city, area_id, cluster,
       (['#8000ff', '#00b5eb', '#80ffb4', '#ffb360', '#ff0000'])[((cluster - 1) % 5 + 5) % 5 + 1] AS colour
FROM attach_segments"""

CITY_SUMMARY_SQL = "WITH " + _AREA_PRICES + "," + _VENUES + r"""
SELECT d.city, d.n_codes, coalesce(p.n, 0) AS n_priced, p.m AS mean_price,
       coalesce(s.n, 0) AS n_profiled, coalesce(c.n, 0) AS n_pairs
FROM (SELECT city, count(DISTINCT postal_code) AS n_codes FROM district_codes GROUP BY city) d
LEFT JOIN (SELECT city, count(*) AS n, avg(price) AS m FROM area_prices GROUP BY city) p USING (city)
LEFT JOIN (SELECT city, count(DISTINCT area_id) AS n FROM shares GROUP BY city) s USING (city)
LEFT JOIN (SELECT city, count(*) AS n FROM capped GROUP BY city) c USING (city)"""

TABLE_SHAPE_SQL = "WITH " + _AREA_PRICES + "," + _VENUES + r"""
SELECT 'area_geo' AS table_name, count(*) AS n_rows, 5 AS n_cols FROM area_geo
UNION ALL SELECT 'district_prices', count(*), 3 FROM district_prices
UNION ALL SELECT 'area_prices', count(*), 6 FROM area_prices
UNION ALL SELECT 'nearby_pois_capped', count(*), 7 FROM capped
UNION ALL SELECT 'category_shares', count(*), 5 FROM shares"""

# -- comparisons ---------------------------------------------------------------------------

AREA_RENT_OUTLIERS_SQL = "WITH seg AS (" + ATTACH_SEGMENTS_SQL + r"""),
stats AS (
  SELECT city, cluster, avg(price) AS m, stddev_pop(price) AS s, count(*) AS n
  FROM seg WHERE cluster IS NOT NULL GROUP BY city, cluster),
scored AS (
  SELECT g.city, g.area_id, g.cluster, g.price, t.m AS cluster_mean, CASE WHEN t.s < 1e-9 THEN 0 ELSE t.s END AS cluster_sd,
         t.n AS n_areas, CASE WHEN t.s >= 1e-9 THEN round((g.price - t.m) / t.s, 6) END AS z_score
  FROM seg g JOIN stats t ON t.city = g.city AND t.cluster = g.cluster)
SELECT *, coalesce(z_score > 2 OR z_score < -2, false) AS outlier FROM scored"""

AREA_RENT_ESTIMATES_SQL = "WITH " + _VENUES + ", priced AS (" + AREA_PRICES_SQL + r"""),
areas AS (SELECT DISTINCT city, area_id FROM shares),
pairs AS (
  SELECT a.city, a.area_id, p.area_id AS other, p.price
  FROM areas a JOIN areas b USING (city) JOIN priced p ON p.city = b.city AND p.area_id = b.area_id
  WHERE a.area_id <> b.area_id),
gaps AS (
  SELECT x.city, x.area_id, x.other, x.price,
         round((SELECT sum(pow(coalesce(s.share, 0) - coalesce(t.share, 0), 2))
                FROM (SELECT category, share FROM shares WHERE city = x.city AND area_id = x.area_id) s
                FULL JOIN (SELECT category, share FROM shares WHERE city = x.city AND area_id = x.other) t USING (category)), 12) AS d
  FROM pairs x),
best AS (
  SELECT * FROM gaps QUALIFY row_number() OVER (PARTITION BY city, area_id ORDER BY d, other) <= 5),
found AS (
  SELECT city, area_id, avg(price) AS estimate, list(other ORDER BY d, other) AS comparables FROM best GROUP BY city, area_id)
SELECT a.city, a.area_id, p.price, f.estimate, coalesce(f.comparables, []) AS comparables
FROM areas a LEFT JOIN priced p USING (city, area_id) LEFT JOIN found f USING (city, area_id)"""

VENUE_SOURCE_CHECK_SQL = "WITH " + _VENUES + ", found AS (" + VENUE_INGEST_SQL + r"""),
found_shares AS (
  SELECT city, area_id, category, count(*) / sum(count(*)) OVER (PARTITION BY city, area_id) AS share
  FROM found WHERE category IS NOT NULL GROUP BY city, area_id, category),
gaps AS (
  SELECT city, area_id, round(sum(pow(coalesce(s.share, 0) - coalesce(f.share, 0), 2)), 12) AS d
  FROM shares s FULL JOIN found_shares f USING (city, area_id, category)
  GROUP BY city, area_id HAVING count(s.share) > 0 AND count(f.share) > 0)
SELECT a.city, a.area_id,
       (SELECT count(*) FROM found f WHERE f.city = a.city AND f.area_id = a.area_id) AS n_service,
       (SELECT count(*) FROM found f WHERE f.city = a.city AND f.area_id = a.area_id AND f.venue IN (
          SELECT n.venue FROM nearby_pois n WHERE n.city = a.city AND n.area_id = a.area_id)) AS n_found,
       (SELECT count(*) FROM nearby_pois n WHERE n.city = a.city AND n.area_id = a.area_id) AS n_pois,
       g.d AS profile_distance
FROM area_points a LEFT JOIN gaps g ON g.city = a.city AND g.area_id = a.area_id"""

DISTRICT_PRICE_COVERAGE_SQL = "WITH " + _PRICED + r""",
steps AS (
  SELECT d.entry_id, d.city, d.postal_code, br.rule_ids, list_transform(range(len(br.rules) + 1), lambda n:
           list_reduce(br.rules[1:n], lambda acc, x:
             CASE WHEN x.pattern IS NOT NULL THEN regexp_replace(acc, x.pattern, x.replacement, 'g')
                  WHEN d.line_no BETWEEN x.line_from AND x.line_to THEN x.replacement ELSE acc END, d.district)) AS texts
  FROM district_codes d JOIN (
    SELECT city, r.rules, (SELECT list(rule_id ORDER BY rule_order, rule_id) FROM name_rules n
                           WHERE n.city = r.city AND n.target = 'bridge') AS rule_ids FROM bridge_rules r) br USING (city)),
acted AS (
  SELECT entry_id, city, postal_code, rule_id FROM (
    SELECT *, unnest(rule_ids) AS rule_id, unnest(range(len(rule_ids))) AS i FROM steps) WHERE texts[i + 1] <> texts[i + 2]),
priced AS (SELECT entry_id, city, area_id AS postal_code FROM attach_prices),
used AS (
  SELECT p.city, p.postal_code, a.rule_id FROM priced p LEFT JOIN acted a USING (entry_id)),
cities AS (
  SELECT city, count(DISTINCT d.postal_code) AS n_listed, count(DISTINCT p.postal_code) AS n_priced
  FROM district_codes d LEFT JOIN priced p USING (city, entry_id) GROUP BY city),
listed AS (
  SELECT city, NULL AS rule_id FROM cities
  UNION ALL SELECT city, rule_id FROM name_rules WHERE target = 'bridge' AND city IN (SELECT city FROM cities))
SELECT l.city, l.rule_id,
       (SELECT count(DISTINCT u.postal_code) FROM used u
        WHERE u.city = l.city AND u.rule_id IS NOT DISTINCT FROM l.rule_id) AS n_codes,
       c.n_listed, c.n_priced, c.n_priced / c.n_listed AS priced_share
FROM listed l JOIN cities c USING (city)"""

AREA_VENUE_HISTORY_SQL = r"""
WITH changes AS (SELECT DISTINCT * FROM poi_changes),
months AS (SELECT DISTINCT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month FROM changes),
ends AS (SELECT month FROM months UNION ALL SELECT DATE '1900-01-01'),
seen AS (
  SELECT e.month, c.* FROM ends e JOIN changes c
    ON CAST(date_trunc('month', c.changed_at AT TIME ZONE 'UTC') AS DATE) <= e.month
  QUALIFY row_number() OVER (PARTITION BY e.month, c.poi_id ORDER BY changed_at DESC, change_id DESC) = 1),
base AS (SELECT DISTINCT poi_id, lat, lon, category FROM pois),
monthly AS (
  SELECT e.month, b.* FROM ends e CROSS JOIN base b
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.month = e.month AND s.poi_id = b.poi_id)
  UNION ALL SELECT month, poi_id, lat, lon, category FROM seen WHERE op = 'upsert'),
area_points AS (
  SELECT city, area_id, arg_max(lat, (requested_at, response_id)) AS lat, arg_max(lon, (requested_at, response_id)) AS lon
  FROM venue_responses GROUP BY city, area_id),
near AS (
  SELECT a.city, a.area_id, m.month, m.poi_id, m.category FROM area_points a JOIN monthly m
    ON m.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
  WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(m.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(m.lat)) * pow(sin((radians(m.lon) - radians(a.lon)) / 2), 2)))) <= 500),
pois_near AS (
  SELECT city, area_id, month, list(poi_id) AS ids, count(DISTINCT category) AS kinds FROM near GROUP BY city, area_id, month),
grid AS (
  SELECT a.city, a.area_id, e.month, coalesce(p.ids, []) AS ids, coalesce(p.kinds, 0) AS kinds
  FROM area_points a CROSS JOIN ends e LEFT JOIN pois_near p USING (city, area_id, month)),
pairs AS (SELECT *, lag(ids) OVER (PARTITION BY city, area_id ORDER BY month) AS earlier FROM grid)
SELECT city, area_id, month, len(ids) AS n_venues, kinds AS n_categories,
       len(ids) - len(list_intersect(ids, earlier)) AS n_added, len(earlier) - len(list_intersect(ids, earlier)) AS n_gone
FROM pairs WHERE earlier IS NOT NULL"""

DISTRICT_PROFILES_SQL = f"""
WITH bridge AS ({REPLACE_ALL_SQL}), price AS ({DISTRICT_PRICES_SQL}), near AS ({NEARBY_POIS_SQL}),
category_of AS (SELECT DISTINCT poi_id, category FROM pois),
venue AS (SELECT DISTINCT b.city, b.district, n.poi_id, c.category FROM bridge b JOIN near n ON n.city = b.city AND n.area_id = b.postal_code JOIN category_of c USING (poi_id)),
counted AS (SELECT city, district, category, count(*) AS n FROM venue GROUP BY ALL),
top AS (SELECT city, district, sum(n)::BIGINT AS n_venues, coalesce((list(category ORDER BY n DESC, category) FILTER (category IS NOT NULL))[1:10], []) AS tops FROM counted GROUP BY ALL)
SELECT d.city, d.district, p.price, d.n_areas, coalesce(t.n_venues, 0) AS n_venues, coalesce(t.tops, []) AS top_categories
FROM (SELECT city, district, count(DISTINCT postal_code) AS n_areas FROM bridge GROUP BY ALL) d
LEFT JOIN price p ON p.city = d.city AND p.district = d.district LEFT JOIN top t ON t.city = d.city AND t.district = d.district
"""

CATEGORY_RENT_LINKS_SQL = f"""
WITH price AS ({AREA_PRICES_SQL}), share AS ({CATEGORY_SHARES_SQL}),
area AS (SELECT city, area_id, price FROM price SEMI JOIN share USING (city, area_id)),
pair AS (SELECT a.city, c.category, a.price, coalesce(s.share, 0) AS share, s.share IS NOT NULL AS has
         FROM area a JOIN (SELECT DISTINCT city, category FROM share SEMI JOIN area USING (city, area_id)) c USING (city) LEFT JOIN share s ON s.city = a.city AND s.area_id = a.area_id AND s.category = c.category)
SELECT city, category, count(*) AS n_areas, count(*) FILTER (has) AS n_with, avg(price) FILTER (has) AS mean_with, avg(price) FILTER (NOT has) AS mean_without,
       CASE WHEN count(*) >= 3 AND var_pop(price) >= 1e-12 AND var_pop(share) >= 1e-12 THEN round(corr(price, share), 6) END AS correlation
FROM pair GROUP BY city, category
"""

BEST_VALUE_AREAS_SQL = "WITH price AS (" + AREA_PRICES_SQL + "), venue AS (" + AREA_VENUE_COUNTS_SQL + r"""),
area AS (SELECT city, area_id, price, round(price, 6) AS p, n_within AS w, n_categories AS c FROM price JOIN venue USING (city, area_id)),
beats AS (SELECT a.city, a.area_id AS winner, b.area_id AS loser FROM area a JOIN area b
          ON a.city = b.city AND a.p <= b.p AND a.w >= b.w AND a.c >= b.c AND (a.p < b.p OR a.w > b.w OR a.c > b.c))
SELECT city, area_id, price, w AS n_within, c AS n_categories,
       (SELECT count(*) FROM beats x WHERE x.city = a.city AND x.winner = a.area_id) AS n_beaten
FROM area a WHERE NOT EXISTS (SELECT 1 FROM beats x WHERE x.city = a.city AND x.loser = a.area_id)"""
