"""Common table expressions and SQL fragments shared by the DuckDB reference queries."""

LABELLED_FACT_CTE = """
region_labels AS (SELECT cdregion, min(region) AS region FROM dimregions WHERE cdregion IS NOT NULL GROUP BY 1),
source_labels AS (
    SELECT cddatasource, min(datasource) AS datasource FROM dimdatasources WHERE cddatasource IS NOT NULL GROUP BY 1),
labelled AS (
    SELECT f.cdregion, r.region, f.cddatasource, s.datasource, f.datetime, f.count_trips, r.cdregion AS known_region
    FROM facttrips f
    LEFT JOIN region_labels r ON r.cdregion = f.cdregion
    LEFT JOIN source_labels s ON s.cddatasource = f.cddatasource)"""

TOP_REGIONS_CTE = """
top_regions AS (
    SELECT known_region AS cdregion, region, count(*) AS row_count FROM labelled GROUP BY 1, 2
    ORDER BY 3 DESC, 2 NULLS LAST, 1 NULLS LAST LIMIT 2)"""

TRIP_COLUMNS = "region, datasource, datetime, origin_lat, origin_lon, destination_lat, destination_lon"

KEYED_TRIPS_CTE = """
keyed AS (
    SELECT *, sha256(lower(region)) AS cdregion, sha256(lower(datasource)) AS cddatasource,
           date_trunc('hour', datetime) AS trip_hour
    FROM trips),
trip_cells AS (SELECT cdregion, cddatasource, trip_hour AS datetime, count(*) AS count_trips FROM keyed GROUP BY ALL)"""

HISTORY_CELLS_CTE = """
history AS (
    SELECT batch_id, sha256(lower(region)) AS cdregion, sha256(lower(datasource)) AS cddatasource,
           date_trunc('hour', datetime) AS datetime, count(*) AS own
    FROM raw_history GROUP BY 1, 2, 3, 4),
compared AS (
    SELECT cdregion, cddatasource, datetime, coalesce(sum(count_trips), 0)::BIGINT AS stored_trips,
           coalesce(sum(own), 0)::BIGINT AS raw_trips
    FROM (SELECT * FROM facttrips UNION ALL BY NAME SELECT * FROM history) GROUP BY 1, 2, 3)"""

BATCH_CONTENTS_CTE = f"""
contents AS (SELECT batch_id, list_sort(list(row({TRIP_COLUMNS}))) AS content FROM trips GROUP BY 1),
repeats AS (SELECT batch_id, nullif(min(batch_id) OVER (PARTITION BY content), batch_id) AS same_as FROM contents)"""

STAGE_EVENTS_CTE = """
messages(comments, stage, kind) AS (VALUES
    ('Running Raw Layer', 'raw', 'start'),
    ('RAW Layer runs successfully!', 'raw', 'success'),
    ('Running Dim Layer - DIMREGIONS', 'dimregions', 'start'),
    ('Dimregions Layer runs successfully!', 'dimregions', 'success'),
    ('Running Dim Layer - DIMDATASOURCES', 'dimdatasources', 'start'),
    ('Dimdatasources Layer runs successfully!', 'dimdatasources', 'success'),
    ('Running Fact Layer', 'fact', 'start'),
    ('Fact Layer runs successfully!', 'fact', 'success'),
    ('Facttrips Layer runs successfully!', 'fact', 'success')),
stage_events AS (SELECT DISTINCT * FROM trips_load JOIN messages USING (comments))"""

ATTEMPTS_CTE = f"""{STAGE_EVENTS_CTE},
cutoffs AS (
    SELECT *, min(datetime) FILTER (kind = 'success') OVER (PARTITION BY hashid, stage) AS success FROM stage_events),
attempts AS (
    SELECT hashid, stage, min(datetime) AS first_start,
           (epoch_us(min(success)) - epoch_us(max(datetime) FILTER (datetime <= success))) / 1e6 AS seconds
    FROM cutoffs WHERE kind = 'start' GROUP BY 1, 2)"""

UPLOAD_TIME_EXPR = r"""CASE WHEN regexp_full_match(batch_id, '\d{4}-\d\d-\d\d \d\d-\d\d-\d\d')
    THEN try_strptime(batch_id, '%Y-%m-%d %H-%M-%S') END"""


def members(label: str) -> str:
    """Build the ``<label>_members`` CTE: one row per surrogate key, with the minimum label from its first batch."""
    return f"""
{label}_members AS (
    SELECT sha256(lower({label})) AS cd{label}, first({label} ORDER BY batch_id, {label}) AS {label},
           min(batch_id) AS first_batch, count(*) AS trips
    FROM trips WHERE {label} IS NOT NULL GROUP BY 1)"""


def surviving_keys_cte(label: str) -> str:
    """Build the ``<label>_survivors`` CTE, mapping each labelled key to the canonical key for its normalized label."""
    return f"""
{label}_survivors AS (
    SELECT cd{label}, first_value(cd{label}) OVER (
        PARTITION BY nfc_normalize(trim(lower(label), ' ')) ORDER BY coalesce(trips, 0) DESC, cd{label}) AS new_{label}
    FROM (SELECT cd{label}, min({label}) AS label FROM dim{label}s GROUP BY 1)
    LEFT JOIN (SELECT cd{label}, sum(count_trips) AS trips FROM facttrips GROUP BY 1) USING (cd{label})
    WHERE cd{label} IS NOT NULL AND label IS NOT NULL)"""


def has_valid_coordinates(prefix: str) -> str:
    return f"{prefix}_lat BETWEEN -90 AND 90 AND {prefix}_lon BETWEEN -180 AND 180 AND NOT ({prefix}_lat = 0 AND {prefix}_lon = 0)"


def square(prefix: str, alias_prefix: str) -> str:
    return f"floor({prefix}_lat * 100)::INT AS {alias_prefix}_y, floor({prefix}_lon * 100)::INT AS {alias_prefix}_x"


ROUTED_TRIPS_CTE = f"""
routed AS (
    SELECT * REPLACE (lower(region) AS region), {square("origin", "origin")}, {square("destination", "destination")}
    FROM trips WHERE {has_valid_coordinates("origin")} AND {has_valid_coordinates("destination")})"""


def try_cast_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def try_cast_double(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def _field(column_name: str) -> str:
    return f"fields[list_position(folded_names, '{column_name}')]"


CSV_RECORDS_CTE = rf"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END, '')
    ) AS fields
    FROM landing_lines),
files AS (
    SELECT batch_id, line_no AS header_no, line_text AS header, fields AS names,
           list_transform(fields, lambda f: lower(f)) AS folded_names
    FROM split_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY batch_id)),
records AS (
    SELECT *, {_field("region")} AS region, {_field("datasource")} AS datasource,
           {try_cast_timestamp(_field("datetime"))} AS datetime,
           {try_cast_double(_field("origin_lat"))} AS origin_lat,
           {try_cast_double(_field("origin_lon"))} AS origin_lon,
           {try_cast_double(_field("destination_lat"))} AS destination_lat,
           {try_cast_double(_field("destination_lon"))} AS destination_lon,
           list_has_all(folded_names, ['region', 'datasource', 'datetime']) AS complete
    FROM split_lines JOIN files USING (batch_id) WHERE line_no > header_no AND trim(line_text) <> '')"""
