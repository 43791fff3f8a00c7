"""Reference SQL (DuckDB dialect) for the feed reports, over the raw message tables.

Payloads are decoded as UTF-8 text (DuckDB rejects invalid UTF-8, so these
statements suit feeds without broken bytes).
"""

_DECIMAL = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_INTEGER_PART = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
_FARM = [("farm_id", "s"), ("crop_type", "s"), ("farm_area_acres", "d"), ("irrigation_type", "s"),
         ("fertilizer_used_tons", "d"), ("pesticide_used_kg", "d"), ("yield_tons", "d"), ("soil_type", "s"),
         ("season", "s"), ("water_usage_cubic_meters", "d")]
_SOIL = [("n", "i"), ("p", "i"), ("k", "i"), ("temperature", "c"), ("humidity", "c"), ("ph", "c"),
         ("rainfall", "c"), ("label", "s")]


def _lines_cte(table: str) -> str:
    return f"""
WITH msgs AS (
  SELECT msg_id, msg_ts, kafka_partition, kafka_offset, string_split(decode(value), chr(10)) AS parts
  FROM {table}
),
raw AS (
  SELECT msg_id, msg_ts, kafka_partition, kafka_offset,
         unnest(range(len(parts))) AS line_pos, unnest(parts) AS raw_line
  FROM msgs
),
lines AS (
  SELECT msg_id, msg_ts, kafka_partition, kafka_offset, CAST(line_pos AS INTEGER) AS line_pos,
         CASE WHEN suffix(raw_line, chr(13)) THEN left(raw_line, length(raw_line) - 1) ELSE raw_line END AS line
  FROM raw
)"""


def _typed(expr: str, kind: str) -> str:
    if kind == "s":
        return expr
    if kind == "i":
        return f"TRY_CAST(regexp_extract({expr}, '{_INTEGER_PART}', 1) AS INTEGER)"
    if kind == "c":
        expr = f"replace({expr}, ',', '.')"
    return f"TRY_CAST(CASE WHEN regexp_full_match({expr}, '{_DECIMAL}') THEN trim({expr}) END AS DOUBLE)"


def _parsed(sep: str, fields) -> str:
    cols = ", ".join(f"{_typed(f'f[{i + 1}]', kind)} AS {name}" for i, (name, kind) in enumerate(fields))
    return (f",\nsplit AS (SELECT *, string_split(line, '{sep}') AS f FROM lines),\n"
            f"parsed AS (SELECT msg_id, msg_ts, kafka_partition, kafka_offset, line_pos, line, {cols} FROM split)")


_FARM_NAMES = ", ".join(n for n, _ in _FARM)
_SOIL_NAMES = ", ".join(n for n, _ in _SOIL)

FARM_FEED_LINES_SQL = _lines_cte("farm_feed") + "\nSELECT msg_id, line_pos, line FROM lines\n"

PARSE_FARM_LINES_SQL = (_lines_cte("farm_feed") + _parsed(",", _FARM)
                        + f"\nSELECT msg_id, line_pos, {_FARM_NAMES} FROM parsed\n")

FARM_INGEST_REJECTS_SQL = (_lines_cte("farm_feed") + _parsed(",", _FARM)
                           + f"\nSELECT msg_id, line_pos, line, {_FARM_NAMES} FROM parsed\n"
                           "WHERE regexp_full_match(farm_id, 'F[0-9]+') AND (crop_type IS NULL OR season IS NULL)\n")

PARSE_SOIL_LINES_SQL = (_lines_cte("soil_feed") + _parsed(";", _SOIL)
                        + f"\nSELECT msg_id, line_pos, {_SOIL_NAMES} FROM parsed\n")

SOIL_NULL_AUDIT_SQL = (_lines_cte("soil_feed") + _parsed(";", _SOIL)
                       + f"\nSELECT msg_id, line_pos, {_SOIL_NAMES} FROM parsed WHERE "
                       + " OR ".join(f"{n} IS NULL" for n, _ in _SOIL) + "\n")

TOP_SOIL_FROM_FEED_SQL = (_lines_cte("farm_feed") + _parsed(",", _FARM) + """,
keyed AS (
  SELECT * FROM parsed
  WHERE regexp_full_match(farm_id, 'F[0-9]+') AND crop_type IS NOT NULL AND season IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY farm_id, crop_type, season
                             ORDER BY msg_ts DESC, kafka_partition DESC, kafka_offset DESC, line_pos DESC) = 1
),
means AS (
  SELECT crop_type, soil_type,
         avg(CASE WHEN isnan(fertilizer_used_tons) THEN NULL ELSE fertilizer_used_tons END) AS mean_fertilizer
  FROM keyed WHERE soil_type IS NOT NULL GROUP BY crop_type, soil_type
)
SELECT crop_type, soil_type, mean_fertilizer FROM means WHERE mean_fertilizer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crop_type ORDER BY mean_fertilizer DESC, soil_type) = 1
""")

_CLIMATE_BANDS = ["lon_175_180w", "lon_170_175w", "lon_165_170w", "lon_160_165w", "lon_155_160w",
                  "lon_150_155w", "lon_145_150w", "lon_140_145e", "lon_145_150e", "lon_150_155e",
                  "lon_155_160e", "lon_160_165e", "lon_165_170e", "lon_170_175e", "lon_175_180e"]
_CLIMATE = [("year", "i"), ("month", "i"), ("lat", "s"), *[(b, "c") for b in _CLIMATE_BANDS]]

INGEST_FARM_SQL = (_lines_cte("farm_feed") + _parsed(",", _FARM) + f"""
SELECT {_FARM_NAMES} FROM parsed
WHERE regexp_full_match(farm_id, 'F[0-9]+') AND crop_type IS NOT NULL AND season IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY farm_id, crop_type, season
                           ORDER BY msg_ts DESC, kafka_partition DESC, kafka_offset DESC, line_pos DESC) = 1
""")

SOIL_RUNNING_SUMMARY_SQL = (_lines_cte("soil_feed") + _parsed(";", _SOIL) + ",\nkept AS (SELECT * FROM parsed WHERE n >= 0)\n"
                            + "\nUNION ALL\n".join(
                                f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
                                f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM kept"
                                for c in ["n", "p", "k"]) + "\n")

CLIMATE_BAND_SUMMARY_SQL = (_lines_cte("climate_feed") + _parsed(";", _CLIMATE)
                            + ",\nrecords AS (SELECT * FROM parsed WHERE year IS NOT NULL AND month IS NOT NULL "
                            "AND regexp_matches(lat, '^ *[0-9]+-[0-9]+[NS] *$')),\nvals AS (" + "\nUNION ALL\n".join(
                                f"SELECT lat, '{b}' AS band, {b} AS value FROM records WHERE {b} IS NOT NULL"
                                for b in _CLIMATE_BANDS) + ")\n"
                            "SELECT lat, band, CAST(count(*) AS BIGINT) AS count, avg(value) AS mean, min(value) AS min, "
                            "max(value) AS max FROM vals GROUP BY lat, band\n")

# Name-based (version 3) UUID of the line position: md5 of "msg_id<US>line_pos"
# laid out 8-4-4-4-12 with the version digit 3 and an RFC 4122 variant digit.
_HASH = "md5(concat_ws(chr(31), CAST(msg_id AS VARCHAR), CAST(line_pos AS VARCHAR)))"
_LINE_UUID = (f"(SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-' || "
              f"substr('89ab', ((instr('0123456789abcdef', substr(h, 17, 1)) - 1) % 4) + 1, 1) || "
              f"substr(h, 18, 3) || '-' || substr(h, 21, 12) FROM (SELECT {_HASH} AS h))")
_CLIMATE_NAMES = ", ".join(n for n, _ in _CLIMATE)

INGEST_SOIL_SQL = (_lines_cte("soil_feed") + _parsed(";", _SOIL)
                   + f"\nSELECT msg_id, line_pos, {_LINE_UUID} AS id, {_SOIL_NAMES} FROM parsed WHERE n >= 0\n")

INGEST_CLIMATE_SQL = (_lines_cte("climate_feed") + _parsed(";", _CLIMATE)
                      + f"\nSELECT msg_id, line_pos, {_LINE_UUID} AS id, {_CLIMATE_NAMES} FROM parsed\n")

FARM_FEED_REPLAYS_SQL = """
WITH ordered AS (
  SELECT msg_id, kafka_partition, kafka_offset, value,
         first_value(msg_id) OVER w AS replays_msg_id,
         first_value(kafka_partition) OVER w AS replays_partition,
         first_value(kafka_offset) OVER w AS replays_offset,
         row_number() OVER w AS arrival
  FROM farm_feed
  WINDOW w AS (PARTITION BY value ORDER BY msg_ts, kafka_partition, kafka_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT msg_id, kafka_partition, kafka_offset, replays_msg_id, replays_partition, replays_offset
FROM ordered WHERE arrival > 1
"""
