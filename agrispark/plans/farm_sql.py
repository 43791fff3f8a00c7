"""Reference SQL (DuckDB dialect) for the farm reports, run over the raw tables.

Each constant states what one report returns, written independently of the
Spark plan; the tests compare the two on the same data.
"""

_MEASURES = ["farm_area_acres", "fertilizer_used_tons", "pesticide_used_kg",
             "yield_tons", "water_usage_cubic_meters"]
_TEXT = ["farm_id", "crop_type", "irrigation_type", "soil_type", "season"]
_COLUMNS = ["farm_id", "crop_type", "farm_area_acres", "irrigation_type", "fertilizer_used_tons",
            "pesticide_used_kg", "yield_tons", "soil_type", "season", "water_usage_cubic_meters"]
_CATEGORIES = ["crop_type", "irrigation_type", "soil_type", "season"]
_SEASON_MEASURES = ["fertilizer_used_tons", "yield_tons", "pesticide_used_kg", "water_usage_cubic_meters"]


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _MEASURES else c


LATEST_STATE_SQL = """
SELECT * FROM farm_log
WHERE farm_id IS NOT NULL AND crop_type IS NOT NULL AND season IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY farm_id, crop_type, season ORDER BY seq DESC) = 1
"""

FARM_TABLE_CTE = ("WITH farm AS (SELECT seq, written_at, "
                  + ", ".join(_clean(c) for c in _COLUMNS)
                  + f" FROM ({LATEST_STATE_SQL}) latest)\n")

AREA_BY_CROP_SQL = FARM_TABLE_CTE + """
SELECT crop_type, coalesce(sum(farm_area_acres), 0.0) AS total_area FROM farm GROUP BY crop_type
"""

TOTALS_BY_IRRIGATION_SQL = FARM_TABLE_CTE + """
SELECT irrigation_type,
       coalesce(sum(yield_tons), 0.0) AS total_yield,
       coalesce(sum(fertilizer_used_tons), 0.0) AS total_fertilizer,
       coalesce(sum(pesticide_used_kg), 0.0) AS total_pesticide,
       coalesce(sum(water_usage_cubic_meters), 0.0) AS total_water
FROM farm WHERE irrigation_type IS NOT NULL GROUP BY irrigation_type
"""

PESTICIDE_BY_CROP_SEASON_SQL = FARM_TABLE_CTE + """
SELECT crop_type, season, coalesce(sum(pesticide_used_kg), 0.0) AS total_pesticide
FROM farm GROUP BY crop_type, season
"""

MEAN_FERTILIZER_BY_CROP_SOIL_SQL = FARM_TABLE_CTE + """
SELECT crop_type, soil_type, avg(fertilizer_used_tons) AS mean_fertilizer
FROM farm WHERE soil_type IS NOT NULL GROUP BY crop_type, soil_type
"""

MEAN_PESTICIDE_BY_CROP_SEASON_SQL = FARM_TABLE_CTE + """
SELECT crop_type, season, avg(pesticide_used_kg) AS mean_pesticide
FROM farm GROUP BY crop_type, season
"""


def _with_farm(extra_ctes: str) -> str:
    """The farm CTE followed by more CTEs (``extra_ctes`` starts with ``name AS (``)."""
    return FARM_TABLE_CTE.rstrip()[:-1] + "),\n" + extra_ctes


def _pick(means_sql: str, choice: str, measure: str, direction: str) -> str:
    means = means_sql.split(FARM_TABLE_CTE, 1)[1]
    return _with_farm(f"means AS ({means})\n"
                      f"SELECT crop_type, {choice}, {measure} FROM means WHERE {measure} IS NOT NULL\n"
                      f"QUALIFY row_number() OVER (PARTITION BY crop_type ORDER BY {measure} {direction}, "
                      f"{choice}) = 1\n")


TOP_SOIL_BY_FERTILIZER_SQL = _pick(MEAN_FERTILIZER_BY_CROP_SOIL_SQL, "soil_type", "mean_fertilizer", "DESC")
BOTTOM_SOIL_BY_FERTILIZER_SQL = _pick(MEAN_FERTILIZER_BY_CROP_SOIL_SQL, "soil_type", "mean_fertilizer", "ASC")
TOP_SEASON_BY_PESTICIDE_SQL = _pick(MEAN_PESTICIDE_BY_CROP_SEASON_SQL, "season", "mean_pesticide", "DESC")
BOTTOM_SEASON_BY_PESTICIDE_SQL = _pick(MEAN_PESTICIDE_BY_CROP_SEASON_SQL, "season", "mean_pesticide", "ASC")

MISSING_CELLS_SQL = FARM_TABLE_CTE + "SELECT CAST(coalesce(sum(" + " + ".join(
    f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in _COLUMNS) + "), 0) AS BIGINT) AS missing FROM farm\n"

DUPLICATE_ROWS_SQL = ("SELECT CAST((SELECT count(*) FROM farm_log) - (SELECT count(*) FROM (SELECT DISTINCT "
                      + ", ".join(_COLUMNS) + " FROM farm_log) d) AS BIGINT) AS duplicates\n")

UNIQUE_COUNTS_SQL = FARM_TABLE_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct FROM farm"
    for c in _COLUMNS) + "\n"

TABLE_INFO_SQL = FARM_TABLE_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"'{'double' if c in _MEASURES else 'string'}' AS data_type, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(*) AS BIGINT) AS row_count, 10 AS column_count FROM farm"
    for i, c in enumerate(_COLUMNS)) + "\n"

_CATEGORY_LONG = ("category AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM farm WHERE {c} IS NOT NULL" for c in _CATEGORIES) + ")")

CATEGORY_COUNTS_SQL = _with_farm(_CATEGORY_LONG + """
SELECT column_name, value, CAST(count(*) AS BIGINT) AS count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER) AS rank
FROM category GROUP BY column_name, value
""")

CATEGORY_SHARES_SQL = _with_farm(_CATEGORY_LONG + """
SELECT column_name, value, CAST(count(*) AS BIGINT) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS percent
FROM category GROUP BY column_name, value
""")

_EXTREMES = [("yield_tons", "yield"), ("fertilizer_used_tons", "fertilizer_used"),
             ("pesticide_used_kg", "pesticide_used"), ("water_usage_cubic_meters", "water_usage"),
             ("farm_area_acres", "farm_area")]

EXTREMES_SQL = FARM_TABLE_CTE + "\nUNION ALL\n".join(
    f"SELECT '{kind}_{name}' AS metric, "
    f"(SELECT crop_type FROM farm WHERE {m} IS NOT NULL ORDER BY {m} {order}, seq LIMIT 1) AS crop_type, "
    f"(SELECT {agg}({m}) FROM farm) AS value"
    for m, name in _EXTREMES
    for kind, order, agg in [("highest", "DESC", "max"), ("lowest", "ASC", "min")]) + "\n"

IDS_BY_CROP_SQL = FARM_TABLE_CTE + """
SELECT crop_type, list(farm_id ORDER BY seq) AS farm_ids FROM farm GROUP BY crop_type
"""

HEAD_SQL = FARM_TABLE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS rank, seq, """ + ", ".join(_COLUMNS) + """
FROM farm ORDER BY seq LIMIT 10
"""

_MEASURE_LONG = ("vals AS (" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, {m} AS value FROM farm WHERE {m} IS NOT NULL" for m in _MEASURES) + ")")

DESCRIBE_SQL = _with_farm(_MEASURE_LONG + ",\nnames AS (" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure" for m in _MEASURES) + """)
SELECT n.measure, CAST(count(v.value) AS BIGINT) AS count, avg(v.value) AS mean, stddev_samp(v.value) AS std,
       min(v.value) AS min, quantile_cont(v.value, 0.25) AS q25, quantile_cont(v.value, 0.5) AS q50,
       quantile_cont(v.value, 0.75) AS q75, max(v.value) AS max
FROM names n LEFT JOIN vals v ON n.measure = v.measure GROUP BY n.measure
""")

HISTOGRAMS_SQL = _with_farm(_MEASURE_LONG + """,
stats AS (SELECT measure,
                 CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                 CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
          FROM vals GROUP BY measure),
counts AS (SELECT v.measure, CAST(least(floor(10 * (v.value - s.lo) / (s.hi - s.lo)), 9) AS INTEGER) AS bin,
                  count(*) AS n
           FROM vals v JOIN stats s USING (measure) GROUP BY 1, 2)
SELECT s.measure, CAST(b.bin AS INTEGER) AS bin, s.lo + b.bin * (s.hi - s.lo) / 10 AS lower,
       s.lo + (b.bin + 1) * (s.hi - s.lo) / 10 AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM stats s CROSS JOIN (SELECT range AS bin FROM range(10)) b
LEFT JOIN counts c ON c.measure = s.measure AND c.bin = b.bin
""")


def _kde_sql(measures, points: int, extend: float, scaled: bool) -> str:
    long = ("vals AS (" + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS measure, {m} AS value FROM farm WHERE {m} IS NOT NULL" for m in measures) + ")")
    scale = ", density * n * ((mx - mn) / 10) AS scaled" if scaled else ""
    return _with_farm(long + f""",
stats AS (SELECT measure, count(*) AS n, stddev_samp(value) AS s, min(value) AS mn, max(value) AS mx,
                 stddev_samp(value) * pow(count(*), -0.2) AS h
          FROM vals GROUP BY measure HAVING count(*) >= 2 AND stddev_samp(value) > 0),
grid AS (SELECT measure, n, h, mn, mx, p.range AS point,
                (mn - {extend} * h) + p.range * ((mx + {extend} * h) - (mn - {extend} * h)) / {points - 1} AS x
         FROM stats CROSS JOIN range({points}) p),
dens AS (SELECT g.measure, g.point, g.x, g.n, g.mn, g.mx,
                sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / (g.n * g.h * sqrt(2 * pi()))
                  AS density
         FROM grid g JOIN vals v USING (measure) GROUP BY g.measure, g.point, g.x, g.n, g.h, g.mn, g.mx)
SELECT measure, CAST(point AS INTEGER) AS point, x, density{scale} FROM dens
""")


KDE_SQL = _kde_sql(_MEASURES, 200, 0.0, True)
PAIR_DIAGONAL_KDE_SQL = _kde_sql(_MEASURES, 200, 3.0, False)

_PAIRS = [(a, b) for i, a in enumerate(_MEASURES) for b in _MEASURES[i + 1:]]

PAIR_HISTOGRAMS_SQL = FARM_TABLE_CTE.rstrip()[:-1] + "),\npairs AS (" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS measure_x, '{b}' AS measure_y, {a} AS x, {b} AS y FROM farm "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL" for a, b in _PAIRS) + """),
stats AS (SELECT measure_x, measure_y,
                 CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
                 CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
                 CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
                 CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi
          FROM pairs GROUP BY 1, 2),
counts AS (SELECT p.measure_x, p.measure_y,
                  CAST(least(floor(10 * (p.x - s.xlo) / (s.xhi - s.xlo)), 9) AS INTEGER) AS bin_x,
                  CAST(least(floor(10 * (p.y - s.ylo) / (s.yhi - s.ylo)), 9) AS INTEGER) AS bin_y,
                  count(*) AS n
           FROM pairs p JOIN stats s USING (measure_x, measure_y) GROUP BY 1, 2, 3, 4)
SELECT s.measure_x, s.measure_y, CAST(bx.range AS INTEGER) AS bin_x, CAST(byy.range AS INTEGER) AS bin_y,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM stats s CROSS JOIN range(10) bx CROSS JOIN range(10) byy
LEFT JOIN counts c ON c.measure_x = s.measure_x AND c.measure_y = s.measure_y
                  AND c.bin_x = bx.range AND c.bin_y = byy.range
"""

_SEASON_VALS = ("vals AS (" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, season, {m} AS value FROM farm WHERE season IS NOT NULL AND {m} IS NOT NULL"
    for m in _SEASON_MEASURES) + ")")

HISTOGRAMS_BY_SEASON_SQL = _with_farm(_SEASON_VALS + """,
stats AS (SELECT measure, count(*) AS n, min(value) AS mn, max(value) AS mx,
                 quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
          FROM vals GROUP BY measure),
sized AS (SELECT *, least(greatest(2.0 * iqr * pow(n, -1.0 / 3.0), (mx - mn) / sqrt(n) / 2.0),
                          (mx - mn) / (log2(n) + 1.0)) AS width
          FROM stats),
edges AS (SELECT measure,
                 CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                 CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
                 CASE WHEN width > 0 THEN CAST(ceil((mx - mn) / width) AS INTEGER) ELSE 1 END AS b
          FROM sized),
seasons AS (SELECT DISTINCT season FROM farm WHERE season IS NOT NULL),
grid AS (SELECT measure, lo, hi, b, unnest(range(b)) AS bin FROM edges),
counts AS (SELECT v.measure, v.season,
                  CAST(least(floor(e.b * (v.value - e.lo) / (e.hi - e.lo)), e.b - 1) AS INTEGER) AS bin,
                  count(*) AS n
           FROM vals v JOIN edges e USING (measure) GROUP BY 1, 2, 3)
SELECT g.measure, s.season, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * (g.hi - g.lo) / g.b AS lower,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / g.b AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g CROSS JOIN seasons s
LEFT JOIN counts c ON c.measure = g.measure AND c.season = s.season AND c.bin = g.bin
""")

KDE_BY_SEASON_SQL = _with_farm(_SEASON_VALS + """,
span AS (SELECT measure, min(value) AS lo, max(value) AS hi FROM vals GROUP BY measure),
groups AS (SELECT measure, season, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h
           FROM vals GROUP BY measure, season HAVING count(*) >= 2 AND stddev_samp(value) > 0),
grid AS (SELECT g.measure, g.season, g.n, g.h, p.range AS point, s.lo + p.range * (s.hi - s.lo) / 199 AS x
         FROM groups g JOIN span s USING (measure) CROSS JOIN range(200) p)
SELECT g.measure, g.season, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN vals v ON v.measure = g.measure AND v.season = g.season
GROUP BY g.measure, g.season, g.point, g.x, g.n, g.h
""")

# Encoded farm table in long form: id codes, measures, drop-first indicators.
_ENCODED = ("codes AS (SELECT farm_id, CAST(row_number() OVER (ORDER BY farm_id) - 1 AS DOUBLE) AS code "
            "FROM (SELECT DISTINCT farm_id FROM farm)),\n"
            + ",\n".join(f"vocab_{c} AS (SELECT DISTINCT {c} AS v FROM farm WHERE {c} IS NOT NULL "
                         f"AND {c} > (SELECT min({c}) FROM farm))" for c in _CATEGORIES)
            + ",\nencoded AS (\n"
            "SELECT f.seq, 'farm_id_code' AS feature, c.code AS value FROM farm f JOIN codes c USING (farm_id)\n"
            + "".join(f"UNION ALL SELECT seq, '{m}', {m} FROM farm\n" for m in _MEASURES)
            + "".join(f"UNION ALL SELECT f.seq, '{c}_' || v.v, CASE WHEN f.{c} = v.v THEN 1.0 ELSE 0.0 END "
                      f"FROM farm f CROSS JOIN vocab_{c} v\n" for c in _CATEGORIES)
            + ")")

ENCODED_FEATURES_SQL = _with_farm(_ENCODED + "\nSELECT seq, feature, value FROM encoded\n")

CORRELATION_MATRIX_SQL = _with_farm(_ENCODED + """,
features AS (SELECT DISTINCT feature FROM encoded),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
         covar_samp(a.value, b.value) AS cov, var_samp(a.value) AS va, var_samp(b.value) AS vb
  FROM encoded a JOIN encoded b ON a.seq = b.seq
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
  GROUP BY 1, 2
)
SELECT fa.feature AS feature_a, fb.feature AS feature_b,
       CASE WHEN p.n >= 2 AND p.va > 0 AND p.vb > 0
            THEN CASE WHEN fa.feature = fb.feature THEN 1.0 ELSE p.cov / sqrt(p.va * p.vb) END END AS corr
FROM features fa CROSS JOIN features fb
LEFT JOIN pairs p ON p.feature_a = fa.feature AND p.feature_b = fb.feature
""")

KDE_BINNED_SQL = _with_farm(_MEASURE_LONG + """,
stats AS (SELECT measure, count(*) AS n, min(value) AS mn, max(value) AS mx,
                 stddev_samp(value) * pow(count(*), -0.2) AS h,
                 CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                 CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
          FROM vals GROUP BY measure HAVING count(*) >= 2 AND stddev_samp(value) > 0),
centres AS (SELECT v.measure,
                   s.lo + (least(floor(10000 * (v.value - s.lo) / (s.hi - s.lo)), 9999) + 0.5) * (s.hi - s.lo) / 10000
                     AS c,
                   count(*) AS w
            FROM vals v JOIN stats s USING (measure) GROUP BY 1, 2),
grid AS (SELECT measure, n, h, p.range AS point, mn + p.range * (mx - mn) / 199 AS x
         FROM stats CROSS JOIN range(200) p)
SELECT g.measure, CAST(g.point AS INTEGER) AS point, g.x,
       sum(c.w * exp(-0.5 * ((g.x - c.c) / g.h) * ((g.x - c.c) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN centres c USING (measure)
GROUP BY g.measure, g.point, g.x, g.n, g.h
""")
