"""Reference SQL (DuckDB dialect) for the soil sheet reports, over the raw ``soil_csv`` lines.

The seven outlier passes are seven chained CTEs, each computing its quartiles
on the rows the previous pass kept.
"""

_FEATURES = ["N", "P", "K", "temperature", "humidity", "ph", "rainfall"]
_MEASURES = ["temperature", "humidity", "ph", "rainfall"]
_DECIMAL = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_WHOLE = r"\s*[+-]?[0-9]+\s*"


def _field(i: int) -> str:
    raw = f"p[{i + 1}]"
    return raw if i == 0 else f"ltrim({raw}, ' ' || chr(9))"


def _int(i: int) -> str:
    f = _field(i)
    return f"TRY_CAST(CASE WHEN regexp_full_match({f}, '{_WHOLE}') THEN trim({f}) END AS INTEGER)"


SHEET_CTE = f"""
WITH lines AS (
  SELECT line_id, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM soil_csv WHERE line_no <> 0
),
parts AS (SELECT line_id, string_split(l, ';') AS p FROM lines WHERE trim(l, ' ' || chr(9)) <> ''),
sheet AS (
  SELECT line_id, {_int(0)} AS N, {_int(1)} AS P, {_int(2)} AS K,
         {", ".join(f"nullif({_field(3 + j)}, '') AS {m}" for j, m in enumerate(_MEASURES))},
         nullif({_field(7)}, '') AS label
  FROM parts
),
fixed AS (
  SELECT line_id, N, P, K,
         {", ".join(f"TRY_CAST(CASE WHEN regexp_full_match(replace({m}, ',', '.'), '{_DECIMAL}') "
                    f"THEN trim(replace({m}, ',', '.')) END AS DOUBLE) AS {m}" for m in _MEASURES)},
         replace(label, ',', '.') AS label
  FROM sheet
),
clean AS (
  SELECT * FROM fixed
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [*_FEATURES, "label"])}
  QUALIFY row_number() OVER (PARTITION BY {", ".join([*_FEATURES, "label"])} ORDER BY line_id) = 1
)"""

READ_SHEET_SQL = SHEET_CTE + "\nSELECT * FROM sheet\n"

CLEAN_SQL = SHEET_CTE + "\nSELECT * FROM clean\n"


def _passes() -> str:
    ctes = []
    prev = "clean"
    for i, c in enumerate(_FEATURES, start=1):
        ctes.append(f"q{i} AS (SELECT {i} AS pass, '{c}' AS column_name, count(*) AS rows_in, "
                    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM {prev})")
        ctes.append(f"k{i} AS (SELECT r.* FROM {prev} r, q{i} WHERE r.{c} >= q{i}.q1 - 1.5 * (q{i}.q3 - q{i}.q1) "
                    f"AND r.{c} <= q{i}.q3 + 1.5 * (q{i}.q3 - q{i}.q1))")
        prev = f"k{i}"
    return SHEET_CTE + ",\n" + ",\n".join(ctes)


PASSES_CTE = _passes()

OUTLIERS_SQL = PASSES_CTE + "\nSELECT * FROM k7\n"

IQR_FENCES_SQL = PASSES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST(pass AS INTEGER) AS pass, column_name, CAST(rows_in AS BIGINT) AS rows_in, q1, q3, "
    f"q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM k{i}) AS rows_out FROM q{i}" for i in range(1, 8)) + "\n"

SOIL_DESCRIBE_SQL = PASSES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, "
    f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM k7"
    for c in _FEATURES) + "\n"

SOIL_TABLE_INFO_SQL = SHEET_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"'{'int' if c in ('N', 'P', 'K') else 'string' if c == 'label' else 'double'}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM clean"
    for i, c in enumerate([*_FEATURES, "label"])) + "\n"

LABEL_COUNTS_SQL = PASSES_CTE + """
SELECT label, CAST(count(*) AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS rank
FROM k7 GROUP BY label
"""

LABEL_ENCODING_SQL = PASSES_CTE + """
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT label FROM k7) l
"""

SOIL_HISTOGRAMS_SQL = PASSES_CTE + ",\nvals AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM k7" for c in _FEATURES) + """),
stats AS (SELECT column_name,
                 CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                 CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
          FROM vals GROUP BY column_name),
counts AS (SELECT v.column_name, CAST(least(floor(30 * (v.value - s.lo) / (s.hi - s.lo)), 29) AS INTEGER) AS bin,
                  count(*) AS n
           FROM vals v JOIN stats s USING (column_name) GROUP BY 1, 2)
SELECT s.column_name, CAST(b.range AS INTEGER) AS bin, s.lo + b.range * (s.hi - s.lo) / 30 AS lower,
       s.lo + (b.range + 1) * (s.hi - s.lo) / 30 AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM stats s CROSS JOIN range(30) b
LEFT JOIN counts c ON c.column_name = s.column_name AND c.bin = b.range
"""

SOIL_FEATURE_SCALING_SQL = PASSES_CTE + ",\nstats AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _FEATURES) + " FROM k7)\n" + "\nUNION ALL\n".join(
    f"SELECT line_id, '{c}' AS feature, CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS value "
    f"FROM k7, stats" for c in _FEATURES) + "\n"
