"""Reference SQL (DuckDB dialect) for the sensor reports."""

REPEATED_READINGS_SQL = """
WITH originals AS (
  SELECT ts, temperature, humidity_soil, air_quality, min(reading_id) AS repeats_reading_id
  FROM sensor_readings GROUP BY ts, temperature, humidity_soil, air_quality
)
SELECT r.reading_id, o.repeats_reading_id
FROM sensor_readings r JOIN originals o
  ON r.ts IS NOT DISTINCT FROM o.ts AND r.temperature IS NOT DISTINCT FROM o.temperature
 AND r.humidity_soil IS NOT DISTINCT FROM o.humidity_soil AND r.air_quality IS NOT DISTINCT FROM o.air_quality
WHERE r.reading_id <> o.repeats_reading_id
"""
