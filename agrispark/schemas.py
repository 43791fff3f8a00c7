"""Field layouts of the farm, soil, climate and sensor records.

These are the only places that know the agricultural column names; the
operators take column names as arguments.
"""

from __future__ import annotations

# Farm records: ten comma-separated fields, in this order.
FARM_FIELDS = [
    ("farm_id", "string"),
    ("crop_type", "string"),
    ("farm_area_acres", "double"),
    ("irrigation_type", "string"),
    ("fertilizer_used_tons", "double"),
    ("pesticide_used_kg", "double"),
    ("yield_tons", "double"),
    ("soil_type", "string"),
    ("season", "string"),
    ("water_usage_cubic_meters", "double"),
]
FARM_SEPARATOR = ","
FARM_KEY = ["farm_id", "crop_type", "season"]
FARM_ID_PATTERN = "^F[0-9]+$"
FARM_COLUMNS = [name for name, _ in FARM_FIELDS]
FARM_MEASURES = ["farm_area_acres", "fertilizer_used_tons", "pesticide_used_kg",
                 "yield_tons", "water_usage_cubic_meters"]
FARM_CATEGORIES = ["crop_type", "irrigation_type", "soil_type", "season"]
FARM_TARGET = "yield_tons"

# Soil records on the feed: eight semicolon-separated fields with decimal commas.
SOIL_FIELDS = [
    ("n", "int"),
    ("p", "int"),
    ("k", "int"),
    ("temperature", "decimal_comma"),
    ("humidity", "decimal_comma"),
    ("ph", "decimal_comma"),
    ("rainfall", "decimal_comma"),
    ("label", "string"),
]
SOIL_SEPARATOR = ";"
SOIL_COLUMNS = [name for name, _ in SOIL_FIELDS]

# Soil sample sheet: same fields, upper-case nutrient names, a header line.
SHEET_COLUMNS = ["N", "P", "K", "temperature", "humidity", "ph", "rainfall", "label"]
SHEET_INTEGERS = ["N", "P", "K"]
SHEET_MEASURES = ["temperature", "humidity", "ph", "rainfall"]
SHEET_FEATURES = ["N", "P", "K", "temperature", "humidity", "ph", "rainfall"]
SHEET_LABEL = "label"
SHEET_SEPARATOR = ";"

# Climate records: year, month, latitude band, then fifteen longitude bands
# (seven west of the date line, eight east of it).
CLIMATE_BANDS = [
    "lon_175_180w", "lon_170_175w", "lon_165_170w", "lon_160_165w",
    "lon_155_160w", "lon_150_155w", "lon_145_150w",
    "lon_140_145e", "lon_145_150e", "lon_150_155e", "lon_155_160e",
    "lon_160_165e", "lon_165_170e", "lon_170_175e", "lon_175_180e",
]
CLIMATE_FIELDS = ([("year", "int"), ("month", "int"), ("lat", "string")]
                  + [(band, "decimal_comma") for band in CLIMATE_BANDS])
CLIMATE_SEPARATOR = ";"

# Sensor readings published as JSON: the keys, in message order.
SENSOR_MEASURES = ["temperature", "humidity_soil", "air_quality"]
SENSOR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Kafka topics of the feeds.
FARM_TOPIC = "agriculture_farming"
SOIL_TOPIC = "data"
CLIMATE_TOPIC = "data"
SENSOR_TOPIC = "agriculture-sensors"

# Arrival order of a line on a feed: message time, partition, offset, line.
FEED_ORDER = ["msg_ts", "kafka_partition", "kafka_offset", "line_pos"]
