"""Column names and schemas of the incident tables."""

from pyspark.sql import types as T

# Header names of the raw incident export, in the export's order.
RAW_COLUMNS = [
    "IncidntNum", "Category", "Descript", "DayOfWeek", "Date", "Time", "PdDistrict",
    "Resolution", "Address", "X", "Y", "Location", "PdId",
]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS])

# Typed incident table: one row per raw row.
TYPED_SCHEMA = T.StructType([
    T.StructField("pd_id", T.LongType()),
    T.StructField("incident_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("incident_date", T.DateType()),
    T.StructField("incident_year", T.IntegerType()),
    T.StructField("incident_month", T.IntegerType()),
    T.StructField("incident_hour", T.IntegerType()),
    T.StructField("district", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("location", T.StringType()),
])
TYPED_COLUMNS = [f.name for f in TYPED_SCHEMA.fields]

# The update feed: changes to incident rows keyed by pd_id and version.
UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("pd_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("note", T.StringType()),
])

OFFENSE_CODES_SCHEMA = T.StructType([
    T.StructField("offense_code", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("severity", T.StringType()),
])

DISTRICTS_SCHEMA = T.StructType([
    T.StructField("district_id", T.IntegerType()),
    T.StructField("district", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("boundary", T.ArrayType(T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]))),
])
