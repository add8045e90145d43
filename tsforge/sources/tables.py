"""Explicit schemas and readers for the input tables.

Every reader passes a fixed ``StructType``: no schema inference, so a file with
drifting types fails loudly instead of changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INCIDENTS_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("incident_date", T.StringType()),
    T.StructField("magnitude_of_delay_desc", T.StringType()),
    T.StructField("incident_category_desc", T.StringType()),
    T.StructField("length_in_meters", T.DoubleType()),
    T.StructField("delay_in_seconds", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("from_road", T.StringType()),
    T.StructField("to_road", T.StringType()),
    T.StructField("affected_roads", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])
INCIDENT_COLUMNS = [f.name for f in INCIDENTS_SCHEMA.fields]
INCIDENT_MEASURES = ["length_in_meters", "delay_in_seconds", "latitude", "longitude"]

CITIES_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("population", T.LongType()),
    T.StructField("time_zone", T.StringType()),
])

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("records_from", T.DateType()),
])

# The eight monthly measures, in table order.
TEMPERATURE_MEASURES = [
    "LandAverageTemperature",
    "LandAverageTemperatureUncertainty",
    "LandMaxTemperature",
    "LandMaxTemperatureUncertainty",
    "LandMinTemperature",
    "LandMinTemperatureUncertainty",
    "LandAndOceanAverageTemperature",
    "LandAndOceanAverageTemperatureUncertainty",
]
# The six measures the temperature forecasters take as input; the first is the target.
MODEL_MEASURES = TEMPERATURE_MEASURES[:6]

TEMPERATURES_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("dt", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in TEMPERATURE_MEASURES]
)

MODEL_SPECS_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("steps", T.IntegerType()),
    T.StructField("n_seq", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("target", T.StringType()),
    T.StructField("middle_layers", T.IntegerType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("filters", T.IntegerType()),
    T.StructField("kernel_size", T.IntegerType()),
    T.StructField("activation", T.StringType()),
    T.StructField("dropout", T.DoubleType()),
    T.StructField("optimizer", T.StringType()),
    T.StructField("loss", T.StringType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("scale_lo", T.DoubleType()),
    T.StructField("scale_hi", T.DoubleType()),
    T.StructField("shuffle", T.BooleanType()),
    T.StructField("seed", T.LongType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "incidents": INCIDENTS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "temperatures": TEMPERATURES_SCHEMA,
    "model_specs": MODEL_SPECS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "digit_images": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("pixels", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def nan_to_null(c: str | Column) -> Column:
    """NaN and NULL both mean "missing"; SQL aggregates only skip NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in columns})


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def read_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "temperatures")


def read_model_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_specs")
