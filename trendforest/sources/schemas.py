"""Declared schemas of the study's raw and derived tables.

Column names are the snake_case forms of the original file headers.  The training names
follow the order of the feature vector; ``days_with_aqi`` is not a feature.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw per-state mortality lines, in file column order.
MORTALITY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("measure_id", T.IntegerType()),
        T.StructField("measure_name", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("fips", T.LongType()),
        T.StructField("cause_id", T.IntegerType()),
        T.StructField("cause_name", T.StringType()),
        T.StructField("sex_id", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age_id", T.IntegerType()),
        T.StructField("age_name", T.StringType()),
        T.StructField("year_id", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("mx", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
    ]
)

# The 16 outcome columns the panel carries (everything but the file of origin and line number).
OUTCOME_COLUMNS = [f.name for f in MORTALITY_SCHEMA.fields[2:]]
# The headers they stand under in the state files.
OUTCOME_HEADERS = {name: "FIPS" if name == "fips" else name for name in OUTCOME_COLUMNS}

# Air-quality summary columns and the headers they come from, in file order.
EXPOSURE_HEADERS = [
    ("state", "State"),
    ("county", "County"),
    ("year", "Year"),
    ("days_with_aqi", "Days with AQI"),
    ("good_days", "Good Days"),
    ("moderate_days", "Moderate Days"),
    ("unhealthy_sensitive_days", "Unhealthy for Sensitive Groups Days"),
    ("unhealthy_days", "Unhealthy Days"),
    ("very_unhealthy_days", "Very Unhealthy Days"),
    ("hazardous_days", "Hazardous Days"),
    ("max_aqi", "Max AQI"),
    ("p90_aqi", "90th Percentile AQI"),
    ("median_aqi", "Median AQI"),
    ("days_co", "Days CO"),
    ("days_no2", "Days NO2"),
    ("days_ozone", "Days Ozone"),
    ("days_so2", "Days SO2"),
    ("days_pm25", "Days PM2.5"),
    ("days_pm10", "Days PM10"),
]
EXPOSURE_COLUMNS = [name for name, _ in EXPOSURE_HEADERS]

# Raw air-quality rows: every value is text, as delivered.
EXPOSURE_TEXT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in EXPOSURE_COLUMNS]
)

# Typed air-quality values: counts of days are integers, the three AQI statistics doubles.
DOUBLE_EXPOSURES = ("max_aqi", "p90_aqi", "median_aqi")
NUMERIC_EXPOSURES = EXPOSURE_COLUMNS[2:]
EXPOSURE_TYPES = {
    name: (T.DoubleType() if name in DOUBLE_EXPOSURES else T.IntegerType())
    for name in NUMERIC_EXPOSURES
}
TYPED_EXPOSURE_SCHEMA = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("county", T.StringType())]
    + [T.StructField(name, EXPOSURE_TYPES[name]) for name in NUMERIC_EXPOSURES]
)

# Feature columns of the labelled table and their training names, in vector order.
FEATURE_NAMES = [
    ("good_days", "gooddays"),
    ("moderate_days", "moderatedays"),
    ("unhealthy_sensitive_days", "unhealthysensitivedays"),
    ("unhealthy_days", "unhealthydays"),
    ("very_unhealthy_days", "veryunhealthydays"),
    ("hazardous_days", "hazardousdays"),
    ("max_aqi", "maxAQI"),
    ("p90_aqi", "ninetypercentileAQI"),
    ("median_aqi", "medianAQI"),
    ("days_co", "codays"),
    ("days_no2", "no2days"),
    ("days_ozone", "ozonedays"),
    ("days_so2", "so2days"),
    ("days_pm25", "pm25days"),
    ("days_pm10", "pm10days"),
]
FEATURE_COLUMNS = [raw for raw, _ in FEATURE_NAMES]
TRAINING_FEATURES = [name for _, name in FEATURE_NAMES]
CLASS_COLUMN = "mortalityclass"

# Scored hold-out rows of earlier runs.
HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("cause_name", T.StringType()),
        T.StructField("key_id", T.StringType()),
        T.StructField("mortalityclass", T.DoubleType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.DoubleType()),
    ]
)

# Candidate forest settings.
GRID_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("max_bins", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("min_instances_per_node", T.IntegerType()),
        T.StructField("feature_subset_strategy", T.StringType()),
        T.StructField("impurity", T.StringType()),
    ]
)

# The study's defaults.
DEFAULT_CAUSE = "Chronic obstructive pulmonary disease"
DEFAULT_SEX = "Both"
FIRST_YEAR = 1980
LAST_YEAR = 2014
SEED = 5043
