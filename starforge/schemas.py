"""Schemas, table names and keys of the raw inputs and of the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {"string": StringType, "double": DoubleType, "int": IntegerType, "bigint": LongType, "date": DateType}


def _schema(ddl: str) -> StructType:
    """A nullable schema from ``'name type, ...'`` text, without a running session."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name](), True))
    return StructType(fields)


# Arrival records as delivered: 28 columns, numbers stored as doubles.
ARRIVALS_DDL = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
    "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear double, dtaddto string, gender string, insnum string, airline string, "
    "admnum double, fltno string, visatype string"
)
ARRIVALS_SCHEMA = _schema(ARRIVALS_DDL)
ARRIVALS_COLUMNS = [f.name for f in ARRIVALS_SCHEMA.fields]

# City demographics export, bound by position.
DEMOGRAPHICS_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("median_age", DoubleType()),
        StructField("male_population", IntegerType()),
        StructField("female_population", IntegerType()),
        StructField("total_population", IntegerType()),
        StructField("number_of_veterans", IntegerType()),
        StructField("foreign_born", IntegerType()),
        StructField("average_household_size", DoubleType()),
        StructField("state_code", StringType()),
        StructField("race", StringType()),
        StructField("count", IntegerType()),
    ]
)

# Airport codes export, bound by position.
AIRPORTS_SCHEMA = _schema(
    "ident string, type string, name string, elevation_ft double, continent string, "
    "country_code string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)

LABEL_FILES_SCHEMA = _schema("file_name string, text string")
LABEL_CODES_SCHEMA = _schema("file_name string, label string, code string, value string")

# The fact table: one row per cleaned arrival matching all five code lists.
FACT_DDL = (
    "cicid bigint, entry_year int, entry_month int, origin_country_code string, "
    "port_code string, arrival_date date, travel_mode_code string, us_state_code string, "
    "departure_date date, age int, visa_type_code string, occupation string, gender string, "
    "birth_year int, entry_date date, airline string, admission_number bigint, "
    "flight_number string, visa_type string"
)
FACT_SCHEMA = _schema(FACT_DDL)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_PARTITION_COLUMNS = ["entry_year", "entry_month", "port_code"]

DIMENSION_SCHEMAS = {
    "dim_travel_mode": _schema("mode_id string, mode_name string"),
    "dim_state": _schema("state_code string, state_name string"),
    "dim_visa": _schema("visa_type_id string, visa_type string"),
    "dim_port": _schema("port_code string, city_name string, state_code string"),
    "dim_country": _schema("country_code string, country_name string"),
    "dim_airport": _schema(
        "ident string, type string, name string, elevation_ft double, continent string, "
        "country_code string, municipality string, gps_code string, iata_code string, "
        "local_code string, state_code string, latitude double, longitude double"
    ),
    "dim_city_demographics": _schema(
        "port_code string, city_name string, state_code string, male_population bigint, "
        "female_population bigint, total_population bigint, number_of_veterans bigint, "
        "num_foreign_born bigint"
    ),
}

DIMENSION_NAMES = list(DIMENSION_SCHEMAS)
STAR_TABLES = DIMENSION_NAMES + ["fact_immigration"]

# The documented key of each dimension.
DIMENSION_KEYS = {
    "dim_travel_mode": "mode_id",
    "dim_state": "state_code",
    "dim_visa": "visa_type_id",
    "dim_port": "port_code",
    "dim_country": "country_code",
    "dim_airport": "ident",
    "dim_city_demographics": "port_code",
}

# Code-list names of the code book, in the order the job extracts them.
CODE_LISTS = ["I94MODE", "I94VISA", "I94ADDR", "I94PORT", "I94RES"]

# Warehouse table that each star table is loaded into.
WAREHOUSE_TABLES = {
    "fact_immigration": "tbl_I94_data",
    "dim_city_demographics": "tbl_city_demographic_data",
    "dim_country": "tbl_country_data",
    "dim_port": "tbl_ports_data",
    "dim_state": "tbl_state_data",
    "dim_visa": "tbl_visa_data",
    "dim_travel_mode": "tbl_travel_mode_data",
    "dim_airport": "tbl_airport_data",
}

# Raw input tables, as Parquet folders named <name>.parquet under a root.
RAW_TABLES = ["arrivals", "label_files", "city_demographics", "airport_codes"]
