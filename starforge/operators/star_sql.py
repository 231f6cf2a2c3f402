"""Check SQL (DuckDB dialect) for the dimensions, staging and the fact.

Independent restatements of what the Spark builders return, used by the
tests as an oracle. ``STAR_CTE`` defines every star table as a CTE over the
raw tables ``arrivals``, ``label_files``, ``city_demographics`` and
``airport_codes``.
"""

from starforge.sources.labels_sql import LABEL_CODES_CTE

# Leading or trailing white space, for regexp_replace(..., '', 'g').
_WS = r"'^\s+|\s+$'"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_ARRIVAL_COLUMNS = (
    "cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa, "
    "count, dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender, insnum, "
    "airline, admnum, fltno, visatype"
)


def sas_date_sql(c: str) -> str:
    """A SAS day number decoded to a date, NULL when out of range, NaN or 0."""
    return (
        f"CASE WHEN {c} <> 0 AND NOT isnan({c}) AND {c} >= -715509 AND {c} < 2936550 "
        f"THEN DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) END"
    )


def _all_null(cols: str) -> str:
    return " AND ".join(f"{c.strip()} IS NULL" for c in cols.split(","))


_STAGED_SELECT = ", ".join(
    {
        "arrdate": sas_date_sql("arrdate") + " AS arrdate",
        "depdate": sas_date_sql("depdate") + " AS depdate",
        "biryear": "CASE WHEN biryear BETWEEN 1900 AND 2016 THEN biryear END AS biryear",
    }.get(c.strip(), c.strip())
    for c in _ARRIVAL_COLUMNS.split(",")
)

_AIRPORT_COLUMNS = (
    "ident, type, name, elevation_ft, continent, country_code, municipality, gps_code, iata_code, local_code, "
    "state_code, latitude, longitude"
)

_DEMOGRAPHIC_COLUMNS = (
    "city, state, median_age, male_population, female_population, total_population, number_of_veterans, "
    "foreign_born, average_household_size, state_code, race, count"
)

def fact_from(stage: str) -> str:
    """The fact select over a staged-arrivals relation named ``stage``."""
    return f"""    SELECT
        TRY_CAST(trunc(s.cicid) AS BIGINT) AS cicid,
        TRY_CAST(trunc(s.i94yr) AS INTEGER) AS entry_year,
        TRY_CAST(trunc(s.i94mon) AS INTEGER) AS entry_month,
        c.country_code AS origin_country_code,
        p.port_code AS port_code,
        s.arrdate AS arrival_date,
        m.mode_id AS travel_mode_code,
        st.state_code AS us_state_code,
        s.depdate AS departure_date,
        TRY_CAST(trunc(s.i94bir) AS INTEGER) AS age,
        v.visa_type_id AS visa_type_code,
        s.occup AS occupation,
        s.gender AS gender,
        TRY_CAST(trunc(s.biryear) AS INTEGER) AS birth_year,
        CASE WHEN regexp_full_match(s.dtaddto, '[0-9]{{8}}') AND substr(s.dtaddto, 5, 4) <> '0000'
             THEN CAST(try_strptime(s.dtaddto, '%m%d%Y') AS DATE) END AS entry_date,
        s.airline AS airline,
        TRY_CAST(trunc(s.admnum) AS BIGINT) AS admission_number,
        s.fltno AS flight_number,
        s.visatype AS visa_type
    FROM {stage} s
    JOIN dim_country c ON regexp_full_match(c.country_code, {_DECIMAL}) AND TRY_CAST(c.country_code AS DOUBLE) = s.i94res
    JOIN dim_port p ON p.port_code = s.i94port
    JOIN dim_state st ON st.state_code = s.i94addr
    JOIN dim_visa v ON regexp_full_match(v.visa_type_id, {_DECIMAL}) AND TRY_CAST(v.visa_type_id AS DOUBLE) = s.i94visa
    JOIN dim_travel_mode m ON regexp_full_match(m.mode_id, {_DECIMAL}) AND TRY_CAST(m.mode_id AS DOUBLE) = s.i94mode
"""


STAR_CTE = (
    LABEL_CODES_CTE
    + f""",
dim_travel_mode AS (
    SELECT DISTINCT code AS mode_id, value AS mode_name FROM label_codes
    WHERE label = 'I94MODE' AND code IS NOT NULL AND value IS NOT NULL
),
dim_state AS (
    SELECT DISTINCT code AS state_code, value AS state_name FROM label_codes
    WHERE label = 'I94ADDR' AND code <> '99' AND value IS NOT NULL
),
dim_visa AS (
    SELECT DISTINCT code AS visa_type_id, value AS visa_type FROM label_codes
    WHERE label = 'I94VISA' AND code IS NOT NULL AND value IS NOT NULL
),
port_split AS (
    SELECT code AS port_code,
        CASE WHEN value <> '' THEN regexp_replace(split_part(value, ',', 1), {_WS}, '', 'g') END AS city_name,
        CASE WHEN value <> '' AND strpos(value, ',') > 0
             THEN regexp_replace(split_part(value, ',', 2), {_WS}, '', 'g') END AS state_code
    FROM label_codes WHERE label = 'I94PORT'
),
dim_port AS (
    SELECT DISTINCT port_code, city_name, state_code FROM port_split
    WHERE port_code IS NOT NULL AND city_name IS NOT NULL AND state_code IS NOT NULL
),
dim_country AS (
    SELECT DISTINCT code AS country_code,
        regexp_replace(value, '(?s)^No Country.*|INVALID.*|Collapsed.*', 'NA') AS country_name
    FROM label_codes WHERE label = 'I94RES' AND code IS NOT NULL AND value IS NOT NULL
),
airport_split AS (
    SELECT ident, type, name, elevation_ft, continent, country_code, municipality, gps_code, iata_code, local_code,
        CASE WHEN iso_region <> '' AND strpos(iso_region, '-') > 0
             THEN regexp_replace(split_part(iso_region, '-', 2), {_WS}, '', 'g') END AS state_code,
        CASE WHEN coordinates <> ''
             THEN TRY_CAST(regexp_replace(split_part(coordinates, ',', 1), {_WS}, '', 'g') AS DOUBLE) END AS latitude,
        CASE WHEN coordinates <> '' AND strpos(coordinates, ',') > 0
             THEN TRY_CAST(regexp_replace(split_part(coordinates, ',', 2), {_WS}, '', 'g') AS DOUBLE) END AS longitude
    FROM airport_codes
),
dim_airport AS (
    SELECT DISTINCT {_AIRPORT_COLUMNS} FROM airport_split WHERE NOT ({_all_null(_AIRPORT_COLUMNS)})
),
stage_demographics AS (
    SELECT DISTINCT {_DEMOGRAPHIC_COLUMNS} FROM city_demographics WHERE NOT ({_all_null(_DEMOGRAPHIC_COLUMNS)})
),
city_totals AS (
    SELECT city, state_code,
        CAST(sum(male_population) AS BIGINT) AS male_population,
        CAST(sum(female_population) AS BIGINT) AS female_population,
        CAST(sum(total_population) AS BIGINT) AS total_population,
        CAST(sum(number_of_veterans) AS BIGINT) AS number_of_veterans,
        CAST(sum(foreign_born) AS BIGINT) AS num_foreign_born
    FROM stage_demographics GROUP BY city, state_code
),
dim_city_demographics AS (
    SELECT p.port_code, p.city_name, p.state_code, t.male_population, t.female_population, t.total_population,
        t.number_of_veterans, t.num_foreign_born
    FROM city_totals t JOIN dim_port p ON lower(p.city_name) = lower(t.city) AND p.state_code = t.state_code
),
stage_arrivals AS (
    SELECT DISTINCT {_STAGED_SELECT} FROM arrivals WHERE NOT ({_all_null(_ARRIVAL_COLUMNS)})
),
fact_immigration AS (
""" + fact_from("stage_arrivals") + """)
"""
)


def with_star(select: str) -> str:
    """A full statement: the star CTEs followed by ``select``."""
    return "WITH " + STAR_CTE + select


DIM_TRAVEL_MODE = with_star("SELECT * FROM dim_travel_mode")
DIM_STATE = with_star("SELECT * FROM dim_state")
DIM_VISA = with_star("SELECT * FROM dim_visa")
DIM_PORT = with_star("SELECT * FROM dim_port")
DIM_COUNTRY = with_star("SELECT * FROM dim_country")
DIM_AIRPORT = with_star("SELECT * FROM dim_airport")
STAGE_DEMOGRAPHICS = with_star("SELECT * FROM stage_demographics")
CITY_TOTALS = with_star("SELECT * FROM city_totals")
DIM_CITY_DEMOGRAPHICS = with_star("SELECT * FROM dim_city_demographics")
STAGE_ARRIVALS = with_star("SELECT * FROM stage_arrivals")
FACT_IMMIGRATION = with_star("SELECT * FROM fact_immigration")

# The arrival Parquet files as read: every stored row, values unchanged.
SCAN_ARRIVALS = "SELECT * FROM arrivals"
# Rows per written partition of the fact.
FACT_PARTITION_ROWS = with_star(
    "SELECT entry_year, entry_month, port_code, count(*) AS rows FROM fact_immigration GROUP BY ALL"
)
