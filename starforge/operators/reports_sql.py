"""Check SQL (DuckDB dialect) for analyst queries, checks and audits.

Each statement restates one report over the star CTEs of ``star_sql`` with
default parameters; tests run them in DuckDB and compare with the Spark
operators.
"""

from starforge.operators.star_sql import with_star
from starforge.schemas import ARRIVALS_SCHEMA

TOURIST_FLOW = with_star(
    """SELECT f.us_state_code, s.state_name, f.entry_year, f.entry_month, f.arrivals
FROM (SELECT us_state_code, entry_year, entry_month, count(*) AS arrivals
      FROM fact_immigration GROUP BY ALL) f
LEFT JOIN dim_state s ON s.state_code = f.us_state_code"""
)

TOP_CITY_BY_MONTH = with_star(
    """, per_city AS (
    SELECT f.entry_year, f.entry_month, p.city_name, p.state_code, count(*) AS arrivals
    FROM fact_immigration f JOIN dim_port p ON p.port_code = f.port_code
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entry_year, entry_month
        ORDER BY arrivals DESC, city_name ASC NULLS FIRST, state_code ASC NULLS FIRST) AS rank
    FROM per_city
)
SELECT entry_year, entry_month, CAST(rank AS INTEGER) AS rank, city_name, state_code, arrivals
FROM ranked WHERE rank <= 1"""
)

BUSIEST_PORTS = with_star(
    """, ranked AS (
    SELECT port_code, count(*) AS arrivals,
        row_number() OVER (ORDER BY count(*) DESC, port_code ASC NULLS FIRST) AS rank
    FROM fact_immigration GROUP BY port_code
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.port_code, p.city_name, p.state_code, r.arrivals
FROM ranked r LEFT JOIN dim_port p ON p.port_code = r.port_code WHERE r.rank <= 10"""
)

AIRPORTS_BY_LOCATION = with_star(
    """SELECT continent, country_code, municipality,
    CAST(grouping(continent, country_code, municipality) AS INTEGER) AS level, count(*) AS airports
FROM dim_airport GROUP BY ROLLUP (continent, country_code, municipality)"""
)

TRAVELERS_BY_CATEGORY = with_star(
    """SELECT c.gender, c.visa_type_code, v.visa_type, c.level, c.travelers
FROM (SELECT gender, visa_type_code, CAST(grouping(gender, visa_type_code) AS INTEGER) AS level, count(*) AS travelers
      FROM fact_immigration GROUP BY CUBE (gender, visa_type_code)) c
LEFT JOIN dim_visa v ON v.visa_type_id = c.visa_type_code"""
)

TOP_ORIGIN_COUNTRIES = with_star(
    """, ranked AS (
    SELECT origin_country_code, count(*) AS arrivals,
        row_number() OVER (ORDER BY count(*) DESC, origin_country_code ASC NULLS FIRST) AS rank
    FROM fact_immigration GROUP BY origin_country_code
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.origin_country_code, c.country_name, r.arrivals
FROM ranked r LEFT JOIN dim_country c ON c.country_code = r.origin_country_code WHERE r.rank <= 10"""
)

ARRIVALS_PER_CAPITA = with_star(
    """SELECT d.port_code, d.city_name, d.state_code, d.total_population,
    CAST(coalesce(n.arrivals, 0) AS BIGINT) AS arrivals,
    CASE WHEN d.total_population <> 0 THEN coalesce(n.arrivals, 0) * 1000.0 / d.total_population END AS per_thousand
FROM dim_city_demographics d
LEFT JOIN (SELECT port_code, count(*) AS arrivals FROM fact_immigration GROUP BY port_code) n
    ON n.port_code = d.port_code"""
)

PORT_MONTHLY_TREND = with_star(
    """, counts AS (
    SELECT port_code, entry_year, entry_month, count(*) AS arrivals FROM fact_immigration GROUP BY ALL
)
SELECT c.port_code, c.entry_year, c.entry_month, c.arrivals,
    CASE WHEN c.entry_year IS NOT NULL AND c.entry_month IS NOT NULL THEN CAST(coalesce(p.arrivals, 0) AS BIGINT) END
        AS prev_arrivals,
    CASE WHEN c.entry_year IS NOT NULL AND c.entry_month IS NOT NULL THEN c.arrivals - coalesce(p.arrivals, 0) END
        AS change
FROM counts c LEFT JOIN counts p
    ON p.port_code IS NOT DISTINCT FROM c.port_code
    AND p.entry_year = CASE WHEN c.entry_month = 1 THEN c.entry_year - 1 ELSE c.entry_year END
    AND p.entry_month = CASE WHEN c.entry_month = 1 THEN 12 ELSE c.entry_month - 1 END"""
)

VISA_MIX_BY_COUNTRY = with_star(
    """SELECT origin_country_code,
    CAST(count(*) FILTER (WHERE visa_type_code = '1') AS BIGINT) AS business,
    CAST(count(*) FILTER (WHERE visa_type_code = '2') AS BIGINT) AS pleasure,
    CAST(count(*) FILTER (WHERE visa_type_code = '3') AS BIGINT) AS student,
    CAST(count(*) FILTER (WHERE visa_type_code IS NULL OR visa_type_code NOT IN ('1', '2', '3')) AS BIGINT) AS other,
    count(*) AS total
FROM fact_immigration GROUP BY origin_country_code"""
)

AGE_BAND_PROFILE = with_star(
    """, bands AS (
    SELECT CASE WHEN age >= 0 THEN CAST(floor(age / 10) * 10 AS INTEGER) END AS age_band, gender, count(*) AS travelers
    FROM fact_immigration GROUP BY ALL
)
SELECT age_band, gender, travelers, travelers / sum(travelers) OVER () AS share FROM bands"""
)

_STAYS = """, stays AS (
    SELECT *, CAST(departure_date - arrival_date AS INTEGER) AS stay_days FROM fact_immigration
    WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date >= arrival_date
)
"""

STAY_LENGTH_STATS = with_star(
    _STAYS
    + """SELECT visa_type_code, count(*) AS stays, min(stay_days) AS min_days, max(stay_days) AS max_days,
    avg(stay_days) AS mean_days, CAST(quantile_disc(stay_days, 0.5) AS INTEGER) AS median_days
FROM stays GROUP BY visa_type_code"""
)

OVERSTAY_REPORT = with_star(
    """SELECT origin_country_code, count(*) AS with_limit,
    CAST(count(*) FILTER (WHERE departure_date > entry_date
        OR (departure_date IS NULL AND entry_date < DATE '2016-12-31')) AS BIGINT) AS overstays,
    count(*) FILTER (WHERE departure_date > entry_date
        OR (departure_date IS NULL AND entry_date < DATE '2016-12-31')) / count(*) AS rate
FROM fact_immigration WHERE entry_date IS NOT NULL GROUP BY origin_country_code"""
)

AIRLINE_PORT_SHARE = with_star(
    """, counts AS (
    SELECT port_code, airline, count(*) AS arrivals FROM fact_immigration WHERE airline IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY port_code ORDER BY arrivals DESC, airline) AS rank,
        arrivals / sum(arrivals) OVER (PARTITION BY port_code) AS share
    FROM counts
)
SELECT port_code, CAST(rank AS INTEGER) AS rank, airline, arrivals, share FROM ranked WHERE rank <= 3"""
)

FLIGHT_PASSENGER_COUNTS = with_star(
    """, ranked AS (
    SELECT airline, flight_number, arrival_date, count(*) AS passengers,
        row_number() OVER (ORDER BY count(*) DESC, airline, flight_number, arrival_date) AS rank
    FROM fact_immigration
    WHERE airline IS NOT NULL AND flight_number IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY airline, flight_number, arrival_date
)
SELECT CAST(rank AS INTEGER) AS rank, airline, flight_number, arrival_date, passengers FROM ranked WHERE rank <= 100"""
)

ARRIVALS_CALENDAR_ROLLUP = with_star(
    """SELECT entry_year, entry_month, arrival_date,
    CAST(grouping(entry_year, entry_month, arrival_date) AS INTEGER) AS level, count(*) AS arrivals
FROM fact_immigration GROUP BY ROLLUP (entry_year, entry_month, arrival_date)"""
)

ORIGIN_DESTINATION_MATRIX = with_star(
    """SELECT origin_country_code, us_state_code, count(*) AS arrivals, count(DISTINCT admission_number) AS travelers
FROM fact_immigration GROUP BY ALL"""
)

STAY_BY_COUNTRY = with_star(
    _STAYS
    + """SELECT origin_country_code, count(*) AS stays, avg(stay_days) AS mean_days,
    avg(CASE WHEN stay_days > 30 THEN 1.0 ELSE 0.0 END) AS share_over_30
FROM stays GROUP BY origin_country_code"""
)

PORT_AIRPORTS = with_star(
    """SELECT p.port_code, p.city_name, p.state_code,
    CAST(coalesce(a.airports, 0) AS BIGINT) AS airports, CAST(coalesce(a.with_iata, 0) AS BIGINT) AS with_iata
FROM dim_port p
LEFT JOIN (SELECT lower(municipality) AS city, state_code, count(*) AS airports, count(iata_code) AS with_iata
           FROM dim_airport GROUP BY ALL) a
    ON a.city = lower(p.city_name) AND a.state_code = p.state_code"""
)

# Quality checks ---------------------------------------------------------------

CHECK_NOT_EMPTY = with_star(
    """, probes AS (
    SELECT 'dim_travel_mode' AS table_name, EXISTS (SELECT 1 FROM dim_travel_mode) AS has_rows
    UNION ALL SELECT 'dim_state', EXISTS (SELECT 1 FROM dim_state)
    UNION ALL SELECT 'dim_visa', EXISTS (SELECT 1 FROM dim_visa)
    UNION ALL SELECT 'dim_port', EXISTS (SELECT 1 FROM dim_port)
    UNION ALL SELECT 'dim_country', EXISTS (SELECT 1 FROM dim_country)
    UNION ALL SELECT 'dim_airport', EXISTS (SELECT 1 FROM dim_airport)
    UNION ALL SELECT 'dim_city_demographics', EXISTS (SELECT 1 FROM dim_city_demographics)
    UNION ALL SELECT 'fact_immigration', EXISTS (SELECT 1 FROM fact_immigration)
)
SELECT table_name, has_rows, has_rows AS passed FROM probes"""
)

CHECK_DOMAIN_CARDINALITY = with_star(
    """, pairs AS (
    SELECT 'visa_type_code' AS fact_column,
        (SELECT count(*) FROM (SELECT DISTINCT visa_type_code FROM fact_immigration)) AS fact_distinct,
        (SELECT count(*) FROM (SELECT DISTINCT visa_type_id FROM dim_visa)) AS dimension_distinct
    UNION ALL SELECT 'us_state_code',
        (SELECT count(*) FROM (SELECT DISTINCT us_state_code FROM fact_immigration)),
        (SELECT count(*) FROM (SELECT DISTINCT state_code FROM dim_state))
    UNION ALL SELECT 'travel_mode_code',
        (SELECT count(*) FROM (SELECT DISTINCT travel_mode_code FROM fact_immigration)),
        (SELECT count(*) FROM (SELECT DISTINCT mode_id FROM dim_travel_mode))
    UNION ALL SELECT 'origin_country_code',
        (SELECT count(*) FROM (SELECT DISTINCT origin_country_code FROM fact_immigration)),
        (SELECT count(*) FROM (SELECT DISTINCT country_code FROM dim_country))
    UNION ALL SELECT 'port_code',
        (SELECT count(*) FROM (SELECT DISTINCT port_code FROM fact_immigration)),
        (SELECT count(*) FROM (SELECT DISTINCT port_code FROM dim_port))
)
SELECT fact_column, fact_distinct, dimension_distinct, fact_distinct <= dimension_distinct AS passed FROM pairs"""
)

CHECK_REFERENTIAL_INTEGRITY = with_star(
    """, counts AS (
    SELECT 'visa_type_code' AS fact_column, (SELECT count(*) FROM fact_immigration f
        WHERE f.visa_type_code IS NULL OR f.visa_type_code NOT IN (SELECT visa_type_id FROM dim_visa WHERE visa_type_id IS NOT NULL)) AS orphan_rows
    UNION ALL SELECT 'us_state_code', (SELECT count(*) FROM fact_immigration f
        WHERE f.us_state_code IS NULL OR f.us_state_code NOT IN (SELECT state_code FROM dim_state WHERE state_code IS NOT NULL))
    UNION ALL SELECT 'travel_mode_code', (SELECT count(*) FROM fact_immigration f
        WHERE f.travel_mode_code IS NULL OR f.travel_mode_code NOT IN (SELECT mode_id FROM dim_travel_mode WHERE mode_id IS NOT NULL))
    UNION ALL SELECT 'origin_country_code', (SELECT count(*) FROM fact_immigration f
        WHERE f.origin_country_code IS NULL OR f.origin_country_code NOT IN (SELECT country_code FROM dim_country WHERE country_code IS NOT NULL))
    UNION ALL SELECT 'port_code', (SELECT count(*) FROM fact_immigration f
        WHERE f.port_code IS NULL OR f.port_code NOT IN (SELECT port_code FROM dim_port WHERE port_code IS NOT NULL))
)
SELECT fact_column, orphan_rows, orphan_rows = 0 AS passed FROM counts"""
)


def _key_stats(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
        (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
        (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))
            AS duplicated_keys"""


CHECK_PRIMARY_KEYS = with_star(
    ", keys AS ("
    + "\n    UNION ALL ".join(
        _key_stats(t, k)
        for t, k in [
            ("dim_travel_mode", "mode_id"),
            ("dim_state", "state_code"),
            ("dim_visa", "visa_type_id"),
            ("dim_port", "port_code"),
            ("dim_country", "country_code"),
            ("dim_airport", "ident"),
            ("dim_city_demographics", "port_code"),
        ]
    )
    + """)
SELECT table_name, key_column, null_keys, duplicated_keys, null_keys = 0 AND duplicated_keys = 0 AS passed FROM keys"""
)

# All rows of the four checks in one form.
STAR_QUALITY_REPORT = f"""SELECT 'check_not_empty' AS check_name, table_name, CAST(NULL AS VARCHAR) AS column_name,
    CAST(has_rows AS BIGINT) AS observed, CAST(1 AS BIGINT) AS expected, passed FROM ({CHECK_NOT_EMPTY})
UNION ALL SELECT 'check_domain_cardinality', 'fact_immigration', fact_column, fact_distinct, dimension_distinct, passed
    FROM ({CHECK_DOMAIN_CARDINALITY})
UNION ALL SELECT 'check_referential_integrity', 'fact_immigration', fact_column, orphan_rows, 0, passed
    FROM ({CHECK_REFERENTIAL_INTEGRITY})
UNION ALL SELECT 'check_primary_keys', table_name, key_column, null_keys + duplicated_keys, 0, passed
    FROM ({CHECK_PRIMARY_KEYS})"""

# Distinct values of each fact code column, and rows of each star table.
DISTINCT_COUNT = f"SELECT fact_column, fact_distinct AS distinct_values FROM ({CHECK_DOMAIN_CARDINALITY})"
ROW_COUNT = with_star(
    """SELECT 'dim_travel_mode' AS table_name, count(*) AS rows FROM dim_travel_mode
UNION ALL SELECT 'dim_state', count(*) FROM dim_state
UNION ALL SELECT 'dim_visa', count(*) FROM dim_visa
UNION ALL SELECT 'dim_port', count(*) FROM dim_port
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_airport', count(*) FROM dim_airport
UNION ALL SELECT 'dim_city_demographics', count(*) FROM dim_city_demographics
UNION ALL SELECT 'fact_immigration', count(*) FROM fact_immigration"""
)

# Airports with region and coordinates split out, repeats kept.
AIRPORTS_SPLIT = with_star("SELECT * FROM airport_split")

# Every day of every valid stay, counted per state.
VISITORS_PRESENT = with_star(
    """SELECT us_state_code, CAST(day AS DATE) AS day, count(*) AS present FROM (
    SELECT us_state_code, unnest(generate_series(arrival_date, departure_date, INTERVAL 1 DAY)) AS day
    FROM fact_immigration WHERE departure_date >= arrival_date
) WHERE day BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY ALL"""
)

# Ports whose city name is one or two edits away from an unmatched city, by comparing all pairs of a state.
MATCH_CITIES_FUZZY = with_star(
    """SELECT DISTINCT d.city, d.state_code, p.port_code, p.city_name, CAST(levenshtein(lower(d.city), lower(p.city_name)) AS INTEGER) AS distance
    FROM stage_demographics d JOIN dim_port p ON p.state_code = d.state_code AND levenshtein(lower(d.city), lower(p.city_name)) <= 2
    WHERE NOT EXISTS (SELECT 1 FROM dim_port q WHERE q.state_code = d.state_code AND lower(q.city_name) = lower(d.city))"""
)

# Adding zero makes both zeros one value.
_DRIFT_COLUMNS = {
    f.name: f"{f.name} + 0.0" if f.dataType.typeName() == "double" else f.name for f in ARRIVALS_SCHEMA if f.name not in ("i94yr", "i94mon")
}
# Value shares of each delivery set against those of the delivery before, by a full join.
DELIVERY_DRIFT = f"""WITH months AS (SELECT *, row_number() OVER (ORDER BY i94yr, i94mon) AS place FROM (
    SELECT i94yr, i94mon, count(*) AS total FROM arrivals WHERE NOT isnan(i94yr) AND NOT isnan(i94mon) GROUP BY i94yr, i94mon)),
shares AS ({" UNION ALL ".join(f"SELECT place, '{c}' AS column_name, CAST({value} AS VARCHAR) AS value, count(*) / any_value(total) AS share FROM arrivals JOIN months USING (i94yr, i94mon) GROUP BY ALL" for c, value in _DRIFT_COLUMNS.items())}),
compared AS (SELECT coalesce(a.place, b.place + 1) AS place, coalesce(a.column_name, b.column_name) AS column_name,
    coalesce(a.value, b.value) AS value, coalesce(a.share, 0) AS now, coalesce(b.share, 0) AS before
    FROM shares a FULL JOIN shares b ON a.place = b.place + 1 AND a.column_name = b.column_name AND a.value IS NOT DISTINCT FROM b.value)
SELECT i94yr, i94mon, column_name, coalesce(sum(now) FILTER (value IS NULL), 0) AS null_share,
    coalesce(sum(before) FILTER (value IS NULL), 0) AS previous_null_share, sum(abs(now - before)) / 2 AS distance
FROM compared JOIN months USING (place) WHERE place > 1 GROUP BY ALL"""

# Audits -----------------------------------------------------------------------

_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_FLAGS = f""", country_keys AS (SELECT DISTINCT TRY_CAST(country_code AS DOUBLE) AS k FROM dim_country
        WHERE regexp_full_match(country_code, {_DEC})),
    visa_keys AS (SELECT DISTINCT TRY_CAST(visa_type_id AS DOUBLE) AS k FROM dim_visa
        WHERE regexp_full_match(visa_type_id, {_DEC})),
    mode_keys AS (SELECT DISTINCT TRY_CAST(mode_id AS DOUBLE) AS k FROM dim_travel_mode
        WHERE regexp_full_match(mode_id, {_DEC})),
    flags AS (
    SELECT s.i94res, s.i94port, s.i94addr, s.i94visa, s.i94mode,
        s.i94res IN (SELECT k FROM country_keys) IS TRUE AS m_country,
        s.i94port IN (SELECT port_code FROM dim_port) IS TRUE AS m_port,
        s.i94addr IN (SELECT state_code FROM dim_state) IS TRUE AS m_state,
        s.i94visa IN (SELECT k FROM visa_keys) IS TRUE AS m_visa,
        s.i94mode IN (SELECT k FROM mode_keys) IS TRUE AS m_mode
    FROM stage_arrivals s
)
"""

ARRIVALS_REJECTED = with_star(
    _FLAGS
    + """SELECT lookup, unmatched_rows FROM (
    SELECT 'country' AS lookup, count(*) FILTER (WHERE NOT m_country) AS unmatched_rows FROM flags
    UNION ALL SELECT 'port', count(*) FILTER (WHERE NOT m_port) FROM flags
    UNION ALL SELECT 'state', count(*) FILTER (WHERE NOT m_state) FROM flags
    UNION ALL SELECT 'visa', count(*) FILTER (WHERE NOT m_visa) FROM flags
    UNION ALL SELECT 'mode', count(*) FILTER (WHERE NOT m_mode) FROM flags
    UNION ALL SELECT 'all', count(*) FILTER (WHERE NOT (m_country AND m_port AND m_state AND m_visa AND m_mode)) FROM flags
)"""
)


def _num_text(c: str) -> str:
    return f"CASE WHEN {c} = trunc({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END"


UNMATCHED_CODES = with_star(
    _FLAGS
    + f"""SELECT lookup, code, count(*) AS rows FROM (
    SELECT 'country' AS lookup, {_num_text('i94res')} AS code FROM flags WHERE NOT m_country AND i94res IS NOT NULL
    UNION ALL SELECT 'port', i94port FROM flags WHERE NOT m_port AND i94port IS NOT NULL
    UNION ALL SELECT 'state', i94addr FROM flags WHERE NOT m_state AND i94addr IS NOT NULL
    UNION ALL SELECT 'visa', {_num_text('i94visa')} FROM flags WHERE NOT m_visa AND i94visa IS NOT NULL
    UNION ALL SELECT 'mode', {_num_text('i94mode')} FROM flags WHERE NOT m_mode AND i94mode IS NOT NULL
) GROUP BY lookup, code"""
)

STAGING_ROW_AUDIT = with_star(
    """SELECT raw_rows, all_null_rows, staged_rows, raw_rows - staged_rows AS removed_rows FROM (
    SELECT (SELECT count(*) FROM arrivals) AS raw_rows,
        (SELECT count(*) FROM arrivals WHERE """
    + " AND ".join(
        f"{c.strip()} IS NULL"
        for c in (
            "cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa, "
            "count, dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender, insnum, "
            "airline, admnum, fltno, visatype"
        ).split(",")
    )
    + """) AS all_null_rows,
        (SELECT count(*) FROM stage_arrivals) AS staged_rows
)"""
)

REPEAT_ADMISSIONS = with_star(
    """SELECT admission_number, count(*) AS fact_rows, count(DISTINCT cicid) AS distinct_cicids
FROM fact_immigration WHERE admission_number IS NOT NULL GROUP BY admission_number HAVING count(*) > 1"""
)

LATE_ARRIVALS_REPORT = with_star(
    """, delays AS (
    SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
        CAST(CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND substr(dtadfile, 1, 4) <> '0000'
             THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END - arrdate AS INTEGER) AS delay
    FROM stage_arrivals
)
SELECT year, month, count(*) AS records, CAST(count(*) FILTER (WHERE delay > 14) AS BIGINT) AS late,
    max(delay) AS max_delay
FROM delays WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""
)

ADMITTED_UNTIL_AUDIT = with_star(
    """, kinds AS (
    SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
        CASE WHEN dtaddto IS NULL THEN 'missing'
             WHEN dtaddto = 'D/S' THEN 'duration_of_status'
             WHEN regexp_full_match(dtaddto, '[0-9]{8}') AND substr(dtaddto, 5, 4) <> '0000'
                  AND try_strptime(dtaddto, '%m%d%Y') IS NOT NULL THEN 'valid_date'
             ELSE 'invalid' END AS kind
    FROM stage_arrivals
)
SELECT year, month, count(*) AS records,
    CAST(count(*) FILTER (WHERE kind = 'valid_date') AS BIGINT) AS valid_date,
    CAST(count(*) FILTER (WHERE kind = 'duration_of_status') AS BIGINT) AS duration_of_status,
    CAST(count(*) FILTER (WHERE kind = 'missing') AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE kind = 'invalid') AS BIGINT) AS invalid
FROM kinds WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""
)

UNMATCHED_CITIES = with_star(
    """SELECT t.city, t.state_code, t.total_population FROM city_totals t
WHERE NOT EXISTS (SELECT 1 FROM dim_port p WHERE lower(p.city_name) = lower(t.city) AND p.state_code = t.state_code)"""
)

VISA_CLASS_MIX = with_star(
    """SELECT entry_year, entry_month, visa_type_code, visa_type, count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY entry_year, entry_month, visa_type_code) AS share
FROM fact_immigration GROUP BY entry_year, entry_month, visa_type_code, visa_type"""
)
