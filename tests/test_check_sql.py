"""Every exact query equals its DuckDB check statement, on clean and odd data."""

from __future__ import annotations

import pytest

from starforge import jobs
from starforge.operators import reports_sql as R
from starforge.operators import star_sql as S
from starforge.plans.views import SAMPLE_ANALYST_SQL
from starforge.sources import labels_sql as LS
from tests.compare import assert_same

CASES = {
    "label_codes": (jobs.label_codes, LS.LABEL_CODES),
    "code_list": (jobs.code_list, LS.CODE_LIST),
    "label_lines_rejected": (jobs.label_lines_rejected, LS.LABEL_LINES_REJECTED),
    "code_list_conflicts": (jobs.code_list_conflicts, LS.CODE_LIST_CONFLICTS),
    "dim_travel_mode": (jobs.dim_travel_mode, S.DIM_TRAVEL_MODE),
    "dim_state": (jobs.dim_state, S.DIM_STATE),
    "dim_visa": (jobs.dim_visa, S.DIM_VISA),
    "dim_port": (jobs.dim_port, S.DIM_PORT),
    "dim_country": (jobs.dim_country, S.DIM_COUNTRY),
    "dim_airport": (jobs.dim_airport, S.DIM_AIRPORT),
    "stage_demographics": (jobs.stage_demographics, S.STAGE_DEMOGRAPHICS),
    "city_totals": (jobs.city_totals, S.CITY_TOTALS),
    "dim_city_demographics": (jobs.dim_city_demographics, S.DIM_CITY_DEMOGRAPHICS),
    "stage_arrivals": (jobs.stage_arrivals, S.STAGE_ARRIVALS),
    "fact_immigration": (jobs.fact_immigration, S.FACT_IMMIGRATION),
    "tourist_flow": (jobs.tourist_flow, R.TOURIST_FLOW),
    "top_city_by_month": (jobs.top_city_by_month, R.TOP_CITY_BY_MONTH),
    "busiest_ports": (jobs.busiest_ports, R.BUSIEST_PORTS),
    "airports_by_location": (jobs.airports_by_location, R.AIRPORTS_BY_LOCATION),
    "travelers_by_category": (jobs.travelers_by_category, R.TRAVELERS_BY_CATEGORY),
    "top_origin_countries": (jobs.top_origin_countries, R.TOP_ORIGIN_COUNTRIES),
    "arrivals_per_capita": (jobs.arrivals_per_capita, R.ARRIVALS_PER_CAPITA),
    "port_monthly_trend": (jobs.port_monthly_trend, R.PORT_MONTHLY_TREND),
    "visa_mix_by_country": (jobs.visa_mix_by_country, R.VISA_MIX_BY_COUNTRY),
    "age_band_profile": (jobs.age_band_profile, R.AGE_BAND_PROFILE),
    "stay_length_stats": (jobs.stay_length_stats, R.STAY_LENGTH_STATS),
    "overstay_report": (jobs.overstay_report, R.OVERSTAY_REPORT),
    "airline_port_share": (jobs.airline_port_share, R.AIRLINE_PORT_SHARE),
    "flight_passenger_counts": (jobs.flight_passenger_counts, R.FLIGHT_PASSENGER_COUNTS),
    "arrivals_calendar_rollup": (jobs.arrivals_calendar_rollup, R.ARRIVALS_CALENDAR_ROLLUP),
    "origin_destination_matrix": (jobs.origin_destination_matrix, R.ORIGIN_DESTINATION_MATRIX),
    "stay_by_country": (jobs.stay_by_country, R.STAY_BY_COUNTRY),
    "port_airports": (jobs.port_airports, R.PORT_AIRPORTS),
    "check_not_empty": (jobs.check_not_empty, R.CHECK_NOT_EMPTY),
    "check_domain_cardinality": (jobs.check_domain_cardinality, R.CHECK_DOMAIN_CARDINALITY),
    "check_referential_integrity": (jobs.check_referential_integrity, R.CHECK_REFERENTIAL_INTEGRITY),
    "check_primary_keys": (jobs.check_primary_keys, R.CHECK_PRIMARY_KEYS),
    "arrivals_rejected": (jobs.arrivals_rejected, R.ARRIVALS_REJECTED),
    "unmatched_codes": (jobs.unmatched_codes, R.UNMATCHED_CODES),
    "staging_row_audit": (jobs.staging_row_audit, R.STAGING_ROW_AUDIT),
    "repeat_admissions": (jobs.repeat_admissions, R.REPEAT_ADMISSIONS),
    "late_arrivals_report": (jobs.late_arrivals_report, R.LATE_ARRIVALS_REPORT),
    "admitted_until_audit": (jobs.admitted_until_audit, R.ADMITTED_UNTIL_AUDIT),
    "unmatched_cities": (jobs.unmatched_cities, R.UNMATCHED_CITIES),
    "visa_class_mix": (jobs.visa_class_mix, R.VISA_CLASS_MIX),
    "visitors_present": (jobs.visitors_present, R.VISITORS_PRESENT),
    "star_quality_report": (jobs.star_quality_report, R.STAR_QUALITY_REPORT),
    "distinct_count": (jobs.distinct_count, R.DISTINCT_COUNT),
    "row_count": (jobs.row_count, R.ROW_COUNT),
    "drop_columns": (jobs.drop_columns, R.AIRPORTS_SPLIT),
    "sql_over_views": (jobs.sql_over_views, S.with_star(SAMPLE_ANALYST_SQL)),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_check_sql(spark, tables_dir, folder, name):
    job, sql = CASES[name]
    root = str(tables_dir / folder)
    assert_same(job(spark, root), root, sql, f"{name}@{folder}")
