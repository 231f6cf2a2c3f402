"""The star tables as named views for analyst SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.plans.star import Star

# An example analyst question: arrivals per destination state and visa
# category, with names, busiest first.
SAMPLE_ANALYST_SQL = """
SELECT s.state_name, v.visa_type, f.us_state_code, f.visa_type_code, count(*) AS arrivals
FROM fact_immigration f
JOIN dim_state s ON s.state_code = f.us_state_code
JOIN dim_visa v ON v.visa_type_id = f.visa_type_code
GROUP BY s.state_name, v.visa_type, f.us_state_code, f.visa_type_code
"""


def register_star_views(star: Star, prefix: str = "") -> list[str]:
    """Register the seven dimensions and the fact as temporary views.

    Views are lazy: a query over them plans against the underlying
    DataFrames, so filters and projections still reach the scans.
    """
    names = []
    for name, df in star.tables().items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


def run_sql(star: Star, sql: str, prefix: str = "") -> DataFrame:
    """Register the star views and run ``sql`` over them."""
    register_star_views(star, prefix)
    return star.label_files.sparkSession.sql(sql)
