"""The star schema as a set of lazily built DataFrames.

``Star`` wires the raw inputs to every dimension and to the fact. Nothing
runs until a table is used, apart from one small count over the extracted
code lists: it proves how many rows a code-list dimension can hold, which
decides whether dimensions are broadcast into the fact joins.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import dimensions as D
from starforge.operators.facts import CodeDimensions, fact_immigration, matched_in_place, stage_arrivals, stage_by_folder, staged_columns
from starforge.sinks.parquet import deal_by_partition
from starforge.sources.labels import label_codes
from starforge.sources.tables import RawTables


class Star:
    """Dimensions and fact built from the four raw inputs."""

    def __init__(
        self,
        label_files: DataFrame,
        arrivals: DataFrame | None = None,
        city_demographics: DataFrame | None = None,
        airport_codes: DataFrame | None = None,
    ):
        self.label_files = label_files
        self.arrivals = arrivals
        self.city_demographics = city_demographics
        self.airport_codes = airport_codes

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> Star:
        """Star over the Parquet tables ``<root>/<name>.parquet``."""
        raw = RawTables(spark, root)
        return cls(raw.label_files, raw.arrivals, raw.city_demographics, raw.airport_codes)

    @cached_property
    def codes(self) -> DataFrame:
        return label_codes(self.label_files)

    @cached_property
    def code_row_bound(self) -> int:
        """Upper bound on the rows of any code-list dimension."""
        return self.codes.count()

    @cached_property
    def dim_travel_mode(self) -> DataFrame:
        return D.dim_travel_mode(self.codes)

    @cached_property
    def dim_state(self) -> DataFrame:
        return D.dim_state(self.codes)

    @cached_property
    def dim_visa(self) -> DataFrame:
        return D.dim_visa(self.codes)

    @cached_property
    def dim_port(self) -> DataFrame:
        return D.dim_port(self.codes)

    @cached_property
    def dim_country(self) -> DataFrame:
        return D.dim_country(self.codes)

    @cached_property
    def dim_airport(self) -> DataFrame:
        return D.dim_airport(self.airport_codes)

    @cached_property
    def staged_demographics(self) -> DataFrame:
        return D.stage_demographics(self.city_demographics)

    @cached_property
    def dim_city_demographics(self) -> DataFrame:
        return D.dim_city_demographics(self.staged_demographics, self.dim_port, self.code_row_bound)

    @cached_property
    def staged_arrivals(self) -> DataFrame:
        return stage_arrivals(self.arrivals)

    @cached_property
    def code_dimensions(self) -> CodeDimensions:
        return CodeDimensions(
            country=self.dim_country,
            port=self.dim_port,
            state=self.dim_state,
            visa=self.dim_visa,
            travel_mode=self.dim_travel_mode,
            row_bound=self.code_row_bound,
        )

    @cached_property
    def fact_immigration(self) -> DataFrame:
        return fact_immigration(self.staged_arrivals, self.code_dimensions)

    @cached_property
    def fact_by_folder(self) -> DataFrame:
        """The fact's rows dealt out as its partitioned table stores them, to be written without another shuffle."""
        if not matched_in_place(self.code_dimensions):
            return deal_by_partition(self.fact_immigration)
        return fact_immigration(stage_by_folder(self.arrivals), self.code_dimensions)

    @cached_property
    def matched_arrivals(self) -> DataFrame:
        """Fact rows before repeats are removed, for questions that repeats don't change; needs no shuffle."""
        return fact_immigration(staged_columns(self.arrivals), self.code_dimensions)

    def table(self, name: str) -> DataFrame:
        """A star table by name, for example ``'dim_port'`` or ``'fact_immigration'``."""
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        """The seven dimensions and the fact, by name."""
        from starforge.schemas import STAR_TABLES

        return {name: self.table(name) for name in STAR_TABLES}
