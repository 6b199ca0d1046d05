"""Dashboard filters on year range, attack type and industry."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    asc,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from threatlens.operators.reports import loss_or_null
from threatlens.operators.shaping import rank_groups, rank_rows
from threatlens.schemas import TABLE_SCHEMAS
from threatlens.sources.tables import create_small_dataframe

DIMENSIONS = ("year", "attack_type", "target_industry")

DETAIL_COLUMNS = (
    "country",
    "year",
    "attack_type",
    "target_industry",
    "financial_loss_m",
    "affected_users",
    "event_count",
    "event_avg_severity",
    "session_avg_data_gb",
)


@dataclass(frozen=True)
class Selection:
    """Filter criteria with inclusive year bounds. ``None`` matches any non-null value; an empty list matches none."""

    year_from: int | None = None
    year_to: int | None = None
    attack_types: Sequence[str] | None = None
    industries: Sequence[str] | None = None

    def predicate(self) -> Column:
        """Build the filter on untransformed columns to allow partition pruning and Parquet predicate pushdown."""
        year = col("year")
        condition = year.isNotNull()
        if self.year_from is not None:
            condition &= year >= self.year_from
        if self.year_to is not None:
            condition &= year <= self.year_to
        for name, allowed in (
            ("attack_type", self.attack_types),
            ("target_industry", self.industries),
        ):
            condition &= (
                col(name).isNotNull()
                if allowed is None
                else col(name).isin(list(allowed))
            )
        return condition

    def as_saved_filter(self, spark: SparkSession, filter_id: int = 0) -> DataFrame:
        """Return this selection as a single-row ``saved_filters`` DataFrame."""
        row = (
            filter_id,
            self.year_from,
            self.year_to,
            self.attack_types,
            self.industries,
        )
        return create_small_dataframe(spark, [row], TABLE_SCHEMAS["saved_filters"])


def filter_incidents(
    incidents: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return incidents matching ``selection``. Rows with a null year, attack type or industry never match."""
    return incidents.filter(selection.predicate())


def match_saved_filters(cells: DataFrame, filters: DataFrame) -> DataFrame:
    """Return each row of ``cells`` once per matching saved filter, tagged with its ``filter_id``.

    This is an equi-join on attack type, with null as a wildcard key. Each filter is exploded to one row
    per type, or to null if it allows any type. Each cell joins on both its own type and null.
    """
    wildcard = lit(None).cast("string")
    allowed_types = array_distinct(array_compact("attack_types"))
    keyed_filters = filters.withColumn(
        "listed_under", explode(coalesce(allowed_types, array(wildcard)))
    )
    keyed_cells = filter_incidents(cells).withColumn(
        "looks_under", explode(array("attack_type", wildcard))
    )
    join_conditions = [
        col("looks_under").eqNullSafe(col("listed_under")),
        col("year_from").isNull() | (col("year") >= col("year_from")),
        col("year_to").isNull() | (col("year") <= col("year_to")),
        col("industries").isNull()
        | array_contains("industries", col("target_industry")),
    ]
    return keyed_cells.join(keyed_filters, join_conditions).select(
        "filter_id", *cells.columns
    )


def get_filter_options(incidents: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each filter dimension, ranked in their natural order."""
    combinations = (
        incidents.select(*DIMENSIONS)
        .distinct()
        .withColumn("year", col("year").cast("string"))
    )
    options = (
        combinations.unpivot([], list(DIMENSIONS), "dimension", "value")
        .dropna()
        .distinct()
    )
    numeric_year = when(col("dimension") == "year", col("value").try_cast("int"))
    return rank_groups(options, [numeric_year, col("value")], within=["dimension"])


def incident_detail(
    enriched: DataFrame,
    selection: Selection = Selection(),
    key: Sequence[str] = ("incident_id",),
) -> DataFrame:
    """Return matching enriched incidents, ranked by descending loss, then by ``key``. Missing losses rank last."""
    filtered = filter_incidents(enriched, selection).select(*key, *DETAIL_COLUMNS)
    ranked = rank_rows(filtered, [loss_or_null().desc_nulls_last(), *map(asc, key)])
    return ranked.select(*key, "rank", *DETAIL_COLUMNS)
