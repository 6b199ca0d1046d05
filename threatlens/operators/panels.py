"""Dashboard KPIs and incident panels, computed for any number of filters at once.

Incidents are scanned once and pre-aggregated into cube *cells*: additive metrics per year, attack type
and industry, plus country where needed. The cell count grows with dimension cardinality, not incident
volume. Filters are matched against the cells, and each panel is a small aggregate of the matching cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    first,
    grouping_id,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from threatlens.functions.values import percent
from threatlens.operators.audit import row_count
from threatlens.operators.reports import loss_or_null
from threatlens.operators.selection import DIMENSIONS
from threatlens.operators.shaping import rank_groups

TOP_BY_INCIDENTS, TOP_BY_LOSS = 10, 15

# Enrichment metrics that depend only on attack type and year, so they are constant within a cell.
_CELL_CONTEXT_COLUMNS = ("event_avg_severity", "session_avg_data_gb")
_PANEL_ROW_SCHEMA = "struct<panel: string, label: string, year: int, value: double>"


def aggregate_incident_cells(
    incidents: DataFrame, by_country: bool = False
) -> DataFrame:
    """Aggregate incidents into cells, keeping the severity and data volume metrics if the input is enriched."""
    return incidents.groupBy(*DIMENSIONS, *(["country"] if by_country else [])).agg(
        count("*").alias("incidents"),
        F.sum(loss_or_null()).alias("loss_m"),
        count(loss_or_null()).alias("known_losses"),
        # Sum as double: a 64-bit integer sum could overflow, and users are only displayed in billions.
        F.sum(col("affected_users").cast("double")).alias("users"),
        *[
            F.max(name).alias(name)
            for name in _CELL_CONTEXT_COLUMNS
            if name in incidents.columns
        ],
    )


def _total_incidents() -> Column:
    return F.sum("incidents").alias("incidents")


def _total_loss() -> Column:
    return zeroifnull(F.sum("loss_m")).alias("total_loss_m")


def _rank_within_filter(
    groups: DataFrame, sort_order: Column, tiebreaker: str
) -> DataFrame:
    return rank_groups(groups, [sort_order, asc(tiebreaker)], within=["filter_id"])


def kpis(
    matched_cells: DataFrame, filters: DataFrame, live_events: DataFrame
) -> DataFrame:
    """Compute the five KPIs per filter, with zeros if nothing matches. The live event count is never filtered."""
    metrics = matched_cells.groupBy("filter_id").agg(
        _total_incidents(),
        (F.sum("loss_m") / 1e3).alias("loss_billions"),
        (F.sum("users") / 1e9).alias("users_billions"),
        count_distinct("country").alias("countries"),
    )
    filter_metrics = (
        filters.select("filter_id").join(metrics, "filter_id", "left").fillna(0)
    )
    return filter_metrics.withColumn("live_events", row_count(live_events))


def attack_share(matched_cells: DataFrame) -> DataFrame:
    """Return each attack type's incident count and its percentage of the filter's total."""
    by_type = matched_cells.groupBy("filter_id", "attack_type").agg(_total_incidents())
    filter_total = F.sum("incidents").over(Window.partitionBy("filter_id"))
    return by_type.withColumn("share_pct", percent(col("incidents"), filter_total))


def loss_by_year_attack(matched_cells: DataFrame, dense: bool = False) -> DataFrame:
    """Sum losses by year and attack type. ``dense`` zero-fills combinations with no incidents."""
    trend = matched_cells.groupBy("filter_id", "year", "attack_type").agg(_total_loss())
    return _fill_gaps(trend, "total_loss_m") if dense else trend


def incidents_by_year_attack(
    matched_cells: DataFrame, dense: bool = False
) -> DataFrame:
    """Count incidents by year and attack type. ``dense`` zero-fills combinations with no incidents."""
    trend = matched_cells.groupBy("filter_id", "year", "attack_type").agg(
        _total_incidents()
    )
    return _fill_gaps(trend, "incidents") if dense else trend


def _fill_gaps(trend: DataFrame, metric: str) -> DataFrame:
    """Zero-fill each attack type's series so it covers every year present for its filter."""
    years = collect_set("year").over(Window.partitionBy("filter_id"))
    values_by_year = map_from_entries(collect_list(struct("year", metric)))
    series = (
        trend.withColumn("axis", years)
        .groupBy("filter_id", "attack_type")
        .agg(first("axis").alias("axis"), values_by_year.alias("points"))
    )
    value = zeroifnull(try_element_at("points", col("year"))).alias(metric)
    return series.withColumn("year", explode("axis")).select(
        "filter_id", "year", "attack_type", value
    )


def avg_loss_by_attack(matched_cells: DataFrame) -> DataFrame:
    """Rank attack types by mean loss, ascending. Types with no known loss rank last."""
    mean = try_divide(F.sum("loss_m"), F.sum("known_losses"))
    by_type = matched_cells.groupBy("filter_id", "attack_type").agg(
        mean.alias("avg_loss_m")
    )
    return _rank_within_filter(by_type, asc_nulls_last("avg_loss_m"), "attack_type")


def incidents_by_industry(matched_cells: DataFrame) -> DataFrame:
    """Rank industries by incident count, descending."""
    by_industry = matched_cells.groupBy("filter_id", "target_industry").agg(
        _total_incidents()
    )
    return _rank_within_filter(by_industry, desc("incidents"), "target_industry")


def severity_by_attack(matched_cells: DataFrame) -> DataFrame:
    """Rank attack types by mean event severity, weighting years by incident count rather than event count.

    Means are compared at nine decimal places so that floating-point summation order can't affect the ranking.
    """
    weighted_mean = F.sum(col("event_avg_severity") * col("incidents")) / F.sum(
        "incidents"
    )
    enriched_cells = matched_cells.filter(col("event_avg_severity").isNotNull())
    by_type = enriched_cells.groupBy("filter_id", "attack_type").agg(
        weighted_mean.alias("avg_event_severity")
    )
    return _rank_within_filter(
        by_type, F.round("avg_event_severity", 9).desc(), "attack_type"
    )


def data_by_attack(matched_cells: DataFrame) -> DataFrame:
    """Rank attack types by mean data compromised per session, which is the same for all incidents of a type."""
    enriched_cells = matched_cells.filter(col("session_avg_data_gb").isNotNull())
    by_type = enriched_cells.groupBy("filter_id", "attack_type").agg(
        F.max("session_avg_data_gb").alias("avg_data_gb")
    )
    return _rank_within_filter(by_type, desc("avg_data_gb"), "attack_type")


def top_countries_by_incidents(
    matched_cells: DataFrame, k: int = TOP_BY_INCIDENTS
) -> DataFrame:
    """Return the top ``k`` countries by incident count."""
    by_country = (
        matched_cells.dropna(subset="country")
        .groupBy("filter_id", "country")
        .agg(_total_incidents())
    )
    return _rank_within_filter(by_country, desc("incidents"), "country").filter(
        col("rank") <= k
    )


def top_countries_by_loss(matched_cells: DataFrame, k: int = TOP_BY_LOSS) -> DataFrame:
    """Return the top ``k`` countries by total loss, compared at six decimal places."""
    by_country = (
        matched_cells.dropna(subset="country")
        .groupBy("filter_id", "country")
        .agg(_total_loss())
    )
    return _rank_within_filter(
        by_country, F.round("total_loss_m", 6).desc(), "country"
    ).filter(col("rank") <= k)


def all_panels(cells: DataFrame, live_events: DataFrame) -> DataFrame:
    """Compute all panels for one selection's cells in a single pass, in long format: ``panel, label, year, value``."""
    # A placeholder cell guarantees a KPI row even for an empty selection; its null labels are dropped.
    cells = cells.unionByName(
        cells.sparkSession.sql("SELECT 0L AS incidents"), allowMissingColumns=True
    )
    keys = attack, year, industry, country = (
        "attack_type",
        "year",
        "target_industry",
        "country",
    )
    severity_weight = when(isnotnull("event_avg_severity"), col("incidents"))
    groups = cells.groupingSets(
        [[], [attack], [attack, year], [industry], [country]], *keys
    ).agg(
        (grouping_id() == 2 ** len(keys) - 1).alias("is_total"),
        _total_incidents(),
        _total_loss(),
        zeroifnull(F.sum("users")).alias("users"),
        try_divide(F.sum("loss_m"), F.sum("known_losses")).alias("avg_loss"),
        (
            F.sum(col("event_avg_severity") * severity_weight) / F.sum(severity_weight)
        ).alias("severity"),
        F.max("session_avg_data_gb").alias("data_gb"),
    )
    is_total = col("is_total")
    is_trend = isnotnull(year)
    is_country = isnotnull(country)
    is_attack = isnotnull(attack) & ~is_trend
    global_window = Window.partitionBy()
    incidents = col("incidents")
    loss = col("total_loss_m")

    def is_top_country(k: int, metric: Column) -> Column:
        return is_country & (
            row_number().over(
                global_window.orderBy(~is_country, metric.desc(), country)
            )
            <= k
        )

    def build_entry(
        panel: str, condition: Column, value: Column, label: str | None = None
    ) -> Column:
        row_label = coalesce(lit(label), attack, industry, country)
        return when(
            condition,
            struct(lit(panel), row_label, year, value.cast("double")).cast(
                _PANEL_ROW_SCHEMA
            ),
        )

    entries = [
        build_entry("kpi", is_total, incidents, "incidents"),
        build_entry("kpi", is_total, loss / 1e3, "loss_billions"),
        build_entry("kpi", is_total, col("users") / 1e9, "users_billions"),
        build_entry("kpi", is_total, count(country).over(global_window), "countries"),
        build_entry("kpi", is_total, row_count(live_events), "live_events"),
        build_entry(
            "share", is_attack, percent(incidents, F.max(incidents).over(global_window))
        ),
        build_entry("loss_trend", is_trend, loss),
        build_entry("count_trend", is_trend, incidents),
        build_entry("avg_loss", is_attack, col("avg_loss")),
        *[
            build_entry(metric, is_attack & isnotnull(metric), col(metric))
            for metric in ("severity", "data_gb")
        ],
        build_entry("industry", isnotnull(industry), incidents),
        build_entry(
            "top_count", is_top_country(TOP_BY_INCIDENTS, incidents), incidents
        ),
        build_entry("top_loss", is_top_country(TOP_BY_LOSS, F.round(loss, 6)), loss),
    ]
    return groups.select(array(*entries).alias("entries")).select(
        inline(array_compact("entries"))
    )
