"""Parse uploaded CSV files, each with its own headers and column order, from a table of raw lines.

A file is never collected into a single task. Its header is reduced to a *layout*, one small row per
file, and the layouts are joined to the data lines across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    array_size,
    bit_and,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    lit,
    min_by,
    nullifzero,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from threatlens.functions.csv_cells import split_record, unquote
from threatlens.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_blank,
    parse_as,
    to_flag,
)
from threatlens.operators.shaping import LookupTable, evaluate_once
from threatlens.schemas import UPLOAD_FIELDS

ACCEPTED, BLANK, NO_HEADER, BADLY_QUOTED, WRONG_WIDTH = LINE_STATUSES = (
    "accepted",
    "blank",
    "no_header",
    "badly_quoted",
    "wrong_width",
)

# Maps the headers in each dataset's standard export to column names.
STANDARD_HEADERS = {
    "Country": "country",
    "Year": "year",
    "Attack Type": "attack_type",
    "Target Industry": "target_industry",
    "Financial Loss (in Million $)": "financial_loss_m",
    "Number of Affected Users": "affected_users",
    "Attack Source": "attack_source",
    "Security Vulnerability Type": "vulnerability_type",
    "Defense Mechanism Used": "defense_mechanism",
    "Incident Resolution Time (in Hours)": "resolution_hours",
    "Event ID": "event_id",
    "Timestamp": "ts",
    "Source IP": "source_ip",
    "Destination IP": "destination_ip",
    "User Agent": "user_agent",
    "Attack Severity": "attack_severity",
    "Data Exfiltrated": "data_exfiltrated",
    "Threat Intelligence": "threat_intel",
    "Response Action": "response_action",
    "timestamp": "ts",
    "data_compromised_GB": "data_compromised_gb",
}

# One bit per type that a cell can be parsed as, narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_id, dataset, headers, width`` for each file whose first line is correctly quoted."""
    first_lines = (
        lines.filter(col("line_no") == 1)
        .groupBy("file_id")
        .agg(
            min_by("dataset", "line_id").alias("dataset"),
            min_by("line", "line_id").alias("line"),
        )
    )
    parsed = first_lines.select(
        "file_id",
        "dataset",
        transform(split_record(col("line")), unquote).alias("headers"),
    )
    return parsed.filter(col("headers").isNotNull()).withColumn(
        "width", array_size("headers")
    )


def resolve_file_layouts(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Extend :func:`extract_file_headers` with ``names``: each header's alias, or the header itself if it has none."""
    header_cells = extract_file_headers(lines).select(
        "file_id",
        "dataset",
        "width",
        posexplode("headers").alias("place", "header_text"),
    )
    aliased = header_cells.join(aliases, "header_text", "left")
    column = struct(
        "place", "header_text", coalesce("field_name", "header_text").alias("name")
    )
    layouts = aliased.groupBy("file_id", "dataset", "width").agg(
        sort_array(collect_list(column)).alias("columns")
    )
    return layouts.withColumns(
        {"headers": col("columns.header_text"), "names": col("columns.name")}
    ).drop("columns")


def validate_lines(
    lines: DataFrame, layouts: LookupTable, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the data lines with parsed ``cells``, a ``status`` and ``extra_columns`` from their file's layout."""
    line = col("line")
    cells = col("cells")
    width = col("width")
    with_layout = layouts.add_to(
        lines.filter(col("line_no") > 1),
        ["width", *extra_columns],
        spread_by=["line_id"],
    )
    status = (
        when(is_blank(line), BLANK)
        .when(width.isNull(), NO_HEADER)
        .when(cells.isNull(), BADLY_QUOTED)
        .when(array_size(cells) != width, WRONG_WIDTH)
        .otherwise(ACCEPTED)
    )
    return evaluate_once(with_layout, cells=split_record(line)).withColumn(
        "status", status
    )


def validate_dataset_lines(
    lines: DataFrame, aliases: DataFrame, dataset: str
) -> DataFrame:
    """Run :func:`validate_lines` on one dataset's files, adding the position of each field as ``places``.

    Positions are 1-based and null for missing columns. For duplicate column names, the leftmost is used.
    """
    dataset_lines = lines.filter(col("dataset") == dataset)
    positions = transform(
        lit(UPLOAD_FIELDS[dataset].names),
        lambda name: nullifzero(array_position("names", name)).cast("int"),
    )
    layouts = resolve_file_layouts(dataset_lines, aliases).select(
        "file_id", "width", positions.alias("places")
    )
    return validate_lines(dataset_lines, LookupTable(layouts, "file_id"), ["places"])


def cast_accepted_lines(validated_lines: DataFrame, dataset: str) -> DataFrame:
    """Cast lines accepted by :func:`validate_dataset_lines` to the dataset's schema. Unparseable cells become null."""
    fields = UPLOAD_FIELDS[dataset]
    cells = [
        unquote(element_at("cells", col("places")[index])).alias(name)
        for index, name in enumerate(fields.names)
    ]
    raw_rows = validated_lines.filter(col("status") == ACCEPTED).select(
        "line_id", "file_id", *cells
    )
    return raw_rows.withColumns(
        {field.name: parse_as(col(field.name), field.dataType) for field in fields}
    )


def cast_text_columns(
    raw_rows: DataFrame, aliases: DataFrame, dataset: str
) -> DataFrame:
    """Cast string columns named by CSV headers to the dataset's schema, using the same rules as for raw lines."""
    matched_aliases = aliases.filter(col("header_text").isin(raw_rows.columns))
    renames = {
        alias.header_text: alias.field_name for alias in matched_aliases.collect()
    }
    names = [renames.get(header, header) for header in raw_rows.columns]
    cells = raw_rows.toDF(*[f"cell_{index}" for index in range(len(names))])

    def get_column_or_null(name: str) -> Column:
        return (
            col(f"cell_{names.index(name)}")
            if name in names
            else lit(None).cast("string")
        )

    return cells.select(
        *[
            parse_as(get_column_or_null(field.name), field.dataType).alias(field.name)
            for field in UPLOAD_FIELDS[dataset]
        ]
    )


def is_rejected() -> Column:
    """Return a predicate matching validated lines that are neither accepted nor blank."""
    return ~col("status").isin(ACCEPTED, BLANK)


def validate_files(layouts: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Report missing columns, ignored headers and line counts for each file of a known dataset.

    ``line_counts`` holds a ``count`` of lines for each ``file_id`` and ``status``.
    """
    names, headers = col("names"), col("headers")
    expected_columns = coalesce(
        *[
            when(col("dataset") == dataset, lit(sorted(fields.names)))
            for dataset, fields in UPLOAD_FIELDS.items()
        ]
    )

    def is_ignored(_: Column, index: Column) -> Column:
        name = get(names, index)
        return ~array_contains("expected", name) | (
            array_position(names, name) <= index
        )

    header_checks = (
        layouts.filter(col("dataset").isin(*UPLOAD_FIELDS))
        .withColumn("expected", expected_columns)
        .select(
            "file_id",
            "dataset",
            array_except("expected", names).alias("missing_columns"),
            F.filter(headers, is_ignored).alias("ignored_headers"),
        )
    )
    counts_by_file = line_counts.groupBy("file_id").agg(
        F.sum("count").alias("data_lines"),
        F.sum(when(col("status") == BLANK, col("count"))).alias("blank_lines"),
        F.sum(when(is_rejected(), col("count"))).alias("rejected_lines"),
        F.sum(when(col("status") == ACCEPTED, col("count"))).alias("accepted_lines"),
    )
    is_valid = (array_size("missing_columns") == 0) & (col("rejected_lines") == 0)
    return (
        header_checks.join(counts_by_file, "file_id", "left")
        .fillna(0)
        .withColumn("valid", is_valid)
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every non-empty cell, for each file and column.

    Each cell yields a bitmask of compatible types, and a column's mask is their bitwise AND. This is
    a regular aggregation, so all values are checked in parallel regardless of file size.
    """
    layouts = LookupTable(extract_file_headers(lines), "file_id")
    accepted_lines = validate_lines(lines, layouts).filter(col("status") == ACCEPTED)
    cells = accepted_lines.select("file_id", posexplode("cells").alias("place", "cell"))
    non_empty = cells.filter(~col("cell").isin("", '""')).withColumn(
        "text", unquote(col("cell"))
    )
    text = col("text")
    numeric_mask = when(
        text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
        _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
    ).otherwise(_TYPE_BITS["double"])
    type_mask = (
        when(text.rlike(DECIMAL_PATTERN), numeric_mask)
        .when(to_flag(text).isNotNull(), _TYPE_BITS["boolean"])
        .otherwise(0)
    )
    column_stats = non_empty.groupBy("file_id", "place").agg(
        count("*").alias("filled_cells"), bit_and(type_mask).alias("fits")
    )
    candidate_types = [
        when(col("fits").bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    headers = layouts.table.select(
        "file_id", posexplode("headers").alias("place", "header_text")
    )
    return headers.join(column_stats, ["file_id", "place"], "left").select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        "header_text",
        zeroifnull("filled_cells").alias("filled_cells"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
    )
