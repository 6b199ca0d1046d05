"""Feature encoding for sessions: category indexing, one-hot encoding and standardization.

The result matches a pipeline of MLlib's indexer, one-hot encoder, assembler and scaler. An indicator's
mean and standard deviation follow from its value's frequency, so fitting never has to build the vectors,
and encoding is one projection with one lookup per categorical column, regardless of cardinality. Empty
strings and single-valued columns, which MLlib's encoder rejects, are supported, and a row with an unseen
value can be flagged instead of silently dropped.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    asc,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    greatest,
    lit,
    nullif,
    pmod,
    stddev_samp,
    struct,
)

from threatlens.functions.values import literal_at_index, literal_array, nan_as_null
from threatlens.ml.tasks import Task
from threatlens.operators.shaping import rank_groups
from threatlens.schemas import DOUBLE
from threatlens.session import side_by_side


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in each of ``columns``, in a single pass."""
    values = df.unpivot([], list(columns), "column_name", "value").dropna(
        subset="value"
    )
    return values.groupBy("column_name", "value").agg(F.count("*").alias("frequency"))


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties in code point order."""
    ranked = rank_groups(
        value_frequencies(df, columns),
        [desc("frequency"), asc("value")],
        ["column_name"],
    )
    return ranked.withColumn("value_index", col("rank") - 1).drop("rank")


def category_cardinality(df: DataFrame, task: Task) -> DataFrame:
    """Return each categorical column's cardinality and one-hot width, plus the total feature vector width."""
    counts = value_frequencies(df, task.categories).agg(
        *[count_if(col("column_name") == name).alias(name) for name in task.categories]
    )

    def width(count_col: str) -> Column:
        return greatest(col(count_col) - 1, lit(1))

    return (
        counts.withColumn(
            "input_width", sum(map(width, task.categories), len(task.measures))
        )
        .unpivot("input_width", list(task.categories), "column_name", "distinct_values")
        .select(
            "column_name",
            "distinct_values",
            width("distinct_values").alias("indicator_width"),
            "input_width",
        )
    )


@dataclass(frozen=True)
class FeatureSlot:
    """One element of the feature vector: a numeric feature, or the indicator for one categorical ``value``."""

    column: str
    value: str | None
    mean: float
    deviation: float

    def standardize(self, value: Column | float) -> Column | float:
        return (value - self.mean) / self.deviation if self.deviation else 0.0


def _no_scaling(_: FeatureSlot, value: Column | float) -> Column | float:
    return value


@dataclass(frozen=True)
class FeatureEncoder:
    """Category dictionaries and scaling statistics fitted on ``size`` training rows."""

    task: Task
    size: int
    classes: list[str]
    dictionaries: dict[str, list[str]]
    slots: list[FeatureSlot]

    @classmethod
    def fit(cls, df: DataFrame, task: Task) -> FeatureEncoder:
        """Fit the encoder. Every row must have the label and all input features of ``task``."""
        frequencies = value_frequencies(df, [task.label, *task.categories])
        moments = df.agg(
            *[
                struct(avg(name), stddev_samp(name)).alias(name)
                for name in task.measures
            ]
        )
        frequency_rows, (stats,) = side_by_side(
            df.sparkSession, [frequencies.collect, moments.collect]
        )
        frequency_rows.sort(key=lambda row: (-row.frequency, row.value))

        def get_value_counts(column: str) -> dict[str, int]:
            return {
                row.value: row.frequency
                for row in frequency_rows
                if row.column_name == column
            }

        n_rows = sum(get_value_counts(task.label).values())
        slots = [
            FeatureSlot(name, None, stats[name][0] or 0.0, stats[name][1] or 0.0)
            for name in task.measures
        ]
        for name in task.categories:
            for value, count in list(get_value_counts(name).items())[:-1]:
                variance = count * (n_rows - count) / (n_rows * (n_rows - 1))
                slots.append(
                    FeatureSlot(name, value, count / n_rows, math.sqrt(variance))
                )
        dictionaries = {name: list(get_value_counts(name)) for name in task.categories}
        return cls(
            task,
            n_rows,
            list(task.classes or get_value_counts(task.label)),
            dictionaries,
            slots,
        )

    def label(self) -> Column:
        """Return the row's class index."""
        position = array_position(literal_array(self.classes), col(self.task.label))
        return (nullif(position, lit(0)) - 1).cast("int")

    def class_name(self, index: Column) -> Column:
        """Return the class name for a class index."""
        return literal_at_index(self.classes, index)

    def one_hot(self, column: str) -> Column:
        """One-hot encode a categorical column. Its least frequent value is encoded as all zeros."""
        return self._block(column, _no_scaling)

    def assembled(self) -> Column:
        """Return the unscaled feature vector: numeric features, then the one-hot encoded columns."""
        return self._vector(_no_scaling)

    def scaled(self) -> Column:
        """Standardize every feature, including indicators, by its mean and sample standard deviation; 0 if constant."""
        return self._vector(FeatureSlot.standardize)

    def _vector(self, scale: Callable) -> Column:
        """Build the feature vector, imputing missing numeric values with the mean so that scoring doesn't fail."""
        slots = self.slots[: len(self.task.measures)]
        measures = [
            scale(slot, coalesce(nan_as_null(col(slot.column)), lit(slot.mean)))
            for slot in slots
        ]
        return concat(
            array(*map(lit, measures)),
            *[self._block(name, scale) for name in self.task.categories],
        )

    def _block(self, column: str, scale: Callable) -> Column:
        """Build a column's one-hot block, setting only the indicator for the row's value, if there is one."""
        slots = [slot for slot in self.slots if slot.column == column]
        off, on = (
            literal_array([scale(slot, indicator) for slot in slots], DOUBLE)
            for indicator in (0.0, 1.0)
        )
        position = array_position(
            literal_array([slot.value for slot in slots]), col(column)
        )
        index = coalesce(pmod(position - 1, len(slots) + 1), lit(len(slots))).cast(
            "int"
        )
        return concat(
            F.slice(off, 1, index),
            F.slice(on, index + 1, 1),
            F.slice(off, index + 2, len(slots)),
        )

    def is_complete(self) -> Column:
        """Check that the row has no missing input features."""
        measure_checks = [
            nan_as_null(col(name)).isNotNull() for name in self.task.measures
        ]
        return reduce(
            and_,
            [
                *measure_checks,
                *[col(name).isNotNull() for name in self.task.categories],
            ],
        )

    def can_express(self) -> Column:
        """Check that the row has no missing input features and no categorical values unseen during fitting."""
        seen = [
            array_contains(literal_array(values), col(name))
            for name, values in self.dictionaries.items()
        ]
        return reduce(and_, seen, self.is_complete())

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> FeatureEncoder:
        payload = json.loads(text)
        task = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in payload.pop("task").items()
        }
        slots = [FeatureSlot(**slot) for slot in payload.pop("slots")]
        return cls(task=Task(**task), slots=slots, **payload)
