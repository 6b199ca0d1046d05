"""Chat formatting for reply trees: the best root-to-leaf paths, each as one text with a loss mask.

A conversation is ``<s>`` followed by ``[ROLE]role[/ROLE]text</s>`` for each turn. A control string
inside a role or a text gets a backslash after its first character, and one that has backslashes
there already gets one more. That is reversible and leaves all other text as it is.

Everything is built-in joins, windows and functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    nullif,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    split_part,
    struct,
    substring,
    substring_index,
    transform,
    try_divide,
    when,
)

from threatlens.llm.expressions import let
from threatlens.llm.tasks import stored

BEGIN = "<s>"
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_END = "</s>"
LOSS_ROLE = "assistant"

# The first character of a control string, escaped or not: this template's, and others that tokenizers reserve.
_CONTROL_TOKEN_START_PATTERN = r"(<(?=\\*+(?:/?s>|\|))|\[(?=\\*+/?(?:ROLE|INST)\]))"
_MESSAGE = ["conv_id", "message_id"]
_PATH = ["conv_id", "leaf_id"]


def escape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_TOKEN_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_TOKEN_START_PATTERN + r"\\", "$1")


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as messages that each reply to the one before.

    Null turns come last. Rows with the same turn, repeated ones too, all stay, ordered by role and text.
    """
    place = row_number().over(
        Window.partitionBy("conv_id").orderBy(
            *map(asc_nulls_last, ("turn", "role", "text"))
        )
    )
    return turns.select(
        "conv_id", place.alias("message_id"), "role", "text"
    ).withColumns(
        {
            "parent_id": nullif(col("message_id") - 1, lit(0)),
            "score": lit(None).cast("double"),
        }
    )


def format_reply_trees(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The best ``branches`` paths (None: all) of each tree, from its root to a message without replies.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The result has
    ``conv_id``, ``leaf_id``, ``branch`` (its rank, from 1), ``score``, ``text`` and ``loss_spans``: the ``start``,
    from 0, and the ``length`` in UTF-8 bytes of each assistant text within ``text``.

    A path's score is the mean of its scores that are neither null nor NaN. Paths without one come
    last; ties go to the longer path, then to the smaller leaf. A message whose parent is null or
    absent is a root, and all paths of a ``conv_id`` are ranked together. Messages that lead into a cycle
    or lack an id are on no path. Of rows with the same ids the smallest counts. Null roles and texts
    are empty. Other columns are ignored, and an empty table gives an empty result.
    """
    content = struct(
        "parent_id",
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        "role",
        "text",
    )
    distinct = (
        messages.dropna(subset=_MESSAGE)
        .groupBy(*_MESSAGE)
        .agg(F.min(content).alias("content"))
    )
    messages = stored(distinct.select(*_MESSAGE, "content.*"), "messages")
    levels = _build_ancestor_levels(messages)
    return _render_conversations(
        _expand_paths(
            _select_best_leaves(messages, levels[-1], branches), levels[:-1]
        ).join(messages, _MESSAGE)
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, unescaped."""

    def turn(parts: Column) -> Column:
        role = split_part(parts, lit(ROLE_CLOSE), lit(1))
        said = split_part(parts, lit(ROLE_CLOSE), lit(2))
        return struct(
            unescape(substring_index(role, ROLE_OPEN, -1)).alias("role"),
            unescape(said).alias("text"),
        )

    return transform(array_remove(split(text, TURN_END), ""), turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""

    def cut(encoded: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substring(encoded, span["start"] + 1, span["length"]),
        )

    return transform(
        let(text.cast("binary"), cut), lambda part: unescape(part.cast("string"))
    )


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Level ``k`` gives each message's ancestor ``above`` it by ``2**k`` steps, and sums over the messages below that.

    Each self-join doubles the distance, so a path of a million messages takes twenty. In the last
    level, ``above`` is null for every message that has reached its root.
    """
    first = messages.select(
        *_MESSAGE,
        col("parent_id").alias("above"),
        lit(1).cast("long").alias("depth"),
        coalesce("score", lit(0.0)).alias("score_sum"),
        isnotnull("score").cast("long").alias("n_scored"),
    )
    levels = [first]
    before = None
    climbing = first.filter(isnotnull("above")).count()
    while climbing and climbing != before:
        step = expr("own.conv_id = upper.conv_id AND own.above = upper.message_id")
        sums = [
            expr(f"own.{name} + coalesce(upper.{name}, 0) AS {name}")
            for name in first.columns[3:]
        ]
        joined = (
            levels[-1]
            .filter(isnotnull("above"))
            .alias("own")
            .join(levels[-1].alias("upper"), step, "left")
        )
        risen = joined.select("own.conv_id", "own.message_id", "upper.above", *sums)
        levels.append(
            stored(
                risen.union(levels[-1].filter(isnull("above"))).hint("rebalance"),
                "ancestors",
            )
        )
        before = climbing
        climbing = levels[-1].filter(isnotnull("above")).count()
    return levels


def _select_best_leaves(
    messages: DataFrame, paths: DataFrame, branches: int | None
) -> DataFrame:
    parents = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    leaves = paths.filter(isnull("above")).join(parents, _MESSAGE, "left_anti")
    leaves = leaves.withColumn("path_score", try_divide("score_sum", "n_scored"))
    order = Window.partitionBy("conv_id").orderBy(
        desc_nulls_last("path_score"), desc("depth"), "message_id"
    )
    ranked = leaves.select(*_MESSAGE, "depth", "path_score").withColumns(
        {"leaf_id": col("message_id"), "branch": row_number().over(order)}
    )
    return ranked if branches is None else ranked.filter(col("branch") <= branches)


def _expand_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Every message on the leaves' paths, with its ``depth``.

    From the longest jump down, each level halves the distance between the messages known of a path.
    A path enters at the longest jump that fits it, so all levels together make twice its rows at most.
    """
    leaves = stored(
        leaves.select(*_PATH, "branch", "path_score", "message_id", "depth"), "leaves"
    )
    members = leaves.filter(lit(False))
    depth = col("depth")
    for k, level in reversed(list(enumerate(levels))):
        own = struct("message_id", "depth")
        upper = struct(col("above").alias("message_id"), (depth - 2**k).alias("depth"))
        both = when(depth > 2**k, array(own, upper)).otherwise(array(own))
        jumps = level.filter(isnotnull("above")).select(*_MESSAGE, "above")
        members = members.union(leaves.filter(depth.between(2**k + 1, 2 ** (k + 1))))
        members = members.join(jumps, _MESSAGE, "left").select(
            *_PATH, "branch", "path_score", inline(both)
        )
    return members.union(leaves.filter(depth == 1))


def _render_conversations(members: DataFrame) -> DataFrame:
    parts = members.withColumns(
        {
            "head": concat(
                lit(ROLE_OPEN), escape(coalesce("role", lit(""))), lit(ROLE_CLOSE)
            ),
            "body": escape(coalesce("text", lit(""))),
        }
    )
    length = octet_length("body")
    so_far = Window.partitionBy(_PATH).orderBy("depth")
    end = len(BEGIN) + F.sum(octet_length("head") + length + len(TURN_END)).over(so_far)
    span = struct(
        (end - len(TURN_END) - length).cast("int").alias("start"),
        length.alias("length"),
    )
    turn = struct("depth", concat("head", "body", lit(TURN_END)).alias("rendered"))
    return (
        parts.withColumn("span", when(col("role") == LOSS_ROLE, span))
        .groupBy(*_PATH, "branch", col("path_score").alias("score"))
        .agg(
            concat_ws("", lit(BEGIN), sort_array(collect_list(turn))["rendered"]).alias(
                "text"
            ),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )
