"""Chat formatting for logs that store a conversation again each time it grows.

Each turn gets a rolling hash of its conversation up to there. A conversation whose whole hash is the hash of a
proper prefix of another is an earlier snapshot of it, and an anti-join removes it. The conversations that remain
are rendered with a template. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from closingbell.llm.tables import stored
from closingbell.operators.ordered import add_lags_and_totals
from closingbell.operators.skew import lookup_join

_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """What surrounds a turn's role and text, by default as in ChatML, and whose turns a model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def is_imitated_by(self, role: Column, text: Column) -> Column:
        """True if a turn holds markers of its own, so that its rendering would read as other turns than it is."""
        markers = [
            marker
            for marker in (self.before_role.strip(), self.after_text.strip())
            if marker
        ]
        found = [value.contains(marker) for value in (role, text) for marker in markers]
        return reduce(
            or_,
            found,
            role.contains(self.after_role) if self.after_role else lit(False),
        )


CHAT_ML = ChatTemplate()


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Keep the `turns` (conv_id, turn, role, text) of the conversations that no longer one starts with.

    Returns `conv_id`, the turn's `position` from 0, its `role` and `text`, and how many identical `copies` of the
    conversation were logged; of those the lowest id stays. Branches from a common start all stay.

    Only the order of turn numbers matters, and a null one comes last. Turns with the same number are ordered by a
    hash of their content, and repeated rows count once. A null text equals the empty one. Rows without an id make
    up one conversation. Other columns are ignored. A conversation too long for one task is split over several.
    No turns give no rows.
    """
    numbered = stored(_with_turn_positions(turns), "turns")
    # A sum of the hashes of positioned turns rolls like a polynomial hash, but can be added up in any grouping.
    terms = {
        half: xxhash64(lit(half), "position", "digest").cast("decimal(20,0)")
        for half in _HASH_COLUMNS
    }
    light = numbered.select("conversation", "position", "digest")
    prefixes = (
        add_lags_and_totals(light, ["conversation"], ["position"], totals=terms)
        .select("position", *_HASH_COLUMNS)
        .distinct()
    )

    sums = (F.sum(term).alias(half) for half, term in terms.items())
    wholes = light.groupBy("conversation").agg(count(lit(1)).alias("position"), *sums)
    distinct = wholes.groupBy("position", *_HASH_COLUMNS).agg(
        F.min("conversation").alias("conversation"), count(lit(1)).alias("copies")
    )
    maximal = distinct.join(prefixes, ["position", *_HASH_COLUMNS], "left_anti").select(
        "conversation", "copies"
    )
    kept = lookup_join(numbered, maximal, ["conversation"])
    return kept.select("conversation.conv_id", "position", "role", "text", "copies")


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render what `maximal_conversations` returns as one `text` per conversation.

    `trained_spans` are the code point ranges, from 0 and without the end, of the trained role's texts with their
    closing markers: a loss mask. A conversation of any length is one row, whose `part` is 0. Only if
    `turns_per_part` is given does a longer one go on in further parts.

    Turns are rendered unchanged. `has_markers` tells that one of them holds the template's own markers, which a
    tokenizer would take for the end of a turn; such rows are best left out of training.
    """
    role = coalesce("role", lit(template.missing_role))
    body = concat("text", lit(template.after_text))
    rendered = turns.select(
        "conv_id",
        (
            floor(col("position") / turns_per_part)
            if turns_per_part
            else lit(0).cast("long")
        ).alias("part"),
        "position",
        "copies",
        concat(lit(template.before_role), role, lit(template.after_role), body).alias(
            "rendered"
        ),
        when(col("role") == template.trained_role, length(body)).alias("trained"),
        template.is_imitated_by(role, col("text")).alias("has_markers"),
    )
    end = F.sum(length("rendered")).over(
        Window.partitionBy("conv_id", "part").orderBy("position")
    )
    span = when(
        col("trained").isNotNull(),
        struct((end - col("trained")).alias("start"), end.alias("end")),
    )
    parts = rendered.withColumn("span", span).groupBy("conv_id", "part", "copies")
    gathered = parts.agg(
        sort_array(collect_list(struct("position", "rendered", "span"))).alias("turns"),
        bool_or("has_markers").alias("has_markers"),
    )
    return gathered.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "copies",
        array_join("turns.rendered", "").alias("text"),
        array_compact("turns.span").alias("trained_spans"),
        "has_markers",
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    # Inside a struct, a null id joins like any other.
    conversation = struct("conv_id").alias("conversation")
    distinct = turns.select(
        conversation, "turn", "role", coalesce("text", lit("")).alias("text")
    ).distinct()
    order = [asc_nulls_last("turn"), "digest"]
    return add_lags_and_totals(
        distinct.withColumn("digest", _turn_digest()),
        ["conversation"],
        order,
        totals={"position": lit(1)},
    )


def _turn_digest() -> Column:
    return unhex(sha2(to_json(struct("role", "text")), 256))
