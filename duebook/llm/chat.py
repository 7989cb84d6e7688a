"""Format conversations as training text, with a loss mask over assistant messages."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
)

from duebook.llm.tasks import map_groups, ship_library
from duebook.llm.templates import ChatTemplate, unescape
from duebook.plans.ordered_groups import OrderedGroups

MAX_PART_TURNS = 1_024
MAX_PART_CHARS = 2**22

STANDARD_TEMPLATE_SOURCE = """
{{- begin -}}
{%- for message in messages -%}
    {{ '[INST]' ~ message.role ~ '[/INST]' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text }}{% endgeneration %}
    {%- else -%}
        {{ message.text }}
    {%- endif -%}
    {{ end }}
{%- endfor -%}
{%- if add_generation_prompt %}[INST]assistant[/INST]{% endif -%}
"""
_STANDARD_TURN_PATTERN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def standard_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Return the default chat template, which tags each turn with its role.

    ``add_generation_prompt`` appends the header of a new assistant turn.
    """
    special_tokens = ("<s>", "</s>", "[INST]", "[/INST]")
    template_vars = {
        "begin": "<s>",
        "end": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(STANDARD_TEMPLATE_SOURCE, special_tokens, **template_vars)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    max_part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``first_turn``, ``text`` and ``loss_spans``, the code point ranges included
    in the training loss. A conversation normally produces one row, with ``first_turn`` 0. If it
    exceeds ``max_part_turns`` turns or a few megabytes, it is split into parts; concatenate them in
    ``first_turn`` order to get the full text.

    Rows are ordered by turn, nulls last, with ties broken by role and text. Each row counts as a
    turn, including duplicates. Null roles and texts become empty strings, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    ship_library(turns.sparkSession)
    template = template or standard_template()
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    sort_prefix = substring(concat(role, lit("\0"), text), 1, 32)
    keyed_df = turns.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        struct(isnull("turn"), "turn", sort_prefix).alias("place"),
        role.alias("role"),
        text.alias("text"),
    )
    # Partition long conversations on the short sort key, then sort each slice using the full text.
    groups = OrderedGroups.of(keyed_df, ["conversation"], ["place"])
    groups = replace(groups, order=("place", "role", "text")).mark_ends()
    groups = groups.totals_before(index=lit(1), chars=length("text"))
    part_id = floor(col("index") / max_part_turns) + floor(
        col("chars") / MAX_PART_CHARS
    )
    parts_df = groups.rows.groupBy("conversation", part_id).agg(
        F.min("index").alias("first_turn"),
        F.max("is_last").alias("closes"),
        sort_array(collect_list(struct("index", "role", "text"))).alias("turns"),
    )

    @arrow_udf("text string, loss_spans array<struct<start long, end long>>")
    def render(
        turn_lists: pa.Array, first_turns: pa.Array, is_last_flags: pa.Array
    ) -> pa.Array:
        rendered = [
            template.render(
                [(turn["role"], turn["text"]) for turn in part_turns.as_py()],
                first_turn,
                is_last,
            )
            for part_turns, first_turn, is_last in zip(
                turn_lists, first_turns.tolist(), is_last_flags.tolist(), strict=True
            )
        ]
        return pa.array(
            rendered, pa.struct({"text": pa.string(), "loss_spans": _SPANS_TYPE})
        )

    return parts_df.withColumn(
        "output", render("turns", "first_turn", "closes")
    ).select(col("conversation.id").alias("conv_id"), "first_turn", "output.*")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered by the standard template into (role, text) turns."""
    return [
        (unescape(role), unescape(content))
        for role, content in _STANDARD_TURN_PATTERN.findall(text)
    ]


def checksum_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute checksums of the standard template's output for reconciliation with the source.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each newline-terminated role and
    text), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans), and
    ``formatted_chars``. SHA-256 is sequential, so each conversation's parts are streamed in order.
    """

    def compute_checksums(parts: Iterator[dict]) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns = parse_turns(part["text"])
            spans = part["loss_spans"]
            loss_text = "".join(
                unescape(part["text"][span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
        yield part[
            "conv_id"
        ], n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    output_schema = """conv_id long, n_turns long, turns_sha256 string,
        loss_chars long, loss_sha256 string, formatted_chars long"""
    return map_groups(
        formatted_df,
        ["conv_id"],
        compute_checksums,
        output_schema,
        order=["first_turn"],
    )
