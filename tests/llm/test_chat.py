"""Tests for the chat template compiler and conversation round trips. All turns are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.chat import (
    checksum_conversations,
    format_conversations,
    parse_turns,
    standard_template,
)
from duebook.llm.template_syntax import Constant, Loop, TemplateError, Variable
from duebook.llm.templates import ChatTemplate, unescape
from duebook.plans.sizing import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, to_tuples

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from([*"\\<>[]/s\né", "</s>", "<s>", "[INST]", "[/INST]", "INST"])
)
TEXTS = ADVERSARIAL_FRAGMENTS.map("".join)


def wrap_in_message_loop(body: str) -> str:
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


@given(st.lists(st.tuples(st.just("assistant") | TEXTS, TEXTS)))
@settings(deadline=None)
def test_escaping_prevents_special_token_injection(turns):
    text, spans = standard_template().render(turns)
    assert parse_turns(text) == turns
    assert [text.count(token) for token in ("<s>", "</s>", "[INST]")] == [
        1,
        len(turns),
        len(turns),
    ]
    assert [unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.role | upper ~ ':' + m.text | trim }}", "A:xB:y"),
        ("{{ loop.index + 5 % 3 - 1 }}{{ (loop.index0 + 5) % 3 }}", "2230"),
        (
            "{% if loop.first %}F{% elif not loop.last or false %}M{% else %}L{% endif %}",
            "FL",
        ),
        ("{% if 'x' in m.text and m.text | length > 2 %}!{% endif %}", "!"),
        (" {#- a note -#} {{ '}}\\'\\n' -}} ", "}}'\n" * 2),
    ],
)
def test_renders_supported_syntax(body, expected):
    assert (
        ChatTemplate(wrap_in_message_loop(body)).render([("a", " x "), ("b", "y")])[0]
        == expected
    )


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ a ~ (1 + 2) }}-{% if off %}{{ unknown }}{% else %}on{% endif %}"
    template = ChatTemplate(
        source + wrap_in_message_loop("{{ m.text }}{{ a | upper }}."), a="x", off=False
    )
    assert template.tree == (
        Constant("x3-on"),
        Loop("m", (Variable("m.text"), Constant("X."))),
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.text.__class__ }}",
        "{{ open('file') }}",
        "{{ m.text | eval }}",
        "{{ m.text * 999 }}",
        "{% include 'file' %}",
        "{% if true %}",
        "{{ m.text",
        "{{ (1 }}",
        wrap_in_message_loop(""),
    ],
)
def test_rejects_unsafe_or_malformed_templates(body):
    with pytest.raises(TemplateError):
        ChatTemplate(wrap_in_message_loop(body))


def test_chunks_long_conversations_and_handles_edge_cases(spark, as_if_large):
    long_conversation = [
        ("assistant" if i % 2 else "user", f"turn {i} </s>") for i in range(300)
    ]
    edge_case_turns = [
        ("", "b"),
        ("assistant", ""),
        ("assistant", "é" * 10**6),
        *[("user", "a")] * 2,
        ("x", ""),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(long_conversation)] + [
        (None, 0, "user", "lost")
    ]
    rows += [
        (2, 0, None, "b"),
        (2, 0, "assistant", None),
        (2, 0, *edge_case_turns[2]),
        (2, None, "x", ""),
    ]
    rows += [(2, 5, "user", "a")] * 2
    Random(11).shuffle(rows)
    template = standard_template(add_generation_prompt=True)
    parts_df = format_conversations(
        with_conflicting_columns(create_local_df(spark, rows, CHAT_SCHEMA)),
        template,
        50,
    )

    def build_checksum_row(conv_id: int | None, turns: list[tuple]) -> tuple:
        turns_hash = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        loss_fields = (len(loss_text), sha256(loss_text.encode()).hexdigest())
        return (
            conv_id,
            len(turns),
            turns_hash,
            *loss_fields,
            len(template.render(turns)[0]),
        )

    texts = [
        row[2] for row in sorted(row for row in to_tuples(parts_df) if row[0] == 1)
    ]
    assert (len(texts), "".join(texts)) == (6, template.render(long_conversation)[0])
    expected = [
        build_checksum_row(1, long_conversation),
        build_checksum_row(2, edge_case_turns),
        build_checksum_row(None, [("user", "lost")]),
    ]
    assert_same_rows(to_tuples(checksum_conversations(parts_df)), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        to_tuples(
            checksum_conversations(
                format_conversations(create_local_df(spark, [], CHAT_SCHEMA))
            )
        )
        == []
    )
