"""Round-trip tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from carestrata.llm import jobs
from carestrata.llm.chat import (
    CHATML,
    INSTRUCTION_TAGS,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    get_executed_plan,
    table,
)


def turns(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def digests(sorted_rows):
    for conv_id, rows in groupby(sorted_rows, lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(messages), transcript_digest, len(loss_text), loss_digest


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 2, "assistant", "😀 </s> [\\INST]"),
        (1, 1, "user", "a\\b [x] <y>"),
        (1, 3, "tool", "4"),
    ]
    formatted = format_conversations(turns(spark, rows))
    (row,) = formatted.collect()
    assert (
        row.formatted
        == "<s>[INST]a\\b [x] <y>[/INST][REPLY]😀 <\\/s> [\\\\INST]</s>[ROLE]tool[/ROLE]4</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀 <\\/s> [\\\\INST]"]
    assert row.n_escaped == 1
    assert not re.search(
        "Python|Arrow", get_executed_plan(compute_conversation_digests(formatted))
    )


@pytest.mark.parametrize("template", [INSTRUCTION_TAGS, CHATML])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        part
        for tag in template.controls
        for part in (tag, tag[0], tag[1:], tag[:-1], f"\\{tag[1:]}")
    ]
    fragments += ["\\", "\\\\", "\n", "\r", "user\n", "assistant", "é😀", "$0", "\0"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "system", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(300)
        for turn in range(-3, rng.randint(-2, 8))
    ]
    formatted = format_conversations(
        turns(spark, rng.sample(rows, len(rows))), template, turns_per_part=3
    )
    assert_same_rows(
        compute_conversation_digests(formatted, template).drop("formatted_chars"),
        digests(rows),
    )


def test_parser_rejects_malformed_input(spark):
    texts = [
        "x[REPLY]a</s>",
        "[REPLY]a</s>x",
        "[REPLY]a[/INST]",
        "[REPLY]a",
        "[REPLY]a<s>b</s>",
        "",
        "[REPLY]</s>",
    ]
    assert evaluate_expression(spark, INSTRUCTION_TAGS.parse(col("x")), texts) == [
        *[None] * 5,
        [],
        [("assistant", "")],
    ]


def test_rejects_templates_that_cannot_be_escaped():
    for control_tokens in (
        ["<a>", "#"],
        ["<a>", "##"],
        ["<a>", ">b"],
        ["<a>", "x<a>y"],
        ["<b>"],
    ):
        with pytest.raises(ValueError):
            ChatTemplate(control_tokens, {}, ("<a>", "<a>", "<a>"))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, 0, None, None),
        (None, 1, "assistant", ""),
        (1, 5, "assistant", "a"),
        *[(1, 5, "assistant", "b")] * 2,
        (1, 5, "user", "a"),
        (1, None, "assistant", "last"),
        (2, 0, "assistant", "[<" * 300_000 + "</s>" * 50_000),
    ]
    actual = compute_conversation_digests(
        format_conversations(turns(spark, rows[::-1]))
    )
    assert_same_rows(actual.drop("formatted_chars"), digests(rows))
    assert compute_conversation_digests(
        format_conversations(turns(spark, []))
    ).isEmpty()


def test_long_conversation_is_split_into_parts(spark):
    rows = [(1, turn, "assistant", "x") for turn in range(5000)]
    parts = sorted(format_conversations(turns(spark, rows)).collect())
    assert [len(part.loss_spans) for part in parts] == [1024] * 4 + [904]


def test_sample_conversations_match_reference_digests(spark, medium_tables):
    rows = sorted(jobs.read_table(spark, medium_tables, "conversations").collect())
    assert_same_rows(
        jobs.formatted_conversations(spark, medium_tables).drop("formatted_chars"),
        digests(rows),
    )
