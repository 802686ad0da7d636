"""Tests for chat reconstruction, formatting and auditing. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest

from revloom.llm.chat import (
    ChatTemplate,
    reconstruct_messages,
    format_conversations,
    audit_conversations,
)
from revloom.operators import skew
from tests.comparing import get_physical_plan
from tests.llm.corpora import to_multiset, table

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 0, 1, "message", "user", "Waht is 2+2?"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "It is "),
        (1, 1, 4, "delta", None, "five."),
        (1, 0, 5, "edit", None, "What is 2+2?"),
        (1, 1, 6, "regenerate", None, ""),
        (1, 1, 7, "delta", None, "Fo"),
        (1, 1, 7, "delta", None, "Fo"),
        (1, 1, 10, "delta", None, "ur."),
        (1, 1, 11, "rating", None, "good"),
    ]
    formatted_df = format_conversations(table(spark, events[::-1], EVENT_SCHEMA))
    (row,) = formatted_df.collect()
    assert row.text == "### user: What is 2+2?</turn>\n### assistant: Four.</turn>\n"
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["Four."]
    assert get_physical_plan(formatted_df).count(
        "Exchange hashpartitioning"
    ) == 1 and "Python" not in get_physical_plan(formatted_df)


def test_handles_edge_case_events(spark):
    events = [
        (None, None, None, "message", None, None),
        (2, 0, 1, "delta", None, "orphan"),
        (2, 0, 2, "delta", None, "b"),
        (2, 0, 2, "message", "user", "tie "),
        (2, 0, 2, "delta", None, "a"),
        (2, 0, 3, "message", "user", "again"),
        (2, 0, 4, "edit", "system", None),
        (3, 0, 1, None, "user", "no kind"),
    ]
    assert to_multiset(
        reconstruct_messages(table(spark, events, EVENT_SCHEMA)),
        "conv_id",
        "message",
        "role",
        "text",
    ) == to_multiset(
        [
            (None, 1, "", ""),
            (2, 0, "", "orphan"),
            (2, 1, "user", "tie ab"),
            (2, 2, "system", ""),
        ]
    )
    assert (
        audit_conversations(
            format_conversations(table(spark, [], EVENT_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_round_trips_adversarial_text_and_long_conversations(spark, template):
    rng = random.Random(7)
    delimiters = [template.opening, template.separator, template.closing]
    fragments = [
        *delimiters,
        *(delimiter[:-1] for delimiter in delimiters),
        "\\",
        "\n",
        "#",
        ">",
        " ",
        "$1",
        "é😀",
        "assistant",
    ]
    roles = ["user", "assistant", "assistant", f"tool{template.separator}\\"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 9))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 2, 5, 9, 300])
    }
    conversations[9] = [("assistant", "long " * 200_000)]
    events = [
        (c, turn, 0, "message", *message)
        for c, messages in conversations.items()
        for turn, message in enumerate(messages, -70)
    ]
    parts_df = format_conversations(table(spark, events, EVENT_SCHEMA), template)

    rendered = parts_df.collect()
    assert all(
        p.text.count(template.opening)
        == p.text.count(template.closing)
        == p.n_turns
        < 128
        for p in rendered
    )
    expected = []
    for conv_id, messages in conversations.items():
        plain_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = (
            sha256(plain_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        expected.append(
            (
                conv_id,
                len(messages),
                *digests,
                sum(len(p.text) for p in rendered if p.conv_id == conv_id),
            )
        )
    assert to_multiset(
        audit_conversations(parts_df, template).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_digests_are_independent_of_part_size(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    turns = {None: [None, 0, 1, 2], 1: [0, 1], 2: [0, 1, 2, 3, 4], 3: [500]}
    events = [
        (c, turn, 0, "message", "assistant", f"said {turn}")
        for c in turns
        for turn in turns[c]
    ]
    events_df = table(
        spark, [*events, (1, 900, 0, "rating", None, "good")], EVENT_SCHEMA
    ).selectExpr("*", "7 AS part", "7 AS count")

    small_parts_df, large_parts_df = (
        format_conversations(events_df, turns_per_part=size) for size in (2, 1000)
    )
    assert {(part.conv_id, part.n_parts) for part in small_parts_df.collect()} == {
        (None, 3),
        (1, 1),
        (2, 3),
        (3, 1),
    }
    assert ("BroadcastHashJoin" in get_physical_plan(small_parts_df)) == (
        broadcast_bytes > 0
    )
    assert to_multiset(audit_conversations(small_parts_df).collect()) == to_multiset(
        audit_conversations(large_parts_df).collect()
    )


@pytest.mark.parametrize(
    "controls", [{"separator": ":"}, {"closing": "\\end"}, {"closing": "##"}]
)
def test_rejects_unparseable_template(controls):
    with pytest.raises(ValueError):
        ChatTemplate(**controls)
