"""Tests for chat template round trips, loss masking and turn order validation. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyrisk.llm.chat import ChatTemplate, format_conversations
from tallyrisk.llm.corpus import CONVERSATIONS
from tallyrisk.llm.queries import compute_conversation_digests
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import make_df

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
HEADING_TEMPLATE = ChatTemplate(
    turn_start="### ", role_end=": ", turn_end="</s>", separator="", escape="$"
)


def turns(spark, rows):
    return with_clashing_columns(make_df(spark, CONVERSATIONS.schema, rows))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_escaping_and_loss_mask(spark):
    rows = [(1, 1, "assistant", r"C:\dir </turn>"), (1, 0, "user", "Where?")]
    formatted = format_conversations(
        turns(spark, rows), ChatTemplate(loss_on_turn_end=True)
    ).first()
    assert (
        formatted.text
        == "<turn>user\nWhere?</turn>\n<turn>assistant\nC:\\dir <\\/turn></turn>\n"
    )
    assert [segment.text for segment in formatted.segments if segment.loss] == [
        r"C:\dir <\/turn>",
        "</turn>",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADING_TEMPLATE])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    fragments = [
        template.turn_start,
        template.turn_end,
        "<|endoftext|>",
        *"<\\$#/: \n",
        "turn>",
        "</",
        "user",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(900)),
    ]
    messages = [
        (rng.choice(["user", "assistant", None, texts[-turn]]), text)
        for turn, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        turns(spark, [(1, turn, *message) for turn, message in enumerate(messages)]),
        template,
    )
    text, parsed, loss_text = formatted_df.select(
        "text", template.parse(F.col("text")), template.learned_text(F.col("segments"))
    ).first()
    assert parsed == [(role or "", text or "") for role, text in messages]
    assert loss_text == "".join(
        text or "" for role, text in messages if role == "assistant"
    )
    assert [text.count(marker) for marker in fragments[:3]] == [
        len(messages),
        len(messages),
        0,
    ]


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_turn_order_validation_is_independent_of_part_size(spark, turns_per_part):
    expected = {
        "ua": (True, None, True),
        "suatau": (True, None, False),
        "a": (False, 0, False),
        "uaaua": (False, 2, False),
        "uauasua": (False, 4, False),
        "ua?a": (False, 2, False),
    }
    rows = [
        (n, turn, ROLES[role], "")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    formatted_df = format_conversations(
        turns(spark, rows), turns_per_part=turns_per_part
    )
    actual = (
        formatted_df.select("conv_id", "valid", "first_bad_turn", "complete")
        .distinct()
        .collect()
    )
    assert sorted(actual) == [
        (n, *status) for n, status in enumerate(expected.values())
    ]


@pytest.mark.parametrize("conv_id", [1, None])
def test_digests_handle_nulls_ties_duplicates_and_multiple_parts(spark, conv_id):
    ordered = [
        (-1, "user", None),
        (0, "assistant", "b"),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (5000, None, "c"),
    ]
    ordered += [(None, "assistant", "😀</turn>")]
    (digest,) = compute_conversation_digests(
        turns(spark, [(conv_id, *row) for row in reversed(ordered)])
    ).collect()
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered)
    assert digest[:5] == (conv_id, 6, sha256(transcript), 10, sha256("bb😀</turn>"))


def test_part_size_is_bounded_with_null_or_duplicate_turn_numbers(spark):
    ordered = [(1, 0, "user", f"{n:02}") for n in range(20)] + [
        (1, None, "assistant", "same")
    ] * 20
    formatted_df = format_conversations(
        turns(spark, [*ordered[::-1], (2, 0, "user", "")]), turns_per_part=4
    )
    parts = (
        formatted_df.filter("conv_id = 1")
        .sort("part")
        .select(ChatTemplate().parse(F.col("text")))
        .collect()
    )
    assert [len(part) for (part,) in parts] == [4] * 10
    assert [turn for (part,) in parts for turn in part] == [row[2:] for row in ordered]
    assert formatted_df.filter("conv_id = 2").count() == 1


@pytest.mark.parametrize(
    "fault",
    [{"turn_end": "###"}, {"escape": "/"}, {"role_end": "."}, {"transitions": {}}],
)
def test_rejects_invalid_template(fault):
    with pytest.raises(ValueError, match="needs"):
        ChatTemplate(**fault)
