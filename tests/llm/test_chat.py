"""Tests for chat formatting, using synthetic conversation turns."""

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermart.llm.chat import format_turns, validate_conversations
from ledgermart.llm.chat_template import INSTRUCT, RoleFormat
from tests.helpers import assert_same_rows, get_largest_partition_share

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
TEXT_FRAGMENTS = [
    *INSTRUCT.controls,
    "\\",
    "[",
    "<",
    "INST]",
    "/s>",
    "{role}",
    "\n",
    "é",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(ROLES.values())) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_turns_round_trip_through_template(turns):
    segments = [
        segment
        for n, turn in enumerate(turns)
        for segment in INSTRUCT.segments(*turn, first=n == 0)
    ]
    assert list(INSTRUCT.parse("".join(segment.text for segment in segments))) == turns
    loss_texts = [
        INSTRUCT.unescape(segment.text) for segment in segments if segment.loss
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


@given(ADVERSARIAL_TEXT)
def test_escaped_text_contains_no_control_tokens(text):
    assert not any(token in INSTRUCT.escape(text) for token in INSTRUCT.controls)


def test_ordinary_text_is_not_escaped():
    assert INSTRUCT.escape(r"a[0] < b\n") == r"a[0] < b\n"


@pytest.mark.parametrize(
    "change",
    [{"controls": ("<<a>>",)}, {"roles": {"user": RoleFormat("User: ", "</s>")}}],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)


def test_segments_match_template(spark):
    template = replace(
        INSTRUCT,
        roles={
            **INSTRUCT.roles,
            "assistant": RoleFormat("[REPLY]", "</s>", True, True),
        },
    )
    turns_df = spark.createDataFrame(
        [(1, 10, "assistant", "no </s>"), (1, 9, "user", "hi")], TURNS_SCHEMA
    )
    formatted_rows = format_turns(turns_df, template).orderBy("position").collect()
    assert [sum(map(list, row.segments), []) for row in formatted_rows] == [
        ["<s>[INST]", False, "hi", False, "[/INST]", False],
        ["[REPLY]", False, r"no <\/s>", True, "</s>", True],
    ]


def test_validation_finds_first_invalid_role_transition(spark):
    cases = {
        **dict.fromkeys(["ua", "suaua", "uatta"], (None, True)),
        **dict.fromkeys(["s", "uau", "uat"], (None, False)),
        **{
            "aua": (0, False),
            "uua": (1, False),
            "uasua": (2, False),
            "uaxa": (2, False),
        },
    }
    rows = [
        (roles, turn, ROLES[role], "text")
        for roles in cases
        for turn, role in enumerate(roles)
    ]
    formatted_df = format_turns(
        spark.createDataFrame(rows, TURNS_SCHEMA.replace("long", "string", 1))
    )
    assert_same_rows(
        validate_conversations(formatted_df),
        [(r, len(r), *expected) for r, expected in cases.items()],
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "user", long_text)], TURNS_SCHEMA
    ).selectExpr("*", "1 AS piece", "2 AS state")
    formatted_df = format_turns(turns_df).selectExpr(
        "conv_id", "position", "role", "segments[1].text"
    )
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert_same_rows(
        formatted_df,
        [
            *((1, n, *turn) for n, turn in enumerate(expected_turns)),
            (None, 0, "user", long_text),
        ],
    )
    assert format_turns(turns_df.limit(0)).count() == 0


def test_large_conversation_is_split_and_validated_across_partitions(
    spark, as_if_large
):
    turns_df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id < 20000, 0, id DIV 2) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0 OR id = 15001, 'user', 'assistant') AS role",
        "string(id) AS text",
    )
    large_conv_df = format_turns(turns_df).filter("conv_id = 0")
    expected = [
        (n, "invalid" if n >= 15_001 else ("asked", "answered")[n % 2], str(n), n == 0)
        for n in range(20_000)
    ]
    assert_same_rows(
        large_conv_df.selectExpr(
            "position", "state", "segments[1].text", "segments[0].text LIKE '<s>%'"
        ),
        expected,
    )
    assert get_largest_partition_share(large_conv_df) < 0.5
