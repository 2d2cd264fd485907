"""Test chat formatting and lossless round trips. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from pagesift.llm.chat import ChatTemplate, format_chats
from tests.rows import get_physical_plan, collect_rows

BRACKET_TEMPLATE = ChatTemplate(
    "[INST]", "[/INST]", "[+]", "$end", reserved=(), learned_role="user"
)


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "0 AS key", "1 AS part", "2 AS pieces")


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (7, 3, "assistant", "B\\"),
        (7, 0, "user", "📎 a<b [x]"),
        (7, 2, "assistant", "A</s>"),
        (7, 1, "user", None),
    ]
    (chat,) = collect_rows(format_chats(turns(spark, rows)))
    assert chat["text"] == (
        "<|im_start|>user<|im_sep|>📎 a<b [x]<|im_next|></s>"
        "<|im_start|>assistant<|im_sep|>A<\\/s><|im_next|>B\\</s>"
    )
    assert [chat["text"][s["start"] : s["end"]] for s in chat["loss_spans"]] == [
        "A<\\/s>",
        "B\\",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["default", "bracketed"]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "\n",
        "é📎",
        *(p for c in template.controls for p in (c, c[0], c[1:], c[:-1])),
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            rng.choice([None, 0, 0, rng.randrange(200)]),
            rng.choice([None, *range(-2, 30)]),
            rng.choice(["user", "assistant", "assistant", None, make_random_text()]),
            rng.choice(
                [None, make_random_text(), make_random_text(), make_random_text()]
            ),
        )
        for _ in range(3000)
    ]
    rows += rows[:50] + [(500, 0, "assistant", "long </s>" * 200_000)]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = defaultdict(list)
    for conv_id, conversation in conversations.items():
        for index, turn in enumerate(sorted(conversation)):
            expected[conv_id, index // 8].append(turn[2:])

    chats = (
        format_chats(turns(spark, rows), template, turns_per_part=8)
        .select(
            "*",
            template.read_turns(col("text"), col("continued_role")).alias("turns"),
            template.read_learned(col("text"), col("loss_spans")).alias("learned"),
        )
        .collect()
    )
    assert len(chats) == len(expected)
    for chat in chats:
        expected_turns = expected[chat.conv_id, chat.part]
        assert chat.turns == expected_turns
        assert chat.learned == [
            text for role, text in expected_turns if role == template.learned_role
        ]
        assert chat.n_parts == sum(conv_id == chat.conv_id for conv_id, _ in expected)
        n_messages = 1 + sum(
            a[0] != b[0] for a, b in zip(expected_turns, expected_turns[1:])
        )
        prev_part, next_part = (
            expected.get((chat.conv_id, chat.part + offset)) for offset in (-1, 1)
        )
        continues_from_prev = (
            prev_part is not None and prev_part[-1][0] == expected_turns[0][0]
        )
        continues_in_next = (
            next_part is not None and next_part[0][0] == expected_turns[-1][0]
        )
        assert chat.text.count(template.opening) == n_messages - continues_from_prev
        assert chat.text.count(template.closing) == n_messages - continues_in_next
        assert not any(control in chat.text for control in template.reserved)


def test_short_chat_with_sparse_turn_numbers_is_not_split(spark):
    rows = [
        (7, 0, "user", "Q"),
        (7, 1000, "assistant", "A"),
        (7, None, "assistant", "B"),
    ]
    assert [
        chat["text"] for chat in collect_rows(format_chats(turns(spark, rows)))
    ] == [
        "<|im_start|>user<|im_sep|>Q</s><|im_start|>assistant<|im_sep|>A<|im_next|>B</s>"
    ]


@pytest.mark.parametrize("session_fixture", ["spark", "large_spark"])
def test_concatenated_parts_equal_full_conversation(request, session_fixture):
    runs = [
        ("user", range(250)),
        ("assistant", range(250, 768)),
        ("user", range(768, 800)),
    ]
    expected_text = "".join(
        f"<|im_start|>{role}<|im_sep|>{'<|im_next|>'.join(map(str, run))}</s>"
        for role, run in runs
    )
    strides = {1: 1, 2: 1000, None: 3}
    rows = [
        (c, n * strides[c], role, str(n))
        for c in strides
        for role, run in runs
        for n in run
    ]
    chats = format_chats(turns(request.getfixturevalue(session_fixture), rows))
    sorted_chats = chats.orderBy("part").collect()
    for conv_id in strides:
        parts = [chat for chat in sorted_chats if chat.conv_id == conv_id]
        assert [chat.text.count("<|im_start|>") for chat in parts] == [2, 0, 0, 1]
        assert "".join(chat.text for chat in parts) == expected_text
        loss_texts = [
            chat.text[s.start : s.end] for chat in parts for s in chat.loss_spans
        ]
        assert loss_texts == list(map(str, range(250, 768)))


def test_parsing_continued_message_requires_role(spark):
    with pytest.raises(PySparkException, match="continued_role"):
        spark.range(1).select(
            ChatTemplate().read_turns(lit("<|im_next|>B</s>"))
        ).collect()


def test_uses_no_python_udfs_and_handles_empty_input(spark):
    chats = format_chats(turns(spark, []))
    assert "Python" not in get_physical_plan(chats) and chats.isEmpty()


@pytest.mark.parametrize("reserved", ["<", "<\\x", "<<SYS>>", "</s>!"])
def test_rejects_ambiguous_template(reserved):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(reserved=(reserved,))
