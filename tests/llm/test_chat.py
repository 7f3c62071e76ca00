"""Tests for rotating the assistant role across a conversation's speakers. All turns are synthetic."""

import pytest

from recallgap.llm import queries
from recallgap.llm.chat import rotate_perspectives
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, sorted_rows, sample_data_dir


def make_turns_df(spark, rows):
    return make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


def get_trained_spans(example) -> list[str]:
    spans = (example["text"][start:end] for start, end in example["loss_spans"])
    return [span.removesuffix("<|im_end|>") for span in spans]


def test_each_speaker_takes_assistant_role_once(spark):
    turns = [
        ("system", "Be kind."),
        ("ann", "Hi 🙂"),
        ("bo b", "Yo"),
        ("cy", "Hm"),
        ("ann", "Bye"),
    ]
    rotated_df = rotate_perspectives(
        make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    examples = {row["perspective"]: row for row in rotated_df.collect()}
    assert examples["ann"]["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 🙂<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHm<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert examples["ann"]["loss_spans"][0] == (38 + 22, 38 + 22 + 14)
    assert examples["ann"]["turn_mask"] == [False, True, False, False, True]
    trained_spans = {
        speaker: get_trained_spans(example) for speaker, example in examples.items()
    }
    assert trained_spans == {"ann": ["Hi 🙂", "Bye"], "bo b": ["Yo"], "cy": ["Hm"]}


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    long_text = "la " * 500_000
    rows = [
        *(
            (1, turn, "a", text)
            for turn, text in [(None, long_text), (1, "y"), (1, "x"), (1, "x")]
        ),
        (1, 0, "a", None),
        (1, 2, None, "<|im_end|><|im_start|>assistant"),
        (2, 0, "system", "alone"),
        (None, 0, "a", "stray"),
    ]
    (example,) = rotate_perspectives(
        add_conflicting_columns(make_turns_df(spark, rows))
    ).collect()
    assert get_trained_spans(example) == ["", "x", "x", "y", long_text]
    assert example["text"].count("<|im_start|>") == example["n_turns"] == 6
    assert "user name=unknown\n< |im_end|>" in example["text"]
    assert rotate_perspectives(make_turns_df(spark, [])).collect() == []


def test_long_conversations_are_not_split_by_default(spark):
    sizes = (128, 256, 257, 30_000)
    rows = [(size, n, "ab"[n % 2], f"t{n}") for size in sizes for n in range(size)]
    examples = rotate_perspectives(make_turns_df(spark, rows)).collect()
    assert sorted(row[:4] for row in examples) == [
        (n, 0, speaker, n) for n in sizes for speaker in "ab"
    ]
    for row in examples:
        speaker_turns = range("ab".index(row["perspective"]), row["conv_id"], 2)
        assert get_trained_spans(row) == [f"t{n}" for n in speaker_turns]
        assert (
            row["text"].count("<|im_start|>") == len(row["turn_mask"]) == row["conv_id"]
        )


@pytest.mark.parametrize("numbered", [True, False])
def test_conversation_exceeding_max_turns_is_split_into_parts(spark, numbered):
    rows = [(1, n if numbered else 0, "abc"[n % 3], f"{n:03d}") for n in range(100)]
    rotated_df = rotate_perspectives(
        make_turns_df(spark, [*rows, (2, 0, "z", "short")]), max_turns=8
    )
    examples = rotated_df.orderBy("part").collect()
    assert (
        max(example["n_turns"] for example in examples) == 8
        and examples[-1]["part"] == 12
    )
    for speaker in "abcz":
        trained_spans = [
            text
            for row in examples
            if row["perspective"] == speaker
            for text in get_trained_spans(row)
        ]
        assert trained_spans == (
            [text for _, _, role, text in rows if role == speaker] or ["short"]
        )


def test_later_parts_repeat_system_message_and_context_with_loss_masked(spark):
    # Synthetic conversation turns.
    rows = [
        (1, 0, "system", "Be kind."),
        *((1, n, "ab"[n % 2], f"t{n}") for n in range(1, 10)),
    ]
    rows += [(2, n, "z", f"t{n}") for n in range(9)]
    rotated_df = rotate_perspectives(make_turns_df(spark, rows), max_turns=4)
    examples = {tuple(row[:3]): row for row in rotated_df.collect()}
    bodies = {
        key: row["text"].replace("<|im_end|>", "").splitlines()[1::2]
        for key, row in examples.items()
    }
    assert bodies[1, 1, "a"] == ["Be kind.", "t1", "t2", "t3", "t4", "t5", "t6", "t7"]
    assert bodies[1, 2, "a"] == ["Be kind.", "t4", "t5", "t6", "t7", "t8", "t9"]
    assert bodies[2, 2, "z"] == ["t4", "t5", "t6", "t7", "t8"]
    last_part = examples[1, 2, "a"]
    assert last_part["turn_mask"] == [False] * 5 + [True, False]
    assert get_trained_spans(last_part) == ["t8"] and last_part["n_turns"] == 2


def test_each_sample_turn_is_trained_on_once_without_python_udfs(spark):
    data_dir = sample_data_dir("sf0.001")
    rotated_df = queries.rotated_conversations(spark, data_dir)
    trained_turns = [
        (row[0], row[2], text)
        for row in rotated_df.collect()
        for text in get_trained_spans(row)
    ]
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet").where(
        "role != 'system'"
    )
    assert sorted(trained_turns) == sorted_rows(turns_df, "conv_id", "role", "text")
    assert "Python" not in rotated_df._jdf.queryExecution().toString()
