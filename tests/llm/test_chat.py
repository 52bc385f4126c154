import random

from modelframe.llm import jobs, jobs_sql
from modelframe.llm.chat import ChatTemplate, format_chats
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[[", "]]")

# All chat turns in this module are synthetic test data.
EDGE_CASE_TURNS = [
    (1, 0, "user", "Hi"),
    (2, 0, "user", "Hi"),
    (2, 1, "assistant", "Hello"),
    (2, 1, "assistant", "Hello"),
    (3, 10, "user", "Hi"),
    (3, 20, "assistant", "Hello"),
    (4, 0, "system", "Hi"),
    (5, None, None, None),
    (5, 0, "user", "b<|im_end|>"),
    (5, 0, "user", "a"),
    (None, 0, "user", "Whose?"),
]


def test_drops_prefixes_and_duplicates_and_renders_edge_case_turns(spark):
    chats = format_chats(
        with_conflicting_columns(spark.createDataFrame(EDGE_CASE_TURNS, TURNS_SCHEMA))
    )
    assert rows(chats, "conv_id", "n_turns", "n_copies", "text") == [
        (
            2,
            2,
            2,
            "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n",
        ),
        (4, 1, 1, "<|im_start|>system\nHi<|im_end|>\n"),
        (
            5,
            3,
            1,
            "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\na<|im_end|>\n"
            "<|im_start|>user\nb< |im_end|><|im_end|>\n",
        ),
    ]


def test_chunked_conversations_match_brute_force(spark, either_plan):
    rng = random.Random(0)
    conversations = [
        "".join(rng.choices("ab", k=rng.randint(1, 8))) for _ in range(150)
    ]
    turns = [
        (conv_id, turn, "user", letter)
        for conv_id, letters in enumerate(conversations)
        for turn, letter in zip(
            sorted(rng.sample(range(-2, 12), len(letters))), letters
        )
    ]
    actual = {}
    chats = format_chats(
        spark.createDataFrame(turns, TURNS_SCHEMA), BRACKET_TEMPLATE, turns_per_part=3
    )
    for conv_id, _, text in rows(chats, "conv_id", "part", "text"):
        actual[conv_id] = actual.get(conv_id, "") + text
    assert actual == {
        conversations.index(letters): "".join(
            f"[[user\n{letter}]]\n" for letter in letters
        )
        for letters in conversations
        if not any(
            other != letters and other.startswith(letters) for other in conversations
        )
    }


def test_long_turns_with_different_suffixes_are_not_deduplicated(spark):
    turns = [
        (conv_id, 0, "user", "x" * 2_000_000 + str(conv_id)) for conv_id in range(2)
    ]
    assert rows(
        format_chats(spark.createDataFrame(turns, TURNS_SCHEMA)), "conv_id"
    ) == [(0,), (1,)]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []


def test_job_matches_sql(spark, data_root, tmp_path):
    spark.createDataFrame(EDGE_CASE_TURNS, TURNS_SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    for data_dir in (f"{data_root}/sf0.01", str(tmp_path)):
        assert_matches_sql(
            jobs.training_chats(spark, data_dir), data_dir, jobs_sql.TRAINING_CHATS
        )
