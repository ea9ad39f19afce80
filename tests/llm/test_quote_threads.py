"""Test thread reconstruction from quoted text. All messages and names are fictitious."""

import random

import pytest

from creditmill.llm.quote_threads import reconstruct_threads
from tests.llm.corpora import TextGenerator, with_conflicting_columns
from tests.support import make_df

MESSAGE_SCHEMA = {
    "message_id": "string",
    "sent_at": "bigint",
    "role": "string",
    "text": "string",
}
QUESTION = "How do I proof dough in a cold kitchen?\nIt never rises, whatever I try and however long I wait. Thanks."
ARCHIVE_MESSAGES = [
    ("question", 1, "user", QUESTION),
    (
        "oven",
        2,
        "assistant",
        "On Monday, Al wrote:\n\n> how do I proof\r\n> dough in a  COLD kitchen?\n\nUse the oven light. Thanks.",
    ),
    (
        "yeast",
        3,
        None,
        ">It never rises, whatever I try and however long I wait. Thanks.\nOld yeast?\n> [snip]\nBuy more.",
    ),
    (
        "worked",
        4,
        "user",
        "It worked!\n\nBo wrote:\n> Al wrote:\n> > How do I proof dough in a cold kitchen?\n> Use the oven light.",
    ),
    ("bridged", 5, "user", "> A message that the archive lost.\n>> Old yeast?\nNo."),
    ("too early", 0, "user", "> Use the oven light.\nFrom the future."),
    ("tied b", 9, "user", "> Same second.\nIndeed."),
    ("tied a", 9, "user", "Same second."),
    ("long", 10, "user", "> It worked!\n" + "And again. \n" * 5000),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def turns(spark) -> dict:
    rows = reconstruct_threads(
        with_conflicting_columns(
            make_df(spark, MESSAGE_SCHEMA, ARCHIVE_MESSAGES + ARCHIVE_MESSAGES[:2])
        )
    ).collect()
    assert len(rows) == len(ARCHIVE_MESSAGES)
    return {row.message_id: row for row in rows}


def test_replies_are_ordered_depth_first_under_quoted_parent(turns):
    thread = sorted(
        (row.turn, row.depth, message_id, row.parent_id)
        for message_id, row in turns.items()
        if row.thread_id == "question"
    )
    assert thread == [
        (0, 0, "question", None),
        (1, 1, "oven", "question"),
        (2, 2, "worked", "oven"),
        (3, 3, "long", "worked"),
        (4, 1, "yeast", "question"),
        (5, 2, "bridged", "yeast"),
    ]
    assert (turns["worked"].quote_level, turns["bridged"].quote_level) == (1, 2)


def test_removes_quotes_and_attribution_lines(turns):
    texts = [
        turns[message_id].text
        for message_id in ("question", "oven", "yeast", "worked", None)
    ]
    assert texts == [
        QUESTION,
        "Use the oven light. Thanks.",
        "Old yeast?\nBuy more.",
        "It worked!",
        "",
    ]


def test_parent_must_precede_reply(turns):
    assert [
        turns[message_id].parent_id
        for message_id in ("too early", "tied a", "tied b", None)
    ] == [None, None, "tied a", None]


def test_reconstructs_forest_with_high_fanout_and_deep_chain(spark, as_if_large):
    generator = TextGenerator(12)
    rng = random.Random(12)
    parents = [None] + [
        (
            0
            if n % 3 == 0
            else n - 3 if n % 3 == 1 and n > 3 else rng.choice([None, *range(n)])
        )
        for n in range(1, 150)
    ]
    bodies = [f"{generator.text(12)}." for _ in parents]
    rows = [
        (
            str(n),
            n,
            "user",
            bodies[n] if parent is None else f"> {bodies[parent]}\n{bodies[n]}",
        )
        for n, parent in enumerate(parents)
    ]

    def traverse_preorder(node: int) -> list[int]:
        return [
            node,
            *[
                descendant
                for child, parent in enumerate(parents)
                if parent == node
                for descendant in traverse_preorder(child)
            ],
        ]

    roots = [n for n, parent in enumerate(parents) if parent is None]
    actual = (
        reconstruct_threads(make_df(spark, MESSAGE_SCHEMA, rows))
        .select("thread_id", "turn", "text")
        .collect()
    )
    assert sorted(actual) == sorted(
        (str(root), turn, bodies[n])
        for root in roots
        for turn, n in enumerate(traverse_preorder(root))
    )


def test_empty_input_returns_no_rows(spark):
    assert reconstruct_threads(make_df(spark, MESSAGE_SCHEMA, [])).isEmpty()
