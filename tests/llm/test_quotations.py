"""Reply tree tests against hand-written cases and a recursive traversal. All messages are synthetic."""

import random

from reeltally.llm.quotations import format_conversations, link_replies
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df, get_query_plan, collect_rows

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_links_replies_and_strips_quotes(spark):
    thread = [
        "Shall we meet on Friday? Bring the maps.",
        "On Monday, Ana wrote:\r\n> shall we MEET\r\n> on friday?\r\n\r\nFriday is fine.",
        "> Bring the maps.\nWhich maps?",
        "> > Shall we meet on Friday? Bring the maps.\n> Friday is fine.\nNot for me.\n\n> Unknown words\n\nSorry.",
        ">> Which maps?\n> A message that was lost.\nThe old ones, if 2 > 1.",
        "Thanks.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(thread)] + [
        (2, 0, "user", "> Thanks.\nElsewhere.")
    ]
    linked_df = link_replies(
        with_conflicting_columns(
            create_df(spark, MESSAGE_SCHEMA, rows), "message", "index", "position"
        )
    )
    assert_same_rows(
        linked_df.drop("role"),
        [
            (1, 0, thread[0], 0, 0, None, None),
            (1, 1, "Friday is fine.", 1, 1, 0, 1),
            (1, 3, "Not for me.\n\nSorry.", 2, 2, 1, 1),
            (1, 2, "Which maps?", 3, 1, 0, 1),
            (1, 4, "The old ones, if 2 > 1.", 4, 2, 2, 2),
            (1, 5, "Thanks.", 5, 3, 4, None),
            (2, 0, "Elsewhere.", 0, 0, None, None),
        ],
    )
    assert not any(
        operator in get_query_plan(linked_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )


def test_large_tree_is_ordered_depth_first_and_split_into_parts(spark):
    rng = random.Random(0)
    texts = [generate_prose(rng, 2) for _ in range(130)]
    parents = [
        None,
        *(
            rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
            for turn in range(1, 130)
        ),
    ]
    quotes = ["" if parent is None else f"> {texts[parent]}\n" for parent in parents]
    rows = [
        (1, turn, "user", quote + text)
        for turn, (quote, text) in enumerate(zip(quotes, texts, strict=True))
    ]

    def traverse(turn):
        return [
            turn,
            *(
                descendant
                for reply, parent in enumerate(parents)
                if parent == turn
                for descendant in traverse(reply)
            ),
        ]

    linked_df = link_replies(
        create_df(spark, MESSAGE_SCHEMA, rng.sample(rows, len(rows)))
    )
    parts = [traverse(0)[start : start + 50] for start in (0, 50, 100)]
    expected = [
        (
            1,
            part_index,
            turns,
            [parents[turn] for turn in turns],
            "".join(f"user: {texts[turn]}|" for turn in turns),
        )
        for part_index, turns in enumerate(parts)
    ]
    assert_same_rows(
        format_conversations(linked_df, "%s: %s|", messages_per_part=50).drop(
            "quote_levels"
        ),
        expected,
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_prose(random.Random(1), 10_000)
    rows = [
        (None, 1, None, None),
        (None, None, "user", ""),
        *[(5, 0, "user", long_text)] * 2,
    ]
    rows += [(5, 1, "a", "Tie"), (5, 1, "b", f"{'>' * 5_000} {long_text[-200:]}\nTie")]
    conversations = {
        row[0]: row[2:]
        for row in collect_rows(
            format_conversations(link_replies(create_df(spark, MESSAGE_SCHEMA, rows)))
        )
    }
    assert conversations[None] == (
        [None, 1],
        [None, None],
        [None, None],
        "<|user|>\n\n<|unknown|>\n\n",
    )
    turns, _, quote_levels, text = conversations[5]
    assert (
        turns == [0, 1, 1]
        and 5_000 in quote_levels
        and text.count(long_text) == 1
        and text.count("\nTie\n") == 2
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_rows(
            format_conversations(link_replies(create_df(spark, MESSAGE_SCHEMA, [])))
        )
        == []
    )
