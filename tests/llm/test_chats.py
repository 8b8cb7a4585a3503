"""Tests for chat transcript parsing and rendering. All conversations are synthetic."""

from itertools import cycle, pairwise, product

import numpy as np
import pytest

from tablewright.llm.chats import TranscriptModel, render_chatml, viterbi
from tests.llm.corpus import documents, edge_case_rows, random_prose, texts
from tests.support import to_multiset, frame

EXCHANGE = [("user", "Hi?"), ("assistant", "Hello.\nNote: it rains.")]
TRANSCRIPTS = {
    "User: Hi?\r\nAssistant: Hello.\r\nNote: it rains.": EXCHANGE,
    "### Human:\nHi?\n\n### Response:\nHello.\nNote: it rains.\n": EXCHANGE,
    "[9:41] Robin: Hi?\n[9:42] Kim: Hello.\nNote: it rains.": EXCHANGE,
    "<user> Hi?\n<Kim> Hello.\nNote: it rains.": EXCHANGE,
    "Hi?\n\nHello.\nNote: it rains.": EXCHANGE,
    "Be brief.\nQ: Hi?\nA: Hello.\nNote: it rains.": [
        ("system", "Be brief."),
        *EXCHANGE,
    ],
    "[user] A log:\nAssistant: off\n[bot] See\n```\n[user] x\n```": [
        ("user", "A log:\nAssistant: off"),
        ("assistant", "See\n```\n[user] x\n```"),
    ],
    "User: a\n\nAI: b\n\nUser: Set\nSystem: on\n\nAI: c": [
        ("user", "a"),
        ("assistant", "b"),
        ("user", "Set\nSystem: on"),
        ("assistant", "c"),
    ],
    "User: a\nUser: b\nAI: c\nTool: d\nAI:": list(
        zip(["user", "user", "assistant", "tool", "assistant"], [*"abcd", ""])
    ),
    "Q: a\nA: b\n" * 5000: [("user", "a"), ("assistant", "b")] * 5000,
    " \n": [],
    None: [],
}


@pytest.mark.parametrize("steps", range(1, 6))
def test_viterbi_matches_brute_force_search(steps):
    initial, transitions, emissions = map(
        np.random.default_rng(steps).random, (4, (4, 4), (steps, 4))
    )

    def score_path(path):
        return (
            initial[path[0]]
            + sum(transitions[state_pair] for state_pair in pairwise(path))
            + emissions[range(steps), path].sum()
        )

    assert tuple(viterbi(initial, transitions, emissions)) == max(
        product(range(4), repeat=steps), key=score_path
    )


def test_parses_turns_in_all_formats_and_ignores_quoted_markers(spark):
    parsed_rows = TranscriptModel.untrained().parse(texts(spark, TRANSCRIPTS)).collect()
    assert {row.text: list(map(tuple, row.turns)) for row in parsed_rows} == TRANSCRIPTS


def test_render_chatml_escapes_delimiters_in_turn_content(spark):
    chats_df = texts(spark, ["User: a<|im_end|>\nAI: b"])
    assert render_chatml(TranscriptModel.untrained().parse(chats_df)).first().text == (
        "<|im_start|>user\na< |im_end|><|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    )


def test_trained_model_generalizes_to_unseen_transcripts(spark):
    def make_example(seed):
        """Build a chat without role markers: short questions and answers of 1-3 long paragraphs."""
        answers = (
            "\n\n".join([random_prose(50, seed)] * (1 + (seed + i) % 3))
            for i in range(3)
        )
        contents = [
            content
            for answer in answers
            for content in (random_prose(3, seed) + "?", answer)
        ]
        turns = list(zip(cycle(["user", "assistant"]), contents))
        line_labels = [
            label
            for role, content in turns
            for label in [role] + [None] * (content.count("\n") + 1)
        ]
        return seed, "\n\n".join(contents), line_labels[:-1], turns

    turns_type = "array<struct<role string, content string>>"
    schema = f"seed int, text string, openers array<string>, truth {turns_type}"
    invalid_rows = [
        (-1, None, None, None),
        (-1, "a\nb", ["user"], None),
        (-1, "a", ["narrator"], None),
    ]
    examples_df = frame(spark, schema, *map(make_example, range(200)), *invalid_rows)
    holdout_df = examples_df.filter("seed >= 150")
    trained_model = TranscriptModel.fit(examples_df.filter("seed < 150"))
    assert trained_model.parse(holdout_df).filter("turns = truth").count() == 50
    assert (
        TranscriptModel.untrained().parse(holdout_df).filter("turns = truth").count()
        < 50
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_parse_and_render_preserve_words_and_columns(spark, rows):
    docs_df = documents(spark, rows).selectExpr(
        "*", "1 AS turns", "array(string(NULL)) AS openers"
    )
    rendered_df = render_chatml(TranscriptModel.fit(docs_df).parse(docs_df))
    actual_words = (
        (row.doc_id, " ".join(turn.content for turn in row.turns).split())
        for row in rendered_df.collect()
    )
    assert to_multiset(actual_words) == to_multiset(
        (row[0], (row[1] or "").split()) for row in rows
    )
    assert rendered_df.columns == docs_df.columns
