"""Test reply trees against a leaf-to-root traversal, and chat template round trips. All chat turns are synthetic."""

import math
from hashlib import sha256
from random import Random
from statistics import fmean

import pytest

from creditloom.llm.chat import format_reply_trees, learned_text, parse_turns
from creditloom.llm.queries import conversation_digests
from creditloom.llm.reply_trees import select_best_branches
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support.plans import plan_of

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("branches", [2, None])
def test_selects_highest_scoring_root_to_leaf_paths(spark, branches):
    rng, rows, expected = Random(0), [], []
    for tree_id, lookback in enumerate([1, 4, 40]):
        parents = {0: None} | {
            node: rng.randrange(max(node - lookback, 0), node)
            for node in range(1, 14 + lookback)
        }
        scores = {node: float(rng.randrange(3)) for node in parents}
        rows += [
            (tree_id, node, parents[node], "user", str(node), scores[node])
            for node in parents
        ]
        paths = [[leaf] for leaf in parents if leaf not in parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (-fmean(map(scores.get, path)), path[-1], path) for path in paths
        )[:branches]
        for branch, (score, _, path) in enumerate(ranked, 1):
            expected += [
                (tree_id, branch, -score, turn, node, "user", str(node))
                for turn, node in enumerate(path, 1)
            ]
    assert sorted(
        select_best_branches(
            make_documents(spark, rows, MESSAGE_SCHEMA), branches
        ).collect()
    ) == sorted(expected)


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "assistant", "b", math.nan),
        (1, 2, 1, "assistant", "a", None),
    ]
    rows += [
        (1, node, parent, "user", "in a cycle", 9.0)
        for node, parent in ((3, 4), (4, 3), (5, 4), (6, 6))
    ]
    rows += [
        (None, 7, None, "user", "no tree", 9.0),
        (1, None, 2, "user", "no id", 9.0),
    ]
    (chat,) = format_reply_trees(
        make_documents(spark, rows, MESSAGE_SCHEMA), branches=None
    ).collect()
    assert chat == (1, 1, 0.0, "### :\n</turn>\n### assistant:\na</turn>\n", [(29, 1)])


def test_template_escaping_prevents_delimiter_injection(spark):
    rng = Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "</",
        "turn>",
        "\n",
        ":\n",
        "### assistant:\n",
        *"bhen \U0001f600",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    chats.append(
        [("assistant", text or "") for text in EDGE_CASE_TEXTS[:3]]
        + [("assistant", "long " * 200_000)]
    )
    rows = [
        (tree_id, n, n - 1, *turn, 0.0)
        for tree_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    formatted_df = format_reply_trees(make_documents(spark, rows, MESSAGE_SCHEMA))
    assert not any(
        keyword in plan_of(formatted_df) for keyword in ("Python", "Pandas", "InArrow")
    )
    actual = formatted_df.select(
        "*", parse_turns("formatted"), learned_text("formatted", "loss_spans")
    ).collect()
    assert len(actual) == len(chats)
    for tree_id, _, _, text, spans, turns, loss_text in actual:
        assert (
            turns == chats[tree_id] and text.count("###") == text.count("</turn>") == 4
        )
        assert loss_text == "".join(
            content for role, content in chats[tree_id] if role == "assistant"
        )
        for start, length in spans:
            assert text[:start].endswith("assistant:\n") and text[
                start + length :
            ].startswith("</turn>")


def test_digests_include_all_rows_in_turn_order(spark):
    rows = [
        (5, None, "user", "last"),
        (5, 7, "assistant", "é\\"),
        (5, 7, "assistant", "é\\"),
        (5, 0, "user", None),
    ]
    (digest,) = (
        conversation_digests(make_documents(spark, rows, CONVERSATION_SCHEMA))
        .drop("formatted_chars")
        .collect()
    )
    expected = ("user\n\n" + "assistant\né\\\n" * 2 + "user\nlast\n", "é\\é\\")
    turns_hash, loss_text_hash = (
        sha256(text.encode()).hexdigest() for text in expected
    )
    assert digest == (5, 4, turns_hash, 4, loss_text_hash)


def test_large_tree_uses_partial_ranking_before_shuffle(spark):
    star_df = spark.range(3000).selectExpr(
        "0 AS tree_id", "id AS message_id", "IF(id > 0, 0L, NULL) AS parent_id"
    )
    best_df = select_best_branches(
        star_df.selectExpr(
            "*", "'user' AS role", "'' AS text", "message_id % 1000 AS score"
        )
    )
    assert "row_number(), 1, Partial" in plan_of(best_df)
    assert sorted(best_df.select("turn", "message_id").collect()) == [(1, 0), (2, 999)]


def test_empty_input_produces_no_digests(spark):
    assert (
        conversation_digests(make_documents(spark, [], CONVERSATION_SCHEMA)).collect()
        == []
    )
