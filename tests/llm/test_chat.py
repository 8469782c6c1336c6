"""Tests for chat templating and prefix-tree packing. All conversations are synthetic."""

import random
from itertools import groupby

import pytest

from tests.compare import assert_same_rows
from tests.failures import simulate_executor_loss
from tests.llm.corpora import EDGE_CASE_TEXTS, digest, with_conflicting_columns
from wardlight.llm.chat import ChatTemplate, pack_prefix_trees, unpack_conversations
from wardlight.llm.inputs import read_corpus_table
from wardlight.llm.queries import conversation_digests
from wardlight.sources.literals import create_small_dataframe

SCHEMA = "conv_id long, turn long, role string, text string"


def table(spark, *conversations: list[str]):
    rows = [
        (conv_id, turn, "assistant" if turn % 2 else "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def test_control_string_escaping_is_reversible():
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "[INST]",
        "[/INST]",
        "</s>",
        "\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "/",
        "\n",
        "x",
    ]
    for _ in range(3000):
        turns = [
            tuple(
                "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(2)
            )
            for _ in range(2)
        ]
        formatted = "".join(part for turn in turns for part in template.render(*turn))
        assert template.parse(formatted) == turns and [
            formatted.count(marker) for marker in fragments[:3]
        ] == [2, 2, 2]


@pytest.mark.parametrize("packing", [{}, {"part_bytes": 40}])
def test_conversation_packing_round_trip(spark, typical, packing):
    rows = [
        tuple(row)
        for row in read_corpus_table(spark, typical, "conversations").collect()
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "ends in \\",
        "[\\INST]",
        "long " * 30_000,
    ]
    rows += [(-1, turn, "assistant", text) for turn, text in enumerate(texts)]
    rows += [
        (None, None, None, None),
        (None, 3, "user", "b"),
        (None, 3, "user", "a"),
        (-2, 0, "</s>", "x"),
        *rows[:2],
    ]
    rows.sort(
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        )
    )
    expected = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    digests_df = conversation_digests(
        with_conflicting_columns(
            create_small_dataframe(spark, rows[::-1], SCHEMA), "turns", "roles"
        ),
        **packing,
    )
    assert_same_rows(digests_df.drop("formatted_chars"), expected)


def test_prefix_tree_deduplicates_shared_turns_and_preserves_token_context(
    spark, codec
):
    turns_df = table(
        spark,
        ["hi", "yes", "more"],
        ["hi", "no"],
        ["hi", "yes", "less"],
        ["hi"],
        ["hi", "no"],
        ["bye"],
    )
    (tree,) = pack_prefix_trees(turns_df, codec).collect()
    assert sorted(node.conversations for node in tree.nodes) == [1, 1, 1, 2, 2, 5]
    assert [node.start for node in tree.nodes] == [
        0,
        *(node.end for node in tree.nodes[:-1]),
    ]
    for leaf in tree.leaves:
        node = tree.nodes[leaf.node]
        context_indices = [
            index
            for span in (*node.ancestors, node)
            for index in range(span.start, span.end)
        ]
        (standalone_tree,) = pack_prefix_trees(
            turns_df.filter(turns_df.conv_id == leaf.conv_id), codec
        ).collect()
        assert standalone_tree.position_ids == list(range(len(context_indices)))
        for column in ("token_ids", "position_ids", "loss_mask"):
            assert [
                tree[column][index] for index in context_indices
            ] == standalone_tree[column]


def test_skewed_prefix_is_split_across_partitions_into_bounded_trees(
    spark, configure, codec
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trees_df = pack_prefix_trees(
        table(spark, *(["hello", f"answer {n}"] for n in range(900))),
        codec,
        max_tokens=200,
    )
    trees = trees_df.selectExpr(
        "spark_partition_id() AS task", "size(token_ids) AS size", "nodes", "leaves"
    ).collect()
    assert (
        len({tree.task for tree in trees}) == 8
        and max(tree.size for tree in trees) <= 200
    )
    assert all(len(tree.nodes) == len(tree.leaves) + 1 for tree in trees)
    answers_df = unpack_conversations(trees_df, codec).select("conv_id", "loss_text")
    assert_same_rows(answers_df, [(n, f"answer {n}") for n in range(900)])


def test_large_conversation_is_split_losslessly_into_bounded_parts(
    spark, sliced, codec
):
    turns_df = table(spark, [f"line {n}" for n in range(600)], ["hi", "yes"])
    trees_df = pack_prefix_trees(turns_df, codec, part_bytes=1000)
    simulate_executor_loss(spark)
    small_tree, *parts = trees_df.orderBy("earlier_tokens").collect()
    assert small_tree.earlier_tokens is None and [
        leaf.conv_id for leaf in small_tree.leaves
    ] == [1]
    assert max(len(part.nodes) for part in parts) < 40
    assert all(part.position_ids[0] == part.earlier_tokens for part in parts)
    (unsplit_tree,) = pack_prefix_trees(turns_df.filter("conv_id = 0"), codec).collect()
    for column in ("token_ids", "position_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit_tree[
            column
        ]


def test_unique_prefixes_skip_sort_and_shared_prefixes_still_merge(
    spark, codec, capsys, tmp_path
):
    unique_conversations = ([f"question {n}", "yes"] for n in range(50))
    table(
        spark, *unique_conversations, ["hi", "yes"], ["hi", "no"], ["hi", "yes", "more"]
    ).write.parquet(f"{tmp_path}/turns")
    trees_df = pack_prefix_trees(spark.read.parquet(f"{tmp_path}/turns"), codec)
    trees = trees_df.collect()
    assert sorted(leaf.conv_id for tree in trees for leaf in tree.leaves) == list(
        range(53)
    )
    assert sorted(node.conversations for tree in trees for node in tree.nodes) == [
        1
    ] * 102 + [2, 3]
    trees_df.explain()
    final_plan, _ = capsys.readouterr().out.split("Initial Plan")
    assert final_plan.count("partial_collect_list") == 1


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark)).collect() == []


def test_rejects_unparseable_template():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closing="###")
