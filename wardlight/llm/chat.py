"""Pack conversations into prefix trees so that shared turns are encoded and trained on once.

Conversations are range-partitioned and sorted by their sequence of turn hashes, which makes those with a
common prefix adjacent, in depth-first order. Consecutive conversations are merged into a tree until it is
full. This handles skew: a first turn shared by a third of all conversations is spread across many tasks
and appears once in each of its trees.

An initial pass shuffles only each conversation's size and first-turn hash. Conversations with a unique
first turn can then skip the sort, so their text is shuffled only once. Conversations too large for one row
are split at turn boundaries, and the parts are encoded in parallel.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    slices_by_budget,
    concat_ranges,
    segmented_sum,
)
from wardlight.llm.blocks import (
    BLOCK_SIZE,
    Columns,
    add_columns,
    blocks,
    map_batches,
    share,
)
from wardlight.llm.bpe import BytePairCodec
from wardlight.operators.joins import skew_safe_join, semi_join, orphans
from wardlight.operators.lineage import materialize_and_clean_shuffle
from wardlight.operators.timeline import with_preceding_aggregates, total

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, conversations: int, ancestors: array<struct<start: int, end: int>>>>,
    leaves array<struct<conv_id: long, node: int>>
"""

Turn = tuple[str, str]

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `opening`, role, `separator`, text and `closing`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character
    of any control string. Control strings therefore come only from the template, and escaping is reversible.
    """

    opening: str = "[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self._marks}
        remaining_chars = "".join(marker[1:] for marker in self._marks)
        if (
            min(map(len, self._marks)) < 2
            or first_chars & {"\\", *remaining_chars}
            or "\\" in remaining_chars
        ):
            raise ValueError(
                "A control string needs a first character that none repeats, a rest, and no backslash."
            )

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a turn."""
        return (
            self.opening + self.escape(role) + self.separator,
            self.escape(text),
            self.closing,
        )

    def parse(self, formatted: str) -> list[Turn]:
        turns = re.findall(
            "(.*?)".join(map(re.escape, self._marks)), formatted, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in self._marks:
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing


def pack_prefix_trees(
    turns_df: DataFrame,
    codec: BytePairCodec,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 8192,
    part_bytes: int = 2**20,
) -> DataFrame:
    """Pack turns (integer `conv_id`, `turn`, `role` and `text`) into prefix trees, returning one row per tree.

    `token_ids` holds the tree's turns in depth-first order. `position_ids` are relative to the start of each
    token's conversation, and `loss_mask` selects the text of trained roles, excluding control strings. Each
    entry in `nodes` is a turn whose tokens attend causally to its own range and to its `ancestors` ranges.
    Weighting each node's loss by `conversations` reproduces the loss on the unmerged data. `leaves` maps each
    conversation to its last node. Conversations longer than `max_tokens` are not truncated.

    A conversation larger than `part_bytes` is split into rows of about that size and shares no turns.
    Positions continue across parts. Each part also attends to the `earlier_tokens` of the preceding parts, and
    its leaf is its own last node. `earlier_tokens` is null in all other rows. Turns are never split.

    A null role or text is treated as an empty string. Turns are ordered by `turn` (nulls last), then by role
    and text. Duplicate rows are kept. Rows with a null `conv_id` form a single conversation. Other columns
    are ignored, and empty input returns no rows.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_bytes = (
        F.octet_length("role").cast("long")
        + F.octet_length("text")
        + len("".join(template.render("", "")))
    )
    turns_df = turns_df.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", role, text
    ).withColumn("size", turn_bytes)
    summary_df = materialize_and_clean_shuffle(_summarize_conversations(turns_df))
    is_large = F.col("size") > part_bytes
    broadcast_codec = share(turns_df.sparkSession, codec)

    def build_trees(df: DataFrame) -> DataFrame:
        conversations_df = _order_depth_first(
            _collect_turns(df, "conv_id"), summary_df.filter(~is_large)
        )
        trees_df = map_batches(
            conversations_df,
            partial(_pack, broadcast_codec, template, max_tokens),
            TREE_SCHEMA,
        )
        return _offset_position_ids(
            trees_df.withColumn("earlier_tokens", F.lit(None).cast("long"))
        )

    if summary_df.filter(is_large).isEmpty():
        return build_trees(turns_df)
    large_ids_df = materialize_and_clean_shuffle(
        summary_df.filter(is_large).select("conv_id")
    )
    small_df, large_df = (
        join_fn(turns_df, large_ids_df, ["conv_id"], nulls_match=True)
        for join_fn in (orphans, semi_join)
    )
    return build_trees(small_df).union(
        _pack_in_parts(large_df, broadcast_codec, template, part_bytes)
    )


def unpack_conversations(
    trees_df: DataFrame, codec: BytePairCodec, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation's model input from the attention ranges of its last turn.

    Returns `conv_id`, the `formatted` text, the `turns` parsed from it, and `loss_text`, the unescaped text
    selected by the loss mask. A split conversation has one row per part, with the order given by `earlier_tokens`.
    """
    broadcast_codec = share(trees_df.sparkSession, codec)

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        decode = broadcast_codec.value.decode
        for block in blocks(batches, "token_ids", BLOCK_SIZE // 16):
            ids, offsets = flatten_lists(block["token_ids"])
            ids = ids.to_numpy()
            loss_mask = block["loss_mask"].flatten().to_numpy(False)
            attention_ranges = list(_iter_attention_ranges(block, offsets))
            for leaf_slice in slices_by_budget(
                np.array([lengths.sum() for *_, lengths in attention_ranges]),
                BLOCK_SIZE // 4,
            ):
                conv_ids, earlier_tokens, starts, lengths = zip(
                    *attention_ranges[leaf_slice]
                )
                indices = concat_ranges(np.concatenate(starts), np.concatenate(lengths))
                conv_offsets = lengths_to_offsets(
                    [range_lengths.sum() for range_lengths in lengths]
                )
                formatted = decode(ids[indices], conv_offsets).cast(pa.large_string())
                loss_texts = decode(
                    ids[indices[loss_mask[indices]]],
                    lengths_to_offsets(loss_mask[indices])[conv_offsets],
                )
                yield (
                    list(conv_ids),
                    list(earlier_tokens),
                    formatted,
                    list(map(template.parse, formatted.to_pylist())),
                    [
                        template.unescape(text.decode())
                        for text in loss_texts.to_pylist()
                    ],
                )

    schema = """
        conv_id long, earlier_tokens long, formatted string, turns array<struct<role: string, text: string>>,
        loss_text string
    """
    return map_batches(
        trees_df.select("token_ids", "loss_mask", "nodes", "leaves", "earlier_tokens"),
        unpack_partition,
        schema,
    )


def _collect_turns(turns_df: DataFrame, *keys: str) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    return (
        turns_df.groupBy(*keys)
        .agg(sorted_turns)
        .selectExpr(*keys, "turns.role AS roles", "turns.text AS texts")
    )


def _summarize_conversations(turns_df: DataFrame) -> DataFrame:
    """Return each conversation's `size` and first-turn hash (`opening`). Ties on turn and role use the lowest hash."""
    hashed_df = turns_df.withColumn("text", F.xxhash64("role", "text"))
    first_turn_hash = F.min(F.struct(*_TURN_ORDER))["text"]
    return hashed_df.groupBy("conv_id").agg(
        F.sum("size").alias("size"), first_turn_hash.alias("opening")
    )


def _order_depth_first(conversations_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Sort conversations so that those with a common prefix are adjacent.

    Conversations with a unique first turn skip the sort if they account for most of the text.
    """

    def sort_by_path(df: DataFrame) -> DataFrame:
        path = F.expr("zip_with(roles, texts, (role, text) -> xxhash64(role, text))")
        return (
            df.withColumn("path", path)
            .orderBy("path", "conv_id")
            .select(*conversations_df.columns)
        )

    first_turns_df = summary_df.groupBy("opening").agg(
        (F.count("*") > 1).alias("common"), F.sum("size").alias("size")
    )
    sizes = dict(first_turns_df.groupBy("common").sum("size").collect())
    if sizes.get(True, 0) >= sizes.get(False, 0):
        return sort_by_path(conversations_df)
    shared_prefix_df = skew_safe_join(
        summary_df, first_turns_df.filter("common").drop("size"), ["opening"], "inner"
    ).select("conv_id", "common")
    flagged_df = conversations_df.join(
        shared_prefix_df.hint("shuffle_hash"), "conv_id", "left"
    )
    # Spark cannot push this predicate below the join, so both union branches reuse the shuffle that grouped the turns.
    needs_sort = F.coalesce("common", F.isnull("conv_id"))
    return sort_by_path(flagged_df.filter(needs_sort)).union(
        flagged_df.filter(~needs_sort).drop("common")
    )


def _pack_in_parts(
    turns_df: DataFrame, codec: Broadcast, template: ChatTemplate, part_bytes: int
) -> DataFrame:
    """Split conversations and pack each part as a linear tree. Only token counts are exchanged between parts."""

    def build_linear_tree(part: pa.RecordBatch) -> Columns:
        tree = _PrefixTree()
        tree.add(
            *next(_encode_conversations(part, codec.value, template)), max_tokens=0
        )
        return [[value] for value in tree.row()]

    keys = ("conv_id", "part")
    byte_offsets_df = with_preceding_aggregates(
        turns_df,
        ["conv_id"],
        _TURN_ORDER,
        turns_df.drop("role", "text"),
        before=total(F.col("size")),
    )
    parts_df = _collect_turns(
        byte_offsets_df.withColumn(
            "part", F.floor(F.col("before") / part_bytes)
        ).repartition(*keys),
        *keys,
    )
    trees_df = add_columns(
        parts_df,
        build_linear_tree,
        TREE_SCHEMA,
        drop=["roles", "texts"],
        sized_by="texts",
        block_size=1,
    )
    trees_df = materialize_and_clean_shuffle(
        trees_df.withColumn("length", F.size("token_ids"))
    )
    token_offsets_df = with_preceding_aggregates(
        trees_df.select(*keys, "length"),
        ["conv_id"],
        ["part"],
        earlier_tokens=total(F.col("length")),
    )
    return _offset_position_ids(
        skew_safe_join(
            trees_df, token_offsets_df.drop("length"), keys, nulls_match=True
        ).drop(*keys, "length")
    )


def _offset_position_ids(trees_df: DataFrame) -> DataFrame:
    shifted_ids = F.transform(
        "position_ids", lambda position: position + F.col("earlier_tokens")
    )
    return trees_df.withColumn(
        "position_ids",
        F.when(F.isnull("earlier_tokens"), F.col("position_ids")).otherwise(
            shifted_ids
        ),
    )


@dataclass
class _Node:
    turn: Turn
    tokens: np.ndarray
    trained: slice
    start: int = 0
    position: int = 0
    conversations: int = 0
    ancestors: list[tuple[int, int]] = field(default_factory=list)

    @property
    def end(self) -> int:
        return self.start + len(self.tokens)

    def place_under(self, parent: "_Node") -> None:
        self.position = parent.position + len(parent.tokens)
        self.ancestors = list(parent.ancestors)
        is_adjacent = self.ancestors and self.ancestors[-1][1] == parent.start
        self.ancestors.append(
            (self.ancestors.pop()[0] if is_adjacent else parent.start, parent.end)
        )


class _PrefixTree:
    """Prefix tree built in depth-first order, so each conversation can only branch off the previous one's path."""

    def __init__(self):
        self.nodes: list[_Node] = []
        self.path: list[int] = []
        self.leaves: list[tuple[int | None, int]] = []

    def add(self, conv_id: int | None, turns: list[_Node], max_tokens: int) -> bool:
        """Add a conversation, or return False if a non-empty tree would grow past `max_tokens` tokens or leaves."""
        common_prefix = takewhile(
            lambda pair: self.nodes[pair[0]].turn == pair[1].turn, zip(self.path, turns)
        )
        path = [node_index for node_index, _ in common_prefix]
        new_nodes = turns[len(path) :]
        num_tokens = self.nodes[-1].end if self.nodes else 0
        exceeds_limit = (
            new_nodes
            and num_tokens + sum(len(node.tokens) for node in new_nodes) > max_tokens
        )
        if self.leaves and (exceeds_limit or len(self.leaves) >= max_tokens):
            return False
        for node in new_nodes:
            node.start, num_tokens = num_tokens, num_tokens + len(node.tokens)
            if path:
                node.place_under(self.nodes[path[-1]])
            path.append(len(self.nodes))
            self.nodes.append(node)
        for node_index in path:
            self.nodes[node_index].conversations += 1
        self.path = path
        self.leaves.append((conv_id, path[-1]))
        return True

    def row(self) -> tuple:
        loss_mask = np.zeros(self.nodes[-1].end, bool)
        for node in self.nodes:
            loss_mask[node.start : node.end][node.trained] = True
        return (
            np.concatenate([node.tokens for node in self.nodes]),
            np.concatenate(
                [
                    np.arange(len(node.tokens), dtype=np.int32) + node.position
                    for node in self.nodes
                ]
            ),
            loss_mask,
            [
                (node.start, node.end, node.conversations, node.ancestors)
                for node in self.nodes
            ],
            self.leaves,
        )


def _pack(
    codec: Broadcast,
    template: ChatTemplate,
    max_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    tree = _PrefixTree()
    for batch in batches:
        texts, offsets = flatten_lists(batch["texts"])
        for row_slice in slices_by_budget(
            segmented_sum(pc.binary_length(texts).to_numpy(), offsets), BLOCK_SIZE
        ):
            completed_rows = []
            for conv_id, turns in _encode_conversations(
                batch[row_slice], codec.value, template
            ):
                if not tree.add(conv_id, turns, max_tokens):
                    completed_rows.append(tree.row())
                    tree = _PrefixTree()
                    tree.add(conv_id, turns, max_tokens)
            if completed_rows:
                yield list(map(list, zip(*completed_rows)))
    if tree.leaves:
        yield [[value] for value in tree.row()]


def _encode_conversations(
    block: pa.RecordBatch, codec: BytePairCodec, template: ChatTemplate
) -> Iterator[tuple[int, list[_Node]]]:
    """Encode each turn's prefix, text and suffix separately so that no token crosses a loss mask boundary."""
    (roles, turn_offsets), texts = (
        flatten_lists(block["roles"]),
        block["texts"].flatten(),
    )
    turns = list(zip(roles.to_pylist(), texts.to_pylist()))
    ids, token_offsets = codec.encode(
        pa.array(
            [segment for turn in turns for segment in template.render(*turn)],
            pa.large_string(),
        )
    )
    token_offsets, nodes = token_offsets.tolist(), []
    for i, turn in enumerate(turns):
        start, text_start, text_end, end = token_offsets[3 * i : 3 * i + 4]
        loss_slice = (
            slice(text_start - start, text_end - start)
            if turn[0] in template.trained_roles
            else slice(0)
        )
        nodes.append(_Node(turn, ids[start:end], loss_slice))
    return zip(
        block["conv_id"].to_pylist(),
        (nodes[start:stop] for start, stop in pairwise(turn_offsets)),
    )


def _iter_attention_ranges(
    trees: pa.RecordBatch, token_offsets: np.ndarray
) -> Iterator[tuple]:
    """Yield `conv_id`, `earlier_tokens`, and the starts and lengths of the attention ranges for each leaf."""
    columns = (
        trees[name].to_pylist() for name in ("nodes", "leaves", "earlier_tokens")
    )
    for offset, nodes, leaves, earlier_tokens in zip(token_offsets, *columns):
        for leaf in leaves:
            leaf_node = nodes[leaf["node"]]
            starts, ends = np.array(
                [
                    (span["start"], span["end"])
                    for span in (*leaf_node["ancestors"], leaf_node)
                ]
            ).T
            yield leaf["conv_id"], earlier_tokens, starts + offset, ends - starts
