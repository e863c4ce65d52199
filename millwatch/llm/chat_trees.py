"""Format conversations as prefix trees so that a model processes shared leading turns only once.

Each tree is one training sequence with its turns in depth-first order. A token's position id is its offset within the
conversations it belongs to. Each node lists the sequence intervals it may attend to: its ancestors and itself.

Sorting conversations by their turns yields depth-first order, so trees are built in a single streaming pass. Range
partitioning avoids skew: a prefix shared by a third of all conversations is spread over a third of the tasks.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    isnull,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwatch.llm.chat_template import ChatTokenizer, Turn, TurnTokens, parse, unescape
from millwatch.llm.documents import string_or_empty
from millwatch.llm.offsets import estimate_task_count
from millwatch.llm.workers import WorkerSingleton, read_tokenizer_file

TREES_DDL = """
    ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<parent: int, start: int, end: int, attends: array<struct<start: int, end: int>>>>,
    members array<struct<conv_id: bigint, node: int>>"""
CONVERSATIONS_DDL = """
    conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, loss_text string"""

MAX_TREE_TOKENS = 8192
MAX_TREE_MEMBERS = 1024
ROWS_PER_BATCH = 128

# Position ids increase by one, so disable dictionary encoding to let Parquet v2 delta-encode them.
TREE_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#position_ids.list.element": "false",
}


def build_trees(
    turns: DataFrame, ranks_path: str, max_tokens: int = MAX_TREE_TOKENS
) -> DataFrame:
    """Return one row per tree: `ids`, `position_ids`, `loss_mask`, `nodes`, and the last node of each of its `members`.

    A tree that would exceed `max_tokens` or `MAX_TREE_MEMBERS` continues in a new tree that repeats the shared prefix.
    A conversation is one sample and is never split, so an oversized one gets its own tree and must fit in task memory.

    Rows are ordered by `turn` (nulls last), then by role and text. Null roles and texts become empty strings, duplicate
    rows are kept as repeated turns, and rows with a null `conv_id` form a single conversation.
    """
    tokenizer = WorkerSingleton(
        turns.sparkSession, ChatTokenizer, read_tokenizer_file(ranks_path)
    )
    role, text = (
        make_valid_utf8(string_or_empty(name)).alias(name) for name in ("role", "text")
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", role, text))
    ).alias("turns")
    conversations = turns.groupBy("conv_id").agg(sorted_turns)
    paths = conversations.selectExpr(
        "*", "transform(turns, turn -> xxhash64(turn.role, turn.text)) AS path"
    )
    ordered = paths.repartitionByRange(
        estimate_task_count(turns), "path", "conv_id"
    ).sortWithinPartitions("path", "conv_id")
    turn_arrays = ordered.select("conv_id", "turns.role", "turns.text")
    return _map_rows(
        turn_arrays,
        lambda rows: _generate_tree_rows(rows, tokenizer.get(), max_tokens),
        TREES_DDL,
    )


def write_trees(trees: DataFrame, output_dir: str) -> DataFrame:
    """Write trees as compressed Parquet and read them back. `output_dir` must not already exist."""
    trees.write.options(**TREE_FILE_OPTIONS).parquet(output_dir)
    return trees.sparkSession.read.schema(trees.schema).parquet(output_dir)


def decode_conversations(trees: DataFrame, ranks_path: str) -> DataFrame:
    """Return one row per conversation, decoded from the tokens that its last node attends to.

    Each row has the `formatted` text, its parsed `turns`, and the unescaped `loss_text` selected by the loss mask.
    """
    tokenizer = WorkerSingleton(
        trees.sparkSession, ChatTokenizer, read_tokenizer_file(ranks_path)
    )
    projected = trees.select("ids", "loss_mask", "nodes", "members")
    return _map_rows(
        projected,
        lambda rows: _decode_tree_rows(rows, tokenizer.get()),
        CONVERSATIONS_DDL,
    )


class _Tree:
    """A prefix tree built in depth-first order. `path` holds the node indices of the current branch, root first."""

    def __init__(self):
        self.path: list[int] = []
        self.tokens: list[TurnTokens] = []
        self.members: list[dict] = []
        self._nodes: list[dict] = []
        self._positions: list[np.ndarray] = []

    @property
    def length(self) -> int:
        return self._nodes[-1]["end"] if self._nodes else 0

    def add(
        self, conv_id: int | None, prefix_len: int, branch: Iterable[TurnTokens]
    ) -> None:
        """Add a conversation that shares the first `prefix_len` turns of `path` and continues with `branch`."""
        del self.path[prefix_len:]
        for tokens in branch:
            self._add_node(self.path[-1] if self.path else None, tokens)
        self.members.append({"conv_id": conv_id, "node": self.path[-1]})

    def row(self) -> dict:
        ids, loss_mask = map(np.concatenate, zip(*self.tokens))
        sequence = {
            "ids": ids,
            "position_ids": np.concatenate(self._positions),
            "loss_mask": loss_mask,
        }
        return sequence | {"nodes": self._nodes, "members": self.members}

    def _add_node(self, parent: int | None, tokens: TurnTokens) -> None:
        """Append a node. A first child is contiguous with its parent, so it extends the last attention interval."""
        start = self.length
        end = self.length + len(tokens.ids)
        *earlier, last = [(0, 0)] if parent is None else self._nodes[parent]["attends"]
        intervals = (
            [*earlier, (last[0], end)]
            if last[1] == start
            else [*earlier, last, (start, end)]
        )
        first_position = 0 if parent is None else self._positions[parent][-1] + 1
        self.path.append(len(self._nodes))
        self.tokens.append(tokens)
        self._nodes.append(
            {"parent": parent, "start": start, "end": end, "attends": intervals}
        )
        self._positions.append(
            np.arange(first_position, first_position + end - start, dtype=np.int32)
        )


def _generate_tree_rows(
    rows: Iterator[tuple], tokenizer: ChatTokenizer, max_tokens: int
) -> Iterator[dict]:
    tree, previous_turns = _Tree(), []
    for conv_id, roles, texts in rows:
        turns = list(map(Turn, roles.as_py(), texts.as_py()))
        prefix_len = sum(
            itertools.takewhile(bool, map(Turn.__eq__, turns, previous_turns))
        )
        branch = [tokenizer.encode(turn) for turn in turns[prefix_len:]]
        exceeds_max_tokens = (
            branch
            and tree.length + sum(len(tokens.ids) for tokens in branch) > max_tokens
        )
        if tree.members and (
            not prefix_len
            or exceeds_max_tokens
            or len(tree.members) == MAX_TREE_MEMBERS
        ):
            yield tree.row()
            tree, prefix_len, branch = (
                _Tree(),
                0,
                [tree.tokens[node] for node in tree.path[:prefix_len]] + branch,
            )
        tree.add(conv_id.as_py(), prefix_len, branch)
        previous_turns = turns
    if tree.members:
        yield tree.row()


def _decode_tree_rows(
    rows: Iterator[tuple], tokenizer: ChatTokenizer
) -> Iterator[dict]:
    for *sequence, nodes, members in rows:
        ids, loss_mask = (
            column.values.to_numpy(zero_copy_only=False) for column in sequence
        )
        for member in members.as_py():
            intervals = nodes[member["node"]]["attends"].as_py()
            indices = np.concatenate(
                [
                    np.arange(interval["start"], interval["end"])
                    for interval in intervals
                ]
            )
            formatted = tokenizer.decode(ids[indices])
            loss_text = tokenizer.decode(ids[indices[loss_mask[indices]]])
            yield member | {
                "formatted": formatted,
                "turns": parse(formatted),
                "loss_text": unescape(loss_text),
            }


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[dict]], ddl: str
) -> DataFrame:
    """Stream each partition through `transform`, which takes tuples of Arrow scalars and yields dictionaries."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = transform(row for batch in batches for row in zip(*batch.columns))
        for chunk in itertools.batched(output_rows, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(transform_batches, ddl)
