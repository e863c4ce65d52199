"""Link members of a group that co-occur on enough occasions, without materializing all pairs.

Members with identical occasion sets are collapsed into one representative, weighted by their count. Representatives are
sorted by their largest occasion and split into blocks, so co-occurring members tend to share a block. For each block
pair with enough common occasions, one task builds a small co-occurrence matrix. It emits only one row per member:
the member's link count within the block pair and a representative of its local connected component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms.components import find_component_roots
from millwatch.algorithms.joins import join_dimension
from millwatch.algorithms.ordering import Ordering
from millwatch.sources.scratch import materialize

MEMBERS_PER_BLOCK = 256


def find_linked_members(
    occurrences: DataFrame, min_shared: int, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return one row per member with its link count and connected component root.

    The input columns are `group`, `member` (a string that belongs to only one group) and an integer `occasion`.
    `link_count` is the number of other members sharing at least `min_shared` occasions with the member, and `root` is
    the smallest member in its connected component.
    """
    if min_shared < 1:
        raise ValueError("a link needs at least one shared occasion")
    occurrences = materialize(occurrences.distinct())
    members = materialize(_with_representatives(occurrences, min_shared))
    block_occurrences = materialize(
        _blocks_by_occasion(members.filter("member = twin"), block_size)
    )

    def link_block_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _summarize_links(*_count_shared_occasions(batches), min_shared)

    block_pairs = block_meetings(block_occurrences, min_shared).groupBy(
        "block", "other_block"
    )
    local_links = materialize(
        block_pairs.applyInArrow(
            link_block_pair, "twin string, links bigint, delegate string"
        )
    )
    link_counts = local_links.groupBy("twin").agg(expr("sum(links) AS links"))
    roots = find_component_roots(
        local_links.select("twin", "delegate")
    ).withColumnRenamed("node", "twin")
    linked_members = join_dimension(
        members, link_counts.join(roots, "twin", "left"), ["twin"]
    ).drop("group")
    return (
        occurrences.select("group", "member")
        .distinct()
        .join(linked_members, "member", "left")
        .selectExpr(
            "group",
            "member",
            "nvl(links, 0) + nvl(weight - 1, 0) AS link_count",
            "coalesce(root, twin, member) AS root",
        )
    )


def block_meetings(present: DataFrame, min_shared: int) -> DataFrame:
    """Return the shared occasions of each block pair that has at least `min_shared` of them."""
    other_blocks = present.selectExpr(
        "group", "occasion", "block AS other_block", "members AS other_members"
    )
    return (
        present.join(other_blocks, ["group", "occasion"])
        .filter("block < other_block OR (block = other_block AND size(members) > 1)")
        .withColumn(
            "occasions", expr("count(*) OVER (PARTITION BY block, other_block)")
        )
        .filter(f"occasions >= {min_shared}")
    )


def _with_representatives(occurrences: DataFrame, min_shared: int) -> DataFrame:
    """Return members with at least `min_shared` multi-member occasions, along with their representative.

    The representative (`twin`) is the smallest member with the same `occasions`.
    """
    occasion_sizes = (
        occurrences.groupBy("group", "occasion").count().filter("count > 1")
    )
    occasion_sets = materialize(
        join_dimension(occurrences, occasion_sizes, ["group", "occasion"], "inner")
        .groupBy("group", "member")
        .agg(
            expr(
                "sort_array(collect_list(struct(count, occasion)), false).occasion AS occasions"
            )
        )
        .filter(f"size(occasions) >= {min_shared}")
        .withColumn("signature", expr("sha2(to_json(struct(group, occasions)), 256)"))
    )
    representatives = occasion_sets.groupBy("signature").agg(
        expr("min(member) AS twin"), expr("count(*) AS weight")
    )
    return join_dimension(occasion_sets, representatives, ["signature"]).drop(
        "signature"
    )


def _blocks_by_occasion(representatives: DataFrame, block_size: int) -> DataFrame:
    order = ["xxhash64(group)", "occasions[0]", "xxhash64(twin)"]
    return (
        Ordering.of(representatives, [], order)
        .numbered(representatives, "place")
        .selectExpr(
            "group",
            "explode(occasions) AS occasion",
            f"place DIV {block_size} AS block",
            "twin",
            "weight",
        )
        .groupBy("group", "occasion", "block")
        .agg(expr("collect_list(struct(twin, weight)) AS members"))
    )


def _count_shared_occasions(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, np.ndarray]:
    """Return the members of a block pair and the matrix of co-occurrence counts between the first and second block."""
    names, weights, shared_counts = (
        pa.array([], pa.string()),
        np.zeros(0, np.int64),
        np.zeros((0, 0)),
    )
    for batch in batches:
        sides = batch["members"], batch["other_members"]
        batch_names, batch_weights = pa.concat_arrays(
            [side.flatten() for side in sides]
        ).flatten()
        names = pc.unique(pa.concat_arrays([names, batch_names]))
        weights = np.pad(weights, (0, len(names) - len(weights)))
        weights[pc.index_in(batch_names, names).to_numpy()] = batch_weights.to_numpy()
        left, right = (_build_incidence_matrix(side, names) for side in sides)
        shared_counts = (
            np.pad(shared_counts, (0, len(names) - len(shared_counts))) + left.T @ right
        )
    return pa.table({"twin": names, "weight": weights}), shared_counts


def _build_incidence_matrix(occasions: pa.ListArray, names: pa.Array) -> np.ndarray:
    matrix = np.zeros((len(occasions), len(names)), dtype=np.float32)
    column_indices = pc.index_in(occasions.flatten().field("twin"), names).to_numpy()
    matrix[pc.list_parent_indices(occasions).to_numpy(), column_indices] = 1
    return matrix


def _summarize_links(
    members: pa.Table, shared_counts: np.ndarray, min_shared: int
) -> pa.RecordBatch:
    """Return each linked member's weighted link count and the smallest member of its local component (`delegate`)."""
    adjacency = np.maximum(shared_counts, shared_counts.T) >= min_shared
    np.fill_diagonal(adjacency, False)
    sorted_indices = pc.sort_indices(members["twin"]).to_numpy()
    sorted_indices = sorted_indices[adjacency.any(axis=1)[sorted_indices]]
    names = members["twin"].combine_chunks().take(sorted_indices)
    adjacency = adjacency[np.ix_(sorted_indices, sorted_indices)]
    prev_labels, labels = None, np.arange(len(names))
    while not np.array_equal(prev_labels, labels):
        prev_labels = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(names)
        )
        labels = labels[labels]
    link_counts = adjacency @ members["weight"].to_numpy()[sorted_indices]
    return pa.record_batch(
        {"twin": names, "links": link_counts, "delegate": names.take(labels)}
    )
