"""Near-duplicate detection by SimHash (Charikar, 2002), using a range join on per-segment bit counts.

Each fingerprint is embedded as a point whose coordinates are the bit counts of its segments. Flipping a bit changes
one coordinate by one, so the Manhattan distance between points is a lower bound on the fingerprints' Hamming distance.

The axes are split across enough grids that two points in range are at most one step apart in at least one grid. In
each grid, a point emits a build row for its own cell and probe rows for that cell and the next one along each axis.
Probe and build rows within range are candidate pairs, which are then verified on their fingerprints. No match is
missed and cell sizes are not capped: skewed cells are split into tiles.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from millwatch.algorithms.components import find_component_roots
from millwatch.algorithms.joins import join_dimension, join_large
from millwatch.llm.documents import row_key, join_source_rows
from millwatch.llm.workers import map_texts
from millwatch.sources.scratch import materialize
from millwatch.sources.sizes import repartition_if_small

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 32_768

# A tile's probe-to-build ratio is roughly that of a cell. Tiles with more than a few build rows are compared as a matrix.
PROBES_PER_BUILD_ROW = 16
SMALL_CELL_BUILD_ROWS = 16
PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Fingerprints of `shingle_words`-word shingles match within Hamming distance `max_distance`.

    `segment_bits` and `tile_residents` only affect performance. Bit counts of long segments cluster around their mean,
    so short segments give the most selective grids. `tile_residents` is the approximate limit on build rows per tile.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2
    tile_residents: int = 8192

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("a segment has 2, 4, 8 or 16 bits")


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `fingerprint` (a signed integer) and `component_id`.

    `component_id` is the smallest `doc_id` in the connected component, and is null only if all of its ids are null. A
    text with no words has fingerprint zero and is matched like any other. Duplicate input rows are preserved.
    """
    fingerprints = _fingerprint_documents(docs, config.shingle_words)
    grouped = join_large(
        fingerprints,
        materialize(_select_representatives(fingerprints, config).drop("first")),
        ["fingerprint"],
    )
    return grouped.selectExpr(
        "row_key.doc_id", "fingerprint", "keeper.row_key.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one document per component: the smallest `doc_id`, with nulls last and ties broken by a hash."""
    representatives = _select_representatives(
        _fingerprint_documents(docs, config.shingle_words), config
    )
    return join_source_rows(
        representatives.filter("keeper = first").select("keeper.row_key"), docs
    ).select("row.*")


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of `text`: the bits that are set in more than half of its shingle hashes.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, start, None)
        for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            itertools.repeat(HASH_SEED),
        ),
        ">u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_spanning_edges(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return enough edges (`one`, `other`) to connect all matching fingerprints. Expects distinct fingerprints."""
    cell_rows = _assign_cells(fingerprints, config)
    tile_counts = cell_rows.groupBy("cell").agg(
        expr(f"ceil(count_if(NOT visiting) / {config.tile_residents}) AS rows"),
        expr(
            f"ceil(count_if(visiting) / {config.tile_residents * PROBES_PER_BUILD_ROW}) AS columns"
        ),
    )
    skewed_cells = materialize(tile_counts.filter("rows > 1 OR columns > 1"))
    with_tile_counts = (
        join_dimension(cell_rows, skewed_cells, ["cell"])
        .fillna(1, ["rows", "columns"])
        .filter("rows > 0")
    )

    # Salt both sides: replicate each build row across one row of tiles, and each probe row across one column.
    salt = expr("pmod(xxhash64(fingerprint), if(visiting, columns, rows))")
    replica_index = expr("explode(sequence(0, if(visiting, rows, columns) - 1))")
    tile_expr = (
        "xxhash64(cell, if(visiting, across, own), if(visiting, own, across)) AS tile"
    )
    tiled = (
        with_tile_counts.withColumn("own", salt)
        .withColumn("across", replica_index)
        .selectExpr(tile_expr, "visiting", "fingerprint")
    )
    partitioned = tiled.repartition("tile").sortWithinPartitions("tile", "visiting")
    embedded = partitioned.withColumn(
        "point", _encode_segment_counts(config.segment_bits)
    )
    return embedded.mapInArrow(
        functools.partial(_link_tiles, limit=config.max_distance),
        "one long, other long",
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [
            pa.array(
                [compute_fingerprint(text, shingle_words) for text in encoded],
                pa.int64(),
            )
        ]

    texts = repartition_if_small(docs.select(row_key(), "text"), "row_key")
    return materialize(map_texts(texts, "text", fingerprint_batch, "fingerprint long"))


def _select_representatives(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return each distinct fingerprint with its `first` row and its component's representative row, `keeper`."""
    first_row = expr(
        "min(struct(row_key.doc_id IS NULL AS has_no_id, row_key)) AS first"
    )
    vertices = materialize(fingerprints.groupBy("fingerprint").agg(first_row))
    roots = find_component_roots(
        find_spanning_edges(vertices.select("fingerprint"), config)
    )
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members = materialize(vertices.join(components, "fingerprint"))
    representatives = join_large(
        members,
        materialize(members.groupBy("root").agg(F.min("first").alias("keeper"))),
        ["root"],
    )
    joined = vertices.join(
        representatives.select("fingerprint", "keeper"), "fingerprint", "left"
    )
    return joined.withColumn("keeper", coalesce("keeper", "first"))


def _segments(segment_bits: int) -> list[tuple[int, int]]:
    """Return the bit offset and mask of each segment."""
    return [
        (shift, ((1 << segment_bits) - 1) << shift)
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    ]


def _to_long_literal(mask: int) -> str:
    return f"{int.from_bytes(mask.to_bytes(8), signed=True)}L"


def _encode_segment_counts(segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its bit count, encoded in unary.

    The Manhattan distance between two points then equals the Hamming distance between their encodings.
    """
    coordinates = (
        f"shiftleft(shiftleft(1L, bit_count(fingerprint & {_to_long_literal(mask)})) - 1, {shift})"
        for shift, mask in _segments(segment_bits)
    )
    return expr(" | ".join(coordinates))


def _assign_cells(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Expand each fingerprint into build and probe rows keyed by `cell`, with `visiting` true for probe rows.

    Cells whose hashes collide are searched together.
    """
    num_grids = config.max_distance // 2 + 1
    segments = _segments(config.segment_bits)
    cell_exprs = []
    for grid in range(num_grids):
        axes = segments[grid::num_grids]
        base_cell = f"point & {_to_long_literal(sum(mask for _, mask in axes))}"
        cell_exprs += [
            f"xxhash64({grid}, {base_cell}), {is_probe}"
            for is_probe in ("false", "true")
        ]
        for shift, mask in axes:
            axis_mask = _to_long_literal(mask)
            next_cell = f"({base_cell}) | (shiftleft(point, 1) & {axis_mask}) | {_to_long_literal(1 << shift)}"
            cell_exprs.append(
                f"if(point & {axis_mask} = {axis_mask}, NULL, xxhash64({grid}, {next_cell})), true"
            )
    embedded = repartition_if_small(fingerprints, "fingerprint").withColumn(
        "point", _encode_segment_counts(config.segment_bits)
    )
    stack_expr = (
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (cell, visiting)"
    )
    return embedded.selectExpr("fingerprint", stack_expr).filter("cell IS NOT NULL")


def _link_tiles(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges between the matching fingerprints of each tile.

    Input must be sorted by tile, build rows first. Probe rows are streamed, and only the last tile's build rows are
    carried over to the next batch.
    """
    carryover = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                [column.cast(pa.int64()).to_numpy() for column in batch.columns],
            ]
        )
        tiles, is_probe, fingerprints, points = rows
        edges = np.empty((2, 0), np.int64)
        for candidates in _find_candidate_pairs(tiles, is_probe, points, limit):
            verified = candidates[
                :, _hamming_distance(*fingerprints[candidates]) <= limit
            ]
            edges = np.hstack([edges, fingerprints[verified]])
            edges = (
                _spanning_forest(edges) if edges.shape[1] > PAIRS_PER_BATCH else edges
            )
        yield pa.record_batch(list(_spanning_forest(edges)), ["one", "other"])
        carryover = rows[:, (tiles == tiles[-1:]) & (is_probe == 0)]


def _find_candidate_pairs(
    tiles: np.ndarray, is_probe: np.ndarray, points: np.ndarray, limit: int
) -> Iterator[np.ndarray]:
    """Yield the (probe, build) row indices of pairs in the same tile whose Manhattan distance is at most `limit`."""
    _, tile_starts, tile_sizes = np.unique(tiles, return_index=True, return_counts=True)
    build_counts = tile_sizes - np.add.reduceat(is_probe, tile_starts)
    is_small = build_counts <= SMALL_CELL_BUILD_ROWS

    # Vectorise across all small tiles: step n compares every probe row with the nth build row of its tile.
    build_starts = tile_starts.repeat(tile_sizes)
    steps = (build_counts * is_small).repeat(tile_sizes) * is_probe
    for step in range(steps.max(initial=0)):
        probe_indices = np.flatnonzero(steps > step)
        pairs = np.stack([probe_indices, build_starts[probe_indices] + step])
        yield pairs[:, _hamming_distance(*points[pairs]) <= limit]

    for tile_start, build_count, tile_end in zip(
        tile_starts[~is_small],
        build_counts[~is_small],
        (tile_starts + tile_sizes)[~is_small],
    ):
        build_points = points[tile_start : tile_start + build_count]
        stride = PAIRS_PER_BATCH // build_count + 1
        for start in range(tile_start + build_count, tile_end, stride):
            in_range = (
                _hamming_distance(
                    points[start : min(start + stride, tile_end), None], build_points
                )
                <= limit
            )
            yield np.stack(np.divmod(np.flatnonzero(in_range), build_count)) + [
                [start],
                [tile_start],
            ]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Link each fingerprint to the smallest in its component, so a dense component needs at most one edge per member."""
    fingerprints, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(fingerprints))
    while (endpoints := endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]).size:
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([fingerprints, fingerprints[roots]])[
        :, fingerprints != fingerprints[roots]
    ]
