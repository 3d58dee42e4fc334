"""Near-duplicate embeddings by an exact metric range join.

On unit vectors, a least cosine is a greatest Euclidean distance, the *reach*. Every vector belongs to the cell
of its nearest pivot, and cells are cut into tiles of bounded size. A vector is copied to another cell only
if the triangle inequality leaves room for a neighbour there. Each tile then joins its visitors on its own.

The bounds never lose a pair, but what they save depends on the data. Clustered embeddings stay in their
cells. Vectors spread evenly over many dimensions are near every boundary, and the work becomes quadratic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from candlewick.llm.components import (
    LINK_STATS_SCHEMA,
    TileLinkStats,
    summarize_links,
    with_duplicate_classes,
)
from candlewick.llm.corpus import deduplicate_by_key, stored
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Cells are formed on at most this many leading components, which bounds the pivots. Leaving components out
# never lengthens a distance, so no pair is lost; cosines are always taken of whole vectors.
PIVOT_DIMENSIONS = 1_024
SAMPLE_PER_PIVOT = 8
# A tile has room for this many components in all, so long vectors make tiles of fewer rows.
TILE_COMPONENTS = 1 << 22
_BLOCK_SCHEMA = (
    "dimensions int, cell int, slice int, ids binary, copies binary, vectors binary"
)
_ROWS_PER_PRODUCT = 256
# Room for rounding in the distance bounds.
_MARGIN = 1e-6


class _VectorBlock(NamedTuple):
    """Vectors of one length, each standing for some equal ``copies``."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray


def cosine_range_join(
    embeddings: DataFrame,
    threshold: float = 0.9,
    tile_rows: int = 4_096,
    max_pivots: int = 4_096,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every ``embedding``.

    Two vectors of one length link if their cosine, in double precision, is at least ``threshold``. A vector that
    is null, empty or zero, or has a null or non-finite component, links with nothing. ``component_id`` is the
    smallest id that links lead to, and that vector is ``kept``. Ids follow ``one_per_id``; no rows give no rows.

    The pivots are fitted on ``SAMPLE_PER_PIVOT`` vectors each. They and ``tile_rows`` do not change the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    single = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = (
        F.col("embedding")
        .cast("array<float>" if single else "array<double>")
        .alias("vector")
    )
    rows = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long").alias("id"), vector),
        "id",
        "vector",
    )
    usable = rows.filter(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    digests = usable.selectExpr(
        "id", "xxhash64(0, vector) AS high", "xxhash64(1, vector) AS low"
    )
    members = stored(with_duplicate_classes(stored(digests), ["high", "low"]))
    distinct = stored(
        rows.join(members.filter("id = class_id").select("id", "copies"), "id")
    )

    tiles, visitors = partition_by_pivots(
        distinct, math.sqrt(2 - 2 * threshold), tile_rows, max_pivots
    )
    place = ["dimensions", "cell", "slice"]
    block = F.struct(*_VectorBlock._fields)
    homes = tiles.select(*place, block.alias("home"))
    visits = visitors.select(*place, block.alias("visitors")).join(homes, place)
    meetings = visits.unionByName(homes, allowMissingColumns=True)
    links = summarize_links(
        members,
        meetings.mapInArrow(
            partial(_join_tiles, threshold=threshold), LINK_STATS_SCHEMA
        ),
    )
    return (
        rows.select("id")
        .join(links, "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def partition_by_pivots(
    rows: DataFrame, reach: float, tile_rows: int, max_pivots: int
) -> tuple[DataFrame, DataFrame]:
    """The tiles of ``rows`` (``id``, ``copies``, ``vector``), and the blocks of visitors that each must meet."""
    context = rows.sparkSession.sparkContext
    tiles_needed = F.greatest(
        F.count("*") / tile_rows, F.sum(F.size("vector")) / TILE_COMPONENTS
    )
    pivots = _fit_pivots(
        rows, min(int(1.5 * rows.agg(tiles_needed).first()[0]) + 2, max_pivots)
    )
    shared_pivots = context.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pa.Table.from_batches([batch]).to_batches(
                4 * _ROWS_PER_PRODUCT
            ):
                distances = _pivot_distances(
                    _normalize_and_resize(some["vector"], shared_pivots.value.shape[1]),
                    shared_pivots.value,
                )
                placed = some.append_column(
                    "cell", pa.array(distances.argmin(axis=1), pa.int32())
                )
                yield placed.append_column("distance", pa.array(distances.min(axis=1)))

    schema = rows.selectExpr(
        "*", "int(NULL) AS cell", "double(NULL) AS distance"
    ).schema
    assigned = stored(rows.mapInArrow(assign, schema))
    radii = np.full(len(pivots), -np.inf)
    n_slices = np.zeros(len(pivots), np.int32)
    for cell, radius, needed in (
        assigned.groupBy("cell").agg(F.max("distance"), F.ceil(tiles_needed)).collect()
    ):
        radii[cell], n_slices[cell] = radius, needed

    slices_of_cell = F.get(
        F.from_json(F.lit(str(n_slices.tolist())), "array<int>"), "cell"
    )
    sliced = assigned.withColumns(
        {"dimensions": F.size("vector"), "slice": F.pmod(F.hash("id"), slices_of_cell)}
    )
    tiles = stored(
        sliced.groupBy("dimensions", "cell", "slice").applyInArrow(
            _pack_tile, _BLOCK_SCHEMA
        )
    )
    cells = context.broadcast((pivots, radii, n_slices))
    return tiles, tiles.mapInArrow(
        partial(_replicate_to_neighbor_cells, cells=cells, reach=reach + _MARGIN),
        _BLOCK_SCHEMA,
    )


def _fit_pivots(rows: DataFrame, n_pivots: int, rounds: int = 4) -> np.ndarray:
    """Sampled vectors far from each other, moved to the centres of their cells by a few k-means steps."""
    sample = rows.orderBy(F.xxhash64("id")).limit(n_pivots * SAMPLE_PER_PIVOT)
    vectors = (
        sample.select(F.slice("vector", 1, PIVOT_DIMENSIONS))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    if not len(vectors):
        return np.zeros((1, 1))
    points = _normalize_and_resize(
        vectors, int(vectors.value_lengths().to_numpy().max())
    )
    pivots, gaps = np.empty((min(n_pivots, len(points)), points.shape[1])), np.full(
        len(points), np.inf
    )
    for pivot in pivots:
        pivot[:] = points[gaps.argmax()]
        gaps = np.minimum(gaps, 1 - points @ pivot)
    for _ in range(rounds):
        parts = np.array_split(points, len(points) // _ROWS_PER_PRODUCT + 1)
        nearest = np.concatenate(
            [_pivot_distances(part, pivots).argmin(axis=1) for part in parts]
        )
        np.add.at(pivots, nearest, points)
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True).clip(min=_MARGIN)
    return pivots


def _normalize_and_resize(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of any lengths, scaled to unit length and then cut or filled with zeros to ``width`` components."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = counts_to_offsets(lengths)[:-1]
    rows = counts_to_segment_ids(lengths)
    columns = concat_ranges(0, lengths)
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), starts))[1][rows]
    )
    values /= np.sqrt(np.add.reduceat(values * values, starts)).clip(min=_MARGIN)[rows]
    points = np.zeros((len(lengths), width))
    within = columns < width
    points[rows[within], columns[within]] = values[within]
    return points


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(squares.clip(min=0))


def _pack_tile(tile: pa.Table) -> pa.Table:
    vectors = (
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    block = _VectorBlock(tile["id"].to_numpy(), tile["copies"].to_numpy(), vectors)
    return pa.Table.from_batches(
        [_pack_block(block, tile["cell"][0].as_py(), tile["slice"][0].as_py())]
    )


def _pack_block(block: _VectorBlock, cell: int, tile: int) -> pa.RecordBatch:
    place = {"dimensions": block.vectors.shape[1], "cell": cell, "slice": tile}
    columns = {name: pa.array([number], pa.int32()) for name, number in place.items()}
    return pa.record_batch(
        columns | {name: [values.tobytes()] for name, values in block._asdict().items()}
    )


def _unpack_block(row: pa.StructScalar, dimensions: int) -> _VectorBlock:
    ids, copies = (
        np.frombuffer(row[name].as_py(), np.int64) for name in ("ids", "copies")
    )
    data = row["vectors"].as_py()
    return _VectorBlock(
        ids,
        copies,
        np.frombuffer(data, f"f{len(data) // len(ids) // dimensions}").reshape(
            len(ids), -1
        ),
    )


def _replicate_to_neighbor_cells(
    tiles: Iterator[pa.RecordBatch], cells: Broadcast, reach: float
) -> Iterator[pa.RecordBatch]:
    pivots, radii, n_slices = cells.value
    for tile in (row for batch in tiles for row in batch.to_struct_array()):
        cell, dimensions = tile["cell"].as_py(), tile["dimensions"].as_py()
        block = _unpack_block(tile, dimensions)
        yield from (
            _pack_block(block, cell, earlier)
            for earlier in range(tile["slice"].as_py())
        )

        offsets = np.arange(len(block.ids) + 1, dtype=np.int32) * dimensions
        points = _normalize_and_resize(
            pa.ListArray.from_arrays(offsets, block.vectors.ravel()), pivots.shape[1]
        )
        to_home = _pivot_distances(points, pivots[[cell]])[:, 0]
        between = _pivot_distances(pivots[[cell]], pivots)[0]
        # Of two cells only one visits the other, and each is visited by about half of the rest.
        others = np.arange(len(pivots))
        visited = (others != cell) & ((others > cell) == ((others + cell) % 2 == 0))
        for other in np.flatnonzero(visited & (between <= radii[cell] + radii + reach)):
            to_other = _pivot_distances(points, pivots[[other]])[:, 0]
            near_ball = to_other <= radii[other] + reach
            near_boundary = (
                to_other**2 - to_home**2 <= 2 * reach * between[other] + _MARGIN
            )
            if (near := near_ball & near_boundary).any():
                visitors = _VectorBlock(*(values[near] for values in block))
                yield from (
                    _pack_block(visitors, other, number)
                    for number in range(n_slices[other])
                )


def _join_tiles(
    meetings: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for meeting in (row for batch in meetings for row in batch.to_struct_array()):
        dimensions = meeting["dimensions"].as_py()
        alone = not meeting["visitors"].is_valid
        home = _unpack_block(meeting["home"], dimensions)
        visitors = home if alone else _unpack_block(meeting["visitors"], dimensions)
        tally = TileLinkStats(
            np.concatenate([visitors.ids, home.ids]),
            np.concatenate([visitors.copies, home.copies]),
        )
        for rows, columns in _find_similar_pairs(
            visitors.vectors, home.vectors, threshold
        ):
            once = rows < columns if alone else slice(None)
            tally.add(rows[once], columns[once] + len(visitors.ids))
        yield tally.rows()


def _find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs that link. Single precision settles all but those within its error of the threshold."""
    error = (left.shape[1] + 4) * float(np.finfo(np.float32).eps)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    left, right = (
        np.ldexp(side.astype(float), -np.frexp(abs(side).max(axis=1))[1][:, None])
        for side in (left, right)
    )
    squares = [np.square(side).sum(axis=1) for side in (left, right)]
    units = [
        (side / np.linalg.norm(side, axis=1, keepdims=True)).astype(np.float32)
        for side in (left, right)
    ]
    for start in range(0, len(left), _ROWS_PER_PRODUCT):
        rough = (units[0][start : start + _ROWS_PER_PRODUCT] @ units[1].T).ravel()
        hits = np.flatnonzero(rough >= threshold - error)
        rows, columns = np.divmod(hits + start * len(right), len(right))
        linked = rough[hits] >= threshold + error
        doubtful = np.flatnonzero(~linked)
        for some in np.array_split(doubtful, len(doubtful) // len(right) + 1):
            products = (left[rows[some]] * right[columns[some]]).sum(axis=1)
            linked[some] = (
                products / np.sqrt(squares[0][rows[some]] * squares[1][columns[some]])
                >= threshold
            )
        yield rows[linked], columns[linked]
