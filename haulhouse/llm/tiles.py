"""Pairwise row comparison within cells in bounded-size tasks, and grouping of matches into connected components.

Candidate pairs are never shuffled. Each tile reduces its matches to a forest with at most one edge per row.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from haulhouse.operators.graphs import connected_components
from haulhouse.operators.joins import broadcast_if_small, lookup_join
from haulhouse.operators.lineage import materialise_and_measure
from haulhouse.operators.skew import hot_keys

# Number of probe rows in a tile to compare against their candidates per batch.
_STRIP_ROWS = 256


class Tile:
    """The candidate pairs within one block of a cell, or between two of its blocks."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [("block", "ascending"), ("node", "ascending")]
        ).combine_chunks()
        self.nodes = self.rows["node"].to_numpy()
        self._roots = np.arange(len(rows))

    def strips(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe rows with each one's first candidate row; all later rows are also candidates."""
        low = self.rows["low"][0].as_py()
        high = self.rows["high"][0].as_py()
        n_low = np.count_nonzero(self.rows["block"].to_numpy() == low)
        candidate_starts = (
            np.arange(1, n_low + 1) if low == high else np.full(n_low, n_low)
        )
        probes = np.flatnonzero(candidate_starts < len(self.nodes))
        for start in range(0, len(probes), _STRIP_ROWS):
            batch = probes[start : start + _STRIP_ROWS]
            yield batch, candidate_starts[batch]

    def link(self, rows: np.ndarray, other_rows: np.ndarray) -> None:
        while (disjoint := self._roots[rows] != self._roots[other_rows]).any():
            rows = self._roots[rows[disjoint]]
            other_rows = self._roots[other_rows[disjoint]]
            np.minimum.at(
                self._roots, np.maximum(rows, other_rows), np.minimum(rows, other_rows)
            )
            while (self._roots != (grandparents := self._roots[self._roots])).any():
                self._roots = grandparents

    def forest(self) -> pa.Table:
        """Return each `node` with its current union-find root (the first node in its component) as `other`."""
        return pa.table({"node": self.nodes, "other": self.nodes[self._roots]})


def compare_in_tiles(
    rows: DataFrame, compare: Callable[[Tile], pa.Table], schema: str, block_rows: int
) -> DataFrame:
    """Apply `compare` to tiles that together cover every pair of rows in each cell exactly once.

    rows: must contain `cell`, a `node` unique within that cell, and any columns `compare` needs. Cells with
    more than `block_rows` rows are hash-partitioned into blocks of about that size, with one tile per block pair.
    """
    sizes = rows.groupBy("cell").count().filter(col("count") > block_rows)
    block_counts = sizes.select("cell", ceil(col("count") / block_rows).alias("blocks"))
    oversized_cells = broadcast_if_small(
        *materialise_and_measure(block_counts, count("*"))
    )
    n_blocks = coalesce("blocks", lit(1))
    replicated = lookup_join(rows, oversized_cells, "cell").select(
        *rows.columns,
        pmod(xxhash64("node"), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("facing"),
    )
    tiles = replicated.withColumns(
        {"low": least("block", "facing"), "high": greatest("block", "facing")}
    )
    return (
        tiles.drop("facing")
        .groupBy("cell", "low", "high")
        .applyInArrow(lambda tile: compare(Tile(tile)), schema)
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to `nodes` (`node`, `first_id`): the smallest `first_id` reachable through `edges`."""
    components = connected_components(edges)
    labelled = lookup_join(nodes, components, "node").withColumn(
        "component", coalesce("component", "node")
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        labelled, component_ids, "component", hot=hot_keys(components, ["component"])
    ).drop("component")
