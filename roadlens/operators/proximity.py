"""Groups of points that lie close together, found without comparing all pairs.

Points are dealt to square cells so small that all points of a cell lie within the distance
of each other. A crowded cell therefore needs no pairs at all: it is one node of a graph. Two
nearby cells are linked if some point of one is close enough to some point of the other. Only
the outermost points of each row or column of a cell can decide that, so the comparisons for
two cells are bounded by the cell's side, however many points they hold.

Cells are linked and grouped tile by tile, a tile being a large square of cells that also gets
the cells along its border. Only groups that reach a border are then joined across tiles, so
nearly all points are sent to one tile once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.sources import stored

#: Cells along each side of a tile.
TILE_CELLS = 64
#: Places that are linked in one go, on average: sparse tiles are bundled.
BUNDLE_PLACES = 20_000
#: Step from a cell's number to that of the next column.
COLUMN = 1 << 32


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns node, component (the smallest node in it).

    ``links`` has two columns of comparable node ids; direction, repeats and links of a node to
    itself don't matter. Nodes without a link to another node are left out.

    Each round hangs the larger neighbours of every node, then the smaller ones, under the
    smallest node known to it (Kiveris et al., "Connected components in MapReduce and beyond",
    2014), so the rounds grow with the logarithm of the longest chain. Every round is stored,
    and only a row count and a checksum reach the driver.
    """
    a, b = links.columns
    tree = stored(links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    mark = None
    while True:
        now = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == mark:
            return tree
        mark = now
        both = tree.union(tree.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min(F.least("node", "component")).alias("root"))
        larger = both.join(smallest, "node").filter("component > node").select(F.col("component").alias("node"), F.col("root").alias("component"))
        roots = larger.groupBy("node").agg(F.min("component").alias("root"))
        smaller = larger.join(roots, "node").filter("component != root").select(F.col("component").alias("node"), F.col("root").alias("component"))
        tree = stored(smaller.union(roots.select("node", "root")).distinct(), "links")


def _cell(x: Column, y: Column) -> Column:
    """One number for a cell: its column, then its row."""
    return x * F.lit(COLUMN) + y


def _linked_cells(tiles: pd.DataFrame, distance: int, reach: int) -> pd.DataFrame:
    """The linked cells of some tiles, with the smallest cell of their group there as root."""
    right = [dx * COLUMN + dy for dx in range(1, reach + 1) for dy in range(-reach, reach + 1)]
    above = list(range(1, reach + 1))
    links = []
    for line, ahead, steps in (("y", "x", right), ("x", "y", above)):
        outermost = tiles.groupby(["cell", line])[ahead].agg(["min", "max"]).reset_index()
        near = outermost.merge(pd.DataFrame({"step": steps}), how="cross")
        near["to"] = near["cell"] + near["step"]
        near = near[near["to"].isin(outermost["cell"])]
        pairs = near.merge(outermost, left_on="to", right_on="cell", suffixes=("", "_far"))
        across, along = pairs["min_far"] - pairs["max"], pairs[f"{line}_far"] - pairs[line]
        links.append(pairs.loc[across**2 + along**2 <= distance**2, ["cell", "to"]].drop_duplicates().to_numpy())
    cells, ends = np.unique(np.concatenate(links), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root, before = np.arange(len(cells)), None
    while not np.array_equal(root, before):
        before = root.copy()
        np.minimum.at(root, before[a], before[b])
        np.minimum.at(root, before[b], before[a])
        root = root[root]
    found = pd.DataFrame({"cell": cells, "root": cells[root]})
    return found.merge(tiles.groupby("cell")[["own", "shared"]].max().reset_index(), on="cell")


def nearby_groups(points: DataFrame, x: str, y: str, distance: int, name: str = "group_id") -> DataFrame:
    """Add ``name``: a number shared by all points that are connected by steps of at most ``distance``.

    ``x`` and ``y`` are whole-number coordinates of under 2**31. A point without neighbours is
    a group of its own; a point with a null coordinate gets null. The number has no other meaning.
    """
    side = math.isqrt(distance * distance // 2) + 1
    reach = -(-distance // side)
    column, row = F.floor(F.col(x) / F.lit(side)), F.floor(F.col(y) / F.lit(side))
    celled = points.withColumn("__cell", _cell(column, row))
    places = points.select(column.alias("cx"), row.alias("cy"), F.col(x).cast("long").alias("x"), F.col(y).cast("long").alias("y"))
    places = stored(places.dropna().distinct(), "places")
    bundles = 1 + places.count() // BUNDLE_PLACES

    def tile(dx: int, dy: int) -> Column:
        return _cell(F.floor((F.col("cx") + dx) / TILE_CELLS), F.floor((F.col("cy") + dy) / TILE_CELLS))

    # a link is found in the tile of its left or lower cell, so the other cell is sent there too
    tiles = F.array_distinct(F.array(*(tile(dx, dy) for dx in (-reach, 0) for dy in (-reach, reach))))
    sent = places.withColumn("tiles", tiles).select(
        F.explode("tiles").alias("tile"), _cell(F.col("cx"), F.col("cy")).alias("cell"), "x", "y", tile(0, 0).alias("home"), (F.size("tiles") > 1).alias("shared"),
    )
    sent = sent.select(F.pmod(F.xxhash64("tile"), F.lit(bundles)).alias("bundle"), "cell", "x", "y", (F.col("tile") == F.col("home")).alias("own"), "shared")
    linked = sent.groupBy("bundle").applyInPandas(lambda rows: _linked_cells(rows, distance, reach), "cell long, root long, own boolean, shared boolean")
    linked = stored(linked, "linked-cells")
    # groups of different bundles are one if they share a cell
    across = connected_components(linked.filter("shared").select("cell", "root")).toDF("root", "whole")
    # a cell may be linked in a neighbouring tile only
    inside = linked.filter("own").join(across, "root", "left").select("cell", F.coalesce("whole", "root").alias("group"))
    border = across.select(F.col("root").alias("cell"), F.col("whole").alias("group"))
    groups = inside.union(border).distinct()
    joined = celled.join(groups.toDF("__cell", "__group"), "__cell", "left")
    return joined.withColumn(name, F.coalesce("__group", "__cell")).drop("__cell", "__group")
