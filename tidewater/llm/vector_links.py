"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors of cosine c or more lie within a squared distance of 2 (1 - c). Rotate
them and split the coordinates into blocks: in at least one block, two such vectors
lie within that block's share of the squared distance. So each block is joined by
range on its own, with a grid over its first two coordinates, and the pairs found in
any block are verified on the whole vectors.

A pair may turn up in several blocks and cells. It counts in the first block that
finds it and there in one cell, so links can be summed without listing pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, least_reachable
from tidewater.runtime import checkpoint_root
from tidewater.sources.tables import read_table

#: Vectors of one cell compared at a time; a fuller cell is cut into tiles.
TILE = 2000
_PAIRS = 100_000


class _Space:
    """The rotation of vectors of ``size`` numbers, its blocks and their budgets."""

    def __init__(self, size: int, blocks: int, cosine: float):
        self.turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
        blocks = max(1, min(blocks, size // 2))
        self.starts = np.array([len(p) for p in np.array_split(np.arange(size), blocks)]).cumsum()
        self.starts = np.concatenate([[0], self.starts])
        self.budget = 2 * (1 - cosine) * np.diff(self.starts) / size + 1e-9
        self.width = 2 * np.sqrt(self.budget)

    def rotate(self, unit: np.ndarray) -> np.ndarray:
        """Number by number, so that a vector gives the same bits in any company."""
        out = np.zeros_like(unit)
        for j, row in enumerate(self.turn):
            out += unit[:, j : j + 1] * row
        return out

    def axes(self, block: int) -> list[int]:
        return list(range(self.starts[block], min(self.starts[block] + 2, self.starts[block + 1])))


def _units(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision, divided by their lengths; and the lengths."""
    x = np.array(vectors.tolist(), float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    lengths = np.sqrt(np.einsum("ij,ij->i", x, x))
    return x / lengths[:, None], lengths


def _placed(classes: DataFrame, blocks: int, cosine: float, carry: bool) -> DataFrame:
    """A row for each block and each grid cell that a vector is compared in."""
    extra = ["copies", "embedding"] if carry else []
    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    schema = f"label {kinds['label']}, size int, block int, x int, y int, least long" + "".join(f", {c} {kinds[c]}" for c in extra)

    def place(frames):
        for frame in frames:
            for size, part in frame.groupby("size"):
                space = _Space(int(size), blocks, cosine)
                turned = space.rotate(_units(part["embedding"])[0])
                for block in range(len(space.budget)):
                    at = turned[:, space.axes(block)]
                    width = space.width[block]
                    home = np.floor(at / width).astype(np.int32)
                    # also in the next cell when a partner may lie beyond the upper edge
                    over = at + np.sqrt(space.budget[block]) >= (home + 1) * width
                    if at.shape[1] == 1:
                        home, over = np.column_stack([home, np.zeros_like(home)]), np.column_stack([over, np.zeros_like(over)])
                    for dx in (0, 1):
                        for dy in (0, 1):
                            use = (over[:, 0] | (dx == 0)) & (over[:, 1] | (dy == 0))
                            rows = part[use]
                            yield pd.DataFrame({"label": rows["label"], "size": size, "block": block, "x": home[use, 0] + dx, "y": home[use, 1] + dy, "least": rows["least"]} | {c: rows[c] for c in extra})

    return classes.mapInPandas(place, schema)


def _links(rows: pd.DataFrame, blocks: int, cosine: float) -> pd.DataFrame:
    """Links between the vectors of one cell, or of two of its tiles."""
    first = rows.iloc[0]
    block, tile_a, tile_b = int(first["block"]), int(first["tile_a"]), int(first["tile_b"])
    space = _Space(int(first["size"]), blocks, cosine)
    rows = rows.sort_values("least")
    least, copies, tile = rows["least"].to_numpy(), rows["copies"].to_numpy(), rows["tile"].to_numpy()
    unit, _ = _units(rows["embedding"])
    turned = space.rotate(unit)
    own = slice(space.starts[block], space.starts[block + 1])
    near, square = turned[:, own], (turned[:, own] ** 2).sum(axis=1)
    home = np.floor(turned[:, space.axes(block)] / space.width[block]).astype(np.int32)
    cell = np.array([first["x"], first["y"]])[: home.shape[1]]
    left, right = np.flatnonzero(tile == tile_a), np.flatnonzero(tile == tile_b)
    total, found = np.zeros(len(rows), np.int64), []
    for at in range(0, len(left), 256):
        a = left[at : at + 256]
        close = square[a][:, None] + square[right] - 2 * near[a] @ near[right].T <= space.budget[block] + 1e-9
        if tile_a == tile_b:
            close &= a[:, None] < right
        i, j = np.nonzero(close)
        for k in range(0, len(i), _PAIRS):
            p, q = a[i[k : k + _PAIRS]], right[j[k : k + _PAIRS]]
            good = (np.maximum(home[p], home[q]) == cell).all(axis=1)
            p, q = p[good], q[good]
            within = np.add.reduceat((turned[p] - turned[q]) ** 2, space.starts[:-1], axis=1) <= space.budget
            good = within[:, block] & ~within[:, :block].any(axis=1)
            p, q = p[good], q[good]
            good = np.einsum("ij,ij->i", unit[p], unit[q]) >= cosine
            p, q = p[good], q[good]
            total += np.bincount(p, copies[q], len(rows)).astype(np.int64) + np.bincount(q, copies[p], len(rows)).astype(np.int64)
            label = least_reachable(len(rows), p, q)
            own_links = np.flatnonzero(label != np.arange(len(rows)))
            found.append((own_links, label[own_links]))
    if found:  # a spanning set of links is enough for components
        label = least_reachable(len(rows), np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))
    else:
        label = np.arange(len(rows))
    linked = total > 0
    return pd.DataFrame({"least": least[linked], "links": total[linked], "root": least[label[linked]]})


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, blocks: int = 8) -> DataFrame:
    """Links and components of ``vectors`` (vec_id: long, embedding, label).

    Two vectors link when their labels are equal and their cosine is at least
    ``cosine``. Vectors that are null or zero, hold a null, NaN or infinity, or have no
    label link with nothing, as do vectors of different sizes. Returns one row per
    row: vec_id, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest vec_id that links reach from it) and ``kept`` (it is that vector).
    """
    checkpoint_root(vectors.sparkSession)
    bad = "exists(embedding, v -> v is null or isnan(v) or abs(v) = double('infinity'))"
    usable = F.expr(f"coalesce(label is not null and not {bad} and exists(embedding, v -> v != 0), false)")
    marked = vectors.select("vec_id", "embedding", "label").withColumn("usable", usable)
    classes = marked.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("least"), F.count("*").alias("copies"))
    classes = classes.withColumn("size", F.size("embedding")).checkpoint()

    cell = ["label", "size", "block", "x", "y"]
    full = _placed(classes, blocks, cosine, False).groupBy(*cell).count().where(F.col("count") > TILE)
    full = full.select(*cell, F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tiled = (
        _placed(classes, blocks, cosine, True)
        .join(full, cell, "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("tile", F.pmod(F.xxhash64("least"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .withColumns({"tile_a": F.least("tile", "other"), "tile_b": F.greatest("tile", "other")})
        .drop("tiles", "other")
    )
    found = tiled.groupBy(*cell, "tile_a", "tile_b").applyInPandas(lambda rows: _links(rows, blocks, cosine), "least long, links long, root long").checkpoint()
    links = found.groupBy("least").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select(F.col("least").alias("a"), F.col("root").alias("b"))).toDF("least", "component")
    named = classes.join(links, "least", "left").join(reached, "least", "left").select("label", "embedding", "least", "copies", "links", "component")
    joined = marked.where("usable").join(named, ["label", "embedding"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "least").alias("component_id")
    )
    alone = marked.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the embeddings of each label that are nearly the same."""
    return similar_vectors(read_table(spark, sf_dir, "embeddings"))
