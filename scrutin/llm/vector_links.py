"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells, and every vector is filed
in the cell of its nearest codes. A vector then visits further cells, nearest first, through the
two sorted lists of its distances to the borders of the codes' regions, until the allowance for the
sum is used up. The allowance is set so that of neighbours at the least similarity asked for, at
least the target share lies in a visited cell; nearer ones are found more surely still. Inside a
cell, all vectors filed there are compared with all that came, in double precision.

Neighbours are counted where they are found and never listed in pairs: a task reports, for each
vector, a number and one link towards its group. Vectors within half of the allowed angle of
their cell's centre are all neighbours of each other and are counted without being compared, so
a cell filled by one large group of copies costs no more than its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scrutin.llm.graph import components
from scrutin.session import cut_lineage

LEAST_COSINE = 0.95
TARGET_RECALL = 0.95
SAMPLE_ROWS = 10_000  # vectors that the codebooks are fitted on
CELL_ROWS = 250  # vectors a cell should hold on average
BLOCK_ROWS = 4096  # vectors of one kind that a task compares at once
MOST_CODES = 1024
FOUND = "id long, links long, root long"


def unit(x: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled to length 1; scaled first by their largest part, so none overflows."""
    x = x.astype("float64")
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _squares(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(1), 0)


def fit_codes(x: np.ndarray, k: int, seed: int, steps: int = 15) -> np.ndarray:
    """``k`` centres of the rows of ``x`` by k-means."""
    codes = x[np.random.default_rng(seed).choice(len(x), k, replace=False)].copy()
    for _ in range(steps):
        nearest = _squares(x, codes).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=k)[:, None]
        codes = np.where(counts > 0, sums / np.maximum(counts, 1), codes)
    return codes


@dataclass
class Grid:
    """The two codebooks and how far, in squared distance to borders, a vector visits other cells."""

    codes: tuple[np.ndarray, np.ndarray]
    allowance: float = 0.0

    @property
    def size(self) -> int:
        return self.codes[0].shape[1] + self.codes[1].shape[1]

    def borders(self, x: np.ndarray) -> list[np.ndarray]:
        """Per half, each row's squared distance to the region of every code; 0 for its own."""
        out, cut = [], self.codes[0].shape[1]
        for half, codes in zip((x[:, :cut], x[:, cut:]), self.codes):
            d = _squares(half, codes)
            own = d.argmin(1)
            apart = np.sqrt(_squares(codes, codes))[own]
            gap = (d - d.min(1)[:, None]) / np.maximum(2 * apart, 1e-12)
            gap[np.arange(len(x)), own] = -1
            out.append(np.where(gap < 0, 0, gap * gap + 1e-300))  # a tie with another region is no place in it
        return out

    def visits(self, x: np.ndarray) -> list[np.ndarray]:
        """The cells that each row visits, nearest first; the first is its own."""
        left, right = self.borders(x)
        orders = [np.argsort(b, axis=1, kind="stable") for b in (left, right)]
        near = [np.take_along_axis(b, o, axis=1) for b, o in zip((left, right), orders)]
        rows, cells, costs = [], [], []
        for i in range(left.shape[1]):
            if not (near[0][:, i] <= self.allowance).any():
                break
            for j in range(right.shape[1]):
                cost = near[0][:, i] + near[1][:, j]
                open_ = np.flatnonzero(cost <= self.allowance)
                if not len(open_):
                    break
                rows.append(open_)
                cells.append(orders[0][open_, i] * right.shape[1] + orders[1][open_, j])
                costs.append(cost[open_])
        row, cell, cost = map(np.concatenate, (rows, cells, costs))
        order = np.lexsort((cost, row))
        return np.split(cell[order], np.cumsum(np.bincount(row, minlength=len(x)))[:-1])

    def from_centre(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The angle between each row and the centre of a cell."""
        a, b = np.divmod(cells, len(self.codes[1]))
        centre = np.concatenate([self.codes[0][a], self.codes[1][b]], axis=1)
        length = np.linalg.norm(centre, axis=1)
        cosine = (x * centre).sum(1) / np.maximum(length, 1e-12)
        return np.where(length > 0, np.arccos(np.clip(cosine, -1, 1)), np.pi)


def fit_grid(sample: np.ndarray, rows: int, least_cosine: float = LEAST_COSINE, recall: float = TARGET_RECALL) -> Grid:
    """A grid for ``rows`` vectors, fitted on unit vectors ``sample``.

    The allowance comes from made-up neighbours: each sampled vector is turned towards another one
    until their cosine is just ``least_cosine``. It is the smallest that lets the target share of
    them meet, from either side. For a ``recall`` of 1 it is the squared distance itself, which no
    neighbour exceeds.
    """
    k = max(1, min(MOST_CODES, len(sample), math.ceil(math.sqrt(rows / CELL_ROWS))))
    half = sample.shape[1] // 2
    grid = Grid((fit_codes(sample[:, :half], k, 1), fit_codes(sample[:, half:], k, 2)))
    if recall >= 1:
        grid.allowance = 2 - 2 * least_cosine + 1e-9
        return grid
    towards = sample[np.random.default_rng(3).permutation(len(sample))]
    towards = towards - (towards * sample).sum(1)[:, None] * sample
    length = np.linalg.norm(towards, axis=1)
    some = length > 1e-6
    if some.any():
        x = sample[some]
        y = least_cosine * x + math.sqrt(1 - least_cosine**2) * towards[some] / length[some, None]
        here, there, r = grid.borders(x), grid.borders(y), np.arange(len(x))
        needed = [sum(a[r, b.argmin(1)] for a, b in zip(one, other)) for one, other in ((here, there), (there, here))]
        grid.allowance = float(np.quantile(np.minimum(*needed), recall, method="higher"))
    return grid


def _roots_joined(parent: np.ndarray, members: np.ndarray) -> None:
    """Put ``members`` into one group of the forest ``parent``."""
    root = members
    while (parent[root] != root).any():
        root = parent[root]
    parent[root] = root.min()


def neighbours_in(cell: int, ids: np.ndarray, x: np.ndarray, role: np.ndarray, core: np.ndarray, visits: list,
                  least_cosine: float) -> pd.DataFrame:
    """Count, per vector, the neighbours found in one cell, and link each to the first of its group there.

    Vectors filed in the cell are compared with those that came to it (bits 1 and 2 of ``role``).
    Two filed ones are counted once, by their ids, and core ones among themselves are left out. A
    visitor whose own cell the other visits too is counted in the larger of the two cells.
    """
    filed, came = np.flatnonzero(role & 1), np.flatnonzero(role & 2)
    homes, home = np.unique([v[0] for v in visits], return_inverse=True)
    row, seen = np.repeat(np.arange(len(visits)), [len(v) for v in visits]), np.concatenate(visits)
    at = np.minimum(np.searchsorted(homes, seen), len(homes) - 1)
    meets = np.zeros((len(ids), len(homes)), dtype=bool)
    known = homes[at] == seen
    meets[row[known], at[known]] = True

    rough = x.astype("float32")
    links, parent = np.zeros(len(ids), dtype="int64"), np.arange(len(ids))
    for part in np.array_split(filed, max(1, len(filed) * len(came) >> 21)):
        i, j = np.nonzero(rough[part] @ rough[came].T >= least_cosine - 1e-4)
        i, j = part[i], came[j]
        keep = np.where(homes[home[j]] == cell, (ids[i] < ids[j]) & ~(core[i] & core[j]), ~meets[i, home[j]] | (homes[home[j]] < cell))
        i, j = i[keep], j[keep]
        for s in range(0, len(i), 1 << 16):
            a, b = i[s:s + (1 << 16)], j[s:s + (1 << 16)]
            near = (x[a] * x[b]).sum(1) >= least_cosine
            a, b = a[near], b[near]
            links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            edges = np.flatnonzero(np.diff(a, prepend=-1))
            for first, group in zip(a[edges], np.split(b, edges[1:])):
                _roots_joined(parent, np.append(group, first))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[parent[found]]})


class Crowd:
    """How the rows of cells with more than ``BLOCK_ROWS`` vectors are dealt over tasks.

    The filed vectors of such a cell form blocks, core ones apart, and so do those that come to it;
    each block of one kind meets each of the other. Core blocks only receive vectors near enough.
    """

    def __init__(self, cells: list, least_cosine: float):
        self.blocks = {r["cell"]: [math.ceil(r[c] / BLOCK_ROWS) for c in ("plain", "core", "all")] for r in cells}
        self.reach = 1.5 * math.acos(least_cosine)

    def places(self, cell: int, own: bool, core: bool, angle: float, deal: int) -> list[int]:
        """Where a vector goes for one of the cells it visits: task keys, each with its role in the last two bits."""
        plain, cores, comers = self.blocks.get(cell, (1, 0, 1))
        came_at, roles = deal % comers, {}
        if cell not in self.blocks:
            return [(cell << 42) + (3 if own else 2)]
        if own:
            filed_at = plain + deal // comers % cores if core else deal // comers % plain
            roles = {(filed_at, c): 1 for c in range(comers)}
        near = range(plain, plain + cores) if angle <= self.reach and not (own and core) else ()
        for f in (*range(plain), *near):
            roles[f, came_at] = roles.get((f, came_at), 0) | 2
        return [(cell << 42) + (f << 22) + (c << 2) + role for (f, c), role in roles.items()]


def _vectors(column: pd.Series) -> np.ndarray:
    return unit(np.stack(column.to_numpy()))


def _usable(vector, size: int | None = None):
    """Whether a vector has a direction: not null or all zero, and every part finite."""
    parts = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    return F.coalesce(parts if size is None else parts & (F.size(vector) == size), F.lit(False))


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = LEAST_COSINE,
                 recall: float = TARGET_RECALL) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    n_links counts the other rows at a cosine of ``least_cosine`` or more, component_id is the smallest
    id reachable over such links, and kept marks the row that has it. Each row counts for itself,
    also when rows share an id or have none. Vectors that are null or zero, hold null or
    non-finite parts, or differ in length from most others link with nothing.
    """
    vector = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("x"))
    ids = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("vec_id").alias("ids")).first()
    if ids["ids"] < ids["rows"]:  # number the rows, in a stored copy so that the numbers last
        rows = cut_lineage(rows.withColumn("id", F.monotonically_increasing_id()))
    else:
        rows = rows.withColumn("id", F.col("vec_id"))
    sizes = rows.where(_usable(F.col("x"))).groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    rows_used = rows.where(_usable(F.col("x"), most["size"]))
    share = min(1.0, SAMPLE_ROWS / most["n"])
    sample = rows_used.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < math.ceil(share * (1 << 20))).limit(2 * SAMPLE_ROWS).select("x").toPandas()
    grid = fit_grid(_vectors(sample["x"]), most["n"], least_cosine, recall) if len(sample) else None

    @pandas_udf("cells array<int>, core boolean")
    def visit(column: pd.Series) -> pd.DataFrame:
        x = _vectors(column)
        cells = grid.visits(x)
        angle = grid.from_centre(x, np.array([c[0] for c in cells]))
        return pd.DataFrame({"cells": pd.Series(cells, dtype=object), "core": angle <= math.acos(least_cosine) / 2 - 1e-6})

    placed = cut_lineage(rows_used.select("id", visit("x").alias("v")).select("id", "v.*"))
    cells = placed.select("core", F.posexplode("cells").alias("i", "cell")).groupBy("cell").agg(
        F.count_if(F.expr("i = 0 and not core")).alias("plain"), F.count_if(F.expr("i = 0 and core")).alias("core"), F.count(F.lit(1)).alias("all"))
    crowd = Crowd(cells.where(F.col("all") > BLOCK_ROWS).collect(), least_cosine)  # at most one row per BLOCK_ROWS visits

    @pandas_udf("cells array<int>, core boolean, tasks array<long>")
    def deal(ids: pd.Series, column: pd.Series) -> pd.DataFrame:
        x = _vectors(column)
        cells = grid.visits(x)
        row, cell = np.repeat(np.arange(len(x)), [len(c) for c in cells]), np.concatenate(cells)
        angle = grid.from_centre(x[row], cell)
        own = np.diff(row, prepend=-1) > 0
        core = angle[own] <= math.acos(least_cosine) / 2 - 1e-6
        tasks = [[] for _ in cells]
        mixed = pd.util.hash_array(ids.to_numpy("int64")) >> np.uint64(2)
        for r, c, o, a in zip(row.tolist(), cell.tolist(), own.tolist(), angle.tolist()):
            tasks[r] += crowd.places(c, o, bool(core[r]), a, int(mixed[r]))
        return pd.DataFrame({"cells": pd.Series(cells, dtype=object), "core": core, "tasks": pd.Series(tasks, dtype=object)})

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return neighbours_in(key[0] >> 40, group["id"].to_numpy(), _vectors(group["x"]), group["role"].to_numpy(),
                             group["core"].to_numpy(), group["cells"].tolist(), least_cosine)

    sent = rows_used.select("id", "x", deal("id", "x").alias("v")).select("id", "x", "v.cells", "v.core", F.explode("v.tasks").alias("task"))
    sent = sent.select("id", "x", "cells", "core", F.shiftright("task", 2).alias("task"), F.col("task").bitwiseAND(3).cast("int").alias("role"))
    compared = sent.groupBy("task").applyInPandas(compare, FOUND)
    cores = placed.where("core").select("id", F.col("cells")[0].alias("cell"))
    heads = cores.groupBy("cell").agg((F.count(F.lit(1)) - 1).alias("links"), F.min("id").alias("root"))
    found = cut_lineage(compared.unionByName(cores.join(heads, "cell").where("links > 0").select("id", "links", "root")))

    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = components(found, "id", "root").select(F.col("node").alias("id"), "root")
    joined = rows.select("id", "vec_id").join(counts, "id", "left").join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    joined = cut_lineage(joined)
    least = joined.where("n_links > 0").groupBy("root").agg(F.min("vec_id").alias("least"))
    return (joined.join(least, "root", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("least", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
