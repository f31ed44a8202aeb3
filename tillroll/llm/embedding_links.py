"""Near-duplicate embeddings by an inverted multi-index.

Vectors are scaled to length 1 and cut in two halves.  Each half has a codebook of
its own, and the pairs of codes form a grid of cells.  A vector lives in the cell of
its nearest codes.  It is compared with everything in the nearest cells, visited in
the order of their distance (multi-sequence traversal) until a margin beyond the
nearest.  The margin is measured: it is the one at which sampled vectors find the
target share of their true partners.  Every link found is checked in double
precision, so none is below the threshold.

Crowds, large groups around one direction, would fill a cell with pairs that are
all links.  Vectors within half the threshold's angle of a common centre are all
linked to each other, by the triangle inequality.  So a crowd's members are counted,
not compared, and others visit a crowd only if its members can be in reach.  Cells
that are still large are compared in tiles of bounded size.  Tiles report links per
vector and one path through each group, never all pairs.

Defined results: vectors that are null, zero, or of another length than most, or
that hold null or non-finite components, link with nothing.  Rows that share an id
have the links of all of them together.  Rows without an id link with nothing and
have no component.  Only the id and the vector are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import cut_lineage

#: Vectors per cell that the codebooks aim at, and about the most on each side of a tile.
CELL_ROWS, TILE_ROWS = 1000, 4000

#: Codes per half at most, and vectors that codebooks and crowds learn from, per code.
MAX_CODES, FIT_ROWS_PER_CODE, FIT_ROWS = 1024, 64, 8192

#: Vectors whose true partners set the margin.
PROBES = 512

#: Share of the fitting sample that makes a crowd.
CROWD_SHARE = 1 / 512

_BINS = 400        # of margins, each 0.005 wide


def unit_vectors(column: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector and these vectors in double precision, scaled
    to length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.flatnonzero((sizes == width) & column.is_valid().to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    vectors = values.astype(np.float64).reshape(len(rows), width)
    largest = np.abs(vectors).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    vectors = vectors[good] / largest[good, None]
    return rows[good], vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, codes: int, rng: np.random.Generator, steps: int = 10) -> np.ndarray:
    """Centres of ``codes`` groups of points (k-means)."""
    centres = points[rng.choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(steps):
        nearest = _excess(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _excess(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance to each centre beyond that to the nearest."""
    far = (centres**2).sum(1) - 2 * points @ centres.T
    return far - far.min(1, keepdims=True)


def fit_crowds(points: np.ndarray, angle: float) -> np.ndarray:
    """Centres of directions with a share of the points within half of ``angle``."""
    near, centres = points @ points.T >= np.cos(angle), []
    left = np.ones(len(points), bool)
    while True:
        degrees = (near[:, left].sum(1)) * left
        densest = int(degrees.argmax())
        if degrees[densest] < max(8, CROWD_SHARE * len(points)):
            return np.array(centres).reshape(-1, points.shape[1])
        group = near[densest] & left
        centre = points[group].mean(0)
        centre /= np.linalg.norm(centre)
        inside = (points @ centre >= np.cos(angle / 2)) & left
        if inside.sum() >= max(8, CROWD_SHARE * len(points)):
            centres.append(centre)
        left &= ~group


@dataclass
class MultiIndex:
    """Codebooks of both halves, crowds, and how far a vector's visits reach."""

    width: int
    angle: float
    codebooks: tuple[np.ndarray, np.ndarray]
    crowds: np.ndarray
    margin: float = 0.0

    @property
    def first_crowd(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def excess(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.width // 2
        return _excess(vectors[:, :half], self.codebooks[0]), _excess(vectors[:, half:], self.codebooks[1])

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the crowd that each vector belongs to, or -1."""
        if not len(self.crowds):
            return np.full(len(vectors), -1)
        near = vectors @ self.crowds.T
        return np.where(near.max(1) >= np.cos(self.angle / 2), near.argmax(1), -1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's home cell, and all visits as (row, cell) in order of
        row; homes are among them, but for members of crowds."""
        first, second = self.excess(vectors)
        crowd, codes = self.crowd_of(vectors), second.shape[1]
        home = np.where(crowd < 0, first.argmin(1) * codes + second.argmin(1), self.first_crowd + crowd)
        by_first, by_second = first.argsort(1), second.argsort(1)
        first, second = np.sort(first, 1), np.sort(second, 1)
        found = []
        loose = np.flatnonzero(crowd < 0)
        for i in range(first.shape[1]):              # walk the grid from its nearest corner
            rows = loose[first[loose, i] <= self.margin]
            if not len(rows):
                break
            for j in range(codes):
                rows = rows[first[rows, i] + second[rows, j] <= self.margin]
                if not len(rows):
                    break
                found.append((rows, by_first[rows, i] * codes + by_second[rows, j]))
        if len(self.crowds):
            reach = vectors @ self.crowds.T >= np.cos(min(1.5 * self.angle, np.pi)) - 1e-9
            reach[np.arange(len(vectors)), crowd] &= crowd < 0
            rows, crowds = np.nonzero(reach)
            found.append((rows, self.first_crowd + crowds))
        rows, cells = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in (0, 1))
        order = np.argsort(rows, kind="stable")
        return home, rows[order], cells[order]


def _made_up_partners(vectors: np.ndarray, threshold: float, rng: np.random.Generator) -> np.ndarray:
    """One partner per vector, at similarities spread evenly over those that link."""
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(1, keepdims=True) * vectors
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = np.linspace(threshold, 1, len(vectors))[:, None]
    return cosine * vectors + np.sqrt(1 - cosine**2) * aside


def _needed_margin(index: MultiIndex, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest margin at which one of each pair visits the other's home."""
    (a1, a2), (b1, b2), at = index.excess(a), index.excess(b), np.arange(len(a))
    return np.minimum(a1[at, b1.argmin(1)] + a2[at, b2.argmin(1)], b1[at, a1.argmin(1)] + b2[at, a2.argmin(1)])


def measure_margin(vectors: DataFrame, index: MultiIndex, probes: np.ndarray, threshold: float,
                   recall: float, rng: np.random.Generator) -> float:
    """The margin at which the probes find the share ``recall`` of their partners.

    Probes are compared with all rows.  Every probe with partners counts the
    same.  Made-up partners have to be found as well, for data with few links.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(probes), _BINS), np.int64)
        for batch in batches:
            _, found = unit_vectors(batch.column("vector"), index.width)
            found = found[index.crowd_of(found) < 0]
            row, probe = np.nonzero(found @ probes.T >= threshold)
            need = _needed_margin(index, found[row], probes[probe])
            np.add.at(counts, (probe, np.minimum(np.ceil(need * 200).astype(int), _BINS - 1)), 1)
        probe, bin_ = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"probe": probe, "bin": bin_, "n": counts[probe, bin_]})

    counts = np.zeros((len(probes), _BINS))
    for probe, bin_, n in (vectors.select("vector").mapInArrow(compare, "probe long, bin long, n long")
                           .groupBy("probe", "bin").agg(F.sum("n")).collect()):
        counts[probe, bin_] = n
    if len(probes):
        counts[:, 0] = np.maximum(counts[:, 0] - 1, 0)        # itself
    counts = counts[counts.sum(1) > 0]
    shares = (counts / counts.sum(1, keepdims=True)).sum(0).cumsum()
    real = np.argmax(shares >= recall * len(counts)) / 200 if len(counts) else 0.0
    made_up = _needed_margin(index, probes, _made_up_partners(probes, threshold, rng))
    return float(max(real, np.quantile(made_up, recall) if len(probes) else 0.0))


def fit(vectors: DataFrame, threshold: float, recall: float = 0.95, seed: int = 0) -> MultiIndex | None:
    """Codebooks, crowds and margin for ``vectors`` (``id``, ``vector``); None
    if no row has a vector."""
    sizes = (vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count()
             .orderBy(F.desc("count"), "width").first())
    if sizes is None:
        return None
    width, rows = sizes
    rng, codes = np.random.default_rng(seed), min(MAX_CODES, int(np.ceil(np.sqrt(rows / CELL_ROWS))))
    wanted = max(FIT_ROWS, FIT_ROWS_PER_CODE * codes)
    drawn = vectors.where(F.pmod(F.xxhash64("id", "vector", F.lit(seed)), F.lit(rows)) < wanted)
    _, sample = unit_vectors(drawn.select("vector").toArrow().column("vector"), width)
    if not len(sample):
        return None
    half, angle = width // 2, float(np.arccos(threshold))
    crowds = fit_crowds(sample[:FIT_ROWS], angle)
    index = MultiIndex(width, angle, (sample[:1, :half], sample[:1, half:]), crowds)
    loose = sample[index.crowd_of(sample) < 0]
    if len(loose):
        index.codebooks = (fit_codebook(loose[:, :half], codes, rng), fit_codebook(loose[:, half:], codes, rng))
    index.margin = measure_margin(vectors, index, loose[:PROBES], threshold, recall, rng)
    return index


def count_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Per cell: vectors at ``home``, ``visits``, and the smallest id at home."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = unit_vectors(batch.column("vector"), index.width)
            home, _, cells = index.visits(found)
            ids = batch.column("id").take(pa.array(rows))
            yield pa.RecordBatch.from_pydict({
                "cell": np.concatenate([home, cells]), "visit": np.repeat([0, 1], [len(home), len(cells)]),
                "id": pa.concat_arrays([ids, pa.nulls(len(cells), ids.type)])})

    kind = vectors.schema["id"].dataType.simpleString()
    return (vectors.mapInArrow(count, f"cell long, visit long, id {kind}").groupBy("cell")
            .agg(F.count_if(F.col("visit") == 0).alias("homes"), F.sum("visit").alias("visits"),
                 F.min("id").alias("low")))


def deal_tiles(vectors: DataFrame, index: MultiIndex, across: np.ndarray, down: np.ndarray) -> DataFrame:
    """Every vector once for each tile it is compared in.

    A cell's homes are dealt to ``across`` columns and its visitors to ``down``
    rows of tiles, so that each visitor meets each home once.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for batch in batches:
            rows, found = unit_vectors(batch.column("vector"), index.width)
            home, visitor, cells = index.visits(found)
            row, cell = np.concatenate([np.arange(len(rows)), visitor]), np.concatenate([home, cells])
            visits = np.repeat([False, True], [len(rows), len(visitor)])
            times = np.where(visits, across[cell], down[cell])
            number = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
            row, cell, visits = (np.repeat(a, times) for a in (row, cell, visits))
            column, line = rng.integers(1 << 30, size=(2, len(rows)))
            tile = np.where(visits, line[row] % np.maximum(down[cell], 1) * across[cell] + number,
                            number * across[cell] + column[row] % np.maximum(across[cell], 1))
            dealt = (pd.DataFrame({"row": row, "cell": cell, "tile": tile, "at_home": ~visits, "visiting": visits})
                     .groupby(["row", "cell", "tile"], as_index=False).any())
            ends = np.searchsorted(visitor, np.arange(len(rows) + 1))
            at = pa.array(dealt["row"])
            yield pa.RecordBatch.from_pydict({
                **{name: pa.array(dealt[name]) for name in ("cell", "tile", "at_home", "visiting")},
                "home": pa.array(home).take(at), "visits": pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(cells, pa.int64())).take(at),
                **{name: batch.column(name).take(pa.array(rows)).take(at) for name in ("id", "vector")}})

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(deal, "cell long, tile long, at_home boolean, visiting boolean, "
                                    f"home long, visits array<long>, {kinds}")


def _groups(links: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Connected groups of rows and columns of a matrix of links."""
    by_column, left = np.ascontiguousarray(links.T), links.any(1)
    while left.any():
        rows, columns = np.zeros(len(links), bool), np.zeros(len(by_column), bool)
        new = np.zeros_like(rows)
        new[left.argmax()] = True
        while new.any():
            rows |= new
            reached = links[new].any(0) & ~columns
            columns |= reached
            new = by_column[reached].any(0) & ~rows
        left &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def compare_tiles(dealt: DataFrame, index: MultiIndex, threshold: float, crowd_lows: list) -> DataFrame:
    """For every vector with a link: ``id``, the ``links`` found here, and two
    connected nodes, ``node`` and ``other``.  A vector's node is its id, or the
    smallest id of its crowd."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        own = table["id"].chunk(0)
        ids = pd.factorize(own.to_pandas())[0]
        vectors = unit_vectors(table["vector"], index.width)[1]
        here, there = (np.flatnonzero(table[c].to_numpy()) for c in ("at_home", "visiting"))
        links = np.empty((len(there), len(here)), bool)
        for at in range(0, len(there), 512):
            links[at:at + 512] = vectors[there[at:at + 512]] @ vectors[here].T >= threshold
        links &= ids[there][:, None] != ids[here]
        rows, columns = links.any(1), links.any(0)
        there, here, links = there[rows], here[columns], links[rows][:, columns]
        # both ends count a link, unless the other end also finds it on its own visit
        home, visits = table["home"].to_numpy(), table["visits"].chunk(0)
        ends, cells = visits.offsets.to_numpy(), visits.values.to_numpy()
        homes, which = np.unique(home[there], return_inverse=True)
        mutual = np.array([np.isin(homes, cells[ends[h]:ends[h + 1]]) for h in here], bool)
        count = np.zeros(len(ids), np.int64)
        count[there] += links.sum(1)
        count[here] += (links & ~mutual.reshape(len(here), len(homes))[:, which].T).sum(0)
        linked, other = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for r, c in _groups(links):
            linked.append(np.union1d(there[r], here[c]))
            other.append(np.full(len(linked[-1]), linked[-1][0]))
        linked, other = np.concatenate(linked), np.concatenate(other)
        nodes = pa.concat_arrays([own, pa.array(crowd_lows, own.type)])
        node = np.where(home < index.first_crowd, np.arange(len(home)), len(home) + home - index.first_crowd)
        return pa.table({"id": own.take(pa.array(linked)),
                         "links": np.where(pd.Series(linked).duplicated(), 0, count[linked]),
                         "node": nodes.take(pa.array(node[linked])), "other": nodes.take(pa.array(node[other]))})

    kind = dealt.schema["id"].dataType.simpleString()
    return dealt.groupBy("cell", "tile").applyInArrow(compare, f"id {kind}, links long, node {kind}, other {kind}")


def link_vectors(df: DataFrame, threshold: float = 0.9, recall: float = 0.95, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Per row of ``df``: its id, ``n_links`` (others with a cosine of at least
    ``threshold``), ``component_id`` (smallest id reachable by links) and
    ``kept`` (true for that id)."""
    rows = df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    vectors = rows.where("id IS NOT NULL AND vector IS NOT NULL")
    index = fit(vectors, threshold, recall)
    if index is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    n_cells = index.first_crowd + len(index.crowds)
    across, down, lows = np.zeros(n_cells, np.int64), np.zeros(n_cells, np.int64), [None] * len(index.crowds)
    sizes = np.zeros(len(index.crowds) + 1, np.int64)
    for cell, homes, visits, low in count_cells(vectors, index).collect():      # bounded by MAX_CODES
        across[cell], down[cell] = -(-homes // TILE_ROWS), -(-visits // TILE_ROWS)
        if cell >= index.first_crowd:
            lows[cell - index.first_crowd], sizes[cell - index.first_crowd] = low, homes
    found = cut_lineage(compare_tiles(deal_tiles(vectors, index, across, down), index, threshold, lows))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "other").where("node != other"), "node", "other")

    def with_crowd(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, found = unit_vectors(batch.column("vector"), index.width)
            crowd = np.full(batch.num_rows, -1)
            crowd[usable] = index.crowd_of(found)
            crowd[batch.column("id").is_null().to_numpy(zero_copy_only=False)] = -1
            ids = batch.column("id")
            nodes = pa.concat_arrays([ids, pa.array(lows, ids.type)])
            yield pa.RecordBatch.from_pydict({
                "id": ids, "others": np.where(crowd < 0, 0, sizes[crowd] - 1),
                "node": nodes.take(pa.array(np.where(crowd < 0, np.arange(len(crowd)), len(crowd) + crowd)))})

    kind = rows.schema["id"].dataType.simpleString()
    component = F.coalesce("component", "node")
    return (rows.mapInArrow(with_crowd, f"id {kind}, others long, node {kind}")
            .join(links, "id", "left").join(components, "node", "left")
            .select(F.col("id").alias(id_column), (F.coalesce("links", F.lit(0)) + F.col("others")).alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))
