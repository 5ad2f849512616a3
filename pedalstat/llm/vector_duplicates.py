"""Near-duplicate vectors by cosine, from hierarchical small-world graphs.

Each shard's vectors stand in layers: the lowest holds all, every next one a sixteenth
of the one below. A search enters at the top and takes what it finds as the start for
the next layer. All vectors ask their own shard, and those of the cells that they nearly
belong to, for what lies within the least cosine. A beam
that ends within it was too narrow and is widened. How wide beams start is settled by an
audit of fixed size: near copies of some of the shard's vectors are made up and searched
for, and the partners of those vectors are known from comparing them with all. Unless
searches find nearly all, beams start wider. Links are verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.llm.components import connected_components
from pedalstat.llm.vector_cells import CELL_ROWS, Once, meet_in_cells, unit_length
from pedalstat.llm.vector_graphs import beam_search, insert, nearest_of
from pedalstat.llm.vector_shards import usable
from pedalstat.workspace import saved

LEAST_COSINE = 0.9
DEGREE = 24
BUILD_BEAM = 48
BEAM = 48
LAYER = 16
#: Diverse neighbours first, then the nearest of the others.
RELAXATIONS = (1.0, 1e3)
LARGEST_STEP = 2048
#: Near copies that an audit searches for, and how far their cosine lies from the least one towards 1.
AUDITED = 512
PLANTED = 0.2
LEAST_RECALL = 0.99
BLOCK = 512
#: A vector that a search looks up costs about as much as this many that are compared in a row.
LOOSE = 8


class LayeredGraph:
    """Hierarchical small-world graph over vectors of unit length."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        order = np.random.default_rng(0).permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LAYER:
            sizes.append(sizes[-1] // LAYER)
        self.top = order[: sizes.pop()]
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            links = np.full((len(vectors), DEGREE), -1, np.int64)
            done = 0
            while done < size:
                rows = order[done : min(size, done + min(max(done, LAYER), LARGEST_STEP))]
                insert(vectors, links, rows, self._starts(vectors[rows], order[:done]), BUILD_BEAM, RELAXATIONS)
                done += len(rows)
            self.layers.append(links)

    def _starts(self, queries: np.ndarray, entered: np.ndarray | None = None) -> np.ndarray:
        """Where to enter the layer below those built so far; ``entered``: the rows that it has yet."""
        if entered is not None and len(entered) <= len(self.top):
            return nearest_of(self.vectors, entered, queries, 4) if len(entered) else np.full((len(queries), 1), -1)
        starts = nearest_of(self.vectors, self.top, queries, 4)
        for links in self.layers:
            found, _ = beam_search(self.vectors, links, queries, starts, 8)
            starts = found[:, :4]
        return starts

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, row)`` of all pairs found with an inner product of at least ``least``.

        A query whose beam ends within that range has more partners than the beam holds. It asks
        again with a wider one, or is compared with the whole shard where that costs less. A
        ``width`` of the whole shard compares all queries.
        """
        pairs, open_ = [], np.arange(len(queries))
        starts = self._below(queries) if self.layers and width < len(self.vectors) else None
        while len(open_):
            if starts is None:
                pairs += [(open_[a : a + BLOCK][q], row) for a in range(0, len(open_), BLOCK) for q, row in [self.compared(queries[open_[a : a + BLOCK]], least)]]
                break
            found, near = beam_search(self.vectors, self.layers[-1], queries[open_], starts[open_], width)
            narrow = near[:, -1] >= least
            query, place = np.nonzero((near >= least) & ~narrow[:, None])
            pairs.append((open_[query], found[query, place]))
            open_, width = open_[narrow], width * 2
            starts = None if width * DEGREE * LOOSE > len(self.vectors) else starts
        return tuple(np.concatenate(c) for c in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2

    def _below(self, queries: np.ndarray) -> np.ndarray:
        starts = nearest_of(self.vectors, self.top, queries, 4)
        for links in self.layers[:-1]:
            starts = beam_search(self.vectors, links, queries, starts, 8)[0][:, :4]
        return starts

    def compared(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """``(query, row)`` of all pairs within ``least``, by comparing every vector."""
        return np.nonzero(queries @ self.vectors.T >= least)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each end to the smallest one that it is connected to: at most one for each end."""
    ends, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[: len(a)], place[len(a) :]
    lowest = np.arange(len(ends))
    while True:
        new = lowest.copy()
        small = np.minimum(lowest[left], lowest[right])
        np.minimum.at(new, left, small)
        np.minimum.at(new, right, small)
        new = new[new]
        if (new == lowest).all():
            return ends, ends[lowest]
        lowest = new


class _Links:
    """Answers with the number of rows that each vector links to in the shard, and with links that connect them."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, least: float) -> None:
        self.ids, self.rows, self.least, self.width = ids, rows, least, 0
        self.exact = unit_length(vectors)
        self.graph = LayeredGraph(self.exact.astype(np.float32))

    def answer(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        query, row = self._found(ids, vectors)
        counts = np.bincount(query, weights=self.rows[row], minlength=len(ids))
        return _told(ids, counts, ids[query], self.ids[row])

    def visited(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, once: Once) -> pa.RecordBatch:
        """Answers vectors of other shards, which don't hear of these links at home: both ends count them."""
        query, row = self._found(ids, vectors)
        here = once(query, row)
        query, row = query[here], row[here]
        counts = [np.bincount(query, weights=self.rows[row], minlength=len(ids)), np.bincount(row, weights=rows[query], minlength=len(self.ids))]
        return _told(np.concatenate([ids, self.ids]), np.concatenate(counts), ids[query], self.ids[row])

    def _found(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.width = self.width or self.audited_width()
        return self._linked(ids, unit_length(vectors), np.arange(len(ids)), self.width)

    def audited_width(self) -> int:
        """The beam from which searches find nearly all that an audit knows of.

        It knows the vectors that planted near copies were made from, and the partners of a
        sample of the shard's own vectors, which alone are compared with the whole shard.
        """
        pick, width = np.random.default_rng(1), BEAM
        rows = pick.permutation(len(self.exact))[:AUDITED]
        aside = pick.normal(size=(len(rows), self.exact.shape[1]))
        aside -= np.einsum("ad,ad->a", aside, self.exact[rows])[:, None] * self.exact[rows]
        lengths = np.sqrt((aside**2).sum(1, keepdims=True))
        cosine = self.least + PLANTED * (1 - self.least)
        copies = (cosine * self.exact[rows] + np.sqrt(1 - cosine**2) * aside / np.where(lengths > 0, lengths, 1)).astype(np.float32)
        sample, near = self.exact[rows].astype(np.float32), self.least - 1e-5
        partners = np.bincount(self.graph.compared(sample, near)[0], minlength=len(rows)) - 1
        grouped = np.flatnonzero(partners > 0)
        while width * DEGREE < max(len(self.exact), 2 * BEAM * DEGREE):
            query, row = self.graph.within(copies, near, width)
            found = np.bincount(self.graph.within(sample, near, width)[0], minlength=len(rows)) - 1
            recalls = [np.count_nonzero(row == rows[query]) / len(rows), *([(found[grouped] / partners[grouped]).mean()] if len(grouped) else [])]
            if min(recalls) >= LEAST_RECALL:
                return width
            width *= 2
        return len(self.exact)  # no search would do

    def _linked(self, ids: np.ndarray, exact: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, row)`` of the links of some queries to other vectors."""
        queries, near = exact[rows].astype(np.float32), self.least - 1e-5
        query, row = self.graph.within(queries, near, width)
        query = rows[query]
        other = ids[query] != self.ids[row]
        query, row = query[other], row[other]
        holds = np.concatenate(
            [np.zeros(0, bool)]
            + [np.einsum("ad,ad->a", exact[query[a : a + 65536]], self.exact[row[a : a + 65536]]) >= self.least for a in range(0, len(query), 65536)]
        )
        return query[holds], row[holds]


def _told(nodes: np.ndarray, counts: np.ndarray, ends: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    """Numbers of links of some nodes, and links that connect what ``ends`` and ``others`` do."""
    linked = np.flatnonzero(counts)
    end, to = forest(ends, others)
    end, to = end[end != to], to[end != to]
    columns = (np.concatenate([nodes[linked], end]), np.concatenate([nodes[linked], to]), np.concatenate([counts[linked].astype(np.int64), np.zeros(len(end), np.int64)]))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "other", "links"])


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``least``,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` marks
    that one. Equal vectors are compared once and counted with all their rows. Vectors
    that are null, empty or zero or hold null or non-finite components link with nothing;
    rows without an id neither, and have no component. Rows of one id are one vector:
    their links add up, and its copies are no links. Cells hold ``cell_rows`` vectors on average.
    """
    rows = vectors.select("vec_id", "embedding")
    linkable = rows.where(usable("embedding") & F.col("vec_id").isNotNull()).distinct()
    classes = saved(linkable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("extra")), "vectors")

    def build(ids: np.ndarray, extra: np.ndarray, members: np.ndarray) -> _Links:
        return _Links(ids, extra, members, least)

    distance = (2 - 2 * least) ** 0.5
    found = saved(meet_in_cells(classes, build, "node long, other long, links long", distance, cell_rows), "vector_links")
    groups = connected_components(found.where("node != other").select("node", "other"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    near = classes.join(counts, F.col("id") == F.col("node"), "left").select("embedding", "id", (F.coalesce("links", F.lit(0)) + F.col("extra") - 1).alias("links"))
    named = near.join(groups, F.col("id") == F.col("node"), "left").select("embedding", "links", F.coalesce("component", "id").alias("component"))
    own = linkable.join(named, "embedding").groupBy("vec_id").agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    joined = rows.select("vec_id").join(own, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
