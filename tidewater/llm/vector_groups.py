"""Near-duplicate vectors by cells of spherical k-means.

Centres are fitted on a bounded sample; every vector then belongs to the cell
of its nearest centre. Vectors of one cell are compared by blocked products.
A link across cells is not lost: a vector also visits each later cell whose
border is near enough for a linked vector to lie beyond it. Equal vectors are
compared once and counted as often as they occur. Cells that hold too many
vectors for one task are split into blocks, and each pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.graph import components
from tidewater.sources.stages import StageStore

LEAST_COSINE = 0.98
SAMPLE_VECTORS = 20_000
CELL_VECTORS = 2_000
MOST_CELLS = 1_024
BLOCK_VECTORS = 2_048


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE,
                 block_vectors: int = BLOCK_VECTORS, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors link if their labels are equal and not null and their cosine, in
    double precision, reaches ``least_cosine``. n_links: other rows linked
    directly; component_id: smallest vec_id reachable by links; kept: whether
    that is the row's own. Vectors that are null, empty, zero or hold a null
    or non-finite component link with nothing, as do vectors of different
    length and rows without vec_id. Other columns are ignored.
    """
    store = StageStore(vectors.sparkSession, "vector-groups")
    keyed = vectors.select("vec_id", "label", "embedding", F.xxhash64("label", "embedding").alias("key"),
                           F.xxhash64(F.lit(1), "embedding", "label").alias("key2"))
    usable = keyed.where("vec_id is not null and label is not null and size(embedding) > 0")
    classes = (usable.groupBy("key", "key2")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
                    F.first("embedding").alias("embedding")))
    units = store.put("units", classes.mapInArrow(
        _unit_vectors, "key long, key2 long, id long, copies long, label string, unit array<double>"))
    cells = max(1, min(MOST_CELLS, units.count() // cell_vectors))
    placed = units.mapInArrow(_placer(_centres(units, cells), least_cosine),
                              "id long, copies long, label string, cell int, home boolean, unit array<double>")
    placed = store.put("placed", placed)
    group = ["label", "cell", "dims"]
    sized = placed.withColumn("dims", F.size("unit"))
    sizes = sized.groupBy(group).agg(F.ceil(F.count("*") / block_vectors).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = (sized.join(sizes, group).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")))
    found = store.put("found", tasks.groupBy(*group, "first", "second").applyInArrow(
        _comparer(least_cosine), "id long, links long, linked long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    named = (units.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (keyed.select("vec_id", "key", "key2", F.expr("vec_id is not null and label is not null").alias("usable"))
            .join(named, ["key", "key2"], "left")
            .select("vec_id", F.when(F.col("usable"), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
                    F.when(F.col("usable"), component).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length one and drop those that have no direction."""
    for batch in batches:
        keep, units = [], []
        for k, vector in enumerate(batch.column("embedding")):
            values = vector.values.cast(pa.float64())
            array = values.to_numpy(zero_copy_only=False)
            if values.null_count or not np.isfinite(array).all() or not array.any():
                continue
            array = array / np.abs(array).max()
            keep.append(k)
            units.append(array / np.sqrt(array @ array))
        chosen = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*[chosen.column(c) for c in ("key", "key2", "id", "copies")],
             chosen.column("label").cast(pa.string()), pa.array(units, pa.list_(pa.float64()))],
            ["key", "key2", "id", "copies", "label", "unit"])


def _centres(units: DataFrame, cells: int) -> dict[int, np.ndarray]:
    """Spherical k-means per vector length, on a sample of bounded size."""
    sample = units.select("unit").orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).toArrow().column("unit")
    by_length: dict[int, list] = {}
    for vector in sample:
        by_length.setdefault(len(vector), []).append(vector.values.to_numpy())
    centres = {}
    for length, rows in by_length.items():
        points = np.array(rows)
        centre = points[:cells].copy()
        for _ in range(10):
            nearest = np.argmax(points @ centre.T, axis=1)
            sums = np.zeros_like(centre)
            np.add.at(sums, nearest, points)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            centre = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centre)
        centres[length] = np.unique(centre, axis=0)
    return centres


def _placer(centres: dict[int, np.ndarray], least_cosine: float):
    """Put each vector in its cell, and in the later cells that a link may reach into."""
    reach = np.sqrt(max(0.0, 1 - least_cosine**2)) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [v.values.to_numpy() for v in batch.column("unit")]
            take, cell, home = [], [], []
            for k, row in enumerate(rows):
                centre = centres.get(len(row), np.zeros((1, len(row))))
                near = centre @ row
                own = int(np.argmax(near))
                apart = np.linalg.norm(centre[own] - centre[own + 1:], axis=1)
                visits = own + 1 + np.flatnonzero(near[own] - near[own + 1:] <= reach * apart)
                take += [k] * (1 + len(visits))
                cell += [own, *visits.tolist()]
                home += [True] + [False] * len(visits)
            chosen = batch.select(["id", "copies", "label", "unit"]).take(pa.array(take, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [chosen.column("id"), chosen.column("copies"), chosen.column("label"),
                 pa.array(cell, pa.int32()), pa.array(home, pa.bool_()), chosen.column("unit")],
                ["id", "copies", "label", "cell", "home", "unit"])

    return run


def _comparer(least_cosine: float):
    """Count links within one block or between two, and tie linked vectors together."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies, own = (table.column(c).to_numpy() for c in ("id", "copies", "own"))
        home = table.column("home").to_numpy()
        units = np.stack([v.values.to_numpy() for v in table.column("unit")])
        across = table.column("first")[0].as_py() != table.column("second")[0].as_py()
        near = np.empty((len(ids), len(ids)), bool)
        for at in range(0, len(ids), 512):
            part = slice(at, at + 512)
            near[part] = units[part] @ units.T >= least_cosine
            near[part] &= (home[part, None] | home) & (ids[part, None] != ids)
            if across:
                near[part] &= own[part, None] != own
        links = near @ copies
        some = np.flatnonzero(links)
        linked, open_ = ids.copy(), links > 0
        for start in some:
            front = np.array([start]) if open_[start] else np.zeros(0, int)
            while len(front):
                open_[front] = False
                linked[front] = ids[start]
                front = np.flatnonzero(near[front].any(axis=0) & open_)
        return pa.table({"id": ids[some], "links": links[some], "linked": linked[some]})

    return run
