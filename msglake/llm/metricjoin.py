"""Links and groups embeddings whose cosine similarity reaches a threshold.

An exact range join in metric space. On unit vectors a cosine bound is a
distance bound. Leaders are vectors of a sample that lie apart from each other;
each has a cell of the vectors around it. A vector also goes to those other
cells that the triangle inequality cannot rule out, and cells are joined on
their own. Vectors far from every leader get leaders of their own in the next
round. Where few vectors lie close together, cells would save nothing, and
every two blocks of vectors are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import work_dir
from msglake.llm.components import component_ids

_CELL = 16384  # vectors in a block of a cell, at most; tasks hold two blocks
_BLOCK_VALUES = 1 << 20  # and their components
_TILE = 1 << 21  # similarities held at a time
_SLACK = 1e-9  # over the rounding of distances
_SAMPLE = 8192  # vectors from which a round's leaders are taken
MOST_LEADERS = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    column = pa.concat_arrays([column])
    flat = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # squares of very small or large values stay in range
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (x @ pivots.T), 0))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of the components after linking a[i] with b[i]."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up


def _linked(x: np.ndarray, rough: np.ndarray, a: int, b: int, start: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows a to b with rows from ``start`` on whose cosine reaches the threshold.

    Single precision (``rough``) decides all but those within its rounding of the threshold.
    """
    slack = (x.shape[1] + 8) * 2.0 ** -23
    cosine = rough[a:b] @ rough[start:].T
    found = np.flatnonzero(cosine >= np.float32(threshold - slack))  # much faster than by row and column
    unsure = np.flatnonzero(cosine.ravel()[found] <= np.float32(threshold + slack))
    r, c = found // cosine.shape[1] + a, found % cosine.shape[1] + start
    sure = np.ones(len(r), bool)
    some = max(1, _TILE // x.shape[1])
    for k in range(0, len(unsure), some):
        at = unsure[k:k + some]
        sure[at] = np.einsum("ij,ij->i", x[r[at]], x[c[at]]) >= threshold
    return r[sure], c[sure]


def _join_block(table: pa.Table, threshold: float) -> pa.Table:
    """Links between two blocks of a cell, or within one: per vector, how many, and its component's first."""
    lower, upper = table.column("i")[0].as_py(), table.column("j")[0].as_py()
    one = lower == upper
    ids, block, home, weight = (table.column(c).to_numpy() for c in ("id", "block", "home", "weight"))
    order = np.lexsort((ids, block))
    ids, home, weight = ids[order], home[order].astype(bool), weight[order]
    x = _matrix(table.column("embedding").combine_chunks())[order]
    rough = x.astype(np.float32)
    edge = int(np.searchsorted(block[order], upper))  # the upper block begins here
    left = len(ids) if one else edge
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    step = max(1, _TILE // len(ids))
    for a in range(0, left, step):
        r, c = _linked(x, rough, a, min(a + step, left), a if one else edge, threshold)
        new = home[r] | home[c]
        if one:
            new &= r < c
        r, c = r[new], c[new]
        np.add.at(links, r, weight[c])
        np.add.at(links, c, weight[r])
        root = _merge(root, r, c)
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "root": ids[root[some]]})


def similar_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding).

    Vectors are linked if their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable by links, and ``kept``
    marks the vector of that id. Vectors that are null, empty or zero, or hold
    a null or a value that is not finite, are linked with nothing; so are
    vectors of different lengths. A repeated vec_id counts as another vector.
    """
    folder = work_dir(spark, "vectors")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = ("size(embedding) > 0 and not exists(embedding, v -> v is null or isnan(v) or abs(v) = double('infinity'))"
              " and exists(embedding, v -> v <> 0)")
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"))
    # Equal vectors are joined once, with their number as weight.
    keyed = given.where(usable).withColumn("_a", F.xxhash64("embedding")).withColumn("_b", F.xxhash64(F.lit(1), "embedding"))
    merged = saved(keyed.groupBy("_a", "_b").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"),
                                                 F.first("embedding").alias("embedding")), "merged")
    found = []
    for (length,) in merged.select(F.size("embedding")).distinct().collect():  # as a rule there is one
        found.append(_joined(spark, merged.where(F.size("embedding") == length), length, threshold, f"{folder}/{length}"))
    if not found:
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    groups = component_ids(spark, links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    own = (keyed.select("vec_id", "_a", "_b").join(merged.select("_a", "_b", "id", "weight"), ["_a", "_b"])
           .join(counts, "id", "left").join(groups, "id", "left")
           .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                   F.coalesce("component_id", "id").alias("component_id")))
    rest = given.where(f"not coalesce({usable}, false)").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return own.union(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _in_company(sample: np.ndarray, radius: float) -> float:
    """The share of the sample that has another vector of it within ``radius``."""
    rough = sample.astype(np.float32)
    near = [np.count_nonzero(rough[a:a + 256] @ rough.T >= 1 - radius ** 2 / 2, axis=1) > 1 for a in range(0, len(rough), 256)]
    return float(np.concatenate(near).mean())


def _leaders(sample: np.ndarray, radius: float) -> np.ndarray:
    """Vectors of the sample more than ``radius`` apart that have all others around them, those with most first."""
    left, found, sizes = np.arange(len(sample)), [], []
    rough = sample.astype(np.float32)
    while len(left):
        near = rough[left] @ rough[left[0]] >= 1 - radius ** 2 / 2
        near[0] = True
        found.append(left[0])
        sizes.append(np.count_nonzero(near))
        left = left[~near]
    return sample[np.array(found)[np.argsort(-np.array(sizes), kind="stable")[:MOST_LEADERS]]]


def _cells(x: np.ndarray, leaders: np.ndarray, between: np.ndarray, reach: float, radius: float) -> tuple[np.ndarray, ...]:
    """Row, cell and whether it is the row's own cell, for every cell that a row goes to; rows without an own one have cell -1."""
    rows, cells, homes = [], [], []
    step = max(1, _TILE // 4 // len(leaders))
    for a in range(0, len(x), step):
        d = _distances(x[a:a + step], leaders)
        every = np.arange(len(d))
        nearest = d.argmin(axis=1)
        least = d[every, nearest][:, None]
        # A neighbour y with its own cell j has d(y, j) <= radius, and no leader nearer than j. So d(x, j) is at most
        # radius + reach and least + 2 reach, and the plane between both leaders is within reach.
        close = (d <= np.minimum(least + 2 * reach, radius + reach)) & (d ** 2 - least ** 2 <= 2 * reach * between[nearest] + _SLACK)
        inside = least[:, 0] <= radius
        close &= np.arange(len(leaders))[None, :] < np.where(inside, nearest, len(leaders))[:, None]  # pairs meet in the lower cell
        row, cell = np.nonzero(close)
        rows += [row + a, every + a]
        cells += [cell, np.where(inside, nearest, -1)]
        homes += [np.zeros(len(row), bool), np.ones(len(d), bool)]
    return np.concatenate(rows), np.concatenate(cells), np.concatenate(homes)


def _joined(spark: SparkSession, vectors: DataFrame, length: int, threshold: float, folder: str) -> DataFrame:
    """(id, links, root) per vector and block; vectors have one length and are all different."""
    reach = float(np.sqrt(max(2 - 2 * threshold, 0))) + _SLACK
    radius = 1.5 * reach
    block = max(1, min(_CELL, _BLOCK_VALUES // length))
    kind = vectors.schema["embedding"].dataType.simpleString()
    left = vectors.select("id", "weight", "embedding")
    written = []

    def join(dealt: DataFrame) -> None:
        # A large cell is cut into blocks, and every two of them are joined by a task.
        sizes = dealt.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > block).collect()  # at most a row per leader
        count = F.lit(1)
        if sizes:
            count = F.coalesce(F.create_map(*(F.lit(v) for r in sizes for v in (r["cell"], -(-r["n"] // block))))[F.col("cell")], count)
        pairs = (dealt.withColumn("_n", count)
                 .withColumn("block", F.pmod(F.xxhash64("id"), F.col("_n")).cast("int"))
                 .withColumn("_k", F.explode(F.expr("sequence(0, cast(_n as int) - 1)")))
                 .withColumn("i", F.least("block", "_k")).withColumn("j", F.greatest("block", "_k")).drop("_n", "_k"))
        out = pairs.groupBy("cell", "i", "j").applyInArrow(lambda t: _join_block(t, threshold), "id long, links long, root long")
        written.append(f"{folder}-links-{len(written)}")
        out.write.parquet(written[-1])

    while n := left.count():
        leaders = None
        if n > block:
            sample = left.orderBy(F.xxhash64("id"), "id").limit(max(1, min(_SAMPLE, 4 * _BLOCK_VALUES // length))).select("embedding")
            sample = _matrix(sample.toArrow().column("embedding").combine_chunks())
            if _in_company(sample, radius) >= 0.5:
                leaders = _leaders(sample, radius)
                between = _distances(leaders, leaders)
                if len(_cells(sample[:1024], leaders, between, reach, radius)[0]) > n / block * len(sample[:1024]):
                    leaders = None  # more copies than comparing all blocks takes
        if leaders is None:
            join(left.withColumn("cell", F.lit(0)).withColumn("home", F.lit(True)))
            break

        def assign(batches, leaders=leaders, between=between):
            for batch in batches:
                if batch.num_rows:
                    row, cell, home = _cells(_matrix(batch.column("embedding")), leaders, between, reach, radius)
                    for a in range(0, len(row), block):  # where many cells are near, in several batches
                        part = batch.take(pa.array(row[a:a + block]))
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns, pa.array(cell[a:a + block], pa.int32()), pa.array(home[a:a + block])],
                            ["id", "weight", "embedding", "cell", "home"])

        dealt = f"{folder}-cells-{len(written)}"
        left.mapInArrow(assign, f"id long, weight long, embedding {kind}, cell int, home boolean").write.parquet(dealt)
        dealt = spark.read.parquet(dealt)
        join(dealt.where("cell >= 0"))
        left = dealt.where("cell < 0").select("id", "weight", "embedding")
    return spark.read.schema("id long, links long, root long").parquet(*written)
