"""Near-duplicate vectors by counting collisions of one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, table
from ledgerline.llm.components import connected_components
from ledgerline.llm.vectors import cosines, matrices, units, usable

STEP = 1 / 256  # projections are kept as 16-bit multiples of this
FURTHEST = 16_000  # in steps; two of them still differ by a 16-bit number
COUNTED = 64  # projections whose collisions are counted
FIRST = 24  # those of them that are looked at for every pair within a window
POOL = 512  # signs, of which every sort takes some to cut the table into groups
CHUNK_ROWS = 1024
PAIRS = 1 << 16  # candidate pairs looked at together
TASK_ROWS = 500_000
SKETCH = np.dtype([("id", "<i8"), ("at", "<i2", (COUNTED,)), ("signs", "<u8", (POOL // 64,))])
MARK = "place int, a long, b long, side int, id long"
SWEPT = f"{MARK}, code long, low int, high int, body binary"


def enough_hits(counted: int, chance: float, miss: float) -> int:
    """The largest count that at least 1 - ``miss`` of all pairs reach, each of ``counted`` hits having that chance."""
    needed, below = 0, 0.0
    while needed < counted:
        below += math.comb(counted, needed) * chance**needed * (1 - chance) ** (counted - needed)
        if below > miss:
            break
        needed += 1
    return needed


@dataclass(frozen=True)
class Projections:
    """How often the table is sorted, how wide the windows are, and how many collisions a pair needs.

    Two unit vectors whose cosine is ``cosine`` differ by a normal deviate of known spread
    on every random projection, and agree in each sign with known probability. From these
    follow the settings that miss a pair at the threshold with a chance of about ``miss``;
    closer pairs are missed far less often. More rows need more sorts, but neither larger
    sketches nor another count.
    """

    signs: int
    sorts: int
    window: int
    near: int
    needed_first: int
    needed: int

    @classmethod
    def calibrated(cls, rows: int, cosine: float, miss: float, group: int = 512) -> Projections:
        spread = math.sqrt(2 - 2 * cosine)
        signs = max(0, round(math.log2(max(rows, 1) / group)))
        within = 0.99
        # Of the pool's signs a pair differs in d, with a binomial chance; a sort meets it if it takes none of these.
        differ, d = math.acos(cosine) / math.pi, np.arange(POOL + 1)
        ways = np.array([math.comb(POOL, k) for k in range(POOL + 1)], float)
        share = ways * differ**d * (1 - differ) ** (POOL - d)
        met = within * np.prod([np.maximum(POOL - d - k, 0) / (POOL - k) for k in range(signs)], axis=0)
        sorts = 2
        while (share * (1 - met) ** sorts).sum() > miss / 3:
            sorts += 1
        near = 1.5 * spread
        chance = 2 * NormalDist(0, spread).cdf(near) - 1
        return cls(
            signs, sorts, math.ceil(NormalDist(0, spread).inv_cdf((1 + within) / 2) / STEP) + 1, math.ceil(near / STEP) + 1,
            enough_hits(FIRST, chance, miss / 3), enough_hits(COUNTED, chance, miss / 3),
        )

    def taken(self) -> np.ndarray:
        """Which signs of the pool each sort takes."""
        draw = np.random.default_rng(POOL)
        return np.array([draw.permutation(POOL)[: self.signs] for _ in range(self.sorts)], np.int64).reshape(self.sorts, self.signs)

    def masks(self) -> np.ndarray:
        """The same as bits in the layout of a sketch."""
        bits = np.zeros((self.sorts, POOL), bool)
        np.put_along_axis(bits, self.taken(), True, axis=1)
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def sketches(ids: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Fixed-size sketches of vectors of one length: where they fall on random directions, and signs on others."""
    draw = np.random.default_rng(matrix.shape[1])
    unit = units(matrix)
    made = np.zeros(len(matrix), SKETCH)
    made["id"] = ids
    made["at"] = np.clip(np.rint(unit @ draw.standard_normal((matrix.shape[1], COUNTED)) / STEP), -FURTHEST, FURTHEST)
    made["signs"] = np.packbits(unit @ draw.standard_normal((matrix.shape[1], POOL)) > 0, axis=1, bitorder="little").view("<u8")
    return made


def colliding(plan: Projections, masks: np.ndarray, place: int, a: np.ndarray, b: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs between two sets of sketches of one group, or within one, that lie in a window and collide often enough.

    ``place`` numbers the sort that brought them together. Pairs that an earlier sort brings together are left to it.
    """
    other = a if b is None else b
    left, right = np.ascontiguousarray(a["at"].T), np.ascontiguousarray(other["at"].T)
    close = np.abs(left[place % COUNTED][:, None] - right[place % COUNTED]) <= plan.window
    if b is None:
        close = np.triu(close, 1)
    hits = np.zeros(close.shape, np.uint8)
    for p in range(FIRST):
        hits += np.abs(left[p][:, None] - right[p]) <= plan.near
    i, j = np.nonzero(close & (hits >= plan.needed_first))
    found = []
    for s in range(0, len(i), PAIRS):
        own = slice(s, s + PAIRS)
        apart = np.abs(a["at"][i[own]] - other["at"][j[own]])
        left_over = np.flatnonzero((apart <= plan.near).sum(axis=1) >= plan.needed)
        apart, differ = apart[left_over], a["signs"][i[own][left_over]] ^ other["signs"][j[own][left_over]]
        for earlier in range(place):
            new = (apart[:, earlier % COUNTED] > plan.window) | (differ & masks[earlier]).any(axis=1)
            left_over, apart, differ = left_over[new], apart[new], differ[new]
        found.append(left_over + s)
    found = np.concatenate(found) if found else np.empty(0, np.int64)
    return i[found], j[found]


def smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node that the links a-b reach."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def runs(batches: Iterator[pa.RecordBatch], keys: int, most: int) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """Rows that follow each other and agree in the first ``keys`` columns, in pieces of at most ``most`` rows."""
    held: list[pa.RecordBatch] = []
    key, rows = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in range(keys)]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in pairwise([0, *changes.tolist(), batch.num_rows]):
            own = tuple(int(c[start]) for c in columns)
            if held and own != key:
                yield key, pa.Table.from_batches(held)
                held, rows = [], 0
            key = own
            while rows + end - start > most:
                yield key, pa.Table.from_batches([*held, batch.slice(start, most - rows)])
                start += most - rows
                held, rows = [], 0
            held.append(batch.slice(start, end - start))
            rows += end - start
    if held:
        yield key, pa.Table.from_batches(held)


def near_links(vectors: DataFrame, cosine: float, miss: float = 1e-3, name: str = "near_vectors") -> DataFrame:
    """Links between distinct vectors (id, vector, copies) with a cosine of at least ``cosine``.

    Every vector is projected on many random directions, which gives a sketch of fixed size.
    The sketches are sorted by one projection after another, each time within groups that share
    a few signs; within a window around each vector, the collisions of all projections are
    counted per pair. Groups are cut into chunks of bounded size, and chunks with overlapping
    windows are joined, so a crowded group is shared by many tasks. Only the members of pairs
    with enough collisions fetch their vectors, once per comparison of two chunks, which
    verifies these pairs in double precision. Returns partial results (id, links, root): the
    number of copies linked, and a smaller or equal id of the same component.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for where, matrix in matrices(batch.column(1)):
                own = batch.take(pa.array(where))
                extra = [pa.array([matrix.shape[1]] * len(where), pa.int32()), pa.array([r.tobytes() for r in sketches(ids[where], matrix)], pa.binary())]
                yield pa.RecordBatch.from_arrays([*own.columns, *extra], names=["id", "vector", "copies", "dim", "sketch"])

    kind = vectors.schema["vector"].dataType.simpleString()
    sketched = stored(
        vectors.select("id", "vector", "copies").mapInArrow(sketch, f"id long, vector {kind}, copies long, dim int, sketch binary"), name
    )
    rows = sketched.count()
    plan = Projections.calibrated(rows, cosine, miss)
    taken, masks = plan.taken(), plan.masks()
    read = lambda bodies: np.frombuffer(b"".join(bodies.to_pylist()), SKETCH)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every sketch once per sort, with its group and its value there."""
        for batch in batches:
            own = read(batch.column(2))
            bits = np.unpackbits(np.ascontiguousarray(own["signs"]).view(np.uint8).reshape(len(own), POOL // 8), axis=1, bitorder="little")
            dim = batch.column(1).to_numpy().astype(np.int64) << 32
            for place in range(plan.sorts):
                code = dim + bits[:, taken[place]].astype(np.int64) @ (1 << np.arange(plan.signs))
                columns = [pa.array(np.full(len(own), place, np.int32)), pa.array(code), pa.array(own["at"][:, place % COUNTED].astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, batch.column(0), batch.column(2)], names=["place", "code", "at", "id", "body"])

    def marks(place: int, a: np.ndarray, b: np.ndarray | None) -> list[np.ndarray]:
        """The columns of MARK for all that take part in a colliding pair."""
        i, j = colliding(plan, masks, place, a, b)
        sides = [np.unique(np.concatenate([a["id"][i], a["id"][j]]))] if b is None else [np.unique(a["id"][i]), np.unique(b["id"][j])]
        ids = np.concatenate(sides)
        last = a if b is None else b
        fixed = [np.full(len(ids), v, t) for v, t in ((place, np.int32), (a["id"][0], np.int64), (last["id"][0], np.int64))]
        return [*fixed, np.repeat(np.arange(len(sides), dtype=np.int32), [len(s) for s in sides]), ids]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each chunk of sorted sketches within itself, and pass on those that may have neighbours."""
        names = [c.split()[0] for c in SWEPT.split(", ")]
        types = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        chunks = runs(batches, 2, CHUNK_ROWS)
        before, now = None, next(chunks, None)
        while now:
            after = next(chunks, None)
            (place, code), own = now[0], read(now[1]["body"])
            found = marks(place, own, None)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found), *(pa.nulls(len(found[0]), t) for t in types[5:])], names=names)
            # A group that starts and ends within this partition in one chunk has no other chunk.
            if before is None or after is None or now[0] in (before, after[0]):
                at = own["at"][:, place % COUNTED]
                chunk = (place, int(own["id"][0]), None, None, None, code, int(at[0]), int(at[-1]), own.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(chunk, types, strict=True)], names=names)
            before, now = now[0], after

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, a, b in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                found = marks(place, np.frombuffer(a, SKETCH), np.frombuffer(b, SKETCH))
                yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=[c.split()[0] for c in MARK.split(", ")])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, links, root) of the links of each comparison."""
        for (place, first, second), rows in runs(batches, 3, 2 * CHUNK_ROWS):
            own, side, copies = read(rows["sketch"]), rows["side"].to_numpy(), rows["copies"].to_numpy()
            order = np.argsort(own["id"], kind="stable")
            own, side, copies = own[order], side[order], copies[order]
            (_, matrix), = matrices(rows["vector"].combine_chunks())
            matrix = matrix[order]
            if first == second:
                i, j = colliding(plan, masks, place, own, None)
            else:
                one, two = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
                i, j = colliding(plan, masks, place, own[one], own[two])
                i, j = one[i], two[j]
            near = [cosines(matrix[i[s: s + PAIRS]], matrix[j[s: s + PAIRS]]) >= cosine for s in range(0, len(i), PAIRS)]
            near = np.concatenate(near) if near else np.empty(0, bool)
            i, j = i[near], j[near]
            links = np.bincount(i, copies[j], len(own)) + np.bincount(j, copies[i], len(own))
            found = np.flatnonzero(links)
            roots = own["id"][smallest_reachable(len(own), i, j)[found]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own["id"][found], links[found].astype(np.int64), roots)], names=["id", "links", "root"])

    tasks = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(rows * plan.sorts / TASK_ROWS))
    order = ["place", "code", "at", "id"]
    dealt = sketched.select("id", "dim", "sketch").mapInArrow(deal, "place int, code long, at int, id long, body binary")
    swept = stored(
        dealt.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("place", "code", "body").mapInArrow(sweep, SWEPT), name
    )
    chunks = swept.where("body IS NOT NULL").select("place", "code", "low", "high", F.col("a").alias("first"), "body")
    after = chunks.toDF("place", "code", "b_low", "b_high", "b_first", "b_body")
    # Chunks of a group follow each other by (value, id); only those within a window of each other meet.
    follows = (F.col("b_low") <= F.col("high") + plan.window) & (F.struct("b_low", "b_first") > F.struct("low", "first"))
    pairs = chunks.join(after, ["place", "code"]).where(follows).select("place", "body", "b_body")
    met = swept.where("id IS NOT NULL").select("place", "a", "b", "side", "id").union(
        pairs.repartition(F.xxhash64("body", "b_body")).mapInArrow(across, MARK)
    )
    compared = stored(met, name).join(sketched.drop("dim"), "id").select("place", "a", "b", "side", "sketch", "copies", "vector")
    keys = ["place", "a", "b"]
    return stored(compared.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, "id long, links long, root long"), name)


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.9, name: str = "near_vectors") -> DataFrame:
    """Link all vectors with a cosine of at least ``cosine`` and label their components.

    ``rows`` has id (long) and vector. Returns one row per input row: id, n_links (other
    rows linked directly), component_id (smallest id reachable, its own if none) and kept
    (id = component_id). Exact copies count as links but are compared once. Rows that share an id
    but not the vector are linked each by its own. Vectors that cannot be compared, and rows
    without an id, link with nothing.
    """
    rows = rows.withColumn("ok", usable("vector") & F.col("id").isNotNull())
    mark = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(7), "vector").alias("h2")]
    marked = stored(rows.select("id", "vector", "ok", *mark), name)
    # Distinct vectors are told apart by a number, as one id may stand for several.
    classes = stored(
        marked.where("ok").groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("class", F.monotonically_increasing_id()),
        name,
    )
    partial = near_links(classes.select(F.col("class").alias("id"), "vector", "copies"), cosine, name=name)
    links = partial.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links"))
    groups = connected_components(partial.select(F.col("id").alias("a"), F.col("root").alias("b")), name)
    groups = stored(classes.select("class", "first_id").join(groups.withColumnRenamed("node", "class"), "class"), name)
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("least_id"))
    found = (
        classes.drop("vector").join(links, "class", "left").join(groups.join(smallest, "component").select("class", "least_id"), "class", "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least_id", "first_id").alias("component"))
    )
    own = F.when(F.col("ok"), F.col("component")).otherwise(F.col("id"))
    return marked.select("id", "ok", "h1", "h2").join(found, ["h1", "h2"], "left").select(
        "id", F.when(F.col("ok"), F.col("n_links")).otherwise(0).alias("n_links"), own.alias("component_id"),
        F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str, cosine: float = 0.9) -> DataFrame:
    """Near-duplicate groups of the stored vectors, whatever their labels."""
    rows = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return near_duplicate_vectors(rows, cosine, "near_duplicate_embeddings").withColumnRenamed("id", "vec_id")
