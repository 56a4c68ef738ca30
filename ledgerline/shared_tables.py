"""Tables below one shared folder that change together, one commit at a time.

Runs write their rows into new folders, which nobody reads yet. A commit is one small
numbered file that names the folders of every table, and values such as how far each feed was
read. It appears whole, and only one run can give it its number: of two runs that began at the same
commit, the second fails with :class:`Overtaken` and has to start again. What a broken run
left behind is named by no commit and never read.

Keyed tables are cut into buckets by a hash of the key. A merge writes the new values of its own
keys only, as changes beside the stored rows. Readers put both together, and a bucket is rewritten
once its changes have grown to a share of it. So a small batch never rewrites a large table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.unified import beside_changes, folded_in_place, with_changes

KEYS = ["source", "external_id"]
ROWS, CHANGES = "rows", "changes"
# A bucket whose changes reach this share of its rows is rewritten.
FOLD_SHARE = 0.1
SMALL_PART = 10_000_000
# Tasks among which the rows of a bucket are dealt; Spark joins small ones.
PIECES = 8


class Overtaken(RuntimeError):
    """Another run has committed since this one began."""


@dataclass(frozen=True)
class Part:
    """One folder with rows of a table, or with changes to them; of all keys, or of one bucket."""

    table: str
    folder: str
    kind: str = ROWS
    bucket: int | None = None
    rows: int = 0
    layout: int = 1


@dataclass(frozen=True)
class Snapshot:
    """What one commit says: the folders of all tables, and values."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    values: dict[str, Any] = field(default_factory=dict)

    def of(self, table: str, kind: str = ROWS) -> list[Part]:
        return [p for p in self.parts if p.table == table and p.kind == kind]


@dataclass(frozen=True)
class KeyedTable:
    """A unified table: its layout, the columns that a merge sets, and its rows before the first rewrite.

    ``begin`` gives the rows that were there before the shared folder; it is read until all of
    them have been written into buckets.
    """

    name: str
    layout: T.StructType
    values: tuple[str, ...]
    begin: Callable[[], DataFrame]
    # Earlier layouts of the table by number: the schema of their files, and how their rows become rows of today.
    older: dict[int, tuple[T.StructType, Callable[[DataFrame], DataFrame]]] = field(default_factory=dict)

    @property
    def layout_number(self) -> int:
        return max(self.older, default=0) + 1

    @property
    def changes(self) -> T.StructType:
        """Layout of changes: one merge time in place of the two that the table keeps, and their order."""
        own = [f for f in self.layout if f.name not in ("ingested_at", "updated_at")]
        return T.StructType([*own, T.StructField("merged_at", T.TimestampType()), T.StructField("change_id", T.LongType())])


def in_layout(rows: DataFrame, layout: T.StructType) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in layout])


class SharedTables:
    """Reads and writes the tables below ``root``. ``buckets`` counts for tables begun by this run."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._commits = self._path(f"{self.root}/_commits")
        self._jvm = jvm

    # ---------------------------------------------------------------- commits

    def head(self) -> Snapshot:
        """The newest commit; an empty one before the first."""
        fs = self._commits.getFileSystem(self._conf)
        if not fs.exists(self._commits):
            return Snapshot()
        names = [s.getPath().getName() for s in fs.listStatus(self._commits)]
        newest = max((n for n in names if n.endswith(".json")), default=None)
        if newest is None:
            return Snapshot()
        stream = fs.open(self._path(self._commits, newest))
        try:
            found = json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()
        return Snapshot(found["number"], tuple(Part(**p) for p in found["parts"]), found["values"])

    def commit(self, seen: Snapshot, parts: Iterable[Part], values: dict[str, Any]) -> Snapshot:
        """Make ``parts`` and ``values`` the state that follows ``seen``, unless another run was faster."""
        values = {**values, "buckets": seen.values.get("buckets", self.buckets)}
        new = Snapshot(seen.number + 1, tuple(parts), values)
        text = json.dumps({"number": new.number, "parts": [asdict(p) for p in new.parts], "values": values})
        draft = self._path(self._commits, f"draft-{uuid.uuid4().hex}")
        final = self._path(self._commits, f"{new.number:012d}.json")
        fs = self._commits.getFileSystem(self._conf)
        stream = fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf)
        options = self.spark.sparkContext._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            # Fails if the file is there: renaming replaces nothing.
            context.rename(fs.makeQualified(draft), fs.makeQualified(final), options)
        except Exception as error:
            if fs.exists(final):
                fs.delete(draft, False)
                raise Overtaken(f"commit {new.number} was made by another run") from error
            raise
        return new

    # ---------------------------------------------------------------- rows

    def write(self, table: str, rows: DataFrame, kind: str = ROWS) -> list[Part]:
        """Write rows of any key into a folder of their own. Not read by others until a commit names it."""
        folder, seen = f"{table}/{uuid.uuid4().hex}", Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.root}/{folder}")
        return [Part(table, folder, kind, rows=seen.get.get("rows", 0))]

    def read(self, parts: list[Part], layout: T.StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], layout)
        return self.spark.read.schema(layout).parquet(*[f"{self.root}/{p.folder}" for p in parts])

    # ---------------------------------------------------------------- keyed tables

    def bucket(self, seen: Snapshot) -> Column:
        return F.pmod(F.xxhash64(*KEYS), F.lit(seen.values.get("buckets", self.buckets))).cast("int")

    def write_keyed(self, seen: Snapshot, table: KeyedTable, rows: DataFrame, kind: str = CHANGES) -> list[Part]:
        """Write rows, or changes to them, into one folder per bucket that they touch."""
        return self._write_placed(table, self._placed(seen, rows), kind)

    def _placed(self, seen: Snapshot, rows: DataFrame) -> DataFrame:
        """Rows dealt out by ``bucket`` and ``piece``, both worked out from the key."""
        piece = F.pmod(F.shiftright(F.xxhash64(*KEYS), 32), F.lit(PIECES)).cast("int")
        return rows.withColumns({"bucket": self.bucket(seen), "piece": piece}).repartition("bucket", "piece")

    def _write_placed(self, table: KeyedTable, placed: DataFrame, kind: str) -> list[Part]:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        placed.drop("piece").write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        # Counted from the written files; one row per bucket.
        layout = T.StructType([T.StructField("bucket", T.IntegerType())])
        counts = self.spark.read.schema(layout).parquet(f"{self.root}/{folder}").groupBy("bucket").count().collect()
        return [Part(table.name, f"{folder}/bucket={r[0]}", kind, r[0], r[1], table.layout_number) for r in sorted(counts)]

    def _rows(self, table: KeyedTable, parts: list[Part]) -> DataFrame:
        """Rows of folders in whatever layout they were written, in the layout of today."""
        out = self.read([p for p in parts if p.layout == table.layout_number], table.layout)
        for number, (schema, upgrade) in table.older.items():
            if old := [p for p in parts if p.layout == number]:
                out = out.unionByName(in_layout(upgrade(self.read(old, schema)), table.layout))
        return out

    def keyed(self, seen: Snapshot, table: KeyedTable, touched: set[int] | None = None) -> DataFrame:
        """A keyed table as of a commit, or only its rows in the buckets ``touched``."""
        rows, changes = self._rows_and_changes(seen, table, touched)
        return rows if changes is None else in_layout(with_changes(rows, changes, table.values), table.layout)

    def _rows_and_changes(self, seen: Snapshot, table: KeyedTable, touched: set[int] | None) -> tuple[DataFrame, DataFrame | None]:
        here = lambda p: touched is None or p.bucket in touched
        if table.name in seen.values.get("bucketed", ()):
            rows = self._rows(table, [p for p in seen.of(table.name) if here(p)])
        else:
            rows = in_layout(table.begin(), table.layout)
            rows = rows if touched is None else rows.where(self.bucket(seen).isin(*sorted(touched)))
        changes = [p for p in seen.of(table.name, CHANGES) if here(p)]
        return rows, self.read(changes, table.changes) if changes else None

    def folded(self, seen: Snapshot, table: KeyedTable, everything: bool = False) -> Snapshot:
        """Rewrite the buckets of a table that have many changes, or all that have any or an older layout; not committed yet.

        The rows that a table began with are written into buckets, all at once, only if ``everything`` is asked for.
        """
        first = table.name not in seen.values.get("bucketed", ())
        rows, changes = ({b: 0 for b in range(seen.values.get("buckets", self.buckets))} for _ in range(2))
        for kind, counts in ((ROWS, rows), (CHANGES, changes)):
            for part in seen.of(table.name, kind):
                counts[part.bucket] += part.rows
        full = {b for b, n in changes.items() if n and (everything or n > FOLD_SHARE * rows[b])}
        full |= {p.bucket for p in seen.of(table.name) if everything and p.layout != table.layout_number}
        if first and not everything or not (first or full):
            return seen
        full = set(changes) if first else full
        stored, log = self._rows_and_changes(seen, table, None if first else full)
        if log is None:
            new = self.write_keyed(seen, table, stored, ROWS)
        else:
            placed = folded_in_place(self._placed(seen, beside_changes(stored, log)), ["bucket", "piece"], table.values)
            new = self._write_placed(table, placed, ROWS)
        kept = [p for p in seen.parts if p.table != table.name or p.bucket not in full]
        bucketed = sorted({*seen.values.get("bucketed", ()), table.name})
        return replace(seen, parts=(*kept, *new), values={**seen.values, "bucketed": bucketed})

    def merged_parts(self, seen: Snapshot, table: str, layout: T.StructType, small: int = SMALL_PART) -> Snapshot:
        """Put the small folders of a table that only grows into one; not committed yet.

        A folder larger than all smaller ones together stays as it is, and so do those above it. So a row
        is written again only once its folder at least doubles, not in every compaction.
        """
        few: list[Part] = []
        for part in sorted(seen.of(table), key=lambda p: p.rows):
            if part.rows >= small:
                break
            few.append(part)
        while len(few) > 1 and few[-1].rows > sum(p.rows for p in few[:-1]):
            few.pop()
        if len(few) < 2:
            return seen
        return replace(seen, parts=(*[p for p in seen.parts if p not in few], *self.write(table, self.read(few, layout))))
