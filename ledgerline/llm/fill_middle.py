"""Fill-in-the-middle training texts, cut by an indexable skip list."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import table

FAN = 16
BATCH_CHARS = 4 << 20
CUT = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class MiddleForm:
    """Which texts are cut, and how the parts are marked.

    ``unit`` is the pattern of the units that a cut may fall between; without one every code
    point is a unit. A unit reaches to the start of the next match, and the first one begins
    with the text. Shares are in percent: ``plain`` of all texts stay whole, ``suffix_first``
    of the others begin with their suffix.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain: int = 10
    suffix_first: int = 20
    unit: str | None = None
    seed: int = 1


class SkipList:
    """The units of a text in order, with express lanes above them.

    A node carries two widths: how many units it passes, and how many code points. Each node
    of a lane passes what ``FAN`` nodes of the lane below pass together.
    """

    def __init__(self, code_points: np.ndarray):
        units = np.broadcast_to(np.int64(1), len(code_points))
        self.lanes = [(units, code_points)]
        while len(units) > FAN:
            firsts = np.arange(0, len(units), FAN)
            units, code_points = np.add.reduceat(units, firsts), np.add.reduceat(code_points, firsts)
            self.lanes.append((units, code_points))

    def code_points_before(self, rank: int) -> int:
        """Where the unit of this rank begins: descend from the top lane, on each as far as the rank allows."""
        at = passed = offset = 0
        for units, code_points in reversed(self.lanes):
            at *= FAN
            while at < len(units) and passed + units[at] <= rank:
                passed += int(units[at])
                offset += int(code_points[at])
                at += 1
        return offset


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit of a text (see :class:`MiddleForm`)."""
    if unit is None:
        return np.broadcast_to(np.int64(1), len(text))
    starts = [m.start() for m in unit.finditer(text)]
    return np.diff([0, *starts[1:], len(text)]) if text else np.empty(0, np.int64)


def fill_in_middle(docs: DataFrame, how: MiddleForm | None = None) -> DataFrame:
    """Move the middle of most texts to their end, so that a model learns to fill gaps.

    ``docs`` has id and text; other columns are left out. Two units, drawn by id and seed, cut
    a text into prefix, middle and suffix; either may be empty. Returns id, n (units), form,
    prefix_chars, middle_chars (code points) and output:

    - ``psm``: the marked prefix, suffix and middle;
    - ``spm``: the marked suffix, prefix and middle;
    - ``plain``: the text as it is, with no part lengths. Empty and null texts are plain, and so
      are texts that hold one of the marks, which could not be told from those set here.

    Rows that repeat are cut alike; a null id draws as an empty one.
    """
    how = how or MiddleForm()

    def draw(doc_id: object) -> list[int]:
        digest = sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return [int(digest[at: at + 8], 16) for at in (0, 8, 16, 24)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = re.compile(how.unit) if how.unit else None
        names = ["id", *[c.split()[0] for c in CUT.split(", ")]]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            rows: list[tuple] = []
            first = held = 0

            def done(last: int) -> pa.RecordBatch:
                columns = zip(*rows) if rows else [()] * 5
                made = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                return pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *made], names=names)

            for i, doc_id in enumerate(batch.column(0)):
                text = batch.column(1)[i].as_py() or ""
                units = SkipList(unit_widths(text, unit))
                n = len(units.lanes[0][0])
                one, other, plain, suffix_first = draw(doc_id.as_py())
                if not text or plain % 100 >= 100 - how.plain or any(m in text for m in (how.prefix, how.suffix, how.middle)):
                    rows.append((n, "plain", None, None, text))
                else:
                    a, b = (units.code_points_before(r) for r in sorted((one % (n + 1), other % (n + 1))))
                    parts = [how.prefix + text[:a], how.suffix + text[b:]]
                    form = "spm" if suffix_first % 100 < how.suffix_first else "psm"
                    output = "".join([*(parts if form == "psm" else parts[::-1]), how.middle, text[a:b]])
                    rows.append((n, form, a, b - a, output))
                held += len(text)
                if held > BATCH_CHARS:
                    yield done(i + 1)
                    rows, first, held = [], i + 1, 0
            yield done(len(batch.column(0)))

    return docs.select("id", "text").mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, {CUT}")


def restored_text(output: Column, form: Column, how: MiddleForm | None = None) -> Column:
    """The text that an ``output`` of :func:`fill_in_middle` was made from."""
    how = how or MiddleForm()
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in (how.prefix, how.suffix, how.middle)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
    )


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for gap filling, with checksums of the output and of the text put together again."""
    cut = fill_in_middle(table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text"))
    return cut.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
