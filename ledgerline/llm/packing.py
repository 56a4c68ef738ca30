"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import running_totals, stored, table

TOKENIZER_FILE = "word_bpe_49k.json"
# Shows whether a tokenizer treats the words of a text one by one.
PROBE = "Boats  on\tthe\nriver, and 12 more. (It's LATE)"
WORD_ROOM = 200 << 20  # bytes that a worker process may fill with the ids of words
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordIds(dict):
    """Token ids of white-space free words as little-endian 32-bit bytes, worked out once per word.

    A tokenizer that drops white space and never joins across it gives a text the ids of its
    words in a row, and one that lower-cases gives capitals the ids of small letters. ``by_word``
    and ``folds`` tell whether the tokenizer at hand does. The cache holds ``room`` bytes at most;
    words beyond it are encoded anew.
    """

    def __init__(self, tokenizer_json: str, room: int = WORD_ROOM):
        from tokenizers import Tokenizer

        self.encode, self.room = Tokenizer.from_str(tokenizer_json).encode, room
        parts = lambda *texts: [i for t in texts for i in self.whole(t)]
        self.by_word = self.whole(PROBE) == b"".join(self.whole(w) for w in PROBE.split()) and self.whole(" ") == b""
        self.folds = self.whole("WORD Boat") == self.whole("word boat") and parts("boat", ".") == parts("boat.") and parts("boat", ",") == parts("boat,")

    def whole(self, text: str) -> bytes:
        return array("I", self.encode(text, add_special_tokens=False).ids).tobytes()

    def text_ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split())) if self.by_word else self.whole(text)

    def __missing__(self, word: bytes) -> bytes:
        low = word.lower()
        if self.folds and word[-1:] in (b".", b",") and low[:-1].isalpha():
            ids = self[low[:-1]] + self[word[-1:]]
        elif self.folds and low != word and low.isalpha():
            ids = self[low]
        else:
            ids = self.whole(word.decode())
        # Two objects of some 40 bytes and a slot of the table come with every word.
        size = len(word) + len(ids) + 200
        if size <= self.room:
            self.room -= size
            self[word] = ids
        return ids


def token_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, word_room: int = WORD_ROOM
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut them into pieces of at most ``length`` tokens.

    Needs doc_id and text (null: empty, so the end id alone). Returns doc_id, start, length,
    ids_crc32 and doc_tokens. Only the span and checksum of a piece are kept, not its ids.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": f.read()})
    step, end = 4 * length, array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark reuses worker processes: buffers that earlier jobs left behind go back before the words take their place.
        pa.default_memory_pool().release_unused()
        # A worker process keeps its copy of the broadcast, and with it the words that earlier tasks have met.
        held = shared.value
        words = held.get("words") or held.setdefault("words", WordIds(held["tokenizer"], word_room))
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.text_ids(text.as_py() or "") + end
                for at in range(0, len(ids), step):
                    piece = ids[at: at + step]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=PIECES.replace(" long", "").split(", "))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_lengths(counts: dict[int, int], room: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths that fill sequences of ``room`` tokens, each with the number of sequences that use it.

    Takes the lengths from the longest down and puts each into the pattern with the most
    room left, that is the shortest pack so far; when even that has too little, new
    sequences are opened. Works on counts, so its cost depends on the number of lengths only.
    """
    open_: dict[int, list[tuple[int, list[int]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max(open_, default=0)
            if space < length:
                open_.setdefault(room - length, []).append((left, [length]))
                break
            n, pattern = open_[space].pop()
            used = min(n, left)
            if used < n:
                open_[space].append((n - used, pattern))
            if not open_[space]:
                del open_[space]
            open_.setdefault(space - length, []).append((used, [*pattern, length]))
            left -= used
    return [p for space in sorted(open_) for p in open_[space]]


def pack_pieces(pieces: DataFrame, room: int = 2048, name: str = "pack") -> DataFrame:
    """Give every piece (length 1 to ``room``) its sequence_id and its offset in that sequence.

    The histogram of lengths, at most ``room`` numbers, is packed on the driver. Each
    place of a pattern takes a run of the pieces of its length by rank, so the pieces
    find their sequence by a join on the length. Offsets leave no gap.
    """
    pieces = pieces.withColumn("_one", F.lit(1).cast("long"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places, taken, first = [], dict.fromkeys(counts, 0), 0
    for n, pattern in pack_lengths(counts, room):
        at = 0
        for length in pattern:
            places.append((length, taken[length], taken[length] + n, first - taken[length], at))
            taken[length] += n
            at += length
        first += n
    places = pieces.sparkSession.createDataFrame(
        places, "_length long, _from long, _to long, _shift long, offset long"
    )
    order = [c for c in pieces.columns if c not in ("length", "_one")]
    ranked = running_totals(pieces, ["length"], order, ["_one"], name)
    rank = F.col("_one_before")
    # The number of places depends on the histogram only, never on the number of pieces.
    return ranked.join(
        F.broadcast(places), (F.col("length") == F.col("_length")) & (rank >= F.col("_from")) & (rank < F.col("_to"))
    ).withColumn("sequence_id", rank + F.col("_shift")).drop("_one", "_one_before", "_length", "_from", "_to", "_shift")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, length: int = 2048
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens: one row per piece with its place."""
    return pack_corpus(table(spark, data_dir, "documents"), tokenizer_path, length)


def pack_corpus(
    docs: DataFrame, tokenizer_path: str | None = None, length: int = 2048, word_room: int = WORD_ROOM
) -> DataFrame:
    """As ``pack_documents``, for given documents. The tokenizer file defaults to the one in ``$TOKENIZER_DIR``.

    ``word_room`` bounds the memory for words already encoded; it changes the speed, never the result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = stored(token_pieces(docs, path, length, word_room=word_room), "pack_documents")
    return pack_pieces(pieces, length, "pack_documents").select(*[c.split()[0] for c in PIECES.split(", ")], "sequence_id", "offset")
