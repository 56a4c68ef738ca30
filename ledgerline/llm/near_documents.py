"""Near-duplicate documents by MinHash bands, odd sketches and a check of the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, table, text_blocks
from ledgerline.llm.components import connected_components
from ledgerline.llm.shingles import Powers, mixed, shingle_sets, word_hashes

BANDS, BAND_ROWS = 24, 4
SAMPLES = BANDS * BAND_ROWS
BINS = 8192  # hash ranges whose least shingles the sketch folds
SKETCH_BITS = 4096
CHUNK_ROWS = 512
STACK = 32
MEMBER = np.dtype([("id", "<i8"), ("group", "<i8"), ("n", "<i8"), ("bands", "<i8", (BANDS,)), ("sketch", "<u8", (SKETCH_BITS // 64,))])


def most_odd_bits(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """Bits in which the odd sketches of two similar sets, with so many shingles together, may differ.

    The exclusive-or of two sketches has about as many bits as there are samples that
    only one side has. Their number at the asked similarity follows from the sizes of the
    sets. Four standard deviations are allowed for the choice of samples and for samples
    that fall on one bit.
    """
    load = shingles / ((1 + similarity) * BINS)
    filled = 1 - np.exp(-load)
    single = BINS * filled * (1 - similarity) * (2 - np.exp(-load * (1 + similarity) / 2))
    x = 4 * single / SKETCH_BITS
    spread = 2 * single * filled + SKETCH_BITS / 4 * (1 - np.exp(-x) * (1 + x))
    return SKETCH_BITS / 2 * (1 - np.exp(-x / 2)) + 4 * np.sqrt(spread) + 1


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a 128-bit hash of the shingle set, MinHash band keys, and the odd sketch.

    The bands come from ``SAMPLES`` hash functions. The sketch takes more samples, the
    least shingle of each of ``BINS`` hash ranges, and holds one parity bit per position:
    each sample flips the bit it falls on, so samples that two documents share cancel in
    the exclusive-or.
    """
    factors = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
    band = mixed(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32))

    def sample(sets: np.ndarray) -> np.ndarray:
        least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
        multiply, low, high = factors.astype(np.uint32)[:, None], sets.astype(np.uint32), (sets >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(sets), 4096):
            mix = low[at: at + 4096] * multiply
            mix ^= high[at: at + 4096]
            mix *= multiply
            np.minimum(least, mix.min(axis=1), out=least)
        return least

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            sizes, hashes, samples, sketches = [], [], [], []
            for _, _, raw, bounds in text_blocks(batch.column(1)):
                for own in shingle_sets(*word_hashes(raw, bounds, powers), words):
                    sizes.append(len(own))
                    hashes.append((own.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(own)) if len(own) else 0))
                    samples.append(sample(own))
                    ranges = own // np.uint64((1 << 64) // BINS)
                    least = own[np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1]]))] if len(own) else own
                    odd = np.bincount((mixed(least) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                    sketches.append(np.packbits(odd.astype(np.uint8)).tobytes())
            n = len(sizes)
            least = np.array(samples, np.uint64).reshape(n, SAMPLES)
            keys = np.repeat(band[None, :], n, axis=0)
            for r in range(BAND_ROWS):
                keys = mixed(keys ^ least[:, r::BAND_ROWS])
            pair = np.array(hashes, np.uint64).reshape(n, 2).view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]), bands, pa.array(sketches, pa.binary())],
                names=["id", "n_shingles", "h1", "h2", "bands", "sketch"],
            )

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(
        sign, "id long, n_shingles long, h1 long, h2 long, bands array<long>, sketch binary"
    )


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles): the whole sorted shingle set of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for first, n, raw, bounds in text_blocks(batch.column(1)):
                sets = list(shingle_sets(*word_hashes(raw, bounds, powers), words))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))],
                    names=["id", "shingles"],
                )

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(read, "id long, shingles array<long>")


def agreeing_pairs(pairs: DataFrame, similarity: float) -> DataFrame:
    """Of pairs (a, b, a_n, b_n, a_sketch, b_sketch), the (a, b) whose sketches leave room for the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in (4, 5))
            differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
            both = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            yield batch.select([0, 1]).filter(pa.array(differ <= most_odd_bits(both, similarity)))

    return pairs.select("a", "b", "a_n", "b_n", "a_sketch", "b_sketch").mapInArrow(check, "a long, b long")


def agreeing_members(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different groups that share a band and whose sketches leave room for the similarity.

    ``members`` has band, chunks (among how many chunks the band is dealt), id, group, n,
    bands and sketch. Chunks of a band are compared two by two inside tasks; only pairs
    that pass come out, each from the first band it shares. Every two stacks of ``STACK`` chunks
    meet in a piece of work of their own, so a crowded band is shared by many tasks.
    """
    body = F.struct("id", "group", "n", "bands", "sketch")
    slice_ = F.pmod(F.xxhash64("id"), "chunks").alias("slice")
    packed = stored(members.groupBy("band", "chunks", slice_).agg(F.collect_list(body).alias("rows")), "agreeing_members")
    stack, last = F.floor(F.col("slice") / STACK), F.floor((F.col("chunks") - 1) / STACK)
    low = packed.select("band", "slice", "rows", stack.alias("low"), F.explode(F.sequence(stack, last)).alias("high"))
    high = packed.select("band", F.col("slice").alias("b_slice"), F.col("rows").alias("b_rows"), F.explode(F.sequence(F.lit(0).cast("long"), stack)).alias("low"), stack.alias("high"))
    tiles = low.join(high, ["band", "low", "high"]).where("slice <= b_slice")

    def matrix(rows: list[dict]) -> np.ndarray:
        out = np.zeros(len(rows), MEMBER)
        for name in ("id", "group", "n", "bands"):
            out[name] = [r[name] for r in rows]
        out["sketch"] = np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint64).reshape(len(rows), -1)
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in range(batch.num_rows):
                band, own, other = (batch.column(c)[t].as_py() for c in (0, 1, 2))
                a, b = matrix(own), matrix(other)
                differ = np.zeros((len(a), len(b)), np.int32)
                for word in range(a["sketch"].shape[1]):
                    differ += np.bitwise_count(a["sketch"][:, word, None] ^ b["sketch"][:, word])
                near = differ <= most_odd_bits(a["n"][:, None] + b["n"], similarity)
                i, j = np.nonzero(near & (a["group"][:, None] != b["group"]))
                shared = a["bands"][i] == b["bands"][j]
                first = a["bands"][i, shared.argmax(axis=1)] == band
                low, high = np.minimum(a["id"][i], b["id"][j])[first], np.maximum(a["id"][i], b["id"][j])[first]
                yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], names=["a", "b"])

    return tiles.select("band", "rows", "b_rows").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, name: str = "near_documents") -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    ``docs`` has id (long) and text. Documents of equal sets form a class and are compared
    once. Class representatives that share a MinHash band are candidates; odd sketches turn
    most unlike pairs away, and the rest are confirmed on the full shingle sets. A crowded
    band is not expanded into all its pairs: first every member is held against one member
    picked for that band. Where a band's members are then still in different groups, their
    sketches are compared chunk by chunk, and only pairs that pass are written out. No group is lost. Returns one row per input row: id,
    n_shingles, component_id (smallest id reachable) and kept (id = component_id). A text
    without words links with nothing; a row without an id joins its group but gives it no name.
    """
    signed = stored(signatures(docs, words), name)
    classes = stored(
        signed.where("n_shingles > 0").groupBy("h1", "h2").agg(
            F.min("id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
            F.first("n_shingles").alias("n")
        ).where("first_id IS NOT NULL"), name,
    )
    sketches = classes.select("first_id", "sketch", "n")
    spread = classes.select(F.explode("bands").alias("band"), F.col("first_id").alias("id"))
    crowded = stored(spread.join(spread.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"), name)
    # The member with the most company over all its bands is the likeliest original of the others.
    company = crowded.groupBy("id").agg(F.sum("n").alias("company"))
    picked = crowded.join(company, "id").groupBy("band").agg(F.max_by("id", F.struct("company", F.xxhash64("id"))).alias("pick"))
    shared = stored(crowded.drop("n").join(picked, "band"), name)

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = stored(pairs, name)
        wanted = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
        sets = stored(full_sets(docs.join(wanted, "id", "left_semi"), words), name)
        both = F.size(F.array_intersect("set_a", "set_b"))
        return stored(
            likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent).select("a", "b"), name,
        )

    first = shared.select(F.col("id").alias("a"), F.col("pick").alias("b")).where("a <> b").distinct()
    first = first.join(sketches.toDF("a", "a_sketch", "a_n"), "a").join(sketches.toDF("b", "b_sketch", "b_n"), "b")
    links = confirmed(agreeing_pairs(first, percent / 100))
    groups = connected_components(links, name)
    # Only bands whose members are still in different groups can hold more links.
    labelled = shared.join(groups, F.col("id") == F.col("node"), "left").select("band", "id", F.coalesce("component", "id").alias("group"))
    open_ = labelled.groupBy("band").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    open_ = open_.where("low < high AND n > 2").select("band", F.ceil(F.col("n") / CHUNK_ROWS).alias("chunks"))
    members = labelled.join(open_, "band").join(classes.select(F.col("first_id").alias("id"), "n", "bands", "sketch"), "id")
    more = agreeing_members(members, percent / 100)
    found = confirmed(more)
    if not found.isEmpty():
        groups = connected_components(links.union(found), name)
    named = classes.select("h1", "h2", "first_id").join(groups, F.col("first_id") == F.col("node"), "left").select(
        "h1", "h2", F.coalesce("component", "first_id").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return signed.select("id", "n_shingles", "h1", "h2").join(named, ["h1", "h2"], "left").select(
        "id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, component.isNull()).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 of 100 of their two-word shingles."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicate_groups(docs, words=2, name="near_duplicate_documents").withColumnRenamed("id", "doc_id")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays, with all its columns.

    Rows that repeat a doc_id and its text are one document. Rows without a doc_id, and
    different texts that share one, are told apart by their text; they stay only if their
    group has no other document.
    """
    by_text = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    texts = docs.select("doc_id", F.xxhash64("text").alias("t")).where("doc_id IS NOT NULL").distinct()
    several = stored(texts.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_several")), "distinct_documents")
    own = F.when(F.col("doc_id").isNull() | F.col("_several").isNotNull(), by_text).otherwise(F.col("doc_id"))
    keyed = docs.select(F.struct("*").alias("_row"), "doc_id", "text").join(several, F.col("doc_id") == F.col("_several"), "left")
    keyed = keyed.select("_row", own.alias("id"), "text")
    judged = stored(near_duplicate_groups(keyed.select("id", "text"), name="distinct_documents"), "distinct_documents")
    # What goes is a share of all documents, too many to send to every task: the texts are dealt by id at any size.
    gone = judged.where("NOT kept").select("id").distinct().hint("merge")
    repeated = judged.groupBy("id").count().where("count > 1").select("id")
    left = keyed.join(gone, "id", "left_anti")
    if repeated.isEmpty():
        return left.select("_row.*")
    single = left.join(repeated, "id", "left_semi").dropDuplicates(["id"])
    return left.join(repeated, "id", "left_anti").select("_row.*").union(single.select("_row.*"))
