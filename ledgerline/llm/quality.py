"""Quality selection by importance resampling on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import running_totals, stored, table, text_blocks, uniform
from ledgerline.llm.shingles import BASE, BLANK, LOWER, Powers, mixed, word_hashes

BUCKETS = 1 << 17  # for word shapes, and as many for letters
WORD_BUCKETS = 1 << 19
WORDS, LETTERS, GRAMS = BUCKETS, BUCKETS + WORD_BUCKETS, 2 * BUCKETS + WORD_BUCKETS
SURE = 1.5  # standard errors by which a word or letter run must stand out to count
LABELLED_ROWS = 20_000
PRIOR_SHARE = 0.05
LEAST, MOST = -2.0, 1.0  # what one n-gram can add to a document's log weight
WORDLESS = -1000.0


def _shape_classes() -> np.ndarray:
    """One byte for capitals, small letters (all of other scripts too), digits and blanks; punctuation as it is."""
    classes = np.arange(256, dtype=np.uint8)
    for members, sign in ((range(128, 256), "a"), (range(97, 123), "a"), (range(65, 91), "A"), (range(48, 58), "0")):
        classes[list(members)] = ord(sign)
    classes[BLANK] = 32
    return classes


SHAPES = _shape_classes()


def shape_grams(raw: np.ndarray, bounds: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shapes of some texts, one per word, and where each text's begin.

    One is the shape of a word and of the one after it (runs of capitals, small
    letters and digits, and the punctuation between them), and whether the three words
    from here on occur for at least the third time. It tells prose from tables, shouting,
    littered and looping text, and takes no side on what a text is about.
    """
    words, firsts = word_hashes(raw, bounds, powers)
    if not len(words):
        return np.empty(0, np.int64), firsts
    classes = SHAPES[raw]
    keep = np.ones(len(raw), bool)
    keep[1:] = classes[1:] != classes[:-1]
    keep[bounds[(bounds > 0) & (bounds < len(raw))]] = True
    # 128 and above keep capitals apart, which word hashes fold.
    short = np.where(classes[keep] == ord("A"), np.uint8(200), classes[keep])
    shapes, _ = word_hashes(short, np.concatenate([[0], np.cumsum(keep)])[bounds], powers)
    after = np.append(shapes[1:], np.uint64(0))
    after[firsts[1:][firsts[1:] > firsts[:-1]] - 1] = 0
    triples = words.copy()
    triples[:-2] = mixed(mixed(words[:-2] * BASE + words[1:-1]) * BASE + words[2:])
    again = np.zeros(len(words), np.uint64)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a > 4:
            order = np.argsort(triples[a: b - 2], kind="stable")
            own = triples[a: b - 2][order]
            again[a + order[2:]] = own[2:] == own[:-2]
    return (mixed(shapes * BASE + after + again) % np.uint64(BUCKETS)).astype(np.int64), firsts


def word_grams(raw: np.ndarray, bounds: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and pairs of adjacent words of some texts, two entries per word, and where each text's begin."""
    words, firsts = word_hashes(raw, bounds, powers)
    pairs = words.copy()
    pairs[:-1] = mixed(words[:-1] * BASE + words[1:])
    pairs[firsts[1:][firsts[1:] > firsts[:-1]] - 1] = 0
    both = np.stack([words, pairs], axis=1).ravel()
    return (both % np.uint64(WORD_BUCKETS)).astype(np.int64) + WORDS, 2 * firsts


def letter_grams(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed runs of three bytes, one that ends at each byte; A-Z count as a-z."""
    last = LOWER[raw].astype(np.uint32)
    starts = bounds[:-1][bounds[:-1] < len(raw)]
    runs, before = last.copy(), last
    for shift in (8, 16):
        before = np.concatenate([before[:1], before[:-1]])
        before[starts] = 0
        runs |= before << np.uint32(shift)
    return ((runs * np.uint32(0x9E3779B1)) >> np.uint32(15)).astype(np.int64) + LETTERS


def document_grams(raw: np.ndarray, bounds: np.ndarray, powers: Powers) -> list[tuple[np.ndarray, np.ndarray]]:
    """All hashed n-grams of some texts, by kind: shapes, words with pairs of words, letters."""
    return [shape_grams(raw, bounds, powers), word_grams(raw, bounds, powers), (letter_grams(raw, bounds), bounds)]


def importance_model(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram's probability in target text and in all text.

    ``docs`` (id, text) is counted whole. The target's documents are those named in
    ``target_ids`` (id), of which at most about ``LABELLED_ROWS`` are used. Target
    probabilities are smoothed towards those of all text with a weight of
    ``PRIOR_SHARE``, so rare ones stay neutral.

    Words and letters are counted once per document, and count only as far as their
    share of target documents differs from the expected one by more than ``SURE`` standard
    errors. So neither a rare word nor the topics that happen to be labelled decide.
    """
    target = target_ids.where("id IS NOT NULL").distinct()
    share = LABELLED_ROWS / max(1, target.count())
    target = target.where(uniform("id", seed=3) < share).withColumn("wanted", F.lit(True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the documents.
        powers, counts = Powers(), np.zeros((2, GRAMS + 1), np.int64)
        for batch in batches:
            wanted = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for first, n, raw, bounds in text_blocks(batch.column(0)):
                own = wanted[first: first + n]
                counts[:, GRAMS] += n, own.sum()
                (shapes, firsts), *others = document_grams(raw, bounds, powers)
                counts[0, :BUCKETS] += np.bincount(shapes, minlength=BUCKETS)
                counts[1, :BUCKETS] += np.bincount(shapes[np.repeat(own, np.diff(firsts))], minlength=BUCKETS)
                for grams, firsts in others:
                    once = np.sort(np.repeat(np.arange(n) * GRAMS, np.diff(firsts)) + grams)
                    text, gram = np.divmod(once[np.diff(once, prepend=-1) > 0], GRAMS)
                    np.add.at(counts[0], gram, 1)
                    np.add.at(counts[1], gram[own[text]], 1)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, counts[0][seen], counts[1][seen])], names=["gram", "n", "t"])

    # The sample's ids are bounded by LABELLED_ROWS, the counts by GRAMS.
    counted = docs.join(F.broadcast(target), "id", "left").select("text", "wanted").mapInArrow(count, "gram long, n long, t long")
    rows = counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("t").alias("t")).toArrow()
    counts = np.zeros((2, GRAMS + 1))
    counts[:, rows["gram"].to_numpy()] = rows["n"].to_numpy(), rows["t"].to_numpy()
    everywhere, wanted = counts[0, :BUCKETS] + 0.5, counts[1, :BUCKETS]
    share_all = everywhere / everywhere.sum()
    prior = 1 + PRIOR_SHARE * wanted.sum()
    shapes = np.log((wanted + prior * share_all) / (wanted.sum() + prior) / share_all)
    expected = counts[0, BUCKETS:GRAMS] * counts[1, GRAMS] / max(1, counts[0, GRAMS]) + 0.5
    ratio = np.log((counts[1, BUCKETS:GRAMS] + 0.5) / expected)
    clear = np.sign(ratio) * np.maximum(0, np.abs(ratio) - SURE / np.sqrt(expected))
    return np.clip(np.concatenate([shapes, clear]), LEAST, MOST)


def log_weights(docs: DataFrame, model: np.ndarray, with_text: bool = False) -> DataFrame:
    """(id, log_weight): how much likelier the target's model makes each whole text than the model of all text.

    ``with_text`` adds the text, so that ``id`` need not carry a second copy of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            found = []
            for _, _, raw, bounds in text_blocks(batch.column(1)):
                weight = np.zeros(len(bounds) - 1)
                kinds = document_grams(raw, bounds, powers)
                for grams, firsts in kinds:
                    total = np.concatenate([[0.0], np.cumsum(shared.value[grams])])
                    weight += total[firsts[1:]] - total[firsts[:-1]]
                found.append(np.where(np.diff(kinds[0][1]) > 0, weight, WORDLESS))
            weights = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), weights, batch.column(1)][:len(names)], names=names)

    found = T.StructType([docs.schema["id"], T.StructField("log_weight", T.DoubleType())])
    if with_text:
        found = found.add(docs.schema["text"])
    names = found.names
    return docs.select("id", "text").mapInArrow(weigh, found)


def draw_key(*tie: str) -> Column:
    """Log weight plus Gumbel noise fixed by ``tie``: the largest keys are a sample without replacement by weight."""
    return F.col("log_weight") - F.log(-F.log(uniform(*tie, seed=29)))


def least_key(weighed: DataFrame, name: str = "quality") -> float:
    """The key from which on rows (log_weight, key) are drawn.

    As many are drawn as the table is expected to hold of the target's kind: the sum of
    the weights, none counting more than 1.
    """
    wanted = weighed.agg(F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()[0]
    if not wanted or round(wanted) < 1:
        return float("inf")
    ranked = weighed.select((-F.col("key")).alias("down"), F.lit(1).cast("long").alias("one"))
    last = running_totals(ranked, [], ["down"], ["one"], name).where(F.col("one_before") == round(wanted) - 1).first()
    return -last["down"]


def _good(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1").select(F.col("doc_id").alias("id"))


def select_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents that read like those labelled as good: doc_id, log_weight, key and kept for every document.

    The draw favours documents by importance weight; clear cases do not depend on its noise.
    Texts without words are never worth more than the rest. Rows that repeat share their fate.
    """
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    model = importance_model(docs, _good(table(spark, data_dir, "labels")))
    keyed = docs.select(F.struct("id", F.xxhash64("id", "text").alias("tie")).alias("id"), "text")
    weighed = log_weights(keyed, model).withColumn("key", draw_key("id.tie"))
    weighed = stored(weighed.select(F.col("id.id").alias("doc_id"), "log_weight", "key"), "select_documents")
    return weighed.withColumn("kept", F.col("key") >= least_key(weighed, "select_documents"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the draw keeps, with their own columns. Without any label of a good document, all stay."""
    good = _good(labels)
    if good.isEmpty():
        return docs
    model = importance_model(docs.select(F.col("doc_id").alias("id"), "text"), good)
    tie = F.xxhash64("doc_id", "text").alias("tie")
    weighed = log_weights(docs.select(tie.alias("id"), "text"), model).withColumn("key", draw_key("id"))
    cut = least_key(stored(weighed.select("log_weight", "key"), "good_documents"), "good_documents")
    others = F.struct("*").dropFields("text").alias("row")
    rows = log_weights(docs.select(F.struct(others, tie).alias("id"), "text"), model, with_text=True)
    columns = [F.col("text") if c == "text" else F.col("id.row").getField(c).alias(c) for c in docs.columns]
    return rows.where(draw_key("id.tie") >= cut).select(*columns)
