"""Language identification by prediction by partial matching on bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import table, text_blocks, uniform

ORDER = 4
TRAINING_CHARS = 1_000_000
UNKNOWN = "und"
RUN_BYTES, RUN_BITS = 32, 16.0
SET_ASIDE = 5  # one in so many sampled texts is not learned from, but shows what a text in its language needs
EXCESS_RATE, LEAST_EXCESS = 1.3, 256.0
WORD_CHARACTER = re.compile(r"[^\W\d_]")
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ContextTrees:
    """Frozen code lengths in bits: for each stored context and next byte, one value per language.

    ``costs[k]`` and ``escapes[k]`` belong to contexts of k bytes. Keys are the bytes read
    as one number; tables are open-addressed, so that whole texts are looked up at once.
    ``limits`` has two numbers per language: a text in it needs at most so many bits per
    byte, and so many more in all.
    """

    languages: list[str]
    costs: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray | None = None


def _hash_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Open-addressed table of at least twice the keys; key + 1 marks a taken slot."""
    bits = max(4, int(2 * len(keys)).bit_length())
    slots = np.zeros(1 << bits, np.uint64)
    filled = np.zeros((1 << bits, values.shape[1]), np.float32)
    at, left = (keys * SPREAD) >> np.uint64(64 - bits), np.arange(len(keys))
    while len(left):
        free = slots[at[left]] == 0
        slots[at[left[free]]] = keys[left[free]] + np.uint64(1)
        won = slots[at[left]] == keys[left] + np.uint64(1)
        filled[at[left[won]]] = values[left[won]]
        left = left[~won]
        at[left] = (at[left] + np.uint64(1)) & np.uint64((1 << bits) - 1)
    return slots, filled


def _find(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Slot of each key, or -1."""
    last = np.uint64(len(slots) - 1)
    at = (keys * SPREAD) >> np.uint64(65 - len(slots).bit_length())
    held = slots[at]
    found = np.where(held == keys + np.uint64(1), at.astype(np.int64), -1)
    left = np.flatnonzero((found < 0) & (held != 0))
    while len(left):
        at[left] = (at[left] + np.uint64(1)) & last
        held = slots[at[left]]
        hit = held == keys[left] + np.uint64(1)
        found[left[hit]] = at[left[hit]]
        left = left[~hit & (held != 0)]
    return found


def _windows(raw: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes up to each position as one number; positions before the start count as 0."""
    key = np.zeros(len(raw), np.uint64)
    for back in range(length - 1, -1, -1):
        key <<= np.uint64(8)
        key[back:] |= raw[: len(raw) - back]
    return key


def context_trees(texts: dict[str, bytes], order: int = ORDER) -> ContextTrees:
    """Learn one tree per language from text in which each document begins with ``order`` zero bytes.

    A context seen n times with d different next bytes gives a byte seen c times the share
    c / (n + d), and escape to the next shorter context the share d / (n + d). A context
    not seen costs no escape. Below the empty context all 256 bytes cost 8 bits.
    """
    languages = sorted(texts)
    counted = [np.frombuffer(texts[x], np.uint8) for x in languages]
    costs, escapes = [], []
    known, shorter = np.arange(256, dtype=np.uint64), np.full((256, len(languages)), 8.0)
    for k in range(order + 1):
        grams = [np.unique(_windows(raw, k + 1)[raw > 0], return_counts=True) for raw in counted]
        keys = np.unique(np.concatenate([g for g, _ in grams]))
        contexts = np.unique(keys >> np.uint64(8))
        inside = np.searchsorted(contexts, keys >> np.uint64(8))
        value, leave = np.zeros((len(keys), len(languages))), np.zeros((len(contexts), len(languages)))
        suffix = keys & np.uint64((1 << 8 * k) - 1) if k else keys
        for i, (gram, count) in enumerate(grams):
            n = np.zeros(len(keys))
            n[np.searchsorted(keys, gram)] = count
            total, kinds = np.bincount(inside, n, len(contexts)), np.bincount(inside, n > 0, len(contexts))
            seen = total > 0
            leave[seen, i] = np.log2((total + kinds)[seen] / kinds[seen])
            below = shorter[np.searchsorted(known, suffix), i]
            with np.errstate(divide="ignore", invalid="ignore"):
                value[:, i] = np.where(n > 0, np.log2((total + kinds)[inside] / n), leave[inside, i] + below)
        costs.append(_hash_table(keys, value))
        escapes.append(_hash_table(contexts, leave))
        known, shorter = keys, value
    return ContextTrees(languages, costs, escapes)


def code_lengths(trees: ContextTrees, raw: np.ndarray) -> np.ndarray:
    """Bits that each byte of ``raw`` costs in each language, given the bytes before it."""
    out = np.zeros((len(raw), len(trees.languages)), np.float32)
    left = np.arange(len(raw))
    for k in range(len(trees.costs) - 1, -1, -1):
        keys = _windows(raw, k + 1)[left] if k + 1 < len(trees.costs) else _windows(raw, k + 1)
        slots, values = trees.costs[k]
        at = _find(slots, keys)
        hit = at >= 0
        if hit.all() and len(left) == len(raw):
            return values[at]
        out[left[hit]] += values[at[hit]]
        left, keys = left[~hit], keys[~hit]
        if not len(left):
            return out
        slots, values = trees.escapes[k]
        at = _find(slots, keys >> np.uint64(8))
        inside = at >= 0
        out[left[inside]] += values[at[inside]]
    out[left] += 8.0
    return out


def run_costs(trees: ContextTrees, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each run of ``RUN_BYTES`` of some texts costs in each language, and where each text's runs begin.

    Runs are counted from the start of their text, so its costs do not depend on the texts around it.
    """
    n = len(bounds) - 1
    # Zero bytes between the texts keep each from serving as context of the next.
    gaps = (np.arange(n) + 1) * ORDER
    apart = np.zeros(len(raw) + (n + 1) * ORDER, np.uint8)
    apart[np.arange(len(raw)) + np.repeat(gaps, np.diff(bounds))] = raw
    firsts = np.concatenate([[0], np.cumsum(-(-np.diff(bounds) // RUN_BYTES))])
    if not firsts[-1]:
        return np.zeros((0, len(trees.languages))), firsts
    starts = np.arange(firsts[-1]) * RUN_BYTES + np.repeat(bounds[:-1] + gaps - firsts[:-1] * RUN_BYTES, np.diff(firsts))
    ends = np.minimum(starts + RUN_BYTES, np.repeat(bounds[1:] + gaps, np.diff(firsts)))
    cuts = np.unique(np.concatenate([starts, ends]))
    return np.add.reduceat(code_lengths(trees, apart), cuts, axis=0, dtype=np.float64)[np.searchsorted(cuts, starts)], firsts


def text_sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the rows of each text; 0 for a text without any."""
    out = np.zeros((len(firsts) - 1, *values.shape[1:]))
    some = np.diff(firsts) > 0
    if some.any():
        out[some] = np.add.reduceat(values, firsts[:-1][some], axis=0)
    return out


def has_letter(text: str | None) -> bool:
    return any(m.group().isalpha() for m in WORD_CHARACTER.finditer(text or ""))


def text_limits(trees: ContextTrees, aside: dict[str, list[bytes]]) -> np.ndarray:
    """What texts that were not learned from need in their language, with room for names, numbers and codes.

    The rate is ``EXCESS_RATE`` times the usual one; the bits allowed beyond it are twice
    what all but a hundredth of the texts need. No limit without such texts.
    """
    limits = np.full((len(trees.languages), 2), np.inf)
    for i, lang in enumerate(trees.languages):
        texts = aside.get(lang)
        if texts:
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
            runs, firsts = run_costs(trees, np.frombuffer(b"".join(texts), np.uint8), bounds)
            bits, size = text_sums(runs.min(axis=1), firsts), np.diff(bounds)
            rate = EXCESS_RATE * np.median(bits / size)
            limits[i] = rate, max(LEAST_EXCESS, 2 * np.quantile(bits - rate * size, 0.99))
    return limits


def learn_languages(docs: DataFrame, chars: int = TRAINING_CHARS) -> ContextTrees | None:
    """Fit the trees on whole labelled texts (id, text, lang), about ``chars`` characters per language.

    Texts are taken in an order drawn by id, which is the same in every run, until a
    language has enough. Each language has one text at least, however long. Some are set
    aside to find the ``limits``. None if no text has a label.
    """
    labelled = docs.select("id", "text", "lang", uniform("id", seed=5).alias("place")).where("lang IS NOT NULL AND text <> ''")
    # Places are summed up in steps of 4 %, at most some 850 a language.
    steps = labelled.groupBy("lang", F.floor(F.log2("place") * 16).alias("step")).agg(
        F.sum(F.length("text")).alias("size"), F.max("place").alias("last")
    )
    taken: dict[str, int] = {}
    last: dict[str, float] = {}
    for row in steps.orderBy("lang", "step").collect():
        if taken.get(row.lang, 0) < chars:
            taken[row.lang] = taken.get(row.lang, 0) + row.size
            last[row.lang] = row.last
    if not last:
        return None
    ends = docs.sparkSession.createDataFrame(list(last.items()), "lang string, last double")
    sample = labelled.join(F.broadcast(ends), "lang").where("place <= last")
    texts: dict[str, list[bytes]] = {}
    for lang, text in sample.select("lang", F.lower("text")).orderBy("id").collect():
        texts.setdefault(lang, []).append(text.replace("\0", " ").encode())
    aside = {k: v[SET_ASIDE - 1:: SET_ASIDE] for k, v in texts.items()}
    learned = {k: b"".join(b"\0" * ORDER + x for i, x in enumerate(v, 1) if i % SET_ASIDE) for k, v in texts.items()}
    trees = context_trees(learned)
    trees.limits = text_limits(trees, aside)
    return trees


def predict_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Language of each text: the one whose tree codes the text in the fewest bits, passages in other languages aside.

    ``docs`` has id and text. Returns id, lang_pred, score, the posterior probability of the
    language when all are equally likely beforehand, and ``fits``, whether the text needs no more
    bits than texts in the learned languages do. Ties go to the first language in code-point
    order. Texts that are null or have no letter get ``und``, score 0 and do not fit. Case does
    not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees and (trees.languages, trees.costs, trees.escapes, trees.limits))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ContextTrees(*shared.value) if shared.value else None
        for batch in batches:
            names, scores, fits = [], [], []
            for first, n, raw, bounds in text_blocks(batch.column(1)):
                spoken = [has_letter(t.as_py()) for t in batch.column(1).slice(first, n)]
                if model is None or not any(spoken):
                    names += [UNKNOWN] * n
                    scores += [0.0] * n
                    fits += [False] * n
                    continue
                runs, firsts = run_costs(model, raw, bounds)
                # A run of bytes counts against a language by a bounded number of bits, so a quotation does not decide.
                bits = text_sums(np.minimum(runs - runs.min(axis=1, keepdims=True), RUN_BITS), firsts)
                bits -= bits.min(axis=1, keepdims=True)
                best = bits.argmin(axis=1)
                known = np.ones(n, bool)
                if model.limits is not None:
                    rate, more = model.limits[best].T
                    # Each run counts in the language that suits it, so texts in several languages are known too.
                    known = text_sums(runs.min(axis=1), firsts) <= rate * np.maximum(1, np.diff(bounds)) + more
                sure = 1 / np.exp2(-np.minimum(bits, 1000)).sum(axis=1)
                names += [model.languages[b] if s else UNKNOWN for b, s in zip(best, spoken, strict=True)]
                scores += np.where(spoken, sure, 0.0).tolist()
                fits += (known & spoken).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.bool_())],
                names=["id", "lang_pred", "score", "fits"],
            )

    found = T.StructType([docs.schema["id"], *T.StructType.fromDDL("lang_pred string, score double, fits boolean")])
    return docs.select("id", F.lower("text")).mapInArrow(predict, found)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one fifth of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of the documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    trees = learn_languages(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = predict_languages(docs.select(F.col("doc_id").alias("id"), "text"), trees)
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")


def known_language_documents(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language can be told, with ``lang`` set to it.

    Texts without letters, texts in none of the labelled languages, and texts that no
    language explains clearly better than the others, go. If no document has a language label there is nothing to learn from, and all stay.
    """
    trees = learn_languages(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    if trees is None:
        return docs
    keyed = docs.select(F.struct(F.struct("*").alias("row")).alias("id"), "text")
    found = predict_languages(keyed, trees).where("fits").where(F.col("score") >= least_score)
    columns = [F.col("lang_pred").alias(c) if c == "lang" else F.col("id.row").getField(c).alias(c) for c in docs.columns]
    return found.select(*columns)
