"""Language identification with a linear-chain conditional random field.

Every word of a text gets a label. A word speaks for a language by its affixes, its byte
trigrams and itself (the lexicon), and learned transitions tie neighbouring words together, so
text that switches between languages is labelled piece by piece. Forward-backward gives each
word's label probabilities; a document takes the language with the highest mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm.common import steps, utf8
from airtally.llm.windows import word_hashes, words
from airtally.settings import table_path

UNKNOWN = "und"
#: Labelled documents of each language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 120
_BITS = 17
_CHAINS = 400
_PASSES = 20
#: Words that forward-backward handles together.
_WORDS = 1 << 18
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _slot(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(kind << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - _BITS)).astype(np.int32)


@dataclass
class Features:
    """Weight slots of words: trigrams for each byte, and three for each word."""

    grams: np.ndarray
    first: np.ndarray
    whole: np.ndarray
    lettered: np.ndarray
    at: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        out = weights[self.whole].sum(axis=0)
        for label in range(weights.shape[1]):
            out[:, label] += np.add.reduceat(weights[:, label][self.grams], self.first)
        return out


def features(at: np.ndarray, data: np.ndarray) -> Features | None:
    """Of all words in documents cut at ``at``; None if there is no word."""
    starts, ends, at = words(at, data)
    if not len(starts):
        return None
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    letters = _LOWER[data][np.repeat(starts - first, lengths) + np.arange(int(lengths.sum()))]
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before[first] = after[first + lengths - 1] = 32
    last = first + lengths - 1
    pair = lambda i, j: np.where(lengths > 3, letters[i] | letters[j] << 8, 0)
    prefix = pair(first, np.minimum(first + 1, last)) | pair(np.minimum(first + 2, last), np.minimum(first + 3, last)) << 16
    suffix = pair(last, np.maximum(last - 1, first)) | pair(np.maximum(last - 2, first), np.maximum(last - 3, first)) << 16
    lexicon = word_hashes(first, first + lengths, letters.astype(np.uint8)) >> np.uint64(25)
    alphabetic = (letters >= 97) & (letters <= 122) | (letters >= 128)
    return Features(
        _slot(before | letters << 8 | after << 16, 0), first,
        np.stack([_slot(prefix, 1), _slot(suffix, 2), _slot(lexicon, 3)]),
        np.logical_or.reduceat(alphabetic, first), at,
    )


def forward_backward(scores: np.ndarray, at: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of label changes.

    ``at`` cuts the words into chains; all chains go forward together, longest first.
    """
    lengths = np.diff(at)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = at[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-9
    ahead, moves = np.empty_like(emit), np.exp(moves)
    state = None
    for t, n in enumerate(active.tolist()):
        rows = begin[:n] + t
        state = emit[rows] if state is None else (state[:n] @ moves) * emit[rows]
        state /= state.sum(axis=1, keepdims=True)
        ahead[rows] = state
    changes = np.zeros_like(moves)
    behind = np.ones((len(begin), emit.shape[1]), emit.dtype)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        rows = begin[:n] + t
        if t + 1 < len(active) and (m := active[t + 1]):
            coming = behind[:m] * emit[begin[:m] + t + 1]
            pulled = coming @ moves.T
            weight = (ahead[rows[:m]] * pulled).sum(axis=1, keepdims=True)
            changes += moves * ((ahead[rows[:m]] / weight).T @ coming)
            behind[:m] = pulled / pulled.sum(axis=1, keepdims=True)
        ahead[rows] *= behind[:n]
    return ahead / ahead.sum(axis=1, keepdims=True), changes


@dataclass
class LanguageModel:
    """Learned weights of a labeller; ``labels`` is empty if there was nothing to learn from."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray


def fit(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Maximise the likelihood of the labels by adaptive gradient steps. Documents are strung
    into chains in random order, so that changes of language occur and are learned too."""
    labels = sorted(set(languages))
    order = np.random.default_rng(seed).permutation(len(texts))
    raw = [texts[i].encode() for i in order]
    at = np.concatenate(([0], np.cumsum([len(r) for r in raw]))).astype(np.int64)
    found = features(at, np.frombuffer(b"".join(raw), np.uint8)) if raw else None
    weights = np.zeros((1 << _BITS, len(labels)), np.float32)
    moves = np.zeros((len(labels), len(labels)), np.float32)
    if found is None or len(labels) < 2:
        return LanguageModel(labels, weights, moves)
    truth = np.repeat([labels.index(languages[i]) for i in order], np.diff(found.at))
    chains = np.unique(found.at[np.linspace(0, len(order), min(len(order), _CHAINS) + 1).astype(int)])
    wanted = np.zeros_like(moves)
    inner = np.ones(len(truth) - 1, bool)
    inner[chains[1:-1] - 1] = False
    np.add.at(wanted, (truth[:-1][inner], truth[1:][inner]), 1)
    letters = np.diff(np.append(found.first, len(found.grams)))
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(_PASSES):
        probability, changes = forward_backward(found.scores(weights), chains, moves)
        error = -probability
        error[np.arange(len(truth)), truth] += 1
        step = np.empty_like(weights)
        for label in range(len(labels)):
            own = error[:, label]
            step[:, label] = np.bincount(found.grams, np.repeat(own, letters), 1 << _BITS)
            for whole in found.whole:
                step[:, label] += np.bincount(whole, own, 1 << _BITS)
        seen += step**2
        weights += 0.2 * step / np.sqrt(seen)
        seen_moves += (wanted - changes) ** 2
        moves += 0.5 * (wanted - changes) / np.sqrt(seen_moves)
    return LanguageModel(labels, weights, moves)


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each ``lang``, picked by a hash of their id."""
    usable = labelled.where("lang is not null and text is not null and doc_id is not null")
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(pick)).where(
        F.col("place") <= per_language
    )
    rows = usable.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = sorted(rows.select("doc_id", "lang", "text").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row; reads nothing but ``text``.

    ``lang_pred`` is ``und`` with score 0 for texts that are null or have no letter, and if the
    model knows no language. Repeated rows are labelled each.
    """
    # Plain arrays: a broadcast class would have to be installed on the executors.
    shared = docs.sparkSession.sparkContext.broadcast((model.labels, model.weights, model.moves))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        names = np.array([*model.labels, UNKNOWN], object)

        def finish(ids: list, usable: list, scores: list, lettered: list, counts: list) -> pa.RecordBatch:
            usable, counts = np.concatenate(usable), np.concatenate(counts)
            at = np.concatenate(([0], np.cumsum(counts)))
            total = np.zeros((len(counts), len(model.labels)))
            if at[-1] and model.labels:
                probability, _ = forward_backward(np.concatenate(scores), at, model.moves)
                counted = np.concatenate(lettered)
                full = np.flatnonzero(counts)
                total[full] = np.add.reduceat(probability * counted[:, None], at[:-1][full])
                total[full] /= np.maximum(1, np.add.reduceat(counted.astype(np.int64), at[:-1][full]))[:, None]
            best = total.argmax(axis=1) if model.labels else np.zeros(len(counts), np.int64)
            best = np.where(usable, best, len(model.labels))
            score = np.clip(np.append(total, np.zeros((len(total), 1)), axis=1)[np.arange(len(best)), best], 0, 1)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), pa.array(names[best], pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"],
            )

        waiting, size = ([], [], [], [], []), 0
        for batch in steps(batches):
            found = features(*utf8(batch.column("text")))
            waiting[0].append(batch.column("doc_id"))
            waiting[1].append(batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool))
            if found is not None:
                waiting[2].append(found.scores(model.weights))
                waiting[3].append(found.lettered)
                size += len(found.lettered)
            waiting[4].append(np.diff(found.at) if found is not None else np.zeros(batch.num_rows, np.int64))
            if size >= _WORDS:
                yield finish(*waiting)
                waiting, size = ([], [], [], [], []), 0
        if waiting[0]:
            yield finish(*waiting)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "lettered", F.col("text").rlike(r"\p{L}")
    )
    return texts.mapInArrow(label, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """``docs`` without texts that have no letter or mix languages so that none reaches
    ``least_score``. The model is learned from their own ``lang``; without any, only the
    texts without a letter go."""
    model = learn_languages(docs)
    labels = label_languages(docs, model)
    sure = F.col("score") >= least_score if model.labels else F.lit(True)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    unsure = labels.where(~sure).select(F.col("doc_id").alias("__unsure")).distinct()
    return docs.where(lettered).join(unsure, docs["doc_id"] == F.col("__unsure"), "left_anti")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every stored document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = label_languages(docs, learn_languages(docs.where(~held_out)))
    return labels.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
