"""Packing documents into training sequences by lexical retrieval.

Documents that share a telling token come to the same shard or to neighbouring ones, each of a
bounded number of tokens. Each shard builds a BM25 inverted index over its documents, with
document frequencies of the whole corpus. A seed document looks up its nearest unused neighbours,
which fill the rest of its window, so that a sequence holds related texts. The neighbour that no longer fits is cut; its rest stays in the
shard for a later sequence. Only a shard's last sequence can be short.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtally.llm.common import Scratch, steps, utf8, whole_texts
from airtally.settings import table_path

#: Id that ends every document.
END_ID = 1
#: Tokens in one shard of the index, about.
SHARD_TOKENS = 1 << 20
#: Documents of a shard are drawn together by about so many shared tokens.
TOPICS = 16
#: A seed is looked up by its most telling distinct tokens; the index covers all tokens.
QUERY_TOKENS = 24
#: Encoded words that a worker remembers at once. Words with capitals or marks, which are soon put
#: together from plain ones, get an eighth of the room.
_CACHE_WORDS = 800_000
#: Below this code point, accented Latin letters stay single letters when lowered.
_LATIN = 0x130
_K1, _B = 1.2, 0.75
#: Byte-level models write each byte as a letter: visible Latin-1 characters stand for
#: themselves, and the other bytes, in order, for the characters from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordIds(dict):
    """Token ids of words, as arrays of type ``code``, each encoded once, when it is missing.

    Most words are letters with marks after them. With a tokenizer that lowers case and splits
    letters from marks, the letters are one unit of its model, so these words need no normalising
    and splitting; ``plain`` tells whether that holds for this tokenizer. ``latin`` tells whether
    it only lowers accented Latin letters too, which Python does faster.
    """

    def __init__(self, definition: str, code: str = "I") -> None:
        super().__init__()
        self.code = code
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.latin = self.normalizer is not None and all(
            self.normalizer.normalize_str(letter) == letter.lower() for letter in map(chr, range(0xAA, _LATIN))
        )
        self.plain = self.normalizer is not None and all(
            self._whole(letters + marks) == self._letters(letters) + self._whole(marks)
            for letters in ("Word", "abcxyz", "QUARTZ", "\u00c9t\u00e9")
            for marks in (*string.punctuation, ".,", string.punctuation)
        )

    def _simple(self, word: str) -> bool:
        """Whether normalising the word only lowers its letters."""
        return word.isascii() or self.latin and ord(max(word)) < _LATIN

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters only, as one unit of the model."""
        low = word.lower() if self._simple(word) else self.normalizer.normalize_str(word)
        if not low.isalpha():
            return self._whole(word)
        if not low.isascii():
            low = low.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array(self.code, [t.id for t in self.model.tokenize(low)]).tobytes()

    def _whole(self, word: str) -> bytes:
        return array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text, room = word.decode(), _CACHE_WORDS // 8
        letters = text.rstrip(string.punctuation)
        if self.plain and letters.isalpha() and (
            self._simple(letters) or self.normalizer.normalize_str(letters).isalpha()  # else marks may join what follows
        ):
            plain = letters.lower() if letters.isascii() else letters
            if plain == text:
                ids, room = self._letters(text), _CACHE_WORDS
            elif len(letters) == len(text):
                ids = self[plain.encode()]
            else:
                ids = self[plain.encode()] + self[text[len(letters) :].encode()]
        else:
            ids, room = self._whole(text), _CACHE_WORDS
        if len(self) < room:  # frequent words come early
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text: the tokenizer drops white space and never joins across it."""
        return b"".join(map(self.__getitem__, text.encode().split()))


def id_code(tokenizer_path: str) -> str:
    """Array type that holds the tokenizer's ids: H (two bytes) if they all fit, else I (four)."""
    return "H" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "I"


@lru_cache(maxsize=1)
def _word_ids(definition: str, code: str) -> WordIds:
    """The words known to this worker process, which later tasks go on using."""
    return WordIds(definition, code)


def tokenized(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n`` and ``ids`` of every text, with the end id, in the type of ``id_code``.

    Rows without a ``doc_id`` tell in how many documents of a task each id occurs: ``counts``
    has a 64-bit number for every id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = texts.sparkSession.sparkContext.broadcast(file.read())
    code = id_code(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _word_ids(definition.value, code), array(code, [END_ID]).tobytes()
        total = np.zeros(0, np.int64)
        for batch in steps(batches):
            ids = pa.array([known.encode(text) + end for text in batch.column("text").to_pylist()], pa.binary())
            at, data = utf8(ids)
            at = at // len(end)
            own = np.bincount(_terms(at, data.view(code))[1], minlength=len(total))
            own[: len(total)] += total
            total = own
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at)), ids, pa.nulls(len(ids), pa.binary())],
                names=["doc_id", "n", "ids", "counts"],
            )
        if len(total):
            nothing = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*nothing, pa.array([total.tobytes()], pa.binary())], names=["doc_id", "n", "ids", "counts"]
            )

    return texts.mapInArrow(encode, "doc_id long, n long, ids binary, counts binary")


def _terms(at: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and count of every distinct token of each document."""
    doc = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    both = np.sort((doc << np.uint64(32)) | ids)
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(both)))
    return (both[first] >> np.uint64(32)).astype(np.int64), (both[first] & np.uint64(0xFFFFFFFF)).astype(np.int64), counts


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """In how many documents each id occurs, from the ``counts`` of :func:`tokenized`."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column("counts"):
                own = np.frombuffer(counts.as_buffer(), np.int64)
                used = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(own[used])], names=["token", "n"])

    found = tokens.select("counts").where("counts is not null").mapInArrow(spread, "token long, n long")
    found = found.groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    out[found["token"].to_numpy(np.int64)] = found["n"].to_numpy()
    return out


def with_topics(tokens: DataFrame, frequency: np.ndarray, least: int, code: str) -> DataFrame:
    """``tokens`` with ``topic``: each document's rarest id among those in ``least`` documents or more.

    Ids of fewer documents would scatter related texts. A document without such an id gets its
    most frequent id.
    """
    rarity = np.where(frequency >= least, frequency, 2 * frequency.max() - frequency)
    order = np.argsort(rarity, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    ranks = tokens.sparkSession.sparkContext.broadcast((rank, order))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, order = ranks.value
        for batch in steps(batches, "ids"):
            at, data = utf8(batch.column("ids"))
            lowest = np.minimum.reduceat(rank[data.view(code)], at[:-1] // array(code).itemsize)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "n", "ids")), pa.array(order[lowest])],
                names=["doc_id", "n", "ids", "topic"],
            )

    return tokens.select("doc_id", "n", "ids").mapInArrow(name, "doc_id long, n long, ids binary, topic long")


class _Index:
    """BM25 postings of one shard: token -> documents and weights."""

    def __init__(self, at: np.ndarray, ids: np.ndarray, idf: np.ndarray) -> None:
        doc, token, count = _terms(at, ids)
        length = np.diff(at)
        norm = _K1 * (1 - _B + _B * length / max(1.0, length.mean()))
        weight = idf[token] * count * (_K1 + 1) / (count + norm[doc])
        # A seed's query: its tokens of the highest weight.
        by = np.lexsort((token, -weight, doc))
        begin = np.searchsorted(doc, np.arange(len(length) + 1))
        self.query = [token[by[a : min(b, a + QUERY_TOKENS)]] for a, b in zip(begin[:-1], begin[1:], strict=True)]
        by = np.argsort(token, kind="stable")
        self.doc, self.weight, token = doc[by], weight[by], token[by]
        self.tokens, self.first = np.unique(token, return_index=True)
        self.end = np.append(self.first[1:], len(token))
        self.size = len(length)

    def scores(self, doc: int) -> np.ndarray:
        at = np.searchsorted(self.tokens, self.query[doc])
        spans = [slice(a, b) for a, b in zip(self.first[at].tolist(), self.end[at].tolist(), strict=True)]
        found = np.concatenate([self.doc[s] for s in spans])
        return np.bincount(found, np.concatenate([self.weight[s] for s in spans]), self.size)


def fill_windows(at: np.ndarray, ids: np.ndarray, idf: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one shard's documents."""
    length = np.diff(at)
    out, sequence = [], 0
    for doc in np.flatnonzero(length >= window).tolist():  # whole windows stand alone
        for start in range(0, int(length[doc]) - window + 1, window):
            out.append((doc, start, window, sequence, 0))
            sequence += 1
    start = length - length % window
    left = length - start
    index = _Index(at, ids, idf)
    for seed in np.argsort(-left, kind="stable").tolist():
        while left[seed]:
            offset, room, waiting = 0, window, []
            chosen, own = [seed], None
            while room:
                for doc in chosen:
                    size = int(left[doc])
                    if not size:
                        continue
                    if size > room:
                        waiting.append(doc)
                        continue
                    out.append((doc, int(start[doc]), size, sequence, offset))
                    offset, room = offset + size, room - size
                    start[doc] += size
                    left[doc] = 0
                    if not room:
                        break
                if not room or own is not None:
                    break
                own = index.scores(seed)
                unused = np.flatnonzero(left)
                # Nearest first; equal scores in the order of the shard.
                near = unused[np.argsort(-own[unused], kind="stable")]
                fits = np.cumsum(left[near])
                chosen = near[: int(np.searchsorted(fits, 4 * window)) + 1].tolist()
            if room and waiting:
                doc = waiting[0]
                out.append((doc, int(start[doc]), room, sequence, offset))
                start[doc] += room
                left[doc] -= room
            sequence += 1
    return out


def pack(
    docs: DataFrame, tokenizer_path: str | None = None, window: int = 2048, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Cut all documents into pieces and pack these into sequences of ``window`` tokens.

    One row per piece: ``start`` and ``length`` in its document's ids, its ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` of the document with its end id, and the
    place in the sequence (``sequence_id``, ``offset``). Every id lies in exactly one piece. A
    null or empty text is its end id alone. Rows that repeat a ``doc_id`` are packed each;
    rows without one take no part. Other columns are not read. ``tokenizer_path`` defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; the tokenizer must drop
    white space and never join across it.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    code = id_code(path)
    tokens = Scratch(spark, "packing").store(tokenized(whole_texts(docs), path), "tokens")
    frequency = document_frequencies(tokens)
    tokens = tokens.where("doc_id is not null")
    n_docs, n_tokens = tokens.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    idf = spark.sparkContext.broadcast(np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5)).astype(np.float32))
    shards = 1 + n_tokens // shard_tokens
    tokens = with_topics(tokens, frequency, max(2, n_docs // (TOPICS * shards)), code)
    shard = F.lit(0)
    if shards > 1:
        # Topics, at most one for each id of the vocabulary, lie side by side; a large one spans several shards.
        sizes = tokens.groupBy("topic").agg(F.sum("n").alias("n")).toPandas().sort_values("topic")
        ends = sizes["n"].cumsum()
        places = spark.createDataFrame(
            pd.DataFrame({"topic": sizes["topic"], "first": ends - sizes["n"], "size": sizes["n"]}),
            "topic long, first long, size long",
        )
        tokens = tokens.join(F.broadcast(places), "topic")
        shard = F.floor((F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("size"))) / F.lit(shard_tokens))

    def fill(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")]).combine_chunks()
        number = shard.column("shard")[0].as_py()
        at, data = utf8(shard.column("ids").combine_chunks())
        at, ids = at // array(code).itemsize, data.view(code).astype("<u4")
        doc, start, length, sequence, offset = np.array(fill_windows(at, ids, idf.value, window), np.int64).T
        begin = at[doc] + start
        return pa.table({
            "doc_id": shard.column("doc_id").to_numpy()[doc], "start": start, "length": length,
            "ids": pa.array([ids[a : a + n].tobytes() for a, n in zip(begin.tolist(), length.tolist(), strict=True)], pa.binary()),
            "doc_tokens": np.diff(at)[doc], "sequence_id": sequence + (number << 32), "offset": offset,
        })

    return tokens.select("doc_id", "ids", shard.cast("long").alias("shard")).groupBy("shard").applyInArrow(
        fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the stored documents goes in sequences of 2048 tokens."""
    pieces = pack(spark.read.parquet(table_path(data_dir, "documents")))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
