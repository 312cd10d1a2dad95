"""I-Match fingerprints: hashes of the words of a text that are neither too common nor too rare.

One hash of all such words changes with any edit. So several random parts of the lexicon are hashed
too, some large and some small: the fewer words a part has, the likelier it is that an edit leaves
its hash alone, and the share of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.words import Memo, as_bytes, mixed, sliced

#: Lexicon parts hold 1, 1/2, 1/4 ... of the words, this many parts of each size.
SIZES, PARTS = 12, 32
#: An inverse document frequency between these keeps a word: in 10% to 0.1% of the documents.
LEAST_IDF, MOST_IDF = float(np.log(10)), float(np.log(1000))

_HELD = 200_000
#: Copies are found by this many samples of a text's runs of three words; half of them must be frequent.
_SAMPLES = 8
_FACTORS = mixed(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def _codes(words: Collection[bytes]) -> np.ndarray:
    """The words' 64-bit codes: hashing a word takes less time than looking it up among many."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _samples(codes: np.ndarray) -> np.ndarray:
    """The lowest of the hashes of all runs of word codes, for several hashes: near copies have most of them in common."""
    codes = codes if len(codes) > 2 else np.tile(codes, 3)
    runs = (codes[:-2] * _FACTORS[0] + codes[1:-1]) * _FACTORS[1] + codes[2:]
    return (_FACTORS[:, None] * runs).min(axis=1)


def _all_samples(batches):
    """Arrow batches (text) to (sample)."""
    for batch in sliced(batches):
        texts = ((text or b"").lower().split() for text in as_bytes(batch.column(0)))
        found = [_samples(_codes(words)) for words in texts if words]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))], ["sample"])


def _document_counts(frequent: dict[int, int]):
    """Arrow batches (text) to (word, documents, groups), summed over as many documents as memory allows.

    ``frequent`` has the number of documents with a sample. In ``groups`` all near copies of a text
    count as about one. The word 0 stands for any word.
    """

    def run(batches):
        counts = defaultdict(Counter)

        def told():
            words = np.array([word for held in counts.values() for word in held], np.uint64).view(np.int64)
            documents = np.array([n for held in counts.values() for n in held.values()], np.int64)
            groups = documents / np.repeat(np.array([*counts], np.float64), [len(held) for held in counts.values()])
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (words, documents, groups)], ["word", "documents", "groups"])

        for batch in sliced(batches):
            for text in as_bytes(batch.column(0)):
                words = _codes((text or b"").lower().split())
                if not len(words):
                    continue
                copies = 1
                if frequent:
                    copies = sorted(frequent.get(s, 1) for s in _samples(words).tolist())[_SAMPLES // 2]
                held = counts[copies]
                held.update(set(words.tolist()))
                held[0] += 1
                if sum(map(len, counts.values())) > _HELD * 5:
                    yield told()
        if counts:
            yield told()

    return run


def lexicon_words(df: DataFrame, text_col: str, least_idf: float = LEAST_IDF, most_idf: float = MOST_IDF) -> np.ndarray:
    """Codes of the words whose inverse document frequency lies in the band, for use inside tasks.

    A word is too common by its share of different texts: near copies of one text count as one
    document, or the words of a text with very many copies would all be left out. A text has few
    hundred distinct words, and each word here is in at least 1 of exp(most_idf) documents. So there
    are at most exp(most_idf) times as many as the mean text has: the table does not grow with the
    number of documents. The same holds for the samples of texts with many copies.
    """
    texts, least = df.select(text_col), df.count() * float(np.exp(-most_idf))
    samples = texts.mapInArrow(_all_samples, "sample long").groupBy("sample").agg(F.count(F.lit(1)).alias("documents"))
    frequent = {row.sample % (1 << 64): row.documents for row in samples.where(F.col("documents") > max(1.0, least)).collect()}
    counts = texts.mapInArrow(_document_counts(frequent), "word long, documents long, groups double").groupBy("word")
    found = counts.agg(F.sum("documents").alias("documents"), F.sum("groups").alias("groups")).where(F.col("documents") >= least).collect()
    most = sum(row.groups for row in found if row.word == 0) * float(np.exp(-least_idf))
    return np.array([row.word for row in found if row.word and row.groups <= most * (1 + 1e-9)], np.int64)


def _sizes(words: np.ndarray) -> np.ndarray:
    """For each word, the number of the smallest size at which it is in the first part, the second and so on."""
    # A word is in part k of size s if its k-th draw ends in s zero bits at least.
    draws = mixed(words[:, None] + np.arange(1, PARTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.minimum(np.bitwise_count(~draws & (draws - np.uint64(1))), SIZES - 1).astype(np.uint8)


class Fingerprints:
    """Computes fingerprints, as arrays of 8-bit hashes, by a lexicon."""

    def __init__(self, words: np.ndarray):
        self.lexicon = np.unique(words.view(np.uint64))
        self.sizes = np.concatenate([np.empty((0, PARTS), np.uint8), *map(_sizes, np.array_split(self.lexicon, len(words) // 1000 + 1))])

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of each lexicon part's words in the text, larger parts first; 0 where there are none.

        For a text without words of the lexicon, all its words count instead.
        """
        words = _codes(set((text or b"").lower().split()))
        places = np.searchsorted(self.lexicon[:-1], words)
        places = places[self.lexicon[places] == words] if len(self.lexicon) else places[:0]
        known, sizes = (self.lexicon[places], self.sizes[places]) if len(places) else (words, _sizes(words))
        hashes = np.zeros(SIZES * PARTS, np.uint64)
        np.add.at(hashes, (sizes * np.int64(PARTS) + np.arange(PARTS)).ravel(), np.repeat(mixed(known), PARTS))
        hashes = np.cumsum(hashes.reshape(SIZES, PARTS)[::-1], axis=0, dtype=np.uint64)[::-1]
        return np.where(hashes == 0, 0, mixed(hashes) % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how many of two fingerprints' hashes agree, leaving out parts that neither text has words of.

    Large parts nearly always differ after an edit. So only sizes count at which a good share of the
    parts is empty, where equal hashes occur about as often as the texts share words.
    """
    a, b = a.reshape(SIZES, PARTS), b.reshape(SIZES, PARTS)
    if np.array_equal(a, b):
        return 1.0
    used = (a != 0) | (b != 0)
    sparse = used.sum(axis=1) <= PARTS * 7 // 8
    sparse &= used.any(axis=1)
    if not sparse.any():
        sparse = np.arange(SIZES) == np.flatnonzero(used.any(axis=1)).max(initial=0)
    return float(((a == b) & used)[sparse].sum() / max(1, used[sparse].sum()))


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.tobytes().hex()


def fingerprinted(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and the ``fingerprint`` of every text, in hexadecimal digits.

    Equal texts, and texts that differ in the case of A-Z, white space, the order of words or words
    outside the lexicon only, have equal fingerprints; if a text has no words of the lexicon, all its
    words count. Null counts as empty. There is one row per row of ``df``, whatever its id; an empty
    table gives an empty result.
    """
    words = lexicon_words(df, text_col)

    def run(batches):
        fingerprints = Fingerprints(words)
        for batch in sliced(batches):
            told = [as_text(fingerprints.of(text)) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(told, pa.string())], [id_col, "fingerprint"])

    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, fingerprint string")


def half_edited(df: DataFrame, id_col: str, text_col: str, blocks: int) -> DataFrame:
    """How fingerprints withstand an edit that replaces half of every text by its neighbour's beginning.

    The last half of a text (rounded down, in code points) makes way for as many code points, or all,
    of the text with the next id; the last text is followed by the first. Returns ``id_col``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``: the likeness to the edited text's and to the neighbour's fingerprint.

    Ids are numbers. A null id comes first and null texts count as empty. Rows that repeat an id follow
    each other in the order of their texts. A single row is its own neighbour; an empty table gives an
    empty result.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shares = [k / blocks for k in range(1, blocks)]
    bounds = docs.agg(F.percentile_approx("id", shares, 10 * blocks)).first()[0] if shares else []
    bounds = F.lit(sorted(set(bounds or []))) if bounds else F.expr("cast(array() as array<long>)")
    block = F.when(F.col("id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("id"))))
    docs = docs.withColumn("block", block)
    # The first text of every block is needed at the end of the block before it, too.
    firsts = sorted(docs.groupBy("block").agg(F.min("id"), F.count_if(F.col("id").isNull())).collect())
    before = [firsts[k - 1][0] for k in range(len(firsts))]
    ends = df.sparkSession.createDataFrame(
        [(None if nulls else first, to) for (_, first, nulls), to in zip(firsts, before)], f"first_id {docs.schema['id'].dataType.simpleString()}, ends int"
    )
    followers = docs.join(F.broadcast(ends), F.col("id").eqNullSafe(F.col("first_id"))).select("id", "text", F.col("ends").alias("block"))
    rows = docs.withColumn("follows", F.lit(False)).unionByName(followers.withColumn("follows", F.lit(True)))
    ordered = rows.repartition(blocks, "block").sortWithinPartitions("block", "follows", "id", "text").select("id", "text", "follows")
    words = lexicon_words(df, text_col)

    def run(batches):
        fingerprints = Fingerprints(words)
        known = Memo(fingerprints.of, 4)
        row = None
        for batch in sliced(batches):
            told = []
            for id_, text, follows in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), batch.column(2).to_pylist()):
                text = text or b""
                if row is not None:
                    told.append((row[0], *_edited(row[1], text, known, fingerprints)))
                row = None if follows else (id_, text)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in told], schema)

    schema = pa.schema(
        [("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
         ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    return ordered.mapInArrow(
        run,
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    ).withColumnRenamed("id", id_col)


def _edited(text: bytes, following: bytes, known: Memo, fingerprints: Fingerprints) -> tuple:
    letters = text.decode()
    half = len(letters) // 2
    edited = (letters[: len(letters) - half] + following.decode()[:half]).encode()
    own, changed = known[text], fingerprints.of(edited)
    return (
        len(letters), hashlib.sha256(edited).hexdigest(), as_text(own), as_text(changed),
        likeness(own, changed), likeness(own, known[following]),
    )
