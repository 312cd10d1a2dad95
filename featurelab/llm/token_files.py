"""Token ids of documents in Parquet files that allow reading only what is needed.

Ids are a list column with dictionary encoding: a 50,000-word vocabulary takes two bytes per id.
Documents are in the order of their ids, in row groups of limited size with page indexes, so a
reader can pick documents by id, or read lengths and offsets alone.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.words import Memo, sliced

ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 256 << 10

#: The split pattern of byte-level BPE vocabularies such as these: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space between two words always starts a match of the pattern, so texts can be taken apart there.
_WORD_BREAK = re.compile(r" (?<=\S )(?=\S)")


def split_words(text: str) -> list[str]:
    """The parts of a text between single spaces; each but the first is encoded with the space before it."""
    return _WORD_BREAK.split(text)


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write bytes as: printable ones stay, others follow from 256."""
    others = [b for b in range(256) if b == 32 or not chr(b).isprintable()]
    return {b: chr(256 + others.index(b)) if b in others else chr(b) for b in range(256)}


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token, by its id."""
    letters = {letter: byte for byte, letter in _byte_letters().items()}
    tokens = json.loads(tokenizer_json)["model"]["vocab"]
    known = {id_: bytes(map(letters.__getitem__, token)) for token, id_ in tokens.items() if letters.keys() >= set(token)}
    return [known.get(id_, b"") for id_ in range(max(known) + 1)]


@lru_cache(maxsize=1)
def _piece_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Gives the ids of a match of ``SPLIT_PATTERN``; made once in each Python worker, which runs many tasks.

    Mostly the ids of joined tokens rise in the order of the merges. Then joining the pair with the
    lowest id first, as tiktoken does, gives the same ids as the file's own library in much less time.
    """
    model, tokens = json.loads(tokenizer_json)["model"], byte_level_tokens(tokenizer_json)
    joined = [model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]]
    ranks = {tokens[id_]: id_ for id_ in [*(k for k, token in enumerate(tokens) if len(token) == 1), *joined]}
    if len(ranks) == 256 + len(joined) and all(a < b for a, b in pairwise(joined)):
        import tiktoken

        return tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    from tokenizers import Tokenizer

    own, letters = Tokenizer.from_str(tokenizer_json).model, str.maketrans({chr(byte): letter for byte, letter in _byte_letters().items()})
    return lambda piece: [token.id for token in own.tokenize(piece.encode().decode("latin-1").translate(letters))]


class TextEncoder:
    """Encodes texts by a byte-level BPE tokenizer file, each new word once."""

    def __init__(self, tokenizer_json: str, remembered: int = 400_000):
        self.piece = _piece_encoder(tokenizer_json)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.words = Memo(self._word, remembered)

    def _ids(self, pieces: list[str]) -> list[int]:
        return [*chain.from_iterable(map(self.piece, pieces))]

    def after_space(self, word: str) -> list[int]:
        """The ids of a space and a word, which may be any text; they are not remembered."""
        return self.piece(f" {word}") if word.isalpha() else self._ids(self.pattern.findall(f" {word}"))

    def _word(self, word: str) -> bytes:
        return array("i", self.after_space(word)).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers. Names of special tokens are ordinary text."""
        first, *words = split_words(text)
        return b"".join([array("i", self._ids(self.pattern.findall(first))).tobytes(), *map(self.words.__getitem__, words)])


def write_token_files(df: DataFrame, id_col: str, text_col: str, path: str, tokenizer_json: str, end_id: int = 2) -> None:
    """Write every text's ids, each ended by ``end_id``, to new Parquet files in ascending id order.

    The files have the columns id, part (the file's place in the order), start (ids before the
    document in its part), n_tokens and tokens. ``tokenizer_json`` is the content of a tokenizer file.

    Null texts count as empty and have the end id only. A null id comes first; rows that repeat an
    id are written each. An empty table gives files without rows.
    """

    def run(batches):
        encoder, end = TextEncoder(tokenizer_json), np.int32(end_id).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in sliced(batches):
            ids = [encoder.encode(text or "") + end for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            columns = [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(start + ends[:-1]), pa.array(np.diff(ends)), tokens]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "start", "n_tokens", "tokens"])
            start += int(ends[-1])

    ordered = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    id_type = ordered.schema["id"].dataType.simpleString()
    (
        ordered.mapInArrow(run, f"id {id_type}, part int, start long, n_tokens long, tokens array<int>")
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.dictionary.page.size", 4 << 20)
        .parquet(path)
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(id, part, start, n_tokens) with ``start`` counted over all files; token ids are not read."""
    return read_tokens(spark, path).drop("tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, part, start, n_tokens, tokens) with ``start`` counted over all files."""
    files = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = files.groupBy("part").agg(F.sum("n_tokens").alias("held")).select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    return files.join(F.broadcast(offsets), "part").select("id", "part", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of a table from ``read_tokens``: checksums of the ids as little-endian 32-bit integers."""

    def run(batches):
        for batch in sliced(batches):
            lists = batch.column(3)
            ends = lists.offsets.to_numpy()
            ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    id_type = tokens.schema["id"].dataType.simpleString()
    return tokens.select("id", "start", "n_tokens", "tokens").mapInArrow(run, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
