"""Byte-level BPE by a file of ranks, with long texts encoded in parallel.

A long text is cut into overlapping chunks that separate tasks split into pre-tokens. A chunk may
start inside a pre-token, but once its boundaries meet those of the chunk before, they stay the
same. The text is cut anew at such places, and the pieces are encoded independently of each other.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import stored
from featurelab.llm.token_files import SPLIT_PATTERN
from featurelab.llm.words import sliced

#: Texts over this many code points are cut; neighbouring chunks share the overlap.
CHUNK, OVERLAP = 50_000, 2_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes):
    """Made once in each Python worker, which runs many tasks."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_lines), special_tokens={})


@lru_cache(maxsize=1)
def _token_bytes(rank_lines: bytes) -> list[bytes]:
    """The bytes of every id, made once in each Python worker."""
    ranks = read_ranks(rank_lines)
    parts = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        parts[rank] = token
    return parts


def _encoded(rank_lines: bytes, names: list[str]):
    """Arrow batches (..., text) to the same columns with the text's ids in place of the text."""

    def run(batches):
        encoder = _encoder(rank_lines)
        for batch in sliced(batches):
            ids = [encoder.encode_to_numpy(text or "", disallowed_special=()) for text in batch.column(batch.num_columns - 1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([np.empty(0, np.int32), *(x.view(np.int32) for x in ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], tokens], names)

    return run


def _boundaries(batches):
    """Arrow batches (text_key, chunk, start, length, text) to the same with where its pre-tokens end in place of the text.

    The last two ends of a chunk that the text goes on after are left out: more text could move them.
    So are ends after white space, which is split by what follows it: cut there, it would be split otherwise.
    """
    pieces = regex.compile(SPLIT_PATTERN)
    for batch in sliced(batches):
        ends = []
        for start, length, text in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
            found = [m.end() for m in pieces.finditer(text)]
            found = found if start + len(text) >= length else found[:-2]
            ends.append([start + end for end in found if not text[end - 1].isspace()])
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ends, pa.list_(pa.int64()))], ["text_key", "chunk", "start", "length", "ends"])


def _long_texts(texts: DataFrame, rank_lines: bytes, chunk: int, overlap: int) -> DataFrame:
    """(text_key, tokens) of ``texts`` (text_key, text) that are longer than a chunk."""
    count = F.ceil(F.length("text") / F.lit(chunk)).cast("int")
    starts = F.transform(F.sequence(F.lit(0), count - F.lit(1)), lambda k: k * F.lit(chunk))
    parts = F.transform(starts, lambda s: F.struct(s.cast("long").alias("start"), F.substring("text", s + F.lit(1), F.lit(chunk + overlap)).alias("text")))
    chunks = (
        texts.select("text_key", F.length("text").cast("long").alias("length"), F.posexplode(parts).alias("chunk", "part"))
        .select("text_key", "chunk", "part.start", "length", "part.text")
        .repartition("text_key", "chunk")
    )
    in_text = Window.partitionBy("text_key").orderBy("chunk")
    cuts = (
        chunks.mapInArrow(_boundaries, "text_key long, chunk int, start long, length long, ends array<long>")
        .withColumn("met", F.array_min(F.array_intersect("ends", F.lead("ends").over(in_text))))
        .withColumn("last", F.lead("chunk").over(in_text).isNull())
        .where("last or met is not null")
        # Boundaries that don't meet lie in one run of like characters, which ends alike in both
        # chunks; the piece then goes on to the next place where they meet.
        .select("text_key", F.coalesce(F.lag("met").over(in_text), F.lit(0)).alias("from"), F.when(F.col("last"), F.col("length")).otherwise(F.col("met")).alias("to"))
    )
    pieces = (
        cuts.groupBy("text_key")
        .agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("cuts"))
        .join(texts, "text_key")
        .select("text_key", F.explode(F.transform("cuts", lambda c: F.struct(c["from"].alias("from"), F.substring("text", (c["from"] + F.lit(1)).cast("int"), (c["to"] - c["from"]).cast("int")).alias("text")))).alias("piece"))
        .select("text_key", "piece.from", "piece.text")
        .repartition("text_key", "from")
    )
    return (
        pieces.mapInArrow(_encoded(rank_lines, ["text_key", "from", "tokens"]), "text_key long, from long, tokens array<int>")
        .groupBy("text_key")
        .agg(F.flatten(F.array_sort(F.collect_list(F.struct("from", "tokens")))["tokens"]).alias("tokens"))
    )


def _by_length(df: DataFrame, id_col: str, text_col: str, rank_lines: bytes, chunk: int, overlap: int) -> tuple[DataFrame, DataFrame]:
    """The texts that one task encodes whole, as (id, text), and the encoded longer ones, as (id, tokens)."""
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > F.lit(chunk), F.lit(False))
    # Few texts are long; they get keys of their own, as ids may repeat.
    long = stored(docs.where(is_long).withColumn("text_key", F.monotonically_increasing_id()), "long-texts")
    joined = long.select("text_key", "id").join(_long_texts(long.select("text_key", "text"), rank_lines, chunk, overlap), "text_key")
    return docs.where(~is_long), joined.select("id", "tokens")


def encode(df: DataFrame, id_col: str, text_col: str, rank_lines: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``id_col`` and ``tokens``, the ids of every text, without special tokens.

    ``rank_lines`` is the content of a rank file. Each match of ``SPLIT_PATTERN`` is encoded by
    itself. Null texts count as empty and have no ids. There is one row per row of ``df``, whatever
    its id; an empty table gives an empty result.
    """
    short, long = _by_length(df, id_col, text_col, rank_lines, chunk, overlap)
    id_type = short.schema["id"].dataType.simpleString()
    encoded = short.mapInArrow(_encoded(rank_lines, ["id", "tokens"]), f"id {id_type}, tokens array<int>")
    return encoded.unionByName(long).withColumnRenamed("id", id_col)


def _decoded(rank_lines: bytes, names: list[str]):
    """Arrow batches (id, ids of tokens) to (id, decoded bytes, ids of tokens)."""

    def run(batches):
        parts = _token_bytes(rank_lines)
        for batch in sliced(batches):
            lists = batch.column(1)
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
            texts = [b"".join(map(parts.__getitem__, ids[a:b].tolist())) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), lists], names)

    return run


def decode(df: DataFrame, id_col: str, tokens_col: str, rank_lines: bytes) -> DataFrame:
    """``id_col`` and ``decoded``, the bytes that the ids of ``tokens_col`` stand for; null ids give no bytes."""
    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, tokens_col).mapInArrow(
        _decoded(rank_lines, [id_col, "decoded", tokens_col]), f"`{id_col}` {id_type}, decoded binary, `{tokens_col}` array<int>"
    )


def encode_and_decode(
    df: DataFrame, id_col: str, text_col: str, rank_lines: bytes, chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``id_col``, ``decoded`` and ``tokens``: what ``decode`` gives for the result of ``encode``.

    Both steps run in the same Python worker, where one after the other they would need two for each task.
    """
    short, long = _by_length(df, id_col, text_col, rank_lines, chunk, overlap)
    encoded, decoded = _encoded(rank_lines, ["id", "tokens"]), _decoded(rank_lines, ["id", "decoded", "tokens"])
    id_type = short.schema["id"].dataType.simpleString()
    both = short.mapInArrow(lambda batches: decoded(encoded(batches)), f"id {id_type}, decoded binary, tokens array<int>")
    return both.unionByName(decode(long, "id", "tokens", rank_lines)).withColumnRenamed("id", id_col)
