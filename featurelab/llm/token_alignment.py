"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences are laid out as byte ranges, sorted together by where they start. The furthest
end so far is carried along; where the next token starts at it, no token reaches across, and a new
group begins. Two tokens are linked if their ranges end together, which only the last ones of a
group do. How often two tokens are linked in all texts shows which ones stand for each other.

Both tokenizers begin a new token at a space between two words. So every distinct word of some
texts is encoded and grouped once, and a text's tokens are those of its words in order.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import stored, with_row_keys
from featurelab.llm.token_files import TextEncoder, byte_level_tokens, split_words
from featurelab.llm.words import as_bytes, sliced

_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: What follows a token's id in the text of groups: more tokens of its side, the other side or the next group.
_SIGNS = ",|;"


@lru_cache(maxsize=1)
def _pieces(model: bytes):
    """A piece tokenizer, the bytes of its pieces and whether words are encoded apart, loaded once in each Python worker."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
    apart = not any("▁" in piece.lstrip("▁") for piece in pieces)  # no piece goes on into the next word
    return processor, [bytes.fromhex(m[1]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces], apart


def coalesced(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of two sequences of adjoining ranges from 0 on, given where each range ends."""
    starts = np.concatenate([[0], a_ends, [0], b_ends]).astype(np.int64)
    starts = np.delete(starts, [len(a_ends), len(starts) - 1])
    ends = np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return groups[: len(a_ends)], groups[len(a_ends) :]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


def _token_lists(found: list[list[int]]) -> pa.ListArray:
    """A list column of the ids found for each word."""
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return _lists(np.fromiter(chain.from_iterable(found), np.int32, counts.sum()), counts)


def _given_back(tokens: pa.ListArray, token_bytes: pa.Array, words: pa.Array) -> np.ndarray:
    """Which of the words their tokens' bytes are equal to."""
    told = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, token_bytes.take(tokens.values)), b"")
    return pc.equal(told, words).to_numpy(zero_copy_only=False)


def _aligned(byte_tokenizer: str, piece_model: bytes):
    """Arrow batches (id, text) to (ids, words, places, ends).

    ``words`` has the tokens of every distinct word of the batch, with the space before it, in the
    columns a, b, a_sizes and b_sizes of ``align_tokens``. A text is made up of the words at its part
    of ``places``, which ends at its part of ``ends``.
    """

    def run(batches):
        encoder, a_bytes = TextEncoder(byte_tokenizer), pa.array(byte_level_tokens(byte_tokenizer), pa.binary())
        processor, b_bytes, apart = _pieces(piece_model)
        b_bytes = pa.array(b_bytes, pa.binary())
        a_lengths, b_lengths = (pc.binary_length(tokens).to_numpy().astype(np.int64) for tokens in (a_bytes, b_bytes))
        split = split_words if apart else lambda text: [text]
        for batch in sliced(batches, 200):
            texts = [split(text) if text else [] for text in batch.column(1).to_pylist()]
            distinct = [*dict.fromkeys(chain.from_iterable(texts))]
            a, b = _token_lists([*map(encoder.after_space, distinct)]), _token_lists(processor.encode(distinct, num_threads=1))
            spaced = pa.array([f" {word}" for word in distinct], pa.string()).cast(pa.binary())
            same = _given_back(a, a_bytes, spaced) & _given_back(b, b_bytes, spaced)
            a, b = (pc.if_else(pa.array(same), side, pa.scalar([], side.type)) for side in (a, b))
            # Words follow each other as one text, since both sides end with every word.
            groups = coalesced(np.cumsum(a_lengths[a.values.to_numpy()]), np.cumsum(b_lengths[b.values.to_numpy()]))
            word_of = np.repeat(np.arange(len(distinct)), _lengths(a))
            groups_in_word = np.bincount(word_of[np.unique(groups[0], return_index=True)[1]], minlength=len(distinct))
            sizes = [_lists(np.bincount(group), groups_in_word) for group in groups]
            place = dict(zip(distinct, range(len(distinct))))
            places = [np.fromiter(map(place.__getitem__, words), np.int64, len(words)) for words in texts]
            places = [row if same[row].all() else row[:0] for row in places]
            words = pa.RecordBatch.from_arrays([a, b, *sizes], ["a", "b", "a_sizes", "b_sizes"])
            yield batch.column(0), words, np.concatenate([np.empty(0, np.int64), *places]), np.cumsum([0, *map(len, places)])

    return run


def _of_texts(lists: pa.ListArray, places: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """The lists of all words of a text as one, for every text."""
    taken = lists.take(pa.array(places))
    return pa.ListArray.from_arrays(pa.array(taken.offsets.to_numpy()[ends], pa.int32()), taken.values)


def align_tokens(df: DataFrame, id_col: str, text_col: str, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """The tokens of every text by two tokenizers, and how they group.

    ``byte_tokenizer`` is the content of a byte-level BPE tokenizer file (a) and ``piece_model`` that
    of a sentence-piece model (b). Both encode a space and the text, the second adding that space by
    itself. Names of special tokens are ordinary text. Returns ``id_col`` and four lists of whole
    numbers: ``a`` and ``b``, the token ids, and ``a_sizes`` and ``b_sizes``, how many of them each
    group has.

    Null and empty texts have no tokens, and neither has a text that the tokens of one side do not
    give back byte for byte. There is one row per row of ``df``, whatever its id; an empty table gives
    an empty result.
    """
    aligned = _aligned(byte_tokenizer, piece_model)

    def run(batches):
        for ids, words, places, ends in aligned(batches):
            yield pa.RecordBatch.from_arrays([ids, *(_of_texts(column, places, ends) for column in words.columns)], ["id", *words.schema.names])

    id_type = df.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
    return df.select(id_col, text_col).mapInArrow(run, columns).withColumnRenamed("id", id_col)


def _parts(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The columns a, b, a_sizes and b_sizes of a batch as flat arrays."""
    return tuple(batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("a", "b", "a_sizes", "b_sizes"))


@lru_cache(maxsize=4)
def _names(bits: int) -> pa.Array:
    """The digits of all ids of so many bits, with each sign that may follow them."""
    return pa.array([f"{id_}{sign}" for id_ in range(1 << bits) for sign in _SIGNS], pa.string())


def _groups_texts(words: pa.RecordBatch) -> pa.Array:
    """Every word's groups as ``a1,a2|b1;a3|b2,b3;``, with the ids of each group's tokens."""
    a, b, a_sizes, b_sizes = _parts(words)
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    parts = np.empty(len(a) + len(b), np.int64)
    # A token of a comes after all of b in earlier groups, one of b after all of a up to its own group.
    parts[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a
    parts[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b
    signs = np.full(len(parts), _SIGNS.index(","))
    signs[a_ends + b_ends - b_sizes - 1], signs[a_ends + b_ends - 1] = _SIGNS.index("|"), _SIGNS.index(";")
    names = _names(int(parts.max(initial=0)).bit_length()).take(pa.array(parts * len(_SIGNS) + signs))
    ends = np.insert(np.cumsum(_lengths(words.column("a")) + _lengths(words.column("b"))), 0, 0)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names), "")


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def token_links(df: DataFrame, id_col: str, text_col: str, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """The linked tokens of every text, as ``align_tokens`` groups them.

    Returns ``id``, ``n_a`` and ``n_b`` (how many tokens), ``a_links`` and ``b_links``, the ids of
    tokens that end together, and ``groups_sha256``, a digest of the ids of all groups; empty without
    tokens.
    """
    aligned = _aligned(byte_tokenizer, piece_model)

    def run(batches):
        for ids, words, places, ends in aligned(batches):
            a, b, a_sizes, b_sizes = _parts(words)
            groups = _lengths(words.column("a_sizes"))
            links = [_lists(tokens[np.cumsum(sizes) - 1], groups) for tokens, sizes in ((a, a_sizes), (b, b_sizes))]
            counts = [np.diff(np.insert(np.cumsum(_lengths(words.column(name))[places]), 0, 0)[ends]) for name in ("a", "b")]
            texts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _groups_texts(words).take(pa.array(places)))
            digests = [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in as_bytes(pc.binary_join(texts, ""))]
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, counts), *(_of_texts(column, places, ends) for column in links), pa.array(digests, pa.string())],
                ["id", "n_a", "n_b", "a_links", "b_links", "groups_sha256"],
            )

    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"id {id_type}, n_a long, n_b long, a_links array<int>, b_links array<int>, groups_sha256 string")


def link_counts(links: DataFrame) -> DataFrame:
    """(a, b, count, best): how often two tokens are linked in all texts of ``token_links``, and whether no other a is linked with b more often.

    If two tokens end together, the shorter one's bytes end the longer one. So a token has at most as
    many shorter partners as it has bytes, or twice as many where a byte has a token of its own: the
    table is limited by the two vocabularies, some hundred thousand rows, however many texts there are.
    """
    counts = links.select(F.inline(_pairs())).groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def _pairs():
    return F.arrays_zip(F.col("a_links").alias("a"), F.col("b_links").alias("b"))


def link_usage(df: DataFrame, id_col: str, text_col: str, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """How usual each text's links are in all texts.

    Returns ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links no rarer than any
    other link of the same token of b), ``count_sum`` (how often its linked pairs are linked in all
    texts, added up) and ``groups_sha256``. Odd texts and ids are treated as by ``align_tokens``.
    """
    links = with_row_keys(token_links(df, id_col, text_col, byte_tokenizer, piece_model), "token-links")
    counts = stored(link_counts(links), "link-counts")
    used = links.select("row_key", F.inline(_pairs())).join(F.broadcast(counts), ["a", "b"]).groupBy("row_key")
    used = used.agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    groups = F.size("a_links").cast("long")
    return (
        links.select("row_key", F.col("id").alias(id_col), "n_a", "n_b", groups.alias("n_groups"), groups.alias("n_links"), "groups_sha256")
        .join(used, "row_key", "left")
        .select(id_col, "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")], "groups_sha256")
    )
