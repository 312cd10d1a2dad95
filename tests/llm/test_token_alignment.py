"""Alignment of two tokenizers against a plain version that compares byte offsets."""

import hashlib
import io
import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from featurelab.llm import token_alignment
from featurelab.llm.token_files import TextEncoder

# Made-up texts, odd ones among them.
TEXTS = [
    None, "", " ", "a", "the cat sat on the mat", "The cat, the 12 cats!  two  blanks \n line\tends ", "x▁y", "é ü 漢字 😀 fiancée",
    "<|endoftext|> <s> </s> <0x41> <unk>", "\x00 \x7f", "ﬁ ½ é", "unbelievable " * 400, "z" * 5000, "the cat sat on the mat",
]


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizers():
    return _file("byte_bpe_50k.json").decode(), _file("piece_bpe_32k.model")


def _tokens(text, tokenizers):
    """Both sides' (id, end) by the libraries themselves; nothing if they do not give back the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return [], []
    library, pieces = Tokenizer.from_str(tokenizers[0]), SentencePieceProcessor(model_proto=tokenizers[1])
    library.encode_special_tokens = True
    # Offsets of a byte-level tokenizer count characters, so the ends come from its alphabet.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    a = [(i, bytes(alphabet[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    ended = lambda side: [(i, len(b"".join(x for _, x in side[: k + 1]))) for k, (i, _) in enumerate(side)]
    return ended(a), ended(b)


def _expected(tokenizers):
    sides = [_tokens(text, tokenizers) for text in TEXTS]
    links = [[(i, j) for i, end in a for j, other in b if end == other] for a, b in sides]
    counts = Counter(pair for row in links for pair in row)
    rows = []
    for (a, b), linked in zip(sides, links):
        groups, shared = [], sorted({e for _, e in a} & {e for _, e in b})
        for low, high in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(i) for i, e in side if low < e <= high) for side in (a, b)))
        best = sum(counts[pair] == max(n for other, n in counts.items() if other[1] == pair[1]) for pair in linked)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), len(linked), best, sum(counts[pair] for pair in linked), digest))
    return rows


def test_alignment_equals_a_comparison_of_byte_offsets(spark, tokenizers):
    df = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(TEXTS)], "doc long, text string, a int, pair string").repartition(3)
    got = {row[0]: tuple(row)[1:] for row in token_alignment.link_usage(df, "doc", "text", *tokenizers).collect()}
    want = _expected(tokenizers)
    assert [got[k] for k in range(len(TEXTS))] == want
    assert want[6][0] == 0 and want[4][0] > 0 and want[4] == want[13]
    for row in token_alignment.align_tokens(df, "doc", "text", *tokenizers).collect():
        assert (len(row.a), len(row.b)) == (sum(row.a_sizes), sum(row.b_sizes)) == want[row.doc][:2]


def test_rows_without_an_id_or_with_a_shared_one_stay_apart(spark, tokenizers):
    df = spark.createDataFrame([(None, "one"), (None, "two words"), (3, "one"), (3, None)], "doc long, text string")
    rows = token_alignment.link_usage(df, "doc", "text", *tokenizers).collect()
    assert sorted((str(r.doc), r.n_groups) for r in rows) == [("3", 0), ("3", 1), ("None", 1), ("None", 2)]


def test_an_empty_table_gives_an_empty_result(spark, tokenizers):
    df = spark.createDataFrame([], "doc long, text string")
    assert token_alignment.link_usage(df, "doc", "text", *tokenizers).collect() == []


def test_repeated_words_are_encoded_and_grouped_once(tokenizers):
    texts = pa.record_batch([[1, 2, 3, 4], ["the cat and the cat", "and the  end", None, "cat"]], ["id", "text"])
    [(ids, words, places, ends)] = token_alignment._aligned(*tokenizers)([texts])
    assert (ids.to_pylist(), words.num_rows) == ([1, 2, 3, 4], 4)
    assert (places.tolist(), ends.tolist()) == ([0, 1, 2, 0, 1, 2, 3, 1], [0, 5, 7, 7, 8])


def test_pieces_that_span_words_are_kept(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

    model = io.BytesIO()
    lines = iter(["of the cat", "of the dog", "of the end"] * 50)
    SentencePieceTrainer.train(
        sentence_iterator=lines, model_writer=model, model_type="bpe", vocab_size=40, split_by_whitespace=False, hard_vocab_limit=False, minloglevel=2
    )
    want = SentencePieceProcessor(model_proto=model.getvalue()).encode("of the cat")
    df = spark.createDataFrame([(1, "of the cat")], "doc long, text string")
    [row] = token_alignment.align_tokens(df, "doc", "text", tokenizers[0], model.getvalue()).collect()
    assert row.b == want and len(want) < 3


def test_a_tokenizer_whose_ids_do_not_follow_its_merges(tokenizers):
    from tokenizers import Tokenizer

    file = json.loads(tokenizers[0])
    joined = ["".join(pair) for pair in file["model"]["merges"]]
    file["model"]["vocab"] |= {token: 256 + k for k, token in enumerate(reversed(joined))}
    other, text = json.dumps(file), " the cats, and 12 unbelievable  dogs"
    want = Tokenizer.from_str(other).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(TextEncoder(other).encode(text), np.int32).tolist() == want
    assert want != np.frombuffer(TextEncoder(tokenizers[0]).encode(text), np.int32).tolist()
