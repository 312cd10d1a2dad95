import math
import struct
from collections import Counter

from featurelab.plans import text as P
from featurelab.plans.tables import read_table


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Plain-Python MurmurHash3 (x86, 32-bit), returned as a signed 32-bit integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def _python_tokens(text):
    low = text.translate(str.maketrans("İΣ", "iσ")).lower()
    ws = " \t\n\x0b\f\r"
    kept = low.rstrip(ws)
    if kept == "" and low != "":
        return []
    out, cur = [], []
    for ch in kept:
        if ch in ws:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def test_hashed_counts_match_brute_force(spark, sf001):
    reviews = read_table(spark, sf001, "reviews").collect()
    want = {}
    for r in reviews:
        if r.text is None:
            continue
        for b, c in Counter(murmur3_x86_32(t.encode("utf-8")) % 20 for t in _python_tokens(r.text)).items():
            want[(r.review_id, b)] = c
    got = {(r.review_id, r.bucket): r.tf for r in P.hashing_tf_reviews(spark, sf001).collect()}
    assert got == want

    n_docs = sum(1 for r in reviews if r.text is not None)
    df = Counter(b for (_, b) in want)
    idf = {(k): v * math.log((n_docs + 1) / (df[k[1]] + 1)) for k, v in want.items()}
    got_idf = {(r.review_id, r.bucket): r.tf_idf for r in P.tf_idf_reviews(spark, sf001).collect()}
    assert got_idf.keys() == idf.keys()
    assert all(math.isclose(got_idf[k], idf[k], rel_tol=1e-12, abs_tol=1e-12) for k in idf)


def test_known_hash_values():
    # published MurmurHash3_x86_32 test vectors (seed 0)
    assert murmur3_x86_32(b"", 0) == 0
    assert murmur3_x86_32(b"hello", 0) & 0xFFFFFFFF == 0x248BFA47
