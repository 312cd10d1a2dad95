"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two sets whose Jaccard similarity reaches the limit must share a token among the first few of
either set, whatever global order the tokens are put in. The join uses several orders:

1. Tokens in the order of their hash. The head of each set that must hold a given number of
   common tokens is exchanged by token. A document with too few tokens in common with anyone
   leaves here, which is nearly all documents in a mostly clean corpus.
2. The rest are indexed by their head in an order with rare tokens first, so that passages
   shared by many documents come last and do not bring unrelated documents together.
3. Each candidate pair must also share tokens in the heads of further orders of that kind
   before its whole sets are compared.

Large groups of near copies are not expanded into all pairs. All documents with a token are
first compared with one of them; then only pairs that are not connected yet are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.components import connected_components
from featurelab.llm.storage import by_size, stored, with_row_keys
from featurelab.llm.words import as_bytes, coded, ngrams, sliced, word_codes

#: The first order's head is longer by this part of the set, and so holds more common tokens.
_SLACK = 8
#: Further orders that a candidate pair must pass.
_FURTHER_ORDERS = 2
#: Words whose codes a Python worker remembers.
_REMEMBERED = 100_000


def shingle_set(text: bytes | None, size: int, codes) -> np.ndarray:
    """Sorted distinct codes of the text's ``size``-word shingles; a shorter text is one shingle."""
    words = coded((text or b"").lower().split(), codes)
    return np.unique(ngrams(words, min(size, len(words)))) if len(words) else words


def _least_common(n: int, percent: int) -> int:
    """Tokens that a set of n must share with any set that is similar enough."""
    return -(-percent * n // 100)


def _sketches(size: int, percent: int):
    """Arrow batches (id, row_key, text) to (id, row_key, node, n, head): a set's key, its size, its lowest hashes."""

    def run(batches):
        codes = word_codes(_REMEMBERED)
        for batch in sliced(batches):
            node, count, heads = [], [], []
            for text in as_bytes(batch.column(2)):
                tokens = shingle_set(text, size, codes)
                n = len(tokens)
                node.append(xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if n else None)
                count.append(n)
                heads.append(tokens[: n - _least_common(n, percent) + max(1, n // _SLACK)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(node, pa.int64()), pa.array(count, pa.int64()), _lists(heads)],
                ["id", "row_key", "node", "n", "head"],
            )

    return run


def _sets(size: int):
    """Arrow batches (node, text) to (node, n, tokens)."""

    def run(batches):
        codes = word_codes(_REMEMBERED)
        for batch in sliced(batches):
            sets = [shingle_set(text, size, codes) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)], ["node", "n", "tokens"]
            )

    return run


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _common(n: Column, percent: int) -> Column:
    return F.ceil(n * F.lit(percent) / F.lit(100))


def near_duplicate_groups(
    df: DataFrame, id_col: str, text_col: str, shingle: int = 5, percent: int = 75, key_col: str | None = None
) -> DataFrame:
    """Groups of documents connected by links between similar texts.

    A text's set holds its distinct ``shingle``-word runs, with A-Z in lower case and words
    separated by ASCII white space; a shorter text is one run. Two documents link when their sets'
    Jaccard similarity is at least ``percent`` / 100. Returns one row per row of ``df``:

    - ``id_col``, unchanged;
    - ``n_shingles``: the set's size;
    - ``component_id``: the smallest id reachable by links, its own included.

    Null, empty and blank texts have no shingles and link with nothing, not even each other. A
    null id is never a ``component_id`` unless all ids of its group are null. Rows that repeat an
    id are rows of their own. An empty table gives an empty result. Sets are told apart by 64-bit
    keys.

    ``key_col`` names a stored column with a number of its own for each row. Without one, the texts
    are stored once more with such keys.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *([F.col(key_col).alias("row_key")] if key_col else []))
    docs = (docs if key_col else with_row_keys(docs, "shingle-texts")).select("id", "row_key", "text")
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = stored(
        docs.mapInArrow(_sketches(shingle, percent), f"id {id_type}, row_key long, node long, n long, head array<long>"),
        "shingle-sketches",
    )
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("row_key").alias("row_key"), F.first("n").alias("n"), F.count(F.lit(1)).alias("copies")
    )
    sets = _similar_sets(docs, sketches, nodes, shingle, percent)

    # Compare all sets with a rare token with one of them, then whatever is not connected by that.
    index = _index(sets, percent)
    links = _links(sets, index.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), percent)
    labels = connected_components(links)
    rest = _links(sets, _not_connected(index, labels, percent), percent)
    if not rest.isEmpty():
        labels = connected_components(links.unionByName(rest))

    grouped = nodes.join(labels, "node", "left").select("node", "id", F.coalesce("label", "node").alias("label"))
    groups = stored(grouped, "shingle-groups")
    least = stored(groups.groupBy("label").agg(F.min("id").alias("component_id")), "shingle-components")
    component = stored(groups.join(least, "label").select("node", "component_id"), "shingle-members")
    return (
        sketches.select("id", "node", "n")
        .join(component, "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        )
    )


def _similar_sets(docs: DataFrame, sketches: DataFrame, nodes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Sets with enough tokens in common with others: node, n, central, tokens and the heads to search by.

    ``central`` is high for a text whose tokens occur in many others, as the original of many near
    copies. ``tokens`` leaves out what no other set has.
    """
    # One row stands for all with the same set, so that a text with very many copies adds nothing here.
    repeated = stored(nodes.where("copies > 1").select("node", F.col("row_key").alias("stands")), "repeated-sets")
    different = sketches.join(by_size(repeated), "node", "left").where("stands is null or stands = row_key")
    # A token occurs once in a set, so even one in every document is a small part of these rows.
    of_token = Window.partitionBy("token")
    seen = (
        different.select("row_key", F.explode("head").alias("token"))
        .withColumn("sets", F.count(F.lit(1)).over(of_token))
        .where("sets > 1")
        .groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    smallest_partner = _common(F.col("n"), percent)
    needed = F.greatest(F.lit(1), F.floor(smallest_partner / F.lit(_SLACK)))
    likely = stored(
        nodes.join(seen, "row_key").where(F.col("seen") >= needed).select("row_key", "node"),
        "shingle-likely",
    )
    texts = docs.join(by_size(likely), "row_key").select("node", "text")
    ranked = (
        texts.mapInArrow(_sets(shingle), "node long, n long, tokens array<long>")
        .select("node", "n", F.explode("tokens").alias("token"))
        .withColumn("sets", F.count(F.lit(1)).over(of_token))
        .where("sets > 1")
        .groupBy("node")
        .agg(F.first("n").alias("n"), F.array_sort(F.collect_set(F.struct("sets", "token"))).alias("ranked"))
    )
    # What a set has alone comes first in every order below; the rest of the head is indexed.
    head = F.size("ranked") - _common(F.col("n"), percent) + F.lit(1)

    def other_order(k: int) -> Column:
        by_rarity = F.transform(
            "ranked", lambda x: F.struct(F.floor(F.log2(x["sets"])), F.xxhash64(x["token"], F.lit(k)), x["token"])
        )
        return F.transform(F.slice(F.array_sort(by_rarity), F.lit(1), F.col("head")), lambda x: x["token"])

    sets = ranked.withColumn("head", head.cast("int")).where("head > 0")
    return stored(
        sets.select(
            "node",
            "n",
            (F.aggregate("ranked", F.lit(0.0), lambda total, x: total + F.log2(x["sets"])) / F.col("n")).alias("central"),
            F.col("ranked.token").alias("tokens"),
            F.slice(F.col("ranked.token"), F.lit(1), F.col("head")).alias("first_order"),
            *[other_order(k).alias(f"order_{k}") for k in range(_FURTHER_ORDERS)],
        ),
        "shingle-sets",
    )


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """Sets by the tokens of their heads: token, node, n, solid and pivot, the most central set with that token.

    Tokens that only one set has are left out, and one stands for all that occur in the same sets.
    """
    heads = stored(
        sets.select("node", "n", F.size("tokens").alias("solid"), "central", F.posexplode("first_order").alias("place", "token")),
        "shingle-heads",
    )
    # The larger the smallest set with a token is, the shorter are the heads that must share one.
    smallest = heads.groupBy("token").agg(F.min("n").alias("least_n"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    partner = F.greatest("least_n", _common(F.col("n"), percent))
    needed = F.ceil((F.col("n") + partner) * F.lit(percent) / F.lit(100 + percent))
    index = stored(
        heads.join(stored(smallest.drop("sets"), "shingle-smallest"), "token").where(F.col("place") <= F.col("solid") - needed),
        "shingle-short-heads",
    )
    tokens = (
        index.groupBy("token")
        .agg(
            F.max(F.struct("central", "node"))["node"].alias("pivot"),
            F.count(F.lit(1)).alias("sets"),
            *[F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"members_{k}") for k in range(2)],
        )
        .where("sets > 1")
        .groupBy("sets", "members_0", "members_1")
        .agg(F.min(F.struct("token", "pivot")).alias("chosen"))
    )
    index = index.join(stored(tokens.select("chosen.*"), "shingle-tokens"), "token")
    return stored(index.select("token", "node", "n", "solid", "pivot"), "shingle-index")


def _may_be_similar(common: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets that add up to ``sizes`` tokens and have ``common`` ones in common, at most, can link."""
    return common * F.lit(100 + percent) >= sizes * F.lit(percent)


def _not_connected(index: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with the same token that have different labels and may still be similar.

    One set of each such pair is outside the token's most frequent label, so only those are
    joined with the others.
    """
    labelled = stored(
        index.join(labels, "node", "left").select("token", "node", "n", "solid", F.coalesce("label", "node").alias("label")),
        "shingle-labelled",
    )
    largest = stored(
        labelled.groupBy("token", "label")
        .agg(F.count(F.lit(1)).alias("sets"))
        .groupBy("token")
        .agg(F.max(F.struct("sets", "label"))["label"].alias("largest"), F.count(F.lit(1)).alias("labels"))
        .where("labels > 1")
        .select("token", "largest"),
        "shingle-largest",
    )
    few = labelled.join(largest, "token").where("label != largest").drop("largest")
    few = stored(few.select("token", *[F.col(c).alias(f"few_{c}") for c in ("node", "n", "solid", "label")]), "shingle-few")
    return (
        few.join(labelled, "token")
        .where("label != few_label")
        .where(_may_be_similar(F.least("n", "few_n", "solid", "few_solid"), F.col("n") + F.col("few_n"), percent))
        .select(F.least("few_node", "node").alias("a"), F.greatest("few_node", "node").alias("b"))
        .distinct()
    )


def _links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that pass every order's filter and are similar enough."""
    left = sets.select(*[F.col(c).alias(f"a_{c}") for c in sets.columns])
    right = sets.select(*[F.col(c).alias(f"b_{c}") for c in sets.columns])
    both = stored(pairs, "shingle-pairs").join(left, F.col("a") == F.col("a_node")).join(right, F.col("b") == F.col("b_node"))
    in_all_orders = [F.arrays_overlap(f"a_order_{k}", f"b_order_{k}") for k in range(_FURTHER_ORDERS)]
    for shares in in_all_orders:
        both = both.where(shares)
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    similar = _may_be_similar(common, F.col("a_n") + F.col("b_n"), percent)
    return stored(both.where(similar).select("a", "b"), "shingle-links")
