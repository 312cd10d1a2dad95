"""The cheapest edits that make a logged conversation alternate between user and assistant.

A conversation may begin with a system turn; then user and assistant take turns, and the assistant has
the last word. Turns are kept, given another role or deleted, and empty turns are inserted.

What the rest of a conversation costs depends on where the part before it stopped: after nothing, a
system, a user or an assistant turn. These four costs, less their minimum, take few different values.
So a table made once says how every possible block of three turns changes them, and a conversation is
gone through from its end by lookups. Then each block is expanded into the edits of its turns.

Long conversations are cut into segments that separate tasks go through. What a segment costs from
and to each state is enough to join them.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.storage import by_size, stored, with_row_keys
from featurelab.llm.words import BLANK, sliced

DELETE, REROLE, INSERT, CUT_SHORT = 2, 1, 5, 5
#: Turns of a block and of a segment.
BLOCK, SEGMENT = 3, 1 << 16

_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEVER = 1 << 40
#: A turn as a number: three times its role's, plus 1 if it is cut short and 2 if it must go. The last number is no turn.
_TURNS = 13
#: Edits: D and K delete and keep, u and a change the role, U and A insert a turn.


def _edits(state: int, turn: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn after ``state``: (edits, cost, next state), in the order of the audit's letters.

    More than one insertion is never worth while, nor is one before a turn that goes.
    """
    if turn == _TURNS - 1:
        return [("", 0, state)]
    role, fault = divmod(turn, 3)
    found = [("D", DELETE, state)]
    if fault == 2:
        return found
    following = lambda now: _ASSISTANT if now == _USER else _USER
    for before, paid, now in (("UA"[state == _USER], INSERT, following(state)), ("", 0, state)):
        paid += CUT_SHORT * fault
        if role + 1 == following(now) or (role + 1 == _SYSTEM and now == _NOTHING):
            found.append((before + "K", paid, role + 1))
        found.append((before + "ua"[now == _USER], paid + REROLE, following(now)))
    return found


class BlockTables:
    """How blocks of turns change the costs of what follows, for all costs that can occur."""

    def __init__(self):
        self.edits = [[_edits(state, turn) for turn in range(_TURNS)] for state in range(4)]
        self.end = (0, _NEVER, INSERT, 0)  # a user's turn needs an answer; a system's would rather go
        only = [tuple(0 if state == k else _NEVER for state in range(4)) for k in range(4)]
        self.costs, self.numbers, steps = [self.end, *only], {}, []
        self.numbers = {costs: k for k, costs in enumerate(self.costs)}
        for costs in self.costs:  # grows while new ones are found
            steps.append([self._before(costs, turn) for turn in range(_TURNS)])
        step = np.array(steps)
        self.step = step[:, :, 0].tolist()
        following, paid = step[:, :, 0], step[:, :, 1]
        for _ in range(BLOCK - 1):  # blocks grow by a turn in front
            following, paid = step[following, :, 0].swapaxes(1, 2).reshape(len(step), -1), (paid[:, :, None] + step[following, :, 1]).swapaxes(1, 2).reshape(len(step), -1)
        self.following, self.paid = following.tolist(), paid.tolist()
        self.traced = {}

    def _before(self, costs: tuple[int, ...], turn: int) -> tuple[int, int]:
        """The number of the costs before a turn, and the minimum taken off them."""
        before = [min(_NEVER, *(paid + costs[to] for _, paid, to in self.edits[state][turn])) for state in range(4)]
        least = min(before)
        before = tuple(cost if cost >= _NEVER else cost - least for cost in before)
        if before not in self.numbers:
            self.numbers[before] = len(self.costs)
            self.costs.append(before)
        return self.numbers[before], least

    def blocks(self, turns: np.ndarray) -> list[int]:
        """Turns as the numbers of their blocks; the last block is filled up."""
        filled = np.full(-(-len(turns) // BLOCK) * BLOCK, _TURNS - 1)
        filled[: len(turns)] = turns
        return (filled.reshape(-1, BLOCK) @ _TURNS ** np.arange(BLOCK - 1, -1, -1)).tolist()

    def passed(self, blocks: list[int], costs: int) -> tuple[list[int], int]:
        """The numbers of the costs after every block and before the first, and what was taken off them."""
        numbers, total = [costs], 0
        for block in reversed(blocks):
            total += self.paid[costs][block]
            costs = self.following[costs][block]
            numbers.append(costs)
        return numbers[::-1], total

    def expanded(self, block: int, costs: int, state: int) -> tuple[list[str], int]:
        """The edits of a block's turns after ``state``, if ``costs`` follow, and the state after it.

        Of equally cheap edits, those whose letters come first.
        """
        key = block, costs, state
        if key not in self.traced:
            turns = [block // _TURNS**k % _TURNS for k in range(BLOCK - 1, -1, -1)]
            after = [self.costs[costs]]
            for turn in reversed(turns[1:]):
                after.append(self.costs[self.step[self.numbers[after[-1]]][turn]])
            edits = []
            for turn, left in zip(turns, reversed(after)):
                cheapest = min(paid + left[to] for _, paid, to in self.edits[state][turn])
                edit, _, state = next(found for found in self.edits[state][turn] if found[1] + left[found[2]] == cheapest)
                edits.append(edit)
            self.traced[key] = edits, state
        return self.traced[key]

    def edited(self, turns: np.ndarray, costs: int, state: int) -> tuple[list[str], int]:
        """The edits of all turns, and the state after them."""
        blocks, edits = self.blocks(turns), []
        for block, after in zip(blocks, self.passed(blocks, costs)[0][1:]):
            found, state = self.expanded(block, after, state)
            edits += found
        return edits[: len(turns)], state


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    """Made once in each Python worker."""
    return BlockTables()


def _legal(before: int, after: int) -> bool:
    """Whether a turn with the second role may follow one with the first."""
    return (before + 1, after + 1) in ((_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER))


def _crossed(batches):
    """Arrow batches (conversation, segment, turns) to (conversation, segment, crossing): roles at both ends, illegal neighbours, 16 costs."""
    tables = block_tables()
    illegal = np.array([[not _legal(a, b) for b in range(4)] for a in range(4)])
    for batch in sliced(batches):
        told = []
        for turns in batch.column(2).to_numpy(zero_copy_only=False):
            roles, blocks = turns // 3, tables.blocks(turns)
            to_end = [tables.passed(blocks, tables.numbers[tuple(0 if state == k else _NEVER for state in range(4))]) for k in range(4)]
            costs = [min(_NEVER, tables.costs[numbers[0]][state] + total) for state in range(4) for numbers, total in to_end]
            told.append([roles[0], roles[-1], illegal[roles[:-1], roles[1:]].sum(), *costs])
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(told, pa.list_(pa.int64()))], ["conversation", "segment", "crossing"])


def _joined(batches):
    """Arrow batches (conversation, segments in order) to (conversation, cost, illegal, following): the costs after each segment."""
    tables = block_tables()
    for batch in sliced(batches):
        rows = []
        for segments in batch.column(1).to_pylist():
            costs, illegal, following = tables.end, 0, []
            for k in range(len(segments) - 1, -1, -1):
                first, last, within, *to = segments[k]["crossing"]
                illegal += within + (k > 0 and not _legal(segments[k - 1]["crossing"][1], first))
                following.append({"segment": segments[k]["segment"], "after": list(costs), "last": k == len(segments) - 1})
                costs = [min(_NEVER, *(to[4 * state + end] + costs[end] for end in range(4))) for state in range(4)]
            rows.append((costs[_NOTHING], illegal, following))
        columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), _FOLLOWING))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conversation", "cost", "illegal", "following"])


_FOLLOWING = pa.list_(pa.struct([("segment", pa.int64()), ("after", pa.list_(pa.int64())), ("last", pa.bool_())]))


def _traced(batches):
    """Arrow batches (conversation, segment, turns, after, last) to (conversation, segment, edits, ends) for each of the four states before."""
    tables = block_tables()
    for batch in sliced(batches):
        edits, ends = [], []
        for turns, after, last in zip(*(batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3, 4))):
            least = int(after.min())
            after = tuple(int(cost) if cost >= _NEVER else int(cost) - least for cost in after)
            found = [tables.edited(turns, tables.numbers[after], state) for state in range(4)]
            edits.append([[*each[:-1], each[-1] + "A" * bool(last and end == _USER)] for each, end in found])
            ends.append([end for _, end in found])
        columns = [pa.array(edits, pa.list_(pa.list_(pa.string()))), pa.array(ends, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["conversation", "segment", "edits", "ends"])


def _in_order(column: str) -> Column:
    return F.array_sort(F.collect_list(F.struct("segment", column)))


def _marked(turns: DataFrame) -> DataFrame:
    """(conversation, turn, row_key, place, fault, code) in order: each turn's place, its first fault and its number in the tables."""
    solid = F.regexp_extract("text", rf"([^{BLANK}])[{BLANK}]*\z", 1)
    light = turns.select(
        "conversation",
        "turn",
        "row_key",
        F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("said"),
        F.when(solid == "", "blank").when(~solid.isin(".", "!", "?"), "truncated").alias("fault"),
        F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1).when(F.startswith("role", F.lit("a")), 2).otherwise(3).alias("role"),
    )
    order = ["conversation", "turn", "said"]
    placed = stored(light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "conversation-turns")
    repeated = placed.groupBy(F.col("conversation").alias("of"), F.col("said").alias("again")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
    repeated = stored(repeated.where("times > 1").drop("times"), "repeated-turns")
    both = placed.join(by_size(repeated), F.col("conversation").eqNullSafe(F.col("of")) & (F.col("said") == F.col("again")), "left")
    fault = F.when((F.col("place") > F.col("first")) & (F.coalesce("fault", F.lit("")) != "blank"), "duplicate").otherwise(F.col("fault"))
    code = F.col("role") * 3 + F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0)
    return both.withColumn("fault", fault).select("conversation", "turn", "row_key", "place", "fault", code.cast("int").alias("code"))


def repair_conversations(
    df: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str, segment: int = SEGMENT
) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits that make every conversation fit ``system? (user assistant)+``, or nothing.

    Turns are taken by number, those without one first, those with the same one in a fixed order. Roles
    are told by their first letters. A turn's first fault counts: it is blank, a duplicate of an
    earlier one (role and text), or truncated, as it does not end in ``.``, ``!`` or ``?``. Keeping a
    turn is free, another role costs 1, deleting 2 and inserting an empty turn 5; a truncated turn that
    stays costs 5. Blank and duplicate turns must go. Returns two tables:

    - a row per conversation: ``conversation``, ``gaps`` (numbers missing between the least and the
      greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not
      follow each other), ``cost`` and ``audit``, the edits' initials (Keep, Rerole, Delete, Insert) in
      order, of equally cheap ones the first by letters;
    - a row per turn of the repaired conversations: ``conversation``, ``place`` and ``part``, by which
      they are in order, ``role`` and ``text``.

    Null roles and texts count as empty. Rows without a conversation id form one conversation. Empty
    tables give empty results.
    """
    turns = with_row_keys(
        df.select(
            F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
        ),
        "conversation-rows",
    )
    marked = stored(_marked(turns), "marked-turns")
    id_type = marked.schema["conversation"].dataType.simpleString()
    rows = F.array_sort(F.collect_list(F.struct("place", "row_key", "code")))
    segments = marked.groupBy("conversation", F.floor(F.col("place") / F.lit(segment)).alias("segment")).agg(rows.alias("rows"))
    segments = stored(segments, "conversation-segments")
    codes = segments.select("conversation", "segment", F.col("rows.code").alias("turns"))

    crossed = codes.mapInArrow(_crossed, f"conversation {id_type}, segment long, crossing array<long>")
    joined = stored(
        crossed.groupBy("conversation")
        .agg(_in_order("crossing").alias("segments"))
        .mapInArrow(_joined, f"conversation {id_type}, cost long, illegal long, following array<struct<segment:long,after:array<long>,last:boolean>>"),
        "joined-segments",
    )
    following = joined.select(F.col("conversation").alias("of"), F.inline("following"))
    same = lambda left, right: left["conversation"].eqNullSafe(right["of"]) & (left["segment"] == right["segment"])
    traced = stored(
        codes.join(following, same(codes, following)).select("conversation", codes["segment"], "turns", "after", "last")
        .mapInArrow(_traced, f"conversation {id_type}, segment long, edits array<array<string>>, ends array<int>"),
        "traced-segments",
    )
    # The state after each segment leads to the one after the next.
    states = F.aggregate("segments", F.array(F.lit(_NOTHING)), lambda found, s: F.concat(found, F.array(F.get(s["ends"], F.element_at(found, -1)))))
    begun = traced.groupBy(F.col("conversation").alias("of")).agg(_in_order("ends").alias("segments"))
    begun = begun.select("of", F.inline(F.arrays_zip(F.col("segments.segment").alias("segment"), F.slice(states, F.lit(1), F.size("segments")).alias("state"))))
    chosen = traced.join(begun, same(traced, begun)).select("conversation", traced["segment"], F.get("edits", F.col("state")).alias("edits"))
    chosen = chosen.withColumnRenamed("conversation", "of")
    edited = stored(
        segments.join(chosen, same(segments, chosen)).select("conversation", F.inline(F.arrays_zip(F.col("rows.place").alias("place"), F.col("rows.row_key").alias("row_key"), "edits"))),
        "edited-turns",
    )

    counts = marked.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
    )
    audit = F.translate(F.array_join(F.array_sort(F.collect_list(F.struct("place", "edits")))["edits"], ""), "uaUA", "RRII")
    audits = edited.groupBy(F.col("conversation").alias("of")).agg(audit.alias("audit"))
    costs = joined.select(F.col("conversation").alias("joined_id"), "illegal", "cost")
    summary = (
        counts.join(audits, F.col("conversation").eqNullSafe(F.col("of")))
        .join(costs, F.col("conversation").eqNullSafe(F.col("joined_id")))
        .select("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    )
    edit = F.col("edit")
    repaired = (
        edited.join(turns.select("row_key", "role", "text"), "row_key")
        .select("conversation", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("part", "edit"))
        .where("edit not in ('D', '')")
        .select(
            "conversation", "place", "part",
            F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant").alias("role"),
            F.when(edit.isin("U", "A"), "").otherwise(F.col("text")).alias("text"),
        )
    )
    return summary, repaired


def turn_digests(repaired: DataFrame) -> DataFrame:
    """(conversation, repaired_sha256): a digest of each repaired conversation's ``role:text`` lines.

    A digest takes its input in order, so one task reads a conversation's turns, a batch at a time.
    """
    id_type = repaired.schema["conversation"].dataType.simpleString()

    def run(batches):
        now, digest = None, None

        def told(rows):
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conversation", "repaired_sha256"])

        kind = None
        for batch in sliced(batches):
            rows, kind = [], batch.schema.field(0).type
            for conversation, line in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conversation != now:
                    rows += [(now, digest.hexdigest())] if digest else []
                    now, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield told(rows)
        if digest:
            yield told([(now, digest.hexdigest())])

    lines = repaired.repartition("conversation").sortWithinPartitions("conversation", "place", "part")
    return lines.select("conversation", F.concat("role", F.lit(":"), "text")).mapInArrow(run, f"conversation {id_type}, repaired_sha256 string")
