"""Cheapest repair of conversations whose turns are out of order, lost or broken.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each turn is kept (K, free), given the role that fits (R,
3) or deleted (D, 4), and empty turns may be inserted (I, 3). Blank turns and repeats
of an earlier turn must go; a truncated turn that stays costs 3 more. Of the cheapest
repairs, the one whose letters, in order, come first in ASCII is used.

Method. Conversations are cut into chunks of ``CHUNK_TURNS`` turns, so that a very long
one is spread over tasks. Within a chunk, costs are found backwards for every pair of
states (what the last turn before and in the chunk was). The nodes of cheapest edits are
then ranked by the first 1, 2, 4, ... letters of their audits: the rank of a node and
that of the node so many edits later give its rank for twice as many. The pointers
doubled on the way read the audits out. The letter decides between the edits of one
node, the ranks between the states in which a chunk may end. Last, the chunks of a
conversation are chained by their costs and ranks.

Turns are read by turn number (missing ones first), ties by role and then by a hash of
the text; repeated rows are repeated turns. NULL roles and texts count as one space. A
NULL ``conv_id`` is one conversation. Other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesync.llm.arrow import Batches
from profilesync.llm.storage import stored
from profilesync.llm.words import SPACES

CHUNK_TURNS = 1024
#: Turns of all chunks that are solved together in a task.
TURNS_AT_ONCE = 30_000
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: The last turn that stays: none, system, user, assistant; ``DEAD`` is no valid conversation.
STATES, DEAD, FAR = 4, 4, 1 << 40
#: The state after a turn that fits, and after a kept turn by its role's initial: s, u, a or another.
FITTING = np.array([2, 2, 3, 2, DEAD])
KEPT = np.array([[1, 2, DEAD, DEAD], [DEAD, 2, DEAD, DEAD], [DEAD, DEAD, 3, DEAD], [DEAD, 2, DEAD, DEAD], [DEAD] * 4])
#: Edits in the order of their letters; the last two give or insert an assistant turn.
LETTERS = np.frombuffer(b" DIKRJS", np.uint8)
#: What must follow the last turn, by state.
ENDING, ENDING_COST = ["", "IJ", "J", ""], [0, 2 * INSERT, INSERT, 0]


def _least_audits(codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Costs, ranks and audits of each chunk by the states at its start and end.

    A code is the initial's number, plus 4 for a turn that must go and 8 for a truncated one.
    """
    count, longest = len(codes), max(map(len, codes))
    own = np.zeros((longest, count), np.int64)
    for i, chunk in enumerate(codes):
        own[longest - len(chunk):, i] = chunk
    # A node is (turns done, chunk, last state, state), its cost that of reaching the last state from it.
    cost = np.full((longest + 1, count, STATES, STATES + 1), FAR)
    cost[longest][:, range(STATES), range(STATES)] = 0
    index = np.arange(cost.size).reshape(cost.shape)
    letter, target = np.zeros(cost.shape, np.int64), index.copy()
    for i in range(longest - 1, -1, -1):
        kept, extra = KEPT[:, own[i] % 4].T, (own[i] // 8 * TRUNCATED)[:, None, None]
        must_go = (own[i] // 4 % 2 * FAR)[:, None, None]
        to = np.broadcast_to(kept[:, None, :], cost[i].shape)
        options = [DELETE + cost[i + 1], None, np.take_along_axis(cost[i + 1], to, 2) + extra + must_go,
                   REROLE + cost[i + 1][..., FITTING] + extra + must_go]
        best = np.minimum(np.minimum(options[0], options[2]), options[3])
        for _ in range(2):
            best = np.minimum(best, INSERT + best[..., FITTING])
        options[1] = INSERT + best[..., FITTING]
        cost[i] = best
        ends = [index[i + 1], index[i][..., FITTING], np.take_along_axis(index[i + 1], to, 2), index[i + 1][..., FITTING]]
        for number in (3, 2, 1, 0):  # the least letter last, so that it stays
            cheapest = (options[number] == best) & (best < FAR)
            letter[i][cheapest], target[i][cheapest] = number + 1, ends[number][cheapest]
    letter, target = letter.ravel(), target.ravel()
    rank, length, jumps = letter, (letter > 0).astype(np.int64), [target]
    while letter[jumps[-1]].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jumps[-1]], return_inverse=True)[1]
        length = length + length[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    starts = np.stack([index[longest - len(chunk), i, :, :STATES].T for i, chunk in enumerate(codes)]).reshape(count, -1)
    sizes = length[starts].ravel()
    node, ends = np.repeat(starts.ravel(), sizes), np.cumsum(sizes)
    step = np.arange(len(node)) - np.repeat(ends - sizes, sizes)
    for power, jump in enumerate(jumps):
        node = np.where(step >> power & 1, jump[node], node)
    replies = np.isin(letter[node], (2, 4)) & (target[node] % (STATES + 1) == 3)
    text = LETTERS[letter[node] + np.where(replies, np.where(letter[node] == 2, 3, 2), 0)].tobytes().decode()
    audits = [text[end - size:end] for size, end in zip(sizes, ends)]
    pairs = STATES * STATES
    return cost.ravel()[starts], rank[starts], [audits[i:i + pairs] for i in range(0, len(audits), pairs)]


def _solve(batches: Batches) -> Batches:
    """Costs, ranks and audits of chunks, similar lengths together."""
    for batch in batches:
        codes = [np.array(c) for c in batch["codes"].to_pylist()]
        order, start = sorted(range(len(codes)), key=lambda i: -len(codes[i])), 0
        while start < len(order):
            rows = order[start:start + max(1, TURNS_AT_ONCE // len(codes[order[start]]))]
            start += len(rows)
            costs, ranks, audits = _least_audits([codes[i] for i in rows])
            kept = batch.select(["conv_id", "chunk", "first"]).take(pa.array(rows))
            yield pa.RecordBatch.from_pydict(dict(zip(kept.schema.names, kept.columns)) | {
                "costs": pa.array(costs.tolist(), pa.list_(pa.int64())), "ranks": pa.array(ranks.tolist(), pa.list_(pa.int64())),
                "audits": pa.array(audits, pa.list_(pa.string()))})


def _chain(batches: Batches) -> Batches:
    """For each chunk of a conversation the number of its audit, and what follows the last one."""
    for batch in batches:
        out = {"conv_id": [], "chunk": [], "pair": [], "ending": []}
        for conv_id, chunks in zip(batch["conv_id"].to_pylist(), batch["chunks"].to_pylist()):
            after, choices = ENDING_COST, []
            for chunk in reversed(chunks):
                best = [min((chunk["costs"][s * STATES + t] + after[t], chunk["ranks"][s * STATES + t], t) for t in range(STATES))
                        for s in range(STATES)]
                after = [cost for cost, _, _ in best]
                choices.append([t for _, _, t in best])
            state = 0
            for chunk, choice in zip(chunks, reversed(choices)):
                out["pair"].append(state * STATES + choice[state])
                state = choice[state]
                out["chunk"].append(chunk["chunk"])
                out["ending"].append("")
            out["ending"][-1] = ENDING[state]
            out["conv_id"] += [conv_id] * len(chunks)
        yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.string() if name == "ending" else pa.int64())
                                          for name, values in out.items()})


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """All turns in order (``place``) with their ``fault`` and the ``edits`` that repair the conversation.

    ``fault`` is blank, duplicate, truncated or NULL. ``edits`` holds the letters of empty
    turns to insert before the turn and its own letter; after the last turn more may be
    inserted. J and S stand for I and R where the turn becomes an assistant's.
    """
    given = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    given = stored(given.select("*", F.md5("text").alias("text_key"), F.monotonically_increasing_id().alias("row")), "turns")
    turns = stored(given.orderBy("conv_id", "turn", "role", "text_key", "row").drop("row").withColumn(
        "place", F.monotonically_increasing_id()), "turns-in-order")

    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    facts = turns.select("conv_id", "place", end.alias("end"), F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))).alias("initial"))
    first = turns.groupBy("conv_id", "role", "text_key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    facts = stored(facts.join(first, "place", "left").select(
        "conv_id", "place", F.floor(F.col("place") / CHUNK_TURNS).alias("chunk"), fault.alias("fault"),
        F.when(F.col("initial") > 0, F.col("initial") - 1).otherwise(3).alias("initial")), "turn-faults")

    code = F.col("initial") + F.when(F.col("fault").isin("blank", "duplicate"), 4).when(F.col("fault") == "truncated", 8).otherwise(0)
    chunks = facts.groupBy("conv_id", "chunk").agg(
        F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))["code"].alias("codes"))
    solved = stored(chunks.mapInArrow(_solve, "conv_id long, chunk long, first long, costs array<long>, ranks array<long>, audits array<string>"),
                    "turn-audits")
    chained = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "costs", "ranks"))).alias("chunks")).mapInArrow(
        _chain, "conv_id long, chunk long, pair long, ending string")
    key = ["conv_id", "chunk"]
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in key]
    audits = solved.alias("a").join(chained.alias("b"), same).select(
        "a.first", F.posexplode(F.regexp_extract_all(F.concat(F.get("audits", F.col("pair").cast("int")), "ending"),
                                                     F.lit("[IJ]*[DKRS](?:[IJ]+$)?"), F.lit(0))).alias("at", "edits"))
    edits = audits.select((F.col("first") + F.col("at")).alias("place"), "edits")
    return turns.drop("text_key").join(facts.select("place", "fault"), "place").join(edits, "place")


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place``, ``step`` (within a place), ``role``, ``text``."""
    steps = repaired.select("*", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit != 'D'")
    role = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role"))
    return steps.select("conv_id", "place", "step", role.alias("role"),
                        F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text")).alias("text"))


class _Summary:
    """Counts and digest of one conversation, turn by turn."""

    def __init__(self):
        self.turns, self.counts, self.initials = [], dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0), None
        self.span, self.distinct, self.audit, self.digest, self.lines = None, 0, [], hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str) -> None:
        if turn is not None:
            self.distinct += self.span is None or turn != self.span[1]
            self.span = (turn if self.span is None else self.span[0], turn)
        if fault:
            self.counts[fault] += 1
        if self.initials is not None and self.initials + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initials = role[:1]
        self.audit.append(edits)
        for edit in edits:
            self.counts["cost"] += {"D": DELETE, "K": 0}.get(edit, INSERT if edit in "IJ" else REROLE)
            if edit in "KRS" and fault == "truncated":
                self.counts["cost"] += TRUNCATED
            if edit != "D":
                line = {"I": "user:", "J": "assistant:", "K": f"{role}:{text}", "R": f"user:{text}", "S": f"assistant:{text}"}[edit]
                self.digest.update(("\n" * (self.lines > 0) + line).encode())
                self.lines += 1

    def row(self, conv_id: int | None) -> dict:
        gaps = self.span[1] - self.span[0] + 1 - self.distinct if self.span else 0
        audit = "".join(self.audit).replace("J", "I").replace("S", "R")
        return {"conv_id": conv_id, "gaps": gaps, **self.counts, "audit": audit, "repaired_sha256": self.digest.hexdigest()}


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _summarise(batches: Batches) -> Batches:
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in SUMMARY.split(", ")])
    current, summary = None, None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits"))):
            if summary is None or conv_id != current:
                done += [summary.row(current)] if summary else []
                current, summary = conv_id, _Summary()
            summary.add(*turn)
        yield pa.RecordBatch.from_pylist(done, schema)
    if summary:
        yield pa.RecordBatch.from_pylist([summary.row(current)], schema)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: gaps in turn numbers, faults, illegal neighbours, cost, audit and a digest.

    The digest covers the lines ``role:text`` of the repaired turns. Turns stream through a
    task one by one, so only the audit of a conversation must fit in memory.
    """
    rows = repaired.select("conv_id", "place", "turn", "role", "text", "fault", "edits")
    return rows.repartition("conv_id").sortWithinPartitions("place").mapInArrow(_summarise, SUMMARY)
