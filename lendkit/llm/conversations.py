"""Repairing the structure of conversations with the cheapest edits.

A conversation should have an optional system turn and then user and assistant turns in
turn, the assistant's last.  Every turn is reduced to a symbol, its role and fault, and a
conversation to the string of its symbols.  Strings are read from the end: all that end alike
share the nodes of one automaton, and each node holds, for every state of the grammar, the
cost of the rest and its first edit.  So an ending is solved once for all conversations.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendkit.llm.storage import checkpointed

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Costs of the edits Delete, Insert, Keep and Rerole, and what a truncated turn adds if it stays.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED = 5
#: The state that a role's initial leads to, from the start and after a system, user and assistant turn.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or changed turn takes in each state.
MISSING = ("user", "user", "assistant", "user")
LEGAL_PAIRS = {"su", "ua", "au"}
#: Symbols: a role's initial, in upper case if the turn is truncated; other roles; turns that must go.
OTHER, GONE = "o", "-"
ROWS_PER_BATCH = 256
FOUND = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), "long")
ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}


class Node(NamedTuple):
    """What is best for one ending: for each state the cost above the least, and the first edit."""

    costs: tuple[int, ...]
    edits: str


#: Nothing is left: turns are only missing after a system or user turn.
END = Node((0, 2 * COSTS["I"], COSTS["I"], 0), ".II.")


@cache
def _node(symbol: str, rest: Node) -> Node:
    """The node of the ending that starts with ``symbol`` and goes on with ``rest``."""
    after = lambda state, initial: rest.costs[STEPS[state][initial]]
    best = []
    for state, missing in enumerate(MISSING):
        edits = [(COSTS["D"] + rest.costs[state], "D")]
        if symbol != GONE:
            stays = TRUNCATED if symbol.isupper() else 0
            edits.append((COSTS["R"] + stays + after(state, missing[0]), "R"))
            if symbol.lower() in STEPS[state]:
                edits.append((COSTS["K"] + stays + after(state, symbol.lower()), "K"))
        best.append(min(edits))
    for _ in range(2):  # up to two turns are inserted in a row
        best = [min(own, (COSTS["I"] + best[STEPS[s][MISSING[s][0]]][0], "I")) for s, own in enumerate(best)]
    least = min(best)[0]
    return Node(tuple(cost - least for cost, _ in best), "".join(edit for _, edit in best))


def _solved(signature: str, nodes: list[Node]) -> tuple[int, str]:
    """Cost and edits of a conversation; ``nodes[i]`` belongs to its last ``i`` symbols."""
    state, left, cost, audit = 0, len(signature), 0, []
    while (edit := nodes[left].edits[state]) != ".":
        symbol = signature[-left] if edit != "I" else ""
        audit.append(edit)
        cost += COSTS[edit] + (TRUNCATED if symbol.isupper() and edit != "D" else 0)
        if edit != "D":
            state = STEPS[state][symbol.lower() if edit == "K" else MISSING[state][0]]
        left -= edit != "I"
    return cost, "".join(audit)


def _each_conversation(rows: DataFrame, make: Callable[[object, Iterator[tuple]], Iterable[tuple]], **columns: str) -> DataFrame:
    """``conv_id`` and the ``columns`` (with their types) that ``make`` gives for each conversation's rows.

    The rows of a conversation must follow each other in one partition.  They are read one after
    another, so a conversation may have any length.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        read_rows = (r for some in ([first], batches) for b in some for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        made = ((conv_id, *row) for conv_id, own in groupby(read_rows, itemgetter(0)) for row in make(conv_id, own))
        types = [first.schema[0].type, *(ARROW_TYPES[t] for t in columns.values())]
        for some in batched(made, ROWS_PER_BATCH):
            arrays = [pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", *columns])

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(read, ", ".join([f"conv_id {id_type}", *(f"{c} {t}" for c, t in columns.items())]))


def _plain(turns: DataFrame) -> DataFrame:
    """The columns used, NULL roles and texts as one space, with the digest that orders equal turns."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long"), role, text).withColumn("digest", F.md5("text"))


def _order(*first: str) -> list[Column]:
    return [*map(F.col, first), F.asc_nulls_first("turn"), F.col("role"), F.col("digest")]


def signatures(turns: DataFrame) -> DataFrame:
    """Per conversation the counts of its faults and ``signature``, a symbol for each turn."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    light = _plain(turns).select("conv_id", "turn", "role", "digest", last.alias("last")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    judged = light.withColumn("fault", fault).sortWithinPartitions(*_order("conv_id"), F.asc_nulls_first("fault"))

    def read(_, own: Iterator[tuple]) -> Iterator[tuple]:
        found, symbols, before, turn_before, first = Counter(), [], None, None, None
        for _, turn, initial, fault in own:
            found[fault] += 1
            found["illegal"] += before is not None and before + initial not in LEGAL_PAIRS
            before = initial
            if turn is not None:
                first = turn if first is None else first
                found["turns"] += turn != turn_before
                turn_before = turn
            symbol = initial if initial in ("s", "u", "a") else OTHER
            symbols.append(GONE if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
        gaps = 0 if first is None else turn_before - first + 1 - found["turns"]
        yield gaps, *(found[k] for k in ("blank", "duplicate", "truncated", "illegal")), "".join(symbols)

    sent = judged.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    return _each_conversation(sent, read, **FOUND, signature="string")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.  Turns
    are taken in order, NULL first, and equal ones by role and text.  Returns per ``conv_id``
    (NULL is one too): ``gaps`` in the turn numbers; ``blank``, ``duplicate`` and ``truncated``
    turns, by the first of these faults that a turn has; ``illegal`` pairs of neighbouring roles;
    ``cost``; and ``audit``, the initials of the edits Keep, Rerole, Delete and Insert, the
    smallest string of those with the least cost.  Blank and repeated turns are always deleted.
    NULL roles and texts count as one space.  An empty table gives no row.
    """
    found = checkpointed(signatures(turns))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    columns = ", ".join(f"{c} {t}" for c, t in FOUND.items())
    ending = F.reverse("signature")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, before = [END], ""
        for batch in batches:
            costs, audits = [], []
            for signature in batch.column("signature").to_pylist():
                backwards = signature[::-1]
                del nodes[len(commonprefix([before, backwards])) + 1 :]
                for symbol in backwards[len(nodes) - 1 :]:
                    nodes.append(_node(symbol, nodes[-1]))
                cost, audit = _solved(signature, nodes)
                costs.append(cost)
                audits.append(audit)
                before = backwards
            kept = [c for c in batch.schema.names if c != "signature"]
            columns = [*(batch.column(c) for c in kept), pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "cost", "audit"])

    # Neighbours in this order share the most nodes; a frequent signature may fill several tasks.
    ordered = found.repartitionByRange(ending, "conv_id").sortWithinPartitions(ending)
    return ordered.mapInArrow(solve, f"conv_id {id_type}, {columns}, cost long, audit string")


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, by the edits of ``plan_repairs``: ``conv_id``, ``place``, ``role``, ``text``, ``edit``.

    Each conversation's rows follow each other in one partition, in order; ``place`` counts them
    from 0.  Turns pass through in that order and are never held together.
    """
    edits = plans.select("conv_id", *(F.lit(None).alias(c) for c in ("turn", "role", "text", "digest")), "audit")
    both = edits.unionByName(_plain(turns).withColumn("audit", F.lit(None)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), *_order())

    def repair(_, own: Iterator[tuple]) -> Iterator[tuple]:
        state = place = 0
        for edit in next(own)[-1]:
            _, role, text, _ = next(own) if edit != "I" else (None, None, "", None)
            if edit == "D":
                continue
            role = role if edit == "K" else MISSING[state]
            yield place, role, text, edit
            state, place = STEPS[state][role[0]], place + 1

    sent = ordered.select("conv_id", "role", "text", "audit")
    return _each_conversation(sent, repair, place="long", role="string", text="string", edit="string")


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines ``role:text`` of each conversation of ``repair_turns``."""

    def digest(_, own: Iterator[tuple]) -> Iterator[tuple]:
        total = hashlib.sha256()
        for _, place, role, text in own:
            total.update(f"{'\n' if place else ''}{role}:{text}".encode())
        yield (total.hexdigest(),)

    return _each_conversation(repaired.select("conv_id", "place", "role", "text"), digest, sha256="string")


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """``plan_repairs`` and a digest of the repaired text for every ``conv_id`` of ``conversations``.

    A conversation without turns has no faults, no edits and the digest of an empty text.
    """
    plans = checkpointed(plan_repairs(turns))
    digests = digest_conversations(repair_turns(turns, plans))
    joined = conversations.select("conv_id").distinct().join(plans, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return joined.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
