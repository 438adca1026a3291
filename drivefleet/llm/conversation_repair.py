"""Cheapest repair of broken conversations, so that they read as an optional system turn and then user and assistant in turn.

Each turn becomes one letter for its role and fault, and each conversation a word of such letters. Words are shared from
their ends: conversations that end alike meet in the same nodes of one automaton, and the cost from a node to the end is
found once for each state of the grammar, however many conversations pass through it.

A blank turn, and one whose role and text were seen earlier in the conversation, must be deleted. A turn that doesn't end
in ``.``, ``!`` or ``?`` is truncated and costs extra where it stays. Turns are taken by ``turn``, nulls first; equal ones by
role, by the start of the text and by a digest of it. A null role or text counts as one space, and turns without ``conv_id``
form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# Grammar states: 0 at the start, 1 after a system turn, 2 after a user's, 3 after an assistant's.
WANTED = "uuau"
AFTER = {"s": 1, "u": 2, "a": 3}
ROLES = {"u": "user", "a": "assistant"}
FINAL = (0, 3)
NEVER = 1 << 60
TEXT_START = 64
ROWS_OUT = 2_000


def _with_inserts(best: list[tuple[int, str]]) -> tuple[tuple[int, str], ...]:
    """(cost, edit) for each grammar state where turns may also be inserted, up to a whole round of the grammar."""
    for _ in range(3):
        for state, role in enumerate(WANTED):
            best[state] = min(best[state], (INSERT + best[AFTER[role]][0], "I"))
    return tuple(best)


@lru_cache(maxsize=100_000)
def _node(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, str], ...]:
    """(cost to the end, first edit) for each grammar state before a turn, given the costs after it; equal costs by edit.

    Edits that start alike lead to the same node and state, so the first edits alone settle which audit is least.
    """
    role, extra = letter.lower(), TRUNCATED if letter.isupper() else 0
    best = []
    for state, wanted in enumerate(WANTED):
        options = [(DELETE + after[state], "D")]
        if letter != "d":
            edit, cost = ("K", 0) if role == wanted else ("R", REROLE)
            options.append((cost + extra + after[AFTER[wanted]], edit))
            if role == "s" and state == 0:
                options.append((extra + after[AFTER["s"]], "K"))
        best.append(min(options))
    return _with_inserts(best)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of words that come sorted by their reversed letters: the path kept from one word holds the next one's end."""
    end = _with_inserts([(0, "") if state in FINAL else (NEVER, "") for state in range(4)])
    path, total, last = [end], [0], ""
    for batch in batches:
        costs, audits = [], []
        for backwards in batch.column(0).to_pylist():
            shared = len(commonprefix((last, backwards)))
            del path[shared + 1 :], total[shared + 1 :]
            for letter in backwards[shared:]:
                # Costs relative to the cheapest state repeat, so few different nodes are ever worked out.
                least = min(cost for cost, _ in path[-1])
                path.append(_node(letter, tuple(cost - least for cost, _ in path[-1])))
                total.append(total[-1] + least)
            last = backwards
            state, place, edits = 0, len(backwards), []
            costs.append(total[place] + path[place][0][0])
            while edit := path[place][state][1]:
                edits.append(edit)
                if edit != "D":
                    kept_system = edit == "K" and state == 0 and backwards[place - 1] in "sS"
                    state = AFTER["s" if kept_system else WANTED[state]]
                place -= edit != "I"
            audits.append("".join(edits))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["backwards", "cost", "audit"])


def best_edits(signatures: DataFrame) -> DataFrame:
    """(backwards, cost, audit) for each distinct reversed word in the column ``backwards`` of ``signatures``.

    Words are dealt out in the order of their ends. A node is worked out once, or once more on a border between tasks.
    """
    distinct = signatures.select("backwards").distinct()
    ordered = distinct.repartitionByRange("backwards").sortWithinPartitions("backwards")
    return ordered.mapInArrow(_audits, "backwards string, cost long, audit string")


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256))
    return turns.select(
        "conv_id", F.col("turn"), role.alias("role"), text.alias("text"), F.substring(text, 1, TEXT_START).alias("start"), digest.alias("digest")
    )


ORDER = ("turn", "role", "start", "digest")


def diagnosed(turns: DataFrame) -> DataFrame:
    """One row per conversation: its gaps, faults and neighbours out of order, and its reversed word of role and fault letters.

    The window that finds repeats, the one that orders turns and the grouping share one shuffle. What is gathered for a
    conversation is a letter and a place for each turn, without texts.
    """
    text, role = F.col("text"), F.substring("role", 1, 1)
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = _prepared(turns).select("conv_id", *ORDER, role.alias("initial"), (last == "").alias("blank"), last.isin(".", "!", "?").alias("ended"))
    same, ordered = Window.partitionBy("conv_id", "digest").orderBy(*ORDER), Window.partitionBy("conv_id").orderBy(*ORDER)
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
    before, turn_before = F.lag("initial").over(ordered), F.lag("turn").over(ordered)
    fault = F.when(F.col("blank"), "blank").when(F.col("seen"), "duplicate").when(~F.col("ended"), "truncated")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(fault.isin("blank", "duplicate"), "d").when(fault == "truncated", F.upper(known)).otherwise(known)
    placed = rows.select(
        "conv_id", "turn", fault.alias("fault"), letter.alias("letter"), F.row_number().over(ordered).alias("place"),
        (~F.concat(before, "initial").isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(turn_before)).alias("new_turn"),
    )
    letters = F.sort_array(F.collect_list(F.struct("place", "letter")), asc=False)
    return placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(letters, lambda t: t["letter"]), "").alias("backwards"),
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, role, text) of each repaired turn; a conversation starts with a row whose role is None."""
    conversation, edits, state = None, iter(()), 0

    def inserted_until_turn() -> Iterator[tuple]:
        nonlocal state, edit
        for edit in edits:
            if edit != "I":
                return
            yield conversation, ROLES[WANTED[state]], ""
            state = AFTER[WANTED[state]]
        edit = ""

    edit = ""
    for batch in batches:
        for own, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                yield from inserted_until_turn()
                conversation, edits, state = own, iter(audit), 0
                yield conversation, None, None
                continue
            yield from inserted_until_turn()
            if edit == "D":
                continue
            if edit == "R":
                role = ROLES[WANTED[state]]
            state = AFTER[role[0]]
            yield conversation, role, text
    yield from inserted_until_turn()


def _repairs(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit and, after it, its turns in order, in one task and never all in memory."""
    rows = _prepared(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    heads = audits.select("conv_id", "audit")
    ordered = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select("conv_id", "audit", "role", "text")


def audited(turns: DataFrame) -> DataFrame:
    """``diagnosed`` conversations with the ``cost`` and the ``audit`` of their cheapest repair.

    The audit has one letter for each edit: (K)eep, (R)erole, (D)elete, (I)nsert. Of equally cheap ones it is the least.
    """
    found = diagnosed(turns)
    return found.join(best_edits(found), "backwards").drop("backwards")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the turns that the audits of ``audited`` leave, ``place`` counting from 0."""
    kind = turns.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows = 0, []
        for conversation, role, text in _repaired(batches):
            if role is None:
                place = 0
                continue
            rows.append({"conv_id": conversation, "place": place, "role": role, "text": text})
            place += 1
            if len(rows) == ROWS_OUT:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _repairs(turns, audits).mapInArrow(run, f"conv_id {kind.simpleString()}, place long, role string, text string")


def repair_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the SHA-256 of each repaired conversation as ``role:text`` lines."""
    kind = turns.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, digest, between = [], None, b""
        for conversation, role, text in _repaired(batches):
            if role is None:
                if digest:
                    done[-1]["repaired_sha256"] = digest.hexdigest()
                if len(done) == ROWS_OUT:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
                done.append({"conv_id": conversation})
                digest, between = hashlib.sha256(), b""
            else:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        if digest:
            done[-1]["repaired_sha256"] = digest.hexdigest()
        yield pa.RecordBatch.from_pylist(done, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("repaired_sha256", pa.string())])
    return _repairs(turns, audits).mapInArrow(run, f"conv_id {kind.simpleString()}, repaired_sha256 string")


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for each distinct ``conv_id`` of ``conversations``.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    audits = audited(turns)
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    digests = repair_digests(turns, audits).withColumnRenamed("conv_id", "repaired")
    joined = ids.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("id").eqNullSafe(F.col("repaired")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return joined.select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
