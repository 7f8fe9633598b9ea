"""Repair conversations whose turns are missing, repeated, blank or out of order, at the least cost.

A sound conversation has an optional system row, then pairs of a user and an assistant row.
Each row becomes a symbol of its role and fault. Frequent pairs of neighbouring symbols are
replaced by new ones, in all conversations at once, until each conversation is one symbol.
For every symbol there is one matrix: the cheapest edits that lead from each state of the
conversation to each other. The matrix of a pair is the min-plus product of the matrices of
its two parts, so what conversations share is worked out once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens.llm.text_arrays import mixed

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
SPACES = " \t\n\v\f\r"
SOUND, CUT, GONE, ABSENT = 0, 1, 2, 3  # faults that matter for edits; absent rows only name their conversation
INITIALS = "sua"
# States: nothing yet, after the system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# Rows to insert to get from one state to another; a full circle never pays.
INSERTS = {(i, i): 0 for i in range(4)} | {
    (START, USER): 1, (START, ASSISTANT): 2, (SYSTEM, USER): 1, (SYSTEM, ASSISTANT): 2, (USER, ASSISTANT): 1, (ASSISTANT, USER): 1}
ENDS = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

# A rope is a string of edit letters, or a pair of ropes that stand one after the other.
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def letters(rope: Rope) -> str:
    """The edit letters of a rope."""
    out, stack = [], [rope]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
        else:
            stack += (node[1], node[0])
    return "".join(out)


def _before(one: Rope, other: Rope) -> bool:
    """Whether the letters of ``one`` sort before those of ``other``; parts that both share are skipped."""
    left, right = [one], [other]
    while left and right:
        a, b = left.pop(), right.pop()
        if a is b:
            continue
        if isinstance(a, tuple) or isinstance(b, tuple):
            # The later-built, longer side is opened first, so that shared parts meet again.
            left += (a[1], a[0]) if isinstance(a, tuple) else (a,)
            right += (b[1], b[0]) if isinstance(b, tuple) else (b,)
            continue
        size = min(len(a), len(b))
        if a[:size] != b[:size]:
            return a[:size] < b[:size]
        if a[size:]:
            left.append(a[size:])
        if b[size:]:
            right.append(b[size:])
    return bool(right)


def _keep_best(best: dict, key: object, cost: int, rope: Rope) -> None:
    old = best.get(key)
    if old is None or cost < old[0] or (cost == old[0] and _before(rope, old[1])):
        best[key] = (cost, rope)


def row_matrix(initial: str, fault: int) -> Matrix:
    """The cheapest edits for one row, rows inserted before it included."""
    best: Matrix = {}
    extra = TRUNCATED if fault == CUT else 0
    for (start, middle), count in INSERTS.items():
        cost, edits = INSERT * count, "I" * count
        _keep_best(best, (start, middle), cost + DELETE, edits + "D")
        if fault == GONE:
            continue
        for (state, role), end in STEPS.items():
            if state == middle and role == initial:
                _keep_best(best, (start, end), cost + extra, edits + "K")
            if state == middle and role != "s":
                _keep_best(best, (start, end), cost + REROLE + extra, edits + "R")
    return best


def product(one: Matrix, other: Matrix) -> Matrix:
    """Cheapest edits for the rows of ``one`` and then those of ``other``; ties go to the letters that sort first."""
    best: Matrix = {}
    for (start, middle), (cost, rope) in one.items():
        for end in range(4):
            rest = other.get((middle, end))
            if rest is not None:
                _keep_best(best, (start, end), cost + rest[0], (rope, rest[1]))
    return best


def pair_rules(symbols: np.ndarray, firsts: np.ndarray, known: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Replace pairs of neighbours by new symbols until each sequence is one symbol.

    Sequences (none empty) stand end to end, each from its place in ``firsts`` on; symbols
    below ``known`` need no rule. Each round counts all pairs and replaces those that occur
    more often than the pairs they overlap. Returns the two parts of each new symbol, in an
    order in which parts come first, and the last symbol of each sequence.
    """
    rules: dict[tuple[int, int], int] = {}
    owner = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(symbols))))
    symbols = symbols.astype(np.int64)
    while len(symbols) > len(firsts):
        at = np.flatnonzero(owner[:-1] == owner[1:])
        total = known + len(rules)
        pairs, which, counts = np.unique(symbols[at] * total + symbols[at + 1], return_inverse=True, return_counts=True)
        rank = np.empty(len(pairs), np.int64)
        # Pairs of one frequency rank at random, so that each long sequence shrinks in many places at once.
        rank[np.lexsort((mixed(pairs.astype(np.uint64)), -counts))] = np.arange(len(pairs))
        # Rank of the pair that starts at each place; none starts at a sequence's last symbol.
        ranks = np.full(len(symbols) + 1, len(pairs), np.int64)
        ranks[at] = rank[which]
        # In a run of one symbol, every other pair is taken.
        same = np.zeros(len(symbols) + 1, bool)
        same[1:] = (ranks[1:] == ranks[:-1]) & (ranks[1:] < len(pairs))
        index = np.arange(len(symbols) + 1)
        run = index - np.maximum.accumulate(np.where(same, 0, index))
        earlier = np.append(len(pairs), ranks[:-1])
        later = np.append(ranks[1:], len(pairs))
        chosen = (ranks < len(pairs)) & (run % 2 == 0) & (same | (ranks < earlier)) & (ranks <= later)
        taken = np.flatnonzero(chosen)
        used, new = np.unique(symbols[taken] * total + symbols[taken + 1], return_inverse=True)
        parts = zip((used // total).tolist(), (used % total).tolist(), strict=True)
        symbols[taken] = np.array([rules.setdefault(pair, known + len(rules)) for pair in parts])[new]
        stays = np.ones(len(symbols), bool)
        stays[taken + 1] = False
        symbols, owner = symbols[stays], owner[stays]
    return list(rules), symbols


def cheapest_edits(symbols: np.ndarray, firsts: np.ndarray) -> list[tuple[int, str]]:
    """Cost and edit letters of each sequence of row symbols (4 x fault + role)."""
    rules, roots = pair_rules(symbols, firsts, 12)
    matrices = [row_matrix((INITIALS + "?")[code % 4], code // 4) for code in range(12)]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    answers: dict[int, tuple[int, str]] = {}
    for root in set(roots.tolist()):
        best: dict[None, tuple[int, Rope]] = {}
        for state, count in ENDS.items():
            if (START, state) in matrices[root]:
                cost, rope = matrices[root][START, state]
                _keep_best(best, None, cost + INSERT * count, (rope, "I" * count))
        answers[root] = (best[None][0], letters(best[None][1]))
    return [answers[root] for root in roots.tolist()]


class _Repaired:
    """Hash of a conversation's repaired rows, fed one row at a time in order."""

    def __init__(self, edits: str) -> None:
        self.edits, self.at, self.state, self.digest, self.joint = edits, 0, START, hashlib.sha256(), b""

    def _add(self, initial: str, role: str, text: str) -> None:
        self.state = STEPS[self.state, initial]
        self.digest.update(self.joint + f"{role}:{text}".encode())
        self.joint = b"\n"

    def _add_next(self, text: str) -> None:
        initial = "a" if self.state == USER else "u"
        self._add(initial, "assistant" if initial == "a" else "user", text)

    def insert(self) -> None:
        while self.edits[self.at:self.at + 1] == "I":
            self._add_next("")
            self.at += 1

    def row(self, role: str, text: str) -> None:
        self.insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self._add(role[0], role, text)
        elif edit == "R":
            self._add_next(text)

    def result(self) -> str:
        self.insert()
        return self.digest.hexdigest()


def _conversation_facts(rows: pa.Table) -> tuple[list[list], list[str]]:
    """The result columns but the hash for each conversation of sorted rows, and their edit letters."""
    column = lambda name: rows.column(name).to_numpy()
    begins = np.flatnonzero(column("pos") == 1)
    fault, role, present = column("fault"), column("role_code"), column("symbol") // 4 != ABSENT
    group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, rows.num_rows)))
    count = lambda flags: np.bincount(group[flags], minlength=len(begins))
    # Turn numbers: the rows are in turn order, so equal turns stand together.
    has_turn = present & rows.column("turn").is_valid().to_numpy()
    turn, owner = pc.fill_null(rows.column("turn"), 0).to_numpy()[has_turn], group[has_turn]
    first = np.append(True, owner[1:] != owner[:-1])[:len(owner)]
    last = np.append(first[1:], True)[:len(owner)]
    fresh = first | np.append(True, turn[1:] != turn[:-1])[:len(owner)]
    gaps = np.zeros(len(begins), np.int64)
    gaps[owner[first]] = turn[last] - turn[first] + 1
    gaps -= np.bincount(owner[fresh], minlength=len(begins))
    roles, owner = role[present], group[present]
    step = roles[:-1] * 4 + roles[1:]
    legal = np.isin(step, [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")])
    illegal = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & ~legal], minlength=len(begins))
    filled, firsts = np.unique(owner, return_index=True)
    costs, edits = np.zeros(len(begins), np.int64), [""] * len(begins)
    if len(filled):
        for at, (cost, audit) in zip(filled.tolist(), cheapest_edits(column("symbol")[present], firsts), strict=True):
            costs[at], edits[at] = cost, audit
    return [gaps, count(fault == 1), count(fault == 2), count(fault == 3), illegal, costs], edits


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of a partition, whose rows come twice: first without text, then with it."""
    facts: list[pa.RecordBatch] = []
    numbers, edits, names, at, current = None, None, None, -1, None

    def finish(begin: int, hashes: list[str]) -> pa.RecordBatch:
        end = begin + len(hashes)
        return pa.RecordBatch.from_arrays(
            [names.slice(begin, len(hashes)), *[pa.array(n[begin:end], pa.int64()) for n in numbers],
             pa.array(edits[begin:end], pa.string()), pa.array(hashes, pa.string())],
            ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"])

    for batch in batches:
        split = pc.sum(pc.invert(batch.column("with_text"))).as_py() or 0
        if split:
            facts.append(batch.slice(0, split).drop_columns(["role", "text", "with_text"]))
        if split == batch.num_rows:
            continue
        if numbers is None:
            table = pa.Table.from_batches(facts).combine_chunks()
            numbers, edits = _conversation_facts(table)
            names = table.filter(pc.equal(table.column("pos"), 1)).column("conv").combine_chunks()
            facts.clear()
        rest, begin, hashes = batch.slice(split), max(at, 0), []
        for pos, symbol, role, text in zip(*(rest.column(c).to_pylist() for c in ("pos", "symbol", "role", "text")), strict=True):
            if pos == 1:
                if current is not None:
                    hashes.append(current.result())
                at, current = at + 1, _Repaired(edits[at + 1])
            if symbol // 4 != ABSENT:
                current.row(role, text)
        if hashes:
            yield finish(begin, hashes)
    if current is not None:
        yield finish(at, [current.result()])


def damage_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Damage rows in known ways, for measuring repairs: adds ``dropped`` and may change ``role`` and ``text``.

    The crc32 of ``conversation:turn`` modulo 20 decides: 0 marks the row as dropped, 1 empties
    its text, 2 removes its full stops, exclamation and question marks, 3 doubles the row and
    4 makes it a user's. Nulls read as one space.
    """
    word = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    kind = F.crc32(F.concat(word(conv_id), F.lit(":"), word(turn)).cast("binary")) % 20
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), word("role").alias("role"),
                        word("text").alias("text"), kind.alias("kind"))
    return rows.withColumn("copy", F.explode(F.when(F.col("kind") == 3, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))).select(
        "conv_id", "turn", F.when(F.col("kind") == 4, "user").otherwise(F.col("role")).alias("role"),
        F.when(F.col("kind") == 1, "").when(F.col("kind") == 2, F.translate("text", ".!?", "")).otherwise(F.col("text")).alias("text"),
        (F.col("kind") == 0).alias("dropped"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Find each conversation's faults and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text`` and, where rows are missing but
    their conversation is still to be listed, ``dropped``. Returns one row per conversation:

    - ``gaps``: turn numbers missing between the first and last;
    - ``blank``, ``duplicate`` (role and text of an earlier row) and ``truncated`` (no end mark)
      rows, each counted under its first fault;
    - ``illegal``: neighbours whose roles may not follow each other;
    - ``cost`` and ``audit``: the cheapest edits, one letter each (Keep, Rerole, Delete,
      Insert), and among equally cheap ones those that sort first;
    - ``repaired_sha256``: hash of the repaired ``role:text`` lines.

    Rows are taken in the order of turn (nulls first), role and text. Null roles and texts read
    as one space, so such a text is blank; roles that start with none of s, u and a are always changed. Null conversation
    ids form one conversation. Repeated rows are duplicates; other columns are ignored. An
    empty table gives an empty result. A conversation of any length is read as a stream: a
    task holds some bytes per row, not the texts.
    """
    word = lambda c: F.coalesce(F.col(c), F.lit(" "))
    dropped = F.coalesce(F.col("dropped"), F.lit(False)) if "dropped" in turns.columns else F.lit(False)
    rows = turns.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"), word("role").alias("role"),
                        word("text").alias("text"), dropped.alias("dropped")).repartition("conv")
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "dropped")
    seen = Window.partitionBy("conv", "dropped", "role", "text").orderBy("pos")
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(F.col("dropped"), 0).when(last == "", 1).when(F.row_number().over(seen) > 1, 2)
             .when(~last.isin(".", "!", "?"), 3).otherwise(0))
    initial = F.left("role", F.lit(1))
    role_code = F.coalesce(*[F.when(initial == letter, code) for code, letter in enumerate(INITIALS)], F.lit(3))
    kind = F.when(F.col("dropped"), ABSENT).when(F.col("fault").isin(1, 2), GONE).when(F.col("fault") == 3, CUT).otherwise(SOUND)
    coded = (rows.withColumn("pos", F.row_number().over(order)).withColumn("fault", fault)
             .withColumn("role_code", role_code).withColumn("symbol", kind * 4 + F.col("role_code")))
    # Every row comes twice, so that a task knows all edits before it reads the first text.
    twice = coded.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "conv", "turn", "pos", "fault", "role_code", "symbol", "with_text",
        *[F.when(F.col("with_text"), F.col(c)).alias(c) for c in ("role", "text")])
    kept = twice.sortWithinPartitions("with_text", "conv", "pos")
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return kept.mapInArrow(_repair, f"conv {conv_type}, {RESULT}").withColumnRenamed("conv", "conv_id")
