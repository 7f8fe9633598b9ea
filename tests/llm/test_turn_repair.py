"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import re
import zlib
from collections import defaultdict

import numpy as np

from taxlens.llm.turn_repair import cheapest_edits, damage_turns, letters, pair_rules, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, symbol string"
COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _search(rows):
    """Cheapest edits of (role, text, fault) rows: a best-first search over cost and letters."""
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        initials = "".join(r[:1] or "?" for r, _ in out)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, (*out, (new, text))))


def _expected(rows):
    """Plain reading of the damage and the repair, one conversation at a time."""
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        role, text = " " if role is None else role, " " if text is None else text
        kind = zlib.crc32(f"{' ' if conv is None else conv}:{' ' if turn is None else turn}".encode()) % 20
        text = "" if kind == 1 else re.sub("[.!?]", "", text) if kind == 2 else text
        talks[conv] += [(turn, "user" if kind == 4 else role, text)] * {0: 0, 3: 2}.get(kind, 1)
    out = {}
    for conv, talk in talks.items():
        talk.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        seen, faulty = set(), []
        for _, role, text in talk:
            words = re.sub("[ \t-\r]", "", text)
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
            faulty.append((role, text, fault))
            seen.add((role, text))
        turns = [t for t, _, _ in talk if t is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        count = lambda name: sum(f == name for _, _, f in faulty)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(talk, talk[1:])]
        cost, audit, repaired = _search(faulty)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        out[conv] = (gaps, count("blank"), count("duplicate"), count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)
    return out


def _made_up(seed: int, conversations: int):
    rng = np.random.default_rng(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant", None, "", "tool"]
    texts = ["Yes.", "No", "Why?", "", " \t", None, "Well! \n", "été", "One. two", "Go on."]
    for conv in range(conversations):
        for turn in range(rng.integers(1, 7)):
            text = texts[rng.integers(10)] if rng.random() < 0.5 else f"Made up {rng.integers(99)}."
            yield (conv, None if rng.random() < 0.05 else int(turn + (rng.random() < 0.1)), roles[rng.integers(10)] if rng.random() < 0.4 else
                   ["user", "assistant"][turn % 2], text, "x")


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = [*_made_up(1, 150), (None, 1, "user", "No id.", "x"), (None, 2, "user", "No id.", "x")]
    rows += rows[5:9]
    result = repair_turns(damage_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    expected = _expected(rows)
    assert len(result) == len(expected)
    for row in result:
        assert tuple(row[c] for c in COLUMNS) == expected[row.conv_id], row


def test_a_long_conversation_spans_many_batches(spark):
    rows = [(7, t, ["user", "assistant"][t % 2], f"Made up {t}.", None) for t in range(3000) if t != 100]
    row = repair_turns(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (1, 1, 3, "K" * 100 + "I" + "K" * 2899)
    lines = [f"{r}:{t}" for _, _, r, t, _ in rows]
    lines.insert(100, "user:")
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_empty_table_and_conversations_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_turns(damage_turns(empty)).collect() == []
    gone = spark.createDataFrame([(1, 0, "user", "Hi.", True)], "conv_id long, turn long, role string, text string, dropped boolean")
    assert tuple(repair_turns(gone).first())[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_pair_rules_give_back_each_sequence():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 40, 200)
    firsts = np.cumsum(sizes) - sizes
    symbols = np.where(rng.random(sizes.sum()) < 0.7, 1, rng.integers(0, 12, sizes.sum()))
    rules, roots = pair_rules(symbols, firsts, 12)
    spelled = [(i,) for i in range(12)]
    for left, right in rules:
        spelled.append(spelled[left] + spelled[right])
    assert [s for root in roots for s in spelled[root]] == symbols.tolist()
    assert len(set(rules)) == len(rules)


def test_long_sequences_take_few_rounds():
    edits = cheapest_edits(np.tile([1, 2], 50_000), np.array([0]))
    assert edits == [(0, "K" * 100_000)]
    assert letters((("I", "K"), ("D", ("K", "")))) == "IKDK"
