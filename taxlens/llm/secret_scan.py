"""Find secrets in texts: fixed patterns, and credential values that would be hard to guess.

A value that stands where a credential is expected is judged by the number of guesses an
attacker needs: the cheapest way to build it from common words, dates, repeated
characters, keyboard walks and characters tried one by one. Only values that cost more
than a limit are reported, so "password: required" is not a secret.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
# Wider credential contexts, whose values are judged by guess cost. Before ":" or "=" the key
# name may be part of a longer identifier (DB_PASSWORD, clientSecret, secret_key_base); before
# "is" or a space, only of one joined by underscores or hyphens.
_KEYS = r"(?i:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|api[_ -]?key|private[_ -]?key|access[_ -]?key|bearer)"
# The name is always taken whole, so no part of a long one is read twice.
CONTEXT = re.compile(
    rf"""{_KEYS}(?:[A-Z0-9_-][A-Za-z0-9_-]*+)?+(?P<end>)(?:["']?(?:\s*(?P<sign>[:=])|(?![A-Za-z0-9])(?:\s*(?i:is|was)\b|\s))"""
    r"""\s*["'`]?(?P<value>[^\s"'`<>,;]{6,}))?""", re.ASCII)
WORD_IN_NAME = re.compile(rf"(?<![A-Za-z0-9]){_KEYS}(?=[_-]|\Z)", re.ASCII)
# Guesses (as a power of ten) beyond which a value counts as secret.
LEAST_GUESSES = 10.0
# Longest word, date or walk that is looked up at once; longer values are put together from parts.
LONGEST_PART = 24

# Words that people build passwords from, the most frequent first.
PASSWORD_WORDS = (
    "password admin welcome login letmein dragon monkey master shadow sunshine princess football baseball qwerty iloveyou "
    "superman batman trustno hello freedom whatever secret summer winter spring autumn flower cheese computer internet "
    "server access user guest root test demo example default change changeme required optional null none true false "
    "string value token key api private public your my the and for here enter forgot reset please company service"
)
# Words that follow a colon or an equals sign in prose and settings, from which a value of letters alone may be built.
PROSE_WORDS = (
    "about above account action active after again against algorithm all allow allowed also always amount an another any application are around as at "
    "authentication authorization available back based be because been before being below best better between both build business but by call can card case "
    "certificate character characters check city class client code common company configuration configured confidential connection contact content could country create "
    "credential credentials current customer data database date day days deleted denied description details development different disabled do does done down during each "
    "either email empty enabled encrypted encryption environment error even every everyone everything example expired expires failed family few field file files find first "
    "following follow found from full function general generate generated get give given go good government great group had has have he help her here hidden high him his home "
    "how however identity if important in include including incorrect information input instead internal into invalid is issue it items its just keep kind know language large last later "
    "least less letters level life like line list little local located location long look made make making management manager many market masked may me means message method might "
    "minimum missing more most much must name names need needed network never new next no not nothing notice now number numbers object of off often old on once one only open "
    "operation option options or order organization other others our out over own page parameter part people permission person personal phrase place placeholder please point "
    "possible present private problem process processing product production program project protected protection provide provided public question random read received recommended redacted "
    "reference removed report request requested response result results return right same save school secure security see send sentence sequence service services session set setting settings several "
    "shared she should show signature simple since small so some someone something sometimes special specific standard start state still storage store stored strength strong such support supported "
    "system take team technology temporary text than that their them then there these they thing things think this those through time to today together too turn two type undefined under "
    "understanding unique university unknown unspecified until up update updated upon us use used username users using valid value values variable various verification version very want was water way we "
    "week welcome well were what when where whether which while who whole why will with within without word words work working world would wrong year years yes you"
)
NOT_PROSE = re.compile(r"[^A-Za-z.]")
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def _walks() -> frozenset[str]:
    rows = [*KEYBOARD_ROWS, *map("".join, zip(*KEYBOARD_ROWS[:3], strict=False)), "abcdefghijklmnopqrstuvwxyz"]
    return frozenset(part for row in rows for line in (row, row[::-1]) for part in (line[i:i + 2] for i in range(len(line) - 1)))


_WALKS = _walks()
_RANKS = {word: rank for rank, word in enumerate(dict.fromkeys(PASSWORD_WORDS.split()), 2)}
_PROSE_RANKS = _RANKS | {word: rank for rank, word in enumerate(PROSE_WORDS.split(), len(_RANKS) + 2) if word not in _RANKS}


def _alphabet(value: str) -> int:
    """How many characters an attacker tries at each place."""
    size = sum(n for pattern, n in ((r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^A-Za-z0-9]", 33)) if re.search(pattern, value))
    return 16 if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) and size > 10 else size


def guess_cost(value: str) -> float:
    """Power of ten of the guesses needed for ``value``, by its cheapest segmentation.

    A value of letters and full stops alone is also put together from words of prose.
    """
    ranks = _RANKS if NOT_PROSE.search(value) else _PROSE_RANKS
    single = log10(max(_alphabet(value), 2))
    lower = value.lower()
    cheapest = [0.0] + [float("inf")] * len(value)
    repeat = walk = 0
    for end in range(1, len(value) + 1):
        same = end > 1 and value[end - 1] == value[end - 2]
        repeat = repeat + 1 if same else 1
        walk = walk + 1 if lower[max(end - 2, 0):end] in _WALKS else 1
        cheapest[end] = cheapest[end - 1] + single
        if repeat > 2:
            cheapest[end] = min(cheapest[end], cheapest[end - repeat] + single + log10(repeat))
        if walk > 2:
            cheapest[end] = min(cheapest[end], cheapest[end - walk] + 2 + log10(walk))
        for start in range(max(0, end - LONGEST_PART), end - 1):
            part = lower[start:end]
            if part in ranks:
                capital = 0 if value[start:end] == part else log10(2) if value[start + 1:end] == part[1:] else log10(len(part)) + 1
                cheapest[end] = min(cheapest[end], cheapest[start] + log10(ranks[part]) + capital)
            elif part[0].isdigit() and end - start >= 4 and DATE.fullmatch(part):
                cheapest[end] = min(cheapest[end], cheapest[start] + log10(366 * 100 if len(part) > 4 else 100))
    return cheapest[-1]


_cached_cost = lru_cache(1 << 14)(guess_cost)


def find_spans(text: str, least_guesses: float = LEAST_GUESSES) -> list[tuple[int, int, int]]:
    """All (start, kind index, end) in ``text``, sorted."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = list(found)
    for match in CONTEXT.finditer(text):
        start, end = match.span("value")
        if start < 0:
            continue
        judged = match["sign"] or (NOT_PROSE.search(match["value"]) and WORD_IN_NAME.search(text, match.start(), match.end("end")))
        if judged and not any(s < end and start < e for s, _, e in base) and _cached_cost(match["value"]) >= least_guesses:
            found.append((start, 3, end))
    return sorted(found)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_guesses: float = LEAST_GUESSES) -> DataFrame:
    """Secrets of every document: counts by pattern and the place of each.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``n_guess``, ``base_sha256`` (of the pattern spans alone) and ``spans``, written
    kind:start:end in code points with the end exclusive, sorted by start and then in the
    order assign, access, hex, guess. A value of letters and full stops alone is judged by
    guess cost after ":" or "="; after "is" or a space it counts as prose. Texts and key names of
    any length are read whole, in one pass. A null text is empty and has none. Repeated rows are
    scanned alike, other columns are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, lists = [[], [], [], []], [], []
            for value in batch.column("text"):
                spans = find_spans(value.as_py() or "", least_guesses)
                for kind, column in enumerate(counts):
                    column.append(sum(k == kind for _, k, _ in spans))
                named = [(k, f"{KINDS[k]}:{start}:{end}") for start, k, end in spans]
                digests.append(hashlib.sha256(",".join(s for k, s in named if k < 3).encode()).hexdigest())
                lists.append(",".join(s for _, s in named))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans"])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string")
