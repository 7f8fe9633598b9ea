"""Keep documents whose characters and common words are spread as in ordinary prose.

For each language a reference is learned from all documents that pass the basic rules: the
mean shares of character classes and of common words. A document is compared to the
references by Jensen-Shannon distance, and the nearest language counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.llm.text_arrays import is_space, per_text, small_pieces, span_hashes, spans, text_bytes, windows
from taxlens.session import materialize

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was on are as with be by this at from or an have not "
    "der die und das von zu mit den ist im für ein eine auf dem nicht des sich auch als "
    "le la les de des et en un une du que est pour dans qui sur par pas au avec "
    "el los las y del se por con para una su al lo como más o pero sus"
)
SYMBOLS = "#*$%&|<>"
# Character classes: lower case, upper case, letters beyond ASCII, digits, sentence marks, symbols, other marks.
CLASSES = 7
FEWEST_WORDS = 20
REPEATED_PERCENT = 30
WINDOW = 8
# Documents that a language needs for a reference of its own.
FEWEST_DOCUMENTS = 30
# Below this many words the histograms are not judged.
FEWEST_WORDS_JUDGED = 20
# Largest distances of a very long text, and what is added over the square root of the length,
# since the shares of a short text scatter more.
FARTHEST_CLASSES, CLASS_SLACK = 0.14, 2.0
FARTHEST_WORDS, WORD_SLACK = 0.2, 1.0

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, classes array<long>, commons array<long>"


def _class_table() -> np.ndarray:
    table = np.full(256, 6, np.int8)
    for group, chars in ((0, range(97, 123)), (1, range(65, 91)), (2, range(192, 256)), (3, range(48, 58)),
                         (4, b".,;:?'\"-()"), (5, SYMBOLS.encode())):
        table[list(chars)] = group
    return table


def _words() -> list[str]:
    return sorted(set(COMMON_WORDS.split()))


def _repeats(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which items have an equal key in the same text: 1 for the first, 2 for later ones."""
    order = np.lexsort((keys, text))
    same = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    found = np.zeros(len(keys), np.int8)
    found[order[:-1][same]] = 1
    found[order[1:][same]] = 2
    return found


def _measure(texts: pa.Array, table: np.ndarray, common: np.ndarray) -> list[np.ndarray]:
    data, bounds = text_bytes(texts)
    docs = len(bounds) - 1
    space = is_space(data)
    starts, ends = spans(~space, bounds)
    firsts = np.searchsorted(starts, bounds)
    word_text = np.repeat(np.arange(docs), np.diff(firsts))
    hashes = span_hashes(data, starts, ends)
    characters = ((data & 0xC0) != 0x80) & ~space

    lines, line_ends = spans(data != 10, bounds)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
    lines, line_ends = lines[filled], line_ends[filled]
    line_text = np.searchsorted(bounds, lines, "right") - 1
    again = _repeats(span_hashes(data, lines, line_ends), line_text) == 2

    keys, at = windows(hashes, firsts, WINDOW)
    at = at[_repeats(keys, word_text[at]) > 0]
    covered = np.zeros(len(hashes) + WINDOW + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    repeated = np.cumsum(covered)[:len(hashes)] > 0

    classes = np.where(characters, table[data], -1)
    shares = [per_text(classes == k, bounds) for k in range(CLASSES)]

    # Common words are met in lower case and without marks at their end.
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    last = lower[ends - 1] if len(ends) else lower[:0]
    bare = ends - np.isin(last, np.frombuffer(b".,;:!?", np.uint8))
    word = span_hashes(lower, starts, bare)
    index = np.searchsorted(common, word)
    known = common[np.minimum(index, len(common) - 1)] == word
    counts = np.bincount(word_text[known] * len(common) + index[known], minlength=docs * len(common)).reshape(docs, len(common))
    return [np.diff(firsts), per_text(characters, bounds), per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), bounds),
            np.bincount(line_text[again], minlength=docs), np.bincount(word_text[repeated], minlength=docs),
            np.stack(shares, 1), counts]


def text_measures(docs: DataFrame, columns: dict[str, str], text: str) -> DataFrame:
    """Basic counts and histograms of every text, beside the ``columns`` (new name to old)."""
    words = [w.encode() for w in _words()]
    ends = np.cumsum([len(w) for w in words])
    common = np.sort(span_hashes(np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], ends[:-1]]), ends))
    table = _class_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            *numbers, shares, counts = _measure(piece.column("text"), table, common)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, m.size + 1, m.shape[1], dtype=np.int32)), pa.array(m.ravel().astype(np.int64)))
                     for m in (shares, counts)]
            yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in columns], *[pa.array(n.astype(np.int64)) for n in numbers], *lists],
                                             names=[*columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "commons"])

    chosen = docs.select(*[F.col(old).alias(new) for new, old in columns.items()], F.col(text).alias("text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema if f.name != "text")
    return chosen.mapInArrow(run, f"{kept}, {_MEASURES}")


def _shares(column: str, total: str):
    return F.transform(column, lambda n: n / F.greatest(F.col(total), F.lit(1)))


def _distance(one: str, other: str):
    """Jensen-Shannon distance (base 2, 0 to 1) of two lists of shares; what the shares leave up to 1 is one more class."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    pair = lambda x, y: part(x, y) + part(y, x)
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    rest = lambda c: F.greatest(1 - total(c), F.lit(0.0))
    return F.sqrt(F.greatest((total(F.zip_with(one, other, pair)) + pair(rest(one), rest(other))) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  farthest_classes: float = FARTHEST_CLASSES, farthest_words: float = FARTHEST_WORDS) -> DataFrame:
    """Basic counts and the verdict of the divergence rule for every document.

    ``base_failed``: under 20 words, or over 30% of the words in 8-word runs that recur in
    the text. ``kept`` is false then, and also when the character classes or the common
    words lie farther from every language's reference than allowed for the text's length.
    References come from all documents that pass the basic rules and name a language; one with
    fewer than 30 such documents has none, so its texts must resemble those of other languages.
    Without any reference, only the basic rules count. Texts are measured whole. A null text has no words. Repeated rows are judged alike,
    other columns are ignored, and an empty table gives an empty result.
    """
    measured = materialize(text_measures(docs, {"doc_id": doc_id, "lang": lang}, text), "measures")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    shared = measured.withColumns({"base_failed": failed, "classes": _shares("classes", "word_chars"), "commons": _shares("commons", "n_words")})
    mean = lambda column, n: F.array(*[F.avg(F.get(column, k)) for k in range(n)])
    fine = shared.filter(~F.col("base_failed") & F.col("lang").isNotNull())
    references = fine.groupBy("lang").agg(mean("classes", CLASSES).alias("classes"), mean("commons", len(_words())).alias("commons"),
                                            F.count(F.lit(1)).alias("documents")).filter(F.col("documents") >= FEWEST_DOCUMENTS).collect()
    near = lambda column: F.least(*[_distance(column, F.array(*map(F.lit, r[column]))) for r in references], F.lit(1.0), F.lit(1.0))
    scored = shared.withColumns({"class_distance": near("classes"), "word_distance": near("commons")} if references
                                else {"class_distance": F.lit(0.0), "word_distance": F.lit(0.0)})
    far = (F.col("class_distance") > farthest_classes + CLASS_SLACK / F.sqrt("word_chars")) | (
        F.col("word_distance") > farthest_words + WORD_SLACK / F.sqrt("n_words"))
    far = F.when(F.col("n_words") >= FEWEST_WORDS_JUDGED, far).otherwise(False)
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "word_distance")
