"""Score texts for toxicity by their nearest labelled examples.

Words and word beginnings that occur more often in toxic examples span a TF-IDF space.
Each text is compared by cosine to the labelled examples there, exactly: an inverted index
keeps, for each term and block of examples, the largest weight, and blocks that can't reach
the nearest neighbours found so far are skipped. The neighbours vote, nearer ones with more
weight, and the vote is the share of toxic texts to expect among such neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.session import materialize

# Most labelled rows of each class that the index is fitted on.
EXAMPLES_PER_CLASS = 10_000
NEIGHBOURS = 40
BLOCK = 64
# Weight of the overall toxic share in each vote, in neighbours of full weight.
PRIOR_VOTES = 0.3
# Beginnings of words that count as terms of their own, so that inflected forms match.
STEM_LENGTHS = (4, 5, 6, 7)
LEAST_TOXIC_TEXTS = 3
# How far beyond chance a term must lean to toxic examples, for each power of ten of their
# number: more examples bring more terms, and with them more that lean by chance.
SURPRISE_PER_POWER = 0.75
# How many times more frequent in toxic examples than in others a term must be.
LEAST_LIFT = 3.0

WORD = re.compile(r"[^\W\d_]+")


def _terms(word: str) -> list[str]:
    return [word, *[word[:n] + "*" for n in STEM_LENGTHS if len(word) > n]]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts of a partition hold each term."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            words = set(WORD.findall((text.as_py() or "").lower()))
            counts[toxic].update({t for w in words for t in _terms(w)})
    terms = list(counts[0] | counts[1])
    for at in range(0, len(terms), 50_000):
        part = terms[at:at + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *[pa.array([c[t] for t in part], pa.int64()) for c in counts]],
                                         names=["term", "clean", "toxic"])


def _term_counts(vocabulary: dict[str, int]):
    """A function that turns texts into lists of vocabulary terms and their counts."""
    class Known(dict):
        def __missing__(self, word: str) -> tuple[int, ...]:
            if len(self) > 500_000:
                self.clear()
            found = self[word] = tuple(vocabulary[t] for t in _terms(word) if t in vocabulary)
            return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known()
        for batch in batches:
            rows = [sorted(Counter(t for w in WORD.findall((text.as_py() or "").lower()) for t in known[w]).items()) for text in batch.column("text")]
            lists = [pa.array([[pair[k] for pair in row] for row in rows], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), *lists], names=["doc_id", "content", "terms", "counts"])

    return run


class ExampleIndex:
    """Labelled TF-IDF vectors with exact nearest-neighbour search; equal vectors are one entry."""

    def __init__(self, vectors: list[tuple[tuple[int, ...], tuple[int, ...], float, float, int]], idf: np.ndarray) -> None:
        """``vectors``: terms, counts, toxic weight, clean weight and an example id."""
        self.idf = idf
        vectors = sorted(vectors)
        self.toxic, self.clean = (np.array([v[k] for v in vectors]) for k in (2, 3))
        self.ids = [v[4] for v in vectors]
        self.share = self.toxic.sum() / max((self.toxic + self.clean).sum(), 1e-9)
        self.without_terms = np.array([k for k, v in enumerate(vectors) if not v[0]], np.int64)
        weights = [self.weigh(v[0], v[1]) for v in vectors]
        self.blocks = max(1, -(-len(vectors) // BLOCK))
        term = np.array([t for v in vectors for t in v[0]], np.int64)
        entry = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        value = np.concatenate([*weights, np.zeros(0)])
        order = np.lexsort((entry, term))
        self.entry, self.value = entry[order], value[order]
        self.start = np.searchsorted(term[order] * self.blocks + self.entry // BLOCK, np.arange(len(idf) * self.blocks + 1))
        self.largest = np.zeros((len(idf), self.blocks), np.float32)
        np.maximum.at(self.largest, (term, entry // BLOCK), value.astype(np.float32))

    def weigh(self, terms: tuple[int, ...], counts: tuple[int, ...]) -> np.ndarray:
        """Unit vector of log term counts times inverse document frequencies."""
        weights = (1 + np.log(np.array(counts, float))) * self.idf[list(terms)] if terms else np.zeros(0)
        return weights / max(np.sqrt((weights ** 2).sum()), 1e-12)

    def nearest(self, terms: tuple[int, ...], counts: tuple[int, ...], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries and cosines of the nearest ``k`` examples, with all ties of the last."""
        query, rows = self.weigh(terms, counts), np.array(terms)
        bounds = query @ self.largest[rows]
        order = np.argsort(-bounds, kind="stable")
        scores, least, at, size = np.zeros(len(self.ids)), 0.0, 0, 4
        while at < self.blocks and bounds[order[at]] >= max(least - 1e-6, 1e-9):
            chunk = order[at:at + size]
            scores += self._cosines(rows, query, chunk[bounds[chunk] >= least - 1e-6])
            at, size = at + size, 4 * size
            entries = np.flatnonzero((scores > 0) & (scores >= least - 1e-9))
            entries = entries[np.argsort(-scores[entries].round(9), kind="stable")]
            reached = np.searchsorted(np.cumsum(self.toxic[entries] + self.clean[entries]), k)
            if reached < len(entries):
                least = scores[entries[reached]]
                entries = entries[scores[entries] >= least - 1e-9]
        return entries, scores[entries]

    def _cosines(self, terms: np.ndarray, query: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines of the examples in the given blocks, from the postings of the query's terms."""
        cells = (terms[:, None] * self.blocks + blocks).ravel()
        first, sizes = self.start[cells], self.start[cells + 1] - self.start[cells]
        postings = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.entry[postings], np.repeat(np.repeat(query, len(blocks)), sizes) * self.value[postings], len(self.ids))

    def vote(self, terms: tuple[int, ...], counts: tuple[int, ...], k: int) -> tuple[float, list[int]]:
        """Expected toxic share and the nearest examples. A text without terms is near to the examples without terms."""
        if terms:
            entries, cosines = self.nearest(terms, counts, k)
            votes = 0.05 / (1.05 - np.minimum(cosines, 1))
        else:
            entries = self.without_terms
            votes = np.ones(len(entries))
        toxic, clean = (votes * self.toxic[entries]).sum(), (votes * self.clean[entries]).sum()
        score = (toxic + PRIOR_VOTES * self.share) / (toxic + clean + PRIOR_VOTES)
        return float(score), [self.ids[e] for e in entries[:3]]


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                    examples: int = EXAMPLES_PER_CLASS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Toxicity of every text: ``doc_id``, ``held_out``, ``score``, ``predicted`` and ``evidence``.

    Labels of held-out rows (crc32 of the id as text divisible by 5) are never used. At most
    ``examples`` labelled rows of each class are learned from, those with the lowest hash of
    their id; they are weighted so that the classes keep their true ratio. Inverse document
    frequencies come from all of ``docs``. ``evidence`` lists up to three nearest examples; ``content`` is the
    xxhash64 of the text, which with ``doc_id`` finds the row again.
    A null text is empty, null labels and labels without a text are ignored, and repeated
    rows score alike. Without labels every score is 0. Other columns are ignored.
    """
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held)
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    part = lambda k: known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    sample = materialize(part(0).unionByName(part(1)).dropDuplicates(["doc_id"]), "examples")
    used = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}

    # The sample has at most 2 x `examples` ids, so it is sent to the texts.
    terms = chosen.join(F.broadcast(sample), "doc_id").select("text", "toxic").mapInArrow(_count_terms, "term string, clean long, toxic long")
    summed = terms.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean_total, toxic_total = used.get(0, 0) + 1, used.get(1, 0) + 1
    expected = (F.col("toxic") + F.col("clean")) * toxic_total / (clean_total + toxic_total)
    surprise = (F.col("toxic") - expected) / F.sqrt(expected * clean_total / (clean_total + toxic_total))
    lifted = F.col("toxic") * clean_total >= LEAST_LIFT * F.col("clean") * toxic_total
    best = summed.filter((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (surprise >= SURPRISE_PER_POWER * log10(toxic_total)) & lifted).select("term")
    # Bounded by the words of the examples.
    vocabulary = {r["term"]: k for k, r in enumerate(best.orderBy("term").collect())}

    kind = chosen.schema["doc_id"].dataType.simpleString()
    vectors = materialize(chosen.mapInArrow(_term_counts(vocabulary), f"doc_id {kind}, content long, terms array<int>, counts array<int>"), "vectors")
    frequency = {r["term"]: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    n = vectors.count()
    idf = np.array([log((n + 1) / (frequency.get(k, 0) + 1)) + 0.1 for k in range(len(vocabulary))])
    rows = vectors.join(F.broadcast(sample), "doc_id").groupBy("terms", "counts").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"), F.min("doc_id").alias("doc_id")).collect()
    # Each clean example stands for as many labelled rows as a toxic one.
    ratio = {k: totals.get(k, 0) / max(used.get(k, 0), 1) for k in (0, 1)}
    scale = min((r for r in ratio.values() if r), default=1)
    index = ExampleIndex([(tuple(r["terms"]), tuple(r["counts"]), r["toxic"] * ratio[1] / scale, r["clean"] * ratio[0] / scale, r["doc_id"]) for r in rows], idf)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voted: dict[tuple, tuple[float, list[int]]] = {}
        for batch in batches:
            keys = [(tuple(t), tuple(c)) for t, c in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist(), strict=True)]
            if len(voted) > 200_000:
                voted.clear()
            for key in set(keys) - voted.keys():
                voted[key] = index.vote(*key, neighbours)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), pa.array([voted[k][0] for k in keys], pa.float64()), pa.array([voted[k][1] for k in keys], pa.list_(batch.column("doc_id").type))],
                names=["doc_id", "content", "score", "evidence"])

    scored = vectors.mapInArrow(score, f"doc_id {kind}, content long, score double, evidence array<{kind}>")
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence", "content")
