"""Pack tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length matters for the plan, so it is made on that small
table. A sequence is filled greedily with the longest pieces that still fit. Then its
smallest piece is taken out again, and put back as two unpacked pieces if two exist that
fill the larger gap more tightly. The same filling is repeated while pieces of its lengths
last. Every piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxlens.llm.ordering import running_totals
from taxlens.llm.text_arrays import small_pieces
from taxlens.session import materialize

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
# Words that a Python worker remembers, about 200 bytes each; longer ones are encoded each time.
CACHED_WORDS = 1_000_000
LONGEST_CACHED = 64
# Marks that the tokenizer splits from the letters or digits before them.
END_MARKS = b".,;:!?$#%&*()[]"


def _word_model(encoder: Tokenizer) -> Tokenizer:
    """The tokenizer for lower-case ASCII words: without the steps before its model, where these leave such words whole."""
    text = encoder.normalizer.normalize_str(ascii_lowercase) if encoder.normalizer else ascii_lowercase
    parts = encoder.pre_tokenizer.pre_tokenize_str(text) if encoder.pre_tokenizer else [(text, None)]
    whole = [part for part, _ in parts] == [ascii_lowercase]
    added = any(token.content.isalpha() for token in encoder.get_added_tokens_decoder().values())
    return Tokenizer(encoder.model) if whole and not added else encoder


@lru_cache(1)
def _encoder(model: str) -> tuple[Tokenizer, Tokenizer, dict[bytes, bytes]]:
    """The tokenizer, the one for plain words, and the words they have encoded, kept by a Python worker for its next tasks."""
    encoder = Tokenizer.from_str(model)
    return encoder, _word_model(encoder), {}


def _encode_words(encoder: Tokenizer, plain: Tokenizer, words: list[bytes], known: dict[bytes, bytes]) -> dict[bytes, bytes]:
    """Token ids of each word. Words that differ only in case or in the marks at their end are encoded once."""
    cut = []
    for word in words:
        stem = word.rstrip(END_MARKS)
        cut.append((stem.lower(), word[len(stem):]) if stem[-1:].isalnum() else (word, b""))
    parts = set(chain.from_iterable(cut))
    ids = {part: known[part] for part in parts & known.keys()}
    simple, other = [], []
    for part in parts - ids.keys():
        (simple if part.isalpha() else other).append(part)
    for tokenizer, new in ((plain, simple), (encoder, other)):
        coded = tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        ids.update((p, np.array(c.ids, "<u4").tobytes()) for p, c in zip(new, coded, strict=True))
    return {word: ids[stem] + ids[marks] for word, (stem, marks) in zip(words, cut, strict=True)}


def token_pieces(docs: DataFrame, tokenizer: str, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts of all documents, cut into pieces of at most ``length`` tokens.

    The tokenizer must drop white space, as its words are then encoded one by one and
    remembered: a word costs one look-up however often it occurs.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, plain, known = _encoder(model)
        end = np.uint32(END_ID).tobytes()
        for batch in small_pieces(batches, "text"):
            rows = []
            split = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            new = list(set(chain.from_iterable(split)).difference(known))
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = list(set(chain.from_iterable(split)))
            known.update(_encode_words(encoder, plain, new, known))
            for k, words in enumerate(split):
                ids = b"".join([*map(known.__getitem__, words), end])
                rows += [(k, n, at // 4, min(len(ids) - at, 4 * length) // 4, zlib.crc32(ids[at:at + 4 * length]))
                         for n, at in enumerate(range(0, len(ids), 4 * length))]
            for word in new:
                if len(word) > LONGEST_CACHED:
                    del known[word]
            source, piece, start, size, check = map(np.array, zip(*rows, strict=True))
            kept = [batch.column(c).take(pa.array(source)) for c in ("row", "doc_id")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(piece.astype(np.int32)), *[pa.array(x.astype(np.int64)) for x in (start, size, check)]],
                                             names=["row", "doc_id", "piece", "start", "length", "ids_crc32"])

    chosen = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"row long, doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _fill(left: np.ndarray, length: int) -> list[int]:
    """Lengths of the next sequence; ``left`` counts the unpacked pieces of each length."""
    left, chosen, gap = left.copy(), [], length
    while (fits := np.flatnonzero(left[:gap + 1])).size:
        chosen.append(int(fits[-1]))
        left[fits[-1]] -= 1
        gap -= chosen[-1]
    smallest = chosen[-1]
    room = gap + smallest
    if gap:
        lengths = np.flatnonzero(left[:room])
        # The longest partner for each length that fits beside it; a length needs two pieces to be its own partner.
        rest = np.searchsorted(lengths, room - lengths, "right") - 1
        alone = (rest >= 0) & (lengths[rest] == lengths) & (left[lengths] < 2)
        rest = np.where(alone, rest - 1, rest)
        sums = np.where(rest >= 0, lengths + lengths[rest], 0)
        if sums.size and sums.max() > smallest:
            best = int(sums.argmax())
            chosen[-1:] = sorted((int(lengths[best]), int(lengths[rest[best]])), reverse=True)
    return chosen


def plan_sequences(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (piece length, first rank, how many, first sequence, offset).

    The ``how many`` pieces of that length from ``first rank`` on go to consecutive
    sequences at the same offset. The plan has a few rows per distinct length.
    """
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    used, plan, sequence = Counter(), [], 0
    while left.any():
        chosen = _fill(left, length)
        need = Counter(chosen)
        times = int(min(left[size] // n for size, n in need.items()))
        offset = 0
        for size in chosen:
            plan.append((size, used[size], times, sequence, offset))
            used[size] += times
            left[size] -= times
            offset += size
        sequence += times
    return plan


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The training sequence and the place in it of every piece of every document.

    A document is its token ids followed by id 0; a null or empty text is that id alone.
    Only documents longer than ``length`` are cut, into full pieces and one last piece.
    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Repeated rows are packed each on their own; other
    columns are ignored; an empty table gives an empty result. ``tokenizer`` is a file of
    the tokenizers library, by default word_bpe_49k.json in the folder $TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = materialize(token_pieces(docs, path, length, doc_id, text), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_sequences(counts, length)), np.int64).reshape(-1, 5)
    ranked = running_totals(pieces, [F.col(c) for c in ("length", "row", "piece")], "length", within=["length"])
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "index"))
            entry = plan[np.searchsorted(first, size << 48 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(entry[:, 3] + rank - entry[:, 1]), pa.array(entry[:, 4])],
                                             names=[*names, "sequence_id", "offset"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.select(*names, "index").mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
