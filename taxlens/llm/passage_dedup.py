"""Remove passages that an earlier document holds, byte by byte.

A byte goes if a string of a given length covers it that also starts in a document with a
smaller id. Any two equal strings of that length share an anchor: the place whose first
bytes have the lowest hash of the string. Only anchors met more than once are followed up.
Where the surroundings of an anchor are equal as a whole, all strings in them are repeated.
Where they differ, the anchor is widened to either side, as each string holds one of the two
wider ones, and strings are compared only around those that two documents share.

Places found in a text are led back to it by its id and, where rows may share that id, by a
hash of the text (``content``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.llm.text_arrays import mixed, small_pieces
from taxlens.session import materialize

LENGTH = 50
ANCHOR_BYTES = 26
# Ids are counted as shared by slots of this many, so that the list of shared ones stays small.
ID_SLOTS = 1 << 16
NO_ID = (1 << 63) - 1
# Rows of a sorted partition that are compared at once.
CHUNK_ROWS = 50_000
# What is known of an anchor's surroundings.
ALONE, WHOLE, OPEN, LOOSE = range(4)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _padded(texts: pa.Array, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with ``gap`` zeros around each, and where each begins and ends; null is empty."""
    raw = pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()
    ends = np.cumsum([len(t) + gap for t in raw])
    return np.frombuffer(bytes(gap).join([b"", *raw, b""]), np.uint8), ends - [len(t) for t in raw], ends


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one number."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, 0, 1)


def _hashes(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes (eight or more) from each listed place on."""
    eights, total = _eights(data), np.full(len(at), width, np.uint64)
    for k in [*range(0, width - 8, 8), width - 8]:
        total = mixed(total * _ODD + eights[at + k])
    return total


def _string_starts(starts: np.ndarray, ends: np.ndarray, length: int, size: int) -> np.ndarray:
    """Whether a string of ``length`` bytes that starts at a place lies within one text."""
    inside = np.zeros(size, bool)
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        inside[start:max(start, end - length + 1)] = True
    return inside


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Places whose hash is the lowest of some string of ``length`` bytes inside one text."""
    width = length - ANCHOR_BYTES + 1
    hashes = ((_eights(data) * _ODD) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    lowest = _sliding(hashes, width, np.minimum)
    lowest[~_string_starts(starts, ends, length, len(lowest))] = 0
    padding = np.zeros(width - 1, np.uint32)
    return np.flatnonzero(_sliding(np.concatenate([padding, lowest, padding]), width, np.maximum) == hashes)


def _owners(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    """``doc_id`` and ``content`` of the listed rows."""
    return [batch.column(c).take(pa.array(rows)) for c in ("doc_id", "content")]


def _anchor_rows(length: int):
    reach = length - ANCHOR_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            data, starts, ends = _padded(piece.column("text"), length)
            at = _anchors(data, starts, ends, length)
            doc = np.searchsorted(starts, at, "right") - 1
            place = at - starts[doc]
            # Zeros beyond a text's border differ from zeros in a text.
            border = np.minimum(place, reach) * length + np.minimum(ends[doc] - at - ANCHOR_BYTES, reach)
            around = mixed(_hashes(data, at - reach, length + reach) + border.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(data, at, ANCHOR_BYTES).view(np.int64)), *_owners(piece, doc), pa.array(place), pa.array(around.view(np.int64))],
                names=["anchor", "doc_id", "content", "at", "around"])
    return run


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about CHUNK_ROWS."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK_ROWS:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.concat_batches(held)


def _first_docs(keys: list[np.ndarray], docs: np.ndarray) -> np.ndarray:
    """The smallest document among the rows with the same keys, for every row."""
    order = np.lexsort((docs, *keys))
    new = np.ones(len(docs), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], 0)
    firsts = np.empty_like(docs)
    firsts[order] = docs[order][new][np.cumsum(new) - 1]
    return firsts


def _at_border(keys: np.ndarray) -> np.ndarray:
    """Rows of a sorted chunk whose key may occur in another chunk too."""
    return (keys == keys[0]) | (keys == keys[-1])


def _met_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle rows sorted by anchor, a chunk at a time.

    ``state`` is whole (an earlier document has the same surroundings), open (the first
    with its surroundings, and others differ) or loose (known once all chunks are compared).
    """
    for batch in _chunks(batches):
        anchor, doc, around = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "around"))
        first = _first_docs([around, anchor], doc)
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        group = np.cumsum(new) - 1
        at = np.flatnonzero(new)
        differ = (np.minimum.reduceat(first, at) < np.maximum.reduceat(first, at))[group]
        state = np.where(doc > first, WHOLE, np.where(_at_border(anchor), LOOSE, np.where(differ, OPEN, ALONE)))
        settled = pa.array(state != LOOSE)
        hashes = [pc.if_else(settled, None, batch.column(c)) for c in ("anchor", "around")]
        yield pa.RecordBatch.from_arrays([hashes[0], *[batch.column(c) for c in ("doc_id", "content", "at")], hashes[1], pa.array(state.astype(np.int32))],
                                         names=["anchor", "doc_id", "content", "at", "around", "state"]).filter(pa.array(state != ALONE))


def _wider(length: int):
    """Each listed anchor widened to the left and to the right, with all bytes that strings around it can hold."""
    half = (length - ANCHOR_BYTES) // 2
    width = ANCHOR_BYTES + half
    reach = length - width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            data, starts, ends = _padded(piece.column("text"), length)
            places = piece.column("places")
            doc = np.repeat(np.arange(piece.num_rows), places.value_lengths().to_numpy())
            at = starts[doc] + places.flatten().to_numpy()
            at, doc = np.concatenate([at - half, at]), np.concatenate([doc, doc])
            fits = (at >= starts[doc]) & (at + width <= ends[doc])
            at, doc = at[fits], doc[fits]
            low, high = np.maximum(at - reach, starts[doc]), np.minimum(at + length, ends[doc])
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(data, at, width).view(np.int64)), *_owners(piece, doc), pa.array(low - starts[doc]),
                 pa.array([raw[i:j] for i, j in zip(low.tolist(), high.tolist(), strict=True)], pa.binary())], names=["core", "doc_id", "content", "start", "bytes"])
    return run


def _strings(length: int):
    """Runs of strings that an earlier document holds too, from rows sorted by core.

    A string whose core may occur in another chunk is listed with its hash, unless it is
    settled in its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            data, starts, ends = _padded(batch.column("bytes"), 8)
            at = np.flatnonzero(_string_starts(starts, ends, length, len(data)))
            row = np.searchsorted(starts, at, "right") - 1
            string, doc = _hashes(data, at, length), batch.column("doc_id").to_numpy()[row]
            place = batch.column("start").to_numpy()[row] + at - starts[row]
            again = doc > _first_docs([string], doc)
            loose = np.flatnonzero(~again & _at_border(batch.column("core").to_numpy())[row])
            known = np.flatnonzero(again)
            # Texts have gaps between them, so a run never leaves its row.
            breaks = np.diff(at[known]) != 1
            low, high = known[np.concatenate([[True], breaks])[:len(known)]], known[np.concatenate([breaks, [True]])[:len(known)]]
            hashes = pa.concat_arrays([pa.nulls(len(low), pa.int64()), pa.array(string[loose].view(np.int64))])
            yield pa.RecordBatch.from_arrays(
                [hashes, *_owners(batch, row[np.concatenate([low, loose])]), *[pa.array(np.concatenate(x)) for x in ((place[low], place[loose]), (place[high], place[loose]))]],
                names=["string", "doc_id", "content", "low", "high"])
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lows, highs in zip(batch.column("text"), batch.column("lows").to_pylist(), batch.column("highs").to_pylist(), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                low, high = np.array(lows or [], np.int64), np.minimum(np.array(highs or [], np.int64), len(data) - length)
                fits = low <= high
                np.add.at(change, low[fits], 1)
                np.add.at(change, high[fits] + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return run


def _with_content(docs: DataFrame) -> DataFrame:
    """Add a hash of the text where other rows may have the same id, and 0 elsewhere, which takes no room."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    shared = materialize(docs.groupBy("doc_id").count().filter("count > 1").select(slot.alias("slot")).distinct(), "shared-ids")
    marked = docs.withColumn("slot", slot).join(F.broadcast(shared.withColumn("shared", F.lit(True))), "slot", "left")
    return marked.select("doc_id", "text", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0)).alias("content"))


def repeated_passages(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How much of every document an earlier one holds already, and the hash of what is left.

    Texts are compared as UTF-8 bytes, as they came; matches do not cross documents and
    may overlap. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed runs) and ``kept_sha256``. A null text is empty. Ids are
    whole numbers; rows with a null id, or with the id of another row, are judged only
    against smaller ids, never against each other. Other columns are ignored; an empty table gives an empty result.
    """
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    numbered = _with_content(chosen.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))))
    owner = ["doc_id", "content"]
    reach = length - ANCHOR_BYTES
    anchors = numbered.mapInArrow(_anchor_rows(length), "anchor long, doc_id long, content long, at long, around long")
    # Sorted by anchor and document, a frequent anchor spreads over many partitions.
    ranged = anchors.repartitionByRange("anchor", "doc_id", "at").sortWithinPartitions("anchor")
    again = materialize(ranged.mapInArrow(_met_again, "anchor long, doc_id long, content long, at long, around long, state int"), "anchors")

    loose = again.filter(F.col("state") == LOOSE)
    earliest = loose.groupBy("anchor", "around").agg(F.min("doc_id").alias("first"))
    several = earliest.groupBy("anchor").agg(F.min("first").alias("a"), F.max("first").alias("b")).filter("a < b").select("anchor")
    placed = materialize(loose.join(earliest, ["anchor", "around"]), "surroundings")
    whole = again.filter(F.col("state") == WHOLE).select(*owner, "at").unionByName(placed.filter("doc_id > first").select(*owner, "at"))
    differing = again.filter(F.col("state") == OPEN).select(*owner, "at").unionByName(
        placed.filter("doc_id = first").join(several, "anchor", "left_semi").select(*owner, "at"))

    open_ends = differing.groupBy(*owner).agg(F.collect_set("at").alias("places"))
    cores = materialize(numbered.join(open_ends, owner).select(*owner, "text", "places").mapInArrow(
        _wider(length), "core long, doc_id long, content long, start long, bytes binary"), "cores")
    strings = materialize(cores.repartitionByRange("core", "doc_id", "start").sortWithinPartitions("core").mapInArrow(
        _strings(length), "string long, doc_id long, content long, low long, high long"), "strings")
    unsettled = strings.filter("string is not null")
    firsts = unsettled.groupBy("string").agg(F.min("doc_id").alias("first"))
    single = strings.filter("string is null").unionByName(unsettled.join(firsts, "string").filter("doc_id > first").drop("first")).drop("string")
    # A set, as equal rows with one id find the same spans.
    spans = whole.select(*owner, F.greatest(F.col("at") - reach, F.lit(0)).alias("low"), F.col("at").alias("high")).unionByName(single).groupBy(
        *owner).agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    joined = numbered.join(spans, owner, "left").select("doc_id", "text", F.col("spans.low").alias("lows"), F.col("spans.high").alias("highs"))
    kept = joined.mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
