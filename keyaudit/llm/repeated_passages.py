"""Removal of passages that occur more than once in a corpus, found by suffix sorting.

Every byte covered by a string of ``length`` bytes (400 by default) that also starts
somewhere else goes, within one document or across documents. Sorting every suffix of a
large corpus would move each byte hundreds of times, so only sampled suffixes are sorted:

1. In every ``length``-byte string, the 64-byte gram with the smallest hash is its anchor.
   Equal strings have the same anchor at the same place, so a repeated string has an anchor
   whose gram occurs twice. Anchors whose gram is unique drop out after one aggregation.
2. What surrounds an anchor, as far as strings containing it reach, is its context. Anchors
   with equal contexts cover them whole.
3. The remaining contexts meet in groups that share at least 232 bytes around the gram. Each
   group is sorted by the text left of the gram, and each set of contexts with a common left
   part by the text to the right. Neighbours in that order have the longest matches.
4. A group with very many contexts is not brought together. Its strings are counted by hash.

Steps 3 and 4 give the same, exact result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.llm.hashing import Texts
from keyaudit.llm.suffix_sort import prefix_groups, suffix_order
from keyaudit.sources.checkpoints import materialize

LENGTH = 400
GRAM = 64
#: Contexts that are sorted together in one task.
GROUP_ROWS = 20_000
_BATCH_BYTES = 1_000_000


def _slices(texts: list[bytes], most: int = _BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of at most ``most`` bytes together, one text at least."""
    first, size = 0, 0
    for place, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, place
            first, size = place, 0
        size += len(text)
    if texts:
        yield first, len(texts)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _anchors(length: int):
    """For every text, the anchors of its strings and the hashes of what surrounds them."""
    reach, half = length - GRAM, (length - GRAM + 1) // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value or b"" for value in batch["text"].cast(pa.binary()).to_pylist()]
            keys = batch["row_key"].to_numpy()
            long_ = [k for k, text in enumerate(texts) if len(text) >= length]
            keys, texts = keys[long_], [texts[k] for k in long_]
            for low, high in _slices(texts):
                part = Texts(texts[low:high])
                sums = part.prefix_sums()
                grams = np.arange(len(part.data) - GRAM + 1)
                ranks = part.range_hashes(sums, grams, grams + GRAM)
                ranks &= np.uint64(0xFFFFFFFF00000000)
                ranks |= grams.astype(np.uint64)
                chosen = _sliding_minimum(ranks, reach + 1)
                inside = np.zeros(len(part.data) + 1, np.int8)
                inside[part.starts] = 1
                inside[part.starts + part.sizes - length + 1] = -1
                chosen = chosen[np.cumsum(inside, dtype=np.int8)[: len(chosen)] > 0]
                at = (chosen[np.concatenate(([True], chosen[1:] != chosen[:-1]))] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                doc = np.searchsorted(part.starts, at, "right") - 1
                before = np.minimum(at - part.starts[doc], reach)
                after = np.minimum(part.starts[doc] + part.sizes[doc] - at, length)
                whole = part.range_hashes(sums, at - before, at + after)
                whole ^= (before * 1_000_003 + after).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                # A text that repeats itself has the same context many times: one row lists its places.
                order = np.lexsort((at, whole, doc))
                new = np.concatenate(([True], (whole[order][1:] != whole[order][:-1]) | (doc[order][1:] != doc[order][:-1])))
                places = pa.ListArray.from_arrays(
                    pa.array(np.append(np.flatnonzero(new), len(at)).astype(np.int32)), pa.array((at - part.starts[doc])[order])
                )
                first = order[new]
                at, doc, before, after, whole = at[first], doc[first], before[first], after[first], whole[first]
                left = part.range_hashes(sums, at - np.minimum(before, half), at + GRAM)
                right = part.range_hashes(sums, at, at + np.minimum(after, GRAM + half)) ^ np.uint64(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[low:high][doc]),
                        places,
                        pa.array(before.astype(np.int32)),
                        pa.array(after.astype(np.int32)),
                        pa.array(part.range_hashes(sums, at, at + GRAM).view(np.int64)),
                        pa.array(whole.view(np.int64)),
                        pa.array(left.view(np.int64), mask=before < half),
                        pa.array(right.view(np.int64), mask=after < GRAM + half),
                    ],
                    ["row_key", "places", "before", "after", "gram", "context", "left_part", "right_part"],
                )

    return find


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the contexts asked for in ``wanted``, one row per group."""
    schema = pa.schema([("group", pa.int64()), ("crowded", pa.bool_()), ("context", pa.int64()), ("before", pa.int32()), ("bytes", pa.binary())])
    for batch in batches:
        rows, size = [], 0
        for text, wanted in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["wanted"].to_pylist(), strict=True):
            for w in wanted:
                context = text[w["at"] - w["before"] : w["at"] + w["after"]]
                rows.append({"group": w["group"], "crowded": w["crowded"], "context": w["context"], "before": w["before"], "bytes": context})
                size += len(context)
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def longest_matches(contexts: list[bytes], before: list[int], length: int) -> tuple[list[int], list[int]]:
    """How far, left and right of its gram, each context is covered by strings it shares.

    ``contexts`` are different byte strings with the same gram after ``before`` bytes. The
    results are 0 where no string of ``length`` bytes is shared.
    """
    left, right = np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64)
    order, shared = suffix_order([c[:b][::-1] for c, b in zip(contexts, before, strict=True)])
    order = np.array(order)
    # The ends are sorted once. In any part of them, the common prefix of two neighbours is the
    # smallest one between their places, looked up in a table of minima over powers of two.
    by_end, overlaps = suffix_order([c[b + GRAM :] for c, b in zip(contexts, before, strict=True)])
    by_end, rank = np.array(by_end), np.empty(len(contexts), np.int64)
    rank[by_end] = np.arange(len(contexts))
    minima = [np.array(overlaps, np.int64)]
    while 2 ** len(minima) <= len(contexts):
        half = 2 ** (len(minima) - 1)
        minima.append(np.append(np.minimum(minima[-1][:-half], minima[-1][half:]), minima[-1][-half:]))
    minima = np.stack(minima)
    for first, last, common in prefix_groups(shared):
        ranks = np.sort(rank[order[first : last + 1]])
        level = np.frexp(ranks[1:] - ranks[:-1])[1] - 1
        near = np.minimum(minima[level, ranks[:-1] + 1], minima[level, ranks[1:] + 1 - 2**level])
        ahead = GRAM + np.maximum(np.append(near, 0), np.append(0, near))
        long_ = common + ahead >= length
        members = by_end[ranks[long_]]
        left[members] = np.maximum(left[members], common)
        right[members] = np.maximum(right[members], ahead[long_])
    return left.tolist(), right.tolist()


def _sort_groups(length: int):
    def sort(table: pa.Table) -> pa.Table:
        names, first = np.unique(table["context"].to_numpy(), return_index=True)
        rows = table.select(["before", "bytes"]).take(pa.array(first))
        left, right = longest_matches(rows["bytes"].to_pylist(), rows["before"].to_pylist(), length)
        found = [k for k, n in enumerate(right) if n]
        return pa.table(
            {
                "context": pa.array(names[found], pa.int64()),
                "left": pa.array([left[k] for k in found], pa.int32()),
                "right": pa.array([right[k] for k in found], pa.int32()),
            }
        )

    return sort


def _strings(length: int):
    """Hashes of all strings of ``length`` bytes that hold the gram of a context."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, before = batch["bytes"].to_pylist(), batch["before"].to_pylist()
            for low, high in _slices(contexts, 100_000):
                part = Texts(contexts[low:high])
                counts = part.sizes - length + 1
                owner = np.repeat(np.arange(high - low), counts)
                begins = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                found = part.range_hashes(part.prefix_sums(), part.starts[owner] + begins, part.starts[owner] + begins + length)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["group"].slice(low, high - low).take(pa.array(owner)),
                        pa.array(found.view(np.int64)),
                        batch["context"].slice(low, high - low).take(pa.array(owner)),
                        pa.array((np.array(before[low:high])[owner] - begins).astype(np.int32)),
                    ],
                    ["group", "string", "context", "left"],
                )

    return hashes


def row_key(id_column: str, text_column: str) -> Column:
    """The key by which spans belong to rows; rows equal in both columns share it."""
    return F.xxhash64(F.col(id_column), F.col(text_column).cast("string"))


def repeated_spans(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """The bytes of each text that a repeated string of ``length`` bytes covers.

    Returns ``row_key`` and ``spans``, an array of (begin, end) byte offsets that may overlap,
    for rows that have any. A text that occurs twice is repeated whole if it is long enough.
    """
    rows = docs.select(row_key(id_column, text_column).alias("row_key"), F.col(text_column).cast("string").alias("text"))
    anchors = materialize(
        rows.mapInArrow(
            _anchors(length),
            "row_key long, places array<long>, before int, after int, gram long, context long, left_part long, right_part long",
        )
    )
    common = anchors.groupBy("gram").agg(F.sum(F.size("places")).alias("n")).where("n > 1").select("gram")
    anchors = materialize(anchors.join(common, "gram").drop("gram"))
    contexts = materialize(
        anchors.groupBy("context").agg(
            F.sum(F.size("places")).alias("n"),
            F.min(F.struct("row_key", F.col("places")[0].alias("at"), "before", "after", "left_part", "right_part")).alias("first"),
        )
    )
    groups = contexts.select(
        "context", "first.row_key", "first.at", "first.before", "first.after",
        F.explode(F.array("first.left_part", "first.right_part")).alias("group"),
    ).where("group is not null")
    sizes = groups.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    wanted = (
        groups.join(sizes, "group")
        .withColumn("crowded", F.col("size") > group_rows)
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("group", "crowded", "context", "at", "before", "after")).alias("wanted"))
    )
    cut = (
        rows.join(wanted, "row_key")
        .select("text", "wanted")
        .mapInArrow(_cut, "group long, crowded boolean, context long, before int, bytes binary")
    )
    cut = materialize(cut)
    sorted_ = cut.where("not crowded").groupBy("group").applyInArrow(_sort_groups(length), "context long, left int, right int")
    # A string can hold a gram twice: only at the same distance from the gram is it another one.
    strings = cut.where("crowded").select("group", "context", "before", "bytes").mapInArrow(
        _strings(length), "group long, string long, context long, left int"
    )
    place = ["group", "left", "string"]
    repeated = strings.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1").select(*place)
    counted = (
        strings.join(repeated, place)
        .groupBy("context")
        .agg(F.max("left").alias("left"), (F.lit(length) - F.min("left")).cast("int").alias("right"))
    )
    whole = contexts.where("n > 1").select("context", F.col("first.before").alias("left"), F.col("first.after").alias("right"))
    covered = (
        sorted_.union(counted).union(whole).groupBy("context").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    )
    spans = F.transform("places", lambda at: F.struct((at - F.col("left")).alias("begin"), (at + F.col("right")).alias("end")))
    return (
        anchors.join(covered, "context")
        .groupBy("row_key")
        .agg(F.flatten(F.collect_list(spans)).alias("spans"))
    )


_WHITE = b" \t\n\v\f\r"


def _whole_words(text: bytes, begin: int, end: int) -> tuple[int, int]:
    """The range without words that it has in part, and without white space before the first."""
    if begin and text[begin - 1] not in _WHITE:
        while begin < end and text[begin] not in _WHITE:
            begin += 1
    while begin < end and text[begin] in _WHITE:
        begin += 1
    if end < len(text) and text[end] not in _WHITE:
        while end > begin and text[end - 1] not in _WHITE:
            end -= 1
    return begin, end


def _removed_runs(text: bytes, spans: list[dict], least_words: int) -> list[tuple[int, int]]:
    """The spans joined where they meet; with ``least_words``, whole words of long enough runs."""
    runs: list[list[int]] = []
    for begin, end in sorted((span["begin"], span["end"]) for span in spans):
        if runs and begin <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([begin, end])
    if not least_words:
        return runs
    return [_whole_words(text, *run) for run in runs if len(text[run[0] : run[1]].split()) >= least_words]


def _remove(least_words: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, counts = [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist(), strict=True):
                text = text or b""
                runs = _removed_runs(text, spans or [], least_words)
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                kept.append(b"".join(text[begin:end] for begin, end in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(text) - len(kept[-1]))
                counts.append(len(runs))
            readable = [part.decode("utf-8", "ignore") for part in kept]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.binary()), pa.array(readable), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
                ["row", "kept_bytes", "kept_text", "n_removed", "n_spans"],
            )

    return remove


def _cut_texts(docs: DataFrame, row: Column, text_column: str, key: Column, spans: DataFrame, least_words: int) -> DataFrame:
    """``row`` of every document with what is left of its text."""
    rows = docs.select(row.alias("row"), F.col(text_column).cast("string").alias("text"), key.alias("row_key"))
    kind = rows.schema["row"].dataType.simpleString()
    return (
        rows.join(spans, "row_key", "left")
        .select("row", "text", "spans")
        .mapInArrow(_remove(least_words), f"row {kind}, kept_bytes binary, kept_text string, n_removed long, n_spans long")
    )


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Every document without the bytes that repeated strings of ``length`` bytes cover.

    Returns one row per input row: the id column, ``kept_bytes`` (binary: a cut can fall
    inside a character), ``kept_text`` (without split characters), ``n_removed`` and ``n_spans`` (maximal removed runs). A null text
    counts as empty. A row given twice repeats itself, so both copies lose what is long
    enough. Other columns are ignored; an empty table gives an empty result.
    """
    spans = repeated_spans(docs, id_column, text_column, length, group_rows)
    cut = _cut_texts(docs, F.col(id_column), text_column, row_key(id_column, text_column), spans, 0)
    return cut.withColumnRenamed("row", id_column)


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, least_words: int = 0
) -> DataFrame:
    """The documents, with all columns, their texts cut as by :func:`remove_repeats`.

    With ``least_words``, only runs of as many words are cut, and only whole words. Otherwise
    a character that a cut splits is dropped. Documents of which no word is left are dropped,
    unless they had none before.
    """
    spans = repeated_spans(docs, id_column, text_column, length)
    cut = _cut_texts(docs, F.struct(*docs.columns), text_column, row_key(id_column, text_column), spans, least_words)
    cut = cut.where((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"[^ \t-\r]"))
    return cut.select(
        *(F.col("kept_text" if name == text_column else f"row.`{name}`").alias(name) for name in docs.columns)
    )
