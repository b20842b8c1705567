"""Benchmark decontamination by templates.

Numbers, names and units become typed placeholders, so a question that reappears with other
values still has the same template. Windows of eight template words are joined by hash with
those of the benchmark. The values in the placeholders are then checked: within one
reappearance, each value of the benchmark item must stand for one value of the document.

Items that are short or mostly values have no window that tells them from other texts. They
are found where all their words, numbers and signs appear unchanged.

Only DataFrame functions are used, and the documents are not shuffled to find windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.sources.checkpoints import materialize

WINDOW = 8
#: Words of a window that must not be placeholders.
LITERAL = 5
#: Matching windows that make a leak: a run of 13 words, or four fifths of a shorter item.
WINDOWS = 6
#: Benchmark windows that are broadcast; a larger benchmark is joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: Keys of documents that are sent to every task, at most.
BROADCAST_KEYS = 5_000_000

# Placeholders start with a private-use character that tells their type.
_NAME, _NUMBER, _UNIT = "\ue001", "\ue002", "\ue003"
_UNITS = "%|km|cm|mm|kg|mg|ml|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|meters?|metres?|litres?|liters?|dollars?|euros?|cents?|pounds?"


def template_words(text: Column) -> Column:
    """The lower-case words of a text, numbers, names and units marked with their type.

    A name is a capitalised word that follows a letter or comma and one space; a unit follows a
    number.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    text = F.regexp_replace(text, r"(?<=\d) ?(?:" + _UNITS + r")(?![\p{L}])", f" {_UNIT}$0 ")
    text = F.regexp_replace(text, r"(?<![\p{L}\d]|\d[.,:/])\d", f"{_NUMBER}$0")
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L},] .)(?=\p{Ll})", f"{_NAME}$0")
    text = F.regexp_replace(F.lower(text), f"{_UNIT} ", _UNIT)
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}%\x{E001}-\x{E003}.,:/]+|(?<!\p{N})[.,:/]+|[.,:/]+(?!\p{N})"), "")


def _typed(word: Column) -> Column:
    first = F.left(word, F.lit(1))
    return F.when(first.isin(_NAME, _NUMBER, _UNIT), first).otherwise(word)


def _windows(words: Column) -> Column:
    """Hashes of all runs of template words, in order; empty for a shorter text."""

    def runs(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.when(
            F.size(hashes) >= WINDOW,
            F.transform(places, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))),
        )

    return F.get(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(_typed(w)))), runs), F.lit(0))


def benchmark_windows(benchmark: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """``window``, ``item``, ``item_place``, ``n_windows`` and ``item_words`` of every window
    with enough literal words."""
    words = benchmark.select(F.col(item_column).alias("item"), template_words(F.col(text_column)).alias("words")).distinct()
    placed = words.select("item", "words", F.posexplode(_windows(F.col("words"))).alias("item_place", "window"))
    placed = placed.select("item", "item_place", "window", F.slice("words", F.col("item_place") + 1, WINDOW).alias("item_words"))
    literal = F.size(F.filter("item_words", lambda w: _typed(w) == w)) >= LITERAL
    counts = placed.where(literal).groupBy("item").agg(F.count("*").alias("n_windows"))
    return placed.where(literal).join(counts, "item")


def exact_words(text: Column) -> Column:
    """The lower-case words, numbers and signs of a text, without sentence marks and quotes."""
    pattern = r"\p{N}+(?:[.,:/]\p{N}+)*|[\p{L}\p{M}]+|[^\s\p{L}\p{M}\p{N}.,:;!?\"'“”„‘’«»…]"
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(pattern), F.lit(0))


def items_without_windows(benchmark: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """``item``, ``item_words``, ``length`` and ``start`` of items without a window of enough
    literal words; ``start`` is a hash of the first ``length`` words, which are eight or all."""
    words = template_words(F.col(text_column))
    items = benchmark.select(F.col(item_column).alias("item"), exact_words(F.col(text_column)).alias("item_words"), words.alias("words"))
    literal = F.transform("words", lambda w: (_typed(w) == w).cast("int"))
    items = items.withColumn("literal", literal)
    counts = F.transform(
        F.sequence(F.lit(1), F.size("literal") - WINDOW + 1), lambda i: F.size(F.filter(F.slice("literal", i, WINDOW), lambda k: k == 1))
    )
    windowed = F.when(F.size("literal") >= WINDOW, F.exists(counts, lambda n: n >= LITERAL)).otherwise(False)
    items = items.where(~windowed & (F.size("item_words") > 0)).select("item", "item_words").distinct()
    items = items.withColumn("length", F.least(F.size("item_words"), F.lit(WINDOW)))
    return items.withColumn("start", F.xxhash64(F.slice("item_words", F.lit(1), F.col("length"))))


def _texts(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The rows whose ``row_key`` is in ``found``, each once.

    The keys are stored and counted first: up to ``BROADCAST_KEYS`` of them, eight bytes each,
    go to every task, so no text that isn't needed is shuffled.
    """
    keys = materialize(found.select("row_key").distinct())
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "row_key").dropDuplicates(["row_key"])


def _exact_leaks(rows: DataFrame, items: DataFrame, small: bool) -> DataFrame:
    """Rows of ``id``, ``row_key`` and ``text`` that contain all words of an item in order."""
    lengths = sorted(row["length"] for row in items.select("length").distinct().collect())
    words = rows.select("row_key", exact_words(F.col("text")).alias("words"))

    def starts(length: int) -> Column:
        places = F.sequence(F.lit(1), F.size("words") - length + 1)
        runs = F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice("words", i, length)).alias("start")))
        return F.when(F.size("words") >= length, runs).otherwise(F.array().cast("array<struct<place:int,start:bigint>>"))

    placed = words.select("row_key", F.inline(F.concat(*map(starts, lengths))))
    wanted = items.select("start").distinct()
    found = placed.join(F.broadcast(wanted) if small else wanted, "start").groupBy("row_key").agg(F.collect_set(F.struct("place", "start")).alias("places"))
    found = materialize(found)
    texts = _texts(rows, found).join(found, "row_key")
    texts = texts.select("id", "row_key", "places", exact_words(F.col("text")).alias("words"))
    longest = items.agg(F.max(F.size("item_words"))).first()[0]
    runs = F.transform("places", lambda p: F.struct(p["start"].alias("start"), F.slice("words", p["place"], longest).alias("run")))
    matches = texts.select("id", "row_key", F.inline(runs)).join(F.broadcast(items) if small else items, "start")
    return matches.where(F.slice("run", F.lit(1), F.size("item_words")) == F.col("item_words")).select("id", "row_key", "item").distinct()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    benchmark_text: str = "text",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Documents that contain benchmark items, as they are or with other values.

    Returns one row for each document and item: the id column, the item column,
    ``matched_windows``, ``new_values`` (placeholders whose value differs from the item's) and
    ``row_key`` (a hash of id and text). Null and empty texts match nothing. Items that are
    short or mostly values are only found unchanged and count as one window; one of a single
    common word is found in every text with that word. Repeated rows give one result. Other columns are ignored; an empty table on either side
    gives an empty result.
    """
    index = materialize(benchmark_windows(benchmark, item_column, benchmark_text))
    small = index.count() <= broadcast_rows
    wanted = index.select("window").distinct()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("id", "text"))
    windows = rows.select("row_key", F.posexplode(_windows(template_words(F.col("text")))).alias("place", "window"))
    found = materialize(windows.join(F.broadcast(wanted) if small else wanted, "window").distinct())
    # The text of the few documents with a common window is read again for their values.
    texts = _texts(rows, found)
    places = found.groupBy("row_key").agg(F.collect_list(F.struct("place", "window")).alias("places"))
    words = texts.join(places, "row_key").select("id", "row_key", "places", template_words(F.col("text")).alias("words"))
    cut = F.transform(
        "places", lambda p: F.struct(p["place"].alias("place"), p["window"].alias("window"), F.slice("words", p["place"] + 1, WINDOW).alias("words"))
    )
    matches = words.select("id", "row_key", F.inline(cut)).join(F.broadcast(index) if small else index, "window")
    reappearance = ["id", "row_key", "item", "n_windows", (F.col("place") - F.col("item_place")).alias("shift")]
    values = F.filter(F.arrays_zip("item_words", "words"), lambda v: _typed(v["item_words"]) != v["item_words"])
    matches = matches.select(*reappearance, "item_place", values.alias("values"))
    grouped = matches.groupBy("id", "row_key", "item", "n_windows", "shift").agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")
    )
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["item_words"])))
    changed = F.size(F.filter("values", lambda v: v["item_words"] != v["words"]))
    leaks = (
        grouped.where(consistent)
        .groupBy("id", "row_key", "item", "n_windows")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("matched_windows"),
            F.max(changed).cast("long").alias("new_values"),
        )
        .where((F.col("matched_windows") >= WINDOWS) | (F.col("matched_windows") >= 0.8 * F.col("n_windows")))
        .select("id", "item", "matched_windows", "new_values", "row_key")
    )
    items = materialize(items_without_windows(benchmark, item_column, benchmark_text))
    n_items = items.count()
    if n_items:
        exact = _exact_leaks(rows, items, n_items <= broadcast_rows)
        exact = exact.select("id", "item", F.lit(1).cast("long").alias("matched_windows"), F.lit(0).cast("long").alias("new_values"), "row_key")
        # An id can stand for several items, found in either way.
        leaks = leaks.union(exact).groupBy("id", "item", "row_key").agg(
            F.max("matched_windows").alias("matched_windows"), F.max("new_values").alias("new_values")
        )
    return leaks.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "matched_windows", "new_values", "row_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with all columns, that contain no benchmark item."""
    leaks = find_leaks(docs, benchmark, id_column, text_column).select(F.col("row_key").alias("row_key_of_text"))
    leaks = materialize(leaks.distinct())
    leaks = F.broadcast(leaks) if leaks.count() <= BROADCAST_KEYS else leaks
    keyed = docs.withColumn("row_key_of_text", F.xxhash64(F.col(id_column), F.col(text_column).cast("string")))
    return keyed.join(leaks, "row_key_of_text", "left_anti").drop("row_key_of_text")
