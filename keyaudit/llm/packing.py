"""Packing of tokenized documents into training sequences of equal length.

Each task packs the documents of its partition as they come. Full-length parts of a document
become sequences of their own. The rest goes, whole, where it keeps the open sequences most
evenly spread over all fill levels: an array counts the open sequences of every level, and
the place is chosen that gives the smallest sum of squared counts. That sum stays small only
if sequences keep getting filled exactly. At the end of the partition the few open sequences
are cut to fill each other, so at most one per partition needs padding.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
END_ID = 1
#: Words whose ids a task remembers, about 200 bytes each.
_MOST_WORDS = 1_000_000


class WordTokenizer:
    """A tokenizer that remembers the ids of words, for vocabularies that drop white space.

    Where a tokenizer splits at white space and drops it, a text's ids are those of its words
    in turn. Where it doesn't, texts are encoded whole. ``encode`` returns the ids as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        normalizer = self._tokenizer.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str("AÉ") == "aé"
        self._words: dict[bytes, bytes] = {}
        self._letters: dict[str, str] = {}
        self._spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._by_word = self._direct(" ab,\n Cd  e") == b"".join(map(self._direct, ("ab,", "Cd", "e")))
        self._plain = self._by_word and all(self._direct(w) == self._model(w) for w in ("the", "thonndity", "mañana", "größe"))

    def _direct(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _model(self, word: str) -> bytes:
        """Ids of a word that is one run of normalized lower-case letters."""
        if not word.isascii():
            for letter in word:
                if letter not in self._letters:
                    self._letters[letter] = self._spelling.pre_tokenize_str(letter)[0][0]
            word = "".join(map(self._letters.get, word))
        return b"".join([t.id.to_bytes(4, "little") for t in self._tokenizer.model.tokenize(word)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._plain and (word.isascii() or unicodedata.is_normalized("NFC", text)) and text == text.lower():
            if text.isalpha():
                return self._model(text)
            if text[-1] in ".,!?;:" and text[:-1].isalpha():
                return self._get(word[:-1]) + self._get(word[-1:])
        return self._direct(text)

    def _get(self, word: bytes) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) >= _MOST_WORDS:
                self._words.clear()
            ids = self._words[word] = self._word(word)
        return ids

    def encode(self, text: bytes) -> bytes:
        if not self._by_word:
            return self._direct(text.decode())
        # Capitals with combining marks and capitals in special tokens are not plain capitals.
        if self._lowers and not (b"\xcc" in text or b"\xcd" in text or b"<|" in text):
            text = text.lower()
        words = text.split()
        ids = list(map(self._words.get, words))
        if None in ids:
            ids = [self._get(word) if known is None else known for word, known in zip(words, ids, strict=True)]
        return b"".join(ids)


class SumOfSquares:
    """Open sequences by fill level; :meth:`place` adds a part and says where it went."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(capacity + 1)]

    def place(self, part: tuple, size: int) -> list | None:
        """Add a part shorter than a sequence; returns the sequence if that fills it."""
        counts, top = self.counts, self.capacity - size
        change = 2 * counts[size : self.capacity + 1] + 1
        change[top] = 0
        change[1:] -= 2 * counts[1 : top + 1] - 1
        change[1:][counts[1 : top + 1] == 0] = np.iinfo(np.int64).max
        level = top - int(np.argmin(change[::-1]))
        sequence = self.open[level].pop() if level else []
        if level:
            counts[level] -= 1
        sequence.append(part)
        if level + size == self.capacity:
            return sequence
        self.open[level + size].append(sequence)
        counts[level + size] += 1
        return None

    def close(self) -> Iterator[list]:
        """The open sequences, the emptiest cut up to fill the fullest."""
        left = [(level, s) for level in range(self.capacity, 0, -1) for s in self.open[level]]
        first, last = 0, len(left) - 1
        spare = left[last][1] if left else []
        while first < last:
            level, sequence = left[first]
            while level < self.capacity and first < last:
                document, start, ids = spare.pop()
                size = min(len(ids) // 4, self.capacity - level)
                cut = len(ids) // 4 - size
                sequence.append((document, start + cut, ids[4 * cut :]))
                level += size
                if cut:
                    spare.append((document, start, ids[: 4 * cut]))
                elif not spare:
                    last -= 1
                    spare = left[last][1]
            if first < last or level == self.capacity:
                yield sequence
            first += 1
        if first == last and spare:
            yield spare


def _packer(definition: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, bins = WordTokenizer(definition), SumOfSquares(capacity)
        number = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def add(sequence: list) -> None:
            nonlocal number
            offset = 0
            for (name, total), start, ids in sequence:
                rows.append((name, start, len(ids) // 4, total, number, offset, ids))
                offset += len(ids) // 4
            number += 1

        def table() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [kind, *[pa.int64()] * 5, pa.binary()]
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        for batch in batches:
            kind = batch.schema.field("id").type
            for name, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                ids = tokenizer.encode(text or b"") + end
                document, full = (name, len(ids) // 4), len(ids) // 4 // capacity * capacity
                for start in range(0, full, capacity):
                    add([(document, start, ids[4 * start : 4 * (start + capacity)])])
                if 4 * full < len(ids):
                    filled = bins.place((document, full, ids[4 * full :]), len(ids) // 4 - full)
                    if filled:
                        add(filled)
                if len(rows) >= 1000:
                    yield table()
        for sequence in bins.close():
            add(sequence)
        if rows:
            yield table()

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them into sequences.

    ``tokenizer`` is the path of a tokenizer file that the session's driver can read. Returns
    one row per piece: the id column, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` (the document's ids, its end included), ``sequence_id``,
    ``offset`` (in the sequence) and ``ids`` (little-endian unsigned 32-bit integers). A null
    or empty text is its end alone. Repeated rows are packed each. Other columns are ignored;
    an empty table gives no pieces.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(
            _packer(Path(tokenizer).read_text(encoding="utf-8"), capacity, end_id),
            f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
        .withColumnRenamed("id", id_column)
    )
