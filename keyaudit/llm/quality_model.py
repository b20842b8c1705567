"""Quality classifier: boosted trees over statistics of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.llm.boosted_trees import fit
from keyaudit.llm.hashing import Texts
from keyaudit.llm.labelled import fold, labelled_sample

#: Byte classes whose share in a text is a feature.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"'\"()-", bytes(range(128, 256)),
    b"\n", b"{}[]=_/\\@~^+`",
)
_CLASS = np.zeros(256, np.int64)
for _number, _members in enumerate(CLASSES, 1):
    _CLASS[list(_members)] = _number

#: Labelled rows the classifier is fitted on, at most.
TRAINING_ROWS = 12_000


def _repeated(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """For each owner, how many of its hashes equal another one of its own."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][same], minlength=count)


def document_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of features per text: shares of byte classes, word lengths and repetition."""
    batch, count = Texts(texts), len(texts)
    owner = np.repeat(np.arange(count), batch.sizes + 1)
    classes = np.bincount(owner * 10 + _CLASS[batch.data], minlength=count * 10).reshape(count, 10)
    begins, ends = batch.words()
    words = batch.range_hashes(batch.prefix_sums(lower=True), begins, ends)
    word_owner = owner[begins] if len(begins) else np.empty(0, np.int64)
    n_words = np.bincount(word_owner, minlength=count)
    chars = np.bincount(word_owner, ends - begins, count)
    squares = np.bincount(word_owner, (ends - begins) ** 2, count)
    together = word_owner[1:] == word_owner[:-1]
    stutter = np.bincount(word_owner[1:][together & (words[1:] == words[:-1])], minlength=count)
    pairs = (words[1:] * np.uint64(3) + words[:-1])[together]
    pair_owner = word_owner[1:][together]
    per_word, per_byte = np.maximum(n_words, 1), np.maximum(batch.sizes, 1)
    mean = chars / per_word
    return np.column_stack(
        [
            np.log1p(n_words), mean, np.sqrt(np.maximum(squares / per_word - mean**2, 0)),
            _repeated(words, word_owner, count) / per_word, _repeated(pairs, pair_owner, count) / per_word,
            stutter / per_word, *(classes[:, 1:] / per_byte[:, None]).T,
        ]
    )


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            rows = document_statistics([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()])
            yield pa.RecordBatch.from_arrays([part["label"], pa.array(list(rows), pa.list_(pa.float64()))], ["label", "features"])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    folds: int = 3,
    held_out: int = 1,
    threshold: float = 0.5,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Add the probability that a document is good to every row.

    The model learns from at most ``training_rows`` labels outside the held-out fold and sees
    nothing but the texts. Returns all columns of ``docs`` and ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` on); columns of these names are replaced. A null text
    is scored as empty. Without labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, label, id_column, text_column, folds, held_out, training_rows)
    sample = sample.mapInArrow(_features, "label int, features array<double>").collect()
    width = document_statistics([b""]).shape[1]
    features = np.array([row["features"] for row in sample], float).reshape(-1, width)
    model = fit(features, np.array([row["label"] for row in sample], float))

    @F.pandas_udf("double")
    def score(texts):
        scores = []
        for start in range(0, len(texts), 200):
            part = [t.encode() if t else b"" for t in texts.iloc[start : start + 200]]
            scores.append(model.predict(document_statistics(part)))
        return type(texts)(np.concatenate(scores) if scores else np.empty(0))

    return (
        docs.withColumn("held_out", F.coalesce(fold(id_column, folds) == held_out, F.lit(False)))
        .withColumn("score", score(F.col(text_column).cast("string")))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
