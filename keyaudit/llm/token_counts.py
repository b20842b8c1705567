"""Token counts of whole texts, merging only what is not a token by itself.

A byte-level tokenizer first splits a text by a fixed pattern and then merges the bytes of
each part. Most parts of ordinary text are in the vocabulary and end as one token. Which
vocabulary strings do so is settled once, before any text is read, by encoding each of them
alone: being in the vocabulary is not enough, as the merges may not lead there. In a text
such parts count one each, and only the others are merged.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens from which on a document is too long for one training sequence.
TOKEN_LIMIT = 1024
#: Parts whose number of tokens a task remembers, and the longest of them in characters.
_MOST_PARTS = 1_000_000
_LONGEST_PART = 64
#: A word with the space before it, or white space. The tokenizer's own pattern divides
#: these further but never joins two of them.
_WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Characters that Python takes for white space and the tokenizer may not.
_UNCLEAR_SPACE = re.compile(r"[\x1c-\x1f\x85]")


def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_by_word(definition: dict) -> bool:
    """Whether a tokenizer splits texts as :data:`_WORDS` does and merges bytes, and nothing else."""
    splitter, model = definition.get("pre_tokenizer") or {}, definition["model"]
    return (
        not definition.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not model.get("dropout")
    )


def whole_tokens(definition: str) -> frozenset[str]:
    """The parts of texts, as the tokenizer spells them, that it encodes as one token."""
    tokenizer = _tokenizer(definition)
    special = {token["content"] for token in json.loads(definition).get("added_tokens", [])}
    merge = tokenizer.model.tokenize
    return frozenset(text for text in tokenizer.get_vocab() if text not in special and len(merge(text)) == 1)


def token_counter(definition: str, whole: frozenset[str]) -> Callable[[str], int]:
    """A function that counts a text's tokens; ``whole`` comes from :func:`whole_tokens`."""
    tokenizer, settings = _tokenizer(definition), json.loads(definition)
    special = [token["content"] for token in settings.get("added_tokens", [])]
    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str if settings.get("pre_tokenizer") else None, tokenizer.model.tokenize
    known: dict[str, int] = {}

    def direct(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    def count_word(word: str) -> int:
        count = sum(1 if part in whole else len(merge(part)) for part, _ in split(word))
        if len(word) <= _LONGEST_PART:
            if len(known) >= _MOST_PARTS:
                known.clear()
            known[word] = count
        return count

    def count_text(text: str) -> int:
        if any(token in text for token in special) or _UNCLEAR_SPACE.search(text):
            return direct(text)
        words = _WORDS.findall(text)
        counts = list(map(known.get, words))
        if None in counts:
            counts = [known.get(w) or count_word(w) if n is None else n for w, n in zip(words, counts, strict=True)]
        return sum(counts)

    return count_text if _splits_by_word(settings) else direct


def count_tokens(
    docs: DataFrame, tokenizer: str, text_column: str = "text", token_limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Add to every row how many tokens its whole text has, without begin or end tokens.

    ``tokenizer`` is the path of a tokenizer's JSON file that the session's driver can read.
    Tokenizers that do not split texts byte by byte and word by word encode every text whole.
    Returns all columns of ``docs`` and ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``token_limit`` tokens); columns of these names are replaced. A
    null text counts as empty. Repeated rows are counted each; an empty table stays empty.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    whole = whole_tokens(definition)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(definition, whole)
        for texts in batches:
            yield texts.map(counter).astype("int64")

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)
