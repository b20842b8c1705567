"""Token counts on texts made up for the tests, against the tokenizer itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from keyaudit.llm.token_counts import count_tokens, whole_tokens

PARTS = [*"ab z'\n\t\r\x0b\x1c\x85\xa0　é́ñ1²½中😀!?.-_\x00", "  ", "'re", "'LL", " the", " water", "<|endoftext|>", "<|"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_tokenizer(spark, name):
    path, pick = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(4)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 30))) for _ in range(500)]
    texts += [None, "", " ", "x" * 50_000, "word " * 50_000, texts[0]]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    plain = Tokenizer.from_file(path)
    rows = count_tokens(docs, path, token_limit=20).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(plain.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 20) for r in rows)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_vocabulary_strings_that_no_merge_reaches_are_not_whole():
    # A made-up vocabulary: "abc" is in it, but only "ab" can be merged.
    model = '{"type": "BPE", "vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}, "merges": [["a", "b"]]}'
    assert whole_tokens('{"version": "1.0", "added_tokens": [], "model": %s}' % model) == {"a", "b", "c", "ab"}
