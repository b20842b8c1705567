"""Corpus operations on small texts made up for the tests, against plain restatements."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from keyaudit.llm.decontamination import find_leaks
from keyaudit.llm.html_text import extract_text
from keyaudit.llm.min_cut import min_cut_labels
from keyaudit.llm.near_duplicates import _paths, near_duplicates, tree_count, without_near_duplicates
from keyaudit.llm.packing import pack_documents
from keyaudit.llm.quality_model import score_quality
from keyaudit.llm.quality_rules import judge_quality
from keyaudit.llm.repeated_passages import remove_repeats, without_repeats
from keyaudit.llm.suffix_sort import suffix_order
from keyaudit.llm.toxicity import score_toxicity
from keyaudit.llm.url_rules import UrlRule, judge_urls
from keyaudit.llm.warc import archive_round_trip

DOCS = "doc_id long, text string, score string, row_key string"
ODD = [(None, "a lone text of some seven words", "x", "y"), (91, None, None, None), (92, "", "", ""), (93, " \n\t", "", "")]


def _words(seed, count):
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    base = _words(1, 200)
    copies = [(k, " ".join([*base[: 10 * k], "changed", *base[10 * k + 1 :]]), "", "") for k in range(1, 12)]
    others = [(20 + k, " ".join(_words(20 + k, 150)), "", "") for k in range(8)]
    shared = " ".join(_words(99, 90))
    passages = [(40 + k, f"{' '.join(_words(40 + k, 60))} {shared} {' '.join(_words(60 + k, 40))}", "", "") for k in range(6)]
    return [*copies, *others, *passages, passages[0], *ODD]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("node_rows", [2048, 3])
def test_near_duplicates_match_all_pairs(spark, rows, node_rows):
    found = near_duplicates(spark.createDataFrame(rows, DOCS), percent=80, node_rows=node_rows).collect()
    assert len(found) == len(rows)
    group = {i: i for i, *_ in rows}
    for (a, x, *_), (b, y, *_) in itertools.combinations(rows, 2):
        x, y = _shingles(x), _shingles(y)
        if x and y and 100 * len(x & y) >= 80 * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(_shingles(t)) for i, t, *_ in rows}


@pytest.mark.parametrize("percent", [70, 80, 85, 95, 100])
@pytest.mark.parametrize("depth", [2, 4, 8])
def test_similar_texts_share_a_node_at_any_wanted_similarity(percent, depth):
    assert (1 - (percent / 100) ** depth) ** tree_count(percent, depth) <= 0.0005


def test_texts_that_share_only_a_template_are_split():
    # Made-up shingle sets: 400 with half their shingles in common, and a partner of 0.8 for each.
    pick = np.random.default_rng(3)
    template = pick.integers(0, 2**63, 100, dtype=np.uint64)
    sets = []
    for _ in range(400):
        own = pick.integers(0, 2**63, 100, dtype=np.uint64)
        other = np.concatenate((own[:78], pick.integers(0, 2**63, 22, dtype=np.uint64)))
        sets += [np.concatenate((template, own)), np.concatenate((template, other))]
    nodes = _paths(sets, tree_count(80, 8), 8)
    assert (nodes[0::2] == nodes[1::2]).any(axis=1).mean() > 0.99
    sizes = np.unique(nodes, return_counts=True)[1]
    assert (sizes.astype(float) ** 2).sum() / sizes.sum() < 80


def test_pairs_are_found_in_large_nodes_too(spark):
    # Made-up texts with one long opening; each has one partner with 22 of its 206 shingles changed.
    opening, docs = _words(7, 150), []
    for k in range(150):
        own = _words(1000 + k, 60)
        docs += [(2 * k, " ".join(opening + own), "", ""), (2 * k + 1, " ".join(opening + own[:-22] + _words(2000 + k, 22)), "", "")]
    found = near_duplicates(spark.createDataFrame(docs, DOCS), percent=80, node_rows=10).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, *_ in docs}


def test_one_of_each_group_stays(spark, rows):
    kept = without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "score", "row_key"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, *range(20, 28), *range(40, 46), None, 91, 92, 93])


@pytest.mark.parametrize("group_rows", [20_000, 2])
def test_repeats_are_removed_exactly(spark, rows, group_rows):
    texts = [(text or "").encode() for _, text, *_ in rows]
    seen = Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399))
    wanted = Counter()
    for (name, *_), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        wanted[name, bytes(np.frombuffer(text, np.uint8)[~gone])] += 1
    found = remove_repeats(spark.createDataFrame(rows, DOCS), group_rows=group_rows).collect()
    assert Counter((r.doc_id, bytes(r.kept_bytes)) for r in found) == wanted


def test_only_passages_of_many_words_are_cut_from_documents(spark):
    # Made-up texts: one passage of 51 short words and one of 49 long ones, in two documents each.
    short, long_ = " ".join(_words(5, 51)), " ".join(w * 3 for w in _words(6, 49))
    schema = "doc_id long, text string, n_removed string, spans string, row string, row_key string, kept_text string"
    texts = [f"{' '.join(_words(300 + k, 30))} {(short, long_)[k // 2]} {' '.join(_words(310 + k, 30))}" for k in range(4)]
    docs = spark.createDataFrame([(k, text, "a", "b", "c", "d", "e") for k, text in enumerate(texts)], schema)
    cut = without_repeats(docs, length=150, least_words=51).orderBy("doc_id").collect()
    assert [short in r.text for r in cut] == [False] * 4 and [long_ in r.text for r in cut] == [False, False, True, True]
    assert all(len(r.text.split()) == 60 for r in cut[:2]) and [tuple(r)[2:] for r in cut] == [("a", "b", "c", "d", "e")] * 4


def test_suffix_order_sorts_and_measures_prefixes():
    pick = random.Random(5)
    for _ in range(100):
        strings = [b"ab" * pick.randint(0, 40) + bytes(pick.choices(b"abc", k=pick.randint(0, 5))) for _ in range(9)]
        order, shared = suffix_order(strings)
        assert [strings[k] + b"\xff" for k in order] == sorted(s + b"\xff" for s in strings)
        for a, b, n in zip(order, order[1:], shared[1:], strict=False):
            assert n == len(os.path.commonprefix([strings[a], strings[b]]))


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(3)
    for _ in range(100):
        content, other = ([pick.randint(0, 9) for _ in range(6)] for _ in range(2))
        edges = [(*pick.sample(range(6), 2), pick.randint(0, 5)) for _ in range(8)]

        def cost(labels, content=content, other=other, edges=edges):
            own = sum(b if keep else c for keep, c, b in zip(labels, content, other, strict=True))
            return own + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(min_cut_labels(content, other, edges)) == min(map(cost, itertools.product((False, True), repeat=6)))


def test_main_text_leaves_out_what_surrounds_an_article():
    page = (
        "<nav>Home</nav><div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p>One <b>bold</b>&nbsp;word<br>here.<p>Two."
        "<form><p>Name</form></article><div id=comments><p>Great read, thank you very much for it.</div><footer>(c)</footer>"
    )
    assert extract_text(page) == "A & B\n\nOne bold word here.\n\nTwo."
    assert extract_text(None) == extract_text("") == ""


@pytest.mark.parametrize("around, item", [("select", "<option>Red"), ("nav", "<li>Home"), ("nav", "<b>Home"), ("nav", "<dt>A<dd>B")])
def test_long_lists_without_end_tags_hide_no_article(around, item):
    page = f"<{around}>{item * 80}</{around}><article><p>The whole story is told here.</article>"
    assert extract_text(page) == "The whole story is told here."


@pytest.mark.parametrize(
    "page",
    [
        "<div class='has-sidebar'><article><p>The story.</article></div>",
        "<div class='site no-sidebar'><main><p>The story.</main><div class='sidebar'>Other</div></div>",
        "<form action='x'><nav>Home</nav><article><p>The story.<form><p>Name</form></article></form>",
        "<div class='layout-sidebar-right'><article><p>The story.</article></div>",
        "<div class='sidebar'><article><p>A teaser</article></div><article><p>The story.</article>",
        "<article><p>The story.</article><div id='comments'><article><p>I like this a lot more</article></div>",
        "<aside><article><p>A teaser of another story</article></aside><main><p>The story.</main><article class='comment'>Hi</article>",
    ],
)
def test_articles_survive_marked_elements_around_them(page):
    assert extract_text(page) == "The story."


def test_leaks_are_found_with_other_values(spark):
    item = "a train leaves with Anna at 12 km per hour and Bob rides 30 km while Anna waits at home in the old town"
    other = item.replace("Anna", "Carla").replace("12", "15.5").replace("Bob", "Dora")
    mixed = other.replace("Carla waits", "Eve waits")
    docs = spark.createDataFrame([(1, item, "", ""), (2, f"Then {other} more", "", ""), (3, mixed, "", ""), *ODD], DOCS)
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == {(1, 7), (2, 7)}
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_and_items_full_of_values_are_found_unchanged(spark):
    items = [(1, "What is 12 + 30 * 4?"), (2, "The Old Man And The Sea Was Written By Whom In Cuba"), (3, "12 km 5 kg 7 cm 30 % 9 ml 4 mg 2 km 8 kg")]
    texts = [f"So: {text} Nobody knows." for _, text in items] + ["What is 12 - 30 * 4?", "12 km 5 kg 7 cm 30 % 9 ml 4 mg 2 km 9 kg"]
    docs = spark.createDataFrame([(k, text, "", "") for k, text in enumerate([*texts, texts[0]], 1)] + ODD, DOCS)
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 3), (6, 1)]


def test_rules_count_repeated_words(spark):
    text = "a b c d e x a b c d e\nf\nf"
    row = judge_quality(spark.createDataFrame([(1, text, "", "")], DOCS)).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.kept) == (13, 10, 1, False)
    assert [r.n_words for r in judge_quality(spark.createDataFrame(ODD, DOCS)).orderBy("doc_id").collect()] == [7, 0, 0, 0]


def test_classifiers_score_odd_rows(spark, rows):
    docs, none = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        found = score(docs, none).collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)


def test_insults_count_after_any_mark_and_in_capitals(spark):
    # Made-up insults and threats.
    texts = ["a quiet day", "¡idiota!", "so\u00a0stupid", "he —moron— left", "“Loser”", "CRÉTIN", "ICH WILL DICH TÖTEN"]
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(k, text, "", "") for k, text in enumerate(texts)], DOCS)
    clean, *scores = [r.score for r in score_toxicity(docs, none).orderBy("doc_id").collect()]
    assert all(score > clean for score in scores)


def test_packing_keeps_every_id_once(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    packed = pack_documents(spark.createDataFrame(rows, DOCS).dropDuplicates(["doc_id"]), path, capacity=64).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    for name, text, *_ in rows:
        mine = packed[packed.doc_id.isna() if name is None else packed.doc_id == name].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_keeps_the_case_of_texts(spark, scratch):
    # A made-up tokenizer that knows four words and tells capitals from small letters.
    path = os.path.join(scratch, "words.json")
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, "A": 2, "B": 3, "b": 4}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path)
    packed = pack_documents(spark.createDataFrame([(1, "A B a", "", "")], DOCS), path, end_id=9).first()
    assert np.frombuffer(packed.ids, "<u4").tolist() == [2, 3, 1, 9]


def test_archives_round_trip(spark):
    pages = [(3, "u\r\n", "x" * 200), (2, None, "x" * 200), (5, "u", "short"), (6, "u", "short"), (7, "u", None)]
    found = {r.page_id: r for r in archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: (r.payload_bytes, r.record_type, r.refers_to) for k, r in found.items()} == {
        3: (200, "revisit", 2), 2: (200, "response", None), 5: (5, "response", None), 6: (5, "response", None), 7: (0, "response", None)
    }


def test_longest_stated_rule_decides(spark):
    rules = (UrlRule("allow", "com", "/"), UrlRule("block", "a.com", "/en/"))
    urls = [(1, "https://www.A.com/en/1?x=2"), (2, "http://a.com/de"), (3, None), (4, "http://xcom/")]
    found = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.rule) for r in found] == [("www.a.com", "a.com/en/"), ("a.com", "com/"), ("", None), ("xcom", None)]


@pytest.mark.parametrize("options", [{}, {"broadcast_rules": 0}])
def test_rules_of_one_site_leave_room_for_others(spark, options):
    rules = (UrlRule("block", "hot.test", "/"), UrlRule("allow", "ok.test", "/"), UrlRule("block", "ok.test", "/bad/"))
    own = "/".join(f"q{c}" for c in "abcdefghijk")
    urls = [f"http://hot.test/{own}"] * 100 + ["http://ok.test/bad/casino"] * 8 + ["http://ok.test/casino"] * 2
    urls += ["http://ok.test/news"] * 300 + ["http://new.site/casino", "http://new.site/other", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, rules, **options).orderBy("page_id").collect()
    assert len(found) == len(urls)
    assert [(r.verdict, r.confidence) for r in found[-3:]] == [("block", 0.8), ("allow", None), ("allow", None)]


def test_words_that_always_occur_together_are_mined_as_one(spark):
    rules = (UrlRule("block", "hot.test", "/"), UrlRule("allow", "ok.test", "/"))
    hot = "http://hot.test/" + "/".join(f"w{a}{b}" for a in "abc" for b in "abcdefghij")
    urls = [hot] * 100 + ["http://ok.test/news"] * 300 + ["http://new.site/wbb", "http://new.site/wcj/x", "http://new.site/x"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r.verdict for r in found[-3:]] == ["block", "block", "allow"]
