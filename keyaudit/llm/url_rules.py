"""URL filter: stated rules by host and path, and association rules for all other URLs.

A stated rule allows or blocks a host with its subdomains from a path on. URLs that one of
them covers label the tokens they consist of, FP-growth mines the token combinations that go
with a verdict, and rules with enough support and confidence judge the rest. A mined rule is
found through its rarest token, so a URL meets only rules that can match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyaudit.sources.checkpoints import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Mined rules that are broadcast; more are joined by shuffle.
BROADCAST_RULES = 2_000


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


def _covering(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that covers the row's host and path, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        covers = F.concat(F.lit("."), F.col("host")).endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        found = F.when(covers, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """What a URL consists of: host labels, words of the path and names of parameters."""

    def marked(mark: str, words: Column) -> Column:
        return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))

    words = F.filter(F.split(F.lower(path), r"[^\p{L}]+"), lambda w: F.length(w) > 1)
    names = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    return F.array_distinct(F.concat(marked("host:", F.split(host, r"[.\-]")), marked("path:", words), marked("query:", names)))


def _without_redundant(rules: DataFrame) -> DataFrame:
    """The rules that decide some URL otherwise than all rules with fewer tokens do.

    Rules of one token remove what they make redundant first, then those left of two tokens,
    and so on, so the many combinations of tokens that always go together are gone early.
    """
    size = 1
    rules = materialize(rules)
    while not rules.where(F.size("tokens") > size).isEmpty():
        shorter = rules.where(F.size("tokens") == size).select(
            "key", F.col("tokens").alias("fewer"), F.struct("confidence", "support").alias("rank"), F.col("mined").alias("same")
        )
        longer = rules.where(F.size("tokens") > size)
        own = F.struct("confidence", "support")
        redundant = (
            longer.select("tokens", "mined", own.alias("own"), F.explode("tokens").alias("key"))
            .join(shorter, "key")
            .where((F.size(F.array_except("fewer", "tokens")) == 0) & ((F.col("rank") > F.col("own")) | ((F.col("rank") == F.col("own")) & (F.col("same") == F.col("mined")))))
            .select("tokens", "mined")
            .distinct()
        )
        rules = materialize(rules.join(redundant, ["tokens", "mined"], "left_anti"))
        size += 1
    return rules


def with_merged_tokens(judged: DataFrame, support: float) -> DataFrame:
    """The rows with one token in place of all that occur in the same labelled URLs.

    Such tokens carry the same rules, but every combination of them would be mined. Only
    tokens in at least ``support`` of the labelled URLs can be part of a rule, which bounds the
    map of them that every task gets.
    """
    labelled = judged.where("stated is not null")
    address = F.xxhash64("tokens").cast("decimal(38,0)")
    places = labelled.select(F.explode("tokens").alias("token"), address.alias("address")).groupBy("token")
    places = places.agg(F.count("*").alias("n"), F.sum("address").alias("places"))
    frequent = places.join(F.broadcast(labelled.agg((F.count("*") * support).alias("least"))), F.col("n") >= F.col("least"))
    same = frequent.groupBy("n", "places").agg(F.min("token").alias("kept"), F.collect_list("token").alias("token")).where("size(token) > 1")
    entries = F.collect_list(F.struct("token", "kept"))
    merged = same.select("kept", F.explode("token").alias("token")).groupBy().agg(F.map_from_entries(entries).alias("merged"))
    token = F.transform("tokens", lambda t: F.coalesce(F.try_element_at("merged", t), t))
    return judged.join(F.broadcast(merged)).withColumn("tokens", F.array_distinct(token)).drop("merged")


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """Association rules from token sets to verdicts: ``tokens``, ``key`` (the rarest of them),
    ``mined``, ``confidence`` and ``support``.

    ``labelled`` has ``tokens`` and ``verdict``. A rule that is no more confident than one with
    fewer tokens adds nothing and is pruned; all others are returned.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    frequent = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    rules = (
        model.associationRules.where("consequent[0] like '=%' and not exists(antecedent, t -> t like '=%')")
        .where("lift > 1")
        .select(F.sort_array("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 2, 99).alias("mined"), "confidence", "support")
    )
    rules = materialize(rules)
    keys = rules.select("tokens", F.explode("tokens").alias("token")).join(frequent, "token")
    keys = keys.groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    return _without_redundant(rules.join(keys, "tokens"))


def _best_by_index(judged: DataFrame, mined: DataFrame) -> DataFrame:
    """Add ``best``, the best mined rule that matches, from an index that every task holds."""
    # All rules of a key token in one row: a URL meets each of its tokens once.
    by_key = mined.groupBy("key").agg(F.collect_list(F.struct("confidence", "support", "tokens", "mined")).alias("rules"))
    index = by_key.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("key", "rules"))).alias("index"))
    reached = F.flatten(F.transform(F.col("tokens"), lambda t: F.coalesce(F.try_element_at(F.col("index"), t), F.array().cast(by_key.schema["rules"].dataType))))
    best = F.array_max(F.filter(reached, lambda r: F.size(F.array_except(r["tokens"], F.col("tokens"))) == 0))
    return judged.join(F.broadcast(index)).withColumn("best", F.when(F.col("stated").isNull(), best))


def _best_by_join(judged: DataFrame, mined: DataFrame) -> DataFrame:
    """The same for any number of rules: each set of tokens is joined with them once."""
    rules = mined.select("key", F.struct("confidence", "support", "tokens", "mined").alias("found"))
    sets = judged.where("stated is null").select("tokens").distinct()
    matches = sets.select("tokens", F.explode("tokens").alias("key")).join(rules, "key")
    matches = matches.where(F.size(F.array_except("found.tokens", "tokens")) == 0)
    found = matches.groupBy("tokens").agg(F.max("found").alias("found"))
    return judged.join(found, "tokens", "left").withColumn("best", F.when(F.col("stated").isNull(), F.col("found")))


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...],
    id_column: str = "page_id",
    url_column: str = "url",
    support: float = 0.01,
    confidence: float = 0.7,
    default: str = "allow",
    broadcast_rules: int = BROADCAST_RULES,
) -> DataFrame:
    """Allow or block every URL.

    Returns one row per input row: the id column, ``host``, ``path``, ``rule`` (the stated rule
    that decided, else null), ``verdict`` and ``confidence`` (of the mined rule, if one
    decided). Of the mined rules that match, the most confident decides, then the one with more
    support. URLs that none matches, and null or malformed ones, get ``default``. Repeated rows
    are judged each. Other columns are ignored; an empty table gives an empty result.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    parts = pages.select(
        F.col(id_column),
        F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, _ADDRESS, 2).alias("path"),
        url.alias("address"),
    )
    judged = parts.withColumn("stated", _covering(rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path"), F.col("address")))
    judged = with_merged_tokens(judged, support)
    labelled = judged.where("stated is not null").select("tokens", "stated.verdict")
    mined = mine_rules(labelled, support, confidence)
    find = _best_by_index if mined.count() <= broadcast_rules else _best_by_join
    return (
        find(judged, mined)
        .select(
            id_column, "host", "path", "stated.rule",
            F.coalesce("stated.verdict", "best.mined", F.lit(default)).alias("verdict"), "best.confidence",
        )
    )
