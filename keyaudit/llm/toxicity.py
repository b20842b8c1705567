"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target ("you"), negation, reported speech or other. Four
transducers, composed into one, read a clause and rewrite its insults and threats by what
surrounds them: reported, denied, aimed at someone or plain. Each outcome and each insult has
a weight, the share of labelled texts with it that are toxic. A document's score combines
its clauses as independent evidence.

Insults are a short list of words and the words and word beginnings that labelled toxic texts
have significantly more often than others. Of these, only those are kept that explain toxic
texts in which no stronger one occurs, so the other words of a much copied text don't count.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.llm.hashing import Texts
from keyaudit.llm.labelled import fold, labelled_sample
from keyaudit.llm.transducers import Transducer, compose
from keyaudit.sources.checkpoints import materialize

#: Words by symbol, in English, German, French and Spanish.
INSULTS = (
    "idiot moron stupid loser scum trash pathetic worthless disgusting clown "
    "idiotisch dumm abschaum versager widerlich crétin imbécile ordure minable idiota estúpido imbécil basura"
).split()
THREATS = "kill hurt destroy beat stab shoot töten umbringen schlagen tuer frapper détruire matar golpear destruir".split()
TARGETS = "you your yours u du dich dir ihr euch tu toi te vous tú ti usted ustedes".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called calls wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()

#: Labelled rows that the weights are learned from, at most.
TRAINING_ROWS = 8_000
#: Evidence (in nats) that an insult's texts are toxic more often than others.
SIGNIFICANT = 9.0
#: Toxic share of texts with an outcome, assumed before any labels are seen.
ASSUMED = {"A": 0.9, "T": 0.9, "i": 0.8, "d": 0.4, "q": 0.4}

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")
_LENGTHS = (4, 5, 6, 7, 8)
#: Bytes of ASCII letters and digits, and those that a character of a word can begin with.
_PLAIN = np.array([chr(k).isalnum() and k < 128 for k in range(256)])
_FIRST = _PLAIN | (np.arange(256) >= 0xC0)


def grammar() -> Transducer:
    """Reads w i t y n r (other, insult, threat, target, negation, report); puts out A for an
    insult and T for a threat aimed at someone, i for a plain, d for a denied and q for a
    reported insult."""
    reported = Transducer({(0, "r"): (1, "r"), (1, "i"): (1, "q"), (1, "t"): (1, "q")}, {})
    denied = Transducer(
        {(k, "n"): (3, "n") for k in range(4)} | {(k, s): (k, "d") for k in (1, 2, 3) for s in "it"}, {3: 2, 2: 1, 1: 0}
    )
    threat = Transducer({(0, "t"): (1, "w"), (1, "y"): (0, "T")}, {})
    aimed = Transducer({(0, "y"): (1, "y"), (1, "i"): (1, "A"), (0, "i"): (2, "i"), (2, "y"): (1, "A")}, {})
    whole = compose(reported, denied, "wityn" + "r")
    whole = compose(whole, threat, "wityn" + "r")
    return compose(whole, aimed, "wityn" + "r")


class Lexicon:
    """Symbols of words; an insult also has the toxic share of the texts it is found in."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.insults = insults
        self.symbols = {w: s for s, words in zip("rnyt", (REPORTS, NEGATIONS, TARGETS, THREATS), strict=True) for w in words}
        by_size = defaultdict(list)
        for term in [*insults, *(f"{w}$" for w in THREATS)]:
            by_size[len(term.encode())].append(term.encode())
        self._hashes = {size: self._hash(terms, size) for size, terms in by_size.items()}

    @staticmethod
    def _hash(terms: list[bytes], size: int) -> np.ndarray:
        batch = Texts([t.replace(b"$", b"") for t in terms])
        return np.unique(batch.range_hashes(batch.prefix_sums(lower=True), batch.starts, batch.starts + batch.sizes))

    def look_up(self, word: str) -> tuple[str, float]:
        share = max((self.insults.get(t, 0.0) for t in (f"{word}$", *(word[:n] for n in _LENGTHS if len(word) >= n))), default=0.0)
        return ("i", share) if share else (self.symbols.get(word, "w"), 1.0)

    def suspects(self, texts: list[str]) -> np.ndarray:
        """Lower-case texts in which some word starts like an insult or a threat, and maybe others."""
        batch = Texts([t.encode() for t in texts])
        sums = batch.prefix_sums(lower=True)
        # Other characters than ASCII can be letters or punctuation, so a word may begin after any of them.
        begins = np.flatnonzero(_FIRST[batch.data] & ~np.concatenate(([False], _PLAIN[batch.data[:-1]])))
        found = np.zeros(len(texts), bool)
        for size, hashes in self._hashes.items():
            for length in {size, size - 1}:
                at = begins[begins + length <= len(batch.data)]
                hit = np.isin(batch.range_hashes(sums, at, at + length), hashes)
                found[np.searchsorted(batch.starts, at[hit], "right") - 1] = True
        return found


def clause_outcomes(text: str, lexicon: Lexicon, machine: Transducer) -> list[tuple[str, float]]:
    """The outcomes of all clauses of a lower-case text, each with its insult's share."""
    found = []
    for clause in _CLAUSE.split(text):
        state, share = 0, 1.0
        for word in _WORD.findall(clause):
            symbol, own = lexicon.look_up(word)
            share = own if symbol == "i" else share
            state, out = machine.step(state, symbol)
            if out in ASSUMED:
                found.append((out, share))
    return found


def _terms_of(text: str | None) -> set[str]:
    """The words of a text, marked with a trailing $, and their beginnings."""
    words = set(_WORD.findall((text or "").lower()))
    return {f"{w}$" for w in words} | {w[:n] for n in _LENGTHS for w in words if len(w) > n}


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts by the words and word beginnings in them."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            counts[label].update(_terms_of(text))
            counts[label][""] += 1
        terms = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0))], ["term", "toxic", "other"]
        )


def _evidence(toxic: float, other: float, base: float) -> float:
    """How surely a term's texts are toxic more often than the share ``base``, in nats."""
    share = toxic / max(toxic + other, 1)
    if share <= base:
        return 0.0
    return toxic * math.log(share / base) + (other * math.log((1 - share) / (1 - base)) if other else 0.0)


def _members(candidates: set[str]):
    """The candidate terms of each labelled text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(_terms_of(text) & candidates) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.string())), batch["label"]], ["terms", "label"])

    return find


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Insults with their weights, from labelled texts; a trailing $ marks whole words.

    The sample's size bounds what is fetched: one short list of terms for each text.
    """
    counts = sample.mapInArrow(_terms, "term string, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    counts = materialize(counts.where("toxic >= 4 and toxic >= 3 * other or term = ''"))
    total = counts.where("term = ''").first()
    insults = {f"{word}$": 0.8 for word in INSULTS}
    if not total or not total["toxic"] or not total["other"]:
        return insults
    base = total["toxic"] / (total["toxic"] + total["other"])
    # Evidence only shrinks as other terms explain texts, so one without enough of it drops out at once.
    terms = counts.where("term <> ''").toLocalIterator()
    others = {t["term"]: t["other"] for t in terms if _evidence(t["toxic"], t["other"], base) >= SIGNIFICANT}
    texts = sample.mapInArrow(_members(set(others)), "terms array<string>, label int").where("size(terms) > 0").collect()
    toxic = defaultdict(set)
    for k, row in enumerate(texts):
        for term in row["terms"] if row["label"] else ():
            toxic[term].add(k)
    sizes = {term: len(found) for term, found in toxic.items()}
    while toxic:
        best = max(toxic, key=lambda t: (_evidence(len(toxic[t]), others[t], base), -len(t), t))
        if _evidence(len(toxic[best]), others[best], base) < SIGNIFICANT:
            break
        insults[best] = (sizes[best] + 0.5) / (sizes[best] + others[best] + 1)
        explained = toxic.pop(best)
        toxic = {term: left for term, found in toxic.items() if (left := found - explained)}
    return insults


def _outcomes(lexicon: Lexicon):
    """Labelled texts by outcome; the empty outcome counts those without any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = grammar()
        for batch in batches:
            rows = Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                for outcome in {o for o, _ in clause_outcomes((text or "").lower(), lexicon, machine)} or {""}:
                    rows[outcome, label] += 1
            yield pa.RecordBatch.from_pylist([{"outcome": o, "label": k, "n": n} for (o, k), n in rows.items()], _COUNTS)

    return count


_COUNTS = pa.schema([("outcome", pa.string()), ("label", pa.int32()), ("n", pa.int64())])


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    folds: int = 4,
    held_out: int = 2,
    threshold: float = 0.3,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Add the probability that a document is toxic to every row.

    The grammar's weights come from at most ``training_rows`` labels outside the held-out fold.
    Returns all columns of ``docs`` and ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on); columns of these names are replaced. Null and empty texts have no clause
    and score as other texts without a match. Without labels the assumed weights stand.
    """
    sample = labelled_sample(docs, labels, label, id_column, text_column, folds, held_out, training_rows)
    lexicon = Lexicon(learn_insults(sample))
    counts = defaultdict(float)
    for row in sample.mapInArrow(_outcomes(lexicon), "outcome string, label int, n long").groupBy("outcome", "label").agg(F.sum("n").alias("n")).collect():
        counts[row["outcome"], row["label"]] = row["n"]
    weight = {o: (counts[o, 1] + 2 * p) / (counts[o, 0] + counts[o, 1] + 2) for o, p in ASSUMED.items()}
    unseen = (counts["", 1] + 0.02) / (counts["", 0] + counts["", 1] + 1)

    @F.pandas_udf("double")
    def score(texts):
        machine, scores = grammar(), np.full(len(texts), unseen)
        for start in range(0, len(texts), 200):
            part = [(t or "").lower() for t in texts.iloc[start : start + 200]]
            for k in np.flatnonzero(lexicon.suspects(part)):
                clean = math.prod(1 - weight[o] * share for o, share in clause_outcomes(part[k], lexicon, machine))
                scores[start + k] = 1 - (1 - unseen) * clean
        return type(texts)(scores)

    return (
        docs.withColumn("held_out", F.coalesce(fold(id_column, folds) == held_out, F.lit(False)))
        .withColumn("score", score(F.col(text_column).cast("string")))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
