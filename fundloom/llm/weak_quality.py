"""Quality classifier from weak labels: heuristic labellers, a label model, and a hashed linear scorer.

Six heuristics vote good, bad or nothing on every document.  Expectation-maximisation (Dawid and Skene 1979) estimates
how often each is right from how they agree, without any true label.  The probabilities that follow label a sample of
the documents, on which a linear scorer of hashed character trigrams learns to judge texts by themselves.

Toxic texts may be well formed, so they are a class of their own in the label model, with a labeller that counts insults.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from math import log
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.statistics import text_statistics
from fundloom.llm.tables import fixed_sample

BUCKETS = 1 << 16
SCALE = 30.0  # brings mean feature weights to the range of a log-odds
# Added to the counts that shares are taken of, so that a few words are not enough to condemn a short text.
FEW_TRIGRAMS, FEW_WORDS = 100, 15

# Insults by language; words that are harmless in another of the languages are left out.
INSULTS = {
    "en": "idiot idiots idiotic moron morons moronic imbecile imbeciles stupid dumbass dumb retard retarded scum scumbag loser losers "
    "pathetic worthless disgusting trash vermin filth clown clowns bastard bastards bitch bitches asshole assholes fuck fucking "
    "fucker shit shitty bullshit crap cunt whore slut douchebag jerk coward degenerate subhuman",
    "de": "idioten dumm dummkopf trottel schwachkopf vollidiot arschloch arschlöcher scheiße scheiss wichser hurensohn schlampe "
    "abschaum drecksau mistkerl missgeburt spast penner versager ekelhaft widerlich erbärmlich",
    "fr": "idiote imbécile imbéciles crétin crétins débile débiles abruti abrutis connard connards connasse salaud salope enculé "
    "ordure merde pute minable dégoûtant pourriture racaille",
    "es": "idiota idiotas imbécil imbéciles estúpido estúpida estúpidos tonto gilipollas cabrón cabrones pendejo puta mierda escoria "
    "basura asqueroso asquerosa patético patética inútil maricón zorra",
}
INSULTING = frozenset(" ".join(INSULTS.values()).split())
TOXIC_SHARE = 0.02  # of all documents
TOXIC_RATE, CLEAN_RATE = 1 / 200, 1 / 10_000  # insults among the words of toxic and of other documents
LETTERS = re.compile(r"[^\W\d_]+")
GOOD, BAD, TOXIC = range(3)
INSULT_VOTES = (0.002, 0.01, 0.988), (0.002, 0.01, 0.988), (0.9, 0.099, 0.001)  # chances of -1, 0 and 1 in each class


def votes() -> list[Column]:
    """The labellers: 1 for good, -1 for bad, 0 for no opinion; text without words gets no opinion."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def vote(measure: Column, good: float, bad: float) -> Column:
        opinion = F.when(measure <= good, 1).when(measure >= bad, -1).otherwise(0)
        return F.when(F.col("n_words") > 0, opinion).otherwise(0)

    return [
        vote(F.col("n_symbols") / chars, 0.005, 0.05),
        vote(F.col("n_upper") / chars, 0.12, 0.4),
        vote(F.col("n_repeat_words") / words, 0.1, 0.3),
        vote(F.col("n_punctuation") / words, 0.5, 1.2),
        vote((F.col("n_symbols") + F.col("n_punctuation")) / chars, 0.08, 0.14),
        F.when(F.col("n_words") < 30, 0).otherwise(vote(1 - F.col("n_distinct_words") / words, 0.5, 0.75)),
    ]


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probabilities of good, bad and toxic for each pattern of votes (rows of -1, 0, 1) seen ``counts`` times.

    The last vote is that on insults.  Bad texts are bad in different ways, so the first guess takes one vote against a
    document as enough.  Toxic texts are formed like good ones, so only the last vote tells them apart.  Its chances are given,
    as nothing else could fix them; those of all other votes and the shares of the classes are estimated.
    """
    insulting = patterns[:, -1] < 0
    bad = ~insulting & (patterns[:, :-1] < 0).any(axis=1)
    belief = np.full((3, len(patterns)), 0.05)
    belief[np.where(insulting, TOXIC, np.where(bad, BAD, GOOD)), np.arange(len(patterns))] = 0.9
    seen = np.stack([patterns == v for v in (-1, 0, 1)])
    for _ in range(rounds):
        weight = belief * counts
        chance = (np.einsum("vpl,cp->cvl", seen, weight) + 0.5) / (weight.sum(axis=1)[:, None, None] + 1.5)
        formed = weight[GOOD] + weight[TOXIC]
        shape = (np.einsum("vpl,p->vl", seen, formed) + 0.5) / (formed.sum() + 1.5)
        chance[GOOD, :, :-1] = chance[TOXIC, :, :-1] = shape[:, :-1]
        chance[:, :, -1] = INSULT_VOTES
        logs = np.log((weight.sum(axis=1) + 1) / (counts.sum() + 3))[:, None] + np.einsum("vpl,cvl->cp", seen, np.log(chance))
        belief = np.exp(logs - logs.max(axis=0))
        belief /= belief.sum(axis=0)
    return belief


def trigram_buckets(data: bytes) -> np.ndarray:
    codes = np.frombuffer(b"  " + data, np.uint8).astype(np.uint32)
    joined = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(16)


def repeat_share(data: bytes) -> float:
    """Share of words that follow an equal word."""
    words = data.split()
    return sum(map(eq, words, words[1:])) / (len(words) + FEW_WORDS)


def insult_vote(text: str | None) -> int:
    """-1 for a text that is probably toxic, 1 for one without insults, else 0."""
    words = LETTERS.findall((text or "").lower())
    insults = sum(map(INSULTING.__contains__, words))
    if not insults:
        return 1
    return -1 if toxic_odds(insults, len(words)) > 0 else 0


def toxic_odds(insults: int, words: int) -> float:
    """Log-odds of a toxic text by Bayes' rule on the number of its insults; one in a long text may be a quotation."""
    return log(TOXIC_SHARE / (1 - TOXIC_SHARE)) + insults * log(TOXIC_RATE / CLEAN_RATE) - words * (TOXIC_RATE - CLEAN_RATE)


@dataclass
class LinearScorer:
    """Log-odds of a good text: a bias, the mean weight of its trigrams, and a weight for doubled words.

    ``toxic`` is the probability of a toxic text for each vote on insults.
    """

    weights: np.ndarray
    repeat: float
    bias: float
    toxic: dict[int, float] = field(default_factory=dict)

    def probability(self, text: str | None) -> float:
        data = (text or "").encode()
        mean = float(self.weights[trigram_buckets(data)].sum()) / (len(data) + FEW_TRIGRAMS)
        odds = self.bias + SCALE * mean + self.repeat * repeat_share(data)
        toxic = self.toxic.get(insult_vote(text), 0.0) if self.toxic else 0.0
        return (1 - toxic) / (1 + np.exp(-np.clip(odds, -50, 50)))


def train_scorer(examples: pd.DataFrame, rounds: int = 150, rate: float = 0.5) -> LinearScorer:
    """Logistic regression by adaptive gradient steps on rows of buckets, shares, repeat and label (0 to 1)."""
    if examples.empty:
        return LinearScorer(np.zeros(BUCKETS), 0.0, 5.0)
    row = np.repeat(np.arange(len(examples)), examples["buckets"].str.len())
    bucket = np.concatenate(examples["buckets"].to_numpy()).astype(np.int64)  # empty arrays come back as another type
    share = SCALE * np.concatenate(examples["shares"].to_numpy())
    repeat, label = examples["repeat"].to_numpy(), examples["label"].to_numpy()
    dense = np.stack([repeat, np.ones(len(examples))])
    weights, extra = np.zeros(BUCKETS), np.zeros(2)
    weight_steps, extra_steps = np.full(BUCKETS, 1e-8), np.full(2, 1e-8)
    for _ in range(rounds):
        odds = np.bincount(row, share * weights[bucket], len(examples)) + extra @ dense
        error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - label) / len(examples)
        slope = np.bincount(bucket, share * error[row], BUCKETS) + 1e-6 * weights
        weight_steps += slope**2
        weights -= rate * 0.2 * slope / np.sqrt(weight_steps)
        slope = dense @ error
        extra_steps += slope**2
        extra -= rate * slope / np.sqrt(extra_steps)
    return LinearScorer(weights.astype(np.float32), float(extra[0]), float(extra[1]))


def fit_quality(documents: DataFrame, *, sample_rows: int = 3000) -> LinearScorer:
    """Learn a scorer from ``documents`` (doc_id, text) alone.

    The label model counts the votes on all documents.  The scorer trains on ``sample_rows`` of them (all, if there are
    fewer), picked by hash, whose trigrams are counted on the executors.  Null texts count as empty, repeated rows each time.
    """
    @F.pandas_udf("int")
    def insults(texts: pd.Series) -> pd.Series:
        return pd.Series([insult_vote(t) for t in texts], dtype="int32")

    labellers = [*votes(), F.col("insults")]
    names = [f"v{i}" for i in range(len(labellers))]
    voted = text_statistics(documents.select("text", insults("text").alias("insults")))
    voted = voted.select(*[v.alias(n) for v, n in zip(labellers, names, strict=True)])
    patterns = voted.groupBy(*names).count().toPandas()  # at most three to the power of the labellers
    if patterns.empty:
        return train_scorer(pd.DataFrame())
    seen, counts = patterns[names].to_numpy(), patterns["count"].to_numpy(float)
    beliefs = label_model(seen, counts)
    belief = {tuple(p): float(g) for p, g in zip(seen.tolist(), beliefs[GOOD], strict=True)}
    toxic = {}
    for vote in (-1, 0, 1):
        same = seen[:, -1] == vote
        toxic[vote] = float((beliefs[TOXIC] * counts)[same].sum() / max(counts[same].sum(), 1))

    picked = fixed_sample(documents.select("doc_id", "text"), ["doc_id", "text"], sample_rows)
    picked = picked.select("text", F.col("text").alias("whole"), insults("text").alias("insults"))
    voted = text_statistics(picked).select("whole", F.array(*labellers).alias("votes"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, vote in zip(batch["whole"], batch["votes"], strict=True):
                data = (text or "").encode()
                buckets, n = np.unique(trigram_buckets(data), return_counts=True)
                shares = (n / (len(data) + FEW_TRIGRAMS)).astype(np.float32)
                rows.append((buckets.astype(np.int32), shares, repeat_share(data), belief.get(tuple(vote), 0.5)))
            yield pd.DataFrame(rows, columns=["buckets", "shares", "repeat", "label"])

    scorer = train_scorer(voted.mapInPandas(count, "buckets array<int>, shares array<float>, repeat double, label double").toPandas())
    return replace(scorer, toxic=toxic)


def good_probability(scorer: LinearScorer, text: Column) -> Column:
    """The probability that a whole text is good and not toxic; null and empty texts get that of a text without trigrams."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([scorer.probability(t) for t in texts], dtype=float)

    return score(text)


def classify_quality(documents: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Return doc_id, ``quality`` and ``kept`` (``quality`` reaches ``threshold``) for each row of ``documents``."""
    scorer = fit_quality(documents)
    scored = documents.select("doc_id", good_probability(scorer, F.col("text")).alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= threshold)


def drop_bad(documents: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """``documents`` with all their columns, without those whose ``quality`` is below ``threshold``."""
    return documents.where(good_probability(fit_quality(documents), F.col("text")) >= threshold)
