"""Toxicity scores from positive and unlabelled text.

Confirmed toxic examples are rare and everything else is unlabelled, not clean. The classifier therefore minimises the
non-negative positive-unlabelled risk: the loss of the positives, weighted by the class prior, plus the part of the
unlabelled loss that the prior says is due to clean text, which is kept from falling below zero.

A text is the set of the letter n-grams of its words, so inflected and compound forms share evidence. The vocabulary holds
the n-grams whose documents are mostly toxic by the same reasoning: prior times their rate among the confirmed examples,
divided by their rate among the unlabelled. Spark counts n-grams and turns a bounded sample into indexes; numpy fits the
weights on the driver; scoring is a narrow pass over whole texts.

Defined results: a null or empty text has no n-grams and gets the score of the intercept; without any toxic example every
score is 0. Null labels count as no label; of repeated labels of one document the largest counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.common import is_held_out, keep_table, keyed_sample, read_table

WORD = re.compile(r"[^\W\d_]+")
GRAMS = (5, 6)
THRESHOLD = 0.3
GRAM_COUNTS = pa.schema([("gram", pa.string()), ("texts", pa.int64())])
#: Distinct words whose n-grams a task remembers; beyond it the memory starts afresh.
REMEMBERED = 200_000


def grams_of(word: str) -> set[str]:
    """The letter n-grams of a word between its boundary marks, and the whole word."""
    marked = f"<{word}>"
    return {marked, *(marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1))}


@dataclass
class Vocabulary:
    """Finds which known n-grams occur in a text; each distinct word is looked up once."""

    index: dict[str, int]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def find(self, text: str | None) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            if (at := self.known.get(word)) is None:
                at = self.known[word] = tuple(self.index[g] for g in grams_of(word) if g in self.index)
            found.update(at)
        return sorted(found)


@dataclass
class Bags:
    """Sets of n-gram indexes, one per text, end to end."""

    indexes: np.ndarray
    rows: np.ndarray
    size: int

    @classmethod
    def of(cls, sets: list[list[int]]) -> Bags:
        sizes = [len(s) for s in sets]
        flat = np.fromiter((i for s in sets for i in s), np.int64, sum(sizes))
        return cls(flat, np.repeat(np.arange(len(sets)), sizes), len(sets))

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.indexes], self.size) + bias

    def gradient(self, per_row: np.ndarray, grams: int) -> np.ndarray:
        """Sums of the rows' gradients by n-gram, then that of the bias."""
        return np.append(np.bincount(self.indexes, per_row[self.rows], grams), per_row.sum())


def fit_non_negative_risk(
    positive: Bags,
    unlabelled: Bags,
    grams: int,
    prior: float,
    steps: int = 300,
    rate: float = 0.05,
    decay: float = 7e-4,
) -> np.ndarray:
    """Weights of the n-grams and, last, the bias that minimise the non-negative positive-unlabelled risk with logistic loss.

    Where the estimated loss of clean text is below zero, the step goes against its gradient instead, so that the
    model unlearns what it fits only because toxic texts are among the unlabelled. As such steps would also raise the bias, it
    never exceeds the prior's log-odds: a text without any evidence is no likelier to be toxic than any text. Steps are scaled
    as in Adam.
    """
    theta, mean, square = np.zeros(grams + 1), np.zeros(grams + 1), np.zeros(grams + 1)
    theta[-1] = most = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        p, u = positive.scores(theta[:-1], theta[-1]), unlabelled.scores(theta[:-1], theta[-1])
        chance_p, chance_u = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        # Logistic loss: log(1 + e^-z) for label 1 with slope chance - 1, log(1 + e^z) for label 0 with slope chance.
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        clean = unlabelled.gradient(chance_u / unlabelled.size, grams) - positive.gradient(
            prior * chance_p / positive.size, grams
        )
        toxic = positive.gradient(prior * (chance_p - 1) / positive.size, grams)
        slope = toxic + clean if clean_risk >= 0 else -clean
        slope[:-1] += decay * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        theta[-1] = min(theta[-1], most)
    return theta


@dataclass
class ToxicityModel:
    """Known n-grams with their weights."""

    grams: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability (0 to 1) that each text is toxic."""
        vocabulary = Vocabulary({g: i for i, g in enumerate(self.grams)})
        totals = self.bias + np.array([self.weights[vocabulary.find(t)].sum() for t in texts])
        return np.exp(-np.logaddexp(0, -totals))


NEVER = ToxicityModel([], np.zeros(0), -np.inf)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per n-gram, summed over a task."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update(set().union(*map(grams_of, set(WORD.findall((text or "").lower())))))
    yield pa.RecordBatch.from_pydict({"gram": list(counts.keys()), "texts": list(counts.values())}, GRAM_COUNTS)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    positives: int = 3000,
    unlabelled: int = 10000,
    shared_by: float = 0.01,
    toxic_share: float = 0.6,
    prior: float | None = None,
) -> ToxicityModel:
    """Learn from ``docs`` (``key``, ``text``) whose ``labels`` (``key``, ``toxic``) are 1, and from unlabelled text.

    About ``positives`` confirmed examples and ``unlabelled`` texts of any kind are used, chosen by hashed key. An n-gram
    is known if at least ``shared_by`` of the confirmed examples (and three) hold it and at least ``toxic_share`` of the
    texts that hold it are toxic by the prior. ``prior`` is the share of toxic text. By default that of the labelled rows chooses
    the n-grams, and the fit then takes the share that these suggest for the unlabelled texts: how many hold one, against how
    many confirmed examples do. Labelled rows are often picked by suspicion, so their own share would be too high there.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max("toxic").alias("toxic"))
    n, n_toxic = known.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    n_docs = docs.count()
    if not n_toxic or not n_docs:
        return NEVER
    labelled = prior or min(max(n_toxic / n, 1e-4), 0.9)
    toxic_keys = keyed_sample(known.where("toxic = 1"), key, min(1.0, positives / n_toxic)).select(key)
    confirmed = docs.select(key, "text").join(F.broadcast(toxic_keys), key, "left_semi").select("text")
    confirmed = keep_table(confirmed, "toxic-examples")
    n_confirmed = confirmed.count()
    counts = confirmed.mapInArrow(_gram_counts, "gram string, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    shared = counts.where(F.col("texts") >= max(3, shared_by * n_confirmed)).orderBy("gram")
    counted = {r["gram"]: r["texts"] for r in shared.collect()}
    sample = keyed_sample(docs.select(key, "text"), key, min(1.0, unlabelled / n_docs)).select("text")
    sample = keep_table(sample, "unlabelled-texts")
    n_sample = sample.count()
    if not counted or not n_sample:
        return NEVER
    grams = list(counted)
    found = sample.select(F.explode(find_grams(grams)("text")).alias("gram")).groupBy("gram").count()
    n_u = np.zeros(len(grams))
    for r in found.collect():
        n_u[r["gram"]] = r["count"]
    # One standard deviation less than was counted, so that a few chance meetings don't tell.
    n_p = np.array(list(counted.values()), float)
    telling = labelled * (n_p - np.sqrt(n_p)) / n_confirmed >= toxic_share * n_u / n_sample
    grams = [g for g, t in zip(grams, telling, strict=True) if t]
    bags = [Bags.of([r[0] for r in df.select(find_grams(grams)("text")).collect()]) for df in (confirmed, sample)]
    with_p, with_u = (len(np.unique(b.rows)) / b.size for b in bags)
    prior = prior or min(labelled, max(with_u / max(with_p, 1e-4), 1e-4))
    theta = fit_non_negative_risk(*bags, len(grams), prior)
    return ToxicityModel(grams, theta[:-1], float(theta[-1]))


def find_grams(grams: list[str]) -> Callable[[Column], Column]:
    """A column function: text -> indexes of the ``grams`` in it."""
    index = {g: i for i, g in enumerate(grams)}

    @F.pandas_udf("array<int>")
    def find(texts: pd.Series) -> pd.Series:
        vocabulary = Vocabulary(index)
        return texts.map(vocabulary.find, na_action=None)

    return find


def toxicity_of(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: text -> probability of toxicity."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score


def learn_document_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model for ``docs``, learned outside the held-out quarter."""
    return learn_toxicity(docs.where(~is_held_out(F.col("doc_id"))), labels.where(~is_held_out(F.col("doc_id"))))


def score_document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.3 on)."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn_document_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_of(model)("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    model = learn_document_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_of(model)(F.col("text")) < THRESHOLD)
