"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram is the product of its letters' vectors, each rotated by
its position, so "the" and "het" are unrelated directions. A text's profile is the sum of its n-gram vectors; a
language's prototype is the sum of the profiles of its example texts. A text gets the language whose prototype has the
largest cosine with its profile.

Learning sums unit profiles per language inside Spark, so only one vector per language reaches the driver. Prediction
is a narrow pass over whole texts without a shuffle.

Defined results: a text that is null or has no letter is ``und`` with score 0; equal cosines go to the language first in
alphabetical order; without any usable example every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.common import is_held_out, keyed_sample, read_table

UNKNOWN = "und"
#: Texts encoded together, and n-gram vectors held at once (16 MB at 1,024 dimensions).
TEXTS_AT_ONCE, GRAMS_AT_ONCE = 512, 4096


@dataclass
class ProfileEncoder:
    """Turns texts into unit profiles. ``seed`` fixes the letters' random vectors."""

    dimensions: int = 1024
    gram: int = 3
    seed: int = 7

    def __post_init__(self) -> None:
        self._vectors: dict[int, np.ndarray] = {}
        #: True at every code point that is a letter.
        self._letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)

    def _vector(self, code: int) -> np.ndarray:
        if code not in self._vectors:
            bits = np.random.default_rng([self.seed, code]).integers(0, 2, self.dimensions, dtype=np.int8)
            self._vectors[code] = 2 * bits - 1
        return self._vectors[code]

    def grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct letter n-grams of a text, one row of code points each, and their counts.

        Letters are lower-cased; a run of other characters is one separator (0), and n-grams that hold nothing but a
        separator around it are left out.
        """
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(self._letters[codes], codes, 0)
        codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        if len(codes) < self.gram:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        keys = np.zeros(len(codes) - self.gram + 1, np.uint64)
        for i in range(self.gram):
            keys = (keys << np.uint64(21)) | codes[i : len(codes) - self.gram + 1 + i]
        return np.unique(keys[codes[self.gram // 2 : len(codes) - (self.gram - 1) // 2] != 0], return_counts=True)

    def gram_vectors(self, keys: np.ndarray) -> np.ndarray:
        """Bound vectors of n-grams: the product of the letters' vectors, each rotated by its place from the end."""
        bound = np.ones((len(keys), self.dimensions), np.int8)
        for place in range(self.gram):
            codes, at = np.unique((keys >> np.uint64(21 * place)) & np.uint64(0x1FFFFF), return_inverse=True)
            bound *= np.stack([np.roll(self._vector(int(c)), place) for c in codes])[at]
        return bound

    def profiles(self, texts: list[str]) -> np.ndarray:
        """One unit vector per text; zeros for a text without letters."""
        out = np.zeros((len(texts), self.dimensions), np.float32)
        found = [self.grams(text) for text in texts]
        if not any(len(keys) for keys, _ in found):
            return out
        keys, at = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
        counts = np.concatenate([n for _, n in found])
        rows = np.repeat(np.arange(len(texts)), [len(keys) for keys, _ in found])
        for low in range(0, len(keys), GRAMS_AT_ONCE):
            block = keys[low : low + GRAMS_AT_ONCE]
            here = (at >= low) & (at < low + len(block))
            weights = np.zeros((len(texts), len(block)), np.float32)
            weights[rows[here], at[here] - low] = counts[here]
            out += weights @ self.gram_vectors(block).astype(np.float32)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Unit prototypes, one row per language, with the encoder they were made by."""

    encoder: ProfileEncoder
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 to 1) per text."""
        names, scores = [], np.zeros(len(texts))
        for low in range(0, len(texts), TEXTS_AT_ONCE):
            profiles = self.encoder.profiles([t or "" for t in texts[low : low + TEXTS_AT_ONCE]])
            if not self.languages:
                names += [UNKNOWN] * len(profiles)
                continue
            cosines = profiles @ self.prototypes.T
            blank = ~profiles.any(axis=1)
            best = cosines.argmax(axis=1)
            names += [UNKNOWN if b else self.languages[i] for i, b in zip(best, blank, strict=True)]
            scores[low : low + len(best)] = np.where(blank, 0, np.clip(cosines.max(axis=1), 0, 1))
        return names, scores


def learn_languages(
    examples: DataFrame,
    encoder: ProfileEncoder | None = None,
    texts_per_language: int = 5000,
    key: str = "doc_id",
) -> LanguageModel:
    """Learn one prototype per value of ``lang`` from ``examples`` (columns ``key``, ``text``, ``lang``).

    Rows with a null text or language teach nothing. Of a language with more than ``texts_per_language`` rows about
    that many are used, chosen by hashed key.
    """
    encoder = encoder or ProfileEncoder()
    rows = examples.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(key, "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(encoder, [], np.zeros((0, encoder.dimensions), np.float32))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[low : low + TEXTS_AT_ONCE]
                profiles = encoder.profiles(list(part["text"]))
                for lang in part["lang"].unique():
                    total = profiles[(part["lang"] == lang).to_numpy()].sum(axis=0, dtype=np.float64)
                    sums[lang] = sums.get(lang, 0) + total
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(len(total)), "total": total})

    sums = (
        keyed_sample(rows, key, shares[F.col("lang")])
        .select("text", "lang")
        .mapInPandas(bundle, "lang string, place int, total double")
        .groupBy("lang", "place")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias("vector"))
        .orderBy("lang")
        .collect()
    )
    prototypes = np.array([r["vector"] for r in sums], np.float32).reshape(len(sums), encoder.dimensions)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return LanguageModel(encoder, [r["lang"] for r in sums], prototypes)


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: text -> struct(lang_pred, score)."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(list(texts))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict


def predict_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter.

    Returns doc_id, held_out, lang_pred and score, one row per document.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), language_of(model)(F.col("text")).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")
