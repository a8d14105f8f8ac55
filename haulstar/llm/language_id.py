"""Language identification: the language family first, then the language within it.

Every text becomes a profile of hashed byte trigrams. A logistic regression
over profiles picks the language family; inside the family, one linear
support vector machine per pair of languages votes for the language. Closely
related languages are thus only compared with each other.

Models are fitted by MLlib on a bounded sample of labelled rows; prediction
reads every whole text once and moves no row between machines.

Null texts and texts without a letter are ``und`` with score 0. Without
labelled rows every text is ``und``. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 2048
#: Labelled texts per language that the models are fitted on, on average.
SAMPLE_PER_LANGUAGE = 600

#: Families of closely related languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa", "ur"),
    "turkic": ("tr", "az", "kk", "uz"),
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

#: Letters, and the few numerals that count as parts of words too.
_LETTERS = re.compile(r"[^\W\d_]+")
_BLOCK = 1 << 20
#: Bytes as the profile sees them: lower-case letters and non-ASCII bytes as they are, all else a space.
_SEEN = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint32)


def holds_letter(text: str | None) -> bool:
    """Whether a text holds a letter; numerals such as ``½`` are none."""
    return any(any(map(str.isalpha, found[0])) for found in _LETTERS.finditer(text or ""))


def profile(text: str) -> np.ndarray:
    """Square roots of the trigram shares of a whole text, hashed to ``FEATURES`` places."""
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data) - 2, _BLOCK):
        codes = _SEEN[data[start:start + _BLOCK + 2]]
        grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
        grams = grams[grams != 0x202020]
        counts += np.bincount((grams * np.uint32(2654435761)) >> 21, minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum()))


@dataclass(frozen=True)
class LanguageModel:
    """Family weights and pairwise weights; the last weight of each vector is its intercept."""

    families: tuple[str, ...]
    family_weights: np.ndarray
    languages: dict[str, tuple[str, ...]]
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and a confidence between 0 and 1."""
        if not self.families or not holds_letter(text):
            return UNKNOWN, 0.0
        x = np.append(profile(text), 1.0)
        family_scores = self.family_weights @ x
        shares = np.exp(family_scores - family_scores.max())
        shares /= shares.sum()
        best = int(shares.argmax())
        langs = self.languages[self.families[best]]
        votes = dict.fromkeys(langs, 0.0)
        for first, second in combinations(langs, 2):
            sure = 1.0 / (1.0 + np.exp(-4.0 * float(self.pair_weights[first, second] @ x)))
            votes[first] += (sure > 0.5) + sure / len(langs)
            votes[second] += (sure <= 0.5) + (1.0 - sure) / len(langs)
        lang = max(langs, key=lambda c: votes[c])
        rivals = len(langs) - 1
        within = votes[lang] / (rivals * (1.0 + 1.0 / len(langs))) if rivals else 1.0
        return lang, float(min(1.0, shares[best] * within))


def _profiles(text: str) -> Column:
    @F.pandas_udf("array<double>")
    def profiles(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(profile)

    return array_to_vector(profiles(text))


def train_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on columns ``text`` and ``lang``; rows with a null or no letter in either teach nothing."""
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return LanguageModel((), np.zeros((0, FEATURES + 1)), {}, {})
    family_of = {c: FAMILY_OF.get(c, c) for c in langs}
    families = tuple(sorted(set(family_of.values())))
    members = {f: tuple(c for c in langs if family_of[c] == f) for f in families}

    sample = usable.sampleBy("lang", {c: min(1.0, sample_per_language / n) for c, n in sizes.items()}, seed=7)
    family_index = F.create_map(*[F.lit(v) for c in langs for v in (c, float(families.index(family_of[c])))])
    points = (sample.select("lang", _profiles("text").alias("features"))
              .withColumn("label", family_index[F.col("lang")]).repartition(4).persist())
    try:
        family_weights = np.zeros((len(families), FEATURES + 1))
        if len(families) > 1:
            fitted = LogisticRegression(family="multinomial", maxIter=30, regParam=1e-4, standardization=False).fit(points)
            family_weights = np.column_stack([fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()])
        pair_weights = {}
        for first, second in (p for f in families for p in combinations(members[f], 2)):
            pair = (points.where(F.col("lang").isin(first, second))
                    .withColumn("label", (F.col("lang") == first).cast("double")))
            svm = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
            pair_weights[first, second] = np.append(svm.coefficients.toArray(), svm.intercept)
    finally:
        points.unpersist()
    return LanguageModel(families, family_weights, members, pair_weights)


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct (lang, score) for each text."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([model.predict(t) for t in part], columns=["lang", "score"])

    return predict(text)


def has_letter(text: Column | str) -> Column:
    """Whether each text holds a letter, as the model sees it; false for null texts."""

    @F.pandas_udf("boolean")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([holds_letter(t) for t in part], dtype=bool)

    return found(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` beside its columns other than these two."""
    return (docs.withColumn("_language", language_of("text", model))
            .withColumn("lang_pred", F.col("_language.lang")).withColumn("score", F.col("_language.score"))
            .drop("_language"))
