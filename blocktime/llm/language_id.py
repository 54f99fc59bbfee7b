"""Hierarchical language identification: predict the family, then the language within that family.

Each stage uses one-vs-one voting among linear SVMs on hashed character n-grams. An SVM trained on only two
related languages can devote all its weights to the features that distinguish them.
"""

import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.errors import JobSetupError
from blocktime.llm.documents import nest_input_columns, sanitised_text
from blocktime.llm.tasks import (
    Columns,
    as_matrix,
    map_groups,
    make_text_udf,
    create_small_dataframe,
)
from blocktime.llm.training_samples import sample_per_label

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ps", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 15
_LONGEST_GRAM = 4
_CHARACTERS_AT_ONCE = 1 << 20
_EPOCHS = 12
_MISFIT_COST = 4.0

# Maps a margin of 1, the training target for every example, to odds of 99 to 1.
_LOG_ODDS_PER_MARGIN = float(np.log(99))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to lowercase and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram indices of the full text and the square roots of their relative frequencies.

    A text without letters has no features.
    """
    codes = _build_lowercase_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    ]
    codes = codes[np.append(True, (codes[1:] | codes[:-1]) != 0)]
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for start in range(0, len(codes) - 1, _CHARACTERS_AT_ONCE):
        chunk = codes[start : start + _CHARACTERS_AT_ONCE + _LONGEST_GRAM - 1]
        rolling_hashes = np.ones(len(chunk) + 1, np.uint32)
        ngram_hashes = []
        for offset in range(_LONGEST_GRAM):
            rolling_hashes = (rolling_hashes[:-1] + chunk[offset:]) * np.uint32(
                0x9E3779B1
            )
            ngram_hashes.append(rolling_hashes[:_CHARACTERS_AT_ONCE])
        counts += np.bincount(
            np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS), minlength=len(counts)
        )
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


@dataclass(frozen=True)
class PairwiseClassifier:
    """A one-vs-one classifier over the labels in ``options``.

    ``weights`` has one column per label pair; a positive margin favours the first label.
    """

    options: Sequence[str]
    weights: np.ndarray

    def decide(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the label with the most pairwise votes and a confidence based on its smallest margin.

        Ties are broken by the larger sum of margins, then by label order.
        """
        if len(self.options) == 1:
            return self.options[0], 1.0
        margins = {label: [] for label in self.options}
        for (first, second), margin in zip(
            combinations(self.options, 2), (values @ self.weights[indices]).tolist()
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        best_label = max(
            margins,
            key=lambda label: (sum(m > 0 for m in margins[label]), sum(margins[label])),
        )
        return best_label, 1 / (
            1 + float(np.exp(-_LOG_ODDS_PER_MARGIN * min(margins[best_label])))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A two-stage model with a ``family`` classifier and one language classifier per family (``within``)."""

    family: PairwiseClassifier
    within: Mapping[str, PairwiseClassifier]

    def predict(self, text: str) -> tuple[str, float]:
        indices, values = _extract_features(text)
        if not len(indices) or not self.within:
            return UNDETERMINED, 0.0
        family, family_score = self.family.decide(indices, values)
        language, language_score = self.within[family].decide(indices, values)
        return language, family_score * language_score

    def prediction(self, spark: SparkSession) -> Column:
        """Return a ``(lang_pred, score)`` struct column predicted from the ``text`` column."""
        broadcast_model = spark.sparkContext.broadcast(self)
        predict_udf = make_text_udf(
            spark,
            lambda text: broadcast_model.value.predict(text),
            "lang_pred string, score double",
        )
        return predict_udf(sanitised_text())


def _train_svm(duel: pa.Table) -> Columns:
    """Train a binary SVM with balanced class weights.

    Uses dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).
    """
    features = [_extract_features(text.as_py()) for text in duel["text"]]
    labels = duel["side"].to_numpy()
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    ridge = class_sizes / (_MISFIT_COST * len(labels))
    weights = np.zeros(1 << _FEATURE_BITS)
    alpha = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)):
            indices, values = features[i]
            gradient = (
                labels[i] * (weights[indices] * values).sum() - 1 + ridge[i] * alpha[i]
            )
            step = max(-alpha[i], -gradient / (1 + ridge[i]))
            if step:
                alpha[i] += step
                weights[indices] += step * labels[i] * values
    return [duel["duel"][0].as_py()], [weights.astype(np.float32)]


def fit_language_model(
    labelled_docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_side: int = 500,
    max_languages: int | None = None,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each SVM is trained in its own task on at most ``texts_per_side`` distinct, untruncated texts per class,
    sampled by hash. All labels are included. The model takes 128 KB per pair of families and per pair of
    languages within a family. Set ``max_languages`` to bound its size: exceeding it raises ``JobSetupError``
    before training starts. If there are no usable rows, the model is empty.
    """
    valid_docs = (
        labelled_docs.select(F.col("lang").cast("string"), sanitised_text())
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    labels, sample = sample_per_label(valid_docs, texts_per_side)
    if max_languages is not None and len(labels) > max_languages:
        raise JobSetupError(
            f"the texts have {len(labels)} languages, but max_languages is {max_languages}"
        )

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for language in labels:
        languages_by_family[
            family_by_language.get(language, f"only {language}")
        ].append(language)
    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in members}
            for members in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for classes in class_maps for pair in combinations(classes.values(), 2)
    ]
    quotas = [
        (language, pair_id, sign, max(1, texts_per_side // len(languages)))
        for pair_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    weights = _train_pairwise_svms(sample, quotas)
    classifier_weights = np.split(
        weights,
        np.cumsum([len(classes) * (len(classes) - 1) // 2 for classes in class_maps])[
            :-1
        ],
    )
    family, *within = (
        PairwiseClassifier(list(classes), np.ascontiguousarray(coefs.T))
        for classes, coefs in zip(class_maps, classifier_weights)
    )
    return LanguageModel(family, dict(zip(languages_by_family, within)))


def _train_pairwise_svms(sample: DataFrame, quotas: list[tuple]) -> np.ndarray:
    """Train one SVM per class pair and return their weights, one row per pair.

    Each entry in ``quotas`` is a ``(language, pair id, class sign, maximum number of texts)`` tuple.
    """
    quotas_df = F.broadcast(
        create_small_dataframe(
            sample.sparkSession, quotas, "label string, duel int, side int, quota int"
        )
    )
    texts = (
        sample.join(quotas_df, "label")
        .filter("place <= quota")
        .withColumnRenamed("value", "text")
    )
    schema = "duel int, weights array<float>"
    svms = map_groups(
        texts, ["duel"], _train_svm, schema, order=["label", "place"]
    ).toArrow()
    return (
        as_matrix(svms.sort_by("duel")["weights"])
        if len(svms)
        else np.empty((0, 0), np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using only each row's full ``text``. Requires no shuffle.

    The score is the product of the family and language confidences. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model is empty. All rows and columns are preserved, except that
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = model.prediction(docs.sparkSession).alias("prediction")
    return nest_input_columns(docs.drop("lang_pred", "score"), prediction).select(
        "row.*", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep documents in one of the model's languages, filling a null ``lang`` with the prediction.

    Drops texts without letters and texts scoring below ``min_score``; a confidence of 0.5 at both stages
    scores 0.25. An empty model only drops texts without letters. All columns are preserved.
    """
    if not model.within:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predicted_lang = F.col("prediction.lang_pred")
    return (
        nest_input_columns(
            docs, model.prediction(docs.sparkSession).alias("prediction")
        )
        .filter(
            (predicted_lang != UNDETERMINED) & (F.col("prediction.score") >= min_score)
        )
        .select(
            F.col("row")
            .withField("lang", F.coalesce("row.lang", predicted_lang))
            .alias("row")
        )
        .select("row.*")
    )
