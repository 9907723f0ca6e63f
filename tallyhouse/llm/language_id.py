"""Hierarchical language identification: predict the language family, then the language within it.

Features are the character n-grams of all words in a text. One linear support vector machine (SVM) is trained for each
pair of families and for each pair of languages within a family, so closely related languages get a dedicated
classifier. Each classifier is trained in its own task on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import release_memory
from tallyhouse.llm.corpus import (
    cast_id_to_long,
    read_table,
    create_lookup_table,
    uniform_hash,
    whole_text,
)

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted languages are grouped under `OTHER_FAMILY`.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}
OTHER_FAMILY = "other"

SAMPLE_PER_CLASS = 1500
MIN_SCORE = 0.1

# Limit how much data is collected and broadcast; each classifier takes 32 kB.
MAX_LANGUAGES = 500
MAX_CLASSIFIERS = 4000

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 13
SVM_COST = 4.0

_NUM_FEATURES = 1 << FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SVM_TOLERANCE = 0.02
_SVM_MAX_EPOCHS = 50
_TEXT_BATCH_SIZE = 256
_SEPARATOR, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one linear SVMs, with one row of `weights` per pair of `classes`. The first of each pair is positive."""

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the largest minimum pairwise margin for each row, along with that margin.

        A class that wins all of its pairwise comparisons is always selected.
        """
        min_margins = np.full((len(features), len(self.classes)), np.inf)
        pairs = combinations(range(len(self.classes)), 2)
        for (pos, neg), margins in zip(pairs, self.weights @ features.T, strict=True):
            min_margins[:, pos] = np.minimum(min_margins[:, pos], margins)
            min_margins[:, neg] = np.minimum(min_margins[:, neg], -margins)
        return np.array(self.classes, object)[
            min_margins.argmax(axis=1)
        ], min_margins.max(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return languages and scores. Scores are not probabilities: 0 at a decision boundary, 0.96 at the margin."""
        languages = np.full(len(features), UNDETERMINED, object)
        margins = np.zeros(len(features))
        if self.languages:
            families, family_margins = self.families.decide(features)
            has_letters = features.any(axis=1)
            for family, classifier in self.languages.items():
                mask = has_letters & (families == family)
                languages[mask], language_margins = classifier.decide(features[mask])
                margins[mask] = np.minimum(family_margins[mask], language_margins)
        return languages, np.tanh(2 * np.maximum(margins, 0))


def train_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_per_class: int = SAMPLE_PER_CLASS,
) -> LanguageModel:
    """Train on the `text` and `lang` columns, using at most `sample_per_class` examples per class for each SVM.

    A family's sample is split evenly across its languages. Rows without a label or any letters are ignored. A code
    with a region or script subtag, such as `pt-BR`, is a separate language in the base code's family. A model trained
    on a single language always predicts it; a model trained on none always predicts `und`.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        uniform_hash(cast_id_to_long("doc_id"), "text").alias("draw"),
        whole_text(),
    )
    counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values and can hardly name languages"
        )
    by_family = _group_by_family(sorted(counts), families)

    # Each pair lists the languages in the positive and negative classes of one binary classifier.
    pairs = list(combinations(by_family.values(), 2))
    pairs += [
        ([pos], [neg])
        for languages in by_family.values()
        for pos, neg in combinations(languages, 2)
    ]
    if len(pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages would need {len(pairs)} machines; sort them into more even families"
        )
    pair_weights = iter(
        _train_pairwise_classifiers(labelled, counts, pairs, sample_per_class)
    )

    def build_classifier(classes: Sequence[str]) -> OneVsOneClassifier:
        weights = [next(pair_weights) for _ in combinations(classes, 2)]
        return OneVsOneClassifier(
            classes, np.array(weights, np.float32).reshape(-1, _NUM_FEATURES)
        )

    return LanguageModel(
        build_classifier(list(by_family)),
        {family: build_classifier(by_family[family]) for family in by_family},
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(doc_id, lang_pred, score)` for each row, based only on its full text.

    Text that is null or has no letters is labelled `und` with score 0. Exact ties are broken alphabetically.
    Null and duplicate ids are passed through. Empty input produces an empty result.
    """
    return documents.select(
        "doc_id", _predict_language(model).alias("prediction")
    ).select("doc_id", "prediction.*")


def filter_identified_documents(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score` and is in `languages`, if given.

    All columns are preserved. Rows whose text is null or has no letters are always dropped. If the model was trained
    on no languages and `languages` is not given, all other rows are kept.
    """
    if not model.languages and languages is None:
        return documents.filter(_has_letter())

    def is_accepted(prediction: Column) -> Column:
        is_allowed = (
            F.lit(True)
            if languages is None
            else prediction["lang_pred"].isin(list(languages))
        )
        return (
            is_allowed
            & (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    # Wrap the prediction in an array so the UDF is evaluated once, however often the predicate references it.
    return documents.filter(F.exists(F.array(_predict_language(model)), is_accepted))


def extract_ngram_features(text: str, char_class_table: np.ndarray) -> np.ndarray:
    """Return the square roots of the relative hashed n-gram frequencies: a unit vector, or zero if there are no letters.

    Square-root scaling prevents frequently repeated words from dominating the features.
    """
    codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    char_classes = char_class_table[codepoints]
    counts = np.zeros(_NUM_FEATURES, np.float32)
    if char_classes.max() != _LETTER:
        return counts
    in_word = char_classes != _SEPARATOR
    codepoints = np.where(in_word, codepoints, np.uint32(ord(" ")))[
        in_word | np.append(True, in_word[:-1])
    ]
    hashes = np.zeros(len(codepoints), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[: len(codepoints) - offset] + codepoints[offset:]
        ) * _HASH_FACTOR
        counts += np.bincount(hashes >> (32 - FEATURE_BITS), minlength=_NUM_FEATURES)
    return np.sqrt(counts / counts.sum())


def train_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int]
) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008).

    Each example is a sparse unit vector given as `(indices, values)`. Labels are +1 or -1.
    """
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(examples))
    ridge = 1 / (2 * SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(_SVM_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(examples)):
            indices = examples[row][0].astype(np.intp)
            values = examples[row][1]
            label = labels[row]
            gradient = label * (weights[indices] @ values) - 1 + ridge * duals[row]
            if step := max(-gradient / (1 + ridge), -duals[row]):
                duals[row] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _SVM_TOLERANCE:
            break
    return weights.astype(np.float32)


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    code_to_family = {
        code: family for family, codes in families.items() for code in codes
    }
    by_family = defaultdict(list)
    for language in languages:
        code = (
            language
            if language in code_to_family
            else re.split("[-_]", language.lower())[0]
        )
        by_family[code_to_family.get(code, OTHER_FAMILY)].append(language)
    return dict(sorted(by_family.items()))


def _train_pairwise_classifiers(
    labelled: DataFrame,
    counts: Mapping[str, int],
    pairs: Sequence[tuple[list[str], list[str]]],
    sample_per_class: int,
) -> list[np.ndarray]:
    """Return the SVM weights for each class pair, trained on documents whose `draw` hash is below the sampling rate."""
    if not pairs:
        return []
    quotas = [
        (language, pair_id, label, max(1, sample_per_class // len(class_languages)))
        for pair_id, pair in enumerate(pairs)
        for label, class_languages in zip((1, -1), pair, strict=True)
        for language in class_languages
    ]
    quotas = [(*entry, (1.2 * entry[3] + 10) / counts[entry[0]]) for entry in quotas]
    quotas = create_lookup_table(
        labelled.sparkSession,
        quotas,
        "lang string, duel int, sign int, quota int, rate double",
    )
    max_rates = quotas.groupBy("lang").agg(F.max("rate").alias("top_rate"))
    char_table = _build_char_class_table()

    @F.arrow_udf("struct<positions: array<short>, values: array<float>>")
    def extract_sparse_features(texts: pa.Array) -> pa.Array:
        features = (extract_ngram_features(text.as_py(), char_table) for text in texts)
        sparse = [
            (np.flatnonzero(vector).astype(np.int16), vector[vector > 0])
            for vector in features
        ]
        return pa.array(
            sparse,
            pa.struct(
                {"positions": pa.list_(pa.int16()), "values": pa.list_(pa.float32())}
            ),
        )

    def train_pair(rows: pa.Table) -> pa.Table:
        # Sort and filter row indices only, to avoid copying the feature vectors.
        order = pc.sort_indices(rows, [("lang", "ascending"), ("draw", "ascending")])
        language_ids = (
            rows["lang"]
            .take(order)
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        ranks = np.arange(len(rows)) - np.searchsorted(language_ids, language_ids)
        sampled_rows = order.filter(
            ranks < rows["quota"].take(order).to_numpy()
        ).to_pylist()
        indices = rows["positions"]
        values = rows["values"]
        examples = [
            (indices[row].values.to_numpy(), values[row].values.to_numpy())
            for row in sampled_rows
        ]
        weights = train_svm(examples, rows["sign"].take(sampled_rows).to_pylist())
        return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})

    weights_df = (
        labelled.join(F.broadcast(max_rates), "lang")
        .filter("draw < top_rate")
        .distinct()
        .select("lang", "draw", extract_sparse_features("text").alias("profile"))
        .join(F.broadcast(quotas), "lang")
        .filter("draw < rate")
        .select("duel", "sign", "lang", "quota", "draw", "profile.*")
        .repartitionById(len(pairs), "duel")
        .groupBy("duel")
        .applyInArrow(train_pair, "duel int, weights binary")
    )
    return [
        np.frombuffer(row.weights, np.float32) for row in sorted(weights_df.collect())
    ]


def _predict_language(model: LanguageModel) -> Column:
    char_table = _build_char_class_table()

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            features = np.stack(
                [
                    extract_ngram_features(text.as_py(), char_table)
                    for text in texts.slice(start, _TEXT_BATCH_SIZE)
                ]
            )
            predictions += zip(*model.predict(features), strict=True)
        release_memory()
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict(whole_text())


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


@cache
def _build_char_class_table() -> np.ndarray:
    category_to_class = {"L": _LETTER, "M": _MARK}
    categories = (
        unicodedata.category(chr(codepoint))[0]
        for codepoint in range(sys.maxunicode + 1)
    )
    return np.fromiter(
        (category_to_class.get(category, _SEPARATOR) for category in categories),
        np.uint8,
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split; `held_out` flags the remaining rows."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
