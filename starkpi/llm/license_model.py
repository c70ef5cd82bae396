"""Train the license paragraph classifier: multinomial logistic regression on word unigrams and bigrams."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_position,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starkpi.llm.license_notices import UNKNOWN, Notice
from starkpi.llm.storage import StoredTable, store
from starkpi.llm.text import ascii_lower, with_non_inlined_columns, extract_matches
from starkpi.operators.materialize import stage

WORD_PATTERN = r"[^\s\p{Punct}]+"
# English stop words. N-grams made up only of these are excluded, so ordinary prose rarely has any features.
STOP_WORDS = "a an and are as at be by for from in is it not of on or that the this to was with".split()
# Common text around a notice. Each notice is augmented with every template, so context does not predict the family.
CONTEXT_TEMPLATES = [
    "%s",
    "Copyright (c) 2020 The Authors. %s",
    "%s See the accompanying file for details.",
    "Last updated in May. %s Contact us for more.",
    "Photo and text by our staff. %s",
]
RIGHTS_RESERVED_NOTICE = "All rights reserved."

_NUM_FOLDS = 5
_TEMPERATURES = np.geomspace(0.5, 4, 13)
_UNKNOWN_SHIFTS = np.linspace(-3, 3, 13)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated linear classifier for license families.

    Logits are `intercepts` plus the sum of `weights` over distinct `gram` hashes, in the order of `families`.
    `templates` holds the text and n-gram hashes of the notices in each `family`.
    """

    families: list[str]
    intercepts: list[float]
    weights: StoredTable
    templates: StoredTable


def tokenize_words(text: Column | str) -> Column:
    return extract_matches(ascii_lower(text), WORD_PATTERN)


def train_license_model(
    spark: SparkSession,
    notices: Sequence[Notice],
    background: DataFrame,
    reg_param: float = 1e-4,
) -> LicenseModel:
    """Fit the model on labeled `notices`, using the `text` of `background` as extra unknown-class examples.

    `background` must be a bounded sample. One fifth of the examples is held out to calibrate the temperature
    and the logit shift of the unknown class.
    """
    families = [UNKNOWN, *sorted({notice.family for notice in notices} - {UNKNOWN})]
    if len(families) == 1:
        raise ValueError("there is no notice of any licence to learn from")
    labeled = _create_literal_df(
        spark, [notice._asdict() for notice in notices], "family string, text string"
    )
    # "All rights reserved" before a license grant does not override the grant.
    rights_reserved_template = when(
        col("family") != UNKNOWN, lit(f"{RIGHTS_RESERVED_NOTICE} %s")
    )
    with_context = labeled.withColumn(
        "setting",
        explode(
            array_compact(
                array_append(lit(CONTEXT_TEMPLATES), rights_reserved_template)
            )
        ),
    )
    augmented = with_context.select(
        "family", replace("setting", lit("%s"), "text").alias("text")
    )
    vocabulary = sorted(
        row[0]
        for row in _with_ngrams(augmented).select(explode("grams")).distinct().collect()
    )

    examples = _with_ngrams(
        augmented.unionByName(background.select(lit(UNKNOWN).alias("family"), "text"))
    ).select(
        "grams",
        (array_position(lit(families), col("family")) - 1.0).alias("label"),
        (pmod(xxhash64("text"), lit(_NUM_FOLDS)) == 0).alias("held_out"),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    examples = vectorizer.transform(stage(examples).coalesce(1))
    examples = examples.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": len(families)}}
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, standardization=False, maxIter=40
    )
    classifier = estimator.fit(examples.filter(~col("held_out")))
    held_out = (
        classifier.transform(examples.filter("held_out"))
        .select(vector_to_array("rawPrediction"), "label")
        .collect()
    )
    logits = np.array([row[0] for row in held_out]).reshape(-1, len(families))
    temperature, shift = calibrate(
        logits, np.array([row.label for row in held_out], int)
    )

    intercepts = classifier.interceptVector.toArray() / temperature
    intercepts[0] += shift
    coefficients = (
        (classifier.coefficientMatrix.toArray().T / temperature).round(6).tolist()
    )
    weights = [
        {"gram": gram, "weights": gram_weights}
        for gram, gram_weights in zip(vocabulary, coefficients)
    ]
    weights = _create_literal_df(spark, weights, "gram string, weights array<double>")
    template = struct("text", transform("grams", _hash_ngram).alias("grams"))
    by_family = _with_ngrams(labeled.filter(col("family") != UNKNOWN)).groupBy("family")
    return LicenseModel(
        families,
        intercepts.round(6).tolist(),
        store(weights.withColumn("gram", _hash_ngram(col("gram")))),
        store(by_family.agg(collect_set(template).alias("templates"))),
    )


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and post-scaling class 0 shift that minimize log loss (Guo et al., ICML 2017)."""

    def log_loss(params: tuple[float, float]) -> float:
        scaled = logits / params[0]
        scaled[:, 0] += params[1]
        return float(
            np.sum(
                np.logaddexp.reduce(scaled, axis=1)
                - scaled[np.arange(len(labels)), labels]
            )
        )

    return min(
        [(1.0, 0.0), *product(_TEMPERATURES.tolist(), _UNKNOWN_SHIFTS.tolist())],
        key=log_loss,
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add the distinct unigrams and bigrams of `text` as `grams`, excluding those made up only of stop words."""
    bigrams = transform(
        "words", lambda word, index: concat(word, lit(" "), get("words", index + 1))
    )
    stop_word_pattern = f"(?:{'|'.join(STOP_WORDS)})"
    filtered_grams = F.filter(
        concat("words", bigrams),
        lambda gram: ~gram.rlike(f"^{stop_word_pattern}(?: {stop_word_pattern})?$"),
    )
    return (
        with_non_inlined_columns(df, words=tokenize_words("text"))
        .withColumn("grams", array_distinct(filtered_grams))
        .drop("words")
    )


def _hash_ngram(gram: Column) -> Column:
    """Hash a unigram or bigram string to the same value that `ngram_hash` produces for those words."""
    words = split(gram, " ")
    return xxhash64(size(words), get(words, 0), get(words, 1))


def _create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from `records` via a JSON literal, so executors need no Python workers to read it."""
    rows = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return stage(spark.range(1, numPartitions=1).select(inline(rows)))
