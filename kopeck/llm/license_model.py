"""Licence notice classifier: logistic regression on sparse word n-grams, with a calibrated unknown class.

Each family is trained on its names and notices, augmented with phrase templates and word dropout. The unknown class is
trained on hard negatives and a bounded sample of corpus paragraphs. A quarter of the examples is held out to calibrate
the probabilities. Model size is bounded by the built-in texts and does not grow with the corpus.
"""

import json
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.llm.corpus import bounded_sample, text_or_empty
from kopeck.llm.license_texts import (
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    LicenseFamily,
)
from kopeck.operators.rows import filter_without_pushdown
from kopeck.scratch import workspace

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 3000

# A line feed ends a paragraph after the end of a sentence or before a blank line, so wrapped notices stay together.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"
_COMMON_NGRAM_SHARE = 0.02
_COMMON_NGRAM_MIN_COUNT = 20
_EXAMPLES_PER_CLASS = 160
_TEMPERATURES = [0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.2, 1.5, 2.0]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]


class LicenseModel(NamedTuple):
    """Calibrated parameters of the licence classifier.

    ``intercepts`` and each n-gram's ``weights`` are ordered like ``classes``, with the unknown class first.
    ``templates`` maps each family to the n-grams of each of its names and notices.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]


def train_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_background: int = BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Train a classifier for ``families``, using up to ``max_background`` paragraphs of ``docs`` as negatives."""
    spark = docs.sparkSession
    classes = [UNKNOWN, *families]
    family_texts = [
        (name, text)
        for name, family in families.items()
        for text in (*family.names, *family.notices)
    ]
    templates = {name: [] for name in families}
    for name, ngrams in _add_ngrams(
        create_literal_df(spark, family_texts, family="string", text="string"), "family"
    ).collect():
        templates[name].append(ngrams)
    with workspace(spark, "licenses") as materialize:
        synthetic_df = materialize(_build_synthetic_examples(spark, families))
        background_df = materialize(
            _sample_background_examples(
                docs,
                max_background,
                [ngrams for group in templates.values() for ngrams in group],
            )
        )
        vocabulary = _build_vocabulary(synthetic_df, background_df)
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        # The training set is small, so a single sorted partition makes fitting fast and deterministic.
        examples_df = vectorizer.transform(
            synthetic_df.unionByName(background_df)
            .coalesce(1)
            .sortWithinPartitions("lot", "grams")
        )
        is_holdout = F.pmod("lot", F.lit(4)) == 0
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        lr_model = estimator.fit(examples_df.where(~is_holdout))
        temperature, shift = _fit_calibration(
            lr_model.transform(examples_df.where(is_holdout))
        )
    intercepts = (lr_model.interceptVector.toArray() / temperature).tolist()
    weights = dict(
        zip(vocabulary, (lr_model.coefficientMatrix.toArray().T / temperature).tolist())
    )
    return LicenseModel(
        classes, [intercepts[0] + shift, *intercepts[1:]], weights, templates
    )


def split_paragraphs(text: Column) -> Column:
    """Split ``text`` into an array of paragraphs."""
    return F.split(text, _PARAGRAPH_BREAK_PATTERN)


def terms_of(text: Column) -> Column:
    """Tokenize ``text`` into lowercase alphanumeric terms."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def extract_ngrams(terms: Column) -> Column:
    """Return the distinct unigrams and bigrams of ``terms``."""
    bigrams = F.transform(
        terms, lambda term, i: F.concat(term, F.lit(" "), F.get(terms, i + 1))
    )
    return F.array_union(terms, F.array_compact(bigrams))


def coverage(template: Column, ngrams: Column) -> Column:
    """Return the fraction of the template's n-grams that appear in ``ngrams``."""
    return F.try_divide(F.size(F.array_intersect(template, ngrams)), F.size(template))


def softmax(logits: Column) -> Column:
    """Convert an array of ``logits`` to probabilities."""
    exp_logits = F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal of any nested type as a single expression, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python workers."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    rows_literal = typed_literal(
        [dict(zip(columns, row)) for row in rows], f"array<struct<{fields}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def _add_ngrams(texts_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    return texts_df.withColumn("terms", terms_of(F.col("text"))).select(
        *extra_cols, extract_ngrams(F.col("terms")).alias("grams")
    )


def _build_synthetic_examples(
    spark: SparkSession, families: Mapping[str, LicenseFamily]
) -> DataFrame:
    """Generate a roughly class-balanced training set, applying word dropout to the longer notices."""
    texts_by_class = [[(text, 0) for text in HARD_NEGATIVES]]
    for family in families.values():
        name_examples = [
            (template.format(name), 0)
            for template in NOTICE_TEMPLATES
            for name in family.names
        ]
        texts_by_class.append(
            name_examples
            + [
                (notice, 20 if len(notice.split()) > 8 else 0)
                for notice in family.notices
            ]
            * 4
        )
    rows = [
        (label, text, dropout_pct, max(2, _EXAMPLES_PER_CLASS // len(class_texts)))
        for label, class_texts in enumerate(texts_by_class)
        for text, dropout_pct in class_texts
    ]
    variants_df = (
        create_literal_df(
            spark, rows, label="int", text="string", percent_lost="int", variants="int"
        )
        .withColumn("variant", F.explode(F.sequence(F.lit(1), "variants")))
        .withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )
    terms = F.filter(
        terms_of(F.col("text")),
        lambda _, i: F.pmod(F.xxhash64("lot", i), 100) >= F.col("percent_lost"),
    )
    return variants_df.withColumn("terms", terms).select(
        "label", "lot", extract_ngrams(F.col("terms")).alias("grams")
    )


def _sample_background_examples(
    docs: DataFrame, max_paragraphs: int, templates: list[list[str]]
) -> DataFrame:
    """Sample paragraphs as examples of the unknown class, excluding those that resemble a template."""
    texts_df = bounded_sample(
        docs.select(text_or_empty().alias("text")),
        -(-max_paragraphs // 4),
        F.col("text"),
    )
    paragraphs_df = texts_df.select(
        F.explode(split_paragraphs(F.col("text"))).alias("text")
    ).distinct()
    sampled_df = (
        paragraphs_df.withColumn("lot", F.xxhash64("text"))
        .orderBy("lot")
        .limit(max_paragraphs)
    )
    matches_template = F.exists(
        typed_literal(templates, "array<array<string>>"),
        lambda template: coverage(template, F.col("grams")) > 0.5,
    )
    return filter_without_pushdown(
        _add_ngrams(sampled_df, F.lit(0).alias("label"), "lot"), ~matches_template
    )


def _build_vocabulary(synthetic_df: DataFrame, background_df: DataFrame) -> list[str]:
    """Return the synthetic n-grams that are rare in the background sample, so most paragraphs have no features."""
    count_threshold = max(
        _COMMON_NGRAM_MIN_COUNT, _COMMON_NGRAM_SHARE * background_df.count()
    )
    common_df = (
        background_df.select(F.explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
        .where(F.col("count") > count_threshold)
    )
    rare_df = synthetic_df.select(F.explode("grams").alias("gram")).subtract(
        common_df.select("gram")
    )
    return sorted(row.gram for row in rare_df.collect())


def _fit_calibration(predictions_df: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class logit shift that minimize log loss on the holdout set."""
    logits = F.transform(
        "raw",
        lambda logit, i: logit / F.col("temperature")
        + F.when(i == 0, F.col("shift")).otherwise(0.0),
    )
    grid_df = (
        predictions_df.groupBy(
            "label", vector_to_array(F.col("rawPrediction")).alias("raw")
        )
        .count()
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .withColumn("shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))
        .withColumn("logits", logits)
    )
    log_loss = F.sum(
        -F.col("count") * F.log(softmax(F.col("logits"))[F.col("label")] + 1e-12)
    )
    losses_df = grid_df.groupBy("temperature", "shift").agg(log_loss.alias("loss"))
    best = losses_df.orderBy("loss", "temperature", "shift").first()
    return best.temperature, best.shift
