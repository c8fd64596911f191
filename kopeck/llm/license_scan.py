"""Detect licence notices in documents.

Every paragraph is scored by the classifier from :mod:`kopeck.llm.license_model`, and a prediction is accepted only if
the paragraph also contains most of one of that family's templates. Both steps are row-level Spark expressions with
the model embedded as a literal, so a scan reads the corpus once and needs no shuffle.
"""

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.llm.corpus import doc_id, text_or_empty
from kopeck.llm.license_model import (
    UNKNOWN,
    LicenseModel,
    coverage,
    typed_literal,
    split_paragraphs,
    softmax,
    terms_of,
)

_WEIGHT_BUCKETS = 512


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.3,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``probability``, ``families`` and ``notices`` for each document.

    A ``paragraph`` (zero-based index) is a notice for a ``family`` if that family scores at least ``min_probability``,
    outscores the unknown class, and has a template whose n-gram ``coverage`` is at least ``min_coverage``.
    ``license`` is the family of the most probable notice, with ties going to the first.

    If there is no notice, as in null or empty text, ``license`` is ``unknown`` and ``probability`` is null. Text is
    never truncated. Null ids are preserved, and duplicate rows get the same result. Empty input returns no rows, and
    other columns are ignored.
    """
    notices = F.col("notices")
    # Chain array transforms so each lambda receives an evaluated value and nothing is computed twice.
    paragraph_terms = F.transform(split_paragraphs(text_or_empty()), terms_of)
    paragraph_ngrams = F.transform(
        paragraph_terms, lambda terms: _candidate_ngrams(terms, model)
    )
    scored = F.transform(
        paragraph_ngrams,
        lambda ngrams, i: F.struct(
            i.alias("paragraph"),
            ngrams.alias("grams"),
            _compute_logits(ngrams, model).alias("logits"),
        ),
    )
    candidates = F.filter(
        scored,
        lambda paragraph: F.array_max(paragraph["logits"]) > paragraph["logits"][0],
    )
    predictions = F.flatten(
        F.transform(
            candidates,
            lambda paragraph: _classify_paragraph(paragraph, model, min_probability),
        )
    )
    best_notice = F.get(
        notices,
        F.array_position(
            notices["probability"], F.array_max(notices["probability"])
        ).cast("int")
        - 1,
    )
    confirmed = F.filter(
        predictions, lambda prediction: prediction["coverage"] >= min_coverage
    )
    return docs.select(doc_id(), confirmed.alias("notices")).select(
        "doc_id",
        F.coalesce(best_notice["family"], F.lit(UNKNOWN)).alias("license"),
        best_notice["probability"].alias("probability"),
        F.sort_array(F.array_distinct(notices["family"])).alias("families"),
        notices,
    )


def _candidate_ngrams(terms: Column, model: LicenseModel) -> Column:
    """Return the distinct n-grams whose first term also starts a model n-gram; others cannot affect the result."""
    template_ngrams = (
        ngram
        for templates in model.templates.values()
        for template in templates
        for ngram in template
    )
    first_terms = sorted(
        {ngram.partition(" ")[0] for ngram in (*model.weights, *template_ngrams)}
    )

    def get_ngrams_at(term: Column, i: Column) -> Column:
        return F.when(
            term.isin(first_terms),
            F.array(term, F.concat_ws(" ", term, F.get(terms, i + 1))),
        )

    return F.array_distinct(
        F.flatten(F.array_compact(F.transform(terms, get_ngrams_at)))
    )


def _compute_logits(ngrams: Column, model: LicenseModel) -> Column:
    """Add the weights of ``ngrams`` to the intercepts. Weights are hash-bucketed as Spark map lookups are linear."""
    buckets = [{} for _ in range(_WEIGHT_BUCKETS)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % _WEIGHT_BUCKETS][ngram] = weights
    weight_lookup = typed_literal(buckets, "array<map<string, array<float>>>")
    ngram_weights = F.transform(
        ngrams,
        lambda ngram: weight_lookup[
            (F.crc32(ngram.cast("binary")) % _WEIGHT_BUCKETS).cast("int")
        ][ngram],
    )
    return F.aggregate(
        F.array_compact(ngram_weights),
        typed_literal(model.intercepts, "array<double>"),
        lambda logits, weights: F.zip_with(
            logits, weights, lambda logit, weight: logit + weight
        ),
    )


def _classify_paragraph(
    paragraph: Column, model: LicenseModel, min_probability: float
) -> Column:
    """Return the families predicted for a paragraph, each with the coverage of its best-matching template."""
    class_names = typed_literal(model.classes, "array<string>")
    templates = typed_literal(
        [model.templates.get(name, []) for name in model.classes],
        "array<array<array<string>>>",
    )
    logits = paragraph["logits"]

    def build_prediction(probability: Column, class_idx: Column) -> Column:
        max_coverage = F.array_max(
            F.transform(
                templates[class_idx],
                lambda template: coverage(template, paragraph["grams"]),
            )
        )
        return F.when(
            (probability >= min_probability) & (logits[class_idx] > logits[0]),
            F.struct(
                paragraph["paragraph"].alias("paragraph"),
                class_names[class_idx].alias("family"),
                F.round(probability, 6).alias("probability"),
                max_coverage.alias("coverage"),
            ),
        )

    return F.array_compact(F.transform(softmax(logits), build_prediction))
