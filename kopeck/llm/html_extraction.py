"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive weights and tags negative ones, based on how often each token kind occurs in the content of labelled
pages. Articles have a high word-to-tag ratio, so the highest-scoring contiguous span of tokens, found in one linear
scan, is taken as the article. Separate weights are used for tokens inside an ``article`` or ``main`` landmark, outside
it, and on pages without landmarks. Fitting is a single aggregation; extraction needs no shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kopeck.llm.corpus import bounded_sample
from kopeck.llm.html_tokens import INLINE_TAGS, TEXT_KIND, Token, blocks, tokenize

Weights = Mapping[tuple[str, str], float]

TRAINING_PAGES = 2000

# Each prose and layout tag has its own weight; all other tags share one.
_PROSE_TAGS = INLINE_TAGS | frozenset("blockquote br h1 h2 h3 h4 h5 h6 p pre".split())
_LAYOUT_TAGS = frozenset(
    "article aside div figure footer form header li main nav ol section table td th tr ul".split()
)
_OTHER_TAG = "#other"
_KINDS = _PROSE_TAGS | _LAYOUT_TAGS | {TEXT_KIND, _OTHER_TAG}
_INSIDE, _OUTSIDE, _UNMARKED = _ZONES = "inside", "outside", "unmarked"
_PRIOR_TOKENS = 20
_MIN_WEIGHT = 1e-4
_COUNTS_SCHEMA = pa.schema(
    [
        ("zone", pa.string()),
        ("kind", pa.string()),
        ("seen", pa.int64()),
        ("in_content", pa.int64()),
    ]
)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with the extracted main ``text``.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in document
    order. Null or empty pages, and pages without visible words, produce an empty string. Pages are parsed in full, even
    if very long or malformed. If spans tie on score, the first is used. Duplicate rows are preserved, and empty input
    returns no rows. Other columns are passed through, except that an existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(source.as_py(), weights) for source in sources], pa.string()
        )

    return pages.withColumn("text", extract(_html_or_empty())).drop("html")


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit token weights from pages with ``html`` and ground-truth ``text`` (one block per line).

    Each weight is the fraction of matching tokens that fall within the content, minus 0.5, clamped to be positive for
    words and negative for tags. Rare kinds are smoothed towards a prior, so even empty input gives usable weights.
    Pages without text are ignored.
    """
    counts = (
        labelled_pages.select(
            _html_or_empty().alias("html"), F.coalesce("text", F.lit("")).alias("text")
        )
        .mapInArrow(
            _count_tokens, "zone string, kind string, seen long, in_content long"
        )
        .groupBy("zone", "kind")
        .agg(F.sum("seen"), F.sum("in_content"))
    )
    observed = {(zone, kind): totals for zone, kind, *totals in counts.collect()}
    return {
        feature: _compute_weight(*feature, *observed.get(feature, (0, 0)))
        for feature in product(_ZONES, _KINDS)
    }


def label_by_landmarks(pages: DataFrame, most: int = TRAINING_PAGES) -> DataFrame:
    """Sample up to ``most`` pages and label them with their landmark ``text``, as a substitute for manual labels."""
    sample = bounded_sample(
        pages.select(_html_or_empty().alias("html")), most, F.col("html")
    )
    return sample.withColumn("text", _extract_landmark_text("html"))


def main_text(page: str, weights: Weights) -> str:
    """Extract the main text of a single page."""
    tokens = tokenize(page)
    start, end = find_max_subarray(
        weights[feature] * count for feature, count in _extract_features(tokens)
    )
    return "\n".join(text for _, _, text in blocks(tokens[start:end]))


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open bounds of the first maximum-sum subarray, or an empty range if no score is positive."""
    max_sum = 0.0
    bounds = (0, 0)
    running_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > max_sum:
            max_sum, bounds = running_sum, (start, i + 1)
    return bounds


def _extract_features(tokens: list[Token]) -> Iterator[tuple[tuple[str, str], int]]:
    """Yield each token's ``(zone, kind)`` feature and its count: the number of words for text, or 1 for a tag."""
    default_zone = (
        _OUTSIDE
        if any(token.in_landmark and token.text.strip() for token in tokens)
        else _UNMARKED
    )
    for kind, text, in_landmark, _ in tokens:
        zone = _INSIDE if in_landmark else default_zone
        yield (zone, kind if kind in _KINDS else _OTHER_TAG), (
            len(text.split()) if kind == TEXT_KIND else 1
        )


def _compute_weight(
    zone: str, kind: str, total_count: int, content_count: int
) -> float:
    if zone == _OUTSIDE:
        prior = 0.0
    elif kind == TEXT_KIND:
        prior = 1.0
    else:
        prior = 0.5 if zone == _INSIDE or kind in _PROSE_TAGS else 0.0
    weight = (content_count + prior * _PRIOR_TOKENS) / (
        total_count + _PRIOR_TOKENS
    ) - 0.5
    return max(weight, _MIN_WEIGHT) if kind == TEXT_KIND else min(weight, -_MIN_WEIGHT)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_counts = Counter()
    content_counts = Counter()
    for page in (page for batch in batches for page in batch.to_pylist()):
        tokens, label_lines = tokenize(page["html"]), set(page["text"].split("\n"))
        content_blocks = [block for block in blocks(tokens) if block[2] in label_lines]
        for i, ((zone, kind), occurrences) in enumerate(
            _extract_features(tokens) if content_blocks else ()
        ):
            # Pages with a landmark also contribute to the weights for pages without one.
            for feature in {(zone, kind), (_UNMARKED, kind)}:
                total_counts[feature] += occurrences
                content_counts[feature] += occurrences * (
                    content_blocks[0][0] <= i < content_blocks[-1][1]
                )
    rows = [
        dict(zip(_COUNTS_SCHEMA.names, (*feature, count, content_counts[feature])))
        for feature, count in total_counts.items()
    ]
    yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)


@F.arrow_udf(StringType())
def _extract_landmark_text(sources: pa.Array) -> pa.Array:
    def join_landmark_blocks(tokens: list[Token]) -> str:
        return "\n".join(
            text for start, _, text in blocks(tokens) if tokens[start].in_landmark
        )

    return pa.array(
        [join_landmark_blocks(tokenize(source.as_py())) for source in sources],
        pa.string(),
    )


def _html_or_empty() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit(""))
