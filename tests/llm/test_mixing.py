"""Check source targets, seat allocations and sampled word counts against iterative reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from kopeck.llm.apportionment import allocate_sainte_lague
from kopeck.llm.mixing import MixConfig, mix_sources, plan_mix
from kopeck.llm.queries import TRAINING_MIX
from tests.llm.support import (
    EDGE_CASE_DOCS,
    corpus,
    doc,
    make_edge_case_corpus,
    check_and_strip_extra_columns,
    words,
)
from tests.support import collect_row_counts


def compute_expected_targets(sizes, weights, budget, max_repeats):
    capped = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / (sum(uncapped_weights.values()) or 1)
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source, share in shares.items()
            if share > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_valid_mix_plan(plan, rows, mix):
    sizes = defaultdict(int)
    for row in rows:
        sizes[row[3]] += len(words(row[1]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    if isinstance(mix.weights, dict):
        weights = {source: mix.weights.get(source, 0) for source in sorted_sources}
    else:
        weights = {
            source: mix.weights[i % len(mix.weights)]
            for i, source in enumerate(sorted_sources)
        }
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for source, target in compute_expected_targets(
        sizes, weights, mix.budget, mix.max_repeats
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(0 <= row.taken <= mix.max_repeats * row.size for row in source_rows)
        assert all(
            abs(row.copies * row.size - row.taken) <= row.size / 2
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, rel=0.002, abs=1
        )


def generate_documents():
    rng = random.Random(4)
    sources = ["hot"] * 6 + ["B", "a", "", "я", "￿", "😀", None]
    return [
        doc(n, "w " * rng.randint(0, 900), source=rng.choice(sources))
        for n in range(1500)
    ]


def test_sainte_lague_matches_sequential_allocation(spark):
    rng = random.Random(5)
    rows = []
    expected = Counter()
    for group in range(80):
        votes = [
            rng.choice([0, 1, 3, 5, 15, rng.randint(1, 1000)])
            for _ in range(rng.randint(1, 9))
        ]
        total_seats, seats = rng.choice([0, 1, 2, 7, 30, 400]), [0] * len(votes)
        for _ in range(total_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda i: (Fraction(votes[i], 2 * seats[i] + 1), -i),
                )
            ] += 1
        rows += [
            (group, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected.update((group, party, count) for party, count in enumerate(seats))
    parties_df = spark.createDataFrame(
        rows, "land int, party int, votes long, house long"
    )
    allocation_df = allocate_sainte_lague(
        parties_df, ["land"], "party", "votes", "house", "seats"
    )
    assert collect_row_counts(allocation_df, "land", "party", "seats") == expected


def test_plan_meets_targets_and_depends_on_seed_but_not_partitioning(
    spark, without_broadcasts
):
    rows = generate_documents()
    mix = MixConfig((3, 1, 2), budget=1.2, shard_docs=40)
    plan = plan_mix(corpus(spark, rows), mix).collect()
    assert_valid_mix_plan(plan, rows, mix)
    assert (
        sum(row.size > 0 and row.taken % row.size > 0 for row in plan)
        < 2 * 1500 / 40 + 16
    )
    assert set(plan_mix(corpus(spark, rows[::-1], partitions=7), mix).collect()) == set(
        plan
    )
    assert set(
        plan_mix(
            corpus(spark, rows), MixConfig((3, 1, 2), 1.2, seed=1, shard_docs=40)
        ).collect()
    ) != set(plan)


@pytest.mark.parametrize(
    "mix",
    [
        MixConfig({"hot": 1, None: 0.5, "absent": 9}, budget=0.2),
        MixConfig({"a": 1, "B": 0}, 5, 3),
    ],
)
def test_named_weights_exclude_unlisted_sources_and_allow_unreachable_budget(
    spark, mix
):
    assert_valid_mix_plan(
        plan_mix(corpus(spark, generate_documents()), mix).collect(),
        generate_documents(),
        mix,
    )


def test_mix_plans_edge_case_rows_and_replicates_them_unchanged(spark):
    plan = plan_mix(make_edge_case_corpus(spark), TRAINING_MIX).collect()
    assert_valid_mix_plan(plan, EDGE_CASE_DOCS, TRAINING_MIX)
    mixed_rows = check_and_strip_extra_columns(
        mix_sources(make_edge_case_corpus(spark), TRAINING_MIX).collect()
    )
    assert set(mixed_rows) <= set(EDGE_CASE_DOCS)
    assert Counter(row[0] for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_corpus_without_words_samples_nothing(spark):
    rows = [doc(1, None), doc(2, " ", source=None)]
    assert_valid_mix_plan(
        plan_mix(corpus(spark, rows), TRAINING_MIX).collect(), rows, TRAINING_MIX
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": (1, -1)}, {"weights": (1,), "max_repeats": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
