"""Tests for account table upserts, owner history and fuzzy matching of duplicate clients."""

import itertools
import random
from collections import Counter

import pytest

from kopeck.jobs.account_table import AccountTable
from kopeck.operators.ownership import build_owner_history
from kopeck.operators.similarity import find_similar_pairs
from kopeck.sources.tables import read_accounts, read_table
from tests.support import (
    account,
    assert_matches_reference_sql,
    client,
    day,
    collect_row_counts,
    table,
)


def update(update_id, day_offset, account_id, client_id=None, deleted=False):
    return (update_id, day(day_offset), deleted, account_id, None, client_id, None)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_merge_handles_out_of_order_overlapping_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    updates_df = read_table(spark, awkward_dir, "account_updates")
    account_table = AccountTable(spark, str(tmp_path))
    account_table.start_from(read_accounts(spark, awkward_dir))
    for batch_filter in (
        "update_id >= 40",
        "update_id BETWEEN 15 AND 45",
        "update_id < 20",
        "update_id < 20",
    ):
        account_table.merge(updates_df.where(batch_filter))
    assert_matches_reference_sql(account_table.read(), awkward_dir, "accounts_upsert")


def test_stale_update_does_not_undo_delete_and_incomplete_merge_is_ignored(
    spark, tmp_path
):
    account_table = AccountTable(spark, str(tmp_path))
    account_table.start_from(
        table(spark, "bank_accounts", [account(1, 10), account(2, 20)])
    )
    account_table.merge(
        table(
            spark,
            "account_updates",
            [update(1, 5, 1, deleted=True), update(2, 5, 7, deleted=True)],
        )
    )
    # Use a deliberately corrupt Parquet file to simulate a merge that crashed mid-write.
    (tmp_path / "v000003").mkdir()
    (tmp_path / "v000003" / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_row_counts(account_table.read(), "account_id") == Counter([(2,)])

    account_table.merge(
        table(spark, "account_updates", [update(3, 4, 1, 11), update(4, 4, 3, 30)])
    )
    assert collect_row_counts(
        account_table.read(), "account_id", "last_update_id"
    ) == Counter([(2, None), (3, 4)])


def test_merge_requires_initialized_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        AccountTable(spark, str(tmp_path)).merge(table(spark, "account_updates", []))


def test_ownership_periods_close_only_on_owner_change_or_delete(spark):
    updates = [
        update(1, 1, 1, 10),
        update(2, 2, 1, 99),
        update(3, 2, 1, None),
        update(4, 3, 1, deleted=True),
        update(5, 4, 1, None),
        update(6, 1, 2, deleted=True),
    ]
    history_df = build_owner_history(
        table(spark, "bank_accounts", [account(1, 10)]),
        table(spark, "account_updates", updates),
    )
    assert collect_row_counts(history_df) == Counter(
        [(1, 10, None, day(2)), (1, None, day(2), day(3)), (1, None, day(4), None)]
    )


@pytest.mark.parametrize("ids_per_block", [2, 1000])
def test_find_similar_pairs_matches_brute_force(spark, ids_per_block):
    rng = random.Random(5)
    names = [
        "".join(rng.choices("аАбЁе𝒶1 -", k=rng.randrange(7))) for _ in range(220)
    ] + ["б" * 400, "б" * 399 + "а"]
    rows = [
        client(rng.randrange(170), name, registered=day(rng.random() < 0.2))
        for name in names
    ]

    def normalize(name):
        return "".join(
            char for char in name.lower().replace("ё", "е") if char.isalnum()
        )

    expected = {}
    for left, right in itertools.permutations(rows, 2):
        if (
            left[0] < right[0]
            and left[4] == right[4]
            and normalize(left[1])
            and normalize(right[1])
        ):
            distance = edit_distance(normalize(left[1]), normalize(right[1]))
            if distance <= 1:
                expected[left[0], right[0]] = min(
                    distance, expected.get((left[0], right[0]), 1)
                )

    rows_with_nulls = [
        client(None, "а"),
        client(500, None),
        client(501, "а", registered=None),
    ]
    clients_df = table(spark, "bank_clients", rows + rows_with_nulls)
    assert collect_row_counts(find_similar_pairs(clients_df, ids_per_block)) == Counter(
        (*ids, edits) for ids, edits in expected.items()
    )
