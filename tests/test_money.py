"""Tests for parsing amounts and rates, and for aggregation with exact or float32 arithmetic."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pandas as pd
import pytest

from kopeck import FLOAT32, MartRules
from kopeck.operators.ledger import clean_operations
from kopeck.operators.metric_variants import compare_payment_precision
from kopeck.operators.metrics import compute_metric
from kopeck.operators.rates import clean_rates
from kopeck.plans.marts.queries import corporate_payments_float32
from kopeck.plans.metrics.queries import payment_amt_float32
from kopeck.sources.schemas import METRICS
from tests.support import (
    DAY,
    assert_matches_reference_sql,
    make_bank,
    day,
    make_ledger,
    op,
    run_reference_sql,
    table,
)

VALID_AMOUNTS = {
    "1234,56": "1234.56",
    "1234.56": "1234.56",
    "7": "7",
    "7,": "7",
    ",5": "0.5",
    "+0012,30": "12.3",
    " \t5,1\r\n": "5.1",
    "\x015\x00": "5",
    "1,005": "1.01",
    "-1,005": "-1.01",
    "0,0049": "0",
    "1,421E+05": "142100",
    "25e-1": "2.5",
    "0E+50": "0",
    "1E-99999999": "0",
    "9999999999999999,994": "9999999999999999.99",
}
INVALID_AMOUNTS = [
    None,
    "",
    " ",
    ",",
    "-",
    "1,234,56",
    "1 000,50",
    "1\xa0000",
    "12-50",
    "NaN",
    "Infinity",
    "1d",
    "1e",
    "0x10",
    "١٢",
    "12 руб.",
    "9999999999999999,995",
    "1E+16",
    "1E+99999999999",
]


def to_kopecks(value):
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def payments_by_account(bank, rules=MartRules()):
    return {
        row.AccountDB: row.PaymentAmt
        for row in compute_metric(bank, "PaymentAmt", rules).collect()
    }


def test_valid_amounts_are_parsed_and_invalid_amounts_become_null(spark):
    raw_amounts = [*VALID_AMOUNTS, *INVALID_AMOUNTS]
    rows = clean_operations(
        make_ledger(spark, [op(n, 0, raw) for n, raw in enumerate(raw_amounts)])
    ).collect()
    expected = {
        raw: Decimal(parsed) for raw, parsed in VALID_AMOUNTS.items()
    } | dict.fromkeys(INVALID_AMOUNTS)
    assert {raw_amounts[row.account_db]: row.amount for row in rows} == expected


def test_rates_keep_four_decimal_places_and_fourteen_integer_digits(spark):
    rates = table(
        spark,
        "currency_rates",
        [("A", "66.65165", DAY), ("B", "9" * 14, DAY), ("C", "1E+14", DAY)],
    )
    parsed_rates = {row.currency: row.rate for row in clean_rates(rates).collect()}
    assert parsed_rates == {"A": Decimal("66.6517"), "B": Decimal("9" * 14), "C": None}


def test_currency_subtotals_are_rounded_before_summing(spark):
    rates = [("USD", "0,5", DAY), ("EU", "0,5", DAY)]
    operations = [
        *[op(1, 0, "0,01", currency=currency) for currency in ("USD", "EU")],
        *[op(2, 0, "0,01", currency="USD")] * 2,
        op(3, 0, "-0,01", currency="USD"),
    ]
    totals = payments_by_account(make_bank(spark, operations, rates=rates))
    assert totals == {1: Decimal("0.02"), 2: Decimal("0.01"), 3: Decimal("-0.01")}


def test_unparseable_amounts_and_rates_yield_null_not_zero(spark):
    rates = [("RUB", "1", DAY), ("TRY", "уточняется", DAY)]
    operations = [
        op(1, 0, "н/д"),
        op(2, 0, "5", currency="TRY"),
        op(3, 0, "н/д"),
        op(3, 0, "5"),
        op(4, 0, "0"),
    ]
    assert payments_by_account(make_bank(spark, operations, rates=rates)) == {
        1: None,
        2: None,
        3: 5,
        4: 0,
    }


def test_sums_are_exact_beyond_int64_range(spark):
    rng = random.Random(3)
    rates = {
        "RUB": ["1"],
        "USD": ["80.2345", "80.2345", "-0.0005"],
        "XAU": ["98765.4321"],
        "TWO": ["1", "1"],
    }
    amounts = [
        "9999999999999999.99",
        "-9999999999999999.99",
        "0.01",
        "-0.03",
        "167772.16",
        "-167772.15",
    ]
    operations = [
        op(rng.randrange(12), 0, rng.choice(amounts), currency=rng.choice(list(rates)))
        for _ in range(900)
    ]
    operations += [op(99, 0, amounts[0])] * 500

    with localcontext(prec=60):
        sums = defaultdict(Decimal)
        expected = defaultdict(Decimal)
        for payer, _, _, amount, currency, *_ in operations:
            sums[payer, currency] += Decimal(amount)
        for (payer, currency), total in sums.items():
            for rate, rate_count in Counter(rates[currency]).items():
                expected[payer] += to_kopecks(total * Decimal(rate) * rate_count)

    rate_rows = [
        (currency, rate, DAY) for currency, quotes in rates.items() for rate in quotes
    ]
    assert (
        payments_by_account(make_bank(spark, operations, rates=rate_rows)) == expected
    )


def test_float32_mode_reproduces_single_precision_results(spark):
    rng = random.Random(4)
    rates = {"RUB": "1", "USD": "80.23", "EU": "91.270049"}
    operations = [
        op(0, 0, "20000001,00"),
        op(1, 0, "1234567,89", currency="USD"),
        op(2, 0, "1d"),
    ] + [
        op(
            rng.randrange(3, 40),
            0,
            f"{rng.uniform(-1e5, 1e7):.3f}",
            currency=rng.choice(list(rates)),
        )
        for _ in range(300)
    ]
    sums = defaultdict(float)
    expected = defaultdict(float)
    for payer, _, _, amount, currency, *_ in operations[3:]:
        sums[payer, currency] += float(np.float32(amount) * np.float32(rates[currency]))
    for (payer, _), total in sums.items():
        expected[payer] += float(to_kopecks(total))
    expected |= {0: 20000000.0, 1: 99049384.0, 2: None}

    bank = make_bank(
        spark,
        operations,
        rates=[(currency, rate, day(-1)) for currency, rate in rates.items()],
    )
    comparison = compare_payment_precision(bank.operations, bank.rates).collect()
    assert payments_by_account(bank, MartRules(money=FLOAT32)) == pytest.approx(
        expected, abs=1e-5
    )
    assert {row.AccountDB: row.float_amt for row in comparison} == pytest.approx(
        expected, abs=1e-5
    )


def test_payment_amt_float32_includes_exact_amounts(spark, awkward_dir):
    comparison = payment_amt_float32(spark, awkward_dir)
    assert_matches_reference_sql(
        comparison.drop("float_amt"), awkward_dir, "payment_amt"
    )
    assert all(
        (row.float_amt is None) == (row.PaymentAmt is None)
        for row in comparison.collect()
    )


def test_float32_mart_matches_exact_mart_within_tolerance(spark, tiny_dir):
    def to_sorted_pandas(rows):
        return pd.DataFrame(rows).sort_values(
            ["AccountId", "ClientId", "CutoffDt", "PaymentAmt"], ignore_index=True
        )

    exact_mart = to_sorted_pandas(run_reference_sql(tiny_dir, "corporate_payments"))
    float32_mart = to_sorted_pandas(
        corporate_payments_float32(spark, tiny_dir).toArrow().to_pylist()
    )
    assert not float32_mart.equals(exact_mart)
    assert float32_mart.drop(columns=list(METRICS)).equals(
        exact_mart.drop(columns=list(METRICS))
    )
    pd.testing.assert_frame_equal(float32_mart, exact_mart, rtol=1e-6, atol=0.1)
