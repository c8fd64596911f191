"""Row-level tests for currency conversion, metrics and marts."""

from collections import Counter
from datetime import date
from decimal import Decimal

from kopeck import MartRules
from kopeck.operators.marts import account_mart, client_mart, owned_days, payments_mart
from kopeck.operators.rates import convert_at_latest_rate, convert_at_asof_rate
from kopeck.operators.rows import replicate_rows
from kopeck.sources.schemas import METRICS
from tests.support import DAY, account, make_bank, client, day, op, collect_row_counts

TURNOVER_COLUMNS = ("AccountId", "ClientId", "PaymentAmt", "EnrollementAmt")


def payments(bank, *columns, rules=MartRules()):
    return collect_row_counts(
        replicate_rows(payments_mart(owned_days(bank, rules=rules))), *columns
    )


def test_latest_rate_conversion_drops_older_operations_and_duplicates_rows_on_ties(
    spark,
):
    rates = [
        ("USD", "70", day(-9)),
        ("USD", "80", DAY),
        ("USD", "81", DAY),
        ("AED", "17", None),
        (None, "1", DAY),
    ]
    operations = [op(n, 0, "1", day(n), "USD") for n in (-1, 0)]
    operations += [
        op(5, 0, on=None, currency="USD"),
        *[op(6, 0, currency=code) for code in ("AED", "usd", None)],
    ]
    bank = make_bank(spark, operations, rates=rates)
    converted = convert_at_latest_rate(bank.operations, bank.rates)
    assert collect_row_counts(converted, "account_db", "rub_amount") == Counter(
        [(0, 80), (0, 81)]
    )


def test_asof_conversion_uses_last_valid_rate_regardless_of_age(spark):
    rates = [
        ("USD", "60", date(1999, 1, 1)),
        ("USD", "0", day(-2)),
        ("USD", "нет", day(-1)),
        ("USD", "80", DAY),
        ("USD", "81", DAY),
    ]
    dates = [date(1998, 12, 31), day(-1), DAY, day(4000), None]
    bank = make_bank(
        spark,
        [op(n, 0, "1", op_date, "USD") for n, op_date in enumerate(dates)],
        rates=rates,
    )
    applied_rates = collect_row_counts(
        convert_at_asof_rate(bank.operations, bank.rates), "account_db", "rate"
    )
    assert applied_rates == Counter([(0, None), (1, 60), (2, 81), (3, 81), (4, None)])


def test_each_metric_aggregates_only_matching_operations(spark):
    operations = [
        op(1, 40702, "1", purpose="налог"),
        op(1, 2, "2", purpose="тойота"),
        op(1, 9, "4", purpose=None),
        op(40802, 1, "8", purpose="выручка"),
        op(9, 1, "16", purpose="молоко"),
    ]
    bank = make_bank(
        spark,
        operations,
        [account(1, 10), account(2, 20)],
        [client(10), client(20, kind="Ф")],
    )
    assert payments(bank, "AccountId", *METRICS) == Counter(
        [(1, 7, 24, 1, 8, 1, 16, 2), (2, None, 2, None, None, None, None, None)]
    )


def test_rules_override_accounts_person_type_and_masks(spark):
    rules = MartRules(
        tax_account=2,
        clearing_account=1,
        person_type="P",
        car_masks=["%x%"],
        food_masks=["%x%"],
    )
    bank = make_bank(
        spark,
        [op(1, 2, "5", purpose="x")],
        [account(1, 10), account(2, 20)],
        [client(20, kind="P")],
    )
    assert payments(bank, "AccountId", *METRICS, rules=rules) == Counter(
        [(1, 5, None, 5, None, None, None, 5), (2, None, 5, None, 5, None, 5, None)]
    )


def test_drops_only_posting_side_with_unknown_or_null_account(spark):
    bank = make_bank(
        spark, [op(1, 99, "3"), op(None, 1, "4"), op(1, 1, "10")], [account(1, 10)]
    )
    assert payments(bank, *TURNOVER_COLUMNS) == Counter([(1, 10, 13, 14)])


def test_null_client_id_yields_separate_debit_and_credit_rows(spark):
    bank = make_bank(spark, [op(1, 2, "3"), op(2, 1, "4")], [account(1, None)] * 2)
    assert payments(bank, *TURNOVER_COLUMNS) == Counter(
        {(1, None, 3, None): 2, (1, None, None, 4): 2}
    )


def test_duplicate_ids_multiply_rows_and_totals(spark):
    operations = [op(1, 9, "3"), op(9, 1, "4"), op(1, 9, "5", day(1))]
    bank = make_bank(
        spark,
        operations,
        [account(1, 10)] * 2,
        [client(10, "Первое"), client(10, "Второе")],
    )
    daily_metrics = owned_days(bank)
    assert payments(bank, *TURNOVER_COLUMNS) == Counter(
        {(1, 10, 3, 4): 4, (1, 10, 5, None): 2}
    )
    assert collect_row_counts(
        replicate_rows(account_mart(daily_metrics, bank)), "TotalAmt"
    ) == Counter({(7,): 16, (5,): 8})
    assert collect_row_counts(
        client_mart(daily_metrics, bank), "CutoffDt", "TotalAmt"
    ) == Counter({(DAY, 112): 2, (day(1), 40): 2})


def test_payments_to_individuals_count_once_per_matching_account_and_client_row(spark):
    accounts = [account(1, 10), account(2, 20), account(2, 20), account(3, 30)]
    clients = [client(20, kind="Ф")] * 3 + [
        client(20),
        client(30, kind="ф"),
        client(30, kind="Φ"),
    ]
    bank = make_bank(spark, [op(1, 2, "0,5"), op(1, 3, "100")], accounts, clients)
    assert payments(bank, "AccountId", "FLAmt")[1, Decimal(3)] == 1


def test_client_mart_double_counts_own_account_transfers_and_drops_unknown_clients(
    spark,
):
    accounts = [account(1, 10), account(2, 10), account(3, 30)]
    bank = make_bank(spark, [op(1, 2, "5"), op(3, 9, "7")], accounts, [client(10)])
    assert collect_row_counts(
        client_mart(owned_days(bank), bank), "ClientId", "TotalAmt"
    ) == Counter([(10, 10)])


def test_register_views_exposes_input_tables_to_sql(spark):
    make_bank(spark, [op(1, 2)], [account(1, 10)], [client(10)]).register_views()
    joined = spark.sql("""
        SELECT client_type, rate FROM ledger_operations JOIN bank_accounts ON account_id = account_db
        JOIN bank_clients USING (client_id) JOIN currency_rates USING (currency)
        """)
    assert collect_row_counts(joined) == Counter([("Ю", "1")])
