"""Classify clients as natural persons or businesses from their operations, to impute or validate ``client_type``."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.bank import (
    BASE_CURRENCY,
    BUSINESS,
    CLEARING_ACCOUNT,
    PERSON,
    TAX_ACCOUNT,
    Bank,
)
from kopeck.functions.money import or_zero
from kopeck.models.outcome import ModelResult
from kopeck.operators.joins import lookup_join
from kopeck.operators.ledger import explode_ledger_sides
from kopeck.operators.ownership import deduplicate_accounts, deduplicate_clients
from kopeck.operators.rates import convert_at_latest_rate
from kopeck.scratch import stage


def score_persons(bank: Bank, holdout_start: date) -> ModelResult:
    """Compute a ``person_score`` from 0 (business) to 1 (person) for every client with operations.

    Trains a logistic regression on clients of known type who registered before ``holdout_start`` and computes
    ``area_under_roc`` on the remaining labelled clients. Features cover only the frequency, amount and timing of
    outgoing and incoming payments, not names, legal forms, identifiers or counterparty types. If the training set
    lacks either class, every score is 0.5.
    """
    is_person = F.when(
        F.col("client_type").isin(PERSON, BUSINESS), F.col("client_type") == PERSON
    )
    in_training = (
        is_person.isNotNull() & (F.col("register_date") < holdout_start)
    ).eqNullSafe(True)
    client_features = (
        _build_client_features(bank)
        .join(deduplicate_clients(bank.clients), "client_id", "left")
        .select(
            "client_id",
            is_person.alias("is_person"),
            in_training.alias("in_training"),
            "features",
        )
    )
    clients = stage(client_features, "client-behaviour").withColumn(
        "label", F.col("is_person").cast("double")
    )
    split_label_pairs = {
        tuple(row)
        for row in clients.select("in_training", "is_person").distinct().collect()
    }

    scored = clients.withColumn("person_score", F.lit(0.5))
    if {(True, True), (True, False)} <= split_label_pairs:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            clients.where("in_training")
        )
        scored = model.transform(clients).withColumn(
            "person_score", vector_to_array("probability")[1]
        )

    auc = None
    if {(False, True), (False, False)} <= split_label_pairs:
        holdout_predictions = scored.where(~F.col("in_training")).dropna(subset="label")
        auc = BinaryClassificationEvaluator(rawPredictionCol="person_score").evaluate(
            holdout_predictions
        )
    return ModelResult(
        scored.select("client_id", "is_person", "in_training", "person_score"),
        {"area_under_roc": auc},
    )


def _build_client_features(bank: Bank) -> DataFrame:
    """Build one ``features`` vector per client, using only aggregates that support map-side partial aggregation."""
    owners = (
        deduplicate_accounts(bank.accounts).select("account_id", "client_id").dropna()
    )
    converted = convert_at_latest_rate(bank.operations, bank.rates).withColumn(
        "size", F.log1p(F.abs("rub_amount"))
    )
    is_debit = F.col("is_debit")

    def fraction_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    features = [
        fraction_where(is_debit),
        fraction_where(is_debit & (F.col("account_cr") == TAX_ACCOUNT)),
        fraction_where(~is_debit & (F.col("account_db") == CLEARING_ACCOUNT)),
        fraction_where(F.col("currency") != BASE_CURRENCY),
        fraction_where(F.weekday("date_op") >= 5),
    ]
    for side_condition in (is_debit, ~is_debit):
        log_amount = F.when(side_condition, F.col("size"))
        features += [
            F.log1p(F.count_if(side_condition)),
            F.coalesce(F.avg(log_amount), F.avg("size")),
            F.max(log_amount),
        ]
    return (
        lookup_join(
            explode_ledger_sides(converted),
            owners,
            "account_id",
            "inner",
            source=bank.accounts,
            census=explode_ledger_sides(bank.operations),
        )
        .groupBy("client_id")
        .agg(array_to_vector(F.array(*map(or_zero, features))).alias("features"))
    )
