"""Explicit schemas for the inputs and the marts. Nothing is inferred, and every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
DOUBLE = DoubleType()
FLAG = BooleanType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


OPERATIONS = schema(
    account_db=ID,
    account_cr=ID,
    date_op=DATE,
    amount=TEXT,
    currency=TEXT,
    comment_text=TEXT,
    load_date=DATE,
)
ACCOUNTS = schema(account_id=ID, account_num=TEXT, client_id=ID, date_open=DATE)
CLIENTS = schema(
    client_id=ID,
    client_name=TEXT,
    client_type=TEXT,
    legal_form=TEXT,
    register_date=DATE,
)
RATES = schema(currency=TEXT, rate=TEXT, rate_date=DATE)

# The business columns of an operation, excluding ingestion metadata (load_date).
POSTING_COLUMNS = (
    "account_db",
    "account_cr",
    "date_op",
    "amount",
    "currency",
    "comment_text",
)

TABLES = {
    "ledger_operations": OPERATIONS,
    "bank_accounts": ACCOUNTS,
    "bank_clients": CLIENTS,
    "currency_rates": RATES,
    "export_lines": schema(file_name=TEXT, line_no=ID, line_text=TEXT),
    "account_updates": schema(
        update_id=ID,
        change_date=DATE,
        is_deleted=FLAG,
        account_id=ID,
        account_num=TEXT,
        client_id=ID,
        date_open=DATE,
    ),
    "purpose_labels": schema(
        label_id=ID, comment_text=TEXT, category=TEXT, review_date=DATE
    ),
    "purpose_masks": schema(list_name=TEXT, mask_text=TEXT),
    "metric_rules": schema(
        metric_name=TEXT,
        side=TEXT,
        counter_account=ID,
        counter_type=TEXT,
        include_list=TEXT,
        exclude_list=TEXT,
    ),
}

# Downstream consumers of the payments mart rely on the order and spelling of these seven metrics.
METRICS = (
    "PaymentAmt",
    "EnrollementAmt",
    "TaxAmt",
    "ClearAmt",
    "CarsAmt",
    "FoodAmt",
    "FLAmt",
)

PAYMENTS_MART = "corporate_payments"
ACCOUNT_MART = "corporate_account"
CLIENT_MART = "corporate_info"

MARTS = {
    PAYMENTS_MART: schema(
        AccountId=ID, ClientId=ID, **dict.fromkeys(METRICS, DOUBLE), CutoffDt=DATE
    ),
    ACCOUNT_MART: schema(
        AccountId=ID,
        AccountNum=TEXT,
        DateOpen=DATE,
        ClientId=ID,
        ClientName=TEXT,
        TotalAmt=DOUBLE,
        CutoffDt=DATE,
    ),
    CLIENT_MART: schema(
        ClientId=ID,
        ClientName=TEXT,
        Type=TEXT,
        Form=TEXT,
        RegisterDate=DATE,
        TotalAmt=DOUBLE,
        CutoffDt=DATE,
    ),
}
