"""Seeded generator for a small bank dataset with frequent nulls, duplicates, ties and malformed text.

All names, numbers and texts are synthetic, and the malformed values are intentional.
"""

import random
from datetime import date, timedelta

from tests.support import write_tables

FIRST_DAY = date(2023, 11, 28)
DAYS = [
    FIRST_DAY + timedelta(days=n)
    for n in (0, 4, 30, 35, 64, 66, 92, 93, 94, 95, 97, 100, 101, 108, 122, 124)
]
DAYS += [date(202, 3, 5), date(1582, 10, 10), date(9999, 1, 1)]
ACCOUNTS = [*range(1, 19), 0, -7, 40702, 40802, 2**40 + 1, 2**62, 2**63 - 1, -(2**63)]
OWNERS = [*range(101, 112), 0, 2**41]
AMOUNTS = [
    "100",
    "100,00",
    "95,5",
    "90",
    "89,99",
    "91.005",
    "-100",
    "-95,50",
    "0",
    "0,004",
    "1,0E+02",
    " 1234,565 ",
    "+,5",
    "7,",
    "600000",
    "-600000",
    "20000001,00",
    "0,01",
    "1 000,50",
    "1,234,56",
    "12-50",
    "NaN",
    "",
    "١٢",
    "9999999999999999,99",
    "-9999999999999999,99",
]
CURRENCIES = ["RUB"] * 8 + [
    "USD",
    "USD",
    "EU",
    "KZT",
    "TRY",
    "CHF",
    "GBP",
    "AED",
    "rub",
    "RUB ",
]
PURPOSES = [
    "оплата за а/м форд",
    "ФОРД",
    "Ford Focus",
    "рама",
    "мойка а\\м",
    "киа рио",
    "молоко 3,2%",
    "МОЛОКО",
    "мoлoкo",
    "осмотр",
    "с/х\nпродукция",
    "с\\х товары",
    "чай зелёный",
    "аренда офиса",
    "аренда и ремонт",
    "ремонт (копия)",
    "з\\п за май",
    "налог на прибыль",
    "щебень",
    "щеб😀нь",
    "щебе́нь",
    "аванс",
    " ",
    "",
    'проект "Заря"; этап 2',
    "услуги " * 900 + "сыр",
]
NAMES = [
    "ООО «Ёлка»",
    "ооо елка",
    'ООО "Елки"',
    "ООО Елка-2",
    "ООО Ека",
    "ООО Лека",
    "Иванов И. И.",
    "ИВАНОВА И.И.",
    "Я",
    "Ю",
    "—",
    " ",
]
RATES = [
    ("RUB", "1", FIRST_DAY + timedelta(days=1)),
    ("RUB", "1,0000", date(2022, 1, 1)),
    ("USD", "80,2345", DAYS[2]),
    ("USD", "80.23454", DAYS[2]),
    ("USD", "70,11", FIRST_DAY),
    ("USD", "0", DAYS[1]),
    ("EU", "91,27", DAYS[3]),
    ("EU", "90,0051", DAYS[3]),
    ("EU", None, DAYS[3]),
    ("EU", "88", None),
    ("KZT", "-0,1456", DAYS[1]),
    ("KZT", "0,15", date(2023, 1, 1)),
    ("TRY", "уточняется", DAYS[1]),
    ("TRY", "3,1", FIRST_DAY),
    ("AED", "17", None),
    (None, "12,34", DAYS[0]),
    ("CHF", "99,9", date(100, 1, 1)),
]
MASKS = [
    ("rent", "%аренд%"),
    ("rent", "%аренд%"),
    ("building", "%ремонт%"),
    ("building", "щеб_нь"),
    ("copies", "%(копия)"),
    ("payroll", "з\\п%"),
    ("payroll", "аванс"),
    ("taxes", "налог %"),
    ("blank", ""),
    ("farm", "с/х_прод%"),
    ("unused", "%[a-z]+%"),
    ("fuel", None),
    (None, "%молоко%"),
]
RULES = [
    ("Rent", "debit", None, None, "rent", "building"),
    ("From persons", "credit", None, "Ф", None, None),
    ("Odd.tax", "debit", 40702, None, None, "taxes"),
    ("Firms", "debit", 3, "Ю", None, "missing"),
    ("Nothing", "debit", None, None, "missing", None),
    ("Everything", "credit", None, None, None, None),
    ("everything", "debit", None, "", None, None),
    ("Sideways", "both", None, None, None, None),
]


def write_edge_case_bank(output_dir, seed, num_operations=1500):
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)

    def sample(values, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        return rows

    def add_delivery_date(posting):
        return (
            *posting,
            (posting[2] or FIRST_DAY)
            + timedelta(days=rng.choice([0, 0, 1, 3, 4, 40, -2])),
        )

    postings = [
        (
            sample(ACCOUNTS[: rng.choice([4, 99])]),
            sample(ACCOUNTS[: rng.choice([4, 99])]),
            sample(DAYS),
            sample(AMOUNTS[: rng.choice([8, 99])]),
            sample(CURRENCIES),
            sample(PURPOSES),
        )
        for _ in range(num_operations)
    ]
    ledger = [add_delivery_date(posting) for posting in add_duplicates(postings)]
    account_numbers = [
        "40702810000000000001",
        "40802810000000000002",
        "40817810000000000003",
        " 40702810",
        "4070",
    ]
    early_dates = [date(2019, 5, 5), date(2022, 2, 2), DAYS[3]]
    accounts = add_duplicates(
        [
            (
                sample(ACCOUNTS),
                sample(account_numbers),
                sample(OWNERS, 0.2),
                sample(early_dates, 0.2),
            )
            for _ in range(40)
        ]
        + [(900, None, 101, None), (901, account_numbers[0], None, DAYS[0])]
    )
    clients = add_duplicates(
        [
            (
                sample(OWNERS[1:]),
                sample(NAMES),
                sample("ФФФЮЮЮфΦ"),
                sample(["ООО", "ФЛ", " "]),
                sample(early_dates[:2]),
            )
            for _ in range(22)
        ]
    )
    updates = add_duplicates(
        [
            (
                update_id,
                rng.choice(DAYS[::3]),
                rng.random() < 0.3,
                rng.choice([*ACCOUNTS[:12], 777]),
                sample(account_numbers),
                sample(OWNERS[:3], 0.2),
                sample(early_dates),
            )
            for update_id in range(60)
        ]
    )
    labels = [
        (
            label_id,
            rng.choice(PURPOSES),
            sample(["food", "rent", "vehicles"]),
            rng.choice(DAYS),
        )
        for label_id in range(80)
    ]
    exports = {
        "Clients.csv": clients,
        "Account_1.csv": accounts[:20],
        "Account 2+%41=[b].csv": accounts[20:],
        "Operation_a.csv": [row[:6] for row in ledger[:500]],
        "Operation b+%20{c}.csv": [row[:6] for row in ledger[500:900]],
        "Operation_empty.csv": [],
        "Rate.csv": RATES,
        "Notes.txt": [("not", "an", "export")],
    }
    lines = [
        (file_name, line_number, line)
        for file_name, rows in exports.items()
        for line_number, line in enumerate(_generate_export_file(rows, rng), start=1)
    ]
    rng.shuffle(lines)
    return write_tables(
        output_dir,
        ledger_operations=ledger,
        bank_accounts=accounts,
        bank_clients=clients,
        currency_rates=RATES,
        export_lines=lines,
        account_updates=updates,
        purpose_labels=labels,
        purpose_masks=MASKS,
        metric_rules=RULES,
    )


def _generate_export_file(rows, rng):
    header = ";".join(["Heading"] * (len(rows[0]) if rows else 6))
    yield from rng.choice([[header], ["\ufeff" + header], ["", "  ", header]])
    for row in rows:
        fields = [_format_csv_field(value, rng) for value in row]
        if rng.random() < 0.06:
            fields = rng.choice(
                [
                    fields[:2],
                    fields[:-1],
                    [*fields, "лишнее"],
                    [*fields, ""],
                    ["№1", *fields[1:]],
                ]
            )
        yield ";".join(fields)
        if rng.random() < 0.04:
            yield rng.choice(["", " \t", header, ";" * (len(row) - 1)])


def _format_csv_field(value, rng):
    if isinstance(value, date) and rng.random() < 0.04:
        return rng.choice(
            [value.strftime("%d.%m.%Y"), "2024-02-30", "нет даты", "51001"]
        )
    text = "" if value is None else str(value).replace("\n", " ")
    if ";" in text or '"' in text or rng.random() < 0.1:
        return '"' + text.replace('"', '\\"') + '"'
    return text
