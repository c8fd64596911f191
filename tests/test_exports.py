"""Test reading, validating, archiving and restoring CSV exports, using synthetic, deliberately malformed data."""

from collections import Counter
from datetime import date

import pytest

from kopeck import build_from_exports, check_exports
from kopeck.jobs.checks import quarantine_lines
from kopeck.session import overridden
from kopeck.sources.export_lines import read_lines, restore_files
from kopeck.sources.exports import OPERATION_FILES, RATE_FILES, read_export
from tests.support import collect_row_counts, table

HEADER = "AccountDb;AccountCR;DateOp;Amount;Currency;Comment"
JAN_5 = date(2024, 1, 5)

# Each entry is (raw line, expected parsed row, rejection reason or None).
LINES = [
    ("1;2;2024-01-05;10,5;RUB;оплата", (1, 2, JAN_5, "10,5", "RUB", "оплата"), None),
    (
        '"3";"4";"2024-01-05";"1";"RUB ";"a; \\"b\\" б\\у"',
        (3, 4, JAN_5, "1", "RUB ", 'a; "b" б\\у'),
        None,
    ),
    ('5;;;"";; сок 1" ', (5, None, None, None, None, ' сок 1" '), None),
    (
        "9007199254740993;-6;2024-01-05;0;RUB;#",
        (2**53 + 1, -6, JAN_5, "0", "RUB", "#"),
        None,
    ),
    (";;;;;", (None,) * 6, None),
    ("7;8", (7, 8, None, None, None, None), "field_count"),
    ("9;x;2024-01-05;1;RUB;a;лишнее", (9, None, JAN_5, "1", "RUB", "a"), "field_count"),
    (
        "10;1;2024-01-05;1;RUB;a" + ";" * 30_000,
        (10, 1, JAN_5, "1", "RUB", "a"),
        "field_count",
    ),
    ("№11;1.5;нет;1;RUB;a", (None, None, None, "1", "RUB", "a"), "bad_id"),
    (
        "12;99999999999999999999;2024-01-05;1;RUB;a",
        (12, None, JAN_5, "1", "RUB", "a"),
        "bad_id",
    ),
    (HEADER, (None, None, None, "Amount", "Currency", "Comment"), "bad_id"),
    ("13;1;05.01.2024;x;RUB;a", (13, 1, None, "x", "RUB", "a"), "bad_date"),
    ("14;1;2024-02-30;1;RUB;a", (14, 1, None, "1", "RUB", "a"), "bad_date"),
    ("15;1;51001;1;RUB;a", (15, 1, None, "1", "RUB", "a"), "bad_date"),
    (
        "16;1;2024-01-05;1 000,50;RUB;a",
        (16, 1, JAN_5, "1 000,50", "RUB", "a"),
        "bad_number",
    ),
]
FILE = [
    "\ufeff",
    "  ",
    HEADER,
    *[line for line, _, _ in LINES[:3]],
    "",
    *[line for line, _, _ in LINES[3:]],
]
ROWS = Counter(row for _, row, _ in LINES)


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports {1}"
    folder.mkdir()
    (folder / "Operation 1+2%.csv").write_text("\r\n".join(FILE), encoding="utf-8")
    (folder / "Operation_none.csv").write_text(f"\ufeff{HEADER}\n", encoding="utf-8")
    (folder / "Old_Operation.csv").write_text(
        f"{HEADER}\n{LINES[0][0]}\n", encoding="utf-8"
    )
    return folder


def test_each_data_line_parses_to_one_row(spark, exports):
    assert collect_row_counts(read_export(spark, str(exports), OPERATION_FILES)) == ROWS


def test_million_field_lines_are_parsed_and_quarantined_for_field_count(
    spark, tmp_path
):
    prefix = "1;2;2024-01-05;1;RUB;"
    num_delimiters = 1_000_000
    lines = [
        prefix + "a" + ";" * num_delimiters,
        prefix + '"b;c"' + ';"x"' * num_delimiters,
        prefix + '"open' + ";" * num_delimiters,
    ]
    lines.append(prefix + '"' + ";" * num_delimiters + '"')
    (tmp_path / "Operation.csv").write_text(
        "\n".join([HEADER, *lines]), encoding="utf-8"
    )
    assert collect_row_counts(
        read_export(spark, str(tmp_path), OPERATION_FILES)
    ) == Counter(
        (1, 2, JAN_5, "1", "RUB", purpose)
        for purpose in ("a", "b;c", '"open', ";" * num_delimiters)
    )
    rejected_df = quarantine_lines(
        read_lines(spark, str(tmp_path)), str(tmp_path / "quarantine")
    )
    assert collect_row_counts(rejected_df, "line_no", "reason") == Counter(
        (line_no, "field_count") for line_no in (2, 3, 4)
    )


def test_line_numbers_are_preserved_across_input_splits(spark, exports):
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = read_lines(spark, str(exports)).where(
            "file_name = 'Operation 1+2%.csv'"
        )
    assert sorted(collect_row_counts(lines_df, "line_no", "line_text")) == list(
        enumerate(["", *FILE[1:]], start=1)
    )


def test_malformed_lines_are_quarantined_with_location_and_first_error(
    spark, exports, tmp_path
):
    rejected_df = quarantine_lines(
        read_lines(spark, str(exports)), str(tmp_path / "quarantine")
    )
    expected = [
        ("Operation 1+2%.csv", FILE.index(line, 3) + 1, reason, line)
        for line, _, reason in LINES
        if reason
    ]
    assert collect_row_counts(rejected_df) == Counter(expected)
    assert spark.read.parquet(
        str(tmp_path / "quarantine" / "rejected_lines")
    ).count() == len(expected)


@pytest.mark.parametrize("lines_per_part", [2, 5, 1000])
def test_restored_file_yields_same_rows_regardless_of_part_count(
    spark, tmp_path, lines_per_part
):
    archived_lines = [
        ("Operation:1.csv", line_no, line) for line_no, line in enumerate(FILE, start=1)
    ]
    restore_files(
        table(spark, "export_lines", archived_lines[::-1]),
        str(tmp_path / "files"),
        lines_per_part=lines_per_part,
    )
    assert len(list(tmp_path.rglob("*.txt"))) == len(FILE) // lines_per_part + 1
    assert (
        collect_row_counts(read_export(spark, str(tmp_path / "files"), OPERATION_FILES))
        == ROWS
    )


def test_missing_export_type_fails_build_before_writing(spark, exports, tmp_path):
    with pytest.raises(FileNotFoundError, match="no Account file"):
        build_from_exports(spark, str(exports), str(tmp_path / "marts"))
    assert not (tmp_path / "marts").exists()


def test_missing_ok_allows_missing_export_type_but_not_missing_directory(
    spark, exports, tmp_path
):
    assert read_export(spark, str(exports), RATE_FILES, missing_ok=True).collect() == []
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path / "nowhere"), RATE_FILES, missing_ok=True)


def test_check_exports_counts_duplicate_ids_across_files_and_incomplete_rows(
    spark, exports
):
    (exports / "Clients_1.csv").write_text(
        "header\n1;A;Ю; ;2020-01-01\n;B;Ф;ФЛ;2020-01-01\n", encoding="utf-8"
    )
    (exports / "Clients_2.csv").write_text(
        "header\n1;A;Ю;АО;2020-01-01\n1\nx;C;Ф;ФЛ;2020-01-01\n", encoding="utf-8"
    )
    (exports / "Account.csv").write_text(
        "header\n1;40702;1;2020-01-01\n2;40702;1;2020-01-01\n", encoding="utf-8"
    )
    assert dict(check_exports(spark, str(exports)).collect()) == {
        "duplicate_clients": 2,
        "duplicate_accounts": 0,
        "incomplete_operations": 11,
        "zero_operations": 1,
        "incomplete_clients": 3,
    }
