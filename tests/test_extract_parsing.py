"""Tests for parsing and validating edge-case extract files. All malformed input is synthetic."""

import codecs
import random

import pytest

from ledgermart import schemas
from ledgermart.plans import loads
from ledgermart.sources.inbox import read_inbox, write_inbox
from tests import plain_loader
from tests.helpers import assert_same_rows, create_df, write_tables

BOM = codecs.BOM_UTF8
DATES = [
    *(
        "09-01-2018",
        "2018-01-09",
        "09.01.2018",
        " 09.01.2018\t",
        "\xa029.02.2016 ",
        "2999-12-31",
        "0001-01-01",
    ),
    *(
        "1582-10-10",
        "",
        " ",
        "31.02.2018",
        "29.02.1900",
        "9.1.2018",
        "2018/01/09",
        "2018.01.09",
        "09.01-2018",
    ),
    *(
        "2018-01-09 10:00",
        "0000-01-01",
        "01.01.0000",
        "00.01.2018",
        "01.13.2018",
        "٢٠١٨-01-09",
        "12018-01-09",
    ),
]
NUMBERS = [
    *(
        "810",
        "810.0",
        "810.",
        "+810",
        "-0",
        " 810\t",
        "8.1e2",
        "81E+1",
        "0E-8",
        "0e999999",
        "0" * 50 + "7",
    ),
    *(
        ".5",
        "810.5",
        "810." + "0" * 50,
        "810." + "0" * 50 + "1",
        "0." + "9" * 30,
        "0.000000005",
    ),
    *(
        "1e-999999",
        "1e999999",
        "1e308",
        "1e309",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808.0"),
    *(
        "999999999999999.999999994",
        "999999999999999.999999995",
        "1e15",
        "1,5",
        "1 000",
        " ",
        ".",
        "-",
        "e5",
        "1e",
    ),
    *(
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "1f",
        "٨١٠",
        "\xa0810",
        "810\r ",
        "1_000",
        "--1",
    ),
]


def to_line_rows(files):
    return [
        (
            table_name,
            batch_no,
            1,
            line_no,
            line if isinstance(line, bytes) else line.encode(),
        )
        for batch_no, (table_name, lines) in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    rng = random.Random(4)

    def generate_random_lines(tokens):
        return [b"".join(rng.choices(tokens, k=rng.randint(0, 12))) for _ in range(600)]

    punctuation = [b'"', b'"', b'""', b",", b";", b"a", b" ", b"\\", b"'", b"\r", b"$1"]
    files = [
        (
            "rd_product",
            [
                b'Product_Name,B,"c,d"',
                *generate_random_lines([*punctuation, "я".encode(), " ".encode()]),
            ],
        ),
        (
            "md_other",
            [
                BOM + "ДАТА;Date;".encode("cp1251"),
                *generate_random_lines([*punctuation, b"\xff", b"\x85", b"\xb8"]),
            ],
        ),
        ("rd_product", [BOM + b"product_name\r", "Пассив", b"\x98\xe9"]),
        ("rd_product", [b"product_name", b"\xed\xa0\x80", b"\xc0\xaf"]),
        (
            "rd_product",
            [
                BOM + b"\r",
                b"",
                b"product_name",
                BOM + b"x",
                b"product_name",
                b'"' + b'a""' * 20_000 + b'"',
            ],
        ),
        ("rd_product", [b"", BOM + b"product_name", b"x"]),
        ("rd_product", [b"", BOM, b"product_name"]),
        ("rd_product", [b"", b"\r"]),
        ("rd_product", [b"product_rk"]),
        ("rd_product", [b"product_rk,PRODUCT_RK", b"x,y"]),
        ("rd_deal_info", [b"deal_rk", b"1"]),
        ("ft_posting_f", ["oper_date;credit_account_rk;debet_account_rk;load_date"]),
        (
            "rd_deal_info",
            [
                "effective_to_date,effective_from_date",
                *(f"{text},{text}" for text in DATES),
            ],
        ),
        ("rd_product", ["product_rk", *(f'"{text}"' for text in NUMBERS)]),
        ("dm_f101_round_f_v2", ["turn_deb_rub", *(f'"{text}"' for text in NUMBERS)]),
        (
            "ft_balance_f",
            [
                "on_date;account_rk;balance_out",
                *(f"2018-01-01;1;{text}" for text in NUMBERS),
            ],
        ),
        (
            "md_ledger_account_s",
            [
                "start_date;ledger_account;is_loan",
                *(f"2018-01-01;1;{text}" for text in NUMBERS),
            ],
        ),
        (
            "md_ledger_account_s",
            [
                "chapter;ledger_account;start_date",
                "АА;x;;",
                "АА;x;",
                "АА;1",
                "АА;1;2018-01-01",
                "😀;1;2018-01-01",
                ";;",
            ],
        ),
        (
            "md_currency_d",
            ["currency_rk;data_actual_date;currency_code", "1;2018-01-01;643.0"],
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"), {schemas.EXTRACT_LINES: to_line_rows(files)}
    )


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_detects_encodings(spark, folder):
    expected = [
        (*f.key, f.encoding, f.has_bom, f.n_lines)
        for f in plain_loader.read_files(folder)
    ]
    assert_same_rows(loads.extract_encodings(spark, folder), expected)


def test_parses_records(spark, folder):
    files = plain_loader.read_files(folder)
    expected = [
        (*f.key, line_no, f.names, raw_values, has_extra_fields)
        for f in files
        for line_no, raw_values, has_extra_fields in f.records
    ]
    assert_same_rows(loads.extract_records(spark, folder), expected)


def test_normalizes_dates(spark, folder):
    expected = [
        (*file.key, line_no, field_no, name, text, plain_loader.parse_date(text))
        for file in plain_loader.read_files(folder)
        for line_no, raw_values, _ in file.records
        for field_no, (name, text) in enumerate(zip(file.names, raw_values), start=1)
        if "date" in name
    ]
    assert_same_rows(loads.normalize_dates(spark, folder), expected)


def test_reports_invalid_lines(spark, folder):
    expected = [
        (*file.key, *error)
        for file in plain_loader.read_files(folder)
        for error in file.faults
    ]
    assert_same_rows(loads.validate_extracts(spark, folder), expected)


def test_roundtrip_preserves_bytes_of_files_split_across_tasks(
    spark, tmp_path, as_if_large, settings
):
    settings("spark.sql.files.maxPartitionBytes", "3000")
    settings("spark.sql.files.openCostInBytes", "1000")
    long_file = [BOM + b"%d;\xff\r" % n for n in range(4000)]
    lines = to_line_rows(
        [
            ("ft_posting_f", long_file),
            ("rd_product", [b"", b"a\rb", b"", b"\x00"]),
            ("rd_product", [BOM]),
        ]
    )
    shuffled_df = create_df(
        spark, schemas.EXTRACT_LINES, random.Random(5).sample(lines, len(lines))
    )
    write_inbox(shuffled_df, f"{tmp_path}/inbox")
    assert len(list(tmp_path.glob("inbox/table_name=ft_posting_f/*/*/part-*"))) > 1
    assert_same_rows(
        read_inbox(spark, f"{tmp_path}/inbox", schemas.DELIVERED_TABLES), lines
    )


def test_reads_supported_directory_layouts(spark, tmp_path):
    contents = {
        "ft_balance_f.csv": BOM + b"flat\nno line feed",
        "deal_info.csv": b"other name\n",
        "md_currency_d/b.csv": b"second\n",
        "md_currency_d/a.csv": b"first\n",
        "md_account_d/20180131/10_late.csv": b"ten\n",
        "md_account_d/20180131/9 early.csv": b"nine\n",
        "md_account_d/7/x.csv": b"seven\n",
        "notes.txt": b"not a delivery\n",
    }
    for name, content in contents.items():
        path = tmp_path / "my inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    assert_same_rows(
        read_inbox(spark, f"{tmp_path}/my inbox", schemas.DELIVERED_TABLES),
        [
            ("ft_balance_f", 0, 1, 1, BOM + b"flat"),
            ("ft_balance_f", 0, 1, 2, b"no line feed"),
            ("rd_deal_info", 0, 1, 1, b"other name"),
            ("md_currency_d", 0, 1, 1, b"first"),
            ("md_currency_d", 0, 2, 1, b"second"),
            ("md_account_d", 20180131, 1, 1, b"nine"),
            ("md_account_d", 20180131, 2, 1, b"ten"),
            ("md_account_d", 7, 1, 1, b"seven"),
        ],
    )
