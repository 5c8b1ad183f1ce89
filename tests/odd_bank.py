"""Generate a small random banking dataset with frequent edge cases. All data is synthetic."""

import codecs
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from ledgermart import schemas
from tests.helpers import write_tables

NEW_YEAR = date(2018, 1, 1)
HOT_ACCOUNT_KEY = 1
ACCOUNT_KEYS = [*range(1, 36), -7, 2**40]
LEDGER_ACCOUNTS = ["30102", "30110", "40702", "42301", "01234", "99999", "407", '4,"x ']
CURRENCY_CODES = {1: "810", 2: "643", 3: "840", 4: "978", 5: "036", 6: "999"}
INVALID_AMOUNTS = [None, float("nan"), float("inf"), -float("inf"), 1e15, -3e18]


def write(output_dir, seed=7):
    return write_tables(output_dir, EdgeCaseBankGenerator(seed).tables())


class EdgeCaseBankGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def tables(self):
        rows_by_table = {
            schemas.POSTINGS: self.postings(),
            schemas.REPORTED_BALANCES: self.reported_balances(),
            schemas.ACCOUNTS: self.accounts(),
            schemas.CURRENCIES: self.currencies(),
            schemas.RATES: self.rates(),
            schemas.CHART_OF_ACCOUNTS: self.chart(),
            schemas.DEALS: self.deals(),
            schemas.PRODUCTS: self.products(),
            schemas.HOLIDAYS: self.holidays(),
            schemas.CLIENTS: self.clients(),
            schemas.RUN_LOG: self.run_log(),
        }
        return {
            **rows_by_table,
            schemas.EXTRACT_LINES: self.extract_lines(rows_by_table[schemas.DEALS]),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value, null_probability=0.1):
        return None if self.random.random() < null_probability else value

    def number(self, min_value, max_value):
        return self.maybe(self.random.randint(min_value, max_value))

    def day(self, min_offset=-10, max_offset=100):
        return NEW_YEAR + timedelta(self.random.randint(min_offset, max_offset))

    def amount(self):
        if self.random.random() < 0.08:
            return self.pick(*INVALID_AMOUNTS)
        typical_amount = self.random.randint(-2_000, 90_000) / 100
        return self.pick(
            typical_amount,
            typical_amount,
            typical_amount,
            100.0,
            0.0,
            -0.0,
            5e-9,
            -1.5e-8,
            0.1 + 0.2,
            self.random.uniform(0, 5_000),
        )

    def intervals(self, count, open_end):
        """Yield validity intervals that may overlap, nest, be adjacent, leave gaps or end before they start."""
        starts = sorted({self.day(-60, -1), *(self.day() for _ in range(count))})[
            self.pick(0, 0, 0, 1) :
        ]
        for start, next_start in zip(starts, [*starts[1:], date(2050, 12, 31)]):
            random_end = start + timedelta(self.random.randint(-3, 45))
            yield start, self.pick(
                open_end, open_end, next_start - timedelta(1), random_end
            )

    def postings(self):
        rows = []
        for _ in range(1_200):
            day, amount = self.day(), self.amount()
            credit_key = self.pick(
                HOT_ACCOUNT_KEY, *self.random.choices([*ACCOUNT_KEYS[:25], 900], k=2)
            )
            january_only_keys = ACCOUNT_KEYS[25:30] if day.month == 1 else ()
            debit_key = self.pick(
                *ACCOUNT_KEYS[:25], *ACCOUNT_KEYS[-2:], 901, *january_only_keys
            )
            arrival_date = self.maybe(day + timedelta(self.pick(0, 0, 1, 40)))
            rows.append(
                (
                    day,
                    credit_key,
                    debit_key,
                    amount,
                    self.pick(amount, amount, self.amount()),
                    arrival_date,
                )
            )
        for day, credit_key, debit_key, *amounts, _ in self.random.choices(
            rows[:60], k=90
        ):
            rows.append(
                (
                    day + timedelta(self.pick(-2, 0, 3)),
                    credit_key,
                    debit_key,
                    *(a and -a for a in amounts),
                    None,
                )
            )
        date_outliers = [
            (date(2011, 5, 5), 1, 2, 1.0, 1.0),
            (date(2031, 5, 5), 2, 3, 7.0, 7.0),
        ]
        return [*rows, *rows[::15], *rows[:3] * 20, *date_outliers]

    def reported_balances(self):
        days = [
            date(2017, 11, 30),
            date(2017, 12, 31),
            date(2018, 1, 31),
            self.day(40, 89),
            date(2018, 4, 30),
        ]
        keys = [key for key in [*ACCOUNT_KEYS, 900] if self.random.random() < 0.9]
        return [
            (day, key, self.maybe(3), self.amount()) for day in days for key in keys
        ]

    def accounts(self):
        rows = []
        for key in ACCOUNT_KEYS:
            for start, end in self.intervals(
                self.pick(0, 0, 1, 2, 9), date(2999, 12, 31)
            ):
                ledger_account = self.pick(*LEDGER_ACCOUNTS)
                currency_key = self.pick(*CURRENCY_CODES)
                account_number = (
                    ledger_account + "0" * 15
                    if len(ledger_account) == 5
                    else ledger_account
                )
                currency_code = self.pick(*[CURRENCY_CODES[currency_key]] * 8, "81")
                rows.append(
                    (
                        start,
                        end,
                        key,
                        account_number,
                        self.pick(*"ААААППППAп"),
                        currency_key,
                        currency_code,
                    )
                )
        return rows

    def currencies(self):
        return [
            (
                key,
                start,
                end,
                self.maybe(code, 0.3),
                self.maybe(self.pick("RUB", "usd", "EUR")),
            )
            for key, code in list(CURRENCY_CODES.items())[:-1]
            for start, end in self.intervals(2, None)
        ]

    def rates(self):
        def generate_rate():
            typical_rate = round(self.random.uniform(0.01, 80), self.pick(2, 8, 10))
            return self.pick(
                *[typical_rate] * 6,
                1.0,
                0.5,
                0.0,
                1_234_567.89012345,
                None,
                float("nan"),
            )

        return [
            (start, end, key, generate_rate(), CURRENCY_CODES[key])
            for key in (2, 3, 4, 5)
            for start, end in self.intervals(key**2, None)
        ]

    def chart(self):
        return [
            {
                "ledger_account": ledger_account,
                "start_date": start,
                "end_date": end,
                "chapter": self.maybe(self.pick("А", "Б", ""), 0.2),
                "section_number": self.maybe(self.pick(1, 2), 0.2),
                "ledger_account_name": self.pick(
                    'Счета "лоро"; прочие', " д'Арк, ", "\\"
                ),
                "characteristic": self.maybe(self.pick("А", "П")),
                "is_loan": self.maybe(1, 0.5),
            }
            for ledger_account in (30102, 30110, 40702, 42301, 1234, 407)
            for start, end in self.intervals(2, None)
        ]

    def version_period(self):
        start = self.pick(
            date(2017, 1, 1), date(2017, 6, 30), NEW_YEAR, date(2018, 2, 15)
        )
        return self.maybe(start), self.maybe(
            start + timedelta(self.pick(-1, 90, 400)), 0.3
        )

    def deals(self):
        rows = [
            (
                self.maybe(
                    self.pick(1, self.random.randint(1, 40), self.random.randint(1, 40))
                ),
                self.maybe(f"00{self.random.randint(1, 9)}/Д"),
                self.pick("Кредит", 'на "всё", сразу ', None),
                self.maybe(
                    Decimal(
                        self.pick("100", "0", "0.00000001", "987654321012345.12345678")
                    )
                ),
                self.maybe(self.pick(-1, self.random.randint(1, 25))),
                *(self.number(1, 9) for _ in range(2)),
                self.maybe(self.day(-900, 0)),
                *(self.number(1, 7) for _ in range(2)),
                self.maybe(self.pick("A", "B")),
                *self.version_period(),
            )
            for _ in range(150)
        ]
        return rows + rows[::10]

    def products(self):
        rows = [
            (
                self.number(1, 5),
                self.maybe(self.pick("Ипотека", "a, b")),
                *self.version_period(),
            )
            for _ in range(20)
        ]
        return rows + rows[::5]

    def holidays(self):
        rows = []
        for _ in range(150):
            start = self.day(-365, 60).replace(day=self.pick(1, 11))
            ends = (start + timedelta(self.pick(-1, 0, 9, 8, 30, 95)) for _ in range(3))
            planned_end, actual_end, last_end = (self.maybe(end, 0.4) for end in ends)
            deal_key = self.maybe(self.pick(1, self.random.randint(1, 50)))
            terms = (
                self.maybe("X"),
                self.maybe(start),
                planned_end,
                actual_end,
                self.maybe(True),
                last_end,
            )
            rows.append((deal_key, *terms, *self.version_period()))
        return rows + rows[::10]

    def clients(self):
        row_numbers = self.random.sample(range(-5, 1_000), 160)
        return [
            {
                "row_no": row_no,
                "client_rk": self.maybe(
                    self.pick(-1, *(self.random.randint(1, 60) for _ in range(3)))
                ),
                **dict(
                    zip(
                        ("effective_from_date", "effective_to_date"),
                        self.version_period(),
                    )
                ),
                "client_id": self.maybe(
                    self.pick(
                        "", "  ", "ab", " AB ", "\tab", "я", "Я", f"n{row_no % 50}"
                    ),
                    0.7,
                ),
                "counterparty_type_cd": self.maybe(self.pick("P", "C")),
                "black_list_flag": self.maybe(self.random.random() < 0.1),
                "client_open_dttm": self.maybe(
                    datetime(2016, 3, 27, 2, 30, 0, abs(row_no))
                ),
                "account_rk": self.maybe(self.random.randint(1, 60), 0.7),
            }
            for row_no in row_numbers
        ]

    def run_log(self):
        current_time, runs = datetime(2018, 4, 1, 22), []
        sequential_tasks = ["insert_initial_balance"] + [
            f"fill_account_{mart}_f_{NEW_YEAR + timedelta(n)}"
            for n in range(25)
            for mart in ("turnover", "balance")
        ]
        for task in sequential_tasks:
            runs.append(
                (
                    task,
                    current_time,
                    current_time := current_time + timedelta(minutes=7),
                    "SUCCESS",
                )
            )
        for _ in range(120):
            daily_task = (
                f"fill_account_{self.pick('turnover', 'balance')}_f_{self.day(5, 40)}"
            )
            task = self.pick(daily_task, "load_table", "x_2018-1-1")
            start = current_time + timedelta(minutes=self.pick(0, 0, 30, 59, 60, 600))
            end = self.maybe(start + timedelta(minutes=1))
            runs.append(
                (task, start, end, self.pick("SUCCESS", "FAILED", "success", None))
            )
        run_ids = self.random.sample(range(10_000), len(runs))
        return [
            (
                run_id,
                *run,
                self.number(0, 99),
                self.maybe("a\nb", 0.7),
                self.number(0, 9),
            )
            for run_id, run in zip(run_ids, runs)
        ]

    def report_lines(self):
        august_start = date(2017, 8, 1)
        periods = [
            (august_start, august_start.replace(day=31)),
            (august_start, None),
            (None, None),
            (self.day(), NEW_YEAR),
        ]
        amounts = [Decimal("0E-8"), Decimal("-12.50000001"), None]
        sampled_periods = self.random.choices(periods, k=3)
        return [
            (*period, "А", "01234", "П", *self.random.choices(amounts, k=24))
            for period in sampled_periods
        ]

    def extract_lines(self, existing_deals):
        def generate_deal_batch():
            start = self.pick(NEW_YEAR, date(2017, 1, 1))
            new_deals = [
                (*row[:-2], self.pick(start, date(2017, 9, 1)), row[-1])
                for row in self.deals()[:12]
            ]
            return new_deals + [
                row
                for row in existing_deals
                if row[-2] == start and self.random.random() < 0.8
            ]

        row_generators = {
            schemas.POSTINGS: self.postings,
            schemas.REPORTED_BALANCES: self.reported_balances,
            schemas.ACCOUNTS: lambda: [
                (date(2017, 12, self.pick(1, 2)), *row[1:])
                for row in self.accounts()[::3]
            ],
            schemas.CURRENCIES: lambda: [
                (*row[:3], self.pick("643.0", "036", None), " рубль")
                for row in self.currencies()
            ],
            schemas.RATES: lambda: [
                (row[0].replace(day=1), *row[1:]) for row in self.rates()[::3]
            ],
            schemas.CHART_OF_ACCOUNTS: lambda: [
                {**row, "start_date": row["start_date"].replace(day=1)}
                for row in self.chart()
            ],
            schemas.DEALS: generate_deal_batch,
            schemas.PRODUCTS: self.products,
            schemas.FORM_101_COPY: self.report_lines,
        }
        lines = [("xx_unknown", 1, 1, 1, b"a,b"), ("xx_unknown", 1, 1, 2, b"1,2")]
        for table, generate_rows in row_generators.items():
            malformed_batch_no = self.pick(1, 2, 10, 11)
            for batch_no in (1, 2, 10, 11):
                rows = [
                    row if isinstance(row, dict) else dict(zip(table.columns, row))
                    for row in generate_rows()
                ]
                for file_no, file_rows in ((2, rows[::2]), (10, rows[1::2])):
                    file_lines = self.file(
                        table,
                        file_rows,
                        faulty=batch_no == malformed_batch_no and file_no == 2,
                    )
                    lines += [
                        (table.name, batch_no, file_no, 3 * n + 5, line)
                        for n, line in enumerate(file_lines)
                    ]
        return self.random.sample(lines, len(lines))

    def file(self, table, rows, faulty):
        """Serialize rows as CSV lines in a randomly chosen encoding, omitting some optional columns."""
        delimiter = ";" if table.namespace == "ds" else ","
        required_columns = {
            *table.key,
            *(field.name for field in table.fields if field.required),
        }
        columns = [
            field.name
            for field in table.delivered_fields
            if field.name in required_columns or self.random.random() < 0.8
        ]
        self.random.shuffle(columns)
        lines = [
            delimiter.join(
                self.pick(str.upper, str.title)(column) for column in columns
            )
        ]
        lines += [
            delimiter.join(self.field(row.get(column), delimiter) for column in columns)
            for row in rows
        ]
        if faulty:
            lines[self.pick(0, -1)] += f"{delimiter}surplus"
        lines.insert(self.pick(0, 1, len(lines)), "")
        encoding = self.pick("utf-8", "utf-8", "cp1251")
        line_ending = self.pick(b"", b"\r")
        encoded_lines = [line.encode(encoding) + line_ending for line in lines]
        return [self.pick(b"", codecs.BOM_UTF8) + encoded_lines[0], *encoded_lines[1:]]

    def field(self, value, delimiter):
        if value is None or value != value or value in (float("inf"), -float("inf")):
            return self.pick("", '""')
        if isinstance(value, date):
            return value.strftime(self.pick("%Y-%m-%d", "%d.%m.%Y", " %d-%m-%Y\t"))
        text = (
            self.pick(f"{value}", f"{value}.0", f" {value}0e-1")
            if isinstance(value, int)
            else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if delimiter in text or self.random.random() < 0.1
            else text
        )
