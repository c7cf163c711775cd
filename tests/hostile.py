"""Small adversarial input tables covering the edge cases the schemas allow. All data is synthetic.

Each log is skewed, with one hot key holding a third of the rows. Values are drawn from short lists
so that ties, exact duplicates and values on a rule's threshold are common. Any column may be null.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")

_EDGE_CASE_IDS = ["", " ", "None", "ip:1", "é", "￿", "🦉"]
_TEXTS = [
    "plain",
    "Plain",
    "a,b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    " pad ",
    "None",
    "",
    "閲覧",
]
_IP_ADDRESSES = [
    f"240.0.{third}.{last}" for third in (0, 1, 64, 200) for last in (0, 7, 9, 255)
]
_EDGE_CASE_IP_ADDRESSES = [
    "240.0.0.07",
    "240.0.0.256",
    " 240.0.0.7",
    "240.0.0.7\n",
    "2001:db8::1",
    "U1",
    "",
]
_COORDINATES = [
    (3.139, 101.6869),
    (3.14, 101.687),
    (3.5, 101.7),
    (52.3676, 4.9041),
    (0.0, 0.0),
]
_EDGE_CASE_COORDINATES = [
    (-0.0, 0.0),
    (10.0, 179.9),
    (10.0, -179.9),
    (90.0, 5.0),
    (-3.139, -78.3131),
]
_INVALID_COORDINATES = [(NAN, NAN), (999.0, 999.0), (INF, 0.0), (1.0, -INF)]
_TRANSFER_SIZES = [0, -1, 10**7, 10**8, 10**8 + 1, 10**9, 10**9 + 1, 6 * 10**9]
_SYSTEMS = ["crm", "books", "files", ""]
_DEPARTMENTS = ["Finance", "finance", "Depot", "Unlisted", ""]
_MALFORMED_FIELDS = [
    *[
        "2026-02-30",
        "2026-01-01 24:00:00",
        "2026-01-01T10:00:60",
        "0000-01-01",
        "01/02/2026",
    ],
    *[
        "2026-03-08T02:30:00.5",
        "2026-01-02",
        "2026-01-02 10:00:00.1234567",
        "2026-01-02 10:00",
    ],
    *[
        "nan",
        "n/a",
        "12,5",
        "5.",
        ".5",
        "+7",
        "-0",
        "1e3",
        " 8",
        "007",
        "24",
        "25",
        "",
        "٣",
    ],
    *["9223372036854775807", "9223372036854775808", "1.5d"],
]


def generate_adversarial_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    logins = [
        (3 * index + 1, *row)
        for index, row in enumerate(generator.many(generator.login, 2500))
    ]
    transactions = generator.many(generator.transaction, 1500)
    threat_labels = ["None", "None", "Brute Force", "Impossible Travel", "Other"]
    behavior_labels = ["Loyal", "Churner", "Occasional"]
    return {
        "auth_logs": logins,
        "login_labels": [
            (row_id, generator.choice(threat_labels)) for row_id in range(1, 8000, 4)
        ],
        "drill_logins": [generator.drill(drill_id) for drill_id in range(200)],
        "geoip_blocks": [generator.block(block_id) for block_id in range(40)],
        "access_logs": generator.many(generator.access, 2500),
        "hr_roster": [
            generator.employee(f"E{number}") for number in (*range(16), 90, 91)
        ],
        "department_scope": [
            ("Finance", "books"),
            ("Finance", "books"),
            ("Depot", "crm"),
            ("", ""),
        ],
        "transaction_history": transactions,
        "customer_profiles": [
            generator.profile(f"A{number}") for number in (*range(50), 90, 91)
        ],
        "account_labels": [
            (
                f"A{number}",
                generator.choice(behavior_labels),
                date(2026, 1, 1) + timedelta(number % 45),
            )
            for number in range(0, 70, 2)
        ],
        "csv_lines": [generator.line(line_id) for line_id in range(1200)],
        "portal_logins": [
            generator.portal_login(attempt_id) for attempt_id in range(1500)
        ],
        "feed_receipts": [generator.receipt(receipt_id) for receipt_id in range(1500)],
        "login_arrivals": [generator.arrival(*login[:2]) for login in logins[50:]],
    }


class _RowGenerator(random.Random):
    def many(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        rows += self.choices(rows, k=count // 20) + [rows[0]] * (count // 10)
        rows.append((None,) * len(rows[0]))
        self.shuffle(rows)
        return rows

    def holed(self, *values: object) -> tuple:
        return tuple(None if self.random() < 0.04 else value for value in values)

    def key(self, prefix: str, cardinality: int) -> str:
        if self.random() < 0.06:
            return self.choice(_EDGE_CASE_IDS)
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def nudged(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(microseconds=self.choice([0, 0, 0, 0, 1, -1]))

    def login(self) -> tuple:
        # The first base time falls in a DST gap (no 02:30); the third is just before a period boundary.
        base_time = self.choice(
            [
                datetime(2025, 3, 9, 2),
                datetime(2025, 3, 10, 2),
                datetime(2025, 11, 30, 23, 50),
            ]
        )
        minutes = self.randrange(20) if self.random() < 0.7 else 5 * self.randrange(900)
        ip_address = self.choice(
            [
                _IP_ADDRESSES[1],
                self.choice(_IP_ADDRESSES + _EDGE_CASE_IP_ADDRESSES),
                f"240.0.2.{self.randrange(120)}",
            ]
        )
        status = self.choice(["Success"] * 9 + ["Failed"] * 9 + ["failed", "Locked"])
        user_id = self.key("U", 25)
        if self.random() < 0.2:
            edge_index = self.randrange(120)
            user_id = f"V{edge_index // 2}"
            ip_address = f"240.0.3.{(edge_index + 1) // 2}"
            status = "Failed"
        return self.holed(
            self.nudged(base_time + timedelta(minutes=minutes)),
            user_id,
            ip_address,
            *self.choice(
                4 * _COORDINATES + _EDGE_CASE_COORDINATES + _INVALID_COORDINATES
            ),
            self.choice(["Ava", "ava", "Bel", ""]),
            self.choice(_TEXTS),
            self.choice(_TEXTS),
            status,
        )

    def portal_login(self, attempt_id: int) -> tuple:
        minutes = self.choice([0, 30, 60, 91, 121, 200])
        return attempt_id, *self.holed(
            self.nudged(datetime(2025, 3, 8, 23) + timedelta(minutes=minutes)),
            self.key("U", 900),
            self.key("240.1.0.", 250),
            self.choice(["spray", "spray", "Spray", ""]),
            self.choice(["Failed"] * 6 + ["Success", "Locked"]),
        )

    def receipt(self, receipt_id: int) -> tuple:
        arrival_time = datetime(2025, 3, 9, 1, 40) + timedelta(
            minutes=self.randrange(60)
        )
        arrival_time += timedelta(days=self.choice([0, 0, 1, 3]))
        event_time = self.nudged(
            arrival_time - timedelta(minutes=self.choice([0, 0, 1, 5, 900, -3]))
        )
        event_time = (
            self.nudged(datetime(1, 1, 2)) if self.random() < 0.02 else event_time
        )
        feed = self.choice(["logins", "logins", "Logins", "", "untimed"])
        return (
            receipt_id,
            feed,
            *self.holed(
                "host", None if feed == "untimed" else event_time, arrival_time
            ),
        )

    def arrival(self, row_id: int, event_time: datetime | None) -> tuple:
        delay = timedelta(minutes=self.choice([0, 0, 0, 1, 5, 30, 900, 4000, -3]))
        return row_id, *self.holed(
            self.nudged((event_time or datetime(2025, 3, 9)) + delay)
        )

    def drill(self, drill_id: int) -> tuple:
        login = self.login()
        threat = self.choice([None, "Brute Force", "Impossible Travel", "None"])
        return drill_id, f"S{self.randrange(12)}", *login[:5], login[8], threat

    def block(self, block_id: int) -> tuple:
        start_ip = 240 * 2**24 + 128 * self.choice([0, 1, 2, 3, 4, 127, 128, 399])
        end_ip = start_ip + self.choice([-5, 7, 9, 127, 127, 255, 20_000])
        return (
            block_id,
            start_ip,
            end_ip,
            *self.holed(
                *self.choice(2 * _COORDINATES + _INVALID_COORDINATES),
                "Ava",
                self.choice(_TEXTS),
            ),
        )

    def access(self) -> tuple:
        employee_id = self.key("E", 20)
        days = (
            self.randrange(40)
            if employee_id == "E3"
            else self.choice([self.randrange(300), self.randrange(5)])
        )
        timestamp = datetime(2025, 3, 7) + timedelta(
            days=days, minutes=30 * self.randrange(48)
        )
        size = self.choice(
            [int(self.lognormvariate(17.5, 1.4))] * 4 + [self.choice(_TRANSFER_SIZES)]
        )
        if employee_id in ("E1", "E2") and self.random() < 0.7:
            size = 15_000_000
        action = self.choice(
            ["Download", "Download", "Export", "Export", "View", "download", "Print"]
        )
        return self.holed(
            self.nudged(timestamp), employee_id, self.choice(_SYSTEMS), action, size
        )

    def employee(self, employee_id: str | None) -> tuple:
        shift = self.choice(
            [(9, 17), (9, 17), (22, 6), (0, 24), (8, 8), (None, 17), (9, None)]
        )
        job = self.choice(_DEPARTMENTS), self.choice(["Clerk", "Lead"])
        return employee_id, *self.holed(self.choice(_TEXTS), *job, *shift, "Low")

    def transaction(self) -> tuple:
        account_id = self.key("A", 60)
        last_day = (
            330 if account_id == "A0" else 330 - sum(map(ord, account_id)) * 37 % 150
        )
        days = self.choice(
            [
                day
                for day in range(max(last_day - 200, 0), last_day)
                if not 85 <= day < 125
            ]
        )
        timestamp = datetime(2025, 2, 1) + timedelta(
            days=days, hours=self.choice([0, 8, 14, 20])
        )
        amount = self.choice([round(self.lognormvariate(4, 1), 2)] * 8 + [10.0, -25.5])
        if self.random() < 0.04:
            amount = self.choice([NAN, INF, -INF, 0.0, 1e6, 1.234, -5000.0])
        transaction_type = self.choice(["Card", "Card", "Bill", ""])
        return self.holed(
            f"T{self.randrange(2500)}",
            account_id,
            self.nudged(timestamp),
            transaction_type,
            amount,
        )

    def profile(self, account_id: str) -> tuple:
        onboarding_date = date(2025, 1, 1) + timedelta(self.randrange(400))
        return account_id, *self.holed(
            self.choice(_TEXTS), self.choice(["Ads", "ads", ""]), onboarding_date
        )

    def line(self, line_id: int) -> tuple:
        feed, fields = self.choice(
            [
                ("logins", self.login()),
                ("access", self.access()),
                ("ledger", self.transaction()),
                (
                    "roster",
                    self.employee(
                        self.choice([None, self.key("E", 400), self.key("E", 9)])
                    ),
                ),
            ]
        )
        fields = [
            self.choice(_MALFORMED_FIELDS) if self.random() < 0.12 else field
            for field in fields
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        text = buffer.getvalue().removesuffix("\r\n")
        malformed_lines = [
            "",
            text + ",",
            text + text,
            text[: self.randrange(len(text))],
            f'x"{text}',
            text + " ",
        ]
        if self.random() < 0.2:
            text = self.choice(malformed_lines)
        return line_id, feed, f"{feed}/{line_id // 100}.csv", line_id % 100 + 1, text
