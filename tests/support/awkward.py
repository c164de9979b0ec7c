"""Generate small random tables that satisfy key constraints but are otherwise full of edge cases.

All names, numbers, addresses, notes and corrupted lines are synthetic. Where a table allows it,
the data is skewed so that one key holds about a third of the rows.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from wardline.operators.extract import HEADER
from wardline.sources.schemas import VALUE_COLUMNS

NAMES = (
    "Ash",
    " ash ",
    "ASH",
    "Asher",
    "Ashe",
    "Nash",
    "Zoë",
    "Zoe",
    "Zoe\u0308",
    "O'Dell",
    'O"Dell',
    "Lee|Roy",
    "Ann\t",
    "\u00a0Ann",
    "Two\r\nLines",
    "😀😀",
    "Ａ",
    "\\",
    "a,b",
    "",
    "  ",
    None,
)
NINOS = (
    *(f"QQ{number:06d}A" for number in range(25)),
    "qq 00 00 01 a",
    "QQ000002A\n",
    "QQ000003E",
    "QQ٠٠٠٠٠٤A",
    "UNKNOWN",
    " un known",
    "",
    " ",
    None,
)
GENDERS = ("M", " female ", "OTHER", "o", "x", "Unknown", "n/a", "male\t", "", None)
STREETS = (
    "1 Mill Rd",
    " 1 MILL RD ",
    "2 Mill Rd",
    "Flat 3|B",
    "NO ADDRESS GIVEN",
    " no address",
    "No addresses",
    "\tNO ADDRESS",
    "",
    " ",
    None,
)
POSTCODES = (
    "ZZ1 1ZZ",
    "zz11zz",
    " ZZ1 1ZZ ",
    "ZZ1  1ZZ",
    "Z9A 9ZZ",
    "Z99ZZ",
    "ZZ1 1ZZ\n",
    "ZZ1\t1ZZ",
    "1",
    "",
    " ",
    None,
)
NOTE_PARTS = (
    "fell",
    "FALLS",
    "rainfall",
    "fall_back",
    "fallén",
    "éfall",
    "fall2",
    "(fallen)",
    "confused",
    "Not \r\n coping",
    "not\u00a0coping",
    "not, coping",
    "unable\tto cope",
    "carer  stress",
    "a@b.example",
    "a@b.example@c.example",
    "x@y.z_w@v.u",
    "a@b",
    "@a.b",
    "a@.b",
    "07700900123",
    "0 7700 900 123",
    "+44 7700 900123",
    "+447700900123",
    "077009001234",
    "07700  900123",
    "1",
    '"',
    '""',
    "|",
    "\n",
    "\r\n",
    "\t",
    "£5",
    "\u2028",
    "\u0085",
    "\ufeff",
    "\\n",
    '"' * 300,
)
BIRTH_DATES = (
    datetime(1900, 1, 1),
    datetime(1912, 7, 1),
    datetime(1940, 2, 29),
    datetime(1948, 3, 3, 23, 59),
    datetime(1948, 3, 3),
    datetime(1956, 1, 1, 12),
    datetime(1957, 7, 2),
    datetime(1753, 1, 1),
    datetime(1930, 5, 5, 0, 0, 0, 1),
    datetime(999, 6, 7),
    datetime(2030, 1, 1),
    None,
)
AMOUNTS = (0, 1, -7, 1234567, 10**13, None)
NUMERIC_STRINGS = (
    "0",
    "-0",
    "7",
    " 7 ",
    "007",
    "34.99",
    "0.5",
    "-0.5",
    "-0.4",
    "2.50",
    "1.00",
    "0.49995",
    "1.",
    "0.00001",
    ".5",
    "+5",
    "1e3",
    "1,000",
    "\t7",
    "7\n",
    "٧",
    "2147483648",
    "-2147483648",
    "",
    "9223372036854775807",
    "9223372036854775808",
    "999999999999999999.4",
    "999999999999999999.5",
    "0" * 50 + "1",
    "0.4" + "9" * 50,
    "9" * 50,
    None,
)
TIMESTAMP_STRINGS = (
    "1950-01-31",
    " 1950-01-31 ",
    "1950-01-31 23:59:59",
    "1950-01-31 24:00:00",
    "2000-02-29",
    "1900-02-29",
    "1752-12-31",
    "1753-01-01",
    "9999-12-31",
    "1950-1-31",
    "1950-01-31T00:00:00",
    "31/01/1950",
    "2021-03-28 01:30:00",
    "",
    None,
)

# Candidate values for each field of a delivered line, as (common values, rare values).
_TEXT_FIELD = (
    ("Ash", "", '"a|b"', '"say ""hi"""', " é ", '""'),
    ('a"b', '"a"b', '"open', "a|b"),
)
_MONEY_FIELD = (
    ("", "0.00", "-12.5", '"7"', "9" * 16),
    ("9" * 17, "1.234", "1,000", " 1", "1."),
)
FILE_FIELDS = (
    (tuple(map(str, range(60))), ("", '"1"', " 1", "01")),
    *[_TEXT_FIELD] * 5,
    (
        ("29/02/2000", "01/01/0001", "10/10/1582"),
        ("", "29/02/1900", "1/1/2000", "01/01/0000"),
    ),
    _TEXT_FIELD,
    _MONEY_FIELD,
    _MONEY_FIELD,
    (("0", "3", "999999999"), ("", "-1", "1234567890", "٣")),
    (("M", "F", "O", '"X"'), ("m", "", "U")),
)
EVENT_KINDS = {
    "gp": ("gp_contact", "prescription", "diagnosis", "deficit"),
    "hospital": (
        "emergency_admission",
        "planned_admission",
        "ae_visit",
        "fall",
        "diagnosis",
    ),
    "social_care": ("care_package", "care_package", "assessment", "care_escalation"),
    "telecare": ("alarm", "Fall"),
}
CODES = (*(f"D{number:02d}" for number in range(20, 38)), "d21", "D21 ", "", None)
SCORES = (
    0.0,
    0.1,
    0.3,
    0.30000000000000004,
    0.7,
    0.8999999999999999,
    1.0,
    1.5,
    -1.0,
    None,
)
TEAMS = (
    "North",
    "north",
    "A/B=c%",
    "007",
    "unknown",
    "Zoë's: team",
    "",
    "\0",
    "x" * 300,
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.registered = [*range(-3, 110), 2**62]
        self.anybody = [*self.registered, 500, 501]

    def tables(self) -> dict[str, list[dict]]:
        child_tables = {
            table_name: [
                self.source_row(table_name, person_id)
                for person_id in self.sample(self.anybody, 100)
            ]
            for table_name in ("casenotes", "arrears", "address")
        }
        dependents = [
            self.source_row("dependents", self.person()) | {"id": n} for n in range(90)
        ]
        return child_tables | {
            "person": [
                self.source_row("person", person_id) for person_id in self.registered
            ],
            "dependents": dependents,
            "change_log": self.repeated(
                [self.change(3 * n, dependents) for n in range(1, 200)]
            ),
            "load_rows": [
                self.staged_row(seq) for seq in self.sample(range(-9, 2000), 600)
            ],
            "file_lines": [
                line for file_id in range(14) for line in self.file(file_id)
            ],
            "agency_records": [
                self.record(n) for n in self.sample(range(-9, 2000), 300)
            ],
            "care_events": self.repeated([self.event(n) for n in range(4000)]),
            "risk_scores": self.scores(),
            "areas": [self.area(area_id) for area_id in range(23)],
        }

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, common_value, *rare_values):
        return common_value if self.random() < 0.96 else self.choice(rare_values)

    def repeated(self, rows: list[dict]) -> list[dict]:
        duplicates = [self.skewed(rows) for _ in range(len(rows) // 4)]
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def person(self) -> int:
        return self.skewed([7, *self.anybody])

    def in_december(self) -> datetime:
        day = datetime(2025, 12, 18) + timedelta(days=self.randrange(15))
        return day + timedelta(microseconds=self.choice((0, -1, 10**9)))

    def birth(self) -> datetime | None:
        return self.choice(
            [self.choice(BIRTH_DATES), datetime(self.randrange(1925, 1962), 6, 15)]
        )

    def values(self, table_name: str) -> dict:
        choices = {
            "nino": NINOS,
            "gender": GENDERS,
            "dob": [self.birth()],
            "address_line_1": STREETS,
            "postcode": POSTCODES,
            "upn": [0, *range(-2, 150, 3), None, None, None],
            "age": (4, -1, 0, 110, 111, None),
            "case_notes": [self.note(), self.note(), " \r\n", None],
        }
        decimal_amounts = [amount and Decimal(amount) for amount in AMOUNTS]
        default_choices = decimal_amounts if table_name == "arrears" else NAMES
        return {
            c.name: self.skewed(choices.get(c.name, default_choices))
            for c in VALUE_COLUMNS[table_name]
        }

    def note(self) -> str:
        parts = self.choices(NOTE_PARTS, k=self.randrange(7))
        return "".join(part + self.choice(("", " ", " ", ". ")) for part in parts)

    def source_row(self, table_name: str, person_id: int) -> dict:
        extra_columns = {
            "person": {
                "ethnicity": self.choice(("E1", "E2", "unknown", "É", "", None))
            },
            "address": {"area_id": self.skewed([*range(25), None])},
        }
        old_timestamp = datetime(self.randrange(2020, 2026), 7, 1)
        tracking_columns = {
            "rv": self.randrange(650),
            "modified_at": self.choice(
                (self.in_december(), old_timestamp, old_timestamp, None)
            ),
        }
        row = (
            {"person_id": person_id}
            | self.values(table_name)
            | extra_columns.get(table_name, {})
            | tracking_columns
        )
        return (
            row | {"dob": datetime(1940, 1, 1)}
            if (table_name, person_id) == ("person", 7)
            else row
        )

    def change(self, version: int, dependents: list[dict]) -> dict:
        table_name = self.choice(list(VALUE_COLUMNS))
        op = self.choice("IUUD")
        dependent_id = None
        person_id = self.person()
        if table_name == "dependents":
            row = self.choice(dependents)
            person_id = row["person_id"]
            dependent_id = self.choice((row["id"], row["id"], 900, None))
        base_commit_time = datetime(2025, 12, 18) + timedelta(days=version // 40)
        return {
            "version": version,
            "table_name": table_name,
            "person_id": person_id,
            "dependent_id": self.mostly(dependent_id, 1),
            "op": op,
            "committed_at": base_commit_time
            + timedelta(microseconds=self.choice((0, -1, 10**9))),
            "old_row": (
                None if op == "I" else self.mostly(self.values(table_name), None)
            ),
        }

    def staged_row(self, load_seq: int) -> dict:
        table_name = self.choice(list(VALUE_COLUMNS))
        vals = []
        for column in VALUE_COLUMNS[table_name]:
            if column.limit:
                boundary_values = ("😀" * column.limit, " " * (column.limit + 1))
                vals.append(self.mostly(self.choice(GENDERS), *boundary_values))
            else:
                candidates = (
                    TIMESTAMP_STRINGS if column.name == "dob" else NUMERIC_STRINGS
                )
                vals.append(self.choice(self.choice((candidates, candidates[:3]))))
        return {
            "load_seq": load_seq,
            "table_name": self.mostly(table_name, "Person", "person ", ""),
            "person_id": self.mostly(self.skewed([300, *range(80, 150)]), None),
            "vals": self.mostly(vals, None, [], [*vals, "extra"]),
        }

    def file(self, file_id: int) -> list[dict]:
        header = HEADER.encode()
        first_line = self.choice(
            (header, b"\xef\xbb\xbf" + header, header + b"\r", header.lower())
        )
        n_data_lines = 150 if file_id == 0 else self.choice((0, 3, 40, 40))
        lines = dict(
            enumerate(
                [first_line, *(self.line() for _ in range(n_data_lines))], start=1
            )
        )
        if file_id == 1:
            lines[0] = lines.pop(1)
        metadata = {
            "file_id": file_id,
            "period_date": date(2025, self.choice((10, 11)), 30),
            "sent_at": datetime(2025, 11, self.choice((4, 5, 6))),
        }
        return [
            metadata | {"line_no": line_no, "raw_line": raw}
            for line_no, raw in lines.items()
        ]

    def line(self) -> bytes:
        text = "|".join(
            self.mostly(self.choice(common), *rare) for common, rare in FILE_FIELDS
        )
        raw = text.encode()
        malformed_lines = (
            text.encode("utf-16"),
            raw + b"\r",
            raw[:20],
            b"",
            b"\xed\xa0\x80",
            b'"|"',
        )
        return self.choice(malformed_lines) if self.random() < 0.1 else raw

    def record(self, record_id: int) -> dict:
        dob = self.choice(BIRTH_DATES)
        return {
            "record_id": record_id,
            "agency": self.choice(("a", "a1", "A", "")),
            "case_ref": self.choice(
                (str(self.randrange(150)), "1", "11", "", None, None, None)
            ),
            "nino": self.choice((self.skewed(NINOS), None, None)),
            "first_name": self.choice(NAMES),
            "surname": self.choice(NAMES),
            "dob": dob and dob.date(),
            "postcode": self.skewed(POSTCODES),
            "updated_at": self.choice((datetime(2024, 1, 1), self.in_december(), None)),
        }

    def event(self, event_id: int) -> dict:
        feed = self.choice(list(EVENT_KINDS))
        boundary_date = date(self.randrange(2019, 2027), self.choice((1, 7)), 1)
        event_date = boundary_date + timedelta(
            days=self.choice((0, -1, self.randrange(180), self.randrange(180)))
        )
        lag = timedelta(
            days=self.choice((0, 0, 1, 40, 400, -3)), seconds=self.choice((0, -1))
        )
        return {
            "event_id": event_id,
            "person_id": self.mostly(self.person(), None),
            "feed": feed,
            "kind": self.choice(EVENT_KINDS[feed]),
            "event_date": self.mostly(event_date, None),
            "recorded_at": datetime.combine(event_date, time()) + lag,
            "code": self.choice(CODES),
            "amount": self.choice((*range(-1, 11), 168, 169, 2**31 - 1, None)),
            "end_date": self.mostly(
                event_date + timedelta(days=self.choice((-2, 0, 3, 500))), None
            ),
        }

    def scores(self) -> list[dict]:
        month_starts = [
            date(2023 + offset // 12, offset % 12 + 1, 1) for offset in range(37)
        ]
        scoring_dates = [
            *self.sample(month_starts, 34),
            date(2024, 2, 29),
            date(2024, 8, 31),
        ]
        return [
            {"person_id": person_id, "as_of": as_of, "score": self.score()}
            for as_of in scoring_dates
            for person_id in self.sample(
                self.anybody, self.choice((1, 20, 21, 100, 100, 100))
            )
        ]

    def score(self) -> float | None:
        return self.mostly(
            self.choice((self.skewed(SCORES), self.random())), float("nan"), -0.0
        )

    def area(self, area_id: int) -> dict:
        return {
            "area_id": area_id,
            "district": self.choice(("East", "West", "unknown", "")),
            "team": self.choice(TEAMS),
            "visit_slots": self.choice((0, 1, 2, 5, -1)),
            "deprivation_score": self.choice(
                (Decimal(self.randrange(6)), Decimal("-0.5"), None)
            ),
        }
