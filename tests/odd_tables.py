"""Generate small input tables that cover edge cases such as nulls, duplicates and malformed values.

All people, companies, addresses and malformed responses are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.sources.schemas import TABLES, get_table_schema

HOT_COMPANY_ID = 7

CENTROIDS = {
    "02134": (42.35, -71.13),
    "02135": (42.35, -71.13),
    "01608": (42.26, -71.80),
    "03101": (42.99, -71.46),
    "10001": (40.75, -73.99),
    "99546": (51.90, 179.80),
    "99547": (51.95, -179.70),
    "99990": (89.90, 10.00),
    "99991": (89.80, -170.00),
    "96799": (-14.27, -170.70),
    "00000": (0.0, 0.0),
    "59001": (45.50, -109.50),
}
ZIPS = [
    *CENTROIDS,
    *["2134", "2134.0", " 02134 ", "1608"] * 3,
    "02134-1234",
    "N/A",
    "",
    ".0",
    None,
]
ZIPS += ["2134.0\n", "\t02134", "77777"]
BRANCH_ZIPS = ["2134.0", " 02135", "1608", "99546", "99990"]
PERCENTAGES = [
    *[1.5, 4.0, 15.0] * 4,
    120.0,
    0.0,
    -5.0,
    float("nan"),
    float("inf"),
    None,
]
INDUSTRIES = [
    "Retail, FOOD ,x",
    "Health,care",
    "Any,a.c",
    "Any,%",
    "food",
    "Retail, ",
    None,
]
CODES = [
    "food",
    "food, farm",
    " farm ,,food,farm",
    "Food",
    "food.drink",
    "care",
    "",
    " , ",
    None,
]
TARGET_TITLES = [
    "Facilities Manager, Plant Manager",
    'Director of Operations,"Head" of\r\nHousekeeping',
    "VP Operations,,VP Operations ",
    "Plant Manager",
    "manager, vp",
    "経理",
    " , ",
    None,
]
JOB_TITLES = [
    *["Facilities Manager", "Plant Manager", "Manager, Plant", "Director of Operations"]
    * 2,
    "Facilities Mgr",
    "Sr. Facility Manager",
    "general mgr facilities",
    " PLANT  MANAGER ",
    "Plânt Manager",
    "VP of Operation",
    "Software Engineer",
    "Operations " + " ".join(f"division{n}" for n in range(12)),
    "経理",
    "---",
    "",
    None,
]
STREETS = [
    *["100 Main St", "100 Main Street", "100 Oak St", "101 Main St", "100, Main St"],
    *["12A Harbor Rd", "12a Harbor Rd", "\u00a012A\u00a0Harbor Road", "12A\tHarbor Rd"],
    '5 Dock "B", rear\r\ndoor \\ ring twice\rthen wait\n',
    *["#9 Mill Ln ", "東 通り", "\u2003", "\t", " ", "", None],
]
COMPANY_NAMES = [
    "Acme Foods",
    " ACME FOODS ",
    "Acme  Foods",
    "Société Brie",
    "Zed & Sons",
    "",
    " ",
    None,
]
PERSON_NAMES = ["Ann Lee", " ann lee", "Bo Ünal", "BO ÜNAL", "Cy Poe", " ", None]
PHONES = [
    "(555) 010-0001",
    "555.010.0001",
    "+1 555 010 0001",
    "555-010-0002",
    "n/a",
    "",
    None,
]
FLAGS = [True, True, False, None]
RARE_FLAGS = [*[False] * 10, True, None]
START = datetime(2022, 11, 1, tzinfo=UTC)

ERROR_RESPONSES = [
    (400, '{"success":false,"error":"No such page.","statusCode":400}'),
    (400, '{ "statusCode" : 400, "other": [1], "success" : false }'),
    (400, '{"success":"false","statusCode":"400"}'),
    (400, '{"success":false,"statusCode":400} and more'),
    (401, '{"success":false,"error":"Expired.","statusCode":401}'),
    (200, '{"success":false,"error":"No such page.","statusCode":400}'),
    (200, '{"data":null}'),
    (200, '{"data":[]}'),
    (200, '{"data":"[]"}'),
    (200, '{"data":[]}{"data":[]}'),
    (200, '{"data":[]},7'),
    (200, "{'data':[]}"),
    (200, '[{"data":[]}]'),
    (200, '{"data":[1,null,{"company":"x","id":1.5},{"id":99999999999999999999}]}'),
    (200, '{"data":{"result":[]}}'),
    (200, '{"data":{"result":[null,{"data":[{"id":1}]}]}}'),
    (200, '{"data":{"result":[{"data":[]},{"data":[{"id":1}]}]}}'),
    (200, ""),
    (200, None),
    (502, "<html>Bad gateway</html>"),
    (None, '{"data":[{"id":1}]}'),
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the input table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(get_table_schema(table_name)))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]], leave_out=()) -> None:
    """Write all input tables except ``leave_out``. Those missing from ``tables`` are empty."""
    for name in TABLES.keys() - leave_out:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    write_tables(output_dir, _TableGenerator(seed).tables())


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        return {
            "targets": [self.target(n) for n in range(24)],
            "branches": [self.branch(n) for n in range(-2, 22)],
            "zip_centroids": [
                dict(zip=z, lat=lat, lon=lon) for z, (lat, lon) in CENTROIDS.items()
            ],
            "companies": [self.company(n) for n in range(-5, 60)],
            "contacts": self.with_copies([self.contact(n) for n in range(-20, 700)]),
            "profiles": [self.profile(n) for n in range(-20, 720) if n % 11],
            "profile_details": [self.details(n) for n in range(-20, 740, 3)],
            "intent_signals": self.with_copies([self.signal(n) for n in range(1500)]),
            "customer_sites": self.with_copies([self.site(n // 2) for n in range(160)]),
            "prospects": self.with_copies([self.prospect(n) for n in range(60)]),
            "account_list": [self.account(n) for n in range(250)],
            "company_lookups": [self.lookup(n) for n in range(60)],
            "saved_responses": [self.response(n) for n in range(900)],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows += self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.9 else self.pick(alternatives)

    def company_id(self):
        return self.pick(
            [HOT_COMPANY_ID, *self.random.sample([None, *range(-5, 63)], 2)]
        )

    def email(self):
        personal_email = f"p{self.random.randrange(600)}@x.example"
        return self.mostly(
            personal_email, "desk@x.example", " DESK@x.example", "", " ", None
        )

    def place(self) -> tuple[str | None, str | None]:
        """Return a (ZIP, street) pair. Half are PO boxes in one ZIP, to skew the blocking key."""
        box_id = "".join(
            self.random.choices("0123456789abcdef", k=self.pick([4, 6, 8, 10]))
        )
        return self.pick(
            [("2134", f"PO Box {box_id}"), (self.pick(ZIPS), self.pick(STREETS))]
        )

    def target(self, n: int) -> dict:
        return dict(
            target_id=n,
            region_id=self.mostly(n % 5, None, 9),
            pull_type=["MHA", "Intent", "MHA", "mha", None, "Intent", "MHA"][n % 7],
            industry=self.pick(["Retail,food", " Café ", "", None]),
            industry_codes=self.pick(CODES),
            titles=self.pick(TARGET_TITLES),
            pct=self.pick(PERCENTAGES),
            contacts_per_site=self.pick([1, 2, 3, 0, -1, None]),
        )

    def branch(self, n: int) -> dict:
        return dict(
            branch_id=n,
            region_id=self.mostly(n % 6, None),
            branch_zip=self.mostly(self.pick(BRANCH_ZIPS), *ZIPS),
            am_count=self.pick([*range(1, 12), 0, -2, None]),
        )

    def company(self, n: int) -> dict:
        if n == HOT_COMPANY_ID:
            return dict(
                self.company(0),
                company_id=n,
                country="US",
                hq_zip="2134",
                revenue=10**9,
            )
        return dict(
            company_id=n,
            company_name=self.pick(COMPANY_NAMES),
            industry_codes=self.pick(CODES),
            industry_keywords=self.pick(["Seafood, export", "care", "a.c", "", None]),
            country=self.mostly("US", "us", "CA", None),
            hq_zip=self.pick(ZIPS),
            revenue=self.pick([*[1_000_000, 5_000_000_000] * 4, 999_999, -1, None]),
            is_defunct=self.pick(RARE_FLAGS),
        )

    def contact(self, n: int) -> dict:
        level = self.pick(["manager", "director", "VP Level Exec"])
        return dict(
            contact_id=n,
            company_id=self.company_id(),
            full_name=self.pick([*PERSON_NAMES, *[f"Person {n}"] * 20]),
            email=self.email(),
            phone=self.pick(PHONES),
            job_title=self.pick(JOB_TITLES),
            department=self.mostly("Operations", "operations", None),
            management_level=self.mostly(level, "Manager", "", None),
            accuracy_score=self.mostly(85, 84, 99, None),
            country=self.mostly("US", "US ", None),
            zip=self.pick(ZIPS),
            has_email=self.pick(FLAGS),
            has_mobile_phone=self.pick(FLAGS),
        )

    def profile(self, n: int) -> dict:
        zip_code, street = self.place()
        job = dict(
            company_name='The "A" Co', job_title=None, from_year=2001, to_year=None
        )
        reprs = [
            "{'id': 7, 'name': 'A'}",
            "{'name': 'id', 'id':\t007}",
            "{'id': None}",
            "nan",
        ]
        flag_columns = [
            name for name, dtype in TABLES["profiles"].items() if dtype == "boolean"
        ]
        return dict(
            contact_id=n,
            company_id=self.company_id(),
            email=self.email(),
            phone=self.pick(PHONES),
            job_title=self.pick(JOB_TITLES),
            street=street,
            zip=zip_code,
            person_has_moved=self.pick(["Yes", "No", None]),
            employment_history=self.pick([[job, job], [None], [], None]),
            company_name=self.pick([*COMPANY_NAMES, '""', "\\", "null"]),
            company_description_list=self.pick([['a "b",\n\\c', "", None], [], None]),
            company_text=self.pick([*reprs, "{'id': 99999999999999999999}", None]),
            **{flag: self.pick(RARE_FLAGS) for flag in flag_columns},
        )

    def details(self, n: int) -> dict:
        codes = [[dict(id="0042", name='a "b",\n')], [None], [], None]
        return dict(
            contact_id=n, metro_area=f" Área {n}", company_sic_codes=codes[n % 4]
        )

    def signal(self, n: int) -> dict:
        day = date(2022, 8, 19) + timedelta(days=self.random.randrange(76))
        delay = timedelta(
            hours=self.pick([0, 72, 96]), microseconds=self.pick([0, 0, 1, -1])
        )
        topic = self.pick(["Commercial Pest Control", "Office Pest Control"])
        return dict(
            signal_id=n,
            company_id=self.company_id(),
            topic=self.mostly(topic, topic.upper(), "", None),
            signal_score=self.mostly(self.pick([80, 90, 100]), 79, None),
            audience_strength=self.mostly(self.pick("AB"), "a", "C", None),
            signal_date=self.mostly(day, day, None),
            published_at=datetime(day.year, day.month, day.day, tzinfo=UTC) + delay,
        )

    def site(self, n: int) -> dict:
        columns = ("service_zip", "service_address", "billing_zip", "billing_address")
        return dict(
            zip(columns, (*self.place(), *self.place()), strict=True), customer_id=n
        )

    def prospect(self, n: int) -> dict:
        return dict(zip(("zip", "street"), self.place(), strict=True), prospect_id=n)

    def account(self, n: int) -> dict:
        broad_filters = dict(
            radius_miles=self.pick([0, 10, 50, 300, 20_000, -1]),
            zip=self.pick(ZIPS),
            industry_codes=self.pick(CODES),
            titles=self.pick(TARGET_TITLES),
        )
        narrow_filters = dict(
            company_name=self.pick(COMPANY_NAMES),
            email=self.pick([self.email(), "Desk@x.example "]),
            phone=self.pick(PHONES),
            full_name=self.pick(PERSON_NAMES),
        )
        filters = {
            name: value
            for name, value in broad_filters.items()
            if self.random.random() < 0.5
        }
        filters |= {
            name: value
            for name, value in narrow_filters.items()
            if self.random.random() < 0.2
        }
        return dict(filters, list_row_id=n)

    def lookup(self, n: int) -> dict:
        names = [*COMPANY_NAMES, "Acme Fods", "Zed and Sons", "Unknown"]
        return dict(
            row_num=n, company_name=self.pick(names), industry=self.pick(INDUSTRIES)
        )

    def record(self) -> dict:
        zip_code, street = self.place()
        fields = dict(
            id=self.mostly(self.random.randrange(400), "x", 2.5, None),
            name=self.pick(COMPANY_NAMES),
            firstName=self.pick(PERSON_NAMES),
            jobTitle=self.pick(JOB_TITLES),
            hasEmail=self.pick(FLAGS),
            hasMobilePhone=self.pick(FLAGS),
            company=self.mostly({"id": self.company_id()}, {}, None),
            companyId=self.company_id(),
            topic="Office Pest Control",
            signalScore=self.mostly(90, None),
            signalDate=self.pick(
                ["2022-09-01", "2022-02-30", "2022-9-1", "2022-09-01T10", "soon"]
            ),
            street=street,
            zipCode=self.pick([zip_code, 2134, 2134.0]),
            directPhoneDoNotCall=self.pick(FLAGS),
        )
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.95
        }

    def response(self, n: int) -> dict:
        endpoint = self.pick(
            [*["contact_search", "enrich"] * 3, "intent_search", "company_search"]
        )
        records = [self.record() for _ in range(self.random.randrange(5))]
        data = {"result": [{"data": records}]} if endpoint == "enrich" else records
        body = json.dumps(
            {"data": data}, indent=self.pick([None, 1]), ensure_ascii=n % 2 == 0
        )
        outcomes = [
            *[(200, body)] * 5,
            (200, body[:-1]),
            *self.random.sample(ERROR_RESPONSES, 3),
        ]
        status, body = self.pick(outcomes)
        return dict(
            response_id=n,
            endpoint=endpoint,
            branch_id=self.mostly(n % 4, None),
            target_id=self.mostly(n % 4 + 5 * self.random.randrange(3), 99, None),
            page=self.pick([0, 1, None]),
            fetched_at=START + timedelta(minutes=20 * self.random.randrange(12)),
            status_code=status,
            body=body,
        )
