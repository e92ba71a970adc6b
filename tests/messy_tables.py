"""Generate small input tables in which nearly every row is an edge case.

Values are sampled from short lists of edge cases, so nulls, ties, duplicates and near-duplicates
often occur together. All data is synthetic, including the malformed response bodies.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from rotunda.sources.rosters import MEMBER_COLUMNS
from tests.rows import append_rows, row

MISSING = object()

STATE_SESSIONS = [
    ("XA", "20212022"),
    ("XA", "20232024"),
    ("XA", "20232024x2"),
    ("XB", "20212022"),
]
BILL_NUMBERS = ["AB1", "AB 1", " AB 2 ", "ab 2", "AB\t3", "AB10", "SB 4", "", " ", None]
BILL_NUMBERS += [f"SB {number}" for number in range(5, 17)]
PERSON_NAMES = [
    "Ash Lee",
    "ash  lee ",
    "Ash Le",
    "Bo",
    "B",
    "Zoë Ng",
    "Zoë Ng",
    "𝒜sh Lee",
    "",
    None,
]
PERSON_NAMES += ['Cy "C" O\'Day, Jr.', "Di", "Ed", "Flo", "Ｇus", "Hal Ivo"]
PERSON_IDS = [*(f"person/{number}" for number in range(14)), "Person/1", "", None]
PARTIES = ["Meadow", "Granite", "granite", "", None]
STANCES = [
    "support",
    " SUPPORT ",
    "oppose",
    "Oppose",
    "neutral",
    "tbd",
    "support\t",
    "",
    None,
]
CHAMBERS = ["lower", "upper"]
COMMITTEES = [
    "Natural Resources",
    "Natural Resources ",
    "Energy, Water",
    "Air",
    "Budget",
    None,
]
COMMITTEE_ALLOWLIST = [
    ("Natural Resources", "lower"),
    ("Air", "lower"),
    ("Energy, Water", "upper"),
]
BILL_TEXTS = [
    "Clean energy.",
    "Climate bonds.",
    "Fee remission.",
    "A zero-emission bus fleet",
    "",
    None,
]
BILL_TEXTS += [
    "energy, ENERGY and bioenergy fleet",
    "clim",
    "ate",
    "CLİMATE",
    'Taxes "é"\r\n\\ 𝒜',
]
BILL_TEXTS += [
    "Air pollution: greenhouse fleet.",
    "School rental clinic",
    "écoenvironment",
]
DATES = [
    "2023-01-31",
    "2023-07-30",
    "2023-07-29",
    "2024-02-29",
    "2023-02-29",
    "0000-00-00",
]
DATES += ["", None, "2023-1-5", "2023-03-01 ", "2023-03-01\n", "2021-12-01"]
ADDRESSES = ["1 O'Neil St (A+B), #2", "Hall*! ~é\n100%", " ", "N/A", "", "0"]
IMAGE_URLS = [
    "https://a.assembly.example.org/https://assembly.example.org/p",
    "assembly.example.org",
]
IMAGE_URLS += ["https://ASSEMBLY.example.org/p.jpg", "", "null"]
INVALID_RESPONSE_BODIES = [
    None,
    "",
    "<html>Back soon</html>",
    "[]",
    "null",
    "{}",
    '{"detail":"no"}',
    "{} {}",
]

# Both timestamps are edge cases: midnight, and the hour skipped by daylight saving time.
BASE_TIMESTAMP = datetime(2026, 9, 21)
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
MICROSECOND_OFFSETS = [
    -1_000_000,
    -999_999,
    -400_000,
    -1,
    0,
    0,
    1,
    120_000,
    600_000,
    1_000_000,
]
DAY_OFFSETS = [-900, -395, -365, -69, -30, -14, -7, 0, 0, 1, 7, 14, 21, 30, 320]


def write_messy_tables(data_dir: Path, seed: int) -> None:
    generator = _RowGenerator(seed)
    row_counts = {"masterlist_responses": 22, "roster_files": 22, "committee_pages": 60}
    row_counts |= {"bill_batches": 60, "summary_searches": 200, "bill_versions": 400}
    row_counts |= {"sponsorships": 900, "legislators": 70, "committee_seats": 250}
    row_counts |= {"roll_calls": 140, "bill_positions": 120}
    for table_name, n_rows in row_counts.items():
        rows = [
            row(table_name, **generator.scope(), **getattr(generator, table_name)())
            for _ in range(n_rows)
        ]
        if table_name not in ("legislators", "bill_positions"):
            rows += generator.choices(rows, k=n_rows // 6)
        generator.shuffle(rows)
        append_rows(data_dir, table_name, *rows[::2])
        append_rows(data_dir, table_name, *rows[1::2])
    allowlist_rows = [
        {"committee_name": name, "chamber": chamber}
        for name, chamber in COMMITTEE_ALLOWLIST
    ]
    append_rows(data_dir, "committee_allowlist", *allowlist_rows)


class _RowGenerator(Random):
    """Random row generator. Each method named after a table generates one row for it."""

    def pick(self, **options: list) -> dict:
        sampled = {name: self.choice(values) for name, values in options.items()}
        return {name: value for name, value in sampled.items() if value is not MISSING}

    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.randint(0, max_size))]

    def scope(self) -> dict:
        return dict(zip(("state", "session"), self.choice(STATE_SESSIONS)))

    def moment(self) -> datetime:
        return DST_GAP_TIMESTAMP + timedelta(
            self.choice(DAY_OFFSETS), 0, self.choice([0, 0, 0, 1, 120_000])
        )

    def response(self, payload: dict | str) -> dict:
        if isinstance(payload, dict):
            json_options = {
                "ensure_ascii": self.random() < 0.5,
                "indent": self.choice([None, 1]),
            }
            body = json.dumps(payload, **json_options)
            invalid_bodies = [
                *INVALID_RESPONSE_BODIES,
                body[:-1],
                body[: len(body) // 2],
                f"{body}}}",
                f"[{body}]",
            ]
        else:
            body = payload
            invalid_bodies = [
                *INVALID_RESPONSE_BODIES,
                f"\n{payload}",
                "id,names\n1,Ash",
            ]
        base_time = self.choice([BASE_TIMESTAMP, BASE_TIMESTAMP, DST_GAP_TIMESTAMP])
        return {
            "fetched_at": base_time
            + timedelta(microseconds=self.choice(MICROSECOND_OFFSETS)),
            "http_status": self.choice([200] * 24 + [206, 304, 400, 429, 503, None]),
            "body": body if self.random() < 0.88 else self.choice(invalid_bodies),
        }

    def bill(self, statuses: list) -> dict:
        text_fields = {
            "title": BILL_TEXTS,
            "description": BILL_TEXTS,
            "last_action": BILL_TEXTS,
        }
        bill_ids = [*range(1, 25), 2**62 + 1, None]
        return self.pick(
            bill_id=bill_ids,
            number=BILL_NUMBERS,
            status=statuses,
            last_action_date=DATES,
            **text_fields,
        )

    def masterlist_responses(self) -> dict:
        statuses = [
            4,
            4,
            4,
            "4",
            4.0,
            "4.0",
            1,
            "2",
            None,
            MISSING,
            "NaN",
            "4d",
            "passed",
            "",
        ]
        extra_fields = {
            "cost": [1, 2.5, None, MISSING],
            "Cost": [7, MISSING],
            "flag": [True, None, MISSING],
        }
        extra_fields |= {
            "mixed": [1, "1", False],
            "void": [None, MISSING],
            "prior": [1, MISSING],
        }
        entries = self.some(lambda: self.bill(statuses) | self.pick(**extra_fields), 60)
        metadata = self.pick(
            session_id=[5, None], special=[0, 1, 2, MISSING], sine_die=[0, 1, None]
        )
        non_bill_entries = self.pick(
            session=[metadata, metadata, MISSING], gap=[None, 3, MISSING]
        )
        masterlist = non_bill_entries | {
            str(index): entry for index, entry in enumerate(entries)
        }
        return self.response(self.pick(masterlist=[masterlist] * 12 + [{}, [], None]))

    def member(self) -> dict:
        return self.pick(
            name=PERSON_NAMES,
            current_party=PARTIES,
            current_district=["07", "12A", "0", "", None],
            current_chamber=[*CHAMBERS, None],
            gender=["Female", "Male", "NA", None],
            email=[
                "a@example.org",
                " A@example.org ",
                "b@example.org",
                " ",
                "",
                *[None] * 30,
            ],
            birth_date=DATES,
            image=IMAGE_URLS,
            district_address=ADDRESSES,
            district_voice=["555-0100", "#N/A N/A", ' "', None],
        )

    def roster_files(self) -> dict:
        header = [
            name for name in (*MEMBER_COLUMNS, "bio, short") if self.random() < 0.93
        ]
        self.shuffle(header)
        unchanged_member = {"id": "person/1", "name": "Bo", "current_party": None}
        unchanged_member |= {"current_district": "07", "current_chamber": "lower"}
        buffer = io.StringIO()
        line_ending = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.DictWriter(
            buffer, header, "x", "ignore", lineterminator=line_ending, quoting=quoting
        )
        writer.writeheader()
        for member in self.some(self.member, 14):
            writer.writerow(
                member
                | (
                    unchanged_member
                    if self.random() < 0.2
                    else self.pick(id=PERSON_IDS)
                )
            )
            buffer.write(self.choice(["", "", line_ending]))
        return self.response(
            buffer.getvalue().removesuffix(self.choice(["", line_ending]))
        )

    def committee_pages(self) -> dict:
        def generate_membership() -> dict:
            person = self.pick(name=[*PERSON_NAMES, MISSING])
            return self.pick(
                person=[person] * 40 + [None, MISSING], role=["chair", None, MISSING]
            )

        def generate_committee() -> dict:
            return self.pick(
                name=COMMITTEES,
                memberships=[self.some(generate_membership, 8)] * 6 + [MISSING],
            )

        pagination = self.pick(max_page=[1, 2, 3, None, MISSING])
        results = [self.some(generate_committee, 9)] * 15 + [MISSING]
        page = self.pick(results=results, pagination=[pagination, None])
        return self.response(page) | self.pick(
            chamber=CHAMBERS, page=[0, 1, 1, 1, 2, 2, 3, 4]
        )

    def bill_batches(self) -> dict:
        def generate_sponsor() -> dict:
            role = self.pick(
                title=["Senator", MISSING], district=[7, "07", None, MISSING]
            )
            person = self.pick(
                id=PERSON_IDS,
                name=PERSON_NAMES,
                party=PARTIES,
                current_role=[role] * 40 + [None, MISSING],
            )
            person_options = [person] * 40 + [{}, None, MISSING]
            return self.pick(person=person_options, primary=[True, False, MISSING])

        def generate_result() -> dict:
            sponsor_options = [self.some(generate_sponsor, 8)] * 8 + [MISSING]
            return self.pick(
                id=["bill/1", MISSING],
                identifier=BILL_NUMBERS,
                sponsorships=sponsor_options,
            )

        return self.response({"results": self.some(generate_result, 5)}) | self.pick(
            batch_id=range(9)
        )

    def summary_searches(self) -> dict:
        search_text = self.choice(BILL_NUMBERS)
        bill_numbers = [search_text, search_text, self.choice(BILL_NUMBERS), MISSING]
        hits = self.some(
            lambda: self.pick(
                billNumber=bill_numbers, aiSummary=[*BILL_TEXTS, " ", MISSING]
            ),
            3,
        )
        return self.response({"bills": hits}) | {"search_text": search_text}

    def bill_versions(self) -> dict:
        statuses = [4.0] * 6 + [
            1.0,
            1.0,
            2.0,
            3.0,
            6.0,
            0.0,
            float("nan"),
            float("inf"),
            None,
        ]
        loaded_at = self.choice(
            [self.moment(), datetime(2024, 4, 1), datetime(2016, 5, 5)]
        )
        return self.bill(statuses) | {"seen_at": self.moment(), "loaded_at": loaded_at}

    def sponsorships(self) -> dict:
        person = self.pick(
            ocd_person_id=PERSON_IDS, sponsor_name=PERSON_NAMES, party=PARTIES
        )
        primary_flags = [True, False, False, None]
        bill = self.pick(
            bill_number=BILL_NUMBERS, ocd_bill_id=BILL_NUMBERS, is_primary=primary_flags
        )
        return person | bill | {"seen_at": self.moment()}

    def legislators(self) -> dict:
        return self.member() | self.pick(ocd_person_id=PERSON_IDS)

    def committee_seats(self) -> dict:
        return self.pick(
            chamber=CHAMBERS, committee_name=COMMITTEES, member_name=PERSON_NAMES
        )

    def roll_calls(self) -> dict:
        choices = ["yes", "yes", "yes", "no", "no", "no", "absent", "YES", None]
        votes = self.some(
            lambda: self.pick(ocd_person_id=PERSON_IDS, choice=choices), 20
        )
        return self.pick(
            bill_number=BILL_NUMBERS,
            chamber=[*CHAMBERS, None],
            motion=["passage", "passage", "amendment", None],
            voted_at=[self.moment(), DST_GAP_TIMESTAMP, None],
            votes=[votes] * 8 + [[*votes, None], None],
        )

    def bill_positions(self) -> dict:
        return self.pick(
            bill_number=[*BILL_NUMBERS, "AB-1"],
            is_climate=[True, False, None],
            stance=STANCES,
            entered_at=[self.moment(), DST_GAP_TIMESTAMP, None],
        )
