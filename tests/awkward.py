"""Generate a small random site dataset with key collisions and boundary values.

All addresses, names and card tokens are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pledgelake.schema import TABLES
from pledgelake.sources.journal import ACTIONS, ROW_INSERT_TARGETS, journal_field

TODAY = date(2025, 6, 1)

EMAILS = [
    *(f"user{i}@example.com" for i in range(36)),
    "USER1@example.com",
    " user1@example.com ",
    "User2@example.com",
    "",
    " ",
    "é@example.com",
    "É@example.com",
    "é@example.com",
    "\U0001f600@example.com",
    "￮@example.com",
    "pipe|1",
    'quote",\n@example.com',
    "long" * 13 + "@example.com",
]
TYPES = ["Tabletop", "Tabletop", "Gadgets", "Gadgets", "tabletop", "", "Comics "]
TIERS = ["basic", "Basic", "plus", "", "twenty characters ..   ", "\U0001f600" * 21]
TEXTS = ["", " padded ", "O'Hara, Jr", "line\r\nbreak", "x" * 51, "\U0001f389 party"]
CARDS = ["", "", *(f"card-{i}" for i in range(70)), "card-" + "9" * 15]
IDS = [*range(-2, 44), 2**40, 2**40 + 1]
STAFF = [0, 1, 2, 3, 2**33]
MONEY = [Decimal(text) for text in "0.01 9.99 10 10 20 50 500 750 1499.99".split()]
GOALS = [
    Decimal(text)
    for text in ("0.01", "30", "100", "1000", "3000", "9999999999999999.99")
]
DEADLINE_OFFSETS = [
    -400,
    -200,
    -121,
    -120,
    -92,
    -91,
    -90,
    -62,
    -45,
    -31,
    -30,
    -30,
    -9,
    -5,
    -1,
    -1,
    0,
    1,
]
REQUEST_OFFSETS = [-1, 0, 1, 1, 30, 90, 90, 91, 91, 400]
# Covers the hours skipped and repeated by North American daylight saving transitions.
TIMESTAMPS = [datetime(2025, 3, 9, 2), datetime(2024, 11, 3, 1), datetime(2025, 5, 1)]


def generate_edge_case_site(seed: int, num_writes: int = 2500) -> dict[str, list[dict]]:
    """Generate rows for all tables. Primary keys and checks hold, but foreign keys may not."""
    rng = random.Random(seed)
    pick = rng.choice

    def sample_distinct(values, fraction):
        return [value for value in dict.fromkeys(values) if rng.random() < fraction]

    def jitter_date(day, offsets):
        return day + timedelta(days=pick(offsets))

    def make_timestamp():
        return pick(TIMESTAMPS) + timedelta(
            days=pick([0, 0, 14]),
            minutes=30 * rng.randrange(5),
            microseconds=pick([0, 0, 1, 500]),
        )

    def make_user(email):
        cc1 = pick(CARDS)
        cc2 = pick([None, pick(CARDS)])
        return {
            "email": email,
            "name": pick(TEXTS),
            "cc1": cc1,
            "cc2": None if cc2 == cc1 else cc2,
        }

    def make_address(email):
        country = pick(["North", "north", "South", ""])
        return dict(
            email=email, street=pick(TEXTS), num="1", zip=pick(TEXTS), country=country
        )

    def make_project(pid):
        deadline = jitter_date(TODAY, DEADLINE_OFFSETS)
        return {
            "id": pid,
            "email": pick(EMAILS[:6] + EMAILS[-8:]),
            "ptype": pick(TYPES),
            "created": jitter_date(deadline, [0, -1, -20, -40]),
            "name": pick(TEXTS),
            "deadline": deadline,
            "goal": pick(GOALS),
        }

    projects = {pid: make_project(pid) for pid in IDS}

    def make_pledge(email, pid):
        project = projects[pid]
        return {
            "email": email,
            "name": pick(TIERS),
            "id": pid,
            "backing": jitter_date(
                project[pick(["created", "deadline"])], [-1, 0, 0, 0, 1]
            ),
            "request": (
                jitter_date(project["deadline"], REQUEST_OFFSETS)
                if EMAILS.index(email) % 2
                else None
            ),
            "amount": pick(MONEY),
        }

    def make_refund(pledge):
        return {
            "email": pledge["email"],
            "pid": pledge["id"],
            "eid": pick(STAFF),
            "decided": jitter_date(
                pledge["request"] or pledge["backing"], [-1, 0, 1, 30]
            ),
            "accepted": pick([True, False]),
        }

    backer_emails = sample_distinct(EMAILS, 0.7)
    backs = [
        make_pledge(email, pid)
        for pid in IDS
        for email in sample_distinct(backer_emails, pick([0, 0.1, 0.3, 0.6, 0.6]))
    ]
    for pid in sample_distinct(IDS, 0.4):
        total = sum(row["amount"] for row in backs if row["id"] == pid)
        projects[pid]["goal"] = (total + pick([0, MONEY[0]])) or MONEY[0]
    site = {
        "employees": [
            dict(id=eid, name=pick(TEXTS), salary=pick(MONEY)) for eid in STAFF[1:]
        ],
        "project_types": [
            dict(name=name, id=pick(STAFF)) for name in sample_distinct(TYPES, 0.9)
        ],
        "users": [make_user(email) for email in sample_distinct(EMAILS, 0.9)],
        "verifies": [
            dict(
                email=email,
                id=pick(STAFF),
                verified=jitter_date(TODAY, [-600, -600, -31, 0, 1]),
            )
            for email in sample_distinct(EMAILS, 0.6)
        ],
        "backers": [make_address(email) for email in sample_distinct(EMAILS, 0.8)],
        "creators": [
            dict(email=email, country="North") for email in sample_distinct(EMAILS, 0.6)
        ],
        "projects": [projects[pid] for pid in sample_distinct(IDS, 0.9)],
        "updates": [
            dict(posted=posted, id=pid, message=pick(TEXTS))
            for posted, pid in sample_distinct(
                [(make_timestamp(), pick(IDS)) for _ in range(120)], 1
            )
        ],
        "rewards": [
            dict(name=name, id=pid, min_amt=pick(MONEY[:6]))
            for pid in sample_distinct(IDS, 0.85)
            for name in sample_distinct(TIERS, 0.8)
        ],
        "backs": backs,
        "refunds": [
            make_refund(row)
            for row in backs
            if rng.random() < (0.3 if row["request"] else 0.02)
        ],
    }

    emails = EMAILS + [f"new{i}@example.com" for i in range(25)]
    ids = IDS + list(range(100, 125))

    def make_submission(seq):
        action = pick(
            [*ACTIONS, *["add_pledge", "delete"] * 3, "ADD_USER", "ping", None]
        )
        pledge = make_pledge(pick(EMAILS), pick(IDS))
        if action != "add_pledge" and rng.random() < 0.9:
            existing = pick(backs[: pick([10, len(backs)])])
            pledge = {
                **make_pledge(existing["email"], existing["id"]),
                "decided": make_refund(existing)["decided"],
            }
        fields = {
            **make_project(0),
            **make_user(None),
            **make_address(None),
            **make_refund(pledge),
            **pledge,
            "cc2": pick([None, "", pick(CARDS)]),
            "target": pick([*TABLES, "Users"]),
            "kind": pick(["BACKER", "CREATOR", "BOTH", "BOTH", "both"]),
            "eid": pick([*STAFF, *STAFF, 7, 8, rng.randrange(40)]),
            "salary": pick([*MONEY, 0, -1]),
            "amount": pick([*MONEY, 0, -1]),
            "goal": pick([*GOALS, 0]),
            "verified": TODAY,
            "posted": make_timestamp(),
            "message": pick(TEXTS),
            "names": [
                pick([*TIERS, *TIERS, None]) for _ in range(pick([0, 1, 1, 2, 2]))
            ],
            "amounts": [pick([*MONEY, 0, None]) for _ in range(pick([0, 1, 2, 3, 3]))],
            "new_key": pick([*TYPES, *TEXTS] if action == "rekey_type" else emails),
            "new_pid": pick(ids),
        }
        if action in ("add_user", "add_verification", "edit_user", "rekey_user"):
            fields["email"] = pick(emails)
        elif (
            action in ("add_type", "rekey_type") or fields["target"] == "project_types"
        ):
            fields["name"] = pick([*TYPES, *TEXTS])
        elif action in ("add_project", "edit_project", "rekey_project", "add_update"):
            fields.update(
                pid=pick(ids), deadline=jitter_date(fields["deadline"], [0, 0, -1])
            )
        elif action == "delete" and fields["target"] in TABLES:
            target_row = pick(site[fields["target"]])
            fields.update(
                {
                    journal_field(fields["target"], name): target_row[name]
                    for name in target_row
                }
            )
        elif rng.random() < 0.2:
            fields.update(pick([{"email": pick(emails)}, {"pid": pick(ids)}]))
        with_nulls = {
            name: None if rng.random() < 0.03 else value
            for name, value in fields.items()
        }
        return {**with_nulls, "seq": seq, "sent": make_timestamp(), "action": action}

    submissions = [
        make_submission(seq)
        for seq in rng.sample(range(-50, 10 * num_writes), num_writes)
    ]
    # Key changes that share a key within a batch all fail, so keep only a few.
    submissions = [
        row
        for row in submissions
        if "rekey" not in (row["action"] or "") or rng.random() < 0.3
    ]
    submissions += rng.sample(submissions, num_writes // 20)
    rng.shuffle(submissions)

    def make_row_insert(seq):
        fields = {
            **make_project(0),
            **make_user(None),
            **make_address(pick(EMAILS)),
            "pid": pick(IDS),
        }
        fields.update(
            target=pick([*ROW_INSERT_TARGETS * 4, "backs"]), min_amt=pick([*MONEY, 0])
        )
        fields.update(
            pick([{"name": pick(TIERS)}, {"zip": "123456  "}, {"cc2": pick(CARDS[:3])}])
        )
        with_nulls = {
            name: None if rng.random() < 0.02 else value
            for name, value in fields.items()
        }
        return {**with_nulls, "seq": seq}

    row_inserts = [make_row_insert(seq) for seq in rng.sample(range(-50, 5000), 900)]

    def make_export_row(table, row):
        fields = {
            "table_name": table,
            **{journal_field(table, name): row[name] for name in row},
        }
        faults = [
            {pick(list(fields)): None},
            {"cc2": row.get("cc1"), "table_name": table.upper()},
        ]
        faults += [
            dict.fromkeys(["salary", "min_amt", "amount"], 0) | {"created": TODAY}
        ]
        return fields | pick([{"cc2": row.get("cc1")}, *faults, *[{}] * 30])

    stored_rows = [
        (table, row) for table, rows in site.items() for row in rows * pick([2, 2, 3])
    ]
    export_rows = [
        make_export_row(table, row)
        for table, row in rng.sample(stored_rows, len(stored_rows) * 3 // 4)
    ]
    return {
        **site,
        "submissions": submissions,
        "row_inserts": row_inserts + row_inserts[::20],
        "raw_export": [
            {"row_id": 3 * index - 7, **row} for index, row in enumerate(export_rows)
        ],
    }
