"""Random edge-case tables that violate every data quality expectation except the declared keys.

All content, including the deliberately malformed JSON and SQL, is synthetic. Any optional value can be null,
most tables are skewed with a third of their rows on one hot key, record versions differ in every column, and
values fall on type limits and job cutoff dates.
"""

import json
from datetime import datetime, timedelta
from random import Random

from revloom.sources import picklists

NAMES = [
    "",
    " ",
    "Acme",
    "acme ",
    'A "B", C',
    "a\nb",
    "a\r\nb\r",
    "a\\b\\",
    "#1",
    "Süd 北 📈",
    "￮",
    "NULL",
]
MONEY = "0 0.01 -0.01 0.50 -2.50 100 100 -700 100000 100000.01 333333.33 9999999999999999.99".split()
DAYS = """
    0001-01-01 1969-12-31 2019-11-15 2019-12-31 2020-01-01 2020-02-29 2021-03-31 2022-07-01
    2023-01-31 2023-12-31 2024-01-01 2024-02-01 2024-09-30 2024-10-01 2024-11-01 2024-11-30
    2024-12-01 2024-12-31 2025-01-01 2025-02-11 2099-12-31 9999-12-31
""".split()
CHANGE_DAYS = """
    2021-05-05 2023-12-31 2024-06-30 2024-11-26 2024-11-27 2024-11-28 2024-11-30 2024-12-01
    2024-12-12 2024-12-13 2024-12-15 2024-12-16 2024-12-17 2024-12-31 2025-01-02
""".split()
# Includes times that are skipped or repeated at daylight saving time transitions.
TIMES = """
    1969-12-31T23:59:30 2023-03-12T01:59:59.999999 2023-03-12T02:30:00 2023-03-12T03:00:00
    2024-06-30T23:59:59 2024-07-01T00:00:00 2024-09-30T23:59:59.500 2024-10-01T00:00:00 2024-11-03T01:30:00
""".split()
WORDS = "the the of account Account accounts revenue total show contract_value lead größe 北京 x 42 q3 status".split()
SQL_PARTS = [
    *(
        "SELECT *",
        "select\xa0t.*",
        "SELECT é.*",
        "SELECT DISTINCT *",
        "cross\n\tjoin d.s.t",
        "ÉCROSS JOIN a.b.c",
    ),
    *(
        "CROSS JOINé",
        "from query_history_v2",
        "FROM d.s.Access_History",
        "valid_from as x",
        "join lateral (",
        "𝐀on",
    ),
    *(
        'JOIN "D"."S"."T$1"',
        "where",
        "nowhere",
        "on_call",
        "(on)",
        "-- from where\r\n",
        "grösse",
        "\u3000",
        "\x85",
    ),
]
MALFORMED_PAYLOADS = [
    *(
        "",
        " ",
        "null",
        "[]",
        "{}",
        "7",
        '"text"',
        "%s trailing",
        "%s%s",
        "%s,%s",
        "[%s]",
        "%s]",
        " %s\n",
    ),
    *('{"workspace_id": "w', "{'workspace_id': 'w'}", '%s],"seal":1}'),
]
INVALID_FIELD_VALUES = {
    "workspace_id": ["", None, 5, True, ["w"], {"id": "w"}],
    "asset_id": ["", None, 1.5],
    "kind": ["Recipe", "recipe ", None, 1],
    "date": [
        "2024-02-30",
        "2024-2-3",
        "2024-12-18T00:00:00",
        " 2024-12-18",
        "2024-12-18\n",
        "2024",
        20241218,
        None,
    ],
    "is_active": ["true", 1, None, []],
    "updated_at": [
        "2024-12-18 01:00:00",
        "2024-12-18T24:00:00",
        "2024-12-18T01:00:00Z",
        "2023-02-29T01:00:00",
        None,
    ],
}


class _RecordGenerator(Random):
    def maybe(self, values):
        return None if self.random() < 0.12 else self.choice(values)

    def link(self, prefix: str, count: int) -> str | None:
        """Return a foreign key that is skewed toward the hot key and sometimes null or orphaned."""
        return (
            f"{prefix}1"
            if self.random() < 0.33
            else self.maybe(_ids(prefix, count + 3))
        )

    def flag(self, probability: float = 0.5) -> bool | None:
        return None if self.random() < 0.08 else self.random() < probability

    def listed(self, values) -> str | None:
        return self.maybe([*values, *values, values[0].lower(), f"{values[-1]} ", ""])

    def text(self) -> str | None:
        return self.maybe(
            [
                self.choice([" ", " ", ", ", "\r\n", "-"]).join(
                    self.choices(WORDS, k=self.randrange(8))
                )
            ]
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def change_log(self, keys: list[dict], make_fields) -> list[dict]:
        def pick_landing_date(updated_at: str) -> str:
            return (
                updated_at
                if self.random() < 0.7
                else self.choice([day for day in CHANGE_DAYS if day >= updated_at])
            )

        versions = [
            (key, updated_at)
            for key in keys
            for updated_at in self.sample(CHANGE_DAYS, self.choice([1, 1, 2, 3]))
        ]
        return self.repeated(
            [
                {
                    **key,
                    **make_fields(),
                    "updated_at": day,
                    "landed_on": pick_landing_date(day),
                }
                for key, day in versions
            ]
        )

    def account(self) -> dict:
        return {
            "account_name": self.maybe(NAMES),
            "account_type": self.listed(picklists.STAGED_ACCOUNT_TYPES),
            "industry": self.maybe(["Banking", "banking", "", "📈", "\uffee"]),
            "employee_count": self.maybe([-1, 0, 499, 500, 1999, 2000, 2**31 - 1]),
            "annual_revenue_usd": self.maybe(MONEY),
            "owner_id": self.link("ow", 3),
            "created_at": self.choice(DAYS),
            "is_deleted": self.flag(0.08),
        }

    def lead(self) -> dict:
        return {
            "account_id": self.link("a", 40),
            "is_converted": self.flag(0.7),
            "converted_account_id": self.maybe(_ids("a", 60)),
            "converted_opportunity_id": self.link("o", 150),
            "lead_source": self.maybe(["Web", "web", ""]),
            "lead_type": self.maybe(["Inbound", "Outbound"]),
            "lead_created_at": self.choice(DAYS),
            "converted_at": self.maybe(DAYS),
            "is_deleted": self.flag(0.08),
        }

    def deal(self) -> dict:
        return {
            "account_id": self.link("a", 40),
            "opportunity_name": self.maybe(NAMES),
            "opportunity_type": self.maybe(["Renewal", "Upsell"]),
            "stage_name": self.listed(picklists.STAGES),
            "is_won": self.flag(),
            "is_closed": self.flag(),
            "close_date": self.maybe(DAYS),
            "amount": self.maybe(MONEY),
            "created_at": self.choice(DAYS),
            "is_deleted": self.flag(0.08),
        }

    def contract(self) -> dict:
        start_index = self.randrange(len(DAYS) - 1)
        return {
            "account_id": self.link("a", 12),
            "opportunity_id": self.link("o", 150),
            "contract_name": self.maybe(NAMES),
            "contract_status": self.listed(
                picklists.REVENUE_STATUSES * 3 + picklists.CONTRACT_STATUSES
            ),
            "start_date": self.maybe([DAYS[start_index]]),
            "end_date": self.maybe([DAYS[start_index + 1], self.choice(DAYS)]),
            "total_contract_value": self.maybe(MONEY),
            "is_deleted": self.flag(0.08),
        }

    def snapshot(self) -> dict:
        counters = (
            "active_recipes",
            "total_recipes",
            "active_connections",
            "total_connections",
        )
        return {
            "account_id": self.link("a", 40),
            "recipe_runs": self.maybe([-5, 0, 7, 2**50]),
            **{name: self.maybe([-1, 0, 3, 2**31 - 1]) for name in counters},
        }

    def ticket(self) -> dict:
        created_at = datetime.fromisoformat(self.choice(TIMES))
        responded_at = created_at + timedelta(seconds=self.randrange(-100, 9000))
        return {
            "account_id": self.link("a", 40),
            "subject": self.maybe([self.text(), self.choice(NAMES)]),
            "category": self.maybe(["Billing", "billing", "Technical", ""]),
            "priority": self.listed(picklists.TICKET_PRIORITIES),
            "status": self.listed(picklists.TICKET_STATUSES),
            "created_at": created_at,
            "first_response_at": self.maybe(
                [
                    responded_at,
                    responded_at,
                    self.choice([*TIMES, "9999-12-31T23:59:59"]),
                ]
            ),
            "resolved_at": self.maybe(
                [responded_at, self.choice([*TIMES, "0001-01-01T00:00:00"])]
            ),
            "csat_score": self.maybe([-1, 1, 5, 2**31 - 1]),
        }

    def stage_entry(self) -> dict:
        return {
            "opportunity_id": self.link("o", 40) or "",
            "stage_name": self.listed(picklists.STAGES[5:]),
            "entered_at": self.choice(DAYS),
        }

    def run_event(self) -> dict:
        day_offset = self.choice([0, 1, 2, 6, 7, 8, 29, 30, 31, 33, 100, 101, 131])
        return {
            "workspace_id": self.link("w", 4) or "",
            "user_id": None if day_offset in (0, 131) else self.link("u", 30),
            "connector": self.maybe(NAMES),
            "ts": datetime(2024, 10, 1)
            + timedelta(days=day_offset, seconds=self.choice([0, 5400, 86399.999999])),
        }

    def feed_record(self) -> dict:
        fields = {
            "workspace_id": self.choice(["w1", "w1", "w2", " ", "wö"]),
            "asset_id": self.choice(["r1", "r2", "r3", "5"]),
            "kind": self.choice(["recipe", "connection"]),
            "date": self.choice(
                ["2024-02-29", "2024-12-22", "2024-12-23", "9999-12-31"]
            ),
            "is_active": self.random() < 0.5,
            "updated_at": self.choice(
                ["2024-03-10T02:30:00", "2024-12-23T00:00:00", "2024-12-23T00:00:01"]
            ),
            "owner": {"kind": "team", "is_active": "no"},
        }
        for name, values in INVALID_FIELD_VALUES.items():
            if (draw := self.random()) < 0.07:
                fields[name] = self.choice(values)
            elif draw < 0.08:
                fields[name.upper()] = fields.pop(name)
        payload = json.dumps(dict(self.sample(sorted(fields.items()), len(fields))))
        if self.random() < 0.15:
            payload = self.maybe(
                [template.replace("%s", payload) for template in MALFORMED_PAYLOADS]
            )
        return {
            "fetched_at": self.choice(
                ["2024-12-22T23:59:59.999999", "2024-12-23", "2024-12-28", "2025-01-01"]
            ),
            "http_status": self.choice([200] * 20 + [500, None]),
            "payload": payload,
        }

    def model_columns(self, size: int) -> list[dict | None]:
        entries = [
            {
                "column_name": self.maybe(WORDS),
                "description": self.text(),
                "verified_sql": self.maybe(NAMES),
            }
            for _ in range(size)
        ]
        return [self.maybe([entry]) for entry in entries]

    def logged_query(self) -> dict:
        prompt = self.text()
        sql = [
            self.choice(["", "  "]),
            "select",
            prompt or "1",
            "from d.s.t",
            *self.choices(SQL_PARTS, k=2),
        ]
        return {
            "prompt": prompt,
            "query_text": self.maybe(
                [" ".join(sql)] * 5 + ["", self.choice(SQL_PARTS)]
            ),
            "execution_status": self.maybe(
                ["SUCCESS", "success", "succeß", " SUCCESS", "FAILED\r\n", ""]
            ),
            "start_time": self.maybe(TIMES),
            "rows_produced": self.maybe([-1, 0, 2**63 - 1]),
            "bytes_scanned": self.maybe([0, 10, 2**63 - 1]),
            "warehouse_name": self.maybe(["ADHOC", "adhoc", ""]),
            "model_id": self.link("m", 6),
        }


def _ids(prefix: str, count: int) -> list[str]:
    return ["", *(f"{prefix}{number}" for number in range(1, count))]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)

    def make_keys(key_column: str, values) -> list[dict]:
        return [{key_column: value} for value in values]

    def make_records(key_column: str, values, make_fields) -> list[dict]:
        return [{key_column: value, **make_fields()} for value in values]

    numeric_ids = [-(2**63), 2**63 - 1, *range(-5, 400)]
    snapshot_keys = [
        {"workspace_id": w, "snapshot_date": d}
        for w in _ids("w", 12)
        for d in generator.sample(DAYS, 12)
    ]
    periods = [
        "2020-01-01",
        "2024-01-01",
        "2024-01-20",
        "2024-10-01",
        "2024-12-01",
        "2025-01-01",
    ]
    return {
        "accounts": generator.change_log(
            make_keys("account_id", _ids("a", 40)), generator.account
        ),
        "leads": generator.repeated(
            make_records("lead_id", _ids("l", 120), generator.lead)
        ),
        "opportunities": generator.change_log(
            make_keys("opportunity_id", _ids("o", 150)), generator.deal
        ),
        "contracts": generator.change_log(
            make_keys("contract_id", _ids("c", 160)), generator.contract
        ),
        "platform_usage": generator.change_log(snapshot_keys, generator.snapshot),
        "support_tickets": generator.change_log(
            make_keys("ticket_id", _ids("t", 150)), generator.ticket
        ),
        "stage_history": generator.repeated(
            make_records("history_id", numeric_ids, generator.stage_entry)
        ),
        "run_events": generator.repeated(
            make_records("run_id", numeric_ids, generator.run_event)
        ),
        "usage_feed": make_records("record_id", numeric_ids, generator.feed_record),
        "query_log": generator.repeated(
            make_records("query_id", _ids("q", 200), generator.logged_query)
        ),
        "semantic_models": [
            {
                "model_id": model_id,
                "model_columns": (
                    None if size is None else generator.model_columns(size)
                ),
            }
            for model_id, size in zip(_ids("m", 6), [3, 30, None, 0, 1, 11])
        ],
        "owner_targets": [
            {
                "owner_id": owner_id,
                "target_kind": kind,
                "period_start": period,
                "target_amount": generator.maybe(MONEY),
            }
            for owner_id in _ids("ow", 3)
            for kind in ("quota", "net_new_arr", "Quota")
            for period in generator.sample(periods, 4)
        ],
    }
