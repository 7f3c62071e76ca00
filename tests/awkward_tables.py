"""Generate small test tables with a high density of edge-case values.

All data is synthetic, including the deliberately malformed JSON and flat-file lines.
"""

import json
import random
from datetime import date, datetime, timedelta

MAKES = (
    ["FORD"] * 6
    + ["HONDA"] * 3
    + ["", " ford", "F0RD  CO", "UNKNOWN", "GOODYEAR", "Éa", None]
)
MODELS = ["ZK-137"] * 8 + ["VAN"] * 4 + ["", "zk 137", "ZK-138", "VAM", "BAM", "COUPÉ"]
MODELS += ["coupe", "-", "X CHILD SEAT", "UNKNOWN", 'A,"B"', None]
YEARS = [
    "2020",
    "2021",
    "2021",
    "2021",
    "2022",
    "2023",
    "2021.0",
    "2024.0",
    " 2021",
    "2016",
]
YEARS += ["9999", "0000", "", None]
COMPONENTS = ["ENGINE"] * 4 + [
    "ENGINE:PUMP",
    " engine : pump ",
    ":SEAL",
    "A::B:C:D",
    ":",
    "",
    None,
]
COMPONENTS += [
    'RIM, 19"',
    "LINE\nBREAK",
    "LINE\r\nBREAK",
    "BACK\\",
    " ",
    '""',
    "#1",
    "null",
]
MALFORMED_DATES = [
    "20230229",
    "00000000",
    "00000101",
    "20231345",
    "20230101\n",
    " 20230101",
    "2023",
]
MALFORMED_DATES += [
    "2023-01-01",
    "1/2/2023",
    "2023-01-01 24:00:00",
    "２０２３０１０１",
    "",
    None,
]
MALFORMED_DATES += [
    "99991231",
    "00010101",
    "15821010",
    "20200106",
    "20241231",
    "20250101",
]
NARRATIVES = [
    "It caught FIRE.",
    "misfire",
    "éfire 3fire",
    "_fire",
    "Stalled, brake\r\n\tfailure",
]
NARRATIVES += ["ſmoke", "😟smoke", "\t", "   ", "", None, "x " * 9000 + "smoke"]
FLAGS = ["N"] * 5 + ["Y", "y", "Y ", "", None]
COUNTS = [0] * 6 + [1, 3, -1, None]
BUSY = [("FORD", "ZK-137", "2021"), ("HONDA", "VAN", "2022"), ("", "", "2021.0")]
BUSY += [(" ford", 'A,"B"', "2020"), ("Éa", "COUPÉ", "2023")]
VEHICLES_WITHOUT_RECALLS = [("KIA", "ONE ", "2024"), ("KIA", "TWO", "2024")]
MALFORMED_BODIES = [
    "",
    "<html>",
    '{"results":[{"odiNumber":1',
    '{"results":[]} tail',
    "[]",
    "null",
]
MALFORMED_BODIES += [
    "{'results':[]}",
    '{"results":[1]}]',
    '{"results":[1]},{"results":[2]}',
    None,
]
EMPTY_BODIES = [
    "{}",
    '{"results":null}',
    '{"results":{"odiNumber":5}}',
    '{"Results":[{}]}',
]
EMPTY_BODIES += [' {"results":[]}\n', '{"results":"[1]"}']
FIELDS = [
    "FORD",
    "",
    "NA",
    " é ",
    '"a|b"',
    '"say ""hi"""',
    '""',
    'in"side',
    "\\",
    "2.0",
    "7",
]
FIELDS += ["2.5", "-1", "9" * 19]
MALFORMED_FIELDS = ['"open', '"closed"then', '"']
HEADERS = [
    "CMPLID|MAKETXT|MODELTXT|YEARTXT|CRASH|FIRE|INJURED|DEATHS|COMPDESC|LDATE",
    'INJURED|EXTRA|"CMPLID"|MAKETXT',
    "cmplid|MAKETXT",
    "CMPLID",
]


class EdgeCaseTableGenerator:
    """Generate the test tables deterministically from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def vehicle(self) -> tuple:
        if self.random.random() < 0.5:
            return self.pick(BUSY)
        return self.pick(MAKES), self.pick(MODELS), self.pick(YEARS)

    def date_text(self) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(MALFORMED_DATES)
        day = date(2019, 6, 1) + timedelta(self.random.randrange(2500))
        return day.strftime(
            self.pick(["%Y%m%d", "%Y%m%d", "%m/%d/%Y", "%Y-%m-%d 23:59:59"])
        )

    def moment(self) -> datetime:
        return datetime(2025, 7, 6, 23) + timedelta(
            hours=self.pick([0, 1, 1, 170, 900])
        )

    def complaints(self) -> list[dict]:
        vehicles = (
            [self.vehicle() for _ in range(3000)]
            + VEHICLES_WITHOUT_RECALLS * 260
            + VEHICLES_WITHOUT_RECALLS[:1] * 241
        )
        return [
            {
                "cmplid": self.pick(
                    [f"{n}", f"{n}", f"{n}", f"0{n}", f"x{n}", f" {n}"]
                ),
                "odino": self.pick(
                    [None, None, "7", "", str(self.random.randrange(900))]
                ),
                **dict(zip(("maketxt", "modeltxt", "yeartxt"), vehicle)),
                **{name: self.pick(FLAGS) for name in ("crash", "fire")},
                **{name: self.date_text() for name in ("ldate", "faildate", "datea")},
                "compdesc": (component := self.pick(COMPONENTS)),
                "injured": None if component == "#1" else self.pick(COUNTS),
                "deaths": self.pick(COUNTS),
                "miles": self.pick([None, 0, -5, 10**12, self.random.randrange(10**5)]),
                "cdescr": self.pick(NARRATIVES[:-1] if n else NARRATIVES[-1:]),
            }
            for n, vehicle in enumerate(vehicles)
        ]

    def recalls(self) -> list[dict]:
        vehicles = [self.vehicle() for _ in range(24)] + BUSY[1:2] * 28
        return [
            {
                "campno": f"R{n}",
                **dict(zip(("maketxt", "modeltxt", "yeartxt"), vehicle)),
                "compname": self.pick(COMPONENTS),
                "potaff": self.pick([None, None, 0, 10**10]),
                "rcdate": self.date_text(),
            }
            for n, vehicle in enumerate(vehicles + [(None, None, "2020")] * 2)
        ]

    def record(self, choices: dict[str, list]) -> object:
        if self.random.random() < 0.05:
            return self.pick(
                [None, 5, "text", [], '{"odiNumber":77777,"CampaignNumber":"Q"}']
            )
        present_fields = [name for name in choices if self.random.random() < 0.9]
        return {name: self.pick([*choices[name], None]) for name in present_fields}

    def complaint_record(self) -> object:
        odi_number = self.random.randrange(3600, 4000)
        count_values = [0, 2, -3, 1.5, 2.0, "2", True, 10**19]
        return self.record(
            {
                "odiNumber": [
                    odi_number,
                    odi_number,
                    str(odi_number),
                    f"00{odi_number}",
                    "",
                    "é\n",
                ],
                "ODINUMBER": [1],
                "crash": [True, False, "true", 1],
                "fire": [True, False],
                "numberOfInjuries": count_values,
                "numberOfDeaths": count_values,
                "components": COMPONENTS,
                "summary": NARRATIVES[:-1],
                "dateComplaintFiled": [self.date_text()],
                "products": [[{"odiNumber": 1}]],
            }
        )

    def recall_record(self) -> object:
        campaign = f"R{self.random.randrange(400)}"
        return self.record(
            {
                "CampaignNumber": [campaign] * 5 + [""],
                "Make": MAKES + ["KIA"] * 3,
                "Model": MODELS,
                "ModelYear": [2021, "2021", "2022", ""],
                "Component": COMPONENTS,
                "Summary": NARRATIVES[:-1],
                "ReportReceivedDate": [self.date_text()],
                "PotentialUnitsAffected": [0, 500, 2.5, "many"],
            }
        )

    def responses(self, record_factory) -> list[dict]:
        rows = []
        for n in range(220):
            valid_body = json.dumps(
                {"results": [record_factory() for _ in range(self.random.randrange(6))]}
            )
            vehicle = self.vehicle() if n % 40 else VEHICLES_WITHOUT_RECALLS[1]
            rows.append(
                {
                    "response_id": 2**60 + (n * 37) % 220,
                    "fetched_at": self.moment(),
                    **dict(
                        zip(("make", "model", "model_year"), (v or "" for v in vehicle))
                    ),
                    "attempt": 1,
                    "http_status": self.pick([200] * 8 + [503, None]),
                    "body": self.pick(
                        [valid_body] * 40 + MALFORMED_BODIES + EMPTY_BODIES
                    ),
                }
            )
        return rows + rows[::7]

    def dump_lines(self) -> list[dict]:
        lines = [(f"_dump {n}+.txt", header) for n, header in enumerate(HEADERS)]
        for file_name, header in self.random.choices(lines, k=500):
            fields = [
                (
                    self.pick(
                        [
                            "",
                            '""',
                            '"3700"',
                            *[str(self.random.randrange(3650, 3850))] * 9,
                        ]
                    )
                    if "CMPLID" in column.upper()
                    else self.pick(FIELDS * 6 + MALFORMED_FIELDS)
                )
                for column in header.split("|")
            ]
            fields = self.pick([fields] * 12 + [[], fields[:2], fields + [""]])
            lines.append((file_name, "|".join(fields)))
        lines += [
            ("header only", HEADERS[0]),
            ("blank header", ""),
            ("blank header", "1"),
        ]
        return [
            {
                "line_id": 3 * n - 9,
                "file_name": file_name,
                "line_bytes": line.encode("latin-1"),
            }
            for n, (file_name, line) in enumerate(lines)
        ]

    def all(self) -> dict[str, list]:
        keys = ["a", "A", "a ", "", "last_recall_fetch"]
        writes = [
            (n, self.pick(keys), self.pick(["", str(n)]), self.moment())
            for n in range(60)
        ]
        catalog = ["ZK-137", "ZK-137", "ZK 137", "VAN", "VAT", "COUPE", "A"]
        return {
            "complaints": self.complaints(),
            "recalls": self.recalls(),
            "complaint_responses": self.responses(self.complaint_record),
            "recall_responses": self.responses(self.recall_record),
            "complaint_file_lines": self.dump_lines(),
            "etl_state": [
                (
                    "seen_odi_numbers",
                    json.dumps([*map(str, range(3900, 3950)), "", None]),
                    None,
                ),
                (
                    "seen_campaign_numbers",
                    self.pick(['["R60", "R61"] x', '["R60", "R60"]']),
                    None,
                ),
                (
                    "total_recalls_loaded",
                    self.pick(["007", "-4", "12\n"]),
                    self.moment(),
                ),
                ("a", "stored", datetime(2030, 1, 1)),
            ],
            "state_writes": writes + writes[::5],
            "alert_state": [("other", "abc", None)],
            "make_aliases": [("F0RD CO", "FORD"), ("ÉA", "F0RD CO")],
            "model_catalog": [
                (len(catalog) * m + n, make, model)
                for m, make in enumerate(["FORD", "HONDA", "Éa"])
                for n, model in enumerate(catalog)
            ],
            "component_suppliers": [
                (
                    n,
                    self.random.randrange(22),
                    self.pick(["ENGINE", "A"]),
                    self.pick("PQ"),
                )
                + (self.pick([0, 2021, 2022]), self.pick([None, 2021, 2020]))
                for n in range(90)
            ],
        }
