"""Random test tables sampled from small pools of synthetic edge-case values.

The pools are small so that ties, duplicates and boundary values are common. Foreign key columns
are skewed, with one hot key accounting for a third of the rows.
"""

import random
from datetime import timedelta

from tests.small_crm import COUNTRIES, link
from tests.support import at

_CUTOFF = at("2024-10-01")
_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 30, 60, 24 * 60, 30 * 24 * 60)
]
_TIMESTAMPS = [
    _CUTOFF + sign * offset + timedelta(microseconds=jitter)
    for sign in (-1, 1)
    for offset in _OFFSETS
    for jitter in (0, 0, 1, -1)
]
_TAG_NAMES = {
    1: [
        "Japan",
        "Peru",
        "Peru",
        "UAE",
        "Philippines",
        "Peru ",
        "japan",
        "Ørsvale",
        None,
    ],
    2: [
        "Batch 2",
        "Batch 10",
        "Batch 02",
        "Batch 1 again",
        "Batch " + "1" * 19,
        "Pilot",
        None,
    ],
    3: ["Kanto", "", "Upper, Lower", 'Al "Sur"', " 霧ノ沢 ", "📌", "＃", None],
    4: ["Pursue", "Wait, then call", "", "GOV", "Pursue", None],
    5: [
        "EDU",
        "Investigation On-Hold",
        "Client Approved",
        "Client Approved",
        "Batch 6",
        "edu",
    ],
    None: ["GOV", "GOV ", "Send Scheduled Emails", "Batch 3\n"],
}
_CAMPAIGN_NAMES = [
    "Japan A",
    "Japan A",
    "JAPAN B",
    " Peru",
    "Peru",
    "PERUGIA",
    "UAE 1",
    "",
    None,
]
_YEARS = [
    "2021",
    "2019-2021-2023",
    "2023-2021",
    "2021 - 2024",
    "FY2022, ref 20231",
    "2020-20245",
    "1999-2002",
    ' 2024 "note":\r\nsee <b> & \\ co ',
    "２０２１",
    "",
    None,
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    size = 60

    def random_timestamp(null_rate: float = 0.0):
        return None if rng.random() < null_rate else rng.choice(_TIMESTAMPS)

    def random_id(null_rate: float = 0.0):
        if rng.random() < null_rate:
            return None
        return 1 if rng.random() < 1 / 3 else rng.randint(1, size + 5)

    def random_case_key():
        malformed_key = rng.choice(
            [None, "", "TBD", " 7#1", "7#1\n", "7#12", "07#1", "1'#1", "７#1"]
        )
        return (
            malformed_key
            if rng.random() < 0.2
            else f"{rng.randint(1, 30)}#{rng.randint(1, 2)}"
        )

    def random_count():
        return rng.choice([None, -2, 0, 1, 1, 3, 8, 10**15])

    def make_request(request_id: int):
        case_ids = (
            [random_case_key() for _ in range(request_id - 1)] if request_id else None
        )
        return (
            request_id,
            rng.choice(_TAG_NAMES[1]),
            rng.choice([None, 0, 7, 7]),
            case_ids,
        )

    tag_specs = [
        (name, category) for category, names in _TAG_NAMES.items() for name in names
    ]
    tag_ids = rng.sample(range(1, len(tag_specs) + 1), len(tag_specs))
    tags = [
        (tag_id, *tag, random_timestamp(0.93))
        for tag_id, tag in zip(tag_ids, tag_specs)
    ]
    tag_id_pool = tag_ids + tag_ids[:5] + [len(tag_ids) + 1, 101]
    model_types = (
        ["Entity", "Case", "Case"] * 6 + ["Contact"] * 3 + ["entity", "Invoice"]
    )
    campaign_ids = rng.choices(range(1, len(_CAMPAIGN_NAMES) + 2), k=150)
    object_ids = range(1, size + 1)
    tables = {
        "tags": tags,
        "model_tags": [
            (
                rng.choice(model_types),
                random_id(),
                tag_id,
                random_timestamp(0.7),
                random_timestamp(0.1),
                random_timestamp(),
            )
            for tag_id in rng.choices(tag_id_pool, k=2200)
        ],
        "entities": [
            (n, random_timestamp(0.9), random_timestamp(0.1)) for n in object_ids
        ],
        "cases": [
            (
                n,
                random_case_key(),
                random_id(0.1),
                random_timestamp(0.85),
                random_timestamp(0.1),
            )
            for n in object_ids
        ],
        "contacts": [
            (n, random_id(0.1), random_timestamp(0.85), random_timestamp(0.1))
            for n in range(1, 3 * size)
        ],
        "campaigns": [
            (n, name, random_timestamp(0.9))
            for n, name in enumerate(_CAMPAIGN_NAMES, start=1)
        ],
        "campaign_targets": [
            (n, random_id(), random_timestamp(0.8)) for n in campaign_ids
        ],
        "approvals": [
            (
                random_case_key(),
                years,
                random_count(),
                random_count(),
                random_timestamp(),
            )
            for years in rng.choices(_YEARS, k=120)
        ],
        "export_requests": [make_request(n) for n in range(30)],
        "countries": list(COUNTRIES),
        "holds": [(1,), (3,), (3,)],
    }
    for name in ("model_tags", "campaign_targets", "approvals"):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 10)

    # Add an approval whose mistyped key matches no case, along with the intended case.
    tables["approvals"].append(("\N{NO-BREAK SPACE}７＃1\t", "2024", 2, 3, _CUTOFF))
    tables["cases"].append((size + 1, "7#1", 2))
    # Give each planned country a campaign that sorts last and has a numbered batch label, so that
    # a launch can run.
    tables["tags"].append((100, "Batch No. 09", 2))
    for country_number, country, *_ in COUNTRIES:
        record_id = 1000 + country_number
        tables["entities"].append((record_id,))
        tables["campaigns"].append((record_id, f"{country.lower()} winback"))
        tables["campaign_targets"].append((record_id, record_id))
        tables["model_tags"].append(link("Entity", record_id, 100))
    return tables
