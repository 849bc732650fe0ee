"""Synthetic CRM test data, small enough to compute every expected result by hand."""

from tests.support import at

CREATED_AT = at("2023-06-01")
DELETED_AT = at("2024-01-01")
RECEIVED_AT = at("2024-03-01")

COUNTRIES = [
    (1, "Japan", "Manager A", "a@example.com", "555-0101"),
    (2, "Peru", "Manager B", "b@example.com", "555-0102"),
    (3, "Philippines", "Manager C", "c@example.com", "555-0103"),
    (4, "UAE", "Manager D", "d@example.com", "555-0104"),
]

_TAG_NAMES_BY_TYPE = {
    1: {1: "Japan", 2: "Peru", 3: "Philippines", 4: "UAE"},
    2: {
        101: "Batch 1",
        102: "Batch 2",
        105: "Batch 5",
        109: "Batch 9",
        110: "Batch 10",
    },
    3: {10: "Kanto"},
    4: {30: "Pursue", 31: "Escalate"},
    5: {20: "EDU", 21: "GOV", 22: "Investigation On-Hold"},
}
_TAG_LINKS_BY_MODEL = {
    "Entity": [
        [1, 10, 109],
        [1, 110],
        [2, 11, 105],
        [2, 102],
        [3, 101],
        [4, 102],
        [4, 109],
    ],
    "Case": [[1, 10, 20, 21, 31, 30, 30], [1, 2, 22], [2, 11], [2], [3], [4]],
    "Contact": [[1], [109]],
}


def link(
    model_type: str, model_id: int, tag_id: int, deleted_at=None, created_at=CREATED_AT
) -> tuple:
    return (
        model_type,
        model_id,
        tag_id,
        deleted_at,
        created_at,
        created_at or CREATED_AT,
    )


def replace_row(table: list[tuple], new_row: tuple) -> None:
    """Replace the row that has the same id as `new_row`, modifying `table` in place."""
    table[:] = [new_row if row[0] == new_row[0] else row for row in table]


def build_small_crm_tables() -> dict[str, list[tuple]]:
    live_tags = [
        (tag_id, name, category)
        for category, names in _TAG_NAMES_BY_TYPE.items()
        for tag_id, name in names.items()
    ]
    live_links = [
        link(model_type, model_id, tag_id)
        for model_type, tag_id_lists in _TAG_LINKS_BY_MODEL.items()
        for model_id, tag_ids in enumerate(tag_id_lists, start=1)
        for tag_id in tag_ids
    ]
    live_targets = [(1, 1), (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (5, 7), (6, 1)]
    live_contacts = [(1, 1), (2, 1), (4, 3), (5, 4), (6, 5), (7, 7), (8, None), (9, 2)]
    return {
        "tags": [*live_tags, (11, "Lima", 3, DELETED_AT)],
        "model_tags": [
            *live_links,
            link("Entity", 6, 105, DELETED_AT),
            link("Contact", 4, 105, DELETED_AT),
        ],
        "entities": [(1,), (2,), (3,), (4,), (5,), (6,), (7, DELETED_AT)],
        "campaigns": [
            (1, "Japan 2024"),
            (2, "Peru 2023"),
            (3, "Peru 2024"),
            (4, "philippines inbound"),
            (5, "UAE 2024"),
            (6, "UAE 2025", DELETED_AT),
        ],
        "campaign_targets": [*live_targets, (4, 1, DELETED_AT)],
        "cases": [
            (1, "100#1", 1),
            (2, "100#2", 1),
            (3, "300#1", 3),
            (4, "400#1", 4, DELETED_AT),
            (5, "500#1", 5),
            (6, "700#1", 7),
        ],
        "contacts": [*live_contacts, (3, 1, DELETED_AT)],
        "approvals": [
            ("100#1", "2022, 2023", 3, 5, RECEIVED_AT),
            ("100#2", "2024", 1, 5, RECEIVED_AT),
            ("300#1", "2023", 2, 2, RECEIVED_AT),
            ("300#1", "2024", 4, 6, RECEIVED_AT),
            ("400#1", "2021", 1, 1, RECEIVED_AT),
            ("700#1", None, None, None, RECEIVED_AT),
            ("999#1", "2020", 9, 9, RECEIVED_AT),
        ],
        "countries": list(COUNTRIES),
        "holds": [(2,), (4,), (4,)],
    }
