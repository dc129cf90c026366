"""Edge-case input tables with nulls, ties, duplicates, date boundaries and malformed text.

All rows are synthetic, including the deliberately corrupted CSV lines and JSON responses.
"""

import json
import unicodedata
from datetime import datetime, timedelta
from random import Random

from shelfpulse.schemas import SALE_HEADINGS
from tests.building import at, make_detail, make_post, make_sale
from tests.workbook_files import HEADERS, build_xlsx

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
_BRANDS = [
    None,
    "",
    " ",
    "Açaí",
    "ACAI",
    "acai ",
    " Açaí",
    "😀",
    "～",
    "Ø",
    "O",
    "x" * 1600,
]
_BRANDS.append(unicodedata.normalize("NFD", "Açaí"))
_LINES = [
    "BRUMAS",
    "MINIBRUMAS",
    "SPA (CASA)",
    "100% X_",
    "PÉ",
    "K",
    "FLOR😀",
    "ORVALUME",
    "NUNCA",
]
_TAGS = [None, "Promoção", "PROMOÇÃO", "promocao", "natal", "😀", "～", "a_b", "verão"]
_BOUNDARY_TIMESTAMPS = [
    "1969-12-31 23:59:59",
    "2016-12-31 23:59:59.999999",
    "2017-01-01",
    "2018-11-04",
    "2018-11-04 00:30",
    "2018-12-31 23:59:59",
    "2019-02-16 23:30",
    "2019-07-01",
    "2019-11-30 23:59:59.999999",
    "2019-12-01",
    "2019-12-31 23:59:59.999999",
    "2020-01-01",
    "2020-02-29",
    "2091-05-05",
]
_CSV_LINES = [
    ",".join(SALE_HEADINGS),
    ",".join(SALE_HEADINGS).lower(),
    "",
    " ",
    ",,,,,",
    '"","","","","",""',
    "1,Açaí,2,BRUMAS,2019-12-01,3",
    "1, Açaí ,2,BRUMAS,2018-11-04 00:30:00,-3",
    '"1","A, ""B""",2,"""",2020-02-29,007',
    '1,say "hi",2,back\\slash,2019-12-01,3',
    "-9223372036854775808,A,9223372036854775807,B,0019-01-01,-0",
    "9223372036854775808,A,2,B,2019-12-01,3",
    "1,A,dois,B,ontem,3",
    "1,A,2,B,2019-02-29,3",
    "1,A,2,B,2019-12-01 24:00:00,3",
    "1,A,2,B,2019-12-01T10:00:00,3",
    "1,A,2,B,2019-1-1,3",
    "1,A,2,B,01/12/2019,3",
    "1,A,2,B,2019-12-01,3.0",
    "1,A,2,B,2019-12-01,+3",
    "1,A,2,B,2019-12-01, 3",
    "1,A,2,B,2019-12-01,٣",
    "1,A,2,B,2019-12-01",
    "1,A,2,B,2019-12-01,3,",
    '1,"A,2,B,2019-12-01,3',
    '1,A,2,B,2019-12-01,"3',
]
_UNUSABLE_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"statuses": [{"id": 1}]}]',
    "<html>503</html>",
    '{"statuses": []}',
    '{"statuses": null}',
    '{"statuses": "none"}',
    '{"statuses": {"id": 1}}',
    '{"statuses": [{"id": 1}, {"id"',
    '{"statuses": [{"id": 1}], "search_metadata": {',
    '{"statuses": [{"id": 1}]} trailing',
    '{"statuses": [{"id": 1}]}, {"statuses": []}',
    "{'statuses': [{'id': 1}]}",
    '{"errors": [{"code": 429}]}',
    '{"errors": []}',
    '{"errors": [{"code": 429}], "statuses": []}',
]
_API_TIMESTAMPS = [
    None,
    "",
    "Wed Dec 04 10:11:12 +0000 2019",
    "Sun Nov 04 00:30:00 +0000 2018",
    "Tue Dec 31 22:00:00 -0330 2019",
    "Sat Feb 30 10:11:12 +0000 2019",
    "2019-12-04",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    posts = _generate_posts(rng)
    return {
        "sale_records": _generate_sales(rng),
        "sale_files": [
            {
                "file_id": id_,
                "file_name": f"loja{id_ % 9}.xlsx",
                "received_at": _random_boundary_timestamp(rng, 9),
            }
            for id_ in range(3, 28)
        ],
        "brand_catalog": [
            {"brand_id": 1, "brand": "Açaí"},
            {"brand_id": 99, "brand": "Unsold"},
        ],
        "line_catalog": [
            {"line_id": id_, "line": name} for id_, name in enumerate(_LINES, 1)
        ],
        "workbook_files": _generate_workbooks(rng),
        "csv_rows": [
            {"file_name": name, "row_no": row_no, "raw_row": line}
            for name in ("a.csv", "loja 2 + 100%.csv")
            for row_no, line in enumerate(
                rng.sample(_CSV_LINES * 2, 2 * len(_CSV_LINES)), 1
            )
        ],
        "posts": _with_duplicates(rng, posts),
        "post_details": _with_duplicates(rng, _generate_details(rng, posts)),
        "post_ratings": [
            {
                "post_id": id_,
                "sentiment": rng.choice(["negative", "neutral", "positive"]),
            }
            for id_ in range(0, 500, 3)
        ],
        "search_pages": _generate_search_pages(rng),
    }


def _random_boundary_timestamp(rng: Random, start_index: int = 0) -> datetime:
    return at(rng.choice(_BOUNDARY_TIMESTAMPS[start_index:]))


def _random_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.25:
        return _random_boundary_timestamp(rng)
    return at("2019-11-20") + timedelta(hours=12 * rng.randrange(100))


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 3) + rows[:1] * 60
    return rng.sample(all_rows, len(all_rows))


def _generate_sales(rng: Random) -> list[dict]:
    rows = []
    for file_id in range(1, 25):
        for loaded_at in sorted(
            {_random_boundary_timestamp(rng, 6) for _ in range(rng.randint(1, 2))}
        ):
            for _ in range(rng.randint(1, 70)):
                line_id = rng.choice([None, -1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 77])
                row = make_sale(
                    None if rng.random() < 0.05 else _random_timestamp(rng),
                    rng.choice([None, 0, -2, 1, 1, 2, 2, 3, 40]),
                    loaded_at,
                    brand_id=rng.choice([None, 0, 1, 1, 2, 3, 4]),
                    brand=rng.choice(_BRANDS),
                    line_id=line_id,
                    line=rng.choice(
                        [None, "", "brumas ", *_LINES[:1] * 4, *_LINES[:7]]
                    ),
                    file_id=file_id,
                )
                rows += [row] * rng.choice([1, 1, 1, 2])
    duplicate_file_rows = [
        row | {"file_id": row["file_id"] + 100} for row in rows if row["file_id"] <= 4
    ]
    renamed_brand_rows = [
        make_sale(
            brand_id=50 + step // 2,
            brand=f"Nome {(step + 1) // 2}",
            qty=None,
            file_id=200,
        )
        for step in range(12)
    ]
    outlier_rows = [
        make_sale("2019-03-30", 3_000_000_000, file_id=201),
        make_sale("2019-04-02", -3_000_000_000, file_id=202),
    ]
    return rows + duplicate_file_rows + renamed_brand_rows + outlier_rows


def _generate_text(rng: Random) -> str | None:
    line = rng.choice(_LINES[:1] * 4 + _LINES[:-1])
    fragments = [
        f"#{line.title()}Orvalume",
        f"x{line}ORVALUMEorvalume",
        f"{line} orvalume",
        "peorvalume",
        "100a xbOrvalume",
        "PROMOÇÃO",
        "promocao",
        "\t#Verão\n#verão#natal",
        "a#b https://loja.example/#topo ##x #",
        "#a_b😀",
    ]
    return None if rng.random() < 0.05 else " ".join(rng.choices(fragments, k=4))


def _generate_posts(rng: Random) -> list[dict]:
    rows = []
    for post_id in range(400):
        created_at = _random_timestamp(rng)
        delay = rng.choice([0, 0, 5, 86_400, 86_401, 20 * 86_400])
        profile = {
            "name": rng.choice(["Ana"] * 8 + [None, "ana"]),
            "location": rng.choice(["Recife"] * 8 + [None, "", " ", "RECIFE "]),
            "verified": rng.choice([False] * 6 + [None, True]),
        }
        row = make_post(
            post_id,
            created_at,
            rng.choices(_TAGS + [f"rara{post_id % 60}"] * 3, k=rng.randrange(4)),
            created_at + timedelta(seconds=delay),
            lang=rng.choice(["pt-br"] * 6 + [None, "pt-BR", "en"]),
            short_text=_generate_text(rng),
            source_app=rng.choice([None, "", "web", "Web"]),
            author_id=rng.choice([None, 1, 1, 1, rng.randrange(40), rng.randrange(40)]),
            author=rng.choice([profile] * 9 + [None, dict.fromkeys(profile)]),
            reply_to_id=rng.choice([None, None, post_id - 1, post_id - 1, 1, 9999]),
        )
        rows.append(row | rng.choice([{}] * 9 + [{"entities": None}, {"entities": {}}]))
    for post_id, parent_id in {
        0: None,
        1: None,
        20: 20,
        30: 31,
        31: 32,
        32: 30,
        33: 32,
    }.items():
        rows[post_id]["reply_to_id"] = parent_id
    return rows


def _generate_details(rng: Random, posts: list[dict]) -> list[dict]:
    delays = [
        timedelta(seconds=delay)
        for delay in (-1, 0, 0.9, 59.5, 3600, 3600.000001, 80_000)
    ]
    details = [
        make_detail(
            row["post_id"],
            row["collected_at"] + rng.choice(delays),
            _generate_text(rng),
        )
        for row in rng.sample(posts, 300)
    ]
    return [*details, make_detail(9999, "2019-12-01", "#semdono")]


def _generate_search_pages(rng: Random) -> list[dict]:
    def generate_status() -> dict:
        fields = {
            "id": rng.choice([None, 7, 2**53 + 1, 2**53 + 2, 2**62, 2**63 - 1]),
            "created_at": rng.choice(_API_TIMESTAMPS),
            "text": _generate_text(rng),
            "source": "web",
            "lang": "pt-br",
            "favorite_count": rng.randrange(100),
            "user": rng.choice(
                [None, {}, {"name": 'A "B"', "location": "", "verified": True}]
            ),
            "entities": rng.choice(
                [None, {}, {"hashtags": []}, {"hashtags": [{"text": "Ç"}, {}, None]}]
            ),
        }
        return dict(rng.sample(sorted(fields.items()), rng.randint(5, 8)))

    responses = [
        {"statuses": [generate_status() for _ in range(rng.randint(1, 5))]}
        for _ in range(25)
    ]
    responses.append({"statuses": [None, {}]})
    bodies = [
        json.dumps(response, indent=rng.choice([None, 1])) for response in responses
    ]
    return [
        {
            "page_id": page_id,
            "fetched_at": _random_boundary_timestamp(rng, 8),
            "body": body,
        }
        for page_id, body in enumerate(bodies + bodies[:3] + _UNUSABLE_BODIES)
    ]


def _generate_workbooks(rng: Random) -> list[dict]:
    valid_xlsx = build_xlsx(
        [HEADERS, *[[1, "Açaí", 1, "BRUMAS", 43800.5, 2]] * 2, [None, " ", 2]]
    )
    files = {
        "a.xlsx": valid_xlsx,
        "Cópia de a (1) [2] 100% + d'água.xlsx": valid_xlsx,
        "_a.xlsx": valid_xlsx,
        "year=2019/a.xlsx": valid_xlsx,
        "headings.xlsx": build_xlsx([HEADERS]),
        "unknown.xlsx": build_xlsx([["OBS"], ["x"]]),
        "fraction.xlsx": build_xlsx([["QTD_VENDA"], [1], [1.5]]),
        "cut.xlsx": valid_xlsx[:-40],
        "empty.xlsx": b"",
        ".~lock.a.xlsx#": b"someone",
    }
    return [
        {
            "file_path": path,
            "modified_at": _random_boundary_timestamp(rng),
            "file_bytes": content,
        }
        for path, content in files.items()
    ]
