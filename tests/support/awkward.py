"""Generate a small synthetic dataset covering the data quality issues the feeds can have.

Values are drawn from short lists, so that ties, duplicates and shared employers are frequent.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from random import Random

from skilltide.feeds import ARBEITNOW, FEEDS, REMOTEOK, Feed
from skilltide.rules import SkillRule
from tests.support.tables import (
    Row,
    make_timestamp,
    make_landed_file,
    record,
    make_response,
    make_sighting,
)

LAST_DAY = 69

_KEYS = [
    "",
    " ",
    "7",
    " 7",
    "a",
    "A",
    "ü",
    "😀",
    "x:y",
    *(f"job-{number}" for number in range(110)),
]
_TITLES = [
    "Senior Data Engineer",
    " senior\N{NO-BREAK SPACE} DATA engineer\t",
    "Junior Data Scientist",
    "Full-Stack React Developer",
    "Software\N{SOFT HYPHEN}entwickler:in",
    "Lead Backend Developer (Go)",
    "VERKÄUFERIN",
    "HR Recruiter",
    "Sales Accountant",
    "Werkstudent Marine Biologist",
    "Marine  Bio\N{ZERO WIDTH SPACE}logist 🐙",
    "Video Editor / TV Cutter",
    "Generalist",
    "",
    "\N{NO-BREAK SPACE}",
    None,
]
_COMPANIES = [
    "Acme",
    "ACME ",
    "acme",
    "Ölwerk  GmbH",
    "ÖLWERK GMBH",
    "Bolt",
    "Cog",
    " ",
    "",
    None,
]
_LOCATIONS = ["Berlin", " BERLIN", "Köln", "Remote", "", None]
_DESCRIPTIONS = [
    "<p>Python, SQL and PySpark</p><ul><li>Kafka &amp; dbt</li></ul>",
    "<P>python,  SQL and pyspark</P><ul><li>KAFKA &#38; dbt</li></ul>",
    "Python, SQL, Airflow and Docker on Moor",
    "Rust oder Go; Go-Live im Mai",
    "SQL, R, Go",
    "😀 C&#x26;A, R&amp;D, C-Level, i.d.R. 𝒳R R² but also C/C++ and (R)",
    "NodeJS, ReactJS, React-Native and Vue.js",
    "you excel at swift replies in Power&nbsp;BI and Zelmflow",
    "Py&shy;thon &lt;b&gt; &amp;lt; &copy2025 &#150; &unknown; machine <b>learning</b>",
    "<script>go()</script> a<>b <a\nhref='x'>AutoCAD</a> 1 < 2 QuickBooks",
    "<p>filler text</p> " * 1_500 + "Salesforce and Kotlin at the very end",
    "Nothing technical at all.",
    "Nothing technical at all.",
    "",
    None,
]
_TAGS = [
    '["python", "sql"]',
    '["data","engineer"]',
    '["legal",null,"fullstack"]',
    '["Ocean ","ocean","Go",7,true]',
    '["O\\u00adcean","film","film"]',
    '["film",["nested"],{"a":1}]',
    '["film"]',
    '["", " "]',
    "[null]",
    "[]",
    '["cut off',
    '{"not":"a list"}',
    "null",
    "",
    None,
]
_TIMES = [
    "1736000000",
    " +1736100000 ",
    "-5",
    "0",
    "1736000000000",
    "1.7e9",
    "soon",
    "",
    None,
]
_SALARIES = [
    ("50000", "71500"),
    ("90000", "90000"),
    ("0", "0"),
    ("9", "1"),
    ("lots", "1"),
    (None, None),
]
_DOMAINS = ["data engineer", "frontend", "other/uncategorized", "Data Engineer", None]
_FIELDS = ["Other", "Legal & HR", "Sales & Marketing", None]

DRAFT_SKILL_RULES = [
    SkillRule("Node.js", "framework", 43, terms=("|node|", "|nodejs|")),
    SkillRule("Swift", "mobile_language", 13, guarded_term="=|Swift|"),
    SkillRule("Excel", "bi_tool", 36, guarded_term="|excel|", not_after=("|you%",)),
    SkillRule("Zelmflow", "data_tool", 66, terms=("|zelmflow|",)),
    SkillRule("Moor", "devops", 66, guarded_term="=|Moor|", needs_any=("Docker",)),
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[Row]]:
    """Generate rows for every input table except the rule tables."""
    rng = Random(seed)
    return {
        **{f"bronze_{feed.name}": _random_bronze_rows(feed, rng) for feed in FEEDS},
        "landing_lines": _random_landing_lines(rng),
        "feed_responses": _random_responses(rng),
        "posting_reviews": _random_reviews(rng),
        "skill_drafts": [asdict(draft) for draft in DRAFT_SKILL_RULES],
    }


def _random_content(rng: Random) -> Row:
    def random_url() -> str | None:
        url = f"https://jobs.example/{rng.randrange(400)}"
        return rng.choice([None, "", " ", *[url] * 5])

    salary_min, salary_max = rng.choice(_SALARIES)
    return {
        "title": rng.choice(_TITLES),
        "company": rng.choice(_COMPANIES),
        "location": rng.choice(_LOCATIONS),
        "apply_url": random_url(),
        "url": random_url(),
        "description": rng.choice(_DESCRIPTIONS),
        "tags": rng.choice(_TAGS),
        "remote": rng.choice(["true", "false", "True", "1", "", None]),
        "posted_at": rng.choice(_TIMES),
        "salary_min": salary_min,
        "salary_max": salary_max,
        "job_types": rng.choice(
            ['["Vollzeit"]', '["teilzeit", "TEILZEIT ", null]', "[]", "x"]
        ),
    }


def _mutate_content(content: Row, rng: Random) -> Row:
    new_content = _random_content(rng)
    return content | {
        field: new_content[field] for field in rng.sample(sorted(content), 2)
    }


def _random_bronze_rows(feed: Feed, rng: Random) -> list[Row]:
    """Generate postings with gaps, updates, ties and late arrivals; one hot key has a third of the rows."""
    pull_days = [
        day_offset
        for day_offset in range(LAST_DAY + 1)
        if day_offset % 17 != len(feed.name)
    ]
    rows = []
    for key in [*_KEYS, None]:
        first_day, content = rng.choice(pull_days), _random_content(rng)
        for day_offset in {
            first_day + rng.choice([0, 0, 1, 2, 3, 4, 7, 12]) for _ in range(4)
        } & {*pull_days}:
            ingested_at = make_timestamp(
                min(day_offset + rng.choice([0, 0, 0, 1, 9, 30]), LAST_DAY), 1
            )
            row_content = (
                _mutate_content(content, rng) if rng.random() < 0.3 else content
            )
            rows.append(
                make_sighting(feed, key, day_offset, ingested_at, **row_content)
            )
            if rng.random() < 0.3:
                reingested_at = rng.choice(
                    [ingested_at, make_timestamp(day_offset, 23.9)]
                )
                rows.append(
                    make_sighting(
                        feed,
                        key,
                        day_offset,
                        reingested_at,
                        **_mutate_content(row_content, rng),
                    )
                )
    rows += [
        make_sighting(feed, None, day_offset, _corrupt_record='{"id": 1, "ti')
        for day_offset in (0, 20, 20)
    ]
    rows += rng.sample(rows, 20)
    hot_key_content = _random_content(rng) | {"description": _DESCRIPTIONS[0]}
    rows += [
        make_sighting(feed, "hot", rng.choice(pull_days), **hot_key_content)
        for _ in rows[::2]
    ]
    rng.shuffle(rows)
    return rows


def _random_record(feed: Feed, rng: Random) -> Row:
    """Generate a record with native JSON value types and some fields randomly omitted."""
    content = _random_content(rng) | {
        "tags": rng.choice(
            [["python"], ["data", "engineer"], ["a", None, 3], [], "text", None]
        ),
        "remote": rng.choice([True, False, "true", 1, None]),
        "posted_at": rng.choice([1736000000, "1736000000", -1, 10**30, "soon", None]),
        "office": {"city": "Köln", "id": 5},
        "never_filled": None,
    }
    key = rng.choice(
        [*_KEYS[:30], 7, 8, None, *(f"new-{number}" for number in range(20))]
    )
    full_record = record(feed, key, **content)
    return {field: value for field, value in full_record.items() if rng.random() < 0.93}


def _random_landing_lines(rng: Random) -> list[Row]:
    invalid_lines = [
        "",
        "  \t",
        "plain text",
        '{"id": 1, "slug": "cut',
        '[{"id": 1}]',
        "{} {}",
        "7",
        "{}",
    ]
    trial_records = [
        {"ref": key, "headline": title}
        for key in (7, "7", 8)
        for title in ("iOS", "Git")
    ]
    rows = make_landed_file(
        "trialboard", 70, "part-0.jsonl", [{"id": 1}, "", *trial_records]
    )
    rows += make_landed_file("Remoteok", 70, "part-0.jsonl", [{"id": 1}])
    rows += make_landed_file(REMOTEOK.name, 70, "blank.jsonl", ["", " "])
    files = [
        (70, "0.jsonl", 70),
        (70, "a b+%ü.jsonl", 71),
        (72, "x", 72),
        (0, "late.jsonl", 74),
    ]
    for feed in FEEDS:
        for day_offset, file_name, arrival_day in files:
            extra_fields = {"verified": True} if arrival_day > 71 else {}
            lines = [
                *(_random_record(feed, rng) | extra_fields for _ in range(12)),
                *rng.sample(invalid_lines, 4),
            ]
            rng.shuffle(lines)
            rows += make_landed_file(
                feed.name, day_offset, file_name, [*lines, lines[0]], arrival_day
            )
    rng.shuffle(rows)
    return rows


def _random_responses(rng: Random) -> list[Row]:
    def make_array_body() -> list:
        records = [_random_record(REMOTEOK, rng) for _ in range(4)]
        invalid_items = [{"ID": 1}, {"inner": {"id": 1}}, '{"id": 1}', ["id"], None]
        return [
            {"legal": "notice"},
            *records,
            *invalid_items,
            {"id": 5, "_source": "elsewhere"},
        ]

    def make_page() -> Row:
        return {
            "data": [_random_record(ARBEITNOW, rng), 5, _random_record(ARBEITNOW, rng)],
            "meta": {},
        }

    pulls = [
        (
            make_array_body(),
            {1: make_page(), 2: make_page(), 3: {"data": []}, 4: make_page()},
        ),
        (make_array_body(), {1: make_page(), 3: make_page()}),
        ([], {1: make_page(), 2: "<html>Bad gateway</html>", 3: make_page()}),
        ('[{"id": 1}, {"id"', {1: {"data": None}, 2: make_page()}),
        (None, {1: None}),
        (
            {"id": 1},
            {
                0: make_page(),
                1: {"data": [1]},
                2: make_page(),
                3: {"data": {"slug": "x"}},
            },
        ),
        ("[] []", {1: [make_page()]}),
        (
            make_array_body(),
            {number: {"data": [{"slug": f"page-{number}"}]} for number in range(1, 54)},
        ),
        (make_array_body(), {}),
    ]
    rows = []
    for pull_id, (array_body, pages) in enumerate(pulls, start=1):
        pulled_at = make_timestamp(
            75 + pull_id // 4, rng.choice([0, 3.123456, 23.99999])
        )
        rows.append(make_response(pull_id, REMOTEOK.name, 1, array_body, pulled_at))
        rows += [
            make_response(pull_id, ARBEITNOW.name, *page_entry, pulled_at)
            for page_entry in pages.items()
        ]
    rows.append(make_response(20, ARBEITNOW.name, 2, make_page(), make_timestamp(75)))
    rows.append(
        make_response(
            21, "trialboard", 1, json.dumps(make_array_body()), make_timestamp(75)
        )
    )
    return rows + rows[:12]


def _random_reviews(rng: Random) -> list[Row]:
    return [
        {
            "review_id": review_id,
            "source": rng.choice([feed.name for feed in FEEDS] * 9 + ["trialboard"]),
            "job_id": rng.choice([*_KEYS[:70], "unknown"]),
            "reviewed_at": make_timestamp(rng.randrange(3)),
            "domain": rng.choice(_DOMAINS),
            "broad_field": rng.choice(_FIELDS),
        }
        for review_id in range(200)
    ]
