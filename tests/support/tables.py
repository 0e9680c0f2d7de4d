"""Write small input tables from rows given as dictionaries."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from skilltide.builtin_rules import default_rules
from skilltide.feeds import ARBEITNOW, REMOTEOK, Feed

Row = dict[str, Any]

_FIRST_MONDAY = date(2025, 1, 6)
_TEXT = pa.string()
_TEXTS = pa.list_(pa.string())
_INSTANT = pa.timestamp("us", "UTC")


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, _TEXT)


_LINEAGE_SCHEMA = {
    **_string_fields("_source", "_ingested_at", "_corrupt_record", "_source_file"),
    "ingestion_date": pa.date32(),
    "_bronze_ingested_at": _INSTANT,
}
_SKILL_RULES_SCHEMA = {
    **_string_fields("skill", "category", "guarded_term"),
    **dict.fromkeys(("terms", "not_after", "not_before", "needs_any"), _TEXTS),
    "skill_order": pa.int32(),
}
_SCHEMAS = {
    "bronze_remoteok": _string_fields(*REMOTEOK.fields, "salary_min", "salary_max")
    | _LINEAGE_SCHEMA,
    "bronze_arbeitnow": _string_fields(*ARBEITNOW.fields, "job_types")
    | _LINEAGE_SCHEMA,
    "landing_lines": {
        **_string_fields("source", "file_name", "line"),
        "ingestion_date": pa.date32(),
        "line_no": pa.int64(),
        "modified_at": _INSTANT,
        "arrived_at": _INSTANT,
    },
    "feed_responses": {
        **_string_fields("source", "body"),
        "pull_id": pa.int64(),
        "pulled_at": _INSTANT,
        "page": pa.int32(),
    },
    "posting_reviews": {
        **_string_fields("source", "job_id", "domain", "broad_field"),
        "review_id": pa.int64(),
        "reviewed_at": _INSTANT,
    },
    "skill_rules": _SKILL_RULES_SCHEMA,
    "skill_drafts": _SKILL_RULES_SCHEMA,
    "label_rules": {
        **_string_fields("taxonomy", "kind", "label", "term"),
        "rule_id": pa.int64(),
        "priority": pa.int32(),
    },
}


def day(day_offset: int) -> date:
    """Return the date ``day_offset`` days after the reference Monday (day 0)."""
    return _FIRST_MONDAY + timedelta(days=day_offset)


def make_timestamp(day_offset: int, hours: float = 4) -> datetime:
    return datetime.combine(day(day_offset), time(), UTC) + timedelta(hours=hours)


def record(feed: Feed, key: Any, **fields: Any) -> Row:
    """Build a record, mapping common-schema field names to the feed's; other names are unchanged."""
    field_mapping = {
        "title": feed.title,
        "company": feed.company,
        "posted_at": feed.posted_at,
    }
    return {feed.key: key} | {
        field_mapping.get(field, field): value for field, value in fields.items()
    }


def make_sighting(
    feed: Feed,
    key: str | None,
    day_offset: int,
    ingested_at: datetime | None = None,
    **fields: Any,
) -> Row:
    """Build a Bronze row for the given day; ``ingested_at`` defaults to 04:00 UTC that day."""
    return record(feed, key, **fields) | {
        "ingestion_date": day(day_offset),
        "_bronze_ingested_at": ingested_at or make_timestamp(day_offset),
        "_source_file": f"file:/landing/source={feed.name}/ingestion_date={day(day_offset)}/part-0.jsonl",
    }


def make_sightings(
    key: str | None, *days: int, feed: Feed = ARBEITNOW, **fields: Any
) -> list[Row]:
    """Build a posting's Bronze rows for the given days, all with the same content."""
    return [make_sighting(feed, key, day_offset, **fields) for day_offset in days]


def postings(*titles: str | None, **fields: Any) -> list[Row]:
    """Build one day-0 posting per title, with keys "0", "1" and so on."""
    return [
        row
        for i, title in enumerate(titles)
        for row in make_sightings(str(i), 0, title=title, **fields)
    ]


def make_landed_file(
    source: str,
    day_offset: int,
    file_name: str,
    lines: Sequence[Row | str],
    arrival_day: int | None = None,
) -> list[Row]:
    """Build one file's ``landing_lines`` rows; records are serialized as JSON, strings kept as is."""
    return [
        {
            "source": source,
            "ingestion_date": day(day_offset),
            "file_name": file_name,
            "line_no": line_no,
            "modified_at": make_timestamp(day_offset, 3),
            "arrived_at": make_timestamp(
                day_offset if arrival_day is None else arrival_day, 3
            ),
            "line": (
                line
                if isinstance(line, str)
                else json.dumps(line, separators=(",", ":"))
            ),
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def make_response(
    pull_id: int, source: str, page: int, body: Any, pulled_at: datetime
) -> Row:
    """Build a ``feed_responses`` row; list and dict bodies are serialized as JSON, strings kept as is."""
    body_text = (
        body if body is None or isinstance(body, str) else json.dumps(body, indent=1)
    )
    return {
        "pull_id": pull_id,
        "source": source,
        "pulled_at": pulled_at,
        "page": page,
        "body": body_text,
    }


def write_dataset(data_dir: Path, **tables: Sequence[Row]) -> str:
    """Write every input table. Omitted tables are empty, except rule tables, which use the built-in rules."""
    rules = default_rules()
    defaults = {
        "skill_rules": [asdict(rule) for rule in rules.skills],
        "label_rules": [
            {"taxonomy": taxonomy.name, **asdict(rule)}
            for taxonomy in rules.taxonomies
            for rule in taxonomy.rules
        ],
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in (dict.fromkeys(_SCHEMAS, ()) | defaults | tables).items():
        table = pa.Table.from_pylist(list(rows), pa.schema(_SCHEMAS[table_name]))
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[Row]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
