"""Definitions of the polled job boards and their field mappings to the common schema."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Pagination:
    """Settings for a job board that returns each pull as numbered pages."""

    records_field: str
    max_pages: int


@dataclass(frozen=True)
class Feed:
    """A job board and the source field that maps to each posting column.

    Unmapped columns are null. ``urls`` is in order of preference. ``always_remote`` marks a
    board that lists only remote jobs, and ``paging`` is ``None`` for one that responds with a
    single array.
    """

    name: str
    key: str
    title: str | None = None
    company: str | None = None
    location: str | None = None
    urls: tuple[str, ...] = ()
    description: str | None = None
    tags: str | None = None
    remote: str | None = None
    posted_at: str | None = None
    always_remote: bool = False
    paging: Pagination | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch("[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"{self.name!r} is not fit to name a feed's folders and tables"
            )

    def to_json(self) -> str:
        """Serialize the feed's name and field mapping to a JSON object."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Feed:
        """Deserialize a feed from the :meth:`to_json` format; unmapped columns may be omitted."""
        config = json.loads(text)
        paging = config.get("paging") and Pagination(**config["paging"])
        return cls(**config | {"urls": tuple(config.get("urls", ())), "paging": paging})

    @property
    def fields(self) -> tuple[str, ...]:
        """The distinct source fields that map to the common schema."""
        source_fields = (self.key, self.title, self.company, self.location, *self.urls)
        source_fields += (self.description, self.tags, self.remote, self.posted_at)
        return tuple(
            dict.fromkeys(field for field in source_fields if field is not None)
        )


REMOTEOK = Feed(
    name="remoteok",
    key="id",
    title="position",
    company="company",
    location="location",
    urls=("apply_url", "url"),
    description="description",
    tags="tags",
    posted_at="epoch",
    always_remote=True,
)
ARBEITNOW = Feed(
    name="arbeitnow",
    key="slug",
    title="title",
    company="company_name",
    location="location",
    urls=("url",),
    description="description",
    tags="tags",
    remote="remote",
    posted_at="created_at",
    paging=Pagination(records_field="data", max_pages=50),
)
FEEDS = (REMOTEOK, ARBEITNOW)


def get_feed_by_name(name: str, feeds: Sequence[Feed] = FEEDS) -> Feed:
    """Look up a feed by exact name, raising ``ValueError`` if it is unknown."""
    for feed in feeds:
        if feed.name == name:
            return feed
    known_names = ", ".join(feed.name for feed in feeds)
    raise ValueError(f"unknown feed {name!r}; known feeds are {known_names}")
