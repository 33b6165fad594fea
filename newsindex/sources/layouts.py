"""Column layouts of the three news feeds and of the file listing.

Raw feed files are headerless and tab-separated, so names bind by position.
The names below are this library's snake_case names for the published field
order of each feed (events: 58 fields, mentions: 16, article records: 27).
"""

from __future__ import annotations

from dataclasses import dataclass

# Event export fields, in file order (index 0 .. 57).
EVENT_COLUMNS = (
    "event_id", "event_day", "event_month", "event_year", "fraction_date",
    "actor1_code", "actor1_name", "actor1_country", "actor1_group", "actor1_ethnicity",
    "actor1_religion1", "actor1_religion2", "actor1_type1", "actor1_type2", "actor1_type3",
    "actor2_code", "actor2_name", "actor2_country", "actor2_group", "actor2_ethnicity",
    "actor2_religion1", "actor2_religion2", "actor2_type1", "actor2_type2", "actor2_type3",
    "is_root_event", "event_code", "event_base_code", "event_root_code", "quad_class",
    "goldstein", "num_mentions", "num_sources", "num_articles", "avg_tone",
    "actor1_geo_type", "actor1_geo_name", "actor1_geo_country", "actor1_geo_adm1",
    "actor1_geo_lat", "actor1_geo_lon", "actor1_geo_feature",
    "actor2_geo_type", "actor2_geo_name", "actor2_geo_country", "actor2_geo_adm1",
    "actor2_geo_lat", "actor2_geo_lon", "actor2_geo_feature",
    "action_geo_type", "action_geo_name", "action_geo_country", "action_geo_adm1",
    "action_geo_lat", "action_geo_lon", "action_geo_feature",
    "date_added", "source_url",
)

# Mention fields, in file order (index 0 .. 15).
MENTION_COLUMNS = (
    "event_id", "event_time", "mention_time", "mention_type", "source_name",
    "mention_identifier", "sentence_id", "actor1_offset", "actor2_offset",
    "action_offset", "in_raw_text", "confidence", "doc_length", "doc_tone",
    "translation_info", "extras",
)

# Article record fields, in file order (index 0 .. 26).
ARTICLE_COLUMNS = (
    "record_id", "published", "source_collection", "source_name", "document_id",
    "counts", "counts_v2", "themes", "themes_v2", "locations", "locations_v2",
    "persons", "persons_v2", "organizations", "organizations_v2", "tone", "dates",
    "gcam", "sharing_image", "related_images", "social_images", "social_videos",
    "quotations", "all_names", "amounts", "translation_info", "extras_xml",
)


@dataclass(frozen=True)
class FeedLayout:
    """How one feed is stored: its folder and table name, file suffix and fields.

    ``adaptive`` feeds accept rows wider than ``columns``; the fields beyond
    them are kept in an ``extra_fields`` array. Fixed feeds must have exactly
    ``len(columns)`` fields per row.
    """

    feed: str
    table: str
    suffix: str
    columns: tuple[str, ...]
    adaptive: bool = False
    id_column: str | None = None

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def table_columns(self) -> tuple[str, ...]:
        """Columns of the feed table: fields, extras when adaptive, source file."""
        extra = ("extra_fields",) if self.adaptive else ()
        return self.columns + extra + ("source_file",)


EVENTS = FeedLayout("events", "news_events", ".export.CSV", EVENT_COLUMNS,
                    adaptive=True, id_column="event_id")
MENTIONS = FeedLayout("mentions", "event_mentions", ".mentions.CSV", MENTION_COLUMNS)
ARTICLES = FeedLayout("gkg", "article_records", ".gkg.csv", ARTICLE_COLUMNS,
                      id_column="record_id")

FEEDS = {layout.feed: layout for layout in (EVENTS, MENTIONS, ARTICLES)}

# Integer-typed fields; every other feed field stays text exactly as delivered.
BIGINT_COLUMNS = frozenset({"event_id"})

FEED_FILES_TABLE = "feed_files"

# Deliveries per feed and day: one batch every 15 minutes.
BATCHES_PER_DAY = 96

DEFAULT_START = "2019-06-30"
DEFAULT_END = "2024-06-30"
