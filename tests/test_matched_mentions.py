"""Mentions meet their events whatever arrives first, also when the stream stops in between."""

from __future__ import annotations

import pytest

from newsindex.streaming.matched_mentions import (
    MATCHED_MENTIONS_STREAM_SQL,
    keep_matched_mentions,
    matched_mentions_stream,
    read_matched_mentions,
)
from newsindex.streaming.series_stream import table_stream
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_all_mentions_equal_the_sql(spark, tables):
    root = data_dir(tables)
    assert_same_rows(matched_mentions_stream(spark, root).toPandas(), duck(root).execute(MATCHED_MENTIONS_STREAM_SQL).df())


def test_feeds_arrive_in_turns(spark, scratch_dir):
    root = data_dir("sf0.001")
    feeds = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in ("news_events", "event_mentions")}
    out = f"{scratch_dir}/out"

    def deliver(name, part):
        rows = feeds[name].where(f"pmod(hash(event_id, source_file), 2) = {part}")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")

    def run():
        streams = (table_stream(spark, f"{scratch_dir}/{name}", feeds[name].schema) for name in feeds)
        keep_matched_mentions(*streams, out, f"{scratch_dir}/checkpoint").awaitTermination()
        return read_matched_mentions(spark, out)

    for name in feeds:
        feeds[name].limit(0).write.parquet(f"{scratch_dir}/{name}")
    deliver("event_mentions", 0)
    assert run().where("matched").count() == 0
    deliver("news_events", 0)
    some = run().where("matched").count()
    deliver("event_mentions", 1)
    assert run().count() == duck(root).execute(f"SELECT count(*) FROM ({MATCHED_MENTIONS_STREAM_SQL})").fetchone()[0]
    deliver("news_events", 1)
    got = run()
    assert 0 < some < got.where("matched").count()
    assert_same_rows(got.toPandas(), duck(root).execute(MATCHED_MENTIONS_STREAM_SQL).df())
