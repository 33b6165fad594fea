"""Network jobs: influence of countries, stories of linked events, outlets that follow each other, reprints of one report."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsindex.functions.columns import (
    day_key,
    day_to_date,
    epoch_seconds,
    primary_tone,
    stamp_to_timestamp,
    to_double,
    to_number,
    tokens,
    valid_day,
)
from newsindex.operators.graph import connected_components, pagerank, star_edges
from newsindex.operators.selections import with_theme
from newsindex.operators.skew import PARTS, join_spread
from newsindex.plans.articles import ARTICLES_IN_RANGE, load_articles
from newsindex.plans.events import EVENTS_IN_RANGE, load_events
from newsindex.plans.mentions import MENTIONS_IN_RANGE, load_mentions, stamp_sql
from newsindex.plans.sqltext import mean_sql
from newsindex.session import cut_lineage
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START


def country_pagerank(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, damping: float = 0.85) -> DataFrame:
    """PageRank of countries in the network of who acts on whom.

    Nodes are the distinct non-null actor countries (exact text); the edge
    x -> y (x != y) weighs the number of in-range events in which x acts on
    y. Events are read once, into one row for each pair of countries.
    """
    pairs = cut_lineage(load_events(spark, root, start, end).groupBy(
        F.col("actor1_country").alias("src"), F.col("actor2_country").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")))
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("id")).where("id IS NOT NULL")
    edges = pairs.where("src != dst")
    ranks = pagerank(nodes, edges, damping=damping)
    return ranks.select(F.col("id").alias("country"), "rank")


def story_clusters(spark: SparkSession, root: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """Stories: events linked, transitively, by web documents that mention them.

    Every event mentioned on the web (mention type ``1``) belongs to exactly
    one story, identified by its smallest event id. Each document links its
    events as a star around its smallest event, so a document mentioning
    many events adds one edge per event, never all pairs.
    """
    web = cut_lineage(load_mentions(spark, root, start, end).where(F.col("mention_type") == F.lit("1"))
                      .select("event_id", "mention_identifier").distinct())
    nodes = web.select(F.col("event_id").alias("id")).where("id IS NOT NULL").distinct()
    edges = star_edges(web, "mention_identifier", "event_id")
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("story_size"))
    return join_spread(components, sizes, "component").select(
        F.col("id").alias("event_id"), F.col("component").alias("story_id"), "story_size")


EARTH_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two places given in degrees, on a sphere."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(
        F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _boxes(max_km: float) -> tuple[Column, int]:
    """The box of space that holds a place, and how many boxes away a near place can be.

    Space is cut, not the map, so the poles and the 180th meridian are like any other place.
    Two places in one box are always near each other.
    """
    reach = 2 * EARTH_KM * math.sin(min(max_km / (2 * EARTH_KM), math.pi / 2))  # in a straight line
    side = max(reach * 0.999 / math.sqrt(3), 1e-6)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    box = F.struct(*(F.floor(axis * EARTH_KM / side).alias(name) for axis, name in zip(axes, "xyz")))
    return box, math.ceil(reach / side)


def conflict_outbreaks(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                       max_km: float = 50.0, max_days: int = 3) -> DataFrame:
    """Outbreaks of material conflict: events near each other in place and time, directly or through others.

    Events that fall into one box of space and one stretch of days are all near each other
    and count as one group from the start. Only events of neighbouring groups are compared, each place and day
    once, and only the links between groups are followed.
    """
    located = load_events(spark, root, start, end).where("quad_class = '4'").select(
        "event_id", F.date_diff(day_to_date("event_day"), F.lit("1970-01-01")).alias("day"),
        to_double("action_geo_lat").alias("lat"), to_double("action_geo_lon").alias("lon")).where(
        "day IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180").dropDuplicates(["event_id"])
    box, away = _boxes(max_km)
    events = cut_lineage(located.withColumn("box", box).withColumn("days", F.floor(F.col("day") / (max_days + 1))))
    group = ["box", "days"]
    groups = cut_lineage(events.groupBy(*group).agg(F.min("event_id").alias("id")))
    points = cut_lineage(events.select(*group, "lat", "lon", "day").distinct().join(groups, group))

    # The earth has fewer than a million boxes of this size, however many events there are.
    boxes = groups.select("box").distinct()
    around = boxes
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.lit(-away), F.lit(away))))
    around = around.select(F.col("box").alias("from"), F.struct(
        *((F.col(f"box.{axis}") + F.col(axis)).alias(axis) for axis in "xyz")).alias("box")).join(boxes, "box", "left_semi")
    neighbours = groups.select("id", F.col("box").alias("from"), F.explode(F.array("days", F.col("days") + 1)).alias("days")).join(
        around, "from").join(groups.withColumnRenamed("id", "other"), group).where("id != other").select("id", "other")
    theirs = points.select(F.col("id").alias("other"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), F.col("day").alias("day_b"))
    links = neighbours.join(points.select("id", "lat", "lon", "day"), "id").join(theirs, "other").where(
        (F.abs(F.col("day") - F.col("day_b")) <= max_days)
        & (great_circle_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b")) <= max_km)).select(
        F.col("id").alias("src"), F.col("other").alias("dst")).distinct()
    components = connected_components(groups.select("id"), links)
    members = cut_lineage(events.select("event_id", *group).join(groups, group).join(components, "id"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("outbreak_size"))
    # A group is named after its smallest event, so a component is too.
    return join_spread(members, sizes, "component").select("event_id", F.col("component").alias("outbreak_id"), "outbreak_size")


def theme_bilateral_index(spark: SparkSession, root: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, t: str = "ENV") -> DataFrame:
    """Daily Goldstein mean of each country pair over the events that articles on theme ``t`` report on.

    An event counts once for each of its rows, however many documents mention
    it; ``documents`` counts the different documents on the theme behind a row.
    """
    on_theme = with_theme(load_articles(spark, root, start, end), t).select(
        F.col("document_id").alias("mention_identifier"))
    # The semi join comes before the distinct: both its sides are then plain shuffles, so a
    # document or desk label with very many mentions can be split.
    links = cut_lineage(load_mentions(spark, root, start, end).select("event_id", "mention_identifier")
                        .join(on_theme, "mention_identifier", "left_semi").distinct())

    c1, c2 = F.col("actor1_country"), F.col("actor2_country")
    pair = ["day", "country_a", "country_b"]
    scored = load_events(spark, root, start, end).where(c1 != c2).select(
        "event_id", F.col("event_day").alias("day"), F.least(c1, c2).alias("country_a"),
        F.greatest(c1, c2).alias("country_b"), to_number("goldstein").alias("score"))
    rows = cut_lineage(scored.join(links, "event_id", "left_semi"))
    sums = rows.groupBy(*pair).agg(F.count(F.lit(1)).alias("events"), F.sum("score").alias("total"),
                                   F.count("score").alias("n"))
    documents = (rows.select("event_id", *pair).distinct().join(links, "event_id")
                 .select(*pair, "mention_identifier").distinct()
                 .groupBy(*pair).agg(F.count(F.lit(1)).alias("documents")))
    # Stacked rather than joined, since a null day is a day too.
    return sums.unionByName(documents, allowMissingColumns=True).groupBy(*pair).agg(
        F.sum("events").alias("events"),
        F.try_divide(F.sum("total").cast("double"), F.sum("n")).alias("average_goldstein"),
        F.sum("documents").alias("documents"))


THEME_BILATERAL_INDEX_SQL = f"""
WITH links AS (
  SELECT DISTINCT event_id, mention_identifier AS document FROM event_mentions
  WHERE {MENTIONS_IN_RANGE} AND mention_identifier IN (
    SELECT document_id FROM article_records WHERE {ARTICLES_IN_RANGE} AND contains(themes, 'ENV'))
), kept AS (
  SELECT event_id, event_day AS day, goldstein, least(actor1_country, actor2_country) AS country_a,
         greatest(actor1_country, actor2_country) AS country_b
  FROM news_events
  WHERE {EVENTS_IN_RANGE} AND actor1_country <> actor2_country
    AND event_id IN (SELECT event_id FROM links)
), means AS (
  SELECT day, country_a, country_b, count(*) AS events, {mean_sql('goldstein')} AS average_goldstein
  FROM kept GROUP BY ALL
), documents AS (
  SELECT day, country_a, country_b, count(DISTINCT document) AS documents
  FROM kept JOIN links USING (event_id) GROUP BY ALL
)
SELECT m.*, d.documents FROM means m JOIN documents d
  ON m.day IS NOT DISTINCT FROM d.day AND m.country_a = d.country_a AND m.country_b = d.country_b
"""


def outlet_follow_network(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                          window_hours: float = 24.0) -> DataFrame:
    """Which web outlets report events after which others, within ``window_hours``.

    An outlet reports an event when it first mentions it. Outlets of an event are paired once, and
    each pair's sums are added up before they are shuffled, so a widely reported event
    leaves no more than one row for each pair of outlets and task.
    """
    window = int(window_hours * 3600)
    reports = load_mentions(spark, root, start, end).where("mention_type = '1'").select(
        "event_id", "source_name", epoch_seconds(stamp_to_timestamp("mention_time")).alias("at")).where(
        "at IS NOT NULL").groupBy("event_id", "source_name").agg(F.min("at").alias("at"))
    others = reports.select("event_id", F.col("source_name").alias("other"), F.col("at").alias("other_at"))
    gap = F.col("other_at") - F.col("at")
    later, earlier = gap.between(1, window), gap.between(-window, -1)
    pairs = reports.join(others, "event_id").where("source_name < other").groupBy("source_name", "other").agg(
        F.count(F.lit(1)).alias("common"), F.count_if(later).alias("behind"), F.sum(F.when(later, gap)).alias("behind_by"),
        F.count_if(earlier).alias("ahead"), F.sum(F.when(earlier, -gap)).alias("ahead_by"))

    def follows(leader: str, follower: str, events: str, delay: str) -> Column:
        return F.struct(F.col(leader).alias("leader"), F.col(follower).alias("follower"), F.col(events).alias("followed_events"),
                        F.col("common").alias("common_events"),
                        F.try_divide(F.col(delay) / 60, F.col(events)).alias("mean_delay_minutes"))

    return pairs.select(F.inline(F.array(follows("source_name", "other", "behind", "behind_by"),
                                         follows("other", "source_name", "ahead", "ahead_by")))).where("followed_events > 0")


OUTLET_FOLLOW_NETWORK_SQL = f"""
WITH reports AS (
  SELECT event_id, source_name, min({stamp_sql('mention_time')}) AS at FROM event_mentions
  WHERE {MENTIONS_IN_RANGE} AND mention_type = '1' AND {stamp_sql('mention_time')} IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.source_name AS leader, b.source_name AS follower, date_diff('second', a.at, b.at) AS delay
  FROM reports a JOIN reports b ON a.event_id = b.event_id AND a.source_name <> b.source_name
)
SELECT leader, follower, count(*) FILTER (delay BETWEEN 1 AND 86400) AS followed_events, count(*) AS common_events,
       avg(delay / 60) FILTER (delay BETWEEN 1 AND 86400) AS mean_delay_minutes
FROM pairs GROUP BY ALL HAVING followed_events > 0
"""


SKETCH_WORDS = 4
#: Entries are counted by hash, in so many counts, whatever their number.
COUNTS = 1 << 16


def _sketch(hashes: str) -> list[Column]:
    """Sums up a profile in ``SKETCH_WORDS`` * 64 bits, each set if an odd number of entries fall on it, by their ``hashes``.

    An entry that only one of two profiles has changes one bit, so their sketches never differ in more bits than
    the profiles in entries.
    """
    none = F.lit(0).cast("bigint")

    def word(number: int) -> Column:
        def bit(x: Column) -> Column:
            return F.when(F.pmod(x, F.lit(SKETCH_WORDS)) == number,
                          F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(x, 32).cast("int"))).otherwise(none)
        return F.aggregate(hashes, none, lambda bits, x: bits.bitwiseXOR(bit(x))).alias(f"bits_{number}")
    return [word(number) for number in range(SKETCH_WORDS)]


def possibly_alike(profiles: DataFrame, similarity: float = 0.8, max_days: int = 3) -> DataFrame:
    """All pairs of profiles that ``alike_profiles`` finds, and few others: ``src, dst``.

    Profiles this alike share one of their rarest entries, few enough that the others can't
    make up for them, so only profiles with such an entry in common meet. Many that meet have little else in
    common, and the busier the days, the more of them there are for each profile. Their sketches tell them apart
    where they meet, so such pairs are never shuffled.
    """
    hashed = profiles.select("id", "date", "entries", F.transform("entries", lambda entry: F.xxhash64(entry)).alias("hashes"))
    # Counts of one size for any number of entries, so all tasks get them and profiles are ranked where they lie.
    counts = hashed.select(F.explode("hashes").alias("hash")).groupBy(F.pmod("hash", F.lit(COUNTS)).alias("id")).agg(
        F.count(F.lit(1)).alias("n"))
    counts = profiles.sparkSession.range(COUNTS).join(counts, "id", "left").agg(
        F.sort_array(F.collect_list(F.struct("id", F.coalesce("n", F.lit(0)).alias("n"))))["n"].alias("counts"))
    size, bits = F.size("entries"), [f"bits_{word}" for word in range(SKETCH_WORDS)]
    few = (size - F.ceil(size * similarity - 1e-9) + 1).cast("int")
    # A profile can miss fewer of its entries in one that is no smaller.
    fewer = (size - F.ceil(size * (2 * similarity / (1 + similarity)) - 1e-9) + 1).cast("int")
    ranked = F.sort_array(F.transform("entries", lambda entry: F.struct(
        F.get("counts", F.pmod(F.xxhash64(entry), F.lit(COUNTS)).cast("int")).alias("n"), entry.alias("entry"))))["entry"]
    ranked = cut_lineage(hashed.select("*", counts.scalar().alias("counts")).select(
        "id", "date", size.alias("size"), *_sketch("hashes"), fewer.alias("fewer"), F.slice(ranked, F.lit(1), few).alias("rarest")))
    # Days near a date fall into two stretches at most.
    day, days = F.date_diff("date", F.lit("1970-01-01")), 2 * max_days + 1
    larger = ranked.select("id", "date", "size", *bits, F.floor(day / days).alias("stretch"), F.explode("rarest").alias("entry"))
    smaller = ranked.withColumn("stretch", F.explode(F.sequence(F.floor((day - max_days) / days), F.floor((day + max_days) / days)))).select(
        *(F.col(name).alias(f"other_{name}") for name in ("id", "date", "size", *bits)), "stretch",
        F.explode(F.slice("rarest", F.lit(1), F.col("fewer"))).alias("entry"))
    ordered = (F.col("other_size") < F.col("size")) | ((F.col("other_size") == F.col("size")) & (F.col("other_id") < F.col("id")))
    near = (F.abs(F.date_diff("date", "other_date")) <= max_days) & (F.col("other_size") / F.col("size") >= similarity)
    differing = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in bits), F.lit(0))
    most = (F.col("size") + F.col("other_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    # Without the hint Spark may broadcast a side by the size it had before its entries were unpacked.
    return larger.hint("merge").join(smaller, ["entry", "stretch"]).where(ordered & near & (differing <= most)).select(
        F.least("id", "other_id").alias("src"), F.greatest("id", "other_id").alias("dst")).distinct()


def alike_profiles(profiles: DataFrame, similarity: float = 0.8, max_days: int = 3) -> DataFrame:
    """Pairs of profiles at most ``max_days`` apart that share ``similarity`` of all their entries: ``src, dst``.

    ``profiles`` has ``id``, ``date`` and ``entries`` (distinct, not empty, without commas) and should be a checkpoint.
    """
    # As one text, entries take less room in a shuffle than as an array.
    def entries_of(end: str) -> DataFrame:
        return profiles.select(F.col("id").alias(end), F.array_join("entries", ",").alias(f"{end}_entries"))

    src, dst = (F.split(f"{end}_entries", ",") for end in ("src", "dst"))
    shared = F.size(F.array_intersect(src, dst))
    return (possibly_alike(profiles, similarity, max_days)
            .join(entries_of("src"), "src").join(entries_of("dst"), "dst")
            .where(shared / (F.size(src) + F.size(dst) - shared) >= similarity).select("src", "dst"))


def reprint_adjusted_theme_index(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                                 t: str = "ENV", similarity: float = 0.8, max_days: int = 3) -> DataFrame:
    """Daily mean tone of reports on theme ``t``, where a report that many outlets reprint counts once.

    Records are reprints of each other if their content profiles (``gcam``) are alike and they
    appeared within ``max_days``, directly or through others. Records of one day with the
    same profile are added up first, however many there are.
    """
    records = with_theme(load_articles(spark, root, start, end), t).dropDuplicates(["record_id"]).select(
        "record_id", day_key("record_id").alias("day"), to_number(primary_tone("tone")).alias("tone"),
        F.array_sort(F.array_distinct(tokens("gcam", ","))).alias("entries")).where(valid_day("day"))
    alone = F.when(F.size("entries") == 0, F.col("record_id"))
    profiles = cut_lineage(records.groupBy("day", F.array_join("entries", ",").alias("entries"), alone.alias("alone")).agg(
        F.min("record_id").alias("id"), F.count(F.lit(1)).alias("records"), F.sum("tone").alias("total"),
        F.count("tone").alias("n")).withColumns({"date": day_to_date("day"), "entries": tokens("entries", ",")}))
    links = alike_profiles(profiles.where("alone IS NULL"), similarity, max_days)
    reports = profiles.join(connected_components(profiles.select("id"), links), "id").groupBy("component").agg(
        F.min("day").alias("day"), F.sum("records").alias("records"),
        F.try_divide(F.sum("total").cast("double"), F.sum("n")).alias("tone"))
    return reports.groupBy("day").agg(F.count(F.lit(1)).alias("reports"), F.sum("records").alias("records"),
                                      F.avg("tone").alias("average_tone"))
