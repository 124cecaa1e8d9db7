"""Guide links: which games are due, parsing guide pages, matching links to
achievements and picking permalinks from search results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.text import name_key
from questlog.functions.timeutil import as_datetime, ts_literal
from questlog.operators.latest import pick_min
from questlog.operators.paging import top_k
from questlog.sources.model import SCHEMAS, Tables, table_job
from questlog.sources.store import TableStore, dataset_root, fingerprint

PAGE_PLATFORMS = ("steam", "xbox")
REFRESH_DAYS = 30
BATCH_SIZE = 8
SEARCH_RESULTS = 3
# An achievement permalink: '/a' + digits + '/' + slug + '-achievement'.
PERMALINK = r"/a[0-9]+/[A-Za-z0-9-]+-achievement"
# Anchors on guide pages that link to an achievement (lower-case slugs).
GUIDE_ANCHOR = r"""href\s*=\s*["'](/a[0-9]+/[a-z0-9-]+-achievement)["']"""


def guide_refresh_due(t: Tables, as_of=None) -> DataFrame:
    """Games whose guide links are due: page mode or search mode."""
    cutoff = ts_literal(as_datetime(as_of) - dt.timedelta(days=REFRESH_DAYS))
    unlinked = (t.achievements.filter(F.col("guide_url").isNull())
                .select(F.col("platform_game_id").alias("id")).distinct()
                .withColumn("search_due", F.lit(True)))
    g = t.platform_games.join(unlinked, "id", "left")
    page_due = F.col("platform").isin(*PAGE_PLATFORMS) & (
        F.col("guide_links_fetched_at").isNull() | (F.col("guide_links_fetched_at") < cutoff))
    return (g.select(F.col("id").alias("platform_game_id"), "platform", page_due.alias("page_due"),
                     F.coalesce(F.col("search_due"), F.lit(False)).alias("search_due"))
            .filter(F.col("page_due") | F.col("search_due")))


def guide_lookup_batch(t: Tables, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per game, the oldest named achievements still without a guide link."""
    rows = t.achievements.filter(F.col("name").isNotNull() & F.col("guide_url").isNull())
    ranked = top_k(rows, ["platform_game_id"], [F.col("created_seq"), F.col("id")], batch_size,
                   "batch_pos")
    return ranked.select("platform_game_id", F.col("batch_pos").cast("int"),
                         F.col("id").alias("achievement_id"), "name")


def pick_guide_permalinks(t: Tables) -> DataFrame:
    """For each searched achievement, the first of its top three results that
    is an achievement permalink (NULL when none is)."""
    cand = (t.lookup_candidates.filter((F.col("provider") == "guide")
                                       & F.col("rank").between(1, SEARCH_RESULTS))
            .withColumnRenamed("target_id", "achievement_id")
            .join(t.achievements.select(F.col("id").alias("achievement_id")), "achievement_id",
                  "left_semi"))
    flagged = cand.withColumn("is_link", F.coalesce(F.col("url").rlike(PERMALINK), F.lit(False)))
    best = pick_min(flagged, ["achievement_id"], [~F.col("is_link"), F.col("rank")], ["is_link", "url"])
    return best.select("achievement_id", F.when(F.col("is_link"), F.col("url")).alias("guide_url"))


def extract_guide_links(t: Tables) -> DataFrame:
    """One permalink per game and loose achievement name from guide pages;
    the first in document order (earliest fetch first) wins."""
    pages = t.landed_responses.filter((F.col("endpoint") == "guide_page") & (F.col("status") == 200))
    found = pages.select("platform", F.col("request_key").alias("platform_app_id"), "fetched_at",
                         F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(GUIDE_ANCHOR), 1))
                         .alias("pos", "url"))
    slug_part = F.regexp_extract(F.col("url"), r"/a[0-9]+/([a-z0-9-]+)-achievement", 1)
    keyed = found.withColumn("name_key", name_key(slug_part)).filter(F.col("name_key") != "")
    return pick_min(keyed, ["platform", "platform_app_id", "name_key"], ["fetched_at", "pos"], ["url"])


def _attached(t: Tables, games: DataFrame | None = None) -> DataFrame:
    links = extract_guide_links(t)
    g = (t.platform_games if games is None else games).select(
        F.col("id").alias("platform_game_id"), "platform", "platform_app_id")
    mapped = links.join(g, ["platform", "platform_app_id"], "inner")
    counts = mapped.groupBy("platform_game_id").agg(F.count(F.lit(1)).alias("links_found"))
    ach = (t.achievements.select(F.col("id").alias("achievement_id"), "platform_game_id",
                                 "guide_url", name_key(F.col("name")).alias("name_key"))
           .join(counts, "platform_game_id", "inner"))
    by_key = mapped.select("platform_game_id", "name_key", F.col("url").alias("_link"))
    out = ach.join(by_key, ["platform_game_id", "name_key"], "left")
    return out.select("achievement_id", "platform_game_id",
                      F.when((F.col("name_key") != "") & F.col("_link").isNotNull(), F.col("_link"))
                      .otherwise(F.col("guide_url")).alias("guide_url"),
                      F.col("links_found").cast("long"))


def attach_guide_links(t: Tables) -> DataFrame:
    """Links parsed from guide pages attached to the game's achievements by
    loose name key; achievements without a match keep their link."""
    return _attached(t)


def attach_guide_links_job(spark, data_dir: str, as_of=None) -> DataFrame:
    """Attach links and write the next achievements and catalogue versions:
    games with links get their guide page URL, every fetched game gets its
    fetch time stamped."""
    t = Tables.read(spark, data_dir)
    attached = _attached(t)
    fetched = (t.landed_responses.filter((F.col("endpoint") == "guide_page") & (F.col("status") == 200))
               .groupBy("platform", F.col("request_key").alias("platform_app_id"))
               .agg(F.max("fetched_at").alias("_fetched")))
    found = attached.select("platform_game_id").distinct().withColumn("_found", F.lit(True))
    g = (t.platform_games.join(fetched, ["platform", "platform_app_id"], "left")
         .join(found.withColumnRenamed("platform_game_id", "id"), "id", "left"))
    page_url = None
    from questlog.plans.enrich import GUIDE_GAME_TEMPLATES, guide_slug
    for p, tpl in GUIDE_GAME_TEMPLATES.items():
        pre, post = tpl.split("{slug}")
        e = F.concat(F.lit(pre), guide_slug(F.col("name")), F.lit(post))
        page_url = F.when(F.col("platform") == p, e) if page_url is None else page_url.when(
            F.col("platform") == p, e)
    games = g.withColumn("guide_url", F.when(F.col("_found").isNotNull(), F.coalesce(page_url, F.col("guide_url")))
                         .otherwise(F.col("guide_url"))) \
        .withColumn("guide_links_fetched_at", F.coalesce(F.col("_fetched"), F.col("guide_links_fetched_at"))) \
        .select(*[f.name for f in SCHEMAS["platform_games"]])
    ach = (t.achievements.join(attached.select(F.col("achievement_id").alias("id"),
                                               F.col("guide_url").alias("_new")), "id", "left")
           .withColumn("guide_url", F.coalesce(F.col("_new"), F.col("guide_url"))).drop("_new"))
    store = TableStore(spark, dataset_root(spark, data_dir, "guide_links"))
    version = fingerprint(t.landed_responses.filter(F.col("endpoint") == "guide_page")) + \
        fingerprint(t.achievements.select("id", "guide_url"))
    store.publish(version, {"achievements": ach, "platform_games": games, "attached": attached})
    return store.read("attached", version)


def refreshed_guide_urls(t: Tables, as_of=None) -> DataFrame:
    """achievement_id, guide_url after a full refresh pass."""
    due = guide_refresh_due(t, as_of).filter(F.col("page_due")).select("platform_game_id")
    attached = (_attached(t).join(due, "platform_game_id", "left_semi")
                .select("achievement_id", F.col("guide_url").alias("_page")))
    batch = guide_lookup_batch(t).select("achievement_id").withColumn("_in_batch", F.lit(True))
    picked = pick_guide_permalinks(t).select("achievement_id", F.col("guide_url").alias("_search"))
    a = (t.achievements.select(F.col("id").alias("achievement_id"), "platform_game_id", "guide_url")
         .join(attached, "achievement_id", "left").join(batch, "achievement_id", "left")
         .join(picked, "achievement_id", "left"))
    after_page = F.coalesce(F.col("_page"), F.col("guide_url"))
    return a.select("achievement_id",
                    F.when(after_page.isNull() & F.col("_in_batch").isNotNull(), F.col("_search"))
                    .otherwise(after_page).alias("guide_url"))


def refresh_guide_links(t: Tables, as_of=None) -> DataFrame:
    """End-to-end guide refresh: due pages, then permalink search for the rest."""
    return refreshed_guide_urls(t, as_of)


def refresh_guide_links_job(spark, data_dir: str, as_of=None) -> DataFrame:
    """Write the next achievements version and stamp refreshed games."""
    t = Tables.read(spark, data_dir)
    urls = refreshed_guide_urls(t, as_of)
    ach = (t.achievements.drop("guide_url").join(urls.withColumnRenamed("achievement_id", "id"), "id")
           .select(*[f.name for f in SCHEMAS["achievements"]]))
    due = guide_refresh_due(t, as_of).filter(F.col("page_due")).select(F.col("platform_game_id").alias("id"))
    fetched = (t.landed_responses.filter((F.col("endpoint") == "guide_page") & (F.col("status") == 200))
               .groupBy("platform", F.col("request_key").alias("platform_app_id"))
               .agg(F.max("fetched_at").alias("_f")))
    games = (t.platform_games.join(fetched, ["platform", "platform_app_id"], "left")
             .join(due.withColumn("_due", F.lit(True)), "id", "left")
             .withColumn("guide_links_fetched_at",
                         F.when(F.col("_due").isNotNull() & F.col("_f").isNotNull(), F.col("_f"))
                         .otherwise(F.col("guide_links_fetched_at")))
             .select(*[f.name for f in SCHEMAS["platform_games"]]))
    store = TableStore(spark, dataset_root(spark, data_dir, "guide_refresh"))
    version = fingerprint(t.achievements.select("id", "guide_url")) + fingerprint(
        t.lookup_candidates.filter(F.col("provider") == "guide").drop("platform_ids"))
    store.publish(version, {"achievements": ach, "platform_games": games})
    return store.read("achievements", version).select(F.col("id").alias("achievement_id"), "guide_url")


guide_refresh_due_job = table_job(guide_refresh_due)
guide_lookup_batch_job = table_job(guide_lookup_batch)
pick_guide_permalinks_job = table_job(pick_guide_permalinks)
extract_guide_links_job = table_job(extract_guide_links)
