"""Catalogue enrichment: covers, backdrops, time-to-beat and title keys.

Third-party lookups land as ranked candidate rows (``lookup_candidates``);
choosing among them is an aggregate per game (``min``/``max`` of a
(priority, rank, value) tuple), combined map-side, then a left join back to
the catalogue. Misses are recorded with markers (-1 or '') so they are not
retried unless asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.functions.unicode import nfkd
from questlog.functions.text import name_key, search_title, slug, strip_symbols, trim_space
from questlog.operators.latest import pick_max, pick_min
from questlog.sources.model import SCHEMAS, Tables, table_job
from questlog.sources.store import TableStore, dataset_root, fingerprint

PROVIDERS = ("cover", "backdrop", "time")
# Cover-database platform ids a candidate must list for a game of that
# platform to qualify; other platforms have no condition.
COVER_PLATFORM_IDS = {"xbox": [12, 49, 169], "steam": [6]}
# Backdrop preference: (step, kind, style or None for any, dimensions or None for any).
BACKDROP_STEPS = [
    (1, "hero", None, None),
    (2, "grid", "no_logo", "460x215"),
    (3, "grid", "no_logo", "920x430"),
    (4, "grid", None, "460x215"),
    (5, "grid", None, "920x430"),
]


def clean_catalog_titles(t: Tables) -> DataFrame:
    """Search-ready titles for every catalogue game."""
    return t.platform_games.select("id", "name", search_title(F.col("name")).alias("search_title"),
                                   strip_symbols(F.col("name")).alias("cover_title"))


def build_match_keys(t: Tables) -> DataFrame:
    """Slug and loose name key of every game and achievement name."""
    games = t.platform_games.select(F.lit("game").alias("source"), "id", "name")
    ach = t.achievements.select(F.lit("achievement").alias("source"), "id", "name")
    return games.unionByName(ach).select("source", "id", slug(F.col("name")).alias("slug"),
                                         name_key(F.col("name")).alias("name_key"))


def backlog(games: DataFrame, retry: bool = False, force: bool = False) -> DataFrame:
    """(provider, platform_game_id, platform, search_title) for games due."""
    g = games.filter(F.col("total_achievements") > 0)
    cover_due = F.col("igdb_id").isNull() | (F.lit(retry) & (F.col("igdb_id") == -1))
    backdrop_due = (F.lit(force) | F.col("sgdb_cover_url").isNull()
                    | (F.lit(retry) & (F.col("sgdb_cover_url") == "")))
    time_due = F.col("hltb_main").isNull()
    due = F.filter(F.array(F.when(cover_due, F.lit("cover")), F.when(backdrop_due, F.lit("backdrop")),
                           F.when(time_due, F.lit("time"))), lambda p: p.isNotNull())
    rows = g.select(F.col("id").alias("platform_game_id"), "platform", "name",
                    F.explode(due).alias("provider"))
    title = F.when(F.col("provider") == "time", search_title(F.col("name"))).otherwise(
        trim_space(strip_symbols(F.col("name"))))
    return rows.select("provider", "platform_game_id", "platform", title.alias("search_title"))


def enrichment_backlog(t: Tables, retry: bool = False, force: bool = False) -> DataFrame:
    """Per provider, catalogue games with achievements still lacking a value."""
    return backlog(t.platform_games, retry, force)


def _candidates(t: Tables, provider: str) -> DataFrame:
    return (t.lookup_candidates.filter(F.col("provider") == provider)
            .withColumnRenamed("target_id", "platform_game_id"))


def _due(t: Tables, provider: str, games: DataFrame | None = None) -> DataFrame:
    games = t.platform_games if games is None else games
    return (backlog(games).filter(F.col("provider") == provider)
            .select("platform_game_id", "platform"))


def enrich_covers(t: Tables) -> DataFrame:
    """Cover of each due game from its lowest-ranked qualifying candidate."""
    due = _due(t, "cover")
    cand = _candidates(t, "cover").join(due, "platform_game_id", "inner")
    ids = F.coalesce(F.col("platform_ids"), F.array().cast("array<int>"))
    cond = F.lit(True)
    for platform, allowed in COVER_PLATFORM_IDS.items():
        ok = F.arrays_overlap(ids, F.array(*[F.lit(i) for i in allowed]))
        cond = F.when(F.col("platform") == platform, F.coalesce(ok, F.lit(False))).otherwise(cond)
    qualifying = cand.filter(F.col("url").isNotNull() & (F.col("url") != "") & cond)
    best = pick_min(qualifying, ["platform_game_id"], ["rank"], ["candidate_id", "url"])
    out = due.join(best, "platform_game_id", "left")
    url = F.replace(F.replace(F.col("url"), F.lit("//"), F.lit("https://")),
                    F.lit("t_thumb"), F.lit("t_cover_big_2x"))
    return out.select("platform_game_id",
                      F.when(F.col("url").isNull(), F.lit(-1).cast("long"))
                      .otherwise(F.col("candidate_id")).alias("igdb_id"),
                      url.alias("cover_url"))


def enrich_backdrops(t: Tables) -> DataFrame:
    """Backdrop of each due game from the top search hit; a miss is ''."""
    due = _due(t, "backdrop")
    cand = (_candidates(t, "backdrop").filter((F.col("hit_rank") == 1) & F.col("url").isNotNull())
            .join(due, "platform_game_id", "inner"))
    step = None
    for n, kind, style, dims in BACKDROP_STEPS:
        cond = F.col("kind") == kind
        if style is not None:
            cond = cond & (F.col("style") == style)
        if dims is not None:
            cond = cond & (F.col("dimensions") == dims)
        step = F.when(cond, F.lit(n)) if step is None else step.when(cond, F.lit(n))
    ranked = cand.withColumn("step", step).filter(F.col("step").isNotNull())
    best = pick_min(ranked, ["platform_game_id"], ["step", "rank"], ["url"])
    return (due.join(best, "platform_game_id", "left")
            .select("platform_game_id", F.coalesce(F.col("url"), F.lit("")).alias("sgdb_cover_url")))


def enrich_time_to_beat(t: Tables) -> DataFrame:
    """Time-to-beat of each due game from its most similar candidate."""
    due = _due(t, "time")
    cand = _candidates(t, "time").join(due, "platform_game_id", "inner")
    best = pick_max(cand, ["platform_game_id"],
                    [F.col("similarity"), F.negative(F.col("rank"))],
                    ["main_story", "main_extra", "completionist"])
    out = due.join(best.withColumn("_hit", F.lit(True)), "platform_game_id", "left")

    def pos(c):
        return F.when(F.col(c) > 0, F.col(c))

    return out.select("platform_game_id",
                      F.coalesce(pos("main_story"), F.lit(-1.0)).alias("hltb_main"),
                      pos("main_extra").alias("hltb_extra"),
                      pos("completionist").alias("hltb_complete"))


def enriched_catalog(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Next catalogue with enrichment applied, and the chosen covers."""
    covers = enrich_covers(t)
    backdrops = enrich_backdrops(t)
    times = enrich_time_to_beat(t)
    g = (t.platform_games.alias("g")
         .join(covers.alias("c"), F.col("g.id") == F.col("c.platform_game_id"), "left")
         .join(backdrops.alias("b"), F.col("g.id") == F.col("b.platform_game_id"), "left")
         .join(times.alias("h"), F.col("g.id") == F.col("h.platform_game_id"), "left"))
    has_time = F.col("h.platform_game_id").isNotNull()
    cols = []
    for f in SCHEMAS["platform_games"]:
        c = F.col(f"g.{f.name}")
        if f.name == "igdb_id":
            c = F.when(F.col("c.platform_game_id").isNotNull(), F.col("c.igdb_id")).otherwise(c)
        elif f.name == "sgdb_cover_url":
            c = F.when(F.col("b.platform_game_id").isNotNull(), F.col("b.sgdb_cover_url")).otherwise(c)
        elif f.name in ("hltb_main", "hltb_extra", "hltb_complete"):
            c = F.when(has_time, F.col(f"h.{f.name}")).otherwise(c)
        cols.append(c.alias(f.name))
    catalog = g.select(*cols)
    cover_rows = (covers.filter(F.col("igdb_id") > 0)
                  .join(t.platform_games.select(F.col("id").alias("platform_game_id"), "name"),
                        "platform_game_id")
                  .select(F.col("igdb_id").alias("id"), "name", slug(F.col("name")).alias("slug"),
                          "cover_url", "platform_game_id"))
    # Several games can share a cover; the first game names it.
    return catalog, pick_min(cover_rows, ["id"], ["platform_game_id"], ["name", "slug", "cover_url"])


ENRICHMENT_COLUMNS = ["id", "igdb_id", "sgdb_cover_url", "hltb_main", "hltb_extra", "hltb_complete"]


def enrich_catalog(t: Tables) -> DataFrame:
    """Next catalogue enrichment columns after one enrichment pass."""
    return enriched_catalog(t)[0].select(*ENRICHMENT_COLUMNS)


def enrich_catalog_job(spark, data_dir: str) -> DataFrame:
    """Write the next catalogue version and the cover catalogue rows; the same
    inputs map to the same committed version, so a second run changes nothing."""
    t = Tables.read(spark, data_dir)
    store = TableStore(spark, dataset_root(spark, data_dir, "enrich"))
    version = fingerprint(t.platform_games.select(*ENRICHMENT_COLUMNS, "total_achievements")) + \
        fingerprint(t.lookup_candidates.drop("platform_ids"))
    if not store.is_committed(version):
        catalog, covers = enriched_catalog(t)
        store.publish(version, {"platform_games": catalog, "igdb_games": covers})
    return store.read("platform_games", version).select(*ENRICHMENT_COLUMNS)


def reset_enrichment(t: Tables, providers=PROVIDERS, platform: str | None = None) -> DataFrame:
    """Clear chosen enrichment columns so those games re-enter the backlog."""
    g = t.platform_games
    chosen = set(providers)
    igdb = F.col("igdb_id")
    if "cover" in chosen:
        hit = F.lit(True) if platform is None else (F.col("platform") == platform)
        igdb = F.when(hit, F.lit(None).cast("long")).otherwise(igdb)
    sgdb = F.lit(None).cast("string") if "backdrop" in chosen else F.col("sgdb_cover_url")
    hl = [(F.lit(None).cast("double") if "time" in chosen else F.col(c)).alias(c)
          for c in ("hltb_main", "hltb_extra", "hltb_complete")]
    return g.select("id", igdb.alias("igdb_id"), sgdb.alias("sgdb_cover_url"), *hl)


def clear_guide_links(t: Tables, game_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forget the guide links of the games in ``game_ids`` (column ``id``) so
    they are fetched again: their achievements lose guide_url, the games lose
    guide_url and the fetch stamp. Returns (next games, next achievements)."""
    ids = game_ids.select("id").distinct().withColumn("_clear", F.lit(True))
    g = t.platform_games.join(ids, "id", "left")
    clear = F.col("_clear").isNotNull()
    games = g.withColumn("guide_url", F.when(clear, F.lit(None).cast("string")).otherwise(F.col("guide_url"))) \
        .withColumn("guide_links_fetched_at",
                    F.when(clear, F.lit(None).cast("timestamp")).otherwise(F.col("guide_links_fetched_at"))) \
        .drop("_clear")
    a = t.achievements.join(ids.withColumnRenamed("id", "platform_game_id"), "platform_game_id", "left")
    ach = a.withColumn("guide_url", F.when(F.col("_clear").isNotNull(), F.lit(None).cast("string"))
                       .otherwise(F.col("guide_url"))).drop("_clear")
    return (games.select(*[f.name for f in SCHEMAS["platform_games"]]),
            ach.select(*[f.name for f in SCHEMAS["achievements"]]))


def pin_covers(t: Tables, overrides: DataFrame) -> DataFrame:
    """Catalogue with backdrops pinned by hand: ``overrides`` holds
    (platform_game_id, url); a pinned url replaces sgdb_cover_url."""
    pins = pick_min(overrides, ["platform_game_id"], ["url"], ["url"]).withColumnRenamed("platform_game_id", "id")
    return (t.platform_games.join(pins, "id", "left")
            .withColumn("sgdb_cover_url", F.coalesce(F.col("url"), F.col("sgdb_cover_url"))).drop("url")
            .select(*[f.name for f in SCHEMAS["platform_games"]]))


# Guide sites key game pages by a slug of the title; a few titles need a
# known slug (platform, loose name key) -> slug.
GUIDE_GAME_TEMPLATES = {
    "steam": "https://truesteamachievements.com/game/{slug}/achievements",
    "xbox": "https://www.trueachievements.com/game/{slug}/achievements",
}
GUIDE_SLUG_OVERRIDES = {
    ("steam", "borderlandsgotyenhanced"): "Borderlands-Game-of-the-Year-Enhanced",
    ("xbox", "guitarheroiii"): "Guitar-Hero-3-Legends-of-Rock",
    ("xbox", "guitarheroii"): "Guitar-Hero-2",
}
# Edition abbreviations spelled out before slugging (whole words, any case).
ABBREVIATIONS = [("GOTY", "Game of the Year"), ("GOTYE", "Game of the Year Edition"),
                 ("DE", "Definitive Edition")]
# Sites used to narrow the last-resort web search for platforms without guessable pages.
SEARCH_SITES = {"psn": "psnprofiles.com", "retroachievements": "retroachievements.org"}
# Store page per platform; {id} is the platform app id, {q} the url-encoded name,
# {store} the store id.
STORE_URLS = {
    "steam": "https://store.steampowered.com/app/{id}",
    "xbox": "https://www.xbox.com/en-us/search/results/games?q={q}",
    "retroachievements": "https://retroachievements.org/game/{id}",
    "wargaming": "https://worldoftanks.com/",
    "guildwars2": "https://www.guildwars2.com/",
    "ubisoft": "https://store.ubisoft.com/search?q={q}",
    "epic": "https://store.epicgames.com/p/{store}",
    "psn": "https://store.playstation.com/en-us/search/{q}",
    "ea": "https://www.ea.com/games/library?query={q}",
    "googleplay": "https://play.google.com/store/apps/details?id={id}",
    "gog": "https://www.gog.com/games?query={q}",
}


def guide_slug(name):
    """Guessed guide-site slug: abbreviations expanded, symbols and apostrophes
    dropped, NFKD-normalised, non-alphanumeric runs turned into dashes; case kept."""
    text = name
    for abbr, full in ABBREVIATIONS:
        text = F.regexp_replace(text, rf"(?i)\b{abbr}\b", full)
    text = F.regexp_replace(text, "[™®©'’]", "")
    text = nfkd(text)
    return F.regexp_replace(F.regexp_replace(text, "[^a-zA-Z0-9]+", "-"), "^-+|-+$", "")


def _template(col_map: dict[str, str], platform, **subs):
    out = None
    for p, tpl in col_map.items():
        parts = []
        rest = tpl
        while "{" in rest:
            pre, _, tail = rest.partition("{")
            key, _, rest = tail.partition("}")
            parts += [F.lit(pre), subs[key]]
        parts.append(F.lit(rest))
        expr = F.concat(*parts)
        out = F.when(platform == p, expr) if out is None else out.when(platform == p, expr)
    return out


def build_link_table(t: Tables) -> DataFrame:
    """Guide and store links for every catalogue game, best guide link first:
    a confirmed guide page, else a guessed guide page (Steam, Xbox), else a
    web search; the store link is the platform's page or store search."""
    g = t.platform_games
    key = name_key(F.col("name"))
    override = None
    for (platform, k), value in GUIDE_SLUG_OVERRIDES.items():
        cond = (F.col("platform") == platform) & (key == k)
        override = F.when(cond, F.lit(value)) if override is None else override.when(cond, F.lit(value))
    gslug = F.coalesce(override, guide_slug(F.col("name")))
    guessed = _template(GUIDE_GAME_TEMPLATES, F.col("platform"), slug=gslug)
    site = F.try_element_at(F.create_map(*[x for kv in SEARCH_SITES.items() for x in map(F.lit, kv)]),
                            F.col("platform"))
    query = F.when(site.isNotNull(), trim_space(F.concat_ws(" ", F.concat(F.lit("site:"), site),
                                                            F.col("name"))))\
        .otherwise(F.concat_ws(" ", F.col("name"), F.lit("achievement"), F.lit("guide")))
    search = F.concat(F.lit("https://www.google.com/search?q="),
                      F.regexp_replace(F.url_encode(query), r"\+", "%20"))
    q = F.regexp_replace(F.url_encode(F.col("name")), r"\+", "%20")
    store = _template(STORE_URLS, F.col("platform"), id=F.col("platform_app_id"), q=q,
                      store=F.coalesce(F.col("store_id"), F.lit("")))
    store = F.when((F.col("platform") == "epic") & F.col("store_id").isNull(),
                   F.lit("https://store.epicgames.com/")).otherwise(store)
    best = F.coalesce(F.col("guide_url"), guessed, search)
    return g.select(F.col("id").alias("platform_game_id"), "platform", "name", "guide_url",
                    guessed.alias("guessed_guide_url"), search.alias("search_url"),
                    best.alias("best_guide_url"), store.alias("store_url"))


clean_catalog_titles_job = table_job(clean_catalog_titles)
build_match_keys_job = table_job(build_match_keys)
enrichment_backlog_job = table_job(enrichment_backlog)
enrich_covers_job = table_job(enrich_covers)
enrich_backdrops_job = table_job(enrich_backdrops)
enrich_time_to_beat_job = table_job(enrich_time_to_beat)
reset_enrichment_job = table_job(reset_enrichment)
build_link_table_job = table_job(build_link_table)
