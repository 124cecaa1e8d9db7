"""Matching external titles and award lists to the Xbox catalogue.

Title resolution never compares all pairs: a prefix match ("halo" against
"halo-3-odst") becomes an equi-join on the dash-separated prefixes of each
slug, so every title expands only by its own number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions.text import slug
from questlog.operators.latest import pick_min
from questlog.sources.model import Tables
from questlog.sources.store import TableStore, dataset_root, fingerprint

# External catalogue slugs for Xbox titles whose own slug differs (own slug -> external slug).
TITLE_ALIASES = {
    "pgr-4": "project-gotham-racing-4",
    "pgr-3": "project-gotham-racing-3",
    "gta-iv": "grand-theft-auto-iv",
    "gta-iv-pc": "grand-theft-auto-iv",
    "modern-warfare": "call-of-duty-4-modern-warfare",
    "brothers-in-arms-hh": "brothers-in-arms-hells-highway",
    "nfs-undercover": "need-for-speed-undercover",
    "nfs-prostreet": "need-for-speed-prostreet",
    "guitar-hero-iii": "guitar-hero-iii-legends-of-rock",
    "medal-of-honor-airborne": "moh-airborne",
    "alone-in-the-dark": "alone-in-the-dark-2008",
    "kane-and-lynch-deadmen": "kane-lynch-dead-men",
}

RULE_EXACT, RULE_SLUG, RULE_PREFIX = 1, 2, 3


def _prefixes(s):
    """Every proper dash-prefix of a slug: 'a-b-c' -> ['a', 'a-b']."""
    parts = F.split(s, "-")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                       lambda n: F.array_join(F.slice(parts, 1, n), "-"))


def alias_table(spark) -> DataFrame:
    return spark.createDataFrame(sorted(TITLE_ALIASES.items()), "own_slug string, external_slug string")


def match_titles(t: Tables, incoming: DataFrame) -> DataFrame:
    """Resolve incoming ``title`` values to Xbox catalogue games.

    Rules, in order: the exact name of a game that has achievements; an equal
    slug; one slug plus '-' is a prefix of the other. Among several games the
    best rule, then the lowest id wins. Returns title, platform_game_id
    (NULL when unmatched) and rule (1 exact, 2 slug, 3 prefix).
    """
    with_ach = t.achievements.select("platform_game_id").distinct()
    games = (t.platform_games.filter(F.col("platform") == "xbox")
             .select(F.col("id").alias("platform_game_id"), "name", slug(F.col("name")).alias("gslug")))
    titles = incoming.select("title").distinct().withColumn("tslug", slug(F.col("title")))
    exact = (titles.join(games.join(with_ach, "platform_game_id", "left_semi"),
                         titles.title == games.name, "inner")
             .select("title", "platform_game_id", F.lit(RULE_EXACT).alias("rule")))
    same = (titles.filter(F.col("tslug") != "").join(games, titles.tslug == games.gslug, "inner")
            .select("title", "platform_game_id", F.lit(RULE_SLUG).alias("rule")))
    # Game slug + '-' is a prefix of the title slug: join the title's prefixes to game slugs.
    t_pre = titles.filter(F.col("tslug").contains("-")).select("title", F.explode(_prefixes(F.col("tslug"))).alias("p"))
    game_in_title = (t_pre.join(games, t_pre.p == games.gslug, "inner")
                     .select("title", "platform_game_id", F.lit(RULE_PREFIX).alias("rule")))
    # Title slug + '-' is a prefix of the game slug: join the game's prefixes to title slugs.
    g_pre = games.filter(F.col("gslug").contains("-")).select("platform_game_id",
                                                              F.explode(_prefixes(F.col("gslug"))).alias("p"))
    title_in_game = (titles.filter(F.col("tslug") != "").join(g_pre, titles.tslug == g_pre.p, "inner")
                     .select("title", "platform_game_id", F.lit(RULE_PREFIX).alias("rule")))
    candidates = exact.unionByName(same).unionByName(game_in_title).unionByName(title_in_game)
    best = pick_min(candidates, ["title"], ["rule", "platform_game_id"], ["platform_game_id", "rule"])
    return titles.select("title").join(best, "title", "left")


def backfill_icons(t: Tables, external_games: DataFrame, external_icons: DataFrame) -> DataFrame:
    """Icons for Xbox achievements that have none, from an external catalogue.

    ``external_games`` holds (title, external_game_id); the last game listed
    per title slug wins (highest external_game_id). ``external_icons`` holds
    (external_game_id, award_slug, icon_url). A catalogue game matches by its
    slug, translated through the alias table; an achievement then matches by
    the slug of its name. Returns (achievement_id, icon_url) for every
    achievement filled.
    """
    ext = (external_games.withColumn("external_slug", slug(F.col("title")))
           .groupBy("external_slug").agg(F.max("external_game_id").alias("external_game_id")))
    aliases = alias_table(t.spark)
    games = (t.platform_games.filter(F.col("platform") == "xbox")
             .select(F.col("id").alias("platform_game_id"), slug(F.col("name")).alias("own_slug"))
             .join(F.broadcast(aliases), "own_slug", "left")
             .withColumn("external_slug", F.coalesce(F.col("external_slug"), F.col("own_slug"))))
    missing = (t.achievements.filter(F.col("icon_url").isNull())
               .select(F.col("id").alias("achievement_id"), "platform_game_id", slug(F.col("name")).alias("award_slug"))
               .join(games, "platform_game_id", "inner"))
    icons = pick_min(external_icons.filter(F.col("icon_url").isNotNull()), ["external_game_id", "award_slug"],
                     ["icon_url"], ["icon_url"])
    return (missing.join(ext, "external_slug", "inner")
            .join(icons, ["external_game_id", "award_slug"], "inner")
            .select("achievement_id", "icon_url"))


def _import_id() -> Column:
    """Id of an achievement made from an imported award."""
    return F.xxhash64(F.col("platform_game_id"), F.concat(F.lit("exo-"), F.col("award_slug")))


def listed_icons(imports: DataFrame) -> DataFrame:
    """The icons of each import as one row each, with the order they came in."""
    return imports.select("game_name", "account_id", F.struct("imported_at", "import_id").alias("order"),
                          F.posexplode("icons").alias("place", "icon")).select(
        "game_name", "account_id", F.col("icon.name").alias("award_name"), F.col("icon.icon_url").alias("icon_url"),
        F.struct("order", "place").alias("order"))


def import_icons(t: Tables, payload: DataFrame, account_id: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply an icon import ``payload`` of (game_name, award_name, icon_url).

    The game resolves through :func:`match_titles`. Awards whose slug equals
    an achievement's name slug overwrite that icon; the others become new
    achievements with id ``exo-<slug>`` and a locked state for ``account_id``.
    With the columns of :func:`listed_icons` the latest icon that isn't missing
    wins, and a new achievement is locked for the account of the import that
    brought it first. Returns (next achievements, new locked unlock rows,
    per-game report with found, updated and created counts).
    """
    if "order" not in payload.columns:
        payload = payload.withColumns({"order": F.lit(0), "account_id": F.lit(account_id).cast("long")})
    resolved = match_titles(t, payload.select(F.col("game_name").alias("title")))
    listed = (payload.join(resolved.withColumnRenamed("title", "game_name"), "game_name", "inner")
              .filter(F.col("platform_game_id").isNotNull())
              .withColumn("award_slug", slug(F.col("award_name"))).filter(F.col("award_slug") != "")
              .withColumn("order", F.struct("order", "award_name", "icon_url")))
    rows = listed.groupBy("platform_game_id", "award_slug").agg(
        F.max_by("award_name", "order").alias("award_name"), F.min_by("account_id", "order").alias("account_id"),
        F.max_by("icon_url", F.when(F.col("icon_url") != "", F.col("order"))).alias("icon_url"))
    ach = t.achievements.withColumn("award_slug", slug(F.col("name")))
    matched = (ach.select(F.col("id").alias("achievement_id"), "platform_game_id", "award_slug")
               .join(rows.filter(F.col("icon_url").isNotNull()), ["platform_game_id", "award_slug"], "inner"))
    updates = pick_min(matched, ["achievement_id"], ["award_slug"], ["icon_url"])
    created = (rows.join(ach.select("platform_game_id", "award_slug"), ["platform_game_id", "award_slug"], "left_anti")
               .select("platform_game_id", "account_id", "award_slug", "award_name", "icon_url"))
    base_seq = t.achievements.agg(F.coalesce(F.max("created_seq"), F.lit(0))).scalar()
    new_ach = created.select(
        _import_id().alias("id"),
        "platform_game_id", F.concat(F.lit("exo-"), F.col("award_slug")).alias("platform_ach_id"),
        F.col("award_name").alias("name"), F.lit(None).cast("string").alias("description"), "icon_url",
        F.lit(None).cast("int").alias("points"), F.lit(None).cast("double").alias("rarity_pct"),
        F.lit(None).cast("string").alias("guide_url"),
        (base_seq + F.monotonically_increasing_id() + 1).alias("created_seq"))
    existing = (t.achievements.alias("a").join(updates.alias("u"), F.col("a.id") == F.col("u.achievement_id"), "left")
                .select(*[F.coalesce(F.col("u.icon_url"), F.col("a.icon_url")).alias("icon_url") if c == "icon_url"
                          else F.col(f"a.{c}") for c in t.achievements.columns]))
    next_ach = existing.unionByName(new_ach)
    locked = created.select(F.col("account_id").alias("linked_account_id"), _import_id().alias("achievement_id"),
                            F.lit(False).alias("unlocked"),
                            F.lit(None).cast("timestamp").alias("unlocked_at"))
    report = (rows.groupBy("platform_game_id").agg(F.count(F.lit(1)).alias("found"))
              .join(updates.join(ach.select(F.col("id").alias("achievement_id"), "platform_game_id"), "achievement_id")
                    .groupBy("platform_game_id").agg(F.count(F.lit(1)).alias("updated")), "platform_game_id", "left")
              .join(created.groupBy("platform_game_id").agg(F.count(F.lit(1)).alias("created")), "platform_game_id", "left")
              .select("platform_game_id", F.col("found").cast("long"),
                      F.coalesce(F.col("updated"), F.lit(0)).cast("long").alias("updated"),
                      F.coalesce(F.col("created"), F.lit(0)).cast("long").alias("created")))
    return next_ach, locked, report


def icon_coverage(t: Tables, external_games: DataFrame, titles_360: DataFrame) -> DataFrame:
    """Per Xbox game name: achievements missing an icon, the name's slug and
    alias, and whether an external game or an Xbox 360 title matches.

    ``external_games`` holds (title, external_game_id); ``titles_360`` holds
    the names of titles known to be Xbox 360 games.
    """
    ext = external_games.select(slug(F.col("title")).alias("external_slug")).distinct().withColumn("_ext", F.lit(True))
    is360 = titles_360.select(F.lower(F.trim(F.col("name"))).alias("_k")).distinct().withColumn("_360", F.lit(True))
    missing = (t.achievements.groupBy("platform_game_id")
               .agg(F.count_if(F.col("icon_url").isNull()).alias("missing_icons"),
                    F.count(F.lit(1)).alias("achievements")))
    games = (t.platform_games.filter(F.col("platform") == "xbox")
             .join(missing.withColumnRenamed("platform_game_id", "id"), "id", "left")
             .groupBy("name").agg(F.sum(F.coalesce(F.col("missing_icons"), F.lit(0))).alias("missing_icons"),
                                  F.sum(F.coalesce(F.col("achievements"), F.lit(0))).alias("achievements"))
             .withColumn("own_slug", slug(F.col("name"))))
    out = (games.join(F.broadcast(alias_table(t.spark)), "own_slug", "left")
           .withColumn("alias", F.col("external_slug"))
           .withColumn("external_slug", F.coalesce(F.col("external_slug"), F.col("own_slug")))
           .join(ext, "external_slug", "left")
           .withColumn("_k", F.lower(F.trim(F.col("name")))).join(is360, "_k", "left"))
    return out.select("name", F.col("missing_icons").cast("long"), F.col("achievements").cast("long"),
                      F.col("own_slug").alias("slug"), "alias",
                      F.coalesce(F.col("_ext"), F.lit(False)).alias("external_match"),
                      F.coalesce(F.col("_360"), F.lit(False)).alias("is_360"))


def exophase_catalogue(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The external Xbox catalogue as landed: game lists give (title,
    external_game_id); earned lists, requested by game id, give
    (external_game_id, award_slug, icon_url) keyed by the plain award slug."""
    from questlog.sources.landed import _parsed, detail_landing, responses
    details = detail_landing(t)
    games = _parsed(responses(details, "xbox", "games"),
                    "games array<struct<master_id long, meta struct<title string>>>")
    g = (games.select(F.explode("j.games").alias("x"))
         .select(F.col("x.meta.title").alias("title"), F.col("x.master_id").alias("external_game_id"))
         .filter(F.col("title").isNotNull()))
    earned = _parsed(responses(details, "xbox", "earned"),
                     "list array<struct<slug string, icons struct<m string, s string>>>")
    icons = (earned.select(F.col("request_key").try_cast("long").alias("external_game_id"),
                           F.explode("j.list").alias("x"))
             .select("external_game_id", F.col("x.slug").alias("award_slug"),
                     F.coalesce(F.col("x.icons.m"), F.col("x.icons.s")).alias("icon_url"))
             .filter(F.col("award_slug").isNotNull() & (F.col("award_slug") != "")))
    return g, icons


def backfill_icons_job(spark, data_dir: str) -> DataFrame:
    """Icons filled for Xbox achievements from the landed external catalogue."""
    t = Tables.read(spark, data_dir)
    games, icons = exophase_catalogue(t)
    return backfill_icons(t, games, icons)


def icon_coverage_job(spark, data_dir: str) -> DataFrame:
    """Icon coverage per Xbox game name against the landed external catalogue
    and the landed Xbox title lists (for the 360 flag)."""
    from questlog.sources.landed import detail_landing, ingest_xbox_titles
    t = Tables.read(spark, data_dir)
    games, _ = exophase_catalogue(t)
    titles = ingest_xbox_titles(t).unionByName(ingest_xbox_titles(detail_landing(t)))
    titles_360 = titles.filter(F.col("is_360")).select("name")
    return icon_coverage(t, games, titles_360)


def import_icons_job(spark, data_dir: str) -> DataFrame:
    """Apply all icon imports: write the next achievements, the locked states
    of new ones and the counts per game as one version; returns the counts."""
    t = Tables.read(spark, data_dir)
    store = TableStore(spark, dataset_root(spark, data_dir, "import_icons"))
    version = fingerprint(t.icon_imports)
    achievements, locked, report = import_icons(t, listed_icons(t.icon_imports))
    store.publish(version, {"achievements": achievements, "locked": locked, "report": report})
    return store.read("report", version)
