"""Normalising landed platform responses into staged rows.

Every upstream response lands as one row ``(platform, account_id, endpoint,
request_key, page, status, fetched_at, body)``. The parsers here are plain
DataFrame transforms: ``try_parse_json`` decides whether a body is valid
JSON, ``from_json`` with a narrow schema reads only the fields used (values
whose type varies between platforms are read as text and converted
leniently), and ``explode``/``posexplode`` turn lists into rows. Responses
that fail (non-200, unparseable) go to a rejects table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions.numbers import lenient_double, lenient_int
from questlog.functions.timeutil import epoch_seconds_to_ts, parse_iso_utc
from questlog.operators.latest import pick_max, pick_min
from questlog.sources.model import Tables, table_job
from questlog.sources.store import TableStore, dataset_root, fingerprint

HTML_ENDPOINTS = ("award_page", "guide_page")
EXOPHASE_PLATFORMS = ("ea", "ubisoft", "gog", "googleplay")
# Points per PSN trophy tier; a trophy without a type counts as bronze.
PSN_TIER_POINTS = {"bronze": 15, "silver": 30, "gold": 90, "platinum": 300}
# Image types usable as an Xbox title icon, any of them.
XBOX_ICON_TYPES = ("Icon", "Tile", "BrandedKeyArt")
# The fixed titles of the single-title platforms.
GW2_APP_ID = "gw2"
WARGAMING_TANKS, WARGAMING_SHIPS = "wot", "wows"

ACH_COLUMNS = ["account_id", "platform_app_id", "platform_ach_id", "name", "description", "icon_url",
               "points", "rarity_pct", "unlocked", "unlocked_at", "fetched_at"]


def responses(t: Tables, platform: str | tuple, endpoint: str) -> DataFrame:
    """Status-200 responses of one endpoint whose body is valid JSON."""
    plats = (platform,) if isinstance(platform, str) else platform
    return (t.landed_responses
            .filter(F.col("platform").isin(*plats) & (F.col("endpoint") == endpoint)
                    & (F.col("status") == 200))
            .filter(F.try_parse_json(F.col("body")).isNotNull()))


def whole_landing(t: Tables) -> Tables:
    """The catalogue with both landing tables read as one: the responses of the
    regular sync calls and those of detail and catalogue calls."""
    return t.with_frames(landed_responses=t.landed_responses.unionByName(t.landed_details))


def detail_landing(t: Tables) -> Tables:
    """The catalogue with only the responses of detail and catalogue calls."""
    return t.with_frames(landed_responses=t.landed_details)


def rejects(t: Tables) -> DataFrame:
    """Responses that cannot be used: failed requests and invalid JSON bodies."""
    lr = t.landed_responses
    bad_json = (~F.col("endpoint").isin(*HTML_ENDPOINTS)) & F.try_parse_json(F.col("body")).isNull()
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
              .when(bad_json, F.lit("unparseable_json")))
    return (lr.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("platform", "account_id", "endpoint", "request_key", "page", "status", "fetched_at",
                    "reason"))


def _text(path: str) -> Column:
    """A text field, NULL when empty."""
    return F.when(F.col(path) != "", F.col(path))


def _parsed(df: DataFrame, schema: str) -> DataFrame:
    return df.withColumn("j", F.from_json(F.col("body"), schema))


def _response_version() -> Column:
    """Order of responses to one request: fetch time, page, then a body hash
    so that replayed responses with equal times still order totally."""
    return F.struct(F.col("fetched_at"), F.col("page"), F.xxhash64("body").alias("h"))


def _latest_entries(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep only the entries that come from the latest response per (account,
    request). ``entries`` carries the ``_v`` response version of its row.

    The latest version is found from small columns only and the filter is a
    join on them, so response bodies are parsed where they are read and
    never shuffled.
    """
    latest = (df.groupBy("account_id", "request_key").agg(F.max(_response_version()).alias("_v")))
    return entries.join(latest, ["account_id", "request_key", "_v"], "left_semi")


# ---------------------------------------------------------------- Steam

def ingest_steam(t: Tables) -> DataFrame:
    """Staged Steam achievement rows from player achievement responses, with
    names from the schema and rarity from global percentages."""
    player = _parsed(responses(t, "steam", "player_achievements"),
                     "playerstats struct<success string, achievements array<struct<apiname string, "
                     "achieved string, unlocktime string>>>")
    entries = (player.filter(F.lower(F.col("j.playerstats.success")) == "true")
               .select("account_id", "request_key", "fetched_at",
                       F.explode("j.playerstats.achievements").alias("a"))
               .select("account_id", "request_key", "fetched_at", F.col("a.apiname").alias("apiname"),
                       F.col("a.achieved").alias("achieved"), F.col("a.unlocktime").alias("unlocktime")))
    schema_resp = responses(t, "steam", "schema")
    schema = _parsed(schema_resp, "game struct<availableGameStats struct<achievements array<struct<name string, "
                                  "displayName string, description string, icon string>>>>")
    defs = _latest_entries(schema_resp, schema.select(
        "account_id", "request_key", _response_version().alias("_v"),
        F.explode("j.game.availableGameStats.achievements").alias("d")))
    defs = defs.select("account_id", "request_key", F.col("d.name").alias("apiname"),
                       F.col("d.displayName").alias("display_name"), F.col("d.description").alias("description"),
                       F.col("d.icon").alias("icon_url"))
    pct_resp = responses(t, "steam", "global_percentages")
    pct = _parsed(pct_resp, "achievementpercentages struct<achievements array<struct<name string, percent string>>>")
    rarity = _latest_entries(pct_resp, pct.select(
        "account_id", "request_key", _response_version().alias("_v"),
        F.explode("j.achievementpercentages.achievements").alias("p")))
    rarity = rarity.select("account_id", "request_key", F.col("p.name").alias("apiname"),
                           lenient_double(F.col("p.percent")).alias("rarity_pct"))
    key = ["account_id", "request_key", "apiname"]
    rows = entries.join(defs, key, "left").join(rarity, key, "left")
    achieved = F.coalesce(lenient_double(F.col("achieved")), F.when(F.lower(F.col("achieved")) == "true", 1.0),
                          F.lit(0.0))
    return rows.select(
        "account_id", F.col("request_key").alias("platform_app_id"), F.col("apiname").alias("platform_ach_id"),
        F.when(F.coalesce(F.col("display_name"), F.lit("")) != "", F.col("display_name"))
        .otherwise(F.col("apiname")).alias("name"),
        "description", "icon_url", F.lit(None).cast("int").alias("points"), "rarity_pct",
        (achieved != 0).alias("unlocked"), epoch_seconds_to_ts(F.col("unlocktime")).alias("unlocked_at"),
        "fetched_at").distinct()


def ingest_steam_library(t: Tables) -> DataFrame:
    """Staged Steam library rows from owned-games lists, with counts taken
    from each app's latest player achievement response."""
    owned = _parsed(responses(t, "steam", "owned_games"),
                    "response struct<games array<struct<appid string, name string, "
                    "playtime_forever string, rtime_last_played string>>>")
    games = (owned.select("account_id", "fetched_at", F.explode("j.response.games").alias("g"))
             .select("account_id", "fetched_at", F.col("g.appid").alias("app"), F.col("g.name").alias("name"),
                     F.col("g.playtime_forever").alias("playtime"), F.col("g.rtime_last_played").alias("rt")))
    detail_all = t.landed_responses.filter((F.col("platform") == "steam")
                                           & (F.col("endpoint") == "player_achievements"))
    # Counts are taken from every detail response where it is read; only the
    # small per-response results are shuffled to pick the latest one.
    parsed = detail_all.withColumn("j", F.from_json(
        F.col("body"), "playerstats struct<success string, achievements array<struct<achieved string>>>"))
    usable = ((F.col("status") == 200) & F.try_parse_json(F.col("body")).isNotNull()
              & (F.lower(F.col("j.playerstats.success")) == "true"))
    ach = F.coalesce(F.col("j.playerstats.achievements"), F.array())
    per_response = parsed.select(
        "account_id", "request_key", "fetched_at", "page", "status", F.xxhash64("body").alias("h"),
        F.when(usable, F.size(ach)).otherwise(0).alias("total"),
        F.when(usable, F.size(F.filter(ach, lambda a: F.coalesce(lenient_double(a["achieved"]), F.lit(0.0)) != 0)))
        .otherwise(0).alias("earned"))
    counts = (pick_max(per_response, ["account_id", "request_key"], ["fetched_at", "page", "status", "h"],
                       ["total", "earned"])
              .withColumnRenamed("request_key", "app"))
    rows = games.join(counts, ["account_id", "app"], "left")
    return rows.select(
        "account_id", F.col("app").alias("platform_app_id"),
        F.coalesce(F.col("name"), F.concat(F.lit("App "), F.col("app"))).alias("name"),
        F.coalesce(lenient_int(F.col("playtime")), F.lit(0)).alias("playtime_minutes"),
        F.coalesce(F.col("earned"), F.lit(0)).cast("int").alias("earned"),
        F.coalesce(F.col("total"), F.lit(0)).cast("int").alias("total"),
        epoch_seconds_to_ts(F.col("rt")).alias("last_played_at"), "fetched_at").distinct()


# ---------------------------------------------------------------- Xbox

def _xbox_titles(t: Tables) -> DataFrame:
    """Xbox library rows with their fetch time, one per account and title name."""
    resp = _parsed(responses(t, "xbox", "titles"),
                   "titles array<struct<titleId string, name string, pfn string, storeId string, "
                   "displayImage string, images array<struct<type string, url string>>, "
                   "achievement struct<currentAchievements int, totalAchievements int, totalGamerscore int, "
                   "sourceVersion int>, titleHistory struct<minutesPlayed int, lastTimePlayed string>>>")
    rows = (resp.select("account_id", "fetched_at", F.posexplode("j.titles").alias("pos", "x"))
            .filter(F.trim(F.col("x.name")) != ""))
    icon = F.get(F.filter(F.col("x.images"), lambda i: i["type"].isin(*XBOX_ICON_TYPES)), 0)["url"]
    flat = rows.select(
        "account_id", "fetched_at", "pos",
        F.lower(F.trim(F.col("x.name"))).alias("name_key"),
        F.col("x.titleId").alias("platform_app_id"), F.col("x.name").alias("name"),
        F.coalesce(icon, F.col("x.displayImage")).alias("icon_url"),
        F.coalesce(F.col("x.achievement.currentAchievements"), F.lit(0)).alias("earned"),
        F.coalesce(F.col("x.achievement.totalAchievements"), F.lit(0)).alias("total"),
        F.coalesce(F.col("x.achievement.totalGamerscore"), F.lit(0)).alias("gamerscore"),
        F.col("x.titleHistory.minutesPlayed").alias("playtime_minutes"),
        parse_iso_utc(F.col("x.titleHistory.lastTimePlayed")).alias("last_played_at"),
        F.coalesce(F.col("x.achievement.sourceVersion") == 1, F.lit(False)).alias("is_360"),
        F.col("x.storeId").alias("store_id"), F.col("x.pfn").alias("xbox_pfn"))
    latest_first = F.coalesce(F.negative(F.unix_micros("last_played_at")), F.lit(9223372036854775807))
    kept = pick_min(flat, ["account_id", "name_key"],
                    [F.negative(F.col("earned")), F.negative(F.col("total")), latest_first, F.col("pos"),
                     F.col("fetched_at")],
                    ["platform_app_id", "name", "icon_url", "earned", "total", "gamerscore",
                     "playtime_minutes", "last_played_at", "is_360", "store_id", "xbox_pfn", "fetched_at"])
    return (kept.filter(~((F.col("total") == 0) & (F.col("gamerscore") == 0)))
            .select("account_id", "platform_app_id", "name", "icon_url", F.col("earned").cast("int"),
                    F.col("total").cast("int"), "playtime_minutes", "last_played_at", "is_360", "store_id",
                    "xbox_pfn", "fetched_at"))


def ingest_xbox_titles(t: Tables) -> DataFrame:
    """Staged Xbox library rows, one per account and normalised title name."""
    return _xbox_titles(t).drop("fetched_at")


def ingest_xbox_achievements(t: Tables) -> DataFrame:
    """Staged rows from modern Xbox achievement lists."""
    resp = _parsed(responses(t, "xbox", "achievements"),
                   "achievements array<struct<id string, name string, description string, "
                   "lockedDescription string, mediaAssets array<struct<type string, url string>>, "
                   "rewards array<struct<type string, value string>>, gamerscore string, "
                   "rarity struct<currentPercentage string>, progressState string, "
                   "progression struct<timeUnlocked string>>>")
    rows = (resp.select("account_id", "request_key", "fetched_at", F.explode("j.achievements").alias("a"))
            .filter(F.col("a.id").isNotNull()))
    reward = F.get(F.filter(F.col("a.rewards"), lambda r: r["type"] == "Gamerscore"), 0)["value"]
    unlocked = F.coalesce(F.col("a.progressState") == "Achieved", F.lit(False))
    return rows.select(
        "account_id", F.col("request_key").alias("platform_app_id"), F.col("a.id").alias("platform_ach_id"),
        F.col("a.name").alias("name"),
        F.when(F.coalesce(F.col("a.description"), F.lit("")) != "", F.col("a.description"))
        .otherwise(F.col("a.lockedDescription")).alias("description"),
        F.get(F.filter(F.col("a.mediaAssets"), lambda m: m["type"] == "Icon"), 0)["url"].alias("icon_url"),
        F.coalesce(lenient_int(reward), lenient_int(F.col("a.gamerscore"))).alias("points"),
        lenient_double(F.col("a.rarity.currentPercentage")).alias("rarity_pct"),
        unlocked.alias("unlocked"),
        F.when(unlocked, parse_iso_utc(F.col("a.progression.timeUnlocked"))).alias("unlocked_at"),
        "fetched_at").distinct()


def ingest_xbox_360_achievements(t: Tables) -> DataFrame:
    """Staged rows from Xbox 360 achievement lists: an entry counts as unlocked
    when it carries an unlock time, even one that can't be read as a time."""
    resp = _parsed(responses(t, "xbox", "achievements_360"),
                   "achievements array<struct<id string, name string, description string, lockedDescription string, "
                   "gamerscore string, timeUnlocked string>>")
    rows = (resp.select("account_id", "request_key", "fetched_at", F.explode("j.achievements").alias("a"))
            .filter(F.col("a.id").isNotNull()))
    return rows.select(
        "account_id", F.col("request_key").alias("platform_app_id"), F.col("a.id").alias("platform_ach_id"),
        F.col("a.name").alias("name"), F.coalesce(_text("a.description"), F.col("a.lockedDescription")).alias("description"),
        F.lit(None).cast("string").alias("icon_url"), lenient_int(F.col("a.gamerscore")).alias("points"),
        F.lit(None).cast("double").alias("rarity_pct"), F.col("a.timeUnlocked").isNotNull().alias("unlocked"),
        parse_iso_utc(F.col("a.timeUnlocked")).alias("unlocked_at"), "fetched_at").distinct()


def _xbox_list_sizes(t: Tables) -> DataFrame:
    """Entries in each account's latest achievement list of a title, Xbox 360
    lists and others apart: account_id, platform_app_id, is_360, listed."""
    lists = responses(t, "xbox", "achievements").unionByName(responses(t, "xbox", "achievements_360"))
    sizes = lists.select(
        "account_id", F.col("request_key").alias("platform_app_id"), (F.col("endpoint") == "achievements_360").alias("is_360"),
        _response_version().alias("version"),
        F.coalesce(F.json_array_length(F.get_json_object("body", "$.achievements")), F.lit(0)).alias("listed"))
    return pick_max(sizes, ["account_id", "platform_app_id", "is_360"], ["version"], ["listed"])


def _with_xbox_totals(t: Tables, titles: DataFrame) -> DataFrame:
    """Xbox library rows; a title reported with 0 achievements takes their
    number from the account's achievement list for it, if there is one."""
    unknown = titles.filter(F.col("total") == 0).drop("total")
    filled = unknown.join(_xbox_list_sizes(t), ["account_id", "platform_app_id", "is_360"], "left")
    return titles.filter(F.col("total") != 0).unionByName(
        filled.withColumn("total", F.coalesce("listed", F.lit(0))).drop("listed"))


# ---------------------------------------------------------------- PSN

def _tier_points(tier: Column) -> Column:
    expr = F.when(tier.isNull(), F.lit(PSN_TIER_POINTS["bronze"]))
    for name, pts in PSN_TIER_POINTS.items():
        expr = expr.when(F.lower(tier) == name, F.lit(pts))
    return expr.cast("int")


def ingest_psn(t: Tables) -> DataFrame:
    """Staged PSN trophy rows with tier points, earned rate and earned time."""
    resp = _parsed(responses(t, "psn", "trophies"),
                   "trophies array<struct<trophyId string, trophyType string, trophyName string, "
                   "trophyDetail string, trophyIconUrl string, trophyEarnedRate string, earned string, "
                   "earnedDateTime string>>")
    rows = (resp.select("account_id", "request_key", "fetched_at", F.explode("j.trophies").alias("x"))
            .filter(F.col("x.trophyId").isNotNull()))
    unlocked = F.coalesce(F.lower(F.col("x.earned")) == "true", F.lit(False))
    return rows.select(
        "account_id", F.col("request_key").alias("platform_app_id"), F.col("x.trophyId").alias("platform_ach_id"),
        F.coalesce(F.col("x.trophyName"), F.concat(F.lit("Trophy "), F.col("x.trophyId"))).alias("name"),
        F.col("x.trophyDetail").alias("description"), F.col("x.trophyIconUrl").alias("icon_url"),
        _tier_points(F.col("x.trophyType")).alias("points"),
        lenient_double(F.col("x.trophyEarnedRate")).alias("rarity_pct"), unlocked.alias("unlocked"),
        F.when(unlocked, parse_iso_utc(F.col("x.earnedDateTime"))).alias("unlocked_at"),
        "fetched_at").distinct()


def ingest_psn_titles(t: Tables) -> DataFrame:
    """Staged PSN library rows with totals summed over trophy tiers."""
    tiers = "struct<bronze int, silver int, gold int, platinum int>"
    resp = _parsed(responses(t, "psn", "trophy_titles"),
                   f"trophyTitles array<struct<npCommunicationId string, trophyTitleName string, "
                   f"trophyTitleIconUrl string, definedTrophies {tiers}, earnedTrophies {tiers}>>")
    rows = resp.select("account_id", "fetched_at", F.explode("j.trophyTitles").alias("x"))

    def total(c):
        return sum((F.coalesce(F.col(f"x.{c}.{tier}"), F.lit(0)) for tier in PSN_TIER_POINTS), F.lit(0))

    out = rows.select(
        "account_id", F.col("x.npCommunicationId").alias("platform_app_id"),
        F.coalesce(F.col("x.trophyTitleName"), F.col("x.npCommunicationId")).alias("name"),
        F.col("x.trophyTitleIconUrl").alias("icon_url"), total("earnedTrophies").cast("int").alias("earned"),
        total("definedTrophies").cast("int").alias("total"), F.lit(0).alias("playtime_minutes"), "fetched_at")
    return out.filter(F.col("platform_app_id").isNotNull() & (F.col("total") != 0)).distinct()


# ---------------------------------------------------------------- RetroAchievements

def ingest_retro(t: Tables) -> DataFrame:
    """Staged RetroAchievements rows keyed by achievement id."""
    resp = _parsed(responses(t, "retroachievements", "game_progress"),
                   "Achievements map<string, struct<Title string, Description string, BadgeName string, "
                   "Points string, TrueRatio string, DateEarned string>>")
    rows = resp.select("account_id", "request_key", "fetched_at",
                       F.explode(F.col("j.Achievements")).alias("k", "x"))
    earned = F.coalesce(F.col("x.DateEarned"), F.lit("")) != ""
    ratio = lenient_double(F.col("x.TrueRatio"))
    badge = F.col("x.BadgeName")
    return rows.select(
        "account_id", F.col("request_key").alias("platform_app_id"), F.col("k").alias("platform_ach_id"),
        F.coalesce(F.col("x.Title"), F.lit("")).alias("name"), F.col("x.Description").alias("description"),
        F.when(badge.isNotNull() & (badge != ""),
               F.concat(F.lit("https://media.retroachievements.org/Badge/"), badge, F.lit(".png"))).alias("icon_url"),
        F.coalesce(lenient_int(F.col("x.Points")), F.lit(0)).alias("points"),
        F.when(ratio != 0, ratio).alias("rarity_pct"), earned.alias("unlocked"),
        F.when(earned, F.try_to_timestamp(F.col("x.DateEarned"), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("unlocked_at"),
        "fetched_at").distinct()


def ingest_retro_library(t: Tables) -> DataFrame:
    """Staged RetroAchievements library rows from completion lists."""
    resp = _parsed(responses(t, "retroachievements", "completion"),
                   "Results array<struct<GameID string, Title string, ImageIcon string, NumAwardedToUser string, "
                   "MaxPossible string>>")
    rows = resp.select("account_id", "fetched_at", F.explode("j.Results").alias("x")).filter(F.col("x.GameID").isNotNull())
    return rows.select(
        "account_id", F.col("x.GameID").alias("platform_app_id"),
        F.coalesce(F.col("x.Title"), F.concat(F.lit("Game "), F.col("x.GameID"))).alias("name"),
        F.coalesce(lenient_int(F.col("x.NumAwardedToUser")), F.lit(0)).alias("earned"),
        F.coalesce(lenient_int(F.col("x.MaxPossible")), F.lit(0)).alias("total"), "fetched_at",
        F.col("x.ImageIcon").alias("icon_url")).distinct()


# ---------------------------------------------------------------- Epic

def ingest_epic(t: Tables) -> DataFrame:
    """Staged Epic library rows keyed by sandbox."""
    resp = _parsed(responses(t, "epic", "summaries"),
                   "data struct<PlayerProfile struct<playerProfile struct<achievementsSummaries struct<"
                   "data array<struct<sandboxId string, totalUnlocked int, product struct<name string, "
                   "slug string>, productAchievements struct<totalAchievements int>>>>>>>")
    rows = resp.select("account_id", "fetched_at",
                       F.explode("j.data.PlayerProfile.playerProfile.achievementsSummaries.data").alias("x"))
    total = F.col("x.productAchievements.totalAchievements")
    return (rows.filter(F.col("x.sandboxId").isNotNull() & F.coalesce(total != 0, F.lit(False)))
            .select("account_id", F.col("x.sandboxId").alias("platform_app_id"),
                    F.col("x.product.name").alias("name"),
                    F.coalesce(F.col("x.totalUnlocked"), F.lit(0)).alias("earned"), total.alias("total"),
                    F.col("x.product.slug").alias("store_id"), "fetched_at").distinct())


def ingest_epic_achievements(t: Tables) -> DataFrame:
    """Staged Epic achievement rows.

    Definitions are landed per account and sandbox and name the product; the
    account's latest state of that product tells which are unlocked. Without a
    landed state everything counts as locked.
    """
    record = _parsed(responses(t, "epic", "definitions"),
                     "data struct<Achievement struct<productAchievementsRecordBySandbox struct<productId string, "
                     "achievements array<struct<achievement struct<name string, unlockedDisplayName string, "
                     "unlockedDescription string, lockedDescription string, XP string, rarity struct<percent string>, "
                     "unlockedIconLink string, lockedIconLink string>>>>>>")
    record = record.withColumn("r", F.col("j.data.Achievement.productAchievementsRecordBySandbox"))
    defs = (record.filter(F.col("r.productId") != "")
            .select("account_id", "request_key", "fetched_at", F.col("r.productId").alias("product"),
                    F.explode("r.achievements.achievement").alias("a"))
            .filter(F.col("a.name") != "").withColumn("ach", F.col("a.name")))
    landed = responses(t, "epic", "player_achievements")
    state = _parsed(landed, "data struct<PlayerProfile struct<playerProfile struct<productAchievements struct<"
                            "data struct<playerAchievements array<struct<playerAchievement struct<"
                            "achievementName string, unlocked string, unlockDate string>>>>>>>>")
    entries = _latest_entries(landed, state.select(
        "account_id", "request_key", _response_version().alias("_v"),
        F.explode("j.data.PlayerProfile.playerProfile.productAchievements.data.playerAchievements.playerAchievement").alias("p")))
    unlocks = (entries.filter(F.lower("p.unlocked") == "true")
               .groupBy("account_id", F.col("request_key").alias("product"), F.col("p.achievementName").alias("ach"))
               .agg(F.max(parse_iso_utc(F.col("p.unlockDate"))).alias("unlocked_at"))
               .withColumn("unlocked", F.lit(True)))
    icon = F.coalesce(F.when(F.col("unlocked"), F.col("a.unlockedIconLink")).otherwise(F.col("a.lockedIconLink")), F.lit(""))
    return (defs.join(unlocks, ["account_id", "product", "ach"], "left").select(
        "account_id", F.col("request_key").alias("platform_app_id"), F.col("ach").alias("platform_ach_id"),
        F.coalesce(_text("a.unlockedDisplayName"), F.col("ach")).alias("name"),
        F.coalesce(_text("a.unlockedDescription"), _text("a.lockedDescription")).alias("description"),
        F.when(icon != "", F.regexp_replace(icon, "^http://", "https://")).alias("icon_url"),
        lenient_int(F.col("a.XP")).alias("points"), lenient_double(F.col("a.rarity.percent")).alias("rarity_pct"),
        F.coalesce("unlocked", F.lit(False)).alias("unlocked"), "unlocked_at", "fetched_at").distinct())


# ---------------------------------------------------------------- Guild Wars 2

def _gw2_details(t: Tables) -> DataFrame:
    """Achievement details landed from the catalogue endpoint (``achievements``,
    a JSON array of {id, name, requirement, description, icon}); the latest
    fetch per id wins. The catalogue is shared by all accounts."""
    resp = _parsed(responses(t, "guildwars2", "achievements"),
                   "array<struct<id string, name string, requirement string, description string, icon string>>")
    rows = (resp.select("fetched_at", "page", F.explode("j").alias("d")).filter(F.col("d.id").isNotNull())
            .select(F.col("d.id").alias("platform_ach_id"), "fetched_at", "page",
                    F.col("d.name").alias("name"),
                    F.when(F.coalesce(F.col("d.requirement"), F.lit("")) != "", F.col("d.requirement"))
                    .otherwise(F.col("d.description")).alias("description"),
                    F.col("d.icon").alias("icon_url")))
    return pick_max(rows, ["platform_ach_id"], ["fetched_at", "page"], ["name", "description", "icon_url"])


def _gw2_rows(t: Tables) -> DataFrame:
    """Guild Wars 2 rows with the detail description (for the staging shape)."""
    resp = _parsed(responses(t, "guildwars2", "account_achievements"),
                   "array<struct<id string, done string>>")
    rows = (resp.select("account_id", "fetched_at", F.explode("j").alias("x"))
            .filter(F.col("x.id").isNotNull())
            .join(_gw2_details(t).select("platform_ach_id", F.col("name").alias("_name"),
                                         F.col("description").alias("_description")),
                  F.col("x.id") == F.col("platform_ach_id"), "left"))
    return rows.select(
        "account_id", F.lit(GW2_APP_ID).alias("platform_app_id"), F.col("x.id").alias("platform_ach_id"),
        F.col("_name").alias("name"), F.col("_description").alias("description"),
        F.coalesce(F.lower(F.col("x.done")) == "true", F.lit(False)).alias("unlocked"),
        F.lit(None).cast("timestamp").alias("unlocked_at"), F.lit(None).cast("int").alias("points"),
        F.lit(None).cast("double").alias("rarity_pct"), "fetched_at").distinct()


def ingest_gw2(t: Tables) -> DataFrame:
    """Staged Guild Wars 2 rows for the one fixed title (no times, points or
    rarity). Only achievements the account has touched are emitted; names
    come from landed detail payloads when there are any."""
    return _gw2_rows(t).drop("description")


def _gw2_catalogue_size(t: Tables) -> Column:
    """Achievements in the latest landed list of all ids, which serves all
    accounts; NULL without one."""
    size = F.json_array_length("body")
    lists = (responses(t, "guildwars2", "achievement_ids").filter(size.isNotNull())
             .unionByName(responses(t, "guildwars2", "achievements").filter(F.get_json_object("body", "$[0]").rlike("^[0-9]+$"))))
    return lists.agg(F.max_by(size, _response_version())).scalar()


def ingest_gw2_library(t: Tables) -> DataFrame:
    """One library row per Guild Wars 2 response: earned is the done count."""
    ach = ingest_gw2(t)
    return (ach.groupBy("account_id", "fetched_at")
            .agg(F.count_if(F.col("unlocked")).cast("int").alias("earned"),
                 F.count(F.lit(1)).cast("int").alias("touched"))
            .select("account_id", F.lit(GW2_APP_ID).alias("platform_app_id"), "earned", "touched", "fetched_at"))


# ---------------------------------------------------------------- Wargaming

def _wargaming_players(t: Tables) -> DataFrame:
    """Players in the landed medal payloads with their medals by category
    (``cats``; NULL for a player without data) and the title they are for."""
    resp = _parsed(responses(t, "wargaming", "account_achievements"),
                   "data map<string, map<string, map<string, string>>>")
    accounts = resp.select("account_id", "request_key", "fetched_at",
                           F.explode(F.col("j.data")).alias("player", "cats"))
    game = F.when(F.col("request_key").isin(WARGAMING_TANKS, WARGAMING_SHIPS), F.col("request_key")).otherwise(
        F.when(F.exists(F.map_keys(F.col("cats")), lambda k: k != "achievements"), F.lit(WARGAMING_SHIPS))
        .otherwise(F.lit(WARGAMING_TANKS)))
    return accounts.withColumn("platform_app_id", game)


def ingest_wargaming(t: Tables) -> DataFrame:
    """Staged Wargaming medal rows for the tank and ship titles.

    The player payload maps account -> category -> medal -> count or object.
    Tanks use the 'achievements' category; ships spread medals over several
    categories, so the highest count per medal is kept. A medal is earned when
    its count is an integer above 0 or any object. An account whose data is
    null no longer has the title: one delete row is emitted for it.
    """
    accounts = _wargaming_players(t)
    deletes = (accounts.filter(F.col("cats").isNull())
               .select("account_id", "platform_app_id", F.lit(None).cast("string").alias("platform_ach_id"),
                       F.lit(None).cast("int").alias("count"), F.lit(False).alias("unlocked"),
                       F.lit(True).alias("is_delete"), "fetched_at"))
    cats = accounts.filter(F.col("cats").isNotNull()).select(
        "account_id", "platform_app_id", "fetched_at", F.explode("cats").alias("category", "medals"))
    cats = cats.filter((F.col("platform_app_id") == WARGAMING_SHIPS) | (F.col("category") == "achievements"))
    medals = cats.select("account_id", "platform_app_id", "fetched_at",
                         F.explode("medals").alias("platform_ach_id", "raw"))
    is_obj = F.coalesce(F.startswith(F.trim(F.col("raw")), F.lit("{")), F.lit(False))
    obj_count = F.coalesce(lenient_int(F.get_json_object(F.col("raw"), "$.count")), F.lit(1))
    count = F.when(is_obj, F.when(obj_count == 0, 1).otherwise(obj_count)).otherwise(lenient_int(F.col("raw")))
    per_medal = (medals.groupBy("account_id", "platform_app_id", "platform_ach_id", "fetched_at")
                 .agg(F.max(count).alias("count"),
                      F.max(is_obj | F.coalesce(lenient_int(F.col("raw")) > 0, F.lit(False))).alias("unlocked")))
    return per_medal.select("account_id", "platform_app_id", "platform_ach_id", F.col("count").cast("int"),
                            "unlocked", F.lit(False).alias("is_delete"), "fetched_at").unionByName(deletes)


def _medal_catalogue_sizes(t: Tables) -> DataFrame:
    """Medals in the latest catalogue of each Wargaming title: platform_app_id,
    medals. The tank catalogue maps medals by key; that of ships groups them by
    category and names each medal."""
    landed = responses(t, "wargaming", "medal_catalogue").filter(F.col("request_key").isin(WARGAMING_TANKS, WARGAMING_SHIPS))
    tanks = F.json_object_keys(F.get_json_object("body", "$.data"))
    by_category = F.from_json("body", "data map<string, map<string, struct<name string>>>")["data"]
    ships = F.array_distinct(F.flatten(F.transform(F.map_values(by_category), lambda own: F.transform(
        F.map_values(F.coalesce(own, F.create_map().cast("map<string, struct<name string>>"))), lambda medal: medal["name"]))))
    medals = F.when(F.col("request_key") == WARGAMING_TANKS, F.size(tanks)).otherwise(
        F.size(F.filter(ships, lambda name: name != "")))
    sizes = landed.select(F.col("request_key").alias("platform_app_id"), _response_version().alias("version"),
                          F.greatest(medals, F.lit(0)).alias("medals"))
    return pick_max(sizes, ["platform_app_id"], ["version"], ["medals"])


def _wargaming_library(t: Tables) -> DataFrame:
    """One Wargaming library row per account, title and response; a row with
    ``is_delete`` for accounts that no longer have the title. The total is the
    size of the medal catalogue, or without one that of the player's list."""
    key = ["account_id", "platform_app_id", "fetched_at"]
    seen = _wargaming_players(t).groupBy(*key).agg(F.bool_and(F.col("cats").isNull()).alias("is_delete"))
    counts = ingest_wargaming(t).filter(~F.col("is_delete")).groupBy(*key).agg(
        F.count_if(F.col("count") > 0).cast("int").alias("earned"), F.count(F.lit(1)).cast("int").alias("own"))
    total = F.coalesce(F.when(F.col("medals") > 0, F.col("medals")), F.col("own"), F.lit(0))
    return (seen.join(counts, key, "left").join(F.broadcast(_medal_catalogue_sizes(t)), "platform_app_id", "left")
            .select("account_id", "platform_app_id",
                    F.when(F.col("platform_app_id") == WARGAMING_SHIPS, "World of Warships").otherwise("World of Tanks")
                    .alias("name"), F.coalesce("earned", F.lit(0)).alias("earned"),
                    F.when(F.col("is_delete"), 0).otherwise(total).alias("total"), "is_delete", "fetched_at"))


# ---------------------------------------------------------------- Exophase (EA, Ubisoft, GOG, Google Play)

AWARDS_PAGE_PATTERN = r"/game/([^/]+)/([^/]+)/"


def ingest_exophase_games(t: Tables) -> DataFrame:
    """Staged library rows from Exophase game lists, keyed by page slug."""
    resp = _parsed(responses(t, EXOPHASE_PLATFORMS, "games"),
                   "games array<struct<master_id long, total_awards int, earned_awards int, "
                   "resource_standard string, meta struct<title string, endpoint_awards string>>>")
    rows = resp.select("platform", "account_id", "fetched_at", F.explode("j.games").alias("x"))
    ep = F.coalesce(F.col("x.meta.endpoint_awards"), F.lit(""))
    slug = F.regexp_extract(ep, AWARDS_PAGE_PATTERN, 1)
    page = F.regexp_extract(ep, AWARDS_PAGE_PATTERN, 2)
    out = rows.select("account_id", "platform", slug.alias("platform_app_id"), page.alias("page_type"),
                      F.coalesce(F.col("x.meta.title"), F.lit("")).alias("name"),
                      F.col("x.resource_standard").alias("icon_url"),
                      F.coalesce(F.col("x.earned_awards"), F.lit(0)).alias("earned"),
                      F.col("x.total_awards").alias("total"), F.col("x.master_id").alias("master_id"),
                      "fetched_at")
    return out.filter((F.col("platform_app_id") != "") & F.coalesce(F.col("total") != 0, F.lit(False))).distinct()


def ingest_exophase_earned(t: Tables) -> DataFrame:
    """One earned award per account, game and award key; the entry listed last
    (by fetch, page, position) wins."""
    resp = _parsed(responses(t, EXOPHASE_PLATFORMS, "earned"),
                   "list array<struct<endpoint string, slug string, timestamp string, "
                   "icons struct<m string, s string>>>")
    rows = resp.select("account_id", "request_key", "fetched_at", "page",
                       F.posexplode("j.list").alias("pos", "x"))
    segs = F.filter(F.split(F.coalesce(F.col("x.endpoint"), F.lit("")), "/"), lambda s: s != "")
    last_seg = F.get(segs, F.size(segs) - 1)
    key = F.coalesce(last_seg, F.when(F.col("x.slug") != "", F.col("x.slug")))
    flat = rows.select("account_id", F.col("request_key").alias("platform_app_id"), key.alias("award_key"),
                       "fetched_at", "page", "pos",
                       epoch_seconds_to_ts(F.col("x.timestamp")).alias("unlocked_at"),
                       F.coalesce(F.col("x.icons.m"), F.col("x.icons.s")).alias("icon_url"))
    return pick_max(flat.filter(F.col("award_key").isNotNull()),
                    ["account_id", "platform_app_id", "award_key"], ["fetched_at", "page", "pos"],
                    ["unlocked_at", "icon_url"])


# ---------------------------------------------------------------- all platforms

def staged_achievements(t: Tables) -> DataFrame:
    """Achievement rows of every platform in the staging shape."""
    from questlog.plans.awards import reconcile_awards  # which reads the earned lists of this module

    def shape(df: DataFrame, platform: str | None = None) -> DataFrame:
        cols = {c: (F.col(c) if c in df.columns else F.lit(None)) for c in ACH_COLUMNS}
        name = F.col("platform") if platform is None else F.lit(platform)
        return df.select(*[cols[c].alias(c) for c in ACH_COLUMNS], name.alias("platform"))

    wg = ingest_wargaming(t).filter(~F.col("is_delete"))
    parts = [shape(ingest_steam(t), "steam"), shape(ingest_xbox_achievements(t), "xbox"),
             shape(ingest_xbox_360_achievements(t), "xbox"), shape(ingest_epic_achievements(t), "epic"),
             shape(ingest_psn(t), "psn"), shape(ingest_retro(t), "retroachievements"),
             shape(_gw2_rows(t), "guildwars2"), shape(wg, "wargaming"), shape(reconcile_awards(t))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("account_id", "platform", "platform_app_id", "platform_ach_id", "name", "description",
                      "icon_url", F.col("points").cast("int"), F.col("rarity_pct").cast("double"),
                      F.coalesce(F.col("unlocked"), F.lit(False)).alias("unlocked"),
                      F.col("unlocked_at").cast("timestamp"), "fetched_at")


GAME_COLUMNS = ["account_id", "platform", "platform_app_id", "name", "icon_url", "store_id", "xbox_pfn",
                "playtime_minutes", "earned", "total", "last_played_at", "is_delete", "fetched_at"]


def staged_games(t: Tables) -> DataFrame:
    """Library rows of every platform in the staging shape."""
    def shape(df: DataFrame, platform: str | None = None) -> DataFrame:
        cols = {c: (F.col(c) if c in df.columns else F.lit(None)) for c in GAME_COLUMNS}
        if platform is not None:
            cols["platform"] = F.lit(platform)
        if "is_delete" not in df.columns:
            cols["is_delete"] = F.lit(False)
        return df.select(*[cols[c].alias(c) for c in GAME_COLUMNS])

    gw2 = (ingest_gw2_library(t).withColumn("name", F.lit("Guild Wars 2"))
           .withColumn("total", F.greatest(F.col("touched"), _gw2_catalogue_size(t))))
    parts = [shape(ingest_steam_library(t), "steam"), shape(_with_xbox_totals(t, _xbox_titles(t)), "xbox"),
             shape(ingest_psn_titles(t), "psn"), shape(ingest_retro_library(t), "retroachievements"),
             shape(ingest_epic(t), "epic"), shape(gw2, "guildwars2"), shape(_wargaming_library(t), "wargaming"),
             shape(ingest_exophase_games(t))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("account_id", "platform", "platform_app_id", F.coalesce(F.col("name"), F.lit("")).alias("name"),
                      "icon_url", "store_id", "xbox_pfn", F.col("playtime_minutes").cast("int"),
                      F.col("earned").cast("int"), F.col("total").cast("int"),
                      F.col("last_played_at").cast("timestamp"), F.col("is_delete").cast("boolean"), "fetched_at")


def complete_library_totals(t: Tables) -> DataFrame:
    """Library rows whose achievement total the title lists don't give.

    Xbox titles reported with 0 achievements take the size of the account's
    achievement list, Guild Wars 2 that of the id list for all accounts, and
    Wargaming titles that of the medal catalogue. Of several responses for one
    purpose the latest counts.
    """
    keep = ["account_id", "platform", "platform_app_id", "name", "earned", "total"]
    xbox = _with_xbox_totals(t, _xbox_titles(t).filter(F.col("total") == 0)).withColumn("platform", F.lit("xbox"))
    progress = responses(t, "guildwars2", "account_achievements").filter(F.json_array_length("body").isNotNull())
    done = F.filter(F.from_json("body", "array<struct<done string>>"), lambda x: F.lower(x["done"]) == "true")
    gw2 = (pick_max(progress.select("account_id", _response_version().alias("version"), F.size(done).alias("earned")),
                    ["account_id"], ["version"], ["earned"])
           .select("account_id", F.lit("guildwars2").alias("platform"), F.lit(GW2_APP_ID).alias("platform_app_id"),
                   F.lit("Guild Wars 2").alias("name"), "earned", F.coalesce(_gw2_catalogue_size(t), F.lit(0)).alias("total")))
    tanks_and_ships = (pick_max(_wargaming_library(t), ["account_id", "platform_app_id"], ["fetched_at"],
                                ["is_delete", "name", "earned", "total"])
                       .filter(~F.col("is_delete")).withColumn("platform", F.lit("wargaming")))
    return xbox.select(keep).unionByName(gw2.select(keep)).unionByName(tanks_and_ships.select(keep))


def normalize_landed_responses(t: Tables) -> DataFrame:
    """Row counts of one normalisation pass per platform and output table
    (staged games, staged achievements, rejects)."""
    g = staged_games(t).groupBy("platform").agg(F.count(F.lit(1)).alias("rows")).withColumn("output", F.lit("stg_games"))
    a = (staged_achievements(t).groupBy("platform").agg(F.count(F.lit(1)).alias("rows"))
         .withColumn("output", F.lit("stg_achievements")))
    r = rejects(t).groupBy("platform").agg(F.count(F.lit(1)).alias("rows")).withColumn("output", F.lit("rejects"))
    return g.unionByName(a).unionByName(r).select("platform", "output", F.col("rows").cast("long"))


ingest_steam_library_job = table_job(ingest_steam_library)
ingest_xbox_titles_job = table_job(ingest_xbox_titles)
ingest_xbox_achievements_job = table_job(ingest_xbox_achievements)
ingest_psn_job = table_job(ingest_psn)
ingest_psn_titles_job = table_job(ingest_psn_titles)
ingest_retro_job = table_job(ingest_retro)
ingest_epic_job = table_job(ingest_epic)
ingest_gw2_job = table_job(ingest_gw2)
ingest_wargaming_job = table_job(ingest_wargaming)
ingest_exophase_games_job = table_job(ingest_exophase_games)
ingest_exophase_earned_job = table_job(ingest_exophase_earned)


def ingest_steam_job(spark, data_dir: str) -> DataFrame:
    """Write the staged Steam achievements, and the Steam responses that can't
    be used with their reason, as one version; returns the achievements."""
    t = Tables.read(spark, data_dir)
    store = TableStore(spark, dataset_root(spark, data_dir, "ingest_steam"))
    version = fingerprint(t.landed_responses)
    if not store.is_committed(version):
        store.publish(version, {"stg_achievements": ingest_steam(t),
                                "rejects": rejects(t).filter(F.col("platform") == "steam")})
    return store.read("stg_achievements", version)


def normalize_landed_responses_job(spark, data_dir: str) -> DataFrame:
    """Normalise every landed response and publish staged games, staged
    achievements and rejects as one committed version; returns row counts
    per platform and output read back from the written tables."""
    t = Tables.read(spark, data_dir)
    store = TableStore(spark, dataset_root(spark, data_dir, "normalize"))
    version = fingerprint(t.landed_responses)
    if not store.is_committed(version):
        store.publish(version, {"stg_games": staged_games(t), "stg_achievements": staged_achievements(t),
                                "rejects": rejects(t)})
    parts = []
    for name in ("stg_games", "stg_achievements", "rejects"):
        parts.append(store.read(name, version).groupBy("platform").agg(F.count(F.lit(1)).alias("rows"))
                     .select("platform", F.lit(name).alias("output"), F.col("rows").cast("long")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ingest_retro_library_job(spark, data_dir: str) -> DataFrame:
    """Staged RetroAchievements library rows, one per game of each completion list."""
    return ingest_retro_library(Tables.read(spark, data_dir)).drop("icon_url").distinct()


def ingest_epic_achievements_job(spark, data_dir: str) -> DataFrame:
    """Staged Epic achievements from the landed detail calls."""
    return ingest_epic_achievements(detail_landing(Tables.read(spark, data_dir)))


def ingest_xbox_360_achievements_job(spark, data_dir: str) -> DataFrame:
    """Staged Xbox 360 achievements from the landed detail calls."""
    return ingest_xbox_360_achievements(detail_landing(Tables.read(spark, data_dir)))


def complete_library_totals_job(spark, data_dir: str) -> DataFrame:
    """Library totals that need a list or catalogue beside the title list."""
    return complete_library_totals(whole_landing(Tables.read(spark, data_dir)))
