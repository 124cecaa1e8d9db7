"""Connect requests applied in order, and icon imports. All credentials and names are made up."""

from questlog.plans import connect, matching
from tests.builders import account, achievement, game, tables, ts


def request(number, user, platform, external_id=None, at="2024-06-01 10:00", **settings):
    return {"request_id": number, "user_id": user, "platform": platform, "external_id": external_id, "requested_at": ts(at),
            "credentials": settings}


def outcomes(spark, accounts, requests):
    t = tables(spark, linked_accounts=accounts, account_requests=requests)
    decided = {r.request_id: r for r in connect.decide_requests(t.linked_accounts, t.account_requests.repartition(3)).collect()}
    return decided, [r for r in connect.merge_accounts(t.linked_accounts, t.account_requests).collect() if r.outcome != "kept"]


def test_each_request_finds_what_the_one_before_left(spark):
    stored = [account(1, 7, "steam", external_id="a", credentials={"api_key": "OLD"}, last_synced_at=ts("2024-05-01"), status="error",
                      last_error="boom"), account(2, 7, "steam", external_id="b", credentials={"api_key": "B"}), account(3, 8, "psn")]
    decided, changed = outcomes(spark, stored, [
        request(90, 7, "steam", "a", "2024-06-01 10:00", extra="x"),       # keeps the stored key, drops account b
        request(10, 7, "steam", "b", "2024-06-01 10:01"),                  # b and its key are gone
        request(50, 7, "steam", "a", "2024-06-01 10:02", api_key=" •••••• ", extra="y")])
    assert [decided[k].outcome for k in (90, 10, 50)] == ["connected", "api_key is missing", "connected"]
    rows = {r.external_id: r for r in changed}
    assert rows["a"].credentials == {"api_key": "OLD", "extra": "y"} and rows["b"].outcome == "removed"
    assert (rows["a"].id, rows["a"].status, rows["a"].last_error, rows["a"].last_synced_at) == (1, "connected", None, ts("2024-05-01"))


def test_a_dropped_account_comes_back_as_a_new_one(spark):
    stored = [account(1, 7, "psn", external_id="a", credentials={"note": "old"}, last_synced_at=ts("2024-05-01"))]
    _, changed = outcomes(spark, stored, [request(1, 7, "psn", "b", "2024-06-01 10:00"), request(2, 7, "psn", "a", "2024-06-01 10:01")])
    new, = (r for r in changed if r.outcome == "connected")
    assert (new.external_id, new.credentials, new.last_synced_at, new.created_at) == ("a", {}, None, ts("2024-06-01 10:01"))
    assert [r.id for r in changed if r.outcome == "removed"] == [1] and new.id != 1


def test_padding_unknown_platforms_and_missing_ids(spark):
    decided, changed = outcomes(spark, [], [
        request(1, 1, " psn ", "p"), request(2, 1, "arcadia", "x"), request(3, 1, "steam", "", api_key="K"), request(4, 1, "epic"),
        request(5, 1, "xbox", ""), request(6, 1, "retroachievements", None, username="me", api_key="K"), request(7, 2, "wargaming", None, app_id="K"),
        request(8, 2, "steam") | {"credentials": {"api_key": "K", "external_id": "s"}},
        {"request_id": 9, "user_id": 3, "platform": "gog", "requested_at": ts("2024-06-01")},
        request(10, 4, "wargaming", "w", app_id="K", region=None)])
    assert {k: r.outcome for k, r in decided.items()} == {
        1: "connected", 2: "unknown platform", 3: "external id is missing", 4: "external id is missing", 5: "connected", 6: "connected",
        7: "external id is missing", 8: "connected", 9: "connected", 10: "region is missing"}
    assert {(r.user_id, r.platform, r.external_id) for r in changed} == {
        (1, "psn", "p"), (1, "xbox", "xbox"), (1, "retroachievements", "me"), (2, "steam", "s"), (3, "gog", "gog")}


def test_many_requests_of_one_player(spark, monkeypatch):
    monkeypatch.setattr(connect, "BATCH_ROWS", 5)
    many = [request(k, 1, "psn", f"p{k % 3}", f"2024-06-01 10:{k:02}", **{f"s{k}": "v"}) for k in range(50)]
    decided, changed = outcomes(spark, [], many)
    assert len(decided) == 50 and [k for k, r in decided.items() if r.is_last] == [49]
    assert [(r.external_id, r.credentials) for r in changed] == [("p1", {"s49": "v"})]


def test_latest_icon_wins_over_all_imports(spark):
    def handed_in(number, at, name, *icons, account_id=5):
        return {"import_id": number, "account_id": account_id, "game_name": name, "icons": list(icons) or None, "imported_at": ts(at)}
    t = tables(spark, platform_games=[game(1, "xbox", name="Halo 3")], achievements=[
        achievement(10, 1, name="Finish It"), achievement(11, 1, name="Other", icon_url="keep.png")],
        icon_imports=[handed_in(9, "2024-06-01", "Halo 3", ("Finish it!", "old.png"), ("Brand New", None), account_id=6),
                      handed_in(2, "2024-06-03", "HALO 3: Gold", ("FINISH IT", None), ("brand new", "b.png")),
                      handed_in(5, "2024-06-02", "halo 3", ("finish it", "new.png"), ("Other", None)),
                      handed_in(6, "2024-06-04", "Unknown", ("Finish It", "no.png")), handed_in(7, "2024-06-04", None, ("Finish It", "no.png")),
                      handed_in(8, "2024-06-04", "Halo 3")])
    achievements, locked, report = matching.import_icons(t, matching.listed_icons(t.icon_imports))
    assert {r.name: r.icon_url for r in achievements.collect()} == {"Finish It": "new.png", "Other": "keep.png", "brand new": "b.png"}
    assert [(r.linked_account_id, r.unlocked) for r in locked.collect()] == [(6, False)]
    assert [tuple(r) for r in report.collect()] == [(1, 3, 1, 1)]
