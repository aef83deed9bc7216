"""Queries beyond the core list, checked against straightforward pandas versions."""

import math

from matchlake.plans import odds, reports


def test_team_season_xg(spark, sf0001):
    got = {(r.season, r.team): r for r in reports.team_season_xg_job(spark, sf0001).collect()}
    shots = spark.read.parquet(f"{sf0001}/shot_feed.parquet").toPandas()
    fx = spark.read.parquet(f"{sf0001}/fixture_feed.parquet").toPandas()
    seasons = fx[fx.provider == "livescore"].groupby("game_id").season.max()
    s = shots.sort_values("extracted_at").groupby("shot_id").tail(1)
    s = s[s.game_id.isin(seasons.index)]
    s["season"] = s.game_id.map(seasons)
    per = s.groupby(["game_id", "team"]).agg(xg=("xg", "sum"), n=("shot_id", "size")).reset_index()
    game = per.groupby("game_id").xg.sum()
    per["against"] = per.game_id.map(game) - per.xg
    per["season"] = per.game_id.map(seasons)
    want = per.groupby(["season", "team"]).agg(m=("game_id", "size"), n=("n", "sum"), f=("xg", "sum"), a=("against", "sum"))
    assert len(got) == len(want)
    for (season, team), w in want.iterrows():
        r = got[(season, team)]
        assert r.matches == w.m and r.shots == w.n
        assert math.isclose(r.xg_for, w.f, abs_tol=1e-9) and math.isclose(r.xg_against, w.a, abs_tol=1e-9)


def test_closing_line_value(spark, sf0001):
    got = {r.bookmaker: r for r in odds.closing_line_value_job(spark, sf0001).collect()}
    q = spark.read.parquet(f"{sf0001}/odds_quotes.parquet").toPandas()
    q = q[q.market == "1X2"].drop_duplicates("quote_id").sort_values(["quoted_at", "quote_id"])
    rows = {}
    for key, g in q.groupby(["div", "kickoff", "home_team", "away_team", "bookmaker"]):
        opening = g.home_odd.iloc[0]
        before = g[g.quoted_at <= g.kickoff]
        closing = before.home_odd.iloc[-1] if len(before) else None
        if opening is None or closing is None or not closing > 0 or math.isnan(opening):
            continue
        rows.setdefault(key[4], []).append((opening / closing - 1, closing < opening))
    assert set(got) == set(rows)
    for book, xs in rows.items():
        assert got[book].series == len(xs)
        assert math.isclose(got[book].mean_home_drift, sum(x for x, _ in xs) / len(xs), abs_tol=1e-9)
        assert math.isclose(got[book].share_shortened, sum(1 for _, s in xs if s) / len(xs), abs_tol=1e-9)


def test_margin_percentiles_within_rank_bound(spark, sf01):
    got = {r.bookmaker: r for r in odds.margin_percentiles_job(spark, sf01).collect()}
    q = spark.read.parquet(f"{sf01}/odds_quotes.parquet").toPandas()
    q = q[(q.market == "1X2") & (q.home_odd > 0) & (q.draw_odd > 0) & (q.away_odd > 0)].drop_duplicates("quote_id")
    q["m"] = 1.0 / q.home_odd + 1.0 / q.draw_odd + 1.0 / q.away_odd - 1.0
    assert set(got) == set(q.bookmaker)
    for book, g in q.groupby("bookmaker"):
        values = sorted(g.m)
        n = len(values)
        assert got[book].quotes == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            value = getattr(got[book], col)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_combine_stat_types(spark, sf01):
    from matchlake.functions.text import club_key
    from pyspark.sql import functions as F

    got = {(r.league_id, r.season, r.team_key): r for r in reports.combine_stat_types_job(spark, sf01).collect()}
    t = spark.read.parquet(f"{sf01}/team_season_stats.parquet").where(F.col("provider") == "statsbook")
    t = t.withColumn("team_key", club_key("team")).toPandas()
    t = t.sort_values("extracted_at").groupby(["league_id", "season", "team_key", "stat_type"]).tail(1)
    assert len(got) == t.groupby(["league_id", "season", "team_key"]).ngroups
    for key, g in t.groupby(["league_id", "season", "team_key"]):
        r = got[key]
        assert r.families == len(g)
        want = {}
        for _, row in g.iterrows():
            for k, v in (row.metrics or {}).items() if isinstance(row.metrics, dict) else (row.metrics or []):
                want[f"{row.stat_type}_{k}"] = v
        assert {k: (None if v is None or v != v else round(v, 9)) for k, v in r.metrics.items()} == \
               {k: (None if v is None or v != v else round(v, 9)) for k, v in want.items()}
        std = g[g.stat_type == "standard"]
        if len(std):
            x = std.iloc[0]
            mp = x.games if x.games == x.games and x.games is not None else x.mp
            assert r.matches_played == (None if mp is None or mp != mp else int(mp))
        else:
            assert r.matches_played is None


def test_outcome_model_quality_bar(spark, sf01):
    from matchlake.operators import matches
    from matchlake.sources.tables import read_table

    out = reports.match_outcome_model_job(spark, sf01).toPandas()
    m = matches.accepted_matches(read_table(spark, sf01, "match_feed"), read_table(spark, sf01, "league_registry"),
                                 read_table(spark, sf01, "club_directory")).toPandas()
    cutoff = out.match_date.min()
    assert (m.match_date < cutoff).mean() >= 0.75
    earlier = m.match_date[m.match_date < cutoff]
    if len(earlier):
        assert (m.match_date < earlier.max()).mean() < 0.75
    assert len(out) == (m.match_date >= cutoff).sum()
    sums = out.p_home + out.p_draw + out.p_away
    assert ((sums - 1).abs() < 1e-6).all()
    assert ((out[["p_home", "p_draw", "p_away"]] >= 0) & (out[["p_home", "p_draw", "p_away"]] <= 1)).all().all()
    freq = m[m.match_date < cutoff].ft_result.value_counts(normalize=True).to_dict()
    keys = ["league_key", "match_date", "home_club_id", "away_club_id"]
    j = m.merge(out, on=keys)
    ll = sum(-math.log({"H": r.p_home, "D": r.p_draw, "A": r.p_away}[r.ft_result]) for r in j.itertuples()) / len(j)
    base = sum(-math.log(freq[r.ft_result]) for r in j.itertuples()) / len(j)
    assert ll <= base


def test_match_bundle_against_pandas(spark, sf0001):
    got = {r.game_id: r for r in reports.match_bundle_job(spark, sf0001).collect()}
    fx = spark.read.parquet(f"{sf0001}/fixture_feed.parquet").toPandas()
    fx = fx[fx.provider == "livescore"].sort_values("scraped_at").groupby("game_id").tail(1)
    rows = spark.read.parquet(f"{sf0001}/player_match_rows.parquet").toPandas()
    rows = rows.sort_values("extracted_at").groupby(["game_id", "player_id"]).tail(1)
    shots = spark.read.parquet(f"{sf0001}/shot_feed.parquet").toPandas()
    shots = shots.sort_values("extracted_at").groupby("shot_id").tail(1)
    assert set(got) == set(fx.game_id)
    for f in fx.itertuples():
        r = got[f.game_id]
        assert (r.date, r.home, r.away) == (f.date, f.home, f.away)
        lineup = rows[rows.game_id == f.game_id].sort_values(["team", "status", "player_id"])
        assert [(x.player_id, x.team, x.status) for x in r.lineup] == list(zip(lineup.player_id, lineup.team, lineup.status))
        s = shots[shots.game_id == f.game_id].sort_values(["minute", "shot_id"])
        assert [x.shot_id for x in r.shots] == list(s.shot_id)
