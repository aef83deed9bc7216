"""DuckDB reference SQL for the football queries, over the landed tables registered as views.

Each constant states in plain SQL what its query returns, so tests can compare the Spark job
with an independent implementation. Club keys in SQL use the same rule as ``club_key``.
"""

# Club key of a spelling: lower-case, drop all but letters, digits, _, - and white space,
# collapse white space, trim.
_KEY = "trim(regexp_replace(regexp_replace(lower({x}), '[^\\p{{L}}\\p{{N}}_\\s-]', '', 'g'), '\\s+', ' ', 'g'))"

_CLUB_INDEX = """
spellings AS (
  SELECT club_id, unnest(list_concat([name], coalesce(alternative_names, []), coalesce(map_values(source_ids), []))) AS s
  FROM club_directory
), keys AS (SELECT DISTINCT club_id, {key} AS k FROM spellings),
idx AS (SELECT k, min(club_id) AS club_id, count(*) AS n FROM keys WHERE k IS NOT NULL AND k <> '' GROUP BY k)
""".format(key=_KEY.format(x="s"))

_FEED_MATCHES = """
{idx}, f AS (
  SELECT r.league_key, r.season_start, r.season_end,
         coalesce(try_strptime(date_text, '%d/%m/%Y'), try_strptime(date_text, '%d/%m/%y'))::DATE AS d,
         h.club_id AS home, a.club_id AS away, ft_home_goals AS hg, ft_away_goals AS ag, ft_result, landed_at, source_file
  FROM match_feed m
  JOIN league_registry r ON r.provider_ids['history'] = m.div
  JOIN idx h ON h.k = {hk} AND h.n = 1
  JOIN idx a ON a.k = {ak} AND a.n = 1
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_key, d, home, away ORDER BY landed_at DESC, source_file DESC) AS rn
                 FROM f WHERE d IS NOT NULL) WHERE rn = 1
), matches AS (
  SELECT league_key, d AS match_date, home, away, hg, ag, ft_result,
         CASE WHEN season_start > season_end THEN
           CASE WHEN month(d) >= season_start THEN year(d)::VARCHAR || '-' || (year(d) + 1)::VARCHAR
                ELSE (year(d) - 1)::VARCHAR || '-' || year(d)::VARCHAR END
         ELSE year(d)::VARCHAR END AS season
  FROM one
)
""".format(idx=_CLUB_INDEX, hk=_KEY.format(x="m.home_team"), ak=_KEY.format(x="m.away_team"))

RECENT_TEAM_FORM_SQL = "WITH " + _FEED_MATCHES + """
, sides AS (
  SELECT league_key, season, home AS club_id, match_date, hg AS gf, ag AS ga FROM matches
  UNION ALL SELECT league_key, season, away, match_date, ag, hg FROM matches
), p AS (SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts FROM sides)
SELECT league_key, season, club_id, match_date,
       count(*) OVER w::INT AS form_matches, coalesce(sum(pts) OVER w, 0)::INT AS form_points,
       coalesce(sum(gf) OVER w, 0)::INT AS form_goals_for, coalesce(sum(ga) OVER w, 0)::INT AS form_goals_against
FROM p WINDOW w AS (PARTITION BY league_key, season, club_id ORDER BY match_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

PREMATCH_RATINGS_SQL = "WITH " + _FEED_MATCHES + """
, r AS (
  SELECT DISTINCT i.club_id, "From", "To", "Elo" FROM (SELECT DISTINCT * FROM rating_intervals) ri
  JOIN idx i ON i.k = {ck} AND i.n = 1 WHERE "Elo" IS NOT NULL AND "From" <= "To"
), probe AS (
  SELECT m.league_key, m.match_date, m.home, m.away,
         (SELECT arg_max("Elo", ("From", "Elo")) FROM r WHERE r.club_id = m.home AND "From" <= m.match_date - 1 AND m.match_date - 1 <= "To") AS home_elo,
         (SELECT arg_max("Elo", ("From", "Elo")) FROM r WHERE r.club_id = m.away AND "From" <= m.match_date - 1 AND m.match_date - 1 <= "To") AS away_elo
  FROM matches m
)
SELECT league_key, match_date, home AS home_club_id, away AS away_club_id, home_elo, away_elo FROM probe
""".format(ck=_KEY.format(x='ri."Club"'))

_LATEST_FEED = """
latest AS (
  SELECT * EXCLUDE (rn, home_team, away_team), th AS home_team, ta AS away_team FROM (
    SELECT *, trim(home_team) AS th, trim(away_team) AS ta,
           row_number() OVER (PARTITION BY div, date_text, trim(home_team), trim(away_team) ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM match_feed WHERE trim(coalesce(home_team, '')) <> '' AND trim(coalesce(away_team, '')) <> '')
  WHERE rn = 1
)
"""

EXTRACT_ODDS_SQL = "WITH " + _LATEST_FEED + """
, q AS (
  SELECT div, coalesce(try_strptime(date_text, '%d/%m/%Y'), try_strptime(date_text, '%d/%m/%y'))::DATE AS match_date,
         home_team, away_team, b.bookmaker, b.is_closing,
         CASE WHEN isnan(b.h) THEN NULL ELSE b.h END AS home_odd,
         CASE WHEN isnan(b.dr) THEN NULL ELSE b.dr END AS draw_odd,
         CASE WHEN isnan(b.a) THEN NULL ELSE b.a END AS away_odd
  FROM latest, (VALUES
    ('B365', false, odds_b365_home, odds_b365_draw, odds_b365_away), ('PS', false, odds_ps_home, odds_ps_draw, odds_ps_away),
    ('WH', false, odds_wh_home, odds_wh_draw, odds_wh_away), ('IW', false, odds_iw_home, odds_iw_draw, odds_iw_away),
    ('VC', false, odds_vc_home, odds_vc_draw, odds_vc_away), ('GB', false, odds_gb_home, odds_gb_draw, odds_gb_away),
    ('BS', false, odds_bs_home, odds_bs_draw, odds_bs_away), ('SB', false, odds_sb_home, odds_sb_draw, odds_sb_away),
    ('SY', false, odds_sy_home, odds_sy_draw, odds_sy_away), ('SS', false, odds_ss_home, odds_ss_draw, odds_ss_away),
    ('MR', false, odds_mr_home, odds_mr_draw, odds_mr_away), ('10', false, odds_10_home, odds_10_draw, odds_10_away),
    ('12', false, odds_12_home, odds_12_draw, odds_12_away), ('18', false, odds_18_home, odds_18_draw, odds_18_away),
    ('1X', false, odds_1x_home, odds_1x_draw, odds_1x_away), ('PS', true, odds_psc_home, odds_psc_draw, odds_psc_away),
    ('B365', true, odds_b365c_home, odds_b365c_draw, odds_b365c_away)) AS b(bookmaker, is_closing, h, dr, a)
), v AS (
  SELECT *, coalesce(home_odd > 0 AND draw_odd > 0 AND away_odd > 0
                     AND 1.0 / home_odd + 1.0 / draw_odd + 1.0 / away_odd BETWEEN 1.0 AND 1.2, false) AS is_valid
  FROM q WHERE home_odd IS NOT NULL
)
SELECT div, match_date, home_team, away_team, bookmaker, is_closing, home_odd, draw_odd, away_odd, is_valid,
       CASE WHEN is_valid THEN 1.0 / home_odd + 1.0 / draw_odd + 1.0 / away_odd - 1 END AS margin
FROM v
"""

TEAM_MATCH_STATS_SQL = "WITH " + _LATEST_FEED + """
SELECT div, coalesce(try_strptime(date_text, '%d/%m/%Y'), try_strptime(date_text, '%d/%m/%y'))::DATE AS match_date,
       home_team, away_team, true AS is_home, home_team AS team, ft_home_goals AS goals_for, ft_away_goals AS goals_against,
       home_shots AS shots, home_shots_on_target AS shots_on_target, home_fouls AS fouls, home_corners AS corners,
       home_yellows AS yellow_cards, home_reds AS red_cards
FROM latest
UNION ALL
SELECT div, coalesce(try_strptime(date_text, '%d/%m/%Y'), try_strptime(date_text, '%d/%m/%y'))::DATE,
       home_team, away_team, false, away_team, ft_away_goals, ft_home_goals, away_shots, away_shots_on_target, away_fouls,
       away_corners, away_yellows, away_reds
FROM latest
"""

_STATSBOOK = """
sb AS (
  SELECT *, try_strptime(date, '%Y-%m-%d')::DATE AS match_date,
         CASE WHEN home_score IS NOT NULL THEN 'completed' ELSE 'scheduled' END AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC) AS rn FROM fixture_feed WHERE provider = 'statsbook')
  WHERE rn = 1
)
"""

LIST_MATCHES_SQL = "WITH " + _STATSBOOK + """
SELECT game_id, league_id, season, match_date, home, away, home_score, away_score, status
FROM sb WHERE season = '2023-2024' AND status = 'completed'
"""

PAGINATE_MATCHES_SQL = "WITH " + _STATSBOOK + """
, o AS (SELECT *, row_number() OVER (ORDER BY match_date ASC NULLS LAST, game_id)::INT AS pos, count(*) OVER () AS total FROM sb)
SELECT pos, game_id, match_date, home, away, total::BIGINT AS total, ceil(total / 10)::INT AS pages, 2 AS page
FROM o WHERE pos BETWEEN 11 AND 20
"""

NORMALIZE_CLUB_NAMES_SQL = """
WITH raw AS (
  SELECT home_team AS raw FROM match_feed UNION SELECT away_team FROM match_feed
  UNION SELECT home FROM fixture_feed UNION SELECT away FROM fixture_feed
  UNION SELECT home_team FROM odds_quotes UNION SELECT away_team FROM odds_quotes
), c AS (
  SELECT raw, lower(regexp_replace(regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '[^\\p{L}\\p{N}_\\s-]', '', 'g'), '\\s+', ' ', 'g')) AS n
  FROM raw WHERE raw IS NOT NULL
)
SELECT raw, CASE WHEN n IN ('manchester united', 'man utd', 'man u') THEN 'man utd'
                 WHEN n IN ('tottenham hotspur', 'spurs') THEN 'tottenham'
                 WHEN n IN ('liverpool fc', 'fc liverpool') THEN 'liverpool' ELSE n END AS normalized
FROM c
"""

RESOLVE_CLUB_NAMES_SQL = "WITH " + _CLUB_INDEX + """
, raw AS (
  SELECT home_team AS raw FROM match_feed UNION SELECT away_team FROM match_feed
  UNION SELECT home FROM fixture_feed UNION SELECT away FROM fixture_feed
  UNION SELECT home_team FROM odds_quotes UNION SELECT away_team FROM odds_quotes
  UNION SELECT "Club" FROM rating_intervals
)
SELECT raw, CASE WHEN i.n = 1 THEN i.club_id END AS club_id,
       CASE WHEN i.n = 1 THEN 'resolved' WHEN i.n > 1 THEN 'ambiguous' ELSE 'unknown' END AS status
FROM raw LEFT JOIN idx i ON i.k = {rk} WHERE raw IS NOT NULL
""".format(rk=_KEY.format(x="raw.raw"))

RATING_SNAPSHOTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rating_intervals WHERE "Elo" IS NOT NULL AND "From" <= "To"),
grid AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-03-31', INTERVAL 30 DAY))::DATE AS snapshot_date),
hits AS (SELECT g.snapshot_date, r.* FROM grid g JOIN r ON r."From" <= g.snapshot_date AND g.snapshot_date <= r."To")
SELECT snapshot_date, "Club" AS club, "Country" AS country, "Level" AS level, "Elo" AS elo, "From" AS valid_from, "To" AS valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, "Club" ORDER BY "From" DESC, "Elo" DESC, "Rank" ASC NULLS LAST) AS rn FROM hits) WHERE rn = 1
"""

LIST_LEAGUES_SQL = """
SELECT row_number() OVER (ORDER BY name, league_key)::INT AS pos, league_key, name, country, country_code, level, is_active
FROM league_registry WHERE coalesce(is_active, true)
"""

PROVIDER_LEAGUE_IDS_SQL = """
SELECT league_key, provider, provider_league_id FROM (
  SELECT league_key, unnest(map_keys(provider_ids)) AS provider, unnest(map_values(provider_ids)) AS provider_league_id
  FROM league_registry) WHERE provider_league_id IS NOT NULL
"""

_PLAYER_ROWS = """
r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY extracted_at DESC) AS rn FROM player_match_rows)
  WHERE rn = 1
), g AS (SELECT game_id, max(season) AS season FROM fixture_feed WHERE provider = 'livescore' GROUP BY game_id),
rs AS (SELECT r.*, g.season FROM r JOIN g USING (game_id))
"""

PLAYER_CAREER_TOTALS_SQL = "WITH " + _PLAYER_ROWS + """
SELECT player_id, season, count(*) FILTER (WHERE minutes > 0)::BIGINT AS appearances, coalesce(sum(minutes), 0)::BIGINT AS minutes,
       coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(assists), 0)::BIGINT AS assists,
       CASE WHEN coalesce(sum(minutes), 0) > 0 THEN coalesce(sum(goals), 0) * 90.0 / sum(minutes) END AS goals_per90
FROM rs GROUP BY GROUPING SETS ((player_id, season), (player_id))
"""

PLAYER_COMPARISON_SQL = "WITH " + _PLAYER_ROWS + """
, t AS (SELECT season, player_id, coalesce(sum(minutes), 0)::BIGINT AS minutes, coalesce(sum(goals), 0) AS goals FROM rs GROUP BY ALL),
pc AS (SELECT season, player_id, position, count(*) AS n FROM rs WHERE position IS NOT NULL GROUP BY ALL),
mp AS (SELECT season, player_id, arg_min(position, (-n, position)) AS position FROM pc GROUP BY ALL),
q AS (SELECT t.season, t.player_id, mp.position, t.minutes, t.goals * 90.0 / t.minutes AS goals_per90
      FROM t LEFT JOIN mp USING (season, player_id) WHERE t.minutes >= 900)
SELECT season, player_id, position, minutes, goals_per90,
       coalesce(percent_rank() OVER (PARTITION BY season, position ORDER BY goals_per90), 0.0) AS pct_rank
FROM q
"""

SEARCH_PLAYERS_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider, player_id ORDER BY extracted_at DESC, season DESC) AS rn
                 FROM player_season_stats) WHERE rn = 1
), f AS (SELECT * FROM p WHERE contains(lower(position), 'mf') AND contains(lower(player), 'an'))
SELECT row_number() OVER (ORDER BY lower(player), provider, player_id)::INT AS pos, provider, player_id, player, nationality, position
FROM f ORDER BY pos LIMIT 100
"""

QUERY_PLAYER_RATINGS_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY extracted_at DESC) AS rn
                 FROM player_season_stats WHERE provider = 'ratingsdb' AND stat_type = 'ratings' AND contains(lower(player), 'el'))
  WHERE rn = 1
)
SELECT player_id, season, player, team, metrics['overall'] AS overall, metrics['potential'] AS potential, positions FROM r
"""

NORMALIZE_DATES_SQL = """
SELECT raw, coalesce(try_strptime(raw, '%Y-%m-%d'), try_strptime(raw, '%d.%m.%Y'))::DATE AS parsed
FROM (SELECT DISTINCT date AS raw FROM fixture_feed)
"""

DEDUPE_FEED_ROWS_SQL = """
SELECT provider, game_id, scraped_at, home, away, home_score, away_score
FROM (SELECT *, row_number() OVER (PARTITION BY provider, game_id ORDER BY scraped_at DESC) AS rn FROM fixture_feed) WHERE rn = 1
"""

CHECK_ROWS_SQL = """
WITH c AS (
  SELECT source_file, landed_at, div, date_text, home_team, away_team, list_filter([
    CASE WHEN trim(coalesce(home_team, '')) = '' THEN 'home_team_blank' END,
    CASE WHEN trim(coalesce(away_team, '')) = '' THEN 'away_team_blank' END,
    CASE WHEN date_text IS NOT NULL AND coalesce(try_strptime(date_text, '%d/%m/%Y'), try_strptime(date_text, '%d/%m/%y')) IS NULL
         THEN 'date_invalid' END,
    CASE WHEN ft_result NOT IN ('H', 'D', 'A') THEN 'result_domain' END,
    CASE WHEN ft_home_goals < 0 OR ft_away_goals < 0 THEN 'goals_negative' END,
    CASE WHEN ft_result <> CASE WHEN ft_home_goals > ft_away_goals THEN 'H' WHEN ft_home_goals = ft_away_goals THEN 'D'
                                WHEN ft_home_goals < ft_away_goals THEN 'A' END THEN 'result_mismatch' END
  ], lambda x: x IS NOT NULL) AS failed_rules FROM match_feed
)
SELECT * FROM c WHERE len(failed_rules) > 0
"""

PLAYER_APPEARANCES_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY extracted_at DESC) AS rn FROM player_match_rows)
  WHERE rn = 1 AND status IN ('starter', 'substitute')
), d AS (
  SELECT game_id, try_strptime(date, '%d.%m.%Y')::DATE AS match_date
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC) AS rn FROM fixture_feed WHERE provider = 'livescore')
  WHERE rn = 1
)
SELECT r.game_id, d.match_date, team, player_id, player, status, minutes
FROM r LEFT JOIN d USING (game_id) WHERE team = (SELECT min(team) FROM player_match_rows)
"""

LOAD_MATCH_HISTORY_SQL = "WITH " + _FEED_MATCHES.replace(
    "ft_home_goals AS hg, ft_away_goals AS ag, ft_result,",
    "ft_home_goals AS hg, ft_away_goals AS ag, ht_home_goals AS hhg, ht_away_goals AS hag, ft_result,").replace(
    "SELECT league_key, d AS match_date, home, away, hg, ag, ft_result,",
    "SELECT league_key, d AS match_date, home, away, hg, ag, hhg, hag, ft_result,") + """
SELECT league_key, season, match_date, home AS home_club_id, away AS away_club_id, hg AS home_score, ag AS away_score,
       hhg AS halftime_home_score, hag AS halftime_away_score, 'completed' AS status
FROM matches
"""

STREAM_INGEST_SQL = "WITH " + _FEED_MATCHES + """
SELECT league_key, season, match_date, home AS home_club_id, away AS away_club_id, hg AS home_score, ag AS away_score,
       'completed' AS status
FROM matches
"""

LOAD_SCHEDULES_SQL = "WITH " + _CLUB_INDEX + """
, ids AS (SELECT league_key, unnest(map_keys(provider_ids)) AS provider, unnest(map_values(provider_ids)) AS pid FROM league_registry),
f AS (
  SELECT ids.league_key, f.season, coalesce(try_strptime(f.date, '%Y-%m-%d'), try_strptime(f.date, '%d.%m.%Y'))::DATE AS match_date,
         h.club_id AS home, a.club_id AS away, home_score, away_score, scraped_at, f.provider
  FROM fixture_feed f JOIN ids ON ids.provider = f.provider AND ids.pid = f.league_id
  JOIN idx h ON h.k = {hk} AND h.n = 1 JOIN idx a ON a.k = {ak} AND a.n = 1
)
SELECT league_key, season, match_date, home AS home_club_id, away AS away_club_id, home_score, away_score,
       CASE WHEN home_score IS NOT NULL THEN 'completed' ELSE 'scheduled' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY league_key, match_date, home, away ORDER BY scraped_at DESC, provider DESC) AS rn
      FROM f WHERE match_date IS NOT NULL) WHERE rn = 1
""".format(hk=_KEY.format(x="f.home"), ak=_KEY.format(x="f.away"))

LOAD_RATINGS_SQL = "WITH " + _CLUB_INDEX + """
, r AS (SELECT DISTINCT * FROM rating_intervals WHERE "Elo" IS NOT NULL AND "From" <= "To"),
c AS (SELECT i.club_id, r.* FROM r JOIN idx i ON i.k = {ck} AND i.n = 1),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY club_id, "To" ORDER BY "From" DESC, "Elo" DESC, "Rank" ASC NULLS LAST) AS rn FROM c) WHERE rn = 1)
SELECT club_id, "To" AS date, "From" AS valid_from, "To" AS valid_to, "Elo" AS elo_rating, "Rank" AS rank, l.league_key
FROM one LEFT JOIN league_registry l ON l.country_code = one."Country" AND l.level = one."Level"
""".format(ck=_KEY.format(x='r."Club"'))

LOAD_SEASON_STATS_SQL = """
WITH ids AS (SELECT league_key, unnest(map_keys(provider_ids)) AS provider, unnest(map_values(provider_ids)) AS pid FROM league_registry),
s AS (
  SELECT t.*, ids.league_key, {tk} AS team_key FROM team_season_stats t JOIN ids ON ids.provider = t.provider AND ids.pid = t.league_id
)
SELECT provider, league_key, season, team_key, stat_type, coalesce(games, mp) AS matches_played, wins, draws, losses,
       gf AS goals_for, ga AS goals_against, gd AS goal_difference, pts AS points, metrics AS stats
FROM (SELECT *, row_number() OVER (PARTITION BY provider, league_key, season, team_key, stat_type ORDER BY extracted_at DESC) AS rn FROM s)
WHERE rn = 1
""".format(tk=_KEY.format(x="t.team"))

LOAD_LINEUPS_SQL = """
SELECT game_id, player_id, team, is_home, status, position, shirt, minutes, goals, assists, shots, rating, missing_reason,
       try_strptime(expected_return, '%Y-%m-%d')::DATE AS expected_return_date
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY extracted_at DESC) AS rn FROM player_match_rows) WHERE rn = 1
"""

LOAD_SHOTS_SQL = """
SELECT shot_id, game_id, team, is_home, player_id, minute, x, y, xg, situation, body_part, result, result = 'goal' AS is_goal
FROM (SELECT *, row_number() OVER (PARTITION BY shot_id ORDER BY extracted_at DESC) AS rn FROM shot_feed) WHERE rn = 1
"""

LOAD_ODDS_QUOTES_SQL = "WITH " + _CLUB_INDEX + """
, q AS (SELECT DISTINCT ON (quote_id) * FROM odds_quotes)
SELECT quote_id, l.league_key, (q.kickoff AT TIME ZONE 'UTC')::DATE AS match_date, h.club_id AS home_club_id, a.club_id AS away_club_id,
       bookmaker, market, line, home_odd, draw_odd, away_odd, over_odd, under_odd, is_closing, quoted_at
FROM q JOIN league_registry l ON l.provider_ids['history'] = q.div
JOIN idx h ON h.k = {hk} AND h.n = 1 JOIN idx a ON a.k = {ak} AND a.n = 1
""".format(hk=_KEY.format(x="q.home_team"), ak=_KEY.format(x="q.away_team"))

LOAD_MATCH_EVENTS_SQL = """
SELECT game_id, event_id, team, player_id, related_player_id, period, minute, extra_minute, second, event_type, outcome, x, y,
       CASE WHEN try(json(qualifiers)) IS NULL THEN NULL ELSE qualifiers END AS qualifiers, event_ts
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, event_id ORDER BY received_at DESC) AS rn FROM match_events) WHERE rn = 1
"""

QUERY_ODDS_SQL = """
SELECT DISTINCT ON (quote_id) quote_id, div, kickoff, home_team, away_team, bookmaker, market, line, home_odd, draw_odd, away_odd,
       over_odd, under_odd, quoted_at
FROM odds_quotes WHERE lower(bookmaker) = 'ps' AND kickoff >= TIMESTAMPTZ '2023-09-01 00:00:00+00'
"""

LEAGUE_RATINGS_SQL = """
WITH latest AS (SELECT max("To") AS t FROM rating_intervals),
code AS (SELECT max(country_code) AS c FROM league_registry WHERE league_key = (SELECT min(league_key) FROM league_registry))
SELECT DISTINCT "Rank", "Club", "Country", "Level", "Elo", "From", "To" FROM rating_intervals, latest
WHERE "From" <= latest.t AND latest.t <= "To" AND coalesce("Country" = (SELECT c FROM code), true)
"""

QUERY_SEASON_STATS_SQL = """
SELECT provider, league_id, season, team, player_id, player, stat_type, coalesce(games, mp) AS matches_played, goals, metrics
FROM (SELECT *, row_number() OVER (PARTITION BY provider, player_id, season, stat_type ORDER BY extracted_at DESC) AS rn
      FROM player_season_stats WHERE season = '2023-2024' AND stat_type = 'standard') WHERE rn = 1
"""

EXPAND_STAT_BAGS_SQL = """
SELECT provider, player_id, season, stat_type, extracted_at, e.key AS metric, e.value AS value
FROM (SELECT *, unnest(map_entries(metrics)) AS e FROM player_season_stats)
"""

LOOKUP_CLUBS_BY_ID_SQL = """
SELECT club_id, name, short_name, country, founded, venue FROM club_directory
WHERE club_id IN (SELECT club_id FROM (SELECT club_id, row_number() OVER (ORDER BY club_id) AS n FROM club_directory) WHERE (n - 1) % 3 = 0)
   OR club_id IN (0, -1)
"""

SEARCH_CLUBS_SQL = """
SELECT row_number() OVER (ORDER BY name, club_id)::INT AS pos, club_id, name, country FROM club_directory WHERE name ILIKE '%ar%'
"""

TEAM_MATCHES_SQL = "WITH " + _STATSBOOK + """
, t AS (SELECT {k} AS k FROM (SELECT min(home) AS x FROM fixture_feed WHERE provider = 'statsbook')),
m AS (SELECT sb.*, {hk} = t.k AS is_home FROM sb, t WHERE {hk} = t.k OR {ak} = t.k)
SELECT row_number() OVER (ORDER BY match_date DESC NULLS LAST, game_id)::INT AS pos, game_id, match_date, home, away, home_score,
       away_score, is_home
FROM m ORDER BY pos LIMIT 20
""".format(k=_KEY.format(x="x"), hk=_KEY.format(x="sb.home"), ak=_KEY.format(x="sb.away"))

RECENT_INGESTIONS_SQL = """
SELECT row_number() OVER (ORDER BY started_at DESC, log_id DESC)::INT AS pos, log_id, run_id, source, league, started_at, status, error_message
FROM ingestion_runs WHERE lower(status) = 'failed' ORDER BY pos LIMIT 50
"""

STREAM_MATCH_EVENTS_SQL = """
SELECT game_id, event_id, team, player_id, event_type, outcome, period, minute, second, event_ts, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, event_id ORDER BY received_at, event_ts) AS rn FROM match_events) WHERE rn = 1
"""

STREAM_ODDS_QUOTES_SQL = """
WITH q AS (SELECT DISTINCT ON (quote_id) * FROM odds_quotes)
SELECT div, kickoff, home_team, away_team, bookmaker, market, line, quote_id, home_odd, draw_odd, away_odd, over_odd, under_odd, quoted_at
FROM (SELECT *, row_number() OVER (PARTITION BY div, kickoff, home_team, away_team, bookmaker, market, line
                                   ORDER BY quoted_at DESC, quote_id DESC) AS rn FROM q) WHERE rn = 1
"""

LIVE_SCORE_ALERTS_SQL = """
SELECT game_id, team, time_bucket(INTERVAL 15 MINUTE, event_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 15 MINUTE, event_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 15 MINUTE AS window_end,
       count(DISTINCT event_id)::BIGINT AS goals
FROM match_events WHERE event_type = 'goal' GROUP BY ALL
"""

CASCADE_DELETE_SQL = """
WITH l AS (SELECT * FROM league_registry WHERE league_key = (SELECT min(league_key) FROM league_registry)),
ids AS (SELECT unnest(map_keys(provider_ids)) AS provider, unnest(map_values(provider_ids)) AS pid FROM l)
SELECT 'match_feed' AS table_name, (SELECT count(*) FROM match_feed)::BIGINT AS rows_before,
       (SELECT count(*) FROM match_feed WHERE div IN (SELECT provider_ids['history'] FROM l))::BIGINT AS rows_deleted
UNION ALL SELECT 'odds_quotes', (SELECT count(*) FROM odds_quotes),
       (SELECT count(*) FROM odds_quotes WHERE div IN (SELECT provider_ids['history'] FROM l))
UNION ALL SELECT 'fixture_feed', (SELECT count(*) FROM fixture_feed),
       (SELECT count(*) FROM fixture_feed f JOIN ids ON ids.provider = f.provider AND ids.pid = f.league_id)
UNION ALL SELECT 'team_season_stats', (SELECT count(*) FROM team_season_stats),
       (SELECT count(*) FROM team_season_stats f JOIN ids ON ids.provider = f.provider AND ids.pid = f.league_id)
UNION ALL SELECT 'league_registry', (SELECT count(*) FROM league_registry), (SELECT count(*) FROM l)
"""

EXPORT_WAREHOUSE_SQL = 'SELECT "Rank", "Club", "Country", "Level", "Elo", "From", "To" FROM rating_intervals'

TEAM_SEASON_XG_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shot_id ORDER BY extracted_at DESC) AS rn FROM shot_feed) WHERE rn = 1),
t AS (SELECT game_id, team, count(*) AS shots, coalesce(sum(xg), 0.0) AS xg_for FROM s GROUP BY game_id, team),
m AS (SELECT *, sum(xg_for) OVER (PARTITION BY game_id) - xg_for AS xg_against FROM t),
g AS (SELECT game_id, max(season) AS season FROM fixture_feed WHERE provider = 'livescore' GROUP BY game_id)
SELECT season, team, count(*)::BIGINT AS matches, sum(shots)::BIGINT AS shots, sum(xg_for) AS xg_for, sum(xg_against) AS xg_against,
       sum(xg_for) - sum(xg_against) AS xg_difference, sum(xg_for) / count(*) AS xg_for_per_match
FROM m JOIN g USING (game_id) GROUP BY season, team
"""

HOME_ADVANTAGE_SQL = "WITH " + _FEED_MATCHES + """
SELECT league_key, season, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE hg > ag) / count(*) AS home_win_rate, count(*) FILTER (WHERE hg = ag) / count(*) AS draw_rate,
       count(*) FILTER (WHERE hg < ag) / count(*) AS away_win_rate, avg(hg) AS home_goals_per_match, avg(ag) AS away_goals_per_match
FROM matches GROUP BY league_key, season
"""

HEAD_TO_HEAD_SQL = "WITH " + _FEED_MATCHES + """
, p AS (SELECT least(home, away) AS club_a, greatest(home, away) AS club_b,
               CASE WHEN home < away THEN hg ELSE ag END AS ga, CASE WHEN home < away THEN ag ELSE hg END AS gb FROM matches)
SELECT club_a, club_b, count(*)::BIGINT AS matches, count(*) FILTER (WHERE ga > gb)::BIGINT AS wins_a,
       count(*) FILTER (WHERE ga = gb)::BIGINT AS draws, count(*) FILTER (WHERE ga < gb)::BIGINT AS wins_b,
       sum(ga)::BIGINT AS goals_a, sum(gb)::BIGINT AS goals_b
FROM p GROUP BY club_a, club_b
"""

FORM_TABLE_SQL = "WITH " + _FEED_MATCHES + """
, sides AS (
  SELECT league_key, season, home AS club_id, match_date, hg AS gf, ag AS ga FROM matches
  UNION ALL SELECT league_key, season, away, match_date, ag, hg FROM matches
), recent AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_key, season, club_id ORDER BY match_date DESC) AS rn FROM sides)
  WHERE rn <= 5
), t AS (
  SELECT league_key, season, club_id, count(*)::INT AS played,
         sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END)::INT AS points,
         sum(gf)::INT AS goals_for, sum(ga)::INT AS goals_against
  FROM recent GROUP BY ALL
)
SELECT *, (goals_for - goals_against)::INT AS goal_difference,
       rank() OVER (PARTITION BY league_key, season ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)::INT AS position
FROM t
"""
