"""Providers' results files with differing headers, loaded into matches, team statistics and odds."""

from __future__ import annotations

import datetime as dt

from matchlake.plans.loads import load_results_files
from matchlake.sources.warehouse import AUDIT_TABLE, Warehouse


def test_files_with_differing_headers(spark, tmp_path):
    # Leagues, clubs, results and odds are made up for this test.
    reference = tmp_path / "reference"
    spark.createDataFrame(
        [("AA-1", "First", "Aland", "AAA", 1, {"history": "A1"}, 7, 6, True)],
        "league_key string, name string, country string, country_code string, level int, provider_ids map<string,string>, "
        "season_start int, season_end int, is_active boolean").write.parquet(f"{reference}/league_registry.parquet")
    spark.createDataFrame(
        [(1, "Reds", None, ["Red Club"], None, None, None, {"x": "r1"}), (2, "Blues", None, None, None, None, None, None)],
        "club_id long, name string, short_name string, alternative_names array<string>, country string, founded int, venue string, "
        "source_ids map<string,string>").write.parquet(f"{reference}/club_directory.parquet")
    (tmp_path / "one.csv").write_text(
        "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,PSH,PSD,PSA,PSCH,PSCD,PSCA,LandedAt\n"
        "A1,12/08/2023,Reds,Blues,1,0,2.0,3.0,4.0,2.1,3.1,4.1,2023-08-13T00:00:00Z\n"
        "A1,12/08/2023,Red Club,Blues,2,0,2.5,NaN,3.5,,,,2023-08-14T00:00:00Z\n"
        "A1,2023-08-12,Reds,Blues,1,0,2.0,3.0,4.0,,,,2023-08-14T00:00:00Z\n"
        "A1,13/08/2023,Greens,Blues,1,0,2.0,3.0,4.0,,,,2023-08-14T00:00:00Z\n")
    (tmp_path / "two.csv").write_text(
        "landedat,awayteam,hometeam,date,div,fthg,ftag,psa,psd,psh,b365h,b365d,b365a\n"
        "2023-08-14T00:00:00Z, blues ,REDS,12/08/23,A1,2,0,3.0,3.2,2.4,1.9,3.3,4.4\n"
        "2022-08-14T00:00:00Z,Reds,Blues,14/05/2022,A1,0,0,3.0,3.2,,1.8,3.3,4.4\n")
    files, store = [str(tmp_path / "one.csv"), str(tmp_path / "two.csv")], str(tmp_path / "store")

    got = sorted(map(tuple, load_results_files(spark, files, str(reference), store).collect()))
    day = dt.date(2023, 8, 12)
    # Of the two rows landed last each odd is the greater one; the earlier row's closing odds do not count.
    expected = [("AA-1", dt.date(2022, 5, 14), 2, 1, "B365", False, 1.8, 3.3, 4.4),
                ("AA-1", day, 1, 2, "B365", False, 1.9, 3.3, 4.4), ("AA-1", day, 1, 2, "PS", False, 2.5, 3.2, 3.5)]
    assert got == expected
    wh = Warehouse(spark, store)
    sizes = lambda: [wh.read(t).count() for t in ("fact_match", "fact_team_match_stats", "fact_odds", "quarantine_match_feed")]
    assert sizes() == [2, 4, 3, 2]
    assert {r.reject_reason for r in wh.read("quarantine_match_feed").collect()} == {"date_invalid", "team_unresolved"}
    log = {r.source.rsplit("/", 1)[1]: (r.rows_processed, r.rows_failed) for r in wh.read(AUDIT_TABLE).collect()}
    assert log == {"one.csv": (4, 2), "two.csv": (2, 0)}

    load_results_files(spark, files, str(reference), store)
    assert sizes() == [2, 4, 3, 2]
    assert load_results_files(spark, files, str(reference), season="2021-2022").count() == 1
