"""Tests that history maintenance jobs report their changes accurately, lose no data and are safe to rerun."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    arrow_table,
    capture,
    create_df,
    match,
    match_page_html,
    read_arrow_table,
    write_tables,
)
from tests.compare import (
    assert_rows_equal,
    run_duckdb_query,
    get_executed_plan,
    sorted_rows,
)
from tests.messy import MessyLeagueGenerator
from touchline.domain import FIXTURE_KEY
from touchline.errors import InputError, SchemaMismatchError
from touchline.operators import merging
from touchline.plans import maintenance
from touchline.plans.audits import validate_history
from touchline.sources import storage
from touchline.sources.tables import HISTORY_TABLES, Tables


def read_history_rows(spark, folder) -> list[list[tuple]]:
    return [sorted_rows(Tables(spark, str(folder))[name]) for name in HISTORY_TABLES]


def test_dry_run_leaves_history_unchanged_and_missing_history_is_treated_as_empty(
    spark, tmp_path
):
    data = write_tables(
        tmp_path / "data",
        history=[match("Home", "Away")],
        match_pages=[capture(1, match_page_html())],
    )
    rows_before = read_history_rows(spark, data)
    assert sorted_rows(maintenance.append_history(spark, data)) == [
        ("L_1_1_Home_Away", 1, 2, 2, 0, 0)
    ]
    assert read_history_rows(spark, data) == rows_before
    assert sorted_rows(
        maintenance.append_history(spark, data, str(tmp_path / "new"))
    ) == [("L_1_1_Home_Away", 1, 1, 1, 0, 0)]


def test_incremental_ingestion_inserts_only_new_matches_and_is_idempotent(
    spark, tmp_path
):
    captures = [
        capture(1, match_page_html("Old", "Away")),
        capture(2, match_page_html("New", "Away")),
        capture(3, match_page_html("New", "Away", (1, 0))),
        capture(4, match_page_html("FC Nantes", "Away")),
        capture(5, match_page_html("FC Nancy", "Away")),
        capture(6, match_page_html("Old", "Away"), week=2),
    ]
    folder = write_tables(
        tmp_path, history=[match("Old", "Away")], match_pages=captures
    )
    actions = dict(
        sorted_rows(
            maintenance.ingest_new_matches(spark, folder, folder),
            "capture_id",
            "action",
        )
    )
    assert list(actions.values()) == [
        "stored",
        "superseded",
        "inserted",
        "conflict",
        "conflict",
        "conflict",
    ]
    assert sorted_rows(
        read_arrow_table(folder, "conflicting_captures"), "capture_id"
    ) == [(4,), (5,), (6,)]
    assert sorted_rows(
        read_arrow_table(folder, "games"), "match_id", "h_total_goals"
    ) == [("L_1_1_New_Away", 1), ("L_1_1_Old_Away", 0)]

    rows_after_first_run = read_history_rows(spark, folder)
    assert (
        maintenance.ingest_new_matches(spark, folder, folder)
        .filter("action = 'inserted'")
        .isEmpty()
    )
    assert read_arrow_table(folder, "conflicting_captures").num_rows == 3
    assert read_history_rows(spark, folder) == rows_after_first_run


def test_upsert_replaces_all_versions_and_is_idempotent(spark, tmp_path):
    history = [
        match("Home", "Away"),
        match("Home", "Away", goals=(1, 0)),
        match("Kept", "Away"),
        match("Week", "Away"),
    ]
    captures = [
        capture(1, match_page_html(goals=(3, 0), home_cards=["Zahia"])),
        capture(2, match_page_html("New", "Away")),
        capture(3, match_page_html("Week", "Away", (9, 9)), week=2),
        capture(4, None),
    ]
    folder = write_tables(tmp_path, history=history, match_pages=captures)
    merged_df = maintenance.upsert_recaptured_matches(spark, folder, folder)
    assert sorted_rows(
        merged_df, "h_teamid", "h_total_goals", "action", "bonus_rows", "cards"
    ) == [
        ("L_1_Home", 3, "updated", 1, 1),
        ("L_1_Kept", 0, "kept", 1, 0),
        ("L_1_New", 0, "inserted", 1, 0),
        ("L_1_Week", 0, "kept", 1, 0),
    ]
    assert ("L_1_Home", 3) in sorted_rows(
        read_arrow_table(folder, "games"), "h_teamid", "h_total_goals"
    )

    rows_after_first_run = read_history_rows(spark, folder)
    maintenance.upsert_recaptured_matches(spark, folder, folder)
    assert sorted_rows(
        read_arrow_table(folder, "ambiguous_captures"), "capture_id"
    ) == [(3,)]
    assert sorted_rows(read_arrow_table(folder, "rejected_pages"), "capture_id") == [
        (4,)
    ]
    assert read_history_rows(spark, folder) == rows_after_first_run
    maintenance.append_history(spark, folder, folder)
    assert [len(table) for table in read_history_rows(spark, folder)] == [7, 7]


def test_interrupted_replacement_loses_no_rows_and_preserves_unaffected_files(
    spark, tmp_path, monkeypatch
):
    write_tables(tmp_path, history=[match("Other", "File")])
    tables = Tables(
        spark,
        write_tables(tmp_path, history=[match("Home", "Away"), match("Same", "File")]),
    )
    rows_before = read_history_rows(spark, tmp_path)
    updated_match = match("Home", "Away", goals=(1, 0), h_valise=1)
    replacement_df = create_df(spark, "ingested_captures", [updated_match])
    with pytest.raises(PySparkException):
        tables.replace_matches(
            replacement_df.withColumn("v_valise", F.expr("bigint(raise_error('stop'))"))
        )
    assert read_history_rows(spark, tmp_path) == rows_before

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "retire_files", lambda *_: 1 / 0)
        tables.replace_matches(replacement_df)
    assert all(
        set(old_rows) <= set(sorted_rows(read_arrow_table(tmp_path, name)))
        for old_rows, name in zip(rows_before, HISTORY_TABLES)
    )

    Tables.for_history(spark, tables.folder)
    for name in HISTORY_TABLES:
        assert_rows_equal(
            read_arrow_table(tmp_path, name),
            arrow_table(
                name, [updated_match, match("Same", "File"), match("Other", "File")]
            ),
        )
        assert [file.name for file in tmp_path.glob(f"{name}.parquet/given-*")] == [
            "given-0.parquet"
        ]


def test_orphan_repair_uses_latest_page_and_is_idempotent(spark, tmp_path):
    games = [match("Home", "Away")] * 2 + [
        match("Lost", "Away"),
        match("Two", "Away"),
        match("Two", "Away", week=2),
    ]
    captures = [
        capture(1, match_page_html()),
        capture(2, match_page_html(home_cards=["Decat"])),
        capture(3, match_page_html("Two", "Away")),
    ]
    folder = write_tables(tmp_path, games=games, bonus=[], match_pages=captures)
    assert sorted_rows(
        maintenance.repair_orphan_games(spark, folder, folder),
        "match_id",
        "status",
        "capture_id",
    ) == [
        ("L_1_1_Home_Away", "repaired", 2),
        ("L_1_1_Lost_Away", "no_page", None),
        ("L_1_1_Two_Away", "ambiguous", None),
    ]
    assert sorted_rows(read_arrow_table(folder, "remaining_orphans"), "status") == [
        ("ambiguous",),
        ("no_page",),
    ]
    assert (
        maintenance.repair_orphan_games(spark, folder, folder)
        .filter("status = 'repaired'")
        .isEmpty()
    )
    assert sorted_rows(read_arrow_table(folder, "bonus"), "match_id", "h_decat") == [
        ("L_1_1_Home_Away", 1)
    ]
    assert read_arrow_table(folder, "games").num_rows == 5


def test_compaction_keeps_or_quarantines_every_row_and_is_idempotent(spark, tmp_path):
    data = write_tables(tmp_path / "data", **MessyLeagueGenerator(2).tables())
    first_out = str(tmp_path / "once")
    second_out = str(tmp_path / "twice")
    maintenance.compact_history(spark, data, first_out)
    for name in HISTORY_TABLES:
        retained = sorted_rows(read_arrow_table(first_out, name))
        quarantined = sorted_rows(
            read_arrow_table(first_out, f"quarantined_{name}").drop_columns("reason")
        )
        assert retained and quarantined and not set(retained) & set(quarantined)
        assert set(retained) | set(quarantined) == set(
            sorted_rows(read_arrow_table(data, name))
        )
    maintenance.compact_history(spark, first_out, second_out)
    assert read_history_rows(spark, second_out) == read_history_rows(spark, first_out)


def test_surrogate_keys_map_one_to_one_to_natural_keys(spark, tmp_path):
    colliding_matches = [
        match("A", "B_C", match_id="x"),
        match("A_B", "C", match_id="x"),
        match("A", "B_C", match_id="y"),
    ]
    games = MessyLeagueGenerator(3).tables()["games"] + colliding_matches
    data = write_tables(tmp_path / "data", games=games)
    out = str(tmp_path / "out")
    key_map = maintenance.rekey_history(spark, data, out).toArrow()

    expected_counts = run_duckdb_query(
        data,
        f"SELECT match_id, {', '.join(FIXTURE_KEY)}, count(*) AS games_rows FROM games GROUP BY ALL",
    )
    assert_rows_equal(key_map.select(expected_counts.column_names), expected_counts)
    fixtures = set(sorted_rows(key_map, "match_key", *FIXTURE_KEY))
    teams = {
        row
        for side in "hv"
        for row in sorted_rows(
            key_map, f"{side}_team_key", *FIXTURE_KEY[:3], f"{side}_teamid"
        )
    }
    for table, key, entities in (
        ("matches", "match_key", fixtures),
        ("teams", "team_key", teams),
    ):
        assert (
            len({row[0] for row in entities})
            == len({row[1:] for row in entities})
            == len(entities)
        )
        assert sorted_rows(read_arrow_table(out, table), key) == sorted(
            row[:1] for row in entities
        )
    assert_rows_equal(
        maintenance.rekey_history(
            spark, write_tables(tmp_path / "reversed", games=games[::-1])
        ),
        key_map,
    )


def test_match_table_is_built_without_shuffling_surrogate_keys(spark):
    games = [
        match("A", "B", goals=(2, 0), match_id="x"),
        match("A", "B", goals=(1, 1), match_id="y"),
    ]
    key_map_df = storage.materialize(
        merging.build_key_map(create_df(spark, "games", games))
    )
    matches_df = merging.aggregate_by_match_key(key_map_df)
    key_columns = ["match_key", "h_team_key", "v_team_key"]
    assert sorted_rows(matches_df, *key_columns, "h_total_goals", "v_total_goals") == [
        (*sorted_rows(key_map_df, *key_columns)[0], 2, 1)
    ]
    assert "_key" not in get_executed_plan(matches_df).split("Exchange", 1)[1]


def test_rekeying_raises_when_match_references_missing_team(
    spark, tmp_path, monkeypatch
):
    original_keyed_teams = merging.keyed_teams
    monkeypatch.setattr(
        merging,
        "keyed_teams",
        lambda key_map_df: original_keyed_teams(key_map_df).filter("club != 'B'"),
    )
    with pytest.raises(InputError, match="team that was not written: .*match_key="):
        maintenance.rekey_history(
            spark, write_tables(tmp_path, games=[match("A", "B")])
        )


def test_validation_writes_failing_rows_and_raises_on_schema_mismatch(spark, tmp_path):
    data = write_tables(
        tmp_path / "data", games=[match("Same", "Same", week=0)], bonus=[]
    )
    summary_df = validate_history(spark, data, str(tmp_path / "out"))
    assert (
        sorted_rows(
            summary_df.filter("source = 'bonus'"), "checked", "failed", "example"
        )
        == [(0, 0, None)] * 3
    )
    failing_rows = sorted_rows(
        read_arrow_table(tmp_path / "out", "failing_rows"), "rule", "h_teamid"
    )
    assert failing_rows == [
        (rule, "L_1_Same") for rule in ("no_bonus", "self_match", "week_range")
    ]

    pq.write_table(
        arrow_table("games", []).drop_columns("division"), tmp_path / "games.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="division should be bigint but is missing"
    ):
        validate_history(spark, str(tmp_path))


def test_imports_history_with_alternate_column_names(spark, tmp_path):
    history = [match("Home", "Away", goals=(2, 1), h_5defenseurs=1)]
    for name in HISTORY_TABLES:
        table = arrow_table(name, history)
        alternate_names = [
            column.replace("defenseurs", "défenseurs").replace("awarded", "game")
            for column in table.column_names
        ]
        pq.write_table(
            table.rename_columns(alternate_names), tmp_path / f"{name}.parquet"
        )
    with pytest.raises(InputError, match="single file"):
        Tables.for_history(spark, str(tmp_path))
    out = str(tmp_path / "out")
    assert sorted_rows(maintenance.import_history(spark, str(tmp_path), out)) == [
        ("L_1_1_Home_Away", 1, 1, 3, 1)
    ]
    assert_rows_equal(read_arrow_table(out, "bonus"), arrow_table("bonus", history))
