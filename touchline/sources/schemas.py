"""Schema definitions for the tables that the jobs read."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from touchline.domain import SIDE_PREFIXES, STORED_COUNT_COLUMNS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DIVISION_FIELDS = {"league_id": TEXT, "season_nb": LONG, "division": LONG}
_MATCH_CONTEXT_FIELDS = {**_DIVISION_FIELDS, "game_season_nb": LONG, "game_link": TEXT}
_PAGE_FIELDS = {
    "capture_id": LONG,
    **_MATCH_CONTEXT_FIELDS,
    "html": TEXT,
    "captured_at": TIME,
}
_SIDE_STATS = ("total_goals", "awarded_goals", "real_goals", "own_goals", "red_cards")
_GAME_FIELDS = {
    "match_id": TEXT,
    "league_id": TEXT,
    "division": LONG,
    "season_nb": LONG,
    "h_teamid": TEXT,
    "v_teamid": TEXT,
    **{
        f"{prefix}_{stat}": LONG
        for prefix in SIDE_PREFIXES.values()
        for stat in _SIDE_STATS
    },
    "game_season_nb": LONG,
}
_COUNTER_FIELDS = dict.fromkeys(STORED_COUNT_COLUMNS, LONG)

SCHEMAS = {
    "match_pages": _build_schema(**_PAGE_FIELDS),
    "result_pages": _build_schema(
        result_id=LONG,
        **_DIVISION_FIELDS,
        html=TEXT,
        game_links=ArrayType(TEXT),
        captured_at=TIME,
    ),
    "league_requests": _build_schema(
        request_id=LONG, **_DIVISION_FIELDS, nb_players=LONG, matchweeks=ArrayType(LONG)
    ),
    "team_requests": _build_schema(
        request_id=LONG, league_id=TEXT, season_nb=LONG, team_name=TEXT, nb_players=LONG
    ),
    "games": _build_schema(**_GAME_FIELDS),
    "bonus": _build_schema(match_id=TEXT, **_COUNTER_FIELDS),
    "scoreboards": _build_schema(
        board_id=LONG,
        **_MATCH_CONTEXT_FIELDS,
        h_team=TEXT,
        v_team=TEXT,
        h_player=TEXT,
        v_player=TEXT,
        score_text=TEXT,
        captured_at=TIME,
    ),
    "scorers": _build_schema(
        board_id=LONG,
        pos=INT,
        team=TEXT,
        name=TEXT,
        real_goals=LONG,
        awarded_goals=LONG,
        own_goals=LONG,
    ),
    "bonus_cards": _build_schema(board_id=LONG, pos=INT, team=TEXT, label=TEXT),
    "bonus_rules": _build_schema(rule_set=TEXT, rules_json=TEXT),
    "fixture_list": _build_schema(
        entry_id=LONG, **_DIVISION_FIELDS, game_season_nb=LONG, h_team=TEXT, v_team=TEXT
    ),
    "manifest": _build_schema(
        capture_id=LONG, **_MATCH_CONTEXT_FIELDS, file_name=TEXT, captured_at=TIME
    ),
    "results_manifest": _build_schema(
        result_id=LONG,
        **_DIVISION_FIELDS,
        file_name=TEXT,
        game_links=ArrayType(TEXT),
        captured_at=TIME,
    ),
    "rejected_pages": _build_schema(**_PAGE_FIELDS, fault=TEXT, unknown_label=TEXT),
    "ingested_captures": _build_schema(
        capture_id=LONG, **_GAME_FIELDS, **_COUNTER_FIELDS
    ),
    "stored_id_filter": _build_schema(word=LONG, stored_bits=LONG, words=LONG),
}

GAMES_COLUMNS = SCHEMAS["games"].names
BONUS_COLUMNS = SCHEMAS["bonus"].names
MATCH_COLUMNS = [*GAMES_COLUMNS, *STORED_COUNT_COLUMNS]
QUARANTINE_COLUMNS = SCHEMAS["rejected_pages"].names


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_df_from_rows(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a small DataFrame from job arguments using the schema of ``table``. Omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])),
        SCHEMAS[table],
    )
