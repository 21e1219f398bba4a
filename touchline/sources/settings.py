"""Read and write requests and rules as JSON files, for users who have no input tables yet.

A settings file contains any number of JSON documents, either concatenated or in an array::

    {"request_id": 1,
     "league": {"league_id": "LG1", "season_nb": 2, "nb_players": 6, "division": 1, "matchweeks": [1, 2]},
     "team": {"name": "Les Bleus"}}

A document with a ``division`` is a league ingestion request, and one with a ``team`` is a team request. Unknown keys,
such as passwords, are never loaded into a table or report. Rules files are stored verbatim.
"""

import json
import re
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import first_name_where
from touchline.session import register_pickle_by_value
from touchline.sources import storage
from touchline.sources.schemas import SCHEMAS, create_df_from_rows

register_pickle_by_value(__name__)

DOCUMENTS_PER_FILE = 50_000

_DOCUMENT_SCHEMA = """request_id bigint, team struct<name string>, mistyped string,
    league struct<league_id string, season_nb bigint, nb_players bigint, division bigint, matchweeks array<bigint>>"""
_JSON_VALUE_START = re.compile(r"[^\s\N{ZERO WIDTH NO-BREAK SPACE}]")


def write_settings(
    league_requests: DataFrame, team_requests: DataFrame, path: str
) -> None:
    """Write the requests to a new folder of settings files, one JSON document per line."""

    def to_json_lines(requests: DataFrame, fields_sql: str) -> DataFrame:
        return requests.select(
            F.to_json(
                F.expr(f"struct(request_id, {fields_sql})"),
                {"ignoreNullFields": "false"},
            )
        )

    league_fields = "league_id, season_nb, nb_players"
    league_lines = to_json_lines(
        league_requests, f"struct({league_fields}, division, matchweeks) AS league"
    )
    team_lines = to_json_lines(
        team_requests,
        f"struct({league_fields}) AS league, struct(team_name AS name) AS team",
    )
    league_lines.union(team_lines).write.option(
        "maxRecordsPerFile", DOCUMENTS_PER_FILE
    ).text(path)


def read_settings(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read ``league_requests`` and ``team_requests`` from a settings file or a folder of them.

    ``invalid_settings`` lists the files that contain malformed JSON or an invalid request, with the reason in ``problem``.
    A missing ``request_id`` defaults to a hash of the document's file path and position.
    """

    @F.arrow_udf("array<string>")
    def split_documents_udf(file_contents: pa.Array) -> pa.Array:
        return pa.array(
            [_split_documents(content) for content in file_contents.to_pylist()],
            pa.list_(pa.string()),
        )

    files = spark.read.text(storage.require_existing_path(spark, path), wholetext=True)
    exploded_documents = F.posexplode_outer(
        split_documents_udf(F.col("value").cast("binary"))
    ).alias("place", "text")
    parsed = F.from_json(
        "text", _DOCUMENT_SCHEMA, {"columnNameOfCorruptRecord": "mistyped"}
    )
    validation_error = first_name_where(
        {
            "not_json": F.isnull("text"),
            "wrong_type": F.isnotnull("mistyped"),
            "no_league": F.expr("league.league_id IS NULL OR league.season_nb IS NULL"),
            "no_request": F.expr("league.division IS NULL AND team IS NULL"),
        }
    )
    requests_df = storage.materialize(
        files.select(F.col("_metadata.file_path").alias("file"), exploded_documents)
        .select("*", F.inline_outer(F.array(parsed)))
        .select(
            "file",
            F.coalesce("request_id", F.xxhash64("file", "place")).alias("request_id"),
            "league.*",
            F.col("team.name").alias("team_name"),
            F.isnotnull("team").alias("has_team"),
            validation_error.alias("problem"),
        )
    )
    valid_df = requests_df.filter("problem IS NULL")
    return {
        "league_requests": valid_df.filter("division IS NOT NULL").select(
            SCHEMAS["league_requests"].names
        ),
        "team_requests": valid_df.filter("has_team").select(
            SCHEMAS["team_requests"].names
        ),
        "invalid_settings": requests_df.filter("problem IS NOT NULL")
        .select("file", "problem")
        .distinct(),
    }


def _split_documents(content: bytes) -> list[str] | None:
    """Split file content into JSON documents, which may span multiple lines. Return None if any of it is malformed."""
    documents = []
    end = 0
    decoder = json.JSONDecoder()
    try:
        text = content.decode()
        while value_start := _JSON_VALUE_START.search(text, end):
            value, end = decoder.raw_decode(text, value_start.start())
            documents += map(json.dumps, value if isinstance(value, list) else [value])
    except ValueError:
        return None
    return documents


def write_rules(bonus_rules: DataFrame, folder: str) -> None:
    """Write one file per rule set, using its percent-encoded name. Runs on the driver, as there are few rule sets."""
    storage.make_folder(bonus_rules.sparkSession, folder)
    for rule_set, rules_json in bonus_rules.select(
        "rule_set", "rules_json"
    ).toLocalIterator():
        storage.write_text(
            bonus_rules.sparkSession,
            f"{folder}/{quote(rule_set, safe='')}.json",
            rules_json,
        )


def read_rules_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``bonus_rules`` from a folder written by :func:`write_rules`."""
    file_names = storage.list_names(
        spark, storage.require_existing_path(spark, folder), "*.json"
    )
    return read_rules(
        spark,
        {
            unquote(name.removesuffix(".json")): f"{folder}/{name}"
            for name in file_names
        },
    )


def read_rules(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Build a ``bonus_rules`` table from one file per rule set. JSON validation is left to downstream consumers."""
    json_by_rule_set = {
        rule_set: storage.read_text(spark, storage.require_existing_path(spark, path))
        for rule_set, path in paths.items()
    }
    return create_df_from_rows(
        spark,
        "bonus_rules",
        *[
            {"rule_set": name, "rules_json": text}
            for name, text in json_by_rule_set.items()
        ],
    )
