"""Individual stages of ingestion and the bonus budget calculation, each run over full tables.

Use these to inspect intermediate results when debugging. They call the same operators as the end-to-end jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import BUDGETED_BONUSES, SIDE_PREFIXES
from touchline.functions import ids, text
from touchline.operators import boards, budget, leagues, matches, pages
from touchline.operators.allowances import with_allowances
from touchline.operators.sides import OWN_COUNTERS, unpivot_bonuses, unpivot_sides
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.plans.inputs import bonuses_played
from touchline.sources.schemas import BONUS_COLUMNS, GAMES_COLUMNS, SCHEMAS
from touchline.sources.tables import HISTORY_TABLES, Tables


def match_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct saved match pages with their metadata, HTML size and checksum."""
    digest_columns = {
        "n_bytes": F.octet_length("html").cast("bigint"),
        "sha256": F.sha2("html", 256),
    }
    return (
        Tables(spark, data_dir)["match_pages"]
        .withColumns(digest_columns)
        .drop("html")
        .distinct()
    )


def matchweek_parse(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Return the heading of each results page and the matchweek parsed from it."""
    results = leagues.with_matchweek(
        Tables(spark, data_dir).pages("result_pages"), classes
    )
    return results.select("result_id", "heading", "matchweek").distinct()


def match_slot_expand(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Expand each league request into its requested matchweeks and match slots."""
    tables = Tables(spark, data_dir)
    results = leagues.with_matchweek(tables.pages("result_pages"), classes)
    return leagues.expand_match_slots(tables["league_requests"], results)


def scorer_goal_count(
    spark: SparkSession, data_dir: str, classes: PageClasses = DEFAULT_CLASSES
) -> DataFrame:
    """Count goal icons per scorer and page, summing over repeated entries for the same name."""
    scorers = pages.scorers(pages.parse_pages(Tables(spark, data_dir).pages(), classes))
    return scorers.groupBy("capture_id", "team", "name").agg(
        F.sum("real_goals").alias("goals")
    )


def _select_board_columns(
    spark: SparkSession, data_dir: str, columns: dict
) -> DataFrame:
    scoreboards = Tables(spark, data_dir)["scoreboards"]
    return scoreboards.withColumns(columns).select("board_id", *columns).distinct()


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each scoreboard's team and manager names to the format used in ids."""
    return _select_board_columns(
        spark,
        data_dir,
        {name: ids.replace_spaces(name) for name in pages.NAME_POSITIONS},
    )


def score_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoreboard's score text and parsed goals, which are null if parsing fails."""
    return _select_board_columns(
        spark, data_dir, {"score_text": F.col("score_text"), **text.score("score_text")}
    )


def match_id_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match id of each scoreboard, or null if a team name is missing."""
    return _select_board_columns(
        spark, data_dir, {"match_id": ids.match_id("h_team", "v_team")}
    )


def team_id_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the home and away team ids of each scoreboard."""
    return _select_board_columns(
        spark,
        data_dir,
        {f"{p}_teamid": ids.team_id(f"{p}_team") for p in SIDE_PREFIXES.values()},
    )


def scorer_fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct scorers, filling nulls in the three goal counts with 0."""
    return boards.fill_missing_goals(Tables(spark, data_dir)["scorers"]).distinct()


def scorer_side_filter(
    spark: SparkSession, data_dir: str, side: str | None = None
) -> DataFrame:
    """List the distinct scorers for ``side``, or for both sides by default."""
    return boards.filter_by_side(
        Tables(spark, data_dir)["scorers"], *([side] if side else SIDE_PREFIXES)
    ).distinct()


def bonus_label_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct cards with the canonical bonus name for each label."""
    return boards.with_canonical_bonus(
        Tables(spark, data_dir)["bonus_cards"].distinct()
    )


def bonus_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards whose label is missing or does not match a known bonus."""
    return bonus_label_canonical(spark, data_dir).filter("NOT known").drop("known")


def _build_accepted_matches(tables: Tables) -> DataFrame:
    return pages.filter_accepted(
        matches.history_rows_from_boards(
            tables["scoreboards"], tables["scorers"], tables["bonus_cards"]
        )
    )


def games_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ``games`` row of each valid scoreboard without writing it."""
    return _build_accepted_matches(Tables(spark, data_dir)).select(
        "board_id", *GAMES_COLUMNS
    )


def bonus_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ``bonus`` row of each valid scoreboard without writing it."""
    return _build_accepted_matches(Tables(spark, data_dir)).select(
        "board_id", *BONUS_COLUMNS
    )


def history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the union of ``games`` and the valid scoreboards, keeping duplicates. Missing history is treated as empty."""
    tables = Tables(spark, data_dir)
    return tables.checked_or_empty("games").unionByName(
        _build_accepted_matches(tables).select(GAMES_COLUMNS)
    )


def _append_to_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    out = Tables.for_output(spark, out_dir)
    out.create(**{name: tables.checked_or_empty(name)})
    out.append(**{name: _build_accepted_matches(tables).select(SCHEMAS[name].names)})
    return out[name]


def games_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the valid scoreboards to a copy of ``games`` in ``out_dir`` and read it back."""
    return _append_to_copy(spark, data_dir, out_dir, "games")


def bonus_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the valid scoreboards to a copy of ``bonus`` in ``out_dir`` and read it back."""
    return _append_to_copy(spark, data_dir, out_dir, "bonus")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of both history tables and union them, tagging each row with its ``source`` table."""
    tables = Tables(spark, data_dir)
    games, bonus = (
        df.select(F.lit(name).alias("source"), "*")
        for name, df in zip(HISTORY_TABLES, tables.checked_history())
    )
    return games.unionByName(bonus, allowMissingColumns=True)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register the tables in ``data_dir`` as temporary views and run a Spark SQL statement."""
    tables = Tables(spark, data_dir)
    for name in filter(tables.has, SCHEMAS):
        tables[name].createOrReplaceTempView(name)
    return spark.sql(statement)


def games_bonus_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the history tables on match id, returning distinct rows with their occurrence count in ``pairs``."""
    games, bonus = Tables(spark, data_dir).history()
    games = games.groupBy(GAMES_COLUMNS).agg(F.count("*").alias("games_rows"))
    bonus = bonus.groupBy(BONUS_COLUMNS).agg(F.count("*").alias("bonus_rows"))
    joined = games.join(bonus, "match_id").withColumn(
        "pairs", F.col("games_rows") * F.col("bonus_rows")
    )
    return joined.drop("games_rows", "bonus_rows")


def team_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the home and away sides of stored matches to the requested teams."""
    tables = Tables(spark, data_dir)
    return budget.get_requested_sides(tables["team_requests"], tables["games"])


def side_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each ``bonus`` row into one row per side, with side-neutral column names."""
    return unpivot_sides(Tables(spark, data_dir)["bonus"]).select(
        "match_id", "side", *OWN_COUNTERS
    )


def team_bonus_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each team played each budgeted bonus across home and away matches, omitting zero counts."""
    tables = Tables(spark, data_dir)
    played_counts = bonuses_played(tables)
    return unpivot_bonuses(played_counts, ["team_id"], played="{bonus}").filter(
        "played != 0"
    )


def allowance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the start-of-season bonus allowances for each valid team request."""
    tables = Tables(spark, data_dir)
    requests = with_allowances(
        budget.filter_valid_requests(tables["team_requests"]), tables["bonus_rules"]
    )
    return unpivot_bonuses(
        requests, ["request_id", "team_id", "nb_players"], allowance="allowed_{bonus}"
    )


def allowance_minus_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining bonuses, with one row per valid team request and one column per bonus."""
    tables = Tables(spark, data_dir)
    played_counts = bonuses_played(tables)
    accounts = budget.build_bonus_accounts(
        budget.filter_valid_requests(tables["team_requests"]),
        played_counts,
        tables["bonus_rules"],
    )
    return accounts.selectExpr(
        "request_id",
        "team_id",
        *[f"allowed_{b} - {b} AS {b}" for b in BUDGETED_BONUSES],
    )
