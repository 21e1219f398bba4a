"""Jobs on bonus budgets: each team's allowance, usage and remaining balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import LEAGUE_SIZES, ACTIVE_RULE_SET
from touchline.errors import RejectedInputError
from touchline.operators import (
    allowances,
    budget,
    leagues,
    ledger,
    outlook,
    suggestions,
)
from touchline.plans.inputs import (
    bonuses_played,
    load_matches_with_division_size,
    validate_team_requests,
)
from touchline.sources.schemas import create_df_from_rows
from touchline.sources.tables import Tables


def remaining_bonuses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_set: str = ACTIVE_RULE_SET,
    strict: bool = False,
    history_dir: str | None = None,
) -> DataFrame:
    """Compute how many of each budgeted bonus every requested team has left this season.

    A team with no stored matches has its full allowance, and one that overspent has a negative count.
    Requests without a name or a valid league size are written to ``invalid_requests`` in ``out_dir``. The history
    is read from ``history_dir``, if given. The job fails if the history has an incomplete write.
    """
    tables = Tables(spark, data_dir)
    valid_requests, invalid_requests = validate_team_requests(
        tables["team_requests"], strict
    )
    played_counts = bonuses_played(Tables(spark, history_dir or data_dir))
    Tables.for_output(spark, out_dir).append(invalid_requests=invalid_requests)
    return budget.compute_remaining_bonuses(
        valid_requests, played_counts, tables["bonus_rules"], rule_set
    )


def team_remaining_bonuses(
    spark: SparkSession,
    data_dir: str,
    league_id: str,
    season_nb: int,
    team_name: str,
    nb_players: int,
    rule_set: str = ACTIVE_RULE_SET,
) -> DataFrame:
    """Compute how many of each budgeted bonus a single team has left. Only its own ``games`` rows are read."""
    if nb_players not in LEAGUE_SIZES:
        raise RejectedInputError(
            f"League size is not one of {LEAGUE_SIZES}: nb_players={nb_players}"
        )
    tables = Tables(spark, data_dir)
    request_row = {
        "league_id": league_id,
        "season_nb": season_nb,
        "team_name": team_name,
        "nb_players": nb_players,
    }
    request = budget.filter_valid_requests(
        create_df_from_rows(spark, "team_requests", request_row)
    )
    team_id = request.first()["team_id"]
    games, bonus = tables.history()
    team_games = games.filter(
        (F.col("h_teamid") == team_id) | (F.col("v_teamid") == team_id)
    )
    team_bonus = bonus.join(
        team_games.select("match_id").distinct(), "match_id", "semi"
    )
    played_counts = budget.bonuses_played(team_games, team_bonus)
    return budget.compute_remaining_bonuses(
        request, played_counts, tables["bonus_rules"], rule_set
    ).drop("request_id")


def allowance_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON rules files into one row per rule set, league size and bonus.

    Unreadable files and entries that are not valid allowances are written to ``skipped_rules`` in ``out_dir``.
    """
    rules = Tables(spark, data_dir)["bonus_rules"]
    skipped = allowances.parse_rule_entries(rules).filter(F.isnotnull("problem"))
    Tables.for_output(spark, out_dir).append(
        skipped_rules=skipped.drop("nb_players", "allowance")
    )
    return allowances.parse_allowances(rules)


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each requested team's stored matches from its own perspective, with the bonuses it played."""
    tables = Tables(spark, data_dir)
    return budget.build_match_log(tables["team_requests"], *tables.history())


def team_side_bonus_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every team's budgeted bonuses at home, away and overall."""
    tables = Tables(spark, data_dir)
    return budget.sum_bonuses_by_side(
        *tables.history(), bucketed=bool(tables.n_buckets)
    )


def team_name_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 3
) -> DataFrame:
    """Suggest the intended team for unmatched names, which would otherwise silently get a full allowance."""
    tables = Tables(spark, data_dir)
    return suggestions.suggest_teams(
        tables["team_requests"], tables["games"], max_edits
    )


def opponent_bonuses_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every match, report whether the opponent still had a mirror bonus, and its total remaining bonuses."""
    tables = Tables(spark, data_dir)
    matches, skewed = load_matches_with_division_size(tables)
    return ledger.opponent_bonuses_left(matches, tables["bonus_rules"], skewed)


def return_match_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pending return match, report whether the opponent has a mirror bonus, and its total remaining bonuses."""
    tables = Tables(spark, data_dir)
    division_sizes = leagues.get_division_sizes(tables["league_requests"])
    return outlook.find_pending_return_matches(
        *tables.history(), division_sizes, tables["bonus_rules"]
    )


def bonus_balance_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every team's remaining bonuses after each week of its season."""
    tables = Tables(spark, data_dir)
    matches, _ = load_matches_with_division_size(tables)
    return ledger.compute_weekly_balances(matches, tables["bonus_rules"])


def overspent_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that played a bonus more often than allowed, and the week in which it first happened."""
    tables = Tables(spark, data_dir)
    matches, _ = load_matches_with_division_size(tables)
    return ledger.find_overspent_bonuses(matches, tables["bonus_rules"])


def unspent_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many bonuses go unused by the end of a complete season, by league size."""
    tables = Tables(spark, data_dir)
    matches, _ = load_matches_with_division_size(tables)
    return ledger.summarize_unspent_bonuses(matches, tables["bonus_rules"])
