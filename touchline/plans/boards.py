"""Jobs on the extracted scoreboards, scorers and cards, which contain details not stored in the history."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import boards, captures, managers, scorers, twins
from touchline.operators.skew import repartition_unless_skewed
from touchline.sources.tables import Tables


def bonus_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card labels by canonical name and flag unknown labels that would block ingestion."""
    return boards.summarize_card_labels(Tables(spark, data_dir)["bonus_cards"])


def side_goal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum real, game-awarded and own goals for both sides of every extracted match."""
    tables = Tables(spark, data_dir)
    return boards.side_goal_totals(tables["scoreboards"], tables["scorers"])


def match_bonus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all eleven known bonuses, including the captain card, for both sides of every extracted match."""
    tables = Tables(spark, data_dir)
    return boards.match_bonus_counts(tables["scoreboards"], tables["bonus_cards"])


def score_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each match's displayed score, with a validity period per version."""
    return captures.score_versions(
        *repartition_unless_skewed(
            Tables(spark, data_dir)["scoreboards"], ["game_link"]
        )
    )


def top_scorers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the top scorers of every league season."""
    tables = Tables(spark, data_dir)
    return scorers.rank_top_scorers(tables["scoreboards"], tables["scorers"], places)


def similar_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's most similar team across all leagues, by Jaccard similarity of scorer names."""
    tables = Tables(spark, data_dir)
    team_scorers = scorers.get_team_listings(tables["scoreboards"], tables["scorers"])
    return twins.find_most_similar_teams(team_scorers.select("team_id", "name"))


def manager_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each manager's record across all their leagues, seasons and teams."""
    return managers.summarize_careers(Tables(spark, data_dir)["scoreboards"])


def manager_win_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers across all leagues with PageRank, so that wins over strong managers carry more weight."""
    return managers.compute_win_pagerank(Tables(spark, data_dir)["scoreboards"])


def manager_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of managers linked by matches. Ratings are comparable only within a component."""
    return managers.find_manager_components(Tables(spark, data_dir)["scoreboards"])


def team_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track teams across renames and manager changes, which season-scoped team ids cannot do."""
    return managers.build_team_lineages(Tables(spark, data_dir)["scoreboards"])
