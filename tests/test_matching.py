"""Tests that check the similarity searches against a brute-force all-pairs comparison."""

from collections import defaultdict
from random import Random

import pytest

from tests.builders import match, team_request, write_tables
from tests.compare import assert_matches_sql_definition, sorted_rows
from touchline.operators.scorers import get_team_listings
from touchline.operators.twins import generate_candidate_pairs, find_most_similar_teams
from touchline.plans.boards import similar_squads
from touchline.plans.budget import team_name_suggestions
from touchline.sources.tables import Tables


def assert_similar_squads(actual_df, squads: dict[str, set]) -> None:
    squads = {team: names for team, names in squads.items() if len(names) >= 5}
    max_jaccard = {
        team: max(
            len(names & other_names) / len(names | other_names)
            for other, other_names in squads.items()
            if other != team
        )
        for team, names in squads.items()
    }
    pairs = sorted_rows(actual_df)
    teams_within_tolerance = {
        team
        for team, _, _, similarity in pairs
        if similarity >= max_jaccard[team] - 0.15
    }
    assert pairs and len({pair[0] for pair in pairs}) == len(pairs)
    assert len(teams_within_tolerance) >= 0.9 * sum(
        similarity >= 0.6 for similarity in max_jaccard.values()
    )
    assert {pair[0] for pair in pairs if pair[3] == 1} == {
        team for team in squads if max_jaccard[team] == 1
    }
    for team, neighbor, shared_count, similarity in pairs:
        assert neighbor != team and shared_count == len(squads[team] & squads[neighbor])
        assert similarity == shared_count / len(squads[team] | squads[neighbor]) >= 0.6


def test_finds_approximate_nearest_neighbors_for_all_squad_sizes(spark):
    random = Random(9)
    player_pool = [f"Player {number}" for number in range(45)]
    squads = {}
    for cluster in range(120):
        names = random.sample(
            player_pool, random.choice([4, 5, 6, 8, 9, 11, 12, 13, 14, 20, 30])
        )
        for variant in range(random.randrange(1, 5)):
            base_names = names[: len(names) - random.randrange(len(names) // 2)]
            squads[f"T{cluster}.{variant}"] = {
                *base_names,
                *random.sample(player_pool, random.randrange(2)),
            }
    squads |= {
        f"Copy {size}.{number}": set(player_pool[:size])
        for size in (6, 40)
        for number in range(30)
    }
    squads |= {
        "Just twins a": set("abcdef"),
        "Just twins b": set("abcdefghij"),
        "Not quite": set("abcdXYZ"),
    }
    members = [(team, name) for team, names in squads.items() for name in names]
    assert_similar_squads(
        find_most_similar_teams(
            spark.createDataFrame(members, "team_id string, name string")
        ),
        squads,
    )


def test_finds_approximate_nearest_neighbors_in_sample_data(spark, samples):
    tables = Tables(spark, str(samples / "sf0.01"))
    squads = defaultdict(set)
    for team, name in sorted_rows(
        get_team_listings(tables["scoreboards"], tables["scorers"]), "team_id", "name"
    ):
        squads[team].add(name)
    assert_similar_squads(similar_squads(spark, tables.folder), squads)


def test_candidate_pairs_scale_linearly_with_number_of_large_squads(spark):
    def count_candidate_pairs(num_clusters: int) -> int:
        random, squads = Random(11), []
        popularity = [1 / rank for rank in range(10, 3_000)]
        for _ in range(num_clusters):
            names = list(
                dict.fromkeys(random.choices(range(len(popularity)), popularity, k=40))
            )
            squads += [
                sorted(map(str, names[: random.randint(15, 25)])) for _ in range(2)
            ]
        return generate_candidate_pairs(
            spark.createDataFrame(
                enumerate(squads), "team_id long, names array<string>"
            )
        ).count()

    assert count_candidate_pairs(2_000) < 2.5 * count_candidate_pairs(1_000)


@pytest.mark.parametrize("letters", ["aB🦊", "abcdefghijé_"])
def test_name_suggestions_match_brute_force_search(spark, tmp_path, letters):
    random = Random(10)

    def add_typos(name: str) -> str:
        for _ in range(random.randrange(6)):
            position = random.randrange(len(name) + 1)
            name = (
                name[:position]
                + random.choice(["", *letters.swapcase()])
                + name[position + random.randrange(2) :]
            )
        return name

    names = [
        "".join(
            random.choices(letters, k=random.choice([0, 1, 2, 3, 5, 8, 13, 21, 40]))
        )
        for _ in range(80)
    ]
    games = [match(home, visitor) for home, visitor in zip(names[::2], names[1::2])]
    games.append(match("a", "b", v_teamid="L1_elsewhere"))
    requested_names = [*map(add_typos, names * 6), "elsewhere"]
    folder = write_tables(
        tmp_path,
        games=games,
        team_requests=[team_request(n, name) for n, name in enumerate(requested_names)],
    )
    assert_matches_sql_definition(
        team_name_suggestions(spark, folder), "team_name_suggestions", folder
    )
