"""Monte Carlo simulation of the rest of each season to estimate the probability of finishing first or last.

The outcome of an unplayed match is derived from a hash of the pairing and the trial number, so both teams get the same
outcome without a join. Each row holds one team's points for a block of trials. Divisions of typical size are then
pivoted to one column per team and ranked within the row, so their trials are never shuffled.

For a team with hundreds of remaining matches, the points total is sampled from a normal approximation instead. It
shares only two of those matches with any one opponent, so the correlation is negligible. The cost therefore scales with
the number of teams and results in a division rather than the number of team pairs.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import DIVISION_KEY, PAIRING_KEY, TEAM_KEY
from touchline.functions.results import DRAW_POINTS, WIN_POINTS
from touchline.operators import outlook
from touchline.operators.skew import estimate_task_count, with_group_aggregates
from touchline.sources.storage import materialize

# With this many trials, the probability of an estimate being off by 0.03 is below 1 in 5,000.
DEFAULT_TRIALS = 4_096

# Wider rows reduce the row count, but Spark's generated code runs several times slower with 32 columns.
TRIALS_PER_BLOCK = 8

# Use the normal approximation at or above this standard deviation of points (about 230 remaining matches).
NORMAL_APPROX_SPREAD = 20.0

# Maximum division size ranked within a single row: the largest league size plus headroom for renamed teams.
SEATS = 12

# Each long is bit-packed with one trial per lane, so a single hash or sum covers several trials at once.
_LANES, _LANE_BITS = 4, 15
_LANE_LOW_BITS = sum(1 << lane * _LANE_BITS for lane in range(_LANES))
_MATCHES_PER_LANE = (2**_LANE_BITS - 1) // WIN_POINTS
_BLOCKS_PER_DRAW = 4
_WORD_INDICES = range(_BLOCKS_PER_DRAW * TRIALS_PER_BLOCK // _LANES)

# Fixed-point scale for splitting a place among tied teams. Unlike double sums, integer sums are order-independent.
_FIXED_POINT_SCALE = 2**40


@dataclass(frozen=True)
class Shares:
    """The home team's win rate and unbeaten (win or draw) rate."""

    home_wins: float
    home_unbeaten: float

    @classmethod
    def among(cls, results: DataFrame) -> "Shares":
        rate_exprs = [
            F.expr(f"avg(int(h_total_goals {op} v_total_goals))") for op in (">", ">=")
        ]
        return cls(*(rate or 0.0 for rate in results.agg(*rate_exprs).first()))

    def prospects(self) -> list[str]:
        """Return SQL for the mean (``expected_points``) and standard deviation (``spread``) of a team's final points."""
        means = []
        variances = []
        draw_rate = self.home_unbeaten - self.home_wins
        for remaining_col, win_rate in (
            ("home_left", self.home_wins),
            ("away_left", 1 - self.home_unbeaten),
        ):
            mean, second_moment = (
                WIN_POINTS**power * win_rate + DRAW_POINTS**power * draw_rate
                for power in (1, 2)
            )
            means.append(f"{remaining_col} * {mean!r}D")
            variances.append(
                f"{remaining_col} * {max(second_moment - mean**2, 0.0)!r}D"
            )
        return [
            f"points + {' + '.join(means)} AS expected_points",
            f"sqrt({' + '.join(variances)}) AS spread",
        ]


def forecast_season(
    results: DataFrame,
    schedule: DataFrame,
    trials: int = DEFAULT_TRIALS,
    normal_approx_spread: float = NORMAL_APPROX_SPREAD,
) -> DataFrame:
    """Return ``points``, ``expected_points``, ``p_first`` and ``p_last`` for each team in an in-progress division.

    Teams and remaining matches come from :func:`outlook.get_season_teams`. Each match is sampled as a home win, draw or
    away win using the outcome rates across all results. Teams tied on points split the place. ``trials`` is rounded up
    to a multiple of 32, and the estimates are deterministic for a given input.
    """
    rates = Shares.among(results)
    num_batches = max(1, math.ceil(trials / (TRIALS_PER_BLOCK * _BLOCKS_PER_DRAW)))
    num_blocks = num_batches * _BLOCKS_PER_DRAW

    # Rows are about to be exploded, so use compact surrogate keys for teams and divisions.
    active_teams = outlook.get_season_teams(results, schedule).filter(
        "open_matches > 0"
    )
    max_points_sql = f"points + {WIN_POINTS} * (home_left + away_left) AS reachable"
    teams = materialize(
        active_teams.selectExpr(
            "*",
            max_points_sql,
            *rates.prospects(),
            "monotonically_increasing_id() AS team",
        )
    )
    division_aggs = {
        "group": "min(team)",
        "top": "max(points)",
        "bottom": "min(reachable)",
        "widest": "max(spread)",
    }
    # Prune teams that cannot finish first or last. Their opponents simulate those matches independently.
    contenders = materialize(
        with_group_aggregates(teams, DIVISION_KEY, division_aggs).filter(
            "reachable >= top OR points <= bottom"
        )
    )

    use_normal_approx = F.expr(
        f"spread = 0 OR spread >= {normal_approx_spread!r}D OR home_left + away_left > {_MATCHES_PER_LANE}"
    )
    is_small_division = F.expr(
        f"size <= {SEATS} AND widest < {normal_approx_spread!r}D"
    )
    small_division_teams = contenders.filter(is_small_division).selectExpr(
        "*", "row_number() OVER (PARTITION BY group ORDER BY team) - 1 AS seat"
    )
    large_division_teams = contenders.filter(~is_small_division)
    per_match_teams = small_division_teams.unionByName(
        large_division_teams, allowMissingColumns=True
    ).filter(~use_normal_approx)
    side_exprs = [
        "group",
        "team",
        "seat",
        "points",
        "at_home",
        f"xxhash64({', '.join(PAIRING_KEY)}) AS seed",
    ]
    sides = materialize(
        outlook.get_unplayed_sides(per_match_teams, teams, results).selectExpr(
            *side_exprs
        )
    )

    fixed_totals = small_division_teams.filter(use_normal_approx).selectExpr(
        "group", "team", "seat", "floor(expected_points + 0.5D) AS points"
    )
    small_division_sides = sides.filter("seat IS NOT NULL").unionByName(
        fixed_totals, allowMissingColumns=True
    )
    counts_by_seat = _count_places_by_seat(
        small_division_sides.repartition(
            estimate_task_count(small_division_teams, math.ceil(num_batches / _LANES)),
            "group",
        ),
        num_batches,
        rates,
    )
    place_counts = small_division_teams.join(counts_by_seat, ["group", "seat"]).select(
        "team", "first", "last"
    )
    if not large_division_teams.isEmpty():
        final_points = _simulate_per_match(
            sides.filter("seat IS NULL"), num_batches, rates
        )
        place_counts = place_counts.union(
            _count_first_and_last_places(
                final_points.unionByName(
                    _simulate_normal_approx(
                        large_division_teams.filter(use_normal_approx), num_blocks
                    )
                ),
                num_blocks,
            )
        )
    return teams.join(place_counts, "team", "left").selectExpr(
        *TEAM_KEY,
        "points",
        "expected_points",
        *[
            f"coalesce({place}, 0) / {num_blocks * TRIALS_PER_BLOCK * _FIXED_POINT_SCALE}D AS p_{place}"
            for place in ("first", "last")
        ],
    )


def _repartition_by_team(rows: DataFrame) -> DataFrame:
    """Repartition by team across all shuffle partitions, as rows are far more compute-heavy than their size suggests."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "team"
    )


def _simulate_points(
    sides: DataFrame, team: list[str], num_batches: int, rates: Shares
) -> DataFrame:
    """Simulate points from unplayed matches per ``team`` and trial batch (``draw``), packing one trial per lane of a word.

    Rows with a null ``at_home`` earn no points.
    """
    random_bits = _LANE_BITS - 1
    word_indices = _WORD_INDICES

    def threshold_mask_sql(quantile: float, word: int) -> str:
        """Build SQL that yields 1 in each lane whose sample is at or above ``quantile``, using the carry into its top bit."""
        carry_offset = 2**random_bits - round(quantile * 2**random_bits)
        return f"shiftright(lots_{word} + {carry_offset * _LANE_LOW_BITS}L, {random_bits}) & {_LANE_LOW_BITS}L"

    def earned_points_sql(word: int) -> str:
        win_mask = f"if(at_home, {_LANE_LOW_BITS}L ^ not_won_{word}, lost_{word})"
        return f"if(at_home IS NULL, 0, {WIN_POINTS} * {win_mask} + {DRAW_POINTS} * (not_won_{word} ^ lost_{word}))"

    sample_template = f"xxhash64(seed, draw * {len(word_indices)} + {{0}}) & {(2**random_bits - 1) * _LANE_LOW_BITS}L AS lots_{{0}}"
    outcomes = (
        sides.selectExpr("*", f"explode(sequence(0, {num_batches - 1})) AS draw")
        .selectExpr("*", *map(sample_template.format, word_indices))
        .selectExpr(
            "*",
            *[
                f"{threshold_mask_sql(rates.home_wins, word)} AS not_won_{word}"
                for word in word_indices
            ],
            *[
                f"{threshold_mask_sql(rates.home_unbeaten, word)} AS lost_{word}"
                for word in word_indices
            ],
        )
    )
    return outcomes.groupBy(*team, "points", "draw").agg(
        *[
            F.expr(f"sum({earned_points_sql(word)}) AS earned_{word}")
            for word in word_indices
        ]
    )


def _count_places_by_seat(
    sides: DataFrame, num_batches: int, rates: Shares
) -> DataFrame:
    """Compute the counts of :func:`_count_first_and_last_places` per ``group`` and ``seat`` (team index in the division).

    Input already partitioned by ``group`` is not shuffled again.
    """
    team_indices = range(SEATS)
    place_funcs = {"first": "greatest", "last": "least"}
    packed_totals = ", ".join(
        f"earned_{word} + points * {_LANE_LOW_BITS}L" for word in _WORD_INDICES
    )
    # Sort for CPU cache locality: consecutive rows then update the same few aggregation buffers.
    simulated_seasons = (
        _simulate_points(
            sides.sortWithinPartitions("group", "seat"),
            ["group", "seat"],
            num_batches,
            rates,
        )
        .selectExpr(
            "group",
            "seat",
            "draw",
            f"posexplode(array({packed_totals})) AS (word, lanes)",
        )
        .groupBy("group", "draw", "word")
        .agg(
            *[
                F.expr(f"max(lanes) FILTER (WHERE seat = {n}) AS lanes_{n}")
                for n in team_indices
            ]
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, {(_LANES - 1) * _LANE_BITS}, {_LANE_BITS})) AS lane",
        )
        .selectExpr(
            "group",
            *[
                f"int(shiftright(lanes_{n}, lane) & {2**_LANE_BITS - 1}) AS final_{n}"
                for n in team_indices
            ],
        )
    )
    # Columns for unused team indices are null, which greatest() and least() ignore.
    final_cols_sql = ", ".join(f"final_{n}" for n in team_indices)
    place_team_pairs = [(place, n) for place in place_funcs for n in team_indices]
    tie_counts = {
        place: " + ".join(f"{place}_{n}" for n in team_indices) for place in place_funcs
    }
    place_counts = (
        simulated_seasons.selectExpr(
            "*",
            *[
                f"{func}({final_cols_sql}) AS {place}_points"
                for place, func in place_funcs.items()
            ],
        )
        .selectExpr(
            "group",
            *[
                f"int(final_{n} <=> {place}_points) AS {place}_{n}"
                for place, n in place_team_pairs
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{_FIXED_POINT_SCALE} div ({tie_counts[place]}) AS {place}_share"
                for place in place_funcs
            ],
        )
        .groupBy("group")
        .agg(
            *[
                F.expr(f"sum({place}_{n} * {place}_share) AS {place}_{n}")
                for place, n in place_team_pairs
            ]
        )
    )
    stack_args = ", ".join(f"{n}, first_{n}, last_{n}" for n in team_indices)
    return place_counts.selectExpr(
        "group", f"stack({SEATS}, {stack_args}) AS (seat, first, last)"
    )


def _simulate_per_match(sides: DataFrame, num_batches: int, rates: Shares) -> DataFrame:
    """Return each team's final points per trial by simulating its unplayed matches individually."""
    words_per_block = TRIALS_PER_BLOCK // _LANES

    def block_values_sql(block_index: int) -> str:
        block_words = _WORD_INDICES[
            block_index * words_per_block : (block_index + 1) * words_per_block
        ]
        return ", ".join(
            [
                f"draw * {_BLOCKS_PER_DRAW} + {block_index}",
                *[f"earned_{word}" for word in block_words],
            ]
        )

    def final_points_sql(n: int) -> str:
        return f"points + (shiftright(lanes_{n // _LANES}, {n % _LANES * _LANE_BITS}) & {2**_LANE_BITS - 1}) AS final_{n}"

    totals = _simulate_points(
        _repartition_by_team(sides), ["team", "group"], num_batches, rates
    )
    stack_args = ", ".join(map(block_values_sql, range(_BLOCKS_PER_DRAW)))
    lane_cols_sql = ", ".join(f"lanes_{word}" for word in range(words_per_block))
    unpivoted = totals.selectExpr(
        "*", f"stack({_BLOCKS_PER_DRAW}, {stack_args}) AS (block, {lane_cols_sql})"
    )
    return unpivoted.selectExpr(
        "team", "group", "block", *map(final_points_sql, range(TRIALS_PER_BLOCK))
    )


def _simulate_normal_approx(teams: DataFrame, num_blocks: int) -> DataFrame:
    """Sample each team's final points per trial from a normal distribution with its mean and standard deviation.

    The two halves of a hash are the uniform inputs to the Box-Muller transform (Box and Muller, 1958).
    """

    def final_points_sql(n: int) -> str:
        u1, u2 = (
            f"(({hash_half}) + 0.5D) / {2**32}D"
            for hash_half in (f"lot_{n} >>> 32", f"lot_{n} & {2**32 - 1}")
        )
        sampled_points = f"floor(expected_points + spread * sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2}) + 0.5D)"
        return f"least(greatest({sampled_points}, points), reachable) AS final_{n}"

    trials = range(TRIALS_PER_BLOCK)
    team_cols = ["group", "team", "points", "reachable", "expected_points", "spread"]
    return (
        _repartition_by_team(
            teams.selectExpr(*team_cols, f"xxhash64({', '.join(TEAM_KEY)}) AS seed")
        )
        .selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block")
        .selectExpr(
            "*",
            *[
                f"xxhash64(seed, block * {len(trials)} + {n}) AS lot_{n}"
                for n in trials
            ],
        )
        .selectExpr("team", "group", "block", *map(final_points_sql, trials))
    )


def _count_first_and_last_places(final_points: DataFrame, num_blocks: int) -> DataFrame:
    """Count each team's ``first`` and ``last`` place finishes across all trials in fixed-point units, splitting ties."""
    # Spark sorts on one numeric key several times faster than on two. Including the block spreads a large division across tasks.
    keyed = final_points.selectExpr(
        "* EXCEPT (group, block)", f"group * {num_blocks} + block AS season"
    )
    window_sql = "OVER (PARTITION BY season)"
    place_funcs = {"first": "max", "last": "min"}
    place_trial_pairs = [
        (place, n) for place in place_funcs for n in range(TRIALS_PER_BLOCK)
    ]
    place_flags = keyed.selectExpr(
        "team",
        "season",
        *[
            f"final_{n} = {place_funcs[place]}(final_{n}) {window_sql} AS {place}_{n}"
            for place, n in place_trial_pairs
        ],
    )
    tie_counts = place_flags.selectExpr(
        "team",
        *[
            f"if({place}_{n}, sum(int({place}_{n})) {window_sql}, NULL) AS {place}_{n}"
            for place, n in place_trial_pairs
        ],
    )

    def place_count_sql(place: str) -> str:
        return " + ".join(
            f"coalesce({_FIXED_POINT_SCALE} div {place}_{n}, 0)"
            for n in range(TRIALS_PER_BLOCK)
        )

    return tie_counts.groupBy("team").agg(
        *[F.expr(f"sum({place_count_sql(place)}) AS {place}") for place in place_funcs]
    )
