"""Generate random tables from low-cardinality values so that ties, duplicates and ID collisions are common.

All data is synthetic, and the malformed pages and strings are intentional.
"""

import json
from random import Random

from tests import builders as make
from touchline.domain import STORED_COUNT_COLUMNS

TEAMS = [
    "FC Nantes",
    "FC Nancy",
    "FC_Nancy",
    "L'Équipe",
    "🦊 Renards",
    "Ａs",
    "Ab",
    "ab",
    "étoile & <3",
]
TEAM_NAME_INPUTS = [
    *TEAMS,
    "fc nantes",
    "FC Nants",
    "L'Equip",
    " Ab",
    "Renards",
    "Nobody at all",
    "",
    None,
]
RAW_NAMES = [*TEAMS, "\nAb ", "Ab \tc", "", None]
MANAGERS = [
    *[f"Coach {number}" for number in range(60)],
    "Coach_1",
    "",
    "🦊",
    "Ａ",
    None,
]
FOOTBALLERS = [
    *[f"Player {number}" for number in range(14)],
    "player 1",
    " Player 1",
    "",
    None,
]
BONUS_LABELS = [
    "La Valise à Nanard",
    "UBER EATS",
    "Suarez",
    "Miroir",
    "Chapron  Rouge",
    "5 DÉFENSEURS",
]
BONUS_LABELS += ["Capitaine", "Ton ton"]
INVALID_BONUS_LABELS = ["Joker", "Suárez", "", "Miroir\n"]
SCORES = ["0 - 0", "1 - 0", "01 : 00 (fin)", "1 - 2", "3  1", "2 - 2"]
INVALID_SCORES = [
    "2-1",
    " 2 - 1",
    "2 - 1\n",
    "٢ - ١",
    "1234567890 - 1",
    "2 - ",
    "",
    None,
]
SIDES = ["home"] * 6 + ["visitor"] * 6 + ["Home", None]
SIZES = [4, 4, 4, 4, 6, 6, 8, 10, 5, 1, -6, None]


class MessyLeagueGenerator(Random):
    def context(self) -> dict:
        return {
            "league_id": self.choice(["L", "L", "M"]),
            "season_nb": self.choice([1, 1, 2, 4]),
            "division": self.choice([1, 1, 2]),
        }

    def link(self) -> str:
        return f"link/{self.randrange(70)}"

    def minute(self) -> int:
        return self.choice([0, 1, 2, 9]) * 1440 + self.choice(
            [0, 5, 10, 20, 31, 41, 59, 60, 1439]
        )

    def rarely(self, rare_values: list, common_values: list):
        return self.choice(rare_values if self.random() < 0.08 else common_values)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def scorers(self, side: str) -> str:
        fill_colors = ["#696773", "#45c945", "#EF1728", " #696773", "none"]
        minutes = ["", "12', 90'+3", "4 5', x, 1+2+3, +7"]
        return "".join(
            make.scorer_html(
                side,
                self.choice(TEAMS),
                self.choices(fill_colors, k=self.randrange(3)),
                self.choice(minutes),
            )
            for _ in range(self.randrange(3))
        )

    def panel(self) -> str:
        malformed_scorer = make.html_element("home_scorer", "<p>only one</p>")
        blocks = [
            make.scorers_block_html(
                self.scorers("home") + self.rarely([malformed_scorer], [""]),
                self.scorers("visitor"),
            )
            for _ in range(self.choice([0, 1, 1, 2]))
        ]
        score = self.rarely(INVALID_SCORES[:-1], SCORES)
        return make.panel(
            *self.choices(TEAMS[:5], k=2), score, "".join(blocks), self.rarely([3], [4])
        )

    def html(self) -> str | None:
        cards = [
            make.bonus_card_html(
                self.choice(SIDES[:12]), self.rarely(INVALID_BONUS_LABELS, BONUS_LABELS)
            )
            for _ in range(self.randrange(4))
        ]
        full_html = (
            self.panel()
            + "".join(cards)
            + self.choice(["", "", self.panel(), self.scorers("home")])
        )
        truncated_html = full_html[
            : full_html.index("<", self.randrange(len(full_html) // 2))
        ]
        return self.rarely(
            [
                None,
                "",
                truncated_html,
                f"<!-- {full_html} -->",
                full_html + make.html_element("home_card"),
            ],
            [full_html],
        )

    def match(self) -> dict:
        teams = [name.replace(" ", "_") for name in self.choices(TEAMS, k=2)]
        bonus_counts = {
            name: self.rarely([2, -1], [1])
            for name in self.sample(STORED_COUNT_COLUMNS, self.randrange(5))
        }
        overrides = self.rarely(
            [{"h_awarded_goals": 1}, {"v_teamid": "X_1_Ab"}, {"match_id": "shared"}],
            [{}],
        )
        week = self.rarely([0, -1, 7, 19, 70], [1, 2, 3, 4, 5, 6])
        return make.match(
            *teams,
            week,
            (self.randrange(3), self.randrange(3)),
            **self.context(),
            **bonus_counts,
            **overrides,
        )

    def board(self, board_id: int) -> dict:
        managers = dict(zip(("h_player", "v_player"), self.choices(MANAGERS, k=2)))
        teams = [self.rarely(RAW_NAMES, TEAMS) for _ in "hv"]
        overrides = {
            "game_season_nb": self.randrange(1, 3),
            **managers,
            **self.context(),
        }
        return make.board(
            board_id,
            *teams,
            self.rarely(INVALID_SCORES, SCORES),
            self.link(),
            self.minute(),
            **overrides,
        )

    def results_page(self, result_id: int) -> dict:
        heading = self.rarely(
            ["Résultat", "J.x /6", "J. 2 .3"],
            ["Résultat J.1 /6", "Résultat J.2 /6", "J.03"],
        )
        links = [
            self.rarely([None, "dead"], [self.link()]) for _ in range(self.randrange(5))
        ]
        return make.results_page(
            result_id,
            heading,
            self.rarely([None], [links]),
            self.minute(),
            **self.context(),
        )

    def on_boards(self, make_values) -> list[dict]:
        keys = [
            {"board_id": board_id, "pos": pos}
            for board_id in range(165)
            for pos in range(self.randrange(7))
        ]
        return self.with_repeats(
            [key | {"team": self.choice(SIDES)} | make_values() for key in keys]
        )

    def tables(self) -> dict[str, list[dict]]:
        full_season = [
            make.match("Steady", f"T{week}", week, h_valise=week % 2, division=9)
            for week in range(1, 7)
        ]
        matches = [self.match() for _ in range(260)]
        unfinished_matches = [
            row | {"h_total_goals": 0, "h_real_goals": 0} for row in matches[:15]
        ]
        week_lists = [None, None, [], [1], [2, 1, 1], [None, 3, 99]]
        requests = [
            make.league_request(
                n, self.choice(SIZES), self.choice(week_lists), **self.context()
            )
            for n in range(30)
        ]
        captures = [
            make.capture(
                n,
                self.html(),
                self.randrange(1, 4),
                self.link(),
                self.minute(),
                **self.context(),
            )
            for n in range(260)
        ]
        goal_columns = ("real_goals", "awarded_goals", "own_goals")
        return {
            "games": self.with_repeats(
                matches[:230] + unfinished_matches + full_season
            ),
            "bonus": self.with_repeats(matches[40:] + full_season),
            "match_pages": self.with_repeats(captures),
            "result_pages": self.with_repeats(
                [self.results_page(n) for n in range(50)]
            ),
            "league_requests": [*requests, make.league_request(30, 4, division=9)],
            "team_requests": [
                make.team_request(
                    n,
                    self.choice(TEAM_NAME_INPUTS),
                    self.choice(SIZES),
                    **self.context(),
                )
                for n in range(90)
            ],
            "scoreboards": self.with_repeats([self.board(n) for n in range(160)]),
            "scorers": self.on_boards(
                lambda: {"name": self.choice(FOOTBALLERS)}
                | {column: self.choice([None, 0, 1, 2]) for column in goal_columns}
            ),
            "bonus_cards": self.on_boards(
                lambda: {
                    "label": self.rarely([*INVALID_BONUS_LABELS, None], BONUS_LABELS)
                }
            ),
            "bonus_rules": [
                *make.RULES,
                {"rule_set": "cut_off", "rules_json": '{"4_players": {"valise"'},
                {
                    "rule_set": "festive",
                    "rules_json": json.dumps(
                        {"4_players": {"valise": 9, "joker": None}, "x": 1}
                    ),
                },
            ],
            "fixture_list": self.with_repeats(
                [
                    make.fixture_entry(
                        n,
                        *self.choices(TEAM_NAME_INPUTS, k=2),
                        self.randrange(7),
                        **self.context(),
                    )
                    for n in range(900)
                ]
            ),
        }
