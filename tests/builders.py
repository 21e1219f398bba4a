"""Builders for small test tables. All leagues, teams, people and pages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.domain import STORED_COUNT_COLUMNS
from touchline.page_classes import DEFAULT_CLASSES
from touchline.sources.schemas import SCHEMAS

CONTEXT = {"league_id": "L", "season_nb": 1, "division": 1}

_FULL_BONUS_ALLOWANCE = {
    "valise": 1,
    "ubereats": 3,
    "suarez": 1,
    "zahia": 1,
    "miroir": 1,
    "chapron": 1,
    "tonton": 1,
    "decat": 1,
}
ALLOWANCES = {
    "4_players": {"valise": 1, "ubereats": 1},
    "6_players": {
        "valise": 1,
        "ubereats": 2,
        "suarez": 1,
        "zahia": 1,
        "miroir": 1,
        "decat": 1,
    },
    "8_players": _FULL_BONUS_ALLOWANCE,
    "10_players": _FULL_BONUS_ALLOWANCE | {"suarez": 2},
}
RULES = [{"rule_set": "standard", "rules_json": json.dumps(ALLOWANCES)}]


def timestamp_at(minutes: float = 0) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def html_element(element_type: str, content: str = "", tag: str = "div") -> str:
    return (
        f'<{tag} class="{getattr(DEFAULT_CLASSES, element_type)[0]}">{content}</{tag}>'
    )


def scorer_html(
    side: str, name: str, goals: int | list[str] = 1, minutes: str = ""
) -> str:
    fill_colors = ["#696773"] * goals if isinstance(goals, int) else goals
    icons = "".join(
        f'<svg fill="{color}"><circle r="5"/></svg>' for color in fill_colors
    )
    return html_element(
        f"{side}_scorer", f"<p>{minutes}</p><p>{escape(name)}</p>{icons}"
    )


def scorers_block_html(home: str = "", visitor: str = "") -> str:
    return html_element(
        "block", html_element("home_list", home) + html_element("visitor_list", visitor)
    )


def bonus_card_html(side: str, label: str) -> str:
    return html_element(
        f"{side}_card", f'<img alt="a > b"><p>{escape(label)}</p><p>Activé</p>'
    )


def panel(
    home: str = "Home",
    visitor: str = "Away",
    score: str = "0 - 0",
    goals: str = "",
    managers: int = 4,
) -> str:
    teams_html = "".join(
        html_element("team", escape(name), "p") for name in (home, visitor)
    )
    manager_labels = [f"Coach {home}", "3 jetons", "9 jetons", f"Coach {visitor}"][
        :managers
    ]
    managers_html = "".join(
        html_element("manager", escape(label), "span") for label in manager_labels
    )
    return html_element(
        "panel", teams_html + managers_html + html_element("score", score, "p") + goals
    )


def match_page_html(
    home: str = "Home",
    visitor: str = "Away",
    goals=(0, 0),
    home_cards=(),
    visitor_cards=(),
    score=None,
) -> str:
    """Build a well-formed match page with one scorer for each side that scored."""
    scorers = [
        scorer_html(side, f"Striker {side}", n) if n else ""
        for side, n in zip(("home", "visitor"), goals)
    ]
    cards = [bonus_card_html("home", label) for label in home_cards] + [
        bonus_card_html("visitor", label) for label in visitor_cards
    ]
    panel_html = panel(
        home, visitor, score or f"{goals[0]} - {goals[1]}", scorers_block_html(*scorers)
    )
    return f"<!DOCTYPE html><html><body><br>{panel_html}<section>{''.join(cards)}</section></body></html>"


def capture(
    capture_id: int,
    html: str | None,
    week: int = 1,
    link: str | None = None,
    minute=None,
    **overrides,
) -> dict:
    fields = {
        "capture_id": capture_id,
        "game_season_nb": week,
        "game_link": link or f"link/{capture_id}",
        "html": html,
    }
    return (
        CONTEXT
        | fields
        | {"captured_at": timestamp_at(capture_id if minute is None else minute)}
        | overrides
    )


def results_page(
    result_id: int, heading: str, links: list | None, minute=None, **overrides
) -> dict:
    fields = {
        "result_id": result_id,
        "html": html_element("heading", heading, "p"),
        "game_links": links,
    }
    return (
        CONTEXT
        | fields
        | {"captured_at": timestamp_at(result_id if minute is None else minute)}
        | overrides
    )


def league_request(
    request_id: int, size: int | None, weeks: list | None = None, **overrides
) -> dict:
    return (
        CONTEXT
        | {"request_id": request_id, "nb_players": size, "matchweeks": weeks}
        | overrides
    )


def team_request(
    request_id: int, name: str | None, size: int | None = 6, **overrides
) -> dict:
    return (
        CONTEXT
        | {"request_id": request_id, "team_name": name, "nb_players": size}
        | overrides
    )


def fixture_entry(
    entry_id: int, home: str | None, visitor: str | None, week: int = 1, **overrides
) -> dict:
    """Build a row of the fixture list (match schedule)."""
    return (
        CONTEXT
        | {
            "entry_id": entry_id,
            "game_season_nb": week,
            "h_team": home,
            "v_team": visitor,
        }
        | overrides
    )


def match(home: str, visitor: str, week: int = 1, goals=(0, 0), **values) -> dict:
    """Build a stored match row with the columns of both history tables."""
    context = CONTEXT | values
    season_key = f"{context['league_id']}_{context['season_nb']}"
    row = {
        "match_id": f"{season_key}_{context['division']}_{home[:4]}_{visitor[:4]}",
        "game_season_nb": week,
    }
    for side, team, goal_count in zip("hv", (home, visitor), goals):
        row |= {
            f"{side}_teamid": f"{season_key}_{team}",
            f"{side}_total_goals": goal_count,
            f"{side}_real_goals": goal_count,
        }
        row |= {
            f"{side}_{metric}": 0
            for metric in ("awarded_goals", "own_goals", "red_cards")
        }
    return row | dict.fromkeys(STORED_COUNT_COLUMNS, 0) | context


def board(
    board_id: int,
    home="Home",
    visitor="Away",
    score="0 - 0",
    link=None,
    minute=None,
    **values,
) -> dict:
    names = {
        "h_team": home,
        "v_team": visitor,
        "h_player": f"Coach {home}",
        "v_player": f"Coach {visitor}",
    }
    fields = {
        "board_id": board_id,
        "game_season_nb": 1,
        "game_link": link or f"link/{board_id}",
        "score_text": score,
    }
    return (
        CONTEXT
        | names
        | fields
        | {"captured_at": timestamp_at(board_id if minute is None else minute)}
        | values
    )


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def create_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``. ``history`` is an alias for both history tables."""
    if "history" in tables:
        tables |= dict.fromkeys(("games", "bonus"), tables.pop("history"))
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows),
            table_dir / f"given-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def read_arrow_table(data_dir: Path | str, name: str) -> pa.Table:
    """Read a Parquet table with PyArrow, bypassing Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet")
