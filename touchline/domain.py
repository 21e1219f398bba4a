"""Domain constants: bonuses, league sizes, match sides and key columns."""

# Bonus names. Budgeted bonuses have a season allowance, stored bonuses have a count column in the
# history, and known bonuses may appear on a match page.
BUDGETED_BONUSES = (
    "valise",
    "ubereats",
    "suarez",
    "zahia",
    "miroir",
    "chapron",
    "tonton",
    "decat",
)
STORED_BONUSES = (*BUDGETED_BONUSES, "5défenseurs", "4défenseurs")
KNOWN_BONUSES = (*STORED_BONUSES, "capitaine")

# Maps long card titles (lowercased, spaces removed) to canonical bonus names.
LABEL_ALIASES = {"chapronrouge": "chapron", "lavaliseànanard": "valise"}

# Icon fill colour for each goal type.
ICON_COLOURS = {
    "real_goals": "#696773",
    "awarded_goals": "#45C945",
    "saved_goals": "#EF1728",
}

# Valid team counts for a division.
LEAGUE_SIZES = (4, 6, 8, 10)
MAX_SEASON_WEEKS = 2 * (max(LEAGUE_SIZES) - 1)

ACTIVE_RULE_SET = "standard"

# Column prefix for each side of a match.
SIDE_PREFIXES = {"home": "h", "visitor": "v"}

WEEK_COLUMN = "game_season_nb"
SEASON_KEY = ["league_id", "season_nb"]
DIVISION_KEY = [*SEASON_KEY, "division"]
TEAM_KEY = [*DIVISION_KEY, "team_id"]
PAIRING_KEY = [*DIVISION_KEY, "h_teamid", "v_teamid"]
FIXTURE_KEY = [*DIVISION_KEY, WEEK_COLUMN, "h_teamid", "v_teamid"]


def bonus_count_column(prefix: str, bonus: str) -> str:
    """Return the name of one side's count column for a bonus, with accents removed."""
    return f"{prefix}_{bonus.replace('é', 'e')}"


def bonus_count_columns(bonuses: tuple[str, ...]) -> list[str]:
    """Return the bonus count column names for both sides, home first."""
    return [
        bonus_count_column(prefix, bonus)
        for prefix in SIDE_PREFIXES.values()
        for bonus in bonuses
    ]


BUDGETED_COUNT_COLUMNS = bonus_count_columns(BUDGETED_BONUSES)
STORED_COUNT_COLUMNS = bonus_count_columns(STORED_BONUSES)
