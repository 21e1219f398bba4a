"""Test learning new CSS class names after a site redesign. The redesigns in this module are synthetic."""

from random import Random

from tests.builders import (
    scorers_block_html,
    capture,
    bonus_card_html,
    panel,
    scorer_html,
    read_arrow_table,
    write_tables,
)
from tests.compare import assert_rows_equal, sorted_rows
from touchline.page_classes import DEFAULT_CLASSES, MATCH_PAGE_KINDS, PageClasses
from touchline.plans.ingestion import ingest_matches
from touchline.plans.recovery import (
    export_page_classes,
    learned_page_classes,
    selector_recovery,
)

CARD_KINDS = ["home_card", "visitor_card"]
BONUS_LABELS = ["Miroir", "Zahia", "Decat", "Suarez", "Tonton", "Capitaine"]


def make_mirrored_match_page(page_index: int) -> str:
    """Build a match page on which only the CSS class identifies a card's side.

    Each pair of consecutive pages has the same cards with the sides swapped.
    """
    rng = Random(page_index // 2)
    sides = ["home", "visitor"][:: 1 if page_index % 2 else -1]
    cards_html = "".join(
        bonus_card_html(side, label)
        for side, label in zip(sides, rng.sample(BONUS_LABELS, 2))
    )
    goals_html = scorers_block_html(
        *[
            scorer_html(side, f"Player {rng.randrange(30)}", rng.randrange(1, 3))
            for side in sorted(sides)
        ]
    )
    panel_html = panel(f"H{page_index}", f"V{page_index}", "1 - 1", goals_html)
    return (
        f'<main><h1 class="banner">Match</h1>{panel_html}<div>{cards_html}</div></main>'
    )


def rename_css_classes(html: str, kinds) -> str:
    for kind in kinds:
        html = html.replace(
            getattr(DEFAULT_CLASSES, kind)[0], f"x{MATCH_PAGE_KINDS.index(kind)}"
        )
    return html


def test_recovers_pages_with_all_css_classes_renamed(spark, tmp_path):
    old_captures = [capture(n, make_mirrored_match_page(n)) for n in range(40)]
    originals = [
        capture(100 + n, make_mirrored_match_page(n), link=f"link/{n}")
        for n in range(34, 60)
    ]
    redesigned = [
        row | {"html": rename_css_classes(row["html"], MATCH_PAGE_KINDS)}
        for row in originals
    ]
    unrecoverable = [
        capture(900, None),
        capture(901, '<form class="login">Session expirée</form>'),
    ]
    unrecoverable.append(
        capture(
            902,
            rename_css_classes(
                make_mirrored_match_page(1).replace("1 - 1", "Reporté"),
                MATCH_PAGE_KINDS,
            ),
        )
    )
    data_dir = write_tables(
        tmp_path / "data", match_pages=old_captures + redesigned * 2 + unrecoverable
    )
    out_dir = tmp_path / "out"

    result = selector_recovery(spark, data_dir, str(out_dir))
    expected = ingest_matches(
        spark, write_tables(tmp_path / "originals", match_pages=originals)
    )
    assert_rows_equal(
        result.filter("status = 'recovered' AND old_fault = 'no_panel'").select(
            expected.columns
        ),
        expected,
    )
    assert sorted_rows(
        result.filter("status != 'recovered'"), "capture_id", "fault", "match_id"
    ) == [(902, "bad_score", None)]

    export_page_classes(spark, str(out_dir), f"{out_dir}/page_classes.json")
    learned_classes = PageClasses.from_json((out_dir / "page_classes.json").read_text())
    assert learned_classes == DEFAULT_CLASSES.extended(
        {f"x{i}": kind for i, kind in enumerate(MATCH_PAGE_KINDS)}
    )
    assert ingest_matches(spark, data_dir, classes=learned_classes).count() == len(
        old_captures + redesigned
    )


def test_card_sides_are_not_inferred_without_evidence(spark, tmp_path):
    captures = [
        capture(
            n, rename_css_classes(make_mirrored_match_page(n), CARD_KINDS * (n >= 40))
        )
        for n in range(60)
    ]
    data_dir = write_tables(tmp_path, match_pages=captures)
    result = selector_recovery(spark, data_dir, data_dir)
    assert sorted_rows(result.groupBy("status", "old_fault", "match_id").count()) == [
        ("unsure", None, None, 20)
    ]
    assert ("learned",) not in sorted_rows(
        read_arrow_table(data_dir, "class_verdicts"), "verdict"
    )


def test_learns_both_redesigns_in_sample_data(spark, samples):
    verdicts_df = learned_page_classes(spark, str(samples / "sf0.01"))
    learned_classes = sorted_rows(
        verdicts_df.filter("verdict = 'learned'"), "kind", "css_class"
    )
    assert [kind for kind, _ in learned_classes] == sorted(
        [*MATCH_PAGE_KINDS, *CARD_KINDS]
    )
    # One redesign changed only the first token of each class, so the unchanged suffix provides the ground truth.
    kind_by_suffix = {
        name.partition(" ")[2]: kind for name, kind in DEFAULT_CLASSES.kinds().items()
    }
    assert sum(
        kind_by_suffix.get(name.partition(" ")[2]) == kind
        for kind, name in learned_classes
    ) == len(MATCH_PAGE_KINDS)
