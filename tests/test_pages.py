"""Test the HTML page parsing rules. The malformed pages in this module are synthetic."""

import re
from html.parser import HTMLParser
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    scorers_block_html,
    capture,
    bonus_card_html,
    html_element,
    create_df,
    match_page_html,
    panel,
    scorer_html,
)
from tests.compare import sorted_rows
from touchline.functions.markup import ELEMENT_FIELD_TYPES, VOID_TAGS, find_elements
from touchline.operators import pages
from touchline.page_classes import DEFAULT_CLASSES, PageClasses
from touchline.session import changed_settings

TEAM_CSS_CLASS = DEFAULT_CLASSES.team[0]


def parse(spark, *htmls, **capture_fields):
    captures = [
        capture(capture_id, html, **capture_fields)
        for capture_id, html in enumerate(htmls)
    ]
    return pages.parse_pages(create_df(spark, "match_pages", captures))


def rows_by_capture_id(parsed_df, *columns):
    return [row[1:] for row in sorted_rows(parsed_df.select("capture_id", *columns))]


def test_reports_first_applicable_fault(spark):
    malformed_scorers = scorers_block_html(html_element("home_scorer", "<p>Alone</p>"))
    cases = [
        (None, "no_panel", None),
        ("", "no_panel", None),
        (f"<!-- {match_page_html()} -->", "no_panel", None),
        (html_element("panel", malformed_scorers), "bad_scorer", None),
        (html_element("panel", html_element("team", "Alone")), "few_teams", None),
        (panel(score="?", managers=3), "few_managers", None),
        (match_page_html(score="2-1", home_cards=["Joker"]), "bad_score", None),
        (
            panel()
            + bonus_card_html("visitor", "Joker")
            + bonus_card_html("home", "Suárez"),
            "bad_card",
            "suárez",
        ),
        (panel() + html_element("home_card", "Miroir"), "bad_card", None),
        (panel() + html_element("home_scorer", "<p>Outside any list</p>"), None, None),
        (match_page_html(home_cards=["Capitaine"]), None, None),
    ]
    parsed_df = parse(spark, *[case[0] for case in cases])
    assert rows_by_capture_id(parsed_df, "fault", "unknown_label") == [
        case[1:] for case in cases
    ]


def test_element_matching_handles_html_syntax_variants(spark):
    cases = {
        f"<P data-class='x' CLASS = '{TEAM_CSS_CLASS}' role=group>Upper</p >": [
            "Upper"
        ],
        f'<b title="a > b" class="{TEAM_CSS_CLASS}" class="later">Quoted</b>': [
            "Quoted"
        ],
        f"<b title='class=\"{TEAM_CSS_CLASS}\"'>Inside another attribute</b>": [],
        f'<b class="{TEAM_CSS_CLASS} muted">One more token</b><b class=" {TEAM_CSS_CLASS}">Padded</b>': [],
        f'<b class="{TEAM_CSS_CLASS.replace(" ", "&#32;")}">Entity in class</b>': [
            "Entity in class"
        ],
        f"<SCRIPT>if (a<b) s = '<b class=\"{TEAM_CSS_CLASS}\">x</b>'</Script ><style><b class='{TEAM_CSS_CLASS}'></style>": [],
        f'<b class="{TEAM_CSS_CLASS}">\n A<!-- x --> <i>&amp;</i>&nbsp; B<br>C <script>D</script></b>': [
            "A & BC"
        ],
        f'<b class="{TEAM_CSS_CLASS}">1 < 2 <3 &lt;b&gt; &am<!---->p;</b>': [
            "1 < 2 <3 <b> &amp;"
        ],
        f'<a href=/x/ class="{TEAM_CSS_CLASS}">Open<a href=/y/>er</a>!</a>?': [
            "Opener!"
        ],
        f'<img class="{TEAM_CSS_CLASS}">After a void tag<b class="{TEAM_CSS_CLASS}"></b>': [
            "",
            "",
        ],
        f'<b class="{TEAM_CSS_CLASS}">Stray</i> end tag</b>': ["Stray end tag"],
        f'<b class="{TEAM_CSS_CLASS}">&#{"0" * 5000}233; &#{"9" * 5000};</b>': [
            "é \ufffd"
        ],
        f'<b class="{TEAM_CSS_CLASS}">Cut <i>off': ["Cut off"],
        f'<b class="{TEAM_CSS_CLASS}">Cut in a tag<b class="{TEAM_CSS_CLASS}': [
            "Cut in a tag"
        ],
        f'<b class="{TEAM_CSS_CLASS}">Cut in a comment<!-- <b class="{TEAM_CSS_CLASS}">': [
            "Cut in a comment"
        ],
        f'<i title="<!--"><b class="{TEAM_CSS_CLASS}">No comment</b></i><scripts class="{TEAM_CSS_CLASS}">Tag</scripts>': [
            "No comment",
            "Tag",
        ],
    }
    assert [
        list(texts)
        for (texts,) in rows_by_capture_id(parse(spark, *cases), "found.team.text")
    ] == list(cases.values())


def test_extracts_scorers_only_from_leading_blocks_and_matching_lists(spark):
    first_block = scorers_block_html(
        scorer_html("home", "A", 2) + scorer_html("visitor", "Wrong list"),
        scorer_html("visitor", "B", 0),
    )
    sibling_block = scorers_block_html(scorer_html("home", "After a sibling"))
    aside_block = f"<aside>{scorers_block_html(html_element('home_list', scorer_html('home', 'A')))}</aside>"
    parsed_df = parse(
        spark, panel(goals=f"{first_block}<hr>{sibling_block}") + aside_block
    )
    assert sorted_rows(pages.scorers(parsed_df)) == [
        (0, 0, "home", "A", 2),
        (0, 1, "home", "A", 1),
        (0, 2, "visitor", "B", 0),
    ]


def test_first_panel_scorers_exclude_previous_matches(spark):
    current_panel = panel(
        goals=scorers_block_html(visitor=scorer_html("visitor", "Now", 2, "12', 90'+3"))
    )
    previous_panel = panel(
        goals=scorers_block_html(scorer_html("home", "Then", 1, "5'"))
    )
    parsed_df = parse(spark, current_panel + previous_panel, current_panel)
    assert sorted_rows(pages.extract_first_panel_scorers(parsed_df)) == [
        (0, 0, "visitor", "Now", 2, (12, 93))
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    latin1_bytes = (
        match_page_html("Été", "Away")
        .replace("<body>", '<body title="é">')
        .encode("latin-1")
    )
    captures = create_df(spark, "match_pages", [capture(1, None)]).withColumn(
        "html", F.lit(latin1_bytes).cast("string")
    )
    assert sorted_rows(pages.parse_pages(captures).select("h_team", "fault")) == [
        ("\ufffdt\ufffd", None)
    ]


def test_long_page_is_not_truncated(spark):
    html = (
        panel() + "<li><p>bravo</p></li>" * 50_000 + bonus_card_html("home", "Miroir")
    )
    assert sorted_rows(pages.extract_cards(parse(spark, html)), "bonus") == [
        ("miroir",)
    ]


def test_drift_alerts_only_below_80_percent_of_prior_rate(spark):
    def make_daily_captures(day: int, pages_with_card: int):
        htmls = [
            match_page_html(home_cards=["Miroir"] * (n < pages_with_card))
            for n in range(20)
        ]
        return [
            capture(100 * day + n, html, minute=1440 * day)
            for n, html in enumerate(htmls)
        ]

    captures = (
        make_daily_captures(0, 20)
        + make_daily_captures(1, 16)
        + make_daily_captures(9, 20)
        + make_daily_captures(16, 15)
    )
    drift_df = pages.detect_selector_drift(
        pages.parse_pages(create_df(spark, "match_pages", captures))
    )
    assert sorted_rows(
        drift_df.filter("alert"), "kind", "pages_with", "prior_with"
    ) == [("home_card", 15, 20)]


def test_page_classes_load_from_json():
    classes = PageClasses.from_json(
        '{"panel": "board", "team": ["old name", "new name"]}'
    )
    assert (classes.panel, classes.kinds()["new name"], classes.score) == (
        ("board",),
        "team",
        DEFAULT_CLASSES.score,
    )
    assert PageClasses.from_json(classes.to_json()) == classes
    with pytest.raises(ValueError):
        PageClasses(panel=("same",), team=("same",))


class ReferenceHtmlParser(HTMLParser):
    """Slow but simple reference implementation that builds a tree with the standard library parser and traverses it."""

    def __init__(self, html: str):
        super().__init__()
        self.open = [{"tag": "", "children": [], "path": ()}]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        sibling_index = sum(
            child["tag"] not in (None, "style") for child in self.open[-1]["children"]
        )
        node = {
            "tag": tag,
            "children": [],
            "path": (*self.open[-1]["path"], (tag, sibling_index)),
            **dict(reversed(attrs)),
        }
        self.open[-1]["children"].append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node["tag"] == tag]
        del self.open[max(depths, default=len(self.open)) :]

    def handle_data(self, data):
        if self.open[-1]["tag"] not in ("script", "style"):
            self.open[-1]["children"].append(
                {"tag": None, "children": [], "data": data}
            )

    def below(self, node):
        return [
            descendant
            for child in node["children"]
            for descendant in (child, *self.below(child))
        ]

    def text(self, node):
        return re.sub(
            r"\s+",
            " ",
            "".join(descendant.get("data", "") for descendant in self.below(node)),
        ).strip()

    def marked(self):
        return [
            {
                "path": node["path"],
                "text": self.text(node),
                "paragraphs": [
                    self.text(descendant)
                    for descendant in self.below(node)
                    if descendant["tag"] == "p"
                ],
                "icons": [
                    descendant.get("fill")
                    for descendant in self.below(node)
                    if descendant["tag"] == "svg"
                ],
            }
            for node in self.below(self.open[0])
            if node.get("class") == "x"
        ]


def random_markup(rng: Random, depth: int, sloppy: bool) -> str:
    texts = [
        "été ",
        " &amp;&nbsp;",
        "\n",
        "a < b ",
        "<br>",
        "<!-- <p> -->",
        "<svg fill=red />",
        "<style>p{}</style>",
    ]
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(texts + ["</p>", "</div>", "<p>", "<span class=x>"] * sloppy)
    tag = rng.choice(["div", "DIV", "p", "span", "svg"])
    attributes = rng.choice(
        [
            "",
            ' class="x"',
            " CLASS='x' fill='#A>'",
            " class=x",
            ' class="x y"',
            " hidden",
        ]
    )
    inner_html = "".join(
        random_markup(rng, depth - 1, sloppy) for _ in range(rng.randrange(4))
    )
    return f"<{tag}{attributes}>{inner_html}</{tag}>"


def is_one_to_one(pairs: set[tuple]) -> bool:
    return (
        len({left for left, _ in pairs})
        == len({right for _, right in pairs})
        == len(pairs)
    )


def test_random_pages_match_reference_parser(spark):
    rng = Random(5)
    htmls = [random_markup(rng, 5, sloppy=i % 2 == 0) * 2 for i in range(600)]
    captures = create_df(
        spark,
        "match_pages",
        [capture(capture_id, html) for capture_id, html in enumerate(htmls)],
    )
    elements_col = find_elements(
        "html", marked=(("x",), ("parent", "place", "text", "paragraphs", "icons"))
    )["marked"]
    path_pairs = set()
    for row in (
        captures.select("html", elements_col.alias("marked")).toArrow().to_pylist()
    ):
        parent_pairs = set()
        for actual, expected in zip(
            row["marked"], ReferenceHtmlParser(row["html"]).marked(), strict=True
        ):
            parent_pairs.add((actual.pop("parent"), expected["path"][:-1]))
            path_pairs.add((actual.pop("place"), expected.pop("path")))
            assert actual == expected, row["html"]
        assert is_one_to_one(parent_pairs), row["html"]
    assert len(path_pairs) > 100 and is_one_to_one(path_pairs)


def test_malformed_markup_does_not_leak_across_pages_in_a_batch(spark):
    rng = Random(6)
    fragments = [
        "<",
        ">",
        "</",
        "/>",
        "<p",
        "</p>",
        "<div class=x>",
        "</div>",
        "'",
        '"',
        "=",
        "<!--",
        "<script>",
        "é",
    ]
    captures = [
        capture(capture_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for capture_id in range(200)
    ]
    elements_col = find_elements("html", marked=(("x",), tuple(ELEMENT_FIELD_TYPES)))

    def parse_in_batches(batch_size: int):
        with changed_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
        ):
            return sorted_rows(
                create_df(spark, "match_pages", captures).select(
                    "capture_id", F.to_json(elements_col)
                )
            )

    assert parse_in_batches(200) == parse_in_batches(1)
