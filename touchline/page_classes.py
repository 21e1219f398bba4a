"""CSS class names used to identify page elements."""

import json
from dataclasses import asdict, dataclass, replace


@dataclass(frozen=True)
class PageClasses:
    """The full ``class`` attribute values that identify each kind of element.

    The site generates these names and changes them when it is rebuilt, so a kind may list several.
    """

    panel: tuple[str, ...] = ("sc-bcXHqe sc-dmctIk gmwvWu jMJMOc",)
    team: tuple[str, ...] = ("sc-dkrFOg sc-hbqYmb gappF ePpVLH",)
    manager: tuple[str, ...] = ("sc-dkrFOg dciwac",)
    score: tuple[str, ...] = ("sc-dkrFOg sc-jTjUTQ dfVVDa ibfwxi",)
    block: tuple[str, ...] = ("sc-bcXHqe drrRfn",)
    home_list: tuple[str, ...] = ("sc-bcXHqe fNHVxg",)
    visitor_list: tuple[str, ...] = ("sc-bcXHqe gFNZhX",)
    home_scorer: tuple[str, ...] = ("sc-bcXHqe gnMozL",)
    visitor_scorer: tuple[str, ...] = ("sc-bcXHqe bIJtk",)
    home_card: tuple[str, ...] = ("sc-bcXHqe fhMvyb",)
    visitor_card: tuple[str, ...] = ("sc-bcXHqe jSNkIw",)
    heading: tuple[str, ...] = ("sc-dkrFOg iKscri",)

    def __post_init__(self) -> None:
        class_name_groups = asdict(self).values()
        if not all(class_name_groups) or len(self.kinds()) != sum(
            map(len, class_name_groups)
        ):
            raise ValueError(
                "Every kind needs a class name, and no class name may be listed twice"
            )

    @classmethod
    def from_json(cls, text: str) -> "PageClasses":
        """Parse ``{"kind": "class"}`` or ``{"kind": ["class", ...]}``; omitted kinds keep their defaults."""
        overrides = json.loads(text).items()
        return cls(
            **{
                kind: (names,) if isinstance(names, str) else tuple(names)
                for kind, names in overrides
            }
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    def kinds(self) -> dict[str, str]:
        """Return a mapping from class value to element kind."""
        return {name: kind for kind, names in asdict(self).items() for name in names}

    def extended(self, kind_by_class: dict[str, str]) -> "PageClasses":
        """Return these classes extended with the given mapping from class value to element kind."""
        classes = self
        for name, kind in sorted(kind_by_class.items()):
            classes = replace(classes, **{kind: (*getattr(classes, kind), name)})
        return classes


DEFAULT_CLASSES = PageClasses()
MATCH_PAGE_KINDS = tuple(kind for kind in asdict(DEFAULT_CLASSES) if kind != "heading")
