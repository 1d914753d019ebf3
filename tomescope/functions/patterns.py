"""Text rules for listing titles, descriptions and aspects.

Every rule is a Java regular expression evaluated by Spark's ``rlike`` and
``regexp_extract``, so it runs inside whole-stage code generation and compiles
once per task.  All rules are case-insensitive and let ``.`` cross line breaks.
``\\d`` and ``\\s`` are the ASCII classes; a word character inside the negation
rules is a Unicode letter, digit or underscore.  Term lists are plain
substring tests: there are no word boundaries unless a rule shows one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

FLAGS = "(?is)"

# Volume words, as written in listing titles and descriptions.
VOL_WORDS = r"(?:vol\.?|vols\.?|volume|volumes)"
# Volume words plus the "Part N" spelling some series use in titles.
VOL_OR_PART_WORDS = r"(?:vol\.?|vols\.?|volume|volumes|part|parts)"
# A whole or decimal volume number.
NUMBER = r"\d+(?:\.\d+)?"
# An ordinal suffix ("1st printing"): a number followed by it is not a volume.
ORDINAL = r"\s*(?:st|nd|rd|th)"
# A word character in the negation rules.
WORD = r"[\p{L}\p{N}_]"

# Issue Number aspect written as a range: "1-26", "1 to 27", "Vol 3-5".
ISSUE_RANGE = rf"^\s*(?:vol\.?\s*)?({NUMBER})\s*(?:-|to)\s*({NUMBER})(?!{ORDINAL})"
# Issue Number aspect holding one bare number.
ISSUE_SINGLE = r"^\s*(\d+(?:\.\d+)?)\s*$"
# Book Title aspect carrying "Vol. N".
BOOK_VOL = rf"vol\.?\s*({NUMBER})"
# Title carrying "Vol N" or "Part N".
TITLE_VOL = rf"{VOL_OR_PART_WORDS}\s*({NUMBER})"
# Title carrying "#N" with one or two digits; a real word boundary follows.
TITLE_HASH = rf"#\s*(\d{{1,2}})(?:\.\d+)?\b(?!{ORDINAL})"
# The same rule with PostgreSQL's reading of "\b" as a backspace character.
TITLE_HASH_COMPAT = rf"#\s*(\d{{1,2}})(?:\.\d+)?\x08(?!{ORDINAL})"
# Title carrying an integer range "Vol a-b", "Part a - Part b".
TITLE_RANGE = rf"{VOL_OR_PART_WORDS}\s*(\d+)\s*-\s*{VOL_OR_PART_WORDS}?\s*(\d+)"
# Description carrying "Vol N" (no "Part").
DESC_VOL = rf"{VOL_WORDS}\s*({NUMBER})"
# A volume range "Vol a-b" / "Volumes a - Vol b" (box-set test, description range).
BOX_RANGE = rf"{VOL_WORDS}\s*(\d+)\s*-\s*{VOL_WORDS}?\s*(\d+)"
# A volume list "Vol 1, 15-16".
COMMA_LIST = rf"{VOL_WORDS}\s*\d+(?:\s*,\s*\d+)+"
# A volume span in a description.
DESC_SPAN = rf"{VOL_WORDS}\s*\d+\s*-\s*\d+"
# A decimal number such as 4.5 or 12.99.
DECIMAL = r"\d+\.\d+"
# A side story written "Vol. 4.5" (the character after "vol" is any one).
SIDE_STORY = r"vol. \d+\.\d+"
# A span that rules out a standalone side story.
SIDE_SPAN = r"(?:vol\.?,?|vols\.?,?|volume|volumes)\s*\d+\s*-\s*\d+"
# Any ASCII digit.
ANY_DIGIT = r"\d"

# Complete-set wording in a title.
SET_WORDS = ("complete set", "full set")
# Merchandise that is not a book; "scale" and "statue" only after a space.
MERCH_TERMS = (
    "manga", "figure", "tapestry", "artbook", "poster", "blanket", "acrylic",
    "t-shirt", "cosplay", "keychain", "sticker", "wall scroll", "phone case",
    "figurine", "diorama", "nendoroid", "figma", " statue", " scale", "prize",
    "bandai",
)
# Special-edition wording in a title ("sign" also covers "signed").
SPECIAL_TERMS = (
    "exclusive", "bonus", "special", "platinum", "collector", "booklet",
    "limited", "fanbook", "signed", "obi", "first print", "first edition",
    "royal", "1st Print", "sign", "signed",
)
# Unit of Sale values that mean several items, then one item.
LOT_TERMS = ("lot", "set", "bundle")
SINGLE_TERMS = ("single", "unit")
# Counterfeit wording in a title.
TITLE_RISK_TERMS = (
    "reprint", "unbranded", "bootleg", "pdf", "ebook", "custom print",
    "reading edition",
)
# Counterfeit wording in a description.
DESC_RISK_TERMS = (
    "reprint", "not original", "loose", "print on demand", "not an official",
    "not official", "not suitable", "fan translated", "fan-translated",
    "not from original", "reading edition",
)
# Conditions that explain a low price.
WORN_TERMS = ("acceptable", "used")
# Negations that cancel the risk wording, up to four words before the term.
TITLE_NEGATION = rf"(?:not|no|never)\s+(?:{WORD}+\s+){{0,4}}(?:reprint|unofficial|bootleg)"
DESC_NEGATION = (
    rf"(?:not|no|never|isn't|isnt|without)\s+(?:{WORD}+\s+){{0,4}}"
    r"(?:reprint|unofficial|fan.?translated|bootleg)"
)

_PLAIN_TERM = re.compile(r"^[\w \-']+$")


def any_term(terms: tuple[str, ...]) -> str:
    """An alternation that matches any of the plain terms as a substring."""
    for term in terms:
        if not _PLAIN_TERM.match(term):
            raise ValueError(f"term needs quoting: {term!r}")
    return "(?:" + "|".join(terms) + ")"


def rule(body: str) -> str:
    """A rule with the case-insensitive, dot-all flags every rule uses."""
    return FLAGS + body


@dataclass(frozen=True)
class RiskRules:
    """Term lists and thresholds of the listing rules; defaults are the rules above."""

    set_words: tuple[str, ...] = SET_WORDS
    merch_terms: tuple[str, ...] = MERCH_TERMS
    special_terms: tuple[str, ...] = SPECIAL_TERMS
    lot_terms: tuple[str, ...] = LOT_TERMS
    single_terms: tuple[str, ...] = SINGLE_TERMS
    title_risk_terms: tuple[str, ...] = TITLE_RISK_TERMS
    desc_risk_terms: tuple[str, ...] = DESC_RISK_TERMS
    worn_terms: tuple[str, ...] = WORN_TERMS
    text_risk_points: int = 70
    boxset_price_points: int = 30
    low_price_points: int = 15
    boxset_unit_price_below: float = 5.0
    low_price_below: float = 10.0
    high_risk_at: int = 50
    # Read "\b" in the hash rule as PostgreSQL does (a backspace), which
    # reproduces the published fact table where the "#N" tier never fires.
    compat_hash: bool = False


DEFAULT_RULES = RiskRules()
