"""Parse Russian addresses and descriptions, and normalize them into match keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthroll.functions.parsing import text_or_null

# Abbreviations that mark address components.
STREET_MARKERS = ("ул", "пер", "пр-кт", "мкр", "наб", "б-р")
HOUSE_MARKER = "д"
BLOCK_MARKER = "к"

# Unabbreviated forms of the markers, followed by settlement types.
STREET_WORDS = ("улица", "переулок", "проспект", "микрорайон", "набережная", "бульвар")
HOUSE_WORD = "дом"
SETTLEMENT_WORDS = ("город", "г", "посёлок", "пос", "село", "с", "деревня")

# Latin homoglyphs of Cyrillic letters (in upper or lower case), and Cyrillic letters that often lose their diacritics.
_CONFUSABLE_LETTERS = "abcehkmoptxyёй"
_CANONICAL_LETTERS = "авсенкмортхуеи"
_LETTER_TRANSLATION = str.maketrans(_CONFUSABLE_LETTERS, _CANONICAL_LETTERS)


def _case_insensitive_pattern(text: str) -> str:
    return "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in text
    )


def _address_part_pattern(markers: Iterable[str]) -> str:
    """Build a regex for a comma-delimited component: group 1 is the marker, group 2 the text after the dot."""
    return rf"(?:\A|,) *+({'|'.join(map(_case_insensitive_pattern, markers))}) *+\.([^,]*+)"


def parse_address(address: Column) -> dict[str, Column]:
    """Extract ``street_type``, ``street_name``, ``house_number`` and ``block``; null where the marker is missing."""

    def extract_component(markers: Iterable[str], group: int) -> Column:
        return text_or_null(
            F.regexp_extract(address, _address_part_pattern(markers), group)
        )

    return {
        "street_type": F.lower(extract_component(STREET_MARKERS, 1)),
        "street_name": extract_component(STREET_MARKERS, 2),
        "house_number": extract_component([HOUSE_MARKER], 2),
        "block": extract_component([BLOCK_MARKER], 2),
    }


def address_key(address: Column) -> Column:
    """Lowercase the address and keep only letters, digits and slashes. Return null if nothing remains."""
    return _to_match_key(F.lower(address))


def extract_year_built(description: Column) -> Column:
    """Extract the year from the first "built in NNNN" phrase, or return an empty string if there is no match."""
    return F.regexp_extract(
        description,
        f"{_case_insensitive_pattern('построен в')} ([0-9]{{4}}) {_case_insensitive_pattern('году')}",
        1,
    )


def _normalize_letters(text: Column) -> Column:
    return F.regexp_replace(
        F.translate(F.lower(text), _CONFUSABLE_LETTERS, _CANONICAL_LETTERS),
        r"\p{M}+",
        "",
    )


def _to_match_key(text: Column) -> Column:
    return F.nullif(F.regexp_replace(text, r"[^\p{L}0-9/]+", ""), F.lit(""))


def _whole_word_pattern(words: Iterable[str]) -> str:
    """Build a regex matching any of the whole words in text normalized by ``_normalize_letters``."""
    alternatives = "|".join(words).translate(_LETTER_TRANSLATION)
    return rf"(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"


def normalize_name(name: Column) -> Column:
    """Normalize case and homoglyphs in a region or locality name, and strip punctuation and any settlement prefix."""
    return _to_match_key(
        F.regexp_replace(
            _normalize_letters(name), rf"\A{_whole_word_pattern(SETTLEMENT_WORDS)}", ""
        )
    )


def normalize_address(address: Column) -> Column:
    """Split a structured or free-form address into ``[street, number]``, normalized as in ``normalize_name``.

    The number includes any block and is omitted if not found. A leading settlement component is dropped.
    """
    noise_pattern = rf"\A{_whole_word_pattern(SETTLEMENT_WORDS)}[^,]*+,|{_whole_word_pattern((*STREET_MARKERS, *STREET_WORDS))}|\|"
    house_marker_pattern = (
        rf"{_whole_word_pattern((HOUSE_MARKER, HOUSE_WORD))}[. ]*+(?=[0-9])"
    )
    # The house number starts at its marker or, if there is none, at the first digit that follows a word.
    street_pattern = (
        rf"(?s)\A(?:(.*?){house_marker_pattern}|(.*?\p{{L}})[ ,.]++(?=[0-9]))"
    )
    delimited = F.regexp_replace(
        F.regexp_replace(_normalize_letters(address), noise_pattern, ""),
        street_pattern,
        "$1$2|",
    )
    return F.split(F.regexp_replace(delimited, r"[^\p{L}0-9/|]+", ""), r"\|")


def extract_street_type(address: Column) -> Column:
    """Return the street type's abbreviation, matching either its short or full form; null if there is no match."""
    variants = [*STREET_MARKERS, *STREET_WORDS]
    normalized_variants = [
        variant.translate(_LETTER_TRANSLATION) for variant in variants
    ]
    matched_variant = F.regexp_extract(
        _normalize_letters(address), _whole_word_pattern(variants), 0
    )
    return F.try_element_at(
        F.map_from_arrays(F.lit(normalized_variants), F.lit([*STREET_MARKERS] * 2)),
        matched_variant,
    )
