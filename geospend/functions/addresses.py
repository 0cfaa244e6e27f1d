"""Address normalization rules that map spelling variants of a place to the same key."""

import functools
import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    str_to_map,
    substring,
    transform,
    translate,
    upper,
    when,
)

from geospend.functions.text import strip_white_space, trim_spaces

# Country spellings that count as domestic.
DOMESTIC_COUNTRIES = ("USA", "US", "UNITED STATES", "UNITED STATES OF AMERICA")

# Secondary unit designators, which start the unit part of a street line.
UNIT_WORDS = ("STE", "SUITE", "UNIT", "APT", "APARTMENT", "BLDG", "BLDNG")

# Postal abbreviations of street suffixes and directionals. Each is a subsequence of the full word.
STREET_ABBREVIATIONS = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "HIGHWAY": "HWY",
    "ROAD": "RD",
    "PLACE": "PL",
    "BOULEVARD": "BLVD",
    "DRIVE": "DR",
    "LANE": "LN",
    "CIRCLE": "CIR",
    "NORTH": "N",
    "SOUTH": "S",
    "EAST": "E",
    "WEST": "W",
}

# Name suffixes that indicate the type of county or county equivalent.
COUNTY_SUFFIXES = (
    "COUNTY",
    "MUNICIPIO",
    "BOROUGH",
    "PARISH",
    "CENSUS AREA",
    "MUNICIPALITY",
    "CITY AND BOROUGH",
    "PLANNING REGION",
    "CITY",
)


def is_domestic(country: Column) -> Column:
    """Check whether a country code or name is domestic. Returns null for null input."""
    # Nearly all values match exactly, so the first check short-circuits the regex.
    normalized = upper(strip_white_space(country))
    return country.isin(*DOMESTIC_COUNTRIES) | normalized.isin(*DOMESTIC_COUNTRIES)


def clean_place(name: Column | str) -> Column:
    """Trim and uppercase a city or state name."""
    return upper(trim_spaces(name))


def clean_zip(zip_code: Column | str) -> Column:
    """Extract the five-character ZIP code from a ZIP+4 value. Short codes are not padded."""
    return substring(trim_spaces(zip_code), 1, 5)


def clean_street(line: Column | str) -> Column:
    """Strip commas, periods and the unit from a street line, and apply postal abbreviations.

    ``12 North Oak Street, Suite 4`` becomes ``12 N OAK ST``. Only the first occurrence of each word
    is abbreviated, so ``5 North North Road`` becomes ``5 N NORTH RD``. Inner spaces are preserved.
    """
    street = replace(replace(clean_place(line), lit(",")), lit("."))
    street = regexp_replace(
        street, rf"(?s)(?:\s+(?:{'|'.join(UNIT_WORDS)})(?!\w)|\s*#).*", ""
    )
    return reverse(
        regexp_replace(reverse(street), *_build_reversed_abbreviation_regex())
    )


def fold_accents(text: Column) -> Column:
    """Strip diacritics from uppercase text using compatibility decomposition (NFKD)."""
    nfkd_map = str_to_map(lit(_build_decomposition_table()), lit("\n"), lit("\t"))
    letters = transform(
        split(text, ""), lambda letter: coalesce(nfkd_map[letter], letter)
    )
    folded = regexp_replace(array_join(letters, ""), r"\p{M}", "")
    return when(text.rlike(r"\P{ASCII}"), folded).otherwise(text)


def county_token(name: Column | str) -> Column:
    """Normalize a county name to an alphanumeric token: ``Doña Ana County`` becomes ``DONAANA``."""
    normalized = translate(fold_accents(strip_white_space(upper(name))), "()", "  ")
    return regexp_replace(
        normalized, rf"(?U)\s(?:{'|'.join(COUNTY_SUFFIXES)})\z|[^A-Z0-9]", ""
    )


def county_key(state: Column | str, county: Column | str) -> Column:
    """Build the ``STATE|TOKEN`` join key for the county gazetteer; null if either part is null."""
    return concat(upper(strip_white_space(state)), lit("|"), county_token(county))


def _build_reversed_abbreviation_regex() -> tuple[str, str]:
    """Build a pattern and replacement that abbreviate all words of a reversed line in one pass.

    Each word's pattern captures the letters of its abbreviation. The line is reversed because
    finding another occurrence of the word would otherwise need an unsupported unbounded lookbehind.
    """
    word_patterns, group_count = [], 0
    for word, abbreviation in STREET_ABBREVIATIONS.items():
        match = re.fullmatch(
            ".*?".join(f"({letter})" for letter in abbreviation) + ".*", word
        )
        positions = {match.start(group + 1) for group in range(len(abbreviation))}
        letters = [
            f"({letter})" if i in positions else letter for i, letter in enumerate(word)
        ]
        word_patterns.append("".join(reversed(letters)).replace(")(", ""))
        group_count += word_patterns[-1].count("(")
    pattern = rf"(?s)(?<!\w)({'|'.join(word_patterns)})(?!\w)(?!.*?(?<!\w)\1(?!\w))"
    return pattern, "".join(f"${group + 2}" for group in range(group_count))


@functools.cache
def _build_decomposition_table() -> str:
    """Build tab-separated pairs of uppercase characters and their NFKD forms that contain ASCII."""
    pairs = []
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFKD", character)
        if character == character.upper() and any(map(str.isascii, decomposed)):
            pairs.append(f"{character}\t{decomposed}")
    return "\n".join(pairs)
