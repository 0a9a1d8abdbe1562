"""Extract franchise names from game titles."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_LATIN_LETTER = r"[\p{L}&&[^\p{IsLatin}]]"
# Suffixes that mark a reissue or a bundle.
_REISSUE = "anthology|bundle|collection|deluxe|(?:double|triple|twin) pack|hd|remake|remaster|remastered|trilogy"
# Common edition names.
_EDITION = (
    r"(?:\d+(?:st|nd|rd|th) )?anniversary|collector'?s|complete|definitive|deluxe|game of the year|gold|goty"
    "|legendary|limited|platinum|premium|special|standard|ultimate"
)
# Arabic numerals, years and Roman numerals up to 39, with an optional prefix such as "Part".
_SEQUEL = (
    r"(?:(?:part|episode|vol\.?|volume) )?(?:\d{1,4}|(?=[ivx])x{0,3}(?:ix|iv|v?i{0,3}))"
)

# Remove trademark symbols and normalize whitespace.
_CLEANUP_RULES = ((r"[™®©]", ""), (r"[\h\v]++", " "), (r"^ | $", ""))
# Applied in order. No pattern can remove the first word, so a name always remains. Each starts with a
# lookahead for its possible first characters, so matching fails fast at most positions in a title.
_SUFFIX_PATTERNS = (
    # A subtitle, bracketed text or the additional titles in a bundle.
    r"(?=[ :(\[])(?<=\S)(?: ?: | [-–—+/] | ?[(\[]).*",
    # A common edition name, then any combination of sequel numbers and reissue suffixes.
    rf"(?=[, ])(?i)(?<=\S),? (?:{_EDITION}) edition\b.*",
    rf"(?=[, ])(?i)(?<=\S),? (?:{_REISSUE}|{_SEQUEL})(?:(?:,| &| and)? (?:{_REISSUE}|{_SEQUEL})(?![^ ,]))*+$",
)

_ACCENTED = [
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if not unicodedata.is_normalized("NFD", letter)
]


def franchise_name(title: Column) -> Column:
    """Strip unambiguous subtitle, edition, reissue and sequel suffixes from a title."""
    cleaned = title
    for pattern, replacement in _CLEANUP_RULES:
        cleaned = F.regexp_replace(cleaned, pattern, replacement)
    is_clean = title.rlike(r"^(?! )[ -~]*+(?<! )\z") & ~title.contains("  ")
    title = F.when(is_clean, title).otherwise(cleaned)
    for pattern in _SUFFIX_PATTERNS:
        title = F.regexp_replace(title, pattern, "")
    return title


def candidate_base_names(title: Column, franchise: Column) -> Column:
    """Return candidate base names for a title and its `franchise_name`, to be validated against other titles.

    Candidates are the word prefixes of an edition title, the words before an embedded number, and the
    parenthesized Latin name following a name in another script.
    """

    def extract_if(text: Column, pattern: str, condition: Column) -> Column:
        return F.when(~condition, "").otherwise(F.regexp_extract(text, pattern, 1))

    is_edition = franchise.rlike(" (?i)edition")
    words = F.split(extract_if(franchise, r"(?i)^([^,]+?) edition\b", is_edition), " ")
    prefixes = F.transform(
        words, lambda _, index: F.array_join(F.slice(words, 1, index + 1), " ")
    )
    other_candidates = F.array(
        extract_if(
            franchise, r"(?i)^(.+?),(?: [^,]*)? edition\b", franchise.contains(",")
        ),
        F.regexp_extract(franchise, rf"(?i)^(.+?),? {_SEQUEL},? ", 1),
        extract_if(
            title,
            rf"^(?=[^(]*?{_NON_LATIN_LETTER})[^(]++\((\p{{IsLatin}}[^(),]*+)\)",
            title.contains("("),
        ),
    )
    return F.array_remove(F.concat(prefixes, other_candidates), "")


def match_key(name: Column) -> Column:
    """Build a lowercase match key without Latin accents, spaces, punctuation or a leading "The".

    Falls back to the original name if the key would be empty.
    """
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED
    )
    lowercased = F.lower(name)
    is_ascii = F.octet_length(name) == F.length(name)
    unaccented = F.when(is_ascii, lowercased).otherwise(
        F.translate(lowercased, "".join(_ACCENTED), base_letters)
    )
    key = F.regexp_replace(unaccented, r"^the |[\x{300}-\x{36F}\p{P}\p{Z}]+", "")
    return F.coalesce(F.nullif(key, F.lit("")), name)
