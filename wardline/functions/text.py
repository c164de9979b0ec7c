"""Text cleaning. "Space" means U+0020 throughout: tabs and no-break spaces are treated as data."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "; "

_MAX_FOLDER_NAME_LENGTH = 100


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def normalise_name(text: Column | str) -> Column:
    """Normalise a name for comparison: trim and lower-case it, preserving accents."""
    return F.lower(trimmed(text))


def normalise_code(text: Column | str) -> Column:
    """Normalise a code for comparison: upper-case it and remove spaces. Return null if empty."""
    return F.upper(empty_to_null(F.replace(text, F.lit(" "), F.lit(""))))


def replace_with_spaces(text: Column | str, characters: str) -> Column:
    """Replace each of the given characters with a space, without collapsing consecutive spaces."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole text matches. Unlike ``$``, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def safe_folder_name(text: Column) -> Column:
    """Return the text if it is a filesystem-safe name, otherwise a slug with a hash suffix."""
    slug = F.left(
        F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), F.lit(_MAX_FOLDER_NAME_LENGTH)
    )
    slug_with_hash = F.concat_ws("~", slug, F.hex(F.xxhash64(text)))
    return F.when(
        is_full_match(text, rf"[\w-]{{1,{_MAX_FOLDER_NAME_LENGTH}}}"), text
    ).otherwise(slug_with_hash)


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none match."""
    return F.coalesce(*[F.when(condition, name) for name, condition in rules.items()])


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules joined by '; ', or an empty string if none match."""
    return F.concat_ws(
        LIST_SEPARATOR, *[F.when(condition, name) for name, condition in rules.items()]
    )
