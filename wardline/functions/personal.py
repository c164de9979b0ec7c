"""Cleaning rules for names, addresses, national insurance numbers, gender and money."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import (
    normalise_code,
    empty_to_null,
    first_matching_rule,
    normalise_name,
    is_full_match,
    replace_with_spaces,
    trimmed,
)

# The agreed gender codes and the spellings that map to them.
GENDER_SPELLINGS = {
    "M": ("m", "male"),
    "F": ("f", "female"),
    "O": ("o", "other"),
    "X": ("x", "unknown"),
}
UNKNOWN_GENDER = "X"

# Placeholders that staff enter for missing values.
NINO_PLACEHOLDER = "UNKNOWN"
ADDRESS_PLACEHOLDER = "NO ADDRESS"

# Regex patterns for a national insurance number and the two halves of a postcode.
NINO_PATTERN = "[A-Z]{2}[0-9]{6}[A-D]"
OUTWARD_CODE = "[A-Za-z]{1,2}[0-9][A-Za-z0-9]?"
INWARD_CODE = "[0-9][A-Za-z]{2}"

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def join_middle_names(second_name: Column, third_name: Column) -> Column:
    """Trim the non-blank names and join them with a space."""
    return empty_to_null(F.concat_ws(" ", trimmed(second_name), trimmed(third_name)))


def is_address_placeholder(line: Column) -> Column:
    """Check whether the line starts with the placeholder, ignoring case and without trimming."""
    return line.rlike(rf"(?i)\A{ADDRESS_PLACEHOLDER}")


def clean_street_line(line: Column) -> Column:
    """Return the first address line, or null if it starts with the placeholder once trimmed."""
    return F.when(~is_address_placeholder(F.trim(line)), line)


def format_address(first_line: Column, other_parts: Sequence[Column]) -> Column:
    """Join the non-blank parts with ', '. Only the result is trimmed, not the individual parts."""
    parts = [clean_street_line(first_line), *other_parts]
    return trimmed(
        F.concat_ws(", ", *[F.when(F.trim(part) != "", part) for part in parts])
    )


def clean_nino(nino: Column) -> Column:
    """Upper-case and remove spaces. The placeholder becomes null; invalid numbers are kept."""
    return F.nullif(normalise_code(nino), F.lit(NINO_PLACEHOLDER))


def valid_nino(nino: Column) -> Column:
    """Return the normalised number if it is well-formed, otherwise null."""
    return F.when(
        is_full_match(normalise_code(nino), NINO_PATTERN), normalise_code(nino)
    )


def postcode_issue(postcode: Column) -> Column:
    """Return 'missing_space' or 'malformed', or null for a well-formed or blank postcode."""
    code = trimmed(postcode)
    return first_matching_rule(
        {
            "missing_space": is_full_match(code, OUTWARD_CODE + INWARD_CODE),
            "malformed": ~is_full_match(code, f"{OUTWARD_CODE} {INWARD_CODE}"),
        }
    )


def parse_gender(gender: Column) -> Column:
    """Return the gender code for a known spelling, otherwise null."""
    return first_matching_rule(
        {
            code: normalise_name(gender).isin(*spellings)
            for code, spellings in GENDER_SPELLINGS.items()
        }
    )


def gender_code(gender: Column) -> Column:
    """Map gender to M, F or O, defaulting to X for any other value, including null."""
    return F.coalesce(parse_gender(gender), F.lit(UNKNOWN_GENDER))


def one_line_note(note: Column) -> Column:
    """Replace each CR, LF and tab in the note with a space, then trim the result."""
    return trimmed(replace_with_spaces(note, "\r\n\t"))


def money(amount: Column) -> Column:
    """Cast the amount to two decimal places. A failed cast raises regardless of ANSI mode."""
    error_message = F.concat(
        F.lit(f"amount does not fit {MONEY_TYPE}: "), amount.cast("string")
    )
    return F.when(
        amount.isNotNull(),
        F.coalesce(amount.try_cast(MONEY_TYPE), F.raise_error(error_message)),
    )
