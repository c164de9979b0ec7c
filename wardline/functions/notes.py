"""Pattern matching on the full text of case notes."""

import re
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character before the @ is enough to count addresses, and keeps the search linear.
_EMAIL = r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# The lookahead on the first character lets the match fail fast at nearly every position.
_PHONE = r"(?=[0+])(?<![0-9])(?:0|\+44)(?: ?[0-9]){10}(?![0-9])"
_WORD_CHARACTER = r"\p{L}\p{Nd}_"


def count_emails(note: Column) -> Column:
    """Count the email addresses in the note."""
    return F.when(note.contains("@"), F.regexp_count(note, F.lit(_EMAIL))).otherwise(0)


def count_phones(note: Column) -> Column:
    """Count UK phone numbers in the note: 0 or +44, then ten digits with optional single spaces."""
    return F.regexp_count(note, F.lit(_PHONE))


def mentions_any(note: Column, terms: Collection[str]) -> Column:
    """Check for a case-insensitive, whole-word match of any term, including across line breaks.

    A substring prefilter on each term's longest word rejects most notes before the slower regex.
    """
    phrases = [term.lower().split() for term in terms]
    prefilter_words = sorted({max(words, key=len) for words in phrases})
    pattern = "|".join(r"[ \t\r\n]++".join(map(re.escape, words)) for words in phrases)
    whole_word_pattern = (
        rf"(?:\A|[^{_WORD_CHARACTER}])(?i:{pattern})(?![{_WORD_CHARACTER}])"
    )
    return reduce(or_, map(F.lower(note).contains, prefilter_words)) & note.rlike(
        whole_word_pattern
    )
