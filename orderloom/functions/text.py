"""Text cleaning and length checks."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    length,
    lit,
    regexp_replace,
    rtrim,
    when,
)

from orderloom.schema import TEXT_LIMITS

_SEPARATOR = r"([^\p{L}\p{N}])"

# Fast path: nearly all text is already title-cased Latin-1, which a single regex match detects.
_TITLE_CASE_PATTERN = r"\A(?:[A-Z0-9À-ÖØ-Þ][a-z0-9ß-öø-ÿ]*+(?:[ '.-]++|\z))*+\z"


def title_case(text: Column) -> Column:
    """Uppercase the first character of each alphanumeric sequence and lowercase the rest.

    Spark's ``initcap`` only treats spaces as word boundaries, so a space is temporarily inserted
    after each separator: "d'ab-CD" becomes "D'Ab-Cd". Unlike splitting into an array, this
    supports codegen.
    """
    # Lowercasing İ produces a trailing combining dot, which would be treated as a separator.
    normalized = regexp_replace(text, r"(?<=[\p{L}\p{N}])İ", "I")
    spaced = regexp_replace(normalized, _SEPARATOR, "$1 ")
    title_cased = regexp_replace(initcap(spaced), _SEPARATOR + " ", "$1")
    return when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(title_cased)


def has_overlong_text() -> Column:
    """Return whether any text field of an event exceeds its length limit, ignoring trailing spaces. Never null."""
    length_violations = (
        length(rtrim(col_name)) > max_length
        for col_name, max_length in TEXT_LIMITS.items()
    )
    return coalesce(reduce(operator.or_, length_violations), lit(False))
