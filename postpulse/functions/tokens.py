"""Token columns: the model's word split and the keyword matcher's tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The model splits lower-cased text at each single white-space character
# (space, tab, line feed, carriage return, form feed, vertical tab).
SPLIT_PATTERN = r"[ \t\n\x0B\f\r]"
WHITESPACE = " \t\n\x0b\f\r"

# Keyword matching reads whole tokens: an optional '#' or '@', then letters,
# digits and underscores.
KEYWORD_TOKEN_PATTERN = r"[#@]?[\p{L}\p{N}_]+"


def tokenize(text: Column) -> Column:
    """Lower-case, then split at every single white-space character.

    Empty tokens between adjacent separators and before a leading separator
    are kept, empty tokens after the last other character are dropped: ``""``
    gives ``[""]`` and text of white space only gives ``[]``.  Punctuation
    stays attached.  Null stays null.
    """
    lowered = F.lower(text)
    body = F.rtrim(lowered, F.lit(WHITESPACE))
    split = F.split(body, SPLIT_PATTERN, -1)
    only_space = (F.length(lowered) > 0) & (F.length(body) == 0)
    return F.when(only_space, F.array().cast("array<string>")).otherwise(split)


def tokenize_sql(column_name: str) -> str:
    """The same split as :func:`tokenize`, as a SQL expression text."""
    lowered = f"lower({column_name})"
    ends = "".join(f"\\u{ord(c):04x}" for c in WHITESPACE)
    body = f"trim(TRAILING '{ends}' FROM {lowered})"
    return (
        f"CASE WHEN length({lowered}) > 0 AND length({body}) = 0 "
        f"THEN CAST(array() AS array<string>) "
        f"ELSE split({body}, '{_sql(SPLIT_PATTERN)}', -1) END"
    )


def _sql(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def keyword_tokens(text: Column) -> Column:
    """The lower-cased whole tokens of raw text, in order; null for null."""
    return F.transform(F.regexp_extract_all(text, F.lit(KEYWORD_TOKEN_PATTERN), 0),
                       lambda t: F.lower(t))
