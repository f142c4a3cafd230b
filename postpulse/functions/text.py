"""Column functions that clean post text.

Every function here maps a string ``Column`` to a string ``Column`` with
Spark's built-in expressions only, so cleaning stays inside the JVM, needs no
shuffle and works the same on a batch table and on a stream.

Cleaning order matters and is fixed by :func:`clean_text`:

1. :func:`extract_text` turns markup into plain text with single spaces;
2. :func:`strip_mentions_urls` deletes mentions and links;
3. :func:`repair_encoding` turns each U+FFFD into ``?``.

The result is not idempotent (a second pass can delete more), so it is
applied once.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, and script and style elements with their content.
COMMENT_PATTERN = r"(?s)<!--.*?-->"
SCRIPT_STYLE_PATTERN = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
# <br> and the tags of block elements become a space.
BLOCK_TAG_PATTERN = (
    r"(?i)</?(?:p|div|li|ul|ol|table|tr|td|th|h[1-6]|blockquote|br)"
    r"(?=[\s/>])[^>]*>"
)
# Any other tag: '<', an optional '/' or '!', a letter, up to the next '>'.
# So '<3' is text, not a tag.
OTHER_TAG_PATTERN = r"<[/!]?[A-Za-z][^>]*>"
# Runs of white space, the no-break space included.
WHITESPACE_RUN_PATTERN = r"[\s\u00A0]+"

# The one pattern that removes mentions and links.  Its quirks are kept on
# purpose: the '.' in 'www.' matches any character but a line break, case
# matters, and a link runs to the next space.
MENTION_URL_PATTERN = r"@[A-Za-z0-9_]+|https?://[^ ]+|www.[^ ]+"

REPLACEMENT_CHARACTER = "\ufffd"

# A character reference at the start of a piece: a name, '#' and decimal
# digits, or '#x' and hex digits, then ';'.  Group 1 is what lies between.
_REFERENCE = r"^&([A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);"
# Looked up first: a literal map is searched in key order.
_COMMON_NAMES = ("amp", "quot", "lt", "gt", "nbsp", "apos")


def _named_entities() -> dict[str, str]:
    """HTML named character references that end in ';', by bare name.

    Built from the HTML5 table in Python's standard library.
    """
    return {name[:-1]: text for name, text in html5.items() if name.endswith(";")}


def _sql_text(value: str) -> str:
    """``value`` as a SQL string literal (backslash escapes for the few
    characters a literal cannot hold as they are)."""
    out = []
    for ch in value:
        if ch in ("\\", "'"):
            out.append("\\" + ch)
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def _entity_map_sql() -> str:
    table = _named_entities()
    names = list(_COMMON_NAMES) + sorted(set(table) - set(_COMMON_NAMES))
    keys = ", ".join(f"'{n}'" for n in names)
    values = ", ".join(_sql_text(table[n]) for n in names)
    return f"map_from_arrays(array({keys}), array({values}))"


# One SQL text, parsed once per query and folded into a constant map by the
# optimizer; building it from thousands of separate literals would cost a
# round trip to the JVM per literal.
_ENTITY_MAP_SQL = _entity_map_sql()


def _entity_map() -> Column:
    return F.expr(_ENTITY_MAP_SQL)


def _code_point_text(n: Column) -> Column:
    """The character for code point ``n``; U+FFFD when ``n`` names none."""
    valid = (n >= 1) & (n <= 0x10FFFF) & ~((n >= 0xD800) & (n <= 0xDFFF))
    utf32 = F.unhex(F.lpad(F.hex(n), 8, "0"))
    return F.when(valid, F.decode(utf32, "UTF-32")).otherwise(F.lit(REPLACEMENT_CHARACTER))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Lambda bodies run without code generation, so an expression used twice
    in one would be computed twice."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _reference_text(ref: Column, entities: Column) -> Column:
    """The text a reference stands for (``ref`` without '&' and ';'), or null."""
    def number(start: int, most: int, value) -> Column:
        digits = F.ltrim(F.substring(ref, start, 1 << 30), F.lit("0"))
        return F.when(F.length(digits) <= most, value(digits)).otherwise(0)

    return (F.when(ref == "", F.lit(None).cast("string"))
             .when(F.startswith(ref, F.lit("#x")) | F.startswith(ref, F.lit("#X")),
                   _code_point_text(F.coalesce(number(3, 6, lambda d: F.conv(d, 16, 10).try_cast("int")), F.lit(0))))
             .when(F.startswith(ref, F.lit("#")), _code_point_text(F.coalesce(number(2, 7, lambda d: d.try_cast("int")), F.lit(0))))
             .otherwise(F.try_element_at(entities, ref)))


def _decode_piece(piece: Column, entities: Column) -> Column:
    """Decode a reference at the start of ``piece`` (which starts with '&')."""
    def with_ref(ref: Column) -> Column:
        return _let(_reference_text(ref, entities), lambda text: F.when(
            text.isNull(), piece).otherwise(F.concat(text, F.substring(piece, F.length(ref) + 3, 1 << 30))))
    return _let(F.regexp_extract(piece, _REFERENCE, 1), with_ref)


def decode_entities(text: Column) -> Column:
    """Decode each character reference once: named, ``&#N;`` and ``&#xH;``.

    The text is split before every '&'; each piece that starts with a known
    reference has it replaced.  Unknown names and a '&' without ';' stay, and
    ``&amp;lt;`` gives ``&lt;`` because decoded text is never decoded again.
    """
    entities = _entity_map()
    pieces = F.split(text, "(?=&)", -1)
    decoded = F.transform(pieces, lambda p: F.when(F.startswith(p, F.lit("&")),
                                                   _decode_piece(p, entities)).otherwise(p))
    return F.when(F.instr(text, "&") > 0, F.array_join(decoded, "")).otherwise(text)


def collapse_whitespace(text: Column) -> Column:
    """Turn each run of white space (U+00A0 too) into one space and trim."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN_PATTERN, " "))


def extract_text(text: Column) -> Column:
    """Markup to plain text: the native stand-in for a per-row HTML parser.

    Comments, scripts and styles go with their content; block tags and
    ``<br>`` become a space; other tags are deleted; character references are
    decoded once; white space is collapsed and trimmed.  Text with no '<' or
    '&' skips straight to the white-space step.  Null stays null.
    """
    no_markup = F.regexp_replace(text, COMMENT_PATTERN, "")
    no_markup = F.regexp_replace(no_markup, SCRIPT_STYLE_PATTERN, "")
    no_markup = F.regexp_replace(no_markup, BLOCK_TAG_PATTERN, " ")
    no_markup = F.regexp_replace(no_markup, OTHER_TAG_PATTERN, "")
    with_markup = F.when(F.instr(text, "<") > 0, no_markup).otherwise(text)
    decoded = decode_entities(with_markup)
    has_markup = (F.instr(text, "<") > 0) | (F.instr(text, "&") > 0)
    return collapse_whitespace(F.when(has_markup, decoded).otherwise(text))


def strip_mentions_urls(text: Column) -> Column:
    """Delete every mention and link with the project's single pattern."""
    return F.regexp_replace(text, MENTION_URL_PATTERN, "")


def repair_encoding(text: Column) -> Column:
    """Replace each Unicode replacement character with '?'."""
    return F.regexp_replace(text, REPLACEMENT_CHARACTER, "?")


def clean_text(text: Column) -> Column:
    """extract_text, then strip_mentions_urls, then repair_encoding."""
    return repair_encoding(strip_mentions_urls(extract_text(text)))


def is_kept(cleaned: Column, min_chars: int = 2) -> Column:
    """True for cleaned text of at least ``min_chars`` code points (untrimmed)."""
    return cleaned.isNotNull() & (F.length(cleaned) >= min_chars)
