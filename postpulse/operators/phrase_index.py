"""An inverted index from words to tracked phrases, as one expression of a plan.

Each phrase is listed once, under the word of it that the fewest phrases hold.  The index is a
table of as many slots as phrases, twice over; a word's checksum names its slot.  A post looks
up its own words and checks only the phrases found there, so the time per post depends on the
length of the post, not of the list.  It works the same in batch jobs and streams, without a
join or Python.  Every executor holds the index: a few hundred bytes per phrase.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.tokens import keyword_tokens

SLOT_TYPE = "array<array<struct<word: string, phrase: string, terms: array<array<string>>>>>"
PREFIXES = "#@"


def term_forms(term: str) -> list[str]:
    """Tokens that satisfy a phrase term."""
    if term.startswith("#") or term.startswith("@"):
        return [term]
    return [term, f"#{term}", f"@{term}"]


def build_slots(phrases: list[tuple[str, list[str]]]) -> list[list[dict]]:
    """The slots of the index over ``(phrase, terms)``."""
    words = [sorted({term.lstrip(PREFIXES) for term in terms}) for _, terms in phrases]
    uses = Counter(word for listed in words for word in listed)
    slots: list[list[dict]] = [[] for _ in range(2 * len(phrases))]
    for (phrase, terms), listed in zip(phrases, words, strict=True):
        word = min(listed, key=lambda w: (uses[w], -len(w)))
        slots[zlib.crc32(word.encode()) % len(slots)].append(
            {"word": word, "phrase": phrase, "terms": [term_forms(term) for term in terms]})
    return slots


def matched_phrases(text: Column, phrases: list[tuple[str, list[str]]]) -> Column:
    """The phrases that a raw text matches, as an array; empty for null.

    The tokens are extracted once per row and bound as a lambda variable.
    """
    none = F.array().cast("array<string>")
    if not phrases:
        return none
    slots = build_slots(phrases)
    index = F.from_json(F.lit(json.dumps(slots)), SLOT_TYPE)

    def hits(tokens: Column) -> Column:
        def listed(word: Column) -> Column:
            slot = F.get(index, (F.crc32(word.cast("binary")) % len(slots)).cast("int"))
            return F.filter(slot, lambda entry: (entry["word"] == word) & F.forall(
                entry["terms"], lambda forms: F.arrays_overlap(tokens, forms)))

        words = F.array_distinct(F.transform(tokens, lambda t: F.ltrim(t, F.lit(PREFIXES))))
        return F.transform(F.flatten(F.transform(words, listed)), lambda entry: entry["phrase"])

    found = F.transform(F.array(F.array_distinct(keyword_tokens(text))), hits)
    return F.when(text.isNull(), none).otherwise(F.element_at(found, 1))
