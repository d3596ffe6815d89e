"""White-space separated words of whole texts, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters between words: the space and the ASCII controls from tab to carriage return.
WORD_BREAKS = " \t\n\x0b\f\r"
WORD_BREAK_PATTERN = r"[\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """The words in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK_PATTERN), "")


def count_words(text: Column) -> Column:
    """The number of words as a long, without keeping the words; null counts 0."""
    padded = F.concat(F.lit(" "), F.coalesce(text, F.lit("")))
    pieces = F.size(F.split(padded, WORD_BREAK_PATTERN))
    # The pad makes the first piece empty; a trailing break makes the last one empty too.
    ends_open = padded.rlike(r"[\x20\x09-\x0D]\z")
    return (pieces - 1 - ends_open.cast("int")).cast("long")


def without(text: Column, characters: str) -> Column:
    """``text`` with every one of ``characters`` taken out."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text
