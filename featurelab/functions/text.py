"""Text splitting as column expressions, so tokenising stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters Java's \s matches: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Line breaks: CR LF, a lone CR or a lone LF (CR LF is tried first).
LINE_BREAK = "\\r\\n|\\r|\\n"

# Characters whose lower case differs between per-character and whole-string case mapping:
# capital I with dot above lowers to plain i, capital sigma to the non-final small sigma.
_FULL_MAPPING_FROM = "İΣ"
_SIMPLE_MAPPING_TO = "iσ"


def lower_chars(text: Column) -> Column:
    """Lower-case each character on its own, without context-dependent or multi-character mappings."""
    special = F.lit(False)
    for ch in _FULL_MAPPING_FROM:
        special = special | F.contains(text, F.lit(ch))
    # translate only texts holding one of the two characters; a substring test is far cheaper
    return F.lower(F.when(special, F.translate(text, _FULL_MAPPING_FROM, _SIMPLE_MAPPING_TO)).otherwise(text))


def split_keep_inner(text: Column, pattern: str) -> Column:
    """Split at every match of ``pattern`` keeping inner empty pieces and dropping trailing ones.

    The empty string gives ``[""]``; a string made only of separators gives ``[]``; null gives null.
    """
    trimmed = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    return (
        F.when(trimmed.isNull(), F.lit(None).cast("array<string>"))
        .when((trimmed == "") & (F.length(text) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )


def tokenize(text: Column) -> Column:
    """Lower-case then cut at every single whitespace character (empty inner tokens kept)."""
    return split_keep_inner(lower_chars(text), WHITESPACE_CLASS)


def tokenize_sql(text_col: str) -> str:
    """The same tokenizer as a SQL expression, for SQL-based pipeline stages."""
    special = " OR ".join(f"contains({text_col}, '{ch}')" for ch in _FULL_MAPPING_FROM)
    lowered = (
        f"lower(CASE WHEN {special} THEN translate({text_col}, '{_FULL_MAPPING_FROM}', '{_SIMPLE_MAPPING_TO}') "
        f"ELSE {text_col} END)"
    )
    trimmed = f"regexp_replace({lowered}, '(?:[ \\\\t\\\\n\\\\x0B\\\\f\\\\r])+\\\\z', '')"
    return (
        f"CASE WHEN {text_col} IS NULL THEN CAST(NULL AS ARRAY<STRING>) "
        f"WHEN {trimmed} = '' AND length({text_col}) > 0 THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split({trimmed}, '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]', -1) END"
    )


def terms(text: Column) -> Column:
    """Tokens of :func:`tokenize` without the empty ones."""
    return F.filter(tokenize(text), lambda t: t != "")


def words(text: Column) -> Column:
    """Non-empty pieces between runs of whitespace; case and punctuation kept."""
    return F.filter(F.split(text, WHITESPACE_CLASS + "+", -1), lambda w: w != "")


def lines(text: Column) -> Column:
    """Pieces between line breaks; a final line break adds no empty line, the empty text has none."""
    parts = F.split(text, LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
