"""Tokenizers and text decoding as JVM-side column expressions.

Three tokenizers with different rules are in use, and they are not
interchangeable:

* ``words``        -- lower-case, then maximal runs of ASCII ``[a-z0-9_]``;
                      everything else (including accented letters) separates.
* ``ws_tokens``    -- trailing ASCII whitespace removed, then split at every
                      single ASCII whitespace character, keeping inner empty
                      tokens; a non-empty all-whitespace line has no tokens and
                      the empty line has one empty token.
* ``first_token``  -- the text before the first U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as java.util.regex's \s: space, tab, LF, VT, FF, CR.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"
WORD_RUN = "[a-z0-9_]+"


def words(line: Column) -> Column:
    """Array of lower-case ASCII word runs of ``line`` (empty for null)."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(line), F.lit(WORD_RUN), 0),
        F.array().cast("array<string>"),
    )


def ws_tokens(line: Column) -> Column:
    """Array of tokens from splitting ``line`` at single ASCII whitespace."""
    stripped = F.regexp_replace(line, ASCII_WS + "+\\z", "")
    return (
        F.when(line.isNull(), F.array().cast("array<string>"))
        .when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ASCII_WS))
    )


def first_token(value: Column) -> Column:
    """Text before the first U+0020; the whole value when it has none."""
    return F.substring_index(value, " ", 1)


def only_spaces(value: Column) -> Column:
    """True for a value made of one or more U+0020 and nothing else."""
    return value.rlike("\\A +\\z")


def utf8_text(raw: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))
