"""Tokenizers: the way the word counter sees a message.

ASCII tokenizer (the counter's default):

1. every ASCII apostrophe becomes a space, which splits French elisions;
2. the text is split on runs of the six ASCII whitespace characters
   (space, tab, line feed, vertical tab, form feed, carriage return);
3. in each piece every character outside ``A-Z a-z 0-9 _`` is deleted, so
   accented letters vanish (``très`` -> ``trs``) and punctuation joins
   (``peut-être`` -> ``peuttre``);
4. the piece is lower-cased and empty pieces are dropped.

Deleting characters inside a piece never creates or removes whitespace, so
steps 2 and 3 commute: the expressions below delete the unwanted characters
from the whole message with one regular expression and split afterwards.
That is one regex pass per message instead of one per token, and it stays in
whole-stage code generation.

The Unicode tokenizer keeps letters, marks and numbers of any script, applies
Unicode lower-casing and drops pieces that hold no letter or number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate tokens.
SPLIT_PATTERN = r"[ \t\n\x0B\f\r]+"
# Characters deleted by the ASCII tokenizer: all but word characters and the separators.
ASCII_DROP = r"[^A-Za-z0-9_ \t\n\x0B\f\r]+"
# Characters deleted by the Unicode tokenizer: all but letters, marks, numbers, underscore, separators.
UNICODE_DROP = r"[^\p{L}\p{M}\p{N}_ \t\n\x0B\f\r]+"
# A Unicode token must hold at least one letter or number.
UNICODE_KEEP = r"[\p{L}\p{N}]"
# Law of the ASCII tokenizer.
ASCII_TOKEN = r"^[a-z0-9_]+$"


def ascii_tokens(message: Column) -> Column:
    """ARRAY<STRING> of normalized ASCII tokens; empty for NULL or empty text."""
    cleaned = F.lower(F.regexp_replace(F.translate(message, "'", " "), ASCII_DROP, ""))
    return F.filter(F.split(F.coalesce(cleaned, F.lit("")), SPLIT_PATTERN),
                    lambda t: t != F.lit(""))


def unicode_tokens(message: Column) -> Column:
    """ARRAY<STRING> of tokens that keep accented letters (``très`` stays ``très``)."""
    cleaned = F.lower(F.regexp_replace(F.translate(message, "'", " "), UNICODE_DROP, ""))
    return F.filter(F.split(F.coalesce(cleaned, F.lit("")), SPLIT_PATTERN),
                    lambda t: t.rlike(UNICODE_KEEP))


def tokens(message: Column, unicode: bool = False) -> Column:
    return unicode_tokens(message) if unicode else ascii_tokens(message)
