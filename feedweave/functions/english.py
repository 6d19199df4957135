"""English prose clean-up and tokenising expressions for the book corpus."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered regex rewrites of the clean-up.  The dot after the title is a regex
# wildcard, so "Mrs " also becomes "Mr ".
TITLE_RULES = [("Mr. ", "Mr "), ("Ms. ", "Ms "), ("Mrs. ", "Mrs ")]
POSSESSIVE_RULES = [("'s", ""), ("`s", "")]
# Characters that become a space: : ; " ' / , _ - — ` “ ”
PUNCTUATION = ":;\"'/,_-—`“”"
SPACING_RULES = [(" +", " "), (r"(\.|!|\?) ", "$1"), (r"^\s", "")]
TILDE_RULE = (r"~[A-Za-z\.\?! ]", "")
CHAPTER_RULE = (r"chapter \d+", "")

SENTENCE_SPLIT = r"\.|!|\?"


def clean_text(text: Column) -> Column:
    """Apply the ordered English clean-up to a column of lines."""
    c = text
    for pattern, repl in TITLE_RULES + POSSESSIVE_RULES:
        c = F.regexp_replace(c, pattern, repl)
    c = F.translate(c, PUNCTUATION, " " * len(PUNCTUATION))
    for pattern, repl in SPACING_RULES + [TILDE_RULE]:
        c = F.regexp_replace(c, pattern, repl)
    return F.regexp_replace(F.lower(c), *CHAPTER_RULE)


def split_sentences(clean: Column) -> Column:
    """Pieces of a clean line split at '.', '!' and '?' (empty pieces included)."""
    return F.split(clean, SENTENCE_SPLIT)


def tokenize(sentence: Column, keep_empty: bool = False) -> Column:
    """Lower-case and split at every white-space character.

    With `keep_empty`, the empty tokens of leading and doubled white space are
    kept (trailing white space yields none), as MLlib's Tokenizer does.
    """
    lowered = F.lower(sentence)
    if keep_empty:
        return F.split(F.regexp_replace(lowered, r"\s+$", ""), r"\s")
    return F.filter(F.split(lowered, r"\s"), lambda t: t != "")
