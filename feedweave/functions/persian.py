"""Persian text normalisation as one JVM-side expression.

Steps, in order: zero-width non-joiner -> space; words are maximal runs of
Unicode letters, marks and decimal digits; lower-case; fold digits to ASCII;
fold Arabic and Persian letter variants; delete tatweel, harakat and hamza
above; drop empty words and stop words; join with single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedweave.functions.jalali import ARABIC_INDIC_DIGITS, ASCII_DIGITS, PERSIAN_DIGITS

ZWNJ = "\u200c"
WORD = r"[\p{L}\p{M}\p{Nd}]+"

# Letter folds: alef variants (U+0622, U+0623, U+0625) -> alef U+0627; alef maksura
# U+0649 -> yeh U+064A; teh marbuta U+0629 -> heh U+0647; Persian yeh U+06CC and
# yeh barree U+06D2 -> U+064A; keheh U+06A9 -> kaf U+0643; heh with yeh U+06C0 and
# heh goal U+06C1 -> U+0647.
LETTER_FOLD_FROM = "آأإىةیےکۀہ"
LETTER_FOLD_TO = "ااايهييكهه"
# Deleted marks: tatweel U+0640, harakat U+064B-U+0652, hamza above U+0654.
DELETED = "\u0640" + "".join(chr(c) for c in range(0x064B, 0x0653)) + "\u0654"

FOLD_FROM = PERSIAN_DIGITS + ARABIC_INDIC_DIGITS + LETTER_FOLD_FROM + DELETED
FOLD_TO = ASCII_DIGITS * 2 + LETTER_FOLD_TO

# Default Persian stop words.
DEFAULT_STOPWORDS = ["و", "در", "به", "از", "که", "این", "را", "با", "است", "برای", "آن", "یک", "تا", "بر", "هم"]

# Market keywords tracked by the trend reports: dollar, currency, bitcoin,
# digital currency, gold.
MARKET_KEYWORDS = ["دلار", "ارز", "بیت کوین", "ارز دیجیتال", "طلا"]


def fold_word(word: str) -> str:
    """Python form of the per-word fold, used for parameters such as stop words and keywords."""
    table = {ord(a): b for a, b in zip(FOLD_FROM, FOLD_TO)}
    table.update({ord(c): None for c in FOLD_FROM[len(FOLD_TO):]})
    return word.lower().translate(table)


def fold_text(text: Column) -> Column:
    """Fold digits and letter variants of a column without tokenising it."""
    return F.translate(text, FOLD_FROM, FOLD_TO)


def persian_words(text: Column, stopwords: list[str] | None = None) -> Column:
    """Array of normalised words of `text` (null stays null)."""
    stops = sorted({fold_word(w) for w in (DEFAULT_STOPWORDS if stopwords is None else stopwords)})
    raw = F.regexp_extract_all(F.translate(text, ZWNJ, " "), F.lit(WORD), 0)
    folded = F.transform(raw, lambda w: F.translate(F.lower(w), FOLD_FROM, FOLD_TO))
    stop_array = F.array(*[F.lit(s) for s in stops]) if stops else None
    if stop_array is None:
        return F.filter(folded, lambda w: w != "")
    return F.filter(folded, lambda w: (w != "") & ~F.array_contains(stop_array, w))


def normalize_persian(text: Column, stopwords: list[str] | None = None) -> Column:
    """Normalised text: words joined by single spaces; null stays null."""
    return F.array_join(persian_words(text, stopwords), " ")
