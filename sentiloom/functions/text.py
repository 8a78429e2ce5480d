"""Text cleaning as Spark column expressions.

A post becomes a list of terms in a fixed order of steps::

    normalize_text -> split_words -> drop_mentions -> drop_links -> strip_emoji
    -> strip_hash_marks -> collapse_repeats -> strip_trailing_punct
    -> drop_empty_tokens                                  (= tokenize)
    -> remove_stop_words                                  (= terms)

The order matters: prefix tests run before ``#`` removal, emoji go before runs
collapse, and stop words are matched after collapsing (``will`` reaches the
stop-word test as ``wil`` and stays, ``too`` arrives as ``to`` and goes).

Everything here is a built-in expression evaluated in the JVM; no Python runs
per row.  Array steps use Spark's higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions used by the steps.
# Characters at most U+0020 at either end of the text.
EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Emoji blocks plus the variation selector, the zero-width joiner and the keycap mark.
EMOJI = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{FE0F}\x{200D}\x{20E3}]"
# A run of one Basic Multilingual Plane character; supplementary characters never match.
REPEAT_RUN = r"([\x{0}-\x{FFFF}])\1+"
# A punctuation character followed by whitespace or by the end of the token.
TRAILING_PUNCT = r"\p{P}(?=\s|\z)"

# A '#' at the start or after a blank, then the tag: letters, marks, digits and underscores.
HASHTAG = r"(?<![^\x00-\x20])#([\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*)"

# Upper-case letters whose full lower-case mapping differs from the
# character-by-character one: dotted capital I (full mapping adds a combining
# dot) and capital sigma (full mapping turns a final sigma into U+03C2).
_SIMPLE_LOWER_FROM = "İΣ"
_SIMPLE_LOWER_TO = "iσ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(content) -> Column:
    """Lower-case character by character, then trim chars <= U+0020 at both ends.

    Null text is read as the empty string.  Inner tabs and newlines stay.
    """
    text = F.coalesce(_col(content), F.lit(""))
    lowered = F.lower(F.translate(text, _SIMPLE_LOWER_FROM, _SIMPLE_LOWER_TO))
    return F.regexp_replace(lowered, EDGE_BLANKS, "")


def hashtags(content) -> Column:
    """The distinct hashtags of the normalised text, without ``#``."""
    return F.array_distinct(F.regexp_extract_all(normalize_text(content), F.lit(HASHTAG), 1))


def split_words(text) -> Column:
    """Split on the single space character only; empty tokens are kept."""
    return F.split(_col(text), " ", -1)


def drop_mentions(tokens) -> Column:
    """Drop tokens whose first character is ``@``."""
    return F.filter(_col(tokens), lambda w: ~w.startswith("@"))


def drop_links(tokens) -> Column:
    """Drop tokens that start with ``http``."""
    return F.filter(_col(tokens), lambda w: ~w.startswith("http"))


def strip_emoji(tokens) -> Column:
    """Delete emoji code points inside each token; the token count is unchanged."""
    return F.transform(_col(tokens), lambda w: F.regexp_replace(w, EMOJI, ""))


def strip_hash_marks(tokens) -> Column:
    """Delete every ``#`` inside each token."""
    return F.transform(_col(tokens), lambda w: F.replace(w, F.lit("#"), F.lit("")))


def collapse_repeats(tokens) -> Column:
    """Reduce every run of one repeated BMP character to a single character."""
    return F.transform(_col(tokens), lambda w: F.regexp_replace(w, REPEAT_RUN, "$1"))


def strip_trailing_punct(tokens) -> Column:
    """Delete punctuation that stands before whitespace or at the token's end."""
    return F.transform(_col(tokens), lambda w: F.regexp_replace(w, TRAILING_PUNCT, ""))


def drop_empty_tokens(tokens) -> Column:
    """Drop empty tokens; a row left with none keeps an empty list."""
    return F.filter(_col(tokens), lambda w: w != "")


def tokenize_stepwise(content) -> Column:
    """All cleaning steps, in order, each applied token by token (the definition)."""
    tokens = split_words(normalize_text(content))
    tokens = drop_links(drop_mentions(tokens))
    tokens = strip_emoji(tokens)
    tokens = strip_hash_marks(tokens)
    tokens = collapse_repeats(tokens)
    tokens = strip_trailing_punct(tokens)
    return drop_empty_tokens(tokens)


def _clean_joined(tokens: Column) -> Column:
    """The character-level steps applied once to the tokens joined by single spaces."""
    joined = F.array_join(tokens, " ")
    joined = F.regexp_replace(joined, EMOJI, "")
    joined = F.replace(joined, F.lit("#"), F.lit(""))
    joined = F.regexp_replace(joined, REPEAT_RUN, "$1")
    return F.regexp_replace(joined, TRAILING_PUNCT, "")


def tokenize(content) -> Column:
    """All cleaning steps, in order, from raw content to the cleaned word list.

    Equal to ``tokenize_stepwise`` but cheaper: after the mention and link
    filters (which must see whole tokens) the remaining steps only delete or
    collapse characters, and none of them can touch the space that separates
    tokens: deleted characters are never spaces, a run that crosses a separator
    is a run of spaces (empty tokens, dropped at the end anyway), and a
    separator is whitespace, so punctuation before it counts as "at the end of
    a token" either way.  They therefore run once on the tokens joined by
    spaces, as compiled string expressions, instead of once per token.
    """
    kept = drop_links(drop_mentions(split_words(normalize_text(content))))
    return F.filter(F.split(_clean_joined(kept), " ", -1), lambda w: w != "")


def default_stop_words() -> list[str]:
    """Spark's standard English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def _stop_word_list(stop_words: list[str] | None) -> list[str]:
    return sorted({w.lower() for w in (stop_words if stop_words is not None else default_stop_words())})


def remove_stop_words(tokens, stop_words: list[str] | None = None) -> Column:
    """Remove tokens equal to a stop word, ignoring case; order and repeats stay."""
    words = _stop_word_list(stop_words)
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda w: ~F.lower(w).isin(words))


def terms(content, stop_words: list[str] | None = None) -> Column:
    """Raw content to the terms that are hashed into features.

    The empty-token test and the stop-word test share one filter pass.
    """
    words = _stop_word_list(stop_words)
    kept = drop_links(drop_mentions(split_words(normalize_text(content))))
    pieces = F.split(_clean_joined(kept), " ", -1)
    if not words:
        return F.filter(pieces, lambda w: w != "")
    return F.filter(pieces, lambda w: (w != "") & ~F.lower(w).isin(words))
