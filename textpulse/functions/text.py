"""Text cleaning and tokenization for posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for @mentions, the HTML entities found in feeds, and words. In Spark regexes, \w is [A-Za-z0-9_].
MENTION_PATTERN = r"@\w+"
HTML_ENTITY_PATTERN = "&(lt)?(gt)?(amp)?(quot)?;"
WORD_PATTERN = r"\w+"

# Deleting a match joins the adjacent text, so order matters: '@ab&amp;cd' is 'cd' for classifiers and '' for topics.
CLASSIFIER_PATTERNS = (MENTION_PATTERN, HTML_ENTITY_PATTERN)
TOPIC_PATTERNS = (HTML_ENTITY_PATTERN, MENTION_PATTERN)

# The only non-ASCII letters whose lowercase form contains an ASCII letter.
_CHARS_WITH_ASCII_LOWERCASE = (
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
    "\N{KELVIN SIGN}",
)


def delete_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Delete all matches of each pattern, in order. Nulls are preserved."""

    def remove_matches(regexes: Sequence[str]) -> Column:
        return reduce(
            lambda acc, pattern: F.regexp_replace(acc, pattern, ""), regexes, text
        )

    # Few posts contain an ampersand, and checking for one is far cheaper than running the entity regex.
    non_entity_patterns = [
        pattern for pattern in patterns if pattern != HTML_ENTITY_PATTERN
    ]
    return F.when(text.contains("&"), remove_matches(patterns)).otherwise(
        remove_matches(non_entity_patterns)
    )


def tokenize(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Lowercase the text and return the matches of ``pattern`` in order. Null text returns an empty array.

    The pattern defines a token, including its minimum length: ``\\p{L}{2,}`` keeps accents and drops
    single letters.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def classifier_tokens(text: Column) -> Column:
    """Clean and tokenize text for the sentiment classifiers."""
    return tokenize(delete_patterns(text, CLASSIFIER_PATTERNS))


def topic_tokens(text: Column) -> Column:
    """Clean and tokenize text for topic counting, without removing stop words.

    Every non-ASCII character is a delimiter, even one that lowercases to ASCII.
    """
    text = delete_patterns(text, TOPIC_PATTERNS)
    for letter in _CHARS_WITH_ASCII_LOWERCASE:
        text = F.replace(text, F.lit(letter), F.lit(" "))
    return tokenize(text)


def mentioned_handles(text: Column) -> Column:
    """Extract the distinct handles mentioned in the text, lowercased and without the '@'."""
    mentions = F.array_join(F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 0), "")
    return F.array_distinct(tokenize(mentions))
