"""Column expressions for review text: combine, clean, tokenise, filter stop words.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- and two-character runs of ASCII word characters with no ASCII word
# character on either side. Only ASCII letters, digits and '_' count, so "can't"
# becomes "can'" and in "éa" only the "a" goes.
SHORT_WORD_PATTERN = r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{1,2}(?![A-Za-z0-9_])"

# The whitespace characters tokens are split at: space, tab, newline, vertical
# tab, form feed and carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# The standard English stop-word list (181 words), in its usual order.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any",
    "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t",
    "can", "will", "just", "don", "should", "now", "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're",
    "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", "cannot", "could", "here's", "how's", "let's", "ought",
    "that's", "there's", "what's", "when's", "where's", "who's", "why's",
    "would",
)

PRODUCT_URL_PREFIX = "https://www.amazon.com/dp/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def combine_text(summary: Column | str, body: Column | str) -> Column:
    """summary + ' ' + body, null when either side is null (no trimming)."""
    return F.concat(_col(summary), F.lit(" "), _col(body))


def strip_short_words(text: Column | str) -> Column:
    """Delete isolated one- and two-character ASCII word runs; keep all else."""
    return F.regexp_replace(_col(text), SHORT_WORD_PATTERN, "")


def tokenize(text: Column | str) -> Column:
    """Lower-case, split at each whitespace character and drop empty tokens."""
    parts = F.split(F.lower(_col(text)), WHITESPACE_CLASS, -1)
    return F.filter(parts, lambda t: t != "")


def tokenize_keep_empty(text: Column | str) -> Column:
    """Lower-case and split at each whitespace character, keeping empty tokens.

    Empty tokens between separators and at the start stay; trailing ones go, so
    white space alone gives no token. A text of length 0 gives one empty token.
    """
    text = _col(text)
    trimmed = F.regexp_replace(F.lower(text), WHITESPACE_CLASS + r"+\z", "")
    blank = (F.length(text) > 0) & (trimmed == "")
    return F.when(~blank, F.split(trimmed, WHITESPACE_CLASS, -1)).when(blank, F.array().cast("array<string>"))


def remove_stop_words(
    tokens: Column | str, stop_words: tuple[str, ...] | list[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats."""
    words = list(stop_words)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def token_counts(tokens: Column | str) -> Column:
    """The distinct tokens of a list as structs of term and count (long), sorted by term."""

    def runs(ordered: Column) -> Column:
        placed = F.transform(ordered, lambda t, i: F.struct(t.alias("term"), i.alias("start")))
        return F.filter(placed, lambda p: ~p["term"].eqNullSafe(F.get(ordered, p["start"] - 1)))

    def lengths(ordered: Column, firsts: Column) -> Column:
        return F.transform(firsts, lambda p, i: F.struct(
            p["term"].alias("term"),
            (F.coalesce(F.get(firsts, i + 1)["start"], F.size(ordered)) - p["start"]).cast("long").alias("count")))

    # A list of one element names a value inside the lambda, so it is computed once for
    # the row and not for every token.
    ordered = F.array(F.array_sort(_col(tokens)))
    found = F.transform(ordered, lambda o: F.transform(F.array(runs(o)), lambda firsts: lengths(o, firsts))[0])
    return found[0]


def product_url(asin: Column | str, prefix: str = PRODUCT_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), _col(asin))


# A sentence ends after a run of '.', '!' or '?' that whitespace follows.
SENTENCE_BREAK = r"(?<=[.!?])(?=[ \t\n\x0B\f\r])"


def split_sentences(text: Column | str) -> Column:
    """Sentences of a text, trimmed of whitespace, empty ones dropped, in order."""
    pieces = F.split(_col(text), SENTENCE_BREAK, -1)
    trimmed = F.transform(
        pieces,
        lambda s: F.regexp_replace(
            s, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", ""
        ),
    )
    return F.filter(trimmed, lambda s: s != "")
