"""Column expressions over document text.

Everything here is a built-in Spark SQL expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark MLlib's default English stop-word list (StopWordsRemover,
# language "english"), 181 words, in the list's own order.  The Spark jobs
# load the list from MLlib itself; this copy exists for SQL written outside
# Spark (DuckDB cross-checks) and a test keeps the two identical.
DEFAULT_ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's",
    "we're", "they're", "i've", "we've", "you've", "they've", "isn't",
    "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't",
    "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# A token is a maximal run of ASCII word characters after lower-casing; every
# other character (punctuation, accented and non-Latin letters) separates.
ASCII_WORD_RUN = r"[a-z0-9_]+"


def body(text: Column | str = "text") -> Column:
    """Document text with null read as the empty string."""
    return F.coalesce(_col(text), F.lit(""))


def regex_words(text: Column | str = "text") -> Column:
    """Lower-cased maximal runs of ``[a-z0-9_]``, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(body(text)), F.lit(ASCII_WORD_RUN), 0)


def without_words(words: Column | str, stop_words) -> Column:
    """Drop every element found in ``stop_words``; order and repeats stay.

    A literal ``IN`` list longer than ten values is planned as a hash set,
    so the cost per token does not grow with the list.
    """
    stop = list(stop_words)
    if not stop:
        return _col(words)
    return F.filter(_col(words), lambda w: ~w.isin(stop))


def text_preview(text: Column | str = "text", n: int = 100) -> Column:
    """First ``n`` code points of the text, then ``...`` (always appended)."""
    return F.concat(F.substring(body(text), 1, n), F.lit("..."))


def token_preview(words: Column | str, n: int = 10) -> Column:
    """The first ``n`` tokens joined by ``", "``, then ``...``."""
    return F.concat(F.array_join(F.slice(_col(words), 1, n), ", "), F.lit("..."))


def n_chars(text: Column | str = "text") -> Column:
    """Length in Unicode code points (null text counts as empty)."""
    return F.length(body(text))


def is_blank(text: Column | str = "text") -> Column:
    """True for null, empty and whitespace-only text."""
    return F.length(F.regexp_replace(body(text), r"\s+", "")) == 0


def crawl_time(ts: Column | str = "timestamp") -> Column:
    """Parse a crawl time written ``YYYY-MM-DDTHH:MM:SSZ`` or ``YYYY-MM-DD HH:MM:SS``.

    The value is read as UTC whatever the session time zone is. Null,
    empty, other layouts and impossible dates (such as a zero date) give null.
    """
    c = _col(ts)
    well_formed = c.rlike(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z| \d{2}:\d{2}:\d{2})\z")
    canonical = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8), F.lit("+00:00"))
    return F.when(well_formed, F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def normalized_host(host: Column | str = "host") -> Column:
    """Host name trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(_col(host)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
