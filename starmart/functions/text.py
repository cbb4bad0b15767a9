"""Text cleaning expressions.

All functions take a column name or ``Column`` and return a ``Column``. They use only
built-in Spark functions so they stay inside whole-stage code generation, except
``initcap_words`` which needs a higher-order ``transform``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Characters removed by trim: ASCII whitespace, the information separators, NEL, NBSP
# and the Unicode space separators (the same set Python's str.strip() removes).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters after which a new word starts when title-casing, besides whitespace.
WORD_DELIMITERS = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _class_body(chars: str) -> str:
    return "".join("\\" + ch if ch in "[]\\^-" else ch for ch in chars)


_TOKEN_PATTERN = "(?U)[^\\s{d}]+|[\\s{d}]".format(d=_class_body(WORD_DELIMITERS))


def trim_text(c: ColumnLike) -> Column:
    """Strip leading and trailing whitespace, Unicode spaces included; '' stays ''."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def blank_to_null(c: ColumnLike) -> Column:
    """Trim, then turn the empty text into NULL."""
    return F.nullif(trim_text(c), F.lit(""))


_DELIMITER_CLASS = "(?U)([\\s{d}])".format(d=_class_body(WORD_DELIMITERS))


def initcap_words(c: ColumnLike) -> Column:
    """Trim, lower-case, then upper-case the first character of every word.

    A word starts at the beginning of the text or after whitespace or one of
    ``WORD_DELIMITERS``, so ``walk-in`` becomes ``Walk-In`` and ``partner.portal``
    becomes ``Partner.Portal`` (Spark's own ``initcap`` only starts words after a space).
    NULL and '' pass through unchanged.

    Implemented with code-generated string functions only: a space is inserted after every
    delimiter, ``initcap`` capitalises after spaces, and the inserted spaces are removed.
    """
    spaced = F.regexp_replace(trim_text(c), _DELIMITER_CLASS, "$1 ")
    return F.regexp_replace(F.initcap(spaced), _DELIMITER_CLASS + " ", "$1")


def initcap_words_tokenised(c: ColumnLike) -> Column:
    """Same result as ``initcap_words``, by splitting into tokens with a higher-order
    function; kept as an independent statement of the rule for tests."""
    tokens = F.regexp_extract_all(F.lower(trim_text(c)), F.lit(_TOKEN_PATTERN), 0)
    capitalised = F.transform(
        tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))
    )
    return F.array_join(capitalised, "")


def title_case(c: ColumnLike) -> Column:
    """``initcap_words`` with the empty result turned into NULL."""
    return F.nullif(initcap_words(c), F.lit(""))


def upper_code(c: ColumnLike) -> Column:
    """Trim and upper-case, so that case and padding variants of a code group together."""
    return F.upper(trim_text(c))


def normalize_email(c: ColumnLike) -> Column:
    """Trim, remove every inner space and lower-case."""
    return F.lower(F.replace(trim_text(c), F.lit(" "), F.lit("")))


EMAIL_PATTERN = "^{c}+@{c}+\\.{c}+\\z".format(c=f"[^@{_class_body(WHITESPACE)}]")


def email_is_valid(c: ColumnLike) -> Column:
    """True iff the text is ``local@domain.tld`` without whitespace or extra ``@``; NULL gives false."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def match_key(c: ColumnLike) -> Column:
    """Lower-cased, trimmed text: the key used to look spellings up in a vocabulary."""
    return F.lower(trim_text(c))


def vocabulary_map(mapping: Mapping[str, str]) -> Column:
    """A literal map column (variant -> canonical value), folded to a constant by Catalyst."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def invert_vocabulary(groups: Mapping[str, list[str]]) -> dict[str, str]:
    """``{canonical: [variants]}`` to ``{variant: canonical}``."""
    return {variant: canonical for canonical, variants in groups.items() for variant in variants}


def lookup_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Value of ``key`` in a literal mapping, NULL when absent or when ``key`` is NULL."""
    return F.try_element_at(vocabulary_map(mapping), key)


TRUE_SPELLINGS = ("1", "yes", "true")


def normalize_boolean(c: ColumnLike, true_values=TRUE_SPELLINGS) -> Column:
    """True iff the lower-cased trimmed text is one of ``true_values``; anything else is false."""
    return F.coalesce(match_key(c).isin(*true_values), F.lit(False))
