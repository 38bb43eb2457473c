"""The domain rule: reduce a raw visit URL to the domain used as a feature.

Everything here is a Column expression, so the rule runs inside the JVM (no
Python worker) and composes with ``F.transform`` over visit arrays.

The rule, in order:

1. every run of lower-case scheme prefixes (``http``, any number of ``s``,
   ``://``) becomes one ``http://``, anywhere in the text;
2. leading and trailing Unicode white space is removed;
3. the text is percent-decoded once as UTF-8; ``+`` and malformed escapes stay
   literal and invalid byte sequences become U+FFFD;
4. unless the text now starts with ``http:`` or ``https:`` (any letter case)
   the domain is null;
5. the authority is taken: after a ``//`` directly following that colon, up to
   the first ``/``, ``?`` or ``#``; without such ``//`` it is ``''``;
6. one leading lower-case ``www.`` is dropped;
7. white space is stripped again.

A null URL, or an authority with an unbalanced ``[`` or ``]``, gives null.
Letter case, user info and port are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping a URL: the same set as
# Python's str.isspace(), i.e. the ASCII controls \t \n \v \f \r and \x1c-\x1f,
# space, NEL, NBSP, OGHAM SPACE MARK, U+2000-U+200A, LINE/PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# Token that stands for a visit whose URL has no domain when counting terms.
# No authority can equal it, because an authority never contains '/'.
INVALID_TOKEN = "/invalid"

_SCHEME_RUN = r"(https*://)+"
_HTTP_SCHEME = r"(?i)^https?:"
_AUTHORITY = r"(?i)^https?:(?://([^/?#]*))?"
_LEADING_WWW = r"^www\."
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (see WHITESPACE_CLASS)."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def is_blank(col: Column) -> Column:
    """True for an empty or white-space-only text; null stays null."""
    return col.rlike(f"^{WHITESPACE_CLASS}*\\z")


def percent_decode(col: Column) -> Column:
    """Decode %XX escapes once as UTF-8, keeping '+' and malformed escapes literal.

    ``url_decode`` treats '+' as a space and fails on a stray '%', so both are
    escaped first; invalid byte sequences decode to U+FFFD.
    """
    escaped = F.regexp_replace(col, _STRAY_PERCENT, "%25")
    escaped = F.replace(escaped, F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(escaped)


def _decoded(url: Column) -> Column:
    """Steps 1-3: collapse schemes, strip, percent-decode (null stays null)."""
    return percent_decode(strip_whitespace(F.regexp_replace(url, _SCHEME_RUN, "http://")))


def _authority(decoded: Column) -> Column:
    """Steps 4-5: the authority of an http(s) text, else null."""
    return F.when(decoded.rlike(_HTTP_SCHEME), F.regexp_extract(decoded, _AUTHORITY, 1))


def _padded_domain(authority: Column) -> Column:
    """Step 6 and the bracket check."""
    unbalanced = (F.instr(authority, "[") > 0) != (F.instr(authority, "]") > 0)
    return F.when(~unbalanced, F.regexp_replace(authority, _LEADING_WWW, ""))


def _domain(authority: Column) -> Column:
    """Steps 6-7 and the bracket check."""
    return strip_whitespace(_padded_domain(authority))


#: Versions of the rule by name, as the steps that follow one another. To try a change,
#: add a version and compare it with the current one before retraining.
RULES = {
    "current": (_decoded, _authority, _domain),
    "padded": (_decoded, _authority, _padded_domain),  # without step 7
}


def domains_of(urls: Column, rule: str = "current") -> Column:
    """Domain of every URL of an array, keeping order, length and nulls.

    The rule runs as chained array transforms, so each step is
    evaluated once per URL: inside a lambda Spark does not share repeated
    subexpressions, and the decoded text is needed several times.
    """
    for step in RULES[rule]:
        urls = F.transform(urls, step)
    return urls


def extract_domain(url: Column | str, rule: str = "current") -> Column:
    """Domain of one raw URL under a version of the domain rule (module docstring)."""
    url = F.col(url) if isinstance(url, str) else url
    return F.element_at(domains_of(F.array(url), rule), 1)


def visit_urls(visits: Column | str) -> Column:
    """The url of each visit, in order, without exploding the row.

    A null visit list stays null and a null visit gives a null element.
    Selecting the nested field first lets columnar scans prune ``timestamp``.
    """
    visits = F.col(visits) if isinstance(visits, str) else visits
    return visits.getField("url")


def visit_domains(visits: Column | str) -> Column:
    """Domain of every visit, keeping order, length, duplicates and nulls."""
    return domains_of(visit_urls(visits))


def url_domains(urls: Column | str) -> Column:
    """Domain of every URL of an array of URLs."""
    urls = F.col(urls) if isinstance(urls, str) else urls
    return domains_of(urls)


def domain_tokens(domains: Column | str) -> Column:
    """Terms for counting: null domains become INVALID_TOKEN, a null bag is empty."""
    domains = F.col(domains) if isinstance(domains, str) else domains
    return F.coalesce(
        F.transform(domains, lambda d: F.coalesce(d, F.lit(INVALID_TOKEN))),
        F.array().cast("array<string>"))


def domain_document(domains: Column | str) -> Column:
    """Domains joined with ', ', skipping nulls; an empty or null bag gives ''."""
    domains = F.col(domains) if isinstance(domains, str) else domains
    return F.coalesce(F.array_join(domains, ", "), F.lit(""))


def map_array(f: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Lift a function of Columns over the elements of an array column; null stays null."""
    return lambda values: F.transform(values, f)
