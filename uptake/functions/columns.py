"""Scalar column functions: times, topics, payloads, tags and patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of a reading's time: UTC, whole seconds, literal T and Z.
TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_TS_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# A release repository tag: epel- and ASCII digits only, case-sensitive.
_RELEASE_TAG = r"\Aepel-([0-9]+)\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_ts(ts) -> Column:
    """UTC time as ``2024-01-02T03:04:05Z``; the fraction is dropped.

    Needs a session in UTC (``uptake.session.prepare``).
    """
    return F.date_format(_c(ts), TS_PATTERN)


def parse_ts(text) -> Column:
    """Event time from ``yyyy-MM-ddTHH:mm:ssZ`` text; NULL when malformed."""
    text = _c(text)
    return F.when(text.rlike(_TS_SHAPE),
                  F.try_to_timestamp(text, F.lit(TS_PATTERN)))


def is_release_tag(repo_tag) -> Column:
    """True for ``epel-`` followed by ASCII digits only; NULL tags are false."""
    return F.coalesce(_c(repo_tag).rlike(_RELEASE_TAG), F.lit(False))


def release_version(repo_tag) -> Column:
    """The digits after ``epel-`` as text (``08`` stays ``08``); else NULL."""
    return F.nullif(F.regexp_extract(_c(repo_tag), _RELEASE_TAG, 1), F.lit(""))


def target_pattern(query="query", org="org") -> Column:
    """A target's match pattern: its query, or its org when that is NULL or empty."""
    return F.coalesce(F.nullif(_c(query), F.lit("")), _c(org))


def like_pattern(pattern) -> Column:
    """Upper-cased LIKE pattern in which a backslash is an ordinary character.

    Spark's LIKE treats a backslash as its escape character, so each one is
    doubled; ``%`` and ``_`` keep their wildcard meaning.
    """
    return F.upper(F.replace(_c(pattern), F.lit("\\"), F.lit("\\\\")))


def regex_is_valid(pattern) -> Column:
    """True when ``pattern`` compiles as a Java regular expression.

    The check runs in the JVM through ``try_reflect``; a NULL pattern is
    not valid.
    """
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                               F.lit("compile"), F.concat(F.lit("(?iu)"), _c(pattern)))
    return F.coalesce(compiled.isNotNull(), F.lit(False))


def regex_search(text, pattern) -> Column:
    """Case-insensitive (Unicode), unanchored regular-expression search."""
    return F.call_function("regexp_like", _c(text),
                           F.concat(F.lit("(?iu)"), _c(pattern)))


# Topic of each source's readings; ``{v}`` is the EPEL release or ``all``.
TOPIC_TEMPLATES = {
    "dockerhub": ("stats/usage/dockerhub/", "org", "/", "name"),
    "vagrantup": ("stats/usage/vagrantup/", "org", "/", "name"),
    "epel": ("stats/usage/epel/", "org", "/", "version"),
    "github": ("stats/social/github/", "org", "/", "name"),
    "reddit": ("stats/social/reddit/", "name"),
    "distrowatch": ("stats/social/distrowatch/", "org"),
    "mattermost": ("stats/social/", "name"),
}


def _fill(parts, cols) -> Column:
    pieces = [F.lit(p) if i % 2 == 0 else _c(cols.get(p, p))
              for i, p in enumerate(parts)]
    return F.concat(*pieces)


def topic_for(source, org="org", name="name", version=None) -> Column:
    """The message topic of a reading, text as is (a NULL level gives NULL).

    ``version`` names the EPEL release column; it defaults to ``all``.
    """
    cols = {"org": org, "name": name,
            "version": version if version is not None else F.lit("all")}
    src = _c(source)
    expr = None
    for key, parts in TOPIC_TEMPLATES.items():
        branch = _fill(parts, cols)
        expr = (F.when(src == key, branch) if expr is None
                else expr.when(src == key, branch))
    return expr


def topic_of(source: str, org="org", name="name", version=None) -> Column:
    """``topic_for`` for a source known in advance."""
    cols = {"org": org, "name": name,
            "version": version if version is not None else F.lit("all")}
    return _fill(TOPIC_TEMPLATES[source], cols)


def encode_payload(counters: list[str], ts) -> Column:
    """Flat JSON of the counters and ``ts``; NULL counters are left out."""
    return F.to_json(F.struct(*[_c(c).alias(c) for c in counters],
                              format_ts(ts).alias("ts")))


def _exp_to_plain(s: str) -> str:
    """SQL text turning scientific ``s`` (``-1.25e-07``) into plain notation."""
    sign = f"if(startswith({s}, '-'), '-', '')"
    digits = (f"regexp_replace(replace(regexp_extract({s}, "
              f"'^-?([0-9.]+)e', 1), '.', ''), '0+$', '')")
    exp = f"cast(regexp_extract({s}, 'e([-+][0-9]+)$', 1) as int)"
    d = f"if({digits} = '', '0', {digits})"
    return (
        f"concat({sign}, case "
        f"when {exp} < 0 then concat('0.', repeat('0', -{exp} - 1), {d}) "
        f"when length({d}) <= {exp} + 1 then concat({d}, repeat('0', {exp} + 1 - length({d}))) "
        f"else concat(substring({d}, 1, {exp} + 1), '.', substring({d}, {exp} + 2)) end)")


def number_text_sql(x: str) -> str:
    """SQL text printing double ``x`` without exponent.

    A whole number prints as plain digits; any other value as the shortest
    decimal that reads back to the same double.  The shortest precision is
    found by trying 1 to 17 significant digits, all in the JVM.
    """
    tries = [f"format_string('%.{p - 1}e', {x})" for p in range(1, 18)]
    shortest = "coalesce(" + ", ".join(
        f"if(cast({t} as double) = {x}, {t}, null)" for t in tries) + ")"
    # Exact up to 2^63; a cast to decimal would print the shortest digits, filled up with zeros.
    whole = (f"if(abs({x}) < 9223372036854775807D, cast(cast({x} as bigint) as string), "
             f"cast(cast({x} as decimal(38,0)) as string))")
    small = f"cast(cast({x} as bigint) as string)"
    # Counters are whole and far below 1e15: they take the first, cheap branch.
    return (f"case when abs({x}) < 1e15 and {x} = cast(cast({x} as bigint) as double) "
            f"then {small} "
            f"when {x} = round({x}, 0) and abs({x}) < 1e37 then {whole} "
            f"else {_exp_to_plain(shortest)} end")
