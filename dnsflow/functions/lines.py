"""Positional parsing of resolver log lines.

A resolver line looks like::

    [1772324553] resolverd[20914:2] info: 10.124.27.165 img.obibar.lan. A IN

The counting job reads it by token position, exactly as the resolver's own
log consumers do: trailing U+0020 spaces are removed, the rest is split at
every single space, and empty tokens are kept (so a doubled space shifts the
fields).  Brackets, the level's colon and the name's trailing dot are cut by
position without checking what they are.  Every helper here is a plain
Catalyst expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest accepted epoch second: 9999-12-30 23:59:59 UTC, so that the local
# time keeps a four-digit year in every time zone.
MAX_EPOCH_SECONDS = 253402214399

# Line statuses, in the order the checks are applied.
TOO_FEW_TOKENS = "too_few_tokens"
NOT_INFO = "not_info"
BAD_EPOCH = "bad_epoch"
EMPTY_NAME = "empty_name"
OK = "ok"


def tokens(value: Column) -> Column:
    """Split a line at single spaces after removing trailing spaces.

    A null line counts as an empty line, which has one (empty) token.
    """
    return F.split(F.rtrim(F.coalesce(value, F.lit("")), F.lit(" ")), " ", -1)


def token(t: Column, i: int) -> Column:
    """Zero-based token ``i``; null when the line is shorter."""
    return F.get(t, F.lit(i))


def chop_first_last(s: Column) -> Column:
    """``s`` without its first and last character; ``''`` when too short."""
    n = F.length(s)
    return F.when(n <= 2, F.lit("")).otherwise(s.substr(F.lit(2), n - 2))


def chop_last(s: Column) -> Column:
    """``s`` without its last character; ``''`` for an empty token."""
    n = F.length(s)
    return F.when(n <= 1, F.lit("")).otherwise(s.substr(F.lit(1), n - 1))


def epoch_value(epoch_text: Column) -> Column:
    """Value of the bracketed time text when it is only ASCII digits, else null.

    Digits are checked with ``translate`` (no regular expression), so
    whitespace, signs, a trailing carriage return or non-ASCII digits make
    the epoch invalid; ``try_cast`` turns values beyond 64 bits into null.
    """
    digits_only = (F.length(epoch_text) > 0) & (F.translate(epoch_text, "0123456789", "") == "")
    return F.when(digits_only, epoch_text.try_cast("bigint"))


def valid_epoch(value: Column) -> Column:
    """True when an epoch value lies in 0 .. MAX_EPOCH_SECONDS (never null)."""
    return F.coalesce(value <= F.lit(MAX_EPOCH_SECONDS), F.lit(False))


def epoch_seconds(epoch_text: Column) -> Column:
    """Epoch seconds of the bracketed time text, or null when it is invalid."""
    value = epoch_value(epoch_text)
    return F.when(valid_epoch(value), value)


def ip_version_label(record_type: Column, upper: bool = False) -> Column:
    """Label of a record-type token: ``A`` -> ipv4, ``AAAA`` -> ipv6.

    The counting and ingest jobs write lower-case labels, the shipper job
    upper-case ones.  Any other token, in any case, is returned unchanged.
    """
    v4, v6 = ("IPV4", "IPV6") if upper else ("ipv4", "ipv6")
    return (
        F.when(record_type == "A", F.lit(v4))
        .when(record_type == "AAAA", F.lit(v6))
        .otherwise(record_type)
    )


def line_status(t: Column, epoch: Column) -> Column:
    """First failing check of the counting job.

    ``t`` is the token array and ``epoch`` the ``epoch_value`` of its first
    token, computed once by the caller.
    """
    n = F.size(t)
    t2 = token(t, 2)
    return (
        F.when(n < 3, F.lit(TOO_FEW_TOKENS))
        .when((F.length(t2) == 0) | (chop_last(t2) != "info"), F.lit(NOT_INFO))
        .when(n < 6, F.lit(TOO_FEW_TOKENS))
        .when(~valid_epoch(epoch), F.lit(BAD_EPOCH))
        .when(F.length(token(t, 4)) == 0, F.lit(EMPTY_NAME))
        .otherwise(F.lit(OK))
    )
