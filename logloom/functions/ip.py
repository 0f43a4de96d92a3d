"""IPv4 address checks and numeric conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Four dot-separated runs of ASCII digits, nothing else.
DOTTED_DIGITS = r"\A[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_FIRST_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[1-9])"

#: The strict order-address check: four decimal octets without leading zeros,
#: the first 1-255 and the rest 0-255.
STRICT_IPV4 = rf"\A{_FIRST_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_dotted_digits(col: Column | str) -> Column:
    """True when the text is four '.'-separated runs of ASCII digits."""
    return F.coalesce(_c(col).rlike(DOTTED_DIGITS), F.lit(False))


def is_strict_ipv4(col: Column | str) -> Column:
    """True when the text passes the strict IPv4 check; false for null."""
    return F.coalesce(_c(col).rlike(STRICT_IPV4), F.lit(False))


def ip_number(col: Column | str) -> Column:
    """Numeric form of a dotted address, folding ``n = (n << 8) | part``.

    For parts up to 255 this is the usual big-endian address number; larger
    parts overlap as the fold dictates.  Null unless the text is four runs of
    digits (or a part does not fit in 64 bits).
    """
    c = _c(col)
    parts = F.split(c, r"\.")
    n = F.lit(0).cast("bigint")
    for i in range(4):
        part = F.get(parts, i).try_cast("bigint")
        n = F.shiftleft(n, 8).bitwiseOR(part)
    return F.when(is_dotted_digits(c), n)
