"""Classification of IP address strings."""

from __future__ import annotations

from pyspark.sql import Column

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GROUP = "[0-9a-f]{1,4}"
_LAST_32_BITS = rf"(?:{_GROUP}:{_GROUP}|{_OCTET}(?:\.{_OCTET}){{3}})"

# 10.0.0.0/8, 127.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16.
_PRIVATE_V4 = rf"\A(?:(?:10|127)\.{_OCTET}|172\.(?:1[6-9]|2\d|3[01])|192\.168)\.{_OCTET}\.{_OCTET}\z"

# fc00::/7 and ::1. Assumes the string is a valid IPv6 address.
_PRIVATE_V6 = r"(?i)\A(?:f[cd][0-9a-f]{2}:|[0:]*:(?:0{0,3}1|0\.0\.0\.1)\z)"


def _ipv6_pattern() -> str:
    """Build a regex for the RFC 3986 IPv6 grammar: eight groups, or at most seven around one `::`."""

    def prefix_pattern(max_groups: int) -> str:
        return f"(?:{_GROUP}(?::{_GROUP}){{0,{max_groups - 1}}})?" if max_groups else ""

    def suffix_pattern(num_groups: int) -> str:
        return (
            f"(?:{_GROUP}:){{{num_groups - 2}}}{_LAST_32_BITS}"
            if num_groups >= 2
            else _GROUP * num_groups
        )

    alternatives = [
        suffix_pattern(8),
        *[
            f"{prefix_pattern(7 - num_groups)}::{suffix_pattern(num_groups)}"
            for num_groups in range(8)
        ],
    ]
    return rf"(?i)\A(?:{'|'.join(alternatives)})\z"


def is_internal(address: Column) -> Column:
    """Return whether the address is private or loopback. False if it is malformed, is padded or has a zone ID."""
    return address.rlike(_PRIVATE_V4) | (
        address.rlike(_PRIVATE_V6) & address.rlike(_ipv6_pattern())
    )
