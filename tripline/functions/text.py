"""Column expressions for program paths, command lines, host names and network addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    decode,
    left,
    lit,
    lower,
    split,
    substring_index,
    translate,
    unbase64,
    when,
)

_BASE64 = r"\A[A-Za-z0-9+/]*+={0,2}\z"
# Valid hex-encoded UTF-16LE: a sequence of non-surrogate code units and high/low surrogate pairs.
_UTF16_UNITS = r"\A(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+\z"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_PRIVATE_NETWORKS = r"\A(?:10|172\.(?:1[6-9]|2\d|3[01])|192\.168)\."


def program_name(path: Column | str) -> Column:
    """Return the lowercased file name of a Windows path (the whole path if it has no backslash)."""
    return lower(substring_index(path, "\\", -1))


def folder_name(path: Column) -> Column:
    """Return the lowercased parent directory of a Windows path, or null if it has no backslash."""
    length = F.length(path) - F.length(substring_index(path, "\\", -1)) - 1
    return when(length >= 0, lower(left(path, length)))


def has_path_part(path: Column | str, *parts: str) -> Column:
    """Return whether any backslash-separated path component exactly matches one of ``parts``."""
    return arrays_overlap(split(path, r"\\"), lit(list(parts)))


def decode_utf16_base64(encoded: Column) -> Column:
    """Decode a PowerShell-style Base64 argument (UTF-16LE), returning null for invalid input.

    Both encodings are validated first because Spark's decoders raise an error on malformed input.
    """
    raw_bytes = unbase64(encoded)
    is_base64 = (F.length(encoded) % 4 == 0) & encoded.rlike(_BASE64)
    return when(
        is_base64,
        when(F.hex(raw_bytes).rlike(_UTF16_UNITS), decode(raw_bytes, "UTF-16LE")),
    )


def ipv4_number(address: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer; null for whitespace-padded, IPv6 or malformed input."""
    octets = split(address, r"\.").cast("array<bigint>")
    number = aggregate(
        octets, lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return when(address.rlike(_IPV4), number)


def host_key(host_name: Column | str) -> Column:
    """Normalize a host name by lowercasing it and removing hyphens and spaces, as formats vary across logs."""
    return translate(lower(host_name), "- ", "")


def is_private_address(address: Column) -> Column:
    """Return whether the string is a private (RFC 1918) IPv4 address."""
    return address.rlike(_PRIVATE_NETWORKS) & address.rlike(_IPV4)
