"""Deterministic identifiers computed inside Spark (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 URL namespace, as hex (6ba7b811-9dad-11d1-80b4-00c04fd430c8).
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def uuid5_url(name: Column) -> Column:
    """Name-based UUID version 5 in the URL namespace, as lower-case text.

    SHA-1 over namespace bytes + UTF-8 name; the version nibble becomes 5 and
    the variant bits 10, then the first 16 bytes are printed 8-4-4-4-12.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    hex32 = F.substring(digest, 1, 32)
    version = F.concat(F.lit("5"), F.substring(hex32, 14, 3))
    variant_nibble = F.lower(
        F.conv((F.conv(F.substring(hex32, 17, 1), 16, 10).cast("int").bitwiseAND(3) + 8).cast("string"), 10, 16)
    )
    clock = F.concat(variant_nibble, F.substring(hex32, 18, 3))
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        version,
        clock,
        F.substring(hex32, 21, 12),
    )


def sha256_hex(*parts: Column, sep: str = "|") -> Column:
    """Lower-case SHA-256 hex of the parts joined by ``sep`` (null if any part is null)."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(part)
    return F.sha2(F.concat(*pieces), 256)


def surrogate_key(*parts: Column) -> Column:
    """A 60-bit non-negative bigint from SHA-256 of the parts.

    Any task can compute it without coordination, unlike a global sequence.
    """
    return F.conv(F.substring(sha256_hex(*parts), 1, 15), 16, 10).cast("bigint")
