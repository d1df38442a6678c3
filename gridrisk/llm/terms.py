"""Words made of letters and digits, for comparing texts whatever their punctuation."""

from __future__ import annotations

#: ASCII letters in lower case, digits and all bytes beyond ASCII as they are; everything else parts words.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lowered; none for null."""
    return (text or b"").translate(_PLAIN).split()
