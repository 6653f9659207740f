"""Text helpers for SQL literals, recoding, hashing and normalisation."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lower, regexp_replace, trim

from wellfield.functions.segments import apply_arrow_kernel
from wellfield.model import TEXT


def literal(text: str) -> str:
    """Escape and quote ``text`` as an SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Return SQL testing whether ``value`` exactly matches one of ``choices``. Nulls propagate."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def recode(code: str, mapping: Mapping[str, str], default: str) -> str:
    """Return SQL that trims and maps a code, using ``default`` for unknown codes and nulls."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE trim({code}) {cases} ELSE {literal(default)} END"


def fingerprint(text: str) -> str:
    """Return SQL for the SHA-256 hash of the full text. Nulls propagate.

    The hash allows texts of any length to be compared using 32 bytes.
    """
    return f"unhex(sha2({text}, 256))"


def normalise_text(text: str) -> Column:
    """Normalise text to lowercase Unicode NFC, collapsing and trimming whitespace."""
    # Only NFC normalisation needs Python, and ASCII text is already in NFC.
    non_ascii_text = f"if(octet_length({text}) > length({text}), {text}, NULL)"
    normalised = coalesce(
        apply_arrow_kernel(_compose_and_lower, TEXT, non_ascii_text), lower(expr(text))
    )
    return trim(regexp_replace(normalised, "[ \t\n\r\N{NO-BREAK SPACE}]+", " "))


def _compose_and_lower(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalised = [
        unicodedata.normalize("NFC", text).lower()
        for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalised, pa.string()).take(encoded.indices)
