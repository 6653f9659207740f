"""Detect credentials in text and link their related parts. Runs entirely in the JVM."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from wellfield.llm.staging import stage_dataframe, select_texts


class CredentialPattern(NamedTuple):
    """A regex for one part of a credential. A match is valid only if it also matches ``check``."""

    name: str
    role: str
    strong: bool
    pattern: str
    check: str = ""


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_REGEX = r"[A-Za-z0-9+/_.=-]"

# Patterns for credential parts. Spans with the same start offset are reported in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        True,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}{_VALUE_CHAR_REGEX}+",
        rf"^[A-Za-z_]+{_ASSIGNMENT_REGEX}{_VALUE_CHAR_REGEX}{{6}}",
    ),
    CredentialPattern("access", "identifier", True, r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", True, r"[0-9a-f]{24,}"),
    CredentialPattern(
        "account",
        "identifier",
        False,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|account)_?id){_ASSIGNMENT_REGEX}[\w@.-]{{3,}}",
    ),
    CredentialPattern(
        "phrase",
        "secret",
        False,
        rf"(?i)(?<![a-z])(?:pwd|pass|key|auth){_ASSIGNMENT_REGEX}{_VALUE_CHAR_REGEX}{{4,}}",
    ),
    CredentialPattern(
        "opaque",
        "secret",
        False,
        # A match may start with a slash, but not with the "//" that follows a URL scheme.
        r"(?<![\w+/.-])(?!//(?<=[a-z]\d?://))[A-Za-z0-9+/]{32,}+={0,2}(?![\w+/-])",
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        False,
        r"""(?:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>,;]+""",
    ),
)

# Maps each role to the roles it can be linked to.
COMPLEMENTARY_ROLES = {
    "identifier": ("secret",),
    "secret": ("identifier", "endpoint"),
    "endpoint": ("secret",),
}

# A blank line or a section header such as "[staging]" begins a new scope.
_SECTION_BREAK = CredentialPattern(
    "break", "break", False, r"\n(?:[\t\r\x20]*\n|\[[^\]\n]{1,80}\])"
)


def scan_credentials(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its text that contain credential parts.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and
    ``linked_to``: the roles of complementary parts within ``max_distance`` characters in the same
    scope (paragraph or configuration section). Matches of strong patterns are always reported.
    Usernames, URLs and opaque tokens are harmless on their own and are reported only when linked.
    An opaque token is any run of 32 or more base64 characters with a digit and mixed-case letters.

    Matches of one pattern are leftmost and non-overlapping; spans of different kinds may overlap.
    Null and empty texts have no spans. Links never cross rows, even if they share a ``doc_id``.
    """
    scanned_df = stage_dataframe(_scan(select_texts(docs)))
    parts_df = _parts(scanned_df)
    spans_df = (
        parts_df.join(
            _join_complementary_parts(parts_df, max_distance),
            ["row", "rank", "start"],
            "left",
        )
        .filter("strong OR linked_to IS NOT NULL")
        .groupBy("row")
        .agg(
            expr(
                "sort_array(collect_list(struct(start, rank, kind, end, linked_to))) AS spans"
            )
        )
    )
    span_expr = "struct(s.kind, s.start, s.end, coalesce(s.linked_to, array()))"
    spans_schema = "array<struct<kind: string, start: bigint, end: bigint, linked_to: array<string>>>"
    return scanned_df.join(spans_df, "row", "left").selectExpr(
        "doc_id",
        f"CAST(coalesce(transform(spans, s -> {span_expr}), array()) AS {spans_schema}) AS spans",
    )


def _scan(texts_df: DataFrame) -> DataFrame:
    """Assign row IDs and reduce each text to the lengths of its matches and the gaps around them."""
    matches_df = texts_df.withColumns(
        {rule.name: _extract_matches(rule) for rule in CREDENTIAL_PATTERNS}
    )
    has_multiple_matches = sum(size(rule.name) for rule in CREDENTIAL_PATTERNS) > 1
    matches_df = matches_df.withColumn(
        _SECTION_BREAK.name,
        when(has_multiple_matches, _extract_matches(_SECTION_BREAK)),
    )
    match_metadata = array(
        *(
            _measure_matches(rank, rule)
            for rank, rule in enumerate((*CREDENTIAL_PATTERNS, _SECTION_BREAK))
        )
    )
    return matches_df.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        array_compact(match_metadata).alias("found"),
    )


def _extract_matches(rule: CredentialPattern) -> Column:
    return regexp_extract_all("text", lit(rule.pattern), 0)


def _measure_matches(rank: int, rule: CredentialPattern) -> Column:
    match_metadata = struct(
        lit(rank).alias("rank"),
        lit(rule.name).alias("kind"),
        lit(rule.role).alias("role"),
        lit(rule.strong).alias("strong"),
        transform(split("text", rule.pattern), length).alias("gap"),
        transform(rule.name, length).alias("length"),
        transform(rule.name, lambda match: match.rlike(rule.check)).alias("valid"),
    )
    return when(size(rule.name) > 0, match_metadata)


def _parts(scanned_df: DataFrame) -> DataFrame:
    """Return one row per valid match, with its offsets and scope."""
    end_expr = "sum(gap + length) OVER (PARTITION BY row, rank ORDER BY pos)"
    scope_expr = "count_if(role = 'break') OVER (PARTITION BY row ORDER BY start)"
    return (
        scanned_df.selectExpr("row", "inline(found)")
        .repartition("row")
        .selectExpr("*", "posexplode(arrays_zip(gap, length, valid))")
        .select("row", "rank", "kind", "role", "strong", "pos", "col.*")
        .withColumn("end", expr(end_expr))
        .filter("valid")
        .selectExpr(
            "row", "rank", "kind", "role", "strong", "end - length AS start", "end"
        )
        .withColumn("scope", expr(scope_expr))
        .filter("role != 'break'")
    )


def _join_complementary_parts(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Find each part's complementary roles within ``max_distance``, using a binned range join.

    Offsets are binned by that width, and parts with the same role in a bin are merged into their
    bounding interval. The result is exact, since a part padded by ``max_distance`` cannot fit
    between two of them, and the join stays linear regardless of match density.
    """
    bin_width = max(max_distance, 1)
    role_map = create_map(
        *(
            lit(x)
            for role, complements in COMPLEMENTARY_ROLES.items()
            for x in (role, [*complements])
        )
    )
    bounds_df = (
        parts_df.withColumn(
            "cell",
            expr(f"explode(sequence(start DIV {bin_width}, end DIV {bin_width}))"),
        )
        .groupBy("row", "scope", "cell", col("role").alias("wanted"))
        .agg(F.min("start").alias("low"), F.max("end").alias("high"))
    )
    bins_expr = f"sequence((start - {max_distance}) DIV {bin_width}, (end + {max_distance}) DIV {bin_width})"
    return (
        parts_df.withColumn("wanted", explode(role_map[col("role")]))
        .withColumn("cell", expr(f"explode({bins_expr})"))
        .join(bounds_df, ["row", "scope", "cell", "wanted"])
        .filter(f"low <= end + {max_distance} AND high >= start - {max_distance}")
        .groupBy("row", "rank", "start")
        .agg(expr("sort_array(collect_set(wanted)) AS linked_to"))
    )
