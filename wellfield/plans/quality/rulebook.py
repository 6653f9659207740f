"""The model's editing rules and the config overrides that disable them or lower their severity."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator
from dataclasses import replace

from wellfield import model
from wellfield.functions.text import is_one_of
from wellfield.operators.rules import ReferenceRule, RowRule, Rule, UniqueRule

REQUIRED_COLUMNS = {
    "legal_status": ("rechtsstatus", "rechtskraftdatum"),
    "protection_site": ("typ", "istaltrechtlich", "astatus"),
    "protection_zone": ("typ", "istaltrechtlich", "astatus", "bemerkungen_lang"),
    "legal_document": ("art", "titel", "publiziertab", "rechtsstatus", "textimweb"),
    "protection_sector": ("typ", "bemerkungen_lang"),
    "site_document": ("rechtsvorschrift", "site_id"),
    "zone_document": ("rechtsvorschrift", "zone_id"),
}

KNOWN_KIND_RULE = RowRule(
    kind="value",
    table="legal_document",
    column="titel",
    holds=is_one_of("titel", (*model.DOCUMENT_KINDS, model.UNRESOLVED_KIND)),
)
MUNICIPALITY_NUMBER_RULE = RowRule(
    kind="value",
    table="legal_document",
    column="gemeinde",
    holds="gemeinde BETWEEN 1 AND 9999",
)

RULES: tuple[Rule, ...] = (
    *(
        RowRule(
            kind="required", table=table, column=column, holds=f"{column} IS NOT NULL"
        )
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    RowRule(
        kind="required",
        table="legal_document",
        column="offiziellertitel",
        holds="offiziellertitel IS NOT NULL",
        severity="soft",
    ),
    *(
        UniqueRule(kind="unique", table=table, column="t_id")
        for table in model.MODEL_TABLES
    ),
    UniqueRule(kind="unique", table="legal_document", column="textimweb"),
    UniqueRule(
        kind="unique",
        table="legal_document",
        column="offiziellertitel",
        severity="soft",
    ),
    *(
        ReferenceRule(kind="target", table=table, column=column, other_table=parent)
        for table in model.MODEL_TABLES
        for column, parent in model.FOREIGN_KEYS.get(table, {}).items()
    ),
    *(
        RowRule(
            kind="code_list", table=table, column=column, holds=is_one_of(column, codes)
        )
        for (table, column), codes in model.CODE_LISTS.items()
    ),
    RowRule(
        kind="value",
        table="legal_document",
        column="textimweb",
        holds="startswith(textimweb, 'http')",
        severity="soft",
    ),
    KNOWN_KIND_RULE,
    MUNICIPALITY_NUMBER_RULE,
    # Cantonal zones must be designated S3P. Others need a null designation or the _NULL_ sentinel.
    RowRule(
        kind="condition",
        table="protection_zone",
        column="kantonaletypbezeichnung",
        holds="""
            CASE WHEN contains(typ, 'kantonal')
                 THEN contains(kantonaletypbezeichnung, 'S3P') IS TRUE
                 ELSE contains(kantonaletypbezeichnung, '_NULL_') END""",
    ),
    RowRule(
        kind="condition",
        table="legal_status",
        column="rechtskraftdatum",
        holds=f"rechtsstatus != '{model.IN_FORCE}' OR rechtskraftdatum IS NOT NULL",
    ),
    *(
        ReferenceRule(
            kind="multiplicity",
            table=layer,
            column="t_id",
            other_table=link.name,
            other_column=link.object_column,
        )
        for layer, link in model.LINK_TABLES.items()
    ),
)


def rules_of_kind(kind: str) -> list[Rule]:
    return [rule for rule in RULES if rule.kind == kind]


def parse_enabled_rules(config_toml: str) -> list[Rule]:
    """Apply TOML overrides and return the enabled rules. Unknown keys or values are an error."""
    rules_by_name = {f"{rule.table}.{rule.column}.{rule.kind}": rule for rule in RULES}
    overrides = dict(_flatten_config(tomllib.loads(config_toml)))
    allowed_values = dict.fromkeys(rules_by_name, ("on", "off", "soft")) | {
        "validation": ("on", "off")
    }
    for name, setting in overrides.items():
        if setting not in allowed_values.get(name, ()):
            raise ValueError(f"unknown switch {name} = {setting!r}")
    if overrides.get("validation") == "off":
        return []
    return [
        replace(rule, severity="soft") if overrides.get(name) == "soft" else rule
        for name, rule in rules_by_name.items()
        if overrides.get(name) != "off"
    ]


def _flatten_config(section: dict, prefix: str = "") -> Iterator[tuple[str, object]]:
    for name, value in section.items():
        if isinstance(value, dict):
            yield from _flatten_config(value, f"{prefix}{name}.")
        else:
            yield prefix + name, value
