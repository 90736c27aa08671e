"""Licence detection by sentence matching, using only built-in Spark functions.

Text is split into sentences and normalised. Known sentences map to identifiers such as ``gpl:3``
and all others to ``?``. Rules are then applied to the identifier sequence in order. Each consumes
its matches, so the three-clause BSD text doesn't also match the two-clause rule.
Based on German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010).
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import let

# Split at blank lines and at sentence-ending punctuation, except after a known abbreviation.
SENTENCE_BREAK = r"\n[^\p{L}\p{N}\n]*\n|[.!?;](?<!\b(?:v|ver|inc|ltd|co)\.)(?:\s|$)"

# Regex replacements, applied in order, that normalise a lower-cased sentence.
NORMALISATION = (
    (r"©", " copyright "),
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.]", " "),
    (r"(?:\b(?:version|ver|v) *|(?<=gpl)v?)(?=\d)", " "),
    (r" +", " "),
)

# Wording that distinguishes a licence grant from a mere mention of the licence name.
_GRANT = (
    r"(?:\bunder|governed by|covered by|subject to|^license|license identifier) "
    r"(?:the terms (?:and conditions )?of )?(?:(?:\S+ ){1,6}(?:or|and) )??(?:the |an? )?"
)
_PUBLISHER = "as published by the free software foundation"
_VERSION = rf"(?: license)?(?: {_PUBLISHER})?(?: either)?(?: (\d\S*))?"
_COMMONS = r"(?:\bcc|creative commons) (?:by|attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_NO_MORE_CC_MODIFIERS = rf"\b(?!(?:{_NC}|{_SA}|{_ND})\b)"

# Patterns for known sentences in normalised text. A capture group, if any, extracts the version.
SENTENCE_PATTERNS = {
    "denial": r"\b(?:not|never|no longer) (?:\w+ ){0,2}under\b",
    "gpl": rf"{_GRANT}(?:gnu )?(?:general public license(?: gpl)?|gpl)\b{_VERSION}",
    "lgpl": rf"{_GRANT}(?:gnu )?(?:(?:lesser|library) general public license|lgpl)\b{_VERSION}",
    "agpl": rf"{_GRANT}(?:gnu )?(?:affero general public license|agpl)\b{_VERSION}",
    "gfdl": rf"{_GRANT}(?:gnu )?(?:free documentation license|gfdl)\b{_VERSION}",
    "version": r"^(?:either )?(\d\S*) of the license",
    "or_later": r"(?<=\d )(?:of the license )?or (?:at your option )?(?:any )?later",
    "apache": rf"{_GRANT}apache(?: software)?(?= license| \d){_VERSION}",
    "mpl": rf"{_GRANT}(?:mozilla public license|mpl)\b{_VERSION}",
    "epl": rf"{_GRANT}(?:eclipse public license|epl)\b{_VERSION}",
    "mit": rf"{_GRANT}mit(?: style)?(?: license| or | and | copyright|$)",
    "isc": rf"{_GRANT}isc(?: license| copyright|$)",
    "bsd": rf"{_GRANT}(?=(?:\d clause )?bsd\b)(?:bsd ?)?(?:(\d) clause)?",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice (?:\w+ ){0,4}shall be included",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_permission": r"redistribution and use in source and binary forms with or without",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features",
    "bsd_endorsement": r"be used to endorse or promote products",
    "unlicense": r"free and unencumbered software released into the public domain",
    "cc0": r"\bcc0\b|creative commons zero",
    "cc_by": _COMMONS + _NO_MORE_CC_MODIFIERS + _VERSION,
    "cc_by_sa": _COMMONS + _SA + _NO_MORE_CC_MODIFIERS + _VERSION,
    "cc_by_nd": _COMMONS + _ND + _NO_MORE_CC_MODIFIERS + _VERSION,
    "cc_by_nc": _COMMONS + _NC + _NO_MORE_CC_MODIFIERS + _VERSION,
    "cc_by_nc_sa": _COMMONS + _NC + _SA + _NO_MORE_CC_MODIFIERS + _VERSION,
    "cc_by_nc_nd": _COMMONS + _NC + _ND + _NO_MORE_CC_MODIFIERS + _VERSION,
    "public_domain": r"\b(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "reserved": r"\ball rights reserved",
}

# Keyword prefilter: texts and sentences with none of these skip the expensive regex matching.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "reserved",
    "permission",
    "redistribution",
    "advertising",
    "endorse",
    "domain",
    "commons",
    "cc",
    "gpl",
)

# Most to least restrictive. "reserved" is last because any grant overrides "all rights reserved".
CATEGORIES = ("restricted", "copyleft", "permissive", "public_domain", "reserved")

_FINDINGS_TYPE = "array<struct<rank: int, license: string, category: string>>"


class LicenseRule(NamedTuple):
    """A regex over sentence identifiers and the licence it maps to, if any."""

    sequence: str
    license: str | None
    category: str | None = None


def _versions(
    identifier: str, name: str, category: str, *versions: str
) -> list[LicenseRule]:
    """Build one rule per licence version, plus a fallback for a missing or unknown version."""
    versioned_rules = [
        LicenseRule(
            f"{identifier}:{re.escape(version.removesuffix('.0'))}",
            f"{name}-{version}",
            category,
        )
        for version in versions
    ]
    return [*versioned_rules, LicenseRule(rf"{identifier}(?::\S+)?", name, category)]


def _build_gnu_rules(identifier: str, *versions: str) -> list[LicenseRule]:
    """Build rules like ``_versions``, also matching "or later" and next-sentence versions."""
    base_pattern = f"{identifier}(?: version)?"
    *versioned_rules, fallback_rule = _versions(
        base_pattern, identifier.upper(), "copyleft", *versions
    )
    or_later_rules = [
        LicenseRule(f"{ids} or_later", f"{name}-or-later", category)
        for ids, name, category in versioned_rules
    ]
    return [*or_later_rules, *versioned_rules, fallback_rule]


def _build_creative_commons_rules(identifier: str, category: str) -> list[LicenseRule]:
    name = identifier.upper().replace("_", "-")
    return _versions(identifier, name, category, "4.0", "3.0", "2.5", "2.0")


# Allow up to two unknown sentences, such as list numbers, between the clauses of a licence.
_SENTENCE_GAP = r"(?: \?){0,2} "
_BSD = f"bsd_permission{_SENTENCE_GAP}bsd_source{_SENTENCE_GAP}bsd_binary"

RULES = (
    LicenseRule(r"denial [^?\s]+", None),
    LicenseRule(
        f"{_BSD}{_SENTENCE_GAP}bsd_advertising{_SENTENCE_GAP}bsd_endorsement",
        "BSD-4-Clause",
        "permissive",
    ),
    LicenseRule(f"{_BSD}{_SENTENCE_GAP}bsd_endorsement", "BSD-3-Clause", "permissive"),
    LicenseRule(_BSD, "BSD-2-Clause", "permissive"),
    *[
        LicenseRule(f"bsd:{clauses}", f"BSD-{clauses}-Clause", "permissive")
        for clauses in (4, 3, 2)
    ],
    *_versions("bsd", "BSD", "permissive"),
    LicenseRule(f"mit_permission{_SENTENCE_GAP}mit_notice|mit", "MIT", "permissive"),
    LicenseRule("isc_permission|isc", "ISC", "permissive"),
    *_versions("apache", "Apache", "permissive", "2.0", "1.1"),
    *_build_gnu_rules("agpl", "3.0"),
    *_build_gnu_rules("gpl", "3.0", "2.0"),
    *_build_gnu_rules("lgpl", "3.0", "2.1", "2.0"),
    *_build_gnu_rules("gfdl", "1.3", "1.2"),
    *_versions("mpl", "MPL", "copyleft", "2.0", "1.1"),
    *_versions("epl", "EPL", "copyleft", "2.0", "1.0"),
    *_build_creative_commons_rules("cc_by_nc_nd", "restricted"),
    *_build_creative_commons_rules("cc_by_nc_sa", "restricted"),
    *_build_creative_commons_rules("cc_by_nc", "restricted"),
    *_build_creative_commons_rules("cc_by_nd", "restricted"),
    *_build_creative_commons_rules("cc_by_sa", "copyleft"),
    *_build_creative_commons_rules("cc_by", "permissive"),
    LicenseRule("public_domain unlicense", "Unlicense", "public_domain"),
    LicenseRule("(?:public_domain )?cc0", "CC0-1.0", "public_domain"),
    LicenseRule("public_domain", "Public-Domain", "public_domain"),
    LicenseRule("reserved", "All-Rights-Reserved", "reserved"),
)


def scan_licenses(docs: DataFrame, rules: tuple[LicenseRule, ...] = RULES) -> DataFrame:
    """Return ``doc_id``, ``license``, ``category``, ``licenses`` and ``sentence_ids`` for each row.

    ``licenses`` lists all detected licences, sorted by category (most restrictive first) and then
    by name. ``license`` and ``category`` describe the first entry. ``sentence_ids`` lists the known
    sentences in text order. Null, empty or unmatched text yields empty arrays and two nulls. Each
    row is scanned independently and in full, regardless of its id. Other columns are ignored.
    """

    def scan(text: Column) -> Column:
        identifiers = F.flatten(
            F.transform(F.split(text, SENTENCE_BREAK), _identify_statements)
        )
        return F.when(
            _has_license_keyword(text),
            let(identifiers, lambda bound: _apply_license_rules(bound, rules)),
        )

    # Use a generator so the scan is evaluated once per row, however many of its fields are used.
    report = F.explode(F.array(let(F.lower(F.col("text").cast("string")), scan))).alias(
        "report"
    )
    return docs.select("doc_id", report).select(
        "doc_id",
        F.get("report.found.license", 0).alias("license"),
        F.get("report.found.category", 0).alias("category"),
        F.coalesce("report.found.license", F.array()).alias("licenses"),
        F.coalesce("report.known", F.array()).alias("sentence_ids"),
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, LICENSE_KEYWORDS))


def _match_statement(normalised: Column, name: str, pattern: str) -> Column:
    """Return the end position and identifier of a match in a normalised sentence, or null."""
    end = F.regexp_instr(normalised, F.lit(pattern)) + F.length(
        F.regexp_extract(normalised, pattern, 0)
    )
    version = (
        F.regexp_extract(normalised, pattern, 1)
        if re.compile(pattern).groups
        else F.lit("")
    )
    identifier = F.rtrim(F.concat(F.lit(f"{name}:"), version), F.lit(":"))
    return F.when(
        normalised.rlike(pattern), F.struct(end.alias("end"), identifier.alias("id"))
    )


def _identify_statements(sentence: Column) -> Column:
    """Return all identifiers matched in a sentence, ordered by end position, or ``["?"]``."""

    def match_patterns(normalised: Column) -> Column:
        matches = [
            _match_statement(normalised, name, pattern)
            for name, pattern in SENTENCE_PATTERNS.items()
        ]
        return F.sort_array(F.array_compact(F.array(*matches)))["id"]

    normalised = reduce(
        lambda text, rewrite: F.regexp_replace(text, *rewrite), NORMALISATION, sentence
    )
    matched_ids = F.when(
        _has_license_keyword(sentence), let(F.trim(normalised), match_patterns)
    )
    return let(
        matched_ids, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit(["?"]))
    )


def _build_rules_literal(rules: tuple[LicenseRule, ...]) -> Column:
    """Encode the rules as a constant array of each ``pattern`` and its findings (``found``)."""
    records = []
    for sequence, name, category in rules:
        findings = (
            [dict(rank=CATEGORIES.index(category), license=name, category=category)]
            if name
            else []
        )
        records.append({"pattern": rf"(?<!\S)(?:{sequence})(?!\S)", "found": findings})
    schema_ddl = f"array<struct<pattern: string, found: {_FINDINGS_TYPE}>>"
    return F.from_json(F.lit(json.dumps(records)), schema_ddl)


def _apply_license_rules(identifiers: Column, rules: tuple[LicenseRule, ...]) -> Column:
    """Apply the rules in order, each to the identifiers not consumed by earlier rules."""

    def make_state(remaining: Column, findings: Column) -> Column:
        return F.struct(remaining.alias("rest"), findings.alias("found"))

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(state["rest"], rule["pattern"], "-")
        next_state = make_state(remaining, F.array_union(state["found"], rule["found"]))
        return F.when(F.rlike(state["rest"], rule["pattern"]), next_state).otherwise(
            state
        )

    initial_state = make_state(
        F.array_join(identifiers, " "), F.array().cast(_FINDINGS_TYPE)
    )
    findings = F.aggregate(
        _build_rules_literal(rules),
        initial_state,
        apply_rule,
        lambda state: F.sort_array(state["found"]),
    )
    matched_ids = F.array_remove(identifiers, "?")
    return F.when(
        F.size(matched_ids) > 0,
        F.struct(findings.alias("found"), matched_ids.alias("known")),
    )
