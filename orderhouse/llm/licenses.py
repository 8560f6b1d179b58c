"""License detection by sentence matching (based on German, Manabe and Inoue, 2010).

Text is split into sentences. Each is normalised and mapped to the ids of the known license
sentences it contains, or to an unknown marker. A license matches if its rule, an ordered list of
ids, occurs in that sequence. Only column expressions are used, so there is no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseRule(NamedTuple):
    """A license and the ordered sentence ids (``sentences``) that identify it."""

    license: str
    category: str
    sentences: str


_GRANT = (
    "(?<!not )(?<!no longer )(?:licensed|released|distributed|published|available|modify it) under "
    "(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
)
_GNU_NAMES = {
    "GPL": "(?:gnu )?(?:general public license(?: gpl)?|gpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
    "AGPL": "(?:gnu )?(?:affero general public license(?: agpl)?|agpl)",
}
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_CREATIVE_COMMONS_TERMS = {
    "BY": "(?:cc by|creative commons (?:attribution|by))",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}


def _normalise_version(version: str) -> str:
    """Return a regex for the normalised version, where 2.0 becomes ``2`` and 2.1 becomes ``2_1``."""
    return f" (?:version )?{version.removesuffix('.0').replace('.', '_')}"


def _build_named_licenses() -> list[tuple[str, str, str]]:
    """Return the SPDX id, category and name regex of each license that can be declared by name.

    Longer names are listed before their prefixes. Unversioned names map to unversioned ids.
    """
    licenses = [
        ("MIT", "permissive", "mit(?: license)?"),
        ("ISC", "permissive", "isc(?: license)?"),
        (
            "Apache-2.0",
            "permissive",
            "apache(?: software)?(?: license)?" + _normalise_version("2.0"),
        ),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
        ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
        (
            "BSL-1.0",
            "permissive",
            "(?:boost software license|bsl)" + _normalise_version("1.0"),
        ),
        (
            "MPL-2.0",
            "copyleft",
            "(?:mozilla public license|mpl)" + _normalise_version("2.0"),
        ),
        (
            "EPL-2.0",
            "copyleft",
            "(?:eclipse public license|epl)" + _normalise_version("2.0"),
        ),
        ("CC0-1.0", "public_domain", "(?:creative commons (?:cc0|zero)|cc0)"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    for family, pattern in _GNU_NAMES.items():
        for version in _GNU_VERSIONS[family]:
            licenses.append(
                (
                    f"{family}-{version}",
                    "copyleft",
                    pattern + publisher + _normalise_version(version),
                )
            )
        licenses.append((family, "copyleft", pattern))
    for terms in ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-ND", "BY-SA", "BY"):
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(terms, "restricted")
        pattern = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            licenses.append(
                (
                    f"CC-{terms}-{version}",
                    category,
                    pattern + _normalise_version(version),
                )
            )
        licenses.append((f"CC-{terms}", category, pattern))
    return licenses


_NAMED_LICENSES = _build_named_licenses()
_DECLARATION_PREFIX = (
    f"(?:{_GRANT}|spdx license identifier |subject to the terms of the )"
)

# Distinctive phrases from full license texts, in normalised form.
_CLAUSES = {
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "KEEP_NOTICE": "the above copyright notice and this permission notice shall be included",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "NO_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "AS_IS": "(?:the|this) software is provided (?:by [a-z0-9 ]{1,200}? )?as is",
    "UNENCUMBERED": "this is free and unencumbered software released into the public domain",
    "DEDICATION": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "APACHE_TITLE": "apache license version 2 january 2004",
    "APACHE_TERMS": "terms and conditions for use reproduction and distribution",
    "GPL_2_TITLE": "gnu general public license version 2 june 1991",
    "GPL_3_TITLE": "gnu general public license version 3 29 june 2007",
    "VERBATIM_COPIES": "everyone is permitted to copy and distribute verbatim copies",
    "RIGHTS_RESERVED": "all rights reserved",
}
# Prefilter: every known sentence contains one of these, so text without any can be skipped.
_LICENSE_KEYWORDS = "under|licen|terms|permi|notice|redistr|advertising|endorse|provided|domain|reserved"

_BSD = "BSD_GRANT BSD_SOURCE BSD_BINARY"
RULES = (
    *(
        LicenseRule(spdx, category, f"UNDER_{spdx}")
        for spdx, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("MIT", "permissive", "MIT_GRANT KEEP_NOTICE"),
    LicenseRule("ISC", "permissive", "ISC_GRANT AS_IS"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} AS_IS"),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} NO_ENDORSEMENT AS_IS"),
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} BSD_ADVERTISING NO_ENDORSEMENT AS_IS"
    ),
    LicenseRule("Apache-2.0", "permissive", "APACHE_TITLE APACHE_TERMS"),
    LicenseRule("GPL-2.0", "copyleft", "GPL_2_TITLE VERBATIM_COPIES"),
    LicenseRule("GPL-3.0", "copyleft", "GPL_3_TITLE VERBATIM_COPIES"),
    LicenseRule("Unlicense", "public_domain", "UNENCUMBERED"),
    LicenseRule("Public-Domain", "public_domain", "DEDICATION"),
)
# Open licenses can also say "all rights reserved", so this applies only if no other rule matches.
FALLBACK_RULE = LicenseRule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED")

_UNKNOWN = "-"
# Maximum unknown sentences (e.g. list numbers or a copyright holder) between two ids of a rule.
_MAX_SENTENCE_GAP = 3
_SENTENCE_END = r"(?<!\bv)[.!?][\"')]*(?:\s|$)|\n[^\p{L}\p{N}\n]{0,80}\n"
# Applied in order: unify the spelling, rewrite versions as "2" or "2_1", then collapse separators.
_NORMALISATION = (
    ("licenc", "licens"),
    (r"(?:\b|(?<=gpl))v\.? ?(?=\d)|_", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<=\d)\.(?=\d)", "_"),
    (r"[^\p{L}\p{N}_]+", " "),
)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the detected ``licenses``, their strictest ``license_category`` and ``license_sentences``.

    ``license_sentences`` lists the ids of the matched sentences in document order. Matching ignores
    case, punctuation, line breaks and comment markers. Licenses are deduplicated and sorted
    alphabetically. Text without a match, including null or empty text, gets empty arrays and the
    category ``none``. Texts are never truncated. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. Other columns pass through unless an output
    column overwrites them.
    """
    text = col(text_col).cast("string")
    sentence_ids = col("license_sentences")
    extracted_ids = when(
        text.rlike(f"(?i){_LICENSE_KEYWORDS}"), _extract_sentence_ids(text)
    ).otherwise("")
    rule_matches = array_compact(
        array(*(_match_rule(rule, sentence_ids) for rule in RULES))
    )
    fallback = array_compact(array(_match_rule(FALLBACK_RULE, sentence_ids)))
    licenses = col("licenses")
    return (
        docs.withColumn("license_sentences", extracted_ids)
        .withColumn("licenses", when(sentence_ids.rlike("[A-Z]"), rule_matches))
        .withColumn("licenses", when(size(licenses) > 0, licenses).otherwise(fallback))
        .withColumns(
            {
                "license_sentences": regexp_extract_all(
                    sentence_ids, lit(r"[A-Z]\S*"), 0
                ),
                "licenses": array_sort(array_distinct(licenses["license"])),
                "license_category": coalesce(
                    array_max(licenses)["category"], lit("none")
                ),
            }
        )
    )


def _extract_sentence_ids(text: Column) -> Column:
    """Return the text's sentence ids in document order as a space-separated string."""
    names_pattern = "|".join(name for _, _, name in _NAMED_LICENSES)
    combined_pattern = rf"\b(?:{_DECLARATION_PREFIX}(?:{names_pattern})|{'|'.join(_CLAUSES.values())})\b"
    patterns = {
        f"UNDER_{spdx}": _DECLARATION_PREFIX + name for spdx, _, name in _NAMED_LICENSES
    } | _CLAUSES

    def lookup_id(phrase: Column) -> Column:
        return coalesce(
            *(
                when(phrase.rlike(f"^{pattern}$"), sentence_id)
                for sentence_id, pattern in patterns.items()
            )
        )

    def encode_sentence(sentence: Column) -> Column:
        normalised = sentence
        for pattern, replacement in _NORMALISATION:
            normalised = regexp_replace(normalised, pattern, replacement)
        phrases = when(
            sentence.rlike(_LICENSE_KEYWORDS),
            regexp_extract_all(normalised, lit(combined_pattern), 0),
        )
        return regexp_replace(
            concat_ws(" ", transform(phrases, lookup_id)), "^$", _UNKNOWN
        )

    return array_join(
        transform(split(lower(text), _SENTENCE_END), encode_sentence), " "
    )


def _match_rule(rule: LicenseRule, sentence_ids: Column) -> Column:
    gap = f"(?: {_UNKNOWN}){{0,{_MAX_SENTENCE_GAP}}} "
    pattern = gap.join(rf"\Q{sentence_id}\E" for sentence_id in rule.sentences.split())
    license_struct = expr(
        f"struct({CATEGORIES.index(rule.category)} AS strictness, "
        f"'{rule.category}' AS category, '{rule.license}' AS license)"
    )
    return when(sentence_ids.rlike(rf"(?<!\S){pattern}(?!\S)"), license_struct)
