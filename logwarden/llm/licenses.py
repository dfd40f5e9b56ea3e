"""License detection by sentence matching (German, Manabe and Inoue, 2010).

Each sentence is normalised and mapped to the IDs of the known license sentences it contains. Rules are then
applied in order to the document's ID sequence. The first matching rule consumes its sentences, so a 4-clause
BSD license does not also match the 3- or 2-clause rules. Implemented entirely with column expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from logwarden.llm.documents import annotate, sanitized_text

# License categories, ordered from most to least restrictive.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)
RESERVED = "reserved"
UNKNOWN = "unknown"
NO_LICENSE = "none"
UNKNOWN_SENTENCE = "Unknown"

# Prefilter: a lower-cased sentence is scanned only if it contains one of these. Every known sentence does.
KEYWORDS = (
    *(
        "licen",
        "right",
        "permi",
        "warrant",
        "distribut",
        "software",
        "domain",
        "provided",
        "basis",
        "later",
    ),
    *("apache", "gpl", "mpl", "commons", "cc"),
)

# Regex replacements applied in order to a lower-case sentence to normalise formatting and spelling.
_NORMALISATION_RULES = (
    (r"(?<!\d)\.|\.(?!\d)|[^a-z0-9.]", " "),
    (r"licenc", "licens"),
    (r"\b([al]?gpl)v?(?=\d)", "$1 "),
    (r" +", " "),
    (r"\b(?:version |ver |v ?)(?=\d)", ""),
    (r"\b(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"\b(?:gnu )?affero general public license", "agpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r"\bcreative commons attribution|\bcreativecommons org licenses by", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (
        r"\b(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|available) under .*",
        "negated license",
    ),
)

_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_GNU_LICENSES = [
    (family, version)
    for family, versions in _GNU_VERSIONS.items()
    for version in versions
]
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}
_CC_LICENSES = [
    (terms, version) for terms in _CC_TERMS for version in ("2.0", "2.5", "3.0", "4.0")
]


def _version_pattern(version: str) -> str:
    """Build a regex for a version number, treating a trailing ``.0`` as optional."""
    return version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?") + r"(?![.\d])"


def _license_name_pattern(name: str) -> str:
    """Build a regex that matches a license name only next to "license" or after "licensed under"."""
    return f"(?:{name}) license|license (?:identifier )?(?:{name})|licensed under (?:the )?(?:{name})"


# Maps each sentence ID to a regex for its normalised text.
SENTENCE_PATTERNS = {
    "AllRightsReserved": r"all rights reserved",
    "ApacheNotice": r"apache (?:software )?(?:license )?2(?:\.0)?",
    "BoostNotice": r"boost software license",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "Bsd2Notice": _license_name_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "Bsd3Notice": _license_name_pattern("bsd 3 clause|3 clause bsd|new bsd"),
    "IscGrant": r"use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    "IscNotice": _license_name_pattern("isc"),
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": r"the above copyright notice and this permission notice shall be included",
    "MitNotice": _license_name_pattern("mit"),
    "MozillaNotice": r"(?:mozilla public license|mpl) 2(?:\.0)?",
    "NoWarranty": r"provided (?:by [a-z ]{1,80} )?as is|without any warranty|on an as is basis",
    "PublicDomain": r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "UnlicenseNotice": r"free and unencumbered software|the unlicense",
    "ZeroNotice": r"cc0|creative commons zero",
    **{
        f"{family}-{version}": rf"{family.lower()} (?:[a-z ]{{1,80}} )?{_version_pattern(version)}"
        rf"|{_version_pattern(version)} of the {family.lower()}"
        for family, version in _GNU_LICENSES
    },
    "OrLater": r"or (?:at your option )?(?:any )?later",
    **{
        f"CC-{terms}-{version}": f"cc {terms.lower().replace('-', ' ')} (?:license )?{_version_pattern(version)}"
        for terms, version in _CC_LICENSES
    },
}
# Maps patterns that also occur in ordinary prose to a context regex that the sentence must match as well.
_CONTEXT_PATTERNS = {
    SENTENCE_PATTERNS["OrLater"]: r"gpl|licens|any later version|at your option"
}


@dataclass(frozen=True)
class LicenseRule:
    """Maps consecutive ``sentences`` to a license, named by its SPDX identifier where one exists."""

    license: str
    category: str
    sentences: tuple[str, ...]


LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("BsdGrant", "BsdSource", "BsdBinary", "BsdEndorsement"),
    ),
    LicenseRule("BSD-2-Clause", "permissive", ("BsdGrant", "BsdSource", "BsdBinary")),
    LicenseRule("BSD-3-Clause", "permissive", ("Bsd3Notice",)),
    LicenseRule("BSD-2-Clause", "permissive", ("Bsd2Notice",)),
    LicenseRule("MIT", "permissive", ("MitGrant", "MitCondition")),
    LicenseRule("MIT-0", "permissive", ("MitGrant", "NoWarranty")),
    LicenseRule("MIT", "permissive", ("MitNotice",)),
    LicenseRule("ISC", "permissive", ("IscGrant",)),
    LicenseRule("ISC", "permissive", ("IscNotice",)),
    LicenseRule("Apache-2.0", "permissive", ("ApacheNotice",)),
    LicenseRule("BSL-1.0", "permissive", ("BoostNotice",)),
    LicenseRule("MPL-2.0", "copyleft", ("MozillaNotice",)),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", (name, "OrLater"))
        for name in map("-".join, _GNU_LICENSES)
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", (name,))
        for name in map("-".join, _GNU_LICENSES)
    ),
    *(
        LicenseRule(
            f"CC-{terms}-{version}", _CC_TERMS[terms], (f"CC-{terms}-{version}",)
        )
        for terms, version in _CC_LICENSES
    ),
    LicenseRule("CC0-1.0", "public_domain", ("ZeroNotice",)),
    LicenseRule("Unlicense", "public_domain", ("UnlicenseNotice", "PublicDomain")),
    LicenseRule("Unlicense", "public_domain", ("UnlicenseNotice",)),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("PublicDomain",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", RESERVED, ("AllRightsReserved",)),
)


def _sentence_ids(
    lowercase_text: Column, sentences: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Return the IDs of the license-related sentences in a lower-case text, in order of appearance."""

    def has_keyword(text: Column) -> Column:
        return reduce(
            lambda acc, keyword: acc | text.contains(keyword), keywords, lit(False)
        )

    def normalise(sentence: Column) -> Column:
        return reduce(
            lambda text, rule: regexp_replace(text, *rule),
            _NORMALISATION_RULES,
            sentence,
        )

    def find_position(sentence: Column, pattern: str) -> Column:
        position = regexp_instr(sentence, lit(rf"\b(?:{pattern})\b"))
        return (
            when(sentence.rlike(_CONTEXT_PATTERNS[pattern]), position).otherwise(0)
            if pattern in _CONTEXT_PATTERNS
            else position
        )

    def extract_ids(sentence: Column) -> Column:
        # A heading or a missing full stop can merge several known sentences, so sort the matches by position.
        positions = (
            struct(
                find_position(sentence, pattern).alias("place"), lit(name).alias("name")
            )
            for name, pattern in sentences.items()
        )
        matched_ids = sort_array(
            F.filter(array(*positions), lambda match: match["place"] > 0)
        )["name"]
        fallback_ids = when(
            sentence.rlike(r"\blicensed?\b"), array(lit(UNKNOWN_SENTENCE))
        ).otherwise(array())
        return transform(
            array(matched_ids),
            lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids),
        )[0]

    candidates = F.filter(
        split(lowercase_text, r"(?<!\bv|\bver)\.\s|\n[^\w\n]*\n"), has_keyword
    )
    sentence_ids = flatten(transform(transform(candidates, normalise), extract_ids))
    return when(has_keyword(lowercase_text), sentence_ids).otherwise(array())


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add each text's ``sentence_ids``, its distinct ``licenses`` in order of appearance, and their ``category``.

    Sentences end at a full stop followed by whitespace, or at a line without words. Matching ignores case,
    punctuation, comment markers and line breaks within a sentence. A sentence that mentions a license but
    matches no pattern, or that negates a license, gets the ID ``Unknown``.

    The category is the most restrictive among the licenses granted. If none is granted, it is ``reserved``
    for an all-rights-reserved notice, ``unknown`` if no rule matches the license-related sentences, and ``none``
    if there are no such sentences, as for null or empty text.
    """

    def apply_rule(sequence: Column, rule: LicenseRule) -> Column:
        return replace(
            sequence, lit(f"<{'><'.join(rule.sentences)}>"), lit(f"[{rule.license}]")
        )

    def build_columns(annotation: Column) -> dict[str, Column]:
        sequence = concat(lit("<"), array_join(annotation["ids"], "><"), lit(">"))
        licenses = regexp_extract_all(
            reduce(apply_rule, rules, sequence), lit(r"\[(.*?)\]")
        )
        return {"sentence_ids": annotation["ids"], "licenses": array_distinct(licenses)}

    def match_category(category: str) -> Column:
        names = {rule.license for rule in rules if rule.category == category}
        return when(exists("licenses", lambda name: name.isin(names)), category)

    ids = transform(
        array(lower(sanitized_text())),
        lambda text: _sentence_ids(text, sentences, keywords),
    )[0]
    fallback_category = when(size("sentence_ids") > 0, UNKNOWN).otherwise(NO_LICENSE)
    category = coalesce(
        *map(match_category, (*CATEGORIES, RESERVED)), fallback_category
    )
    return annotate(docs, struct(ids.alias("ids")), build_columns).withColumn(
        "category", category
    )
