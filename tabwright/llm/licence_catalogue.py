"""Sentence patterns for well-known licence notices, and the rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lower-cased, with ``licence`` replaced by ``license`` and each run of
non-alphanumeric characters by a single space. For example, "Version 2.0," becomes ``version 2 0``.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Every known sentence contains one of these keywords, so sentences without any can be skipped.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "distribut",
    "permission",
    "warrant",
    "domain",
    "released",
    "published",
    "available",
    "©",
)

GRANT_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available) under(?: the terms of)?(?: the| an?)?"
    "|spdx license identifier|(?<!the )license)"
)
VERSION_PREFIX_PATTERN = "(?:version |v ?)?"

GNU_NAME_PATTERNS = {
    "GPL": "(?:gnu general public license|(?:gnu )?gpl)",
    "LGPL": "(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)",
    "AGPL": "(?:gnu affero general public license|(?:gnu )?agpl)",
}
GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
CC_TERM_PATTERNS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
CC_VARIANT_CATEGORIES = {
    "": "permissive",
    "SA": "copyleft",
    "ND": "restricted",
    "NC": "restricted",
    "NC SA": "restricted",
    "NC ND": "restricted",
}
CC_VERSIONS = ("2.0", "3.0", "4.0")


class NamedLicence(NamedTuple):
    """A licence that can be declared by name in a single sentence."""

    licence: str
    category: str
    name: str


class LicenceRule(NamedTuple):
    """A rule that matches the consecutive sentence ids in ``sentences``. An id ending in ``?`` is optional."""

    licence: str
    category: str
    sentences: tuple[str, ...]


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return (
        f"{VERSION_PREFIX_PATTERN}{major}(?: 0|(?! [1-9]\\b))"
        if minor == "0"
        else f"{VERSION_PREFIX_PATTERN}{major} {minor}"
    )


def _build_gnu_licences() -> list[NamedLicence]:
    publisher = "(?: as published by the free software foundation)?(?: either)? ?"
    return [
        NamedLicence(
            f"{family}-{version}" if version else family,
            "weak_copyleft" if family == "LGPL" else "copyleft",
            name_pattern
            + (
                publisher + _version_pattern(version)
                if version
                else f"(?!{publisher}{VERSION_PREFIX_PATTERN}[23]\\b)"
            ),
        )
        for family, name_pattern in GNU_NAME_PATTERNS.items()
        for version in (*GNU_VERSIONS[family], None)
    ]


def _build_cc_licences() -> list[NamedLicence]:
    no_suffix_lookahead = f"(?! (?:{'|'.join(CC_TERM_PATTERNS.values())})\\b| {VERSION_PREFIX_PATTERN}[234](?: 0|(?! [1-9]))\\b)"
    return [
        NamedLicence(
            "-".join(["CC-BY", *terms.split(), *([version] if version else [])]),
            category,
            " ".join(
                [
                    "(?:cc|creative commons) (?:by|attribution)",
                    *map(CC_TERM_PATTERNS.get, terms.split()),
                ]
            )
            + (f" {_version_pattern(version)}" if version else no_suffix_lookahead),
        )
        for terms, category in CC_VARIANT_CATEGORIES.items()
        for version in (*CC_VERSIONS, None)
    ]


NAMED_LICENCES = (
    NamedLicence("MIT", "permissive", "mit"),
    NamedLicence("ISC", "permissive", "isc"),
    NamedLicence(
        "Apache-2.0",
        "permissive",
        f"apache(?: software)?(?: license)? {_version_pattern('2.0')}",
    ),
    NamedLicence(
        "BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"
    ),
    NamedLicence(
        "BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"
    ),
    NamedLicence(
        "BSL-1.0",
        "permissive",
        f"(?:bsl|boost software license) {_version_pattern('1.0')}",
    ),
    NamedLicence(
        "MPL-2.0",
        "weak_copyleft",
        f"(?:mpl|mozilla public license) {_version_pattern('2.0')}",
    ),
    NamedLicence(
        "EPL-2.0",
        "weak_copyleft",
        f"(?:epl|eclipse public license) {_version_pattern('2.0')}",
    ),
    NamedLicence("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    NamedLicence("Unlicense", "public_domain", "unlicense"),
    *_build_gnu_licences(),
    *_build_cc_licences(),
)

# The opening words of the sentences in the standard texts of the MIT, ISC, BSD, MPL, GNU and Unlicense notices.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "all_rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "as_is": "(?:the|this) software is provided (?:by [a-z0-9 ]{1,80} )?as is",
    "mpl_subject": f"is subject to the terms of the mozilla public license {_version_pattern('2.0')}",
    "gnu_free_software": "is free software you can redistribute it",
    "or_later": "(?:or at your option any later version|or any later version|or later)",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?:is|dedicated|released|placed) (?:in|into|to) the public domain",
    **{
        f"under_{named.licence}": f"(?:{GRANT_PATTERN}|modify it under the terms of the) {named.name}"
        for named in NAMED_LICENCES
    },
}

# Rules consume their sentences in order, so a three-clause notice does not also match the two-clause rule.
RULES = (
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement", "as_is?"),
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary", "as_is")
    ),
    LicenceRule("MIT", "permissive", ("mit_grant", "mit_condition", "as_is?")),
    LicenceRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenceRule("ISC", "permissive", ("isc_grant", "as_is?")),
    LicenceRule("MPL-2.0", "weak_copyleft", ("mpl_subject",)),
    LicenceRule("Unlicense", "public_domain", ("unencumbered", "public_domain")),
    *(
        LicenceRule(
            f"{named.licence}-or-later",
            named.category,
            ("gnu_free_software?", f"under_{named.licence}", "or_later"),
        )
        for named in _build_gnu_licences()
        if "-" in named.licence
    ),
    *(
        LicenceRule(
            named.licence,
            named.category,
            ("gnu_free_software?", f"under_{named.licence}"),
        )
        for named in NAMED_LICENCES
    ),
    LicenceRule("Public-Domain", "public_domain", ("public_domain",)),
    LicenceRule("All-Rights-Reserved", "proprietary", ("all_rights_reserved",)),
)

# An "all rights reserved" copyright line often precedes an open licence, and is then treated as part of that notice.
HEADER_SENTENCE_IDS = ("copyright", "all_rights_reserved")
