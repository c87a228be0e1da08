"""Rules for detecting licence notices. Labels follow SPDX identifiers, lowercased and without a trailing ``.0``.

Patterns match whole words in normalized text, where A-Z are lowercased and each run of non-alphanumeric
ASCII characters is replaced with a single space: "Apache-2.0" becomes ``apache 2 0``.
"""

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class RulePriority(IntEnum):
    """The strength of the evidence that a detection gives about a text's licence terms."""

    MENTION = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    DENIAL = 5


class LicenseRule(NamedTuple):
    """A regex evaluated only on texts containing its ``keyword``, a word that must appear in every match.

    A rule without a label only suppresses others. The detections of a ``pinned`` rule are never suppressed.
    """

    label: str | None
    keyword: str
    pattern: str
    priority: int
    pinned: bool = False


# Phrases that are always reported.
BASE_RULES = (
    LicenseRule(
        "mit", "mit", "under the mit license", RulePriority.VERSION, pinned=True
    ),
    LicenseRule(
        "apache-2",
        "apache",
        "apache license version 2",
        RulePriority.VERSION,
        pinned=True,
    ),
    LicenseRule("cc-by-nc", "nc", "cc by nc", RulePriority.NAME, pinned=True),
)

# Label, keyword, name pattern and published versions. Each entry generates a rule for the name and one per version.
_LICENSE_NAMES = (
    ("afl", "academic", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "affero", "(gnu )?affero (general public licen[cs]e|gpl)", "1.0 3.0"),
    ("agpl", "agpl", "(gnu )?agpl", "1.0 3.0"),
    ("apache", "apache", "apache (software )?licen[cs]e", "1.0 1.1 2.0"),
    ("apache", "apache", "apache org licenses license", "1.1 2.0"),
    ("apsl", "apple", "apple public source licen[cs]e", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    ("beerware", "ware", "beer ware licen[cs]e", ""),
    ("blueoak", "oak", "blue oak model licen[cs]e", "1.0"),
    ("bsd", "bsd", "bsd (style )?licen[cs]ed?", ""),
    (
        "bsd-2-clause",
        "bsd",
        "(bsd 2 clause|(2|two) clause bsd|simplified bsd)( licen[cs]e)?",
        "",
    ),
    ("bsd-2-clause", "freebsd", "freebsd licen[cs]e", ""),
    (
        "bsd-3-clause",
        "bsd",
        "(bsd 3 clause|(3|three) clause bsd|(new|modified|revised) bsd)( licen[cs]e)?",
        "",
    ),
    (
        "bsd-4-clause",
        "bsd",
        "(bsd 4 clause|(4|four) clause bsd|original bsd)( licen[cs]e)?",
        "",
    ),
    ("0bsd", "bsd", "(bsd zero clause|zero clause bsd)( licen[cs]e)?", ""),
    ("bsl", "boost", "boost software licen[cs]e", "1.0"),
    ("busl", "business", "business source licen[cs]e", "1.1"),
    ("cc0", "cc0", "cc0", "1.0"),
    (
        "cc0",
        "zero",
        "(cc|creative commons|creativecommons org publicdomain) zero",
        "1.0",
    ),
    ("cddl", "cddl", "cddl", "1.0 1.1"),
    (
        "cddl",
        "distribution",
        "common development and distribution licen[cs]e",
        "1.0 1.1",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(cdla|community data licen[cs]e agreement) permissive",
        "1.0 2.0",
    ),
    (
        "cdla-sharing",
        "sharing",
        "(cdla|community data licen[cs]e agreement) sharing",
        "1.0",
    ),
    ("cecill", "cecill", "cecill( licen[cs]e)?", "1.0 1.1 2.0 2.1"),
    ("cpal", "attribution", "common public attribution licen[cs]e", "1.0"),
    ("cpl", "common", "common public licen[cs]e", "1.0"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland (– )?namensnennung", "2.0"),
    ("ecl", "educational", "educational community licen[cs]e", "1.0 2.0"),
    ("efl", "eiffel", "eiffel forum licen[cs]e", "1.0 2.0"),
    ("elastic", "elastic", "elastic licen[cs]e", "2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("etalab", "ouverte", "licence ouverte", "2.0"),
    ("eupl", "eupl", "eupl", "1.0 1.1 1.2"),
    ("eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("gfdl", "documentation", "(gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("gfdl", "gfdl", "gfdl", "1.1 1.2 1.3"),
    ("gpl", "general", "(gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("gpl", "gpl", "(gnu )?gpl", "1.0 2.0 3.0"),
    ("ipl", "ibm", "ibm public licen[cs]e", "1.0"),
    ("isc", "isc", "isc licen[cs]ed?", ""),
    ("lal", "art", "(licence art libre|free art licen[cs]e)", "1.2 1.3"),
    (
        "lgpl",
        "general",
        "(gnu )?(lesser|library) general public licen[cs]e",
        "2.0 2.1 3.0",
    ),
    ("lgpl", "lgpl", "(gnu )?lgpl", "2.0 2.1 3.0"),
    ("lppl", "latex", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3a 1.3c"),
    ("mit", "expat", "expat licen[cs]e", ""),
    ("mit", "mit", "mit (x11 |style )?licen[cs]ed?", ""),
    ("mit", "opensource", "opensource org licenses? mit", ""),
    ("mit-0", "attribution", "mit no attribution( licen[cs]e)?", ""),
    ("mpl", "mozilla", "mozilla (public licen[cs]e|org mpl)", "1.0 1.1 2.0"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", ""),
    ("ms-rl", "reciprocal", "microsoft reciprocal licen[cs]e", ""),
    ("mulanpsl", "mulan", "mulan (psl|permissive software licen[cs]e)", "1.0 2.0"),
    ("ncsa", "ncsa", "ncsa open source licen[cs]e", ""),
    ("odbl", "database", "open database licen[cs]e", "1.0"),
    ("odbl", "odbl", "odbl", "1.0"),
    ("odc-by", "commons", "open data commons attribution licen[cs]e", "1.0"),
    ("ofl", "font", "(sil )?open font licen[cs]e", "1.0 1.1"),
    ("ogl-uk", "government", "open government licen[cs]e", "1.0 2.0 3.0"),
    ("openssl", "openssl", "openssl licen[cs]e", ""),
    ("osl", "software", "open software licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("pddl", "dedication", "public domain dedication (and )?licen[cs]e", "1.0"),
    ("php", "php", "php licen[cs]e", "3.0 3.01"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial licen[cs]e", ""),
    ("postgresql", "postgresql", "postgresql licen[cs]e", ""),
    ("psf", "python", "python software foundation licen[cs]e", "2.0"),
    ("qpl", "q", "q public licen[cs]e", "1.0"),
    ("sspl", "server", "server side public licen[cs]e", "1.0"),
    ("unlicense", "unlicense", "(the unlicense|unlicense org)", ""),
    ("upl", "permissive", "universal permissive licen[cs]e", "1.0"),
    ("w3c", "w3c", "w3c (software|document) (notice and )?licen[cs]e", ""),
    ("wtfpl", "wtfpl", "wtfpl", ""),
    ("zlib", "zlib", "zlib (libpng )?licen[cs]e", ""),
    ("zpl", "zope", "zope public licen[cs]e", "1.1 2.0 2.1"),
)

# Patterns for the spelled-out Creative Commons conditions, the licences that combine them, and their versions.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_LICENSES = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Versions that are written as one word with the name, such as GPLv3.
_COMPACT_NAME_VERSIONS = (
    ("gpl", "2"),
    ("gpl", "3"),
    ("lgpl", "2"),
    ("lgpl", "2.1"),
    ("lgpl", "3"),
    ("agpl", "3"),
)

# Identifiers that are recognised after "SPDX-License-Identifier:".
_SPDX_IDENTIFIERS = """
    0bsd agpl-3.0 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause bsl-1.0 busl-1.1 cc0-1.0 epl-1.0 epl-2.0
    gpl-2.0 gpl-3.0 isc lgpl-2.1 lgpl-3.0 mit mit-0 mpl-1.1 mpl-2.0 ms-pl ofl-1.1 sspl-1.0 unlicense zlib
""".split()

# Label, keyword and a distinctive phrase from the licence text or from a rights reservation notice.
_LICENSE_PHRASES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "nor the names of (its|their) contributors may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "bsl-1",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "ofl",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated) (in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (work|file|image|text|code|software) is in the public domain",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrze[żŻz]one"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (copying|reproduction|distribution)( [^ ]+){0,8} prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (publication|book|work|document) may be reproduced",
    ),
    ("proprietary", "agreement", "end user licen[cs]e agreement"),
    (
        "non-commercial",
        "commercial",
        "for non commercial (use|purposes) only|not for commercial use",
    ),
    ("non-commercial", "noncommercial", "for noncommercial (use|purposes) only"),
    ("no-text-mining", "mining", "(rights for|not be used for) text and data mining"),
)

_GRANT_VERB_PATTERN = "(licensed|released|distributed|available)"
_MISC_RULES = (
    LicenseRule(
        "unknown",
        "licensed",
        "licensed under( the)?( terms of the)? [^ ]+",
        RulePriority.MENTION,
    ),
    LicenseRule(
        "creative-commons",
        "commons",
        "creative commons( licen[cs]e)?",
        RulePriority.MENTION,
    ),
    LicenseRule(
        None,
        "under",
        f"(not|no longer) {_GRANT_VERB_PATTERN} under( the| an?)? [^ ]+",
        RulePriority.DENIAL,
    ),
)

_VERSION_PREFIX_PATTERN = (
    "( as published by the free software foundation)?( either)? (version |ver |v ?)?"
)


def _normalize_label(name: str) -> str:
    return name.removesuffix(".0")


def _version_pattern(version: str) -> str:
    """Build a version regex that makes a trailing ``.0`` optional and doesn't match a prefix of a longer version."""
    return _normalize_label(version).replace(".", " ") + "( 0)?(?! [0-9][0-9a-c]? )"


def _build_name_rules(
    label: str, keyword: str, name_pattern: str, versions: str
) -> Iterator[LicenseRule]:
    yield LicenseRule(label, keyword, name_pattern, RulePriority.NAME)
    for version in versions.split():
        yield LicenseRule(
            _normalize_label(f"{label}-{version}"),
            keyword,
            name_pattern + _VERSION_PREFIX_PATTERN + _version_pattern(version),
            RulePriority.VERSION,
        )


def _build_rules() -> Iterator[LicenseRule]:
    yield from BASE_RULES
    for entry in _LICENSE_NAMES:
        yield from _build_name_rules(*entry)
    for conditions in _CC_LICENSES:
        label = f"cc-{conditions.replace(' ', '-')}"
        long_form = " ".join(map(_CC_CONDITIONS.get, conditions.split()))
        yield from _build_name_rules(label, "cc", f"cc {conditions}", _CC_VERSIONS)
        yield from _build_name_rules(
            label, "commons", f"creative commons {long_form}", _CC_VERSIONS
        )
        yield from _build_name_rules(
            label,
            "creativecommons",
            f"creativecommons org licenses {conditions}",
            _CC_VERSIONS,
        )
    for name, version in _COMPACT_NAME_VERSIONS:
        yield LicenseRule(
            f"{name}-{version}",
            f"{name}v{version[0]}",
            f"{name}v{_version_pattern(version)}",
            RulePriority.VERSION,
        )
    for identifier in _SPDX_IDENTIFIERS:
        normalized_id = identifier.replace("-", " ").replace(".", " ")
        yield LicenseRule(
            _normalize_label(identifier),
            "spdx",
            f"spdx license identifier {normalized_id}",
            RulePriority.WORDING,
        )
    for phrase_entry in _LICENSE_PHRASES:
        yield LicenseRule(*phrase_entry, RulePriority.WORDING)
    yield from _MISC_RULES


RULES = tuple(_build_rules())
