"""Sentence patterns and ordered matching rules for common licence notices.

Patterns are regular expressions over normalised sentences: lowercase words and version numbers
separated by single spaces, with "licence" spelt "license".
"""

from __future__ import annotations

from dataclasses import dataclass

_GRANT_PHRASES = (
    "(?:licensed|released|distributed|published|available|provided|covered|shared|modify it)"
    "(?: to you)? under|governed by|subject to"
)
# Prefilter: a text with none of these keywords cannot match any rule.
KEYWORDS = (
    f"licen[cs]|copyright|©|redistribut|permission|public domain|{_GRANT_PHRASES}"
    "|rights reserved|rechte vorbehalten|droits réservés|derechos reservados"
)

_GRANT_PREFIX = f"(?:{_GRANT_PHRASES}|^license|spdx license identifier)"
# Allow a few words before the licence name, since a dual-licence grant may name another first.
_GRANT = rf"{_GRANT_PREFIX}(?: \S+){{0,14}}?"
_VERSION = (
    "(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?"
)
_CREATIVE_COMMONS = "(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w*)"
_NO_FURTHER_TERM = rf"(?! (?:{_NON_COMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)"

# Maps SPDX identifiers (unversioned for Creative Commons) to the name patterns used in notices.
LICENSE_NAMES = {
    "AGPL-3.0": rf"(?:affero general public license|agpl){_VERSION}v?3",
    "Apache-2.0": rf"apache(?: software)?(?: license)?{_VERSION}2",
    "Artistic-2.0": rf"artistic(?: license)?{_VERSION}2",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BSL-1.0": r"(?:boost software license|bsl 1\.0)",
    "CC-BY": f"{_CREATIVE_COMMONS}{_NO_FURTHER_TERM}",
    "CC-BY-NC": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}{_NO_FURTHER_TERM}",
    "CC-BY-NC-ND": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "CC-BY-NC-SA": f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "CC-BY-ND": f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}",
    "CC-BY-SA": f"{_CREATIVE_COMMONS} {_SHARE_ALIKE}",
    "CC0-1.0": "(?:cc0|creative commons zero)",
    "EPL-1.0": rf"(?:eclipse public license|epl){_VERSION}1",
    "EPL-2.0": rf"(?:eclipse public license|epl){_VERSION}2",
    "GFDL-1.3": rf"(?:gnu free documentation license|gfdl){_VERSION}1\.3",
    "GPL-2.0": rf"(?:gnu general public license|gpl){_VERSION}v?2",
    "GPL-3.0": rf"(?:gnu general public license|gpl){_VERSION}v?3",
    "ISC": "isc(?= license| or | and |$)",
    "LGPL-2.1": rf"(?:lesser general public license|lgpl){_VERSION}v?2\.1",
    "LGPL-3.0": rf"(?:lesser general public license|lgpl){_VERSION}v?3",
    "MIT": "mit(?= license| or | and |$)",
    "MPL-2.0": rf"(?:mozilla public license|mpl){_VERSION}2",
    "ODbL-1.0": "(?:open database license|odbl)",
    "Unlicense": "unlicense",
    "Zlib": "zlib(?= license| or | and |$)",
}

# Maps sentence ids to patterns. A sentence may match several, e.g. a dual-licence grant.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright(?: c| copyright)? \d{4}",
    "RightsReserved": (
        "(?:all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados)"
    ),
    "PublicDomain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitKeepNotice": "copyright notice and this permission notice shall be included in all copies",
    "IscPermission": "permission to use copy modify and(?: or)? distribute this software for any",
    "IscKeepNotice": "copyright notice and this permission notice appear in all copies",
    "BsdPermission": "redistribution and use in source and binary forms with or without",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "used to endorse or promote products derived from this software",
    "BoostPermission": "permission is hereby granted free of charge to any person or organization",
    "BoostKeepNotice": "copyright notices in the software and this entire statement",
    "ZlibPermission": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "origin of this software must not be misrepresented",
    "ZlibAltered": "altered source versions must be plainly marked as such",
    "UnlicenseFreedom": "anyone is free to copy modify publish use compile sell or distribute",
    "AsIs": r"software is provided(?: \S+){0,12}? as is",
    **{
        f"Grant:{license_id}": f"{_GRANT} {pattern}"
        for license_id, pattern in LICENSE_NAMES.items()
    },
}
# A negated grant overrides all other matches for that sentence.
NEGATION_PATTERN = rf"(?:not|never|no longer|isn t)(?: be| been| yet)? {_GRANT_PREFIX}"
# Fallback for sentences that mention a licence but match no known pattern.
LICENSE_MENTION_PATTERN = "(?:licensed|license)"


@dataclass(frozen=True)
class Rule:
    """A licence and the sequence of consecutive sentence ids that identifies it."""

    license: str
    sentences: tuple[str, ...]


# The first matching rule consumes its sentences, so longer rules must precede their subsequences.
RULES = (
    Rule(
        "BSD-4-Clause",
        ("BsdPermission", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"),
    ),
    Rule("BSD-3-Clause", ("BsdPermission", "BsdSource", "BsdBinary", "BsdEndorsement")),
    Rule("BSD-2-Clause", ("BsdPermission", "BsdSource", "BsdBinary")),
    Rule("MIT", ("MitPermission", "MitKeepNotice")),
    Rule("MIT-0", ("MitPermission", "AsIs")),
    Rule("ISC", ("IscPermission", "IscKeepNotice")),
    Rule("0BSD", ("IscPermission", "AsIs")),
    Rule("BSL-1.0", ("BoostPermission", "BoostKeepNotice")),
    Rule("Zlib", ("ZlibPermission", "ZlibOrigin", "ZlibAltered")),
    Rule("Unlicense", ("PublicDomain", "UnlicenseFreedom")),
    *(Rule(license_id, (f"Grant:{license_id}",)) for license_id in LICENSE_NAMES),
    Rule("Public-Domain", ("PublicDomain",)),
    Rule("All-Rights-Reserved", ("RightsReserved",)),
)
