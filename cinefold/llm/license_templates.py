"""Built-in templates for license names, standard notices, short license texts and SPDX tags.

The wording comes from the published licenses. Labels are lowercase SPDX identifiers, or the license
family name when the text does not specify a version.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license template. ``kind`` is ``mention``, ``notice``, ``tag`` (SPDX) or ``text``."""

    label: str
    kind: str
    markup: str


MENTION = "mention"

_WILDCARD = '<<var;match=".*">>'


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;match="{"|".join(alternatives)}">>'


_LICENSE = _one_of("license", "licence")
_GRANTED_UNDER = f"""{_one_of("licensed", "licenced", "released", "distributed", "available")}
    under {_optional("the terms of")} {_optional(_one_of("the", "a"))}"""


def _version(major: int, minor: int = 0) -> str:
    major_markup = _one_of(f"version {major}", f"v {major}", f"v{major}", str(major))
    return f"{major_markup} {minor or _optional('0')}"


_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of {_WILDCARD}
    (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the Software."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: {_optional("1.")}
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. {_optional("2.")} Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {_WILDCARD} nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED {_optional(f"BY {_WILDCARD}")} "AS IS"'

_ISC = f"""Permission to use, copy, modify, and {_optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""

_ZLIB = """Permission is granted to anyone to use this software for any purpose, including
    commercial applications, and to alter it and redistribute it freely, subject to the following
    restrictions:"""

# The GNU licenses: label, the words before "General Public License", and version.
_GNU_LICENSES = (
    ("gpl-2.0", "", _version(2)),
    ("gpl-3.0", "", _version(3)),
    ("lgpl-2.1", "Lesser", _version(2, 1)),
    ("lgpl-3.0", "Lesser", _version(3)),
    ("agpl-3.0", "Affero", _version(3)),
)
_FSF_CLAUSE = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)

# Creative Commons license conditions, in abbreviated and full form.
_CC_CONDITIONS = {
    "by": _one_of("BY", "Attribution"),
    "nc": _one_of("NC", "NonCommercial", "Non-Commercial"),
    "sa": _one_of("SA", "ShareAlike", "Share Alike"),
    "nd": _one_of("ND", "NoDerivatives", "NoDerivs", "No Derivatives"),
}


def _creative_commons(conditions: str, version: str) -> Template:
    conditions_markup = " ".join(
        _CC_CONDITIONS[condition] for condition in conditions.split("-")
    )
    markup = f"{_one_of('CC', 'Creative Commons')} {conditions_markup} {_optional(_LICENSE)} {version}"
    return Template(f"cc-{conditions}-{version}", "notice", markup)


# Templates labeled with an SPDX identifier.
_GRANTS = (
    Template("mit", "notice", f"{_GRANTED_UNDER} MIT {_LICENSE}"),
    Template(
        "apache-2.0",
        "notice",
        f"{_GRANTED_UNDER} Apache {_optional(_LICENSE)} {_version(2)}",
    ),
    Template(
        "mpl-2.0",
        "notice",
        f"the terms of the Mozilla Public {_LICENSE}, {_version(2)}",
    ),
    *(
        Template(
            label,
            "notice",
            f"""under {_optional("the terms of")} the GNU {variant} General Public {_LICENSE}
                {_FSF_CLAUSE} {version}""",
        )
        for label, variant, version in _GNU_LICENSES
    ),
    *(
        _creative_commons(conditions, version)
        for conditions in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for version in ("2.0", "3.0", "4.0")
    ),
    Template("cc0-1.0", "notice", f"{_one_of('CC0', 'Creative Commons Zero')} 1.0"),
    Template("mit", "text", _MIT),
    Template("bsd-2-clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template("isc", "text", _ISC),
    Template("zlib", "text", _ZLIB),
    Template(
        "unlicense",
        "text",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (
    Template("mit", MENTION, "MIT License"),
    Template("apache", MENTION, "Apache License"),
    Template("gpl", MENTION, "General Public License"),
    Template("all-rights-reserved", "notice", "All rights reserved"),
    *_GRANTS,
    # Tags match by prefix, so GPL-3.0-or-later is labeled gpl-3.0.
    *(
        Template(label, "tag", f"SPDX-License-Identifier: {label}")
        for label in dict.fromkeys(grant.label for grant in _GRANTS)
    ),
)
