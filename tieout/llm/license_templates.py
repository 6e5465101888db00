"""Templates for common licenses and license notices, written in SPDX template markup."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text in SPDX markup, and the label assigned to its matches."""

    label: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _replaceable(name: str, *choices: str) -> str:
    return f'<<var;name="{name}";match="{"|".join(choices) or ".+"}">>'


_HOLDER_VAR = _replaceable("holder")
_SOFTWARE_VAR = _replaceable("software", "Software", "Materials")
_GRANTED_VAR = _replaceable(
    "granted", "licensed", "released", "distributed", "published", "available"
)
_LICENSE_VAR = _replaceable("spelling", "License", "Licence")
_LICENSED_UNDER = f"{_GRANTED_VAR} under {_optional('the terms of')} {_optional('the')}"
_VERSION_VAR = _optional(_replaceable("version", "version", "v"))
_BULLET_VAR = _optional(_replaceable("bullet", "1", "2", "3", "a", "b", "c"))

# Names that identify a license family wherever they appear in a text.
FAMILY_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of
{_replaceable("work")} (the "{_SOFTWARE_VAR}"), to deal in the {_SOFTWARE_VAR} without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the {_SOFTWARE_VAR}, and to permit persons to whom the {_SOFTWARE_VAR}
{_replaceable("verb", "is", "are")} furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the {_SOFTWARE_VAR}.
THE {_SOFTWARE_VAR} {_replaceable("verb", "IS", "ARE")} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND
"""

_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER_VAR} ALL WARRANTIES
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_BULLET_VAR} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_BULLET_VAR} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = f"""
{_BULLET_VAR} Neither the name of {_HOLDER_VAR} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_HOLDER_VAR} "AS IS"'

_GNU_LICENSES = (
    ("gpl-2.0", "General", "2", "June 1991"),
    ("gpl-3.0", "General", "3", "29 June 2007"),
    ("lgpl-2.1", "Lesser General", "2.1", "February 1999"),
    ("lgpl-3.0", "Lesser General", "3", "29 June 2007"),
    ("agpl-3.0", "Affero General", "3", "19 November 2007"),
)
_GNU_NOTICES = (
    "GNU {kind} Public License Version {version}, {issued}",
    f"{_LICENSED_UNDER} GNU {{kind}} Public {_LICENSE_VAR}, {_VERSION_VAR} {{version}}",
    f"""you can redistribute it and/or modify it under the terms of the GNU {{kind}} Public License
    as published by the Free Software Foundation; {_optional("either")} version {{version}}
    {_optional("of the License")} {_optional("or (at your option) any later version")}""",
)

_CREATIVE_COMMONS_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# Grants, titles, and notices that identify a specific license or reserve all rights.
NOTICE_TEMPLATES = (
    Template("mit", _MIT),
    Template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE_VAR}"),
    Template("isc", _ISC),
    Template("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    Template(
        "apache-2.0",
        f"""{_LICENSED_UNDER} Apache {_LICENSE_VAR}, {_VERSION_VAR} 2.0 {_optional('(the "License");')}
        {_optional("you may not use this file except in compliance with the License.")}""",
    ),
    Template("apache-2.0", "Apache License Version 2.0, January 2004"),
    Template(
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public License, {_VERSION_VAR} 2.0",
    ),
    Template(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
    Template("cc0-1.0", f"CC0 1.0 {_optional('Universal')}"),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        Template(label, notice.format(kind=kind, version=version, issued=issued))
        for label, kind, version, issued in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        Template(
            f"cc-{code}-4.0",
            f"""{_replaceable("name", f"CC {code}", f"Creative Commons {terms}")} 4.0
            {_optional("International")} {_optional(_LICENSE_VAR)}""",
        )
        for code, terms in _CREATIVE_COMMONS_LICENSES
    ),
)

TEMPLATES = FAMILY_TEMPLATES + NOTICE_TEMPLATES
