"""Templates for common license notices, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# A one-line notice is one of these prefixes followed by a license name.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = (
    ("3.0", "Unported", "Derivs"),
    ("4.0", "International", "Derivatives"),
)

_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
} | {
    f"CC-{code}-{version}": [
        f"CC {code} {version}",
        f"a Creative Commons {terms.replace('Derivatives', derivatives)} {version} {scope} License",
    ]
    for code, terms in _CREATIVE_COMMONS.items()
    for version, scope, derivatives in _CREATIVE_COMMONS_VERSIONS
}

# "All rights reserved" is not a license, so any license declared in the same text takes precedence.
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Standard license texts and file headers, as published by the license stewards.
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. The software is provided "as is", without warranty of any
    kind, express or implied, including but not limited to the warranties of merchantability,
    fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
    holders be liable for any claim, damages or other liability, whether in an action of contract,
    tort or otherwise, arising from, out of or in connection with the software or the use or other
    dealings in the software.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
"""
_MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
"""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version.
"""

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", _MIT_GRANT + _MIT_TERMS),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD_CLAUSE),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("MPL-2.0", _MPL_HEADER),
    LicenseTemplate("GPL-2.0", _GNU_HEADER.format("General", 2)),
    LicenseTemplate("GPL-3.0", _GNU_HEADER.format("General", 3)),
    LicenseTemplate("LGPL-2.1", _GNU_HEADER.format("Lesser General", 2.1)),
    LicenseTemplate("LGPL-3.0", _GNU_HEADER.format("Lesser General", 3)),
    LicenseTemplate("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(ALL_RIGHTS_RESERVED_ID, "All rights reserved"),
)
