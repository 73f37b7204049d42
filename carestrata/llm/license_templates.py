"""Default licence templates for licence scanning, labelled by SPDX identifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. A passage matches only if it contains every word bigram of the ``marks``.

    ``marks`` are the required phrases that distinguish a licence from similar ones, such as its name and version.
    """

    license: str
    text: str
    marks: tuple[str, ...] = ()


# GNU licences: SPDX identifier, name, version, and the date in the title of the full text.
_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3", "3 November 2008"),
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
)

# Creative Commons condition codes mapped to their full names, and versions mapped to their jurisdiction scope.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Other licence names as used in one-sentence notices. Angle brackets delimit required phrases, here and below.
_OTHER_LICENSE_NAMES = (
    ("Apache-2.0", "the <Apache License>, <Version 2.0>"),
    ("Apache-2.0", "the <Apache License 2.0>"),
    ("Apache-2.0", "the <Apache 2.0> License"),
    ("BSD-2-Clause", "the <BSD 2-Clause> License"),
    ("BSD-3-Clause", "the <BSD 3-Clause> License"),
    ("CC0-1.0", "<CC0 1.0>"),
    ("ISC", "the <ISC License>"),
    ("MIT", "the <MIT License>"),
    ("MPL-1.1", "the <Mozilla Public> License, <version 1.1>"),
    ("MPL-2.0", "the <Mozilla Public> License, <version 2.0>"),
)

# Common prefixes of one-sentence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)

# Full texts of the short licences, and standard file headers of the long ones.
MIT_TEXT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TEXT = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to <endorse or promote>
products derived from this software without specific prior written permission."""

_APACHE_HEADER = """\
Licensed under the <Apache License>, <Version 2.0> (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """\
This program is free software: you can redistribute it and/or modify it under the terms of the <{name}> as published by
the Free Software Foundation, either <version {version}> of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_MOZILLA_HEADER = """\
This Source Code Form is subject to the terms of the <Mozilla Public> License, <v. 2.0>. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# The texts above by licence, plus the titles that identify the full texts of the long licences.
_LICENSE_TEXTS = (
    ("Apache-2.0", _APACHE_HEADER),
    (
        "Apache-2.0",
        "<Apache License> <Version 2.0>, January 2004 http://www.apache.org/licenses/",
    ),
    ("BSD-2-Clause", _BSD_TEXT.format(third_clause="")),
    ("BSD-3-Clause", _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("CC0-1.0", "<CC0 1.0> Universal"),
    ("ISC", _ISC_TEXT),
    ("LicenseRef-All-Rights-Reserved", "<All rights reserved>."),
    ("MIT", MIT_TEXT),
    ("MPL-1.1", "<Mozilla Public> License <Version 1.1>"),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("MPL-2.0", "<Mozilla Public> License <Version 2.0>"),
    (
        "Unlicense",
        "This is free and <unencumbered software> released into the <public domain>.",
    ),
)


def _iter_license_names() -> Iterator[tuple[str, str]]:
    yield from _OTHER_LICENSE_NAMES
    for spdx_id, name, version, _ in _GNU_LICENSES:
        yield spdx_id, f"the <{name}>, <version {version}>"
    for (code, full_name), (version, scope) in product(
        _CC_CONDITIONS.items(), _CC_VERSIONS.items()
    ):
        display_name = (
            full_name
            if version == "4.0"
            else full_name.replace("NoDerivatives", "NoDerivs")
        )
        yield f"CC-{code}-{version}", f"<CC {code} {version}>"
        yield f"CC-{code}-{version}", f"a Creative <Commons {display_name} {version}> {scope} License"


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield from _LICENSE_TEXTS
    for spdx_id, name, version, release_date in _GNU_LICENSES:
        yield spdx_id, f"<{name}> <Version {version}>, {release_date}"
        if "Public" in name:
            yield spdx_id, _GNU_HEADER.format(name=name, version=version)
    for spdx_id, name in _iter_license_names():
        yield spdx_id, f"SPDX-License-<Identifier: {spdx_id}>"
        yield from ((spdx_id, f"{prefix} {name}") for prefix in _NOTICE_PREFIXES)


def _parse_template(spdx_id: str, annotated_text: str) -> LicenseTemplate:
    return LicenseTemplate(
        spdx_id,
        re.sub("[<>]", "", annotated_text),
        tuple(re.findall("<(.*?)>", annotated_text)),
    )


# The first paragraph contains the grant, which is enough to identify a licence within a longer document.
TEMPLATES = tuple(
    sorted(
        {
            _parse_template(spdx_id, variant)
            for spdx_id, text in _iter_license_texts()
            for variant in (text, text.split("\n\n")[0])
        }
    )
)
