"""Text templates for common public licenses and their notices, by SPDX identifier.

Double braces mark required phrases, which distinguish similar licenses and must match exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    license_id: str
    text: str


_WARRANTY_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    {{endorse or promote}} products derived from this software without specific prior written
    permission."""

_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above {{copyright notice}} and this permission notice
    appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

_APACHE_HEADER = """
    Licensed under the {{Apache}} License, Version {{2.0}} (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the {{Mozilla}} Public License, v. {{2.0}}. If
    a copy of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {{%s}} as
    published by the Free Software Foundation, either version {{%s}} of the License, or (at your
    option) {{any later version}}."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}


def _gnu_notices() -> Iterator[Template]:
    for license_id, *name_and_version in _GNU_LICENSES:
        yield Template(f"{license_id}-or-later", _GNU_HEADER % tuple(name_and_version))
        short_notice = "licensed under the {{%s}}, version {{%s}}" % tuple(
            name_and_version
        )
        yield Template(f"{license_id}-only", short_notice)


def _creative_commons_notices() -> Iterator[Template]:
    for terms in _CC_LICENSES:
        name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version, full_name in (
            ("3.0", name.replace("Derivatives", "Derivs")),
            ("4.0", name),
        ):
            license_id = f"CC-{terms}-{version}"
            yield Template(license_id, "under {{CC %s %s}}" % (terms, version))
            yield Template(
                license_id, "Creative Commons {{%s %s}}" % (full_name, version)
            )


TEMPLATES = (
    Template("MIT", _MIT + _WARRANTY_DISCLAIMER),
    Template("MIT", "Released under the {{MIT License}}"),
    Template("MIT", "Licensed under the {{MIT License}}"),
    Template("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    Template("ISC", _ISC),
    Template("Unlicense", _UNLICENSE),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("Apache-2.0", "Licensed under the {{Apache}} License, Version {{2.0}}"),
    Template("MPL-2.0", _MOZILLA_HEADER),
    *_gnu_notices(),
    *_creative_commons_notices(),
    Template("CC0-1.0", "{{CC0 1.0}} Universal"),
    Template("LicenseRef-All-Rights-Reserved", "{{All rights reserved}}"),
)
