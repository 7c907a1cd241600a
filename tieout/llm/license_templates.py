"""Default license text and notice templates for license scanning, labelled with SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """A ``text`` that declares a ``license``. A match must contain all ``required`` words, such as the version."""

    license: str
    form: str
    text: str
    required: str = ""


# Official license wording.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# The GNU licenses: short name, full name, version and date.
_GNU = (
    ("GPL", "GNU General Public License", "2", "June 1991"),
    ("GPL", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "GNU Affero General Public License", "3", "19 November 2007"),
)

# Creative Commons license names keyed by abbreviation, and the widely used versions.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)


def _gnu_id(short_name: str, version: str) -> str:
    return f"{short_name}-{float(version)}"


def _license_aliases() -> Iterator[tuple[str, str]]:
    """Yield an (SPDX identifier, alias) pair for each license name used in notices."""
    yield "MIT", "the MIT License"
    yield "ISC", "the ISC License"
    yield "BSD-2-Clause", "the BSD 2-Clause License"
    yield "BSD-3-Clause", "the BSD 3-Clause License"
    yield "Apache-2.0", "the Apache License, Version 2.0"
    yield "MPL-2.0", "the Mozilla Public License, Version 2.0"
    yield "CC0-1.0", "CC0 1.0"
    yield "GFDL-1.3", "the GNU Free Documentation License, Version 1.3"
    for short_name, full_name, version, _ in _GNU:
        yield _gnu_id(short_name, version), f"the {full_name}, Version {version}"
    for short_name, full_name in _CREATIVE_COMMONS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            yield f"CC-{short_name}-{version}", f"CC {short_name} {version}"
            yield f"CC-{short_name}-{version}", f"the Creative Commons {full_name} {version}"


def _generate_templates() -> Iterator[Template]:
    yield Template("MIT", "text", _MIT)
    yield Template("ISC", "text", _ISC)
    yield Template("BSD-2-Clause", "text", _BSD_CLAUSES)
    yield Template(
        "BSD-3-Clause", "text", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse"
    )
    yield Template("Unlicense", "text", _UNLICENSE)
    yield Template("Apache-2.0", "header", _APACHE_HEADER, "Apache")
    yield Template("MPL-2.0", "header", _MOZILLA_HEADER, "Mozilla")
    yield Template(
        "Apache-2.0",
        "title",
        "Apache License, Version 2.0, January 2004",
        "Apache 2004",
    )
    yield Template(
        "CC0-1.0", "title", "Creative Commons Legal Code, CC0 1.0 Universal", "CC0"
    )
    yield Template(
        "GFDL-1.3",
        "title",
        "GNU Free Documentation License, Version 1.3, 3 November 2008",
        "2008",
    )
    for short_name, full_name, version, date in _GNU:
        title = f"{full_name}, Version {version}, {date}"
        yield Template(_gnu_id(short_name, version), "title", title, title)
        header = _GNU_HEADER.format(name=full_name, version=version)
        yield Template(
            _gnu_id(short_name, version), "header", header, f"{full_name} {version}"
        )
    for license_id, alias in _license_aliases():
        required = "under " + alias.removeprefix("the ").replace("Version", "")
        yield from (
            Template(license_id, "notice", f"{prefix} {alias}", required)
            for prefix in _NOTICE_PREFIXES
        )
    for license_id in dict(_license_aliases()):
        yield Template(
            license_id, "tag", f"SPDX-License-Identifier: {license_id}", license_id
        )
    yield Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved")


TEMPLATES = tuple(_generate_templates())
