"""Default licence texts and notices for the licence scan, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

# Published texts of standard headers and of licences short enough to be quoted in full.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.
"""
ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under
the License.
"""
GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version.
"""
ALL_RIGHTS_RESERVED = "All rights reserved."

_TEXTS = {
    "MIT": MIT,
    "BSD-2-Clause": BSD.format(third_clause=""),
    "BSD-3-Clause": BSD.format(third_clause=BSD_THIRD_CLAUSE),
    "ISC": ISC.format(condition=ISC_CONDITION),
    "0BSD": ISC.format(condition=""),
    "Apache-2.0": APACHE_HEADER,
    "GPL-2.0-or-later": GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": GPL_HEADER.format(version=3),
}

# Versioned licence families, as (identifier prefix, full name, versions).
_FAMILIES = (
    ("Apache", "Apache License", ["2.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("CC0", "Creative Commons Zero", ["1.0"]),
    ("CC-BY", "Creative Commons Attribution", ["3.0", "4.0"]),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
)

# The parts of a one-sentence notice such as "This work is licensed under the ... License".
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This software is",
    "This project is",
    "Content is",
]
NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
NOTICE_TEMPLATES = ["%s", "the %s", "the %s License", "a %s International License"]


def iter_licence_names() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, name) for every name that a notice may use for a licence."""
    yield from ((licence, licence) for licence in _TEXTS)
    for prefix, full_name, versions in _FAMILIES:
        for version in versions:
            licence, short_version = f"{prefix}-{version}", version.removesuffix(".0")
            suffixes = {
                version,
                f"v{version}",
                f"version {version}",
                f"version {short_version}",
            }
            names = {
                licence,
                f"{prefix}v{short_version}",
                *(f"{full_name} {suffix}" for suffix in suffixes),
            }
            yield from ((licence, name) for name in sorted(names))


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs, with and without a title and "All rights reserved"."""
    yield "LicenseRef-All-Rights-Reserved", ALL_RIGHTS_RESERVED
    for licence, text in _TEXTS.items():
        titles = ["", f"{licence} License", f"The {licence} License ({licence})"]
        for title, rights_notice in product(titles, ["", ALL_RIGHTS_RESERVED]):
            yield licence, "\n".join([title, rights_notice, text])
    for licence in dict(iter_licence_names()):
        yield licence, f"SPDX-License-Identifier: {licence}"
