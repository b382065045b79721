"""Licence texts and notices that documents are compared with.

Full texts of public licences, and the notices and file headers that grant or
reserve rights, by SPDX identifier where the licence has one.  Long licences
are stored in the folder ``licences``.
"""

import re
from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED"""

STORED = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")


def stored_text(name: str) -> str:
    return (files("quarry.llm") / "licences" / f"{name}.txt").read_text("utf-8")


def _variants(text: str) -> list[str]:
    """A licence with and without the advice after its terms, with each postal address its publisher has had, or none."""
    terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0]
    parts = {text, terms, terms.removesuffix("END OF TERMS AND CONDITIONS")}
    places = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "")
    return sorted(parts | {re.sub(r"51 Franklin St.*", place, part) for part in parts for place in places})


def _headers(name: str, start: str, *ends: str) -> list[str]:
    """The header that a licence proposes for files, up to each of ``ends``."""
    header = stored_text(name)
    header = header[header.rindex(start):]
    return [header[:header.index(end) + len(end)] for end in ends]


LICENCES = {
    **{name: _variants(stored_text(name)) for name in STORED},
    "MIT": [MIT, "MIT License\n" + MIT, "The MIT License (MIT)\n" + MIT],
    "ISC": [ISC, "ISC License\n" + ISC],
    "BSD-2-Clause": [BSD_2, "BSD 2-Clause License\n" + BSD_2],
    "BSD-3-Clause": [BSD_2.replace("THIS SOFTWARE IS PROVIDED", THIRD_CLAUSE),
                     "BSD 3-Clause License\n" + BSD_2.replace("THIS SOFTWARE IS PROVIDED", THIRD_CLAUSE)],
}

NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "Licensed under the GNU General Public License, version 2."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License."],
    **{f"CC-{name.replace(' ', '-')}-4.0": [f"Licensed under CC {name} 4.0.", f"This work is licensed under CC {name} 4.0."]
       for name in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")},
    "CC0-1.0": ["Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0."],
    "All rights reserved": ["All rights reserved."],
}

GNU_ENDS = ("any later version.", "for more details.")
for _name, _header in {
    "Apache-2.0": _headers("Apache-2.0", "Licensed under the Apache License", "with the License.", "limitations under the License."),
    "GPL-2.0": _headers("GPL-2.0", "This program is free software", *GNU_ENDS),
    "GPL-3.0": _headers("GPL-3.0", "This program is free software", *GNU_ENDS),
    "LGPL-2.0": _headers("LGPL-2.0", "This library is free software", *GNU_ENDS),
    "LGPL-2.1": _headers("LGPL-2.1", "This library is free software", *GNU_ENDS),
    "MPL-2.0": _headers("MPL-2.0", "This Source Code Form is subject to", "MPL/2.0/."),
}.items():
    NOTICES[_name] = NOTICES.get(_name, []) + _header
