"""Texts of common licences and one-line notices, by SPDX identifier.

Short texts stand here without copyright lines, since the comparison ignores
them, and without titles, which ``TITLES`` lists.  Long ones are files of the
folder ``full_licences``, named by their identifier.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Parts that several licences share.
AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

AUTHOR_DISCLAIMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""

HOLDERS_DISCLAIM = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENCES = {
    "MIT": f"""Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

{AS_IS}""",
    "ISC": f"""Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

{AUTHOR_DISCLAIMS}""",
    "BSD-2-Clause": f"""{REDISTRIBUTION}

{HOLDERS_DISCLAIM}""",
    "BSD-3-Clause": f"""{REDISTRIBUTION}

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

{HOLDERS_DISCLAIM}""",
    "0BSD": f"""Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.

{AUTHOR_DISCLAIMS}""",
    "Unlicense": f"""This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors
of this software dedicate any and all copyright interest in the
software to the public domain. We make this dedication for the benefit
of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this
software under copyright law.

{AS_IS.replace("AUTHORS OR COPYRIGHT HOLDERS", "AUTHORS")}

For more information, please refer to <https://unlicense.org>""",
    "Zlib": """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not
   claim that you wrote the original software. If you use this software
   in a product, an acknowledgment in the product documentation would be
   appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be
   misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.""",
}

TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("zlib License", "The zlib License"),
}

# Names by which notices call a licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD License"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
    "Artistic-1.0-Perl": ("Artistic License 1.0",),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
for _short, _long, _versions in (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
):
    for _v in _versions:
        _spellings = {_v, _v.removesuffix(".0")}
        NAMES[f"{_short}-{_v}-only"] = tuple(
            f"{name}{v}" for v in sorted(_spellings)
            for name in (f"{_long}, version ", f"{_long} v", f"{_long} ", f"GNU {_short} v", f"{_short} v", f"{_short}v", f"{_short} ")
        )

THINGS = ("work", "project", "software", "program", "library", "code", "file", "document")
PHRASES = [
    f"{subject}{verb} under {article}"
    for subject, verbs in (
        ("", ("Licensed", "Released", "Distributed", "Available")),
        *((f"This {thing} is ", ("licensed", "released", "distributed", "available"))
          for thing in THINGS),
    )
    for verb in verbs for article in ("", "the ", "the terms of the ")
]

NOTICES = {
    k: [f"{phrase}{name}." for phrase in PHRASES for name in names] + [f"SPDX-License-Identifier: {k}"]
    for k, names in NAMES.items()
}
NOTICES["Apache-2.0"].append('Licensed under the Apache License, Version 2.0 (the "License");')
for _k in [k for k in NAMES if k.endswith("-only")]:
    _later = _k.replace("-only", "-or-later")
    NOTICES[_k].append(f"SPDX-License-Identifier: {_k.removesuffix('-only')}")
    NOTICES[_later] = [f"SPDX-License-Identifier: {_later}", f"SPDX-License-Identifier: {_k.removesuffix('-only')}+"]

# First words of licences and notices, as they may follow a copyright statement in its line; lower case.
OPENINGS = (
    "permission is hereby granted", "permission to use", "permission is granted", "redistribution and use",
    "this is free and unencumbered", "this software is provided", "everyone is permitted", "this program is free software",
    "this library is free software", "spdx-license-identifier",
    *(f"{verb} under" for verb in ("licensed", "released", "distributed", "available")),
    *(f"this {thing} is {verb} under" for thing in THINGS for verb in ("licensed", "released", "distributed", "available")),
)

# The Free Software Foundation's addresses, as copies of its licences give them.
FSF_ADDRESS = r"51 Franklin St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def full_texts() -> list[tuple[str, str]]:
    """Identifier and text of every long licence, as its copies come.

    Copies may lack what follows the terms (how to apply them) or the general
    heading, and give different addresses of the publisher.
    """
    found = []
    for file in sorted(files("draftscope.llm").joinpath("full_licences").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        copies = {text, terms, terms + end, text.replace("Creative Commons Legal Code", "")}
        copies |= {re.sub(FSF_ADDRESS, address, copy) for copy in copies for address in ADDRESSES}
        found += [(file.name.removesuffix(".txt"), copy) for copy in sorted(copies)]
    return found
