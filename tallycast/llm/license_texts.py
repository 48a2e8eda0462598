"""Reference data for the default license catalog, keyed by SPDX identifier."""

# Each license's category and the aliases used for it in one-line notices.
LICENSES = {
    "0BSD": ("permissive", ["Zero-Clause BSD"]),
    "AGPL-3.0": (
        "copyleft",
        ["AGPLv3", "GNU Affero General Public License, version 3"],
    ),
    "Apache-2.0": ("permissive", ["Apache License 2.0", "Apache License, Version 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "CC-BY-4.0": ("permissive", ["Creative Commons Attribution 4.0 International"]),
    "CC-BY-NC-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4.0 International"],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International"],
    ),
    "CC0-1.0": ("permissive", ["CC0", "CC0 1.0 Universal"]),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License, version 1.3"]),
    "GPL-2.0": ("copyleft", ["GPLv2", "GNU General Public License, version 2"]),
    "GPL-3.0": ("copyleft", ["GPLv3", "GNU General Public License, version 3"]),
    "ISC": ("permissive", []),
    "LGPL-2.1": (
        "copyleft",
        ["LGPLv2.1", "GNU Lesser General Public License, version 2.1"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["LGPLv3", "GNU Lesser General Public License, version 3"],
    ),
    "LicenseRef-all-rights-reserved": ("restricted", []),
    "MIT": ("permissive", ["Expat"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    ),
    "Unlicense": ("permissive", []),
}

# One-line notice templates are the Cartesian product of these parts; `{}` is the license name.
NOTICE_PARTS = (
    ("", "This file is", "This project is", "This software is", "This work is"),
    ("available", "distributed", "licensed", "released"),
    ("under", "under a", "under the", "under the terms of the"),
    ("{}", "{} License"),
)

# The text of short licenses and standard file headers, without their copyright lines.
_MIT = """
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

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_GNU_HEADER = """
This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version.
"""

LICENSE_TEXTS = {
    "0BSD": [_ISC.format("")],
    "AGPL-3.0": [_GNU_HEADER.format("program", "Affero General", "3")],
    "Apache-2.0": [_APACHE_HEADER],
    "BSD-2-Clause": [_BSD.format("")],
    "BSD-3-Clause": [_BSD.format(_BSD_THIRD_CLAUSE)],
    "GPL-2.0": [_GNU_HEADER.format("program", "General", "2")],
    "GPL-3.0": [_GNU_HEADER.format("program", "General", "3")],
    "ISC": [_ISC.format(_ISC_CONDITION)],
    "LGPL-2.1": [_GNU_HEADER.format("library", "Lesser General", "2.1")],
    "LicenseRef-all-rights-reserved": ["All rights reserved."],
    "MIT": [_MIT],
}

# The canonical digests of the published full texts of long licenses.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "72083b058d325a216c948b17cd4a94aebe681e1c5b51a7106e6d5cb106b15480",
    "CC0-1.0": "fc3b7547cd22a69f533f8dc61ce0b9bba032990bd8d72935ddd5cf7045643f54",
    "GFDL-1.3": "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a",
    "GPL-2.0": "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
    "GPL-3.0": "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf",
    "LGPL-2.1": "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b",
    "LGPL-3.0": "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    "MPL-2.0": "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b",
}
