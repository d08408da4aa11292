"""Built-in license data for the scanner: full texts for most licenses, and standard notices for all of them.

Licenses are keyed by SPDX identifier. Short texts are defined here and long ones in ``license_files``. AGPL-3.0 and the
Creative Commons 4.0 licenses other than CC-BY-SA have no full text; see ``licenses.load_license_catalogue`` to add one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"

# Ordered from least to most restrictive. "reserved" is first so that any license found alongside it takes precedence.
LICENSE_CATEGORIES = (
    "reserved",
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "unreviewed",
)


def _gnu_aliases(short_name: str, full_name: str, version: str) -> tuple[str, ...]:
    return (
        f"GNU {full_name}, version {version}",
        f"GNU {full_name} v{version}",
        f"{short_name}v{version}",
        f"GNU {short_name} v{version}",
    )


def _creative_commons_aliases(short_name: str, full_name: str) -> tuple[str, ...]:
    return (
        f"CC {short_name} 4.0 License",
        f"Creative Commons {full_name} 4.0 International License",
    )


# Maps each SPDX identifier to its category and the aliases used for it in license notices.
LICENSES = {
    "CC0-1.0": ("public-domain", ("CC0", "CC0 1.0 Universal")),
    "Unlicense": ("public-domain", ()),
    "0BSD": ("permissive", ("BSD Zero Clause License",)),
    "Apache-2.0": (
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    ),
    "BSD-2-Clause": (
        "permissive",
        ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    ),
    "BSD-3-Clause": (
        "permissive",
        ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    ),
    "CC-BY-4.0": ("permissive", _creative_commons_aliases("BY", "Attribution")),
    "ISC": ("permissive", ("ISC License",)),
    "MIT": ("permissive", ("MIT License", "MIT License (MIT)")),
    "AGPL-3.0": (
        "copyleft",
        _gnu_aliases("AGPL", "Affero General Public License", "3"),
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        _creative_commons_aliases("BY-SA", "Attribution-ShareAlike"),
    ),
    "GPL-2.0": ("copyleft", _gnu_aliases("GPL", "General Public License", "2")),
    "GPL-3.0": ("copyleft", _gnu_aliases("GPL", "General Public License", "3")),
    "LGPL-2.1": (
        "copyleft",
        _gnu_aliases("LGPL", "Lesser General Public License", "2.1"),
    ),
    "LGPL-3.0": (
        "copyleft",
        _gnu_aliases("LGPL", "Lesser General Public License", "3"),
    ),
    "MPL-2.0": (
        "copyleft",
        ("Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
    ),
    "CC-BY-ND-4.0": (
        "no-derivatives",
        _creative_commons_aliases("BY-ND", "Attribution-NoDerivatives"),
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        _creative_commons_aliases("BY-NC", "Attribution-NonCommercial"),
    ),
    "CC-BY-NC-ND-4.0": (
        "non-commercial",
        _creative_commons_aliases(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ),
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        _creative_commons_aliases("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
}

# A one-line notice consists of one phrase from each tuple, followed by a license identifier or alias.
NOTICE_PREFIXES = (
    (
        "",
        "This work is",
        "This project is",
        "This software is",
        "This file is",
        "This article is",
    ),
    ("licensed", "released", "distributed", "published", "available"),
    ("under", "under a", "under the", "under the terms of the"),
)

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

FULL_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "ISC": f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.

{_ISC_DISCLAIMER}""",
    "BSD-2-Clause": f"{_BSD_GRANT}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_GRANT}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# The standard source file headers recommended by each license.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Matches the start of the appendix that follows the terms of a long license. Copies often omit it.
_APPENDIX_PATTERN = re.compile(
    "(?<=END OF TERMS AND CONDITIONS)|For more information, please refer to"
)


def load_bundled_license_texts() -> dict[str, str]:
    """Load the ``license_files`` texts by license ID. Runs on the driver, since executors may not have this package."""
    resources = (files("barloom.llm") / "license_files").iterdir()
    return {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in resources
        if file.name.endswith(".txt")
    }


def iter_license_variants() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license, terms, text)`` for every built-in variant except the notices built from ``NOTICE_PREFIXES``.

    Short texts are yielded with each common title, and long texts with and without their appendix.
    """
    yield ALL_RIGHTS_RESERVED, "reserved", "All rights reserved."
    for license_id, (category, _) in LICENSES.items():
        for suffix in ("", "-only", "-or-later") if "GPL" in license_id else ("",):
            yield license_id, category, f"SPDX-License-Identifier: {license_id}{suffix}"
    for license_id, text in HEADERS.items():
        yield license_id, LICENSES[license_id][0], text
    for license_id, text in FULL_TEXTS.items():
        category, aliases = LICENSES[license_id]
        titles = ["", *aliases, *(f"The {alias}" for alias in aliases)]
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield license_id, category, f"{title}\n{rights_notice}\n{text}"
    for license_id, text in load_bundled_license_texts().items():
        for variant in dict.fromkeys([text, _APPENDIX_PATTERN.split(text)[0]]):
            yield license_id, LICENSES[license_id][0], variant
