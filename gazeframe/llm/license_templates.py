"""Default license notice templates for the ``licenses`` module."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier and one variant of its notice text."""

    license: str
    text: str


_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction'
)
_MIT = (
    f"{_MIT_OPENING}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to "
    "do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
    'included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT '
    "WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE "
    "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)
_BSD_NO_ENDORSEMENT = (
    "nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
_BSD_2_CONDITIONS = (
    f"{_BSD_OPENING}: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_3_CONDITIONS = f"{_BSD_2_CONDITIONS} 3. Neither the name of the copyright holder {_BSD_NO_ENDORSEMENT}"
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE."
)
_ISC_OPENING = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear"
)
_ISC = (
    f'{_ISC_OPENING} in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH '
    "REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL "
    "THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER "
    "RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
    "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)

# Common one-line notices, the opening sentences of standard headers, and licenses that are usually quoted
# in full. The full texts also have partial templates, so that truncated notices still match.
_NOTICES = (
    LicenseTemplate("LicenseRef-Proprietary", "All rights reserved."),
    LicenseTemplate("MIT", "Released under the MIT License."),
    LicenseTemplate("MIT", "Licensed under the MIT License."),
    LicenseTemplate("MIT", _MIT_OPENING),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    LicenseTemplate("BSD-2-Clause", _BSD_OPENING),
    LicenseTemplate("BSD-2-Clause", _BSD_2_CONDITIONS),
    LicenseTemplate("BSD-2-Clause", f"{_BSD_2_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate("BSD-3-Clause", _BSD_NO_ENDORSEMENT),
    LicenseTemplate("BSD-3-Clause", _BSD_3_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_3_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate("ISC", _ISC_OPENING),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    *(
        LicenseTemplate(spdx, wording.format(name=name, version=version))
        for spdx, (name, version) in _GNU.items()
        for wording in (
            "licensed under the {name}, version {version}.",
            "you can redistribute it and/or modify it under the terms of the {name} as published by the "
            "Free Software Foundation, either version {version} of the License",
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}",
            wording.format(code=code, name=name, version=version, scope=scope),
        )
        for version, scope in (
            ("4.0", "International"),
            ("3.0", "Unported"),
            ("2.5", "Generic"),
            ("2.0", "Generic"),
        )
        for code, name in _CREATIVE_COMMONS.items()
        for wording in (
            "Licensed under CC {code} {version}.",
            "licensed under a Creative Commons {name} {version} {scope} License.",
            "Creative Commons {name} {version}",
        )
    ),
)

# Source files may also declare their license with a one-line SPDX tag.
_LICENSES = dict.fromkeys(notice.license for notice in _NOTICES)
TEMPLATES = (
    *_NOTICES,
    *(LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSES),
)
