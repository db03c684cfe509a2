"""Reference texts of common licences and their standard notices, keyed by label."""

# Every occurrence of these phrases is counted.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The
Software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version 3 of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but
without any warranty; without even the implied warranty of merchantability or fitness for a
particular purpose. See the {name} for more details. You should have received a copy of the {name}
along with this program."""

_MPL_2_0 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_MPL_1_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1
(the "License"); you may not use this file except in compliance with the License. You may obtain a
copy of the License at http://www.mozilla.org/MPL/ Software distributed under the License is
distributed on an "AS IS" basis, without warranty of any kind, either express or implied. See the
License for the specific language governing rights and limitations under the License."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""


def _gnu_templates(name: str) -> list[str]:
    return [_GNU.format(name=name), name]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return [
        f"CC {code}",
        f"Creative Commons {name}",
        f"creativecommons.org/licenses/{code}",
    ]


LICENSE_TEMPLATES = {
    "agpl": _gnu_templates("GNU Affero General Public License"),
    "all-rights-reserved": ["All rights reserved"],
    "apache": [
        _APACHE,
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd-2-clause": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}", "BSD-2-Clause"],
    "bsd-3-clause": [
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        "BSD-3-Clause",
    ],
    "cc-by": _creative_commons_templates("BY 4.0", "Attribution"),
    "cc-by-nc": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "cc-by-nc-sa": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "cc-by-nd": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "cc0": ["CC0 1.0", "creativecommons.org/publicdomain/zero"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": [
        *_gnu_templates("GNU General Public License"),
        "SPDX-License-Identifier: GPL",
    ],
    "isc": [_ISC, "SPDX-License-Identifier: ISC"],
    "lgpl": [
        *_gnu_templates("GNU Lesser General Public License"),
        *_gnu_templates("GNU Library General Public License"),
        "SPDX-License-Identifier: LGPL",
    ],
    "mit": [_MIT, "under the MIT License", "SPDX-License-Identifier: MIT"],
    "mpl": [_MPL_2_0, _MPL_1_1, "Mozilla Public License"],
    "unlicense": [_UNLICENSE],
}
