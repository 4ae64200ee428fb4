"""Short licences, file headers, notices and the digests of long licences, by SPDX identifier."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
The software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim,
damages or other liability, whether in an action of contract, tort or otherwise, arising from, out
of or in connection with the software or the use or other dealings in the software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
all copies."""
_ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness. In no
event shall the author be liable for any special, direct, indirect, or consequential damages or any
damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is"
and any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the
copyright holder or contributors be liable for any direct, indirect, incidental, special,
exemplary, or consequential damages (including, but not limited to, procurement of substitute goods
or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or
otherwise) arising in any way out of the use of this software, even if advised of the possibility
of such damage."""

_APACHE_TITLE = (
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
)
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_DISCLAIMER = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "as is" basis, without warranties or conditions of any kind, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# Each licence's text and the optional titles that may precede it.
_FULL_TEXTS = {
    "MIT": ([_MIT], ("MIT License", "The MIT License", "The MIT License (MIT)")),
    "ISC": (
        [_ISC_GRANT, _ISC_CONDITION, _ISC_DISCLAIMER],
        ("ISC License", "The ISC License"),
    ),
    "0BSD": ([_ISC_GRANT, _ISC_DISCLAIMER], ("BSD Zero Clause License",)),
    "BSD-2-Clause": ([_BSD_CONDITIONS, _BSD_DISCLAIMER], ("BSD 2-Clause License",)),
    "BSD-3-Clause": (
        [_BSD_CONDITIONS, _BSD_ENDORSEMENT, _BSD_DISCLAIMER],
        ("BSD 3-Clause License",),
    ),
}

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", 2),
    "GPL-3.0": ("GNU General Public License", 3),
    "LGPL-3.0": ("GNU Lesser General Public License", 3),
    "AGPL-3.0": ("GNU Affero General Public License", 3),
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Licence names and prefixes used to generate one-line notices.
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "CC0-1.0": "CC0 1.0",
    **{
        f"{spdx_id}-only": f"the {name}, version {version}"
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
    **{f"CC-{terms}-4.0": f"CC {terms} 4.0" for terms in _CREATIVE_COMMONS},
}
_NOTICE_PREFIXES = ("Licensed", "Released", "Distributed", "This work is licensed")

KNOWN_TEXTS = (
    *(
        (spdx_id, "\n".join([title, *parts]))
        for spdx_id, (parts, titles) in _FULL_TEXTS.items()
        for title in ("", *titles)
    ),
    ("Apache-2.0", _APACHE_TITLE),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", f"{_APACHE_GRANT}\n{_APACHE_DISCLAIMER}"),
    ("MPL-2.0", _MOZILLA_HEADER),
    *(
        (f"{spdx_id}-or-later", _GNU_HEADER.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (spdx_id, f"{prefix} under {name}.")
        for spdx_id, name in _LICENSE_NAMES.items()
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Digests of the published texts of long licences, precomputed with ``licenses.build_catalog``.
KNOWN_DIGESTS = (
    ("Apache-2.0", "6ecbe486690fac3c8ebc22330cf773f93e73316ac41d8510cc06c51a64b77ab1"),
    (
        "Artistic-1.0-Perl",
        "c4df15d5190c5ac02668a62aca82df087d640908de6578c8d4c6c95e3aa52d15",
    ),
    ("CC0-1.0", "465c73c151a8e3afe11310a0fd72acb065543590ee0202b20e7e5fbd83c01418"),
    (
        "GFDL-1.2-only",
        "5178e06c7750f7761aeee00498d59c76e0a318f1097f84e5a56587a3a51edb1e",
    ),
    (
        "GFDL-1.3-only",
        "59297bceac8f1a6b5756c2be78fd42fcdfde20cffaa83cdbab6d9772228d7586",
    ),
    (
        "GPL-1.0-only",
        "8fcfaa62b5e3437cd593324c91eade8efddb5ad5fbdb933d1c11e54e15caa09c",
    ),
    (
        "GPL-2.0-only",
        "984abf6188b7636251fdafe9eed784601cd137d5d4e1cb9869abac5ed1b83b0f",
    ),
    (
        "GPL-3.0-only",
        "a7c6286d4d50656ac81a90c379e925be5db93452fbd1005d8452b4ec6c89cc50",
    ),
    (
        "LGPL-2.0-only",
        "a361a083ef3901d56caced056400bff25b88a4b7899ec8038373c058c0f6e7d9",
    ),
    (
        "LGPL-2.1-only",
        "4f72ad17f3c5e023122fe19147a74bc46aa99fb19cc3ae15637992c0b3d7172a",
    ),
    (
        "LGPL-3.0-only",
        "8f91c9b2e512423984d9200268225573b47540b85b2fb9c021a5a8a25d9333de",
    ),
    ("MPL-1.1", "2d80d52a1415ee4c64edcb89af0fecdcfede25cc99b77f683a0675da4dcccbed"),
    ("MPL-2.0", "7eec3a469f0349c4486fb07c6855322ecc5f8864cdbb0bdc430f761df5a594cb"),
    # Variants without the appendix that follows 'END OF TERMS AND CONDITIONS'.
    ("Apache-2.0", "03cabbe885b9e3579b44789f9ae219461aa23ff31d1757e7e5171ca1bfdc973e"),
    (
        "GPL-1.0-only",
        "4027ba588d45e4c8ad04dc87d48977d239d3475d000fdb1dad7e73f5e313fe7f",
    ),
    (
        "GPL-2.0-only",
        "b41733b29f7048278c694b11062ba4e7f605d966729ac7b082329e633dd5d660",
    ),
    (
        "GPL-3.0-only",
        "8120acab357415e2b14fdd1cc661902256d948880c8258a0de8ffa9bba2ae9d0",
    ),
    (
        "LGPL-2.0-only",
        "93f9cbfd7f96bd2f44ef10d398e1f89260150e847a4fd2dc634b728c8019107b",
    ),
    (
        "LGPL-2.1-only",
        "7e4eb4215b42497335ada69df24435ff53be0dc78f3885218eba68b19db54c6c",
    ),
)
