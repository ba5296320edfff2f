"""Grant and header text templates for common licenses, keyed by SPDX identifier."""

# Format strings for one-line license notices.
_NOTICES = (
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
)

# License names substituted into the one-line notices.
_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "EPL-2.0": ("Eclipse Public License, Version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
}

# Boilerplate shared by the BSD licenses and by the GNU licenses, respectively.
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution. {} This software is provided by the copyright holders and contributors as is and"
    " any express or implied warranties, including, but not limited to, the implied warranties of merchantability and"
    " fitness for a particular purpose are disclaimed. In no event shall the copyright holder or contributors be"
    " liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not"
    " limited to, procurement of substitute goods or services; loss of use, data, or profits; or business"
    " interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort"
    " (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the"
    " possibility of such damage."
)
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public"
    " License as published by the Free Software Foundation, either version {} of the License, or (at your option) any"
    " later version."
)

# Grant paragraphs from source headers and license files, plus the titles of long licenses.
_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,"
        " and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSD-2-Clause": (_BSD_TERMS.format(""),),
    "BSD-3-Clause": (
        _BSD_TERMS.format(
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
            " promote products derived from this software without specific prior written permission."
        ),
    ),
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "GPL-2.0": (
        "GNU General Public License Version 2, June 1991",
        _GNU_GRANT.format("General", "2"),
    ),
    "GPL-3.0": (
        "GNU General Public License Version 3, 29 June 2007",
        _GNU_GRANT.format("General", "3"),
    ),
    "LGPL-2.1": (
        "GNU Lesser General Public License Version 2.1, February 1999",
        _GNU_GRANT.format("Lesser General", "2.1"),
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License Version 3, 29 June 2007",
        _GNU_GRANT.format("Lesser General", "3"),
    ),
    "AGPL-3.0": (
        "GNU Affero General Public License Version 3, 19 November 2007",
        _GNU_GRANT.format("Affero General", "3"),
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# "All rights reserved" also precedes many open-source licenses, so it applies only if the text has no license grant.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = (
    *(
        (key, notice.format(name))
        for key, names in _NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
    *((key, f"SPDX-License-Identifier: {key}") for key in _NAMES | _PASSAGES),
    *((key, passage) for key, passages in _PASSAGES.items() for passage in passages),
    (RIGHTS_RESERVED, "All rights reserved."),
    (RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
)
