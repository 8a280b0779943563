"""Text templates used for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice or passage of at least three words that identifies a licence."""

    license: str
    text: str


# Standard notices and opening passages of common licences, keyed by SPDX identifier where one exists.
_LICENSE_TEXTS = {
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "LGPL": ("GNU Lesser General Public License",),
    "AGPL": ("GNU Affero General Public License",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "all-rights-reserved": ("All rights reserved",),
}
TEMPLATES = tuple(
    LicenseTemplate(name, text)
    for name, texts in _LICENSE_TEXTS.items()
    for text in texts
)
