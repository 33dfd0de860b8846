"""Licence notice templates, as ``(license, text)`` pairs.

Each text is a common short reference to a public licence or a distinctive sentence from it.
Licences use their SPDX identifier where one exists. Matching ignores case and punctuation.
"""

_GNU_NAMES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = [
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("GFDL", "the GNU Free Documentation License"),
    (
        "GPL",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("MIT", "the MIT License"),
    ("MIT", "License-Identifier: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (f"{code}-{float(version)}", f"{name}, version {version}")
        for code, (name, versions) in _GNU_NAMES.items()
        for version in versions
    ),
    *(
        (f"CC-{code}-4.0", text)
        for code, name in _CREATIVE_COMMONS_NAMES.items()
        for text in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
]
