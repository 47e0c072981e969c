"""Notice templates used to detect licenses in documents."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class Template(NamedTuple):
    """A license notice. ``license`` is the SPDX id where one exists, and ``category`` is one of ``CATEGORIES``."""

    license: str
    category: str
    text: str


# Standard short notices for common licenses, plus license text excerpts that are often pasted into documents.
_NOTICES = {
    ("CC0-1.0", "public_domain"): [
        "CC0 1.0 Universal",
        "dedicated to the public domain",
    ],
    ("Unlicense", "public_domain"): [
        "This is free and unencumbered software released into the public domain."
    ],
    ("MIT", "permissive"): [
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so""",
    ],
    ("ISC", "permissive"): [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    ("Apache-2.0", "permissive"): [
        "Apache License, Version 2.0",
        "under the Apache License 2.0",
    ],
    ("BSD-2-Clause", "permissive"): [
        "BSD 2-Clause License",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ],
    ("BSD-3-Clause", "permissive"): [
        "BSD 3-Clause License",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met ... nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    ],
    ("CC-BY-4.0", "permissive"): ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    ("CC-BY-SA-4.0", "copyleft"): [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ],
    ("MPL-2.0", "copyleft"): [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ],
    ("LGPL-2.1", "copyleft"): ["Lesser General Public License, version 2"],
    ("LGPL-3.0", "copyleft"): ["Lesser General Public License, version 3"],
    ("LGPL", "copyleft"): ["GNU Lesser General Public License as published"],
    ("GPL-2.0", "copyleft"): ["GNU General Public License, version 2"],
    ("GPL-3.0", "copyleft"): ["GNU General Public License, version 3"],
    ("GPL", "copyleft"): ["GNU General Public License as published"],
    ("AGPL-3.0", "copyleft"): ["GNU Affero General Public License"],
    ("CC-BY-ND-4.0", "restricted"): [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ],
    ("CC-BY-NC-4.0", "restricted"): [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ],
    ("CC-BY-NC-SA-4.0", "restricted"): [
        "CC BY-NC-SA 4.0",
        "Attribution-NonCommercial-ShareAlike 4.0",
    ],
    ("CC-BY-NC-ND-4.0", "restricted"): [
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    ("All-Rights-Reserved", "proprietary"): ["All rights reserved."],
}

COMMON_TEMPLATES = tuple(
    Template(*license_key, text)
    for license_key, texts in _NOTICES.items()
    for text in texts
)
