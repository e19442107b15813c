"""Text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

# Opening phrases of one-sentence licence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
    "Text is available under",
)

# Licence names as they appear in those notices.
_LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "Unlicense": ("the Unlicense",),
}

# The GNU licences with their versions, and the Creative Commons licences with their conditions.
_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
}
_CREATIVE_COMMONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Identifying paragraphs from each licence's text or standard file header.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""
_LICENSE_PARAGRAPHS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Proprietary": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def build_standard_templates() -> list[tuple[str, str]]:
    """Return (licence id, text) pairs. ``BSD`` covers the family; ``Proprietary`` means no licence."""
    names = list(_names())
    notices = [
        (spdx, f"{prefix} {name}")
        for spdx, name in names
        for prefix in _NOTICE_PREFIXES
    ]
    tags = [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(names)]
    headers = [
        (
            f"{family}-{version}",
            _GNU_HEADER.format(name=name, version=version.removesuffix(".0")),
        )
        for family, (name, versions) in _GNU_LICENSES.items()
        for version in versions
    ]
    return [*notices, *tags, *headers, *_LICENSE_PARAGRAPHS.items()]


def _names() -> Iterator[tuple[str, str]]:
    for spdx, names in _LICENSE_NAMES.items():
        yield from ((spdx, name) for name in names)
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            yield f"{family}-{version}", f"the {name}, version {version.removesuffix('.0')}"
            yield f"{family}-{version}", f"the {name} v{version}"
    for code in _CREATIVE_COMMONS:
        conditions = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
        for version in ("3.0", "4.0"):
            yield f"CC-{code}-{version}", f"CC {code} {version}"
            yield f"CC-{code}-{version}", f"a Creative Commons {conditions} {version} License"
