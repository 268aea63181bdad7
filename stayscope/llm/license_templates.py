"""Text templates for common licenses and license notices, by SPDX identifier.

The full texts of long licenses are stored in ``license_texts``, as published by their stewards.
"""

from dataclasses import dataclass
from importlib.resources import files

from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Template:
    """A license text or notice to match. All ``key_words`` must align; list the rarest first.

    Keywords distinguish templates that coverage alone cannot, such as notices that differ only in
    license name or version.
    """

    license: str
    text: str
    key_words: str = ""


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _creative_commons_ids(*variants: str) -> list[str]:
    return [
        f"CC-{variant}-{version}" for variant in variants for version in _CC_VERSIONS
    ]


# License families, ordered from least to most restrictive.
FAMILIES = {
    "public_domain": ["CC0-1.0", "Unlicense"],
    "permissive": [
        *(
            "MIT",
            "ISC",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "Apache-2.0",
            "Artistic-1.0-Perl",
        ),
        *_creative_commons_ids("BY"),
    ],
    "copyleft": [
        *(
            "MPL-1.1",
            "MPL-2.0",
            "LGPL-2.0",
            "LGPL-2.1",
            "LGPL-3.0",
            "GFDL-1.2",
            "GFDL-1.3",
        ),
        *("GPL-1.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0"),
        *_creative_commons_ids("BY-SA"),
    ],
    "restricted": [
        *_creative_commons_ids("BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"),
        ALL_RIGHTS_RESERVED,
    ],
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {kind} General Public License as published by the Free Software Foundation, either version
{version} of the License"""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.0": ("Library", "2"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _cc_name_for_version(name: str, version: str) -> str:
    return name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")


NOTICES = (
    Template("MIT", _MIT),
    Template("MIT", "under the MIT License", "MIT license"),
    Template("ISC", _ISC),
    Template("ISC", "under the ISC License", "ISC license"),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-2-Clause", "under the BSD 2-Clause License", "BSD 2"),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("BSD-3-Clause", "under the BSD 3-Clause License", "BSD 3"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template("Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"),
    Template("Apache-2.0", "under the Apache 2.0 License", "Apache 2"),
    Template("MPL-2.0", _MOZILLA, "Mozilla 2"),
    Template("MPL-2.0", "under the Mozilla Public License, Version 2.0", "Mozilla 2"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    Template("CC0-1.0", "under CC0 1.0", "CC0"),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved", "reserved"),
    *(
        Template(
            name, text.format(kind=kind, version=version), f"{issuer} {kind} {version}"
        )
        for name, (kind, version) in _GNU_LICENSES.items()
        for text, issuer in (
            (_GNU, ""),
            ("under the GNU {kind} General Public License, version {version}", "GNU"),
        )
    ),
    *(
        Template(
            f"GFDL-{version}",
            f"under the terms of the GNU Free Documentation License, Version {version}",
            f"GNU Documentation {version}",
        )
        for version in ("1.2", "1.3")
    ),
    *(
        Template(
            f"CC-{variant}-{version}", f"{prefix} {name} {version}", f"{name} {version}"
        )
        for variant, full_name in _CREATIVE_COMMONS.items()
        for version in _CC_VERSIONS
        for prefix, name in (
            ("under", f"CC {variant}"),
            ("Creative", f"Commons {_cc_name_for_version(full_name, version)}"),
        )
    ),
)
FULL_TEXTS = tuple(
    Template(file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=str)
)
TEMPLATES = NOTICES + FULL_TEXTS
