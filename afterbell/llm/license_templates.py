"""Templates for common license texts and notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice to match. Its `key_words` distinguish it from similar templates and must all align."""

    license: str
    key_words: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

# (SPDX identifier, variant, version) for each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _build_gnu_templates(license: str, variant: str, version: str) -> list[Template]:
    name = f"GNU {variant} General Public License"
    key_words = f"GNU {variant} {version}"
    texts = [f"{name}, version {version}", _GNU.format(name=name, version=version)]
    short_name = f"{license.partition('-')[0]}v{version}"
    return [
        *(Template(license, key_words, text) for text in texts),
        Template(license, f"GNU {variant} v{version}", f"{name} v{version}"),
        Template(license, short_name, short_name),
    ]


def _build_cc_templates(code: str, version: str) -> list[Template]:
    terms = " ".join(_CC_TERMS[term] for term in code.split("-"))
    names = [f"CC {code} {version}", f"Creative Commons {terms} {version}"]
    return [Template(f"CC-{code}-{version}", name, name) for name in names]


def _build_tag_template(license: str) -> Template:
    tag = f"SPDX-License-Identifier: {license}"
    return Template(license, tag, tag)


_TEXT_TEMPLATES = (
    Template("MIT", "MIT License", "the MIT License"),
    Template("MIT", "MIT License", "License: MIT"),
    Template("MIT", "hereby sublicense", _MIT),
    Template("ISC", "ISC License", "ISC License"),
    Template("ISC", "hereby fee", _ISC),
    Template("BSD-2-Clause", "BSD 2-Clause", "BSD 2-Clause"),
    Template("BSD-2-Clause", "Redistributions", _BSD),
    Template("BSD-3-Clause", "BSD 3-Clause", "BSD 3-Clause"),
    Template("BSD-3-Clause", "Redistributions endorse", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache 2.0 License", "Apache 2.0 License"),
    Template("Apache-2.0", "Apache 2.0", _APACHE),
    Template("MPL-2.0", "Mozilla License 2.0", "Mozilla Public License, version 2.0"),
    Template("MPL-2.0", "Mozilla 2.0", _MPL),
    Template("Unlicense", "unencumbered", _UNLICENSE),
    Template("CC0-1.0", "CC0 1.0", "CC0 1.0"),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "All rights reserved"
    ),
    *(
        template
        for gnu_license in _GNU_LICENSES
        for template in _build_gnu_templates(*gnu_license)
    ),
    *(
        template
        for code in _CC_CODES
        for version in ("3.0", "4.0")
        for template in _build_cc_templates(code, version)
    ),
)
TEMPLATES = (
    *_TEXT_TEMPLATES,
    *map(
        _build_tag_template, sorted({template.license for template in _TEXT_TEMPLATES})
    ),
)
