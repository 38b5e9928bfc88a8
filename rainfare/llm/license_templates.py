"""Templates of standard license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice text with its SPDX license id and its family of similarly worded licenses."""

    license: str
    family: str
    text: str


def _build_gnu_templates(
    short_name: str, title: str, version: str
) -> list[LicenseTemplate]:
    spdx_id = f"{short_name}-{float(version):.1f}"
    notices = (
        f"licensed under the GNU {title}, version {version}",
        f"""is free software: you can redistribute it and/or modify it under the terms of the GNU
        {title} as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version.""",
    )
    return [LicenseTemplate(spdx_id, "GNU", notice) for notice in notices]


def _build_creative_commons_templates(terms: str, title: str) -> list[LicenseTemplate]:
    notices = (
        f"Licensed under CC {terms} 4.0",
        f"licensed under a Creative Commons {title} 4.0 International License",
    )
    return [
        LicenseTemplate(f"CC-{terms}-4.0", "Creative Commons", notice)
        for notice in notices
    ]


# Notices and operative clauses of common public licenses, in their official wording.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of
    the Software."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at"""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
    v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)
_CC0_WAIVER = "has waived all copyright and related or neighboring rights to this work"

TEMPLATES = (
    LicenseTemplate("MIT", "MIT", "Released under the MIT License"),
    LicenseTemplate("MIT", "MIT", "Licensed under the MIT License"),
    LicenseTemplate("MIT", "MIT", _MIT_GRANT),
    LicenseTemplate(
        "Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("Apache-2.0", "Apache", _APACHE_HEADER),
    LicenseTemplate("BSD-2-Clause", "BSD", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", "BSD", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    LicenseTemplate("ISC", "ISC", _ISC_GRANT),
    LicenseTemplate("MPL-2.0", "Mozilla", _MOZILLA_HEADER),
    LicenseTemplate("Unlicense", "Unlicense", _UNLICENSE_GRANT),
    LicenseTemplate("CC0-1.0", "CC0", _CC0_WAIVER),
    *_build_gnu_templates("GPL", "General Public License", "2"),
    *_build_gnu_templates("GPL", "General Public License", "3"),
    *_build_gnu_templates("LGPL", "Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL", "Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL", "Affero General Public License", "3"),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "Reserved", "All rights reserved"
    ),
)
