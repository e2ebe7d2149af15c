"""Templates for common license notices, labelled with SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice. ``telling`` lists the required keywords that distinguish it from similar licenses."""

    license: str
    text: str
    telling: str = ""


# (SPDX id, name as written in notices, required keywords that distinguish it from similar licenses)
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("Apache-2.0", "the Apache 2.0 License", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    ("Artistic-2.0", "the Artistic License 2.0", "Artistic 2"),
    ("BSL-1.0", "the Boost Software License, Version 1.0", "Boost"),
    ("EPL-1.0", "the Eclipse Public License 1.0", "Eclipse 1"),
    ("EPL-2.0", "the Eclipse Public License 2.0", "Eclipse 2"),
    ("EUPL-1.2", "the EUPL, Version 1.2", "EUPL 2"),
    ("GFDL-1.3", "the GNU Free Documentation License, Version 1.3", "Documentation 3"),
    ("ODbL-1.0", "the Open Database License", "Open Database License"),
    ("OFL-1.1", "the SIL Open Font License, Version 1.1", "Open Font"),
    ("Unlicense", "the Unlicense", "Unlicense"),
    ("Zlib", "the zlib License", "zlib"),
)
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
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_VERBS = ("Licensed", "Released", "Distributed", "Available", "This work is licensed")
_LEAD_INS = tuple(
    f"{verb} {connector}"
    for verb in _VERBS
    for connector in ("under", "under the terms of")
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

# License grant clauses and standard file headers.
_GRANTS = (
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    Template(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "Apache 2",
    ),
    Template(
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
        "Mozilla 2",
    ),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", "endorse"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
)


def _build_gnu_header(spdx_id: str, variant: str, version: str) -> Template:
    text = f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        {variant} General Public License as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version."""
    return Template(spdx_id, text, f"GNU {variant} {version}")


def _list_license_names() -> list[tuple[str, str, str]]:
    names = list(_LICENSE_NAMES)
    for spdx_id, variant, version in _GNU_LICENSES:
        name = f"the GNU {variant} General Public License, version {version}"
        short_name = spdx_id.removesuffix(".0").replace("-", "v")
        names += [
            (spdx_id, name, f"GNU {variant} {version}"),
            (spdx_id, f"the {short_name}", short_name),
        ]
    for terms in _CC_LICENSES:
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in _CC_VERSIONS:
            spdx_id = f"CC-{terms}-{version}"
            names.append((spdx_id, f"CC {terms} {version}", spdx_id))
            names.append(
                (
                    spdx_id,
                    f"a Creative Commons {full_name} {version} License",
                    f"{full_name} {version}",
                )
            )
    return names


def _build_tag_templates() -> list[Template]:
    """Build templates for the one-line SPDX tags that source files use in place of a full notice."""
    spdx_ids = dict.fromkeys(spdx_id for spdx_id, _, _ in _list_license_names())
    return [
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}")
        for spdx_id in spdx_ids
    ]


STANDARD_TEMPLATES = (
    *_GRANTS,
    *(_build_gnu_header(*gnu_license) for gnu_license in _GNU_LICENSES),
    *(
        Template(spdx_id, f"{prefix} {name}", keywords)
        for spdx_id, name, keywords in _list_license_names()
        for prefix in _LEAD_INS
    ),
    *_build_tag_templates(),
)
