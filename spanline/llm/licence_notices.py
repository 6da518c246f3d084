"""Training data for the licence classifier.

``NOTICES`` maps each licence family to common licence notices and excerpts from the published
licence texts. ``NEGATIVE_EXAMPLES`` contains sentences with similar vocabulary but no licence grant.
"""

_GRANT_TEMPLATES = (
    "This work is licensed under the {}.",
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Available under the {}.",
    "Licensed under a {}.",
    "License: {}",
)


def _build_notices(
    names: list[str], spdx_ids: list[str], *excerpts: str
) -> tuple[str, ...]:
    grants = (template.format(name) for name in names for template in _GRANT_TEMPLATES)
    spdx_tags = (f"SPDX-License-Identifier: {spdx_id}" for spdx_id in spdx_ids)
    return (*grants, *spdx_tags, *excerpts)


def _build_gnu_notices(
    name: str, short_name: str, versions: list[str]
) -> tuple[str, ...]:
    return _build_notices(
        [name, f"GNU {short_name}", *(f"{name}, version {v}" for v in versions)]
        + [f"{short_name}v{version}" for version in versions],
        [f"{short_name}-{float(version)}" for version in versions],
        f"you can redistribute it and/or modify it under the terms of the {name} as published by "
        "the Free Software Foundation",
        f"You should have received a copy of the {name} along with this",
    )


def _build_creative_commons_notices(code: str, terms: str) -> tuple[str, ...]:
    return _build_notices(
        [
            f"CC {code} 4.0",
            f"CC {code} 3.0",
            f"Creative Commons {terms} 4.0 International License",
        ],
        [f"CC-{code}-4.0", f"CC-{code}-3.0"],
        f"Creative Commons {terms} License",
        f"creativecommons.org/licenses/{code.lower()}/4.0",
    )


NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": _build_notices(
        ["MIT License"],
        ["MIT"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache": _build_notices(
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
        ["Apache-2.0"],
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": _build_notices(
        [
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "3-clause BSD License",
        ],
        ["BSD-2-Clause", "BSD-3-Clause"],
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
    ),
    "ISC": _build_notices(
        ["ISC License"],
        ["ISC"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": _build_gnu_notices("GNU General Public License", "GPL", ["2", "3"]),
    "LGPL": _build_gnu_notices(
        "GNU Lesser General Public License", "LGPL", ["2.1", "3"]
    ),
    "AGPL": _build_gnu_notices("GNU Affero General Public License", "AGPL", ["3"]),
    "MPL": _build_notices(
        ["Mozilla Public License", "Mozilla Public License 2.0"],
        ["MPL-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL": _build_notices(
        ["Eclipse Public License", "Eclipse Public License 2.0"], ["EPL-2.0"]
    ),
    "CC-BY": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _build_creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": (
        *_build_creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
        *_build_creative_commons_notices(
            "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
        ),
        *_build_creative_commons_notices(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ),
    ),
    "public-domain": _build_notices(
        ["CC0 1.0", "Unlicense"],
        ["CC0-1.0", "Unlicense"],
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced",
    ),
}

NEGATIVE_EXAMPLES = (
    "She renewed her driving license last spring.",
    "The bar is licensed to sell wine under the new law.",
    "He studied at MIT and later taught there.",
    "The Apache server was upgraded to version 2.4 overnight.",
    "The prisoner was released under the terms of the amnesty.",
    "The general public has the right to attend the hearing.",
    "All seats are reserved for members.",
    "Human rights belong to all people.",
    "The report was distributed under the supervision of the board.",
    "Permission to land was granted free of charge.",
    "The eclipse was visible to the public for two minutes.",
    "The House of Commons debated funding for creative work.",
    "This work is available in the library.",
    "Send a copy by mail and cc the manager.",
    "Compile it with the GNU tools, or on BSD with the system compiler.",
    "Which license should a new project choose?",
)
