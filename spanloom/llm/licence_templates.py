"""Licence notice templates: names and standard phrases for each licence family."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceFamily:
    """A licence family's `names` (substituted into NOTICE_FRAMES) and standalone `phrases`."""

    names: tuple[str, ...]
    phrases: tuple[str, ...] = ()


def _build_creative_commons_family(code: str, name_suffix: str = "") -> LicenceFamily:
    full_name = f"Creative Commons Attribution{name_suffix}"
    return LicenceFamily(
        (
            *(
                f"CC {code} {version}"
                for version in ("1.0", "2.0", "2.5", "3.0", "4.0", "licence")
            ),
            f"{full_name} 2.0 Generic",
            f"{full_name} 2.5 Generic",
            f"{full_name} 3.0 Unported",
            f"{full_name} 4.0 International",
            f"{full_name} License",
        )
    )


FAMILIES = {
    "agpl": LicenceFamily(
        ("AGPL-3.0", "AGPLv3", "GNU AGPL", "GNU Affero General Public License")
    ),
    "apache": LicenceFamily(
        (
            "Apache-2.0",
            "Apache License",
            "Apache License, Version 2.0",
            "Apache Software License",
        ),
        (
            "Unless required by applicable law or agreed to in writing, software distributed "
            'under the License is distributed on an "AS IS" BASIS',
        ),
    ),
    "bsd": LicenceFamily(
        ("BSD-2-Clause", "BSD-3-Clause", "BSD License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met",
        ),
    ),
    "cc-by": _build_creative_commons_family("BY"),
    "cc-by-nc": _build_creative_commons_family("BY-NC", "-NonCommercial"),
    "cc-by-nc-nd": _build_creative_commons_family(
        "BY-NC-ND", "-NonCommercial-NoDerivatives"
    ),
    "cc-by-nc-sa": _build_creative_commons_family(
        "BY-NC-SA", "-NonCommercial-ShareAlike"
    ),
    "cc-by-nd": _build_creative_commons_family("BY-ND", "-NoDerivatives"),
    "cc-by-sa": _build_creative_commons_family("BY-SA", "-ShareAlike"),
    "gpl": LicenceFamily(
        (
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
            "GNU GPL",
            "GNU General Public License",
        )
    ),
    "isc": LicenceFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",
            "SPDX-License-Identifier: ISC",
        ),
    ),
    "lgpl": LicenceFamily(
        (
            "LGPL-2.1",
            "LGPL-3.0",
            "GNU LGPL",
            "GNU Lesser General Public License",
            "GNU Library General Public License",
        )
    ),
    "mit": LicenceFamily(
        ("MIT License", "MIT-style license"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files",
            "SPDX-License-Identifier: MIT",
        ),
    ),
    "mpl": LicenceFamily(("MPL-1.1", "MPL-2.0", "Mozilla Public License")),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved",
            "No part of this publication may be reproduced without prior written permission",
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
        ),
    ),
    "public-domain": LicenceFamily(
        ("CC0 1.0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
        ),
    ),
}

# Notice templates used for training. "{}" is replaced with a licence name.
NOTICE_FRAMES = (
    "{}",
    "Content is available under {} unless otherwise noted.",
    "Distributed under the terms of the {}.",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "Released under the {}.",
    "SPDX-License-Identifier: {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version 3, or any later version.",
    "This Source Code Form is subject to the terms of the {}, v. 2.0.",
    "This work is licensed under the {}, version 2.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "You should have received a copy of the {} along with this program.",
)

# Templates held out from training and used to calibrate the model.
CALIBRATION_FRAMES = (
    "Copying is allowed according to the {}.",
    "For the conditions, read the {} that comes with the download.",
    "Image credit: the author, {}",
    "Reuse is welcome ({}).",
)

# Matches a negated licence clause up to the end of the sentence, a semicolon or "but".
NEGATION_PATTERN = (
    r"(?is)(\bnot|n['’]t|\bnever|\bno\s+longer)\s+(\w+\s+){0,2}(under|covered\s+by|subject\s+to)\b"
    r".*?(\.\s|;|\bbut\b|$)"
)
# Matches the separators between licences in a multi-licence notice.
LICENCE_SEPARATOR_PATTERN = r"(?i)\s(?:or|and)\s|/"
# Ambiguous identifiers that count as licences only when listed alongside another licence.
BARE_IDENTIFIER_PATTERN = r"\b(BSD|ISC|MIT)\b"

# Examples for the unknown class: licences outside the known families, and sentences that only
# resemble notices.
OTHER_LICENCES = (
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Open Government Licence",
    "zlib License",
)
HARD_NEGATIVES = (
    "All rights and duties pass to the new owner.",
    "A driving license is required.",
    "Creative people met in the commons.",
    "Seats are reserved for the general public.",
    "She studied at MIT and works on BSD.",
    "The Apache web server was released in a new version.",
    "The gnu is an antelope.",
    "The restaurant is licensed under local law.",
)
