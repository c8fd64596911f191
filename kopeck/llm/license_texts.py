"""Reference texts used to train the licence classifier and verify its predictions."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The names of a licence family and sentences from its standard notices."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_gnu_family(qualifier: str, abbr: str) -> LicenseFamily:
    title = f"GNU {qualifier}General Public License"
    return LicenseFamily(
        (
            title,
            f"{title}, version 3",
            f"GNU {abbr}",
            f"{abbr}v2",
            f"{abbr}v3",
            f"{abbr}-2",
            f"{abbr}-3.0",
        ),
        (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
            "as published by the Free Software Foundation.",
            f"You should have received a copy of the {title} along with this program.",
        ),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    name_formats = (
        "CC {short}",
        "CC {short} 4.0",
        "Creative Commons {long}",
        "creativecommons.org/licenses/{short}/",
    )
    return LicenseFamily(
        tuple(
            fmt.format(short=short, long=long)
            for short, long in variants
            for fmt in name_formats
        )
    )


# The public names and standard notices of common licences.
LICENSE_FAMILIES = {
    "AGPL": _build_gnu_family("Affero ", "AGPL"),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "3-clause BSD license",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met.",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "GPL": _build_gnu_family("", "GPL"),
    "LGPL": _build_gnu_family("Lesser ", "LGPL"),
    "MIT": LicenseFamily(
        (
            "MIT License",
            "MIT Licence",
            "License: MIT",
            "MIT-style license",
            "Expat License",
        ),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Copyright the authors. All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}

# Format strings for notices that reference a licence by name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}; see the file LICENSE for details.",
    "Text is available under the {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
)

# Sentences that share vocabulary with notices but grant none of the licences above.
HARD_NEGATIVES = (
    "She studied physics at MIT before moving abroad.",
    "The Apache web server listens on port 80.",
    "Version 2.0 was released under great pressure.",
    "He lost his driving license last year.",
    "The restaurant is licensed under state law to sell wine.",
    "This work is licensed under the terms of a separate agreement.",
    "The museum is open to the general public.",
    "A gnu is a large antelope.",
    "All seats are reserved, and all passengers know their rights.",
    "Please cc me by Friday.",
    "The House of Commons praised the creative industries.",
    "Mozilla makes a web browser, and BSD is an operating system.",
    "The domain name was made public yesterday.",
    "Permission was granted to build a second floor, free of charge.",
    "You should have received a copy of the invoice.",
    "Copyright law differs from country to country.",
    "See the file LICENSE for details.",
    "The attribution of the painting is disputed.",
)
