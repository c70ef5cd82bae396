"""Labeled license notices, used as classifier training data and as templates for confirming predictions."""

from __future__ import annotations

from typing import NamedTuple

UNKNOWN = "unknown"


class Notice(NamedTuple):
    family: str
    text: str


# Common names and identifiers for each public license family.
LICENSE_NAMES = {
    "agpl": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "AGPL-3.0",
    ],
    "apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ],
    "bsd": [
        "BSD License",
        "BSD 3-Clause License",
        "Simplified BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "cc-by": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-nd": [
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc-by-sa": [
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "gpl": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "mit": ["MIT", "MIT License", "MIT Licence", "Expat License"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "public-domain": [
        "CC0",
        "CC0 1.0 Universal",
        "Public Domain Dedication",
        "Unlicense",
    ],
}

# Common phrasings for citing a license by name.
CITATION_TEMPLATES = [
    "Available under the {}.",
    "Distributed under the terms of the {}.",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Published under a {} license.",
    "Released under the {}.",
    "SPDX-License-Identifier: {}",
    "This work is licensed under the {}.",
    "Use of this source code is governed by the {}.",
]

# Opening text of standard notices, which do not always name their license.
STANDARD_NOTICES = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "Unauthorized copying of this file is strictly prohibited.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
}
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation."
)

# Synthetic sentences that use license vocabulary but grant none of the licenses above.
HARD_NEGATIVES = [
    "All seats are reserved for members.",
    "Copyright law protects the rights of authors.",
    "He was released under the terms of the treaty.",
    "Human rights belong to all people.",
    "Installing version 2.0 of the software takes a minute.",
    "Mozilla released version 3.0 of its browser to the public.",
    "Permission to land was granted free of charge.",
    "She studied creative writing at MIT.",
    "The Apache web server runs on BSD and GNU systems.",
    "The bar is licensed under state law.",
    "The general public may use the commons.",
    "The source code of this program is available on request.",
    "This work was published under a false name.",
    "You need a driving license to use this road.",
]
OTHER_LICENCES = [
    "Artistic License 2.0",
    "Boost Software License",
    "Eclipse Public License",
    "Open Font License",
]


def build_training_notices() -> list[Notice]:
    """Build the training set from every license name in every citation template, standard notices and negatives."""
    labeled_names = [
        (family, name)
        for family, names in {**LICENSE_NAMES, UNKNOWN: OTHER_LICENCES}.items()
        for name in names
    ]
    return [
        *[
            Notice(family, template.format(name))
            for family, name in labeled_names
            for template in CITATION_TEMPLATES
        ],
        *[
            Notice(family, text)
            for family, texts in STANDARD_NOTICES.items()
            for text in texts
        ],
        *[
            Notice(family, GNU_NOTICE.format(LICENSE_NAMES[family][0]))
            for family in ("agpl", "gpl", "lgpl")
        ],
        *[Notice(UNKNOWN, text) for text in HARD_NEGATIVES],
    ]
