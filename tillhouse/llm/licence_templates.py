"""Licence notice templates and hard negatives for training the licence classifier."""

from collections.abc import Mapping, Sequence


def build_notice_templates(
    names: Sequence[str], identifiers: Sequence[str], *passages: str
) -> tuple[str, ...]:
    """Build a licence family's templates from common citation formats and licence ``passages``."""
    citation_formats = (
        "under {}",
        "under the {}",
        "under a {}",
        "terms of the {}",
        "License: {}",
    )
    return (
        *(citation.format(name) for name in names for citation in citation_formats),
        *(f"SPDX-License-Identifier: {identifier}" for identifier in identifiers),
        *passages,
    )


# Each family lists its names, SPDX identifiers and distinctive passages from the licence text.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "AGPL": build_notice_templates(
        ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"],
        ["AGPL-3.0"],
        "You should have received a copy of the GNU Affero General Public License",
    ),
    "Apache": build_notice_templates(
        ["Apache License", "Apache Software License", "Apache 2.0"],
        ["Apache-2.0"],
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS',
    ),
    "BSD": build_notice_templates(
        [
            "BSD License",
            "BSD 2-Clause",
            "BSD 3-Clause",
            "BSD-style license",
            "New BSD License",
        ],
        ["BSD-2-Clause", "BSD-3-Clause"],
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
    ),
    "CC-BY": build_notice_templates(
        [
            "CC BY",
            "Creative Commons Attribution License",
            "Creative Commons Attribution 4.0",
        ],
        ["CC-BY-4.0"],
    ),
    "CC-BY-NC": build_notice_templates(
        [
            "CC BY-NC",
            "CC BY-NC-ND",
            "CC BY-NC-SA",
            "Creative Commons Attribution-NonCommercial",
        ],
        ["CC-BY-NC-4.0"],
    ),
    "CC-BY-ND": build_notice_templates(
        ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
        ["CC-BY-ND-4.0"],
    ),
    "CC-BY-SA": build_notice_templates(
        ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
        ["CC-BY-SA-4.0"],
    ),
    "GPL": build_notice_templates(
        ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
        ["GPL-2.0", "GPL-3.0"],
        "You should have received a copy of the GNU General Public License",
    ),
    "ISC": build_notice_templates(
        ["ISC License"],
        ["ISC"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "LGPL": build_notice_templates(
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
        ],
        ["LGPL-2.1", "LGPL-3.0"],
        "You should have received a copy of the GNU Lesser General Public License",
    ),
    "MIT": build_notice_templates(
        ["MIT License", "Expat License"],
        ["MIT"],
        "License: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ),
    "MPL": build_notice_templates(
        ["Mozilla Public License", "MPL"],
        ["MPL-2.0"],
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "proprietary": build_notice_templates(
        ["proprietary license"],
        [],
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "public-domain": build_notice_templates(
        ["CC0", "Unlicense"],
        ["CC0-1.0", "Unlicense"],
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Boilerplate that surrounds a licence citation and is not specific to any family.
NOTICE_PREFIXES = (
    "",
    "Available",
    "Distributed",
    "Licensed",
    "Released",
    "This project is released",
    "This work is licensed",
    "This program is free software: you can redistribute it and/or modify it",
)
NOTICE_SUFFIXES = (
    "",
    "2.0",
    "4.0",
    "4.0 International License",
    "version 2.0",
    "version 3",
    "as published by the Free Software Foundation",
    "See the LICENSE file for details",
    "you may not use this file except in compliance with the License",
)

# Placeholder for an out-of-vocabulary licence name, so it is excluded from the features.
UNSEEN_NAME = "unseenname"
# Sentences that share words with notices but name no known family.
HARD_NEGATIVES = (
    *build_notice_templates(
        [
            UNSEEN_NAME,
            f"{UNSEEN_NAME} License",
            f"{UNSEEN_NAME} Public License",
            "same license",
        ],
        [f"{UNSEEN_NAME}-1.0", f"{UNSEEN_NAME}-2.0"],
    ),
    "A driving license is required under the law",
    "All seats are reserved, and the rights of passengers are protected",
    "Creative people met in the House of Commons",
    "Permission to land was granted free of charge",
    "The Apache server and the Mozilla browser run on BSD and on GNU systems",
    "The library is open to the general public",
    "They studied at MIT under a well-known professor",
)
