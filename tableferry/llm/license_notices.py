"""Built-in templates for common licence notices."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import records_to_df

TEMPLATE_COLUMNS = "license string, family string, text string"


class Notice(NamedTuple):
    """A notice template for a licence, identified by SPDX ID. Licences in a family have near-identical wording."""

    license: str
    family: str
    text: str


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Licences with a standard header or opening paragraph, as (SPDX ID, family, aliases, text).
_STANDARD_TEXTS = (
    (
        "MIT",
        "MIT",
        ("the MIT License",),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    (
        "Apache-2.0",
        "Apache",
        (
            "the Apache License, Version 2.0",
            "the Apache License 2.0",
            "the Apache 2.0 License",
        ),
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "BSD", ("the BSD 2-Clause License",), _BSD_CLAUSES),
    (
        "BSD-3-Clause",
        "BSD",
        ("the BSD 3-Clause License",),
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "ISC",
        ("the ISC License",),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "MPL",
        ("the Mozilla Public License 2.0", "the Mozilla Public License, Version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "Unlicense",
        ("the Unlicense",),
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "CC0-1.0",
        "CC0",
        ("CC0 1.0",),
        "has waived all copyright and related or neighboring rights to this work",
    ),
    ("LicenseRef-All-Rights-Reserved", "Reserved", (), "All rights reserved."),
)

# GNU licence short name -> (full name, versions).
_GNU = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}

# The Creative Commons conditions, their combinations and their versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")

# Phrases that precede the licence name in a one-line statement.
_STATEMENT_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)


def common_notices(spark: SparkSession) -> DataFrame:
    """Return ``(license, family, text)`` rows for the headers and one-line statements of widely used licences."""
    return records_to_df(spark, _generate_notices(), TEMPLATE_COLUMNS)


def _generate_notices() -> Iterator[Notice]:
    for license_id, family, aliases, text in (
        *_STANDARD_TEXTS,
        *_gnu_texts(),
        *_creative_commons_texts(),
    ):
        statements = [
            f"{prefix} {alias}" for alias in aliases for prefix in _STATEMENT_PREFIXES
        ]
        for notice_text in (
            text,
            f"SPDX-License-Identifier: {license_id}",
            *statements,
        ):
            yield Notice(license_id, family, notice_text)


def _gnu_texts() -> Iterator[tuple[str, str, tuple[str, ...], str]]:
    for short_name, (name, versions) in _GNU.items():
        for version in versions:
            header = (
                f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
                f"Software Foundation, either version {version} of the License"
            )
            aliases = (
                f"the {name}, version {version}",
                f"the {name} v{version}",
                f"the {short_name}v{version}",
            )
            yield f"{short_name}-{float(version)}", "GNU", aliases, header


def _creative_commons_texts() -> Iterator[tuple[str, str, tuple[str, ...], str]]:
    for code in _CC_LICENSES:
        conditions = "-".join(
            _CC_CONDITIONS[condition] for condition in code.split("-")
        )
        for version in _CC_VERSIONS:
            yield f"CC-{code}-{version}", "CC", (
                f"CC {code} {version}",
            ), f"Creative Commons {conditions} {version}"
