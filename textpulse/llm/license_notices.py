"""Templates for common license notices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# One-line notices and standard license boilerplate, labelled with the SPDX identifier where one exists.
NOTICES = (
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    *(
        (f"CC-{abbrev}-4.0", f"Licensed under CC {abbrev} 4.0.")
        for abbrev in _CREATIVE_COMMONS
    ),
    *(
        (f"CC-{abbrev}-4.0", f"Creative Commons {full_name} 4.0 International")
        for abbrev, full_name in _CREATIVE_COMMONS.items()
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.",
    ),
    (
        "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    *(
        (
            name,
            f"is free software: you can redistribute it and/or modify it under the terms of the GNU {variant} Public "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at "
            "your option) any later version.",
        )
        for name, variant, version in (
            ("GPL-2.0-or-later", "General", "2"),
            ("GPL-3.0-or-later", "General", "3"),
            ("LGPL-2.1-or-later", "Lesser General", "2.1"),
            ("LGPL-3.0-or-later", "Lesser General", "3"),
            ("AGPL-3.0-or-later", "Affero General", "3"),
        )
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction,',
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def build_notice_table(
    spark: SparkSession, notices: Iterable[tuple[str, str]] = NOTICES
) -> DataFrame:
    """Build a DataFrame of ``(license, text)`` templates from ``notices``."""
    rows = F.array(
        *(
            F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
            for name, text in notices
        )
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(rows.cast("array<struct<license: string, text: string>>"))
    )
