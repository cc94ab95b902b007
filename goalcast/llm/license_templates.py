"""Default notice templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice template. Key phrases are marked with square brackets and must all match word for word."""

    label: str
    wording: str


# Short licence references; every occurrence is reported.
BASE_TEMPLATES = (
    Template("mit", "[under the MIT License]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Standard text of public licences and rights notices, and their SPDX identifiers.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to [deal in the Software without restriction]",
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    Template("gpl-2", "licensed under the [GNU General Public License, version 2]"),
    Template("gpl-3", "licensed under the [GNU General Public License, version 3]"),
    Template(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2 of the License], or (at your option) any later version",
    ),
    Template(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3 of the License], or (at your option) any later version",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("agpl", "under the terms of the [GNU Affero General Public License]"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "dedicated to the public domain under [CC0 1.0] Universal"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by", "licensed under [CC BY 4.0]"),
    Template(
        "cc-by-sa",
        "licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    Template("cc-by-sa", "licensed under [CC BY-SA] 4.0"),
    Template(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    Template("all-rights-reserved", "Copyright. [All rights reserved]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
)

TEMPLATES = (*BASE_TEMPLATES, *NOTICE_TEMPLATES)
