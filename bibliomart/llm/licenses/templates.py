"""Text templates for licence detection, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.operators.frames import create_literal_df

# Common phrasings used to declare a licence by name.
STATEMENT_TEMPLATES = (
    "{}",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "This software may be modified and distributed under the terms of the {}.",
)

PROPRIETARY_LICENSE = "LicenseRef-Proprietary"

# GNU licences as (prefix of "General Public License", version, release date).
GNU_LICENSES = {
    "GPL-1.0": ("GNU", "1", "February 1989"),
    "GPL-2.0": ("GNU", "2", "June 1991"),
    "GPL-3.0": ("GNU", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero", "3", "19 November 2007"),
}
_GNU_NAME = "{0} General Public License, version {1}"

# Creative Commons conditions, mapped from abbreviation to full name.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Names that do not specify a version get their own identifier.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "LicenseRef-BSD": ["BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 Public Domain Dedication"],
    "Unlicense": ["Unlicense"],
    "LicenseRef-GPL": ["GNU General Public License"],
    **{
        spdx_id: [_GNU_NAME.format(*fields), spdx_id]
        for spdx_id, fields in GNU_LICENSES.items()
    },
    **{
        f"CC-{abbreviation}-4.0": [
            f"CC {abbreviation} 4.0",
            f"Creative Commons {full_name} 4.0 International License",
        ]
        for abbreviation, full_name in CREATIVE_COMMONS.items()
    },
}

# Standard notices: the grants and conditions that each licence asks authors to include in every file.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {0}
General Public License as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} General Public
License for more details."""

_BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED."""

NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_NOTICE.format(""),
    "BSD-3-Clause": _BSD_NOTICE.format(
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    ),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-Proprietary": "All rights reserved.",
    **{
        spdx_id: _GNU_NOTICE.format(*fields) for spdx_id, fields in GNU_LICENSES.items()
    },
}


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the SPDX tags, statements, titles and notices of common licences as ``license`` and ``text`` columns."""
    tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in LICENSE_NAMES
    ]
    statements = [
        (spdx_id, template.format(name))
        for spdx_id in LICENSE_NAMES
        for name in LICENSE_NAMES[spdx_id]
        for template in STATEMENT_TEMPLATES
    ]
    titles = [
        (spdx_id, f"{_GNU_NAME}, {{2}}".format(*fields))
        for spdx_id, fields in GNU_LICENSES.items()
    ]
    return create_literal_df(
        spark,
        [*tags, *statements, *titles, *NOTICES.items()],
        "license string, text string",
    )


def read_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of ``<license>.txt`` files, such as the SPDX full texts, into ``license`` and ``text`` columns."""
    raw_df = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return raw_df.select(license_id.alias("license"), F.col("value").alias("text"))
