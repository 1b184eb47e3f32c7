"""Notice templates for common licenses: published headers, titles and customary short forms.

A license name alone does not count as a notice, because licenses reference each other.
"""

from __future__ import annotations

# Category for notices that grant no rights. These often precede a license grant, which takes priority.
PROPRIETARY_CATEGORY = "proprietary"

_GNU_GRANT = (
    "is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_GNU_WARRANTY = (
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_GNU_TITLE = (
    "{name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and "
    "distribute verbatim copies of this license document, but changing it is not allowed."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction'
)
_MIT_TERMS = (
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_TERMS = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)
_DOCUMENTATION_GRANT = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License"
)


def _build_short_notices(spdx_id: str, *names: str) -> tuple[str, ...]:
    grants = (
        f"under the {prefix}{name}"
        for name in names
        for prefix in ("", "terms of the ")
    )
    return f"SPDX-License-Identifier: {spdx_id}", *grants


def _build_gnu_entry(
    spdx_id: str, variant: str, date: str
) -> tuple[str, str, tuple[str, ...]]:
    name = f"GNU {variant} Public License"
    version = spdx_id.partition("-")[2].removesuffix(".0")
    headers = (
        f"{_GNU_GRANT} This {work_type} {_GNU_WARRANTY}"
        for work_type in ("program", "library")
    )
    notices = (
        notice.format(name=name, version=version, date=date)
        for notice in (*headers, _GNU_GRANT, _GNU_TITLE)
    )
    return (
        spdx_id,
        "copyleft",
        (*notices, *_build_short_notices(spdx_id, f"{name}, version {version}")),
    )


def _build_creative_commons_entry(
    short_name: str, full_name: str, category: str
) -> tuple[str, str, tuple[str, ...]]:
    return (
        f"CC-{short_name}",
        category,
        (f"CC {short_name}", f"Creative Commons {full_name}"),
    )


# Each entry is (SPDX identifier or plain name, license category, notice texts).
NOTICES = (
    (
        "MIT",
        "permissive",
        (
            f"{_MIT_GRANT}, {_MIT_TERMS}",
            _MIT_GRANT,
            *_build_short_notices("MIT", "MIT License"),
        ),
    ),
    (
        "Apache-2.0",
        "permissive",
        (
            _APACHE_HEADER,
            "Apache License Version 2.0, January 2004",
            *_build_short_notices(
                "Apache-2.0", "Apache License, Version 2.0", "Apache 2.0 license"
            ),
        ),
    ),
    (
        "BSD",
        "permissive",
        (
            f"{_BSD_GRANT}: {_BSD_TERMS}",
            _BSD_GRANT,
            *_build_short_notices("BSD", "BSD License"),
        ),
    ),
    ("ISC", "permissive", (_ISC_GRANT, *_build_short_notices("ISC", "ISC License"))),
    _build_creative_commons_entry(
        "BY-4.0", "Attribution 4.0 International", "permissive"
    ),
    ("CC0-1.0", "public-domain", ("CC0 1.0 Universal",)),
    (
        "Unlicense",
        "public-domain",
        ("This is free and unencumbered software released into the public domain",),
    ),
    _build_gnu_entry("GPL-2.0", "General", "June 1991"),
    _build_gnu_entry("GPL-3.0", "General", "29 June 2007"),
    _build_gnu_entry("LGPL-2.0", "Library General", "June 1991"),
    _build_gnu_entry("LGPL-2.1", "Lesser General", "February 1999"),
    _build_gnu_entry("LGPL-3.0", "Lesser General", "29 June 2007"),
    _build_gnu_entry("AGPL-3.0", "Affero General", "19 November 2007"),
    ("GFDL", "copyleft", (_DOCUMENTATION_GRANT,)),
    (
        "MPL-2.0",
        "copyleft",
        (
            _MOZILLA_HEADER,
            *_build_short_notices("MPL-2.0", "Mozilla Public License Version 2.0"),
        ),
    ),
    _build_creative_commons_entry("BY-SA", "Attribution-ShareAlike", "copyleft"),
    _build_creative_commons_entry(
        "BY-NC", "Attribution-NonCommercial", "non-commercial"
    ),
    _build_creative_commons_entry(
        "BY-ND", "Attribution-NoDerivatives", "no-derivatives"
    ),
    ("All-rights-reserved", PROPRIETARY_CATEGORY, ("All rights reserved",)),
)
