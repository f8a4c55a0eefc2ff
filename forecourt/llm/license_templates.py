"""Text templates for common public licenses and the short notices that reference them."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text variant of the license `name`. `required` words distinguish it from similar licenses."""

    name: str
    text: str
    required: str = ""


# The grant and condition clauses of each license, as published.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

# GNU licenses as (identifier, variant, version).
_GNU_FAMILY = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Creative Commons licenses as (short name, full name).
_CREATIVE_COMMONS_FAMILY = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "under the MIT License", "under MIT"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template("Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_ENDORSEMENT}", "endorse"),
    Template("ISC", _ISC),
    Template("MPL-2.0", _MPL, "Mozilla 2"),
    Template("Unlicense", _UNLICENSE),
    Template("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    Template("All-Rights-Reserved", "All rights reserved"),
    *(
        Template(name, notice.format(variant, version), f"GNU {variant} {version}")
        for name, variant, version in _GNU_FAMILY
        for notice in (_GNU, "under the GNU {} Public License, version {}")
    ),
    *(
        Template(f"CC-{short_name}-4.0", f"licensed under {title} 4.0", f"{title} 4")
        for short_name, full_name in _CREATIVE_COMMONS_FAMILY
        for title in (f"CC {short_name}", f"Creative Commons {full_name}")
    ),
)
