"""Licence notices as their publishers word them, by label: the texts that the licence scan looks for."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for
more details."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
any purpose, including commercial applications, and to alter it and redistribute it freely"""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

CC_VARIANTS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Words by which licences with otherwise equal notices differ.
TELLING_WORDS = """1 2 affero alter appear apache attribution cc0 eclipse lesser mozilla nc nd noderivatives noderivs
noncommercial sa sharealike unencumbered zero"""

TEMPLATES = (
    ("mit", MIT),
    ("mit", "Released under the MIT License."),
    ("apache-2.0", APACHE),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-1.1", "Licensed under the Apache Software License, Version 1.1."),
    ("apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("bsd", BSD),
    ("gpl", GPL),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("lgpl", GPL.replace("GNU General", "GNU Lesser General")),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("agpl", GPL.replace("GNU General", "GNU Affero General")),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("mpl-2.0", MPL),
    ("isc", ISC),
    ("zlib", ZLIB),
    ("unlicense", UNLICENSE),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("epl-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("cc0", "Creative Commons Zero v1.0 Universal"),
    ("cc0", "CC0 1.0 Universal"),
    *((label, f"This work is licensed under a Creative Commons {name} 4.0 International License.") for label, name in CC_VARIANTS.items()),
    *((label, f"Creative Commons {name} License") for label, name in CC_VARIANTS.items()),
    *((label, f"Licensed under {label.replace('-', ' ', 1)} 4.0.") for label in CC_VARIANTS),
)
