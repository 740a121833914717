"""Texts and notices of common public licences, by SPDX identifier.

The longer texts are in the folder ``license_files``, one file for each.
"""

import re
from importlib.resources import files

_MIT = """\
MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

_ISC = """\
ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

_APACHE_NOTICE = """\
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""

KNOWN_TEXTS = {
    "MIT": [_MIT, _MIT.removeprefix("MIT License\n"), "Released under the MIT License.",
            "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "ISC": [_ISC, _ISC.removeprefix("ISC License\n"), "Licensed under the ISC License."],
    "Apache-2.0": [_APACHE_NOTICE, "Licensed under the Apache License, Version 2.0.",
                   "Released under the Apache License, Version 2.0."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2.",
                     "Licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "Licensed under the GNU General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the BSD 3-Clause License."],
}


def _copies(text: str) -> list[str]:
    """The forms in which a whole text is passed on: with or without its title,
    the reservation of rights, the numbers of a short list and the appendix."""
    found = [text]
    if "\nEND OF TERMS AND CONDITIONS" in (plain := re.sub(r"(?m)^[ \t]+", "", text)):
        end = re.search(r"\nEND OF TERMS AND CONDITIONS[^\n]*", plain)
        found += [plain[:end.end()], plain[:end.start()]]
    if text.startswith("BSD"):
        for cut in (r"\ABSD [^\n]*", r"(?m)^All rights reserved\.$", r"(?m)^\d\. "):
            found += [re.sub(cut, "", t) for t in found]
    return found


for _file in sorted(files("eventide.llm").joinpath("license_files").iterdir(), key=lambda f: f.name):
    KNOWN_TEXTS.setdefault(_file.name.removesuffix(".txt"), []).extend(_copies(_file.read_text(encoding="utf-8")))
