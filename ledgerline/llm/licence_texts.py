"""Texts of common licences, and the notices that stand for them.

Short licences stand here; the long ones are files in ``licence_files``, named by their ids.
A number after the id tells apart the editions of a licence whose wording differs in details.
"""

import re
from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

NOTICES = [
    ("MIT", "{} the MIT License."), ("Apache-2.0", "{} the Apache License, Version 2.0."),
    ("BSD-2-Clause", "{} the BSD 2-Clause License."), ("BSD-3-Clause", "{} the BSD 3-Clause License."),
    ("ISC", "{} the ISC License."), ("MPL-2.0", "{} the Mozilla Public License, Version 2.0."),
    ("GPL-2.0-only", "{} the GNU General Public License, version 2."),
    ("GPL-3.0-only", "{} the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "{} the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "{} the GNU Affero General Public License, version 3."),
    ("CC0-1.0", "{} CC0 1.0."), ("CC-BY-4.0", "{} CC BY 4.0."), ("CC-BY-SA-4.0", "{} CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "{} CC BY-NC 4.0."), ("CC-BY-ND-4.0", "{} CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "{} CC BY-NC-SA 4.0."), ("CC-BY-NC-ND-4.0", "{} CC BY-NC-ND 4.0."),
]
OPENINGS = ["Licensed under", "This work is licensed under", "This file is licensed under",
            "This project is licensed under", "This software is licensed under"]

# Addresses that the Free Software Foundation's licences were printed with over the years.
FSF_ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,? MA\s+02110-1301,?\s+USA")
FSF_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                 "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
                 "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]
TERMS_END = "END OF TERMS AND CONDITIONS"


def printed_forms(text: str) -> set[str]:
    """A long licence as it is found in use: with or without its appendix, and with any of the addresses."""
    # The appendix of the Apache licence has a copyright line to fill in.
    forms = {text, text.replace("Copyright [yyyy] [name of copyright owner]", "")}
    terms, end, _ = text.partition(TERMS_END)
    forms |= {terms, terms + end}
    return forms | {FSF_ADDRESS.sub(address, form) for form in forms for address in FSF_ADDRESSES}


LONG_TEXTS = [(re.sub(r"(_\d+)?\.txt$", "", file.name), form) for file in files(__package__).joinpath("licence_files").iterdir()
              for form in sorted(printed_forms(file.read_text("utf-8")))]

LICENCE_TEXTS = LONG_TEXTS + [
    ("MIT", MIT), ("MIT", "MIT License\n\n" + MIT), ("MIT", "The MIT License (MIT)\n\n" + MIT),
    ("ISC", ISC), ("ISC", "ISC License\n\n" + ISC),
    ("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER), ("BSD-2-Clause", "BSD 2-Clause License\n\n" + BSD_TERMS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER),
    ("BSD-3-Clause", "BSD 3-Clause License\n\n" + BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER),
    ("Zlib", ZLIB), ("Zlib", "zlib License\n\n" + ZLIB), ("Apache-2.0", APACHE_HEADER),
    # The paragraph that grants the permission, for licences pasted among other paragraphs.
    ("MIT", MIT.split("\n\n")[0]), ("ISC", ISC.split("\n\n")[0]), ("Apache-2.0", APACHE_HEADER.split("\n\n")[0]),
] + [(licence, notice.format(opening)) for licence, notice in NOTICES for opening in OPENINGS] + [
    (licence, f"SPDX-License-Identifier: {licence}") for licence in [
        "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib", "Apache-2.0", "MPL-2.0", "GPL-2.0-only",
        "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"]]
