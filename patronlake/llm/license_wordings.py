"""Usual notices, headers and texts of common licences, by SPDX identifier."""

from __future__ import annotations

import re
from collections.abc import Sequence

_NO_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                "acknowledgement: This product includes software developed by the organization.")


def _bsd(*more: str) -> tuple[str, str]:
    """The BSD text with these clauses after the two common ones, numbered and not."""
    clauses = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer.",
               "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
               "following disclaimer in the documentation and/or other materials provided with the distribution.", *more)
    numbered = " ".join(["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                         "that the following conditions are met:", *(f"{i}. {c}" for i, c in enumerate(clauses, 1)),
                         "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""])
    return numbered, re.sub(r"\d\. ", "", numbered)


def _gnu(name: str, version: str, dated: str) -> tuple[str, ...]:
    """Notice, file headers and title of a GNU licence."""
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    return (f"This work is licensed under the GNU {name}, version {version}.",
            f"{free} {name} as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.",
            f"{free} {name} version {version} as published by the Free Software Foundation.",
            f"GNU {name} Version {version}, {dated}")


LICENSE_WORDINGS: dict[str, Sequence[str]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License.",
                   "Apache License Version 2.0, January 2004"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    "ISC": ("Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted.",),
    # The sentence that all BSD licences share, where the clauses that tell them apart are missing.
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "BSD-2-Clause": ("Licensed under the 2-Clause BSD License.", *_bsd()),
    "BSD-3-Clause": ("Licensed under the 3-Clause BSD License.", *_bsd(_NO_NAMES)),
    "BSD-4-Clause": _bsd(_ADVERTISING, _NO_NAMES),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",
                  "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                  "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
                  "purpose, commercial or non-commercial, and by any means."),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related rights to this work.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "All-rights-reserved": ("All rights reserved.",),
}
