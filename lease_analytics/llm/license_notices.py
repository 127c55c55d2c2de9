"""The licence statements that the paragraph classifier learns from and compares with."""

#: Family: usual wordings of its short notice.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL, version 2 or later.",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Released under the LGPL, version 2.1 or later.",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "Released under the AGPL, version 3 or later.",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Distributed under the BSD 3-Clause License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC-BY-ND": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "CC-BY-NC-SA": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "CC-BY-NC-ND": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released under the CC0 1.0 Universal Public Domain Dedication.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "This project is licensed under the ISC License.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Released into the public domain under the Unlicense.",
    ],
}

#: Licences whose notices differ in single words only.  The classifier learns each group as one family.
RELATED = [
    ["GPL", "LGPL", "AGPL"],
    ["CC-BY", "CC-BY-NC", "CC-BY-SA", "CC-BY-ND", "CC-BY-NC-SA", "CC-BY-NC-ND"],
]

#: Words that tell related licences apart, and what they stand for.
MARKS = {
    "lesser": "L",
    "lgpl": "L",
    "affero": "A",
    "agpl": "A",
    "noncommercial": "NC",
    "nc": "NC",
    "sharealike": "SA",
    "sa": "SA",
    "noderivatives": "ND",
    "noderivs": "ND",
    "nd": "ND",
}

#: A licence is denied where one of the first words stands up to three words before one of the second.
DENIALS = ["not", "never", "longer", "cannot", "isn", "aren", "wasn"]
GRANTS = ["licensed", "released", "distributed", "governed", "available", "subject", "granted", "permitted"]

#: Licence by the beginning of its identifier in an SPDX tag, the first that fits.
IDENTIFIERS = {
    "Apache-2.0": "Apache-2.0",
    "MIT": "MIT",
    "GPL-": "GPL",
    "LGPL-": "LGPL",
    "AGPL-": "AGPL",
    "BSD-": "BSD",
    "MPL-2.0": "MPL-2.0",
    "CC-BY-NC-SA-": "CC-BY-NC-SA",
    "CC-BY-NC-ND-": "CC-BY-NC-ND",
    "CC-BY-NC-": "CC-BY-NC",
    "CC-BY-SA-": "CC-BY-SA",
    "CC-BY-ND-": "CC-BY-ND",
    "CC-BY-": "CC-BY",
    "CC0-": "CC0",
    "ISC": "ISC",
    "Unlicense": "Unlicense",
}

#: Sentences that use the same words but state no licence.
OTHER = [
    "You need a driving license to rent a car in this country.",
    "The general public is free to use the source of the river.",
    "A new version of the program was released under the old name.",
    "The work was distributed to any person with permission to copy it.",
    "All rights reserved.",
    "Version 2.0 of the file is free of charge.",
    "The terms of use are subject to change without notice.",
    "The apache helicopter landed under heavy fire.",
]
