from pyspark.sql import functions as F

from tokenlens.llm.licences import scan_licences

MIT = """Copyright 2020 A. Nobody. All rights reserved.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""


def test_sentences_and_their_order_decide(documents):
    lines = MIT.split("\n")
    rows = [
        (1, "Text. Licensed under the Apache License, Version 2.0.\nMore."),
        (2, MIT),
        (3, "\n".join([lines[2], lines[1]])),
        (4, "This work is licensed under the GNU General Public License, version 3. Released under the MIT License."),
        (5, "A licence is a permission. Copyright law is long."),
        (6, None),
        (7, ""),
        (8, "word " * 90_000 + "\nLicensed under CC BY-NC 4.0."),
        (None, "Released under the MIT License."),
        (4, "All rights reserved."),
    ]
    docs = documents([*rows, rows[0]]).withColumn("licences", F.lit("x"))
    got = sorted(((str(r.doc_id), r.licences, len(r.sentences)) for r in scan_licences(docs).collect()))
    assert got == [
        ("1", ["Apache-2.0"], 1),
        ("2", ["All-rights-reserved", "MIT"], 4),
        ("3", [], 2),
        ("4", ["All-rights-reserved"], 1),
        ("4", ["GPL-3.0", "MIT"], 2),
        ("8", ["CC-BY-NC-4.0"], 1),
        ("None", ["MIT"], 1),
    ]
    assert scan_licences(docs.limit(0)).collect() == []


WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer.""",
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "GPL-2.0-or-later": """ * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.""",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "MPL-2.0": "/* SPDX-License-Identifier: MPL-2.0 */\nint x;",
}


def test_wrapped_texts_and_spdx_lines(documents):
    rows = [*enumerate(WRAPPED.values()), (10, "# SPDX-License-Identifier: Apache-2.0 OR MIT\nimport x")]
    got = {r.doc_id: r.licences for r in scan_licences(documents(rows)).collect()}
    assert got == {**{k: [name] for k, name in enumerate(WRAPPED)}, 10: ["Apache-2.0", "MIT"]}


def gnu(name, version, what="program", later=True):
    """The usual notice of a GNU licence."""
    end = f"either version {version} of the License, or\n(at your option) any later version." if later else f"version {version} of the License."
    return f"This {what} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {name} Public License as published by\nthe Free Software Foundation, {end}\n\nThis {what} is distributed in the hope that it will be useful."


NOTICES = {
    "AGPL-3.0-or-later": gnu("Affero General", "3"),
    "LGPL-3.0-or-later": gnu("Lesser General", "3", "library"),
    "LGPL-2.1-or-later": gnu("Lesser General", "2.1", "library"),
    "LGPL-2.1": gnu("Lesser General", "2.1", "library", later=False),
    "GPL-3.0-or-later": gnu("General", "3"),
    "GPL-2.0": gnu("General", "2", later=False),
    "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
    "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)",
    "Zlib": "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:",
    "EPL-2.0": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "CC-BY-SA-4.0": "This work is licensed under CC BY-SA 4.0.",
}


def test_notices_name_their_own_licence(documents):
    got = {r.doc_id: r.licences for r in scan_licences(documents(list(enumerate(NOTICES.values())))).collect()}
    assert got == {k: [name] for k, name in enumerate(NOTICES)}
