"""Vector search against brute force, and licences of a small made-up tree of files."""

import numpy as np

from reachbook.llm.license_scan import match_notices, scan_licences
from reachbook.llm.nearest_vectors import nearest_vectors


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 16))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 7 or vec_id > 999")).collect()
    exact = vectors.astype(np.float32).astype(float)
    units = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(7, 400, 50):
        scores = units @ units[query]
        scores[query] = -2
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.9 * 40 and {r.query_id for r in found} == set(range(7, 400, 50))


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "print()"), ("a/b/COPYING", "Intro\nLicensed under CC BY-NC 4.0."),
        ("a/b/c/y.py", None), ("a/b/z.py", "# This work is licensed under the GNU General Public License, version 3.\nx = 1"), (None, "x"),
        ("a/x.py", "print()"), ("ab/q.py", "a licence plate on a car"),
    ]
    table = spark.createDataFrame([(*f, "k") for f in files], "path string, text string, licence string")
    found = {r.path: (r.licence, r.licence_from) for r in scan_licences(table.select("path", "text")).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"), "a/x.py": ("MIT", "LICENSE"), "a/b/COPYING": ("CC-BY-NC-4.0", "a/b/COPYING"),
        "a/b/c/y.py": ("CC-BY-NC-4.0", "a/b/COPYING"), "a/b/z.py": ("GPL-3.0", "a/b/z.py"), "ab/q.py": ("MIT", "LICENSE"),
    }
    assert scan_licences(table.select("path", "text").limit(0)).count() == 0


def test_notices_are_found_beside_other_words(spark):
    # Notices made up for the test.
    notices = {
        "All rights reserved.": "proprietary",
        "Copyright (c) 2019-2024 The Foo Project Authors and friends, all rights reserved": "proprietary",
        "Copyright (c) 2024 The Foo Project Authors. Released under the MIT License.": "MIT",
        "Foo, written by many people over many long years, is distributed under the MIT License": "MIT",
        "Copyright 2024 Foo. All rights reserved. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "# SPDX-License-Identifier: MIT": "MIT",
        "/* SPDX-License-Identifier: Apache-2.0 */": "Apache-2.0",
        "(SPDX-License-Identifier: GPL-3.0-or-later)": "GPL-3.0",
        "// SPDX-License-Identifier: (ISC OR EPL-2.0) AND Zlib": "(ISC OR EPL-2.0) AND Zlib",
        "You have all rights to redistribute this": None,
        "The tool was later released under the new licence of its owner": None,
        "Printed by permission of the MIT Press in Cambridge": None,
    }
    lines = spark.createDataFrame(list(enumerate(notices)), "line_no int, line string")
    found = {r.line_no: r.licence for r in match_notices(lines, ["line_no"]).collect()}
    assert {line: found.get(i) for i, line in enumerate(notices)} == notices


def test_reserved_rights_yield_to_a_licence_in_the_same_file(spark):
    text = "Copyright (c) 2024, Foo. All rights reserved.\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted"
    files = spark.createDataFrame([("LICENSE", text), ("NOTICE", "All rights reserved."), ("a.c", "x")], "path string, text string")
    found = {r.path: (r.licence, r.licence_from) for r in scan_licences(files).collect()}
    assert found == {"LICENSE": ("BSD-3-Clause", "LICENSE"), "NOTICE": ("proprietary", "NOTICE"), "a.c": ("BSD-3-Clause", "LICENSE")}


def test_words_common_in_all_notices_weigh_little(spark):
    # Notices made up for the test.
    common = ["Copyright: given today by us and our friends under our own rules"] * 30
    lines = spark.createDataFrame(
        list(enumerate(["Released today by us and our friends under our own MIT License", *common])), "line_no int, line string"
    )
    assert [(r.line_no, r.licence) for r in match_notices(lines, ["line_no"]).collect()] == [(0, "MIT")]


def test_openings_of_licence_texts_are_recognised(spark):
    openings = {
        "Apache-2.0": "\n                                 Apache License\n                           Version 2.0, January 2004\n"
                      "                        http://www.apache.org/licenses/\n",
        "GPL-2.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989, 1991",
        "GPL-3.0": "                    GNU GENERAL PUBLIC LICENSE\r\n                       Version 3, 29 June 2007\r\n\r\n Copyright (C) 2007",
        "LGPL-3.0": "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n",
        "LGPL-2.1": "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n",
        "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions",
        "ISC": "ISC License\n\nCopyright (c) 2004, Foo\n\nPermission to use, copy, modify, and/or distribute this software for any\n"
               "purpose with or without fee is hereby granted, provided that the above\ncopyright notice appear in all copies.",
        "MIT": "Copyright (c) 2004, Foo\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction",
        "BSD-3-Clause": "Copyright (c) 2004, Foo. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
                        "modification, are permitted provided that the following conditions are met:",
    }
    files = spark.createDataFrame([(f"{name}/LICENSE", text) for name, text in openings.items()], "path string, text string")
    found = {r.path: r.licence for r in scan_licences(files).collect()}
    assert found == {f"{name}/LICENSE": name for name in openings}
