from lease_analytics.llm import license_scan
from lease_analytics.llm.license_notices import NOTICES, OTHER


def test_notices_are_found_where_they_stand(documents, vocabulary, rng):
    prose = lambda: " ".join(rng.choices(vocabulary, k=40))
    model = license_scan.train([prose() for _ in range(50)])
    stated = [(family, text) for family, texts in NOTICES.items() for text in texts]
    texts = [f"É {prose()}\n{text}\n{prose()}" for _, text in stated] + [*OTHER, prose(), prose() * 300, "", None]
    found = {r["doc_id"]: r["notices"] for r in license_scan.scan(documents(texts), model).collect()}
    right = 0
    for k, (family, text) in enumerate(stated):
        if [n["family"] for n in found[k]] == [family]:
            right += 1
            assert texts[k][found[k][0]["start"] : found[k][0]["end"]] == text
    assert right >= 0.9 * len(stated)
    assert not any(found[k] for k in range(len(stated), len(texts)))


def test_wrapped_headers_are_one_notice_each(vocabulary, rng):
    model = license_scan.train([" ".join(rng.choices(vocabulary, k=40)) for _ in range(50)])
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\n'
        "in the Software without restriction, including without limitation the rights\n"
        "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "copies of the Software, and to permit persons to whom the Software is\n"
        "furnished to do so, subject to the following conditions:"
    )
    gpl = (
        " * This program is free software: you can redistribute it and/or modify\n"
        " * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version 3 of the License, or\n"
        " * (at your option) any later version."
    )
    assert [n["family"] for n in model.notices(mit)] == ["MIT"]
    assert [n["family"] for n in model.notices(gpl)] == ["GPL"]
    assert [n["family"] for n in model.notices(f"{mit}\n\n{gpl}")] == ["MIT", "GPL"]


def test_notices_are_found_anywhere_in_a_long_paragraph(vocabulary, rng):
    prose = lambda k: " ".join(rng.choices(vocabulary, k=k))
    model = license_scan.train([prose(40) for _ in range(50)])
    for family, wordings in NOTICES.items():
        for wording in wordings:
            words = len(wording.split())
            for before in (64 - words // 2, 128 - words // 2, 90):
                text = f"{prose(before)} {wording} {prose(100)}"
                (notice,) = model.notices(text)
                assert notice["family"] == family
                assert notice["start"] < text.index(wording) + len(wording) and notice["end"] > text.index(wording)


def test_pieces_overlap_by_the_longest_wording():
    longest = max(len(t) for wordings in license_scan.TEMPLATES.values() for t in wordings)
    assert license_scan.PIECE_WORDS - license_scan.PIECE_STEP >= longest


# The notices below are made up for the test.
STATED = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.": ["AGPL"],
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published": ["LGPL"],
    "The text is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND"],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License (CC BY 4.0).": ["CC-BY"],
    "This project is not licensed under the terms of the MIT license.": [],
    "This project is no longer released under the MIT License.": [],
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "# SPDX-License-Identifier: (LGPL-2.1-only OR CC-BY-NC-4.0)": ["LGPL", "CC-BY-NC"],
    "SPDX-License-Identifier: LicenseRef-house-rules": [],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": ["ISC"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": ["CC0"],
}


def test_related_licenses_denials_and_tags(vocabulary, rng):
    prose = lambda: " ".join(rng.choices(vocabulary, k=40))
    model = license_scan.train([prose() for _ in range(50)])
    found = {text: [n["family"] for n in model.notices(f"{prose()}\n{text}\n{prose()}")] for text in STATED}
    assert found == STATED
