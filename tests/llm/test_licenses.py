import pytest

from panelcast.llm import licenses


def plain(text, notice, width=5):
    """Whether some window of the notice's length contains 80 % of its shingles."""
    cut = lambda words: [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    full, shingles = set(cut(notice.lower().split())), cut((text or "").lower().split())
    return any(len(full & set(shingles[i : i + len(full)])) >= 0.8 * len(full) for i in range(max(1, len(shingles) - len(full) + 1)))


def test_notices_match_plain_search(odd_documents, spark):
    gpl, bsd = licenses.NOTICES["GPL-3.0"], licenses.NOTICES["BSD"]
    texts = [None, "", "MIT", "x y " * 300 + gpl.upper() + " z", gpl.replace("This", "That"), gpl.replace("GNU", "new"), "Released under the", "MIT License.",
             bsd.replace("met:", "kept:") + "\n" + bsd, "Released under the MIT License. " * 3, "é\n\nLicensed   under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = licenses.license_notices(docs).collect()
    expected = {(i, name) for i, t in enumerate(texts) for name, notice in licenses.NOTICES.items() if plain(t, notice)}
    assert {(r.doc_id, r.license) for r in found} == expected
    assert [(r.word, r.notice) for r in found if r.doc_id == 3] == [(600, gpl.upper())]
    assert sum(r.doc_id == 9 for r in found) == 3 and sum(r.doc_id == 8 for r in found) == 2
    assert licenses.license_notices(odd_documents).count() == licenses.license_notices(docs.limit(0)).count() == 0


def test_standard_headers_are_found_and_related_licences_are_not(spark):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.")
    texts = ["Released under the MIT License", "(Licensed under CC BY-NC 4.0)", licenses.STANDARD["MIT"][0] + ", including", gpl,
             ' * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance with the License.',
             gpl.replace("version 3", "version 2"), gpl.replace("GNU", "GNU Lesser")]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "CC-BY-NC-4.0"), (2, "MIT"), (3, "GPL-3.0"), (4, "Apache-2.0")}


def test_short_notices_are_refused(spark):
    with pytest.raises(Exception, match="fewer than 5 words"):
        licenses.license_notices(spark.createDataFrame([(1, "a")], "doc_id long, text string"), {"x": "two words"}).collect()
