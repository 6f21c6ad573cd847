import re

from quotaflow.llm.licenses import PHRASES, license_labels, scan_licenses, signature_rules
from quotaflow.llm.texts import read_documents


def plain_places(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.encode().split()]
    return len(words), sorted(places)


def test_documents_match_brute_force(spark, folders):
    texts = {r.doc_id: r.text for r in read_documents(spark, folders["medium"]).collect()}
    rows = license_labels(spark, folders["medium"]).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        n, places = plain_places(texts[r.doc_id])
        starts = [p for p, _ in places]
        assert (r.n_words, r.n_base) == (n, len(places))
        assert (r.first_word, r.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0 or not r.labels)


def detected(spark, *texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    return [[(d.start, d.end, d.label) for d in r.detections or []]
            for r in scan_licenses(df).orderBy("doc_id").collect()]


def test_longest_detection_stays(spark):
    assert len(signature_rules()) > 200
    assert detected(spark, "Licensed under the Apache License, Version 2.0.", "CC BY-NC 4.0 or CC-BY",
                    "SPDX-License-Identifier: MIT", "no grant at all", "The MIT License. MIT license MIT license",
                    "GNU GENERAL PUBLIC LICENSE version 3 or later") == [
        [(0, 8, "apache-2.0")], [(0, 5, "cc-by-nc-4.0"), (6, 8, "cc-by")], [(0, 4, "mit")], [],
        [(1, 3, "mit"), (3, 5, "mit"), (5, 7, "mit")], [(0, 8, "gpl-3")]]


def test_license_texts_that_do_not_name_themselves(spark):
    texts = {
        "bsd": "Redistribution and use in source and binary forms, with or\n# without modification, are permitted",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
               "fee is hereby granted, provided that the above copyright notice",
        "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to "
                        "endorse or promote products derived from this software",
        "zlib": "In no event will the authors be held liable for any damages arising from the use of this software.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "lgpl-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                    "as published by the Free Software Foundation; either version 2.1 of the License",
    }
    assert [[label for *_, label in found] for found in detected(spark, *texts.values())] == [[t] for t in texts]


def test_short_names_and_versions_in_the_middle(spark):
    texts = {"Released under the GPLv3.": "gpl-3", "GPLv2+": "gpl-2", "LGPLv2.1": "lgpl-2.1", "BSD-3-Clause": "bsd-3-clause",
             "Creative Commons Attribution 4.0 International License": "cc-by-4.0",
             "Creative Commons Attribution License": "cc-by", "Apache License 2.0": "apache-2.0",
             "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3"}
    assert [[label for *_, label in found] for found in detected(spark, *texts)] == [[t] for t in texts.values()]


def test_counts_do_not_depend_on_the_ansi_setting(spark, folders):
    expected = sorted(map(repr, license_labels(spark, folders["small"]).collect()))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert sorted(map(repr, license_labels(spark, folders["small"]).collect())) == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_odd_rows(odd, no_rows):
    got = sorted((r.n_words, len(r.places or [])) for r in scan_licenses(odd).collect())
    assert got == sorted((n, len(p)) for n, p in (plain_places(r.text) for r in odd.collect()))
    assert scan_licenses(no_rows).count() == 0
