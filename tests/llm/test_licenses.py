"""Tests for detecting common license notices. Copyright holders and surrounding texts are synthetic."""

from logwarden.llm.__main__ import main
from logwarden.llm.licenses import (
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
    scan_licenses,
)
from logwarden.llm.reports import read_corpus_table
from tests.llm.support import make_documents_df
from tests.support import assert_rows, physical_plan

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING = " * 3. All advertising materials mentioning features or use of this software must say so.\n"
BSD_ENDORSEMENT = " * 4. No name may be used to endorse or promote products\n *    derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n\n"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """# This program is free software; you can redistribute it under the terms of the GNU General
# Public License as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

EXPECTED = {
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ADVERTISING
    + BSD_ENDORSEMENT: (["BSD-4-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ([], "unknown"),
    MIT_GRANT + MIT_CONDITION + AS_IS: (["MIT"], "permissive"),
    MIT_GRANT + AS_IS: (["MIT-0"], "permissive"),
    MIT_GRANT + "This license ends on Fridays. " + MIT_CONDITION: ([], "unknown"),
    GPL_HEADER: (["GPL-2.0-or-later"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "GNU Lesser General Public Licence v2.1": (["LGPL-2.1-only"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "Subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Copyright Nobody\nLicensed under the Apache License, Version 2.0 (the License)": (
        ["Apache-2.0"],
        "permissive",
    ),
    "RELEASED%%% under | the | MIT*** License!!": (["MIT"], "permissive"),
    "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.": (
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    "Creative Commons Attribution-ShareAlike 3.0": (["CC-BY-SA-3.0"], "copyleft"),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "All rights reserved. All rights reserved.": (
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    "All rights reserved. GPLv3.": (
        ["LicenseRef-All-Rights-Reserved", "GPL-3.0-only"],
        "copyleft",
    ),
    "Released under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Available under MPL-2.0.": (["MPL-2.0"], "copyleft"),
    "Photo: CC_BY_SA 4.0": (["CC-BY-SA-4.0"], "copyleft"),
    "Sooner or later a simple example occurs.": ([], "none"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "Er kam mit dem Auto. She was right about MIT.": ([], "none"),
    "": ([], "none"),
    None: ([], "none"),
}

MINIMAL_LICENSE_PHRASES = {
    "AllRightsReserved": "all rights reserved",
    "ApacheNotice": "apache 2",
    "BoostNotice": "boost software license",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "Bsd2Notice": "bsd 2 clause license",
    "Bsd3Notice": "new bsd license",
    "IscGrant": "use copy modify and distribute this software for any purpose with or without fee",
    "IscNotice": "isc license",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": "the above copyright notice and this permission notice shall be included",
    "MitNotice": "mit license",
    "MozillaNotice": "mpl 2",
    "NoWarranty": "provided as is|without any warranty|on an as is basis",
    "PublicDomain": "placed in the public domain",
    "UnlicenseNotice": "free and unencumbered software|the unlicense",
    "ZeroNotice": "cc0|creative commons zero",
    "OrLater": "gpl or later|or any later version|or at your option later",
    **{name: name.replace("-", " ") for name in SENTENCE_PATTERNS if "-" in name},
}


def test_detects_licenses_from_ordered_sentence_matches(spark):
    result_df = scan_licenses(make_documents_df(spark, EXPECTED))
    assert_rows(
        result_df.select("text", "licenses", "category"),
        [(text, *expected) for text, expected in EXPECTED.items()],
    )
    assert not any(
        node in physical_plan(result_df) for node in ("Exchange", "EvalPython")
    )


def test_keyword_prefilter_keeps_all_known_sentences(spark):
    assert set(MINIMAL_LICENSE_PHRASES) == set(SENTENCE_PATTERNS)
    sentence_id_by_text = {
        phrase.replace(" ", separator): sentence_id
        for sentence_id, phrases in MINIMAL_LICENSE_PHRASES.items()
        for phrase in phrases.split("|")
        for separator in (" ", "_", "\n * ")
    }
    docs = make_documents_df(spark, sentence_id_by_text)
    filtered, unfiltered = (
        dict(result_df.select("text", "sentence_ids").collect())
        for result_df in (scan_licenses(docs), scan_licenses(docs, keywords=[""]))
    )
    assert filtered == unfiltered
    assert all(
        sentence_id in filtered[text]
        for text, sentence_id in sentence_id_by_text.items()
    )


def test_every_rule_uses_known_sentences():
    assert {
        sentence_id for rule in LICENSE_RULES for sentence_id in rule.sentences
    } <= set(SENTENCE_PATTERNS)


def test_supports_custom_sentence_patterns_and_rules(spark):
    patterns = {"Keep": "keep this notice", "Tea": "buy me tea"}
    rules = [LicenseRule("Tea", "permissive", ("Keep", "Tea"))]
    result_df = scan_licenses(
        make_documents_df(spark, ["Keep this notice. Buy me tea."]),
        patterns,
        rules,
        ["notice", "tea"],
    )
    assert_rows(
        result_df.select("sentence_ids", "licenses"), [(["Keep", "Tea"], ["Tea"])]
    )


def test_cli_writes_one_row_per_document(spark, small_archive, output):
    main(["licenses", small_archive, output])
    assert (
        spark.read.parquet(output).count()
        == read_corpus_table(spark, small_archive).count()
    )
