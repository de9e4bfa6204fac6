"""Everyday short notices, and sentences that only sound like them."""

from progression.llm import licences

NOTICES = {
    "Distributed under the MIT license.": ["MIT"],
    "Released under the BSD 2-Clause License.": ["BSD"],
    "SPDX-License-Identifier: MIT": ["MIT"],
    "SPDX-License-Identifier: Apache-2.0": ["Apache"],
    "Licensed under MIT.": ["MIT"],
    "License: MIT": ["MIT"],
    "MIT License": ["MIT"],
    "Apache License 2.0": ["Apache"],
    "Licensed under GPLv3": ["GPL"],
    "CC-BY-SA 4.0": ["CC-BY-SA"],
    "This article is available under CC-BY-SA 4.0.": ["CC-BY-SA"],
    "SPDX-License-Identifier: AGPL-3.0": ["AGPL"],
    "under the terms of the GNU Affero General Public License": ["AGPL"],
    "Licensed under the ISC License": ["ISC"],
    "Licensed under the Eclipse Public License 2.0": ["EPL"],
    "Released under CC0 1.0": ["CC0"],
    # Made up to look alike:
    "He fährt mit dem Zug und hat eine Lizenz.": [],
    "The Apache riders asked for permission to cross.": [],
    "Her driving licence was renewed in May.": [],
}


def test_short_notices_are_found(spark):
    rows = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.scan(rows, licences.train(spark)).collect()}
    assert {t: found[i] for i, t in enumerate(NOTICES)} == NOTICES
