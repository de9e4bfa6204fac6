"""How well licence families are told apart in sentences that the classifier was not trained on."""

from dataclasses import replace

from progression.llm import licences

GPL = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
LGPL = "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"
SENTENCES = {
    GPL: ["GPL"],
    LGPL: ["LGPL"],
    "Dual licensed under GPLv2 and LGPL.": ["GPL", "LGPL"],
    "Code: Apache-2.0 license. Docs: CC-BY-4.0 license.": ["Apache", "CC-BY"],
    "Except where noted, content on this site is licensed under a Creative Commons Attribution 4.0 International license.": ["CC-BY"],
    "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.": ["CC-BY-SA"],
    "The photos may be used under CC BY-NC 2.0 with credit to the photographer.": ["CC-BY-NC"],
    "GPL-3.0-or-later WITH exception, see License": ["GPL"],
    "This project is MIT licensed.": ["MIT"],
    "The source is available under the terms of the BSD license": ["BSD"],
    # Made up to look alike:
    "The general public needs permission to enter the park under new rules": [],
    "An MIT professor won a license to run the reactor": [],
    "The court granted MIT a permission to build": [],
    "Public comments on the liquor license are open until May under city law": [],
    "Mit der Lizenz kann er mit dem Boot fahren. License": [],
    "My uncle is under the impression that BSD is a disease": [],
    "Apache County requires a driving license": [],
    "Nothing to see": [],
    "": [],
}


def test_classifier_decides_between_families(spark):
    docs = spark.createDataFrame(list(enumerate(SENTENCES)), "doc_id long, text string")
    model = licences.train(spark)
    families = lambda m: {r.doc_id: r.licences for r in licences.scan(docs, m).collect()}
    found = families(model)
    right = sum(found[i] == want for i, want in enumerate(SENTENCES.values()))
    assert right >= 0.85 * len(SENTENCES)
    # Templates alone cannot tell the GNU licences apart.
    every = families(replace(model, cutoff=-1.0))
    assert found[1] == ["LGPL"] and {"GPL", "LGPL"} <= set(every[1])
