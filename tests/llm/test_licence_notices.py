"""Licence headers as they stand in source files."""

from progression.llm import licences


def test_wrapped_and_dual_licences(spark):
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    lgpl = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
#
# This library is distributed in the hope that it will be useful."""
    dual = "This crate is licensed under the MIT License or the Apache License, Version 2.0."
    german = "Wir gehen mit dem Hund. Released under the Apache 2.0 license."
    texts = [mpl, lgpl, dual, "Licensed under CC BY-SA 4.0", german]
    found = licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.train(spark))
    assert [r.licences for r in found.orderBy("doc_id").collect()] == [["MPL"], ["LGPL"], ["Apache", "MIT"], ["CC-BY-SA"], ["Apache"]]
