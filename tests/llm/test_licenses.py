from tunecast.llm import licenses


def test_families_are_told_apart_and_others_stay_unknown(spark):
    plain = "The sea was calm that day.\nNobody had seen the boat leave the harbour, but {} people waited.\nIt rained."
    texts = [plain.format(k) for k in range(150)] + [
        "Some prose.\nReleased under the MIT License.", "licensed under the apache license, version 2.0", "This work is licensed under CC BY-NC 4.0.\nx",
        "This work is licensed under the GNU General Public License, version 3.", "My driving licence was lost at sea.", None, "", "The license of a pilot and the boat of a sailor"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, family string")
    found = {r.doc_id: (r.paragraph, r.family) for r in licenses.find_licenses(docs).collect()}
    assert found == {150: (1, "MIT"), 151: (0, "Apache-2.0"), 152: (0, "CC-BY-NC"), 153: (0, "GPL-3.0"), 154: (0, "unknown"), 157: (0, "unknown")}


def test_wrapped_notices_are_found_whole(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software.")
    texts = [f"The sea was calm that day.\nNobody had seen the boat leave the harbour, but {k} people waited.\nIt rained." for k in range(150)] + [
        gpl, f"Copyright of the authors.\n\n{bsd}", bsd.replace("\n", " "), f"Some prose.\n{bsd}\n\n{gpl}", mit,
        "Licensed under the Apache\nLicense, Version 2.0.\nReleased under the MIT License.\nIt rained."]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found if r.family != "unknown") == [
        (150, 0, "GPL-3.0"), (151, 2, "BSD"), (152, 0, "BSD"), (153, 1, "BSD"), (153, 5, "GPL-3.0"), (154, 0, "MIT"), (155, 0, "Apache-2.0"), (155, 2, "MIT")]


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_line_of_every_document_is_learnt_from(spark):
    texts = ["\n".join(f"the boat {k} under this sea" for k in range(23))] * 1500 + ["Released under the MIT License.\nthe file", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {tuple(r.grams): r.n for r in licenses.ordinary_passages(docs).collect()}
    # 23 lines make stretches of 1, 2, 3, 4, 1, 2, 3, 4, 1 and 2 lines; a notice has the word 3.
    usual = ("the", "this", "under", "under this")
    assert found == {usual: 13500, ("3", *usual): 1500, ("file", "the"): 1}
