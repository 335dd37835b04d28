"""License notices in documents, found with MinHash and checked exactly.

Everything runs as DataFrame expressions. Windows as long as a notice are placed over each
text wherever it shares a shingle with the notice; a window without one could not match.
Windows whose MinHash bands equal a notice's are candidates; the share of the notice's
shingles that the window holds decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshop.llm.rows import row_key
from reelshop.session import shared_dir

#: Common license notices: SPDX identifier and the words that grant the license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of "
                "the GNU General Public License as published by the Free Software Foundation, either version 3 "
                "of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
_BSD = NOTICES[2][1]
NOTICES += [(name, _BSD) for name in ("BSD-2-Clause", "BSD-4-Clause", "BSD")]
#: Licenses whose notices differ in name and version only: the words between GNU and General, and the version.
_GNU = {"GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"),
        "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
        "AGPL-3.0": ("Affero ", "3")}
NOTICES += [(name, text.replace("GNU ", f"GNU {kind}").replace("version 3", f"version {version}"))
            for name, (kind, version) in _GNU.items() if name != "GPL-3.0"
            for text in (NOTICES[6][1], NOTICES[7][1])]
#: What verbatim license texts begin with or grant.
NOTICES += [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
]


def _gnu_words(kind: str, version: str) -> str:
    """Matches if the first GNU license named is of this kind and the next version is this one."""
    any_name, number = "gnu (?:\\S+ )?general public license", " v(?:ersion)? "
    return (f"^(?>.*?(?={any_name}))gnu {kind.lower()}general public license(?>.*?(?={number}\\d))"
            f"{number}{version.replace('.', ' ')}(?! [1-9](?: |$))")


#: What the words from a notice on must match, for licenses with much the same notice. "BSD" is
#: a notice that ends before its clauses.
TELLING = {name: _gnu_words(*words) for name, words in _GNU.items()} | {
    "BSD-2-Clause": "^(?!.*endorse or promote).*binary form must reproduce",
    "BSD-3-Clause": "^(?!.*advertising materials mentioning).*endorse or promote",
    "BSD-4-Clause": "advertising materials mentioning.*endorse or promote",
    "BSD": "^(?!.*(?:endorse or promote|binary form must reproduce))"}
#: Windows of one document that are cut out at a time.
WINDOWS = 64
#: Words after a notice's beginning in which its telling words stand.
REACH = 180
SHINGLE = 5
#: 12 bands of 2 hashes: a window that holds 0.8 of a notice's shingles has a similarity of
#: 0.67 or more and meets it in a band with probability 1 - (1 - 0.67^2)^12 = 0.999.
BANDS, ROWS = 12, 2
#: Shingles of all notices together that may be sent to every task.
MOST_SHINGLES = 100_000


def notices(spark: SparkSession) -> DataFrame:
    """The built-in notices as ``(license_id, text)``."""
    return spark.createDataFrame(NOTICES, "license_id string, text string")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; case and punctuation do not count."""
    words = _words(text)

    def runs(words):
        hashes = F.transform(words, lambda w, i: F.xxhash64(
            w, *(F.get(words, i + n) for n in range(1, SHINGLE))))
        return F.slice(hashes, 1, F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0)))

    # As a lambda's variable the words are split once per text, not once per use.
    return F.get(F.transform(F.array(words), runs), F.lit(0))


def _bands(shingles: Column) -> Column:
    """MinHash of a shingle set: one hash per band over the minima of its rows."""
    def lowest(seed):
        return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(seed))))
    return F.array(*(F.xxhash64(F.lit(b), *(lowest(b * ROWS + r) for r in range(ROWS))) for b in range(BANDS)))


def find_licenses(docs: DataFrame, templates: DataFrame, least_share: float = 0.8) -> DataFrame:
    """``(doc_id, license_id, share, first_shingle)``: a row per document and license found.

    ``templates(license_id, text)`` are the notices; those with fewer than five words are
    left out. ``share`` is the largest share of a notice's shingles found in a window of its
    length, ``least_share`` or more; licenses in ``TELLING`` also need their telling words; ``first_shingle`` is the place of the first such window,
    counted in words. NULL and empty texts hold none; rows repeated under one id are one
    document; empty tables give no rows; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    known = (templates.select("license_id", F.array_distinct(_shingles(F.col("text"))).alias("notice"),
                              _shingles(F.col("text")).alias("run"))
             .where(F.size("run") > 0).withColumn("template", F.xxhash64("license_id", "notice"))
             .dropDuplicates(["template"]).checkpoint())
    total = known.agg(F.coalesce(F.sum(F.size("run")), F.lit(0))).first()[0]
    if total > MOST_SHINGLES:
        raise ValueError(f"{total} template shingles; search at most {MOST_SHINGLES} at a time")
    places = known.select(F.size("run").alias("length"), F.posexplode("run").alias("offset", "shingle"))
    source = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
    hits = (source.select("row_key", F.posexplode(_shingles(F.col("text"))).alias("at", "shingle"))
            .join(F.broadcast(places), "shingle")
            .groupBy("row_key").agg(F.collect_set(F.struct(
                F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length")).alias("windows"))
            .select(F.col("row_key.id").alias("hit_id"), F.col("row_key.text").alias("hit_text"), "windows")
            .checkpoint())
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size("windows") - 1) / WINDOWS)),
                        lambda i: F.slice("windows", (i * WINDOWS + 1).cast("int"), WINDOWS))
    windows = (source.join(hits, F.col("row_key.id").eqNullSafe(F.col("hit_id"))
                           & (F.col("row_key.text") == F.col("hit_text")))
               .select("doc_id", _shingles(F.col("text")).alias("run"), _words(F.col("text")).alias("words"), "windows")
               .select("doc_id", "run", "words", F.explode(parts).alias("windows"))
               .select("doc_id", F.explode(F.transform("windows", lambda w: F.struct(
                   w["start"].alias("start"),
                   F.array_distinct(F.slice("run", w["start"] + 1, w["length"])).alias("held"),
                   F.array_join(F.slice("words", w["start"] + 1, REACH), " ").alias("near")))).alias("w"))
               .select("doc_id", "w.start", "w.held", "w.near"))
    banded = windows.select("*", F.posexplode(_bands(F.col("held"))).alias("band", "value"))
    candidates = banded.join(F.broadcast(known.select(
        "license_id", "notice", F.posexplode(_bands(F.col("notice"))).alias("band", "value"))), ["band", "value"])
    share = F.size(F.array_intersect("notice", "held")) / F.size("notice")
    told = reduce(lambda ok, x: ok.when(F.col("license_id") == x[0], F.col("near").rlike(x[1])),
                  TELLING.items(), F.when(F.lit(False), F.lit(True))).otherwise(F.lit(True))
    return (candidates.withColumn("share", share).where((F.col("share") >= least_share) & told)
            .groupBy("doc_id", "license_id")
            .agg(F.max("share").alias("share"), F.min("start").alias("first_shingle")))
