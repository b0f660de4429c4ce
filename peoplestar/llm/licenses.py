"""License notices in texts, found by diagonal voting of word k-grams."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, find_words, mix, slices, text_buffers

GRAM = 2


class Template(NamedTuple):
    """A text to look for. An exact one counts only where its words stand consecutively.

    The places of exact templates are reported, but not those of names. Of names that start
    at the same word only the longest counts, as "CC BY-NC" is not "CC BY".
    """

    label: str
    text: str
    exact: bool = False
    name: bool = False


#: Other names of common licenses. Case and punctuation do not matter.
NAMES = {
    "mit": ["Expat License", "X11 License", "MIT Licence", "licensed under MIT", "under the MIT", "License: MIT",
            "Identifier: MIT"],
    "apache": ["Apache 2.0", "Apache Licence", "Apache Software License", "Apache v2"],
    "gpl": ["GNU GPL", "GPL License", "GPL 2.0", "GPL 3.0", "GPL v2", "GPL v3", "GPL version 2", "GPL version 3",
            "under GPLv2", "under GPLv3", "under the GPL", "License: GPL", "License: GPLv2", "License: GPLv3"],
    "lgpl": ["Lesser General Public License", "Library General Public License", "GNU LGPL", "LGPL License", "LGPL 2.0",
             "LGPL 2.1", "LGPL 3.0", "LGPL v2", "LGPL v3", "under the LGPL"],
    "agpl": ["Affero General Public License", "GNU AGPL", "AGPL License", "AGPL 3.0", "AGPL v3", "under the AGPL"],
    "gfdl": ["GNU Free Documentation License", "GNU FDL"],
    "bsd": ["BSD License", "BSD Licence", "BSD 2-Clause", "BSD 3-Clause", "BSD 4-Clause", "2-Clause BSD", "3-Clause BSD",
            "4-Clause BSD", "New BSD", "Modified BSD", "Revised BSD", "Simplified BSD", "BSD-style license", "License: BSD"],
    "isc": ["ISC License", "ISC Licence", "License: ISC", "Identifier: ISC"],
    "mpl": ["Mozilla Public License", "MPL License", "MPL 1.0", "MPL 1.1", "MPL 2.0", "MPL v2", "under the MPL"],
    "epl": ["Eclipse Public License", "EPL License", "EPL 1.0", "EPL 2.0", "EPL v1", "EPL v2", "under the EPL"],
    "cddl": ["Common Development and Distribution License", "CDDL 1.0", "CDDL 1.1"],
    "eupl": ["European Union Public Licence", "European Union Public License", "EUPL 1.1", "EUPL 1.2"],
    "bsl": ["Boost Software License", "BSL 1.0"],
    "zlib": ["zlib License"],
    "artistic": ["Artistic License"],
    "ofl": ["SIL Open Font License", "OFL 1.1"],
    "unlicense": ["The Unlicense", "Unlicense License", "License: Unlicense", "Identifier: Unlicense"],
    "cc0": ["CC0 1.0", "CC0 License", "CC0 Licence", "under CC0", "License: CC0", "CC0 Universal", "CC0 Public Domain",
            "Creative Commons Zero", "Creative Commons CC0"],
}

#: Spellings of the conditions of Creative Commons licenses.
_CONDITIONS = {"by": ["Attribution"], "nc": ["NonCommercial", "Non-Commercial"], "sa": ["ShareAlike", "Share-Alike"],
               "nd": ["NoDerivatives", "No-Derivatives", "NoDerivs", "No-Derivs"]}


def _creative_commons() -> dict[str, list[str]]:
    """Short and long names of the Creative Commons licenses.

    "CC BY" alone may be part of a sentence, so it takes a word about licenses or a version.
    """
    names = {}
    for code in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
        short = f"CC {code}"
        names[f"cc-{code}"] = [
            *(f"{before} {short}" for before in ("under", "license", "licence")),
            *(f"{short} {after}" for after in ("license", "licence", "1.0", "2.0", "2.1", "2.5", "3.0", "4.0")),
            *([short] if code != "by" else []), f"Creative Commons {code}",
            *("Creative Commons " + " ".join(x) for x in product(*(_CONDITIONS[c] for c in code.split("-"))))]
    return names


#: Names of licenses, and the notices by which software and other works refer to them.
TEMPLATES = [
    Template("mit", "MIT License", True),
    Template("apache", "Apache License", True),
    Template("gpl", "General Public License", True),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                    "and associated documentation files, to deal in the Software without restriction"),
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
                       "compliance with the License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                    "fee is hereby granted"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    *(Template(label, name, True, True) for label, names in (NAMES | _creative_commons()).items() for name in names),
]


def _grams(hashes: np.ndarray) -> np.ndarray:
    """Rolling hashes of ``GRAM`` words."""
    out = np.zeros(max(len(hashes) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        out = mix(out + hashes[k : k + len(out)])
    return out.view(np.int64)


def _template_grams(spark: SparkSession, templates: list[Template]) -> DataFrame:
    rows = []
    for number, template in enumerate(templates):
        data = np.frombuffer(template.text.encode(), np.uint8)
        grams = _grams(find_words(data, np.array([0, len(data)]), ALPHANUMERIC).hashes).tolist()
        if not grams:
            raise ValueError(f"a template needs {GRAM} words: {template.text!r}")
        rows += [(number, template.label, template.exact, template.name, len(grams), at, gram) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, name boolean, grams int, at int, gram long")


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None, drift: int = 3, coverage: float = 0.85,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the templates in whole texts.

    Every k-gram of a text is joined to the template positions that have it, and each
    match votes for the diagonal, the text position less the template position. For
    notices, all diagonals within ``drift`` words are merged, which allows for as many
    inserted or missing words; a span counts if its matches cover ``coverage`` of
    the template. So it is about as long as the template, and word pairs scattered over
    a text are no notice. Exact templates need all their k-grams on one diagonal. Of names that start
    at the same word, the longest counts.

    Returns one row for each distinct pair of id and text: ``doc_id, n_words, n_base``
    (places of exact templates other than names), ``first_word, last_word`` (their first and last word
    positions, or null), ``base_labels, labels`` (sorted, joined by commas, or empty)
    and ``score`` (the best coverage of a counted span, else 0). Null texts count as
    empty. The templates, a short list, are broadcast.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(*text_buffers(batch.column("text")), ALPHANUMERIC)
            count = np.diff(words.first)
            of = np.repeat(np.arange(batch.num_rows), count)
            at = np.arange(len(of)) - np.repeat(words.first[:-1], count)
            grams = _grams(words.hashes)
            whole = of[: len(grams)] == of[GRAM - 1 :][: len(grams)]
            # one row without a k-gram keeps every document and its number of words
            row = np.append(np.arange(batch.num_rows), of[: len(grams)][whole])
            position = np.append(count, at[: len(grams)][whole]).astype(np.int32)
            gram = pa.array(np.append(np.zeros(batch.num_rows, np.int64), grams[whole]),
                            mask=np.arange(len(row)) < batch.num_rows)
            picked = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(picked), batch.column("text_key").take(picked), pa.array(position), gram],
                ["doc_id", "text_key", "position", "gram"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    grams = texts.mapInArrow(cut, f"doc_id {kind}, text_key long, position int, gram long")
    known = _template_grams(docs.sparkSession, templates or TEMPLATES)
    document = ["doc_id", "text_key"]
    votes = (grams.join(F.broadcast(known), "gram", "left").where("gram is null or template is not null")
             .withColumn("diagonal", F.col("position") - F.coalesce("at", F.lit(0)))
             .groupBy(*document, "template", "label", "exact", "name", "grams", "diagonal").agg(F.collect_set("at").alias("matched")))
    near = Window.partitionBy(*document, "template").orderBy("diagonal").rangeBetween(0, drift)
    matched = F.when(F.col("exact"), F.col("matched")).otherwise(F.array_distinct(F.flatten(F.collect_list("matched").over(near))))
    spans = votes.withColumn("covered", F.size(matched) / F.col("grams")).withColumnRenamed("diagonal", "start")
    whole = F.col("exact") & (F.col("covered") == 1)
    longest = F.max(F.when(whole & F.col("name"), F.col("grams"))).over(Window.partitionBy(*document, "start"))
    spans = spans.withColumn("longest", longest)
    base = whole & ~F.col("name")
    counted = base | (whole & F.col("name") & (F.col("grams") == F.col("longest"))) | (~F.col("exact") & (F.col("covered") >= coverage))

    def joined(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy(*document).agg(
        F.max(F.when(F.col("template").isNull(), F.col("start"))).cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(counted).alias("labels"),
        F.coalesce(F.max(F.when(counted, F.col("covered"))), F.lit(0.0)).alias("score")).drop("text_key")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License names and notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
