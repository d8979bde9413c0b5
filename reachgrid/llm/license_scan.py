"""Find licence texts and notices in documents by diagonal voting.

All rolling pairs of words of all documents are hashed and joined to the places of
the same pairs in licence templates. A hit at document word p and template word t
votes for the diagonal p - t, where a copy of the template would begin. Neighbouring
diagonals of one template are merged, since a word added or left out shifts the rest
of a copy. Merged spans are verified: each place of the template counts once, and only
where it follows the places before it. A span is reported when these cover enough of the
template: all of a short phrase, and by default three fifths of a longer notice.

Templates are a short list that the caller gives, so they are broadcast. Hits of one
document are grouped by document; documents without hits only send a row of counts.

Defined results: a null or empty text has no words and no licence. Repeated rows are
reported separately. Only the identifier and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachgrid.llm.words import ALPHANUMERIC, blocks, grams, words_of

PAIR = 2
#: Shorter templates have to be there in full, on one diagonal.
SHORT = 12
#: Diagonals so close together belong to one copy of a notice.
NEAR = 3

#: (label, text): phrases that name a licence.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
#: (label, text): opening notices of common licences.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("all-rights-reserved", "all rights reserved"),
)


def _pairs(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """Every word pair of every template: pair, template, at, pairs (in its template)."""
    words = words_of(pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC)
    rows = []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        own = grams(words.hash[a:b], PAIR).view(np.int64).tolist()
        rows += [(pair, i, at, len(own)) for at, pair in enumerate(own)]
    return spark.createDataFrame(rows, "pair long, template int, at long, pairs long")


def license_spans(spark: SparkSession, docs: DataFrame, templates: Sequence[tuple[str, str]] = PHRASES + NOTICES,
                  least: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, spans (template, label, first, covered), by first word.

    ``covered`` is the share of the template's word pairs that the span has.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in (b for whole in batches for b in blocks(whole, "text", 1 << 20)):
            words = words_of(batch.column("text"), ALPHANUMERIC)
            pairs, count = grams(words.hash, PAIR).view(np.int64), np.diff(words.first)
            text = np.repeat(np.arange(len(batch)), count)
            inside = text[:-1] == text[1:]
            text = text[:-1][inside]
            place = np.flatnonzero(inside) - words.first[:-1][text]
            n, m = len(batch), len(text)
            no_pair, no_count = np.arange(n + m) < n, np.arange(n + m) >= n
            # A row of counts for each document, then its word pairs.
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.concatenate([np.arange(n), text]) + row),
                "doc_id": pa.concat_arrays([batch.column("doc_id"), pa.nulls(m, batch.column("doc_id").type)]),
                "n_words": pa.array(np.concatenate([count, np.zeros(m, np.int64)]), mask=no_count),
                "place": pa.array(np.concatenate([np.zeros(n, np.int64), place])),
                "pair": pa.array(np.concatenate([np.zeros(n, np.int64), pairs[inside] if m else np.zeros(0, np.int64)]), mask=no_pair)})
            row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    words = docs.mapInArrow(hashed, f"row long, doc_id {kind}, n_words long, place long, pair long")
    hits = words.join(F.broadcast(_pairs(spark, templates)), "pair", "left").where("n_words is not null or template is not null")
    # Votes of each diagonal; the rows of counts have no template.
    diagonals = hits.groupBy("row", "template", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"), F.max("n_words").alias("n_words"), F.max("pairs").alias("pairs"),
        F.collect_list("at").alias("at"))  # each place of the template at most once
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    # A short phrase has to stand on one diagonal; only longer notices may shift.
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > NEAR) | (F.col("pairs") < SHORT), F.lit(True))
    copies = diagonals.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(order))
    kept = [F.first("doc_id", ignorenulls=True).alias("doc_id"), F.max("n_words").alias("n_words"), F.max("pairs").alias("pairs")]
    places = copies.withColumn("at", F.explode_outer("at")).groupBy("row", "template", "copy", "at").agg(
        *kept, F.min(F.col("diagonal") + F.col("at")).alias("place"))
    before = F.lag("place").over(Window.partitionBy("row", "template", "copy").orderBy("at"))
    spans = places.withColumn("follows", F.coalesce(F.col("place") > before, F.lit(True))).groupBy("row", "template", "copy").agg(
        *kept, F.count_if("follows").alias("votes"), F.min("place").alias("first"))
    covered = F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))
    good = F.col("template").isNotNull() & (covered >= F.when(F.col("pairs") < SHORT, 1.0).otherwise(least))
    labels = F.array(*[F.lit(label) for label, _ in templates])
    span = F.struct("first", "template", F.get(labels, F.col("template")).alias("label"), covered.alias("covered"))
    return spans.groupBy("row").agg(F.first("doc_id", ignorenulls=True).alias("doc_id"), F.max("n_words").alias("n_words"),
                                    F.array_sort(F.collect_list(F.when(good, span))).alias("spans")).drop("row")
