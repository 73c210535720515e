"""Licence notices in texts, found by a positional index of their words.

The index holds the places of every word of each known notice, rarest words of
the corpus first. A text is looked up by the rarest of them that it contains.
Where several stand at the same distances as in the notice, the notice's
mandatory key phrase is checked word by word, and the share of its words found
in place is the score.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Phrases that name a licence on their own, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, notice and its mandatory key phrase.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files the software to deal in the software without restriction", "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
            " public license as published by the free software foundation", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
]

# Words of a notice that a text is looked up by, at least, and how many must stand in place.
RARE_WORDS = 3
IN_PLACE = 2

# Words of each notice's key phrase; a text that lacks one can't contain it.
KEY_WORDS = [set(key.encode().split()) for _, _, key in NOTICES]

# Maps A-Z to a-z and every ASCII character that is no letter or digit to a space.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                 for c in range(256))


def document_counts(docs: DataFrame) -> dict[str, int]:
    """Number of documents that contain each word of the notices."""
    vocabulary = {word.encode() for _, notice, _ in NOTICES for word in notice.split()}

    def count(batches):
        found = defaultdict(int)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for word in vocabulary.intersection((text or b"").translate(TO_WORDS).split()):
                    found[word.decode()] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()),
                                          "docs": pa.array(found.values(), pa.int64())})

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, docs long")
    return {row.word: row.docs for row in counts.groupBy("word").agg(F.sum("docs").alias("docs")).collect()}


def notice_index(counts: dict[str, int], total: int) -> list[dict[bytes, list[int]]]:
    """Positions of each notice's words, from the highest inverse document frequency to the lowest.

    Words that no document contains can't be found and are passed over.
    """
    index = []
    for _, notice, _ in NOTICES:
        positions = defaultdict(list)
        for position, word in enumerate(notice.split()):
            positions[word].append(position)
        rarity = {word: math.log(total / counts[word]) for word in positions if word in counts}
        index.append({word.encode(): positions[word] for word in sorted(rarity, key=lambda word: (-rarity[word], word))})
    return index


def rarest_words(present: set[bytes], index: list[dict[bytes, list[int]]]) -> dict[bytes, list[tuple[int, int]]]:
    """Postings (notice, position) of the rarest words that a text has of each notice it may contain.

    They include enough words of the key phrase to find it wherever it stands,
    even if the text has rarer words of the notice elsewhere.
    """
    postings = defaultdict(list)
    for number, (positions, key) in enumerate(zip(index, KEY_WORDS)):
        if key <= present:
            n_words = n_key = 0
            for word in positions:
                if word in present:
                    postings[word] += [(number, position) for position in positions[word]]
                    n_words, n_key = n_words + 1, n_key + (word in key)
                    if n_words >= RARE_WORDS and n_key >= IN_PLACE:
                        break
    return postings


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Positions where the words of ``phrase`` stand consecutively."""
    places, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                places.append(at)
    except ValueError:
        return places


def scan_text(text: bytes, index: list[dict[bytes, list[int]]]) -> dict:
    """Phrases and notices in one text."""
    words = text.translate(TO_WORDS).split()
    postings = rarest_words(set(words), index)
    base, labels, score = [], set(), 0.0
    for phrase, label in PHRASES.items():
        if places := _places(words, phrase.encode().split()):
            base += places
            labels.add(label)
            score = 1.0
    named = sorted(labels)
    if postings:
        rare_in_place = defaultdict(set)
        for at, word in enumerate(words):
            if word in postings:
                for number, position in postings[word]:
                    rare_in_place[number, at - position].add(word)
        for (number, start), rare in rare_in_place.items():
            label, notice, key = NOTICES[number]
            notice, key = notice.encode().split(), key.encode().split()
            if len(rare) < IN_PLACE:
                continue
            key_at = start + _places(notice, key)[0]
            if key_at >= 0 and words[key_at:key_at + len(key)] == key:
                found = sum(start + i >= 0 and words[start + i:start + i + 1] == [word] for i, word in enumerate(notice))
                labels.add(label)
                score = max(score, found / len(notice))
    return {"n_words": len(words), "n_base": len(base), "first_word": min(base, default=None),
            "last_word": max(base, default=None), "base_labels": ",".join(named), "labels": ",".join(sorted(labels)),
            "score": score}


FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                   ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                   ("score", pa.float64())])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``docs`` (doc_id, text).

    ``n_base`` counts the places of licence phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word position where one starts
    (null: none). ``labels`` adds what the notices say to ``base_labels``. The
    score is 1 for a phrase, else the best notice's share of words in place. A
    null text counts as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    index = notice_index(document_counts(docs), docs.count())

    def scan(batches):
        for batch in batches:
            found = [{"doc_id": doc_id} | scan_text(text or b"", index)
                     for doc_id, text in zip(*[c.to_pylist() for c in batch.columns])]
            yield pa.RecordBatch.from_pylist(found, FOUND)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,"
              " labels string, score double")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return scan_licenses(read_table(spark, folder, "documents"))
