"""License notices in documents, found by ordered signature rules.

Each rule is a regular expression over lower-cased text with a keyword that every match holds, at the start
of a word; a rule runs only on the words around its keyword. Keywords hold no space, as the words of a match
can stand on several lines. Where detections overlap, the rule with the
higher priority wins: a detection inside another of equal or higher priority is dropped, so
"licensed under the Apache License, version 2.0" is one notice, not three.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.llm import texts
from killfeed.sources.tables import read_table

WORD = texts.word_bytes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
W, GAP = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"

#: Phrases whose words in a row name a license family, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}

#: Label, SPDX identifier, keyword, and the license's name as people write it. A space in a
#: name stands for any run of separators.
LICENSES = [
    ("gpl-1.0", "gpl-1.0", "gnu", r"gnu general public licen[sc]e(?: gpl)? v(?:ersion)? ?1(?:\.0)?"),
    ("gpl-2.0", "gpl-2.0", "gnu", r"gnu general public licen[sc]e(?: gpl)? v(?:ersion)? ?2(?:\.0)?"),
    ("gpl-3.0", "gpl-3.0", "gnu", r"gnu general public licen[sc]e(?: gpl)? v(?:ersion)? ?3(?:\.0)?"),
    ("gpl", "gpl", "gnu", r"gnu (?:gpl|general public licen[sc]e)"),
    ("lgpl-2.1", "lgpl-2.1", "gnu", r"gnu (?:lesser|library) general public licen[sc]e v(?:ersion)? ?2\.1"),
    ("lgpl-3.0", "lgpl-3.0", "gnu", r"gnu lesser general public licen[sc]e v(?:ersion)? ?3(?:\.0)?"),
    ("lgpl", "lgpl", "gnu", r"gnu (?:lgpl|(?:lesser|library) general public licen[sc]e)"),
    ("agpl-3.0", "agpl-3.0", "gnu", r"gnu affero general public licen[sc]e v(?:ersion)? ?3(?:\.0)?"),
    ("agpl", "agpl", "gnu", r"gnu (?:agpl|affero general public licen[sc]e)"),
    ("gfdl", "gfdl-1.3", "gnu", r"gnu free documentation licen[sc]e"),
    ("apache-1.1", "apache-1.1", "apache", r"apache (?:software )?licen[sc]e v(?:ersion)? ?1\.1"),
    ("apache-2.0", "apache-2.0", "apache", r"apache (?:software )?licen[sc]e v(?:ersion)? ?2(?:\.0)?"),
    ("apache", "apache", "apache", r"apache (?:software )?licen[sc]e"),
    ("mit", "mit", "mit", r"mit (?:x11 )?licen[sc]e"),
    ("x11", "x11", "x11", r"x11 licen[sc]e"),
    ("bsd-2-clause", "bsd-2-clause", "bsd", r"(?:bsd 2 clause|simplified bsd|2 clause bsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd-3-clause", "bsd",
     r"(?:bsd 3 clause|(?:modified|new|revised) bsd|3 clause bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd-4-clause", "bsd", r"(?:bsd 4 clause|original bsd|4 clause bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", "bsd", r"bsd (?:style )?licen[sc]e"),
    ("0bsd", "0bsd", "bsd", r"zero clause bsd(?: licen[sc]e)?"),
    ("isc", "isc", "isc", r"isc licen[sc]e"),
    ("mpl-1.1", "mpl-1.1", "mozilla", r"mozilla public licen[sc]e v(?:ersion)? ?1\.1"),
    ("mpl-2.0", "mpl-2.0", "mozilla", r"mozilla public licen[sc]e v(?:ersion)? ?2(?:\.0)?"),
    ("mpl", "mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl-1.0", "epl-1.0", "eclipse", r"eclipse public licen[sc]e v(?:ersion)? ?1(?:\.0)?"),
    ("epl-2.0", "epl-2.0", "eclipse", r"eclipse public licen[sc]e v(?:ersion)? ?2(?:\.0)?"),
    ("epl", "epl", "eclipse", r"eclipse public licen[sc]e"),
    ("cddl", "cddl-1.0", "development", r"common development and distribution licen[sc]e"),
    ("cpl", "cpl-1.0", "common", r"common public licen[sc]e"),
    ("eupl", "eupl-1.2", "european", r"european union public licen[sc]e"),
    ("artistic", "artistic-2.0", "artistic", r"(?:perl )?artistic licen[sc]e"),
    ("zlib", "zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("bsl-1.0", "bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("busl", "busl-1.1", "business", r"business source licen[sc]e"),
    ("sspl", "sspl-1.0", "server", r"server side public licen[sc]e"),
    ("elastic", "elastic-2.0", "elastic", r"elastic licen[sc]e"),
    ("wtfpl", "wtfpl", "fuck", r"do what the fuck you want to public licen[sc]e"),
    ("unlicense", "unlicense", "unlicense", r"the unlicense"),
    ("python", "psf-2.0", "python", r"python software foundation licen[sc]e"),
    ("postgresql", "postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("openssl", "openssl", "openssl", r"openssl licen[sc]e"),
    ("php", "php-3.01", "php", r"php licen[sc]e"),
    ("ofl", "ofl-1.1", "font", r"(?:sil )?open font licen[sc]e"),
    ("odbl", "odbl-1.0", "data", r"open database licen[sc]e|open data commons"),
    ("ms-pl", "ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("cc0", "cc0-1.0", "cc0", r"cc0(?: 1\.0)?"),
    ("cc-by-nc-nd", "cc-by-nc-nd-4.0", "cc", r"cc by nc nd(?: \d\.\d)?"),
    ("cc-by-nc-sa", "cc-by-nc-sa-4.0", "cc", r"cc by nc sa(?: \d\.\d)?"),
    ("cc-by-nc", "cc-by-nc-4.0", "cc", r"cc by nc(?: \d\.\d)?"),
    ("cc-by-nd", "cc-by-nd-4.0", "cc", r"cc by nd(?: \d\.\d)?"),
    ("cc-by-sa", "cc-by-sa-4.0", "cc", r"cc by sa(?: \d\.\d)?"),
    ("cc-by-4.0", "cc-by-4.0", "cc", r"cc by 4\.0"),
    ("cc-by-3.0", "cc-by-3.0", "cc", r"cc by 3\.0"),
    ("cc-by", "cc-by", "cc", r"cc by"),
    ("cc-by-sa", "cc-by-sa-3.0", "commons", r"creative commons attribution share ?alike"),
    ("cc-by-nc", "cc-by-nc-3.0", "commons", r"creative commons attribution non ?commercial"),
    ("cc-by", "cc-by-2.0", "commons", r"creative commons attribution(?: \d\.\d)?(?: international)?"),
]

#: How a text applies a license whose name stands for {}: priority, confidence, pattern.
FORMS = [
    (40, 0.99, r"(?:licen[sc]ed|released|distributed|published|provided|available|shared)"
               r" under(?: the| a| an)?(?: terms of)?(?: the| a| an)? {}"),
    (38, 0.97, r"(?:subject to|governed by|covered by|under) the terms(?: and conditions)?"
               r" of(?: the| a)? {}"),
    (36, 0.95, r"licen[sc]e {}"),
    (20, 0.8, r"{}"),
]

#: Sentences of license texts themselves: label, keyword, pattern.
SENTENCES = [
    ("mit", "granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "modify", r"permission to use copy modify and or distribute this software"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("apache-2.0", "apache.org", r"www\.apache\.org licenses license 2\.0"),
    ("gpl", "redistribute", r"this program is free software you can redistribute it and or modify"),
    ("gpl", "gnu.org", r"www\.gnu\.org licenses"),
    ("mpl-2.0", "mozilla.org", r"mozilla\.org mpl 2\.0"),
    ("cc-by", "creativecommons.org", r"creativecommons\.org licenses by \d\.\d"),
    ("cc-by-sa", "creativecommons.org", r"creativecommons\.org licenses by sa \d\.\d"),
    ("cc-by-nc", "creativecommons.org", r"creativecommons\.org licenses by nc \d\.\d"),
    ("cc0", "creativecommons.org", r"creativecommons\.org publicdomain zero"),
    ("public-domain", "domain", r"(?:placed|released|dedicated|is) (?:in|into|to) the public domain"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("proprietary", "reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
]

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


class Rule(NamedTuple):
    priority: int
    confidence: float
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    most_words: int


def _pattern(text: str) -> re.Pattern[bytes]:
    body = text.encode().replace(b" ?", b"[^0-9a-z\x80-\xff]*").replace(b" ", GAP)
    return re.compile(b"(?<!" + W + b")(?:" + body + b")(?!" + W + b")")


def _rule(priority: int, confidence: float, label: str, keyword: str, text: str) -> Rule:
    # Words of a match are parted by a space, point or hyphen of the rule; those of optional parts count too.
    return Rule(priority, confidence, label, keyword.encode(), _pattern(text), 1 + len(re.findall("[ .-]", text)))


@cache
def rules() -> tuple[Rule, ...]:
    """Every signature rule, highest priority first."""
    found = [_rule(60, 1.0, label, "spdx", f"spdx license identifier {re.escape(spdx)}".replace("\\-", "-"))
             for label, spdx, _, _ in LICENSES]
    for priority, confidence, form in FORMS:
        found += [_rule(priority, confidence, label, keyword, form.replace("{}", f"(?:{name})"))
                  for label, _, keyword, name in LICENSES]
    found += [_rule(50, 0.9, label, keyword, text) for label, keyword, text in SENTENCES]
    return tuple(sorted(found, key=lambda r: -r.priority))


def resolve(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Keep the strongest of overlapping detections.

    A detection goes if a kept one of higher priority overlaps it or a kept one of equal priority contains
    it. Of equal spans and priorities the first stays.
    """
    kept: list[tuple[int, int, Rule]] = []
    for begin, end, rule in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1])):
        if not any(b < end and begin < e and (r.priority > rule.priority or (b <= begin and end <= e)) for b, e, r in kept):
            kept.append((begin, end, rule))
    return sorted(kept, key=lambda f: f[:2])


def _hits(low: bytes, keyword: bytes) -> Iterator[int]:
    at = low.find(keyword)
    while at >= 0:
        yield at
        at = low.find(keyword, at + 1)


def _passages(low: bytes, keyword: bytes, most_words: int, starts: np.ndarray, offsets: np.ndarray,
              first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, begin and end of each passage of a slice that can hold a match of up to ``most_words``.

    A passage reaches that many words to both sides of a keyword, but not beyond its text. Passages that
    overlap are one, so no match is found twice.
    """
    hits = np.fromiter(_hits(low, keyword), np.int64)
    words = np.searchsorted(starts, hits, "right") - 1
    words = words[starts[words] == hits]
    if not len(words):
        return
    rows = np.searchsorted(offsets, starts[words], "right") - 1
    begins = np.maximum(words - most_words, first[rows])
    ends = np.minimum(words + most_words + 1, first[rows + 1])
    apart = begins[1:] >= ends[:-1]
    opens, closes = np.append(True, apart), np.append(apart, True)
    for row, begin, end in zip(rows[opens], begins[opens], ends[closes], strict=True):
        yield int(row), int(starts[begin]), int(starts[end] if end < first[row + 1] else offsets[row + 1])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_keyword: dict[bytes, list[Rule]] = defaultdict(list)
    for rule in rules():
        by_keyword[rule.keyword].append(rule)
    phrases = [_rule(0, 0.8, label, phrase.split()[0], phrase) for phrase, label in PHRASES.items()]
    for batch in batches:
        for rows, data, offsets in texts.slices(batch):
            data = texts.LOWER[data]
            low = data.tobytes()
            starts, _, first = texts.find_words(data, offsets, WORD)
            places: dict[int, list[tuple[int, str]]] = defaultdict(list)
            for rule in phrases:
                for row, begin, end in _passages(low, rule.keyword, rule.most_words, starts, offsets, first):
                    places[row] += [(begin + m.start(), rule.label) for m in rule.pattern.finditer(low[begin:end])]
            found: dict[int, list[tuple[int, int, Rule]]] = defaultdict(list)
            for keyword, gated in by_keyword.items():
                most_words = max(rule.most_words for rule in gated)
                for row, begin, end in _passages(low, keyword, most_words, starts, offsets, first):
                    found[row] += [(begin + m.start(), begin + m.end(), rule)
                                   for rule in gated for m in rule.pattern.finditer(low[begin:end])]
            out = []
            for row, doc_id in enumerate(rows.column(0).to_pylist()):
                base = [(int(np.searchsorted(starts, at) - first[row]), label)
                        for at, label in places.get(row, ())]
                notices = resolve(found.get(row, []))
                base_labels = {label for _, label in base}
                doubt = float(np.prod([1 - rule.confidence for _, _, rule in notices]))
                out.append((doc_id, int(first[row + 1] - first[row]), len(base),
                            min(base)[0] if base else None, max(base)[0] if base else None,
                            ",".join(sorted(base_labels)),
                            ",".join(sorted(base_labels | {rule.label for _, _, rule in notices})),
                            max(1 - doubt, 0.8 if base else 0.0)))
            names = [part.split()[0] for part in RESULT.split(", ")]
            kinds = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in
                                              zip(zip(*out, strict=True), kinds, strict=True)], names)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License notices of every whole text, in lower case (A-Z only).

    Returns per row ``doc_id``, ``n_words`` (runs of digits, letters and non-ASCII characters),
    ``n_base`` places where the words of one of ``PHRASES`` stand in a row, ``first_word`` and
    ``last_word`` of these places (words counted from 0; null without any), ``base_labels``,
    ``labels`` (those and the labels of all rules, both sorted and joined by commas) and ``score``,
    the confidence that the text holds a notice. Null texts count as empty: no words, no
    labels, score 0. Repeated rows are each returned; other columns are ignored.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(_scan, RESULT)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document of the ``documents`` table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
