import random
import re

import numpy as np
import pytest

from killfeed.llm import licenses, texts


def brute_force(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_brute_force(documents):
    rng = random.Random(5)
    pieces = ["GNU", "general", "public", "License", "apache", "cc", "by", "MIT", "é", "gnu general public license",
              "Apache-License", "CC BY", "mit license", "xmit", "licenses", "9"]
    rows = [(0, None), (1, ""), (2, "--"), (3, "cc by cc by"), (4, "émit license"), (5, "mit licenseé")]
    rows += [(10 + i, "".join(rng.choice(pieces) + rng.choice([" ", "-", "\n", ", ", ""])
                              for _ in range(rng.randrange(30)))) for i in range(400)]
    found = {r.doc_id: tuple(r)[1:6] for r in licenses.scan_licenses(documents(rows)).collect()}
    assert found == {i: brute_force(t) for i, t in rows}


def test_rules_and_suppression(documents):
    rows = [(1, "This work is licensed under the GNU General Public License, version 3."),
            (2, "SPDX-License-Identifier: Apache-2.0"), (3, "Released under a BSD-style license"),
            (4, "Permission is hereby granted, free of charge, to any person obtaining a copy"),
            (5, "He came mit a friend"), (6, "licensed under CC BY-SA 4.0")]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(rows)).collect()}
    assert found == {1: "gpl,gpl-3.0", 2: "apache-2.0", 3: "bsd", 4: "mit", 5: "", 6: "cc-by,cc-by-sa"}
    assert len(licenses.rules()) > 200


def test_suppression_keeps_exactly_what_nothing_kept_beats():
    rng = random.Random(4)
    for _ in range(300):
        found = []
        for begin in (rng.randrange(30) for _ in range(rng.randrange(12))):
            rule = licenses.rules()[0]._replace(priority=rng.choice([10, 20, 60]), label=str(len(found)))
            found.append((begin, begin + rng.randint(1, 12), rule))
        kept = licenses.resolve(found)

        def beats(a, b):
            stronger, first = a[2].priority > b[2].priority, int(a[2].label) < int(b[2].label)
            inside = a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or first)
            return a is not b and a[0] < b[1] and b[0] < a[1] and (stronger or (a[2].priority == b[2].priority and inside))

        assert [f for f in sorted(found, key=lambda f: f[:2]) if not any(beats(k, f) for k in kept)] == kept


def test_every_rule_holds_its_keyword():
    for rule in licenses.rules():
        assert rule.keyword.split()[0].split(b".")[0] in rule.pattern.pattern


def spellings(pattern):
    """Every text that a rule's pattern describes, with one digit and one letter for each class."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group:
        for choice in group[1].split("|") + [""] * bool(group[2]):
            yield from spellings(pattern[:group.start()] + choice + pattern[group.end():])
    else:
        yield from pattern.replace("[sc]", "c").replace("\\d", "4").replace("\\.", ".").replace(" ?", " ").split("|")


def test_every_rule_runs_on_wrapped_text(documents):
    rules = [(label, text) for label, _, _, name in licenses.LICENSES for text in spellings(f"(?:{name})")]
    rules += [(label, text) for label, _, pattern in licenses.SENTENCES for text in spellings(pattern)]
    for gap in ("\n", "-", "\n * "):
        rows = [(k, text.replace(" ", gap).title()) for k, (_, text) in enumerate(rules)]
        found = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(documents(rows)).collect()}
        assert [(rules[k], found[k]) for k in found if rules[k][0] not in found[k]] == []


def test_rules_find_the_same_around_keywords_as_in_whole_texts(documents):
    rng = random.Random(7)
    names = [text for *_, name in licenses.LICENSES for text in spellings(f"(?:{name})")]
    forms = ["licensed under the terms of the ", "subject to the terms and conditions of the ", "license ", "SPDX-License-Identifier: "]
    fill = ["accept", "limit", "cc", "gnu", "database", "é", "9", "all rights reserved", "www.gnu.org/licenses", "license"]
    rows = [(0, None), (0, ""), (1, "gn"), (2, "u general public license mi"), (3, "t license")]
    for _ in range(300):
        pieces = [rng.choice(forms) * rng.randrange(2) + rng.choice(names) if rng.random() < 0.1 else rng.choice(fill)
                  for _ in range(rng.randrange(120))]
        rows.append((rng.randrange(200), rng.choice([" ", "\n", " -- "]).join(pieces)))
    expected = []
    for doc_id, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
        kept = licenses.resolve([(*m.span(), rule) for rule in licenses.rules() for m in rule.pattern.finditer(low)])
        *_, base = brute_force(text)
        labels = {rule.label for *_, rule in kept} | set(base.split(",")) - {""}
        doubt = np.prod([1 - rule.confidence for *_, rule in kept])
        expected.append((doc_id, ",".join(sorted(labels)), pytest.approx(max(1 - doubt, 0.8 if base else 0))))
    found = [(r.doc_id, r.labels, r.score) for r in licenses.scan_licenses(documents(rows)).collect()]
    assert found == expected


def test_rules_read_only_the_words_around_their_keyword():
    low = b"permit mit " + b"word " * 1000 + b"the mit license"
    data, offsets = np.frombuffer(low, np.uint8), np.array([0, len(low)])
    starts, _, first = texts.find_words(data, offsets, licenses.WORD)
    found = [low[begin:end] for _, begin, end in licenses._passages(low, b"mit", 3, starts, offsets, first)]
    assert found == [b"permit mit word word word ", b"word word the mit license"]


def test_empty_table(documents):
    assert licenses.scan_licenses(documents([])).count() == 0
