"""Licence scans against plain versions: a regular expression for names, every block and notice for wording."""

import random
import re
from fractions import Fraction

from tidemark.llm import license_scan
from tidemark.llm.license_scan import NOTICES, PHRASES, Notices, Phrases, scan_licenses, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _plain_matches(notices, words, least):
    """Every block against every notice, without any filter."""
    sets = {label: set(_plain_words(text)) for label, text in notices.items()}
    size = max(len(_plain_words(text)) for text in notices.values())
    found = {}
    for start in range(0, max(len(words), 1), size):
        held = set(words[start : start + 2 * size])
        for label, notice in sets.items():
            if len(held & notice) >= least * len(notice):
                found[label] = max(found.get(label, 0), len(held & notice) / len(notice))
    return found


def test_no_filter_loses_a_match():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    for _ in range(400):
        notices = {f"n{i}": " ".join(draw.choices(vocabulary, k=draw.randint(1, 12))) for i in range(4)}
        counts = {w.encode(): draw.randint(0, 5) for w in vocabulary}
        words = draw.choices(vocabulary, k=draw.randint(0, 80))
        least = Fraction(draw.randint(1, 10), 10)
        assert Notices(notices, counts, least).matches([w.encode() for w in words]) == _plain_matches(notices, words, least)


def test_words_and_places_equal_a_regular_expression():
    draw = random.Random(4)
    parts = ["MIT", "License", "license", "CC", "by", "-", " ", "\n", "\x85", "é", "GNU", "general", "public", "Apache", "4.0", "\x00", "_", "K"]
    for _ in range(500):
        text = "".join(x + draw.choice([" ", "", "-"]) for x in draw.choices(parts, k=30))
        words = _plain_words(text)
        assert [w.decode() for w in words_of(text.encode())] == words
        expected = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if words[i : i + len(phrase.split())] == phrase.split()]
        assert Phrases(PHRASES).places(words_of(text.encode())) == expected


def test_notices_are_found_in_edited_and_wrapped_form(spark):
    draw = random.Random(5)
    prose = " ".join(draw.choices("the river ran past an old mill and software was for any person to use with notice".split(), k=3000))
    rows = [prose, None, "", "-" * 50, "Released under the MIT License."]
    for notice in NOTICES.values():
        words = notice.split()
        words[5] = "changed"
        rows.append(f"{prose}\n" + "\n".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9)).upper() + f"\n{prose}")
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string").selectExpr("*", "1 as id", "2 as places")
    found = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert [len(found[i]["notices"]) for i in range(5)] == [0] * 5
    assert [found[i]["n_words"] for i in range(5)] == [3000, 0, 0, 0, 5]
    assert [tuple(p) for p in found[4]["places"]] == [(3, "mit")]
    assert [[n["label"] for n in found[5 + i]["notices"]] for i in range(len(NOTICES))] == [[label] for label in NOTICES]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_documents_get_labels_places_and_a_score(spark, tmp_path):
    rows = [(1, "CC BY-NC 4.0 and the Apache License; cc by"), (2, NOTICES["isc"]), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in license_scan.licenses_of_documents(spark, str(tmp_path)).collect()}
    assert found[1] == (11, 3, 0, 9, "apache,cc-by", "apache,cc-by", 1.0)
    assert found[2] == (len(words_of(NOTICES["isc"].encode())), 0, None, None, "", "isc", 1.0)
    assert found[3] == (0, 0, None, None, "", "", 0.0)
